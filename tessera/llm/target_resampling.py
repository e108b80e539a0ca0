"""Draws documents whose word runs look like those of a target collection.

Runs of words are features, hashed into buckets.  A bucket's gain is the log ratio of its share in
the target texts to its share in all documents; a document weighs the mean gain of its features, and
random noise on top of the weights makes the highest scores an importance sample without replacement
(Xie and others, "Data selection for language models via importance resampling", 2023).

Tasks intern the word runs of a block of texts in an open-addressed table: a 64-bit xxHash picks the
slot, equal bytes confirm it.  Each slot holds its run's bucket and count, and every occurrence keeps
the number of its slot, through which it finds its gain.
"""

from __future__ import annotations

import zlib
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import row_position
from ..session import cut_lineage
from ..sources.tables import read_table
from .text_arrays import blocks
from .texts import byte_texts, give_back_memory

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
# The five primes of the 64-bit xxHash.
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
# What a step of CRC-32 adds for each low byte, derived from the checksums of single bytes.
_CRC_STEP = np.array([zlib.crc32(bytes([255 - i])) ^ 0xFF000000 for i in range(256)], np.uint32)


def _turned(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


class WordRuns:
    """All runs of 1 to ``longest`` consecutive words of some texts, as spans of one byte array.

    Words are runs of digits, letters a to z (A-Z are folded) and bytes beyond ASCII.  The array
    holds the words with one space after each, so equal runs have equal bytes.
    """

    def __init__(self, texts: list[bytes], longest: int = 1):
        data = _FOLDED[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
        inside = _IN_WORD[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        begins, stops = edges[0::2], edges[1::2]
        data[stops] = 32
        inside[stops] = True
        self.data = np.concatenate((data[inside], np.zeros(8, np.uint8)))
        ends = np.cumsum(stops - begins + 1) - 1
        first = ends - (stops - begins)
        text_ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
        text = np.searchsorted(text_ends, begins, side="right")
        self.n_words = np.bincount(text, minlength=len(texts))
        whole = [np.flatnonzero(text[m:] == text[:len(text) - m]) for m in range(longest)]
        self.starts = np.concatenate([first[at] for at in whole])
        self.ends = np.concatenate([ends[at + m] for m, at in enumerate(whole)])
        self.text = np.concatenate([text[at] for at in whole])
        self.lengths = self.ends - self.starts

    @cached_property
    def _longs(self) -> np.ndarray:
        """The eight bytes from each place on, as one number."""
        return np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

    def bytes_of(self, run: int) -> bytes:
        return self.data[self.starts[run]:self.ends[run]].tobytes()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit xxHash of every run."""
        h = self.lengths.astype(np.uint64) + _P5
        at, left = self.starts.copy(), self.lengths.copy()
        short = self.lengths < 32
        while len(rows := np.flatnonzero(short & (left >= 8))):
            part = _turned(self._longs[at[rows]] * _P2, 31) * _P1
            h[rows] = _turned(h[rows] ^ part, 27) * _P1 + _P4
            at[rows] += 8
            left[rows] -= 8
        rows = np.flatnonzero(short & (left >= 4))
        h[rows] = _turned(h[rows] ^ (self._longs[at[rows]] & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
        at[rows] += 4
        left[rows] -= 4
        while len(rows := np.flatnonzero(short & (left > 0))):
            h[rows] = _turned(h[rows] ^ self.data[at[rows]].astype(np.uint64) * _P5, 11) * _P1
            at[rows] += 1
            left[rows] -= 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        h ^= h >> np.uint64(32)
        for run in np.flatnonzero(~short):
            h[run] = xxhash.xxh64_intdigest(self.bytes_of(run))
        return h

    def checksums(self, runs: np.ndarray) -> np.ndarray:
        """The CRC-32 of each of these runs."""
        runs_by_length = np.argsort(-self.lengths[runs], kind="stable")
        starts, lengths = self.starts[runs][runs_by_length], self.lengths[runs][runs_by_length]
        sums = np.full(len(runs), 0xFFFFFFFF, np.uint32)
        n_long = int((lengths >= 32).sum())
        for at in range(lengths[n_long] if n_long < len(runs) else 0):
            have = slice(n_long, np.searchsorted(-lengths, -at))
            sums[have] = _CRC_STEP[(sums[have] ^ self.data[starts[have] + at]) & 255] ^ (sums[have] >> 8)
        sums ^= np.uint32(0xFFFFFFFF)
        for i in range(n_long):
            sums[i] = zlib.crc32(self.data[starts[i]:starts[i] + lengths[i]])
        found = np.empty(len(runs), np.int64)
        found[runs_by_length] = sums
        return found

    def same_bytes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether runs a[i] and b[i] have equal bytes."""
        same = self.lengths[a] == self.lengths[b]
        at = 0
        while len(rows := np.flatnonzero(same & (self.lengths[a] > at))):
            spare = np.maximum(at + 8 - self.lengths[a[rows]], 0).astype(np.uint64) * np.uint64(8)
            differ = self._longs[self.starts[a[rows]] + at] ^ self._longs[self.starts[b[rows]] + at]
            same[rows] = differ << spare == 0
            at += 8
        return same


class RunTable:
    """An open-addressed table of the distinct runs of one block of texts."""

    def __init__(self, runs: WordRuns, buckets: int):
        n = len(runs.starts)
        size = 1 << (2 * n + 1).bit_length()
        owner = np.full(size, -1)
        self.slots = np.empty(n, np.int64)
        waiting, slot = np.arange(n), (runs.hashes & np.uint64(size - 1)).astype(np.int64)
        while len(waiting):
            free = owner[slot] < 0
            owner[slot[free]] = waiting[free]  # of several runs that ask for a slot, one gets it
            held = owner[slot]
            same = runs.hashes[held] == runs.hashes[waiting]
            same[same] = runs.same_bytes(held[same], waiting[same])
            self.slots[waiting[same]] = slot[same]
            waiting, slot = waiting[~same], (slot[~same] + 1) & (size - 1)
        self.count = np.bincount(self.slots, minlength=size)
        self.bucket = np.zeros(size, np.int64)
        used = np.flatnonzero(owner >= 0)
        self.bucket[used] = runs.checksums(owner[used]) % buckets


def _count_task(longest: int, buckets: int):
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in blocks(batch.column(1).to_pylist()):
                table = RunTable(WordRuns(texts, longest), buckets)
                counts += np.bincount(table.bucket, table.count, buckets).astype(np.int64)
        give_back_memory()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])
    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; only these counts reach the driver."""
    found = texts.mapInArrow(_count_task(longest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(buckets, np.int64)
    for r in found.collect():
        counts[r.bucket] = r.n
    return counts


def bucket_gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """floor(1000 * log ratio) of each bucket's smoothed shares in the target and in all documents."""
    t, s = target.astype(float), raw.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh_task(gains: np.ndarray, longest: int):
    def run(batches):
        for batch in batches:
            parts = []
            for _, texts in blocks(batch.column(1).to_pylist()):
                runs = WordRuns(texts, longest)
                table = RunTable(runs, len(gains))
                total = np.bincount(runs.text, gains[table.bucket][table.slots], len(texts)).astype(np.int64)
                features = np.bincount(runs.text, minlength=len(texts))
                parts.append((runs.n_words, features, total // np.maximum(features, 1)))
            if parts:
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(np.concatenate(c)) for c in zip(*parts))],
                                                 ["doc_id", "n_words", "n_features", "weight"])
            give_back_memory()
    return run


def resample_to_target(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS,
                       percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document.

    ``target`` has the texts to look like, in a column ``text``.  The ``percent`` highest scores among
    documents of ``min_words`` words or more are drawn and ranked from 1; others have a null rank.
    Ties go to the smaller doc_id.  Null and blank texts have no features and weight 0.  Repeated
    rows are weighed and drawn each on their own; rows without doc_id share one random number and
    come last among ties.  Other columns are ignored.  Without target texts all buckets count
    as equally likely there; an empty table gives an empty result.
    """
    texts = byte_texts(documents)
    goal = target.select(F.lit(0).cast("long").alias("doc_id"), F.col("text").cast("binary").alias("bytes"))
    gains = bucket_gains(bucket_counts(goal, longest, buckets), bucket_counts(texts, longest, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    scored = cut_lineage(
        texts.mapInArrow(_weigh_task(gains, longest), "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
        .withColumn("short", F.col("n_words") < min_words)
        .withColumn("falling", -F.col("score")).withColumn("no_id", F.col("doc_id").isNull()))
    drawn = scored.where("NOT short").count() * percent // 100
    placed = row_position(scored, ["short", "falling", "no_id", "doc_id"])
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(~F.col("short") & (F.col("pos") <= drawn), F.col("pos")).alias("rank"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to look like the benchmark texts; every document has its weight and score."""
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return resample_to_target(documents, benchmark).select("doc_id", "n_features", "weight", "score", "rank")
