"""Quality rules: base text measures and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed word unigrams and bigrams are counted, one from documents labelled as
trusted and one from the whole raw corpus.  A text's score is the mean over its n-grams of
log P(trusted) - log P(raw), so length does not matter, and every text gets the same verdict
whenever its score is at or above one threshold.  Scores are summed as integers: a verdict does
not depend on how rows are batched.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .text_arrays import TextBlock, blocks, mix, ngram_hashes
from .texts import byte_texts

BUCKETS = 1 << 16
LABELLED_SAMPLE = 20_000
KEEP_WEIGHT = 10
MIN_WORDS = 50
_UNIT = 1 << 20
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _gram_buckets(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words, of all word pairs, and which pairs lie within one text."""
    words = block.word_hashes()
    pairs = ngram_hashes(words, 2)
    text = block.text_of_words()
    return ((mix(words, 11) & np.uint64(BUCKETS - 1)).astype(np.int64),
            (mix(pairs, 12) & np.uint64(BUCKETS - 1)).astype(np.int64), text[1:] == text[:-1])


def _per_text(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[ends] - sums[starts]


def _text_keys(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (text.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12))


def _repeated_lines(block: TextBlock) -> np.ndarray:
    ends = np.flatnonzero(block.data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    filled = np.searchsorted(block.word_starts, ends) > np.searchsorted(block.word_starts, starts)
    starts, ends = starts[filled], ends[filled]
    text = np.searchsorted(block.starts, starts, side="right") - 1
    distinct = np.unique(_text_keys(text, block.span_hashes(starts, ends, False)))
    n = len(block.starts)
    return np.bincount(text, minlength=n) - np.bincount((distinct >> np.uint64(52)).astype(np.int64), minlength=n)


def _repeated_window_words(block: TextBlock) -> np.ndarray:
    """Words per text that lie in a three-word window found twice or more in that text."""
    covered = np.zeros(len(block.word_starts), bool)
    windows = ngram_hashes(block.word_hashes(), 3)
    if len(windows):
        text = block.text_of_words()
        inside = np.flatnonzero(text[2:] == text[:-2])
        keys = _text_keys(text[inside], windows[inside])
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        repeated = np.zeros(len(keys), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        at = inside[repeated]
        for j in range(3):
            covered[at + j] = True
    return _per_text(covered, block.first_word, block.first_word + block.n_words)


def text_measures(texts: list[bytes | None], weights: np.ndarray) -> pd.DataFrame:
    """Base measures and score of each text; a null or blank text has zero for all of them."""
    parts = []
    for _, run in blocks(texts):
        block = TextBlock(run)
        first, last = block.first_word, block.first_word + block.n_words
        chars = ~block.space & ((block.data & 0xC0) != 0x80)
        words, pairs, inside = _gram_buckets(block)
        total = _per_text(weights[words], first, last)
        if len(pairs):
            total += _per_text(np.append(weights[pairs] * inside, 0), first, last)
        grams = block.n_words + np.maximum(block.n_words - 1, 0)
        parts.append(pd.DataFrame({
            "n_words": block.n_words, "word_chars": _per_text(chars, block.starts, block.ends),
            "n_symbols": _per_text(_SYMBOL[block.data], block.starts, block.ends),
            "n_dup_lines": _repeated_lines(block), "n_repeat_words": _repeated_window_words(block),
            "score": total / np.maximum(grams, 1) / _UNIT}))
    return pd.concat(parts, ignore_index=True)


def _count_grams(batches):
    """One row per bucket that occurs in the task: its count in all texts and in trusted texts."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        trusted = np.array(batch.column(1).to_pylist(), bool)
        for start, run in blocks(batch.column(0).to_pylist()):
            block = TextBlock(run)
            words, pairs, inside = _gram_buckets(block)
            text = block.text_of_words()
            for buckets, owner in ((words, text), (pairs[inside], text[:-1][inside])):
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                counts[1] += np.bincount(buckets[trusted[start + owner]], minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                     ["bucket", "raw", "trusted"])


def _threshold(scores: pd.DataFrame) -> float:
    """The cut with the least cost on held-out labelled texts; a lost good text counts KEEP_WEIGHT times."""
    scores = scores.sort_values("score")
    good, bad = (scores.quality == 1).to_numpy(), (scores.quality == 0).to_numpy()
    if not good.any() or not bad.any():
        return float("-inf")
    cost = (KEEP_WEIGHT * np.concatenate(([0], np.cumsum(good))) / good.sum()
            + (bad.sum() - np.concatenate(([0], np.cumsum(bad)))) / bad.sum())
    at, values = int(np.argmin(cost)), scores.score.to_numpy()
    if at == 0:
        return float("-inf")
    return float((values[at - 1] + values[at]) / 2) if at < len(values) else float("inf")


class QualityRules:
    """Fitted rules: n-gram weights and the score a text needs."""

    def __init__(self, weights: np.ndarray, threshold: float):
        self.weights, self.threshold = weights, threshold

    @classmethod
    def fit(cls, documents: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> QualityRules:
        """Count raw n-grams over all documents, trusted ones and the threshold over labelled documents.

        At most ``sample`` labels are used, picked by a hash of the id: half of them give the
        trusted counts, the other half the threshold.  Without labels of both kinds, no text is
        rejected for its score.
        """
        picked = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
                  .where("doc_id IS NOT NULL AND quality IN (0, 1)").dropDuplicates(["doc_id"])
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
                  .withColumn("held_out", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 1))
        picked = F.broadcast(picked)
        texts = byte_texts(documents)
        counts = (texts.join(picked, "doc_id", "left")
                  .select("bytes", F.expr("coalesce(quality = 1 AND NOT held_out, false)").alias("trusted"))
                  .mapInArrow(_count_grams, "bucket long, raw long, trusted long")
                  .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted")).toPandas())
        raw, trusted = np.zeros(BUCKETS), np.zeros(BUCKETS)
        raw[counts.bucket], trusted[counts.bucket] = counts.raw, counts.trusted
        ratio = (np.log((trusted + 1) / (trusted.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS)))
        weights = np.round(ratio * _UNIT).astype(np.int64) if trusted.any() else np.zeros(BUCKETS, np.int64)
        rules = cls(weights, float("-inf"))
        held = texts.join(picked.where("held_out"), "doc_id").select("quality", rules.measures("bytes").alias("m"))
        rules.threshold = _threshold(held.where(f"m.n_words >= {MIN_WORDS}").select("quality", "m.score").toPandas())
        return rules

    def measures(self, text: str) -> Column:
        """A struct of the measures of a text column, with base_failed and kept."""
        weights, threshold = self.weights, self.threshold

        @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                      "base_failed boolean, kept boolean, score double")
        def measure(column: pd.Series) -> pd.DataFrame:
            if not len(column):
                column = pd.Series([None])
            out = text_measures(column.tolist(), weights)
            failed = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > 50 * out.n_words)
            out.insert(5, "base_failed", failed)
            out.insert(6, "kept", ~failed & (out.score >= threshold))
            return out

        return measure(F.col(text).cast("binary"))


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed, kept and score.

    A text fails the base rules with fewer than 50 words, or when more than half of its words lie
    in repeated three-word windows.  Null and blank texts fail them.  Repeated rows are judged
    alike, a null doc_id is returned as it is, other columns are ignored, and an empty table gives
    an empty result.
    """
    rules = QualityRules.fit(documents, labels)
    return documents.select("doc_id", rules.measures("text").alias("m")).select("doc_id", "m.*")


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the rules, with all their columns."""
    rules = QualityRules.fit(documents, labels)
    return documents.where(rules.measures("text")["kept"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
