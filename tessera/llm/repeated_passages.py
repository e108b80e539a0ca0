"""Removes passages that repeat across documents, with a logarithmic family of suffix arrays.

A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
smaller id.  Suffixes are compared where they can match: every string of that length is placed by
its minimizer, the lowest-hashed short substring in it, so equal strings always reach the same
task, and a task sees each passage of a batch of texts once.

Most strings occur once.  A first exchange of short minimizer hashes tells each batch of texts which
of its passages can repeat at all, and only those are sent to the index.

In an index task, batches arrive one after another.  A new batch gets a suffix array (its suffixes, cut at
``length`` bytes, in order).  Arrays of about equal size are merged, which scans both for equal
entries: the one from the later document is marked as repeated and leaves the index.  Each suffix
so takes part in a logarithmic number of merges.  The marks go back to the batches, which cut their
texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import cut_lineage
from ..sources.tables import read_table
from .text_arrays import TextBlock, blocks, mix
from .texts import byte_texts, give_back_memory

SEED_BYTES = 16
BATCH_BYTES = 1 << 20
PART_BYTES = 4 << 20
LEVEL_SUFFIXES = 1 << 17
_NO_ID = np.iinfo(np.int64).max


def _stage_task(batches):
    """Batches of about a megabyte of documents, in the order of their ids, each packed into one row."""
    count, task = 0, TaskContext.get().partitionId() << 32
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 9))
    for batch in batches:
        ids = pc.fill_null(batch.column(0), _NO_ID)
        for start, texts in blocks(batch.column(1).to_pylist(), BATCH_BYTES):
            order = np.argsort(ids.slice(start, len(texts)).to_numpy(), kind="stable")
            part = batch.slice(start, len(texts)).take(pa.array(order))
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, part.schema, options=options) as writer:
                writer.write_batch(part)
            yield pa.RecordBatch.from_arrays(
                [pa.array([task + count]), pa.array([out.getvalue().to_pybytes()], pa.binary()),
                 pa.array([sum(map(len, texts))])], ["batch", "documents", "n_bytes"])
            count += 1


def _unstage(packed: bytes) -> tuple[np.ndarray, list[bytes], pa.RecordBatch]:
    part = pa.ipc.open_stream(packed).read_next_batch()
    return pc.fill_null(part.column(0), _NO_ID).to_numpy(), [x or b"" for x in part.column(1).to_pylist()], part


class SuffixRuns:
    """The suffixes of a batch in runs that share a minimizer, equal runs listed once.

    ``starts`` and ``counts`` give every run's first suffix and number of suffixes, ``which`` its
    number among the distinct runs, and ``first`` the run that stands for each distinct one: that
    of the smallest document, as texts are in the order of their ids.  Distinct runs are in the order
    of their part of the index.
    """

    def __init__(self, texts: list[bytes], length: int, parts: int):
        self.block = TextBlock(texts)
        data, seed = self.block.data, min(SEED_BYTES, length)
        self.length, self.reach = length, length - seed
        n = len(data) - length
        valid = np.zeros(max(n, 0), bool)
        for a, b in zip(self.block.starts, self.block.ends - length + 1):
            valid[a:max(a, b)] = True
        self.at = np.flatnonzero(valid)
        if not len(self.at):
            self.starts = self.counts = self.anchors = self.which = self.first = self.part = self.keys = np.zeros(0, np.int64)
            return
        hashes = self.block.window_hashes(seed)
        bits = np.uint64(len(data).bit_length())
        lowest = ((hashes >> bits) << bits) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while 2 * width <= self.reach + 1:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        rest = self.reach + 1 - width
        lowest = np.minimum(lowest[:len(lowest) - rest], lowest[rest:]) if rest else lowest
        anchors = (lowest[self.at] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        edge = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (self.at[1:] != self.at[:-1] + 1))))
        self.starts, self.anchors = self.at[edge], anchors[edge]
        self.counts = np.diff(np.append(edge, len(self.at)))
        spans = self.block.span_hashes(self.starts, self.starts + self.counts + length - 1, False)
        _, self.first, self.which = np.unique(spans, return_index=True, return_inverse=True)
        minimizers = mix(hashes[self.anchors[self.first]], 3)
        self.part = ((minimizers & np.uint64(0xFFFFFFFF)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        self.keys = (minimizers >> np.uint64(32)).astype(np.uint32)
        order = np.argsort(self.part, kind="stable")
        self.first, self.part, self.keys = self.first[order], self.part[order], self.keys[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.which = place[self.which]

    def text_of(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.block.starts, places, side="right") - 1

    def contexts(self, runs: np.ndarray) -> np.ndarray:
        """The bytes of each run, aligned at its minimizer, with zeros outside."""
        wide = self.reach + self.length
        padded = np.concatenate((np.zeros(self.reach, np.uint8), self.block.data, np.zeros(wide, np.uint8)))
        rows = np.lib.stride_tricks.sliding_window_view(padded, wide)[self.anchors[runs]]
        low = (self.starts[runs] - self.anchors[runs] + self.reach)[:, None]
        column = np.arange(wide)[None, :]
        return rows * ((column >= low) & (column < low + self.counts[runs][:, None] + self.length - 1))


def _rows_by_part(part: np.ndarray, batch: int, *values: np.ndarray) -> list[tuple]:
    """(part, batch, values of the part, packed) for every part; ``part`` is ascending."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    used, at = np.unique(part, return_index=True)
    ends = np.append(at[1:], len(part))
    return [(int(p), batch, pack(b"".join([int(b - a).to_bytes(8, "little"), *(v[a:b].tobytes() for v in values)])))
            for p, a, b in zip(used, at, ends)]


def _unpack(packed: bytes, *kinds: tuple[type, int]) -> list[np.ndarray]:
    """The arrays of a row of ``_rows_by_part``, given their types and widths."""
    import zstandard

    data = zstandard.ZstdDecompressor().decompress(packed)
    n, at, out = int.from_bytes(data[:8], "little"), 8, []
    for kind, width in kinds:
        out.append(np.frombuffer(data, kind, n * width, at))
        at += out[-1].nbytes
    return out


def _part_batches(rows: list[tuple]):
    for low in range(0, len(rows), 256):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows[low:low + 256]), (
            pa.int64(), pa.int64(), pa.binary()))], ["part", "batch", "runs"])


def _answer(answers: list[dict] | None, kind: str, sizes: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The bits that the parts of the index sent back, in the order of the runs: ``sizes`` bits for each."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    found = {a["part"]: a["bits"] for a in answers or () if a["kind"] == kind}
    used, at = np.unique(parts, return_index=True)
    counts = np.add.reduceat(sizes, at) if len(at) else []
    bits = [np.unpackbits(np.frombuffer(unpack(found[int(p)]), np.uint8), count=int(n)) for p, n in zip(used, counts)]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)


def _answers(table: pa.Table, kind: str, bits: np.ndarray, sizes: list[int]) -> pa.Table:
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    packed = [pack(np.packbits(x).tobytes()) for x in np.split(bits, np.cumsum(sizes)[:-1])]
    return pa.table({"batch": table.column("batch"), "part": table.column("part"), "kind": pa.array([kind] * len(packed)),
                     "bits": pa.array(packed, pa.binary())})


def _per_row(work):
    """A task that runs ``work`` on one staged batch at a time, so only that batch's arrays are in memory."""
    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield from work(row)
                give_back_memory()
    return run


def _offer_task(length: int, parts: int):
    """For each part of the index, the minimizer hashes of a batch's distinct runs."""
    def offered(row: dict) -> list[tuple]:
        runs = SuffixRuns(_unstage(row["documents"])[1], length, parts)
        return _rows_by_part(runs.part, row["batch"], runs.keys)

    return _per_row(lambda row: _part_batches(offered(row)))


def _shared(values: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(values, kind="stable")
    same = values[order][1:] == values[order][:-1]
    shared = np.zeros(len(values), bool)
    shared[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return shared


def _shared_keys(table: pa.Table) -> pa.Table:
    """Which of the offered minimizers another run of the corpus has too."""
    keys = [_unpack(x.as_py(), (np.uint32, 1))[0] for x in table.column("runs")]
    return _answers(table, "shared", _shared(np.concatenate(keys)), [len(k) for k in keys])


def _send_task(length: int, parts: int):
    """For each part of the index, a batch's distinct runs with a shared minimizer."""
    def sent(row: dict) -> list[tuple]:
        ids, texts, _ = _unstage(row["documents"])
        runs = SuffixRuns(texts, length, parts)
        shared = _answer(row["answers"], "shared", np.ones(len(runs.first), np.int64), runs.part)
        first = runs.first[shared]
        low = runs.starts[first] - runs.anchors[first] + runs.reach
        return _rows_by_part(runs.part[shared], row["batch"], ids[runs.text_of(runs.starts[first])], low.astype(np.int32),
                             runs.counts[first].astype(np.int32), runs.contexts(first))

    return _per_row(lambda row: _part_batches(sent(row)))


class SuffixLevels:
    """Sorted arrays of distinct suffixes whose sizes grow geometrically."""

    def __init__(self, repeated: np.ndarray):
        self.repeated = repeated
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, owners: np.ndarray, slots: np.ndarray) -> None:
        """Index a batch; ``slots`` are the places in ``repeated`` where its suffixes are marked."""
        level = self._merged(suffixes, owners, slots)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            level = self._merged(*(np.concatenate(x) for x in zip(self.levels.pop(), level)))
        self.levels.append(level)

    def finish(self) -> None:
        while len(self.levels) > 1:
            self.levels.append(self._merged(*(np.concatenate(x) for x in zip(self.levels.pop(), self.levels.pop()))))

    def _merged(self, suffixes: np.ndarray, owners: np.ndarray, slots: np.ndarray):
        order = np.argsort(suffixes, kind="stable")
        suffixes, owners, slots = suffixes[order], owners[order], slots[order]
        new = np.concatenate(([True], suffixes[1:] != suffixes[:-1]))
        start = np.flatnonzero(new)
        smallest = np.minimum.reduceat(owners, start)[np.cumsum(new) - 1]
        self.repeated[slots[owners > smallest]] = True
        kept = owners == smallest
        if len(start) == len(suffixes):
            return suffixes, owners, slots
        return suffixes[kept], owners[kept], slots[kept]


def _slots(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """first[i], first[i] + 1, ... counts[i] values for every i."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(int(counts.sum()))


def mark_repeats(contexts: np.ndarray, lows: np.ndarray, counts: np.ndarray, owners: np.ndarray,
                 length: int) -> np.ndarray:
    """For every suffix of the runs in turn: does it start in a document with a smaller id than the run's?

    Equal runs are settled at once: the one of the smallest document stands for all.  The suffixes
    of those that still share a minimizer go through the suffix arrays.
    """
    repeated, first_slot = np.zeros(int(counts.sum()), bool), np.cumsum(counts) - counts
    if not len(counts):
        return repeated
    whole = contexts.view(f"S{contexts.shape[1]}").ravel()
    order = np.argsort(whole, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = whole[order][1:] != whole[order][:-1]
    for values in (lows, counts):
        new[1:] |= values[order][1:] != values[order][:-1]
    group = np.cumsum(new) - 1
    later = owners[order] > np.minimum.reduceat(owners[order], np.flatnonzero(new))[group]
    repeated[_slots(first_slot[order[later]], counts[order[later]])] = True
    level = np.flatnonzero(~later)
    stands = order[level[np.unique(group[level], return_index=True)[1]]]

    seed = min(SEED_BYTES, length)
    seeds = np.ascontiguousarray(contexts[stands, length - seed:length]).view(f"S{seed}").ravel()
    chosen = stands[_shared(seeds)]
    windows = np.lib.stride_tricks.sliding_window_view(contexts, length, axis=1)
    levels, ends = SuffixLevels(repeated), np.cumsum(counts[chosen])
    for runs in np.split(chosen, np.unique(np.searchsorted(ends, np.arange(LEVEL_SUFFIXES, int(ends[-1]) if len(ends) else 0, LEVEL_SUFFIXES)))):
        if len(runs):
            rows = np.repeat(runs, counts[runs])
            suffixes = windows[rows, _slots(lows[runs], counts[runs])].reshape(-1).view(f"S{length}")
            levels.add(suffixes, owners[rows], _slots(first_slot[runs], counts[runs]))
    levels.finish()

    same = order[level]
    repeated[_slots(first_slot[same], counts[same])] |= repeated[_slots(first_slot[stands[group[level]]], counts[same])]
    return repeated


def _index_task(length: int):
    """One part of the index: all batches' runs in, their marks out."""
    wide = 2 * length - min(SEED_BYTES, length)

    def run(table: pa.Table) -> pa.Table:
        owners, lows, counts, contexts = zip(*(
            _unpack(x.as_py(), (np.int64, 1), (np.int32, 1), (np.int32, 1), (np.uint8, wide)) for x in table.column("runs")))
        marks = mark_repeats(np.concatenate(contexts).reshape(-1, wide), np.concatenate(lows).astype(np.int64),
                             np.concatenate(counts).astype(np.int64), np.concatenate(owners), length)
        sizes = [int(c.sum()) for c in counts]
        del owners, lows, counts, contexts
        give_back_memory()
        return _answers(table, "repeated", marks, sizes)
    return run


def _runs_of(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[0::2], edges[1::2]


def _cut_task(length: int, parts: int, whole_characters: bool):
    def cut(row: dict) -> list[pa.RecordBatch]:
        ids, texts, source = _unstage(row["documents"])
        runs = SuffixRuns(texts, length, parts)
        removed = np.zeros(len(runs.block.data) + 1, np.int32)
        if len(runs.starts):
            counts = runs.counts[runs.first]
            shared = _answer(row["answers"], "shared", np.ones(len(counts), np.int64), runs.part)
            marks = np.zeros(int(counts.sum()), bool)
            marks[np.repeat(shared, counts)] = _answer(row["answers"], "repeated", counts[shared], runs.part[shared])
            first_mark = (np.cumsum(counts) - counts)[runs.which]
            owner = ids[runs.text_of(runs.starts)]
            later = np.repeat(owner > owner[runs.first][runs.which], runs.counts)
            starts = _slots(runs.starts, runs.counts)[later | marks[_slots(first_mark, runs.counts)]]
            removed[starts] += 1
            removed[starts + length] -= 1
        gone = np.cumsum(removed)[:-1] > 0
        rows = []
        missing = source.column(1).is_null().to_pylist()
        for text, null, a, b in zip(texts, missing, runs.block.starts, runs.block.ends):
            starts, ends = _runs_of(gone[a:b])
            kept = [text[x:y] for x, y in zip(np.append(0, ends), np.append(starts, len(text)))]
            if whole_characters and len(starts):
                kept = [x.decode("utf-8", "ignore").encode() for x in kept]
            rows.append((len(text), starts, ends, None if null else b"".join(kept)))
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
        return [pa.RecordBatch.from_arrays(
            [source.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds)), source.column(2)],
            ["doc_id", "n_bytes", "span_starts", "span_ends", "kept", "others"])]

    return _per_row(cut)


def cut_repeated_passages(documents: DataFrame, length: int = 50, whole_characters: bool = False,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, n_bytes, span_starts, span_ends (removed runs of bytes), kept (bytes) and others.

    Texts are UTF-8 bytes; a null text is empty and stays null, and texts shorter than ``length`` stay whole.  Strings are
    judged on the input, not on what is left.  Repeated rows have the same id, so neither removes
    the other.  A null doc_id counts as the largest.  An empty table gives an empty result.

    With ``whole_characters``, ``kept`` also lacks the characters of which only some bytes repeat, so
    it stays valid text.  ``others`` is a struct of the columns named in ``carry``; all others are
    ignored.
    """
    others = F.struct(*(F.col(c) for c in carry)) if carry else F.lit(False)
    texts = byte_texts(documents, others.alias("others"))
    staged = cut_lineage(texts.mapInArrow(_stage_task, "batch long, documents binary, n_bytes long"))
    parts = int((staged.agg(F.sum("n_bytes")).first()[0] or 0) // PART_BYTES) + 1
    staged = staged.drop("n_bytes")
    offers, reply = "part long, batch long, runs binary", "batch long, part long, kind string, bits binary"

    def by_batch(answers: DataFrame) -> DataFrame:
        return answers.groupBy("batch").agg(F.collect_list(F.struct("part", "kind", "bits")).alias("answers"))

    shared = cut_lineage(staged.mapInArrow(_offer_task(length, parts), offers).groupBy("part").applyInArrow(_shared_keys, reply))
    repeated = (staged.hint("merge").join(by_batch(shared), "batch").mapInArrow(_send_task(length, parts), offers)
                .groupBy("part").applyInArrow(_index_task(length), reply))
    answers = by_batch(shared.unionByName(repeated))
    schema = StructType.fromDDL("doc_id long, n_bytes long, span_starts array<long>, span_ends array<long>, kept binary")
    return staged.hint("merge").join(answers, "batch", "left").mapInArrow(
        _cut_task(length, parts, whole_characters), schema.add("others", texts.schema["others"].dataType))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 50 bytes or more of an earlier one, and a digest of the rest."""
    cut = cut_repeated_passages(read_table(spark, data_dir, "documents"))
    cut = cut.withColumn("kept", F.coalesce("kept", F.lit(b"")))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("span_starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
