"""Near-duplicate documents by MinHash: fast similarity sketches, banding and exact verification.

1. Every text becomes a set of word shingles, a fast similarity sketch of it and one hash per band
   of the sketch.  Texts with equal sets form one class, which takes part once.
2. Classes that share a band hash are put in one family (a star of edges per bucket, never all its
   pairs).  A family is only a promise: no link leaves it.
3. The texts of a family are compared on their full sets.  A large family is cut into blocks of
   texts, and every pair of blocks is a separate group of a shuffle; a group returns a spanning
   forest of its links, not the links.
4. Connected components of the links give the groups of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table
from .components import connected_components
from .sketches import band_hashes, fast_sketches
from .text_arrays import TextBlock, blocks, mix, shingle_sets
from .texts import byte_texts, give_back_memory

BINS = 128
BLOCK_SETS = 256


def _sketch_task(shingle_words: int, rows: int):
    def run(batches):
        for batch in batches:
            for start, texts in blocks(batch.column(1).to_pylist()):
                n = len(texts)
                owner, shingles = shingle_sets(TextBlock(texts), shingle_words)
                sizes = np.bincount(owner, minlength=n)
                ends = np.cumsum(sizes)
                digest = []
                for seed in (21, 22):
                    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles, seed))))
                    digest.append(pa.array((sums[ends] - sums[ends - sizes]).view(np.int64)))
                bands = band_hashes(fast_sketches(owner, shingles, n, BINS), rows)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands.shape[1], pa.int32()),
                                                 pa.array(bands.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, n), pa.array(sizes), *digest, lists],
                                                 ["doc_id", "n_shingles", "set_a", "set_b", "bands"])
            give_back_memory()
    return run


def _groups(batches, keys: int) -> Iterator[list[tuple]]:
    """Runs of rows with equal leading columns, also across Arrow batches."""
    current, run = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:keys] != current:
                if run:
                    yield run
                current, run = row[:keys], []
            run.append(row)
    if run:
        yield run


def similar_sets(owner: np.ndarray, elements: np.ndarray, n: int, percent: int) -> np.ndarray:
    """A boolean (n, n) array: which pairs of sets have a Jaccard similarity of ``percent`` or more."""
    values, column, counts = np.unique(elements, return_inverse=True, return_counts=True)
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[column]
    keep = shared[np.searchsorted(values, elements)]
    order = np.argsort(column[keep], kind="stable")
    column, rows = column[keep][order], owner[keep][order]
    common = np.zeros((n, n), np.float32)
    width = 8192
    for low in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [low, low + width])
        present = np.zeros((n, min(width, int(shared.sum()) - low)), np.float32)
        present[rows[a:b], column[a:b] - low] = 1
        common += present @ present.T
    sizes = np.bincount(owner, minlength=n)
    common = common.astype(np.int64)
    return (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)) & (common > 0)


def _link_task(shingle_words: int, percent: int):
    def run(batches):
        edges: list[tuple[int, int]] = []
        for group in _groups(batches, 3):
            ids = np.array([row[3] for row in group])
            owners, elements = [], []
            for start, texts in blocks([row[4] for row in group]):
                owner, shingles = shingle_sets(TextBlock(texts), shingle_words)
                owners.append(owner + start)
                elements.append(shingles)
            linked = similar_sets(np.concatenate(owners), np.concatenate(elements), len(ids), percent)
            np.fill_diagonal(linked, True)
            label = ids
            while True:  # the smallest id within reach
                lower = np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)
                if (lower == label).all():
                    break
                label = lower
            edges += [(int(a), int(b)) for a, b in zip(ids, label) if a != b]
            if len(edges) > 10_000:
                yield _edge_batch(edges)
                edges = []
        yield _edge_batch(edges)
    return run


def _edge_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
    table = np.array(edges, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 1])], ["a", "b"])


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                          rows_per_band: int = 5) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; component_id is the smallest doc_id within reach and
    kept marks that document.  A text with fewer words is one shingle; null and blank texts have
    none and stay alone.  A repeated row gets the same answer again.  A row without doc_id names no
    group: it is kept unless a document with an id has the same set.  Other columns are ignored and
    an empty table gives an empty result.

    With 25 bands of 5 rows, a pair at similarity 0.85 is missed as a candidate with probability
    4e-7, at 0.80 with 5e-5, and it may still meet through a third text.
    """
    texts = byte_texts(documents)
    sketches = cut_lineage(texts.mapInArrow(
        _sketch_task(shingle_words, rows_per_band),
        "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"))
    classes = cut_lineage(sketches.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                          .agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands")))
    members = classes.where("rep IS NOT NULL").select("rep", F.posexplode("bands").alias("band", "bucket"))
    hubs = members.groupBy("band", "bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = members.join(hubs, ["band", "bucket"]).select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    families = cut_lineage(connected_components(stars))

    sizes = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("n_blocks"))
    placed = (families.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .select(F.col("node").alias("doc_id"), "component",
                      F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    links = (placed.join(texts, "doc_id")
             .select("component", "low", "high", "doc_id", "bytes")
             .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high")
             .mapInArrow(_link_task(shingle_words, percent), "a long, b long"))
    groups = connected_components(links)

    named = (classes.drop("bands").join(groups, F.col("rep") == F.col("node"), "left")
             .select("set_a", "set_b", "n_shingles", F.coalesce("component", "rep").alias("component_id")))
    return (sketches.drop("bands").join(named, ["set_a", "set_b", "n_shingles"], "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """The documents with one left of each group, the one with the smallest doc_id, with all their columns.

    Rows are told apart by a number of their own, so repeated rows and rows without doc_id are
    dropped like other copies.  Blank texts are copies only if they share a doc_id.
    """
    rows = cut_lineage(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    groups = near_duplicate_groups(rows.select(F.col("row").alias("doc_id"), "document.text"), percent=percent)
    doc_id = F.col("document.doc_id")
    blank = F.col("n_shingles") == 0
    left = (groups.select(F.col("doc_id").alias("row"), "n_shingles", "component_id")
            .join(rows.select("row", doc_id.alias("doc_id")), "row")
            .groupBy(blank.alias("blank"), F.when(blank, F.col("doc_id")).alias("id"),
                     F.when(~blank | F.col("doc_id").isNull(), F.col("component_id")).alias("component"))
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row")))
    return rows.join(left.select("row"), "row", "left_semi").select("document.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles agree to 85 percent or more."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)
