"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are ordered by their strongest component and cut into blocks.  A block keeps its vectors
and the highest and lowest value of every component, which bound any query's score in it.  Each
query visits the blocks by falling bound and stops when no bound can reach its k-th score, so the
result is that of a full scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

BLOCK_VECTORS = 256
GROUP_VECTORS = 8192
QUERY_VECTORS = 512
_NONE = np.iinfo(np.int64).min


def quantised(vector: Column, scale: int = 1024) -> Column:
    """floor(scale * x) of every component; null if the vector or a component is null or not finite."""
    x = vector.cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * scale).cast("long")))


def _pack(size: int):
    """Tasks that turn rows (id, vector) into groups: task number, ids and a matrix padded with zeros."""
    def run(batches):
        task = TaskContext.get().partitionId()
        ids, vectors = [], []

        def packed():
            width = max(map(len, vectors))
            matrix = np.zeros((len(vectors), width), np.int64)
            for row, vector in zip(matrix, vectors):
                row[:len(vector)] = vector
            return pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int64()), pa.array([np.array(ids, np.int64).tobytes()]),
                 pa.array([matrix.tobytes()]), pa.array([width], pa.int64())], ["part", "ids", "matrix", "width"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(vec_id)
                vectors.append(vector.values.to_numpy())
                if len(ids) == size:
                    yield packed()
                    ids, vectors = [], []
        if ids:
            yield packed()
    return run


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; sums too large for 64 bits stop at the largest value."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if bound < 2 ** 53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    if bound < 2 ** 63:
        return queries @ vectors.T
    return np.clip(queries.astype(object) @ vectors.T.astype(object), _NONE + 1, -_NONE - 1).astype(np.int64)


def search_group(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each query's k best (ids, scores) among the vectors, and how many blocks were scored for a query."""
    starts = np.arange(0, len(ids), BLOCK_VECTORS)
    high, low = np.maximum.reduceat(vectors, starts).astype(float), np.minimum.reduceat(vectors, starts).astype(float)
    bounds = np.maximum(queries, 0).astype(float) @ high.T + np.minimum(queries, 0).astype(float) @ low.T
    bounds += np.abs(bounds) * 1e-9  # covers rounding in the bounds of very large values
    order = np.argsort(-bounds, axis=1, kind="stable")
    best_ids = np.full((len(queries), k), -_NONE - 1)
    best = np.full((len(queries), k), _NONE)
    scored = 0
    for step in range(len(starts)):
        nth = order[:, step]
        active = np.flatnonzero((best[:, -1] == _NONE) | (bounds[np.arange(len(queries)), nth] >= best[:, -1]))
        if not len(active):
            break
        for block in np.unique(nth[active]):
            rows = active[nth[active] == block]
            scored += len(rows)
            at = slice(starts[block], starts[block] + BLOCK_VECTORS)
            scores = _scores(queries[rows], vectors[at])
            own = ids[at][None, :] == query_ids[rows][:, None]
            all_scores = np.concatenate((best[rows], np.where(own, _NONE, scores)), axis=1)
            all_ids = np.concatenate((best_ids[rows], np.where(own, -_NONE - 1, ids[at][None, :])), axis=1)
            top = np.lexsort((all_ids, -np.maximum(all_scores, _NONE + 1)), axis=1)[:, :k]
            best[rows], best_ids[rows] = np.take_along_axis(all_scores, top, 1), np.take_along_axis(all_ids, top, 1)
    return best_ids, best, scored


def _search_task(k: int):
    def matrix(data: bytes, width: int, to: int) -> np.ndarray:
        values = np.frombuffer(data, np.int64).reshape(-1, width) if width else np.zeros((0, 0), np.int64)
        return np.pad(values, ((0, 0), (0, to - width)))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
                width = max(row["query_width"], row["width"], 1)
                queries = matrix(row["queries"], row["query_width"], width) if row["query_width"] else np.zeros((len(query_ids), width), np.int64)
                vectors = matrix(row["matrix"], row["width"], width) if row["width"] else np.zeros((len(ids), width), np.int64)
                found, scores, _ = search_group(query_ids, queries, ids, vectors, k)
                real = scores.ravel() != _NONE
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(query_ids, k)[real]), pa.array(found.ravel()[real]),
                                                  pa.array(scores.ravel()[real])], ["query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """The k highest integer inner products of every query: query_id, rank, vec_id and score.

    Both tables have vec_id and embedding; components count as floor(1024 * x).  A query is not
    compared with rows of its own vec_id.  Ties go to the smaller vec_id, and a query with fewer
    partners returns them all.  Rows without id, and vectors that are null or hold null or
    non-finite components, take no part; shorter vectors are padded with zeros.  Repeated vectors
    are separate partners, repeated queries are asked once.  Other columns are ignored and an empty
    table gives an empty result.

    Groups of vectors meet blocks of queries, never single rows, and each meeting returns k rows a
    query.
    """
    def rows(table: DataFrame) -> DataFrame:
        return (table.select(F.col("vec_id").cast("long"), quantised(F.col("embedding")).alias("vector"))
                .where("vec_id IS NOT NULL AND vector IS NOT NULL"))

    schema = "part long, ids binary, matrix binary, width long"
    strongest = F.coalesce(F.array_position("vector", F.array_max("vector")), F.lit(0))
    found = rows(vectors)
    parts = int(found.count() // GROUP_VECTORS) + 1
    groups = cut_lineage(found.withColumn("strongest", strongest).repartitionByRange(parts, "strongest", "vec_id")
                         .sortWithinPartitions("strongest", "vec_id").select("vec_id", "vector")
                         .mapInArrow(_pack(GROUP_VECTORS), schema))
    count = (groups.agg(F.max("part")).first()[0] or 0) + 1
    asked = (rows(queries).dropDuplicates(["vec_id"]).mapInArrow(_pack(QUERY_VECTORS), schema)
             .select(F.col("ids").alias("query_ids"), F.col("matrix").alias("queries"), F.col("width").alias("query_width"),
                     F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias("part")))
    scored = groups.join(asked, "part").drop("part").mapInArrow(_search_task(k), "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best partners of every embedding whose vec_id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(embeddings.where("vec_id % 100 = 0"), embeddings)
