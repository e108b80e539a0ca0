"""Exact k-means on integer vectors that searches only near the centroids a vector already knows.

A vector remembers its nearest and second nearest centroid, the most it can be away from the first
and the least it can be away from every other one.  After the centroids move, these bounds settle
most vectors without a distance.  For the rest the search starts at the closer of the two remembered
centroids and goes through that one's neighbours by distance.  It ends where no further neighbour
can be among the two nearest, a limit that shrinks with every closer centroid found (Borgelt, "Even
faster exact k-means clustering", 2020).  Bounds are floating-point numbers with a margin; what they
cannot rule out is compared in whole numbers, so results equal those of a full search.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

MARGIN = 1e-9
_LARGEST = np.iinfo(np.int64).max
_STORED = "ids array<long>, vectors binary, kind string"
_ASSIGNED = f"{_STORED}, memory binary, sums array<struct<cluster int, size long, total array<decimal(38,0)>>>"
_MEMORY = np.dtype([("nearest", np.int32), ("second", np.int32), ("upper", np.float64), ("lower", np.float64)])


def exact(values: np.ndarray, largest: float) -> np.ndarray:
    """The values in a type whose sums of squared differences are exact: 64-bit or Python integers."""
    return values.astype(np.int64 if values.shape[-1] * (2 * largest) ** 2 < 2 ** 62 else object)


@dataclass
class Centroids:
    """Centroids of one round, their mutual distances, and how far each has moved since the last."""

    values: np.ndarray
    moved: np.ndarray

    def __post_init__(self):
        self.largest = float(np.abs(self.values.astype(float)).max(initial=0))
        x = exact(self.values, self.largest)
        self.between = np.array([np.sqrt(((x - c) ** 2).sum(axis=1).astype(float)) for c in x])
        self.neighbours = np.argsort(self.between, axis=1, kind="stable")
        others = self.between + np.where(np.eye(len(x), dtype=bool), np.inf, 0)
        self.half_gap = others.min(axis=1) / 2
        by_move = np.argsort(-self.moved, kind="stable")
        self.others_moved = np.full(len(x), self.moved[by_move[0]])
        self.others_moved[by_move[0]] = self.moved[by_move[1]] if len(x) > 1 else 0.0

    def updated(self, means: dict[int, list[int]]) -> Centroids:
        """The next round's centroids; those without vectors stay."""
        values = self.values.copy()
        for cluster, mean in means.items():
            values[cluster] = mean
        largest = max(self.largest, float(np.abs(values.astype(float)).max(initial=0)))
        steps = exact(values, largest) - exact(self.values, largest)
        return Centroids(values, np.sqrt((steps ** 2).sum(axis=1).astype(float)))


def first_search(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The memory of vectors that are new: all centroids are compared."""
    best = second = None
    for number, centroid in enumerate(centroids):
        squares = ((vectors - centroid) ** 2).sum(axis=1)
        if best is None:
            best, nearest = squares, np.zeros(len(vectors), np.int32)
            second, runner_up = np.full(len(vectors), np.inf), np.full(len(vectors), -1, np.int32)
            continue
        closer, between = squares < best, squares < second
        second = np.where(closer, best, np.where(between, squares, second))
        runner_up = np.where(closer, nearest, np.where(between, number, runner_up))
        best, nearest = np.where(closer, squares, best), np.where(closer, number, nearest)
    memory = np.zeros(len(vectors), _MEMORY)
    memory["nearest"], memory["second"] = nearest, runner_up
    memory["upper"], memory["lower"] = np.sqrt(best.astype(float)), np.sqrt(second.astype(float))
    return memory


def search_again(vectors: np.ndarray, values: np.ndarray, memory: np.ndarray, centroids: Centroids) -> int:
    """Update the memory after the centroids moved; returns how many distances were computed."""
    memory["upper"] += centroids.moved[memory["nearest"]]
    memory["lower"] = memory["lower"] * (1 - MARGIN) - centroids.others_moved[memory["nearest"]] * (1 + MARGIN)

    def open_rows(rows):
        m = memory[rows]
        return rows[m["upper"] * (1 + MARGIN) >= np.maximum(m["lower"], centroids.half_gap[m["nearest"]]) * (1 - MARGIN)]

    def squares(rows, numbers):
        return ((vectors[rows] - values[numbers]) ** 2).sum(axis=1)

    rows = open_rows(np.arange(len(vectors)))
    best = squares(rows, memory["nearest"][rows])
    memory["upper"][rows] = np.sqrt(best.astype(float))
    still = np.isin(rows, open_rows(rows), assume_unique=True)
    computed, rows, best = len(rows), rows[still], best[still]
    if not len(rows):
        return computed
    nearest, runner_up = memory["nearest"][rows], memory["second"][rows]
    second = squares(rows, runner_up)
    swap = (second < best) | ((second == best) & (runner_up < nearest))
    best, second = np.where(swap, second, best), np.where(swap, best, second)
    nearest, runner_up = np.where(swap, runner_up, nearest), np.where(swap, nearest, runner_up)
    # The search goes around the centroid it began with, while the nearest ones found so far change.
    start, known, radius = nearest.copy(), runner_up.copy(), np.sqrt(best.astype(float))
    computed += len(rows)
    active = np.arange(len(rows))
    for step in range(len(values)):
        number = centroids.neighbours[start[active], step]
        reach = (radius[active] + np.sqrt(second[active].astype(float))) * (1 + MARGIN)
        inside = centroids.between[start[active], number] * (1 - MARGIN) <= reach
        active, number = active[inside], number[inside]
        if not len(active):
            break
        new = (number != start[active]) & (number != known[active])
        at, number = active[new], number[new]
        found = squares(rows[at], number)
        computed += len(at)
        closer = (found < best[at]) | ((found == best[at]) & (number < nearest[at]))
        between = ~closer & (found < second[at])
        second[at] = np.where(closer, best[at], np.where(between, found, second[at]))
        runner_up[at] = np.where(closer, nearest[at], np.where(between, number, runner_up[at]))
        best[at], nearest[at] = np.where(closer, found, best[at]), np.where(closer, number, nearest[at])
    memory["nearest"][rows], memory["second"][rows] = nearest, runner_up
    memory["upper"][rows], memory["lower"][rows] = np.sqrt(best.astype(float)), np.sqrt(second.astype(float))
    return computed


def _whole_numbers(lists: pa.ListArray, scale: int, dimensions: int) -> np.ndarray:
    """floor(scale * x) of all components, in the smallest type that holds them; 64 bits at most."""
    x = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    low, high = x.min(initial=0), x.max(initial=0)
    kind = next((t for t in (np.int8, np.int16, np.int32) if np.iinfo(t).min <= low and high <= np.iinfo(t).max), np.int64)
    if kind is np.int64:
        whole = np.full(len(x), _LARGEST)
        whole[x < 2.0 ** 63] = np.maximum(x[x < 2.0 ** 63], -2.0 ** 63).astype(np.int64)
        return whole.reshape(-1, dimensions)
    return x.astype(kind).reshape(-1, dimensions)


def _new_blocks(scale: int, dimensions: int):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = _whole_numbers(batch.column(1), scale, dimensions)
                ids = pa.ListArray.from_arrays([0, batch.num_rows], batch.column(0))
                yield pa.RecordBatch.from_arrays([ids, pa.array([vectors.tobytes()]), pa.array([vectors.dtype.str])],
                                                 ["ids", "vectors", "kind"])
    return run


def _assigned_blocks(batches, centroids: Centroids, dimensions: int):
    """(stored columns, exact vectors, exact centroids, updated memory) of every block."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            data, kind, memory = (block.column(n)[0].as_py() for n in ("vectors", "kind", "memory"))
            stored = np.frombuffer(data, kind).reshape(-1, dimensions)
            largest = max(centroids.largest, float(np.abs(stored.astype(float)).max(initial=0)))
            vectors, values = exact(stored, largest), exact(centroids.values, largest)
            if memory is None:
                memory = first_search(vectors, values)
            else:
                memory = np.frombuffer(memory, _MEMORY).copy()
                search_again(vectors, values, memory, centroids)
            yield block.select(["ids", "vectors", "kind"]), vectors, values, memory


def _round_task(centroids: Centroids, dimensions: int):
    """Assigns blocks and adds up each cluster's vectors, for the clusters that a block has."""
    def run(batches):
        total = pa.list_(pa.decimal128(38, 0))
        kind = pa.list_(pa.struct([("cluster", pa.int32()), ("size", pa.int64()), ("total", total)]))
        for block, vectors, _, memory in _assigned_blocks(batches, centroids, dimensions):
            order = np.argsort(memory["nearest"], kind="stable")
            clusters, starts, sizes = np.unique(memory["nearest"][order], return_index=True, return_counts=True)
            sums = [{"cluster": c, "size": n, "total": [Decimal(int(x)) for x in row]} for c, n, row in zip(
                clusters.tolist(), sizes.tolist(), np.add.reduceat(vectors[order], starts, axis=0))]
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array([memory.tobytes()]), pa.array([sums], kind)],
                                             [*block.schema.names, "memory", "sums"])
    return run


def _final_task(centroids: Centroids, dimensions: int):
    def run(batches):
        for block, vectors, values, memory in _assigned_blocks(batches, centroids, dimensions):
            squares = ((vectors - values[memory["nearest"]]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [block.column("ids")[0].values, pa.array(memory["nearest"]),
                 pa.array(np.minimum(squares, _LARGEST).astype(np.int64))], ["vec_id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, dimensions: int = 64,
                    seed: int = 1) -> tuple[DataFrame, list[list[int]]]:
    """(vec_id, cluster, distance) of every usable vector, and the final centroids.

    Components count as floor(scale * x).  Vectors that are null, have another number of components,
    or hold null or non-finite ones take no part.  The first centroids are the vectors with the
    smallest SHA-256 of ``seed:vec_id``.  Each round assigns all vectors to the nearest centroid
    (ties: smaller number) and moves every centroid to the floored mean of its vectors; one without
    vectors stays.  Repeated rows each count, and so do rows without vec_id, which become first
    centroids only if there are too few others.  Other columns are ignored.  With fewer vectors than
    clusters every vector starts as a centroid; an empty table gives no centroids and no rows.  A
    distance beyond 64 bits is returned as the largest such number.

    Vectors stay in blocks where they were read.  Per round the driver receives one sum for each
    cluster and component, and sends the centroids out.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x")).where(
        F.size("x") == dimensions).where(~F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long"), []
    start = _whole_numbers(pa.array([r.x for r in first]), scale, dimensions).astype(np.int64)
    centroids = Centroids(start, np.zeros(len(first)))
    blocks = usable.mapInArrow(_new_blocks(scale, dimensions), _STORED).withColumn("memory", F.lit(None).cast("binary"))
    for _ in range(rounds):
        blocks = cut_lineage(blocks.mapInArrow(_round_task(centroids, dimensions), _ASSIGNED))
        parts = blocks.select(F.inline("sums")).select("cluster", "size", F.posexplode("total").alias("at", "part"))
        means: dict[int, list[int]] = {}
        for r in parts.groupBy("cluster", "at").agg(F.sum("part").alias("total"), F.sum("size").alias("size")).collect():
            means.setdefault(r.cluster, [0] * dimensions)[r["at"]] = int(r.total) // r["size"]
        centroids = centroids.updated(means)
        blocks = blocks.drop("sums")
    return blocks.mapInArrow(_final_task(centroids, dimensions), "vec_id long, cluster int, distance long"), centroids.values.tolist()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster and squared distance, with the sums of distances and the centroid's digest."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    assigned = cut_lineage(assigned)
    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    whole = min(sum(inertia.values()), int(_LARGEST))
    totals = spark.createDataFrame(
        [(i, min(inertia.get(i, 0), int(_LARGEST)), whole, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
         for i, c in enumerate(centroids)], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
