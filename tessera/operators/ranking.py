"""Row positions without a single-partition window.

Spark rows have no order, and ``row_number()`` over an unpartitioned window moves every row into
one task.  ``row_position`` range-partitions the rows by the ordering key and sorts each partition.
``monotonically_increasing_id`` then holds a row's place in its partition, and the row counts of the
earlier partitions, one row each, give the rest.  Positions are exact and depend only on the key,
never on the input's partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def row_position(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None,
                 name: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row ordered by ``order_cols`` (which must make
    rows unique within a group), restarting for each combination of ``group_cols`` (meant for
    groups of small cardinality such as fold or resample numbers)."""
    groups = list(group_cols or [])
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = groups + list(order_cols)
    placed = cut_lineage(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                         .withColumn("_part", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id()))
    sizes = placed.groupBy("_part", *groups).agg(F.count("*").alias("_n"), F.min("_id").alias("_first"))
    places = sorted(sizes.collect(), key=lambda r: r["_part"])  # one row per partition and group
    earlier, offsets = {}, []
    for r in places:
        group = tuple(r[g] for g in groups)
        offsets.append((r["_part"], *group, earlier.get(group, 0) - r["_first"] + 1))
        earlier[group] = earlier.get(group, 0) + r["_n"]
    types = ", ".join(["_p int", *(f"_g{i} {df.schema[g].dataType.simpleString()}" for i, g in enumerate(groups)), "_offset long"])
    offsets = df.sparkSession.createDataFrame(offsets, types)
    same = F.col("_part") == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return placed.join(offsets, same).select(*df.columns, (F.col("_id") + F.col("_offset")).cast("bigint").alias(name))
