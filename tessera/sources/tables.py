"""Plain scans of stored data.  Every reader returns a lazy DataFrame, so filters and column
selections applied later reach the file scan (Parquet pushdown, column pruning)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named Parquet table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    reader = spark.read.options(**options)
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the file(s) at ``path``, column ``value``."""
    return spark.read.text(path)


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, line_no, line) of every line of the text files at ``path``.

    Large files are read in blocks by several tasks, so a line's number is its place in its block
    plus the lines of the blocks before it.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("path", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .select("path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return lines.join(blocks, ["path", "block"]).select(
        "path", (F.col("id") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def scan_json(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """JSON lines; with no schema Spark infers one in a distributed pass."""
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(spark: SparkSession, path: str, schema=None, **options) -> DataFrame:
    """CSV with a header row; quoted fields may contain commas and doubled quotes."""
    reader = spark.read.options(**{"header": True, "escape": '"', **options})
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def scan_jdbc_query(spark: SparkSession, url: str, query: str, *, custom_schema: str | None = None,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, num_partitions: int | None = None,
                    properties: dict | None = None) -> DataFrame:
    """Import a database query's result.  With a partition column the import runs as
    ``num_partitions`` parallel range queries instead of one."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) q")
    if custom_schema:
        reader = reader.option("customSchema", custom_schema)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
