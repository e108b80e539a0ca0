"""Profile of a received CSV file: type, gaps, distinct values, range and top value per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """All fields as text, with the header's names; quoted fields may hold line breaks."""
    return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)


def profile_columns(rows: DataFrame) -> DataFrame:
    """One row per column of text.  Null and empty fields are missing, blank ones are not.

    A column of integers only is ``bigint`` and ordered by number, any other is ``string`` and ordered
    by code point.  Values are counted before columns are summed up, so a frequent value is no burden.
    """
    names = [(i, name) for i, name in enumerate(rows.columns)]
    fields = F.array(*[F.nullif(F.col(f"`{name.replace('`', '``')}`"), F.lit("")) for _, name in names])
    values = (rows.select(F.posexplode(fields).alias("column", "value")).groupBy("column", "value")
              .agg(F.count("*").alias("n"))
              .withColumn("number", F.when(F.col("value").rlike(r"\A[+-]?[0-9]+\z"), F.expr("try_cast(value AS bigint)"))))
    filled = F.col("value").isNotNull()
    aggregates = [F.sum(F.when(filled, F.col("n"))).alias("filled"), F.sum(F.when(~filled, F.col("n"))).alias("missing"),
                  F.count("value").alias("distinct_values"), F.count("number").alias("numbers"),
                  F.max(F.when(filled, F.col("n"))).alias("top_count")]
    for kind, order in (("string", ["value"]), ("bigint", ["number", "value"])):
        place, top = F.when(filled, F.struct(*order)), F.when(filled, F.struct(-F.col("n"), *order))
        aggregates.append(F.struct(F.min_by("value", place).alias("min_value"), F.max_by("value", place).alias("max_value"),
                                   F.min_by("value", top).alias("top_value")).alias(kind))
    found = values.groupBy("column").agg(*aggregates)
    integers = (F.col("numbers") > 0) & (F.col("numbers") == F.col("distinct_values"))
    chosen = F.when(integers, F.col("bigint")).otherwise(F.col("string"))
    columns = rows.sparkSession.createDataFrame(names, "column int, column_name string")
    zero = F.lit(0).cast("long")
    return columns.join(found, "column", "left").select(
        "column_name", (F.col("column") + 1).alias("position"), F.when(integers, "bigint").otherwise("string").alias("type"),
        *[F.coalesce(c, zero).alias(c) for c in ("filled", "missing", "distinct_values")],
        *[chosen[c].alias(c) for c in ("min_value", "max_value", "top_value")], F.coalesce("top_count", zero).alias("top_count"))


def profile_csv(spark: SparkSession, path: str) -> DataFrame:
    """The profile of a CSV file, or of a folder of them, with a header."""
    return profile_columns(read_csv_text(spark, path))
