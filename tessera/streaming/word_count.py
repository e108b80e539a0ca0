"""Word count kept current while text files arrive.

The running counts live in Spark's state store (restored from the checkpoint after a stop).  Each
trigger emits only the words whose count changed (``update`` mode) and writes them, tagged with
the batch id, to the result table; a replayed batch overwrites its own folder, so a restart never
counts a line twice.  The current result is the newest count per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import tokenize_whitespace

LINE_SCHEMA = "path string, line_no bigint, line string"


def start_word_count_stream(spark: SparkSession, source_glob: str, checkpoint: str, result_path: str,
                            files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream over the Parquet line files matching ``source_glob``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(source_glob)
    counts = (lines.select(F.explode(tokenize_whitespace(F.col("line"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(result_path))

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The newest count of every word in the result table; no rows if no word has arrived."""
    deltas = spark.read.schema("word string, cnt long, batch_id long").parquet(result_path)
    return deltas.groupBy("word").agg(F.max_by("cnt", "batch_id").alias("cnt"))

