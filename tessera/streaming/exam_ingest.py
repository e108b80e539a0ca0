"""Exam results ingested as JSON-lines files arrive.

Each trigger parses its lines with the declared record spec, writes valid records and invalid
lines into partitions named after the batch id (a replayed batch overwrites its own partition, so
a restart from the checkpoint neither loses nor duplicates rows), and the target is read as the
newest record per exam id over all batches: an upsert by key, merged on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.loads import overwrite_partition
from tessera.sources.json_records import EXAM, invalid_lines, newest_per_key, newest_valid

LINE_SCHEMA = "line string"


def start_exam_ingest(spark: SparkSession, source_glob: str, checkpoint: str, target: str,
                      quarantine_path: str, files_per_trigger: int | None = None, available_now: bool = True):
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(source_glob)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # the deciding line is kept: records of later batches are compared on it too
        newest = newest_valid(batch, EXAM, keep_line=True)
        overwrite_partition(newest.withColumn("batch_id", F.lit(batch_id)), target, "batch_id")
        overwrite_partition(invalid_lines(batch, EXAM).withColumn("batch_id", F.lit(batch_id)),
                            quarantine_path, "batch_id")

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_exams(spark: SparkSession, target: str) -> DataFrame:
    """The target as of now: per exam id the record with the latest ``taken_at`` (null earliest;
    ties to the greater line) over all ingested batches; no rows if no valid line has arrived."""
    columns = newest_valid(spark.createDataFrame([], LINE_SCHEMA), EXAM, keep_line=True).schema
    return newest_per_key(spark.read.schema(columns).parquet(target), EXAM)
