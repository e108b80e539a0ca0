"""Streaming jobs run to completion over the files present now (``availableNow``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import fresh_run_dir
from tessera.streaming import word_count as wc


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace word count over the ``text_lines`` files as a stream, resumable from its
    checkpoint; returns the current counts after all present files are processed."""
    run = fresh_run_dir(spark, "word_count_stream")
    q = wc.start_word_count_stream(spark, f"{data_dir.rstrip('/')}/text_lines*.parquet",
                                   f"{run}/checkpoint", f"{run}/counts")
    q.awaitTermination()
    return wc.current_counts(spark, f"{run}/counts")
