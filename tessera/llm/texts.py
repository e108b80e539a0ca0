"""Documents as the byte texts that the corpus operators send to Python."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_BATCH = "1000"


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers live on from task to task and from stage to stage, and what they keep counts
    towards the executor's limit.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def byte_texts(documents: DataFrame, *more: Column) -> DataFrame:
    """(doc_id, bytes) of every document, and more columns.

    Sets the session to 1000 rows per Arrow batch: texts are long, and tasks hold a few copies of a
    batch on both sides.
    """
    documents.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("bytes"), *more)
