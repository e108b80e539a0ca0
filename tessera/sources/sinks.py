"""Writers, and the warehouse of named tables."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage

LOAD_ID = "load_id"
_NAMES = "table_names"
log = logging.getLogger(__name__)


def sink_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def sink_csv(df: DataFrame, path: str) -> None:
    """CSV with a header and no index column; fields holding commas are quoted."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def sink_key_value_text(df: DataFrame, key: str, value: str, path: str, order_by_key: bool = True) -> None:
    """Tab-separated ``key<TAB>value`` lines; fails if ``path`` exists.  With ``order_by_key`` the
    lines are globally sorted by the key's UTF-8 bytes (a range-partitioned sort, not one task)."""
    out = df
    if order_by_key:
        out = out.orderBy(F.col(key).cast("binary"))
    out.select(F.concat_ws("\t", F.col(key), F.col(value).cast("string")).alias("value")) \
        .write.mode("errorifexists").text(path)


def sink_documents(df: DataFrame, uri: str, database: str, collection: str, key: str,
                   fmt: str = "json", buckets: int = 64) -> str:
    """Publish one document per row, replacing earlier documents with the same key and keeping all others.

    With ``fmt="mongodb"`` (connector on the classpath) rows are upserted by ``key`` as ``_id``.
    The ``json`` fallback keeps the collection as a folder of JSON lines in ``buckets`` partitions
    by a hash of the key.  Only the buckets that hold a published key are rewritten: their stored
    documents without a new version are merged with the new ones.  A collection keeps the number of
    buckets it was created with; choose it so that a bucket fits a task.
    """
    docs = df.withColumn("_id", F.col(key))
    if fmt == "mongodb":
        (docs.write.format("mongodb").mode("append").option("connection.uri", uri)
         .option("database", database).option("collection", collection)
         .option("operationType", "replace").option("idFieldList", "_id").save())
        return f"{uri}/{database}.{collection}"
    path = f"{uri.rstrip('/')}/{database}/{collection}"
    new = docs.select(F.to_json(F.struct("*")).alias("value"), F.col("_id").cast("string").alias("_id"),
                      F.pmod(F.xxhash64(F.col("_id").cast("string")), F.lit(buckets)).cast("int").alias("_bucket"))
    try:
        stored = df.sparkSession.read.schema("value string, _bucket int").text(path)
    except AnalysisException:  # the first publication
        stored = None
    if stored is not None:
        kept = (stored.join(new.select("_bucket").distinct(), "_bucket", "left_semi")
                .withColumn("_id", F.get_json_object("value", "$._id")).join(new.select("_id"), "_id", "left_anti"))
        new = cut_lineage(new.unionByName(kept))
    (new.drop("_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").text(path))
    return path


class Warehouse:
    """Tables that SQL finds by name, stored as Parquet below ``root``.

    They belong to a database of Spark's catalogue: the one given, or one named after ``root``.  A
    catalogue that ends with its session knows them again once the warehouse is opened there.  Appended
    rows carry the id of their load in the partition column ``load_id``, so a run can read back
    what it appended without computing it again.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"warehouse_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def _write(self, writer: DataFrameWriter, table: str) -> None:
        """Write through the catalogue, which creates the table if it is new."""
        self._open(table)
        new = not self.spark.catalog.tableExists(self._name(table))
        writer.format("parquet").option("path", self.path(table)).saveAsTable(self._name(table))
        if new:
            self.spark.createDataFrame([(table,)], "value string").coalesce(1).write.mode("append").text(self.path(_NAMES))

    def _open(self, table: str) -> None:
        """Make a stored table known to the catalogue."""
        if not self.spark.catalog.databaseExists(self.database):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/database'")
        if self.spark.catalog.tableExists(self._name(table)):
            return
        try:
            partitioned = LOAD_ID in self.spark.read.parquet(self.path(table)).columns
        except AnalysisException:  # nothing is stored yet
            return
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name(table)} USING parquet LOCATION '{self.path(table)}'")
        if partitioned:
            self.spark.catalog.recoverPartitions(self._name(table))

    def append(self, df: DataFrame, table: str, load_id: str | None = None) -> DataFrame:
        """Append rows (creating the table if absent); returns the appended rows as stored."""
        load_id = load_id or uuid.uuid4().hex[:16]
        self._write(df.withColumn(LOAD_ID, F.lit(load_id)).write.mode("append").partitionBy(LOAD_ID), table)
        return self.read(table).where(F.col(LOAD_ID) == load_id).drop(LOAD_ID)

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the table's rows and columns."""
        self._write(df.write.mode("overwrite"), table)
        return self.read(table)

    def exists(self, table: str) -> bool:
        self._open(table)
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        self._open(table)
        return self.spark.table(self._name(table))

    def sql(self, statement: str) -> DataFrame:
        """The result of a statement that names the warehouse's tables."""
        try:
            names = self.spark.read.text(self.path(_NAMES)).distinct().collect()
        except AnalysisException:
            names = []
        for r in names:
            self._open(r.value)
        before = self.spark.catalog.currentDatabase()
        try:
            self.spark.catalog.setCurrentDatabase(self.database if names else before)
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(before)


def quarantine(df: DataFrame, root: str, name: str, batch: str | int | None = None) -> str:
    """Write rejected rows (with their reason) to ``<root>/quarantine/<name>``; returns the path.

    With ``batch``, the rows replace those of an earlier run of the same batch.
    """
    path = f"{root.rstrip('/')}/quarantine/{name}"
    if batch is None:
        df.write.mode("append").parquet(path)
    else:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch}")
    return path


def write_report(spark: SparkSession, path: str, name: str, values: dict) -> None:
    """Log a job's side results and keep them as one JSON line at ``path``."""
    text = json.dumps(values, default=float)
    log.info("%s %s", name, text)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
