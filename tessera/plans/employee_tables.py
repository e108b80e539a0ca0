"""Student tables from the wide-column export: a table that runs keep current, and the history of
every student's record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.binary import utf8_text
from tessera.functions.time import parse_cell_time_literal
from tessera.operators.loads import LoadLog
from tessera.plans.wide_loads import EMPLOYEE_QUALIFIERS, FAMILY, INCREMENTAL_THRESHOLD, STATUS_QUALIFIER
from tessera.session import fresh_run_dir
from tessera.sources.cells import in_family, scan_wide_columns
from tessera.sources.sinks import sink_parquet
from tessera.sources.tables import read_table

DAY_MS = 86_400_000


def _of_qualifiers(cells: DataFrame, family: str, qualifiers: list[str]) -> DataFrame:
    return in_family(cells, family).where(F.col("qualifier").isin([F.lit(q.encode()) for q in qualifiers]))


class EmployeeTable:
    """A named warehouse table with the newest values of every row key, kept current by numbered runs.

    A run merges the cell versions that no earlier run covered into a new version of the table and
    then records it in the batch log, so a rerun, or a restart after a stop, changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str, table: str, family: str = FAMILY,
                 qualifiers: list[str] = EMPLOYEE_QUALIFIERS):
        self.spark, self.family, self.qualifiers = spark, family, qualifiers
        self.path = f"{root}/warehouse/{table}"
        self.log = LoadLog(spark, f"{root}/state/{table}")

    def current(self) -> DataFrame:
        """The table after the last complete run, without rows before the first."""
        last = self.log.last_committed()
        if last and last["path"]:
            return self.spark.read.parquet(last["path"])
        texts = "".join(f"{q} string, " for q in self.qualifiers)
        return self.spark.createDataFrame([], f"rowkey binary, {texts}first_run int, last_run int")

    def _merged(self, versions: DataFrame, run: int) -> DataFrame:
        new = scan_wide_columns(versions, self.family, self.qualifiers).withColumn("run", F.lit(run))
        both = self.current().alias("old").join(new.alias("new"), "rowkey", "full")
        return both.select("rowkey", *[F.coalesce(f"new.{q}", f"old.{q}").alias(q) for q in self.qualifiers],
                           F.coalesce("first_run", "run").alias("first_run"), F.coalesce("run", "last_run").alias("last_run"))

    def refresh(self, cells: DataFrame, until_ms: int | None = None) -> None:
        """Take the versions before ``until_ms``, or all, that are at or after the last run's end."""
        last = self.log.last_committed() or {"batch": 0, "path": None, "until": None}
        versions = _of_qualifiers(cells, self.family, self.qualifiers)
        if last["until"] is not None:
            versions = versions.where(F.col("ts_ms") >= last["until"])
        if until_ms is not None:
            versions = versions.where(F.col("ts_ms") < until_ms)
        newest = versions.agg(F.max("ts_ms")).first()[0]
        until = until_ms if until_ms is not None or newest is None else newest + 1
        if until is None or (last["until"] is not None and until <= last["until"]):
            return
        run = last["batch"] + 1
        entry = self.log.begin(run, until=until, path=last["path"] if newest is None else f"{self.path}/v{run}")
        if newest is not None:
            sink_parquet(self._merged(versions, run), entry["path"])
        self.log.commit(entry)


def employee_table_refresh(spark: SparkSession, data_dir: str, table: str = "students",
                           root: str | None = None) -> DataFrame:
    """A full load of the older cells, then a load of the newer ones merged into the same table.  A
    later call with the same ``root`` and ``table`` continues in that table."""
    job = EmployeeTable(spark, root or fresh_run_dir(spark, "employee_table_refresh"), table)
    cells = read_table(spark, data_dir, "university_cells")
    job.refresh(cells, parse_cell_time_literal(INCREMENTAL_THRESHOLD))
    job.refresh(cells)
    return job.current()


def record_history(cells: DataFrame, family: str, qualifiers: list[str], block_ms: int = DAY_MS) -> DataFrame:
    """One row per row key and change time: valid_from, valid_to and the values that held in between.

    Windows fill in values within blocks of time.  One row per block then carries the last values
    and the next change across blocks, so a row key with very many versions is spread over tasks.
    """
    changes = (_of_qualifiers(cells, family, qualifiers).groupBy("rowkey", F.col("ts_ms").alias("valid_from"))
               .agg(*[F.max(F.when(F.col("qualifier") == F.lit(q.encode()), F.col("value"))).alias(q) for q in qualifiers])
               .withColumn("block", F.floor(F.col("valid_from") / block_ms)))
    within = Window.partitionBy("rowkey", "block").orderBy("valid_from")
    so_far = within.rowsBetween(Window.unboundedPreceding, 0)
    filled = changes.select("rowkey", "block", "valid_from", F.lead("valid_from").over(within).alias("next"),
                            *[F.last(q, ignorenulls=True).over(so_far).alias(q) for q in qualifiers])
    blocks = changes.groupBy("rowkey", "block").agg(
        F.min("valid_from").alias("start"),
        *[F.max_by(q, F.when(F.col(q).isNotNull(), F.col("valid_from"))).alias(q) for q in qualifiers])
    across = Window.partitionBy("rowkey").orderBy("block")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("rowkey", "block", F.lead("start").over(across).alias("next_start"),
                            *[F.last(q, ignorenulls=True).over(before).alias(f"before_{q}") for q in qualifiers])
    return filled.join(carried, ["rowkey", "block"]).select(
        "rowkey", "valid_from", F.coalesce("next", "next_start").alias("valid_to"),
        *[utf8_text(F.coalesce(q, f"before_{q}")).alias(q) for q in qualifiers])


def employee_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student's record as it stood over time, with the period in which each state held."""
    return record_history(read_table(spark, data_dir, "university_cells"), FAMILY,
                          EMPLOYEE_QUALIFIERS + [STATUS_QUALIFIER])
