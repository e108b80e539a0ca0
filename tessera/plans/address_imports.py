"""Weekly imports of the relational ``address`` table joined to ``city``: full import,
last-modified incremental import (plain and with a look-back window), the report of versions the
plain import misses, and a merge that keeps one current row per address.

The join to ``city`` is a plain equi-join: ``city`` is a small dimension, and the planner's size
check (file statistics, then runtime sizes under adaptive execution) turns it into a broadcast
join without a hint; if the dimension ever grows past the threshold the same plan shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import drop_delimiters
from tessera.operators.loads import LoadLog, overwrite_partition, read_target
from tessera.session import fresh_run_dir
from tessera.sources.sinks import Warehouse, sink_parquet
from tessera.sources.tables import read_table

INITIAL_LAST_VALUE = dt.datetime(1900, 1, 1)
LOOKBACK = dt.timedelta(days=7)
IMPORT_TYPES = ("address_id bigint, address string, district string, city_id bigint, postal_code string, "
                "alast_update timestamp, cityid bigint, city string, country_id bigint, clast_update timestamp")
IMPORT_COLUMNS = [c.split()[0] for c in IMPORT_TYPES.split(", ")]


def joined_addresses(address: DataFrame, city: DataFrame, clean: bool = True) -> DataFrame:
    """Address rows with their city (inner join: rows without a city are never loaded).  With
    ``clean``, newline, carriage return and \\x01 are removed from the text columns."""
    c = city.select(F.col("city_id").alias("cityid"), "city", "country_id",
                    F.col("last_update").alias("clast_update"))
    j = address.join(c, address.city_id == c.cityid, "inner").select(
        "address_id", "address", "district", "city_id", "postal_code",
        F.col("last_update").alias("alast_update"), "cityid", "city", "country_id", "clast_update",
        "extract_week")
    if clean:
        for col in ("address", "district", "postal_code", "city"):
            j = j.withColumn(col, drop_delimiters(F.col(col)))
    return j


def week_last_values(joined: DataFrame, initial=INITIAL_LAST_VALUE) -> dict[int, dt.datetime]:
    """The last value in force at the start of each week: the greatest ``alast_update`` of all
    earlier weeks' joined rows (or ``initial``).  One small aggregate, one row per week."""
    maxima = sorted((r.extract_week, r.m) for r in
                    joined.groupBy("extract_week").agg(F.max("alast_update").alias("m")).collect())
    out, last = {}, initial
    for week, m in maxima:
        out[week] = last
        if m is not None and m > last:
            last = m
    out[None] = last  # the value saved after the last week
    return out


def _threshold(values: dict) -> F.Column:
    m = F.create_map(*[x for w, v in values.items() if w is not None for x in (F.lit(w), F.lit(v))])
    return F.element_at(m, F.col("extract_week"))


class AddressImport:
    """Last-modified import into ``target``.  A run takes every extract week after the last one
    loaded, in order; each week loads its joined rows with ``alast_update`` above the last value in
    force, and the last value then rises to the week's greatest ``alast_update``.  With
    ``lookback`` the bound is lowered by that period and versions already in the target are
    skipped, which catches rows that arrive late by less than the period.

    A run records its weeks and last values before writing, writes each week into its own
    partition (overwrite), and then commits; a rerun loads nothing new, and a restart after a stop
    redoes the open run's weeks without duplicating rows."""

    def __init__(self, spark: SparkSession, root: str, lookback: dt.timedelta | None = None,
                 target: str = "address_import"):
        self.spark = spark
        self.lookback = lookback
        self.target_path = f"{root}/warehouse/{target}"
        self.log = LoadLog(spark, f"{root}/state/{target}")

    def _loaded(self, exclude_weeks: list[int]) -> DataFrame | None:
        try:
            t = self.spark.read.parquet(self.target_path)
        except AnalysisException:
            return None
        return t.where(~F.col("extract_week").isin(exclude_weeks)).select("address_id", "alast_update")

    def run(self, address: DataFrame, city: DataFrame) -> list[int]:
        pending = self.log.open_batch()
        last = self.log.last_committed()
        if pending is not None:
            weeks, last_value = pending["weeks"], dt.datetime.fromisoformat(pending["start"])
        else:
            done_week = last["last_week"] if last else 0
            last_value = dt.datetime.fromisoformat(last["last_value"]) if last else INITIAL_LAST_VALUE
            weeks = sorted(r.extract_week for r in address.where(F.col("extract_week") > done_week)
                           .select("extract_week").distinct().collect())
            if not weeks:
                return []
        joined = joined_addresses(address.where(F.col("extract_week").isin(weeks)), city)
        values = week_last_values(joined, last_value)
        entry = pending or self.log.begin(self.log.next_batch_no(), weeks=weeks, start=last_value.isoformat(),
                                          last_week=max(weeks), last_value=values[None].isoformat())
        bound = _threshold(values)
        if self.lookback is None:
            rows = joined.where(F.col("alast_update") > bound)
        else:
            rows = joined.where(F.col("alast_update") > bound - F.lit(self.lookback))
            # a version loads once: in the earliest week that passes, and never if already stored
            first = rows.groupBy("address_id", "alast_update").agg(F.min("extract_week").alias("extract_week"))
            rows = rows.join(first, ["address_id", "alast_update", "extract_week"], "left_semi")
            loaded = self._loaded(weeks)
            if loaded is not None:
                rows = rows.join(loaded, ["address_id", "alast_update"], "left_anti")
        overwrite_partition(rows, self.target_path, "extract_week")
        self.log.commit(entry)
        return weeks

    def target(self) -> DataFrame:
        return read_target(self.spark, self.target_path, IMPORT_TYPES)


def _tables(spark, data_dir):
    return read_table(spark, data_dir, "address"), read_table(spark, data_dir, "city")


def address_full_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extract row joined to its city, delimiters dropped, overwriting the warehouse table."""
    address, city = _tables(spark, data_dir)
    wh = Warehouse(spark, f"{fresh_run_dir(spark, 'address_full_import')}/warehouse")
    return wh.overwrite(joined_addresses(address, city).select(*IMPORT_COLUMNS, "extract_week"), "address_full")


def address_incremental_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-modified import of all extract weeks from an empty target; returns the appended rows."""
    job = AddressImport(spark, fresh_run_dir(spark, "address_incremental_import"))
    job.run(*_tables(spark, data_dir))
    return job.target()


def address_lookback_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The import with a seven-day look-back before the saved last value."""
    job = AddressImport(spark, fresh_run_dir(spark, "address_lookback_resume"), lookback=LOOKBACK)
    job.run(*_tables(spark, data_dir))
    return job.target()


def address_missed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """New versions the plain import skips: rows at or below the last value in force at their
    week's start whose version was loaded in no week.  ``mark`` is that last value."""
    address, city = _tables(spark, data_dir)
    joined = joined_addresses(address, city, clean=False).select("address_id", "extract_week", "alast_update")
    values = week_last_values(joined)
    marked = joined.withColumn("mark", _threshold(values))
    loaded = marked.where(F.col("alast_update") > F.col("mark")).select("address_id", "alast_update")
    missed = marked.where(F.col("alast_update") <= F.col("mark")).join(loaded, ["address_id", "alast_update"], "left_anti")
    return missed.select("address_id", "extract_week", F.col("alast_update").alias("last_update"), "mark")


MERGE_COLUMNS = ["address_id", "address", "address2", "district", "city_id", "postal_code", "phone",
                 "last_update", "extract_week"]


class AddressMerge:
    """Keeps one current row per address id: an incoming row replaces the stored one only if its
    ``last_update`` is later, or equal with a later extract week.  Each merge writes a new version
    and records it in the batch log; merging an extract again changes nothing."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.log = LoadLog(spark, f"{root}/state/address_current")

    def merge(self, extract: DataFrame, name: str) -> None:
        rows = extract.select(*MERGE_COLUMNS)
        last = self.log.last_committed()
        if last:
            rows = rows.unionByName(self.spark.read.parquet(last["path"]))
        best = rows.groupBy("address_id").agg(F.max_by(F.struct(*MERGE_COLUMNS[1:]),
                                                       F.struct("last_update", "extract_week")).alias("r"))
        entry = self.log.begin(self.log.next_batch_no(), path="", source=name)
        path = f"{self.root}/current/v{entry['batch']}"
        sink_parquet(best.select("address_id", "r.*"), path)
        self.log.commit({**entry, "path": path})

    def current(self) -> DataFrame:
        return self.spark.read.parquet(self.log.last_committed()["path"])


def address_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracts into the current table (one catch-up merge of all weeks; merging week by
    week gives the same table) and attach city and country (left join)."""
    address, city = _tables(spark, data_dir)
    job = AddressMerge(spark, fresh_run_dir(spark, "address_merge_upsert"))
    job.merge(address, "all extracts")
    return job.current().join(city.select("city_id", "city", "country_id"), "city_id", "left") \
        .select(*MERGE_COLUMNS, "city", "country_id")


# ---- reference SQL (DuckDB) ----------------------------------------------------------------------

def _sql_clean(col: str) -> str:
    return f"regexp_replace({col}, '[' || chr(10) || chr(13) || chr(1) || ']', '', 'g')"


_SQL_JOINED = f"""SELECT a.address_id, {_sql_clean('a.address')} AS address, {_sql_clean('a.district')} AS district,
  a.city_id, {_sql_clean('a.postal_code')} AS postal_code, a.last_update AS alast_update,
  c.city_id AS cityid, {_sql_clean('c.city')} AS city, c.country_id, c.last_update AS clast_update, a.extract_week
FROM address a JOIN city c ON a.city_id = c.city_id"""

_SQL_MARKED = f"""WITH j AS ({_SQL_JOINED}),
wm AS (SELECT extract_week, max(alast_update) AS m FROM j GROUP BY extract_week),
lv AS (SELECT extract_week, coalesce(max(m) OVER (ORDER BY extract_week ROWS BETWEEN UNBOUNDED PRECEDING
         AND 1 PRECEDING), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS mark FROM wm),
mj AS (SELECT j.*, lv.mark FROM j JOIN lv USING (extract_week))"""

_SQL_COLS = ", ".join(IMPORT_COLUMNS)

ADDRESS_FULL_IMPORT_SQL = f"SELECT {_SQL_COLS}, extract_week FROM ({_SQL_JOINED})"

ADDRESS_INCREMENTAL_IMPORT_SQL = f"""{_SQL_MARKED}
SELECT {_SQL_COLS} FROM mj WHERE alast_update > mark"""

ADDRESS_LOOKBACK_RESUME_SQL = f"""{_SQL_MARKED}
SELECT {_SQL_COLS} FROM mj WHERE alast_update > mark - INTERVAL 7 DAY
QUALIFY row_number() OVER (PARTITION BY address_id, alast_update ORDER BY extract_week) = 1"""

ADDRESS_MISSED_ROWS_SQL = f"""{_SQL_MARKED},
loaded AS (SELECT DISTINCT address_id, alast_update FROM mj WHERE alast_update > mark)
SELECT address_id, extract_week, alast_update AS last_update, mark FROM mj
WHERE alast_update <= mark AND (address_id, alast_update) NOT IN (SELECT (address_id, alast_update) FROM loaded)"""

ADDRESS_MERGE_UPSERT_SQL = """
SELECT a.address_id, a.address, a.address2, a.district, a.city_id, a.postal_code, a.phone, a.last_update,
  a.extract_week, c.city, c.country_id
FROM address a LEFT JOIN city c ON a.city_id = c.city_id
QUALIFY row_number() OVER (PARTITION BY a.address_id ORDER BY a.last_update DESC, a.extract_week DESC) = 1
"""
