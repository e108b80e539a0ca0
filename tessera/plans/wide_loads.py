"""Loads of the ``university`` wide-column table (given as its cell export) into the warehouse:
full loads of selected columns, threshold and high-water-mark incremental loads, a status-driven
load, and the scans they are built from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.time import parse_cell_time_literal
from tessera.operators import cells as cell_ops
from tessera.operators.loads import LoadLog, overwrite_partition, read_target
from tessera.operators.sql import sql_transform
from tessera.session import cut_lineage, fresh_run_dir
from tessera.sources import cells as scan
from tessera.sources.config import HOST_KEY, TABLE_KEY, ConfigError, read_job_config, write_job_config
from tessera.sources.sinks import Warehouse, quarantine, write_report
from tessera.sources.tables import read_table

log = logging.getLogger(__name__)

SOURCE_TABLE = "university"
FAMILY = "emp"
EMPLOYEE_QUALIFIERS = ["stid", "name", "subject", "grade", "city"]
STATUS_QUALIFIER = "status"
# Threshold of the incremental load, in the cell time text format (UTC).
INCREMENTAL_THRESHOLD = "2016-08-25 14:27:02:001"
# Decoded row-key range of the key-range selection: 'cs00' to 'cs05' read as integers.
KEY_RANGE = (1668493360, 1668493365)
# Students whose row keys start with 'cs' and whose record is not acknowledged, by subject and grade.
OPEN_STUDENTS_SQL = """
SELECT subject, grade, COUNT(*) AS students, COUNT(DISTINCT city) AS cities FROM university
WHERE rowkey >= X'6373' AND rowkey < X'6374' AND status <> '2' GROUP BY subject, grade
"""
CELL_COLUMNS = ("rowkey int, colFamily string, colQualifier string, colDatetime bigint, colDatetimeStr string, "
                "colValue string, colType string")
# Delivery statuses: 0 default, 1 sent, 2 acknowledged.
UNACKNOWLEDGED = ["0", "1"]
ACKNOWLEDGED = "2"


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "university_cells")


def _table_resolver(spark: SparkSession, data_dir: str):
    """Source tables by name: the wide-column table ``university`` is read from its export."""
    def resolve(name: str) -> DataFrame:
        if name != SOURCE_TABLE:
            raise ConfigError(f"unknown source table {name!r}")
        return _cells(spark, data_dir)
    return resolve


# ---- scans -------------------------------------------------------------------------------------

def cell_newest_versions(spark: SparkSession, data_dir: str, family: str = FAMILY) -> DataFrame:
    """The whole family as one record per row key holding the newest version of each cell."""
    return scan.scan_wide_family(_cells(spark, data_dir), family)


def wide_columns_pivot(spark: SparkSession, data_dir: str, family: str = FAMILY,
                       qualifiers: list[str] | None = None) -> DataFrame:
    """Named qualifiers as nullable text columns, one row per row key, row key kept."""
    return scan.scan_wide_columns(_cells(spark, data_dir), family,
                                  qualifiers or EMPLOYEE_QUALIFIERS + [STATUS_QUALIFIER])


def wide_table_sql(spark: SparkSession, data_dir: str, statement: str = OPEN_STUDENTS_SQL) -> DataFrame:
    """The result of any SQL over table ``university``: a row per row key with its newest values as text.
    Conditions on the row key reach the scan, all others see the newest values only."""
    return sql_transform(spark, statement, university=wide_columns_pivot(spark, data_dir))


def wide_row_count(spark: SparkSession, data_dir: str, family: str = FAMILY) -> DataFrame:
    """Wide rows (distinct row keys) and live cells a scan of the family returns."""
    return scan.wide_row_count(_cells(spark, data_dir), family)


def cell_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw cell record decoded into the load schema; short row keys go to quarantine."""
    run = fresh_run_dir(spark, "cell_decode")
    cells = _cells(spark, data_dir)
    quarantine(cell_ops.undecodable(cells), run, "cells")
    return cell_ops.decode_cells(cells)


def _key_prefix_bounds(lo: int, hi: int):
    """Raw-byte bounds equivalent to a non-negative decoded key range, so the range can be
    tested on the stored column (and pushed to the scan) before any decoding."""
    if 0 <= lo <= hi < 2 ** 31 - 1:
        return lo.to_bytes(4, "big"), (hi + 1).to_bytes(4, "big")
    return None


def cell_key_range(spark: SparkSession, data_dir: str, lo: int = KEY_RANGE[0], hi: int = KEY_RANGE[1]) -> DataFrame:
    """Newest emp cells whose decoded row key lies in ``[lo, hi]``."""
    cells = scan.in_family(_cells(spark, data_dir), FAMILY)
    bounds = _key_prefix_bounds(lo, hi)
    if bounds:
        cells = cells.where((F.col("rowkey") >= F.lit(bounds[0])) & (F.col("rowkey") < F.lit(bounds[1])))
    newest = scan.newest_cells(cells)
    return cell_ops.filter_key_range(cell_ops.decode_cells(newest), lo, hi)


# ---- full loads --------------------------------------------------------------------------------

def wide_table_load(cells: DataFrame, warehouse: Warehouse, run_dir: str, family: str = FAMILY,
                    qualifiers: list[str] = EMPLOYEE_QUALIFIERS, target: str = "employee",
                    on_missing: str = "fail", every_row: bool = True) -> DataFrame:
    """Append the newest values of ``qualifiers`` per row key; returns the appended rows.

    ``on_missing`` says what a row key without some of them does: ``drop`` sends it to quarantine
    with the missing names, ``null`` loads it with nulls, ``fail`` ends the job before anything is
    written.  With ``every_row``, row keys that have none of the qualifiers are judged too.
    """
    if on_missing not in ("drop", "null", "fail"):
        raise ValueError(f"on_missing is {on_missing!r}, not drop, null or fail")
    wide = cut_lineage(scan.scan_wide_columns(cells, family, qualifiers, every_row=every_row))
    missing = F.array_compact(F.array(*[F.when(F.col(q).isNull(), F.lit(q)) for q in qualifiers]))
    incomplete = wide.where(F.size(missing) > 0).select("rowkey", missing.alias("missing_qualifiers"))
    if on_missing == "fail" and (first := incomplete.first()):
        raise ValueError(f"row key {bytes(first.rowkey)!r} lacks {', '.join(first.missing_qualifiers)}")
    if on_missing == "drop":
        quarantine(incomplete, run_dir, target)
        wide = wide.where(F.size(missing) == 0)
    return warehouse.append(wide.select(*qualifiers), target)


def wide_load_missing_policy(spark: SparkSession, data_dir: str, on_missing: str = "null",
                             root: str | None = None) -> DataFrame:
    """Full load of every row key with one of the five qualifiers; by default missing ones load as null.
    Loads with the same ``root`` append to the same warehouse."""
    root = root or fresh_run_dir(spark, "wide_load_missing_policy")
    return wide_table_load(_cells(spark, data_dir), Warehouse(spark, f"{root}/warehouse"), root,
                           on_missing=on_missing, every_row=False)


def cell_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` decoded cells by row key and qualifier, with their position."""
    first = cell_ops.decodable(scan.newest_cells(_cells(spark, data_dir), FAMILY)).orderBy("rowkey", "qualifier").limit(n)
    pos = F.row_number().over(Window.orderBy("rowkey", "qualifier"))  # over n rows
    return cell_ops.decode_cells(first.withColumn("pos", pos), "pos")


def employee_wide_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Full load: newest emp values of five qualifiers per row key appended to ``employee``.  Loads
    with the same ``root`` append to the same warehouse."""
    run = root or fresh_run_dir(spark, "employee_wide_load")
    return wide_table_load(_cells(spark, data_dir), Warehouse(spark, f"{run}/warehouse"), run, on_missing="drop")


def configured_wide_load_from(spark: SparkSession, config_path: str, resolve, run_dir: str) -> DataFrame:
    """The full load with its source named by a YAML job configuration.  A missing file or key,
    or an unknown table, fails before anything is written."""
    cfg = read_job_config(spark, config_path)
    cells = resolve(str(cfg[TABLE_KEY]))
    log.info("loading table %s from host %s", cfg[TABLE_KEY], cfg[HOST_KEY])
    return wide_table_load(cells, Warehouse(spark, f"{run_dir}/warehouse"), run_dir, on_missing="drop")


def configured_wide_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load configured by YAML: host and table come from ``sparkJobConfig``."""
    run = fresh_run_dir(spark, "configured_wide_load")
    path = write_job_config(spark, f"{run}/spark_config.yml", {HOST_KEY: "127.0.0.1", TABLE_KEY: SOURCE_TABLE})
    return configured_wide_load_from(spark, path, _table_resolver(spark, data_dir), run)


# ---- incremental loads -------------------------------------------------------------------------

def incremental_cells(cells: DataFrame, family: str, threshold_ms: int) -> DataFrame:
    """Newest cells of a family whose time is at or after the threshold.  A cell's newest version
    passes exactly when some version does, so the time filter runs on the scan, before the
    reduction to newest versions."""
    return scan.newest_cells(cell_ops.filter_since(scan.in_family(cells, family), threshold_ms))


def incremental_cell_load_into(cells: DataFrame, warehouse: Warehouse, run_dir: str, family: str,
                               threshold_ms: int, target: str = "employees") -> DataFrame:
    spark = cells.sparkSession
    rows_read = scan.in_family(cells, family).select("rowkey").distinct().count()
    write_report(spark, f"{run_dir}/reports/incremental_cell_load", "incremental_cell_load", {"wide_rows_read": rows_read})
    newest = cut_lineage(incremental_cells(cells, family, threshold_ms))
    quarantine(cell_ops.undecodable(newest), run_dir, target)
    return warehouse.append(cell_ops.decode_cells(newest), target)


def incremental_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emp cells whose newest version is at or after the threshold, decoded and appended to
    ``employees``.  Keeps no state: a rerun appends the same rows again."""
    run = fresh_run_dir(spark, "incremental_cell_load")
    return incremental_cell_load_into(_cells(spark, data_dir), Warehouse(spark, f"{run}/warehouse"), run,
                                      FAMILY, parse_cell_time_literal(INCREMENTAL_THRESHOLD))


def configured_incremental_load_from(spark: SparkSession, config_path: str, resolve, run_dir: str) -> DataFrame:
    cfg = read_job_config(spark, config_path, (HOST_KEY, TABLE_KEY, "family", "threshold"))
    try:
        threshold = parse_cell_time_literal(str(cfg["threshold"]))
    except ValueError as e:
        raise ConfigError(f"threshold {cfg['threshold']!r} is not 'yyyy-MM-dd HH:mm:ss:SSS'") from e
    cells = resolve(str(cfg[TABLE_KEY]))
    return incremental_cell_load_into(cells, Warehouse(spark, f"{run_dir}/warehouse"), run_dir,
                                      str(cfg["family"]), threshold)


def configured_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental load whose table, family and threshold come from a YAML configuration."""
    run = fresh_run_dir(spark, "configured_incremental_load")
    path = write_job_config(spark, f"{run}/spark_config.yml", {
        HOST_KEY: "127.0.0.1", TABLE_KEY: SOURCE_TABLE, "family": FAMILY, "threshold": INCREMENTAL_THRESHOLD})
    return configured_incremental_load_from(spark, path, _table_resolver(spark, data_dir), run)


class CellResumeLoad:
    """High-water-mark load of cell versions: each run appends versions with
    ``mark < ts_ms <= new_max`` (``new_max`` taken at run start), then saves ``new_max``.
    Safe to rerun, and to restart after a stop between the data write and the mark."""

    def __init__(self, spark: SparkSession, root: str, family: str = FAMILY, target: str = "employees"):
        self.spark = spark
        self.root = root
        self.family = family
        self.target_path = f"{root}/warehouse/{target}"
        self.log = LoadLog(spark, f"{root}/state/{target}")

    def _write_batch(self, cells: DataFrame, entry: dict) -> None:
        versions = (scan.in_family(cells, self.family)
                    .where((F.col("ts_ms") > F.lit(entry["lo"])) & (F.col("ts_ms") <= F.lit(entry["hi"])))
                    .dropDuplicates(["rowkey", "family", "qualifier", "ts_ms"]))
        versions = cut_lineage(versions)
        quarantine(cell_ops.undecodable(versions), self.root, "employees", entry["batch"])
        overwrite_partition(cell_ops.decode_cells(versions).withColumn("batch", F.lit(entry["batch"])),
                            self.target_path, "batch")
        self.log.commit(entry)

    def run(self, cells: DataFrame) -> int | None:
        """Run one load; returns the batch number written, or None when nothing was new."""
        pending = self.log.open_batch()
        if pending is not None:
            self._write_batch(cells, pending)  # redo the interrupted batch with its saved bounds
        last = self.log.last_committed()
        mark = last["hi"] if last else 0
        new_max = scan.in_family(cells, self.family).agg(F.max("ts_ms")).first()[0]
        if new_max is None or new_max <= mark:
            return None
        entry = self.log.begin(self.log.next_batch_no(), lo=mark, hi=new_max)
        self._write_batch(cells, entry)
        return entry["batch"]

    def target(self) -> DataFrame:
        return read_target(self.spark, self.target_path, CELL_COLUMNS)


def cell_resume_load(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Resumable weekly load of emp cell versions; returns the target after the run.  A run with the
    ``root`` of an earlier one resumes from its mark."""
    job = CellResumeLoad(spark, root or fresh_run_dir(spark, "cell_resume_load"))
    job.run(_cells(spark, data_dir))
    return job.target()


class UnacknowledgedCellLoad:
    """Loads row keys whose delivery status is default or sent, skips acknowledged ones and row
    keys already in the target, and records status 2 for every row key in the target.  Keys that an
    earlier run loaded before it was stopped get their status in the next one."""

    def __init__(self, spark: SparkSession, root: str, family: str = FAMILY,
                 qualifiers: list[str] = EMPLOYEE_QUALIFIERS, target: str = "employee_status_load"):
        self.spark = spark
        self.family = family
        self.qualifiers = qualifiers
        self.warehouse = Warehouse(spark, f"{root}/warehouse")
        self.target = target
        self.status_path = f"{root}/warehouse/{target}_status"

    def run(self, cells: DataFrame) -> DataFrame:
        # every row key with a cell in the family has a status ('0' when it has no status cell)
        wide = scan.scan_wide_columns(cells, self.family, self.qualifiers + [STATUS_QUALIFIER], every_row=True)
        rows = wide.select(
            "rowkey", F.coalesce(F.col(STATUS_QUALIFIER), F.lit("0")).alias("status"), *self.qualifiers)
        rows = rows.where(F.col("status").isin(UNACKNOWLEDGED))
        if self.warehouse.exists(self.target):
            rows = rows.join(self.warehouse.read(self.target).select("rowkey"), "rowkey", "left_anti")
        loaded = self.warehouse.append(rows, self.target)
        self._acknowledge()
        return loaded

    def _acknowledge(self) -> None:
        recorded = cut_lineage(read_target(self.spark, self.status_path, "rowkey binary"))
        new = self.warehouse.read(self.target).select("rowkey").join(recorded, "rowkey", "left_anti")
        new.select("rowkey", F.lit(ACKNOWLEDGED).alias("status"),
                   F.current_timestamp().alias("recorded_at")).write.mode("append").parquet(self.status_path)


def unacknowledged_cell_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-driven load on a first run against an empty target; returns the loaded rows."""
    job = UnacknowledgedCellLoad(spark, fresh_run_dir(spark, "unacknowledged_cell_load"))
    return job.run(_cells(spark, data_dir))


# ---- reference SQL (DuckDB) ----------------------------------------------------------------------

def _sql_escape(col: str) -> str:
    """DuckDB expression: bytes 0x20-0x7E except backslash kept, others as \\xHH."""
    code = f"('0x' || substr(hex({col}), 2 * i + 1, 2))::INT"
    return (f"array_to_string(list_transform(range(0, octet_length({col})), lambda i: "
            f"CASE WHEN {code} BETWEEN 32 AND 126 AND {code} <> 92 THEN chr({code}) "
            f"ELSE '\\x' || substr(hex({col}), 2 * i + 1, 2) END), '')")


_SQL_KEY = ("CAST(CASE WHEN ('0x' || substr(hex(rowkey), 1, 8))::BIGINT >= 2147483648 "
            "THEN ('0x' || substr(hex(rowkey), 1, 8))::BIGINT - 4294967296 "
            "ELSE ('0x' || substr(hex(rowkey), 1, 8))::BIGINT END AS INT)")

_SQL_DECODED = f"""{_SQL_KEY} AS rowkey, {_sql_escape('family')} AS colFamily,
  {_sql_escape('qualifier')} AS colQualifier, ts_ms AS colDatetime,
  strftime(make_timestamp(ts_ms * 1000), '%Y-%m-%d %H:%M:%S:%g') AS colDatetimeStr,
  {_sql_escape('value')} AS colValue,
  CASE cell_type WHEN 4 THEN 'Put' WHEN 0 THEN 'Minimum' WHEN 8 THEN 'Delete'
    WHEN 10 THEN 'DeleteFamilyVersion' WHEN 12 THEN 'DeleteColumn' WHEN 14 THEN 'DeleteFamily'
    WHEN -1 THEN 'Maximum' END AS colType"""

_SQL_NEWEST_EMP = """SELECT rowkey, family, qualifier, max(ts_ms) AS ts_ms, arg_max(value, ts_ms) AS value,
  arg_max(cell_type, ts_ms) AS cell_type
FROM university_cells WHERE family = 'emp'::BLOB GROUP BY rowkey, family, qualifier"""

CELL_DECODE_SQL = f"SELECT {_SQL_DECODED} FROM university_cells WHERE octet_length(rowkey) >= 4"

CELL_KEY_RANGE_SQL = f"""SELECT * FROM (SELECT {_SQL_DECODED} FROM ({_SQL_NEWEST_EMP})
  WHERE octet_length(rowkey) >= 4) WHERE rowkey BETWEEN 1668493360 AND 1668493365"""

INCREMENTAL_CELL_LOAD_SQL = f"""SELECT {_SQL_DECODED} FROM ({_SQL_NEWEST_EMP})
  WHERE octet_length(rowkey) >= 4 AND ts_ms >= 1472135222001"""

CELL_RESUME_LOAD_SQL = f"""SELECT {_SQL_DECODED} FROM (SELECT DISTINCT * FROM university_cells
  WHERE family = 'emp'::BLOB) WHERE octet_length(rowkey) >= 4"""

WIDE_ROW_COUNT_SQL = """SELECT count(DISTINCT rowkey) AS row_count,
  count(DISTINCT (rowkey, qualifier)) AS cell_count FROM university_cells WHERE family = 'emp'::BLOB"""

CELL_NEWEST_VERSIONS_SQL = f"""SELECT rowkey, CAST(count(*) AS INT) AS n_cells,
  list_sort(list({{'qualifier': qualifier, 'ts_ms': ts_ms, 'value': value}})) AS cells
FROM ({_SQL_NEWEST_EMP}) GROUP BY rowkey"""
