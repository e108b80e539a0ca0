"""Loads any sources into named warehouse tables as a job configuration says, and answers SQL over them.

The configuration is a YAML file.  Below ``sparkJobConfig`` it has one entry for each table:

    sources:
      item_master:
        format: json            # parquet, csv or json
        path: /landing/items
        columns: {p_partkey: bigint, p_brand: string}   # optional; otherwise as stored or inferred
        options: {multiLine: true}                      # optional; options of Spark's reader
"""

from __future__ import annotations

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from tessera.session import cut_lineage, shuffles_for
from tessera.sources.config import ConfigError, read_job_config
from tessera.sources.sinks import Warehouse
from tessera.sources.tables import scan_csv, scan_json, scan_parquet

SOURCES_KEY = "sources"
SCANS = {"parquet": scan_parquet, "csv": scan_csv, "json": scan_json}


def configured_source(spark: SparkSession, table: str, source: dict) -> DataFrame:
    """The rows of one configured source, not read yet."""
    if not isinstance(source, dict):
        raise ConfigError(f"source {table} is not a mapping")
    missing = [key for key in ("format", "path") if not source.get(key)]
    if missing:
        raise ConfigError(f"source {table} lacks {', '.join(missing)}")
    if source["format"] not in SCANS:
        raise ConfigError(f"source {table} has the unknown format {source['format']!r}")
    columns = source.get("columns")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in columns.items()) if columns else None
    try:
        return SCANS[source["format"]](spark, source["path"], schema, **(source.get("options") or {}))
    except (AnalysisException, ParseException) as e:
        raise ConfigError(f"source {table} cannot be read: {e}") from e


def load_configured_tables(spark: SparkSession, config_path: str, warehouse: Warehouse) -> list[str]:
    """Replace the rows of every configured table; returns the tables' names.

    All sources are opened first: a missing key or file or an unknown format fails before anything
    is written.
    """
    sources = read_job_config(spark, config_path, (SOURCES_KEY,))[SOURCES_KEY]
    if not isinstance(sources, dict):
        raise ConfigError(f"{SOURCES_KEY} is not a mapping from tables to sources")
    rows = {table: configured_source(spark, table, source) for table, source in sources.items()}
    for table, source in rows.items():
        warehouse.overwrite(source, table)
    return list(rows)


def configured_report(spark: SparkSession, config_path: str, statement: str, root: str,
                      database: str | None = None) -> DataFrame:
    """Load the configured tables into the warehouse at ``root`` and answer ``statement`` over them.

    The answer is computed at once, by more tasks the more rows the tables have.
    """
    warehouse = Warehouse(spark, root, database)
    tables = load_configured_tables(spark, config_path, warehouse)
    with shuffles_for(spark, sum(warehouse.read(table).count() for table in tables)):
        return cut_lineage(warehouse.sql(statement))
