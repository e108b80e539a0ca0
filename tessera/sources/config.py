"""YAML job configuration, read through Spark so the file may sit on any shared storage."""

from __future__ import annotations

import yaml
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

ROOT_KEY = "sparkJobConfig"
HOST_KEY = "spark.hbase.host"
TABLE_KEY = "spark.hbase.table"


class ConfigError(ValueError):
    pass


def read_job_config(spark: SparkSession, path: str, required: tuple[str, ...] = (HOST_KEY, TABLE_KEY)) -> dict:
    """The ``sparkJobConfig`` mapping of a YAML file; fails on a missing file or key."""
    try:
        docs = [r.value for r in spark.read.text(path, wholetext=True).collect() if r.value.strip()]
    except AnalysisException as e:
        raise ConfigError(f"configuration not found: {path}") from e
    if len(docs) != 1:
        raise ConfigError(f"expected one configuration file at {path}, found {len(docs)}")
    try:
        parsed = yaml.safe_load(docs[0])
    except yaml.YAMLError as e:
        raise ConfigError(f"configuration is not valid YAML: {e}") from e
    if not isinstance(parsed, dict) or not isinstance(parsed.get(ROOT_KEY), dict):
        raise ConfigError(f"configuration lacks the {ROOT_KEY} mapping")
    cfg = parsed[ROOT_KEY]
    missing = [k for k in required if cfg.get(k) in (None, "")]
    if missing:
        raise ConfigError(f"configuration lacks {', '.join(missing)}")
    return cfg


def write_job_config(spark: SparkSession, path: str, settings: dict) -> str:
    """Write a configuration file (space indented) as a one-file text folder."""
    text = yaml.safe_dump({ROOT_KEY: settings}, default_flow_style=False, sort_keys=False)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path
