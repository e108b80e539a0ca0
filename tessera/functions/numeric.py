"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column) -> Column:
    """Round to the nearest integer, halves away from zero, as a long; not clipped."""
    return F.round(x, 0).cast("bigint")


def recode(col: Column, mapping: dict) -> Column:
    """Exact-text recoding; values outside the mapping become null."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(col == F.lit(k), F.lit(v)) if expr is None else expr.when(col == F.lit(k), F.lit(v)))
    return expr


def md5_rank_key(seed_text: Column) -> Column:
    """First 15 hex digits of the MD5 of a text, as a non-negative long (a seeded hash key that
    does not depend on partitioning)."""
    return F.conv(F.substring(F.md5(seed_text), 1, 15), 16, 10).cast("bigint")
