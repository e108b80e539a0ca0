"""Text analytics over a line table (``path, line_no, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import tokenize_space, tokenize_whitespace


def word_count(lines: DataFrame, tokenizer=tokenize_whitespace, line_col: str = "line") -> DataFrame:
    """``word, cnt`` over every line.  The count is a hash aggregate with a map-side partial
    stage, so a very frequent word costs one row per task in the shuffle, not one per occurrence."""
    return (lines.select(F.explode(tokenizer(F.col(line_col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def word_count_whitespace(lines: DataFrame) -> DataFrame:
    return word_count(lines, tokenize_whitespace)


def word_count_space(lines: DataFrame) -> DataFrame:
    return word_count(lines, tokenize_space)


def line_tokens(lines: DataFrame) -> DataFrame:
    return lines.select("path", "line_no",
                        tokenize_whitespace(F.col("line")).alias("ws_tokens"),
                        tokenize_space(F.col("line")).alias("sp_tokens"))


def filter_contains(lines: DataFrame, needle: str) -> DataFrame:
    """Lines containing ``needle`` as a case-sensitive substring."""
    return lines.where(F.col("line").contains(needle))


def line_stats(lines: DataFrame, needle: str) -> DataFrame:
    """One pass: total lines, matching lines, and the first line (smallest path, then line_no)."""
    first = F.min_by(F.struct("path", "line_no", "line"), F.struct("path", "line_no"))
    return lines.agg(F.count(F.lit(1)).alias("total_lines"),
                     F.count_if(F.col("line").contains(needle)).alias("matching_lines"),
                     first.alias("first"))
