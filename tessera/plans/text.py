"""Text jobs: word counts, line search and tokenization over the ``text_lines`` table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import text as ops
from tessera.functions.text import tokenize_whitespace
from tessera.session import cut_lineage, fresh_run_dir
from tessera.sources.sinks import sink_key_value_text, write_report
from tessera.sources.tables import read_table, scan_text_lines

SEARCH_NEEDLE = "Spark"
TASK_CHARACTERS = 8_000_000

# Reference SQL (DuckDB).  Whitespace tokens: runs of characters other than space, tab, LF, CR, FF.
WORD_COUNT_WHITESPACE_SQL = r"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

# Single-space tokens: trailing empty tokens dropped; an all-space line gives none.
WORD_COUNT_SPACE_SQL = r"""
WITH t AS (
  SELECT CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines)
SELECT word, count(*) AS cnt FROM (SELECT unnest(toks) AS word FROM t) GROUP BY word
"""

TEXT_LINE_SEARCH_SQL = """
SELECT path, line_no, line FROM text_lines WHERE contains(line, 'Spark')
"""

LINE_TOKENS_SQL = r"""
SELECT path, line_no, regexp_extract_all(line, '[^ \t\n\r\f]+') AS ws_tokens,
       CASE WHEN length(line) > 0 AND length(rtrim(line, ' ')) = 0 THEN []::VARCHAR[]
            ELSE string_split(rtrim(line, ' '), ' ') END AS sp_tokens
FROM text_lines
"""


TEXT_CONCORDANCE_SQL = r"""
SELECT word, path, count(*) AS cnt, list_sort(list(DISTINCT line_no)) AS line_nos
FROM (SELECT path, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, path
"""

TEXT_FILE_KEYWORDS_SQL = r"""
WITH counts AS (
  SELECT path, word, count(*) AS cnt
  FROM (SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines) GROUP BY path, word),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
scored AS (
  SELECT path, word, cnt, files, cnt * ln((SELECT count(DISTINCT path) FROM counts) / files) AS score
  FROM counts JOIN spread USING (word))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY round(score, 9) DESC, encode(word)) AS INT) AS position,
  word, cnt, files, score
FROM scored WHERE score > 0 QUALIFY position <= 10
"""


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "text_lines").select("path", "line_no", "line")


def word_count_whitespace(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Word count by whitespace runs, also written as ``word<TAB>cnt`` lines sorted by the word's
    UTF-8 bytes; the write fails if the output folder exists."""
    out_path = out_path or f"{fresh_run_dir(spark, 'word_count')}/counts"
    counts = cut_lineage(ops.word_count_whitespace(_lines(spark, data_dir)))
    sink_key_value_text(counts, "word", "cnt", out_path)
    return counts


def concordance(lines: DataFrame) -> DataFrame:
    """(word, path, cnt, line_nos) from lines with path and line_no: where every word occurs.

    There are as many tasks as the length of the text asks for, so none has to hold more words when the text grows.
    """
    length = lines.agg(F.sum(F.length("line"))).first()[0] or 0
    tasks = max(lines.sparkSession.sparkContext.defaultParallelism, math.ceil(length / TASK_CHARACTERS))
    words = (lines.repartition(tasks, "path", "line_no")
             .select("path", "line_no", F.explode(tokenize_whitespace(F.col("line"))).alias("word")))
    return words.repartition(tasks, "word", "path").groupBy("word", "path").agg(
        F.count("*").alias("cnt"), F.sort_array(F.collect_set("line_no")).alias("line_nos"))


def text_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """A look-up index of the text files: for every word, its files and line numbers."""
    return concordance(_lines(spark, data_dir))


def text_folder_concordance(spark: SparkSession, folder: str) -> DataFrame:
    """The same index for a folder of text files."""
    return concordance(scan_text_lines(spark, folder))


def file_keywords(lines: DataFrame, most: int = 10) -> DataFrame:
    """(path, position, word, cnt, files, score): the words that best set each file apart.

    A word scores its count in the file times the log of (files with words / files with this word).
    Words of every file score 0 and are left out.  Scores that differ by rounding only are tied; the
    smaller word comes first.
    """
    counts = cut_lineage(lines.select("path", F.explode(tokenize_whitespace(F.col("line"))).alias("word"))
                         .groupBy("path", "word").agg(F.count("*").alias("cnt")))
    n_files = counts.select("path").distinct().count()
    spread = counts.groupBy("word").agg(F.count("*").alias("files")).where(F.col("files") < n_files)
    scored = counts.join(spread, "word").withColumn("score", F.col("cnt") * F.log(F.lit(float(n_files)) / F.col("files")))
    order = Window.partitionBy("path").orderBy(F.round("score", 9).desc(), F.col("word").cast("binary"))
    return (scored.withColumn("position", F.row_number().over(order)).where(F.col("position") <= most)
            .select("path", "position", "word", "cnt", "files", "score"))


def text_file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten words that show at a glance what each text file is about."""
    return file_keywords(_lines(spark, data_dir))


def word_count_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count splitting each line at every single space, the empty token included."""
    return ops.word_count_space(_lines(spark, data_dir))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both tokenizations of every line, tokens in line order."""
    return ops.line_tokens(_lines(spark, data_dir))


def text_line_search(spark: SparkSession, data_dir: str, needle: str = SEARCH_NEEDLE) -> DataFrame:
    """Lines containing ``needle``; the line count, match count and first line are logged and
    written as a one-row summary next to the run's other outputs."""
    lines = _lines(spark, data_dir)
    stats = ops.line_stats(lines, needle).first()
    summary = {"total_lines": stats["total_lines"], "matching_lines": stats["matching_lines"],
               "first_line": stats["first"].asDict() if stats["first"] else None}
    write_report(spark, f"{fresh_run_dir(spark, 'text_line_search')}/summary", "text_line_search", summary)
    return ops.filter_contains(lines, needle)
