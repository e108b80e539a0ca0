import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import tokenize_space, tokenize_whitespace
from tessera.plans import streams
from tessera.plans import text as plans
from tessera.streaming import word_count as wc
from tessera.plans.text import text_folder_concordance
from tests.conftest import duck, rows_of, sql_rows

# Hand-built lines covering doubled, leading and trailing spaces, tabs, vertical tabs and form feeds.
EDGE_LINES = [("a  b ", ["a", "b"], ["a", "", "b"]),
              (" a", ["a"], ["", "a"]),
              ("", [], [""]),
              ("   ", [], []),
              ("a\tb", ["a", "b"], ["a\tb"]),
              ("a\x0bb\x0cc", ["a\x0bb", "c"], ["a\x0bb\x0cc"]),
              ("The the THE\r", ["The", "the", "THE"], ["The", "the", "THE\r"])]


def test_tokenizer_edge_cases(spark):
    df = spark.createDataFrame([(x,) for x, _, _ in EDGE_LINES], "line string")
    got = df.select("line", tokenize_whitespace(F.col("line")).alias("ws"),
                    tokenize_space(F.col("line")).alias("sp")).collect()
    by_line = {r.line: (r.ws, r.sp) for r in got}
    for line, ws, sp in EDGE_LINES:
        assert by_line[line] == (ws, sp), repr(line)


@pytest.mark.parametrize("name", ["word_count_space", "line_tokens", "text_line_search"])
def test_text_queries_match_sql(spark, sf, name):
    sql = getattr(plans, name.upper() + "_SQL")
    assert rows_of(getattr(plans, name)(spark, sf)) == sql_rows(duck(sf), sql)


def test_word_count_whitespace_written_sorted(spark, sf):
    out = os.path.join(tempfile.mkdtemp(), "wc")
    got = plans.word_count_whitespace(spark, sf, out)
    assert rows_of(got) == sql_rows(duck(sf), plans.WORD_COUNT_WHITESPACE_SQL)
    lines = []
    for f in sorted(os.listdir(out)):
        if f.startswith("part-"):
            with open(os.path.join(out, f), encoding="utf-8") as fh:
                lines.extend(fh.read().split("\n")[:-1])
    words = [ln.rsplit("\t", 1)[0].encode() for ln in lines]
    assert words == sorted(words)
    with pytest.raises(Exception):
        plans.word_count_whitespace(spark, sf, out)


def test_word_count_stream_restart(spark, tiny):
    src = tempfile.mkdtemp()
    lines = spark.read.parquet(f"{tiny}/text_lines.parquet")
    parts = lines.repartition(4, "path").write.mode("overwrite").parquet(f"{src}/in")
    files = sorted(f for f in os.listdir(f"{src}/in") if f.endswith(".parquet"))
    staged = os.path.join(src, "arrive")
    os.makedirs(staged)
    ck, res = os.path.join(src, "ck"), os.path.join(src, "res")
    # two files arrive, the stream runs and stops; then the rest arrive and it resumes
    for f in files[:2]:
        os.link(os.path.join(src, "in", f), os.path.join(staged, f))
    wc.start_word_count_stream(spark, staged, ck, res, files_per_trigger=1).awaitTermination()
    wc.start_word_count_stream(spark, staged, ck, res).awaitTermination()  # rerun: nothing new
    for f in files[2:]:
        os.link(os.path.join(src, "in", f), os.path.join(staged, f))
    wc.start_word_count_stream(spark, staged, ck, res, files_per_trigger=1).awaitTermination()
    expected = sql_rows(duck(tiny), plans.WORD_COUNT_WHITESPACE_SQL)
    assert rows_of(wc.current_counts(spark, res)) == expected
    assert rows_of(streams.word_count_stream(spark, tiny)) == expected


def test_concordance_of_a_folder_numbers_lines_across_blocks(spark, tmp_path):
    (tmp_path / "a.txt").write_text("".join(f"w{i % 7} x\n" for i in range(500)))
    (tmp_path / "b.txt").write_text("x\n\nx x\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        got = {(r.word, r.path[-5:]): (r.cnt, r.line_nos) for r in text_folder_concordance(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got[("x", "b.txt")] == (3, [1, 3])
    assert got[("x", "a.txt")] == (500, list(range(1, 501)))
    assert got[("w3", "a.txt")][1] == list(range(4, 501, 7))


def test_concordance_of_more_text_has_more_tasks(spark, monkeypatch):
    lines = spark.range(900).select(F.concat(F.lit("file"), F.col("id") % 2).alias("path"), F.col("id").alias("line_no"),
                                    F.concat(F.lit("x x w"), "id").alias("line"))
    monkeypatch.setattr(plans, "TASK_CHARACTERS", 200)
    found = plans.concordance(lines).withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in found}) > 20
    assert [(r.cnt, len(r.line_nos)) for r in found if r.word == "x"] == [(900, 450)] * 2 and len(found) == 902


def test_word_count_stream_without_words(spark, tmp_path):
    spark.createDataFrame([("a.txt", 1, " "), ("a.txt", 2, "")], "path string, line_no long, line string") \
        .write.parquet(f"{tmp_path}/in/lines.parquet")
    wc.start_word_count_stream(spark, f"{tmp_path}/in/*.parquet", f"{tmp_path}/checkpoint", f"{tmp_path}/counts").awaitTermination()
    assert wc.current_counts(spark, f"{tmp_path}/counts").count() == 0
