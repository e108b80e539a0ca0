"""Jobs that find nothing, run again or run with plain settings.  All lines and cells are made up for these tests."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from tessera.plans import address_imports, student_etl, text, wide_loads
from tessera.sources.json_records import parse_objects
from tessera.sources.json_schema import infer_schema
from tessera.sources.sinks import Warehouse, sink_documents

from .conftest import duck, rows_of, sql_rows


def cells(spark, rows):
    return spark.createDataFrame([(k.encode(), b"emp", q.encode(), 5, v.encode(), 4) for k, q, v in rows],
                                 "rowkey binary, family binary, qualifier binary, ts_ms long, value binary, cell_type byte")


def test_publishing_a_part_keeps_the_other_documents(spark, tmp_path):
    uri = str(tmp_path / "docs")
    sink_documents(spark.range(500).withColumn("v", F.lit("old")), uri, "db", "c", "id")
    path = sink_documents(spark.range(5).withColumn("v", F.lit("new")), uri, "db", "c", "id")
    stored = {d["_id"]: d["v"] for d in (json.loads(r.value) for r in spark.read.text(path).collect())}
    assert spark.read.text(path).count() == 500 and [stored[i] for i in (0, 4, 5, 499)] == ["new", "new", "old", "old"]


def test_an_empty_load_returns_its_columns(spark, tmp_path):
    empty = spark.range(0).withColumn("name", F.lit("x"))
    assert Warehouse(spark, str(tmp_path)).append(empty, "t").columns == ["id", "name"]
    table = cells(spark, [("abcd", "name", "x")])
    loaded = wide_loads.incremental_cell_load_into(table, Warehouse(spark, f"{tmp_path}/w"), str(tmp_path), "emp", 10)
    assert loaded.count() == 0 and "colValue" in loaded.columns


def test_a_plain_local_session_can_write(data_root):
    code = ("from tessera.session import build_session; from tessera.plans import text; import sys; "
            "print('rows', text.word_count_whitespace(build_session('local[2]', 2), sys.argv[1]).count())")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code, f"{data_root}/sf0.001"], cwd=root, capture_output=True, text=True)
    assert "rows " in done.stdout, done.stderr[-2000:]


def test_a_line_is_one_object(spark):
    lines = ['{"a": 1}', ' {"a": [1, {"b": 2}]} ', '{"a": 1, "a": 2}', '{"a": 1} trailing', '{"a": 1}{"a": 2}', '{"a": 1}, {"a": 2}',
             '{"a": 1}]', '{"a": 1}] , 5', '{"a": 1', '[1]', '', None, '{"a": "}]"}', '{"a": 1}, "b": 2']
    parsed = parse_objects(spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string"))
    assert {r.i for r in parsed.where("_v IS NOT NULL").select("i").collect()} == {0, 1, 2, 12}
    schema = infer_schema(spark.createDataFrame([('{"a": 1.0, "b": 1, "c": 2}',), ('{"c": 2.5}',)], "line string"))
    assert {f.name: f.dataType.simpleString() for f in schema} == {"a": "double", "b": "bigint", "c": "double"}


def test_what_a_missing_qualifier_does(spark, tmp_path):
    full = [("k1", q, "v") for q in wide_loads.EMPLOYEE_QUALIFIERS]
    table = cells(spark, [*full, ("k2", "name", "n"), ("k3", "status", "1")])
    load = lambda policy, **more: wide_loads.wide_table_load(table, Warehouse(spark, f"{tmp_path}/{policy}/w"), f"{tmp_path}/{policy}",
                                                             on_missing=policy, **more)
    assert load("null", every_row=False).count() == 2
    assert load("drop").count() == 1
    assert {bytes(r.rowkey) for r in spark.read.parquet(f"{tmp_path}/drop/quarantine/employee").collect()} == {b"k2", b"k3"}
    with pytest.raises(ValueError, match="lacks"):
        load("fail")
    assert not (tmp_path / "fail").exists()


def test_a_second_load_appends_and_a_merged_batch_is_quarantined_once(spark, tiny, tmp_path):
    n = wide_loads.employee_wide_load(spark, tiny, str(tmp_path)).count()
    wide_loads.employee_wide_load(spark, tiny, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/warehouse/employee").count() == 2 * n
    job = student_etl.AdmissionMasterMerge(spark, f"{tmp_path}/merge")
    for _ in range(2):
        job.merge(spark.createDataFrame([('{"student_id": 1}',), ("broken",)], "line string"), "b")
    assert spark.read.parquet(f"{tmp_path}/merge/quarantine/admission_json").count() == 1 == job.master().count()


def test_sql_etl_publishes_the_callers_result(spark, tiny, tmp_path):
    found = rows_of(student_etl.student_sql_etl(spark, tiny, document_uri=str(tmp_path)))
    master = student_etl.admission_master_latest(spark, tiny).where("fees_paid > 0").select("student_id", "program")
    exams = student_etl.exam_records_typed(spark, tiny)
    expected = master.join(exams, "student_id").groupBy("program", "subject").agg(F.count("*"), F.count("score"), F.avg("score"))
    assert found == rows_of(expected)
    with pytest.raises(Exception, match="nothing_here"):
        student_etl.student_sql_etl(spark, tiny, result_sql="SELECT * FROM nothing_here", document_uri=f"{tmp_path}/none")
    assert not (tmp_path / "none").exists()


def test_concordance_and_preview(spark, tiny):
    assert rows_of(text.text_concordance(spark, tiny)) == sql_rows(duck(tiny), text.TEXT_CONCORDANCE_SQL)
    preview = wide_loads.cell_preview(spark, tiny).orderBy("pos").collect()
    assert [r.pos for r in preview] == list(range(1, 21)) and preview[0].colFamily == "emp"


def test_loads_without_rows_return_their_columns(spark, tiny, tmp_path):
    for table in ("address", "city", "university_cells"):
        spark.read.parquet(f"{tiny}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/{table}.parquet")
    for job in (wide_loads.cell_resume_load, address_imports.address_incremental_import, address_imports.address_lookback_resume):
        nothing, some = job(spark, str(tmp_path)), job(spark, tiny)
        assert nothing.isEmpty() and nothing.dtypes == some.dtypes


def test_keys_loaded_before_a_stop_get_their_status(spark, tmp_path, monkeypatch):
    job = wide_loads.UnacknowledgedCellLoad(spark, str(tmp_path))
    with monkeypatch.context() as stopped:
        stopped.setattr(job, "_acknowledge", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            job.run(cells(spark, [("k1", "name", "a"), ("k2", "status", "2")]))
    loaded = job.run(cells(spark, [("k1", "name", "a"), ("k2", "status", "2"), ("k3", "status", "1")]))
    assert [bytes(r.rowkey) for r in loaded.collect()] == [b"k3"]
    assert job.run(cells(spark, [("k1", "name", "a")])).isEmpty()
    recorded = spark.read.parquet(job.status_path).collect()
    assert sorted((bytes(r.rowkey), r.status) for r in recorded) == [(b"k1", "2"), (b"k3", "2")]


def test_extracts_merged_week_by_week(spark, tiny, tmp_path):
    address = spark.read.parquet(f"{tiny}/address.parquet")
    weeks = sorted(r[0] for r in address.select("extract_week").distinct().collect())[:5]
    weekly, once = address_imports.AddressMerge(spark, f"{tmp_path}/a"), address_imports.AddressMerge(spark, f"{tmp_path}/b")
    for week in [*weeks, weeks[0], weeks[2]]:  # two extracts arrive again
        weekly.merge(address.where(F.col("extract_week") == week), f"week {week}")
    once.merge(address.where(F.col("extract_week").isin(weeks)), "all")
    assert rows_of(weekly.current()) == rows_of(once.current())


def test_a_look_back_of_hours(spark, tiny, tmp_path):
    """Late by 30 hours: a window of 36 hours catches the row, one of a day does not."""
    row = "1L AS address_id, {} AS extract_week, 'a' AS address, 'd' AS district, 7L AS city_id, 'p' AS postal_code, TIMESTAMP '{}' AS last_update"
    address = spark.sql("SELECT " + row.format(1, "2016-06-03 00:00:00") + " UNION ALL SELECT " + row.format(2, "2016-06-01 18:00:00"))
    city = spark.sql("SELECT 7L AS city_id, 'c' AS city, 1L AS country_id, TIMESTAMP '2016-01-01' AS last_update")
    for hours, n in ((24, 1), (36, 2)):
        job = address_imports.AddressImport(spark, f"{tmp_path}/{hours}", lookback=dt.timedelta(hours=hours))
        job.run(address, city)
        assert job.target().count() == n
