import os
import tempfile

import pytest

from tessera.plans import student_etl as plans
from tessera.sources.json_schema import infer_schema, schema_rows
from tessera.streaming import exam_ingest
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("name", ["admission_master_latest", "exam_records_typed", "json_line_validation",
                                  "student_exam_etl"])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, where):
    d = os.path.join(data_root, where)
    got = getattr(plans, name)(spark, d)
    assert rows_of(got) == sql_rows(duck(d), getattr(plans, name.upper() + "_SQL"))


def test_merge_equals_latest_whatever_the_batching(spark, data_root):
    d = os.path.join(data_root, "odd")
    expected = rows_of(plans.admission_master_latest(spark, d))
    assert rows_of(plans.admission_master_merge(spark, d, batches=1)) == expected
    assert rows_of(plans.admission_master_merge(spark, d, batches=4)) == expected
    job = plans.AdmissionMasterMerge(spark, tempfile.mkdtemp())
    lines = spark.read.parquet(f"{d}/admission_json.parquet")
    job.merge(lines, "all")
    job.merge(lines, "all again")  # rerun of a batch changes nothing
    assert rows_of(job.master()) == expected


def test_exam_stream_restart(spark, data_root):
    d = os.path.join(data_root, "odd")
    root = tempfile.mkdtemp()
    spark.read.parquet(f"{d}/exam_json.parquet").repartition(3).write.parquet(f"{root}/in")
    files = sorted(f for f in os.listdir(f"{root}/in") if f.endswith(".parquet"))
    os.makedirs(f"{root}/arrive")
    args = (f"{root}/arrive", f"{root}/ck", f"{root}/target", f"{root}/quarantine")
    os.link(f"{root}/in/{files[0]}", f"{root}/arrive/{files[0]}")
    exam_ingest.start_exam_ingest(spark, *args).awaitTermination()
    for f in files[1:]:
        os.link(f"{root}/in/{f}", f"{root}/arrive/{f}")
    exam_ingest.start_exam_ingest(spark, *args, files_per_trigger=1).awaitTermination()
    exam_ingest.start_exam_ingest(spark, *args).awaitTermination()
    got = exam_ingest.current_exams(spark, f"{root}/target")
    assert rows_of(got) == sql_rows(duck(d), plans.EXAM_RECORDS_TYPED_SQL)
    bad = spark.read.parquet(f"{root}/quarantine").count()
    assert bad == sum(1 for r in sql_rows(duck(d), plans.JSON_LINE_VALIDATION_SQL) if r[0] == "exam_json")


def test_schema_inference_rules(spark):
    # Made-up JSON lines covering each merge rule.
    lines = ['{"a": 1, "b": 1, "c": true, "d": null, "e": [], "f": {"y": 1}, "g": [1]}',
             '{"a": 2, "b": 1.5, "c": 1, "d": null, "e": [], "f": {"x": "s", "y": 2.5}, "g": [1.5], "Z": "t"}',
             '{"a": 3, "b": "x"', '', '[1, 2]']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = dict(schema_rows(infer_schema(df)))
    assert got == {"Z": "string", "a": "bigint", "b": "double", "c": "string", "d": "string",
                   "e": "array<string>", "f": "struct<x:string,y:double>", "g": "array<double>"}


def test_schema_inference_on_admissions(spark, data_root):
    got = dict(rows_of(plans.admission_schema_inference(spark, os.path.join(data_root, "sf0.01"))))
    assert got["student_id"] == "string"  # sometimes a string in the file
    assert got["contact"] == "struct<email:string,phone:string>"
    assert got["subjects"] == "array<string>"


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_schema_inference_agrees_with_spark_json_reader(spark, data_root, tmp_path, where):
    d = os.path.join(data_root, where)
    lines = spark.read.parquet(f"{d}/admission_json.parquet")
    lines.write.text(str(tmp_path / "lines"))
    inferred = spark.read.json(str(tmp_path / "lines"))
    want = {f.name: f.dataType.simpleString() for f in inferred.schema.fields if f.name != "_corrupt_record"}
    got = dict(r for r in (tuple(x) for x in plans.admission_schema_inference(spark, d).collect()))
    assert got == want


def test_exam_ingest_without_valid_lines(spark, tmp_path):
    """The lines are made up for this test."""
    spark.createDataFrame([("not json",), ('{"exam_id": null}',)], "line string").write.parquet(f"{tmp_path}/in/exams.parquet")
    args = (f"{tmp_path}/in/*.parquet", f"{tmp_path}/checkpoint", f"{tmp_path}/target", f"{tmp_path}/quarantine")
    exam_ingest.start_exam_ingest(spark, *args).awaitTermination()
    got = exam_ingest.current_exams(spark, f"{tmp_path}/target")
    assert got.count() == 0 and {"exam_id", "student_id", "taken_at"} <= set(got.columns)
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 2


def test_inferred_types_are_valid_definitions(spark):
    """The names are made up for this test."""
    lines = ['{"o": {"x y": 1, "a`b": {"OBJECT<": true}, "1st": [{"z": 1}, {"z": 1.5, "y-": null}]}, "e": {}}', '{"o": null}']
    got = dict(schema_rows(infer_schema(spark.createDataFrame([(x,) for x in lines], "line string"))))
    assert got == {"o": "struct<`1st`:array<struct<`y-`:string,z:double>>,`a``b`:struct<`OBJECT<`:boolean>,`x y`:bigint>",
                   "e": "struct<>"}
    assert spark.createDataFrame([], f"o {got['o']}").schema["o"].dataType["x y"].dataType.simpleString() == "bigint"
    nothing = infer_schema(spark.createDataFrame([("no json",), ("",)], "line string"))
    assert nothing.fields == []
