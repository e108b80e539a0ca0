import os

from tessera.plans import student_etl
from tessera.sources.sinks import Warehouse, sink_documents


def test_documents_rerun_replaces_by_key(spark, tiny, tmp_path):
    rows = student_etl.student_exam_etl(spark, tiny, str(tmp_path / "docs"))
    n = rows.count()
    sink_documents(rows, str(tmp_path / "docs"), student_etl.DOCUMENT_DATABASE, student_etl.DOCUMENT_COLLECTION,
                   "exam_id")
    docs = spark.read.json(os.path.join(tmp_path, "docs", student_etl.DOCUMENT_DATABASE,
                                        student_etl.DOCUMENT_COLLECTION))
    assert docs.count() == n and docs.select("_id").distinct().count() == n


def test_warehouse_append_returns_this_run_and_accumulates(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    first = wh.append(df, "t")
    second = wh.append(df, "t")
    assert first.count() == 2 and second.count() == 2
    assert wh.read("t").count() == 4
