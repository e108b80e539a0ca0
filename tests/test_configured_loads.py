import pytest

from tessera import session
from tessera.plans import configured_loads
from tessera.plans.configured_loads import configured_report, load_configured_tables
from tessera.plans.wide_loads import employee_wide_load
from tessera.sources.config import ConfigError, write_job_config
from tessera.sources.sinks import Warehouse
from tests.conftest import rows_of

ODD = [(1, 'a "b", c'), (2, None), (3, ""), (None, " x\ny ")]


def test_one_job_loads_parquet_csv_and_json(spark, tmp_path):
    rows = spark.createDataFrame(ODD, "k int, v string")
    rows.write.parquet(f"{tmp_path}/parquet")
    rows.write.json(f"{tmp_path}/json")
    rows.coalesce(1).write.options(header=True, escape='"', nullValue="-", ignoreLeadingWhiteSpace=False,
                                   ignoreTrailingWhiteSpace=False).csv(f"{tmp_path}/csv")
    columns = {"k": "int", "v": "string"}
    sources = {kind: {"format": kind, "path": f"{tmp_path}/{kind}", "columns": columns} for kind in ("parquet", "json", "csv")}
    sources["csv"]["options"] = {"multiLine": True, "nullValue": "-"}
    config = write_job_config(spark, f"{tmp_path}/job.yml", {"sources": {f"from_{k}": s for k, s in sources.items()}})
    statement = "SELECT * FROM from_parquet UNION ALL SELECT * FROM from_json UNION ALL SELECT * FROM from_csv"
    for _ in range(2):  # a second load replaces the rows
        assert rows_of(configured_report(spark, config, statement, f"{tmp_path}/w")) == sorted(ODD * 3, key=repr)


def test_a_report_over_more_rows_has_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(50).write.parquet(f"{tmp_path}/a")
    config = write_job_config(spark, f"{tmp_path}/job.yml", {"sources": {"a": {"format": "parquet", "path": f"{tmp_path}/a"}}})
    before, seen = spark.conf.get("spark.sql.shuffle.partitions"), []

    def store(df):
        seen.append(spark.conf.get("spark.sql.shuffle.partitions"))
        return session.cut_lineage(df)

    monkeypatch.setattr(session, "SHUFFLE_ROWS", 5)
    monkeypatch.setattr(configured_loads, "cut_lineage", store)
    found = configured_report(spark, config, "SELECT id % 2 AS odd, count(*) AS n FROM a GROUP BY 1", f"{tmp_path}/w")
    assert rows_of(found) == [(0, 25), (1, 25)]
    assert seen == ["10"] and spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("change", [{"path": None}, {"format": "xml"}, {"path": "/no/such/file"}, {"columns": {"k": "no type"}}])
def test_a_faulty_source_fails_before_anything_is_written(spark, tmp_path, change):
    spark.range(3).write.parquet(f"{tmp_path}/a")
    good = {"format": "parquet", "path": f"{tmp_path}/a"}
    config = write_job_config(spark, f"{tmp_path}/job.yml", {"sources": {"a": good, "b": {**good, **change}}})
    with pytest.raises(ConfigError, match="b"):
        load_configured_tables(spark, config, Warehouse(spark, f"{tmp_path}/w"))
    assert not Warehouse(spark, f"{tmp_path}/w").exists("a")


def test_sql_finds_loaded_tables_by_name(spark, tiny, tmp_path):
    loaded = employee_wide_load(spark, tiny, str(tmp_path))
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    found = warehouse.sql("SELECT name FROM employee")
    assert rows_of(found) == rows_of(loaded.select("name"))
    spark.catalog.setCurrentDatabase(warehouse.database)
    assert spark.sql("SELECT name FROM employee").count() == loaded.count()
    spark.catalog.setCurrentDatabase("default")
    # Another catalogue that has never seen the tables: here the database is dropped, the files stay.
    spark.sql(f"DROP DATABASE `{warehouse.database}` CASCADE")
    again = Warehouse(spark, f"{tmp_path}/warehouse")
    assert again.sql("SELECT name FROM employee").count() == loaded.count()
    assert employee_wide_load(spark, tiny, str(tmp_path)).count() == loaded.count()
    assert again.sql("SELECT name FROM employee").count() == 2 * loaded.count()
