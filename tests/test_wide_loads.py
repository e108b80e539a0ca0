import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import wide_loads as plans
from tessera.sources.config import ConfigError, write_job_config
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("name", ["cell_key_range", "incremental_cell_load",
                                  "cell_resume_load", "wide_row_count", "cell_newest_versions"])
def test_matches_sql(spark, sf, name):
    got = getattr(plans, name)(spark, sf)
    assert rows_of(got) == sql_rows(duck(sf), getattr(plans, name.upper() + "_SQL"))


def _brute_newest(cells, family=b"emp"):
    newest = {}
    for r in cells:
        if bytes(r.family) != family:
            continue
        k = (bytes(r.rowkey), bytes(r.qualifier))
        if k not in newest or r.ts_ms > newest[k][0]:
            newest[k] = (r.ts_ms, bytes(r.value))
    return newest


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_pivot_and_full_load_brute_force(spark, data_root, where):
    tiny = os.path.join(data_root, where)
    cells = spark.read.parquet(f"{tiny}/university_cells.parquet").collect()
    newest = _brute_newest(cells)
    quals = plans.EMPLOYEE_QUALIFIERS + ["status"]
    expected = {}
    for (key, q), (_, v) in newest.items():
        if q.decode() in quals:
            expected.setdefault(key, {})[q.decode()] = v.decode("utf-8", errors="replace")
    got = {bytes(r.rowkey): r for r in plans.wide_columns_pivot(spark, tiny).collect()}
    assert set(got) == set(expected)
    for key, vals in expected.items():
        assert all(got[key][q] == vals.get(q) for q in quals)
    full = sorted(tuple(v[q] for q in plans.EMPLOYEE_QUALIFIERS) for v in expected.values()
                  if all(q in v for q in plans.EMPLOYEE_QUALIFIERS))
    assert sorted(tuple(r) for r in plans.employee_wide_load(spark, tiny).collect()) == full
    assert sorted(tuple(r) for r in plans.configured_wide_load(spark, tiny).collect()) == full


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_unacknowledged_load_and_rerun(spark, data_root, tmp_path, where):
    tiny = os.path.join(data_root, where)
    cells = spark.read.parquet(f"{tiny}/university_cells.parquet")
    newest = _brute_newest(cells.collect())
    status = {}
    for (key, q), (_, v) in newest.items():
        status.setdefault(key, "0")
        if q == b"status":
            status[key] = v.decode("utf-8", errors="replace")
    job = plans.UnacknowledgedCellLoad(spark, str(tmp_path))
    first = job.run(cells)
    assert {bytes(r.rowkey) for r in first.collect()} == {k for k, s in status.items() if s in ("0", "1")}
    assert job.run(cells).count() == 0
    assert spark.read.parquet(job.status_path).where("status = '2'").count() == first.count()


def test_resume_load_restart_and_rerun(spark, tiny, tmp_path):
    cells = spark.read.parquet(f"{tiny}/university_cells.parquet")
    mid = cells.agg(F.percentile_approx("ts_ms", 0.5)).first()[0]
    job = plans.CellResumeLoad(spark, str(tmp_path))
    assert job.run(cells.where(F.col("ts_ms") <= mid)) == 1
    # a stop after the data write of batch 2 but before its mark: the bounds are logged as begun
    entry = job.log.begin(2, lo=job.log.last_committed()["hi"], hi=cells.agg(F.max("ts_ms")).first()[0])
    job.run(cells)  # redoes batch 2 with its saved bounds
    assert job.run(cells) is None  # nothing new
    expected = sql_rows(duck(tiny), plans.CELL_RESUME_LOAD_SQL)
    assert rows_of(job.target()) == expected
    assert entry["batch"] == 2


def test_config_errors(spark, tiny, tmp_path):
    resolve = plans._table_resolver(spark, tiny)
    with pytest.raises(ConfigError):
        plans.configured_wide_load_from(spark, str(tmp_path / "absent.yml"), resolve, str(tmp_path / "r1"))
    bad = write_job_config(spark, str(tmp_path / "bad.yml"), {"spark.hbase.host": "h"})
    with pytest.raises(ConfigError):
        plans.configured_wide_load_from(spark, bad, resolve, str(tmp_path / "r2"))
    unknown = write_job_config(spark, str(tmp_path / "u.yml"), {"spark.hbase.host": "h", "spark.hbase.table": "x"})
    with pytest.raises(ConfigError):
        plans.configured_wide_load_from(spark, unknown, resolve, str(tmp_path / "r3"))
    assert not os.path.exists(tmp_path / "r3" / "warehouse")
    thr = write_job_config(spark, str(tmp_path / "t.yml"), {"spark.hbase.host": "h", "spark.hbase.table": "university",
                                                           "family": "emp", "threshold": "yesterday"})
    with pytest.raises(ConfigError):
        plans.configured_incremental_load_from(spark, thr, resolve, str(tmp_path / "r4"))


def test_configured_incremental_equals_plain(spark, tiny):
    assert rows_of(plans.configured_incremental_load(spark, tiny)) == rows_of(plans.incremental_cell_load(spark, tiny))


def test_decode_all_rows_matches_sql(spark, tiny):
    assert rows_of(plans.cell_decode(spark, tiny)) == sql_rows(duck(tiny), plans.CELL_DECODE_SQL)
