import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.plans import address_imports as plans
from tests.conftest import duck, rows_of, sql_rows


@pytest.mark.parametrize("name", ["address_full_import", "address_incremental_import", "address_lookback_resume",
                                  "address_missed_rows", "address_merge_upsert"])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, where):
    d = os.path.join(data_root, where)
    assert rows_of(getattr(plans, name)(spark, d)) == sql_rows(duck(d), getattr(plans, name.upper() + "_SQL"))


@pytest.mark.parametrize("lookback", [None, plans.LOOKBACK])
def test_week_by_week_equals_catch_up_and_reruns_add_nothing(spark, tiny, lookback):
    address = spark.read.parquet(f"{tiny}/address.parquet")
    city = spark.read.parquet(f"{tiny}/city.parquet")
    weekly = plans.AddressImport(spark, tempfile.mkdtemp(), lookback=lookback)
    weeks = sorted(r[0] for r in address.select("extract_week").distinct().collect())[:6]
    address = address.where(F.col("extract_week") <= weeks[-1])
    for w in weeks:
        assert weekly.run(address.where(F.col("extract_week") <= w), city) == [w]
        assert weekly.run(address.where(F.col("extract_week") <= w), city) == []  # rerun: nothing
    once = plans.AddressImport(spark, tempfile.mkdtemp(), lookback=lookback)
    once.run(address, city)
    assert rows_of(weekly.target()) == rows_of(once.target())


def test_restart_after_stop_before_commit(spark, tiny):
    address = spark.read.parquet(f"{tiny}/address.parquet")
    city = spark.read.parquet(f"{tiny}/city.parquet")
    root = tempfile.mkdtemp()
    job = plans.AddressImport(spark, root)
    job.run(address.where("extract_week <= 10"), city)
    entries = job.log.entries()
    # simulate a stop after the data write of the next run: drop its commit entry by replaying
    # the log into a fresh folder without it
    job2 = plans.AddressImport(spark, root)
    job2.run(address, city)
    full = rows_of(job2.target())
    replay = plans.AddressImport(spark, tempfile.mkdtemp())
    replay.run(address.where("extract_week <= 10"), city)
    last = job2.log.entries()[-2]
    replay.log.begin(last["batch"], weeks=last["weeks"], start=last["start"], last_week=last["last_week"],
                     last_value=last["last_value"])
    replay.run(address, city)
    assert rows_of(replay.target()) == full
    assert len(entries) == 2
