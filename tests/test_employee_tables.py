import os

import pytest

from tessera.plans.employee_tables import EmployeeTable, employee_history, employee_table_refresh, record_history
from tessera.plans.wide_loads import EMPLOYEE_QUALIFIERS
from tests.conftest import rows_of

SPLIT_MS = 1472135222001


def _versions(cells, qualifiers):
    """{row key: {time: {qualifier: text}}} of the emp family."""
    out = {}
    for r in cells.collect():
        q = bytes(r.qualifier).decode("utf-8", "replace")
        if bytes(r.family) == b"emp" and q in qualifiers:
            out.setdefault(bytes(r.rowkey), {}).setdefault(r.ts_ms, {})[q] = bytes(r.value).decode("utf-8", "replace")
    return out


def _history(versions, qualifiers):
    rows = []
    for key, times in versions.items():
        state, order = {}, sorted(times)
        for t, following in zip(order, order[1:] + [None]):
            state.update(times[t])
            rows.append((key, t, following, *[state.get(q) for q in qualifiers]))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_history_and_refreshed_table_match_plain_python(spark, data_root, tmp_path, where):
    data = os.path.join(data_root, where)
    cells = spark.read.parquet(f"{data}/university_cells.parquet")
    qualifiers = EMPLOYEE_QUALIFIERS + ["status"]
    assert rows_of(employee_history(spark, data)) == _history(_versions(cells, qualifiers), qualifiers)

    versions = _versions(cells, EMPLOYEE_QUALIFIERS)
    last = {r[0]: r[3:] for r in sorted(_history(versions, EMPLOYEE_QUALIFIERS), key=lambda r: (r[0], r[1]))}
    expected = sorted(((key, *last[key], 1 if min(times) < SPLIT_MS else 2, 2 if max(times) >= SPLIT_MS else 1)
                       for key, times in versions.items()), key=repr)
    for _ in range(2):  # the second call continues in the same table and finds nothing new
        assert rows_of(employee_table_refresh(spark, data, "pupils", str(tmp_path))) == expected


def test_history_crosses_blocks_of_time(spark):
    rows = [(b"k", b"emp", q, t, v) for q, t, v in ((b"a", 1, b"x"), (b"b", 5, b"y"), (b"a", 25, b"z"), (b"b", 47, b"y"))]
    cells = spark.createDataFrame(rows, "rowkey binary, family binary, qualifier binary, ts_ms long, value binary")
    got = sorted(tuple(r)[1:] for r in record_history(cells, "emp", ["a", "b"], block_ms=10).collect())
    assert got == [(1, 5, "x", None), (5, 25, "x", "y"), (25, 47, "z", "y"), (47, None, "z", "y")]


def test_runs_without_cells_keep_the_table(spark, tmp_path):
    rows = [(b"k", b"emp", b"name", 50, b"Ann")]
    cells = spark.createDataFrame(rows, "rowkey binary, family binary, qualifier binary, ts_ms long, value binary")
    table = EmployeeTable(spark, str(tmp_path), "pupils")
    table.refresh(cells, 10)
    assert table.current().count() == 0
    table.refresh(cells)
    table.refresh(cells)
    table.refresh(cells, 40)
    assert [(r["name"], r.city, r.first_run, r.last_run) for r in table.current().collect()] == [("Ann", None, 2, 2)]
