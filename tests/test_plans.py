"""Physical-plan properties: filters reach the scan, small dimensions are broadcast by size, large
groupings aggregate map-side, and no hot path runs Python per row."""

import contextlib
import io

from tessera.ml import features as feat
from tessera.operators.ranking import row_position
from tessera.plans import address_imports, cards, text, wide_loads
from tessera.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cell_time_and_family_filters_reach_the_scan(spark, tiny):
    cells = read_table(spark, tiny, "university_cells")
    plan = _plan(wide_loads.incremental_cells(cells, "emp", 1472135222001))
    assert "GreaterThanOrEqual(ts_ms,1472135222001)" in plan
    assert "EqualTo(family," in plan


def test_key_range_is_tested_on_raw_bytes_at_the_scan(spark, tiny):
    plan = _plan(wide_loads.cell_key_range(spark, tiny))
    assert "GreaterThanOrEqual(rowkey," in plan and "LessThan(rowkey," in plan


def test_newest_cells_aggregate_map_side(spark, tiny):
    plan = _plan(wide_loads.wide_columns_pivot(spark, tiny))
    assert "partial_max_by" in plan  # versions are reduced before the shuffle


def test_city_is_broadcast_by_size(spark, tiny):
    a, c = read_table(spark, tiny, "address"), read_table(spark, tiny, "city")
    assert "BroadcastHashJoin" in _plan(address_imports.joined_addresses(a, c))


def test_no_python_in_text_card_and_cell_plans(spark, tiny):
    for df in (text.word_count_space(spark, tiny), text.line_tokens(spark, tiny), cards.best_card(spark, tiny),
               wide_loads.cell_decode(spark, tiny)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_row_position_has_no_single_partition_window(spark, tiny):
    rows = feat.usable(feat.applicant_features(read_table(spark, tiny, "card_applicants")))
    plan = _plan(row_position(rows.withColumn("_h", rows.row_no * 7 % 13), ["_h", "row_no"], name="pos"))
    assert "SinglePartition" not in plan
