import os

import pytest

from tessera.plans import baskets, text, wide_loads
from tests.conftest import duck, rows_of, sql_rows


def test_market_basket_rules_match_sql(spark, data_root):
    for where in ("sf0.01", "odd"):
        folder = os.path.join(data_root, where)
        con = duck(folder)
        con.execute(f"CREATE VIEW lineitem AS SELECT * FROM '{folder}/lineitem.parquet'")
        expected = sql_rows(con, baskets.MARKET_BASKET_RULES_SQL)
        assert rows_of(baskets.market_basket_rules(spark, folder)) == expected


def test_rules_of_small_baskets(spark):
    items = spark.createDataFrame([(1, 7), (1, 7), (1, 8), (2, 7), (2, 8), (3, 7), (None, 8), (4, None)], "basket int, item int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in baskets.basket_rules(items).collect()}
    assert got == {(7, 8): (2, 2 / 3, 2 / 3, 1.0), (8, 7): (2, 2 / 3, 1.0, 1.0)}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_file_keywords_match_sql(spark, data_root, where):
    folder = os.path.join(data_root, where)
    assert rows_of(text.text_file_keywords(spark, folder)) == sql_rows(duck(folder), text.TEXT_FILE_KEYWORDS_SQL)


def test_sql_on_the_wide_table(spark, tiny):
    wide = [r.asDict() for r in wide_loads.wide_columns_pivot(spark, tiny).collect()]
    groups = {}
    for r in wide:
        if bytes(r["rowkey"]).startswith(b"cs") and r["status"] not in (None, "2"):
            groups.setdefault((r["subject"], r["grade"]), []).append(r["city"])
    expected = {(*k, len(v), len({c for c in v if c is not None})) for k, v in groups.items()}
    assert {tuple(r) for r in wide_loads.wide_table_sql(spark, tiny).collect()} == expected
    assert wide_loads.wide_table_sql(spark, tiny, "SELECT COUNT(*) AS n FROM university").first().n == len(wide)
