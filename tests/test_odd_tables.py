"""The SQL-comparable jobs on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from tessera.plans import cards, purchase_models, text, wide_loads
from tests.conftest import duck, rows_of, sql_rows

CASES = [(cards, "card_eligibility_as_computed"), (cards, "card_eligibility_grouped"), (cards, "best_card"),
         (cards, "best_card_any"), (cards, "policy_price_lookup"), (cards, "card_recommendation_reports"),
         (text, "word_count_space"), (text, "line_tokens"), (text, "text_line_search"),
         (wide_loads, "cell_decode"), (wide_loads, "cell_key_range"), (wide_loads, "incremental_cell_load"),
         (wide_loads, "cell_resume_load"), (wide_loads, "wide_row_count"), (wide_loads, "cell_newest_versions"),
         (purchase_models, "applicant_features"), (purchase_models, "holdout_split"),
         (purchase_models, "kfold_contiguous"), (purchase_models, "kfold_shuffled")]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
def test_odd_tables_match_sql(spark, data_root, module, name):
    d = os.path.join(data_root, "odd")
    got = getattr(module, name)(spark, d)
    assert rows_of(got) == sql_rows(duck(d), getattr(module, name.upper() + "_SQL"))


def test_odd_word_count_whitespace(spark, data_root, tmp_path):
    d = os.path.join(data_root, "odd")
    got = text.word_count_whitespace(spark, d, str(tmp_path / "wc"))
    assert rows_of(got) == sql_rows(duck(d), text.WORD_COUNT_WHITESPACE_SQL)
