from pyspark.sql import functions as F

from tessera.operators import cards as ops
from tessera.plans import cards as plans
from tests.conftest import duck, rows_of, sql_rows


def test_eligibility_matches_sql(spark, sf):
    con = duck(sf)
    assert rows_of(plans.card_eligibility_as_computed(spark, sf)) == sql_rows(con, plans.CARD_ELIGIBILITY_AS_COMPUTED_SQL)
    assert rows_of(plans.card_eligibility_grouped(spark, sf)) == sql_rows(con, plans.CARD_ELIGIBILITY_GROUPED_SQL)


def test_prices_and_best_card_match_sql(spark, sf):
    con = duck(sf)
    assert rows_of(plans.policy_price_lookup(spark, sf)) == sql_rows(con, plans.POLICY_PRICE_LOOKUP_SQL)
    assert rows_of(plans.best_card(spark, sf)) == sql_rows(con, plans.BEST_CARD_SQL)
    assert rows_of(plans.best_card_any(spark, sf)) == sql_rows(con, plans.BEST_CARD_ANY_SQL)
    assert rows_of(plans.card_recommendation_reports(spark, sf)) == sql_rows(con, plans.CARD_RECOMMENDATION_REPORTS_SQL)


def _fixture(spark, card5_price="3000"):
    # Hand-built applicants: edge cases of ranges, thresholds, nulls and operator precedence.
    applicants = spark.createDataFrame([
        (1, 17, "Student", "D", 0), (2, 17, "Student", "B", 0),
        (3, 30, "Self-employed", "A", 1200000), (4, 30, "Self-employed", "A", 1199999),
        (5, 61, "Salaried", "A", 2000000), (6, 40, "Salaried", "C", 180000),
        (7, 50, "employed", "A", 960000), (8, None, "Self-employed", "A", 720000),
        (9, 30, "salaried", "C", 500000)],
        "row_no long, age int, occupation string, company_category string, annual_salary long")
    policy = spark.createDataFrame([
        (1, "Tier", "a", "b", "c", "d", "e"), (5, "Price", "500", "1000", " 1500 ", "250", card5_price)],
        "row_no int, attribute string, card_1 string, card_2 string, card_3 string, card_4 string, card_5 string")
    return applicants, policy


def test_rule_edge_cases(spark):
    applicants, policy = _fixture(spark)
    got = {r.row_no: r.cards for r in ops.eligibility(applicants, "as_computed").collect()}
    assert got == {1: ["Card 4"], 2: ["Card 3", "Card 2"], 3: ["Card 4", "Card 5", "Card 2", "Card 1"],
                   4: ["Card 4", "Card 2", "Card 1"], 6: ["Card 4", "Card 2"], 7: ["Card 3"], 8: ["Card 2"],
                   9: ["Card 2"]}
    grouped = {r.row_no: r.cards for r in ops.eligibility(applicants, "grouped").collect()}
    assert grouped == {3: ["Card 5", "Card 2", "Card 1"], 4: ["Card 2", "Card 1"], 6: ["Card 4"], 7: ["Card 3"]}
    best = {r.row_no: r.card for r in ops.best_card(ops.eligibility(applicants), ops.policy_prices(policy)).collect()}
    assert best == {2: "Card 3", 3: "Card 5", 4: "Card 2", 6: "Card 2"}


def test_price_tie_goes_to_highest_eligible_card(spark):
    applicants, policy = _fixture(spark, card5_price="1500")
    best = {r.row_no: r.card for r in ops.best_card(ops.eligibility(applicants), ops.policy_prices(policy)).collect()}
    assert best[2] == "Card 3"  # Card 5 has the same price but row 2 does not qualify for it
    assert best[3] == "Card 5"


def test_summary_buckets_sum_to_rows(spark, sf):
    out = plans.card_eligibility_summary(spark, sf)
    n = spark.read.parquet(f"{sf}/card_applicants.parquet").count()
    for rs in ("as_computed", "grouped"):
        tot = out.where((F.col("rule_set") == rs) & F.col("bucket").isin("none", "one", "two_or_more")) \
            .agg(F.sum("customers")).first()[0]
        assert tot == n
    assert out.count() == 16
