"""Card recommendation jobs over the applicant file and the card policy matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cards as ops
from tessera.session import fresh_run_dir
from tessera.sources.sinks import sink_csv
from tessera.sources.tables import read_table

REPORT_HEADER = ["Customer name", "Recommended Card"]

# Reference SQL (DuckDB) for the as-computed rule set.
CARD_ELIGIBILITY_AS_COMPUTED_SQL = """
WITH c AS (
  SELECT row_no, list_filter([
    CASE WHEN (annual_salary >= 180000 AND age BETWEEN 18 AND 55 AND occupation = 'Self-employed')
           OR (occupation = 'Salaried' AND company_category = 'C') OR company_category = 'D' THEN 'Card 4' END,
    CASE WHEN age BETWEEN 19 AND 60 AND occupation = 'Self-employed' AND annual_salary >= 1200000
           AND company_category = 'A' THEN 'Card 5' END,
    CASE WHEN (age BETWEEN 21 AND 50 AND occupation = 'employed' AND annual_salary >= 960000
           AND company_category = 'A') OR company_category = 'B' THEN 'Card 3' END,
    CASE WHEN (age BETWEEN 20 AND 60 AND occupation = 'Salaried')
           OR (occupation = 'Self-employed' AND annual_salary >= 720000 AND company_category = 'A')
           OR company_category = 'B' OR company_category = 'C' THEN 'Card 2' END,
    CASE WHEN age BETWEEN 18 AND 55 AND occupation = 'Self-employed' AND annual_salary >= 540000
           AND company_category = 'A' THEN 'Card 1' END], lambda x: x IS NOT NULL) AS cards
  FROM card_applicants)
SELECT row_no, cards, CAST(len(cards) AS INT) AS n_cards FROM c WHERE len(cards) > 0
"""

CARD_ELIGIBILITY_GROUPED_SQL = """
WITH c AS (
  SELECT row_no, list_filter([
    CASE WHEN annual_salary >= 180000 AND age BETWEEN 18 AND 55
          AND occupation IN ('Salaried', 'Self-employed') AND company_category IN ('C', 'D') THEN 'Card 4' END,
    CASE WHEN annual_salary >= 1200000 AND age BETWEEN 19 AND 60 AND occupation = 'Self-employed'
          AND company_category = 'A' THEN 'Card 5' END,
    CASE WHEN annual_salary >= 960000 AND age BETWEEN 21 AND 50 AND occupation = 'employed'
          AND company_category IN ('A', 'B') THEN 'Card 3' END,
    CASE WHEN annual_salary >= 720000 AND age BETWEEN 20 AND 60 AND occupation IN ('Salaried', 'Self-employed')
          AND company_category IN ('A', 'B', 'C') THEN 'Card 2' END,
    CASE WHEN annual_salary >= 540000 AND age BETWEEN 18 AND 55 AND occupation = 'Self-employed'
          AND company_category = 'A' THEN 'Card 1' END], lambda x: x IS NOT NULL) AS cards
  FROM card_applicants)
SELECT row_no, cards, CAST(len(cards) AS INT) AS n_cards FROM c WHERE len(cards) > 0
"""

POLICY_PRICE_LOOKUP_SQL = """
SELECT 'Card ' || n AS card, CAST(n AS INT) AS card_pos, CAST(trim(v) AS INT) AS price
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS n, unnest([card_1, card_2, card_3, card_4, card_5]) AS v
      FROM card_policy WHERE row_no = 5)
"""

_BEST_CARD_BODY = """
WITH e AS ({eligibility}),
p AS ({prices}),
x AS (SELECT e.row_no, e.n_cards, p.card, p.card_pos, p.price
      FROM e, unnest(e.cards) AS u(card) JOIN p ON p.card = u.card)
SELECT row_no, arg_max(card, price * 10 + card_pos) AS card, CAST(max(price) AS INT) AS price
FROM x WHERE n_cards >= {min_cards} GROUP BY row_no
"""

BEST_CARD_SQL = _BEST_CARD_BODY.format(eligibility=CARD_ELIGIBILITY_AS_COMPUTED_SQL,
                                       prices=POLICY_PRICE_LOOKUP_SQL, min_cards=2)
BEST_CARD_ANY_SQL = _BEST_CARD_BODY.format(eligibility=CARD_ELIGIBILITY_AS_COMPUTED_SQL,
                                           prices=POLICY_PRICE_LOOKUP_SQL, min_cards=1)

CARD_RECOMMENDATION_REPORTS_SQL = f"""
WITH e AS ({CARD_ELIGIBILITY_AS_COMPUTED_SQL}), b AS ({BEST_CARD_SQL})
SELECT e.row_no, array_to_string(e.cards, ',') AS all_cards, b.card AS best_card
FROM e LEFT JOIN b ON e.row_no = b.row_no
"""


def _applicants(spark, data_dir):
    return read_table(spark, data_dir, "card_applicants").select(
        "row_no", "age", "occupation", "company_category", "annual_salary")


def card_eligibility_as_computed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards each applicant qualifies for under the rules as the source evaluates them."""
    return ops.eligibility(_applicants(spark, data_dir), "as_computed")


def card_eligibility_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cards each applicant qualifies for when every condition of a card must hold."""
    return ops.eligibility(_applicants(spark, data_dir), "grouped")


def policy_price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-to-price lookup from the price row of the policy matrix."""
    return ops.policy_prices(read_table(spark, data_dir, "card_policy"))


def best_card(spark: SparkSession, data_dir: str, min_cards: int = 2) -> DataFrame:
    """Highest-priced eligible card for applicants with at least ``min_cards`` cards."""
    eligible = ops.eligibility(_applicants(spark, data_dir), "as_computed")
    return ops.best_card(eligible, policy_price_lookup(spark, data_dir), min_cards)


def best_card_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best card for every applicant with at least one eligible card."""
    return best_card(spark, data_dir, min_cards=1)


def card_eligibility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per card and per number of cards under both rule sets."""
    return ops.eligibility_summary(_applicants(spark, data_dir))


def recommendation_reports(eligible: DataFrame, prices: DataFrame, out_dir: str | None) -> DataFrame:
    """Both reports as one frame; with ``out_dir`` also writes ``all_cards`` and ``best_card`` CSVs
    headed 'Customer name,Recommended Card' (row position first, no index column)."""
    best = ops.best_card(eligible, prices, 2)
    best_expr = ops.best_of(F.col("cards"), F.col("_prices"))["card"]
    report = eligible.withColumn("_prices", ops.price_map(prices)).select(
        "row_no", F.array_join("cards", ",").alias("all_cards"),
        F.when(F.col("n_cards") >= 2, best_expr).alias("best_card"))
    if out_dir is not None:
        sink_csv(report.select(F.col("row_no").alias(REPORT_HEADER[0]),
                               F.col("all_cards").alias(REPORT_HEADER[1])), f"{out_dir}/all_cards")
        sink_csv(best.select(F.col("row_no").alias(REPORT_HEADER[0]),
                             F.col("card").alias(REPORT_HEADER[1])), f"{out_dir}/best_card")
    return report


def card_recommendation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both card reports and return them side by side, one row per customer with a card."""
    out_dir = fresh_run_dir(spark, "card_reports")
    eligible = ops.eligibility(_applicants(spark, data_dir), "as_computed")
    # The report frame is a narrow projection of the scan: returning it re-reads the input
    # rather than joining the two written files back together (which would shuffle).
    return recommendation_reports(eligible, policy_price_lookup(spark, data_dir), out_dir)
