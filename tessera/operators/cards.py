"""Rule-based card recommendation.

A rule set is an ordered list of ``(card, predicate)`` pairs.  Eligibility is one projection per
customer (no join, no shuffle); prices come from the policy matrix as a five-entry lookup that is
attached to every row as a scalar subquery, so choosing the best card needs no shuffle either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CARD_COLUMNS = ["card_1", "card_2", "card_3", "card_4", "card_5"]
PRICE_ROW = 5


def _profile():
    age = F.col("age")
    occ = F.col("occupation")
    cat = F.col("company_category")
    salary = F.col("annual_salary")

    def monthly_at_least(x: int) -> Column:
        # monthly income = annual / 12, compared exactly without a division
        return salary >= F.lit(12 * x)

    return age, occ, cat, monthly_at_least


def rules_as_computed() -> list[tuple[str, Column]]:
    """The rules as the source program evaluates them: ``&`` binds tighter than ``|``, so some
    alternatives stand alone (anyone in category B gets Cards 3 and 2)."""
    age, occ, cat, m = _profile()
    se, sal = occ == "Self-employed", occ == "Salaried"
    return [
        ("Card 4", (m(15000) & age.between(18, 55) & se) | (sal & (cat == "C")) | (cat == "D")),
        ("Card 5", age.between(19, 60) & se & m(100000) & (cat == "A")),
        ("Card 3", (age.between(21, 50) & (occ == "employed") & m(80000) & (cat == "A")) | (cat == "B")),
        ("Card 2", (age.between(20, 60) & sal) | (se & m(60000) & (cat == "A")) | (cat == "B") | (cat == "C")),
        ("Card 1", age.between(18, 55) & se & m(45000) & (cat == "A")),
    ]


def rules_grouped() -> list[tuple[str, Column]]:
    """The likely intent: every condition of a card must hold."""
    age, occ, cat, m = _profile()
    return [
        ("Card 4", m(15000) & age.between(18, 55) & occ.isin("Salaried", "Self-employed") & cat.isin("C", "D")),
        ("Card 5", m(100000) & age.between(19, 60) & (occ == "Self-employed") & (cat == "A")),
        ("Card 3", m(80000) & age.between(21, 50) & (occ == "employed") & cat.isin("A", "B")),
        ("Card 2", m(60000) & age.between(20, 60) & occ.isin("Salaried", "Self-employed") & cat.isin("A", "B", "C")),
        ("Card 1", m(45000) & age.between(18, 55) & (occ == "Self-employed") & (cat == "A")),
    ]


RULE_SETS = {"as_computed": rules_as_computed, "grouped": rules_grouped}


def eligible_cards(rules: list[tuple[str, Column]]) -> Column:
    """Matching card names in rule order; a null predicate (comparison with null) is false."""
    return F.array_compact(F.array(*[F.when(pred, F.lit(card)) for card, pred in rules]))


def eligibility(applicants: DataFrame, rule_set: str = "as_computed", keep_empty: bool = False) -> DataFrame:
    """``row_no, cards, n_cards`` per applicant; applicants with no card are dropped unless asked."""
    out = applicants.select("row_no", eligible_cards(RULE_SETS[rule_set]()).alias("cards"))
    out = out.withColumn("n_cards", F.size("cards"))
    return out if keep_empty else out.where(F.col("n_cards") > 0)


def policy_prices(policy: DataFrame) -> DataFrame:
    """``card, card_pos, price`` from the price row of the policy matrix.  Prices must be integers
    (blanks around them allowed); anything else fails the job under ANSI casting."""
    row = policy.where(F.col("row_no") == PRICE_ROW)
    long = row.select(F.explode(F.array(*[
        F.struct(F.lit(f"Card {i + 1}").alias("card"), F.lit(i + 1).alias("card_pos"), F.col(c).alias("text"))
        for i, c in enumerate(CARD_COLUMNS)])).alias("e")).select("e.*")
    return long.select("card", F.col("card_pos").cast("int"), F.trim("text").cast("int").alias("price"))


def price_map(prices: DataFrame) -> Column:
    """The lookup as one map value, evaluated once as a scalar subquery (five entries)."""
    return prices.select(F.map_from_entries(F.collect_list(F.struct("card", "price")))).scalar()


def best_card(eligible: DataFrame, prices: DataFrame, min_cards: int = 2) -> DataFrame:
    """Highest-priced eligible card per customer with at least ``min_cards`` cards; on a price tie
    the eligible card with the highest number wins.  Row order never matters."""
    best = best_of(F.col("cards"), F.col("_prices"))
    return (eligible.where(F.col("n_cards") >= min_cards)
            .withColumn("_prices", price_map(prices))
            .select("row_no", best["card"].alias("card"), best["price"].alias("price")))


def best_of(cards, prices):
    """The best entry of a card list given a card-to-price map column: highest price, then the
    highest card number."""
    return F.array_max(F.transform(cards, lambda c: F.struct(
        F.element_at(prices, c).alias("price"),
        F.regexp_extract(c, r"(\d+)$", 1).cast("int").alias("card_pos"),
        c.alias("card"))))


def eligibility_summary(applicants: DataFrame) -> DataFrame:
    """Customers per card and per number of cards, for both rule sets, in one aggregation pass."""
    aggs = []
    cards = [f"Card {i}" for i in range(1, 6)]
    for name, rules in RULE_SETS.items():
        arr = eligible_cards(rules())
        n = F.size(arr)
        for card in cards:
            aggs.append(F.count_if(F.array_contains(arr, card)).alias(f"{name}|{card}"))
        aggs.append(F.count_if(n == 0).alias(f"{name}|none"))
        aggs.append(F.count_if(n == 1).alias(f"{name}|one"))
        aggs.append(F.count_if(n >= 2).alias(f"{name}|two_or_more"))
    wide = applicants.agg(*aggs)
    cols = wide.columns
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c.split("|")[0]).alias("rule_set"), F.lit(c.split("|")[1]).alias("bucket"),
                 F.col(f"`{c}`").cast("bigint").alias("customers")) for c in cols])).alias("e"))
    return long.select("e.*")
