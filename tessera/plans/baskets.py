"""Items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage
from tessera.sources.tables import read_table

MARKET_BASKET_RULES_SQL = """
WITH items AS (SELECT DISTINCT l_orderkey AS basket, l_partkey AS item FROM lineitem
  WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
n AS (SELECT count(DISTINCT basket) AS n FROM items),
held AS (SELECT item, count(*) AS held FROM items GROUP BY item),
pairs AS (SELECT a.item AS antecedent, b.item AS consequent, count(*) AS baskets
  FROM items a JOIN items b ON a.basket = b.basket AND a.item <> b.item GROUP BY ALL HAVING count(*) >= 2)
SELECT antecedent, consequent, baskets, baskets / n AS support, baskets / x.held AS confidence,
  (baskets / x.held) / (y.held / n) AS lift
FROM pairs, n, held x, held y WHERE x.item = antecedent AND y.item = consequent
"""


def basket_rules(items: DataFrame, min_baskets: int = 2) -> DataFrame:
    """(antecedent, consequent, baskets, support, confidence, lift) of items that share ``min_baskets`` baskets.

    ``items`` has basket and item; repeated rows count once, rows without either are left out.  Items
    of too few baskets cannot be in a rule and go before pairs are formed.  Every pair is
    formed and counted once, with partial counts before the shuffle, and then read both ways.
    """
    items = cut_lineage(items.where("basket IS NOT NULL AND item IS NOT NULL").select("basket", "item").distinct())
    n = items.select("basket").distinct().count()
    held = cut_lineage(items.groupBy("item").agg(F.count("*").alias("held")).where(F.col("held") >= min_baskets))
    likely = items.join(held, "item").select("basket", "item", "held")
    first, second = (likely.select("basket", F.struct("item", "held").alias(name)) for name in ("a", "b"))
    pairs = (first.join(second, "basket").where("a.item < b.item").groupBy("a", "b").agg(F.count("*").alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    both = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y")), F.struct(F.col("b").alias("x"), F.col("a").alias("y"))))
    confidence = F.col("baskets") / F.col("p.x.held")
    return pairs.select("baskets", both.alias("p")).select(
        F.col("p.x.item").alias("antecedent"), F.col("p.y.item").alias("consequent"), "baskets",
        (F.col("baskets") / F.lit(n)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("p.y.held") / F.lit(n))).alias("lift"))


def market_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly one part of an order points to another."""
    lines = read_table(spark, data_dir, "lineitem")
    return basket_rules(lines.select(F.col("l_orderkey").alias("basket"), F.col("l_partkey").alias("item")))
