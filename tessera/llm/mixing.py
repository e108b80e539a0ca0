"""Mixes sources to target weights by Pareto order sampling.

Each source gets a target number of words.  Whole copies of all its documents are certain; what is
left of the target is a sample of fixed size in words.  Documents are ranked by their random odds
divided by their inclusion odds and taken in that order until the words are reached (Rosén, 1997).
The cut in the ranking is found by two histograms of the rank, so a source that holds most rows is
never sorted in one task.  The document whose size comes closest to the words still missing at the
cut completes the sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from ..sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
DIGIT = 4096
MOST_SENT = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target): shares of all words by weight, none above ``most_copies`` of its source.

    Weights repeat over the sources in code-point order, null last.  What a capped source cannot
    take is shared among the others by weight.  With sources ordered by size per weight, the capped
    ones come first, so running sums over the source table find the common level.
    """
    totals = cut_lineage(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    every = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(every) - 1) % len(weights) + 1)
    ranked = totals.withColumn("weight", weight.cast("double"))
    by_room = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(all_rows) - most_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    levels = ranked.withColumn("level", level)
    capped = F.col("level") * F.col("weight") > most_copies * F.col("source_size")
    shared = F.min(F.when(~capped, F.struct(F.col("source_size") / F.col("weight"), F.col("level"))))
    return (levels.withColumn("level", shared.over(all_rows)["level"])
            .select("source", "source_size",
                    F.least(F.col("level") * F.col("weight"),
                            (most_copies * F.col("source_size")).cast("double")).alias("target"))
            .withColumn("target", F.when(F.col("source_size") > 0, F.col("target")).otherwise(0.0)))


def _cut(rows: DataFrame, digit: str) -> DataFrame:
    """Per source the digit in which the wanted words are reached, and what is wanted after those before it."""
    by_digit = Window.partitionBy("source_key").orderBy(digit)
    sums = rows.groupBy("source_key", digit).agg(F.sum("size").alias("words"), F.first("wanted").alias("wanted"))
    return (sums.withColumn("until", F.sum("words").over(by_digit)).where("until > wanted")
            .groupBy("source_key").agg(F.min(F.struct(digit, (F.col("wanted") - F.col("until") + F.col("words"))
                                                      .alias("wanted"))).alias("cut")))


def source_copies(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                  most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken and copies.

    ``size`` is the number of words, ``copies`` how often the mix holds the document and ``taken``
    their product.  Random numbers come from a hash of doc_id and seed: reruns agree.  A null text
    has no words, a null source is a source of its own, repeated rows are ranked side by side, other
    columns are ignored and an empty table gives an empty result.  A document without words is in
    the mix once if its source is.
    """
    sizes = cut_lineage(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    targets = source_targets(sizes, weights, most_copies).withColumn(
        "source_key", F.struct(F.col("source").isNull(), F.coalesce("source", F.lit("")).alias("s")).cast("string"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = (targets.withColumn("certain", F.floor(rate + 1e-12)).withColumn("chance", F.greatest(rate - F.floor(rate + 1e-12), F.lit(0.0)))
               .withColumn("wanted", F.col("chance") * F.col("source_size")))
    few = targets.count() <= MOST_SENT

    def by_source(table: DataFrame) -> DataFrame:
        """A table with a row per source; it is sent to all tasks if sources are few, so a large source stays spread."""
        return F.broadcast(table) if few else table

    random = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    odds = (random / (1 - random)) / (F.col("chance") / (1 - F.col("chance")))
    rows = (sizes.join(by_source(targets), sizes.source.eqNullSafe(targets.source)).drop(targets.source)
            .withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)).otherwise(1.0))
            .withColumn("first", F.floor(F.col("rank") * DIGIT))
            .withColumn("second", F.floor(F.col("rank") * DIGIT * DIGIT) - F.col("first") * DIGIT))
    first = _cut(rows.where("chance > 0"), "first").withColumnRenamed("cut", "cut_1")
    near = rows.join(by_source(first), "source_key").where("first = cut_1.first").withColumn("wanted", F.col("cut_1.wanted"))
    second = _cut(near, "second").withColumnRenamed("cut", "cut_2")
    last = (near.join(by_source(second), "source_key").where("second = cut_2.second")
            .withColumn("until", F.sum("size").over(Window.partitionBy("source_key").orderBy("rank", "doc_id")
                                                    .rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .where("until <= cut_2.wanted")
            .groupBy("source_key").agg(F.max("rank").alias("last_rank")))
    cuts = first.join(second, "source_key", "left").join(last, "source_key", "left")
    extra = F.expr("""CASE WHEN chance <= 0 THEN 0
                           WHEN cut_1 IS NULL OR first < cut_1.first THEN 1
                           WHEN first > cut_1.first THEN 0
                           WHEN cut_2 IS NULL OR second < cut_2.second THEN 1
                           WHEN second > cut_2.second THEN 0
                           ELSE int(coalesce(rank <= last_rank, false)) END""")
    ranked = cut_lineage(rows.join(by_source(cuts), "source_key", "left").withColumn("extra", extra.cast("long"))
                         .select("source_key", "doc_id", "source", "size", "source_size", "target", "certain", "wanted", "rank", "extra"))
    gaps = ranked.groupBy("source_key").agg((F.max("wanted") - F.sum(F.col("size") * F.col("extra"))).alias("gap"))
    miss = F.abs(F.col("size") - F.col("gap"))
    closing = (ranked.where("extra = 0 AND size > 0 AND doc_id IS NOT NULL").join(by_source(gaps), "source_key")
               .where(miss < F.col("gap")).groupBy("source_key")
               .agg(F.min_by("doc_id", F.struct(miss, "rank", "doc_id")).alias("closing")))
    copies = F.col("certain") + F.greatest("extra", F.expr("bigint(coalesce(doc_id = closing, false))"))
    return (ranked.join(by_source(closing), "source_key", "left").withColumn("copies", copies)
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                    most_copies: int = MOST_COPIES, seed: int = 7) -> DataFrame:
    """What source_copies returns, without the source."""
    return source_copies(documents, weights, most_copies, seed).drop("source")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with source weights 5, 2, 1 takes."""
    return mixed_documents(read_table(spark, data_dir, "documents")).drop("copies")
