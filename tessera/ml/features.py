"""Applicant features and seeded, partition-independent splits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import md5_rank_key, recode
from tessera.operators.ranking import row_position
from tessera.session import cut_lineage

CATEGORICAL = {"customer_name": "customer_name_code", "occupation": "occupation_code",
               "company_category": "company_category_code"}
FEATURES = ["customer_name_code", "age", "occupation_code", "company_category_code", "annual_salary"]
LABEL = "label"
BROADCAST_CODES = 100_000
HOLDOUT_SEED = 42
TRAIN_FRACTION = 0.7
# Label text and its recoded value; anything else becomes null.
LABEL_CODES = {"Yes": 1, "No": 0}


def category_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column, value, code``: each distinct non-null value's 0-based rank within its column,
    ordered by Unicode code point (the UTF-8 byte order).  Distinct values of all columns are
    ranked together in one distributed pass."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("e")).select("e.*")
    distinct = long.where(F.col("value").isNotNull()).distinct().withColumn("_key", F.col("value").cast("binary"))
    ranked = row_position(distinct, ["_key"], ["column"], name="pos")
    return ranked.select("column", "value", (F.col("pos") - 1).cast("int").alias("code"))


def applicant_features(applicants: DataFrame) -> DataFrame:
    """``row_no``, the three category codes, ``age``, ``annual_salary`` and the 0/1 ``label``.

    Lookups of up to ``BROADCAST_CODES`` values are sent to all tasks: a column of few values would
    otherwise gather all its rows in as many tasks.
    """
    codes = cut_lineage(category_codes(applicants, list(CATEGORICAL)))
    sizes = {r["column"]: r["count"] for r in codes.groupBy("column").count().collect()}
    out = applicants.select("row_no", "customer_name", "age", "occupation", "company_category", "annual_salary",
                            recode(F.col("can_buy_paid"), LABEL_CODES).cast("int").alias(LABEL))
    for col, code_col in CATEGORICAL.items():
        lookup = codes.where(F.col("column") == col).select(F.col("value").alias(col), F.col("code").alias(code_col))
        out = out.join(F.broadcast(lookup) if sizes.get(col, 0) <= BROADCAST_CODES else lookup, col, "left")
    return out.select("row_no", "customer_name_code", "age", "occupation_code", "company_category_code",
                      "annual_salary", LABEL)


def usable(features: DataFrame) -> DataFrame:
    cond = F.col(LABEL).isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return features.where(cond)


def assembled(features: list[str]) -> F.Column:
    """The features of a row side by side, as one vector."""
    return F.array(*(F.col(f).cast("double") for f in features))


def seeded_key(seed_prefix: F.Column) -> F.Column:
    return md5_rank_key(F.concat(seed_prefix, F.col("row_no").cast("string")))


def holdout_split(rows: DataFrame, seed: int = HOLDOUT_SEED, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Adds ``rank`` (1-based, by the seeded hash then ``row_no``) and ``split``: the first
    ``floor(fraction * n)`` ranks train, the rest test."""
    keyed = rows.withColumn("_h", seeded_key(F.lit(f"{seed}:")))
    ranked = row_position(keyed, ["_h", "row_no"], name="rank").drop("_h")  # stored once, by row_position
    n = ranked.count()
    n_train = math.floor(round(fraction * n, 9))
    return ranked.withColumn("split", F.when(F.col("rank") <= n_train, "train").otherwise("test"))


def contiguous_folds(position: F.Column, n: int, k: int) -> F.Column:
    """Fold (0-based) of a 1-based position when ``n`` rows are cut into ``k`` contiguous folds,
    the first ``n mod k`` one row larger."""
    q, r = divmod(n, k)
    p = position - 1
    big = r * (q + 1)
    if q == 0:
        return p.cast("int")
    return F.when(p < big, F.floor(p / (q + 1))).otherwise(F.lit(r) + F.floor((p - big) / q)).cast("int")


def kfold_contiguous(train: DataFrame, k: int = 10) -> DataFrame:
    """Training rows in holdout order (``rank``) cut into ``k`` contiguous folds."""
    n = train.count()
    return train.withColumn("fold", contiguous_folds(F.col("rank"), n, k))


def kfold_shuffled(train: DataFrame, seed: int = 31337, k: int = 2) -> DataFrame:
    """Training rows ranked by a seeded hash; the first ``ceil(n/2)`` form fold 0, the rest fold 1."""
    keyed = train.withColumn("_h", seeded_key(F.lit(f"{seed}:")))
    ranked = row_position(keyed, ["_h", "row_no"], name="_pos")
    n = train.count()
    first = -(-n // k)
    return ranked.withColumn("fold", F.when(F.col("_pos") <= first, 0).otherwise(1).cast("int")).drop("_h", "_pos")


def resample_splits(train: DataFrame, n_splits: int = 15, seed: int = HOLDOUT_SEED,
                    test_fraction: float = 0.3) -> DataFrame:
    """``n_splits`` independent seeded resamples: within each ``idx`` rows are ranked by the hash
    of 'seed:idx:row_no' and the last ``ceil(test_fraction * n)`` are test."""
    n = train.count()
    n_test = math.ceil(round(test_fraction * n, 9))
    exploded = train.select("row_no", F.explode(F.sequence(F.lit(0), F.lit(n_splits - 1))).alias("idx"))
    keyed = exploded.withColumn("_h", seeded_key(F.concat(F.lit(f"{seed}:"), F.col("idx").cast("string"), F.lit(":"))))
    ranked = row_position(keyed, ["_h", "row_no"], ["idx"], name="_pos")
    return ranked.select("row_no", F.col("idx").cast("int"),
                         F.when(F.col("_pos") > n - n_test, "test").otherwise("train").alias("split"))
