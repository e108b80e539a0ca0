"""Purchase prediction on the applicant file: features, seeded splits, linear models fitted
from one-pass sufficient statistics, cross-validation and learning curves."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_away
from tessera.ml import features as feat
from tessera.ml import linear
from tessera.session import fresh_run_dir
from tessera.sources.sinks import write_report
from tessera.sources.tables import read_table

FEATURES = feat.FEATURES
LABEL = feat.LABEL
RIDGE_ALPHAS = [100.0, 10.0, 1.0, 0.01]
LASSO_ALPHAS = [30.0, 10.0, 1.0, 0.01]
RIDGE_FIT_ALPHA = 0.01
LASSO_FIT_ALPHA = 10.0
CV_FOLDS = 10
CURVE_FOLDS = 3
CURVE_POINTS = 20
CURVE_ALPHA = 10.0


def report(spark: SparkSession, job: str, values: dict) -> None:
    """Log side results and keep them as a one-line JSON report in the job's run folder."""
    write_report(spark, f"{fresh_run_dir(spark, job)}/report", job, values)


def features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.applicant_features(read_table(spark, data_dir, "card_applicants"))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows with their holdout ``rank`` and ``split``, stored once."""
    return feat.holdout_split(feat.usable(features_table(spark, data_dir)))


def _train(spark, data_dir) -> DataFrame:
    return prepared(spark, data_dir).where(F.col("split") == "train")


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features and 0/1 label per applicant row."""
    return features_table(spark, data_dir)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 split of the usable rows: ``row_no, rank, split``."""
    return prepared(spark, data_dir).select("row_no", "rank", "split")


def resample_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifteen seeded 70/30 resamples of the training rows."""
    return feat.resample_splits(_train(spark, data_dir).select("row_no"))


def kfold_contiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unshuffled folds of the training rows in holdout order."""
    return feat.kfold_contiguous(_train(spark, data_dir), CV_FOLDS).select("row_no", "fold")


def kfold_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two shuffled folds of the training rows, seed 31337."""
    return feat.kfold_shuffled(_train(spark, data_dir).select("row_no")).select("row_no", "fold")


def _split_stats(data: DataFrame) -> dict:
    return linear.sufficient_stats(data, FEATURES, LABEL, ["split"])


def _terms(spark, model: linear.LinearModel) -> DataFrame:
    return spark.createDataFrame(model.terms(), "term string, weight double")


def _accuracy(data: DataFrame, model: linear.LinearModel, split: str) -> float:
    pred = round_half_away(model.predict())
    return data.where(F.col("split") == split).agg(F.avg((pred == F.col(LABEL)).cast("double"))).first()[0]


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares intercept and weights on the training rows."""
    stats = _split_stats(prepared(spark, data_dir))
    return _terms(spark, linear.fit_least_squares(stats[("train",)], FEATURES))


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = RIDGE_FIT_ALPHA) -> DataFrame:
    """Ridge intercept and weights; its test accuracy is reported."""
    data = prepared(spark, data_dir)
    model = linear.fit_ridge(_split_stats(data)[("train",)], FEATURES, alpha)
    report(spark, "ridge_fit", {"alpha": alpha, "test_accuracy": _accuracy(data, model, "test")})
    return _terms(spark, model)


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = LASSO_FIT_ALPHA) -> DataFrame:
    """Lasso intercept and weights at the optimum."""
    model = linear.fit_lasso(_split_stats(prepared(spark, data_dir))[("train",)], FEATURES, alpha)
    return _terms(spark, model)


def _alpha_sweep(spark, data_dir, kind, alphas) -> DataFrame:
    stats = _split_stats(prepared(spark, data_dir))
    rows = []
    for a in alphas:
        m = linear.fit(kind, stats[("train",)], FEATURES, a)
        rows.append((float(a), m.r2(stats[("train",)]), m.r2(stats[("test",)])))
    return spark.createDataFrame(rows, "alpha double, train_r2 double, test_r2 double")


def ridge_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test R² of ridge for each alpha."""
    return _alpha_sweep(spark, data_dir, "ridge", RIDGE_ALPHAS)


def lasso_alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test R² of lasso for each alpha."""
    return _alpha_sweep(spark, data_dir, "lasso", LASSO_ALPHAS)


def linear_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-fold cross-validated R² of least squares; all folds from one aggregation."""
    folds = feat.kfold_contiguous(_train(spark, data_dir), CV_FOLDS)
    per_fold = linear.sufficient_stats(folds, FEATURES, LABEL, ["fold"])
    total = sum(per_fold.values(), linear.Stats.zero(len(FEATURES)))
    rows = []
    for (fold,), s in sorted(per_fold.items()):
        rows.append((int(fold), linear.fit_least_squares(total - s, FEATURES).r2(s)))
    r2 = np.array([r for _, r in rows], dtype=float)
    report(spark, "linear_cross_validation", {"mean_r2": float(r2.mean()), "std_r2": float(r2.std())})
    return spark.createDataFrame(rows, "fold int, r2 double")


def curve_sizes(pool_size: int, points: int = CURVE_POINTS) -> list[int]:
    sizes = []
    for t in np.linspace(0.1, 1.0, points):
        s = math.floor(round(t * pool_size, 9))
        if s not in sizes:
            sizes.append(s)
    return sizes


def learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean train and validation R² over three contiguous folds at twenty training sizes, for
    least squares, ridge and lasso.  Every prefix of every fold's pool is summarised in one pass:
    rows are tagged with the first size whose prefix holds them, and prefix sums are cumulative."""
    train = _train(spark, data_dir)
    n = train.count()
    q, r = divmod(n, CURVE_FOLDS)
    bounds, start = [], 1
    for f in range(CURVE_FOLDS):
        size = q + (1 if f < r else 0)
        bounds.append((start, start + size - 1))
        start += size
    sizes = curve_sizes(n - (bounds[0][1] - bounds[0][0] + 1))
    pos = F.col("rank")
    tagged = []
    for f, (lo, hi) in enumerate(bounds):
        pool_pos = F.when(pos < lo, pos).otherwise(pos - (hi - lo + 1))
        band = sum((pool_pos > F.lit(s)).cast("int") for s in sizes)
        tagged.append(F.struct(F.lit(f).alias("fold"),
                               F.when(pos.between(lo, hi), F.lit(-1)).otherwise(band).alias("band")))
    exploded = train.select(*FEATURES, LABEL, F.explode(F.array(*tagged)).alias("t")).select(*FEATURES, LABEL, "t.*")
    stats = linear.sufficient_stats(exploded, FEATURES, LABEL, ["fold", "band"])
    zero = linear.Stats.zero(len(FEATURES))
    out = []
    for kind, alpha in (("linear", 0.0), ("ridge", CURVE_ALPHA), ("lasso", CURVE_ALPHA)):
        for k, s in enumerate(sizes):
            tr, te = [], []
            for f in range(CURVE_FOLDS):
                prefix = zero
                for b in range(k + 1):
                    prefix = prefix + stats.get((f, b), zero)
                m = linear.fit(kind, prefix, FEATURES, alpha)
                tr.append(m.r2(prefix))
                te.append(m.r2(stats[(f, -1)]))
            out.append((kind, int(s), float(np.mean(tr)), float(np.mean(te))))
    return spark.createDataFrame(out, "estimator string, train_size int, train_r2 double, test_r2 double")


def linear_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable applicant scored by the least-squares model, with its rounded class."""
    data = prepared(spark, data_dir)
    model = linear.fit_least_squares(_split_stats(data)[("train",)], FEATURES)
    pred = model.predict()
    return data.select("row_no", "split", LABEL, pred.alias("prediction"),
                       round_half_away(pred).alias("predicted_class"))


def purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: features, split, least squares, then accuracy, MSE, RMSE, MAE and R² per split."""
    data = prepared(spark, data_dir)
    model = linear.fit_least_squares(_split_stats(data)[("train",)], FEATURES)
    report(spark, "purchase_prediction", {"terms": model.terms()})
    return split_metrics(data, model.predict())


def split_metrics(data: DataFrame, prediction) -> DataFrame:
    """Per split: rows, accuracy of the rounded prediction, MSE, RMSE, MAE and R²."""
    err = prediction - F.col(LABEL)
    y = F.col(LABEL).cast("double")
    m = data.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((round_half_away(prediction) == F.col(LABEL)).cast("double")).alias("accuracy"),
        F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"), F.var_pop(y).alias("_var"))
    return m.select("split", "rows", "accuracy", "mse", F.sqrt("mse").alias("rmse"), "mae",
                    F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"))


# ---- reference SQL (DuckDB) ----------------------------------------------------------------------

APPLICANT_FEATURES_SQL = """
SELECT row_no,
  CASE WHEN customer_name IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY customer_name) - 1 AS INT) END AS customer_name_code,
  age,
  CASE WHEN occupation IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY occupation) - 1 AS INT) END AS occupation_code,
  CASE WHEN company_category IS NOT NULL THEN CAST(dense_rank() OVER (ORDER BY company_category) - 1 AS INT) END
    AS company_category_code,
  annual_salary,
  CAST(CASE can_buy_paid WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INT) AS label
FROM card_applicants
"""

_SQL_RANKED = f"""WITH f AS ({APPLICANT_FEATURES_SQL}),
u AS (SELECT * FROM f WHERE label IS NOT NULL AND customer_name_code IS NOT NULL AND age IS NOT NULL
      AND occupation_code IS NOT NULL AND company_category_code IS NOT NULL AND annual_salary IS NOT NULL),
r AS (SELECT row_no, row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || row_no), 1, 15))::BIGINT, row_no) AS rank,
      count(*) OVER () AS n FROM u),
s AS (SELECT row_no, rank, CASE WHEN rank <= (7 * n) // 10 THEN 'train' ELSE 'test' END AS split FROM r),
t AS (SELECT row_no, rank, count(*) OVER () AS m FROM s WHERE split = 'train')"""

HOLDOUT_SPLIT_SQL = f"{_SQL_RANKED} SELECT row_no, rank, split FROM s"

KFOLD_CONTIGUOUS_SQL = f"""{_SQL_RANKED}
SELECT row_no, CAST(CASE WHEN rank - 1 < (m % 10) * (m // 10 + 1) THEN (rank - 1) // (m // 10 + 1)
  ELSE (m % 10) + (rank - 1 - (m % 10) * (m // 10 + 1)) // (m // 10) END AS INT) AS fold FROM t"""

KFOLD_SHUFFLED_SQL = f"""{_SQL_RANKED},
k AS (SELECT row_no, m, row_number() OVER (ORDER BY ('0x' || substr(md5('31337:' || row_no), 1, 15))::BIGINT, row_no) AS p
      FROM t)
SELECT row_no, CAST(CASE WHEN p <= (m + 1) // 2 THEN 0 ELSE 1 END AS INT) AS fold FROM k"""

RESAMPLE_SPLITS_SQL = f"""{_SQL_RANKED},
x AS (SELECT row_no, m, idx FROM t, range(0, 15) AS g(idx)),
k AS (SELECT row_no, m, idx, row_number() OVER (PARTITION BY idx ORDER BY
      ('0x' || substr(md5('42:' || idx || ':' || row_no), 1, 15))::BIGINT, row_no) AS p FROM x)
SELECT row_no, CAST(idx AS INT) AS idx, CASE WHEN p > m - (3 * m + 9) // 10 THEN 'test' ELSE 'train' END AS split FROM k"""
