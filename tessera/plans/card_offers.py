"""Scores customers with the saved purchase model and names the card to offer each."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import round_half_away
from tessera.ml.linear import LinearModel
from tessera.plans.cards import best_card_any
from tessera.plans.purchase_models import FEATURES, features_table, linear_regression_fit
from tessera.session import fresh_run_dir
from tessera.sources.sinks import sink_parquet, write_report
from tessera.sources.tables import read_table


def load_linear_model(spark: SparkSession, path: str) -> LinearModel:
    """A model saved as its terms and weights."""
    weights = {r["term"]: r["weight"] for r in spark.read.parquet(path).collect()}
    return LinearModel(FEATURES, weights["intercept"], np.array([weights[f] for f in FEATURES]))


def score_offers(spark: SparkSession, data_dir: str, model_path: str, report_path: str) -> DataFrame:
    """Customers with all features, their answer if any, the model's prediction and the best card.
    The number of customers left out for missing features is reported."""
    prediction = load_linear_model(spark, model_path).predict()
    features = features_table(spark, data_dir)
    complete = reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in FEATURES])
    write_report(spark, report_path, "card_offer_scores",
                 {"customers_without_features": features.where(~complete).count()})
    answers = read_table(spark, data_dir, "card_applicants").select("row_no", F.col("can_buy_paid").alias("answer"))
    cards = best_card_any(spark, data_dir).select("row_no", "card", "price")
    return (features.where(complete).select("row_no", prediction.alias("prediction"))
            .join(answers, "row_no").join(cards, "row_no", "left")
            .select("row_no", "answer", "prediction", round_half_away(F.col("prediction")).cast("long").alias("predicted_class"),
                    "card", "price"))


def card_offer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the purchase model on its training rows, save it, and score all customers with the saved model."""
    run = fresh_run_dir(spark, "card_offer_scores")
    sink_parquet(linear_regression_fit(spark, data_dir), f"{run}/model")
    return score_offers(spark, data_dir, f"{run}/model", f"{run}/report")
