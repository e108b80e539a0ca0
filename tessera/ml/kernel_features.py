"""Soft-margin classification with a radial kernel, for features of any kind and any number of rows.

Random Fourier features turn the kernel into plain inner products (Rahimi and Recht, 2007): a vector
becomes a few hundred cosines whose products come near ``exp(-gamma * |x - x'|²)``.  On them a
linear classifier with squared hinge loss is fitted by Newton steps (Keerthi and DeCoste, 2005).
One step is one pass over the rows.  Tasks add up the products of features over the rows inside the
margin, and the driver solves one small system per model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.ml.features import assembled
from tessera.session import cut_lineage

COMPONENTS = 300
MOST_STEPS = 60
_UNIT = 1 << 30


class Cosines:
    """Standardised rows as random cosines and a constant; every model has its own means and deviations."""

    def __init__(self, gamma: float, means: np.ndarray, deviations: np.ndarray, components: int, seed: int):
        draw = np.random.default_rng(seed)
        self.means, self.deviations = means, np.where(deviations > 0, deviations, np.inf)
        self.frequencies = draw.normal(scale=np.sqrt(2 * gamma), size=(means.shape[1], components))
        self.phases = draw.uniform(0, 2 * np.pi, components)

    def __call__(self, x: np.ndarray, model: np.ndarray) -> np.ndarray:
        x = (x - self.means[model]) / self.deviations[model]
        z = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.frequencies + self.phases)
        return np.column_stack([z, np.ones(len(x))])


def _margin_task(cosines: Cosines, weights: np.ndarray):
    """Each model's sums over rows inside the margin: a row for each feature with its products, and the loss."""
    def run(batches):
        models, width = weights.shape
        sums = np.zeros((models, width + 1, width + 1))
        for batch in batches:
            model, y = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            x = batch.column(2).flatten().to_numpy().reshape(len(y), -1)
            for m in np.unique(model):
                own = model == m
                z, labels = cosines(x[own], model[own]), y[own]
                missing = 1 - labels * (z @ weights[m])
                z, labels, missing = z[missing > 0], labels[missing > 0], missing[missing > 0]
                sums[m, :width, :width] += z.T @ z
                sums[m, :width, width] += labels @ z
                sums[m, width, 0] += missing @ missing
        flat = np.rint(sums * _UNIT).astype(np.int64).reshape(-1, width + 1)
        yield pa.RecordBatch.from_pydict({"part": np.arange(len(flat)), "sums": [row.tobytes() for row in flat]})
    return run


def _add_up(group: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(s, np.int64) for s in group["sums"].to_pylist())
    return pa.table({"part": group["part"][:1], "sums": [total.tobytes()]})


def _fit(rows: DataFrame, cosines: Cosines, models: int, c: float) -> np.ndarray:
    """Weights of every model.  A step that raises the loss is halved until it lowers it."""
    width = len(cosines.phases) + 1
    penalty = np.append(np.ones(width - 1), 1e-6)
    best, weights = np.zeros((2, models, width))
    lowest, settled = np.full(models, np.inf), np.zeros(models, bool)
    for _ in range(MOST_STEPS):
        parts = rows.mapInArrow(_margin_task(cosines, weights), "part long, sums binary").groupBy("part").applyInArrow(
            _add_up, "part long, sums binary").collect()
        sums = np.zeros((models * (width + 1), width + 1))
        for r in parts:
            sums[r.part] = np.frombuffer(r.sums, np.int64) / _UNIT
        for m, own in enumerate(sums.reshape(models, width + 1, width + 1)):
            if settled[m]:
                continue
            loss = weights[m] ** 2 @ penalty / 2 + c * own[width, 0]
            if loss > lowest[m]:
                weights[m] = (weights[m] + best[m]) / 2
            else:
                best[m], lowest[m] = weights[m], loss
                weights[m] = np.linalg.solve(own[:width, :width] + np.diag(penalty / (2 * c)), own[:width, width])
            settled[m] = np.abs(weights[m] - best[m]).max() <= 1e-6 * max(1, np.abs(best[m]).max())
        if settled.all():
            break
    return best


def kernel_classifier(train: DataFrame, scored: DataFrame, features: list[str], label: str, gamma: float, c: float,
                      components: int = COMPONENTS, seed: int = 42) -> DataFrame:
    """``scored`` with ``decision`` and ``prediction`` (0 or 1); one model per value of ``_grp``.

    Features are standardised with the means and deviations of the rows that a model learns from; one
    that is constant there counts as 0.  ``c`` is the cost of a row inside the margin.  Without
    ``_grp`` there is one model.  Without training rows all decisions are 0.
    """
    plain = "_grp" not in scored.columns
    if plain:
        train, scored = train.withColumn("_grp", F.lit(0)), scored.withColumn("_grp", F.lit(0))
    # Rows in a fixed order: sums of fractions then come out the same every time.
    rows = cut_lineage(train.repartition("row_no").sortWithinPartitions("row_no", "_grp").select(
        F.col("_grp").cast("int"), (2.0 * F.col(label) - 1).alias("y"), assembled(features).alias("x")))
    found = train.groupBy("_grp").agg(*(f(F.col(x).cast("double")).alias(f"{n}{i}") for i, x in enumerate(features)
                                        for n, f in (("m", F.avg), ("d", F.stddev_pop)))).collect()
    models = 1 + max((r["_grp"] for r in found), default=0)
    means, deviations = np.zeros((2, models, len(features)))
    for r in found:
        for i in range(len(features)):
            means[r["_grp"], i], deviations[r["_grp"], i] = r[f"m{i}"], r[f"d{i}"]
    cosines = Cosines(gamma, means, deviations, components, seed)
    weights = _fit(rows, cosines, models, c)

    @F.pandas_udf("double")
    def decide(model: pd.Series, x: pd.Series) -> pd.Series:
        if not len(x):
            return pd.Series([], dtype=float)
        model = model.to_numpy(np.int64)
        return pd.Series((cosines(np.stack(x), model) * weights[model]).sum(axis=1))

    out = scored.withColumn("decision", decide("_grp", assembled(features))).withColumn(
        "prediction", (F.col("decision") > 0).cast("int"))
    return out.drop("_grp") if plain else out
