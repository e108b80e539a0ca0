import math
import random

import numpy as np

from tessera.ml.kernel_features import Cosines, kernel_classifier
from tessera.plans.purchase_models import LABEL


def rings(n, seed):
    """Made-up points on two rings around each other, with fractional coordinates of very different units."""
    r = random.Random(seed)
    for i in range(n):
        angle, radius = r.uniform(0, 2 * math.pi), 1 + i % 2 + r.gauss(0, 0.1)
        yield i, radius * math.cos(angle), 1e6 * radius * math.sin(angle), 3.5, i % 2


def test_rings_are_told_apart(spark):
    schema = "row_no long, a double, b double, constant double, label int"
    train, test = (spark.createDataFrame(list(rings(n, n)), schema) for n in (1000, 301))
    out = kernel_classifier(train, test, ["a", "b", "constant"], "label", gamma=1.0, c=10.0).collect()
    assert len(out) == 301 and np.mean([r.prediction == r.label for r in out]) > 0.98
    assert kernel_classifier(train, test.where("false"), ["a", "b"], "label", 1.0, 1.0).isEmpty()
    assert {r.decision for r in kernel_classifier(train.where("false"), test, ["a", "b"], "label", 1.0, 1.0).collect()} == {0.0}


def test_products_of_cosines_come_near_the_kernel():
    x = np.random.default_rng(1).normal(size=(50, 3))
    z = Cosines(0.2, np.zeros((1, 3)), np.ones((1, 3)), 20_000, 5)(x, np.zeros(50, int))[:, :-1]
    kernel = np.exp(-0.2 * ((x[:, None] - x[None]) ** 2).sum(axis=2))
    assert np.abs(z @ z.T - kernel).max() < 0.05
