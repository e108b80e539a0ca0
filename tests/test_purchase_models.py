import hashlib
import math

import numpy as np
import pandas as pd
import pytest

from tessera.plans import purchase_models as plans
from tests.conftest import duck, rows_of, sql_rows

F5 = plans.FEATURES


@pytest.mark.parametrize("name", ["applicant_features", "holdout_split", "kfold_contiguous", "kfold_shuffled",
                                  "resample_splits"])
def test_matches_sql(spark, sf, name):
    assert rows_of(getattr(plans, name)(spark, sf)) == sql_rows(duck(sf), getattr(plans, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def frame(spark, sf):
    pdf = plans.linear_holdout_predictions(spark, sf).toPandas()
    feats = plans.applicant_features(spark, sf).toPandas()
    return pdf.merge(feats[["row_no"] + F5], on="row_no")


def _xy(df):
    return df[F5].to_numpy(float), df["label"].to_numpy(float)


def _ols(x, y, alpha=0.0):
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ w, w


def _r2(b, w, x, y):
    return 1 - ((y - b - x @ w) ** 2).sum() / ((y - y.mean()) ** 2).sum()


def test_linear_fit_and_predictions(spark, sf, frame):
    tr = frame[frame.split == "train"]
    b, w = _ols(*_xy(tr))
    got = dict(tuple(r) for r in plans.linear_regression_fit(spark, sf).collect())
    assert got["intercept"] == pytest.approx(b, rel=1e-6, abs=1e-9)
    for f, wi in zip(F5, w):
        assert got[f] == pytest.approx(wi, rel=1e-6, abs=1e-12)
    x, _ = _xy(frame)
    assert np.allclose(frame.prediction, b + x @ w, rtol=1e-9, atol=1e-9)
    assert (frame.predicted_class == np.floor(frame.prediction + 0.5)).all()


def test_ridge_and_sweeps(spark, sf, frame):
    tr, te = frame[frame.split == "train"], frame[frame.split == "test"]
    got = dict(tuple(r) for r in plans.ridge_fit(spark, sf).collect())
    b, w = _ols(*_xy(tr), alpha=0.01)
    assert got["intercept"] == pytest.approx(b, rel=1e-6)
    sweep = {r[0]: r for r in rows_of(plans.ridge_alpha_sweep(spark, sf))}
    for a in plans.RIDGE_ALPHAS:
        b, w = _ols(*_xy(tr), alpha=a)
        assert sweep[a][1] == pytest.approx(_r2(b, w, *_xy(tr)), abs=1e-9)
        assert sweep[a][2] == pytest.approx(_r2(b, w, *_xy(te)), abs=1e-9)


def test_lasso_optimality(spark, sf, frame):
    tr = frame[frame.split == "train"]
    x, y = _xy(tr)
    got = dict(tuple(r) for r in plans.lasso_fit(spark, sf).collect())
    w = np.array([got[f] for f in F5])
    b = got["intercept"]
    n, alpha = len(y), plans.LASSO_FIT_ALPHA
    grad = x.T @ (y - b - x @ w) / n  # KKT: |grad_j| <= alpha, = alpha * sign(w_j) where w_j != 0
    for j in range(len(F5)):
        if abs(w[j]) > 1e-12:
            assert grad[j] == pytest.approx(alpha * np.sign(w[j]), rel=1e-6)
        else:
            assert abs(grad[j]) <= alpha * (1 + 1e-9)
    assert abs(b - (y.mean() - x.mean(0) @ w)) < 1e-9


def test_cross_validation(spark, sf, frame):
    tr = frame[frame.split == "train"].sort_values("row_no")
    folds = dict(rows_of(plans.kfold_contiguous(spark, sf)))
    tr = tr.assign(fold=tr.row_no.map(folds))
    got = dict(rows_of(plans.linear_cross_validation(spark, sf)))
    for k in range(10):
        fit, score = tr[tr.fold != k], tr[tr.fold == k]
        b, w = _ols(*_xy(fit))
        assert got[k] == pytest.approx(_r2(b, w, *_xy(score)), abs=1e-9)


def test_learning_curves_spot_check(spark, sf, frame):
    rank = dict(rows_of(plans.holdout_split(spark, sf).select("row_no", "rank")))
    tr = frame[frame.split == "train"].assign(rank=lambda d: d.row_no.map(rank)).sort_values("rank")
    n = len(tr)
    q, r = divmod(n, 3)
    sizes3 = [q + (1 if f < r else 0) for f in range(3)]
    starts = np.cumsum([0] + sizes3)
    got = {(e, s): (a, b) for e, s, a, b in rows_of(plans.learning_curves(spark, sf))}
    sizes = plans.curve_sizes(n - sizes3[0])
    for s in (sizes[0], sizes[-1]):
        trs, tes = [], []
        for f in range(3):
            fold = tr.iloc[starts[f]:starts[f + 1]]
            pool = pd.concat([tr.iloc[:starts[f]], tr.iloc[starts[f + 1]:]]).iloc[:s]
            b, w = _ols(*_xy(pool), alpha=10.0)
            trs.append(_r2(b, w, *_xy(pool)))
            tes.append(_r2(b, w, *_xy(fold)))
        assert got[("ridge", s)][0] == pytest.approx(np.mean(trs), abs=1e-8)
        assert got[("ridge", s)][1] == pytest.approx(np.mean(tes), abs=1e-8)


def test_purchase_prediction_metrics(spark, sf, frame):
    got = {r[0]: r for r in plans.purchase_prediction(spark, sf).collect()}
    for split in ("train", "test"):
        d = frame[frame.split == split]
        err = d.prediction - d.label
        assert got[split][1] == len(d)
        assert got[split][2] == pytest.approx((np.floor(d.prediction + 0.5) == d.label).mean(), abs=1e-12)
        assert got[split][3] == pytest.approx((err ** 2).mean(), rel=1e-9)
        assert got[split][5] == pytest.approx(err.abs().mean(), rel=1e-9)


def test_holdout_key_matches_python_md5(spark, sf):
    rows = rows_of(plans.holdout_split(spark, sf))
    keys = sorted((int(hashlib.md5(f"42:{r[0]}".encode()).hexdigest()[:15], 16), r[0]) for r in rows)
    assert [k[1] for k in keys] == [r[0] for r in sorted(rows, key=lambda r: r[1])]
    assert sum(1 for r in rows if r[2] == "train") == math.floor(0.7 * len(rows) + 1e-9)
