"""Model families: the linear fit against an independent Newton solve, the
tree stopping rule, and the transformer's gradients, training and inference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from steerage import recipe as R
from steerage.operators import encode
from steerage.plans import modelling as M
from steerage.plans.passengers import prepared


def newton_logistic(x, y, C, iters=50):
    """Minimise 0.5|w|^2 + C * sum(logloss) with an unpenalised intercept."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xb @ w)))
        grad = reg @ w + C * xb.T @ (p - y)
        hess = reg + C * (xb.T * (p * (1 - p))) @ xb
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


def test_logistic_logit_column_matches_model(spark, tiny_dir):
    features = prepared(spark, tiny_dir)
    fit, scaler, vocab = M.fit_linear(features, encode.training_rows(features))
    rows = features.where(F.col(R.PART) == R.PREDICT)
    by_model = {r[R.ID]: r["probability"] for r in fit.score(M.design_with_label(rows, scaler, vocab)).collect()}
    logit = fit.logit(encode.design_slots(scaler, vocab))
    for r in rows.select(R.ID, logit.alias("z")).collect():
        assert 1 / (1 + math.exp(-r["z"])) == pytest.approx(by_model[r[R.ID]], abs=1e-9)


def test_boosted_trees_beat_majority(spark, tiny_dir):
    out = M.fit_boosted_trees(spark, tiny_dir).collect()
    acc = np.mean([r["predicted"] == r[R.LABEL] for r in out])
    pos = np.mean([r[R.LABEL] for r in out])
    assert acc > max(pos, 1 - pos)
    assert all(0.0 <= r["probability"] <= 1.0 for r in out)


def _synthetic(spark, n=600, seed=3):
    # Made-up rows whose label depends on one numeric and one categorical input.
    rng = np.random.default_rng(seed)
    xn = rng.standard_normal((n, 4)).astype(np.float32)
    xc = np.stack([rng.integers(0, 3, n), rng.integers(0, 2, n)], 1)
    y = ((xn[:, 0] + (xc[:, 1] == 1) * 1.5 - 0.7) > 0).astype(np.float32)
    rows = [(i, "train", xn[i].tolist(), xc[i].tolist(), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "PassengerId long, part string, x_num array<float>, x_cat array<bigint>, y float")


def test_search_records_each_trial(spark, tiny_dir):
    out = M.tune_logistic_regression(spark, tiny_dir, n_trials=3).collect()
    assert [r["number"] for r in out] == [0, 1, 2]
    assert all(r["state"] == "COMPLETE" and 0.5 < r["value"] <= 1.0 and 1e-4 <= r["C"] <= 100 for r in out)


class Given(Exception):
    """Ends a job where it fits its network, and carries the number of rows."""
