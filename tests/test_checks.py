"""Intervals of neighborhood effects and replicated group means, against dense computation and plain replication."""

import os

import numpy as np
import pandas as pd
import pytest

from tractlens.functions.targets import inverse_array
from tractlens.models import linear, replicated
from tractlens.plans import checks


def example(groups=12, n=900, seed=4):
    rng = np.random.default_rng(seed)
    at = rng.integers(0, groups, n)
    x = np.column_stack([np.ones(n), rng.normal(size=n), rng.random(n) < 0.4, np.zeros(n)])
    y = 12 + x @ [0, 0.2, -0.1, 0] + rng.normal(0, 0.2, groups)[at] + rng.normal(0, 0.4, n)
    return x, at, y


def fitted(x, at, y):
    k = at.max() + 1
    sums = np.stack([x[at == j].sum(axis=0) for j in range(k)])
    gram = linear.Gram(x.T @ x, x.T @ y, y @ y, y.sum(), len(y))
    return linear.fit_reml(gram, (np.arange(k), np.bincount(at).astype(float), sums, np.bincount(at, y)), list("iabz"))


def dense_posterior(x, at, fit):
    """Covariance of coefficients and intercepts from the full system."""
    z = np.column_stack([x[:, :3], np.eye(at.max() + 1)[at]])
    precision = z.T @ z / fit.sigma**2
    precision[3:, 3:] += np.eye(at.max() + 1) / fit.tau**2
    return z, np.linalg.inv(precision)


def test_intervals_equal_the_dense_inverse():
    x, at, y = example()
    fit = fitted(x, at, y)
    _, cov = dense_posterior(x, at, fit)
    assert replicated.intervals(fit) == pytest.approx(np.sqrt(np.diag(cov)[3:]), rel=1e-6)
    fit.ratio = fit.tau = 0.0
    assert (replicated.intervals(fit) == 0).all()


@pytest.mark.parametrize("target", ["log_sp", "sp", "sp_root3"])
def test_replicated_means_equal_plain_replication(spark, target):
    x, at, y = example()
    y = {"log_sp": y, "sp": np.exp(y), "sp_root3": np.exp(y / 3)}[target]
    fit = fitted(x, at, y)
    labels = [[0, 1] if i < 60 else [0] for i in range(len(y))]
    rows = spark.createDataFrame(pd.DataFrame({"x": list(x), "dollars": y, "g": at, "labels": labels})).repartition(3)
    got = replicated.replicated_means(rows, {target: fit}, ["all", "few", "none"], "g").set_index("label")
    z, cov = dense_posterior(x, at, fit)
    rng = np.random.default_rng(9)
    mean = np.concatenate([fit.estimate[:3], fit.group_effect])
    drawn = rng.multivariate_normal(mean, cov, 20000) @ z.T
    dollars = inverse_array(target)(drawn + rng.normal(0, fit.sigma, drawn.shape))
    assert list(got.index) == ["all", "few"] and got["rows"].tolist() == [900, 60]
    for label, means in (("all", dollars.mean(axis=1)), ("few", dollars[:, :60].mean(axis=1))):
        want = [means.mean(), *np.quantile(means, [0.025, 0.975])]
        assert np.abs(got.loc[label, ["replicated_mean", "lower", "upper"]].to_numpy(float) - want).max() < 0.06 * (want[2] - want[1])


def test_check_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    effects = checks.neighborhood_effect_intervals(spark, folder).toPandas().set_index("npa_id")
    assert len(effects) == 476 and effects.loc[effects["rows"] == 0, ["effect", "sd", "lower", "upper"]].isna().all(axis=None)
    assert (effects.loc[effects["rows"] > 0, "sd"] >= 0).all()
    means = checks.price_mean_check(spark, folder).toPandas()
    assert not means.duplicated(["target", "grouping", "group_label"]).any() and set(means["target"]) == set(checks.PRICE_TARGETS)
    assert (means["lower"] < means["upper"]).all()
