"""Logistic random-intercept fits from distributed sums against dense NumPy Newton solutions on rows built here."""

import numpy as np
import pytest

from tractlens.models import blocks, design, draws, logistic

RACES = ["Black/African American", "White", "Other"]
SCHEMA = "deed_id long, y double, npa_id int, race_desc_seller string, ib_intermediary int, finished_area double"


class _Spec(design.OutcomeSpec):
    @property
    def numeric(self):
        return ("finished_area",)

    @property
    def factors(self):
        return ("race_desc_seller", "ib_intermediary")


def _frame(spark, n=2500, groups=10, seed=4, tau=0.6):
    rng = np.random.default_rng(seed)
    race = rng.choice(RACES, n)
    ib = rng.integers(0, 2, n)
    area = rng.normal(0, 1, n)
    npa = rng.integers(1, groups + 1, n)
    u = rng.normal(0, tau, groups + 1)
    eta = -0.5 + 0.4 * area + 0.5 * (race == "White") + 0.8 * ib - 0.4 * ((race == "White") & (ib == 1)) + u[npa]
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(float)
    rows = [(i, float(y[i]), int(npa[i]), str(race[i]), int(ib[i]), float(area[i])) for i in range(n)]
    frame = spark.createDataFrame(rows, SCHEMA)
    des = design.build_design(frame, _Spec())
    feats = design.with_features(frame, des).select("npa_id", "y", "x").cache()
    pdf = feats.toPandas()
    return des, feats, np.vstack(pdf["x"].to_numpy()), pdf["y"].to_numpy(), pdf["npa_id"].to_numpy()


def _dense_mode(x, y, grp, ids, tau2):
    """Newton on the joint (b, u) with the N(0, tau2) penalty; tau2 None fits b alone."""
    z = (grp[:, None] == ids[None, :]).astype(float)
    a = x if tau2 is None else np.hstack([x, z])
    pen = np.zeros(a.shape[1])
    if tau2 is not None:
        pen[x.shape[1]:] = 1.0 / tau2
    th = np.zeros(a.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-(a @ th)))
        w = p * (1 - p)
        h = (a * w[:, None]).T @ a + np.diag(pen)
        step = np.linalg.solve(h, a.T @ (y - p) - pen * th)
        th += step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = a @ th
    ll = float(np.sum(y * eta - np.logaddexp(0, eta)))
    p = 1 / (1 + np.exp(-eta))
    w = p * (1 - p)
    b, u = th[: x.shape[1]], th[x.shape[1]:]
    if tau2 is None:
        return b, u, ll, np.linalg.inv((x * w[:, None]).T @ x), ll
    lap = ll - u @ u / (2 * tau2) - 0.5 * np.sum(np.log1p(tau2 * (z * w[:, None]).sum(axis=0)))
    h = (a * w[:, None]).T @ a + np.diag(pen)
    return b, u, ll, np.linalg.inv(h)[: x.shape[1], : x.shape[1]], lap


def test_plain_logistic_matches_dense_newton(spark):
    des, feats, x, y, grp = _frame(spark)
    fit = logistic.fit_logistic_mixed(feats, des, random_intercept=False)
    b, _, ll, cov, _ = _dense_mode(x, y, grp, np.unique(grp), None)
    assert fit.tau == 0.0
    assert fit.estimate == pytest.approx(b, rel=1e-6, abs=1e-8)
    assert np.sqrt(np.diag(fit.cov)) == pytest.approx(np.sqrt(np.diag(cov)), rel=1e-6)
    assert fit.loglik == pytest.approx(ll, rel=1e-9)


def test_random_intercept_is_the_laplace_optimum(spark):
    des, feats, x, y, grp = _frame(spark)
    fit = logistic.fit_logistic_mixed(feats, des)
    ids = np.asarray(fit.group_ids)
    assert list(ids) == sorted(set(grp))
    tau2 = fit.tau**2
    b, u, ll, cov, lap = _dense_mode(x, y, grp, ids, tau2)
    assert fit.estimate == pytest.approx(b, rel=1e-6, abs=1e-7)
    assert fit.group_effect == pytest.approx(u, rel=1e-6, abs=1e-7)
    assert np.sqrt(np.diag(fit.cov)) == pytest.approx(np.sqrt(np.diag(cov)), rel=1e-6)
    assert fit.laplace == pytest.approx(lap, rel=1e-9)
    # The chosen tau is the best of its neighbors on the dense Laplace objective, and clearly away from zero.
    for f in (0.9, 1.1):
        assert lap >= _dense_mode(x, y, grp, ids, tau2 * f * f)[4] - 1e-6
    assert lap > _dense_mode(x, y, grp, ids, None)[4]
    assert 0.2 < fit.tau < 1.5


def test_logistic_draws_center_on_the_fit(spark):
    des, feats, *_ = _frame(spark, n=1500)
    fit = logistic.fit_logistic_mixed(feats, des)
    post = draws.logistic_posterior(fit)
    got = np.vstack([post.draw(d, 7)[1] for d in range(6000)])
    us = np.vstack([post.draw(d, 7)[2] for d in range(2000)])
    se = np.sqrt(np.diag(fit.cov))
    assert got.mean(axis=0) == pytest.approx(fit.estimate, abs=5 * se.max() / np.sqrt(6000))
    assert got.std(axis=0, ddof=1) == pytest.approx(se, rel=0.05)
    assert us.mean(axis=0) == pytest.approx(fit.group_effect, abs=0.05)


def test_curvature_is_summed_for_few_of_the_states(spark, monkeypatch):
    des, feats, *_ = _frame(spark, n=1500)
    counts, sums = [], blocks.Blocks.sums

    def counted(self, states, curved):
        counts.append((len(states), sum(curved)))
        return sums(self, states, curved)

    monkeypatch.setattr(blocks.Blocks, "sums", counted)
    assert logistic.fit_logistic_mixed(feats, des).converged
    states, curved = map(sum, zip(*counts))
    assert curved < states / 3, counts


def test_a_term_that_separates_the_outcomes_ends_the_search_unsettled(spark):
    rows = [(i, float(i % 4 == 1), i % 5, RACES[i % 3], i % 2, float(i % 7)) for i in range(600)]  # none sold where ib_intermediary is 0
    frame = spark.createDataFrame(rows, SCHEMA)
    des = design.build_design(frame, _Spec())
    fit = logistic.fit_logistic_mixed(design.with_features(frame, des), des, random_intercept=False)
    assert not fit.converged and fit.steps < logistic.MAX_STEPS
    assert fit.estimate[des.terms.index("ib_intermediary=1")] > 10
