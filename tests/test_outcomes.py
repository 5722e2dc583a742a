"""The Bayesian resale models against a long simulation, and their queries."""

import os

import numpy as np
import pandas as pd
import pytest

from tractlens.models import outcomes
from tractlens.plans import resales


def simulated(z, y, group, groups, n=6000, steps=15, seed=3):
    """Draws of (b, u) by Hamiltonian Monte Carlo on b, u / tau and log tau."""
    rng = np.random.default_rng(seed)
    p = z.shape[1]

    def value(q):
        b, v, t = q[:p], q[p:-1], q[-1]
        tau = np.exp(t)
        eta = z @ b + tau * v[group]
        r = y - 1 / (1 + np.exp(-eta))
        by_group = np.bincount(group, r, groups)
        log = y @ eta - np.logaddexp(0, eta).sum() - b @ b / 2 / outcomes.PRIOR**2 - v @ v / 2 - tau + t
        return log, np.concatenate([z.T @ r - b / outcomes.PRIOR**2, tau * by_group - v, [tau * v @ by_group - tau + 1]])

    scale = np.concatenate([np.full(p, 2 / np.sqrt(len(y))), np.ones(groups) * 0.6, [0.3]])
    q, kept, size, taken = np.zeros(p + groups + 1), [], 0.3, 0
    log, slope = value(q)
    for i in range(n + 1000):
        m = rng.standard_normal(len(q))
        q2, l2, s2, m2 = q, log, slope, m
        for _ in range(steps):
            m2 = m2 + size / 2 * scale * s2
            q2 = q2 + size * scale * m2
            l2, s2 = value(q2)
            m2 = m2 + size / 2 * scale * s2
        good = np.log(rng.random()) < l2 - m2 @ m2 / 2 - log + m @ m / 2
        taken += good
        if good:
            q, log, slope = q2, l2, s2
        if i < 1000:
            size *= 1.02 if good else 0.95
        else:
            kept.append(np.concatenate([q[:p], np.exp(q[-1]) * q[p:-1]]))
    kept = np.array(kept)
    return kept[:, :p], kept[:, p:]


def test_scores_and_chances_equal_a_long_simulation(spark):
    rng = np.random.default_rng(2)
    groups = 25
    group = np.arange(500) % groups
    x = np.column_stack([np.ones(500), rng.normal(50, 10, 500), rng.random(500) < 0.3, np.full(500, 4.0)])
    eta = -0.8 + 0.05 * (x[:, 1] - 50) + 0.9 * x[:, 2] + rng.normal(0, 0.7, groups)[group]
    y = (rng.random(500) < 1 / (1 + np.exp(-eta))).astype(float)
    rows = spark.createDataFrame(pd.DataFrame({"x": list(x), "y": y, "g": group + 10})).repartition(3).cache()
    posterior = outcomes.fit(rows, "g")
    r2, waic = outcomes.scores(rows, "g", posterior)

    z = posterior.standardized(x)
    b, u = simulated(z, y, group, groups)
    eta = z @ b.T + u[:, group].T
    p = 1 / (1 + np.exp(-eta))
    spread = p.var(axis=0, ddof=1)
    loglik = y[:, None] * eta - np.logaddexp(0, eta)
    assert r2 == pytest.approx((spread / (spread + (p * (1 - p)).mean(axis=0))).mean(), abs=0.02)
    assert waic == pytest.approx(-2 * (np.log(np.exp(loglik).mean(axis=1)) - loglik.var(axis=1, ddof=1)).sum(), rel=0.01)
    typical = np.array([[1.0, 50, 0, 4], [1, 70, 1, 4]])
    chance = 1 / (1 + np.exp(-posterior.standardized(typical) @ b.T))
    want = np.column_stack([chance.mean(axis=1), *np.quantile(chance, [0.025, 0.975], axis=1)])
    assert np.abs(outcomes.chances(typical, posterior) - want).max() < 0.03


def test_resale_queries(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    scores = resales.resale_model_scores(spark, folder).toPandas().set_index("model")
    assert set(scores.index) == {"housing", "assessment"} and (scores["rows"] > 100).all()
    assert scores["r2"].between(0, 1).all() and (scores["waic"] > 0).all()
    got = resales.resale_scenarios(spark, folder).toPandas()
    assert len(got) == 16 and not got.duplicated(["model", "stat", "race", "ib_intermediary"]).any()
    assert ((0 <= got["lower"]) & (got["lower"] <= got["probability"]) & (got["probability"] <= got["upper"]) & (got["upper"] <= 1)).all()
