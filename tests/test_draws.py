"""Posterior draws and the summaries formed within them, against direct NumPy computation on rows built here."""

import numpy as np
import pytest

from tractlens.models import curves, design, draws, linear
from test_models import SCHEMA, _rows, _Spec


def _fits(spark, n=1500, groups=9):
    frame = spark.createDataFrame(_rows(n, seed=11, groups=groups), SCHEMA)
    des = design.build_design(frame, _Spec())
    feats = design.with_features(frame, des).select("npa_id", "y", "x").cache()
    p = len(des.terms)
    g = linear.gram(feats, p)
    fe = linear.fit_ols(g, des.terms)
    re = linear.fit_reml(g, linear.group_sums(feats, "npa_id", p), des.terms)
    pdf = feats.toPandas()
    return fe, re, feats, np.vstack(pdf["x"].to_numpy()), pdf["y"].to_numpy(), pdf["npa_id"].to_numpy()


def _local_draws(post, n, seed=draws.DEFAULT_SEED):
    out = [post.draw(d, seed) for d in range(n)]
    sig = np.array([o[0] for o in out])
    beta = np.vstack([o[1] for o in out])
    u = None if out[0][2] is None else np.vstack([o[2] for o in out])
    return sig, beta, u


def test_draw_table_is_the_seeded_sequence_whatever_the_split(spark, monkeypatch):
    fe, re, *_ = _fits(spark)
    post = draws.posterior(re)
    sig, beta, u = _local_draws(post, 300)
    monkeypatch.setattr(draws, "DRAWS_PER_TASK", 37)
    rows = sorted(draws.draw_table(spark, post, 300).collect(), key=lambda r: r["draw"])
    assert [r["draw"] for r in rows] == list(range(300))
    assert np.array([r["sigma"] for r in rows]) == pytest.approx(sig, rel=1e-12)
    assert np.vstack([r["u"] for r in rows]) == pytest.approx(u, rel=1e-12)
    got = np.vstack([r["beta"] for r in rows])
    assert np.allclose(got, beta, rtol=1e-12, equal_nan=True)


def test_fixed_effect_draws_follow_the_closed_form_posterior(spark):
    fe, *_ = _fits(spark)
    post = draws.posterior(fe)
    sig, beta, _ = _local_draws(post, 20000)
    dof = fe.n - fe.rank
    # Marginally b is multivariate t with dof degrees of freedom around the estimate.
    assert beta.mean(axis=0) == pytest.approx(fe.estimate, abs=4 * np.sqrt(np.diag(fe.cov) / 20000).max() + 1e-12)
    emp = np.cov(beta.T)
    want = fe.cov * dof / (dof - 2)
    assert np.sqrt(np.diag(emp)) == pytest.approx(np.sqrt(np.diag(want)), rel=0.03)
    assert np.mean(sig**2) == pytest.approx(fe.sigma**2 * dof / (dof - 2), rel=0.01)


def test_draw_summary_matches_numpy_with_nulls_and_ties(spark):
    rng = np.random.default_rng(5)
    vals = [("a", float(v)) for v in rng.normal(0, 1, 4001)]
    vals += [("b", 1.0)] * 50 + [("b", 2.0)] * 50 + [("b", None)] * 7
    vals += [("c", None)] * 3
    df = spark.createDataFrame(vals, "k string, value double")
    got = {r["k"]: r for r in draws.draw_summary(df, ["k"]).collect()}
    for k in ("a", "b"):
        x = np.array([v for kk, v in vals if kk == k and v is not None])
        assert got[k]["mean"] == pytest.approx(x.mean(), rel=1e-12)
        assert got[k]["sd"] == pytest.approx(x.std(ddof=1), rel=1e-9)
        assert got[k]["lower"] == pytest.approx(np.quantile(x, 0.025), rel=1e-12)
        assert got[k]["upper"] == pytest.approx(np.quantile(x, 0.975), rel=1e-12)
        assert got[k]["draws"] == len(x)
    assert got["c"]["mean"] is None and got["c"]["lower"] is None and got["c"]["draws"] == 0


def test_contrasts_within_draws_are_whole_or_null(spark):
    fe, *_ = _fits(spark)
    post = draws.posterior(fe)
    table = draws.draw_table(spark, post, 200)
    white = "race_desc_seller=White"
    inter = "race_desc_seller=White:buyer_full_entity_type=Non-iBuyer (Personal)"
    spec = {"gap": {white: 1, inter: 1}, "missing": {white: 1, "no_such_term": 1}, "base": {}}
    got = {(r["draw"], r["contrast"]): r["value"] for r in draws.contrast_draws(table, fe.terms, spec).collect()}
    _, beta, _ = _local_draws(post, 200)
    i, j = fe.terms.index(white), fe.terms.index(inter)
    for d in range(200):
        assert got[(d, "gap")] == pytest.approx(beta[d, i] + beta[d, j], rel=1e-12)
        assert got[(d, "missing")] is None
        assert got[(d, "base")] == 0.0


@pytest.mark.parametrize("model", ["fe", "re"])
def test_bayes_r2_from_aggregates_matches_row_by_row(spark, model):
    fe, re, feats, x, y, npa = _fits(spark)
    fit = fe if model == "fe" else re
    post = draws.posterior(fit)
    got = sorted(draws.r2_draws(draws.draw_table(spark, post, 50), fit, post).collect(), key=lambda r: r["draw"])
    sig, beta, u = _local_draws(post, 50)
    pos = {g: k for k, g in enumerate(post.group_ids)} if u is not None else None
    for d in range(50):
        mu = x @ np.nan_to_num(beta[d])
        if u is not None:
            mu = mu + u[d][[pos[g] for g in npa]]
        v = mu.var(ddof=1)
        assert got[d]["r2"] == pytest.approx(v / (v + sig[d] ** 2), rel=1e-9)


@pytest.mark.parametrize("model", ["fe", "re"])
def test_waic_equals_simulation_from_the_posterior(spark, model):
    fe, re, feats, x, y, npa = _fits(spark, n=300, groups=6)
    post = draws.posterior(fe if model == "fe" else re)
    got = draws.waic(feats.repartition(3), post).collect()[0]
    sig, beta, u = _local_draws(post, 50000)
    mu = x @ np.nan_to_num(beta).T
    at = None
    if u is not None:
        at = np.searchsorted(post.group_ids, npa)
        mu += u[:, at].T
    ll = -0.5 * np.log(2 * np.pi * sig**2)[None, :] - (y[:, None] - mu) ** 2 / (2 * sig**2)[None, :]
    lppd = np.log(np.exp(ll).mean(axis=1))
    pw = ll.var(axis=1, ddof=1)
    density, variance = draws.pointwise_scores(post, x[:, post.keep], y, at)
    assert density == pytest.approx(lppd, abs=0.01)
    assert variance == pytest.approx(pw, rel=0.1, abs=1e-4)
    elpd = density - variance
    assert got["rows"] == len(y)
    assert got["p_waic"] == pytest.approx(pw.sum(), rel=0.01)
    assert got["waic"] == pytest.approx(-2 * (lppd - pw).sum(), rel=1e-3)
    assert got["waic"] == pytest.approx(-2 * elpd.sum(), rel=1e-9)
    assert got["se_waic"] == pytest.approx(2 * np.sqrt(len(y) * elpd.var(ddof=1)), rel=1e-6)


def test_replicated_group_means_match_row_by_row(spark):
    from pyspark.sql import functions as F

    fe, re, feats, x, y, npa = _fits(spark, n=600, groups=5)
    post = draws.posterior(re)
    rows = feats.withColumn("deed_id", F.monotonically_increasing_id()).withColumn("band", (F.col("y") > 12.8).cast("string")).cache()
    pdf = rows.toPandas()
    groupings = {"band": F.col("band"), "all": F.lit("all")}
    got = draws.replicate_group_means(rows.repartition(3), post, groupings, 40, "gaussian", np.exp).collect()
    sig, beta, u = _local_draws(post, 40)
    pos = {g: k for k, g in enumerate(post.group_ids)}
    xx = np.vstack(pdf["x"].to_numpy())
    eta = xx @ np.nan_to_num(beta).T + u[:, [pos[g] for g in pdf["npa_id"]]].T
    noise = np.vstack([np.random.default_rng([draws.DEFAULT_SEED, 1, int(i)]).standard_normal(40) for i in pdf["deed_id"]])
    rep = np.exp(eta + noise * sig[None, :])
    want = {}
    for label in ("true", "false"):
        m = pdf["band"].to_numpy() == label
        for d in range(40):
            want[("band", label, d)] = (int(m.sum()), rep[m, d].mean())
    for d in range(40):
        want[("all", "all", d)] = (len(pdf), rep[:, d].mean())
    assert len(got) == len(want)
    for r in got:
        n, mean = want[(r["grouping"], r["group_label"], r["draw"])]
        assert r["rows"] == n and r["mean"] == pytest.approx(mean, rel=1e-9)


@pytest.mark.parametrize("row", [0, 5, 2**32 - 1, 2**32, 1000000638042])
def test_row_generators_give_the_noise_of_their_seed_and_row(row):
    want = np.random.default_rng([draws.DEFAULT_SEED, 1, row]).standard_normal(9)
    assert (draws.row_generator(draws.DEFAULT_SEED, row).standard_normal(9) == want).all()


def test_replicated_shares_match_row_by_row(spark):
    from pyspark.sql import functions as F

    n, post = 150, draws.Posterior(["intercept", "a"], np.array([True, True]), np.array([0.2, -0.5]), np.eye(2) / 9, 1.0, 0, fixed_scale=True)
    rows = spark.range(n).select(F.col("id").alias("deed_id"), F.array(F.lit(1.0), F.col("id") % 7 / 3.0).alias("x"))
    got = draws.replicate_group_means(rows, post, {"half": F.col("deed_id") % 2}, 700, "bernoulli").toPandas()
    betas = np.array([post.draw(d, draws.DEFAULT_SEED)[1] for d in range(700)])
    chance = 1 / (1 + np.exp(-np.column_stack([np.ones(n), np.arange(n) % 7 / 3]) @ betas.T))
    sold = np.array([np.random.default_rng([draws.DEFAULT_SEED, 1, i]).random(700) for i in range(n)]) < chance
    for half in (0, 1):
        own = got[got["group_label"] == str(half)].sort_values("draw")
        assert (own["rows"] == n / 2).all() and own["mean"].to_numpy() == pytest.approx(sold[half::2].mean(axis=0))


def test_predictive_check_summarizes_replicates(spark):
    rng = np.random.default_rng(2)
    reps = [("g", "a", d, float(v)) for d, v in enumerate(rng.normal(10, 2, 999))]
    reps += [("g", "b", d, float(v)) for d, v in enumerate(rng.normal(0, 1, 500))]
    rep = spark.createDataFrame(reps, "grouping string, group_label string, draw long, mean double")
    obs = spark.createDataFrame([("g", "a", 10, 11.0), ("g", "b", 5, 0.0), ("g", "c", 3, 1.0)], "grouping string, group_label string, rows long, observed double")
    got = {r["group_label"]: r for r in draws.predictive_check(obs, rep).collect()}
    for label, observed in (("a", 11.0), ("b", 0.0)):
        v = np.array([m for _, lab, _, m in reps if lab == label])
        assert got[label]["rep_median"] == pytest.approx(np.quantile(v, 0.5), rel=1e-12)
        assert got[label]["rep_lower"] == pytest.approx(np.quantile(v, 0.025), rel=1e-12)
        assert got[label]["rep_upper"] == pytest.approx(np.quantile(v, 0.975), rel=1e-12)
        assert got[label]["p_value"] == pytest.approx(np.mean(v >= observed), rel=1e-12)
        assert got[label]["draws"] == len(v)
    assert got["c"]["rep_median"] is None and got["c"]["draws"] is None


def test_scenario_draws_match_direct_computation(spark):
    import pandas as pd

    fe, *_ = _fits(spark)
    post = draws.posterior(fe)
    p = len(fe.terms)
    x1 = np.zeros(p)
    x1[0], x1[1] = 1.0, 1800.0
    x2 = x1.copy()
    x2[fe.terms.index("race_desc_seller=White")] = 1.0
    scen = pd.DataFrame({"name": ["base", "white"], "x": [x1, x2]})
    got = draws.scenario_draws(draws.draw_table(spark, post, 30), scen, ["name"], np.exp).collect()
    sig, beta, _ = _local_draws(post, 30)
    assert len(got) == 60
    for r in got:
        d = r["draw"]
        x = x1 if r["name"] == "base" else x2
        k = 0 if r["name"] == "base" else 1
        noise = np.random.default_rng([draws.DEFAULT_SEED, 2, d]).standard_normal(2)[k]
        assert r["value"] == pytest.approx(np.exp(x @ np.nan_to_num(beta[d]) + sig[d] * noise), rel=1e-9)


def _silverman(v):
    # R's bw.nrd0: the smaller of sd and IQR / 1.34, falling back to the other when one is 0.
    q1, q3 = np.percentile(v, [25, 75])
    spread = [s for s in (np.std(v, ddof=1), (q3 - q1) / 1.34) if s > 0]
    return 0.9 * min(spread) * len(v) ** (-0.2)


def _curve(v, grid):
    h = _silverman(v)
    return np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * np.sqrt(2 * np.pi)), h


def test_weighted_density_equals_kernel_sums_over_every_row():
    rng = np.random.default_rng(8)
    grid = np.linspace(-20.0, 1050.0, 400)
    for values in (rng.normal(300.0, 60.0, 3000).round(), np.concatenate([np.full(700, 250.0), rng.uniform(0, 1000, 301)])):
        got, h = curves.weighted_density(*np.unique(values, return_counts=True), grid)
        want, exact = _curve(values, grid)
        assert h == pytest.approx(exact, rel=0.01) and np.abs(got - want).max() < 0.01 * want.max()
    assert curves.weighted_density(np.array([5.0]), np.array([3]), grid) is None
    assert curves.weighted_density(np.zeros(0), np.zeros(0), grid) is None


def test_replicated_curves_are_spread_like_those_of_replicated_rows(spark):
    _, re, feats, x, y, npa = _fits(spark, n=1500, groups=5)
    post, n, limits = draws.posterior(re), 200, (0.0, float(np.exp(np.quantile(y, 0.9))))
    grid = np.linspace(*limits, 60)
    rows = curves.replicated_densities(feats.repartition(3), post, n, np.exp, limits, grid).toPandas()
    got = rows.pivot(index="draw", columns="point_index", values="density").to_numpy()
    sig, beta, u = _local_draws(post, n)
    mean = x @ np.nan_to_num(beta).T + u[:, np.searchsorted(post.group_ids, npa)].T
    rng, want, sizes = np.random.default_rng(0), [], []
    for d in range(n):
        prices = np.exp(mean[:, d] + sig[d] * rng.standard_normal(len(y)))
        prices = prices[(prices >= limits[0]) & (prices <= limits[1])]
        want.append(_curve(prices, grid)[0])
        sizes.append(len(prices))
    want = np.array(want)
    assert got.shape == want.shape
    error = want.std(axis=0) * np.sqrt(2 / n)
    assert (np.abs(got.mean(axis=0) - want.mean(axis=0)) < 4.5 * error + 1e-3 * want.max()).all()
    assert np.mean(got.std(axis=0)) == pytest.approx(np.mean(want.std(axis=0)), rel=0.1)
    size = rows.groupby("draw")["rows"].first()
    assert size.mean() == pytest.approx(np.mean(sizes), abs=5 * np.std(sizes) * np.sqrt(2 / n))
    assert size.std() == pytest.approx(np.std(sizes), rel=0.3)


def test_stored_replicates_are_computed_once_and_reused(spark, data_root, monkeypatch, tmp_path):
    import os

    from tractlens.plans import models

    folder = os.path.join(data_root, "sf0.001")
    path = str(tmp_path / "replicates")
    monkeypatch.setattr(models, "PREDICTIVE_DRAWS", 12)
    first = models.stored_replicate_means(spark, folder, path).toPandas()
    assert sorted(first["draw"].unique()) == list(range(12))
    monkeypatch.setattr(models, "PREDICTIVE_DRAWS", 20)
    again = models.stored_replicate_means(spark, folder, path).toPandas()
    assert sorted(again["draw"].unique()) == list(range(20))
    monkeypatch.setattr(models, "PREDICTIVE_DRAWS", 12)
    monkeypatch.setattr(models.linear, "fit_linear_mixed", None)  # a stored table needs no fit
    again = models.stored_replicate_means(spark, folder, path).toPandas()
    assert sorted(again["draw"].unique()) == list(range(12)) and len(again) == len(first)


def test_wide_and_error_bar_contrast_tables_agree(spark, data_root):
    import os

    from tractlens.plans import models

    folder = os.path.join(data_root, "sf0.001")
    wide = {r["model"]: r for r in models.contrast_summary_wide(spark, folder).collect()}
    bars = models.contrast_estimates(spark, folder).collect()
    assert set(wide) == {"fe", "re"} and len(bars) == 2 * len(models.CONTRAST_LABELS)
    for b in bars:
        w = wide[b["model"]]
        for stat, col in (("point", "mean"), ("lower", "lower"), ("upper", "upper"), ("sd", "sd")):
            assert w[f"{b['contrast']}_{stat}"] == pytest.approx(b[col], rel=1e-12, abs=1e-12)
        assert b["err_below"] == pytest.approx(b["mean"] - b["lower"], abs=1e-12)
        assert b["err_above"] == pytest.approx(b["upper"] - b["mean"], abs=1e-12)


def test_model_comparison_repeats_r2_and_waic(spark, data_root):
    import os

    from tractlens.plans import models

    folder = os.path.join(data_root, "sf0.001")
    both = {r["model"]: r for r in models.model_comparison(spark, folder).collect()}
    r2 = {r["model"]: r for r in models.bayes_r2(spark, folder).collect()}
    w = {r["model"]: r for r in models.waic(spark, folder).collect()}
    assert set(both) == set(r2) == set(w) == {"fe", "re"}
    for m, row in both.items():
        assert row["r2_mean"] == pytest.approx(r2[m]["mean"], rel=1e-12)
        assert row["r2_lower"] == pytest.approx(r2[m]["lower"], rel=1e-12)
        assert row["waic"] == pytest.approx(w[m]["waic"], rel=1e-9)
        assert row["rows"] == w[m]["rows"] and row["target"] == models.PRESET.target
