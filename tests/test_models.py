"""Fits from distributed aggregates against dense NumPy solutions on rows built here."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens.models import design, linear
from tractlens.operators.density import kernel_density

RACES = ["Black/African American", "White", "Other"]
TYPES = ["iBuyer", "Non-iBuyer (Personal)", "Non-iBuyer (Institutional)"]


def _rows(n=3000, seed=3, groups=12):
    rng = np.random.default_rng(seed)
    race = rng.choice(RACES, n)
    kind = rng.choice(TYPES, n)
    area = rng.normal(1800, 400, n)
    npa = rng.integers(1, groups + 1, n)
    u = rng.normal(0, 0.3, groups + 1)
    y = (12 + 0.0004 * area + 0.2 * (race == "White") + 0.1 * (kind == "Non-iBuyer (Personal)")
         + 0.15 * ((race == "White") & (kind == "Non-iBuyer (Personal)")) + u[npa] + rng.normal(0, 0.2, n))
    return [(int(i), float(y[i]), int(npa[i]), str(race[i]), str(kind[i]), float(area[i])) for i in range(n)]


SCHEMA = "deed_id long, y double, npa_id int, race_desc_seller string, buyer_full_entity_type string, finished_area double"


class _Spec(design.ModelSpec):
    @property
    def numeric(self):
        return ("finished_area",)

    @property
    def factors(self):
        return ("race_desc_seller", "buyer_full_entity_type")


def _dense(frame_pd, des):
    x = []
    for _, r in frame_pd.iterrows():
        v = [1.0, r["finished_area"]]
        for f in des.spec.factors:
            v += [float(r[f] == lv) for lv in des.levels[f] if lv != des.bases[f]]
        for rl in des.levels["race_desc_seller"]:
            if rl == des.bases["race_desc_seller"]:
                continue
            for tl in des.levels["buyer_full_entity_type"]:
                if tl == des.bases["buyer_full_entity_type"]:
                    continue
                v.append(float(r["race_desc_seller"] == rl and r["buyer_full_entity_type"] == tl))
        x.append(v)
    return np.array(x), frame_pd["y"].to_numpy()


def test_design_and_ols_match_numpy(spark):
    frame = spark.createDataFrame(_rows(), SCHEMA)
    spec = _Spec()
    des = design.build_design(frame, spec)
    assert des.bases["race_desc_seller"] == "Black/African American" and des.bases["buyer_full_entity_type"] == "iBuyer"
    assert len(des.terms) == 1 + 1 + 2 + 2 + 4
    fit = linear.fit_linear(design.with_features(frame, des), des)
    x, y = _dense(frame.toPandas().sort_values("deed_id"), des)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    s2 = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
    assert fit.estimate == pytest.approx(beta, rel=1e-7, abs=1e-9)
    assert np.sqrt(np.diag(fit.cov)) == pytest.approx(se, rel=1e-6)
    assert fit.r2 == pytest.approx(1 - resid @ resid / np.sum((y - y.mean()) ** 2), rel=1e-9)
    w = fit.coefficient("race_desc_seller=White")
    assert w == pytest.approx(0.2, abs=0.05)


def test_aliased_term_has_no_estimate(spark):
    rows = [(i, y, n, r, t, a) for i, y, n, r, t, a in _rows(600) if not (r == "Other" and t == "iBuyer")]
    rows = [(i, y, n, r, "iBuyer" if r == "Other" else t, a) for i, y, n, r, t, a in rows]
    frame = spark.createDataFrame(rows, SCHEMA)
    des = design.build_design(frame, _Spec())
    fit = linear.fit_linear(design.with_features(frame, des), des)
    table = {t: e for t, e, _, _ in fit.table()}
    # 'Other' sellers only ever sell to iBuyers, so their interactions are not estimable.
    assert table["race_desc_seller=Other:buyer_full_entity_type=Non-iBuyer (Personal)"] is None
    assert table["race_desc_seller=White"] is not None


def _dense_reml(x, y, g, lam):
    n, p = x.shape
    ids = np.unique(g)
    z = (g[:, None] == ids[None, :]).astype(float)
    v = np.eye(n) + lam * z @ z.T
    vi = np.linalg.inv(v)
    a = x.T @ vi @ x
    b = np.linalg.solve(a, x.T @ vi @ y)
    r = y - x @ b
    rss = r @ vi @ r
    s2 = rss / (n - p)
    ll = -0.5 * ((n - p) * np.log(s2) + np.linalg.slogdet(v)[1] + np.linalg.slogdet(a)[1])
    return ll, b, s2, vi, r, z


def test_reml_matches_dense_solution(spark):
    rows = _rows(400, seed=11, groups=8)
    frame = spark.createDataFrame(rows, SCHEMA)
    des = design.build_design(frame, _Spec())
    fit = linear.fit_linear_mixed(design.with_features(frame, des), des)
    x, y = _dense(frame.toPandas().sort_values("deed_id"), des)
    g = frame.toPandas().sort_values("deed_id")["npa_id"].to_numpy()
    lam_hat = (fit.tau / fit.sigma) ** 2
    grid = np.exp(np.linspace(np.log(lam_hat) - 1, np.log(lam_hat) + 1, 41))
    lls = [_dense_reml(x, y, g, lam)[0] for lam in grid]
    assert _dense_reml(x, y, g, lam_hat)[0] >= max(lls) - 1e-6
    ll, b, s2, vi, r, z = _dense_reml(x, y, g, lam_hat)
    assert fit.estimate == pytest.approx(b, rel=1e-6, abs=1e-8)
    assert fit.sigma == pytest.approx(np.sqrt(s2), rel=1e-6)
    se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ vi @ x)))
    assert np.sqrt(np.diag(fit.cov)) == pytest.approx(se, rel=1e-5)
    blup = lam_hat * z.T @ vi @ r
    assert fit.group_effect == pytest.approx(blup, rel=1e-5, abs=1e-9)
    assert fit.tau == pytest.approx(0.3, rel=0.6)


def test_kernel_density_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vals = rng.lognormal(12.5, 0.4, 4000)
    df = spark.createDataFrame([(float(v),) for v in vals], "p double").repartition(5)
    got = kernel_density(df, "p").orderBy("point_index").toPandas()
    n = len(vals)
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    h = 0.9 * min(vals.std(ddof=1), (q3 - q1) / 1.34) * n ** -0.2
    grid = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 1024)
    want = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (n * h * np.sqrt(2 * np.pi))
    assert got["x"].to_numpy() == pytest.approx(grid, rel=1e-12)
    assert got["density"].to_numpy() == pytest.approx(want, rel=1e-9, abs=1e-18)
    assert float(np.trapezoid(want, grid)) == pytest.approx(1.0, abs=1e-3)


def test_design_long_lists_nonzero_terms(spark):
    frame = spark.createDataFrame(_rows(50), SCHEMA)
    des = design.build_design(frame, _Spec())
    long = design.design_long(frame, des)
    per_row = long.groupBy("deed_id").agg(F.count("*").alias("k")).agg(F.min("k"), F.max("k")).first()
    assert per_row[0] >= 2 and per_row[1] <= 5
    assert long.where(F.col("value") == 0).count() == 0


def test_many_responses_in_one_pass_match_one_at_a_time(spark):
    rows = _rows(900)
    # A second response missing on every seventh row, a third on rows with small areas.
    data = [(i, y, n, r, t, a, None if i % 7 == 0 else y * 2 + 1, y if a > 1700 else None) for i, y, n, r, t, a in rows]
    frame = spark.createDataFrame(data, SCHEMA + ", y2 double, y3 double")
    des = design.build_design(frame, _Spec())
    feats = design.with_features(frame, des).withColumn("ys", F.array("y", "y2", "y3")).cache()
    p = len(des.terms)
    grams = linear.gram_many(feats.select("x", "ys"), p, 3)
    groups = linear.group_sums_many(feats.select("npa_id", "x", "ys"), "npa_id", p, 3)
    for t, col in enumerate(("y", "y2", "y3")):
        one = feats.where(F.col(col).isNotNull()).select("npa_id", "x", F.col(col).alias("y"))
        g = linear.gram(one, p)
        assert grams[t].n == g.n
        assert grams[t].xtx == pytest.approx(g.xtx, rel=1e-12)
        assert grams[t].xty == pytest.approx(g.xty, rel=1e-12)
        assert grams[t].xsum == pytest.approx(g.xsum, rel=1e-12)
        assert (grams[t].yty, grams[t].ysum) == pytest.approx((g.yty, g.ysum), rel=1e-12)
        ids, n, s, ty = linear.group_sums(one, "npa_id", p)
        assert list(groups[t][0]) == list(ids)
        assert groups[t][1] == pytest.approx(n) and groups[t][3] == pytest.approx(ty, rel=1e-12)
        assert groups[t][2] == pytest.approx(s, rel=1e-12)


def test_grid_models_label_every_fitted_model(spark, data_root):
    import os

    from tractlens.plans import models

    rows = models.grid_models(spark, os.path.join(data_root, "odd")).collect()
    assert len(rows) == 2 * len(models.GRID_TARGETS)
    assert {(r["effect"], r["target"]) for r in rows} == {(e, t) for e in ("fe", "re") for t in models.GRID_TARGETS}
    for r in rows:
        assert r["cohort"] == models.PRESET.cohort and r["feature_set"] == "house"
        assert r["terms"] >= r["estimated_terms"] > 0 and r["rows"] > 0
        assert r["target_label"] == {"sp": "Sale Price", "log_sp": "Log Sale Price"}.get(r["target"])


def test_decode_factors_restores_levels_bases_and_zero_numbers(spark):
    rows = _rows(300, seed=4, groups=3)
    # A zero area is absent from the long design and must come back as 0.0.
    rows[0] = (rows[0][0], rows[0][1], rows[0][2], rows[0][3], rows[0][4], 0.0)
    frame = spark.createDataFrame(rows, SCHEMA)
    des = design.build_design(frame, _Spec())
    long = design.design_long(frame, des)
    got = design.decode_factors(long, des, ["race_desc_seller", "buyer_full_entity_type", "finished_area", "no_such_column"])
    assert got.columns == ["deed_id", "race_desc_seller", "buyer_full_entity_type", "finished_area"]
    back = {r["deed_id"]: r for r in got.collect()}
    assert len(back) == len(rows)
    for deed, _, _, race, kind, area in rows:
        r = back[deed]
        assert (r["race_desc_seller"], r["buyer_full_entity_type"]) == (race, kind)
        assert r["finished_area"] == pytest.approx(area, rel=1e-12, abs=0.0)


def test_levels_with_a_colon_are_decoded(spark):
    from tractlens.models import design

    spec = design.ModelSpec()
    levels = {f: ["AIR", "GAS: DUCTED"] for f in spec.factors}
    made = design.Design(spec, levels, {f: "AIR" for f in spec.factors})
    long = spark.createDataFrame(
        [(1, "(Intercept)", 1.0), (1, "heat=GAS: DUCTED", 1.0), (2, "(Intercept)", 1.0)], "deed_id long, term string, value double"
    )
    got = {r["deed_id"]: r["heat"] for r in design.decode_factors(long, made, ["heat"]).collect()}
    assert got == {1: "GAS: DUCTED", 2: "AIR"}
