"""The model grid against single fits, and its store."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens.functions import targets
from tractlens.models import contrasts, design, linear
from tractlens.models import grid as solver
from tractlens.plans import grid, inputs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def store(tmp_path_factory):
    return str(tmp_path_factory.mktemp("fits"))


@pytest.fixture(scope="module")
def summary(spark, folder, store):
    return grid.model_summaries(spark, folder, store).toPandas()


def test_every_model_has_every_contrast(summary):
    assert len(summary) == 256 * 9 and not summary.duplicated([*grid.NAME, "contrast"]).any()
    assert (summary["estimate"].isna() == summary["std_error"].isna()).all() and (summary["std_error"].dropna() > 0).all()


def cell(summary, cohort, variables, effect, target):
    own = summary[(summary[grid.NAME] == [cohort, variables, effect, target]).all(axis=1)]
    return own.set_index("contrast")


@pytest.mark.parametrize("effect", ["fe", "re"])
@pytest.mark.parametrize("cohort, target", [("sold_by_human", "log_sp"), ("sold_to_human", "sp_root3")])
def test_house_models_equal_single_fits(spark, folder, summary, effect, cohort, target):
    spec = design.ModelSpec(cohort=grid.COHORTS[cohort], target=target)
    frame = design.model_frame(inputs.cohort_rows(spark, folder, spec.cohort), spec).cache()
    des = design.build_design(frame, spec)
    features = design.with_features(frame, des)
    fit = linear.fit_linear(features, des) if effect == "fe" else linear.fit_linear_mixed(features, des)
    got = cell(summary, cohort, "house_only", effect, target)
    for name, estimate, error in contrasts.contrast_rows(fit, spec, {**contrasts.GAP_CONTRASTS, **contrasts.DISCOUNT_CONTRASTS}):
        assert got.loc[name, "rows"] == fit.n
        assert got.loc[name, "estimate"] == pytest.approx(estimate, abs=0.01 * error)
        assert got.loc[name, "std_error"] == pytest.approx(error, rel=0.01)


@pytest.mark.parametrize(
    "cohort, variables, target",
    [("sold_by_human", "assessment", "profit"), ("sold_to_human", "neighborhood_with_demographics", "sp"), ("sold_by_human", "demographics_only", "log_profit")],
)
def test_models_equal_least_squares_on_their_own_rows(spark, folder, summary, cohort, variables, target):
    spec = grid.wide_spec(cohort)
    model = next(m for m in grid.models_of(cohort) if m.name == f"{cohort}/{variables}/fe/{target}")
    rows = grid.cohort_frame(spark, folder, spec).withColumn("y", targets.target(target)).toPandas()
    used = [c for s in model.sets for c in grid.SETS[s]]
    numeric = [c for c in used if c in spec.numeric]
    rows = rows[rows[["y", *numeric]].notna().all(axis=1)]
    x = [np.ones(len(rows))] + [(rows[c] - rows[c].mean()).to_numpy(float) for c in numeric]
    x += [x[1 + numeric.index(a)] * x[1 + numeric.index(b)] for a, b in spec.products if f"{a}:{b}" in used]
    x += [(rows[c] == v).to_numpy(float) for c in used if c == "sale_year" for v in sorted(rows[c].unique())[1:]]
    race, kind = rows[spec.race_col], rows[spec.type_col]
    races, kinds = ([v for v in sorted(s.unique()) if v != base] for s, base in ((race, spec.race_base), (kind, spec.type_base)))
    names = {}
    for r in races:
        names[f"{spec.race_col}={r}"] = (race == r).to_numpy(float)
    for k in kinds:
        names[f"{spec.type_col}={k}"] = (kind == k).to_numpy(float)
        names |= {f"{spec.race_col}={r}:{spec.type_col}={k}": ((race == r) & (kind == k)).to_numpy(float) for r in races}
    matrix = np.column_stack([*x, *names.values()])
    scale = np.linalg.norm(matrix, axis=0)
    scale[scale == 0] = 1
    y = rows["y"].to_numpy(float)
    b, _, rank, _ = np.linalg.lstsq(matrix / scale, y, rcond=1e-9)
    s2 = ((y - matrix / scale @ b) ** 2).sum() / (len(y) - rank)
    cov = np.linalg.pinv((matrix / scale).T @ (matrix / scale), rcond=1e-12) * s2
    got, symbols = cell(summary, cohort, variables, "fe", target), contrasts.symbol_terms(spec)
    for name, weights in {**contrasts.GAP_CONTRASTS, **contrasts.DISCOUNT_CONTRASTS}.items():
        c = np.zeros(len(b))
        for symbol, weight in weights.items():
            c[len(x) + list(names).index(symbols[symbol])] = weight
        error = np.sqrt(c / scale @ cov @ (c / scale))
        assert got.loc[name, "rows"] == len(rows)
        assert got.loc[name, "estimate"] == pytest.approx(c / scale @ b, abs=0.01 * error)
        assert got.loc[name, "std_error"] == pytest.approx(error, rel=0.01)


def test_coefficients_belong_to_the_original_columns(spark, folder, store):
    fits = grid.stored_fits(spark, store).where("model = 'sold_by_human/house_only/fe/log_sp'").first()
    spec = design.ModelSpec()
    frame = design.model_frame(inputs.cohort_rows(spark, folder, spec.cohort), spec).cache()
    des = design.build_design(frame, spec)
    want = linear.fit_linear(design.with_features(frame, des), des)
    for term, estimate, error in zip(fits["terms"], fits["estimates"], fits["std_errors"]):
        at = want.terms.index(term)
        assert estimate == pytest.approx(want.estimate[at], rel=1e-4, abs=1e-4 * error)
        assert error == pytest.approx(np.sqrt(want.cov[at, at]), rel=1e-3)


def test_stored_models_are_not_fitted_again(spark, folder, store, summary, monkeypatch, tmp_path):
    os.makedirs(os.path.join(store, "fits-cut-off"))  # a write that never ended
    fitted = []
    plain = solver.fit_models
    monkeypatch.setattr(solver, "fit_models", lambda sums, models, spark: fitted.extend(m.name for m in models) or plain(sums, models, spark))
    gone = next(p for p in sorted(os.listdir(store)) if os.path.exists(os.path.join(store, p, "_SUCCESS")))
    os.rename(os.path.join(store, gone, "_SUCCESS"), os.path.join(store, gone, "_cut"))
    lost = {r["model"] for r in spark.read.parquet(os.path.join(store, gone)).select("model").collect()}
    grid.write_model_summaries(spark, folder, str(tmp_path / "summary"), store)
    assert set(fitted) == lost and 0 < len(lost) < 256
    back = spark.read.csv(str(tmp_path / "summary"), header=True, nullValue="NA", inferSchema=True)
    assert back.count() == len(summary)
    assert back.agg(F.sum("estimate")).first()[0] == pytest.approx(summary["estimate"].sum(), rel=1e-4)


def test_sales_of_all_cohorts_are_prepared_in_one_pass(spark, folder, store, summary, monkeypatch):
    passes, plain = [], inputs.analysis
    monkeypatch.setattr(inputs, "analysis", lambda *given: passes.append(given) or plain(*given))
    grid.fit_missing_models(spark, folder, store)
    assert len(passes) == 1


def test_rows_expand_to_what_spark_encodes(spark):
    spec = solver.WideSpec(numeric_columns=("a", "b"), factor_columns=("sale_year",), product_columns=(("a", "b"),))
    values = [(1.5, 2.0, 2019, "White", "iBuyer"), (0.0, -1.0, 2020, "Black/African American", "Other"), (3.0, 4.0, 2021, "White", "Other")]
    rows = spark.createDataFrame(values, f"a double, b double, sale_year int, {spec.race_col} string, {spec.type_col} string")
    des = design.build_design(rows, spec)
    got = rows.select(des.encode().alias("x"), F.array("a", "b").alias("n"), des.places().alias("p")).toPandas()
    assert np.array_equal(des.expand(np.stack(got["n"]), np.stack(got["p"])), np.stack(got["x"]))


def test_undetermined_contrasts_are_null():
    x = np.column_stack([np.ones(6), [0, 0, 0, 1, 1, 1], [0, 0, 0, 1, 1, 1], [0, 1, 0, 1, 0, 1]]).astype(float)
    y = np.arange(6.0)
    fit = linear.fit_ols(linear.Gram(x.T @ x, x.T @ y, y @ y, y.sum(), 6), list("iabc"))
    assert solver.contrast(fit, np.array([0.0, 1, 0, 0])) == (None, None)
    assert solver.contrast(fit, np.array([0.0, 1, 1, 0]))[0] == pytest.approx(fit.estimate[1])
