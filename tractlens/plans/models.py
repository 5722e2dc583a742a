"""Model jobs: responses, model frames, design matrices, fits, contrasts and typical homes."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions import targets
from tractlens.models import contrasts, design, draws, linear, logistic
from tractlens.models.curves import replicated_densities
from tractlens.operators import describe, shares, summaries
from tractlens.operators.density import density_grid, kernel_density
from tractlens.plans import inputs
from tractlens.plans.sqlparts import ANALYSIS_CHAIN, CHAINS_CTE
from tractlens.schemas import HOUSE_LABELS, HOUSE_NUMERIC
from tractlens.session import file_status, in_columns, materialize

PRESET = design.ModelSpec()

CENTER_COLUMNS = (
    "sale_price",
    "finished_area",
    "total_sqft",
    "year_built",
    "bedrooms",
    "full_baths",
    "half_baths",
    "fireplaces",
    "story",
    "prev_assessed_value",
    "days_since_prev_assessment",
)
MODE_COLUMNS = (
    "race_desc_seller",
    "race_desc_buyer",
    "entity_type_coarse_seller",
    "entity_type_coarse_buyer",
    "buyer_full_entity_type",
    "seller_full_entity_type",
    "buyer_entity",
    "seller_entity",
    *HOUSE_LABELS,
    "sale_year",
)


# Responses -------------------------------------------------------------------


def target_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model responses of each prepared sale; undefined values are null."""
    a = inputs.analysis(spark, data_dir)
    return a.select("deed_id", *[targets.target(t).alias(t) for t in targets.RESPONSES])


_TARGET_COLUMNS_SQL = """SELECT deed_id, sale_price AS sp,
       CASE WHEN sale_price > 0 THEN ln(sale_price) END AS log_sp,
       CASE WHEN sale_price >= 0 THEN pow(sale_price, 1.0 / 2) END AS sp_root2,
       CASE WHEN sale_price >= 0 THEN pow(sale_price, 1.0 / 3) END AS sp_root3,
       CASE WHEN sale_price >= 0 THEN pow(sale_price, 1.0 / 4) END AS sp_root4,
       CASE WHEN sale_price >= 0 THEN pow(sale_price, 1.0 / 5) END AS sp_root5,
       profit, CASE WHEN profit > 0 THEN ln(profit) END AS log_profit
FROM analysis"""

TARGET_TRANSFORMS_SQL = f"WITH {ANALYSIS_CHAIN}\n{_TARGET_COLUMNS_SQL}"


def target_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transformed responses back in dollars, one row per deed and transformed target."""
    t = target_transform(spark, data_dir)
    names = [n for n, (_, kind, _) in targets.RESPONSES.items() if kind != "identity"]
    stacked = t.select(
        "deed_id",
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("target"), targets.target_inverse(n, n).alias("dollars")) for n in names])
        ).alias("_t"),
    )
    return stacked.select("deed_id", "_t.target", "_t.dollars")


# Model frame, design and fits -----------------------------------------------------


# Each transformed response back in dollars: exp for logs, the k-th power for k-th roots.
TARGET_ROUNDTRIP_SQL = f"""WITH {ANALYSIS_CHAIN},
t AS ({_TARGET_COLUMNS_SQL}),
long AS (SELECT deed_id, target, value
         FROM t UNPIVOT INCLUDE NULLS (value FOR target IN (log_sp, sp_root2, sp_root3, sp_root4, sp_root5, log_profit)))
SELECT deed_id, target,
       CASE WHEN target LIKE 'log%' THEN exp(value) ELSE pow(value, CAST(right(target, 1) AS DOUBLE)) END AS dollars
FROM long"""


def preset_frame(spark: SparkSession, data_dir: str, spec: design.ModelSpec = PRESET) -> DataFrame:
    rows = inputs.cohort_rows(spark, data_dir, spec.cohort)
    wide = inputs.indicators_wide(spark, data_dir) if spec.needs_indicators else None
    return design.model_frame(rows, spec, wide)


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns the preset price model fits on, incomplete rows dropped."""
    return preset_frame(spark, data_dir)


# frame: the preset model frame (first cohort, log price, house set) with the price in dollars.
MODEL_FRAME_CTE = """frame AS (
    SELECT deed_id, sale_price, ln(sale_price) AS y, npa_id, sale_year, race_desc_seller, buyer_full_entity_type,
           finished_area, year_built, story, fireplaces, full_baths, half_baths, bedrooms, total_sqft,
           built_use_style, grade, heat, fuel, foundation, external_wall
    FROM analysis
    WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer IN ('Personal', 'Institutional')
      AND sale_price > 0
      AND finished_area IS NOT NULL AND year_built IS NOT NULL AND story IS NOT NULL AND fireplaces IS NOT NULL
      AND full_baths IS NOT NULL AND half_baths IS NOT NULL AND bedrooms IS NOT NULL AND total_sqft IS NOT NULL)"""

MODEL_FRAME_SQL = f"""WITH {ANALYSIS_CHAIN},
{MODEL_FRAME_CTE}
SELECT deed_id, y, npa_id, finished_area, year_built, story, fireplaces, full_baths, half_baths, bedrooms, total_sqft,
       built_use_style, grade, heat, fuel, foundation, external_wall, sale_year, race_desc_seller, buyer_full_entity_type,
       sale_price
FROM frame"""


def _fitted(spark: SparkSession, data_dir: str, spec: design.ModelSpec = PRESET):
    # The frame is read three times (levels, Gram, group sums): write it once.
    frame = materialize(preset_frame(spark, data_dir, spec))
    des = design.build_design(frame, spec)
    feats = design.with_features(frame, des).select(spec.group, "y", "x")
    return frame, des, feats


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The preset model frame encoded as (deed_id, term, value) for every nonzero term."""
    frame = preset_frame(spark, data_dir)
    return design.design_long(frame, design.build_design(frame, PRESET))


_DESIGN_FACTORS = (*HOUSE_LABELS, "sale_year", "race_desc_seller", "buyer_full_entity_type")

# Long design of the preset frame: intercept, nonzero numeric terms, one dummy per non-base factor level
# (bases: race 'Black/African American', party type 'iBuyer', the least sale year, else the least level),
# and the race by party-type product for non-base pairs.
DESIGN_MATRIX_SQL = f"""WITH {ANALYSIS_CHAIN},
frame AS (
    SELECT deed_id, {", ".join(c if c != "sale_year" else "CAST(sale_year AS VARCHAR) AS sale_year" for c in _DESIGN_FACTORS)},
           {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in HOUSE_NUMERIC)}
    FROM analysis
    WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer IN ('Personal', 'Institutional')
      AND sale_price > 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in HOUSE_NUMERIC)}),
fl AS (SELECT deed_id, f, v FROM frame UNPIVOT (v FOR f IN ({", ".join(_DESIGN_FACTORS)}))),
bases AS (
    SELECT f, CASE f WHEN 'race_desc_seller' THEN 'Black/African American' WHEN 'buyer_full_entity_type' THEN 'iBuyer'
                     WHEN 'sale_year' THEN CAST(min(TRY_CAST(v AS INTEGER)) AS VARCHAR) ELSE min(v) END AS base
    FROM fl GROUP BY f),
nums AS (SELECT deed_id, term, value
         FROM (SELECT deed_id, {", ".join(HOUSE_NUMERIC)} FROM frame) UNPIVOT (value FOR term IN ({", ".join(HOUSE_NUMERIC)})))
SELECT deed_id, 'intercept' AS term, 1.0 AS value FROM frame
UNION ALL
SELECT deed_id, term, value FROM nums WHERE value <> 0
UNION ALL
SELECT fl.deed_id, fl.f || '=' || fl.v AS term, 1.0 AS value FROM fl JOIN bases USING (f) WHERE fl.v <> bases.base
UNION ALL
SELECT deed_id, 'race_desc_seller=' || race_desc_seller || ':buyer_full_entity_type=' || buyer_full_entity_type AS term,
       1.0 AS value
FROM frame WHERE race_desc_seller <> 'Black/African American' AND buyer_full_entity_type <> 'iBuyer'"""


# Variables recovered from the preset design matrix by design_decoded.
DECODED_VARIABLES = ("race_desc_seller", "buyer_full_entity_type", "sale_year", "finished_area")


def design_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller race, buyer type, sale year and area of each fitted row, recovered from the preset design matrix alone."""
    frame = preset_frame(spark, data_dir)
    des = design.build_design(frame, PRESET)
    return design.decode_factors(design.design_long(frame, des), des, DECODED_VARIABLES)


DESIGN_DECODED_SQL = f"""WITH {ANALYSIS_CHAIN},
{MODEL_FRAME_CTE}
SELECT deed_id, race_desc_seller, buyer_full_entity_type, CAST(sale_year AS VARCHAR) AS sale_year,
       CAST(finished_area AS DOUBLE) AS finished_area
FROM frame"""


def linear_fit(spark: SparkSession, data_dir: str, spec: design.ModelSpec = PRESET) -> tuple[linear.LinearFit, design.Design]:
    _, des, feats = _fitted(spark, data_dir, spec)
    return linear.fit_linear(feats, des), des


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the preset price model with standard errors."""
    fit, _ = linear_fit(spark, data_dir)
    return spark.createDataFrame(fit.table(), "term string, estimate double, std_error double, n bigint")


def mixed_fit(spark: SparkSession, data_dir: str, spec: design.ModelSpec = PRESET) -> linear.MixedFit:
    _, des, feats = _fitted(spark, data_dir, spec)
    return linear.fit_linear_mixed(feats, des)


def fit_linear_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """REML fit of the preset price model with a random intercept per neighborhood."""
    fit = mixed_fit(spark, data_dir)
    rows = [(t, e, s) for t, e, s, _ in fit.table()]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double")


def group_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conditional neighborhood intercepts of the mixed price model."""
    fit = mixed_fit(spark, data_dir)
    rows = [(int(g), int(n), float(e)) for g, n, e in zip(fit.group_ids, fit.group_rows, fit.group_effect)]
    return spark.createDataFrame(rows, "npa_id int, rows bigint, effect double")


def _contrast_query(spark: SparkSession, data_dir: str, table: dict, key: str = "contrast") -> DataFrame:
    fit, des = linear_fit(spark, data_dir)
    return contrasts.contrast_frame(spark, contrasts.contrast_rows(fit, des.spec, table), key)


def gap_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """White minus Black price gap per buyer type and differences of gaps."""
    return _contrast_query(spark, data_dir, contrasts.GAP_CONTRASTS)


def discount_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller race: person versus iBuyer and person versus institution price differences."""
    return _contrast_query(spark, data_dir, contrasts.DISCOUNT_CONTRASTS)


def cell_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six race by buyer-type cells relative to a Black seller selling to an iBuyer."""
    return _contrast_query(spark, data_dir, contrasts.CELL_CONTRASTS, key="cell")


# The model grid ---------------------------------------------------------------------------

# Responses of the grid: the four price roots fitted by default, plus log price and price.
GRID_TARGETS = ("sp_root2", "sp_root3", "sp_root4", "sp_root5", "log_sp", "sp")


def fit_grid(spark: SparkSession, data_dir: str, targets_: tuple[str, ...] = GRID_TARGETS, spec: design.ModelSpec = PRESET) -> DataFrame:
    """Coefficients of the price model for each effect type ('fe', 're') and response, all from one pass.

    The responses share the design, so one pass over the rows gives every
    response's Gram statistics and one grouped aggregate gives every
    response's per-neighborhood sums; each response still uses exactly its
    own complete rows (a log needs a positive price, a root a non-negative one).
    """
    rows = inputs.cohort_rows(spark, data_dir, spec.cohort)
    wide = inputs.indicators_wide(spark, data_dir) if spec.needs_indicators else None
    # Rows complete in everything but the response; each response is null where undefined.
    frame = design.model_frame(rows, replace(spec, target="sp"), wide)
    frame = materialize(frame.withColumn("ys", F.array(*[targets.target(t) for t in targets_])))
    des = design.build_design(frame, spec)
    feats = design.with_features(frame, des).select(spec.group, "x", "ys")
    p, q = len(des.terms), len(targets_)
    grams = linear.gram_many(feats, p, q)
    groups = linear.group_sums_many(feats, spec.group, p, q)
    out = []
    for t, g, grp in zip(targets_, grams, groups):
        for effect, fit in (("fe", linear.fit_ols(g, des.terms)), ("re", linear.fit_reml(g, grp, des.terms))):
            model_id = f"{effect}_{replace(spec, target=t).name}"
            out += [(model_id, effect, t, term, est, se, fit.n) for term, est, se, *_ in fit.table()]
    return spark.createDataFrame(
        out, "model_id string, effect string, target string, term string, estimate double, std_error double, n bigint"
    )


def grid_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per model of the grid with its labels (effect, cohort, feature set, response), terms and rows."""
    per_model = fit_grid(spark, data_dir).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("terms"), F.count("estimate").alias("estimated_terms"), F.max("n").alias("rows")
    )
    return summaries.model_labels(per_model)


def write_fit_grid(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Store the grid's coefficients partitioned by model, replacing only the models this run fitted."""
    (
        fit_grid(spark, data_dir)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("model_id")
        .parquet(out_path)
    )


# Posterior draws and the summaries formed within them --------------------------------


def both_fits(spark: SparkSession, data_dir: str, spec: design.ModelSpec = PRESET) -> tuple[dict, design.Design, DataFrame]:
    """The least-squares ('fe') and random-intercept ('re') fits of ``spec`` from one Gram pass."""
    _, des, feats = _fitted(spark, data_dir, spec)
    p = len(des.terms)
    g = linear.gram(feats, p)
    fits = {
        "fe": linear.fit_ols(g, des.terms),
        "re": linear.fit_reml(g, linear.group_sums(feats, spec.group, p), des.terms),
    }
    return fits, des, feats


def posterior_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joint posterior draws (draw, term, value) of the preset least-squares price model's coefficients and scale."""
    fit, _ = linear_fit(spark, data_dir)
    post = draws.posterior(fit)
    return draws.draws_long(draws.draw_table(spark, post), post)


def _named_contrasts(spec: design.ModelSpec) -> dict[str, tuple[str, dict[str, float]]]:
    names = contrasts.symbol_terms(spec)
    out = {}
    for family, table in (("gap", contrasts.GAP_CONTRASTS), ("discount", contrasts.DISCOUNT_CONTRASTS), ("cell", contrasts.CELL_CONTRASTS)):
        if family == "cell" and spec.cohort != "sold_by_person":
            continue
        for name, weights in table.items():
            out[name] = (family, {names[sym]: w for sym, w in weights.items()})
    return out


def contrast_draw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap, discount and cell contrasts formed within each posterior draw of both price models, then summarized."""
    fits, des, _ = both_fits(spark, data_dir)
    named = _named_contrasts(des.spec)
    family = F.create_map(*[x for n, (fam, _) in named.items() for x in (F.lit(n), F.lit(fam))])
    parts = []
    for model, fit in fits.items():
        table = draws.draw_table(spark, draws.posterior(fit))
        values = draws.contrast_draws(table, fit.terms, {n: w for n, (_, w) in named.items()})
        parts.append(values.withColumn("model", F.lit(model)))
    stacked = materialize(parts[0].unionByName(parts[1]))
    return draws.draw_summary(stacked, ["model", "contrast"]).select(
        "model", family[F.col("contrast")].alias("family"), "contrast", "mean", "sd", "lower", "upper", "draws"
    )


def contrast_summary_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per price model with every contrast's lower bound, point, upper bound and sd as columns."""
    names = list(_named_contrasts(PRESET))
    return summaries.summary_wide(contrast_draw_summary(spark, data_dir), ["model"], "contrast", names)


# Contrast name -> (seller race, buyer type) for the error-bar rows; gaps are per buyer
# type (race "White - Black"), discounts per race (buyer "Personal - iBuyer" or "Personal - Institutional").
CONTRAST_LABELS = (
    ("gap_ibuyer", "White - Black", "iBuyer"),
    ("gap_personal", "White - Black", "Personal"),
    ("gap_institutional", "White - Black", "Institutional"),
    ("personal_vs_ibuyer_black", "Black", "Personal - iBuyer"),
    ("personal_vs_ibuyer_white", "White", "Personal - iBuyer"),
    ("personal_vs_institutional_black", "Black", "Personal - Institutional"),
    ("personal_vs_institutional_white", "White", "Personal - Institutional"),
    ("black_to_ibuyer", "Black", "iBuyer"),
    ("white_to_ibuyer", "White", "iBuyer"),
    ("black_to_personal", "Black", "Personal"),
    ("white_to_personal", "White", "Personal"),
    ("black_to_institutional", "Black", "Institutional"),
    ("white_to_institutional", "White", "Institutional"),
)


def contrast_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller race by buyer type rows of each contrast's mean, sd, interval and error-bar lengths, per price model."""
    labels = spark.createDataFrame(list(CONTRAST_LABELS), "contrast string, race string, buyer_type string")
    bars = summaries.error_bars(contrast_draw_summary(spark, data_dir), labels, "contrast")
    return bars.select(
        "model", "family", "contrast", "race", "buyer_type", "mean", "sd", "lower", "upper", "err_below", "err_above"
    )


def write_contrast_summary(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the wide contrast summary as CSV with a header ('NA' for missing) and read it back typed."""
    wide = contrast_summary_wide(spark, data_dir)
    wide.write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(out_path)
    return spark.read.option("header", True).option("nullValue", "NA").schema(wide.schema).csv(out_path)


def bayes_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bayesian R-squared of both price models: var(mu) / (var(mu) + sigma^2) per draw, summarized."""
    fits, _, _ = both_fits(spark, data_dir)
    parts = []
    for model, fit in fits.items():
        post = draws.posterior(fit)
        parts.append(draws.r2_draws(draws.draw_table(spark, post), fit, post).withColumn("model", F.lit(model)))
    stacked = materialize(parts[0].unionByName(parts[1]))
    return draws.draw_summary(stacked, ["model"], "r2")


def waic(spark: SparkSession, data_dir: str) -> DataFrame:
    """WAIC of both price models, exact under each model's posterior."""
    fits, des, feats = both_fits(spark, data_dir)
    parts = [
        draws.waic(feats, draws.posterior(fit), group=des.spec.group).select(F.lit(model).alias("model"), "*")
        for model, fit in fits.items()
    ]
    return parts[0].unionByName(parts[1])


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per price model: Bayesian R-squared (mean, sd, interval) beside WAIC, both from one fit pass.

    The two statistics are not comparable across response transforms (no
    Jacobian is added), only across the models of one response.
    """
    fits, des, feats = both_fits(spark, data_dir)
    r2_parts, waic_parts = [], []
    for model, fit in fits.items():
        post = draws.posterior(fit)
        r2_parts.append(draws.r2_draws(draws.draw_table(spark, post), fit, post).withColumn("model", F.lit(model)))
        waic_parts.append(draws.waic(feats, post, group=des.spec.group).select(F.lit(model).alias("model"), "*"))
    r2 = draws.draw_summary(materialize(r2_parts[0].unionByName(r2_parts[1])), ["model"], "r2").select(
        "model",
        F.col("mean").alias("r2_mean"),
        F.col("sd").alias("r2_sd"),
        F.col("lower").alias("r2_lower"),
        F.col("upper").alias("r2_upper"),
        F.col("draws").alias("r2_draws"),
    )
    return r2.join(waic_parts[0].unionByName(waic_parts[1]), "model", "full").select(
        F.lit(des.spec.target).alias("target"), "*"
    )


# The resale outcome model ----------------------------------------------------------------

OUTCOME_VARIANTS = ("housing", "assessment")


def outcome_fits(spark: SparkSession, data_dir: str) -> Iterator[tuple[str, logistic.LogisticFit, design.Design]]:
    """Logistic random-intercept fits of sold-to-institution on the resale cohort, whose rows are prepared once for all variants."""
    specs = [design.OutcomeSpec(variant=v) for v in OUTCOME_VARIANTS]
    columns = dict.fromkeys(c for s in specs for c in (s.group, *s.numeric, *s.factors))
    rows = in_columns(inputs.cohort_rows(spark, data_dir, "resales").select("deed_id", "sale_price", "sold_to_institutional", *columns))
    for spec in specs:
        frame = materialize(design.model_frame(rows, spec))
        des = design.build_design(frame, spec)
        feats = design.with_features(frame, des).select(spec.group, "y", "x")
        yield spec.variant, logistic.fit_logistic_mixed(feats, des), des


def fit_logistic_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds coefficients of selling to an institution, with a neighborhood random intercept, for both control sets; ``converged`` tells whether the fit settled."""
    rows = []
    for variant, fit, _ in outcome_fits(spark, data_dir):
        rows += [(variant, t, e, s, fit.n, fit.converged) for t, e, s in fit.table()]
    schema = "model string, term string, estimate double, std_error double, n bigint, converged boolean"
    return spark.createDataFrame(rows, schema)


def intermediary_table(fit: logistic.LogisticFit, spec: design.OutcomeSpec, races: list[str]) -> dict[str, dict[str, float]]:
    """ibuyer_gap_<race>: the intermediation coefficient plus that race's interaction (none for the base race)."""
    t = f"{spec.type_col}=1"
    out = {}
    for race in races:
        key = "ibuyer_gap_" + race.split("/")[0].lower()
        out[key] = {t: 1.0} if race == spec.race_base else {t: 1.0, f"{spec.race_col}={race}:{t}": 1.0}
    return out


def intermediary_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds effect of instant-offer intermediation on selling to an institution, per seller race, over draws."""
    parts = []
    for variant, fit, des in outcome_fits(spark, data_dir):
        table = intermediary_table(fit, des.spec, des.levels[des.spec.race_col])
        drawn = draws.draw_table(spark, draws.logistic_posterior(fit))
        parts.append(draws.contrast_draws(drawn, fit.terms, table).withColumn("model", F.lit(variant)))
    stacked = materialize(parts[0].unionByName(parts[1]))
    return draws.draw_summary(stacked, ["model", "contrast"])


# Posterior predictive checks ----------------------------------------------------------------

# Replicated outcomes per fitted row in the predictive checks.
PREDICTIVE_DRAWS = 5000


def _observed(rows: DataFrame, groupings: dict, value) -> DataFrame:
    """(grouping, group_label, rows, observed): the mean of ``value`` over the rows of each label."""
    items = F.array(*[F.struct(F.lit(n).alias("grouping"), F.coalesce(c.cast("string"), F.lit("NA")).alias("group_label")) for n, c in groupings.items()])
    return (
        rows.select(F.inline(items), value.alias("_v"))
        .groupBy("grouping", "group_label")
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("_v").alias("observed"))
    )


def predictive_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed mean sale price by buyer type, seller race and both, against means of prices replicated from the random-intercept model."""
    frame, des, feats = _fitted(spark, data_dir)
    spec = des.spec
    fit = linear.fit_linear_mixed(feats, des)
    groupings = {
        "buyer_type": F.col(spec.type_col),
        "race": F.col(spec.race_col),
        "both": F.concat_ws(" / ", F.col(spec.race_col), F.col(spec.type_col)),
    }
    rows = design.with_features(frame, des)
    rep = draws.replicate_group_means(
        rows, draws.posterior(fit), groupings, PREDICTIVE_DRAWS, "gaussian", targets.inverse_array(spec.target), group=spec.group
    )
    return draws.predictive_check(_observed(frame, groupings, F.col("sale_price")), materialize(rep))


def stored_replicate_means(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Replicated group means of the price model, computed once for each model, input and number of draws.

    The table lies in a folder of ``path`` named for the model, the fitted
    rows, the draw count and the seed. A rerun with the same four reads it
    instead of fitting and scoring again.
    """
    frame, des, feats = _fitted(spark, data_dir)
    spec = des.spec
    rows = feats.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*feats.columns).cast("decimal(38,0)"))).first()
    state = repr((spec, des.terms, tuple(rows), PREDICTIVE_DRAWS, draws.DEFAULT_SEED))
    path = f"{path}/replicates-{hashlib.sha256(state.encode()).hexdigest()[:24]}"
    if file_status(spark, f"{path}/_SUCCESS") is not None:
        return spark.read.parquet(path)
    fit = linear.fit_linear_mixed(feats, des)
    groupings = {
        "buyer_type": F.col(spec.type_col),
        "race": F.col(spec.race_col),
        "both": F.concat_ws(" / ", F.col(spec.race_col), F.col(spec.type_col)),
    }
    rep = draws.replicate_group_means(
        design.with_features(frame, des), draws.posterior(fit), groupings, PREDICTIVE_DRAWS, "gaussian",
        targets.inverse_array(spec.target), group=spec.group,
    )
    rep.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def predictive_group_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed share of resales sold to institutions by intermediation, seller race and both, against replicated shares."""
    spec = design.OutcomeSpec(variant="housing")
    frame, des, feats = _fitted(spark, data_dir, spec)
    fit = logistic.fit_logistic_mixed(feats, des)
    groupings = {
        "intermediation": F.col(spec.type_col),
        "race": F.col(spec.race_col),
        "both": F.concat_ws(" / ", F.col(spec.race_col), F.col(spec.type_col).cast("string")),
    }
    rows = design.with_features(frame, des)
    rep = draws.replicate_group_means(rows, draws.logistic_posterior(fit), groupings, PREDICTIVE_DRAWS, "bernoulli", group=spec.group)
    return draws.predictive_check(_observed(frame, groupings, F.col("y")), materialize(rep))


# Typical homes and scenarios -------------------------------------------------------


def numeric_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of every numeric model column over each cohort."""
    rows = inputs.all_cohort_rows(spark, data_dir, CENTER_COLUMNS)
    return describe.numeric_centers(rows, CENTER_COLUMNS, ("mean", "median"), ["cohort"]).select(
        "cohort", "stat", "column_name", "value"
    )


_CENTER_CASTS = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CENTER_COLUMNS)
_CENTER_CASTS_RESALE = ", ".join(
    f"CAST({'c.sale_price' if c == 'sale_price' else 'a.' + c} AS DOUBLE) AS {c}" for c in CENTER_COLUMNS
)

# center_rows: both price cohorts from the analysis table, resales as chains joined to the analysis row of their
# first sale with the chain's price; centers: every numeric column's mean and median, nulls skipped per column.
_CENTERS_CTE = f"""center_rows AS (
    SELECT 'sold_by_person' AS cohort, {_CENTER_CASTS} FROM analysis
    WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer IN ('Personal', 'Institutional')
    UNION ALL
    SELECT 'sold_to_person' AS cohort, {_CENTER_CASTS} FROM analysis
    WHERE entity_type_coarse_buyer = 'Personal' AND entity_type_coarse_seller IN ('Personal', 'Institutional')
    UNION ALL
    SELECT 'resales' AS cohort, {_CENTER_CASTS_RESALE}
    FROM chains c JOIN analysis a ON a.deed_id = c.first_deed_id
    WHERE c.bought_from = 'Personal' AND c.sold_to IN ('Personal', 'Institutional')),
center_long AS (SELECT cohort, column_name, value
                FROM center_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(CENTER_COLUMNS)}))),
centers AS (
    SELECT cohort, 'mean' AS stat, column_name, avg(value) AS value FROM center_long GROUP BY cohort, column_name
    UNION ALL
    SELECT cohort, 'median' AS stat, column_name, quantile_cont(value, 0.5) AS value FROM center_long
    GROUP BY cohort, column_name)"""

NUMERIC_CENTERS_SQL = f"""WITH {ANALYSIS_CHAIN},
{CHAINS_CTE},
{_CENTERS_CTE}
SELECT cohort, stat, column_name, value FROM centers"""


def categorical_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of every text model column and of sale year over each cohort."""
    rows = inputs.all_cohort_rows(spark, data_dir, MODE_COLUMNS)
    return describe.categorical_modes(rows, MODE_COLUMNS, "row_order", ["cohort"]).select(
        "cohort", "column_name", "mode", "rows"
    )


def _mode_select(prefix: str, race: str) -> str:
    cols = []
    for c in MODE_COLUMNS:
        if c == "race_desc_seller":
            cols.append(f"{race} AS race_desc_seller")
        else:
            cols.append(f"CAST({prefix}{c} AS VARCHAR) AS {c}")
    return ", ".join(cols)


# mode_rows: cohort rows as for the centers, with a row order (deed_id, first_deed_id for resales); modes: the
# value with most rows per column, ties going to the value whose least row order is least.
_MODES_CTE = f"""mode_rows AS (
    SELECT 'sold_by_person' AS cohort, deed_id AS row_order, {_mode_select("", "race_desc_seller")} FROM analysis
    WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer IN ('Personal', 'Institutional')
    UNION ALL
    SELECT 'sold_to_person' AS cohort, deed_id AS row_order, {_mode_select("", "race_desc_seller")} FROM analysis
    WHERE entity_type_coarse_buyer = 'Personal' AND entity_type_coarse_seller IN ('Personal', 'Institutional')
    UNION ALL
    SELECT 'resales' AS cohort, c.first_deed_id AS row_order, {_mode_select("a.", "coalesce(c.race_desc_seller, 'NA')")}
    FROM chains c JOIN analysis a ON a.deed_id = c.first_deed_id
    WHERE c.bought_from = 'Personal' AND c.sold_to IN ('Personal', 'Institutional')),
mode_long AS (SELECT cohort, row_order, column_name, value
              FROM mode_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(MODE_COLUMNS)}))),
mode_counts AS (SELECT cohort, column_name, value, count(*) AS rows, min(row_order) AS first_order
                FROM mode_long GROUP BY cohort, column_name, value),
modes AS (
    SELECT cohort, column_name, value AS mode, rows FROM (
        SELECT *, row_number() OVER (PARTITION BY cohort, column_name ORDER BY rows DESC, first_order) AS rn
        FROM mode_counts) WHERE rn = 1)"""

CATEGORICAL_MODES_SQL = f"""WITH {ANALYSIS_CHAIN},
{CHAINS_CTE},
{_MODES_CTE}
SELECT cohort, column_name, mode, rows FROM modes"""

# home: one row per cohort and statistic, numeric columns at their center beside text columns at their mode.
_HOME_CTE = f"""{_CENTERS_CTE},
{_MODES_CTE},
center_wide AS (
    SELECT cohort, stat, {", ".join(f"max(value) FILTER (WHERE column_name = '{c}') AS {c}" for c in CENTER_COLUMNS)}
    FROM centers GROUP BY cohort, stat),
mode_wide AS (
    SELECT cohort, {", ".join(f"max(mode) FILTER (WHERE column_name = '{c}') AS {c}" for c in MODE_COLUMNS)}
    FROM modes GROUP BY cohort),
home AS (SELECT w.*, m.* EXCLUDE (cohort) FROM center_wide w JOIN mode_wide m USING (cohort))"""

TYPICAL_HOME_SQL = f"""WITH {ANALYSIS_CHAIN},
{CHAINS_CTE},
{_HOME_CTE}
SELECT * FROM home"""


def typical_rows(spark: SparkSession, data_dir: str, cohorts=inputs.COHORTS) -> DataFrame:
    rows = inputs.all_cohort_rows(spark, data_dir, CENTER_COLUMNS + MODE_COLUMNS, cohorts)
    return describe.typical_rows(rows, CENTER_COLUMNS, MODE_COLUMNS, "row_order", ["cohort"])


def typical_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical home of each cohort: numeric centers beside categorical modes, per statistic."""
    return typical_rows(spark, data_dir).select("cohort", "stat", *CENTER_COLUMNS, *MODE_COLUMNS)


# The race and party-type columns each cohort's scenarios set; resales vary intermediation.
GRID_SIDES = {
    "sold_by_person": ("race_desc_seller", "buyer_full_entity_type"),
    "sold_to_person": ("race_desc_buyer", "seller_full_entity_type"),
    "resales": ("race_desc_seller", None),
}


def cohort_grid(spark: SparkSession, data_dir: str, cohorts=inputs.COHORTS) -> DataFrame:
    sides = {c: GRID_SIDES[c] for c in cohorts}
    grid = describe.scenario_grid(typical_rows(spark, data_dir, cohorts), sides)
    lead = ["cohort", "stat", "race", "party_type", "ib_intermediary"]
    return grid.select(*lead, *[c for c in grid.columns if c not in lead])


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical homes with race and party type, or intermediation, overridden."""
    return cohort_grid(spark, data_dir)


_GRID_LEVELS = ", ".join(
    f"('{c}', '{r}', {repr(t) if t else 'NULL'}, {'NULL' if i is None else i})"
    for c, (_, type_col) in GRID_SIDES.items()
    for _, r, t, i in describe.scenario_levels(None, c, type_col is not None)
)

# Which cohorts' scenarios set each race or party-type column; every other column copies the typical home.
_GRID_OVERRIDES = {
    "race_desc_seller": ("('sold_by_person', 'resales')", "race"),
    "race_desc_buyer": ("('sold_to_person')", "race"),
    "buyer_full_entity_type": ("('sold_by_person')", "party_type"),
    "seller_full_entity_type": ("('sold_to_person')", "party_type"),
}
_GRID_COLUMNS = ", ".join(
    [f"h.{c}" for c in CENTER_COLUMNS]
    + [
        f"CASE WHEN h.cohort IN {_GRID_OVERRIDES[c][0]} THEN l.{_GRID_OVERRIDES[c][1]} ELSE h.{c} END AS {c}"
        if c in _GRID_OVERRIDES
        else f"h.{c}"
        for c in MODE_COLUMNS
    ]
)

SCENARIO_GRID_SQL = f"""WITH {ANALYSIS_CHAIN},
{CHAINS_CTE},
{_HOME_CTE},
levels AS (SELECT * FROM (VALUES {_GRID_LEVELS}) v(cohort, race, party_type, ib_intermediary))
SELECT h.cohort, h.stat, l.race, l.party_type, CAST(l.ib_intermediary AS INTEGER) AS ib_intermediary, {_GRID_COLUMNS}
FROM home h JOIN levels l USING (cohort)"""


def scenario_point_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted price of the mean and median first-cohort typical home per scenario, in dollars."""
    fit, des = linear_fit(spark, data_dir)
    grid = cohort_grid(spark, data_dir, (PRESET.cohort,))
    pred = contrasts.predict(grid, des, fit)
    return pred.select(
        "stat", "race", "party_type", "predicted", targets.target_inverse(PRESET.target, "predicted").alias("dollars")
    )


def scenario_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictive price draws of the mean and median typical home per race and buyer-type scenario, in dollars.

    Draws include observation noise and no neighborhood intercept; each
    scenario's draws are mapped back to dollars before the summary.
    """
    fit, des = linear_fit(spark, data_dir)
    keys = ["stat", "race", "party_type"]
    grid = cohort_grid(spark, data_dir, (PRESET.cohort,))
    # The grid holds two statistics x races x party types: a handful of rows, fixed by the code.
    rows = grid.select(*[F.col(k).cast("string").alias(k) for k in keys], des.encode().alias("x")).toPandas()
    post = draws.posterior(fit)
    drawn = draws.scenario_draws(draws.draw_table(spark, post), rows, keys, targets.inverse_array(PRESET.target))
    summary = draws.draw_summary(materialize(drawn), keys)
    # Error-bar lengths below and above the mean, as the estimate figures draw them.
    return summary.withColumns(
        {"err_below": F.col("mean") - F.col("lower"), "err_above": F.col("upper") - F.col("mean")}
    )


# Observed summaries for model checks ---------------------------------------------------


def price_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of first-cohort log prices by seller race and buyer type."""
    rows = inputs.cohort_rows(spark, data_dir, "sold_by_person").select("race_desc_seller", "buyer_full_entity_type", "sale_price")
    return describe.price_boxplot(materialize(rows))


PRICE_BOXPLOT_SQL = f"""WITH {ANALYSIS_CHAIN},
c AS (
    SELECT race_desc_seller, buyer_full_entity_type, log10(sale_price) AS v FROM analysis
    WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer IN ('Personal', 'Institutional')
      AND sale_price BETWEEN 25000 AND 2500000),
q AS (
    SELECT race_desc_seller, buyer_full_entity_type, count(*) AS n, quantile_cont(v, 0.25) AS q1,
           quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
    FROM c GROUP BY race_desc_seller, buyer_full_entity_type),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
w AS (
    SELECT c.race_desc_seller, c.buyer_full_entity_type,
           min(v) FILTER (WHERE v BETWEEN lf AND hf) AS wl, max(v) FILTER (WHERE v BETWEEN lf AND hf) AS wh,
           count(*) FILTER (WHERE v < lf OR v > hf) AS outliers
    FROM c JOIN f USING (race_desc_seller, buyer_full_entity_type)
    GROUP BY c.race_desc_seller, c.buyer_full_entity_type)
SELECT race_desc_seller, buyer_full_entity_type, n, pow(10, wl) AS whisker_low, pow(10, q1) AS q1,
       pow(10, med) AS median, pow(10, q3) AS q3, pow(10, wh) AS whisker_high, outliers
FROM f JOIN w USING (race_desc_seller, buyer_full_entity_type)"""


def observed_group_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed mean sale price of fitted first-cohort rows by buyer type, race and both."""
    frame = preset_frame(spark, data_dir)

    def measure():
        return [F.count(F.lit(1)).alias("rows"), F.avg("sale_price").alias("mean_price")]

    return shares.grouped_summaries(frame, ("buyer_type", "buyer_full_entity_type"), ("race", "race_desc_seller"), measure)


OBSERVED_GROUP_MEANS_SQL = f"""WITH {ANALYSIS_CHAIN},
{MODEL_FRAME_CTE}
SELECT 'buyer_type' AS grouping, buyer_full_entity_type AS group_label, count(*) AS rows, avg(sale_price) AS mean_price
FROM frame GROUP BY 2
UNION ALL SELECT 'race', race_desc_seller, count(*), avg(sale_price) FROM frame GROUP BY 2
UNION ALL SELECT 'both', race_desc_seller || ' / ' || buyer_full_entity_type, count(*), avg(sale_price) FROM frame GROUP BY 2"""


# Price range shown by the density checks; prices outside it are left out before smoothing.
PRICE_LIMITS = (0.0, 1000000.0)
# Replicated price vectors per model in the density check, and the models it checks.
DENSITY_DRAWS = 500
DENSITY_TARGETS = ("sp", "log_sp")


def observed_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of observed prices of the fitted rows, prices limited to 0..1,000,000."""
    prices = preset_frame(spark, data_dir).where(F.col("sale_price").between(*PRICE_LIMITS)).select("sale_price")
    return kernel_density(materialize(prices), "sale_price")


def predictive_price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curves of replicated price vectors beside the observed curve, for the price and log-price models.

    For each model (the preset random-intercept price model on the dollar
    scale and on the log scale) the observed curve is the exact kernel
    density of the fitted rows' prices within the limits, and each of
    ``DENSITY_DRAWS`` replicated price vectors (group intercepts and noise,
    back in dollars, the same limits) gets its own curve with its own
    bandwidth, evaluated on the observed curve's grid so the curves overlay
    point by point. ``draw`` is null on the observed curve.
    """
    out = None
    # Rows complete for the dollar-scale model; each response keeps the rows where it is defined.
    base = materialize(preset_frame(spark, data_dir, replace(PRESET, target="sp")))
    for target in DENSITY_TARGETS:
        spec = replace(PRESET, target=target)
        y = targets.target(target)
        frame = materialize(base.withColumn("y", y).where(F.col("y").isNotNull() & ~F.isnan("y")))
        des = design.build_design(frame, spec)
        feats = design.with_features(frame, des).select(spec.group, "y", "x")
        fit = linear.fit_linear_mixed(feats, des)
        prices = frame.where(F.col("sale_price").between(*PRICE_LIMITS)).select("sale_price")
        grid = density_grid(prices, "sale_price")
        if grid is None:
            continue
        n, h, xs = grid
        observed = kernel_density(prices, "sale_price", grid=grid).select(
            F.lit(None).cast("bigint").alias("draw"), "point_index", "x", "density",
            F.lit(h).alias("bandwidth"), F.lit(n).cast("bigint").alias("rows"),
        )
        curves = replicated_densities(
            feats, draws.posterior(fit), DENSITY_DRAWS, targets.inverse_array(target), PRICE_LIMITS, xs, group=spec.group
        )
        both = observed.unionByName(curves.select("draw", "point_index", "x", "density", "bandwidth", "rows"))
        both = both.select(F.lit(target).alias("model"), "*")
        out = both if out is None else out.unionByName(both)
    if out is None:
        return spark.createDataFrame(
            [], "model string, draw bigint, point_index int, x double, density double, bandwidth double, rows bigint"
        )
    return out
