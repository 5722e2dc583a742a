"""All price and profit models of the study: fitted once, stored, listed, loaded and summarized."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions import targets
from tractlens.models import design, grid
from tractlens.operators import current, parties
from tractlens.plans import inputs
from tractlens.schemas import HOUSE_LABELS, HOUSE_NUMERIC
from tractlens.session import checkpoint_dir, complete_tables, materialize
from tractlens.sources import tables

ASSESSMENT = ("prev_assessed_value", "days_since_prev_assessment")
RESALE = ("sale_price", "days_until_next_sale")
#: Columns that a model uses or leaves out as a whole.
SETS = {
    "house": (*HOUSE_NUMERIC, *HOUSE_LABELS),
    "neighborhood": design.NEIGHBORHOOD_FEATURES,
    "demographics": design.DEMOGRAPHIC_FEATURES,
    "year": ("sale_year",),
    "assessment": (*ASSESSMENT, ":".join(ASSESSMENT)),
    "resale": (*RESALE, ":".join(RESALE)),
}
#: What each choice of variables in a model's name stands for.
VARIABLES = {
    "house_only": ("house", "year"),
    "neighborhood_only": ("neighborhood", "year"),
    "demographics_only": ("demographics", "year"),
    "house_and_neighborhood": ("house", "neighborhood", "year"),
    "house_with_demographics": ("house", "demographics", "year"),
    "neighborhood_with_demographics": ("neighborhood", "demographics", "year"),
    "house_and_neighborhood_with_demographics": ("house", "neighborhood", "demographics", "year"),
    "assessment": ("assessment",),
}
COHORTS = {"sold_by_human": "sold_by_person", "sold_to_human": "sold_to_person"}
EFFECTS = ("fe", "re")
NAME = ["cohort", "variables", "effect", "target"]


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per neighborhood, the last normalized value of every indicator that models use."""
    known = current.indicator_current(tables.read_indicators(spark, data_dir)).where(F.col("normalized").isNotNull() & ~F.isnan("normalized"))
    name = F.lower("normalized_data_name")
    last = known.groupBy("npa", F.when(name == "311_request_rate", "x311_request_rate").otherwise(name).alias("name"))
    last = last.agg(F.max_by("normalized", F.struct("data_year", "variable_id")).alias("value"))
    return last.groupBy("npa").pivot("name", [*design.NEIGHBORHOOD_FEATURES, *design.DEMOGRAPHIC_FEATURES]).agg(F.first("value"))


def own_columns(spec: grid.WideSpec) -> list[str]:
    """Columns of a cohort's sales that some model of the grid may use."""
    columns = {*spec.numeric, *spec.factors} - {*design.NEIGHBORHOOD_FEATURES, *design.DEMOGRAPHIC_FEATURES}
    return ["deed_id", "npa_id", *sorted(columns | {"profit", "sale_price"})]


def prepared(spark: SparkSession, data_dir: str, specs: Iterable[grid.WideSpec]) -> tuple[DataFrame, DataFrame]:
    """The sales that the cohorts are taken from, prepared in one pass, and the features of all neighborhoods; each is written once."""
    sides = ["entity_type_coarse_seller", "entity_type_coarse_buyer"]
    columns = dict.fromkeys(sides + [c for spec in specs for c in own_columns(spec)])
    sales = inputs.analysis(spark, data_dir).where(" or ".join(f"{c} = '{parties.PERSONAL}'" for c in sides))
    return materialize(sales.select(*columns)), materialize(latest_features(spark, data_dir))


def cohort_frame(spark: SparkSession, data_dir: str, spec: grid.WideSpec, tables_: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Rows of a cohort with every column that a model of the grid may use, from ``prepared`` tables if given."""
    sales, features = tables_ or prepared(spark, data_dir, [spec])
    rows = inputs.SALE_COHORTS[spec.cohort](sales).select(*own_columns(spec))
    # Shuffled by neighborhood, the sales of a large one would all go to one task.
    return rows.join(F.broadcast(features), F.col("npa_id") == F.col("npa"), "left").drop("npa")


def cohort_sums(frame: DataFrame, spec: grid.WideSpec) -> grid.Sums:
    return grid.pattern_sums(frame, design.build_design(frame, spec), SETS, {t: targets.target(t) for t in targets.RESPONSES})


def wide_spec(cohort: str) -> grid.WideSpec:
    numeric = tuple(c for cols in SETS.values() for c in cols if ":" not in c and c not in (*HOUSE_LABELS, "sale_year"))
    return grid.WideSpec(
        cohort=COHORTS[cohort], numeric_columns=numeric, factor_columns=(*HOUSE_LABELS, "sale_year"), product_columns=(ASSESSMENT, RESALE)
    )


def models_of(cohort: str) -> list[grid.Model]:
    """Every combination of variables, effect type and response; profit models also control for the resale."""
    return [
        grid.Model(f"{cohort}/{v}/{e}/{t}", t, (*VARIABLES[v], *(("resale",) if t == "profit" else ())), e == "re")
        for v, e, t in product(VARIABLES, EFFECTS, targets.RESPONSES)
    ]


def stored_fits(spark: SparkSession, store: str) -> DataFrame | None:
    """All complete fits in ``store`` with the ``input`` they belong to; None if there are none. Writes that were cut off are passed over."""
    found = complete_tables(spark, store)
    return spark.read.parquet(*found) if found else None


def fit_missing_models(spark: SparkSession, data_dir: str, store: str) -> DataFrame:
    """Every model of the grid for the given data: stored fits, after those still missing were fitted and stored."""
    wanted = None
    specs = {cohort: wide_spec(cohort) for cohort in COHORTS}
    both = prepared(spark, data_dir, specs.values())
    for cohort, spec in specs.items():
        frame = cohort_frame(spark, data_dir, spec, both)
        columns = sorted(frame.columns)
        count, hashed = frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))).first()
        key = f"{cohort}-{count}-{hashed or 0}"
        known = stored_fits(spark, store)
        done = set() if known is None else {r["model"] for r in known.where(F.col("input") == key).select("model").distinct().collect()}
        missing = [m for m in models_of(cohort) if m.name not in done]
        if missing:
            sums = cohort_sums(frame, spec)
            for effect in (True, False):
                part = [m for m in missing if m.random_intercept == effect]
                if part:
                    fits = grid.fit_models(sums, part, spark).withColumn("input", F.lit(key))
                    fits.write.parquet(f"{store}/fits-{uuid.uuid4()}")
        mine = F.col("input") == key
        wanted = mine if wanted is None else wanted | mine
    return stored_fits(spark, store).where(wanted).dropDuplicates(["input", "model"])


def model_summaries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Race gaps and discounts of all 256 price and profit models, each on its own complete rows.

    Fits are kept in ``store`` (by default in the checkpoint folder), so a run
    that was stopped goes on where it ended, and unchanged data is not fitted
    again. A contrast that the rows do not determine is null.
    """
    fits = fit_missing_models(spark, data_dir, store or f"{checkpoint_dir(spark)}/model-fits")
    name = F.split("model", "/")
    return fits.select(*(name[i].alias(c) for i, c in enumerate(NAME)), "rows", F.inline("contrasts")).select(
        *NAME, "contrast", "rows", "estimate", "std_error"
    )


def write_model_summaries(spark: SparkSession, data_dir: str, path: str, store: str | None = None) -> None:
    """The summary as CSV with a header; nulls are written as NA."""
    summary = model_summaries(spark, data_dir, store).orderBy(*NAME, "contrast")
    summary.coalesce(1).write.mode("overwrite").option("header", True).option("nullValue", "NA").csv(path)
