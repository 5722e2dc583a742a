"""How far the price model can be trusted: neighborhood effects with intervals, and replicated group means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.functions import targets
from tractlens.models import contrasts, design, linear, replicated
from tractlens.plans import models
from tractlens.session import materialize
from tractlens.sources import tables

#: Responses that the check of replicated means compares.
PRICE_TARGETS = ("sp", "log_sp", "sp_root2", "sp_root3", "sp_root4", "sp_root5")
RACES, TYPES = ("White", design.BASE_RACE), (design.BASE_PARTY_TYPE, contrasts.PERSONAL)


def neighborhood_effect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each neighborhood's prices lie from what its homes explain, with 95% intervals, for every neighborhood on the map."""
    fit = models.mixed_fit(spark, data_dir)
    found = [(int(g), int(n), float(e), float(s)) for g, n, e, s in zip(fit.group_ids, fit.group_rows, fit.group_effect, replicated.intervals(fit))]
    effects = spark.createDataFrame(found, "npa_id int, rows bigint, effect double, sd double")
    known = tables.read_regions(spark, data_dir).select(F.col("npa2020_no").cast("int").alias("npa_id")).where("npa_id is not null").distinct()
    return known.join(effects, "npa_id", "full").select(
        "npa_id",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "effect",
        "sd",
        (F.col("effect") - 1.959964 * F.col("sd")).alias("lower"),
        (F.col("effect") + 1.959964 * F.col("sd")).alias("upper"),
    )


def price_mean_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which price response reproduces mean prices by buyer type and seller race, in data replicated from each fitted model."""
    frame = materialize(models.preset_frame(spark, data_dir))
    encoding = design.build_design(frame, models.PRESET)
    spec, p = encoding.spec, len(encoding.terms)
    rows = design.with_features(frame, encoding).withColumn("ys", F.array(*(targets.target(t) for t in PRICE_TARGETS)))
    rows = materialize(rows.select(spec.group, "x", "ys", F.col("sale_price").alias("dollars"), spec.race_col, spec.type_col))
    grams = linear.gram_many(rows, p, len(PRICE_TARGETS))
    groups = linear.group_sums_many(rows, spec.group, p, len(PRICE_TARGETS))
    fits = {t: linear.fit_reml(g, s, encoding.terms) for t, g, s in zip(PRICE_TARGETS, grams, groups)}

    race, kind = F.col(spec.race_col), F.col(spec.type_col)
    tests = {("race", r): race == r for r in RACES} | {("buyer_type", t): kind == t for t in TYPES}
    tests |= {("both", f"{r} / {t}"): (race == r) & (kind == t) for r in RACES for t in TYPES}
    held = F.filter(F.array(*(F.when(test, F.lit(i)) for i, test in enumerate(tests.values()))), lambda i: i.isNotNull())
    found = replicated.replicated_means(rows.withColumn("labels", held), fits, list(tests), spec.group)
    found[["grouping", "group_label"]] = found["label"].tolist()
    columns = ["target", "grouping", "group_label", "rows", "observed_mean", "replicated_mean", "lower", "upper"]
    schema = "target string, grouping string, group_label string, rows bigint, observed_mean double, replicated_mean double, lower double, upper double"
    return spark.createDataFrame(found[columns], schema)
