"""Who ends up with a home: Bayesian models of resales to institutions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.models import design, grid, outcomes
from tractlens.operators import describe
from tractlens.plans import inputs
from tractlens.plans.grid import ASSESSMENT, latest_features
from tractlens.schemas import HOUSE_LABELS, HOUSE_NUMERIC
from tractlens.session import materialize


@dataclass(frozen=True)
class ResaleSpec(grid.WideSpec):
    """Whether the end buyer is an institution, by seller race and whether an iBuyer stood between."""

    cohort: str = "resales"
    target: str = "sold_to_institutional"

    @property
    def type_col(self) -> str:
        return "ib_intermediary"

    @property
    def type_base(self) -> str:
        return "0"


AREA = (*design.NEIGHBORHOOD_FEATURES, *design.DEMOGRAPHIC_FEATURES)
MODELS = {
    "housing": ResaleSpec(numeric_columns=(*HOUSE_NUMERIC, *AREA), factor_columns=(*HOUSE_LABELS, "sale_year")),
    "assessment": ResaleSpec(numeric_columns=ASSESSMENT, product_columns=(ASSESSMENT,)),
}


def resale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resales with the first sale's columns and the neighborhood's latest indicators, written once."""
    columns = [*HOUSE_NUMERIC, *HOUSE_LABELS, *ASSESSMENT, "sale_year", "race_desc_seller", "ib_intermediary", "sold_to_institutional", "sale_price"]
    rows = inputs.cohort_rows(spark, data_dir, "resales").select("deed_id", "npa_id", *columns)
    return materialize(rows.join(latest_features(spark, data_dir), F.col("npa_id") == F.col("npa"), "left").drop("npa"))


def fitted(rows: DataFrame, spec: ResaleSpec) -> tuple[design.Design, DataFrame, outcomes.Posterior]:
    """The encoding, the encoded complete rows and the posterior of one model."""
    frame = design.model_frame(rows, spec)
    encoding = design.build_design(frame, spec)
    features = design.with_features(frame, encoding).select(spec.group, "y", "x")
    features = materialize(features.repartition(rows.sparkSession.sparkContext.defaultParallelism))
    return encoding, features, outcomes.fit(features, spec.group)


def resale_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each resale model explains who ends up with a home: Bayesian R-squared and WAIC."""
    rows, found = resale_rows(spark, data_dir), []
    for name, spec in MODELS.items():
        _, features, posterior = fitted(rows, spec)
        found.append((name, posterior.rows, *outcomes.scores(features, spec.group, posterior)))
    return spark.createDataFrame(found, "model string, rows bigint, r2 double, waic double")


def resale_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a typical home ends up with an institution, by seller race and intermediation, with 95% intervals."""
    rows, found = resale_rows(spark, data_dir), []
    centers, modes = [*HOUSE_NUMERIC, *ASSESSMENT, *AREA], [*HOUSE_LABELS, "sale_year"]
    ordered = rows.withColumns({"cohort": F.lit("resales"), "row_order": F.col("deed_id")})
    homes = describe.typical_rows(ordered, centers, modes, "row_order", ["cohort"])
    sides = F.array(*(F.struct(F.lit(r).alias("race"), F.lit(i).alias("ib")) for r in ("White", design.BASE_RACE) for i in (1, 0)))
    homes = materialize(homes.withColumn("side", F.explode(sides)).withColumns({"race_desc_seller": F.col("side.race"), "ib_intermediary": F.col("side.ib")}))
    for name, spec in MODELS.items():
        encoding, _, posterior = fitted(rows, spec)
        scenarios = homes.select("stat", "race_desc_seller", "ib_intermediary", encoding.encode().alias("x")).collect()  # eight rows
        chance = outcomes.chances(np.array([r["x"] for r in scenarios], float), posterior)
        found += [(name, *r[:3], *map(float, c)) for r, c in zip(scenarios, chance)]
    return spark.createDataFrame(found, "model string, stat string, race string, ib_intermediary int, probability double, lower double, upper double")
