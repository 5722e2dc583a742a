"""Reshaping draw summaries into the tables that reports and figures read.

A draw summary has one row per (model, quantity) with mean, sd and an
interval. Reports want one row per model with every quantity's interval
spread into columns, and error-bar figures want one row per seller race and
buyer type with the bar lengths below and above the point.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Display suffixes of the wide summary, in the order each quantity's columns appear.
WIDE_STATS = ("lower", "point", "upper", "sd")


def summary_wide(summary: DataFrame, keys: Sequence[str], name: str, names: Sequence[str]) -> DataFrame:
    """One row per group of ``keys`` with ``<quantity>_lower``, ``_point``, ``_upper`` and ``_sd`` columns.

    ``names`` fixes the pivot values, so the plan needs no pass to find them
    and a quantity missing from a group gives nulls. The point is the mean
    over draws.
    """
    keys = list(keys)
    names = list(names)
    prepared = summary.select(*keys, name, F.col("lower"), F.col("mean").alias("point"), F.col("upper"), F.col("sd"))
    wide = prepared.groupBy(*keys).pivot(name, names).agg(*[F.first(s).alias(s) for s in WIDE_STATS])
    return wide.select(*keys, *[F.col(f"`{n}_{s}`").alias(f"{n}_{s}") for n in names for s in WIDE_STATS])


def error_bars(summary: DataFrame, labels: DataFrame, name: str) -> DataFrame:
    """Summary rows joined to their display labels, with bar lengths ``point - lower`` and ``upper - point``.

    ``labels`` maps each quantity ``name`` to its label columns (for
    instance seller race and buyer type); quantities without labels are left
    out. ``labels`` is a small literal table written in the code.
    """
    return summary.join(F.broadcast(labels), name, "inner").select(
        "*",
        (F.col("mean") - F.col("lower")).alias("err_below"),
        (F.col("upper") - F.col("mean")).alias("err_above"),
    )


# Display names of the responses shown in reports.
TARGET_LABELS = {"sp": "Sale Price", "log_sp": "Log Sale Price", "profit": "Markup"}
# Model ids are "<effect>_<cohort>_<feature sets>_<target>", as the model grid writes them.
_MODEL_ID = r"^(fe|re)_(sold_by_person|sold_to_person|resales)_(.*?)_(sp|log_sp|sp_root[2-5]|profit|log_profit|sold_to_institutional)$"


def model_labels(df: DataFrame, model_id: str = "model_id") -> DataFrame:
    """Adds effect, cohort, feature_set, target and target_label parsed from each model id.

    An id that does not follow the grid's naming gets nulls, and a response
    without a display name gets a null label.
    """
    mid = F.col(model_id)
    parts = {name: F.regexp_extract(mid, _MODEL_ID, i) for i, name in enumerate(("effect", "cohort", "feature_set", "target"), 1)}
    cols = {name: F.when(mid.rlike(_MODEL_ID), part) for name, part in parts.items()}
    label = F.create_map(*[x for k, v in TARGET_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumns(cols).withColumn("target_label", label[F.col("target")])
