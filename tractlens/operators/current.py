"""Current-version tables: keep the latest record per key.

Feeds deliver a record more than once and amend records later. The current
table keeps, per key, the record with the greatest version column. Spark
combines map-side before the shuffle. Where records of equal version are
copies, each column is aggregated on its own, so a job reads and shuffles only
the columns it uses; elsewhere whole records are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens import schemas
from tractlens.functions.text import flag01, trimmed


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version`` tuple.

    Ties on the whole version tuple are broken by the remaining columns, so the
    choice never depends on partitioning or arrival order.
    """
    keys = list(keys)
    version = list(version)
    rest = [c for c in df.columns if c not in keys and c not in version]
    packed = F.struct(*[F.col(c) for c in version + rest]).alias("_v")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_v"))
    return out.select(*keys, *[F.col("_v")[c].alias(c) for c in version + rest]).select(*df.columns)


def latest_copy(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``version``, where rows equal in both are copies.

    Columns that no later step uses are neither read nor shuffled.
    """
    rest = [c for c in df.columns if c not in keys and c != version]
    latest = [F.max_by(c, F.struct(version)).alias(c) for c in rest]
    return df.groupBy(*keys).agg(F.max(version).alias(version), *latest).select(*df.columns)


def clean_deeds(deeds: DataFrame) -> DataFrame:
    """Trim every text column (empty -> null) and null any flag value other than 0 or 1."""
    cols = {}
    for field in deeds.schema.fields:
        if field.name in schemas.FLAG_COLUMNS:
            cols[field.name] = flag01(field.name)
        elif field.dataType.simpleString() == "string":
            cols[field.name] = trimmed(field.name)
    return deeds.withColumns(cols)


def deed_current(deeds: DataFrame) -> DataFrame:
    """One row per deed_id: its latest recorded version, cleaned.

    Running it on the feed with every row doubled gives the same table.
    """
    # Cleaning does not touch deed_id or recorded_at, so it runs after the
    # shuffle, once per current deed instead of once per delivered record.
    return clean_deeds(latest_copy(deeds, ["deed_id"], "recorded_at"))


def assessment_current(assessments: DataFrame, parcels: DataFrame) -> DataFrame:
    """One valuation per (parcel_id, assessed_on) of a known parcel: the greatest assessment_id.

    The kind is trimmed and upper-cased (empty -> null).
    """
    clean = assessments.withColumns(
        {
            "parcel_id": trimmed("parcel_id"),
            "assessment_kind": F.upper(trimmed("assessment_kind")),
        }
    )
    known = clean.join(parcels.select("parcel_id"), "parcel_id", "left_semi")
    out = latest_copy(known, ["parcel_id", "assessed_on"], "assessment_id")
    return out.select("parcel_id", "assessed_on", "assessment_id", "assessed_value", "land_value", "assessment_kind")


def unknown_parcel_count(assessments: DataFrame, parcels: DataFrame) -> DataFrame:
    """Number of assessment rows dropped because their parcel is not in ``parcels``."""
    return (
        assessments.withColumn("parcel_id", trimmed("parcel_id"))
        .join(parcels.select("parcel_id"), "parcel_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("dropped_rows"))
    )


def indicator_current(indicators: DataFrame) -> DataFrame:
    """One row per (npa, data_year, variable_id): the latest loaded value; names trimmed."""
    clean = indicators.withColumns(
        {c: trimmed(c) for c in ("variable_id", "raw_data_name", "normalized_data_name")}
    ).drop("indicator_row")
    out = latest_per_key(clean, ["npa", "data_year", "variable_id"], ["loaded_at"])
    return out.select(
        "npa", "data_year", "variable_id", "raw_data_name", "raw", "normalized_data_name", "normalized", "loaded_at"
    )
