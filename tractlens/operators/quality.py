"""Data-quality checks on the raw deed feed: rule counts, quarantine and arrival monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens import schemas
from tractlens.functions.text import trimmed

RULES = (
    "missing_price",
    "zero_price",
    "negative_price",
    "missing_deed_file_name",
    "missing_party_type",
    "flag_out_of_range",
    "recorded_before_sale",
    "unknown_parcel",
)

QUARANTINE_REASONS = ("unknown_parcel", "npa_mismatch", "bad_dates")

N_NEIGHBORHOODS = 476


def _with_parcel(deeds: DataFrame, parcels: DataFrame) -> DataFrame:
    """Deed rows with the known parcel's neighborhood (null when the parcel is unknown).

    Parcels are unique, so this left join never multiplies deed rows.
    """
    known = parcels.select(F.col("parcel_id").alias("_pid"), F.col("npa_id").alias("_parcel_npa"), F.lit(True).alias("_known"))
    return deeds.join(known, trimmed("parcel_id") == F.col("_pid"), "left").drop("_pid")


def _bad_dates(recorded_before_only: bool = False):
    sale = F.col("sale_date")
    recorded_early = F.to_date("recorded_at") < sale
    year_off = F.col("sale_year") != F.year(sale)
    if recorded_before_only:
        return F.coalesce(recorded_early | year_off, F.lit(False))
    return sale.isNull() | F.coalesce(recorded_early | year_off, F.lit(False))


def validation_report(deeds: DataFrame, parcels: DataFrame) -> DataFrame:
    """One row per rule with the number of deed rows breaking it, in one pass over the feed."""
    d = _with_parcel(deeds, parcels)
    flag_bad = None
    for c in schemas.FLAG_COLUMNS:
        bad = F.col(c).isNotNull() & ~F.col(c).isin(0, 1)
        flag_bad = bad if flag_bad is None else (flag_bad | bad)
    conds = {
        "missing_price": F.col("sale_price").isNull(),
        "zero_price": F.col("sale_price") == 0,
        "negative_price": F.col("sale_price") < 0,
        "missing_deed_file_name": trimmed("deed_file_name").isNull(),
        "missing_party_type": trimmed("entity_type_coarse_buyer").isNull() | trimmed("entity_type_coarse_seller").isNull(),
        "flag_out_of_range": flag_bad,
        "recorded_before_sale": _bad_dates(recorded_before_only=True),
        "unknown_parcel": F.col("_known").isNull(),
    }
    sums = d.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.sum(F.coalesce(conds[r], F.lit(False)).cast("long")).alias(r) for r in RULES],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("failing_rows")) for r in RULES])
    )
    return sums.select(rows.alias("_r"), "total_rows").select("_r.rule", "_r.failing_rows", F.col("total_rows").cast("long"))


def quarantine_reason(n_neighborhoods: int = N_NEIGHBORHOODS):
    npa = F.col("npa_id")
    npa_bad = npa.isNull() | (npa < 1) | (npa > n_neighborhoods) | (npa != F.col("_parcel_npa"))
    return (
        F.when(F.col("_known").isNull(), F.lit("unknown_parcel"))
        .when(npa_bad, F.lit("npa_mismatch"))
        .when(_bad_dates(), F.lit("bad_dates"))
    )


def split_quarantine(deeds: DataFrame, parcels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted deed rows, quarantined rows with their first reason)."""
    d = _with_parcel(deeds, parcels).withColumn("reason", quarantine_reason())
    accepted = d.where(F.col("reason").isNull()).select(*deeds.columns)
    quarantined = d.where(F.col("reason").isNotNull()).select(*deeds.columns, "reason")
    return accepted, quarantined


def late_record_monitor(deeds: DataFrame, late_days: int = 90) -> DataFrame:
    """Per calendar month of recording: distinct versions, late versions and amendments."""
    versions = deeds.select("deed_id", "recorded_at", "sale_date").dropDuplicates(["deed_id", "recorded_at"])
    first = F.min("recorded_at").over(Window.partitionBy("deed_id"))
    marked = versions.select(
        F.trunc("recorded_at", "month").cast("date").alias("record_month"),
        (F.datediff(F.to_date("recorded_at"), F.col("sale_date")) > late_days).alias("_late"),
        (F.col("recorded_at") > first).alias("_amend"),
    )
    return marked.groupBy("record_month").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.coalesce(F.col("_late"), F.lit(False)).cast("long")).alias("late_records"),
        F.sum(F.col("_amend").cast("long")).alias("amendments"),
    )
