"""Deed feed jobs: current tables, per-parcel links, quality checks and the written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators import current, linkage, quality
from tractlens.plans import inputs
from tractlens.plans.sqlparts import CURRENT_DEEDS_CTE, LINKED_DEEDS_CTE, TRANSFERS_CTE, trim
from tractlens.schemas import HOUSE_LABELS, HOUSE_NUMERIC
from tractlens.sources import tables

TRANSFER_COLUMNS = (
    "deed_id",
    "parcel_id",
    "npa_id",
    "sale_date",
    "sale_year",
    "sale_price",
    *HOUSE_NUMERIC,
    *HOUSE_LABELS,
    "legal_description",
    "next_sale_price",
    "days_until_next_sale",
    "prev_assessed_value",
    "days_since_prev_assessment",
)


def deed_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per deed: its latest recorded version with text trimmed and flags checked."""
    return inputs.current_deeds(spark, data_dir)


CURRENT_DEEDS_SQL = f"WITH {CURRENT_DEEDS_CTE}\nSELECT * FROM cur"


def assessment_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valuation per parcel and date of a known parcel, with the kind normalized."""
    return current.assessment_current(tables.read_assessments(spark, data_dir), tables.read_parcels(spark, data_dir))


CURRENT_ASSESSMENTS_SQL = f"""
SELECT parcel_id, assessed_on, assessment_id, assessed_value, land_value, assessment_kind FROM (
    SELECT {trim("a.parcel_id")} AS parcel_id, a.assessed_on, a.assessment_id, a.assessed_value, a.land_value,
           upper({trim("a.assessment_kind")}) AS assessment_kind,
           row_number() OVER (PARTITION BY {trim("a.parcel_id")}, a.assessed_on ORDER BY a.assessment_id DESC) AS rn_
    FROM assessments a WHERE {trim("a.parcel_id")} IN (SELECT parcel_id FROM parcels)) WHERE rn_ = 1
"""


def next_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price of, and days until, each current deed's next sale of the same parcel."""
    return linkage.next_sale(inputs.current_deeds(spark, data_dir))


NEXT_SALE_SQL = f"WITH {CURRENT_DEEDS_CTE},\n{LINKED_DEEDS_CTE}\nSELECT deed_id, next_sale_price, days_until_next_sale FROM nxt"


def prior_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valued assessment on or before each current deed's sale, and its age in days."""
    return linkage.prior_assessment(inputs.current_deeds(spark, data_dir), tables.read_assessments(spark, data_dir))


PRIOR_ASSESSMENT_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{LINKED_DEEDS_CTE}
SELECT deed_id, prev_assessed_value, days_since_prev_assessment FROM linked"""


def transfer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current deeds of known parcels with house attributes, next sale and prior assessment."""
    return inputs.transfers(spark, data_dir).select(*TRANSFER_COLUMNS)


TRANSFER_TABLE_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{LINKED_DEEDS_CTE},
{TRANSFERS_CTE}
SELECT {", ".join(TRANSFER_COLUMNS)} FROM transfers"""


def deed_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the raw feed breaking each of the eight data-quality rules."""
    return quality.validation_report(tables.read_deeds(spark, data_dir), tables.read_parcels(spark, data_dir))


_FLAG_BAD = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (0, 1))" for c in ("ibuyer_buyer", "sfr_buyer", "ibuyer_seller", "sfr_seller"))

DEED_RULE_COUNTS_SQL = f"""
WITH d AS (
    SELECT deeds.*, p.parcel_id IS NOT NULL AS known_
    FROM deeds LEFT JOIN parcels p ON p.parcel_id = {trim("deeds.parcel_id")}),
s AS (
    SELECT count(*) AS total_rows,
        count(*) FILTER (WHERE sale_price IS NULL) AS missing_price,
        count(*) FILTER (WHERE sale_price = 0) AS zero_price,
        count(*) FILTER (WHERE sale_price < 0) AS negative_price,
        count(*) FILTER (WHERE {trim("deed_file_name")} IS NULL) AS missing_deed_file_name,
        count(*) FILTER (WHERE {trim("entity_type_coarse_buyer")} IS NULL OR {trim("entity_type_coarse_seller")} IS NULL)
            AS missing_party_type,
        count(*) FILTER (WHERE {_FLAG_BAD}) AS flag_out_of_range,
        count(*) FILTER (WHERE CAST(recorded_at AS DATE) < sale_date OR sale_year <> year(sale_date)) AS recorded_before_sale,
        count(*) FILTER (WHERE NOT known_) AS unknown_parcel
    FROM d)
SELECT rule, failing_rows, total_rows FROM s
UNPIVOT (failing_rows FOR rule IN (missing_price, zero_price, negative_price, missing_deed_file_name,
                                   missing_party_type, flag_out_of_range, recorded_before_sale, unknown_parcel))
"""


def deed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw deed rows that cannot be placed, with the first reason that applies."""
    _, quarantined = quality.split_quarantine(tables.read_deeds(spark, data_dir), tables.read_parcels(spark, data_dir))
    return quarantined.select("deed_id", "recorded_at", "reason")


QUARANTINED_DEEDS_SQL = f"""
SELECT deed_id, recorded_at, reason FROM (
    SELECT d.deed_id, d.recorded_at, CASE
        WHEN p.parcel_id IS NULL THEN 'unknown_parcel'
        WHEN d.npa_id IS NULL OR d.npa_id < 1 OR d.npa_id > 476 OR d.npa_id <> p.npa_id THEN 'npa_mismatch'
        WHEN d.sale_date IS NULL OR d.sale_year <> year(d.sale_date) OR CAST(d.recorded_at AS DATE) < d.sale_date
            THEN 'bad_dates' END AS reason
    FROM deeds d LEFT JOIN parcels p ON p.parcel_id = {trim("d.parcel_id")})
WHERE reason IS NOT NULL
"""


def late_record_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of recording: distinct record versions, late ones and amendments."""
    return quality.late_record_monitor(tables.read_deeds(spark, data_dir))


LATE_RECORDS_BY_MONTH_SQL = """
WITH v AS (SELECT DISTINCT deed_id, recorded_at, sale_date FROM deeds),
m AS (SELECT *, min(recorded_at) OVER (PARTITION BY deed_id) AS first_ FROM v)
SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS record_month, count(*) AS records,
       count(*) FILTER (WHERE date_diff('day', sale_date, CAST(recorded_at AS DATE)) > 90) AS late_records,
       count(*) FILTER (WHERE recorded_at > first_) AS amendments
FROM m GROUP BY 1
"""


# Written tables -------------------------------------------------------------


def write_current_deeds(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the current deed table. Overwriting with a deterministic result makes a rerun after a stop safe."""
    inputs.current_deeds(spark, data_dir).write.mode("overwrite").parquet(out_path)


def write_current_assessments(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Write the cleaned assessment table; returns the number of rows dropped for unknown parcels."""
    assessment_current(spark, data_dir).write.mode("overwrite").parquet(out_path)
    dropped = current.unknown_parcel_count(tables.read_assessments(spark, data_dir), tables.read_parcels(spark, data_dir))
    return int(dropped.first()["dropped_rows"])


def write_transfer_table(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the transfer table partitioned by sale_year."""
    transfer_table(spark, data_dir).write.mode("overwrite").partitionBy("sale_year").parquet(out_path)


def write_validation_report(spark: SparkSession, data_dir: str, out_path: str) -> None:
    deed_validation_report(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(out_path)


def write_quarantine(spark: SparkSession, data_dir: str, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted rows and quarantined rows (with reason) to separate tables."""
    accepted, quarantined = quality.split_quarantine(tables.read_deeds(spark, data_dir), tables.read_parcels(spark, data_dir))
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    accepted.write.mode("overwrite").parquet(accepted_path)


def rejected_cast_rows(df: DataFrame) -> int:
    return int(df.where(F.col("_corrupt_record").isNotNull()).count())
