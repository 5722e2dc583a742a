"""Jobs on the whole market: comparable sales, ownership over the years, and the refresh of all prepared tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators import comparables, current, linkage, ownership, parties, quality
from tractlens.plans import inputs
from tractlens.plans.sqlparts import ANALYSIS_CHAIN, CURRENT_DEEDS_CTE, ENTITIES_CTE, TYPED_CTE, trim
from tractlens.session import checkpoint_dir, complete_tables, in_columns, materialize
from tractlens.sources import tables


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each seller got from an iBuyer beside what people paid for similar homes nearby at about the same time."""
    columns = ["deed_id", "parcel_id", "npa_id", "sale_date", "finished_area", "sale_price", "race_desc_seller"]
    sales = inputs.analysis(spark, data_dir).where((F.col("sale_price") > 0) & F.col("finished_area").isNotNull())
    sales = materialize(sales.select(*columns, "buyer_full_entity_type"))
    bought_by = lambda kind: sales.where(F.col("buyer_full_entity_type") == kind).select(*columns)
    found = comparables.comparable_sales(bought_by("iBuyer"), bought_by("Non-iBuyer (Personal)"))
    discount = 1 - F.col("sale_price") / F.col("comparable_price")
    return found.select("deed_id", "race_desc_seller", "sale_price", "comparables", "comparable_price", discount.alias("discount"))


COMPARABLE_SALES_SQL = f"""WITH {ANALYSIS_CHAIN},
sold AS (SELECT * FROM analysis WHERE sale_price > 0 AND finished_area IS NOT NULL),
pairs AS (
    SELECT t.deed_id, count(o.deed_id) AS comparables, exp(avg(ln(o.sale_price))) AS comparable_price
    FROM sold t LEFT JOIN sold o
      ON o.npa_id = t.npa_id AND o.parcel_id <> t.parcel_id AND o.buyer_full_entity_type = 'Non-iBuyer (Personal)'
     AND abs(date_diff('day', t.sale_date, o.sale_date)) <= 180 AND abs(o.finished_area - t.finished_area) <= 200
    WHERE t.buyer_full_entity_type = 'iBuyer' GROUP BY t.deed_id)
SELECT deed_id, race_desc_seller, sale_price, comparables, comparable_price, 1 - sale_price / comparable_price AS discount
FROM sold JOIN pairs USING (deed_id)"""


def ownership_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes that each kind of owner and each named firm holds per neighborhood at each year's end."""
    sales = parties.with_party_columns(inputs.current_deeds(spark, data_dir))
    return ownership.ownership_panel(
        sales.select("deed_id", "parcel_id", "sale_date", "buyer_entity", "seller_entity"), tables.read_parcels(spark, data_dir)
    )


# Every parcel and year, the plain way: the latest sale so far, or else the first one's seller.
OWNERSHIP_PANEL_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{TYPED_CTE},
{ENTITIES_CTE},
sold AS (SELECT e.*, p.npa_id AS npa FROM entities e JOIN parcels p ON p.parcel_id = e.parcel_id WHERE sale_date IS NOT NULL),
years AS (SELECT unnest(generate_series(min(year(sale_date)), max(year(sale_date)))) AS year FROM cur),
homes AS (SELECT parcel_id, any_value(npa) AS npa, arg_min(coalesce(seller_entity, 'NA'), (sale_date, deed_id)) AS seller FROM sold GROUP BY parcel_id),
owners AS (
    SELECT h.npa, y.year, h.parcel_id, any_value(h.seller) AS seller,
           arg_max(coalesce(s.buyer_entity, 'NA'), (s.sale_date, s.deed_id)) FILTER (WHERE s.deed_id IS NOT NULL) AS buyer
    FROM homes h CROSS JOIN years y LEFT JOIN sold s ON s.parcel_id = h.parcel_id AND year(s.sale_date) <= y.year
    GROUP BY ALL)
SELECT CAST(npa AS INTEGER) AS npa_id, CAST(year AS INTEGER) AS year, coalesce(buyer, seller) AS owner_entity, count(*) AS homes,
       count(*) / sum(count(*)) OVER (PARTITION BY npa, year) AS share
FROM owners GROUP BY npa, year, coalesce(buyer, seller)"""


def published(spark: SparkSession, root: str) -> dict[str, str]:
    """Paths of the tables that the last completed refresh of ``root`` wrote, by name; empty before the first."""
    releases = complete_tables(spark, f"{root}/releases")
    if not releases:
        return {}
    last = spark.read.parquet(*releases).orderBy(F.desc("released_at"), "folder").first()
    return {name: f"{root}/{last['folder']}/{name}" for name in last["tables"]}


def refresh(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """Load the deed feed and write all prepared tables below ``root``; returns :func:`published`.

    Writes ``quarantined`` rows with their reason, the prepared ``sales``, both
    price cohorts and the ``account`` of every record. All go to a new folder,
    which is published as a whole by one small table written last: readers see
    the old tables or the new ones, and a run that is stopped changes nothing.
    """
    folder = f"tables-{uuid.uuid4()}"
    place = lambda name: f"{root}/{folder}/{name}"

    def stored(name: str, rows: DataFrame) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(place(name))
        return spark.read.parquet(place(name))

    deeds, parcels = tables.read_deeds(spark, data_dir), tables.read_parcels(spark, data_dir)
    accepted, bad = quality.split_quarantine(deeds, parcels)
    quarantined = stored("quarantined", bad)
    now = in_columns(current.deed_current(accepted))
    sales = stored("sales", parties.analysis_table(linkage.transfer_table(now, parcels, tables.read_assessments(spark, data_dir))))
    cohorts = {
        "sold_by_person": stored("sold_by_person", parties.cohort_sold_by_person(sales)),
        "sold_to_person": stored("sold_to_person", parties.cohort_sold_to_person(sales)),
    }
    counted = {"records": deeds, "quarantined": quarantined, "current": now, **cohorts}
    each = None
    for name, rows in counted.items():
        part = rows.groupBy("sale_year").count().select("sale_year", F.lit(name).alias("name"), "count")
        each = part if each is None else each.unionByName(part)
    account = each.groupBy("sale_year").pivot("name", list(counted)).agg(F.sum("count")).fillna(0, list(counted))
    account = account.withColumn("superseded", F.col("records") - F.col("quarantined") - F.col("current"))
    stored("account", account.select("sale_year", "records", "quarantined", "superseded", "current", *cohorts))

    names = F.array(*map(F.lit, ("quarantined", "sales", *cohorts, "account")))
    release = spark.range(1).select(F.lit(folder).alias("folder"), F.current_timestamp().alias("released_at"), names.alias("tables"))
    release.write.parquet(f"{root}/releases/{folder}")
    return published(spark, root)


def analysis_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole load and account for every deed record, by sale year."""
    return spark.read.parquet(refresh(spark, data_dir, root or f"{checkpoint_dir(spark)}/refresh-{uuid.uuid4()}")["account"])


REFRESH_ACCOUNT_SQL = f"""WITH marked AS (
    SELECT d.*, p.parcel_id IS NULL OR d.npa_id IS NULL OR d.npa_id < 1 OR d.npa_id > 476 OR d.npa_id <> p.npa_id
           OR d.sale_date IS NULL OR coalesce(d.sale_year <> year(d.sale_date), false)
           OR coalesce(CAST(d.recorded_at AS DATE) < d.sale_date, false) AS bad
    FROM deeds d LEFT JOIN parcels p ON p.parcel_id = {trim("d.parcel_id")}),
latest AS (
    SELECT sale_year, {trim("entity_type_coarse_seller")} AS seller, {trim("entity_type_coarse_buyer")} AS buyer
    FROM (SELECT *, row_number() OVER (PARTITION BY deed_id ORDER BY recorded_at DESC) AS rn_ FROM marked WHERE NOT bad) WHERE rn_ = 1),
kept AS (
    SELECT sale_year, count(*) AS current,
           count(*) FILTER (WHERE seller = 'Personal' AND buyer IN ('Personal', 'Institutional')) AS sold_by_person,
           count(*) FILTER (WHERE buyer = 'Personal' AND seller IN ('Personal', 'Institutional')) AS sold_to_person
    FROM latest GROUP BY sale_year),
fed AS (SELECT sale_year, count(*) AS records, count(*) FILTER (WHERE bad) AS quarantined FROM marked GROUP BY sale_year)
SELECT f.sale_year, records, quarantined, records - quarantined - coalesce(current, 0) AS superseded, coalesce(current, 0) AS current,
       coalesce(sold_by_person, 0) AS sold_by_person, coalesce(sold_to_person, 0) AS sold_to_person
FROM fed f LEFT JOIN kept k ON k.sale_year IS NOT DISTINCT FROM f.sale_year"""
