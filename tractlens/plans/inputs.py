"""Shared builders: the derived tables several jobs start from.

Each returns a lazy DataFrame; nothing is computed until a job acts on it, so
a job that uses only a few columns of, say, the analysis table reads only the
columns it needs from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.operators import current, linkage, parties, regions
from tractlens.session import in_columns
from tractlens.sources import tables


def current_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return current.deed_current(tables.read_deeds(spark, data_dir))


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.transfer_table(
        current_deeds(spark, data_dir), tables.read_parcels(spark, data_dir), tables.read_assessments(spark, data_dir)
    )


def analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return parties.analysis_table(transfers(spark, data_dir))


def chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.resale_chains(current_deeds(spark, data_dir))


def analysis_with_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table with the chain that each sale starts.

    Chains are found after assessments are stacked onto the deeds: that shuffle by parcel then serves both.
    """
    linked = linkage.with_chain(linkage.linked_sales(current_deeds(spark, data_dir), tables.read_assessments(spark, data_dir)))
    return parties.analysis_table(linkage.with_house(linked, tables.read_parcels(spark, data_dir)))


def resales(sales: DataFrame) -> DataFrame:
    """Rows of the resale cohort, given sales with the chain each starts."""
    chained = sales.where(F.col("deed_id").isNotNull() & F.col("_chain").isNotNull())
    chained = chained.withColumns({c: F.col("_chain")[c] for c in ("bought_from", "sold_to", "ib_intermediary", "sale_price")})
    return parties.cohort_resales(chained).withColumns(
        {"first_deed_id": F.col("deed_id"), "race_desc_seller": F.coalesce(F.col("_chain.race_desc_seller"), F.lit("NA"))}
    ).drop("_chain", "bought_from", "sold_to")


#: Cohorts that are a part of the analysis table.
SALE_COHORTS = {"sold_by_person": parties.cohort_sold_by_person, "sold_to_person": parties.cohort_sold_to_person}


def cohort_rows(spark: SparkSession, data_dir: str, cohort: str) -> DataFrame:
    """Rows of one model cohort with every analysis column.

    For resales the rows are the chains joined to the analysis row of the
    chain's first sale; chain-level race, price and intermediation replace the
    first sale's, and rows are ordered by ``first_deed_id``.
    """
    if cohort == "resales":
        return resales(analysis_with_chains(spark, data_dir))
    if cohort not in SALE_COHORTS:
        raise ValueError(f"unknown cohort {cohort!r}")
    return SALE_COHORTS[cohort](analysis(spark, data_dir))


COHORTS = ("sold_by_person", "sold_to_person", "resales")


def all_cohort_rows(spark: SparkSession, data_dir: str, columns, cohorts=COHORTS) -> DataFrame:
    """The named cohorts stacked with a ``cohort`` label and a ``row_order`` id, written once.

    ``row_order`` is deed_id, or first_deed_id for resales. All cohorts come
    from one pass over the analysis table. A sale that belongs to several is
    written once with what differs in resales beside it, in columns, because
    every caller reads the rows more than once.
    """
    columns = list(dict.fromkeys(columns))
    person, either = parties.PERSONAL, (parties.PERSONAL, parties.INSTITUTIONAL)
    seller, buyer = F.col("entity_type_coarse_seller"), F.col("entity_type_coarse_buyer")
    resold = F.col("deed_id").isNotNull() & (F.col("_chain.bought_from") == person) & F.col("_chain.sold_to").isin(*either)
    tests = {
        "sold_by_person": (seller == person) & buyer.isin(*either),
        "sold_to_person": (buyer == person) & seller.isin(*either),
        "resales": resold,
    }
    other = {"race_desc_seller": F.coalesce(F.col("_chain.race_desc_seller"), F.lit("NA")), "sale_price": F.col("_chain.sale_price")}
    other = {c: v for c, v in other.items() if c in columns and "resales" in cohorts}
    a = analysis_with_chains(spark, data_dir) if "resales" in cohorts else analysis(spark, data_dir)
    labels = F.filter(F.array(*[F.when(tests[c], F.lit(c)) for c in cohorts]), lambda x: x.isNotNull())
    kept = a.select(labels.alias("cohorts"), F.col("deed_id").alias("row_order"), *columns, *(v.alias(f"_resale_{c}") for c, v in other.items()))
    rows = in_columns(kept.where(F.size("cohorts") > 0)).withColumn("cohort", F.explode("cohorts"))
    own = {c: F.when(F.col("cohort") == "resales", F.col(f"_resale_{c}")).otherwise(F.col(c)) for c in other}
    return rows.withColumns(own).select("cohort", "row_order", *columns)


def indicator_names(latest: DataFrame) -> dict[str, list[str]]:
    """Distinct lower-cased indicator names per kind; bounded by the variable catalog, not the rows."""
    rows = latest.select("kind", F.lower("name").alias("name")).distinct().collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r["kind"], []).append(r["name"])
    return out


def indicators_wide(spark: SparkSession, data_dir: str, year: int | None = 2020) -> DataFrame:
    latest = regions.indicator_latest(current.indicator_current(tables.read_indicators(spark, data_dir)), year)
    return regions.indicator_wide(latest, indicator_names(latest))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_deeds(spark, data_dir)
    counts = regions.region_counts(cur)
    percents = regions.region_percentages(counts)
    return regions.neighborhood_profile(tables.read_regions(spark, data_dir), counts, percents, indicators_wide(spark, data_dir))
