"""Per-parcel sale chains: next sale, prior assessment and resale chains.

All three are ordered scans of one parcel's history. They are written as
windows partitioned by ``parcel_id`` so the deeds shuffle once by parcel and
every later window, and the join to parcels, reuses that partitioning.

The as-of lookup of the latest assessment uses the union-and-scan pattern
instead of a range join: assessments and deeds are stacked per parcel, ordered
by date, and the last assessment seen so far is carried forward. This is
linear in the parcel's history and never pairs every deed with every
assessment.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.functions.text import trimmed


def _sale_order():
    return Window.partitionBy("parcel_id").orderBy("sale_date", "deed_id")


def with_next_sale(deeds: DataFrame) -> DataFrame:
    """Add ``next_sale_price`` and ``days_until_next_sale`` from the parcel's following sale.

    Sales are ordered by sale_date, then deed_id. The last sale of a parcel gets nulls.
    """
    nxt = F.lead(F.struct("sale_date", "sale_price")).over(_sale_order())
    return (
        deeds.withColumn("_next", nxt)
        .withColumn("next_sale_price", F.col("_next.sale_price"))
        .withColumn("days_until_next_sale", F.datediff(F.col("_next.sale_date"), F.col("sale_date")))
        .drop("_next")
    )


def next_sale(current: DataFrame) -> DataFrame:
    return with_next_sale(current.select("deed_id", "parcel_id", "sale_date", "sale_price")).select(
        "deed_id", "next_sale_price", "days_until_next_sale"
    )


def with_prior_assessment(deeds: DataFrame, assessments: DataFrame) -> DataFrame:
    """Add the parcel's latest valued assessment on or before the sale date, and its age in days.

    Among several assessments on that date the greatest assessment_id wins.
    Assessments without a value do not count.
    """
    valued = assessments.where(F.col("assessed_value").isNotNull()).select(
        trimmed("parcel_id").alias("parcel_id"),
        F.col("assessed_on").alias("_date"),
        F.lit(0).alias("_kind"),
        F.col("assessment_id").alias("_order_id"),
        F.struct(F.col("assessed_on").alias("on"), F.col("assessed_value").alias("value")).alias("_assessment"),
    )
    deed_cols = deeds.columns
    sales = deeds.select(
        "*",
        F.col("sale_date").alias("_date"),
        F.lit(1).alias("_kind"),
        F.col("deed_id").alias("_order_id"),
        F.lit(None).cast(valued.schema["_assessment"].dataType).alias("_assessment"),
    )
    stacked = sales.unionByName(valued, allowMissingColumns=True)
    upto = (
        Window.partitionBy("parcel_id")
        .orderBy("_date", "_kind", "_order_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carried = stacked.withColumn("_prior", F.last("_assessment", ignorenulls=True).over(upto))
    return carried.where(F.col("_kind") == 1).select(
        *deed_cols,
        F.col("_prior.value").alias("prev_assessed_value"),
        F.datediff(F.col("sale_date"), F.col("_prior.on")).alias("days_since_prev_assessment"),
    )


def prior_assessment(current: DataFrame, assessments: DataFrame) -> DataFrame:
    return with_prior_assessment(current.select("deed_id", "parcel_id", "sale_date"), assessments).select(
        "deed_id", "prev_assessed_value", "days_since_prev_assessment"
    )


def linked_sales(current: DataFrame, assessments: DataFrame) -> DataFrame:
    """Current deeds with their parcel's next sale and prior assessment."""
    return with_next_sale(with_prior_assessment(current, assessments))


def with_house(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Sales of known parcels with house attributes."""
    return sales.join(parcels.drop("npa_id"), "parcel_id", "inner")


def transfer_table(current: DataFrame, parcels: DataFrame, assessments: DataFrame) -> DataFrame:
    """Current deeds of known parcels with house attributes, next sale and prior assessment.

    One row per current deed whose parcel is in ``parcels``; nulls stay null.
    """
    # Both windows and the join share the parcel_id partitioning, so at scale
    # only the deeds (with assessments) and the parcels are shuffled, once each.
    return with_house(linked_sales(current, assessments), parcels)


def with_chain(current: DataFrame) -> DataFrame:
    """Add ``_chain``: how the home of each deed reached its end buyer, null where the deed starts no chain.

    A chain is a sale A bought by an iBuyer whose next sale B of the parcel is
    sold by an iBuyer. A direct sale has both iBuyer flags 0.
    """
    sold = ("deed_id", "sale_date", "sale_price", "ibuyer_seller", "entity_type_coarse_buyer", "race_desc_buyer")
    after = F.lead(F.struct(*sold)).over(_sale_order())

    def link(intermediary: int, last: Callable[[str], Column], days: Column) -> Column:
        return F.struct(
            last("deed_id").alias("last_deed_id"),
            F.lit(intermediary).alias("ib_intermediary"),
            F.col("entity_type_coarse_seller").alias("bought_from"),
            last("entity_type_coarse_buyer").alias("sold_to"),
            F.col("race_desc_seller").alias("race_desc_seller"),
            last("race_desc_buyer").alias("race_desc_buyer"),
            last("sale_price").alias("sale_price"),
            days.alias("hold_days"),
        )

    chain = link(1, lambda c: F.col("_after")[c], F.datediff(F.col("_after.sale_date"), F.col("sale_date")))
    kind = F.when((F.col("ibuyer_buyer") == 1) & (F.col("_after.ibuyer_seller") == 1), chain).when(
        (F.col("ibuyer_buyer") == 0) & (F.col("ibuyer_seller") == 0), link(0, F.col, F.lit(0))
    )
    return current.withColumn("_after", after).withColumn("_chain", kind).drop("_after")


def resale_chains(current: DataFrame) -> DataFrame:
    """Seller -> iBuyer -> end buyer collapsed into one row, beside direct non-iBuyer sales."""
    chain = ("ib_intermediary", "bought_from", "sold_to", "race_desc_seller", "race_desc_buyer", "sale_price", "hold_days")
    return with_chain(current).where(F.col("_chain").isNotNull()).select(
        F.col("deed_id").alias("first_deed_id"), "_chain.last_deed_id", "parcel_id", "npa_id", *(f"_chain.{c}" for c in chain)
    )
