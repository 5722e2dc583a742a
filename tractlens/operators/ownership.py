"""Who owned the homes at each year's end, counted from changes of ownership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ownership_panel(sales: DataFrame, parcels: DataFrame) -> DataFrame:
    """Homes per neighborhood, year and owner, and their share of the neighborhood's homes.

    ``sales`` has one row per deed with ``buyer_entity`` and ``seller_entity``.
    The owner at a year's end is the buyer of the parcel's latest sale so far,
    and before its first sale that sale's seller; a null owner reads 'NA'.
    Years run from the first to the last sale of any parcel, without gaps.

    A parcel adds a row per year in which it is sold, not per year it is
    owned: these gains and losses are added up per owner along the calendar.
    """
    dated = sales.where(F.col("sale_date").isNotNull()).withColumn("year", F.year("sale_date"))
    years = dated.agg(F.min("year").alias("first"), F.max("year").alias("last"))  # one row
    known = dated.join(parcels.select("parcel_id", F.col("npa_id").alias("npa")), "parcel_id")
    owner = lambda side: F.coalesce(f"{side}_entity", F.lit("NA"))
    order = F.struct("sale_date", "deed_id")
    yearly = known.groupBy("npa", "parcel_id", "year").agg(
        F.max_by(owner("buyer"), order).alias("owner"), F.min_by(owner("seller"), order).alias("seller")
    )
    before = F.lag("owner").over(Window.partitionBy("parcel_id").orderBy("year"))
    changes = yearly.withColumn("before", before).crossJoin(F.broadcast(years))
    gain = lambda who, year, n: F.struct(who.alias("owner_entity"), year.alias("year"), F.lit(n).alias("change"))
    first, year = F.col("first"), F.col("year")
    moves = F.when(F.col("before").isNotNull(), F.array(gain(F.col("owner"), year, 1), gain(F.col("before"), year, -1)))
    moves = moves.when(year == first, F.array(gain(F.col("owner"), year, 1))).otherwise(
        F.array(gain(F.col("seller"), first, 1), gain(F.col("owner"), year, 1), gain(F.col("seller"), year, -1))
    )
    totals = changes.select("npa", "last", F.inline(moves)).groupBy("npa", "last", "owner_entity", "year").agg(F.sum("change").alias("change"))

    # Each total holds until the owner's next change in that neighborhood.
    along = Window.partitionBy("npa", "owner_entity").orderBy("year")
    held = totals.withColumns({"homes": F.sum("change").over(along), "until": F.coalesce(F.lead("year").over(along) - 1, F.col("last"))})
    panel = held.where("homes > 0").select(F.col("npa").alias("npa_id"), F.explode(F.sequence("year", "until")).alias("year"), "owner_entity", "homes")
    return panel.withColumn("share", F.col("homes") / F.sum("homes").over(Window.partitionBy("npa_id", "year")))
