"""Comparable sales: a join on two ranges without a row per pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def comparable_sales(targets: DataFrame, others: DataFrame, days: int = 180, area: float = 200.0) -> DataFrame:
    """``targets`` with the number of comparable ``others`` and the geometric mean of their prices.

    Comparable are sales of other parcels in the same neighborhood, at most
    ``days`` earlier or later, whose finished area differs by at most ``area``,
    both limits included. Without any, the price is null.

    Sales are laid on a grid of ``days`` by ``area`` cells per neighborhood and
    each target meets the nine cells around it, so a crowded neighborhood is
    spread over many keys. Sales of one day and size are added up before they
    are joined; those of the target's own parcel are then taken off again.
    """

    def cell(shift_days: Column | int = 0, shift_area: Column | int = 0) -> list[Column]:
        day = F.floor(F.datediff("sale_date", F.lit("1970-01-01").cast("date")) / days) + shift_days
        return [F.col("npa_id"), day.alias("day_cell"), (F.floor(F.col("finished_area") / area) + shift_area).alias("area_cell")]

    price = F.log("sale_price")
    points = others.groupBy("npa_id", "sale_date", "finished_area").agg(F.count(F.lit(1)).alias("n"), F.sum(price).alias("logs"))
    points = points.select(*cell(), F.col("sale_date").alias("other_date"), F.col("finished_area").alias("other_area"), "n", "logs")
    around = F.explode(F.array(*(F.struct(F.lit(d).alias("d"), F.lit(a).alias("a")) for d in (-1, 0, 1) for a in (-1, 0, 1))))
    near = (F.abs(F.datediff("other_date", "sale_date")) <= days) & (F.abs(F.col("other_area") - F.col("finished_area")) <= area)
    wanted = targets.select("deed_id", "sale_date", "finished_area", "npa_id", around.alias("c"))
    wanted = wanted.select("deed_id", "sale_date", "finished_area", *cell(F.col("c.d"), F.col("c.a")))
    found = wanted.join(points, ["npa_id", "day_cell", "area_cell"]).where(near).select("deed_id", "n", "logs")

    own = others.select("parcel_id", "npa_id", F.col("sale_date").alias("other_date"), F.col("finished_area").alias("other_area"), price.alias("logs"))
    own = targets.select("deed_id", "sale_date", "finished_area", "parcel_id", "npa_id").join(own, ["parcel_id", "npa_id"]).where(near)
    found = found.unionByName(own.select("deed_id", F.lit(-1).cast("long").alias("n"), (-F.col("logs")).alias("logs")))
    totals = found.groupBy("deed_id").agg(F.sum("n").alias("n"), F.sum("logs").alias("logs"))
    return targets.join(totals, "deed_id", "left").select(
        *targets.columns,
        F.coalesce("n", F.lit(0)).cast("long").alias("comparables"),
        F.when(F.col("n") > 0, F.exp(F.col("logs") / F.col("n"))).alias("comparable_price"),
    )
