"""Ownership-flow shares and observed group summaries.

Totals per origin are a window over the already-aggregated counts, so the
grand totals never need a self-join or a second pass over the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSTITUTIONAL = "Institutional"
PERSONAL = "Personal"


def collapse_buyer_class(col: str = "sold_to"):
    """'Institutional' stays; every other end buyer, null included, is 'Personal'."""
    return F.when(F.col(col) == INSTITUTIONAL, F.lit(INSTITUTIONAL)).otherwise(F.lit(PERSONAL))


def transition_shares(chains: DataFrame) -> DataFrame:
    """Per (ib_intermediary, bought_from, sold_to class): count, origin total and percent."""
    counts = (
        chains.where(F.col("bought_from").isNotNull())
        .select("ib_intermediary", "bought_from", collapse_buyer_class().alias("sold_to"), "parcel_id")
        .groupBy("ib_intermediary", "bought_from", "sold_to")
        .agg(F.count("parcel_id").alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("ib_intermediary", "bought_from"))
    return counts.withColumn("total", total).withColumn(
        "pct", F.try_divide(F.col("count") * F.lit(100.0), F.col("total"))
    )


def overall_shares(chains: DataFrame) -> DataFrame:
    """Per (ib_intermediary, sold_to class): count, total over the intermediation value, percent."""
    counts = (
        chains.select("ib_intermediary", collapse_buyer_class().alias("sold_to"), "parcel_id")
        .groupBy("ib_intermediary", "sold_to")
        .agg(F.count("parcel_id").alias("count"))
    )
    total = F.sum("count").over(Window.partitionBy("ib_intermediary"))
    return counts.withColumn("total", total).withColumn(
        "pct", F.try_divide(F.col("count") * F.lit(100.0), F.col("total"))
    )


def grouped_summaries(df: DataFrame, first: tuple[str, str], second: tuple[str, str], measure) -> DataFrame:
    """Summaries by the first column, the second column and both, stacked.

    ``first`` and ``second`` are (grouping name, column); ``measure`` maps a
    grouped frame to its aggregate columns. Each grouping aggregates
    map-side before the shuffle, so a hot group never gathers its rows.
    Group labels are the value as text, or '<first> / <second>' for both.
    """
    (g1, c1), (g2, c2) = first, second

    def as_text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("NA"))

    parts = [
        df.groupBy(as_text(c1).alias("group_label")).agg(*measure()).withColumn("grouping", F.lit(g1)),
        df.groupBy(as_text(c2).alias("group_label")).agg(*measure()).withColumn("grouping", F.lit(g2)),
        df.groupBy(F.concat_ws(" / ", as_text(c2), as_text(c1)).alias("group_label"))
        .agg(*measure())
        .withColumn("grouping", F.lit("both")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("grouping", "group_label", *[c for c in out.columns if c not in ("grouping", "group_label")])
