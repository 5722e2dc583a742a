"""Firms that buy homes to resell them, what they earn, and how the records of a year became complete."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tractlens.functions.text import normalized_name, trimmed
from tractlens.operators import current, linkage, parties
from tractlens.plans import inputs
from tractlens.plans.parties import ALIAS_TERMS_SQL, norm_sql
from tractlens.plans.sqlparts import CURRENT_DEEDS_CTE, LINKED_DEEDS_CTE
from tractlens.session import materialize
from tractlens.sources import tables


def sales_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a snapshot taken at each year's end would have said about every sale year.

    A version of a deed stands from the year it was recorded until the year
    before the next one. Prices are counted before they are ranked, so a median
    sorts distinct prices only.
    """
    deeds = tables.read_deeds(spark, data_dir).select("deed_id", "recorded_at", "sale_year", "sale_price", "ibuyer_buyer")
    deeds = deeds.withColumn("recorded", F.year("recorded_at")).where("recorded is not null")
    versions = current.clean_deeds(current.latest_copy(deeds, ["deed_id", "recorded"], "recorded_at"))
    years = F.array_sort(F.array_agg(F.col("recorded"))).alias("years")  # one value per year in which deeds were recorded
    years = deeds.select("recorded").distinct().agg(years)
    until = F.lead("recorded").over(Window.partitionBy("deed_id").orderBy("recorded"))
    standing = versions.withColumn("until", until).crossJoin(F.broadcast(years))
    known = F.filter("years", lambda y: (y >= F.col("recorded")) & (F.col("until").isNull() | (y < F.col("until"))))
    counted = standing.select(F.explode(known).alias("known_year"), "sale_year", F.when(F.col("sale_price") > 0, F.col("sale_price")).alias("price"), "ibuyer_buyer")
    counted = counted.groupBy("known_year", "sale_year", "price").agg(
        F.count(F.lit(1)).alias("n"), F.count("ibuyer_buyer").alias("flags"), F.sum("ibuyer_buyer").alias("ibuyers")
    )
    found = counted.groupBy("known_year", "sale_year").agg(
        F.sum("n").alias("sales"),
        F.percentile("price", F.lit(0.5), F.col("n")).alias("median_price"),
        F.try_divide(F.sum("ibuyers").cast("double"), F.sum("flags")).alias("ibuyer_share"),
    )
    last = Window.partitionBy("sale_year").orderBy(F.desc("known_year"))
    latest = F.first(F.struct("known_year", "sales")).over(last)
    final = F.when(latest["known_year"] == F.element_at("years", -1), latest["sales"])
    return found.crossJoin(F.broadcast(years)).withColumn("known_share", F.col("sales") / final).drop("years")


SALES_AS_KNOWN_SQL = """WITH years AS (SELECT DISTINCT year(recorded_at) AS known_year FROM deeds WHERE recorded_at IS NOT NULL),
known AS (
    SELECT known_year, d.* FROM years JOIN deeds d ON year(d.recorded_at) <= known_year
    QUALIFY row_number() OVER (PARTITION BY known_year, deed_id ORDER BY recorded_at DESC) = 1),
found AS (
    SELECT known_year, sale_year, count(*) AS sales, quantile_cont(sale_price, 0.5) FILTER (WHERE sale_price > 0) AS median_price,
           avg(ibuyer_buyer) FILTER (WHERE ibuyer_buyer IN (0, 1)) AS ibuyer_share
    FROM known GROUP BY known_year, sale_year)
SELECT f.*, f.sales / l.sales AS known_share
FROM found f LEFT JOIN found l ON l.sale_year IS NOT DISTINCT FROM f.sale_year AND l.known_year = (SELECT max(known_year) FROM years)"""


def unlisted_ibuyers(spark: SparkSession, data_dir: str, days: int = 365) -> DataFrame:
    """Firms missing from the alias list that buy homes from people and resell them within ``days``, as iBuyers do."""
    sales = linkage.with_next_sale(
        inputs.current_deeds(spark, data_dir).select(
            "deed_id", "parcel_id", "sale_date", "sale_price", "ibuyer_buyer", "cleaned_name_buyer", "entity_type_coarse_seller", "entity_type_coarse_buyer"
        )
    )
    bought = sales.where(
        (trimmed("entity_type_coarse_seller") == parties.PERSONAL) & (trimmed("entity_type_coarse_buyer") == parties.INSTITUTIONAL)
    ).withColumn("firm", normalized_name("cleaned_name_buyer"))
    firms = bought.where("firm is not null").groupBy("firm").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_if(F.col("ibuyer_buyer") == 1).alias("flagged"),
        F.count_if(F.col("days_until_next_sale") <= days).alias("quick_resales"),
    )
    terms = parties.alias_terms(tables.read_firm_aliases(spark, data_dir)).withColumnRenamed("term", "firm")
    firms = materialize(firms.join(terms.withColumn("listed", F.lit(True)), "firm", "left"))
    usual = firms.where("listed").agg(F.try_divide(F.sum("quick_resales").cast("double"), F.sum("purchases"))).first()[0]
    share = F.col("quick_resales") / F.col("purchases")
    like_ibuyer = (share >= F.lit(usual).cast("double")).alias("like_ibuyer")
    return firms.where("listed is null").select("firm", "purchases", "flagged", "quick_resales", share.alias("quick_share"), like_ibuyer)


UNLISTED_IBUYERS_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{LINKED_DEEDS_CTE},
terms AS ({ALIAS_TERMS_SQL}),
firms AS (
    SELECT {norm_sql("cleaned_name_buyer")} AS firm, count(*) AS purchases, count(*) FILTER (WHERE ibuyer_buyer = 1) AS flagged,
           count(*) FILTER (WHERE days_until_next_sale <= 365) AS quick_resales
    FROM linked
    WHERE entity_type_coarse_seller = 'Personal' AND entity_type_coarse_buyer = 'Institutional' AND cleaned_name_buyer IS NOT NULL
    GROUP BY 1)
SELECT *, quick_resales / purchases AS quick_share,
       quick_resales / purchases >= (SELECT sum(quick_resales) / sum(purchases) FROM firms WHERE firm IN (SELECT term FROM terms)) AS like_ibuyer
FROM firms WHERE firm NOT IN (SELECT term FROM terms)"""


def quarter(date: str):
    return (F.year(date) * 4 + F.quarter(date) - 1).cast("int")


def market_levels(pairs: DataFrame) -> DataFrame:
    """``quarter, level, part``: log price levels that fit repeat sales best. Only levels of one ``part`` can be compared.

    ``pairs`` have the quarters ``earlier`` and ``later`` and the log ``rise``
    of a home between two sales. They are added up by quarters first, so the
    least-squares system has one row per quarter, however many sales there are.
    """
    sums = pairs.where("earlier < later").groupBy("earlier", "later").agg(F.count(F.lit(1)).alias("n"), F.sum("rise").alias("rise")).collect()
    quarters = sorted({q for r in sums for q in (r["earlier"], r["later"])})
    place = {q: i for i, q in enumerate(quarters)}
    system, right, part = np.zeros((len(quarters), len(quarters))), np.zeros(len(quarters)), np.arange(len(quarters))
    for r in sums:
        a, b = place[r["earlier"]], place[r["later"]]
        system[[a, b], [a, b]] += r["n"]
        system[[a, b], [b, a]] -= r["n"]
        right[b] += r["rise"]
        right[a] -= r["rise"]
        part[part == part[b]] = part[a]
    levels = np.linalg.pinv(system, hermitian=True) @ right if quarters else right
    return pairs.sparkSession.createDataFrame([(q, float(v), int(p)) for q, v, p in zip(quarters, levels, part)], "quarter int, level double, part int")


def ibuyer_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each iBuyer earns on homes bought from White, Black and other sellers, beyond the market's rise while it held them."""
    deeds = materialize(parties.with_party_columns(inputs.current_deeds(spark, data_dir)))
    flags = F.greatest(F.coalesce("ibuyer_buyer", F.lit(0)), F.coalesce("ibuyer_seller", F.lit(0)))
    priced = deeds.where("sale_price > 0").select("parcel_id", "deed_id", "sale_date", "sale_price", flags.alias("ibuyer"))
    before = F.lag(F.struct("sale_date", "sale_price", "ibuyer")).over(Window.partitionBy("parcel_id").orderBy("sale_date", "deed_id"))
    pairs = priced.withColumn("before", before).where("before is not null and ibuyer = 0 and before.ibuyer = 0")
    levels = market_levels(
        pairs.select(quarter("before.sale_date").alias("earlier"), quarter("sale_date").alias("later"), F.log(F.col("sale_price") / F.col("before.sale_price")).alias("rise"))
    )

    label = lambda c: F.coalesce(trimmed(c), F.lit("NA")).alias(c)
    first = deeds.select(F.col("deed_id").alias("first_deed_id"), F.col("sale_price").alias("paid"), quarter("sale_date").alias("bought"), label("buyer_entity"))
    last = deeds.select(F.col("deed_id").alias("last_deed_id"), quarter("sale_date").alias("sold"))
    chains = linkage.resale_chains(deeds).where("ib_intermediary = 1 and sale_price > 0").select("first_deed_id", "last_deed_id", "sale_price", label("race_desc_seller"))
    chains = chains.join(first, "first_deed_id").where("paid > 0").join(last, "last_deed_id")
    level = lambda name: F.broadcast(levels.toDF(name, f"{name}_level", f"{name}_part"))  # one row per quarter
    chains = chains.join(level("bought"), "bought", "left").join(level("sold"), "sold", "left")
    rise = F.when(F.col("bought") == F.col("sold"), 0.0).when(F.col("bought_part") == F.col("sold_part"), F.col("sold_level") - F.col("bought_level"))
    found = chains.withColumn("rise", rise).where("rise is not null").groupBy("race_desc_seller", "buyer_entity").agg(
        F.count(F.lit(1)).alias("resales"), F.avg(F.log(F.col("sale_price") / F.col("paid"))).alias("gross_margin"), F.avg("rise").alias("market_rise")
    )
    return found.withColumn("net_margin", F.col("gross_margin") - F.col("market_rise"))
