"""Party labels, the prepared analysis table and the model cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.functions import labels
from tractlens.functions.text import normalized_name, trimmed


def flag_labels(current: DataFrame) -> DataFrame:
    return current.select(
        "deed_id",
        labels.flag_label("ibuyer_buyer").alias("purchaser"),
        labels.flag_label("ibuyer_seller").alias("seller_label"),
    )


def party_type_columns() -> dict:
    return {
        "buyer_full_entity_type": labels.party_type("ibuyer_buyer", trimmed("entity_type_coarse_buyer")),
        "seller_full_entity_type": labels.party_type("ibuyer_seller", trimmed("entity_type_coarse_seller")),
    }


def entity_columns() -> dict:
    return {
        "buyer_entity": labels.party_entity(trimmed("cleaned_name_buyer"), "buyer_full_entity_type", "sfr_buyer"),
        "seller_entity": labels.party_entity(trimmed("cleaned_name_seller"), "seller_full_entity_type", "sfr_seller"),
    }


def with_party_columns(current: DataFrame) -> DataFrame:
    """Add both parties' five-way types and entities."""
    return current.withColumns(party_type_columns()).withColumns(entity_columns())


def party_types(current: DataFrame) -> DataFrame:
    return current.withColumns(party_type_columns()).select("deed_id", "buyer_full_entity_type", "seller_full_entity_type")


def party_entities(current: DataFrame) -> DataFrame:
    return with_party_columns(current).select("deed_id", "buyer_entity", "seller_entity")


def group_indicator_columns() -> dict:
    """The four yes/no race columns of a deed row, as expressions over its own race fields."""
    return {
        "white_seller": labels.is_race("race_desc_seller", labels.WHITE),
        "black_seller": labels.is_race("race_desc_seller", labels.BLACK),
        "white_buyer": labels.is_race("race_desc_buyer", labels.WHITE),
        "black_buyer": labels.is_race("race_desc_buyer", labels.BLACK),
    }


def group_indicators(current: DataFrame) -> DataFrame:
    return current.select("deed_id", *[c.alias(n) for n, c in group_indicator_columns().items()])


def fill_text_nulls(df: DataFrame, text: str = "NA") -> DataFrame:
    """Replace null with ``text`` in every string column; numeric nulls stay null."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.fillna(text, subset=strings) if strings else df


def analysis_table(transfers: DataFrame) -> DataFrame:
    """The prepared sales table the models read.

    ``transfers`` is the transfer table, which still carries every deed column.
    This adds both parties' five-way types, entities and resale profit, then
    writes the text 'NA' for every missing string so a missing label is an
    ordinary level downstream. No row is dropped and no join is needed.
    """
    out = with_party_columns(transfers).withColumn("profit", F.col("next_sale_price") - F.col("sale_price"))
    return fill_text_nulls(out)


def resale_profit(current: DataFrame) -> DataFrame:
    from tractlens.operators.linkage import with_next_sale

    linked = with_next_sale(current.select("deed_id", "parcel_id", "sale_date", "sale_price"))
    return linked.select("deed_id", (F.col("next_sale_price") - F.col("sale_price")).alias("profit"))


PERSONAL = "Personal"
INSTITUTIONAL = "Institutional"


def cohort_sold_by_person(analysis: DataFrame) -> DataFrame:
    """Seller is a person; buyer is a person or an institution."""
    return analysis.where(
        (F.col("entity_type_coarse_seller") == PERSONAL)
        & F.col("entity_type_coarse_buyer").isin(PERSONAL, INSTITUTIONAL)
    )


def cohort_sold_to_person(analysis: DataFrame) -> DataFrame:
    """Buyer is a person; seller is a person or an institution."""
    return analysis.where(
        (F.col("entity_type_coarse_buyer") == PERSONAL)
        & F.col("entity_type_coarse_seller").isin(PERSONAL, INSTITUTIONAL)
    )


def cohort_resales(chains: DataFrame) -> DataFrame:
    """Chains and direct sales from a person to a person or institution, with the outcome."""
    return chains.where(
        (F.col("bought_from") == PERSONAL) & F.col("sold_to").isin(PERSONAL, INSTITUTIONAL)
    ).withColumn("sold_to_institutional", F.coalesce(F.col("sold_to") == INSTITUTIONAL, F.lit(False)))


def comparison_groups(cohort: DataFrame) -> DataFrame:
    """White/Black sellers selling to an iBuyer or a person, labelled '<race> to <type>'."""
    race = F.when(F.col("race_desc_seller") == labels.WHITE, F.lit("White")).when(
        F.col("race_desc_seller") == labels.BLACK, F.lit("Black")
    )
    kind = F.when(F.col("buyer_full_entity_type") == "iBuyer", F.lit("iBuyer")).when(
        F.col("buyer_full_entity_type") == "Non-iBuyer (Personal)", F.lit("Personal")
    )
    return (
        cohort.select("deed_id", race.alias("_race"), kind.alias("_kind"))
        .where(F.col("_race").isNotNull() & F.col("_kind").isNotNull())
        .select("deed_id", F.concat_ws(" to ", "_race", "_kind").alias("comparison_group"))
    )


def alias_terms(aliases: DataFrame) -> DataFrame:
    """Distinct normalized alias terms; comments ('#...'), empty and null rows are dropped."""
    t = trimmed("term")
    return (
        aliases.where(t.isNotNull() & ~t.startswith("#"))
        .select(normalized_name("term").alias("term"))
        .distinct()
    )


def alias_flags(current: DataFrame, terms: DataFrame) -> DataFrame:
    """1 when a party's normalized name equals an alias term exactly, else 0.

    The alias list is small and fixed; Spark broadcasts it by its size statistic.
    """
    flagged = terms.select(F.col("term").alias("_term"), F.lit(1).alias("_hit"))
    buyer = current.select("deed_id", normalized_name("cleaned_name_buyer").alias("_b"), normalized_name("cleaned_name_seller").alias("_s"))
    out = buyer.join(flagged.withColumnRenamed("_hit", "alias_buyer"), F.col("_b") == F.col("_term"), "left").drop("_term")
    out = out.join(flagged.withColumnRenamed("_hit", "alias_seller"), F.col("_s") == F.col("_term"), "left").drop("_term")
    return out.select(
        "deed_id",
        F.coalesce("alias_buyer", F.lit(0)).alias("alias_buyer"),
        F.coalesce("alias_seller", F.lit(0)).alias("alias_seller"),
    )
