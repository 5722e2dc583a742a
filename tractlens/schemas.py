"""Declared schemas of the input tables.

Every reader applies one of these instead of inferring types, so a file with
a drifted type fails loudly at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEEDS = T.StructType(
    [
        T.StructField("deed_id", T.LongType()),
        T.StructField("deed_file_name", T.StringType()),
        T.StructField("parcel_id", T.StringType()),
        T.StructField("npa_id", T.IntegerType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("sale_year", T.IntegerType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("deed_type", T.StringType()),
        T.StructField("sale_price", T.DoubleType()),
        T.StructField("cleaned_name_buyer", T.StringType()),
        T.StructField("entity_type_coarse_buyer", T.StringType()),
        T.StructField("race_desc_buyer", T.StringType()),
        T.StructField("ibuyer_buyer", T.IntegerType()),
        T.StructField("sfr_buyer", T.IntegerType()),
        T.StructField("cleaned_name_seller", T.StringType()),
        T.StructField("entity_type_coarse_seller", T.StringType()),
        T.StructField("race_desc_seller", T.StringType()),
        T.StructField("ibuyer_seller", T.IntegerType()),
        T.StructField("sfr_seller", T.IntegerType()),
    ]
)

PARCELS = T.StructType(
    [
        T.StructField("parcel_id", T.StringType()),
        T.StructField("npa_id", T.IntegerType()),
        T.StructField("finished_area", T.DoubleType()),
        T.StructField("year_built", T.DoubleType()),
        T.StructField("fireplaces", T.DoubleType()),
        T.StructField("full_baths", T.DoubleType()),
        T.StructField("half_baths", T.DoubleType()),
        T.StructField("bedrooms", T.DoubleType()),
        T.StructField("total_sqft", T.DoubleType()),
        T.StructField("story", T.DoubleType()),
        T.StructField("built_use_style", T.StringType()),
        T.StructField("grade", T.StringType()),
        T.StructField("heat", T.StringType()),
        T.StructField("fuel", T.StringType()),
        T.StructField("foundation", T.StringType()),
        T.StructField("external_wall", T.StringType()),
        T.StructField("legal_description", T.StringType()),
    ]
)

ASSESSMENTS = T.StructType(
    [
        T.StructField("assessment_id", T.LongType()),
        T.StructField("parcel_id", T.StringType()),
        T.StructField("assessed_on", T.DateType()),
        T.StructField("assessed_value", T.DoubleType()),
        T.StructField("land_value", T.DoubleType()),
        T.StructField("assessment_kind", T.StringType()),
    ]
)

INDICATORS = T.StructType(
    [
        T.StructField("indicator_row", T.LongType()),
        T.StructField("npa", T.IntegerType()),
        T.StructField("data_year", T.IntegerType()),
        T.StructField("variable_id", T.StringType()),
        T.StructField("raw_data_name", T.StringType()),
        T.StructField("raw", T.DoubleType()),
        T.StructField("normalized_data_name", T.StringType()),
        T.StructField("normalized", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

REGIONS = T.StructType(
    [
        T.StructField("npa2020_no", T.IntegerType()),
        T.StructField("npa_label", T.StringType()),
        T.StructField("area_sqft", T.DoubleType()),
        T.StructField("rings", T.ArrayType(T.ArrayType(POINT))),
    ]
)

FIRM_ALIASES = T.StructType([T.StructField("term", T.StringType())])

TABLES = {
    "deeds": DEEDS,
    "parcels": PARCELS,
    "assessments": ASSESSMENTS,
    "indicators": INDICATORS,
    "regions": REGIONS,
    "firm_aliases": FIRM_ALIASES,
}

# The four 0/1 party flags of a deed.
FLAG_COLUMNS = ("ibuyer_buyer", "sfr_buyer", "ibuyer_seller", "sfr_seller")

# House attributes of a parcel, as used by the price models.
HOUSE_NUMERIC = (
    "finished_area",
    "year_built",
    "story",
    "fireplaces",
    "full_baths",
    "half_baths",
    "bedrooms",
    "total_sqft",
)
HOUSE_LABELS = ("built_use_style", "grade", "heat", "fuel", "foundation", "external_wall")
