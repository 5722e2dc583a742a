"""Readers for the input tables.

Each reader takes the folder that holds the tables, applies the declared
schema from :mod:`tractlens.schemas` and matches column names without regard
to case, so an upstream export that upper-cases a header still loads. Reading
is lazy: filters and projections placed on the result reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by case-insensitive name and cast them to the declared types.

    A declared column missing from the input is an error; extra input columns are dropped.
    """
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            raise ValueError(f"input lacks column {field.name!r}; has {sorted(df.columns)}")
        col = F.col(f"`{source}`")
        if df.schema[source].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    schema = schemas.TABLES[name]
    return conform(spark.read.parquet(table_path(data_dir, name)), schema)


def read_deeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deeds")


def read_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "parcels")


def read_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assessments")


def read_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator feed; NaN measures are read as missing values."""
    df = read_table(spark, data_dir, "indicators")
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in ("raw", "normalized")})


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood polygons as nested rings of (x, y) points."""
    return read_table(spark, data_dir, "regions")


def read_firm_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firm_aliases")
