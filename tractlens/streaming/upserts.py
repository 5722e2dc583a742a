"""Structured Streaming jobs that keep current tables up to date as records arrive.

Records of a key may arrive in any order, repeated, or years late. Each
micro-batch is merged into a table that is kept in buckets of keys (see
:mod:`tractlens.streaming.merge`), so its work follows the buckets that it
touches and not the records that came before. The table equals the batch
current table over the same records, whatever the arrival order, batch split
or restarts.

Neighborhood counts are kept beside the rows of each bucket and made anew when
the bucket changes; the counts of a neighborhood are their sum.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens import schemas
from tractlens.functions.labels import BLACK, WHITE
from tractlens.operators.current import clean_deeds
from tractlens.session import file_status
from tractlens.streaming.merge import merge_sink, read_table


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source`` (a folder, or one file) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    status = file_status(spark, source)
    if status is not None and status.isFile():
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def run_merge(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str):
    """Merge the records available now, batch by batch; returns the streaming query."""
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).trigger(availableNow=True).start()


DEED_KEYS = ("deed_id",)
DEED_VERSION = ("recorded_at",)


def deed_upserts(spark: SparkSession, source: str, table_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Stream deed records from ``source`` into the current deed table at ``table_dir``."""
    stream = clean_deeds(read_stream(spark, source, schemas.DEEDS, files_per_batch))
    return run_merge(stream, merge_sink(table_dir, DEED_KEYS, DEED_VERSION), checkpoint)


def current_deeds_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, schemas.DEEDS)


INDICATOR_KEYS = ("npa", "data_year", "variable_id")
INDICATOR_VERSION = ("loaded_at",)
INDICATOR_VALUES = T.StructType(
    [schemas.INDICATORS[c] for c in ("npa", "data_year", "variable_id", "raw", "normalized", "loaded_at")]
)


def indicator_upserts(spark: SparkSession, source: str, table_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Stream indicator loads from ``source`` into the current indicator table at ``table_dir``."""
    from tractlens.functions.text import trimmed

    raw = read_stream(spark, source, schemas.INDICATORS, files_per_batch)
    stream = raw.select(
        "npa",
        "data_year",
        trimmed("variable_id").alias("variable_id"),
        F.nanvl("raw", F.lit(None).cast("double")).alias("raw"),
        F.nanvl("normalized", F.lit(None).cast("double")).alias("normalized"),
        "loaded_at",
    )
    return run_merge(stream, merge_sink(table_dir, INDICATOR_KEYS, INDICATOR_VERSION), checkpoint)


def current_indicator_table(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, INDICATOR_VALUES)


# Neighborhood counts ---------------------------------------------------------------

_COUNT_FIELDS = (
    "sale_count",
    "ibuyer_buyer",
    "sfr_buyer",
    "sfr_seller",
    "ibuyer_seller",
    "white_seller",
    "black_seller",
    "white_buyer",
    "black_buyer",
)


def _contributions(deeds: DataFrame) -> DataFrame:
    """What one deed version adds to its neighborhood's counts."""
    def flag(c: str):
        return F.coalesce((F.col(c) == 1).cast("long"), F.lit(0).cast("long"))

    def race(c: str, value: str):
        return F.coalesce((F.col(c) == value).cast("long"), F.lit(0).cast("long"))

    return deeds.select(
        "deed_id",
        "recorded_at",
        "npa_id",
        F.col("deed_file_name").isNotNull().cast("long").alias("sale_count"),
        *[flag(c).alias(c) for c in ("ibuyer_buyer", "sfr_buyer", "sfr_seller", "ibuyer_seller")],
        race("race_desc_seller", WHITE).alias("white_seller"),
        race("race_desc_seller", BLACK).alias("black_seller"),
        race("race_desc_buyer", WHITE).alias("white_buyer"),
        race("race_desc_buyer", BLACK).alias("black_buyer"),
    )


def _bucket_counts(deeds: DataFrame) -> DataFrame:
    return deeds.groupBy("bucket", "npa_id").agg(*[F.sum(c).alias(c) for c in _COUNT_FIELDS])


def region_count_changes(spark: SparkSession, source: str, table_dir: str, checkpoint: str, files_per_batch: int | None = None):
    """Stream deeds from ``source`` and keep their neighborhood counts at ``table_dir``."""
    stream = _contributions(clean_deeds(read_stream(spark, source, schemas.DEEDS, files_per_batch)))
    return run_merge(stream, merge_sink(table_dir, DEED_KEYS, DEED_VERSION, count=_bucket_counts), checkpoint)


def region_counts_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current counts per neighborhood with at least one current deed."""
    fields = [T.StructField("npa_id", T.IntegerType())] + [T.StructField(c, T.LongType()) for c in _COUNT_FIELDS]
    counts = read_table(spark, table_dir, T.StructType(fields), "counts")
    return counts.groupBy("npa_id").agg(*[F.sum(c).alias(c) for c in _COUNT_FIELDS])
