"""Streaming jobs run to completion over the records available now.

Each run keeps its streaming progress and its output table in a fresh folder
below the session's checkpoint folder (``spark.checkpoint.dir``), which on a
cluster is shared storage. Rerunning a stopped run with the same folders
resumes from its checkpoint without losing or doubling records.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from tractlens.plans.sqlparts import CURRENT_DEEDS_CTE, CURRENT_INDICATORS_CTE, REGION_COUNTS_CTE
from tractlens.session import checkpoint_dir
from tractlens.sources.tables import table_path
from tractlens.streaming import upserts


def run_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    """(table folder, streaming checkpoint folder) of a new run of ``job``."""
    root = os.path.join(checkpoint_dir(spark), "tractlens-streams", f"{job}-{uuid.uuid4().hex}")
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def deed_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deed feed into a current deed table by upserting on deed_id."""
    table, ckpt = run_folders(spark, "deeds")
    upserts.deed_upserts(spark, table_path(data_dir, "deeds"), table, ckpt).awaitTermination()
    return upserts.current_deeds_table(spark, table)


def indicator_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream indicator loads into the current indicator table, later loads replacing earlier ones."""
    table, ckpt = run_folders(spark, "indicators")
    upserts.indicator_upserts(spark, table_path(data_dir, "indicators"), table, ckpt).awaitTermination()
    return upserts.current_indicator_table(spark, table)


CURRENT_INDICATOR_VALUES_SQL = f"""WITH {CURRENT_INDICATORS_CTE}
SELECT npa, data_year, variable_id, raw, normalized, loaded_at FROM ind"""


def region_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighborhood sale counts kept current as deed records stream in."""
    table, ckpt = run_folders(spark, "region-counts")
    upserts.region_count_changes(spark, table_path(data_dir, "deeds"), table, ckpt).awaitTermination()
    return upserts.region_counts_table(spark, table).select("npa_id", "sale_count", "ibuyer_buyer", "sfr_buyer")


STREAMED_REGION_COUNTS_SQL = f"""WITH {CURRENT_DEEDS_CTE},
{REGION_COUNTS_CTE}
SELECT npa_id, sale_count, ibuyer_buyer, sfr_buyer FROM counts"""
