"""Turn raw documents into packed training sequences, one named stage after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs``; every stage works on what the one
before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import decontamination, fingerprints, lines, packing, quality
from tractlens.llm.jobs import table, tokenizer_path
from tractlens.session import checkpoint_dir


def keep_sound_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality scorer rejects."""
    return docs.where(quality.quality(F.col("text"), quality.scorer_for(docs)) >= quality.KEEP_FROM)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take boilerplate lines out of the texts, and drop documents that held nothing else."""
    cut = lines.drop_recurring_lines(docs)
    left = cut.where((F.col("dropped_lines") == 0) | (F.btrim("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    groups = fingerprints.near_duplicates(docs, words=3, distance=3)
    others = groups.where(F.col("doc_id") != F.col("component")).select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.leaked_items(docs, table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality", keep_sound_texts),
    ("line dedup", drop_recurring_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_leaked_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents, each reading what the one before it wrote."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
