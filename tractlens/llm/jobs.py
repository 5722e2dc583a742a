"""The corpus operators applied to the tables of a data folder, one function of ``(spark, data_dir)`` each."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.llm import (
    decontamination,
    duplicates,
    fingerprints,
    language,
    lines,
    main_text,
    neighbors,
    packing,
    personal_data,
    phrases,
    quality,
    vector_codes,
    warc,
)
from tractlens.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data spans in every document.

    ``n_*`` and ``base_sha256`` describe the strict matches alone; ``spans``
    lists them together with the ``n_added`` spans that the scorer added.
    """
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select(
        "doc_id", personal_data.personal_data(F.col("text"), personal_data.scorer_for(docs)).alias("s")
    ).select("doc_id", "s.*")
    return found.select(
        "doc_id",
        *(f"n_{k}" for k in personal_data.KINDS),
        F.sha2("base", 256).alias("base_sha256"),
        personal_data.all_spans(F.col("base"), F.col("added")).alias("spans"),
        F.when(F.col("added") == "", 0).otherwise(F.size(F.split("added", ","))).cast("long").alias("n_added"),
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, then read the archives back: one row per record."""
    pages = table(spark, data_dir, "pages").select(
        "page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")
    )
    name = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    number = lambda c: F.substring_index(c, ":", -1).cast("long")
    path = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    warc.write_archives(
        warc.with_revisits(pages, "page_id", "payload"),
        path, name("page_id"), F.col("url"), F.col("payload"), name("refers_to"),
    )
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "intact",
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without menus, notices, adverts and other furniture."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    texts = pages.select("page_id", "url", main_text.extract(F.col("html"), main_text.model_for(pages)).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def identify_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out third."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    trees = language.trees_for(docs.where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), language.language(spark, F.col("text"), trees).alias("p")
    ).select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is sound text, and whether it is kept."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality.quality(F.col("text"), quality.scorer_for(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= quality.KEEP_FROM)


def drop_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return lines.drop_recurring_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return fingerprints.near_duplicates(docs, words=3, distance=3).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return neighbors.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, neighbours=5)


def tokenizer_path() -> str:
    """The word tokenizer in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens, packed into sequences of 2,048 with similar documents side by side."""
    return packing.pack(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path())


def find_leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, as given or with other numbers, names or units."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.leaked_items(docs, table(spark, data_dir, "benchmark"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def find_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays, the one with the largest id."""
    return duplicates.exact_duplicates(table(spark, data_dir, "documents"), keep_smallest=False)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of four bytes for every embedding, and what it loses."""
    return vector_codes.vector_codes(table(spark, data_dir, "embeddings"))
