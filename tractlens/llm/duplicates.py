"""Exact duplicates by sorting texts.

Sampled splitters deal the texts out by ranges of their normalised bytes, an
external sort puts equal ones side by side, and neighbours are compared in
full. Every text is shuffled once.

A range is told by a text's first characters and a hash, so that what the
driver samples stays small however long the texts are. A text that very many
rows share would fill a range by itself: its copies are dealt out over several
ranges, and what each range found is put together from one row per range.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.session import checkpoint_dir

#: Characters of a text that place it in the order of ranges.
LEADING = 32
#: A text that more than one row in so many has is dealt out over several ranges, so many at most.
COMMON, SPREAD = 1000, 256


def common_texts(hashed: DataFrame) -> DataFrame:
    """``hash`` of the texts that at least one row in ``COMMON`` has: no more than that many."""
    counts = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") * COMMON > F.lit(hashed.count())).select("hash")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_smallest: bool = True) -> DataFrame:
    """Every row of ``docs`` as ``key, keep_id, group_size, kept, text_sha256``.

    Texts are equal if they are the same after lower-casing A to Z. Of equal
    texts the row with the smallest ``key`` stays, or the largest if
    ``keep_smallest`` is false; ``keep_id`` names it. Of rows that repeat text
    and key, one stays. A null text counts as empty, a null key loses against
    any other. Texts are compared whole, at any length. Other columns are not
    read.
    """
    normal = F.translate(F.coalesce(F.col(text), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    rows = docs.select(F.col(key).alias("id"), normal.alias("text"))
    hashed = rows.select(F.xxhash64("text").alias("hash"))

    placed = rows.select("id", "text", F.substring("text", 1, LEADING).alias("leading"), F.xxhash64("text").alias("hash"))
    common = common_texts(hashed).withColumn("common", F.lit(True))
    placed = placed.join(F.broadcast(common), "hash", "left").withColumn(
        "share", F.when(F.col("common"), F.pmod(F.xxhash64("id"), F.lit(SPREAD))).otherwise(F.lit(0))
    )
    place = ["leading", "hash", "share"]
    equal = Window.partitionBy(*place, "text")
    first = equal.orderBy(F.asc_nulls_last("id") if keep_smallest else F.desc_nulls_last("id"))
    best = F.min if keep_smallest else F.max
    path = f"{checkpoint_dir(docs.sparkSession)}/equal-texts-{uuid.uuid4()}"
    placed.repartitionByRange(*place).select(
        "id",
        F.sha2("text", 256).alias("text_sha256"),
        F.row_number().over(first).alias("place"),
        best("id").over(equal).alias("keep_id"),
        F.count(F.lit(1)).over(equal).alias("size"),
        F.col("common").isNotNull().alias("common"),
    ).write.parquet(path)

    found = docs.sparkSession.read.parquet(path)
    parts = found.where(F.col("common") & (F.col("place") == 1)).groupBy("text_sha256")
    whole = parts.agg(best("keep_id").alias("whole_id"), F.sum("size").alias("whole_size"))
    keep_id = F.when(F.col("common"), F.col("whole_id")).otherwise(F.col("keep_id"))
    return found.join(F.broadcast(whole), "text_sha256", "left").select(
        F.col("id").alias(key),
        keep_id.alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(keep_id)).alias("kept"),
        "text_sha256",
    )
