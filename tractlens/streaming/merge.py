"""A table of current records in buckets of keys: a merge rewrites only the buckets that its records fall into.

Below the table's folder, ``rows/<merge>/bucket=<n>`` holds the rows of a
bucket as that merge left them, and ``index/<merge>`` names, for every bucket,
the merge that wrote its current rows. The index is written last and nothing is
ever overwritten: readers see the table before a merge or after it, and a merge
that was stopped can be repeated.

A table may carry counts. These are kept per bucket, in ``counts``, and made
anew from the rows of each bucket that changes, so they never drift.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tractlens.operators.current import latest_per_key
from tractlens.session import file_status, folder_names, remove_folder

KEEP_SECONDS = 24 * 3600


def _merge_id(name: str) -> int:
    return int(name.partition("-")[0])


def _index(spark: SparkSession, table: str, before: int | None = None) -> dict[int, tuple[str, int]]:
    """(merge, number of buckets) by bucket, as the last completed merge left them; only merges below ``before`` count."""
    for name in sorted(folder_names(spark, f"{table}/index"), reverse=True):
        if (before is None or _merge_id(name) < before) and file_status(spark, f"{table}/index/{name}/_SUCCESS"):
            return {r["bucket"]: (r["merge"], r["buckets"]) for r in spark.read.parquet(f"{table}/index/{name}").collect()}
    return {}


def read_table(spark: SparkSession, table: str, schema: T.StructType, part: str = "rows") -> DataFrame:
    """The current rows of the table (or its ``counts``, per bucket); empty before the first merge."""
    paths = [f"{table}/{part}/{merge}/bucket={bucket}" for bucket, (merge, _) in _index(spark, table).items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_sink(
    table: str,
    keys: Sequence[str],
    version: Sequence[str],
    buckets: int | None = None,
    count: Callable[[DataFrame], DataFrame] | None = None,
    keep_seconds: float = KEEP_SECONDS,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps, per ``keys``, the record with the greatest ``version`` in ``table``.

    Repeated and older records change nothing. A repeated batch starts from
    the table as it was before that batch. A table belongs to one streaming
    checkpoint: batches numbered below those already merged raise an error.

    ``buckets`` is fixed by the first merge (default: the session's shuffle
    partitions). One task rewrites a bucket, so choose enough of them.
    ``count`` turns rows with a ``bucket`` column into counts per bucket.
    Rows that this run wrote and later replaced are removed after
    ``keep_seconds``, which is the time that a reader has.
    """
    written: set[str] = set()
    replaced: list[tuple[float, int, str]] = []  # when, by which batch, which folder

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = max(map(_merge_id, folder_names(spark, f"{table}/index")), default=-1)
        if newest > batch_id:
            raise ValueError(f"{table} already holds batch {newest}; batch {batch_id} comes from another checkpoint")
        index = _index(spark, table, before=batch_id)
        of = next(iter(index.values()))[1] if index else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        merge = f"{batch_id:012d}-{uuid.uuid4().hex}"
        bucket = F.pmod(F.xxhash64(*keys), F.lit(of)).cast("int").alias("bucket")
        new = batch.select(bucket, "*").persist()
        try:
            touched = sorted(r["bucket"] for r in new.select("bucket").distinct().collect())
            if not touched:
                return
            old = [f"{table}/rows/{index[b][0]}/bucket={b}" for b in touched if b in index]
            rows = new
            if old:
                rows = new.unionByName(spark.read.schema(batch.schema).parquet(*old).select(bucket, "*"))
            # Rows meet by bucket, which also brings equal keys together: one shuffle serves the merge and the files.
            rows = latest_per_key(rows.repartition("bucket"), ["bucket", *keys], version)
            rows.write.partitionBy("bucket").parquet(f"{table}/rows/{merge}")
        finally:
            new.unpersist()
        if count is not None:
            count(spark.read.parquet(f"{table}/rows/{merge}")).write.partitionBy("bucket").parquet(f"{table}/counts/{merge}")
        now = {b: m for b, (m, _) in index.items()} | dict.fromkeys(touched, merge)
        entries = spark.createDataFrame([(b, m, of) for b, m in now.items()], "bucket int, merge string, buckets int")
        entries.coalesce(1).write.parquet(f"{table}/index/{merge}")

        # What this batch itself replaced stays: repeating the batch starts from it.
        while replaced and replaced[0][0] <= time.time() - keep_seconds and replaced[0][1] < batch_id:
            remove_folder(spark, replaced.pop(0)[2])
        written.add(merge)
        parts = ("rows", "counts") if count is not None else ("rows",)
        gone = [(index[b][0], b) for b in touched if b in index and index[b][0] in written]
        replaced.extend((time.time(), batch_id, f"{table}/{part}/{m}/bucket={b}") for m, b in gone for part in parts)

    return sink
