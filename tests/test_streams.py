"""Streaming upserts give the batch result whatever the arrival order, batch split or restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from helpers import assert_same
from tractlens.operators import current, regions
from tractlens.sources import tables
from tractlens.streaming import merge, upserts


def _split(src, out_dir, parts, reverse):
    """Write the table at ``src`` as ``parts`` files in ``out_dir``, rows in reversed or file order."""
    t = pq.read_table(src)
    n = t.num_rows
    idx = list(range(n))[::-1] if reverse else list(range(n))
    step = (n + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = t.take(idx[i * step:(i + 1) * step])
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("reverse", [False, True])
def test_deed_upserts_in_batches_equal_batch_current(spark, odd_dir, reverse):
    work = tempfile.mkdtemp(prefix="deed-stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split(tables.table_path(odd_dir, "deeds"), src, 4, reverse)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    upserts.deed_upserts(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    got = upserts.current_deeds_table(spark, table).toPandas()
    want = current.deed_current(tables.read_deeds(spark, odd_dir)).toPandas()
    assert_same(got, want)


def test_restart_resumes_without_doubling(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="count-stream-")
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    paths = _split(tables.table_path(odd_dir, "deeds"), staged, 4, reverse=True)
    src = os.path.join(work, "in")
    os.makedirs(src)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    # First run sees half the files, then stops; the second run resumes from the checkpoint.
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    upserts.region_count_changes(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    for p in paths[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    upserts.region_count_changes(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    got = upserts.region_counts_table(spark, table).toPandas()
    want = regions.region_counts(current.deed_current(tables.read_deeds(spark, odd_dir))).toPandas()
    assert_same(got, want)


def test_indicator_upserts_ignore_older_loads(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="ind-stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split(tables.table_path(odd_dir, "indicators"), src, 3, reverse=True)
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    upserts.indicator_upserts(spark, src, table, ckpt, files_per_batch=1).awaitTermination()
    got = upserts.current_indicator_table(spark, table).toPandas()
    want = current.indicator_current(tables.read_indicators(spark, odd_dir)).toPandas()
    assert_same(got, want[["npa", "data_year", "variable_id", "raw", "normalized", "loaded_at"]])


def test_a_batch_rewrites_only_its_buckets(spark):
    table = tempfile.mkdtemp(prefix="merge-") + "/table"
    rows = lambda pairs: spark.createDataFrame(pairs, "k string, at int, v string")
    sink = merge.merge_sink(table, ["k"], ["at"], buckets=16, keep_seconds=0)
    read = lambda: {r["k"]: (r["at"], r["v"]) for r in merge.read_table(spark, table, rows([("", 0, "")]).schema).collect()}
    assert read() == {}
    first = [(str(i), 5, "old") for i in range(200)] + [(None, 5, "no key")]
    sink(rows(first), 0)
    before = merge._index(spark, table)
    assert len(before) == 16
    change = rows([("7", 6, "new"), ("7", 6, "new"), ("7", 4, "late")])
    sink(change, 1)
    after = merge._index(spark, table)
    assert sum(before[b] != after[b] for b in before) == 1
    want = {k: (at, v) for k, at, v in first} | {"7": (6, "new")}
    assert read() == want
    # The same batch again, also after a restart, and one without rows.
    sink(change, 1)
    merge.merge_sink(table, ["k"], ["at"], buckets=3)(change, 1)
    sink(change.limit(0), 2)
    assert read() == want and len(merge._index(spark, table)) == 16
    # Replaced rows go once a later merge is complete.
    for batch in (3, 4, 5):
        sink(rows([("7", 10 + batch, "newer")]), batch)
    assert read() == want | {"7": (15, "newer")}
    bucket = next(b for b in before if before[b] != after[b])
    kept = [m for m in os.listdir(f"{table}/rows") if os.path.isdir(f"{table}/rows/{m}/bucket={bucket}")]
    assert before[bucket][0] not in kept
    assert {m.partition("-")[0] for m in kept} >= {"000000000004", "000000000005"}
    with pytest.raises(ValueError, match="another checkpoint"):
        sink(change, 2)
