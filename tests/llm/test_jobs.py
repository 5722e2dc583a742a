"""Every corpus job and the whole pipeline on the small tables."""

import hashlib
import os

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from tractlens.llm import jobs

KEYS = {
    jobs.find_personal_data: ("documents", "doc_id"),
    jobs.archive_pages: ("pages", "page_id"),
    jobs.extract_main_text: ("pages", "page_id"),
    jobs.identify_language: ("documents", "doc_id"),
    jobs.score_quality: ("documents", "doc_id"),
    jobs.drop_boilerplate_lines: ("documents", "doc_id"),
    jobs.group_near_duplicates: ("documents", "doc_id"),
}


@pytest.mark.parametrize("job", KEYS, ids=lambda j: j.__name__)
def test_one_row_for_every_input_row(spark, data_root, job):
    folder = os.path.join(data_root, "odd")
    name, key = KEYS[job]
    want = sorted(r[0] for r in jobs.table(spark, folder, name).select(key).collect())
    assert sorted(r[0] for r in job(spark, folder).select(key).collect()) == want


def test_digest_of_strict_spans(spark, data_root):
    row = jobs.find_personal_data(spark, os.path.join(data_root, "sf0.001")).where("n_added = 0 and spans != ''").first()
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()


def test_pipeline_keeps_one_of_each_and_packs_the_rest(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = jobs.table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes
        assert kept.join(docs, "doc_id", "left_anti").isEmpty()
        docs = spark.createDataFrame(kept.toPandas(), kept.schema)
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.count() > 50
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").isEmpty()
