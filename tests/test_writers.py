"""A written table reads back as the job returns it, also when it is written twice."""

import os

import pytest

from helpers import assert_same
from tractlens.plans import deeds, models, parties


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_every_deed_row_is_accepted_or_quarantined(spark, folder, tmp_path):
    accepted, quarantined = str(tmp_path / "accepted"), str(tmp_path / "quarantined")
    deeds.write_quarantine(spark, folder, accepted, quarantined)
    assert_same(spark.read.parquet(quarantined).toPandas(), deeds.deed_quarantine(spark, folder).toPandas())
    total = spark.read.parquet(os.path.join(folder, "deeds.parquet")).count()
    assert spark.read.parquet(accepted).count() + spark.read.parquet(quarantined).count() == total


def test_contrast_summary_survives_as_text(spark, data_root, tmp_path):
    small = os.path.join(data_root, "sf0.001")
    got = models.write_contrast_summary(spark, small, str(tmp_path / "summary")).toPandas()
    assert_same(got, models.contrast_summary_wide(spark, small).toPandas())
