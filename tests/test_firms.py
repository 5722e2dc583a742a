"""Market levels and margins against plain least squares."""

import os

import numpy as np
import pytest

from tractlens.plans import firms


def test_levels_equal_least_squares_and_tell_what_can_be_compared(spark):
    rng = np.random.default_rng(3)
    pairs = [(int(a), int(b), float(rng.normal(b - a, 1))) for a, b in np.sort(rng.integers(0, 6, (80, 2)), axis=1) if a < b] + [(20, 21, 0.5)]
    got = {r["quarter"]: r for r in firms.market_levels(spark.createDataFrame(pairs, "earlier int, later int, rise double")).collect()}
    x = np.zeros((len(pairs), 22))
    for row, (a, b, _) in zip(x, pairs):
        row[a], row[b] = -1, 1
    want = np.linalg.lstsq(x, np.array([p[2] for p in pairs]), rcond=None)[0]
    assert got[5]["level"] - got[0]["level"] == pytest.approx(want[5] - want[0])
    assert got[0]["part"] == got[5]["part"] != got[20]["part"] == got[21]["part"]


def test_margins_add_up(spark, data_root):
    got = firms.ibuyer_margins(spark, os.path.join(data_root, "sf0.01")).toPandas()
    assert len(got) and not got.duplicated(["race_desc_seller", "buyer_entity"]).any() and not got.isna().any(axis=None)
    assert np.allclose(got["gross_margin"] - got["market_rise"], got["net_margin"])
