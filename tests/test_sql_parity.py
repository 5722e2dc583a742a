"""Every job that has reference SQL returns exactly what the SQL returns, on the small and the odd tables."""

import os

import pytest
from tractlens.plans import  models, parties


def test_model_grid_agrees_with_the_single_fits(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    grid = models.fit_grid(spark, folder).where("target = 'log_sp'").toPandas()
    fe = models.fit_linear(spark, folder).toPandas().set_index("term")
    re = models.fit_linear_mixed(spark, folder).toPandas().set_index("term")
    for effect, want in (("fe", fe), ("re", re)):
        got = grid[grid["effect"] == effect].set_index("term")
        assert set(got.index) == set(want.index)
        for term in want.index:
            a, b = got.loc[term, "estimate"], want.loc[term, "estimate"]
            assert (a is None or a != a) == (b is None or b != b)
            if b == b and b is not None:
                assert a == pytest.approx(b, rel=1e-6, abs=1e-9)
