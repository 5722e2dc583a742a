"""Laws of the market jobs that hold for any data."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens.operators import comparables
from tractlens.plans import market


def test_limits_of_comparable_sales_are_included(spark):
    day = lambda n: dt.date(2020, 1, 1) + dt.timedelta(days=n)
    schema = "deed_id long, parcel_id string, npa_id int, sale_date date, finished_area double, sale_price double"
    target = spark.createDataFrame([(1, "a", 5, day(0), 1000.0, 90.0), (2, "b", 6, day(0), 1000.0, 90.0)], schema)
    near = [(180, 1200.0), (-180, 800.0), (0, 1000.0), (0, 1000.0)]
    far = [(181, 1000.0), (-181, 1000.0), (0, 1200.5), (0, 799.5)]
    others = [(10 + i, f"p{i}", 5, day(d), a, 100.0 * (i + 1)) for i, (d, a) in enumerate(near + far)]
    others += [(30, "a", 5, day(3), 1000.0, 7.0), (31, "x", 7, day(0), 1000.0, 7.0)]
    got = {r["deed_id"]: r for r in comparables.comparable_sales(target, spark.createDataFrame(others, schema)).collect()}
    assert got[1]["comparables"] == 4 and got[1]["comparable_price"] == pytest.approx(np.prod([100.0, 200, 300, 400]) ** 0.25)
    assert (got[2]["comparables"], got[2]["comparable_price"]) == (0, None)


def test_homes_of_a_neighborhood_never_change_in_number(spark, data_root):
    panel = market.ownership_panel(spark, os.path.join(data_root, "odd"))
    totals = panel.groupBy("npa_id", "year").agg(F.sum("homes").alias("homes"), F.sum("share").alias("share")).toPandas()
    assert (totals.groupby("npa_id")["homes"].nunique() == 1).all() and np.allclose(totals["share"], 1)
    assert totals.groupby("npa_id")["year"].nunique().nunique() == 1


@pytest.fixture
def feed(spark, data_root, tmp_path):
    """A copy of the odd tables whose deeds can be replaced."""
    source = os.path.join(data_root, "odd")
    for name in ("deeds", "parcels", "assessments"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/once/{name}.parquet")
        twice = spark.read.parquet(f"{source}/{name}.parquet")
        (twice.union(twice) if name == "deeds" else twice).write.parquet(f"{tmp_path}/twice/{name}.parquet")
    return str(tmp_path)


def test_doubled_deeds_and_reruns_change_no_table(spark, feed):
    root = f"{feed}/tables"
    assert market.published(spark, root) == {}
    first = market.refresh(spark, f"{feed}/once", root)
    account = spark.read.parquet(first["account"]).toPandas()
    assert (account["records"] == account["quarantined"] + account["superseded"] + account["current"]).all()
    rows = {name: spark.read.parquet(path).count() for name, path in first.items()}
    second = market.refresh(spark, f"{feed}/twice", root)
    assert second["sales"] != first["sales"] and market.published(spark, root) == second
    for name in ("sales", "sold_by_person", "sold_to_person", "account"):
        assert spark.read.parquet(second[name]).count() == rows[name]
    again = spark.read.parquet(second["account"]).toPandas()
    assert again["records"].sum() == 2 * account["records"].sum() and again["current"].sum() == account["current"].sum()


def test_a_stopped_refresh_leaves_the_old_tables(spark, feed, monkeypatch):
    root = f"{feed}/tables"
    first = market.refresh(spark, f"{feed}/once", root)

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(market.parties, "cohort_sold_to_person", stop)
    with pytest.raises(KeyboardInterrupt):
        market.refresh(spark, f"{feed}/twice", root)
    assert market.published(spark, root) == first
