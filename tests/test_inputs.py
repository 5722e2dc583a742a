import pytest

from tractlens import schemas
from tractlens.plans import inputs


@pytest.fixture
def empty_tables(spark, tmp_path):
    for name in ("deeds", "parcels", "assessments"):
        spark.createDataFrame([], schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_resales_read_the_deeds_once(spark, empty_tables, monkeypatch):
    plan = lambda rows: rows._jdf.queryExecution().analyzed().toString()
    assert plan(inputs.cohort_rows(spark, empty_tables, "resales")).count("Relation") == 3
    monkeypatch.setattr(inputs, "in_columns", lambda rows: rows)
    assert plan(inputs.all_cohort_rows(spark, empty_tables, ["sale_price"])).count("Relation") == 3
