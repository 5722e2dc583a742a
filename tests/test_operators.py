"""Operators on small rows built here, including odd rows, checked against brute force."""

import datetime as dt
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens import schemas
from tractlens.functions import labels, targets
from tractlens.models import contrasts, design
from tractlens.operators import current, linkage, parties, quantiles, regions, shares
from tractlens.plans import inputs


def test_exact_quantiles_match_numpy_with_hot_group_ties_and_nulls(spark):
    rng = np.random.default_rng(7)
    hot = np.round(rng.lognormal(12, 0.5, 30000), -2)  # many ties
    rows = [("hot", float(v)) for v in hot]
    rows += [("small", v) for v in (5.0, 1.0, 3.0, None)]
    rows += [("one", 2.5), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in quantiles.exact_quantiles(df, ["g"], "v", probs, accuracy=1000).collect()}
    for g, vals in (("hot", hot), ("small", [5.0, 1.0, 3.0]), ("one", [2.5])):
        want = np.quantile(np.array(vals), probs)
        assert got[g]["n"] == len(vals)
        for p, w in zip(probs, want):
            assert got[g][f"q{int(round(p * 100)):02d}"] == pytest.approx(w, rel=1e-12)
    assert got["empty"]["n"] == 0 and got["empty"]["q50"] is None


def test_exact_quantiles_global_group(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 3, 10)], "v double")
    row = quantiles.exact_quantiles(df, [], "v", [0.025, 0.975], ["lo", "hi"]).first()
    assert row["lo"] == pytest.approx(1.075) and row["hi"] == pytest.approx(9.475)


@pytest.fixture
def large_tables(spark):
    """Joins are planned as for tables too large to broadcast."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    yield
    spark.conf.set(threshold, before)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_exact_quantiles_do_not_shuffle_the_values(spark, large_tables):
    df = spark.range(1000).selectExpr("id % 3 AS g", "CAST(id AS DOUBLE) AS v")
    plan = plan_of(quantiles.exact_quantiles(df, ["g"], "v", [0.5]))
    assert re.search(r"BroadcastHashJoin \[g#\d+L\], \[g#\d+L\], Inner, BuildRight", plan)


def test_sales_with_chains_are_shuffled_once_by_parcel(spark, data_root, large_tables):
    plan = plan_of(inputs.analysis_with_chains(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"Exchange hashpartitioning\(parcel_id", plan)) == 2  # the sales with their assessments, and the parcels


def test_approx_quantiles_are_values_within_rank_error(spark):
    vals = list(range(1, 20001))
    df = spark.createDataFrame([("a", float(v)) for v in vals], "g string, v double")
    r = quantiles.approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["p25", "p50", "p75"]).first()
    for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
        assert abs(r[name] - p * len(vals)) <= 0.01 * len(vals)
        assert float(r[name]).is_integer()
    assert r["p25"] <= r["p50"] <= r["p75"]


def _deed(**kw):
    base = {f.name: None for f in schemas.DEEDS.fields}
    base.update(kw)
    return tuple(base[f.name] for f in schemas.DEEDS.fields)


def test_deed_current_keeps_latest_version_and_is_idempotent_on_doubled_feed(spark):
    t0 = dt.datetime(2020, 1, 5)
    t1 = dt.datetime(2021, 3, 1)
    rows = [
        _deed(deed_id=1, parcel_id=" 001 ", npa_id=5, sale_date=dt.date(2020, 1, 1), sale_year=2020, recorded_at=t0,
              deed_type="DEED", sale_price=100.0, cleaned_name_buyer="  ", ibuyer_buyer=2, sfr_buyer=1),
        _deed(deed_id=1, parcel_id="001", npa_id=5, sale_date=dt.date(2020, 1, 1), sale_year=2020, recorded_at=t1,
              deed_type="DEED", sale_price=150.0, cleaned_name_buyer="\tACME  ", ibuyer_buyer=7, sfr_buyer=0),
        _deed(deed_id=2, parcel_id="002", npa_id=6, sale_date=dt.date(2020, 2, 1), sale_year=2020, recorded_at=t0,
              deed_type="DEED", sale_price=0.0, cleaned_name_buyer="", ibuyer_buyer=1),
    ]
    df = spark.createDataFrame(rows, schemas.DEEDS)
    once = {r["deed_id"]: r for r in current.deed_current(df).collect()}
    twice = {r["deed_id"]: r for r in current.deed_current(df.unionByName(df)).collect()}
    assert once == twice and len(once) == 2
    assert once[1]["sale_price"] == 150.0 and once[1]["cleaned_name_buyer"] == "ACME"
    assert once[1]["ibuyer_buyer"] is None and once[1]["sfr_buyer"] == 0
    assert once[2]["cleaned_name_buyer"] is None and once[2]["sale_price"] == 0.0


def test_party_rules_follow_order(spark):
    cols = "name string, ib int, kind string, sfr int"
    rows = [
        ("OPENDOOR", 0, "Personal", 1),  # a listed iBuyer name wins whatever the flags say
        ("D.R. HORTON", 0, "Institutional", 1),  # the rental flag beats a builder's name
        ("NVR", 0, "Institutional", 0),
        ("Opendoor", 1, "Institutional", 0),  # case matters
        ("SOMEONE", 1, "Personal", 0),  # iBuyer flagged personal has no party type
        (None, 0, "Unknown", None),
        ("X", None, "Personal", 0),
    ]
    df = spark.createDataFrame(rows, cols).withColumn("ptype", labels.party_type("ib", "kind"))
    out = df.select("ptype", labels.party_entity("name", "ptype", "sfr").alias("entity")).collect()
    assert [r["entity"] for r in out] == ["OPENDOOR", "OTHER SFR", "NVR", "OTHER IBUYER", None, "UNKNOWN ENTITY TYPE", None]
    assert [r["ptype"] for r in out] == [
        "Non-iBuyer (Personal)", "Non-iBuyer (Institutional)", "Non-iBuyer (Institutional)", "iBuyer", None,
        "Non-iBuyer (Unknown Entity Type)", None,
    ]


def test_missing_party_type_becomes_text_level(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "deed_id long, t string, x double")
    row = parties.fill_text_nulls(df).first()
    assert row["t"] == "NA" and row["x"] == 2.0


def test_alias_terms_normalize_and_drop_comments(spark):
    terms = [(" acme,  llc ",), ("# note",), ("ACME, LLC",), ("",), (None,), ("Zed\tHomes",)]
    df = spark.createDataFrame(terms, "term string")
    got = sorted(r["term"] for r in parties.alias_terms(df).collect())
    assert got == ["ACME, LLC", "ZED HOMES"]


def test_targets_undefined_values_are_null(spark):
    df = spark.createDataFrame([(-5.0, -8.0), (0.0, 0.0), (8.0, 27.0)], "profit double, sale_price double")
    out = df.select(
        targets.target("log_profit").alias("lp"), targets.target("sp_root3").alias("r3"), targets.target("log_sp").alias("ls")
    ).collect()
    assert out[0]["lp"] is None and out[0]["r3"] is None
    assert out[1]["lp"] is None and out[1]["r3"] == 0.0 and out[1]["ls"] is None
    assert out[2]["r3"] == pytest.approx(3.0)
    back = spark.createDataFrame([(-3.0,)], "v double").select(targets.target_inverse("sp_root2", "v").alias("d")).first()
    assert back["d"] == 9.0


def test_next_sale_and_prior_assessment(spark):
    deeds = spark.createDataFrame(
        [(10, "p", dt.date(2020, 1, 1), 100.0), (11, "p", dt.date(2020, 1, 1), 120.0), (12, "p", dt.date(2021, 1, 1), None),
         (13, "q", dt.date(2019, 6, 1), 50.0)],
        "deed_id long, parcel_id string, sale_date date, sale_price double",
    )
    nxt = {r["deed_id"]: r for r in linkage.next_sale(deeds).collect()}
    assert nxt[10]["next_sale_price"] == 120.0 and nxt[10]["days_until_next_sale"] == 0
    assert nxt[11]["next_sale_price"] is None and nxt[11]["days_until_next_sale"] == 366
    assert nxt[12]["days_until_next_sale"] is None and nxt[13]["next_sale_price"] is None
    assess = spark.createDataFrame(
        [(1, "p", dt.date(2019, 1, 1), 90.0), (2, "p", dt.date(2020, 1, 1), 95.0), (3, "p", dt.date(2020, 1, 1), 97.0),
         (4, "p", dt.date(2020, 6, 1), None), (5, "q", dt.date(2019, 7, 1), 40.0)],
        "assessment_id long, parcel_id string, assessed_on date, assessed_value double",
    )
    prior = {r["deed_id"]: r for r in linkage.prior_assessment(deeds, assess).collect()}
    assert prior[10]["prev_assessed_value"] == 97.0 and prior[10]["days_since_prev_assessment"] == 0
    assert prior[12]["prev_assessed_value"] == 97.0 and prior[12]["days_since_prev_assessment"] == 366
    assert prior[13]["prev_assessed_value"] is None


def test_transition_shares_collapse_buyers(spark):
    rows = [(1, "White", s, "p") for s in ("Institutional", "White", "iBuyer", None)]
    df = spark.createDataFrame(rows, "ib_intermediary int, bought_from string, sold_to string, parcel_id string")
    got = {r["sold_to"]: r["pct"] for r in shares.transition_shares(df).collect()}
    assert got == {"Institutional": 25.0, "Personal": 75.0}


def test_region_counts_and_percent_over_file_named_sales(spark):
    rows = [(1, 1, "A", 1, 1, 0, 0, "White", "Black/African American"), (2, 1, None, 1, 0, 0, 0, None, None)]
    df = spark.createDataFrame(
        rows,
        "deed_id long, npa_id int, deed_file_name string, ibuyer_buyer int, sfr_buyer int, ibuyer_seller int, "
        "sfr_seller int, race_desc_seller string, race_desc_buyer string",
    )
    counts = regions.region_counts(df)
    c = counts.first()
    assert c["sale_count"] == 1 and c["ibuyer_buyer"] == 2 and c["white_seller"] == 1 and c["black_buyer"] == 1
    p = regions.region_percentages(counts).first()
    assert p["percent_ibuyer_buyer"] == 200.0


def _profile(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "npa2020_no int, m double")


@pytest.mark.parametrize(
    "values,edges",
    [
        ([0.0, 50.0, 100.0], [0, 20, 40, 60, 80, 100]),
        ([5.0, 5.0, 5.0], [5.0]),
        ([0.0, 7.0], [0, 2, 4, 6, 8]),
    ],
)
def test_bin_edges(spark, values, edges):
    got = regions.bin_edges(_profile(spark, values), ["m"], overrides={}).orderBy("edge_index").collect()
    assert [r["edge"] for r in got] == [float(e) for e in edges]


def test_bin_edges_override_appends_rounded_max(spark):
    prof = spark.createDataFrame([(1, 0.0), (2, 63.0)], "npa2020_no int, percent_sfr_buyer double")
    got = regions.bin_edges(prof, ["percent_sfr_buyer"]).orderBy("edge_index").collect()
    assert [r["edge"] for r in got] == [0, 10, 20, 30, 40, 50, 80]


def test_assign_bins_last_edge_and_nulls_get_no_bin(spark):
    prof = spark.createDataFrame([(1, 0.0), (2, 50.0), (3, 100.0), (4, None)], "npa2020_no int, sale_count double")
    edges = spark.createDataFrame([("sale_count", i, float(e)) for i, e in enumerate([0, 20, 40, 60, 80, 100])],
                                  "measure string, edge_index int, edge double")
    got = {r["npa2020_no"]: (r["bin_lower"], r["bin_upper"]) for r in regions.assign_bins(prof, edges).collect()}
    assert got == {1: (0.0, 20.0), 2: (40.0, 60.0), 3: (None, None), 4: (None, None)}
    occ = regions.occupied_bins(regions.assign_bins(prof, edges)).orderBy("bin_rank").collect()
    assert [(r["bin_rank"], r["bin_lower"], r["regions"]) for r in occ] == [(1, 0.0, 1), (2, 40.0, 1)]


def test_outline_of_two_adjacent_squares(spark):
    sq1 = [[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0}, {"x": 0.0, "y": 1.0}, {"x": 0.0, "y": 0.0}]]
    sq2 = [[{"x": 1.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 1.0}, {"x": 1.0, "y": 1.0}, {"x": 1.0, "y": 1.0},
            {"x": 1.0, "y": 0.0}]]
    df = spark.createDataFrame([(1, "a", 1.0, sq1), (2, "b", 1.0, sq2)], schemas.REGIONS)
    assert regions.region_outline(df).count() == 6
    check = {r["npa2020_no"]: r for r in regions.region_check(df).collect()}
    assert check[1]["closed"] and check[2]["closed"] and check[2]["vertex_count"] == 6 and check[1]["max_x"] == 1.0
    opened = df.unionByName(spark.createDataFrame([(7, "c", 1.0, [sq1[0][:-1]])], schemas.REGIONS))
    with pytest.raises(Exception, match="region 7 has a ring that is not closed"):
        regions.region_outline(opened).count()


def test_contrast_weights():
    spec = design.ModelSpec()
    names = contrasts.symbol_terms(spec)
    values = {"W": 10.0, "P": 5.0, "I": 2.0, "WP": 3.0, "WI": 1.0}
    terms = ["intercept", *[names[k] for k in values]]
    from tractlens.models.linear import LinearFit

    fit = LinearFit(terms, np.array([0.0, *values.values()]), np.eye(len(terms)), 1.0, 0.0, 10, len(terms))
    gaps = {r[0]: r[1] for r in contrasts.contrast_rows(fit, spec, contrasts.GAP_CONTRASTS)}
    assert gaps == {"gap_ibuyer": 10, "gap_personal": 13, "gap_institutional": 11,
                    "gap_diff_personal_ibuyer": 3, "gap_diff_institutional_ibuyer": 1}
    disc = {r[0]: r[1] for r in contrasts.contrast_rows(fit, spec, contrasts.DISCOUNT_CONTRASTS)}
    assert disc["personal_vs_institutional_white"] == 5
    cells = {r[0]: (r[1], r[2]) for r in contrasts.contrast_rows(fit, spec, contrasts.CELL_CONTRASTS)}
    assert cells["white_to_personal"][0] == 18 and cells["black_to_institutional"][0] == 2
    assert cells["black_to_ibuyer"] == (0.0, 0.0)
    assert cells["white_to_personal"][1] == pytest.approx(np.sqrt(3))
    partial = LinearFit(terms, np.array([0.0, 10.0, 5.0, np.nan, 3.0, 1.0]), np.eye(len(terms)), 1.0, 0.0, 10, 5)
    disc2 = {r[0]: r for r in contrasts.contrast_rows(partial, spec, contrasts.DISCOUNT_CONTRASTS)}
    assert disc2["personal_vs_institutional_black"][1:] == (None, None)
    assert disc2["personal_vs_ibuyer_black"][1] == 5.0


def test_grouped_summaries_label_both(spark):
    df = spark.createDataFrame([(1, "White", True), (0, None, False)], "ib int, race string, inst boolean")
    out = shares.grouped_summaries(df, ("intermediation", "ib"), ("race", "race"),
                                   lambda: [F.count(F.lit(1)).alias("rows")])
    labels_ = {(r["grouping"], r["group_label"]) for r in out.collect()}
    assert ("both", "White / 1") in labels_ and ("both", "NA / 0") in labels_ and ("race", "NA") in labels_


def test_summary_wide_spreads_each_quantity_and_leaves_missing_ones_null(spark):
    from tractlens.operators.summaries import error_bars, summary_wide

    rows = [
        ("fe", "a", 1.0, 0.5, 0.0, 2.0),
        ("fe", "b", 3.0, 1.0, 1.0, 5.0),
        ("re", "a", 1.5, 0.2, 1.0, 1.9),
        ("re", "c", None, None, None, None),
    ]
    summary = spark.createDataFrame(rows, "model string, contrast string, mean double, sd double, lower double, upper double")
    wide = summary_wide(summary, ["model"], "contrast", ["a", "b"]).orderBy("model").collect()
    assert wide[0].asDict() == {
        "model": "fe", "a_lower": 0.0, "a_point": 1.0, "a_upper": 2.0, "a_sd": 0.5,
        "b_lower": 1.0, "b_point": 3.0, "b_upper": 5.0, "b_sd": 1.0,
    }
    assert wide[1]["a_point"] == 1.5 and wide[1]["b_point"] is None and len(wide) == 2
    labels = spark.createDataFrame([("a", "White", "iBuyer"), ("c", "Black", "Personal")], "contrast string, race string, buyer_type string")
    bars = {(r["model"], r["contrast"]): r for r in error_bars(summary, labels, "contrast").collect()}
    assert set(bars) == {("fe", "a"), ("re", "a"), ("re", "c")}
    assert bars[("fe", "a")]["err_below"] == 1.0 and bars[("fe", "a")]["err_above"] == 1.0
    assert bars[("re", "a")]["err_below"] == pytest.approx(0.5) and bars[("re", "c")]["err_above"] is None


def test_model_labels_parse_grid_ids(spark):
    from tractlens.operators.summaries import model_labels

    ids = ["re_sold_by_person_house_log_sp", "fe_sold_to_person_house_nbhd_demo_sp_root3", "fe_sold_by_person_house_log_profit", "bogus"]
    got = {r["model_id"]: r for r in model_labels(spark.createDataFrame([(i,) for i in ids], "model_id string")).collect()}
    r = got["re_sold_by_person_house_log_sp"]
    assert (r["effect"], r["cohort"], r["feature_set"], r["target"], r["target_label"]) == ("re", "sold_by_person", "house", "log_sp", "Log Sale Price")
    r = got["fe_sold_to_person_house_nbhd_demo_sp_root3"]
    assert (r["feature_set"], r["target"], r["target_label"]) == ("house_nbhd_demo", "sp_root3", None)
    assert got["fe_sold_by_person_house_log_profit"]["target"] == "log_profit"
    assert got["bogus"]["effect"] is None and got["bogus"]["target_label"] is None
