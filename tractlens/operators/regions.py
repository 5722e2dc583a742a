"""Neighborhood roll-ups, indicator pivots, map bins and polygon outlines.

Sales are aggregated per neighborhood with partial (map-side) aggregation, so
the hot neighborhood never gathers its rows in one task; everything after the
roll-up works on one row per neighborhood and stays small however large the
deed feed grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.operators.parties import group_indicator_columns

COUNT_FLAGS = ("sfr_buyer", "sfr_seller", "ibuyer_buyer", "ibuyer_seller")
COUNT_GROUPS = ("white_seller", "black_seller", "white_buyer", "black_buyer")
PERCENT_OF = COUNT_FLAGS + COUNT_GROUPS
COUNT_COLUMNS = ("sale_count",) + PERCENT_OF
PERCENT_COLUMNS = tuple(f"percent_{c}" for c in PERCENT_OF)

# Measures drawn on the neighborhood maps.
MAP_MEASURES = (
    "sale_count",
    "black_population",
    "percent_ibuyer_buyer",
    "percent_sfr_buyer",
    "percent_black_seller",
    "percent_white_seller",
)
# Fixed bin edges of five mapped measures: (start, stop inclusive, step).
MAP_EDGE_OVERRIDES = {
    "sale_count": (0, 1000, 200),
    "black_population": (0, 100, 25),
    "percent_ibuyer_buyer": (0, 50, 10),
    "percent_sfr_buyer": (0, 50, 10),
    "percent_black_seller": (0, 95, 5),
}


def region_counts(current: DataFrame) -> DataFrame:
    """Per npa_id: file-named sale count, flag sums (nulls ignored) and race counts."""
    # The indicators are projections of the same row, so no join back to the deeds is needed.
    groups = group_indicator_columns()
    rows = current.select("npa_id", "deed_file_name", *COUNT_FLAGS, *[c.alias(n) for n, c in groups.items()])
    return rows.groupBy("npa_id").agg(
        F.count("deed_file_name").alias("sale_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNT_FLAGS],
        *[F.sum(F.col(c).cast("long")).alias(c) for c in COUNT_GROUPS],
    )


def region_counts_from_rows(rows: DataFrame) -> DataFrame:
    """As :func:`region_counts` for rows that already carry the four group indicators."""
    return rows.groupBy("npa_id").agg(
        F.count("deed_file_name").alias("sale_count"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNT_FLAGS],
        *[F.sum(F.col(c).cast("long")).alias(c) for c in COUNT_GROUPS],
    )


def region_percentages(counts: DataFrame) -> DataFrame:
    """percent_X = X / sale_count * 100; null when sale_count is 0."""
    return counts.select(
        "npa_id",
        *[
            F.try_divide(F.col(c) * F.lit(100.0), F.when(F.col("sale_count") != 0, F.col("sale_count"))).alias(f"percent_{c}")
            for c in PERCENT_OF
        ],
    )


def indicator_latest(current_indicators: DataFrame, year: int | None = 2020) -> DataFrame:
    """Per neighborhood and measure: present raw and normalized values of ``year``, stacked long."""
    rows = current_indicators if year is None else current_indicators.where(F.col("data_year") == year)
    raw = rows.where(F.col("raw").isNotNull()).select(
        "npa", F.lit("raw").alias("kind"), "variable_id", F.col("raw_data_name").alias("name"), F.col("raw").alias("value")
    )
    norm = rows.where(F.col("normalized").isNotNull()).select(
        "npa",
        F.lit("normalized").alias("kind"),
        "variable_id",
        F.col("normalized_data_name").alias("name"),
        F.col("normalized").alias("value"),
    )
    return raw.unionByName(norm)


def indicator_wide(latest: DataFrame, names: dict[str, Sequence[str]]) -> DataFrame:
    """One row per neighborhood present in both pivots, one double column per lower-cased name.

    ``names`` gives the pivot values per kind (the distinct lower-cased names),
    so the pivot needs no extra pass to discover them. Several values under one
    name are averaged. The normalized '311_request_rate' is also exposed as
    ``x311_request_rate``, a name that is a valid identifier.
    """
    low = latest.withColumn("name", F.lower("name"))
    pivots = []
    for kind in ("raw", "normalized"):
        values = sorted(names.get(kind, ()))
        p = low.where(F.col("kind") == kind).groupBy("npa").pivot("name", values).agg(F.avg("value"))
        pivots.append(p)
    raw, norm = pivots
    clash = (set(raw.columns) & set(norm.columns)) - {"npa"}
    raw = raw.select("npa", *[F.col(f"`{c}`").alias(f"{c}_x" if c in clash else c) for c in raw.columns if c != "npa"])
    norm = norm.select("npa", *[F.col(f"`{c}`").alias(f"{c}_y" if c in clash else c) for c in norm.columns if c != "npa"])
    wide = raw.join(norm, "npa", "inner")
    if "311_request_rate" in wide.columns and "x311_request_rate" not in wide.columns:
        wide = wide.withColumn("x311_request_rate", F.col("`311_request_rate`"))
    return wide


def neighborhood_profile(regions: DataFrame, counts: DataFrame, percents: DataFrame, wide: DataFrame) -> DataFrame:
    """One row per region: counts and percentages where the region has sales and indicators, else 0.

    Indicator columns are null where the region has no indicators; ``has_metrics``
    tells whether the region matched both.
    """
    metrics = counts.join(percents, "npa_id").join(wide.withColumnRenamed("npa", "npa_id"), "npa_id", "inner")
    metrics = metrics.withColumn("_matched", F.lit(True))
    base = regions.select("npa2020_no", "npa_label")
    joined = base.join(metrics, base.npa2020_no == metrics.npa_id, "left").drop("npa_id")
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in COUNT_COLUMNS}
    filled.update({c: F.coalesce(F.col(c), F.lit(0.0)) for c in PERCENT_COLUMNS})
    out = joined.withColumns(filled).withColumn("has_metrics", F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")
    # Indicators of regions that only missed sales stay visible.
    ind_cols = [c for c in wide.columns if c != "npa"]
    ind = wide.select(F.col("npa").alias("_npa"), *[F.col(f"`{c}`").alias(f"_ind_{c}") for c in ind_cols])
    out = out.join(ind, out.npa2020_no == ind._npa, "left").drop("_npa")
    out = out.withColumns({c: F.col(f"`_ind_{c}`") for c in ind_cols}).drop(*[f"_ind_{c}" for c in ind_cols])
    lead = ["npa2020_no", "npa_label", "has_metrics", *COUNT_COLUMNS, *PERCENT_COLUMNS]
    return out.select(*lead, *[F.col(f"`{c}`") for c in ind_cols])


def bin_edges(profile: DataFrame, measures: Sequence[str] = MAP_MEASURES, n_bins: int = 4, overrides=None) -> DataFrame:
    """Rounded equal-width bin edges per measure, long: (measure, edge_index, edge).

    w = round(r / 10) * 10 when r = (max - min) / n exceeds 10, else round(r),
    rounding halves to even; a zero width becomes 1. Edges run from
    floor(min / w) * w to hi = ceil(max / w) * w. A fixed edge list replaces the
    computed one, and hi is appended when the last edge falls below it.
    """
    overrides = MAP_EDGE_OVERRIDES if overrides is None else overrides
    stats = profile.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").cast("double").alias("value"))
                    for m in measures
                ]
            )
        ).alias("_m")
    ).select("_m.*")
    agg = stats.groupBy("measure").agg(F.min("value").alias("_min"), F.max("value").alias("_max"))
    r = (F.col("_max") - F.col("_min")) / n_bins
    w = F.when(r > 10, F.bround(r / 10) * 10).otherwise(F.bround(r))
    w = F.when(w == 0, F.lit(1.0)).otherwise(w)
    agg = agg.withColumn("_w", w)
    agg = agg.withColumn("_lo", F.floor(F.col("_min") / F.col("_w")) * F.col("_w")).withColumn(
        "_hi", F.ceil(F.col("_max") / F.col("_w")) * F.col("_w")
    )
    steps = F.round((F.col("_hi") - F.col("_lo")) / F.col("_w")).cast("int")
    computed = F.transform(F.sequence(F.lit(0), steps), lambda i: F.col("_lo") + i.cast("double") * F.col("_w"))
    fixed = None
    for m, (start, stop, step) in overrides.items():
        edges = F.array(*[F.lit(float(v)) for v in range(start, stop + 1, step)])
        fixed = F.when(F.col("measure") == m, edges) if fixed is None else fixed.when(F.col("measure") == m, edges)
    edges = F.coalesce(fixed, computed) if fixed is not None else computed
    with_hi = F.when(
        F.element_at(F.col("_edges"), -1) < F.col("_hi"), F.array_append(F.col("_edges"), F.col("_hi"))
    ).otherwise(F.col("_edges"))
    out = agg.where(F.col("_min").isNotNull()).withColumn("_edges", edges).withColumn("_edges", with_hi)
    return out.select("measure", F.posexplode("_edges").alias("edge_index", "edge")).select(
        "measure", F.col("edge_index").cast("int"), F.col("edge").cast("double")
    )


def assign_bins(profile: DataFrame, edges: DataFrame) -> DataFrame:
    """Per region and measure, the bin [edge_i, edge_i+1) holding the value.

    The lowest edge belongs to the first bin; a null value, a value outside the
    edges or one equal to the last edge gets null bounds.
    """
    edge_lists = edges.groupBy("measure").agg(F.sort_array(F.collect_list(F.struct("edge_index", "edge"))).alias("_e"))
    edge_lists = edge_lists.select("measure", F.transform("_e", lambda s: s["edge"]).alias("_edges"))
    measures = [r for r in profile.columns if r in MAP_MEASURES]
    long = profile.select(
        "npa2020_no",
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").cast("double").alias("value")) for m in measures])
        ).alias("_m"),
    ).select("npa2020_no", "_m.*")
    joined = long.join(F.broadcast(edge_lists), "measure")
    idx = F.size(F.filter("_edges", lambda e: e <= F.col("value"))) - 1
    ok = F.col("value").isNotNull() & (idx >= 0) & (idx < F.size("_edges") - 1)
    return joined.withColumn("_i", idx).select(
        "npa2020_no",
        "measure",
        "value",
        F.when(ok, F.element_at("_edges", F.col("_i") + 1)).alias("bin_lower"),
        F.when(ok, F.element_at("_edges", F.col("_i") + 2)).alias("bin_upper"),
    )


def occupied_bins(binned: DataFrame) -> DataFrame:
    """Per measure, the bins holding at least one region, ranked by lower edge."""
    counts = (
        binned.where(F.col("bin_lower").isNotNull())
        .groupBy("measure", "bin_lower", "bin_upper")
        .agg(F.count(F.lit(1)).alias("regions"))
    )
    rank = F.dense_rank().over(Window.partitionBy("measure").orderBy("bin_lower"))
    return counts.select("measure", rank.cast("int").alias("bin_rank"), "bin_lower", "bin_upper", "regions")


def ring_edges(regions: DataFrame) -> DataFrame:
    """Every edge between consecutive vertices of every ring, endpoints ordered by (x, y)."""
    rings = regions.select("npa2020_no", F.explode("rings").alias("ring"))
    pairs = rings.select(
        "npa2020_no",
        F.explode(F.arrays_zip(F.slice("ring", 1, F.greatest(F.size("ring") - 1, F.lit(0))), F.slice("ring", 2, F.greatest(F.size("ring") - 1, F.lit(0))))).alias("_p"),
    )
    a = F.col("_p")["0"]
    b = F.col("_p")["1"]
    a_first = (a["x"] < b["x"]) | ((a["x"] == b["x"]) & (a["y"] <= b["y"]))
    lo = F.when(a_first, a).otherwise(b)
    hi = F.when(a_first, b).otherwise(a)
    return pairs.select(
        "npa2020_no",
        lo["x"].alias("x1"),
        lo["y"].alias("y1"),
        hi["x"].alias("x2"),
        hi["y"].alias("y2"),
    ).where(~((F.col("x1") == F.col("x2")) & (F.col("y1") == F.col("y2"))))


def _closed(ring: Column) -> Column:
    first, last = ring[0], F.element_at(ring, -1)
    return (F.size(ring) >= 4) & (first["x"] == last["x"]) & (first["y"] == last["y"])


def region_outline(regions: DataFrame) -> DataFrame:
    """Edges that occur exactly once over all rings: the outer boundary of the union of polygons.

    Valid when polygons do not overlap and neighbors share vertices, so a shared
    edge appears once in each polygon and cancels. An open ring would leave a
    gap, so it raises an error that names its region.
    """
    name = F.coalesce(F.col("npa2020_no").cast("string"), F.lit("without a number"))
    error = F.raise_error(F.concat(F.lit("region "), name, F.lit(" has a ring that is not closed")))
    is_open = F.exists("rings", lambda ring: ~F.coalesce(_closed(ring), F.lit(False)))
    return (
        ring_edges(regions.withColumn("rings", F.when(is_open, error).otherwise(F.col("rings"))))
        .groupBy("x1", "y1", "x2", "y2")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def region_check(regions: DataFrame) -> DataFrame:
    """Per region: ring and vertex counts, closure of every ring and the bounding box."""
    points = F.flatten("rings")
    closed = F.forall("rings", _closed)
    return regions.select(
        "npa2020_no",
        F.size("rings").cast("int").alias("ring_count"),
        F.size(points).cast("long").alias("vertex_count"),
        F.coalesce(closed, F.lit(False)).alias("closed"),
        F.array_min(F.transform(points, lambda p: p["x"])).alias("min_x"),
        F.array_min(F.transform(points, lambda p: p["y"])).alias("min_y"),
        F.array_max(F.transform(points, lambda p: p["x"])).alias("max_x"),
        F.array_max(F.transform(points, lambda p: p["y"])).alias("max_y"),
    )
