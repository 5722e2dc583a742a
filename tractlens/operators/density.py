"""Gaussian kernel density of a column.

The bandwidth follows Silverman's rule as R's ``bw.nrd0`` does:
h = 0.9 * min(sd, IQR / 1.34) * n^(-1/5), falling back to the other spread
when one is 0. :func:`kernel_density` evaluates one curve exactly on an
equally spaced grid from min - 3h to max + 3h: each partition adds its rows'
kernel contributions to every grid point with NumPy on Arrow batches and
emits one partial sum per grid point, so only grid-sized data is shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.operators.quantiles import exact_quantiles

GRID_POINTS = 1024
_CHUNK = 4096


def density_grid(values: DataFrame, column: str, points: int = GRID_POINTS) -> tuple[int, float, np.ndarray] | None:
    """(n, bandwidth, grid) for the non-null values of ``column``; None when there is no spread to smooth.

    Only a one-row aggregate (count, sd, extremes, quartiles) reaches the driver.
    """
    vals = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    quart = exact_quantiles(vals, [], "v", [0.25, 0.75], ["q1", "q3"])
    moments = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("sd"), F.min("v").alias("lo"), F.max("v").alias("hi")
    )
    row = moments.crossJoin(quart.drop("n")).first()
    n = int(row["n"] or 0)
    if n < 2:
        return None
    spread = [s for s in (row["sd"], (row["q3"] - row["q1"]) / 1.34) if s is not None and s > 0]
    if not spread:
        return None
    h = 0.9 * min(spread) * n ** (-0.2)
    return n, h, np.linspace(row["lo"] - 3 * h, row["hi"] + 3 * h, points)


def kernel_density(values: DataFrame, column: str, points: int = GRID_POINTS, grid: tuple | None = None) -> DataFrame:
    """(point_index, x, density) for the non-null values of ``column``, summed exactly.

    ``grid`` may pass a precomputed :func:`density_grid` result. Empty input
    or a zero bandwidth gives no rows.
    """
    spark = values.sparkSession
    spec = grid if grid is not None else density_grid(values, column, points)
    if spec is None:
        return spark.createDataFrame([], "point_index int, x double, density double")
    n, h, xs = spec
    points = len(xs)
    vals = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    norm = 1.0 / (n * h * np.sqrt(2 * np.pi))

    def partial_sums(batches):
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype=float)
            for start in range(0, len(v), _CHUNK):
                z = (xs[None, :] - v[start : start + _CHUNK, None]) / h
                acc += np.exp(-0.5 * z * z).sum(axis=0)
        yield pd.DataFrame({"point_index": np.arange(points, dtype=np.int32), "s": acc})

    sums = vals.mapInPandas(partial_sums, "point_index int, s double").groupBy("point_index").agg(F.sum("s").alias("s"))
    grid_df = spark.createDataFrame(
        pd.DataFrame({"point_index": np.arange(points, dtype=np.int32), "x": xs}), "point_index int, x double"
    )
    return grid_df.join(sums, "point_index").select("point_index", "x", (F.col("s") * F.lit(norm)).alias("density"))
