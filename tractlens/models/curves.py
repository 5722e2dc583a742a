"""Density curves of replicated prices, without a price for every row and draw.

Under one posterior draw, rows with almost the same fitted value differ only by
noise. So each task counts its rows by fitted value, in cells far narrower than
the noise, and Spark adds the counts. The noise then splits the rows of each cell over
the cells around it, in one multinomial draw, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.models.draws import DEFAULT_SEED, Posterior

#: Cells per standard deviation of the noise, and how many deviations the noise reaches.
CELLS, REACH = 32, 8
_OFFSETS = np.arange(-REACH * CELLS, REACH * CELLS + 1)
_EDGES = [erf((i - 0.5) / CELLS / sqrt(2)) / 2 for i in range(_OFFSETS[0], _OFFSETS[-1] + 2)]
_SHARES = np.diff(_EDGES) / (_EDGES[-1] - _EDGES[0])
_MIDDLE = 1 << 31


def fitted_counts(features: DataFrame, post: Posterior, n_draws: int, seed: int = DEFAULT_SEED, group: str = "npa_id") -> DataFrame:
    """(draw, cell, rows): how many rows have their fitted value in each cell, under each of ``n_draws`` draws."""
    shared = features.sparkSession.sparkContext.broadcast(post)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        p = shared.value
        drawn = [p.draw(d, seed) for d in range(n_draws)]
        width = np.array([sigma for sigma, _, _ in drawn]) / CELLS
        betas = np.array([beta[p.keep] for _, beta, _ in drawn]).T
        effects = np.array([u for _, _, u in drawn]).T if p.mixed else None
        ids = pd.Index(p.group_ids) if p.mixed else None
        codes, rows = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            if batch.empty:
                continue
            fitted = np.vstack(batch["x"].to_numpy())[:, p.keep] @ betas
            if p.mixed:
                fitted += effects[ids.get_indexer(batch[group])]
            cell = np.clip(np.floor(fitted / width), 1 - _MIDDLE, _MIDDLE - 1).astype(np.int64) + _MIDDLE
            found, times = np.unique(cell + (np.arange(n_draws) << 32), return_counts=True)
            codes, at = np.unique(np.concatenate([codes, found]), return_inverse=True)
            rows = np.bincount(at, np.concatenate([rows, times])).astype(np.int64)
        yield pd.DataFrame({"draw": codes >> 32, "cell": (codes & (2 * _MIDDLE - 1)) - _MIDDLE, "rows": rows})

    columns = ["x", group] if post.mixed else ["x"]
    counts = features.select(*columns).mapInPandas(count, "draw bigint, cell bigint, rows bigint")
    return counts.groupBy("draw", "cell").agg(F.sum("rows").alias("rows"))


def replicated_prices(
    cells: np.ndarray, rows: np.ndarray, sigma: float, to_scale: Callable, limits: tuple[float, float], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """(price, rows) of one replicated data set within ``limits``, ascending, from its counts by fitted value."""
    width = sigma / CELLS
    low, high = to_scale((cells + _OFFSETS[0]) * width), to_scale((cells + _OFFSETS[-1] + 1) * width)
    near = (high >= limits[0]) & (low <= limits[1])  # no noise brings the others within the limits
    cells, rows = cells[near], rows[near]
    if not len(cells):
        return np.zeros(0), np.zeros(0)
    spread = rng.multinomial(rows, _SHARES)
    start = cells.min() + _OFFSETS[0]
    counts = np.bincount((cells[:, None] + _OFFSETS - start).ravel(), spread.ravel()).astype(np.int64)
    # The kernel narrows as rows grow; cells are split so that they stay narrower.
    parts = int(np.ceil(rows.sum() ** 0.2 / 8))
    counts = rng.multinomial(counts, np.full(parts, 1 / parts)).ravel()
    price = to_scale((start + (np.arange(len(counts)) + 0.5) / parts) * width)
    kept = (counts > 0) & (price >= limits[0]) & (price <= limits[1])
    return price[kept], counts[kept]


def weighted_density(values: np.ndarray, rows: np.ndarray, grid: np.ndarray) -> tuple[np.ndarray, float] | None:
    """Gaussian kernel density of ascending ``values`` that stand for ``rows`` rows each, and its bandwidth by Silverman's rule."""
    n = rows.sum()
    if n < 2:
        return None
    mean = values @ rows / n
    deviation = sqrt((values - mean) ** 2 @ rows / (n - 1))
    first, third = values[np.searchsorted(np.cumsum(rows), [0.25 * n, 0.75 * n])]
    spread = [s for s in (deviation, (third - first) / 1.34) if s > 0]
    if not spread:
        return None
    h = 0.9 * min(spread) * n**-0.2
    return np.exp(-(((grid[:, None] - values) / h) ** 2) / 2) @ rows / (n * h * sqrt(2 * np.pi)), h


def replicated_densities(
    features: DataFrame, post: Posterior, n_draws: int, to_scale: Callable, limits: tuple[float, float], grid: np.ndarray,
    seed: int = DEFAULT_SEED, group: str = "npa_id",
) -> DataFrame:
    """(draw, point_index, x, density, bandwidth, rows): the density curve of each replicated data set on ``grid``.

    ``to_scale`` maps the response to prices and must not fall. Prices outside
    ``limits`` take no part. A data set with fewer than two prices, or with
    equal ones only, has no curve.
    """
    shared = features.sparkSession.sparkContext.broadcast(post)

    def curve(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        draw = int(key[0])
        sigma = shared.value.draw(draw, seed)[0]
        counts = counts.sort_values("cell")
        rng = np.random.default_rng([seed, 3, draw])
        price, rows = replicated_prices(counts["cell"].to_numpy(), counts["rows"].to_numpy(), sigma, to_scale, limits, rng)
        found = weighted_density(price, rows, grid)
        points = np.arange(len(grid) if found else 0)
        density, h = found or ([], 0.0)
        return pd.DataFrame(
            {"draw": draw, "point_index": points, "x": grid[points], "density": density, "bandwidth": h, "rows": int(rows.sum())}
        )

    schema = "draw bigint, point_index int, x double, density double, bandwidth double, rows bigint"
    return fitted_counts(features, post, n_draws, seed, group).groupBy("draw").applyInPandas(curve, schema)
