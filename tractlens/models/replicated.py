"""Group means of data replicated from a random-intercept model, mostly without replicating a row.

A group's replicated mean is the mean of many nearly independent values, so
over posterior draws and noise it is normal. Its centre and spread follow from
sums over the rows: the expected value of each row, the variance that its noise
adds, and how the sum moves with the coefficients and intercepts. One pass over
the rows gives all of them for every response. Only groups too small for this
are replicated row by row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb, prod

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tractlens.functions.targets import TARGETS, inverse_array
from tractlens.models.linear import MixedFit
from tractlens.models.sums import sum_arrays

#: Groups with fewer rows are replicated row by row, in so many data sets.
SMALL, DATA_SETS = 400, 5000


def power_mean(mean: np.ndarray, variance: np.ndarray | float, k: int) -> np.ndarray:
    """Expected k-th power of a normal variable."""
    return sum(comb(k, j) * mean ** (k - j) * variance ** (j // 2) * prod(range(1, j, 2)) for j in range(0, k + 1, 2))


def dollars(target: str, mean: np.ndarray, variance: np.ndarray | float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected dollars of a normal response, their slope in its mean, and their variance."""
    _, kind, k = TARGETS[target]
    if kind == "log":
        m = np.exp(mean + variance / 2)
        return m, m, m**2 * np.expm1(variance)
    k = k or 1
    m = power_mean(mean, variance, k)
    return m, k * power_mean(mean, variance, k - 1), power_mean(mean, variance, 2 * k) - m**2


class FittedRows:
    """What a fit says about single rows: expected response and its posterior variance."""

    def __init__(self, fit: MixedFit):
        self.kept = ~np.isnan(fit.estimate)
        self.b, self.cov = fit.estimate[self.kept], fit.cov[np.ix_(self.kept, self.kept)]
        _, n, sums, _ = fit.groups
        self.weight = fit.ratio / (1 + n * fit.ratio)
        self.pull = self.weight[:, None] * sums[:, self.kept]  # how an intercept falls as coefficients rise
        self.noise, self.effect, self.ids = fit.sigma**2, fit.group_effect, fit.group_ids

    def expected(self, x: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        off = x[:, self.kept] - self.pull[at]
        return x[:, self.kept] @ self.b + self.effect[at], np.einsum("ij,jk,ik->i", off, self.cov, off) + self.noise * self.weight[at]

    def draws(self, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Coefficients and intercepts of ``n`` posterior draws."""
        rng = np.random.default_rng(seed)
        values, vectors = np.linalg.eigh(self.cov)
        off = rng.standard_normal((n, len(self.b))) * np.sqrt(values.clip(0)) @ vectors.T
        return self.b + off, self.effect - off @ self.pull.T + rng.standard_normal((n, len(self.effect))) * np.sqrt(self.noise * self.weight)


def intervals(fit: MixedFit) -> np.ndarray:
    """Standard deviation of every group intercept, the uncertainty of the coefficients included."""
    rows = FittedRows(fit)
    return np.sqrt((rows.noise * rows.weight + np.einsum("ij,jk,ik->i", rows.pull, rows.cov, rows.pull)).clip(0))


def replicated_means(rows: DataFrame, fits: dict[str, MixedFit], labels: list[str], group: str) -> pd.DataFrame:
    """``target, label, rows, observed_mean, replicated_mean, lower, upper`` per fit and label.

    ``rows`` have ``x``, ``dollars``, ``group`` and ``labels``, an array of
    places in ``labels``; a row may have several.
    """
    known = {t: FittedRows(f) for t, f in fits.items()}
    p, g = len(next(iter(fits.values())).terms), len(next(iter(known.values())).ids)

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(known), len(labels), 4 + p + g))
        for batch in batches:
            if not len(batch):
                continue
            x, price = np.stack(batch["x"].to_numpy()), batch["dollars"].to_numpy(float)
            held = np.array([np.isin(range(len(labels)), own) for own in batch["labels"]], float)
            for total, fit in zip(sums, known.items()):
                target, model = fit
                at = np.searchsorted(model.ids, batch[group].to_numpy())
                mean, variance = model.expected(x, at)
                centre, slope, _ = dollars(target, mean, variance + model.noise)
                noise = dollars(target, mean, model.noise)[2]
                total[:, :4] += held.T @ np.column_stack([np.ones(len(x)), price, centre, noise])
                total[:, 4 : 4 + p] += (held * slope[:, None]).T @ x
                np.add.at(total[:, 4 + p :].T, at, held * slope[:, None])
        yield pd.DataFrame({"key": [0], "sums": [sums.ravel()]})

    columns = rows.select("x", "dollars", group, "labels")
    sums = sum_arrays(columns.mapInPandas(partial, "key bigint, sums array<double>"))[0].reshape(len(known), len(labels), -1)
    small = [i for i in range(len(labels)) if 0 < sums[0, i, 0] < SMALL]
    few = columns.where(" or ".join(f"array_contains(labels, {i})" for i in small)).toPandas() if small else None  # SMALL rows a label at most
    out = []
    for (target, model), totals in zip(known.items(), sums):
        b, u = model.draws(DATA_SETS, 11) if small else (None, None)
        rng = np.random.default_rng(12)
        for i, total in enumerate(totals):
            n, price, centre, noise = total[:4]
            if n == 0:
                continue
            if i in small:
                own = few[[i in held for held in few["labels"]]]
                at = np.searchsorted(model.ids, own[group].to_numpy())
                drawn = b @ np.stack(own["x"].to_numpy())[:, model.kept].T + u[:, at]
                means = inverse_array(target)(drawn + rng.standard_normal(drawn.shape) * np.sqrt(model.noise)).mean(axis=1)
                found = (means.mean(), *np.quantile(means, [0.025, 0.975]))
            else:
                by_group = total[4 + p :]
                moves = total[4 : 4 + p][model.kept] - by_group @ model.pull
                spread = np.sqrt(noise + moves @ model.cov @ moves + model.noise * (model.weight @ by_group**2)) / n
                found = (centre / n, centre / n - 1.959964 * spread, centre / n + 1.959964 * spread)
            out.append((target, labels[i], int(n), price / n, *map(float, found)))
    return pd.DataFrame(out, columns=["target", "label", "rows", "observed_mean", "replicated_mean", "lower", "upper"])
