"""Bayesian logistic regression with a random intercept per group.

The model is logit P(y = 1) = a + z b + u[group] with standardized columns z,
a and b ~ N(0, 2.5), u ~ N(0, tau) and tau ~ Exp(1). For a fixed tau the
posterior is close to a normal distribution around its mode, which Newton steps
find: each is one pass over the rows, shared by all values of tau under search.
Values of tau are weighed by their posterior density instead of keeping the
best one, so the spread of the intercepts is uncertain in every result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.models import blocks
from tractlens.models.sums import sum_arrays

#: Standard deviation of the prior of every coefficient.
PRIOR = 2.5
#: log tau is first searched in this range, and then, at as many points, where its density is not negligible.
RANGE, POINTS, NEGLIGIBLE = (np.log(0.02), np.log(6.0)), 9, 7.0
STEPS, TOLERANCE = 40, 1e-4
#: Rows scored at a time against all draws.
BLOCK = 500


@dataclass
class Mode:
    """The posterior around its mode for one value of tau."""

    tau: float
    b: np.ndarray
    u: np.ndarray
    cov: np.ndarray  # of b
    cross: np.ndarray  # how u follows b: groups x terms
    curvature: np.ndarray  # precision of u given b
    density: float  # log posterior density of log tau, but for a constant


@dataclass
class Posterior:
    mean: np.ndarray
    sd: np.ndarray  # of the columns; 0 where one is constant
    groups: np.ndarray
    modes: list[Mode]
    rows: int

    def standardized(self, x: np.ndarray) -> np.ndarray:
        z = np.divide(x - self.mean, self.sd, out=np.zeros_like(x), where=self.sd > 0)
        z[:, 0] = 1.0
        return z

    def draws(self, n: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
        """Joint draws of the coefficients (draws x terms) and group intercepts (draws x groups)."""
        rng = np.random.default_rng(seed)
        density = np.array([m.density for m in self.modes])
        weight = np.exp(density - density.max())
        counts = np.floor(n * weight.cumsum() / weight.sum() + 0.5).astype(int)
        b, u = [], []
        for mode, size in zip(self.modes, np.diff(counts, prepend=0)):
            off = rng.standard_normal((size, len(mode.b))) @ np.linalg.cholesky(mode.cov).T
            b.append(mode.b + off)
            u.append(mode.u - off @ (mode.cross / mode.curvature[:, None]).T + rng.standard_normal((size, len(mode.u))) / np.sqrt(mode.curvature))
        return np.concatenate(b), np.concatenate(u)


def _scored(batches: Iterable[pd.DataFrame], posterior: Posterior, group: str, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Standardized columns, outcomes and group places of ``size`` rows at a time."""
    for batch in batches:
        for i in range(0, len(batch), size):
            part = batch.iloc[i : i + size]
            yield posterior.standardized(np.stack(part["x"].to_numpy())), part["y"].to_numpy(float), np.searchsorted(posterior.groups, part[group].to_numpy())


def _weighed(mode: blocks.Mode) -> Mode:
    """The posterior around a mode, given the curvature there."""
    b, u, tau, weight = mode.b, mode.u, mode.tau, mode.sums.weight
    schur = mode.schur(np.arange(len(b)), PRIOR**-2)
    cov = np.linalg.inv(schur)
    density = mode.penalized(PRIOR**-2) - np.log1p(tau**2 * weight).sum() / 2
    density += -np.linalg.slogdet(schur)[1] / 2 - tau + np.log(tau)
    return Mode(tau, b, u, (cov + cov.T) / 2, mode.sums.cross, weight + tau**-2, density)


def fit(rows: DataFrame, group: str) -> Posterior:
    """The posterior given rows with ``x`` (the first term is the intercept), ``y`` (0 or 1) and ``group``. ``rows`` are read three times."""
    p = len(rows.first()["x"])
    x = F.col("x")
    n, *stats = rows.agg(F.count(F.lit(1)), *(F.avg(x[i]) for i in range(p)), *(F.stddev_samp(x[i]) for i in range(p))).first()
    mean, sd = np.array(stats[:p], float), np.nan_to_num(np.array(stats[p:], float))
    sd[sd < 1e-12 * np.abs(mean)] = 0.0
    groups = np.array(sorted(r[0] for r in rows.select(group).distinct().collect()))
    posterior = Posterior(mean, sd, groups, [], n)
    wide = np.linspace(*RANGE, POINTS)
    scale = np.divide(1.0, sd, out=np.zeros(p), where=sd > 0)
    shift = mean.copy()
    shift[0], scale[0] = 0.0, 1.0
    packed = blocks.in_blocks(rows, group, groups, shift, scale)

    def solve(starts: list[blocks.Mode], taus: np.ndarray) -> list[blocks.Mode]:
        return blocks.find_modes(packed, starts, taus.tolist(), np.arange(p), PRIOR**-2, TOLERANCE, STEPS)[0]

    first = packed.sums([(np.zeros(p), np.zeros(len(groups)))], [True])[0]
    start = solve([blocks.Mode(0.0, np.zeros(p), np.zeros(len(groups)), first, first)], np.exp(wide[POINTS // 2 :][:1]))
    solved = blocks.with_curvature(packed, solve(start * POINTS, np.exp(wide)))
    found = [_weighed(m) for m in solved]
    fine = np.linspace(*RANGE, 2001)
    density = np.interp(fine, wide, [m.density for m in found])
    best = int(np.argmax([m.density for m in found]))
    for _ in range(3):  # narrow the range until the density between its points is smooth
        likely = fine[density > density.max() - NEGLIGIBLE]
        points = np.linspace(likely[0], likely[-1], POINTS)
        starts = [min(solved, key=lambda m: abs(np.log(m.tau) - at)) for at in points]
        solved = blocks.with_curvature(packed, solve(starts, np.exp(points)))
        found = [_weighed(m) for m in solved]
        values = np.array([m.density for m in found])
        if (values > values.max() - NEGLIGIBLE).sum() > POINTS // 2:
            break
        fine = np.linspace(points[0], points[-1], 2001)
        density = np.interp(fine, points, values)
    posterior.modes = found
    return posterior


def scores(rows: DataFrame, group: str, posterior: Posterior, draws: int = 1000) -> tuple[float, float]:
    """Bayesian R-squared and WAIC of the fitted rows."""
    b, u = posterior.draws(draws)

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 * draws + 1)
        for z, y, at in _scored(batches, posterior, group, BLOCK):
            eta = z @ b.T + u[:, at].T
            chance = 1 / (1 + np.exp(-eta))
            total[:draws] += chance.sum(axis=0)
            total[draws:-1] += (chance**2).sum(axis=0)
            loglik = y[:, None] * eta - np.logaddexp(0, eta)
            top = loglik.max(axis=1)
            fit = np.log(np.exp(loglik - top[:, None]).mean(axis=1)) + top
            total[-1] += (fit - loglik.var(axis=1, ddof=1)).sum()
        yield pd.DataFrame({"key": [0], "sums": [total]})

    total = sum_arrays(rows.select("x", "y", group).mapInPandas(partial, "key bigint, sums array<double>"))[0]
    mean, square = total[:draws] / posterior.rows, total[draws:-1] / posterior.rows
    spread = (square - mean**2) * posterior.rows / max(posterior.rows - 1, 1)
    return float((spread / (spread + mean - square)).mean()), float(-2 * total[-1])


def chances(x: np.ndarray, posterior: Posterior, draws: int = 8000) -> np.ndarray:
    """Mean and central 95% interval of the chance that y is 1 in a typical group, for each row of ``x``."""
    b, _ = posterior.draws(draws)
    chance = 1 / (1 + np.exp(-posterior.standardized(x) @ b.T))
    return np.column_stack([chance.mean(axis=1), *np.quantile(chance, [0.025, 0.975], axis=1)])
