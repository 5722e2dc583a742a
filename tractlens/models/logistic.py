"""Logistic regression with a random intercept per group, fitted from distributed aggregates.

The model is logit P(y = 1) = X b + u[group], u ~ N(0, tau^2). For a given
tau the joint mode of (b, u) is found by Newton steps. One step needs, at the
current (b, u), the global X'WX and X'r and per group the sums A_j = sum W x,
sum W and sum r (W = p (1 - p), r = y - p): each partition adds these up on
packed rows and Spark sums the arrays, so a step is one pass over the rows
and only term- and group-sized arrays reach the driver. The group block of the
Hessian is diagonal, so b is solved through its p x p Schur complement and
each u_j follows from its own scalar equation.

tau maximizes the Laplace approximation of the marginal likelihood,
  sum_i loglik_i(b, u) - sum_j [u_j^2 / (2 tau^2) + log(1 + tau^2 sum_j W) / 2],
at the joint mode (the approximation lme4 uses with one quadrature point),
searched over log tau on nested grids whose points are solved in lockstep
(one pass serves every point); tau = 0, the plain logistic fit, is a
boundary candidate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tractlens.models.blocks import Mode, find_modes, in_blocks, inverted, with_curvature
from tractlens.models.design import Design
from tractlens.models.linear import estimable

MAX_STEPS = 60
STEP_TOL = 1e-8
#: log tau is searched until it moves by less than this.
TAU_TOL = 1e-3


@dataclass
class LogisticFit:
    terms: list[str]
    estimate: np.ndarray  # nan for aliased terms
    cov: np.ndarray  # nan rows/cols for aliased terms
    tau: float
    loglik: float
    laplace: float  # approximate marginal log-likelihood
    n: int
    rank: int
    group_ids: np.ndarray
    group_effect: np.ndarray
    group_curvature: np.ndarray  # sum_j W + 1 / tau^2 at the mode
    group_cross: np.ndarray  # A_j over the estimable terms, groups x k
    steps: int
    converged: bool  # whether the last step at the mode was below STEP_TOL

    def table(self) -> list[tuple]:
        se = np.sqrt(np.clip(np.diag(self.cov), 0, None))
        rows = []
        for i, t in enumerate(self.terms):
            est = None if np.isnan(self.estimate[i]) else float(self.estimate[i])
            rows.append((t, est, None if est is None else float(se[i])))
        rows.append(("tau", self.tau, None))
        return rows


def group_ids(features: DataFrame, group: str) -> np.ndarray:
    found = features.select(group).distinct().collect()
    return np.array(sorted(r[group] for r in found))


def _laplace(m: Mode) -> float:
    return m.penalized(0.0) - 0.5 * float(np.sum(np.log1p(m.tau**2 * m.sums.weight)))


def fit_logistic_mixed(features: DataFrame, design: Design, random_intercept: bool = True, grid: int = 7) -> LogisticFit:
    """Fit rows with ``x`` (array), ``y`` (0/1) and the group column; ``features`` are read twice.

    log tau is searched on three nested grids of ``grid`` points, each solved in
    lockstep and warm started from the nearest earlier solution, and then by
    parabolas through the best three points until it moves by less than
    ``TAU_TOL``; tau = 0 is always a candidate.
    """
    group = design.spec.group
    terms = design.terms
    p = len(terms)
    ids = group_ids(features, group)
    g = len(ids)
    blocks = in_blocks(features, group, ids, np.zeros(p), np.ones(p))
    first = blocks.sums([(np.zeros(p), np.zeros(g))], [True])[0]
    idx = np.flatnonzero(estimable(first.hessian))
    total = 1

    def solve(starts: list[Mode], taus: list[float]) -> list[Mode]:
        nonlocal total
        found, passes = find_modes(blocks, starts, taus, idx, 0.0, STEP_TOL, MAX_STEPS)
        total += passes
        return found

    zero = Mode(0.0, np.zeros(p), np.zeros(g), first, first)
    points = np.linspace(np.log(0.02), np.log(4.0), grid) if random_intercept and g > 1 else np.array([])
    # One mode is found from zero, all others from there.
    start = solve([zero], [float(np.exp(points[grid // 2])) if len(points) else 0.0])[0]
    found = solve([start] * (len(points) + 1), [0.0, *np.exp(points).tolist()])
    plain, solved = found[0], list(zip(points, found[1:]))
    width = points[1] - points[0] if len(points) > 1 else 0.0
    for _ in range(2 if len(points) > 1 else 0):
        best_x = max(solved, key=lambda v: _laplace(v[1]))[0]
        new = np.linspace(best_x - width, best_x + width, grid)
        width = new[1] - new[0]
        starts = [min(solved, key=lambda v: abs(v[0] - x))[1] for x in new]
        solved += list(zip(new, solve(starts, np.exp(new).tolist())))
    for _ in range(10 if len(points) > 1 else 0):
        line = sorted(solved, key=lambda v: v[0])
        at = max(range(len(line)), key=lambda i: _laplace(line[i][1]))
        if not 0 < at < len(line) - 1:
            break  # the maximum lies at the edge of the searched range
        (a, fa), (b, fb), (c, fc) = ((x, _laplace(m)) for x, m in line[at - 1 : at + 2])
        bend = (b - a) * (fb - fc) - (b - c) * (fb - fa)
        peak = b - 0.5 * ((b - a) ** 2 * (fb - fc) - (b - c) ** 2 * (fb - fa)) / bend if bend else b
        if abs(peak - b) < TAU_TOL:
            break
        solved.append((peak, solve([line[at][1]], [float(np.exp(peak))])[0]))
    best = with_curvature(blocks, [max([plain, *(m for _, m in solved)], key=_laplace)])[0]
    beta, s, inv = best.b, best.sums, inverted(best.schur(idx, 0.0))
    est = np.full(p, np.nan)
    est[idx] = beta[idx]
    cov = np.full((p, p), np.nan)
    cov[np.ix_(idx, idx)] = inv
    curv = s.weight + (best.tau**-2 if best.tau else np.inf)
    return LogisticFit(
        list(terms),
        est,
        cov,
        best.tau,
        float(s.loglik),
        _laplace(best),
        s.rows,
        len(idx),
        ids,
        best.u,
        curv,
        s.cross[:, idx],
        total + 1,
        best.converged,
    )
