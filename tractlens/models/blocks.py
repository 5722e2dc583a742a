"""Logistic models with an intercept per group, fitted on rows packed into blocks.

Newton steps read the rows again and again, so these are packed once: a block
holds up to a batch of rows, ordered by group, as matrices. Columns of small whole
numbers, such as dummies, take one byte a value. Most of the work of a pass is
the curvature. It changes little near the mode, so it is summed anew only while
the steps do not shrink fast; other passes sum gradients, which are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tractlens.models.sums import sum_arrays
from tractlens.session import materialize

#: The curvature is kept while each step is at most this share of the one before.
SHRINKING = 0.2
#: A term that separates the outcomes moves on for ever while the likelihood hardly rises: steps above the first number that gain less than this share.
RUNAWAY, FLAT = 0.1, 1e-10


@dataclass
class Sums:
    """Sums over all rows at given coefficients and group intercepts."""

    loglik: float
    rows: int
    gradient: np.ndarray
    weight: np.ndarray  # per group, sum of p (1 - p)
    residual: np.ndarray  # per group, sum of y - p
    hessian: np.ndarray | None = None
    cross: np.ndarray | None = None  # groups x terms, sum of p (1 - p) x


def opened(batches: Iterable[pd.DataFrame], shift: np.ndarray, scale: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per block the columns (terms x rows), outcomes and group places."""
    plain = not shift.any() and (scale == 1).all()
    for batch in batches:
        for at, y, small, whole, real in zip(*(batch[c] for c in ("at", "y", "small", "whole", "real"))):
            at, y, small = np.frombuffer(at, np.int32), np.frombuffer(y), np.frombuffer(small, bool)
            x = np.empty((len(shift), len(y)))
            x[small] = np.frombuffer(whole, np.int8).reshape(-1, len(y))
            x[~small] = np.frombuffer(real).reshape(-1, len(y))
            if not plain:
                x -= shift[:, None]
                x *= scale[:, None]
            yield x, y, at


@dataclass
class Blocks:
    """Packed rows with ``x``, ``y`` and places in ``groups``; columns count as ``(x - shift) * scale``."""

    packed: DataFrame
    groups: np.ndarray
    shift: np.ndarray
    scale: np.ndarray

    def sums(self, states: list[tuple[np.ndarray, np.ndarray]], curved: list[bool]) -> list[Sums]:
        """Sums at each state (coefficients, intercepts) from one pass; with the curvature where ``curved`` says so."""
        p, g = len(self.shift), len(self.groups)
        b, u = np.stack([s[0] for s in states]), np.stack([s[1] for s in states])
        light, shift, scale = 2 + p + 2 * g, self.shift, self.scale

        def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = [np.zeros(light + (p * p + p * g if c else 0)) for c in curved]
            for x, y, at in opened(batches, shift, scale):
                first = np.flatnonzero(np.diff(at, prepend=-1))
                present = at[first]
                eta = b @ x + u[:, at]
                small = np.exp(-np.abs(eta))
                chance = np.where(eta >= 0, 1.0, small) / (1 + small)
                weight, residual = chance * (1 - chance), y - chance
                loglik = (y * eta - np.maximum(eta, 0) - np.log1p(small)).sum(axis=1)
                gradient = residual @ x.T
                by_group = np.add.reduceat(weight, first, axis=1), np.add.reduceat(residual, first, axis=1)
                for k, total in enumerate(totals):
                    total[:2] += loglik[k], len(y)
                    total[2 : 2 + p] += gradient[k]
                    total[2 + p + present] += by_group[0][k]
                    total[2 + p + g + present] += by_group[1][k]
                    if curved[k]:
                        weighted = x * weight[k]
                        total[light : light + p * p] += (weighted @ x.T).ravel()
                        total[light + p * p :].reshape(p, g)[:, present] += np.add.reduceat(weighted, first, axis=1)
            yield pd.DataFrame({"key": range(len(totals)), "sums": totals})

        found = sum_arrays(self.packed.mapInPandas(partial, "key bigint, sums array<double>"))
        out = []
        for k, c in enumerate(curved):
            s = found[k]
            sums = Sums(s[0], round(s[1]), s[2 : 2 + p], s[2 + p : 2 + p + g], s[2 + p + g : light])
            if c:
                sums.hessian, sums.cross = s[light : light + p * p].reshape(p, p), s[light + p * p :].reshape(p, g).T
            out.append(sums)
        return out


def in_blocks(rows: DataFrame, group: str, groups: np.ndarray, shift: np.ndarray, scale: np.ndarray) -> Blocks:
    """Pack rows with ``x``, ``y`` (0 or 1) and ``group``, spread over all cores; ``groups`` are sorted."""

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                at = np.searchsorted(groups, batch[group].to_numpy()).astype(np.int32)
                order = np.argsort(at, kind="stable")
                x = np.stack(batch["x"].to_numpy())[order].T
                whole = np.nan_to_num(np.clip(x, -100, 100)).astype(np.int8)
                small = (whole == x).all(axis=1)
                y = batch["y"].to_numpy(float)[order]
                parts = at[order], y, small, whole[small], x[~small]
                yield pd.DataFrame([[a.tobytes() for a in parts]], columns=["at", "y", "small", "whole", "real"])

    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.select("x", "y", group)
    if rows.rdd.getNumPartitions() < cores:
        rows = rows.repartition(cores)
    packed = materialize(rows.mapInPandas(pack, "at binary, y binary, small binary, whole binary, real binary"))
    return Blocks(packed, groups, shift, scale)


@dataclass
class Mode:
    """Coefficients and intercepts for one standard deviation ``tau`` of the intercepts; 0 leaves them out."""

    tau: float
    b: np.ndarray
    u: np.ndarray
    sums: Sums
    curve: Sums  # the latest sums with a curvature
    converged: bool = False
    flat: bool = False  # given up, because some coefficient has no finite best value
    share: float = field(default=1.0, repr=False)  # of a step that is taken
    moved: float = field(default=0.0, repr=False)  # size of the last step

    def penalized(self, ridge: float) -> float:
        own = self.u @ self.u / (2 * self.tau**2) if self.tau else 0.0
        return self.sums.loglik - ridge * (self.b @ self.b) / 2 - own

    def schur(self, keep: np.ndarray, ridge: float) -> np.ndarray:
        """Curvature of the coefficients once the intercepts follow them."""
        h = self.curve.hessian[np.ix_(keep, keep)] + ridge * np.eye(len(keep))
        if not self.tau:
            return h
        cross = self.curve.cross[:, keep]
        return h - (cross / (self.curve.weight + self.tau**-2)[:, None]).T @ cross

    def step(self, keep: np.ndarray, ridge: float) -> tuple[np.ndarray, np.ndarray]:
        pull = self.sums.gradient[keep] - ridge * self.b[keep]
        inverse = inverted(self.schur(keep, ridge))
        if not self.tau:
            return inverse @ pull, np.zeros_like(self.u)
        cross, curvature = self.curve.cross[:, keep], self.curve.weight + self.tau**-2
        own = self.sums.residual - self.u / self.tau**2
        db = inverse @ (pull - cross.T @ (own / curvature))
        return db, (own - cross @ db) / curvature


def inverted(a: np.ndarray) -> np.ndarray:
    """Inverse of a positive matrix whose columns differ widely in size."""
    d = np.sqrt(np.clip(np.diag(a), 1e-300, None))
    scaled = a / d[:, None] / d
    try:
        return np.linalg.inv(scaled) / d[:, None] / d
    except np.linalg.LinAlgError:  # a term separates the outcomes, so the likelihood is flat along it
        return np.linalg.inv(scaled + 1e-9 * np.eye(len(d))) / d[:, None] / d


def find_modes(
    blocks: Blocks, starts: list[Mode], taus: Iterable[float], keep: np.ndarray, ridge: float, tolerance: float, passes: int
) -> tuple[list[Mode], int]:
    """The mode for each tau and the passes taken; every pass brings all of them a step further.

    ``keep`` are the terms that are estimated, ``ridge`` is the prior precision
    of each. A step that lowers the penalized log-likelihood is halved and
    taken again.
    """
    modes = [Mode(t, s.b, s.u if t else np.zeros_like(s.u), s.sums, s.curve) for s, t in zip(starts, taus)]
    moved = [k for k, (m, s) in enumerate(zip(modes, starts)) if not np.array_equal(m.u, s.u)]
    if moved:
        for k, sums in zip(moved, blocks.sums([(modes[k].b, modes[k].u) for k in moved], [True] * len(moved))):
            modes[k].sums = modes[k].curve = sums
    taken = int(bool(moved))
    while taken < passes:
        tried, curved = [], []
        for m in modes:
            if m.converged or m.flat:
                continue
            db, du = m.step(keep, ridge)
            size = max(np.abs(db).max(initial=0.0), np.abs(du).max(initial=0.0))
            if size < tolerance:
                m.converged = True
                continue
            b = m.b.copy()
            b[keep] += m.share * db
            tried.append((m, Mode(m.tau, b, m.u + m.share * du, m.sums, m.curve, moved=size)))
            curved.append(size > SHRINKING * m.moved if m.moved else size > 1)
        if not tried:
            break
        taken += 1
        for (m, new), sums in zip(tried, blocks.sums([(n.b, n.u) for _, n in tried], curved)):
            new.sums = sums
            before, after = m.penalized(ridge), new.penalized(ridge)
            if after >= before - 1e-9 * abs(before) or m.share < 1e-4:
                m.b, m.u, m.sums, m.share, m.moved = new.b, new.u, sums, 1.0, new.moved
                m.curve = m.curve if sums.hessian is None else sums
                m.flat = m.moved > RUNAWAY and after - before < FLAT * abs(before)
            else:
                m.share /= 2
    return modes, taken


def with_curvature(blocks: Blocks, modes: list[Mode]) -> list[Mode]:
    """The modes with the curvature exactly where they are."""
    for m, sums in zip(modes, blocks.sums([(m.b, m.u) for m in modes], [True] * len(modes))):
        m.sums = m.curve = sums
    return modes
