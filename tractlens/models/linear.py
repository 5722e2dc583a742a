"""Linear and random-intercept price models fitted from distributed aggregates.

The rows never leave the executors. Each partition adds its rows into X'X,
X'y, y'y and n with NumPy on Arrow batches; the partial sums are reduced by a
``groupBy`` on the matrix cell, so only term-sized matrices reach the driver,
where a p x p system is solved. For the random intercept, per-group counts
and sums (one row per group) are the only other input: the GLS system at any
variance ratio is X'X minus a weighted sum of group outer products, so the
REML search over the ratio needs no further pass over the data.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.models.design import Design

ALIAS_TOL = 1e-9


@dataclass
class Gram:
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    ysum: float
    n: int
    xsum: np.ndarray | None = None


def gram(features: DataFrame, p: int) -> Gram:
    """Sufficient statistics of least squares for rows with ``x`` (array of p doubles) and ``y``."""
    return gram_many(features.select("x", F.array("y").alias("ys")), p, 1)[0]


def gram_many(features: DataFrame, p: int, q: int) -> list[Gram]:
    """Gram statistics of ``q`` responses that share one design, from one pass.

    Rows carry ``x`` and ``ys`` (array of q responses); a null response leaves
    the row out of that response's statistics only, so each response is fitted
    on exactly its own complete rows. Responses with the same missing rows in a
    batch share one X'X product.
    """
    width = p * p + 2 * p + 3

    def partial(batches):
        acc = np.zeros((q, width))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["x"].to_numpy())
            ys = np.array([[np.nan if v is None else v for v in row] for row in pdf["ys"]], dtype=float).reshape(len(pdf), q)
            shared: dict[bytes, tuple[np.ndarray, np.ndarray]] = {}
            for t in range(q):
                ok = ~np.isnan(ys[:, t])
                key = np.packbits(ok).tobytes()
                if key not in shared:
                    xo = x[ok]
                    shared[key] = (xo.T @ xo, xo.sum(axis=0))
                xtx, xs = shared[key]
                y = ys[ok, t]
                out = acc[t]
                out[: p * p] += xtx.ravel()
                out[p * p : p * p + p] += x[ok].T @ y
                out[p * p + p : p * p + 2 * p] += xs
                out[-3:] += (float(y @ y), float(y.sum()), float(len(y)))
        flat = acc.ravel()
        nz = np.flatnonzero(flat)
        yield pd.DataFrame({"cell": nz.astype(np.int64), "value": flat[nz]})

    sums = (
        features.select("x", "ys")
        .mapInPandas(partial, "cell bigint, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toPandas()
    )
    flat = np.zeros(q * width)
    flat[sums["cell"].to_numpy(dtype=np.int64)] = sums["value"].to_numpy(dtype=float)
    out = []
    for t in range(q):
        f = flat[t * width : (t + 1) * width]
        out.append(
            Gram(
                f[: p * p].reshape(p, p),
                f[p * p : p * p + p],
                f[-3],
                f[-2],
                int(round(f[-1])),
                f[p * p + p : p * p + 2 * p],
            )
        )
    return out


def group_sums(features: DataFrame, group: str, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per group: ids, row counts, feature sums (groups x p) and response sums.

    One row per group comes back, with partial aggregation on the executors.
    """
    return group_sums_many(features.select(group, "x", F.array("y").alias("ys")), group, p, 1)[0]


def group_sums_many(features: DataFrame, group: str, p: int, q: int) -> list[tuple]:
    """:func:`group_sums` for each of ``q`` responses in ``ys``, counting only rows where that response is present."""
    aggs = []
    for t in range(q):
        present = F.col("ys")[t].isNotNull()
        aggs.append(F.sum(present.cast("long")).alias(f"_n{t}"))
        aggs.append(F.sum(F.col("ys")[t]).alias(f"_ty{t}"))
        aggs += [F.sum(F.when(present, F.col("x")[k])).alias(f"_s{t}_{k}") for k in range(p)]
    rows = features.groupBy(group).agg(*aggs).collect()
    rows.sort(key=lambda r: r[group])
    out = []
    for t in range(q):
        kept = [r for r in rows if r[f"_n{t}"]]
        ids = np.array([r[group] for r in kept])
        n = np.array([r[f"_n{t}"] for r in kept], dtype=float)
        ty = np.array([r[f"_ty{t}"] for r in kept], dtype=float)
        sx = np.array([[r[f"_s{t}_{k}"] for k in range(p)] for r in kept], dtype=float).reshape(len(kept), p)
        out.append((ids, n, sx, ty))
    return out


def estimable(xtx: np.ndarray, tol: float = ALIAS_TOL) -> np.ndarray:
    """Mask of terms that are not linear combinations of earlier terms (sweep in term order)."""
    p = xtx.shape[0]
    d = np.sqrt(np.clip(np.diag(xtx), 0, None))
    scale = np.where(d > 0, 1.0 / np.where(d > 0, d, 1.0), 0.0)
    a = xtx * scale[:, None] * scale[None, :]
    keep = np.zeros(p, dtype=bool)
    work = a.copy()
    for k in range(p):
        if d[k] == 0 or work[k, k] <= tol:
            continue
        keep[k] = True
        pivot = work[k, k]
        row = work[k, :].copy()
        col = work[:, k].copy()
        work -= np.outer(col, row) / pivot
        work[k, :] = 0.0
        work[:, k] = 0.0
    return keep


@dataclass
class LinearFit:
    terms: list[str]
    estimate: np.ndarray  # nan for aliased terms
    cov: np.ndarray  # full p x p, nan rows/cols for aliased terms
    sigma: float
    r2: float
    n: int
    rank: int
    gram: Gram | None = None

    def coefficient(self, term: str) -> float | None:
        if term not in self.terms:
            return None
        v = self.estimate[self.terms.index(term)]
        return None if np.isnan(v) else float(v)

    def table(self) -> list[tuple]:
        se = np.sqrt(np.clip(np.diag(self.cov), 0, None))
        rows = []
        for i, t in enumerate(self.terms):
            est = None if np.isnan(self.estimate[i]) else float(self.estimate[i])
            rows.append((t, est, None if est is None else float(se[i]), self.n))
        rows.append(("sigma", self.sigma, None, self.n))
        rows.append(("r2", self.r2, None, self.n))
        return rows


def _solve(m: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d = np.sqrt(np.diag(m))
    ms = m / d[:, None] / d[None, :]
    inv = np.linalg.inv(ms) / d[:, None] / d[None, :]
    return inv @ v, inv


def fit_ols(g: Gram, terms: list[str]) -> LinearFit:
    """Least squares from the Gram statistics; aliased terms get no estimate."""
    p = len(terms)
    keep = estimable(g.xtx)
    idx = np.flatnonzero(keep)
    b_k, inv_k = _solve(g.xtx[np.ix_(idx, idx)], g.xty[idx])
    rss = max(g.yty - 2 * b_k @ g.xty[idx] + b_k @ g.xtx[np.ix_(idx, idx)] @ b_k, 0.0)
    dof = g.n - len(idx)
    s2 = rss / dof if dof > 0 else float("nan")
    tss = g.yty - g.ysum**2 / g.n if g.n else float("nan")
    est = np.full(p, np.nan)
    est[idx] = b_k
    cov = np.full((p, p), np.nan)
    cov[np.ix_(idx, idx)] = s2 * inv_k
    r2 = 1.0 - rss / tss if tss and tss > 0 else float("nan")
    return LinearFit(terms, est, cov, float(np.sqrt(s2)), float(r2), g.n, len(idx), gram=g)


@dataclass
class MixedFit(LinearFit):
    tau: float = float("nan")
    group_ids: np.ndarray | None = None
    group_rows: np.ndarray | None = None
    group_effect: np.ndarray | None = None
    ratio: float = float("nan")
    groups: tuple | None = None

    def table(self) -> list[tuple]:
        rows = [r for r in super().table() if r[0] not in ("sigma", "r2")]
        rows.append(("sigma", self.sigma, None, self.n))
        rows.append(("tau", self.tau, None, self.n))
        return rows


def _reml_parts(lam: float, g: Gram, idx: np.ndarray, n_j, s_j, t_j):
    w = lam / (1.0 + n_j * lam)
    sk = s_j[:, idx]
    p_mat = g.xtx[np.ix_(idx, idx)] - (sk * w[:, None]).T @ sk
    q = g.xty[idx] - sk.T @ (w * t_j)
    yvy = g.yty - float(np.sum(w * t_j * t_j))
    b, inv = _solve(p_mat, q)
    rss = max(yvy - float(q @ b), 1e-300)
    return w, p_mat, b, inv, rss


def _profile(loglam: float, g: Gram, idx, n_j, s_j, t_j) -> float:
    lam = float(np.exp(loglam)) if np.isfinite(loglam) else 0.0
    _, p_mat, _, _, rss = _reml_parts(lam, g, idx, n_j, s_j, t_j)
    dof = g.n - len(idx)
    sign, logdet = np.linalg.slogdet(p_mat)
    if sign <= 0:
        return -np.inf
    return -0.5 * (dof * np.log(rss / dof) + float(np.sum(np.log1p(n_j * lam))) + logdet)


def fit_reml(g: Gram, groups: tuple, terms: list[str]) -> MixedFit:
    """Random-intercept model y = Xb + u[group] + e by restricted maximum likelihood.

    The variance ratio lambda = tau^2 / sigma^2 is found by golden-section
    search on log(lambda), with lambda = 0 as a boundary candidate.
    """
    ids, n_j, s_j, t_j = groups
    p = len(terms)
    keep = estimable(g.xtx)
    idx = np.flatnonzero(keep)
    args = (g, idx, n_j, s_j, t_j)
    lo, hi = np.log(1e-8), np.log(1e4)
    grid = np.linspace(lo, hi, 49)
    vals = [_profile(x, *args) for x in grid]
    best = int(np.argmax(vals))
    a, b = grid[max(best - 1, 0)], grid[min(best + 1, len(grid) - 1)]
    gr = (np.sqrt(5) - 1) / 2
    c, d = b - gr * (b - a), a + gr * (b - a)
    fc, fd = _profile(c, *args), _profile(d, *args)
    while b - a > 1e-7:
        if fc > fd:
            b, d, fd = d, c, fc
            c = b - gr * (b - a)
            fc = _profile(c, *args)
        else:
            a, c, fc = c, d, fd
            d = a + gr * (b - a)
            fd = _profile(d, *args)
    loglam = (a + b) / 2
    lam = float(np.exp(loglam))
    if _profile(-np.inf, *args) >= _profile(loglam, *args):
        lam = 0.0
    w, _, bk, inv, rss = _reml_parts(lam, g, idx, n_j, s_j, t_j)
    dof = g.n - len(idx)
    s2 = rss / dof
    est = np.full(p, np.nan)
    est[idx] = bk
    cov = np.full((p, p), np.nan)
    cov[np.ix_(idx, idx)] = s2 * inv
    effects = w * (t_j - s_j[:, idx] @ bk)
    return MixedFit(
        terms,
        est,
        cov,
        float(np.sqrt(s2)),
        float("nan"),
        g.n,
        len(idx),
        tau=float(np.sqrt(lam * s2)),
        group_ids=ids,
        group_rows=n_j,
        group_effect=effects,
        gram=g,
        ratio=lam,
        groups=groups,
    )


def fit_linear(features: DataFrame, design: Design) -> LinearFit:
    return fit_ols(gram(features, len(design.terms)), design.terms)


def fit_linear_mixed(features: DataFrame, design: Design) -> MixedFit:
    p = len(design.terms)
    return fit_reml(gram(features, p), group_sums(features, design.spec.group, p), design.terms)
