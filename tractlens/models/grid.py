"""Many linear models from one pass over a cohort.

The models of a grid share their columns and differ in which of them they use,
in the response and in the rows that are complete for both. Rows are therefore
summed by pattern: which column sets and responses a row has. The sums of a
model's complete rows are those of the patterns that hold all it needs, and its
system is a part of theirs. There are few patterns, so a thousand models cost
one pass, and every model is solved by itself in a task.

Numeric columns are centred before they are summed, for accuracy; coefficients
are reported for the original columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.models import linear
from tractlens.models.contrasts import DISCOUNT_CONTRASTS, GAP_CONTRASTS, symbol_terms
from tractlens.models.design import Design, ModelSpec
from tractlens.models.sums import sum_arrays


#: Columns averaged in one pass; Spark compiles no code for aggregates of many more.
AVERAGES = 40


@dataclass(frozen=True)
class WideSpec(ModelSpec):
    """All columns that any model of a grid may use."""

    numeric_columns: tuple[str, ...] = ()
    factor_columns: tuple[str, ...] = ()
    product_columns: tuple[tuple[str, str], ...] = ()

    @property
    def numeric(self) -> tuple[str, ...]:
        return self.numeric_columns

    @property
    def factors(self) -> tuple[str, ...]:
        return (*self.factor_columns, self.race_col, self.type_col)

    @property
    def products(self) -> tuple[tuple[str, str], ...]:
        return self.product_columns


@dataclass(frozen=True)
class Model:
    """One cell of the grid: its name, its response and the column sets it uses."""

    name: str
    target: str
    sets: tuple[str, ...]
    random_intercept: bool


@dataclass
class Sums:
    """Sums of products and per-group sums of all columns and responses, by pattern of what the rows have."""

    design: Design
    sets: dict[str, tuple[str, ...]]  # column sets: numeric columns, products as 'a:b', and factors
    targets: tuple[str, ...]
    groups: np.ndarray
    centers: dict[str, float]
    patterns: dict[int, np.ndarray] = field(default_factory=dict)

    def columns(self, model: Model) -> np.ndarray:
        """Places of the model's terms: intercept, its sets, then race, party type and their products."""
        spec = self.design.spec
        used = {c for s in model.sets for c in self.sets[s]} | {spec.race_col, spec.type_col, "intercept"}
        owner = lambda term: term if term in used else term.split("=", 1)[0]
        return np.array([i for i, t in enumerate(self.design.terms) if owner(t) in used])

    def of(self, model: Model) -> tuple[linear.Gram, tuple, np.ndarray]:
        """Gram statistics and group sums over the model's complete rows, and its columns."""
        needed = [*self.sets, *self.targets]
        mask = sum(1 << needed.index(name) for name in (*model.sets, model.target))
        p, q, g = len(self.design.terms), len(self.targets), len(self.groups)
        total = sum((v for k, v in self.patterns.items() if k & mask == mask), np.zeros((p + q) * (p + q + g)))
        squares, by_group = total[: (p + q) ** 2].reshape(p + q, p + q), total[(p + q) ** 2 :].reshape(g, p + q)
        at, y = self.columns(model), p + self.targets.index(model.target)
        n = by_group[:, 0]
        gram = linear.Gram(squares[np.ix_(at, at)], squares[at, y], squares[y, y], squares[0, y], round(squares[0, 0]), squares[0, at])
        some = n > 0
        return gram, (self.groups[some], n[some], by_group[np.ix_(some, at)], by_group[some, y]), at


def pattern_sums(frame: DataFrame, design: Design, sets: dict[str, tuple[str, ...]], targets: dict[str, Column]) -> Sums:
    """Sum ``frame`` by pattern. Every set is present where all its numeric columns are; labels always are."""
    spec = design.spec
    values = {**{c: F.col(f"`{c}`") for c in spec.numeric}, **targets}
    averages = [F.avg(v).alias(f"m{i}") for i, v in enumerate(values.values())]
    means = [m for i in range(0, len(averages), AVERAGES) for m in frame.select(*averages[i : i + AVERAGES]).first()]
    centers = {c: m or 0.0 for c, m in zip(values, means)}
    groups = np.array(sorted(r[0] for r in frame.select(spec.group).distinct().collect()))
    # Rows are centred and encoded in NumPy, many at a time.
    raw = F.array(*(F.coalesce(v.cast("double"), F.lit(float("nan"))) for v in values.values()))
    rows = frame.select(F.col(spec.group).alias("g"), raw.alias("values"), design.places().alias("places"))
    width, k = len(design.terms) + len(targets), len(spec.numeric)
    needs = [[spec.numeric.index(c) for c in cols if c in spec.numeric] for cols in sets.values()] + [[k + i] for i in range(len(targets))]
    centre = np.array(list(centers.values()))

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.empty:
                continue
            found = np.stack(batch["values"].to_numpy())
            known = ~np.isnan(found)
            patterns = sum(known[:, own].all(axis=1).astype(np.int64) << i for i, own in enumerate(needs))
            found = np.where(known, found - centre, 0.0)
            x = np.column_stack([design.expand(found[:, :k], np.stack(batch["places"].to_numpy())), found[:, k:]])
            by_row = np.searchsorted(groups, batch["g"].to_numpy())
            for key in np.unique(patterns):
                part = np.flatnonzero(patterns == key)
                part = part[np.argsort(by_row[part], kind="stable")]
                z, at = x[part], by_row[part]
                first = np.flatnonzero(np.diff(at, prepend=-1))
                total = sums.setdefault(int(key), np.zeros(width * (width + len(groups))))
                total[: width * width] += (z.T @ z).ravel()
                total[width * width :].reshape(-1, width)[at[first]] += np.add.reduceat(z, first, axis=0)
        yield pd.DataFrame({"key": list(sums), "sums": list(sums.values())})

    return Sums(design, sets, tuple(targets), groups, centers, sum_arrays(rows.mapInPandas(partial, "key bigint, sums array<double>")))


def contrast(fit: linear.LinearFit, c: np.ndarray) -> tuple[float | None, float | None]:
    """Estimate and standard error of ``c'b``; nulls if the fitted rows do not determine it."""
    kept = ~np.isnan(fit.estimate)
    gone = np.flatnonzero(~kept)
    if fit.n <= fit.rank or not kept.any():
        return None, None
    xtx = fit.gram.xtx
    if len(gone):  # a left-out column is a combination of others: c must value both alike
        size = np.sqrt(np.diag(xtx)[kept])
        part = np.linalg.solve(xtx[np.ix_(kept, kept)] / np.outer(size, size), xtx[np.ix_(kept, gone)] / size[:, None]) / size[:, None]
        if np.abs(c[gone] - c[kept] @ part).max() > 1e-5:
            return None, None
    return float(c[kept] @ fit.estimate[kept]), float(np.sqrt(max(c[kept] @ fit.cov[np.ix_(kept, kept)] @ c[kept], 0.0)))


def original_columns(terms: list[str], centers: dict[str, float]) -> np.ndarray:
    """The matrix that turns coefficients of centred columns into those of the original ones."""
    back = np.eye(len(terms))
    place = {t: i for i, t in enumerate(terms)}
    for t, i in place.items():
        if t in centers:
            back[0, i] = -centers[t]
        a, _, b = t.partition(":")
        if a in centers and b in centers:
            back[place[a], i], back[place[b], i], back[0, i] = -centers[b], -centers[a], centers[a] * centers[b]
    return back


FIT_DDL = (
    "model string, rows bigint, sigma double, tau double, terms array<string>, estimates array<double>, std_errors array<double>, "
    "contrasts array<struct<contrast: string, estimate: double, std_error: double>>"
)


def solve(model: Model, sums: Sums) -> dict:
    """Fit one model from the sums: a row of ``FIT_DDL``."""
    gram, groups, at = sums.of(model)
    terms = [sums.design.terms[i] for i in at]
    names = symbol_terms(sums.design.spec)
    tables = {**GAP_CONTRASTS, **DISCOUNT_CONTRASTS}
    row = {"model": model.name, "rows": gram.n, "sigma": None, "tau": None, "terms": terms}
    if gram.n <= linear.estimable(gram.xtx).sum():
        none = [None] * len(terms)
        return row | {"estimates": none, "std_errors": none, "contrasts": [(k, None, None) for k in tables]}
    fit = linear.fit_reml(gram, groups, terms) if model.random_intercept else linear.fit_ols(gram, terms)
    found = []
    for name, weights in tables.items():
        c = np.zeros(len(terms))
        known = all(names[s] in terms for s in weights)
        for s, w in weights.items() if known else ():
            c[terms.index(names[s])] = w
        found.append((name, *(contrast(fit, c) if known else (None, None))))
    kept = ~np.isnan(fit.estimate)
    back = original_columns(terms, sums.centers)[np.ix_(kept, kept)]
    estimates, errors = np.full(len(terms), None), np.full(len(terms), None)
    estimates[kept] = back @ fit.estimate[kept]
    estimates[0] += sums.centers[model.target]
    errors[kept] = np.sqrt(np.einsum("ij,jk,ik->i", back, fit.cov[np.ix_(kept, kept)], back).clip(0))
    tau = fit.tau if model.random_intercept else None
    return row | {"sigma": fit.sigma, "tau": tau, "estimates": list(estimates), "std_errors": list(errors), "contrasts": found}


def fit_models(sums: Sums, models: list[Model], spark) -> DataFrame:
    """One row of ``FIT_DDL`` per model, each solved in a task. Only the sums are sent, whose size does not depend on the rows."""
    shared = spark.sparkContext.broadcast(sums)

    def fitted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in batch["id"]:
                yield pd.DataFrame([solve(models[i], shared.value)])

    tasks = min(len(models), 4 * spark.sparkContext.defaultParallelism)
    return spark.range(0, len(models), 1, tasks).mapInPandas(fitted, FIT_DDL)
