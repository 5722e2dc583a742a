"""Posterior draws of the price models as Spark tables, and the summaries formed within draws.

Under a flat prior on the coefficients and on log sigma, the posterior of the
Gaussian linear model is closed-form: sigma^2 = RSS / chi^2(n - k) and
b | sigma ~ N(b_hat, sigma^2 (X'X)^-1). For the random-intercept model the
same holds given the REML variance ratio lambda = tau^2 / sigma^2, with the
GLS system in place of X'X, and each neighborhood intercept given a draw is
u_j ~ N(w_j (t_j - s_j b), sigma^2 w_j), w_j = lambda / (1 + n_j lambda),
where n_j, s_j and t_j are the group's row count, feature sums and response
sum. So a draw needs only term-sized inputs and the per-group sums.

Draw ``d`` comes from a NumPy generator seeded by (seed, d). Draws are made
on the executors from ``spark.range``, and any task can remake exactly the
draws it needs: the table is the same however it is partitioned, a lost task
recomputes the same values, and row-level jobs (predictive checks)
regenerate their draws locally instead of broadcasting a draw matrix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractlens.models.linear import LinearFit, MixedFit
from tractlens.operators.quantiles import exact_quantiles

# Posterior draws behind every summary: what 10 chains of 10,000 iterations keep after half warm-up.
DEFAULT_DRAWS = 50000
DEFAULT_SEED = 20221231
DRAWS_PER_TASK = 5000
#: Rows and draws whose replicated values a task works on at a time.
TILE = (64, 500)


@dataclass
class Posterior:
    """Term-sized description of a fitted model's posterior."""

    terms: list[str]
    keep: np.ndarray  # estimable terms
    center: np.ndarray  # coefficient estimates of the estimable terms
    chol: np.ndarray  # Cholesky factor of cov / sigma^2 over the estimable terms
    rss: float
    dof: int
    group_ids: np.ndarray | None = None
    group_rows: np.ndarray | None = None
    group_x: np.ndarray | None = None  # groups x estimable terms
    group_y: np.ndarray | None = None
    weight: np.ndarray | None = None  # lambda / (1 + n_j lambda)
    fixed_scale: bool = False  # no residual scale to draw (logistic models)

    @property
    def mixed(self) -> bool:
        return self.group_ids is not None

    def draw(self, d: int, seed: int) -> tuple[float, np.ndarray, np.ndarray | None]:
        """(sigma, coefficients over all terms with NaN for aliased ones, group intercepts or None)."""
        rng = np.random.default_rng([seed, int(d)])
        s2 = 1.0 if self.fixed_scale else self.rss / rng.chisquare(self.dof)
        z = rng.standard_normal(len(self.center))
        bk = self.center + math.sqrt(s2) * (self.chol @ z)
        beta = np.full(len(self.terms), np.nan)
        beta[self.keep] = bk
        u = None
        if self.mixed:
            mean = self.weight * (self.group_y - self.group_x @ bk)
            u = mean + np.sqrt(s2 * self.weight) * rng.standard_normal(len(self.weight))
        return math.sqrt(s2), beta, u


def posterior(fit: LinearFit) -> Posterior:
    """The posterior of an OLS fit (flat priors) or of a REML random-intercept fit (given its variance ratio)."""
    keep = ~np.isnan(fit.estimate)
    idx = np.flatnonzero(keep)
    s2 = fit.sigma**2
    dof = fit.n - fit.rank
    if dof <= 0 or not np.isfinite(s2):
        raise ValueError("the fit leaves no residual degrees of freedom; its posterior is improper")
    scaled = fit.cov[np.ix_(idx, idx)] / s2
    chol = np.linalg.cholesky((scaled + scaled.T) / 2)
    post = Posterior(list(fit.terms), keep, fit.estimate[idx].copy(), chol, s2 * dof, dof)
    if isinstance(fit, MixedFit) and fit.groups is not None:
        ids, n_j, s_j, t_j = fit.groups
        lam = fit.ratio
        post.group_ids = np.asarray(ids)
        post.group_rows = np.asarray(n_j, dtype=float)
        post.group_x = np.asarray(s_j, dtype=float)[:, idx]
        post.group_y = np.asarray(t_j, dtype=float)
        post.weight = lam / (1.0 + post.group_rows * lam)
    return post


def logistic_posterior(fit) -> Posterior:
    """Normal (Laplace) approximation of a logistic random-intercept fit's posterior.

    Coefficients are drawn from N(b_hat, V) and each group intercept from its
    conditional normal given the draw, u_j ~ N(u_hat_j - A_j'(b - b_hat) / h_j, 1 / h_j),
    with A_j and h_j the cross and curvature sums at the mode.
    """
    keep = ~np.isnan(fit.estimate)
    idx = np.flatnonzero(keep)
    cov = fit.cov[np.ix_(idx, idx)]
    chol = np.linalg.cholesky((cov + cov.T) / 2)
    center = fit.estimate[idx].copy()
    post = Posterior(list(fit.terms), keep, center, chol, 1.0, 0, fixed_scale=True)
    if fit.tau > 0:
        h = np.asarray(fit.group_curvature, dtype=float)
        a = np.asarray(fit.group_cross, dtype=float)
        post.group_ids = np.asarray(fit.group_ids)
        post.group_rows = None
        post.group_x = a
        post.group_y = h * np.asarray(fit.group_effect, dtype=float) + a @ center
        post.weight = 1.0 / h
    return post


def draw_table(spark: SparkSession, post: Posterior, n_draws: int = DEFAULT_DRAWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row per draw: ``draw``, ``sigma``, ``beta`` (array over ``post.terms``, NaN when aliased) and ``u``.

    ``u`` holds the group intercepts in ``post.group_ids`` order, or null for a
    model without them.
    """
    shared = spark.sparkContext.broadcast(post)
    parts = max(1, math.ceil(n_draws / DRAWS_PER_TASK))

    def make(batches):
        p = shared.value
        for pdf in batches:
            sig, betas, us = [], [], []
            for d in pdf["id"].to_numpy():
                s, b, u = p.draw(d, seed)
                sig.append(s)
                betas.append(b)
                us.append(u)
            yield pd.DataFrame({"draw": pdf["id"].to_numpy(), "sigma": sig, "beta": betas, "u": us})

    return spark.range(0, n_draws, 1, parts).mapInPandas(make, "draw bigint, sigma double, beta array<double>, u array<double>")


def draws_long(draws: DataFrame, post: Posterior, group: str = "npa_id") -> DataFrame:
    """(draw, term, value) for every coefficient, the scale ``sigma`` and each ``<group>[<id>]`` intercept."""
    terms = F.array(*[F.lit(t) for t in post.terms])
    coef = draws.select("draw", F.posexplode("beta").alias("_i", "value")).select(
        "draw", terms[F.col("_i")].alias("term"), F.when(~F.isnan("value"), F.col("value")).alias("value")
    )
    scale = draws.select("draw", F.lit("sigma").alias("term"), F.col("sigma").alias("value"))
    out = coef.unionByName(scale)
    if post.mixed:
        names = F.array(*[F.lit(f"{group}[{g}]") for g in post.group_ids])
        out = out.unionByName(
            draws.select("draw", F.posexplode("u").alias("_i", "value")).select("draw", names[F.col("_i")].alias("term"), "value")
        )
    return out


def contrast_value(terms: Sequence[str], weights: dict[str, float]) -> Column:
    """sum(w * beta[term]) within a draw; null when any named term is absent from the fit or aliased."""
    if any(t not in terms for t in weights):
        return F.lit(None).cast("double")
    acc = F.lit(0.0)
    for t, w in weights.items():
        acc = acc + F.lit(float(w)) * F.col("beta")[terms.index(t)]
    return F.when(~F.isnan(acc), acc)


def contrast_draws(draws: DataFrame, terms: Sequence[str], table: dict[str, dict[str, float]], key: str = "contrast") -> DataFrame:
    """(draw, key, value): each contrast of ``table`` (name -> term weights) formed within every draw."""
    terms = list(terms)
    items = F.array(*[F.struct(F.lit(n).alias("k"), contrast_value(terms, w).alias("v")) for n, w in table.items()])
    return draws.select("draw", F.inline(items)).select("draw", F.col("k").alias(key), F.col("v").alias("value"))


def draw_summary(values: DataFrame, keys: Sequence[str], value: str = "value", prob: float = 0.95) -> DataFrame:
    """Per group of ``keys``: mean, sample sd and the equal-tailed ``prob`` interval of ``value`` over draws.

    Quantiles interpolate linearly between order statistics and are exact; a
    group whose values are all null gets null statistics.
    """
    keys = list(keys)
    tail = (1.0 - prob) / 2.0
    moments = values.groupBy(*keys).agg(
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"), F.count(value).alias("draws")
    )
    bounds = exact_quantiles(values, keys, value, [tail, 1.0 - tail], ["lower", "upper"]).select(*keys, "lower", "upper")
    return moments.join(bounds, keys, "left").select(*keys, "mean", "sd", "lower", "upper", "draws")


def r2_draws(draws: DataFrame, fit: LinearFit, post: Posterior) -> DataFrame:
    """(draw, r2): var(mu) / (var(mu) + sigma^2) over the fitted rows, mu with group intercepts if any.

    var(mu) comes from the Gram statistics (X'X, X'1) and the per-group sums,
    so no row is read again: sum(mu) = 1'X b + sum_j n_j u_j and
    sum(mu^2) = b'X'X b + 2 sum_j u_j s_j b + sum_j n_j u_j^2.
    """
    g = fit.gram
    if g is None or g.xsum is None:
        raise ValueError("the fit carries no Gram statistics")
    stats = draws.sparkSession.sparkContext.broadcast(
        (g.xtx, g.xsum, g.n, post.group_rows, None if post.group_x is None else np.asarray(fit.groups[2], dtype=float))
    )

    def score(batches):
        xtx, xsum, n, n_j, s_j = stats.value
        for pdf in batches:
            out = []
            for sig, beta, u in zip(pdf["sigma"], pdf["beta"], pdf["u"]):
                b = np.nan_to_num(np.asarray(beta, dtype=float))
                total = float(xsum @ b)
                square = float(b @ xtx @ b)
                if u is not None and n_j is not None:
                    u = np.asarray(u, dtype=float)
                    total += float(n_j @ u)
                    square += 2.0 * float(u @ (s_j @ b)) + float(n_j @ (u * u))
                var_mu = (square - total * total / n) / (n - 1)
                out.append(var_mu / (var_mu + sig * sig))
            yield pd.DataFrame({"draw": pdf["draw"].to_numpy(), "r2": out})

    return draws.select("draw", "sigma", "beta", "u").mapInPandas(score, "draw bigint, r2 double")


def _trigamma(x: float) -> float:
    """Second derivative of log gamma: shifted up by recurrence, then its asymptotic series."""
    total = 0.0
    while x < 20:
        total += 1 / (x * x)
        x += 1
    return total + 1 / x + 1 / (2 * x**2) + 1 / (6 * x**3) - 1 / (30 * x**5) + 1 / (42 * x**7)


def pointwise_scores(post: Posterior, x: np.ndarray, y: np.ndarray, group: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(log predictive density, posterior variance of the log-likelihood) of each row, over the whole posterior.

    Given sigma, a row's mean is normal around ``m`` with variance sigma^2 h, and
    1 / sigma^2 is gamma distributed. The predictive density is therefore a
    Student-t, and the variance follows from the moments of the gamma and the
    normal. ``x`` holds the estimable terms, ``group`` positions in ``group_ids``.
    """
    own = 0.0
    mean = x @ post.center
    if group is not None:
        own = post.weight[group]
        mean = mean + own * (post.group_y - post.group_x @ post.center)[group]
        x = x - own[:, None] * post.group_x[group]
    h = ((x @ post.chol) ** 2).sum(axis=1) + own
    r2 = (y - mean) ** 2
    dof, rss = post.dof, post.rss
    spread = rss * (1 + h)
    norm = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - 0.5 * math.log(math.pi)
    density = norm - 0.5 * np.log(spread) - (dof + 1) / 2 * np.log1p(r2 / spread)
    within = r2 * h * dof / rss + h * h / 2
    between = (_trigamma(dof / 2) + 2 * dof * (r2 / rss) ** 2 - 4 * r2 / rss) / 4
    return density, within + between


def waic(features: DataFrame, post: Posterior, group: str = "npa_id") -> DataFrame:
    """WAIC on the deviance scale, exact under the posterior: no draws are made.

    Rows stay where they are: each task scores its rows and emits partial sums,
    which one global aggregate adds. The log-likelihood is on the model's
    response scale, with no Jacobian for the response transform.
    """
    shared = features.sparkSession.sparkContext.broadcast(post)

    def partial(batches):
        p = shared.value
        pos = pd.Index(p.group_ids) if p.mixed else None
        tot = np.zeros(5)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["x"].to_numpy())[:, p.keep]
            at = None if pos is None else pos.get_indexer(pdf[group])
            lppd, pw = pointwise_scores(p, x, pdf["y"].to_numpy(dtype=float), at)
            elpd = lppd - pw
            tot += [len(elpd), lppd.sum(), pw.sum(), elpd.sum(), (elpd * elpd).sum()]
        yield pd.DataFrame([tot], columns=["n", "lppd", "p_waic", "elpd", "elpd_sq"])

    cols = ["x", "y"] + ([group] if post.mixed else [])
    sums = features.select(*cols).mapInPandas(partial, "n double, lppd double, p_waic double, elpd double, elpd_sq double")
    agg = sums.agg(*[F.sum(c).alias(c) for c in ("n", "lppd", "p_waic", "elpd", "elpd_sq")])
    variance = (F.col("elpd_sq") - F.col("elpd") * F.col("elpd") / F.col("n")) / (F.col("n") - 1)
    return agg.select(
        F.col("n").cast("bigint").alias("rows"),
        F.col("elpd").alias("elpd_waic"),
        F.col("p_waic"),
        (F.lit(-2.0) * F.col("elpd")).alias("waic"),
        (F.lit(2.0) * F.sqrt(F.col("n") * variance)).alias("se_waic"),
    )


def _words(n: int) -> list[int]:
    """The 32-bit words of a number, lowest first."""
    return [n >> k & 0xFFFFFFFF for k in range(0, max(n.bit_length(), 1), 32)]


def row_generator(seed: int, row: int) -> np.random.Generator:
    """The generator ``np.random.default_rng([seed, 1, row])``, made in half the time."""
    entropy = np.array([*_words(seed), 1, *_words(row)], dtype=np.uint32)
    return np.random.Generator(np.random.PCG64(np.random.SeedSequence(entropy)))


def replicate_group_means(
    rows: DataFrame,
    post: Posterior,
    groupings: dict[str, Column],
    n_draws: int,
    outcome: str,
    to_scale=None,
    seed: int = DEFAULT_SEED,
    row_id: str = "deed_id",
    group: str = "npa_id",
) -> DataFrame:
    """(grouping, group_label, draw, rows, mean) of replicated outcomes over the rows of each label.

    Each row is scored under every draw, with its group intercept and fresh
    noise: Gaussian with the draw's sigma (then mapped by ``to_scale``, e.g.
    back to dollars) for ``outcome='gaussian'``, a Bernoulli draw from the
    fitted probability for ``outcome='bernoulli'``. The noise of a row comes
    from a generator seeded by (seed, row id), so replicates do not depend on
    partitioning. Only per-label sums leave a task.
    """
    names = list(groupings)
    lab = rows.select(
        F.col(row_id).cast("long").alias("_id"),
        *([F.col(group)] if post.mixed else []),
        "x",
        F.array(*[F.coalesce(c.cast("string"), F.lit("NA")) for c in groupings.values()]).alias("_labels"),
    )
    shared = rows.sparkSession.sparkContext.broadcast(post)

    def partial(batches):
        p = shared.value
        drawn = [p.draw(d, seed) for d in range(n_draws)]
        sig = np.array([s for s, _, _ in drawn])
        betas = np.array([b[p.keep] for _, b, _ in drawn]).T.copy()
        us = np.array([u for _, _, u in drawn]).T.copy() if p.mixed else None
        del drawn
        pos = pd.Index(p.group_ids) if p.mixed else None
        # A tile of rows and draws at a time, in the same memory, so that all it needs stays in the processor's cache.
        tiles = [slice(d, min(d + TILE[1], n_draws)) for d in range(0, n_draws, TILE[1])]
        betas, value, noise = [betas[:, t].copy() for t in tiles], np.empty(TILE), np.empty(TILE)
        sums: dict[tuple[str, ...], list] = {}  # by all labels of a row
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["x"].to_numpy())[:, p.keep]
            ids = pdf["_id"].tolist()
            gi = None if pos is None else pos.get_indexer(pdf[group])
            for labels, at in pdf.groupby(pdf["_labels"].map(tuple)).indices.items():
                acc = sums.setdefault(labels, [np.zeros(n_draws), 0])
                acc[1] += len(at)
                if gi is not None:
                    at = at[np.argsort(gi[at], kind="stable")]
                for a in range(0, len(at), TILE[0]):
                    some = at[a : a + TILE[0]]
                    generators = [row_generator(seed, ids[i]) for i in some]
                    xs = x[some]
                    for t, b in zip(tiles, betas):
                        rep, own = (v.ravel()[: len(some) * b.shape[1]].reshape(len(some), -1) for v in (value, noise))
                        np.matmul(xs, b, out=rep)
                        if gi is not None:
                            rep += us[gi[some], t]
                        if outcome == "bernoulli":
                            for rng, row in zip(generators, own):
                                rng.random(out=row)
                            np.exp(np.negative(rep, out=rep), out=rep)
                            rep += 1.0
                            acc[0][t] += (own < np.reciprocal(rep, out=rep)).sum(axis=0)
                        else:
                            for rng, row in zip(generators, own):
                                rng.standard_normal(out=row)
                            own *= sig[t]
                            rep += own
                            acc[0][t] += (rep if to_scale is None else to_scale(rep)).sum(axis=0)
        out = [
            pd.DataFrame({"grouping": name, "group_label": label, "draw": np.arange(n_draws), "total": total, "rows": count})
            for labels, (total, count) in sums.items()
            for name, label in zip(names, labels)
        ]
        if out:
            yield pd.concat(out, ignore_index=True)

    parts = lab.mapInPandas(partial, "grouping string, group_label string, draw bigint, total double, rows bigint")
    return (
        parts.groupBy("grouping", "group_label", "draw")
        .agg(F.sum("total").alias("total"), F.sum("rows").alias("rows"))
        .select("grouping", "group_label", "draw", "rows", (F.col("total") / F.col("rows")).alias("mean"))
    )


def predictive_check(observed: DataFrame, replicated: DataFrame, prob: float = 0.95) -> DataFrame:
    """Observed value of each label beside the median and ``prob`` interval of its replicated values.

    ``observed`` has (grouping, group_label, rows, observed); ``replicated``
    has (grouping, group_label, draw, mean). ``p_value`` is the share of
    replicates at or above the observed value.
    """
    keys = ["grouping", "group_label"]
    tail = (1.0 - prob) / 2.0
    q = exact_quantiles(replicated, keys, "mean", [0.5, tail, 1.0 - tail], ["rep_median", "rep_lower", "rep_upper"])
    joined = replicated.join(observed.select(*keys, "observed"), keys, "inner")
    above = joined.groupBy(*keys).agg(
        F.avg((F.col("mean") >= F.col("observed")).cast("double")).alias("p_value"), F.count(F.lit(1)).alias("draws")
    )
    return (
        observed.join(q.select(*keys, "rep_median", "rep_lower", "rep_upper"), keys, "left")
        .join(above, keys, "left")
        .select(*keys, "rows", "observed", "rep_median", "rep_lower", "rep_upper", "p_value", "draws")
    )


def scenario_draws(
    draws: DataFrame, scenarios: pd.DataFrame, keys: Sequence[str], to_scale=None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """(draw, *keys, value): a predictive draw for each scenario row under each posterior draw.

    ``scenarios`` holds the (few, fixed) scenario rows with their encoded
    ``x``; it travels with the function, and the work is split by draws. A
    prediction is x'b plus noise with the draw's sigma, without group
    intercepts, mapped by ``to_scale`` (e.g. to dollars); a term the scenario
    uses whose coefficient is aliased makes its value null. Noise is seeded by
    (seed, draw), so it does not depend on partitioning.
    """
    keys = list(keys)
    xs = np.vstack(scenarios["x"].to_numpy()).astype(float)
    labels = {k: scenarios[k].to_numpy() for k in keys}
    s_count = len(xs)
    types = ", ".join(f"{k} string" for k in keys)

    def score(batches):
        used = xs != 0
        for pdf in batches:
            frames = []
            for d, sig, beta in zip(pdf["draw"], pdf["sigma"], pdf["beta"]):
                b = np.asarray(beta, dtype=float)
                terms = np.where(used, xs * np.nan_to_num(b)[None, :], 0.0)
                bad = (used & np.isnan(b)[None, :]).any(axis=1)
                noise = np.random.default_rng([seed, 2, int(d)]).standard_normal(s_count)
                value = terms.sum(axis=1) + sig * noise
                if to_scale is not None:
                    value = to_scale(value)
                value = np.where(bad, np.nan, value)
                frames.append(pd.DataFrame({"draw": int(d), **{k: labels[k] for k in keys}, "value": value}))
            if frames:
                yield pd.concat(frames, ignore_index=True)

    out = draws.select("draw", "sigma", "beta").mapInPandas(score, f"draw bigint, {types}, value double")
    return out.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
