"""Exact and approximate quantiles per group, safe for hot groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, so a neighborhood holding a third of the sales would put
a third of the prices into one task's memory. ``exact_quantiles`` avoids that
with two passes that both aggregate map-side:

1. per group: the count and a mergeable quantile sketch (``percentile_approx``)
   evaluated a little below and above each requested probability. The sketch's
   rank error is at most n/accuracy, so for a group of n >= accuracy rows the
   two sketch values bracket the order statistics the answer needs;
2. every value is folded to "below", "above" or itself (when inside the
   bracket) and counted, so only the values inside the bracket, about
   8n/accuracy per probability, travel to the final ordered scan, which picks
   the exact order statistics.

Groups smaller than ``accuracy`` take all their values as candidates, which
is bounded by ``accuracy`` rows. The result interpolates linearly between
order statistics at position (n - 1) p, as R's type 7, NumPy's default and
DuckDB's ``quantile_cont`` do. If a bracket ever missed (it cannot under the
sketch's guarantee) the job fails instead of returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    count_name: str = "n",
) -> DataFrame:
    """One row per group of ``keys`` with the non-null count and each exact quantile.

    ``keys`` may be empty for a single global group; a group whose values are
    all null gets count 0 and null quantiles. A short row per group and
    probability is broadcast.
    """
    keys = list(keys)
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{int(round(p * 100)):02d}" for p in probs]
    eps = 1.0 / accuracy
    delta = 4.0 * eps
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]

    vals = df.select(*keys, F.col(value).cast("double").alias("_v"))
    present = vals.where(F.col("_v").isNotNull())
    stats = present.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", lo_p + hi_p, accuracy).alias("_sketch"),
    )
    k = len(probs)
    small = F.col("_n") < accuracy
    brackets = stats.select(
        *keys,
        "_n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("pidx"),
                        F.lit(p).alias("p"),
                        F.when(small, F.lit(None)).otherwise(F.col("_sketch")[i]).alias("lo"),
                        F.when(small, F.lit(None)).otherwise(F.col("_sketch")[k + i]).alias("hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_b"),
    ).select(*keys, "_n", "_b.*")

    # The brackets go to the values: shuffled by group, every value would travel, and a hot group to one task.
    joined = present.join(F.broadcast(brackets), keys, "inner") if keys else present.crossJoin(F.broadcast(brackets))
    side = F.when(F.col("lo").isNotNull() & (F.col("_v") < F.col("lo")), F.lit(0)).when(
        F.col("hi").isNotNull() & (F.col("_v") > F.col("hi")), F.lit(2)
    ).otherwise(F.lit(1))
    folded = (
        joined.select(*keys, "_n", "pidx", "p", side.alias("_side"), F.when(side == 1, F.col("_v")).alias("_w"))
        .groupBy(*keys, "_n", "pidx", "p", "_side", "_w")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy(*keys, "pidx").orderBy("_side", "_w").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = folded.withColumn("_end", F.sum("_c").over(w)).withColumn("_start", F.col("_end") - F.col("_c"))
    pos = (F.col("_n") - 1) * F.col("p")
    r0 = F.floor(pos)
    r1 = F.ceil(pos)
    hit0 = (F.col("_start") <= r0) & (r0 < F.col("_end"))
    hit1 = (F.col("_start") <= r1) & (r1 < F.col("_end"))
    picked = ranked.groupBy(*keys, "_n", "pidx", "p").agg(
        F.max(F.when(hit0, F.col("_w"))).alias("_v0"),
        F.max(F.when(hit1, F.col("_w"))).alias("_v1"),
        F.max(F.when((hit0 | hit1) & (F.col("_side") != 1), F.lit(1))).alias("_missed"),
    )
    frac = pos - r0
    quant = F.when(
        F.col("_missed").isNull(), F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))
    ).otherwise(F.raise_error(F.lit("quantile bracket missed its order statistic")).cast("double"))
    per_prob = picked.select(*keys, "_n", "pidx", quant.alias("_q"))
    wide = per_prob.groupBy(*keys, "_n").agg(
        *[F.max(F.when(F.col("pidx") == i, F.col("_q"))).alias(name) for i, name in enumerate(names)]
    )
    # Groups with no non-null value still get a row when the caller's frame has them.
    groups = vals.select(*keys).distinct() if keys else None
    if groups is None:
        out = wide.withColumnRenamed("_n", count_name)
        totals = vals.agg(F.count("_v").alias("_total"))
        return totals.join(out, how="left").select(
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name), *names
        )
    out = groups.join(wide, keys, "left")
    return out.select(*keys, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias(count_name), *names)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group: exact count and sketch quantiles whose rank error is at most n/accuracy.

    Each returned value is a value of the group, and they are monotone in ``probs``.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, list(probs), accuracy).alias("_q"))
        .select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])
    )
