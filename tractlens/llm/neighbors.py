"""Approximate nearest neighbours by a permutation index.

A bounded set of vectors serves as pivots. Every vector is represented by the
order of its nearest pivots and is posted in the inverted files of the first
few. A query visits the files of its own nearest pivots and ranks what they hold
by exact cosine, leaving out vectors whose pivot order is too far from its own by
the footrule distance. The share of the files that it visits falls as the table grows. Queries that find too few neighbours this way search
every file without the footrule filter, which is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractlens.session import materialize


@dataclass(frozen=True)
class Settings:
    """``order``: share of the pivots in a representation, which has ``least_order`` of them at least. ``postings``: files that hold a vector. ``visits``: files a query reads, as a multiple of the square root of the pivots.

    ``reach`` is the footrule distance up to which vectors are ranked, as a
    share of the largest possible. It suits orders that grow with the pivots:
    true neighbours share ever fewer of a fixed number. ``most_pivots`` bounds the sample. The
    defaults find over nine tenths of the true neighbours even among vectors
    spread evenly in 64 dimensions, the hardest case; clustered ones need fewer visits.
    """

    order: float = 0.25
    least_order: int = 32
    postings: int = 4
    visits: float = 2.5
    reach: float = 0.8
    most_pivots: int = 1024


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``k`` and ``v`` (doubles, or floats if given as such) of the rows whose vector has a direction: not null or zero, and every part finite."""
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = vectors.select(vector).schema[0].dataType.simpleString()
    parts = F.col(vector) if kind == "array<float>" else F.col(vector).cast("array<double>")
    rows = vectors.select(F.col(key).cast("long").alias("k"), parts.alias("v"))
    return rows.where(F.col("k").isNotNull() & F.col("v").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small vectors in range
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def choose_pivots(rows: DataFrame, count: int, most: int) -> np.ndarray:
    """About the square root of ``count`` different directions, at most ``most``, from a sample ordered by hash."""
    wanted = min(most, max(8, 1 << round(math.log2(max(count, 1)) / 2)))
    sample = rows.orderBy(F.xxhash64("k"), "k").limit(4 * wanted).select("v").toPandas()["v"]
    units = _units(sample).round(12)
    return units[np.sort(np.unique(units, axis=0, return_index=True)[1])][:wanted]


def packed(pivots: int) -> np.dtype:
    """The smallest type that numbers so many pivots."""
    return np.min_scalar_type(pivots)


def posted(rows: DataFrame, pivots: np.ndarray, order: int, files: int) -> DataFrame:
    """Each vector with the ``files`` pivots nearest to it, and its ``order`` nearest pivots in turn as packed numbers."""

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.iloc[i : i + 1000]
                near = np.argsort(-(_units(part["v"]) @ pivots.T), axis=1, kind="stable")
                packs = [x.tobytes() for x in near[:, :order].astype(packed(len(pivots)))]
                yield pd.DataFrame({"k": part["k"].to_numpy(), "v": part["v"].to_numpy(), "near": packs, "files": list(near[:, :files])})

    return rows.mapInPandas(post, f"k bigint, v {rows.schema['v'].dataType.simpleString()}, near binary, files array<int>")


def footrule(query: np.ndarray, others: np.ndarray, pivots: int, row: np.ndarray | int = 0) -> np.ndarray:
    """Footrule distance of pivot orders, as a share of the largest; a pivot missing from an order stands behind its end.

    ``query`` is one order or several; ``row`` says with which of them each of ``others`` is compared.
    """
    query = np.atleast_2d(query).astype(np.int64)
    n = query.shape[1]
    place = np.full((len(query), pivots), n, dtype=np.int32)
    np.put_along_axis(place, query, np.arange(n, dtype=np.int32)[None, :], axis=1)
    at = place[np.reshape(row, (-1, 1)), others]
    apart = np.abs(at - np.arange(n)).sum(axis=1) + n * (n + 1) // 2 - (n - at).sum(axis=1)
    return apart / (n * (n + 1))


BEST = "query_id bigint, vec_id bigint, score double"
#: Pairs of a query and a vector that are scored at a time, pairs whose orders are compared at a time, and how far a
#: score from a matrix product may be from the exact one.
PAIRS, COMPARED, SLACK = 4_000_000, 20_000, 1e-11


def best_of_block(
    asking: tuple[np.ndarray, np.ndarray, np.ndarray], held: tuple[np.ndarray, np.ndarray, np.ndarray], pivots: int, neighbours: int, reach: float
) -> pd.DataFrame:
    """The best ``neighbours`` of each query among the held vectors, with their cosines.

    Both sides are keys, unit vectors and pivot orders. One matrix product scores
    all pairs; of those that may be among a query's best, pairs whose orders are not within ``reach`` are left out.
    """
    keys, units, orders = held
    several = min(4 * neighbours + 1, len(keys))
    size = max(1, PAIRS // len(keys))
    found = [pd.DataFrame({"query_id": keys[:0], "vec_id": keys[:0], "score": units[:0, 0]})]
    for i in range(0, len(asking[0]), size):
        names, queries, nears = (side[i : i + size] for side in asking)
        scores = queries @ units.T
        least = np.partition(scores, len(keys) - several, axis=1)[:, len(keys) - several] - SLACK
        q, v = np.nonzero(scores >= least[:, None])
        for j in range(0, len(q), COMPARED):
            a, b = q[j : j + COMPARED], v[j : j + COMPARED]
            close = (keys[b] != names[a]) & (footrule(nears[a[0] : a[-1] + 1], orders[b], pivots, a - a[0]) <= reach)
            a, b = a[close], b[close]
            # Row sums add in the same order everywhere, so equal vectors get equal scores in every block.
            found.append(pd.DataFrame({"query_id": names[a], "vec_id": keys[b], "score": (units[b] * queries[a]).sum(axis=1)}))
    pairs = pd.concat(found, ignore_index=True)
    pairs = pairs.iloc[np.lexsort((pairs["vec_id"], -pairs["score"].round(12), pairs["query_id"]))]
    return pairs[pairs.groupby("query_id").cumcount() < neighbours]


def search(
    index: DataFrame, queries: DataFrame, blocks: DataFrame, pivots: int, neighbours: int, reach: float
) -> DataFrame:
    """The best ``neighbours`` of each query within every block of the inverted files it visits.

    ``blocks`` says into how many blocks each pivot's file is dealt. A query
    goes to all blocks of a file, a posting to one, so a long file is read by many tasks.
    """
    by_file = lambda rows: rows.withColumn("pivot", F.explode("files")).join(F.broadcast(blocks), "pivot")
    dealt = by_file(index).withColumn("block", F.pmod(F.xxhash64("k"), "blocks"))
    asked = by_file(queries).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    )

    def nearest(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame(columns=["query_id", "vec_id", "score"])
        orders = lambda rows: np.frombuffer(b"".join(rows["near"]), packed(pivots)).reshape(len(rows), -1)
        both = ((rows["k"].to_numpy(), _units(rows["v"]), orders(rows)) for rows in (asking, held))
        return best_of_block(*both, pivots, neighbours, reach)

    sides = [
        rows.select(F.col("pivot").alias("file"), F.col("block").alias("part"), "k", "v", "near").groupBy("file", "part")
        for rows in (asked, dealt)
    ]
    return sides[0].cogroup(sides[1]).applyInPandas(nearest, BEST)


def nearest_neighbours(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", neighbours: int = 5,
    settings: Settings = Settings(),
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (cosine) for every row where ``queries`` holds.

    Equal scores are ranked by key. Vectors that are null, zero or not finite
    take no part, neither as queries nor as neighbours. Keys must be unique.
    """
    rows = usable(vectors, key, vector)
    asking = usable(vectors.where(queries), key, vector)
    count = rows.count()
    if not count:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    pivots = choose_pivots(rows, count, settings.most_pivots)
    n = len(pivots)
    order = min(max(settings.least_order, math.ceil(settings.order * n)), n)
    index = materialize(posted(rows, pivots, order, settings.postings))
    size = max(256, 2 * count * settings.postings // n)  # postings in a block
    blocks = index.select(F.explode("files").alias("pivot")).groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / size).alias("blocks"))  # one row per pivot
    by_query = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "vec_id")

    def ranked(visits: int, reach: float, some: DataFrame) -> DataFrame:
        found = search(index, posted(some, pivots, order, visits), blocks, n, neighbours, reach)
        best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return best.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= neighbours)

    first = materialize(ranked(min(n, math.ceil(settings.visits * math.sqrt(n))), settings.reach, asking))
    full = first.groupBy("query_id").count().where(F.col("count") >= min(neighbours, count - 1))
    short = asking.join(full, F.col("k") == F.col("query_id"), "left_anti")
    if not short.isEmpty():
        again = ranked(n, 1.0, short)
        first = first.join(full, "query_id", "left_semi").unionByName(again)
    return first.select("query_id", "rank", "vec_id", "score")
