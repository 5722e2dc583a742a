"""Short codes for vectors: each part of a vector is replaced by the nearest entry of that part's codebook.

Codebooks are refined in rounds, in whole numbers throughout, so results do
not depend on the order of rows. The nearest entry is found with pivots: the
distances from every part to a few fixed pivots are computed once and stored.
In each round, entries get theirs. By the triangle inequality, the difference
of two distances to the same pivot is a lower bound for the distance of a part
to an entry. The bounds order the entries, and entries whose bound exceeds the
best distance found are never evaluated.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tractlens.session import checkpoint_dir

#: Vectors are cut into so many parts, coded with one of so many entries each.
PARTS, ENTRIES = 4, 256
#: Pivots per part, and entries evaluated at a time in the order of their bounds.
PIVOTS, STEP = 8, 16
#: Components are counted in units of 1 / SCALE. Larger ones than LARGEST would overflow the sums of squares.
SCALE, LARGEST = 1024, 1 << 26
#: Parts searched at a time.
BLOCK = 2048


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances along the last axis."""
    d = a - b
    return np.einsum("...i,...i->...", d, d)


def choose_pivots(book: np.ndarray) -> np.ndarray:
    """Entries far from each other, beginning with the first."""
    chosen = [0]
    apart = squares(book, book[0])
    while len(chosen) < min(PIVOTS, len(book)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, squares(book, book[chosen[-1]]))
    return book[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, book: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of each part's nearest entry (the lowest of equally near ones) and the squared distance to it."""
    entry_to_pivots = np.sqrt(squares(book[:, None], pivots[None]).astype(float))
    least = np.zeros((len(parts), len(book)))
    for i in range(len(pivots)):
        ours, theirs = to_pivots[:, i, None].astype(float), entry_to_pivots[None, :, i]
        np.maximum(least, np.abs(ours - theirs) - 1e-6 * (ours + theirs), out=least)  # the margin covers rounding
    order = np.argsort(least, axis=1)
    least = np.take_along_axis(least, order, axis=1) ** 2
    best = np.full(len(parts), np.iinfo(np.int64).max)
    index = np.full(len(parts), len(book))
    open_ = np.arange(len(parts))
    for start in range(0, len(book), STEP):
        open_ = open_[least[open_, start] <= best[open_]]
        if not len(open_):
            break
        entries = order[open_, start : start + STEP]
        apart = squares(parts[open_, None], book[entries])
        near = apart.min(axis=1)
        at = np.where(apart == near[:, None], entries, len(book)).min(axis=1)
        better = (near < best[open_]) | ((near == best[open_]) & (at < index[open_]))
        best[open_[better]], index[open_[better]] = near[better], at[better]
    return index, best


def _matrix(column: pd.Series, kind: type, width: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(kind) if len(column) else np.zeros((0, width), kind)


class Codebooks:
    """Entries (parts x entries x width) and fixed pivots (parts x pivots x width); both are of fixed size."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries, self.pivots = entries, pivots

    def assigned(self, batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Components, codes and squared distances, all by part, of some rows at a time."""
        parts, _, width = self.entries.shape
        for start in range(0, len(batch), BLOCK):
            rows = batch.iloc[start : start + BLOCK]
            values = _matrix(rows["values"], np.int64, parts * width).reshape(len(rows), parts, width)
            apart = _matrix(rows["to_pivots"], np.float32, self.pivots.size).reshape(len(rows), parts, -1)
            found = [nearest_entries(values[:, p], apart[:, p], self.entries[p], self.pivots[p]) for p in range(parts)]
            yield values, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def whole_numbers(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``values``: components as whole numbers of 1 / SCALE, rounded down. Vectors that are null or hold null or non-finite components go."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    small = F.forall("values", lambda x: F.abs(x) <= LARGEST)
    rows = vectors.where(F.col(vector).isNotNull() & F.coalesce(finite, F.lit(False))).withColumn("values", scaled)
    return rows.withColumn("values", F.when(small, F.col("values")).otherwise(F.raise_error(F.lit("a component is too large to be coded"))))


def refined(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks with every entry moved to the mean, rounded down, of the parts it is nearest to."""
    parts, entries, width = books.entries.shape

    def partial(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros((parts * entries, width), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for values, codes, _ in books.assigned(batch):
                at = (codes + np.arange(parts) * entries).ravel()
                np.add.at(sums, at, values.reshape(-1, width))
                counts += np.bincount(at, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"entry": used, "n": counts[used], "sums": list(sums[used])})

    found = rows.select("values", "to_pivots").mapInPandas(partial, "entry bigint, n bigint, sums array<bigint>")
    totals = found.groupBy("entry").agg(F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width)))
    moved = books.entries.reshape(-1, width).copy()
    for entry, n, *sums in totals.collect():  # one row per entry at most
        moved[entry] = [s // n for s in sums]
    return Codebooks(moved.reshape(books.entries.shape), books.pivots)


def vector_codes(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", rounds: int = 4) -> DataFrame:
    """``key, code, error, label_error, codebooks_sha256`` of every vector that can be coded.

    ``code`` holds one byte per part in hexadecimal, ``error`` the squared
    distance between a vector and what its code stands for, in whole units;
    ``label_error`` adds it up over the vectors with the same label, nulls
    together. Codebooks start as the vectors with the smallest keys.

    Vectors that are null or hold null or non-finite components are left out;
    so are empty ones. The others must be of one length that ``PARTS`` divides.
    Rows may repeat: each gets its code. If fewer than ``ENTRIES`` vectors are
    left, the codebooks are as short. Other columns are not read.
    """
    spark = vectors.sparkSession
    folder = f"{checkpoint_dir(spark)}/vector-codes-{uuid.uuid4()}"
    schema = f"key {vectors.schema[key].dataType.simpleString()}, label {vectors.schema[label].dataType.simpleString()}"
    rows = whole_numbers(vectors.where(F.size(vector) > 0), key, vector)
    rows = rows.select(F.col(key).alias("key"), F.col(label).alias("label"), "values")
    first = [r["values"] for r in rows.orderBy(F.asc_nulls_last("key"), "values").limit(ENTRIES).collect()]
    if not first:
        return spark.createDataFrame([], f"{schema}, code string, error bigint, label_error bigint, codebooks_sha256 string").drop("label").withColumnRenamed("key", key)
    if len(first[0]) % PARTS:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {PARTS} equal parts")
    entries = np.array(first).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    books = Codebooks(entries, np.stack([choose_pivots(book) for book in entries]))

    def with_distances(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = _matrix(batch["values"], np.int64, entries[:, 0].size).reshape(len(batch), PARTS, 1, -1)
            apart = np.sqrt(squares(values, books.pivots[None]).astype(float)).astype(np.float32)
            yield batch.assign(to_pivots=list(apart.reshape(len(batch), -1)))

    stored = rows.select("key", "label", F.col("values").cast("array<int>").alias("values"))
    stored.mapInPandas(with_distances, f"{schema}, values array<int>, to_pivots array<float>").write.parquet(f"{folder}/distances")
    rows = spark.read.parquet(f"{folder}/distances")
    for _ in range(rounds):
        books = refined(rows, books)

    def coded(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(books.assigned(batch))
            codes = [bytes(c).hex() for _, codes, _ in found for c in codes.astype(np.uint8)]
            errors = [e for _, _, apart in found for e in apart.sum(axis=1)]
            yield pd.DataFrame({"key": batch["key"], "label": batch["label"], "code": codes, "error": errors})

    rows.mapInPandas(coded, f"{schema}, code string, error bigint").write.parquet(f"{folder}/codes")
    codes = spark.read.parquet(f"{folder}/codes")
    sums = codes.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("key").alias(key), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )
