"""Training sequences of fixed length, filled with documents that resemble each other.

Every document gets a vector by random projection of its token counts. A
Hilbert curve through the space of these vectors gives one sort key that keeps
neighbours near, so a range sort by it lines similar documents up. The tokens
are then laid along that line without gaps and cut at every multiple of the
sequence length: only the very last sequence needs padding.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractlens.session import checkpoint_dir

DIMENSIONS, BITS = 3, 10
#: Chunks of text whose ids a task remembers; beyond this number it keeps only those of the texts at hand.
REMEMBERED = 500_000
PLAIN = re.compile(r"[a-zß-öø-ÿ]+")
#: A stop or comma that is one token with the mark before it.
JOINED_MARKS = re.compile(r"[^a-z0-9ß-öø-ÿ ][.,] ")


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


class Encoder:
    """Ids of whole texts, equal to the tokenizer's own and several times faster on prose.

    The tokenizer splits at white space before anything else, so the ids of a
    text are those of its space-separated chunks in turn, and chunks repeat.
    New chunks that are plain words are encoded many at a time; all others go
    to the tokenizer one by one.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if size <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {"": b""}
        probe = self._ids(["one", "two", "One two", "one.", "."])
        suffix = [t.endswith("</w>") for t, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])]
        self.ends = np.array(suffix, dtype=bool)
        # Words may only be encoded together where the last token of each word, and no other, is marked as an end.
        self.together = (
            probe[0] + probe[1] == probe[2] and probe[0] + probe[4] == probe[3] and bool(self.ends[probe[0][-1]])
        )

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pack(self, ids: list[int] | np.ndarray) -> bytes:
        return np.asarray(ids, dtype=self.dtype).tobytes()

    def _learn_words(self, words: list[str]) -> None:
        for i in range(0, len(words), 256):
            part = words[i : i + 256]
            ids = np.array(self._ids([" ".join(part)])[0])
            cuts = ((np.flatnonzero(self.ends[ids]) + 1) * self.dtype.itemsize).tolist()
            if len(cuts) != len(part):  # a word that the tokenizer splits further
                self.known.update((w, self._pack(x)) for w, x in zip(part, self._ids(part)))
            else:
                packed = self._pack(ids)
                self.known.update((w, packed[a:b]) for w, a, b in zip(part, [0, *cuts], cuts))

    def _learn(self, chunks: set[str]) -> None:
        words = sorted(c for c in chunks if PLAIN.fullmatch(c)) if self.together else []
        self._learn_words(words)
        rest = sorted(chunks.difference(words))
        self.known.update((c, self._pack(x)) for c, x in zip(rest, self._ids(rest)))

    def _chunks(self, text: str) -> list[str]:
        """Space-separated chunks whose ids in turn are those of the text.

        Texts in Latin letters are lower-cased first, as the tokenizer does,
        and stops and commas are set apart from the words before them.
        """
        if self.together and "<|" not in text and (text.isascii() or _is_latin(text)):
            text = text.lower().replace("\n", " ") + " "
            if not JOINED_MARKS.search(text):
                text = text.replace(". ", " . ").replace(", ", " , ")
            return text.split(" ")
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self._chunks(t) for t in texts]
        chunks = set().union(*split)
        new = chunks.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {c: self.known[c] for c in chunks - new} | {"": b""}
        if new:
            self._learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, chunks)), dtype=self.dtype) for chunks in split]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point on the Hilbert curve; ``points`` holds integers below ``2 ** bits``, one row per point.

    Skilling's transform (2004): undo the curve's rotations from the highest
    bit down, Gray-code the result and interleave the bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] = np.where(high, x[0] ^ p, x[0] ^ swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        turn = np.where(x[-1] & q, turn ^ (q - 1), turn)
        q >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def projection(size: int) -> np.ndarray:
    """A fixed random direction for every token id."""
    return np.random.default_rng(5).normal(size=(size, DIMENSIONS)).astype(np.float32)


def curve_keys(vectors: np.ndarray) -> np.ndarray:
    """Hilbert keys of document vectors; directions are spread evenly over the grid by their rank under a normal law."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    grid = ((unit + 1) / 2 * ((1 << BITS) - 1)).round().astype(np.int64)
    return hilbert_key(grid, BITS)


def tokenized(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int) -> DataFrame:
    """``row``, ``key``, ``ids`` (packed), ``n`` and ``curve`` for every document, each with ``end_id`` at its end."""

    @F.pandas_udf("ids binary, n bigint, curve bigint")
    def encoded(texts: pd.Series) -> pd.DataFrame:
        enc = encoder(tokenizer)
        directions = projection(len(enc.ends))
        texts = [t or "" for t in texts]
        ids = [np.append(x, enc.dtype.type(end_id)) for i in range(0, len(texts), 500) for x in enc.encode(texts[i : i + 500])]
        vectors = np.array([directions[x].mean(axis=0) for x in ids]).reshape(-1, DIMENSIONS)
        return pd.DataFrame({"ids": [x.tobytes() for x in ids], "n": [len(x) for x in ids], "curve": curve_keys(vectors)})

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), encoded(F.col(text)).alias("e"))
    return rows.select("row", "key", "e.*")


def line_up(rows: DataFrame) -> DataFrame:
    """``row`` and ``at``: where each document starts when all are laid end to end in the order of the curve.

    Documents are range-sorted; a running sum within each range and one total
    per range give the places, so no task sees more than its range.
    """
    order = ["curve", "row"]
    ranges = rows.select("row", "n", "curve").repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    path = f"{checkpoint_dir(rows.sparkSession)}/order-{uuid.uuid4()}"
    ranges.write.parquet(path)  # ranges depend on a sample, so they are fixed before they are read twice
    ranges = rows.sparkSession.read.parquet(path)
    totals = ranges.groupBy("range").agg(F.sum("n").alias("total"))  # one row per partition
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("range", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.withColumn("ahead", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return placed.join(F.broadcast(bases), "range").select("row", (F.col("base") + F.col("ahead")).alias("at"))


PIECES = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def pack(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 1
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    ``start`` counts the document's ids before the piece, ``offset`` its place
    in sequence ``sequence_id``; ``ids_crc32`` is the checksum of its ids as
    little-endian 32-bit numbers. A null text is an empty one and consists of
    ``end_id`` alone. Repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4()}"
    tokenized(docs, key, text, tokenizer, end_id).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    key_type = docs.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, packed, n, at in zip(batch["key"], batch["ids"], batch["n"], batch["at"]):
                ids = np.frombuffer(packed, dtype=f"<u{len(packed) // n}").astype("<u4")
                cuts = [0, *range(length - at % length, n, length), n]
                out += [
                    (name, a, b - a, zlib.crc32(ids[a:b].tobytes()), n, (at + a) // length, (at + a) % length)
                    for a, b in zip(cuts, cuts[1:])
                ]
            yield pd.DataFrame(out, columns=["key", *(c.split()[0] for c in PIECES.split(", "))])

    placed = rows.join(line_up(rows), "row").select("key", "ids", "n", "at")
    return placed.mapInPandas(pieces, f"key {key_type}, {PIECES}").withColumnRenamed("key", key)
