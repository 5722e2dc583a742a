"""Near-duplicate texts by SimHash, compared at the anchor points of a covering code.

Two fingerprints that differ in at most three of 64 bits differ in at most one
bit in their upper or in their lower half. In each half the codewords of the
Hamming code of length 31 serve as anchors: every pattern lies within one bit
of exactly one of them. A fingerprint is sent to its own anchor and to every
anchor within two bits, so two halves that differ in one bit always meet, and
fingerprints are only compared where they meet. No pair is missed, and with
2**26 anchors in each half unrelated fingerprints hardly ever meet.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tractlens.llm.components import components
from tractlens.session import materialize

SEED = 42


def simhash(text: str | None, words: int) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space. A shorter text is
    one shingle; a text without words has fingerprint 0. A bit is set if more
    than half of the shingle hashes have it.
    """
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    digest, form = xxhash.xxh64_digest, b" ".join([b"%b"] * width)
    hashes = b"".join([digest(form % t, SEED) for t in zip(*(tokens[i:] for i in range(width)))])
    counts = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes) // 8).tobytes(), "big", signed=True)


def fingerprint(text: Column, words: int = 3) -> Column:
    @F.pandas_udf(LongType())
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return prints(text)


#: For each of the five check bits, the places of the Hamming code that it covers.
CHECKS = [sum(1 << (place - 1) for place in range(1, 32) if place >> bit & 1) for bit in range(5)]
#: Value of each place; place 0 changes nothing.
PLACES = [0, *(1 << i for i in range(31))]


def anchored(prints: DataFrame, fp: str) -> DataFrame:
    """One row per fingerprint and half: the half's number, its 31 coded bits and the place of their error (0: none)."""
    halves = F.array(
        *(
            F.struct(F.lit(i).alias("half"), F.shiftrightunsigned(fp, 32 * i).bitwiseAND(0x7FFFFFFF).alias("bits"))
            for i in range(2)
        )
    )
    rows = prints.select("*", F.explode(halves).alias("h")).select("*", "h.half", "h.bits").drop("h")
    error = sum((F.bit_count(F.col("bits").bitwiseAND(mask)) % 2) * (1 << bit) for bit, mask in enumerate(CHECKS))
    return rows.withColumn("error", error.cast("int"))


def near_pairs(prints: DataFrame, fp: str, key: str, distance: int = 3) -> DataFrame:
    """Pairs of keys ``(a, b)`` whose fingerprints differ in 1 to ``distance`` bits (at most 3).

    ``prints`` holds each fingerprint once. A pair may come twice.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the anchors cover distances of up to 3 bits")
    rows = anchored(prints.select(F.col(key).alias("k"), F.col(fp).alias("f")), "f")
    places = F.array(*map(F.lit, PLACES)).cast("array<bigint>")
    own = F.col("bits").bitwiseXOR(F.element_at(places, F.col("error") + 1))
    # Two flips lead to a codeword if their places, as numbers, cancel the error; place 0 is no flip.
    first = F.filter(
        F.sequence(F.lit(0), F.lit(31)),
        lambda i: (i < i.bitwiseXOR(F.col("error"))) | ((F.col("error") == 0) & (i == 0)),
    )
    near = F.transform(
        first,
        lambda i: F.col("bits")
        .bitwiseXOR(F.element_at(places, i + 1))
        .bitwiseXOR(F.element_at(places, i.bitwiseXOR(F.col("error")) + 1)),
    )
    at = rows.select(F.col("k").alias("a"), F.col("f").alias("fa"), "half", own.alias("anchor"))
    around = rows.select(F.col("k").alias("b"), F.col("f").alias("fb"), "half", F.explode(near).alias("anchor"))
    apart = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb")))
    return at.join(around, ["half", "anchor"]).where((F.col("a") < F.col("b")) & (apart <= distance)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (signed long) and ``component``: the smallest key reachable over links, for every row.

    Texts are linked if their fingerprints differ in at most ``distance`` bits.
    Equal fingerprints are compared once, through their smallest key. Null and
    blank texts have fingerprint 0 and are linked like any other.
    """
    prints = materialize(docs.select(F.col(key).alias("k"), fingerprint(F.col(text), words).alias("f")))
    classes = prints.groupBy("f").agg(F.min("k").alias("k"))
    found = components(near_pairs(classes, "f", "k", distance))
    labels = classes.join(found.withColumnRenamed("node", "k"), "k", "left").select(
        "f", F.coalesce("component", "k").alias("component")
    )
    return prints.join(labels, "f").select(F.col("k").alias(key), F.col("f").alias("fingerprint"), "component")
