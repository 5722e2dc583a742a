"""Language of a text by prediction by partial matching (PPM) over bytes.

For every language a tree of byte contexts up to three bytes deep counts which
byte follows. The cost of a byte in a language is its code length: that of the
longest context in which it was seen, plus one escape for every longer context
in which it was not. The counts are frozen after training, so the cost of a
byte depends on at most four bytes, and whole texts are scored by table lookup.
The language with the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Texts per language that the context trees learn from.
TEXTS_PER_LANGUAGE = 400
BLOCK = 1 << 16
#: What stands before a text: line ends, as before any line.
START = np.full(3, 10, dtype=np.uint8)


@dataclass(frozen=True)
class ContextTrees:
    """``cost[row_of[context] * symbols + next]`` holds the code length in bits of a byte, one column per language.

    Bytes never seen in training are alike to the trees and share symbol 0.
    """

    languages: tuple[str, ...]
    symbol_of: bytes
    symbols: int
    row_of: np.ndarray
    cost: np.ndarray


def train(texts: dict[str, list[str]]) -> ContextTrees:
    """Context trees of each language; escapes follow method C (one count per distinct successor)."""
    languages = tuple(sorted(texts))
    data = [np.frombuffer("\n".join(texts[lang]).encode(), dtype=np.uint8) for lang in languages]
    seen = np.unique(np.concatenate([START, *data]))
    table = np.zeros(256, dtype=np.uint8)
    table[seen] = np.arange(1, len(seen) + 1)
    a = len(seen) + 1
    coded = [table[np.concatenate([START, d])].astype(np.int64) for d in data]
    thirds = [(s[:-3] * a + s[1:-2]) * a + s[2:-1] for s in coded]
    contexts = np.unique(np.concatenate(thirds)) if data else np.empty(0, dtype=np.int64)
    # Rows 0 .. a*a-1 are the two-byte contexts, which stand in for every three-byte context that was never seen.
    row_of = np.tile(np.arange(a * a, dtype=np.int32), a)
    row_of[contexts] = a * a + np.arange(len(contexts), dtype=np.int32)
    cost = np.empty(((a * a + len(contexts)) * a, len(languages)), dtype=np.float16)

    def refine(shorter: np.ndarray, context: np.ndarray, follow: np.ndarray, size: int) -> np.ndarray:
        """Costs in ``size`` contexts, given each one's costs in its shorter context."""
        count = np.bincount(context * a + follow, minlength=size * a).reshape(size, a)
        total, kinds = count.sum(axis=1, keepdims=True), (count > 0).sum(axis=1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            hit = np.log2((total + kinds) / count)
            escape = np.where(total > 0, np.log2((total + kinds) / np.maximum(kinds, 1)), 0.0)
        return np.where(count > 0, hit, shorter + escape)

    for k, s in enumerate(coded):
        follow = s[3:]
        zero = refine(np.full((1, a), 8.0), np.zeros(len(follow), dtype=np.int64), follow, 1)
        one = refine(np.repeat(zero, a, axis=0), s[2:-1], follow, a)
        two = refine(np.tile(one, (a, 1)), s[1:-2] * a + s[2:-1], follow, a * a)
        three = refine(two[contexts % (a * a)], np.searchsorted(contexts, thirds[k]), follow, len(contexts))
        cost[:, k] = np.concatenate([two, three]).ravel()
    return ContextTrees(languages, table.tobytes(), a, row_of, cost)


def code_lengths(text: str, trees: ContextTrees) -> np.ndarray:
    """Bits that each language's trees need for the whole text."""
    s = np.frombuffer((START.tobytes() + text.encode("utf-8", "replace")).translate(trees.symbol_of), dtype=np.uint8)
    total, a = np.zeros(len(trees.languages)), trees.symbols
    for i in range(0, len(s) - 3, BLOCK):
        part = s[i : i + BLOCK + 3].astype(np.int32)
        at = trees.row_of[(part[:-3] * a + part[1:-2]) * a + part[2:-1]] * a + part[3:]
        total += trees.cost.take(at, axis=0).sum(axis=0, dtype=np.float64)
    return total


def predict(text: str, trees: ContextTrees) -> tuple[str, float]:
    """The language with the shortest code and its posterior probability under equal priors; ties go to the first name."""
    bits = code_lengths(text, trees)
    best = int(bits.argmin())
    return trees.languages[best], float(1 / np.exp2(bits[best] - bits).sum())


def trees_for(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> ContextTrees:
    """Trees from at most ``TEXTS_PER_LANGUAGE`` texts of each language, chosen by a hash of their key."""
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("h", "k"))
    keys = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(lang).alias("lang"), F.xxhash64(key).alias("h"), F.col(key).alias("k")
    )
    chosen = keys.withColumn("rank", rank).where(F.col("rank") <= TEXTS_PER_LANGUAGE).select("k").distinct()
    rows = (
        labelled.select(F.col(key).alias("k"), F.col(text).alias("text"), F.col(lang).alias("lang"))
        .join(F.broadcast(chosen), "k", "left_semi")
        .where("text is not null and lang is not null")
        .select("text", "lang")
        .collect()
    )
    texts: dict[str, list[str]] = {}
    for r in rows:
        texts.setdefault(r["lang"], []).append(r["text"])
    return train(texts)


def language(spark: SparkSession, text: Column, trees: ContextTrees) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is every
    text where no language was learned.
    """
    if not trees.languages:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(trees)  # its size follows the training sample, not the corpus

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        rows = [predict(t, shared.value) if t is not None else ("und", 0.0) for t in texts]
        return pd.DataFrame(rows, columns=["lang", "score"])

    return predicted(F.when(text.rlike(r"\p{L}"), text))
