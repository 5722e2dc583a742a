"""Text quality from weak labels: no text needs a label by hand.

Simple labellers vote on each text: sound, poor, or no opinion. Expectation
maximisation over how often each pattern of votes occurs in the whole corpus
estimates how often every labeller is right and, from that, how likely a text
with a given pattern is sound. These posteriors are the training labels of a
linear scorer over hashed features, which then scores every text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Texts the linear scorer is trained on, at most.
TRAINING_TEXTS = 2400
#: Size of the hashed feature space.
BUCKETS = 1 << 12

#: Texts are kept from this score on.
KEEP_FROM = 0.5

SOUND, POOR, ABSTAIN = "1", "0", "-"

#: (name, statistic, poor from here, sound up to here, odds); between the two a labeller has no opinion.
#: It objects at least ``odds`` times as often to poor texts as to sound ones.
LABELLERS = (
    ("symbols", "symbols", 0.06, 0.03, 10),
    ("symbol words", "symbol_words", 0.25, 0.08, 10),
    ("capitals", "capitals", 0.45, 0.12, 10),
    ("repeated words", "repeated", 0.75, 0.60, 10),
    ("repeated neighbours", "stutter", 0.20, 0.05, 10),
    ("marks at word ends", "shouting", 0.15, 0.05, 10),
    ("unfinished words", "lone_marks", 0.12, 0.04, 10),
    ("insults", "insults", 1.0, 0.0, 10_000),
)

#: Common insults in English, German, French and Spanish. One alone may be a quotation; two in a short text are abuse.
INSULTS = (
    "arsehole asshole bastard bitch clown coward creep cretin degenerate disgusting dumb dumbass filth freak fool garbage idiot "
    "idiotic idiots ignorant imbecile jerk liar loser losers lowlife maggot moron moronic morons parasite pathetic pig scum "
    "scumbag stupid trash ugly useless vermin worthless "
    "abschaum arschloch dreckig dummkopf ekelhaft erbärmlich hässlich idioten trottel versager vollidiot wertlos widerlich "
    "connard crétin débile dégoûtant imbécile minable ordure pathétique raclure salaud stupide "
    "asqueroso basura cabrón escoria estúpido gilipollas idiota imbécil inútil patético perdedor"
).split()
_INSULT_OF = {form + mark: w for w in INSULTS for form in (w, w.capitalize(), w.upper()) for mark in ("", ",", ".", "!", "?", ";", ":")}

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#$%&*+/<=>@\\^_`{|}~!")] = True
CAPITALS = np.zeros(256, dtype=bool)
CAPITALS[65:91] = True
LETTERS = np.zeros(256, dtype=bool)
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True


def statistics(text: str) -> dict[str, float]:
    """Shares that the labellers look at. All are 0 for a text without words."""
    words = text.split()
    n = max(len(words), 1)
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    letters = max(int(counts[LETTERS].sum()), 1)
    ends = Counter(w[-1] for w in words)
    distinct = set(words)
    insults = {_INSULT_OF[w] for w in _INSULT_OF.keys() & distinct}
    ends_in_symbol = sum(c for k, c in ends.items() if k in "#$%&*+=|~^<>")
    return {
        "symbols": float(counts[SYMBOLS].sum()) / max(len(data), 1),
        "symbol_words": (ends_in_symbol + ends["!"]) / n,
        "capitals": float(counts[CAPITALS].sum()) / letters,
        # Long texts repeat common words, so distinct words are held against a root of the length.
        "repeated": max(0.0, 1 - len(distinct) / n ** 0.85) if len(words) > 20 else 0.0,
        "stutter": sum(map(str.__eq__, words, words[1:])) / n,
        "shouting": ends["!"] / n,
        "lone_marks": sum(len(w) == 1 and not w.isalnum() for w in words) / n,
        "insults": len(insults) / max(2, n / 500),
    }


def votes(stats: dict[str, float]) -> str:
    """One character per labeller."""
    return "".join(
        POOR if stats[key] >= poor else SOUND if stats[key] <= sound else ABSTAIN for _, key, poor, sound, _ in LABELLERS
    )


@dataclass(frozen=True)
class VoteModel:
    """``right[c, k, v]``: how often labeller k casts vote v (poor, sound) on texts of class c (poor, sound), if it votes."""

    sound: float
    right: np.ndarray

    def posterior(self, patterns: list[str]) -> np.ndarray:
        """Probability that a text with these votes is sound."""
        log = np.tile(np.log([1 - self.sound, self.sound]), (len(patterns), 1))
        for i, pattern in enumerate(patterns):
            for k, vote in enumerate(pattern):
                if vote != ABSTAIN:
                    log[i] += np.log(self.right[:, k, int(vote)])
        return 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))


def estimate(counts: dict[str, int], rounds: int = 100) -> VoteModel:
    """Expectation maximisation over the number of texts with each vote pattern.

    It starts from the view that a text is sound unless labellers object: one
    objection leaves doubt, two settle it. However rare a fault is, an objection
    never speaks for a text, because labellers keep their least odds. Patterns, not texts, are the rows,
    so the work does not grow with the corpus.
    """
    patterns = sorted(counts)
    weight = np.array([counts[p] for p in patterns], dtype=float)
    cast = np.array([[[v == POOR, v == SOUND] for v in p] for p in patterns], dtype=float).reshape(len(patterns), 2 * len(LABELLERS))
    odds = np.array([labeller[-1] for labeller in LABELLERS], dtype=float)
    good = np.array([(1.0, 0.3)[p.count(POOR)] if p.count(POOR) < 2 else 0.0 for p in patterns])
    for _ in range(rounds):
        sums = np.stack([((1 - good) * weight) @ cast, (good * weight) @ cast]).reshape(2, len(LABELLERS), 2) + 0.01
        share = (good @ weight + 1) / (weight.sum() + 2)
        right = sums / sums.sum(axis=2, keepdims=True)
        right[1, :, 0] = np.minimum(right[1, :, 0], right[0, :, 0] / odds)
        right[1, :, 1] = 1 - right[1, :, 0]
        model = VoteModel(float(np.clip(share, 0.01, 0.99)), right)
        good = model.posterior(patterns)
    return model


def hashed(text: str, stats: dict[str, float]) -> np.ndarray:
    """Hashed features: relative counts of byte trigrams, and each statistic's tenth-step as a word of its own."""
    s = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    out = np.zeros(BUCKETS, dtype=np.float32)
    for i in range(0, max(len(s) - 2, 0), 1 << 16):
        part = s[i : i + (1 << 16) + 2].astype(np.uint32)
        out += np.bincount((part[:-2] * 40503 + part[1:-1] * 2531 + part[2:] * 79) & (BUCKETS - 1), minlength=BUCKETS)
    out *= 8 / max(len(s), 1)
    for key, value in stats.items():
        out[zlib.crc32(f"{key}:{int(min(value, 1.0) * 10)}".encode()) & (BUCKETS - 1)] += 1
    return out


@dataclass(frozen=True)
class Scorer:
    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability that the text is sound; 0 for a text without words."""
        if not text or text.isspace():
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(hashed(text, statistics(text)) @ self.weights + self.bias, -500, 500))))


def train(texts: list[str], labels: np.ndarray, steps: int = 120, rate: float = 4.0, l2: float = 1e-4) -> Scorer:
    """Logistic regression on soft labels; both classes weigh the same, whatever their share."""
    if not texts:
        return Scorer(np.zeros(BUCKETS), 4.0)
    x = np.stack([hashed(t, statistics(t)) for t in texts])
    labels = np.asarray(labels, dtype=float)
    weight = np.where(labels >= 0.5, 0.5 / max((labels >= 0.5).sum(), 1), 0.5 / max((labels < 0.5).sum(), 1))
    w, b = np.zeros(BUCKETS, dtype=np.float32), 0.0
    for _ in range(steps):
        error = weight * (1 / (1 + np.exp(-(x @ w + b))) - labels)
        w -= (rate * (error @ x + l2 * w)).astype(np.float32)
        b -= rate * error.sum()
    return Scorer(w, float(b))


@F.pandas_udf(StringType())
def vote_pattern(texts: pd.Series) -> pd.Series:
    """The labellers' votes on each text; null for a text without words."""
    return pd.Series([votes(statistics(t)) if t and not t.isspace() else None for t in texts], dtype=object)


def scorer_for(texts: DataFrame, text: str = "text") -> Scorer:
    """Estimate the labellers on every text, then train on at most ``TRAINING_TEXTS`` of them, half of each kind if possible."""
    voted = texts.select(vote_pattern(F.col(text)).alias("votes"))
    rows = voted.where("votes is not null").groupBy("votes").count().collect()  # at most 3 ** labellers rows
    counts = {r["votes"]: r["count"] for r in rows}
    model = estimate(counts)
    posterior = dict(zip(counts, model.posterior(list(counts))))
    poor = sum(c for p, c in counts.items() if posterior[p] < 0.5)
    sample = []
    for wanted, size in ((True, sum(counts.values()) - poor), (False, poor)):
        patterns = [p for p in counts if (posterior[p] >= 0.5) == wanted]
        if patterns:
            share = min(1.0, TRAINING_TEXTS / 2 / size)
            near = texts.where(F.abs(F.xxhash64(text) % 1_000_000) < int(1.5 * share * 1_000_000) + 1) if share < 0.5 else texts
            sample += (
                near.select(F.col(text).alias("t"), vote_pattern(F.col(text)).alias("v"))
                .where(F.col("v").isin(patterns))
                .limit(TRAINING_TEXTS // 2)
                .collect()
            )
    return train([r["t"] for r in sample], np.array([posterior[r["v"]] for r in sample]))


def quality(text: Column, scorer: Scorer) -> Column:
    """Probability that each text is sound. Null, empty and blank texts score 0."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([scorer.score(t) if t is not None else 0.0 for t in texts], dtype=float)

    return scores(text)
