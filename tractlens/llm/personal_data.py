"""Personal data in text: e-mail addresses, IP addresses, card numbers and phone numbers.

Two layers find spans. Strict patterns give the base spans. High-recall
generators then propose further, overlapping spans that the strict patterns
cannot separate or do not cover, such as a phone number that runs into a card
number, or an address spelled with "[at]". Boosted trees score each proposal
by its format and its surroundings, and proposals at or above a threshold
calibrated for precision are added where they overlap no other span.

The trees are trained on proposals planted into a bounded sample of the
corpus: invented personal data and look-alikes (order numbers, versions,
dates, hashes). No real label is needed.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.llm import boosting

KINDS = ("email", "ip", "card", "phone")

#: Texts from which planted training examples take their surroundings.
CONTEXT_TEXTS = 400
#: Texts with planted values, half of them for training and half for the thresholds.
EXAMPLES = 5000
#: Share of added spans that must be right on the examples kept for calibration.
PRECISION = 0.99

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A match can only begin where a run of digits begins, so the guard changes no result and keeps long runs linear.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

PROPOSALS = (
    ("email", re.compile(r"[\w.%+-]{1,64} ?(?:@|\[at\]|\(at\)) ?[\w-]{1,63}(?: ?(?:\.|\[dot\]|\(dot\)) ?[\w-]{2,63}){1,5}")),
    ("ip", re.compile(r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9])")),
    ("card", re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{6}\1[0-9]{4,5}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])")),
    ("phone", re.compile(r"(?<![0-9+])(?:\([0-9]{2,4}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-]?[0-9]{4}(?![0-9])")),
)
#: Texts without any of these hold nothing to find.
TRIGGER = r"[0-9@]|[\[(]at[\])]"

HINTS = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|host|server|address", re.I),
    "card": re.compile(r"card|visa|amex|master|pay", re.I),
    "phone": re.compile(r"phone|tel|call|fax|mobil|cell", re.I),
}
OTHER_HINT = re.compile(r"order|invoice|isbn|version|serial|\bid\b|no\.|date|release|build|ref", re.I)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def only_digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def base_spans(text: str) -> list[Span]:
    """Strict matches, leftmost and not overlapping within a kind, in the order of ``KINDS`` and then of the text."""
    found: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            found.append(("email", start, m.end()))
        free = m.end() if m else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m.group().split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() <= 37 and 13 <= len(digits := only_digits(m.group())) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(only_digits(m.group())) <= 15:
            found.append(("phone", *m.span()))
    return found


def proposals(text: str) -> Iterator[Span]:
    """Candidate spans of every generator; they may overlap each other and the base spans."""
    for kind, pattern in PROPOSALS:
        for m in pattern.finditer(text):
            yield kind, *m.span()


def features(text: str, span: Span) -> list[float]:
    """Format of a span and of what surrounds it."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 2]
    digits = only_digits(value)
    groups = [len(g) for g in re.findall(r"[0-9]+", value)] or [0]
    separators = {c for c in value if not c.isalnum()}
    tail = re.split(r"\W+", value)[-1]
    return [
        KINDS.index(kind), len(value), len(digits), len(groups), max(groups), min(groups), groups[-1],
        luhn(digits) if digits else 0, value.startswith("+"), "(" in value, len(separators), "@" in value,
        value.count(" "), sum(c.isalpha() for c in value), len(tail), tail.isalpha(), int(digits[:1] or -1),
        max((min(int(g[:9]), 999) for g in re.findall(r"[0-9]+", value)), default=-1),
        before[-1:].isalnum(), before[-1:] in ("", " ", "\n"), before[-1:] in ("-", ".", "/", "_", "=", '"'),
        after[:1].isalnum(), after[:1] in ("", " ", "\n", ",", "."), after[:1] in ("-", "/", "_", '"') or after[1:].isdigit() and after[:1] == ".",
        bool(HINTS[kind].search(before)), bool(OTHER_HINT.search(before)), before[-2:-1].isdigit(),
    ]


def _number(rng: np.random.Generator, digits: int) -> str:
    return "".join(map(str, rng.integers(0, 10, digits)))


def _card(rng: np.random.Generator, valid: bool) -> str:
    sizes = (4, 6, 5) if rng.random() < 0.15 else (4, 4, 4, 4)
    body = str(rng.integers(3, 7)) + _number(rng, sum(sizes) - 2)
    check = next(str(d) for d in range(10) if luhn(body + str(d)))
    digits = body + (check if valid else str((int(check) + rng.integers(1, 10)) % 10))
    joint, cuts = rng.choice(["", "", " ", "-"]), np.cumsum((0, *sizes))
    return joint.join(digits[a:b] for a, b in zip(cuts, cuts[1:]))


def planted(rng: np.random.Generator) -> tuple[str | None, str]:
    """One invented value and its kind, or None for a look-alike that is no personal data."""
    name = "".join(rng.choice(list("abcdefghijklmnoprstuvw"), rng.integers(4, 10)))
    host = "".join(rng.choice(list("abcdeghilmnoprst"), rng.integers(3, 9)))
    a, b, c = (_number(rng, n) for n in (3, 3, 4))
    area = f"{rng.integers(201, 999)}"
    octets = ".".join(str(n) for n in rng.integers(1, 256, 4))
    year = rng.integers(1980, 2040)
    makers = (
        ("email", lambda: f"{name}.{_number(rng, 2)}@{host}.{rng.choice(['com', 'org', 'net', 'example'])}"),
        ("email", lambda: f"{name} [at] {host} [dot] {rng.choice(['com', 'org', 'de'])}"),
        ("email", lambda: f"{name}(at){host}.{rng.choice(['com', 'org', 'fr'])}"),
        ("ip", lambda: octets),
        ("card", lambda: _card(rng, True)),
        ("card", lambda: _card(rng, True)),
        ("phone", lambda: f"+{rng.integers(1, 99)} ({area}) {b}-{c}"),
        ("phone", lambda: f"+{rng.integers(1, 99)} {area} {b} {c}"),
        ("phone", lambda: f"+{rng.integers(1, 99)}{rng.choice([' ', '-', ''])}{area}{b}{c}"),
        ("phone", lambda: f"({area}) {b}-{c}"),
        ("phone", lambda: f"{area}{rng.choice(['-', '.'])}{b}-{c}"),
        (None, lambda: _card(rng, False)),
        (None, lambda: f"order {a}-{b}-{c}"),
        (None, lambda: f"invoice no. {a} {b} {c}"),
        (None, lambda: f"version {rng.integers(0, 20)}.{rng.integers(0, 20)}.{rng.integers(0, 9)}.{rng.integers(0, 9)}"),
        (None, lambda: f"ISBN 978-{rng.integers(0, 9)}-{_number(rng, 2)}-{_number(rng, 6)}-{rng.integers(0, 9)}"),
        (None, lambda: f"{year}-{year + 1} {year + 2}-{year + 3}"),
        (None, lambda: f'"{hashlib.sha1(name.encode()).hexdigest()}"'),
        (None, lambda: f"{_number(rng, 5)}-{_number(rng, 4)}-{_number(rng, 4)}-{_number(rng, 4)}-{_number(rng, 12)}"),
        (None, lambda: f"{name} @ {host} {rng.choice(['. ', ', '])}{name}"),
    )
    kind, make = makers[rng.integers(len(makers))]
    return kind, make()


@dataclass(frozen=True)
class SpanScorer:
    trees: boosting.BoostedTrees
    threshold: tuple[float, ...]  # by kind


def train(contexts: list[str], seed: int = 7) -> SpanScorer:
    """Fit the trees on values planted between words of ``contexts`` and calibrate one threshold per kind.

    A proposal is right if it is exactly a planted value of its kind. Half of
    the planted texts train the trees, the other half set the thresholds.
    Works without any context, as for an empty corpus.
    """
    rng = np.random.default_rng(seed)
    words = np.array([w for text in contexts for w in text.split()[:200]] or ["the"], dtype=object)
    x: list[list[float]] = []
    y: list[bool] = []
    half: list[int] = []
    for i in range(EXAMPLES):
        values = [planted(rng) for _ in range(1 + (rng.random() < 0.3))]
        text, right = " ".join(words[rng.integers(len(words), size=3)]) + " ", set()
        for kind, value in values:
            if rng.random() < 0.15:
                text += {"email": "e-mail ", "ip": "server ", "card": "card ", "phone": "tel. "}.get(kind, "")
            right.add((kind, len(text), len(text) + len(value)))
            text += value + rng.choice([" ", " ", " ", ". ", ", "])
        text += " ".join(words[rng.integers(len(words), size=2)])
        for span in proposals(text):
            x.append(features(text, span))
            y.append(span in right)
            half.append(i % 2)
    rows, labels, part = np.array(x, dtype=float), np.array(y, dtype=float), np.array(half)
    trees = boosting.fit(rows[part == 0], labels[part == 0])
    p = trees.probability(rows[part == 1])
    kind, label = rows[part == 1, 0], labels[part == 1]
    cuts = [boosting.threshold_for_precision(p[kind == k], label[kind == k], PRECISION) for k in range(len(KINDS))]
    return SpanScorer(trees, tuple(max(0.5, c) for c in cuts))


def find_spans(text: str, scorer: SpanScorer) -> tuple[list[Span], list[Span]]:
    """Base spans, and the spans the scorer adds: best first, none overlapping a base span or a better one."""
    base = base_spans(text)
    taken = sorted((start, end) for _, start, end in base)
    starts = np.array([s for s, _ in taken] + [len(text) + 1])
    ends = np.array([e for _, e in taken] + [len(text) + 2])
    highest = np.maximum.accumulate(ends)

    def covered(start: int, end: int) -> bool:
        i = int(np.searchsorted(starts, end)) - 1  # the last base span that begins before this one ends
        return i >= 0 and highest[i] > start

    new = list(dict.fromkeys(s for s in proposals(text) if not covered(s[1], s[2])))
    if not new:
        return base, []
    p = scorer.trees.probability(np.array([features(text, s) for s in new], dtype=float))
    good = sorted((-q, s[1], -s[2], s) for q, s in zip(p, new) if q >= scorer.threshold[KINDS.index(s[0])])
    added: list[Span] = []
    used: set[int] = set()
    for *_, span in good:
        if used.isdisjoint(range(span[1], span[2])):
            used.update(range(span[1], span[2]))
            added.append(span)
    return base, added


def joined(spans: list[Span]) -> str:
    """``kind:start:end`` of each span by kind and start, comma-joined; code points, end exclusive."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def scorer_for(texts: DataFrame, text: str = "text") -> SpanScorer:
    """A scorer whose training contexts come from at most ``CONTEXT_TEXTS`` texts of the corpus."""
    rows = texts.select(F.substring(F.col(text), 1, 2000).alias("t")).where("t is not null").limit(CONTEXT_TEXTS).collect()
    return train([r["t"] for r in rows])


SPANS = "base string, added string, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"


def personal_data(text: Column, scorer: SpanScorer) -> Column:
    """Struct of the base spans, the added spans and the number of base spans of each kind in a text.

    Null and empty texts hold no spans. Whole texts are searched, whatever
    their length; time follows the length of the text.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            base, added = find_spans(value, scorer) if value else ([], [])
            kinds = [s[0] for s in base]
            rows.append((joined(base), joined(added), *(kinds.count(k) for k in KINDS)))
        return pd.DataFrame(rows, columns=["base", "added", "n_email", "n_ip", "n_card", "n_phone"])

    # Most texts hold nothing that could begin a span; they are not sent to Python.
    return spans(F.when(text.rlike(TRIGGER), text))


def all_spans(base: Column, added: Column) -> Column:
    """Base and added spans as one string, by kind as in ``KINDS`` and then by start."""
    spans = F.filter(F.split(F.concat_ws(",", base, added), ","), lambda s: s != "")
    order = F.transform(
        spans,
        lambda s: F.struct(
            F.array_position(F.array(*map(F.lit, KINDS)), F.substring_index(s, ":", 1)).alias("kind"),
            F.split(s, ":")[1].cast("long").alias("start"),
            s.alias("span"),
        ),
    )
    return F.array_join(F.transform(F.array_sort(order), lambda s: s["span"]), ",")
