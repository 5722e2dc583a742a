"""Benchmark items inside documents, also where their numbers, names or units were changed.

Text is reduced to templates: numbers, quantities with a unit and names become
typed placeholders, a name of several words a single one. Every window of five template words of a document is
joined to the windows of the benchmark by hash. A document holds an item if the
matching windows, at one alignment or a few neighbouring ones, cover nearly all of it and its slots are
filled consistently: wherever the item repeats a value, so does the document.

Placeholders alone tell nothing, so windows that hold no other word keep their
values. Items too short for a window are found by their exact words, and those
of one or two words, numbers and names aside, as whole lines only: a bare number
or name stands in many texts that never saw the benchmark.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Words besides placeholders that an item shorter than a window needs to be found inside other text.
TELLING = 3
#: Share of an item's windows that a document must hold.
COVERAGE = 0.8
#: The filter for windows has this many bits, whatever the size of the benchmark.
FILTER_BITS = 22

UNITS = (
    "%|°[CF]?|[kcm]?m|[km]?g|[mk]?l|km/h|mph|miles?|feet|ft|inch(?:es)?|pounds?|lbs?|tons?|hours?|hrs?|minutes?|min|seconds?|sec|"
    "days?|weeks?|months?|years?|dollars?|cents?|euros?|usd|eur|litres?|liters?|met(?:er|re)s?|degrees?|percent"
)
#: Control characters that stand for a number, a quantity with a unit and a name.
NUMBER, QUANTITY, NAME = "\x01", "\x02", "\x03"
# The first character alone decides where a match may begin, which keeps the search fast.
SLOT = re.compile(
    r"[0-9A-ZÀ-ÖØ-Þ](?:(?<=[0-9])(?<![^\W_].)[0-9]*(?:[.,][0-9]+)*(?: ?(?P<unit>" + UNITS + r")(?![^\W_]))?"
    r"|(?<=[A-ZÀ-ÖØ-Þ])(?<![^\W_].)(?:(?=[a-zß-öø-ÿ])|(?<=[a-zà-öø-ÿ,;] .))(?P<name>[^\W_]*(?: [A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ][^\W_]*)*))"
)
#: Words that open sentences and are no names, though they are capitalised there.
OPENERS = frozenset(
    "a after all an and any are as at before both but by can did do does each every find for from given had has have he her his how "
    "if in is it its let many most my no of on one or our she since so some suppose that the their then there these they this those "
    "to was we were what when where which while who whose why will with you your "
    "als am auf aus bei das dem den der des die dies ein eine er es für ihr im ist jede jeder man mit nach sie sind und von wann "
    "warum was wenn wer wie wir wo zu "
    "au aux avec ce ces chaque combien comment dans de des du elle en est et il ils je la le les nous on où par pour quand que quel "
    "quelle qui si sur un une "
    "al con cuando cuál cuántas cuántos cómo del el ella ellos es esta este hay las los para por qué quién se según su un una y".split()
)
#: Words that may have been added to an item or left out of it between two matching parts.
SHIFTS = 3
#: Bytes that end a word, as a translation to spaces; letters beyond ASCII belong to words.
BREAKS = bytes(b if b > 127 or chr(b).isalnum() or 0 < b < 4 else 32 for b in range(256))
BASE = 0x9E3779B97F4A7C15

WINDOWS = "at int, template bigint, slots array<string>"


def template(text: str) -> tuple[bytes, list[str]]:
    """Lower-case words with placeholders between single-byte breaks, and the replaced values in turn."""
    values: list[str] = []

    def placeholder(m: re.Match) -> str:
        if m["name"] is None:
            values.append(m[0].lower())
            return f" {QUANTITY if m['unit'] else NUMBER} "
        opener, _, name = m[0].partition(" ") if m[0].partition(" ")[0].lower() in OPENERS else ("", "", m[0])
        if not name:
            return opener
        values.append(name.lower())
        return f"{opener} {NAME} "

    text = re.sub("[\x01-\x03]", " ", text) if any(c in text for c in (NUMBER, QUANTITY, NAME)) else text
    return SLOT.sub(placeholder, text).lower().encode("utf-8", "replace").translate(BREAKS), values


@lru_cache(maxsize=8)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE ** i`` and its inverse modulo ``2 ** 64`` for every i below ``size``."""
    with np.errstate(over="ignore"):
        return tuple(
            np.cumprod(np.array([1] + [b] * (size - 1), dtype=np.uint64), dtype=np.uint64) for b in (BASE, pow(BASE, -1, 1 << 64))
        )


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit polynomial hash of every word, from running sums over the bytes, and each word's first byte."""
    chars = np.frombuffer(b" " + data + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(chars == 32)) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = powers(1 << max(16, len(chars).bit_length()))
    sums = np.cumsum(chars * up[: len(chars)], dtype=np.uint64)
    hashes = (sums[ends - 1] - sums[starts - 1]) * down[starts]
    return hashes ^ (hashes >> np.uint64(31)), chars[starts]


def window_hashes(keys: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` words."""
    n = max(len(keys) - width + 1, 0)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width if n else 0):
        out = out * np.uint64(BASE) + keys[i : i + n]
        out ^= out >> np.uint64(29)
    return out


def windows(text: str | None, wanted: np.ndarray | None = None, short: Iterable[int] = ()) -> list[tuple[int, int, list[str]]]:
    """(place, hash, replaced values) of each window; only those that the filter ``wanted`` lets through, if given.

    Windows of ``short`` widths follow, by their exact words. A text of such a width is one of them by itself.
    """
    data, values = template(text or "")
    keys, first = word_hashes(data)
    hashes = window_hashes(keys, WINDOW)
    slots = first < 4
    before = np.concatenate([[0], np.cumsum(slots)])
    bare = before[WINDOW:] - before[:-WINDOW] == WINDOW
    if wanted is None and TELLING <= len(keys) - slots.sum() and len(keys) < WINDOW:
        short = [len(keys)]
    if short or bare.any():
        keys[slots] = [zlib.crc32(v.encode("utf-8", "replace")) for v in values]
        hashes[bare] = window_hashes(keys, WINDOW)[bare]
    found = []
    for width in (WINDOW, *short):
        if width != WINDOW:
            hashes = window_hashes(keys, width) ^ np.uint64(width)
        places = range(len(hashes)) if wanted is None else np.flatnonzero(wanted[hashes >> np.uint64(64 - FILTER_BITS)]).tolist()
        signed = hashes.view(np.int64)
        found += [(i, int(signed[i]), values[before[i] : before[i + width]] if width == WINDOW else []) for i in places]
    return found


def template_windows(texts: DataFrame, key: str, text: str, wanted: np.ndarray | None = None, short: Iterable[int] = ()) -> DataFrame:
    """One row per window of each text: ``key`` and the columns of ``WINDOWS``."""
    key_type = texts.schema[key].dataType.simpleString()

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i : i + 500]
                found = [(k, *w) for k, t in zip(part["key"], part["text"]) for w in windows(t, wanted, short)]
                yield pd.DataFrame(found, columns=["key", "at", "template", "slots"])

    source = texts.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key is not null")
    return source.mapInPandas(rows, f"key {key_type}, {WINDOWS}")


def leaked_items(
    docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``key``, ``item`` and ``coverage`` for every benchmark item that a document holds.

    Items with fewer words than a window are found by their exact words; those
    with fewer than ``TELLING`` besides numbers and names only where they are a
    line by themselves. Items without words match nothing.
    Null texts hold nothing, very long ones are searched whole. A repeated row
    counts once.
    """
    sized = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
    items = template_windows(sized, "item", "text").withColumnRenamed("key", "item")
    buckets = items.select(F.shiftrightunsigned("template", 64 - FILTER_BITS).alias("b")).distinct().toPandas()["b"]
    wanted = np.zeros(1 << FILTER_BITS, dtype=bool)
    wanted[buckets.to_numpy(dtype=np.int64)] = True
    sizes = items.groupBy("item").agg(F.countDistinct("at").alias("size"))
    own_slots = items.select("template", "item", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    short = range(TELLING, WINDOW) if not short_items(sized).isEmpty() else ()
    hits = template_windows(docs, key, text, wanted, short).join(own_slots, "template")
    # Each hit counts at its own alignment, and in every run of neighbouring alignments that holds it.
    shift = F.col("at") - F.col("item_at")
    runs = [F.struct((shift - i).alias("from"), F.lit(SHIFTS).alias("more")) for i in range(SHIFTS + 1)]
    aligned = hits.withColumn("shifts", F.explode(F.array(F.struct(shift.alias("from"), F.lit(0).alias("more")), *runs)))
    covered = aligned.groupBy("key", "item", "shifts").agg(
        F.size(F.collect_set("item_at")).alias("n"),
        F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))).alias("pairs"),
    )
    consistent = F.size(F.array_distinct("pairs.item_slots")) == F.size("pairs")
    best = covered.where(consistent).groupBy("key", "item").agg(F.max("n").alias("n")).join(sizes, "item")
    found = best.select("key", "item", (F.col("n") / F.col("size")).alias("coverage")).where(F.col("coverage") >= COVERAGE)
    if short:
        found = found.union(items_as_lines(docs, short_items(sized), key, text)).distinct()
    return found.select(F.col("key").alias(key), F.col("item").alias(item), "coverage")


def plain_words(text: str) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def short_items(items: DataFrame) -> DataFrame:
    """``item`` and ``line``, its words, of the items with fewer words than a window."""
    lines = items.select("item", plain_words("text").alias("line"))
    return lines.where((F.col("line") != "") & (F.size(F.split("line", " ")) < WINDOW))


def items_as_lines(docs: DataFrame, short: DataFrame, key: str, text: str) -> DataFrame:
    """``key, item, coverage`` where a line has the words of a short item and no others."""
    lines = docs.select(F.col(key).alias("key"), F.explode(F.split(text, "\n")).alias("line")).where("key is not null")
    return lines.select("key", plain_words("line").alias("line")).join(short, "line").select("key", "item", F.lit(1.0).alias("coverage"))
