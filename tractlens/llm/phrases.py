"""Collocations: phrases whose words stand together far more often than apart.

Phrases are counted in counting quotient filters. A phrase is the packed ids
of its words. An invertible permutation spreads these evenly; the leading bits
(the quotient) say where a counter lies, the others (the remainder) are stored
in full, so that no two phrases ever share a counter. Each chunk of text gives
sorted filters, one per range of quotients, and these are merged by range.

Nothing that grows with the corpus is sent to every task. Chunks code their
words by a dictionary of their own, which a join translates into common ids.
Longer phrases are counted only where both shorter ones inside are frequent,
which a bitmap of fixed size tells; a wrong yes costs time and changes nothing.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count as counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tractlens.session import checkpoint_dir

#: Words in a phrase at most.
LONGEST = 4
#: Words that a chunk holds before it is written, and counters that one range of quotients holds on average.
CHUNK, RANGE = 1_000_000, 1_500_000
#: Bits by which one merge step can split the quotients, and bits that a filter addresses within its range.
STEP_BITS, SLOT_BITS = 10, 12
#: Bits of the bitmap of frequent phrases, as a power of two: 16 MB.
BITMAP_BITS = 27
#: Parts of a language that are ranked by themselves before their best phrases are ranked together.
SHARES = 64
#: Vocabulary ids are dealt out in so many independent series.
SERIES = 4096
#: Between pieces of text. No UTF-8 text holds this byte.
BREAK = b"\xff"

_LOWER = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 10
)
_CODED = pa.schema(
    [("chunk", pa.int64()), ("lang", pa.string()), ("codes", pa.binary()), ("words", pa.list_(pa.string())), ("counts", pa.list_(pa.int64()))]
)
_CODED_DDL = "chunk bigint, lang string, codes binary, words array<string>, counts array<bigint>"
_FILTER_DDL = "range bigint, filter binary"


def tokens(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text, with ``BREAK`` where a phrase cannot go on."""
    return text.translate(_LOWER).replace(BREAK, b" " + BREAK + b" ").split(b" ")


def code_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as chunks of word codes per language, each with its own dictionary. Code 0 is a break."""
    held: dict[str, list] = {}
    written = counter()

    def flush(lang: str) -> pa.RecordBatch:
        codes_of, parts, _ = held.pop(lang)
        codes = np.concatenate(parts)
        words = [w.decode("utf-8", "replace") for w in codes_of][2:]
        counts = np.bincount(codes, minlength=len(codes_of))
        chunk = TaskContext.get().partitionId() << 32 | next(written)
        row = [[chunk], [lang], [codes.tobytes()], [words], [counts[2:]]]
        return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, _CODED)], schema=_CODED)

    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        for lang, text in zip(batch.column("lang").to_pylist(), texts):
            if lang not in held:
                codes_of: defaultdict = defaultdict(counter().__next__)
                codes_of[BREAK], codes_of[b""]  # codes 0 and 1
                held[lang] = [codes_of, [], 0]
            chunk = held[lang]
            found = tokens(text)
            codes = np.fromiter(map(chunk[0].__getitem__, found), np.int32, len(found))
            chunk[1].append(np.append(codes[codes != 1], np.int32(0)))
            chunk[2] += len(found)
            if chunk[2] >= CHUNK:
                yield flush(lang)
    for lang in list(held):
        yield flush(lang)


def vocabulary(occurrences: DataFrame, least: int) -> DataFrame:
    """``lang, word, f, id`` of the words that occur ``least`` times. Ids are dense but for a small share, and start at 1."""
    words = occurrences.groupBy("lang", "word").agg(F.sum("n").alias("f")).where(F.col("f") >= least)
    words = words.withColumn("series", F.pmod(F.xxhash64("lang", "word"), F.lit(SERIES)))
    place = F.row_number().over(Window.partitionBy("series").orderBy("lang", "word"))
    return words.select("lang", "word", "f", ((place - 1) * SERIES + F.col("series") + 1).cast("long").alias("id"))


def with_common_ids(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with the ids of frequent words; 0 stands for everything that ends a phrase."""
    for batch in rows:
        for codes, known, ids in zip(*(batch.column(c) for c in ("codes", "known", "ids"))):
            codes = np.frombuffer(codes.as_py(), np.int32)
            table = np.zeros(codes.max(initial=0) + 1, np.uint32)
            table[known.values.to_numpy()] = ids.values.to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([table[codes].tobytes()], pa.binary())], ["ids"])


def mixed(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def widths(words: int, bits: int) -> tuple[int, int]:
    """Bits of the two halves of a packed phrase."""
    return (words + 1) // 2 * bits, words // 2 * bits


def permuted(words: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a phrase's words, ``bits`` each, packed into two halves and stirred; :func:`restored` undoes it."""
    first = (len(words) + 1) // 2
    left, right = (
        sum((w << np.uint64(i * bits) for i, w in enumerate(half[1:], 1)), half[0]) for half in (words[:first], words[first:])
    )
    wide = [np.uint64((1 << w) - 1) for w in widths(len(words), bits)]
    right = right ^ mixed(left) & wide[1]
    left = left ^ mixed(right) & wide[0]
    return left, right ^ mixed(left) & wide[1]


def restored(left: np.ndarray, right: np.ndarray, words: int, bits: int) -> list[np.ndarray]:
    wide = [np.uint64((1 << w) - 1) for w in widths(words, bits)]
    right = right ^ mixed(left) & wide[1]
    left = left ^ mixed(right) & wide[0]
    right = right ^ mixed(left) & wide[1]
    one = np.uint64((1 << bits) - 1)
    first = (words + 1) // 2
    return [(left if i < first else right) >> np.uint64(i % first * bits) & one for i in range(words)]


def merged(left: np.ndarray, right: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counters in the order of their keys, those of equal keys added up."""
    if not len(left):
        return left, right, n
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
    return left[starts], right[starts], np.add.reduceat(n[order], starts)


def filters(left, right, n, width: tuple[int, int], range_bits: int) -> Iterator[tuple[int, bytes]]:
    """Sorted counters as one filter per range of quotients: counters per slot, remainders, counts."""
    slot_bits = min(SLOT_BITS, width[0] - range_bits)
    rest = width[0] - range_bits - slot_bits
    slots = (left >> np.uint64(rest)).astype(np.int64)
    ranges, starts = np.unique(slots >> slot_bits, return_index=True)
    sizes = [-(-w // 8) for w in (rest, width[1])]
    low = left & np.uint64((1 << rest) - 1)
    for i, start, end in zip(ranges, starts, np.append(starts[1:], len(slots))):
        at = slice(start, end)
        held = np.bincount(slots[at] - (i << slot_bits), minlength=1 << slot_bits).astype(np.uint32)
        parts = [v[at].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :s].tobytes() for v, s in zip((low, right), sizes)]
        yield int(i), b"".join([held.tobytes(), *parts, n[at].astype("<i8").tobytes()])


def counters(part: int, data: bytes, width: tuple[int, int], range_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`filters` stored."""
    slot_bits = min(SLOT_BITS, width[0] - range_bits)
    rest = width[0] - range_bits - slot_bits
    held = np.frombuffer(data, np.uint32, 1 << slot_bits)
    total, at, out = int(held.sum()), held.nbytes, []
    for size in (-(-w // 8) for w in (rest, width[1])):
        wide = np.zeros((total, 8), np.uint8)
        wide[:, :size] = np.frombuffer(data, np.uint8, total * size, at).reshape(total, size)
        out.append(wide.view("<u8").ravel())
        at += total * size
    slots = np.repeat(np.arange(1 << slot_bits, dtype=np.uint64), held) + np.uint64(part << slot_bits)
    return slots << np.uint64(rest) | out[0], out[1], np.frombuffer(data, "<i8", total, at)


def bit_of(words: list[np.ndarray]) -> np.ndarray:
    """The phrase's place in the bitmap of frequent phrases."""
    h = words[0]
    for w in words[1:]:
        h = mixed(h) ^ w
    return mixed(h) >> np.uint64(64 - BITMAP_BITS)


def _filter_rows(rows: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    parts, data = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(data, pa.binary())], ["range", "filter"])


def count_phrases(chunks: DataFrame, words: int, bits: int, range_bits: int, least: int, frequent) -> DataFrame:
    """``w1 .. wN, f``: phrases of ``words`` frequent words that occur ``least`` times. ``frequent`` is the broadcast bitmap of shorter ones."""
    width = widths(words, bits)
    range_bits = min(range_bits, width[0])
    first_bits = min(range_bits, STEP_BITS)

    def count_chunk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_py(), np.uint32)
                at = np.arange(max(len(ids) - words + 1, 0))
                for i in range(words):
                    at = at[ids[at + i] > 0]
                if frequent is not None:
                    for i in range(2):
                        bit = bit_of([ids[at + i + j].astype(np.uint64) for j in range(words - 1)])
                        at = at[frequent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1]
                if len(at):
                    keys = permuted([ids[at + i].astype(np.uint64) for i in range(words)], bits)
                    yield _filter_rows(filters(*merged(*keys, np.ones(len(at), np.int64)), width, first_bits))

    def finer(known: int, wanted: int):
        """Merge filters as they come and split their ranges, so that the next step holds less at a time."""

        def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: defaultdict = defaultdict(list)
            size: defaultdict = defaultdict(int)

            def flush(part: int) -> pa.RecordBatch:
                size.pop(part)
                whole = merged(*map(np.concatenate, zip(*held.pop(part))))
                return _filter_rows(filters(*whole, width, wanted))

            for batch in batches:
                for part, data in zip(batch.column("range").to_pylist(), batch.column("filter").to_pylist()):
                    held[part].append(counters(part, data, width, known))
                    size[part] += len(held[part][-1][0])
                    if sum(size.values()) > RANGE:
                        yield flush(max(size, key=size.get))
            for part in list(held):
                yield flush(part)

        return split

    def merge_range(group: pd.DataFrame) -> pd.DataFrame:
        found = (counters(part, data, width, range_bits) for part, data in zip(group["range"], group["filter"]))
        left, right, n = merged(*map(np.concatenate, zip(*found)))
        often = n >= least
        ids = restored(left[often], right[often], words, bits)
        return pd.DataFrame({**{f"w{i + 1}": w.astype(np.int64) for i, w in enumerate(ids)}, "f": n[often]})

    found = chunks.mapInArrow(count_chunk, _FILTER_DDL)
    for known in range(first_bits, range_bits, STEP_BITS):
        found = found.repartition("range").mapInArrow(finer(known, min(known + STEP_BITS, range_bits)), _FILTER_DDL)
    schema = ", ".join(f"w{i + 1} bigint" for i in range(words)) + ", f bigint"
    return found.groupBy("range").applyInPandas(merge_range, schema)


def bitmap(phrases: DataFrame, words: int) -> np.ndarray:
    """The bitmap of ``phrases``, put together from blocks that tasks make; its size is fixed."""
    block_bits = 16

    def block(group: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << block_bits, np.uint8)
        bits[group["bit"].to_numpy() & ((1 << block_bits) - 1)] = 1
        return pd.DataFrame({"block": [int(group["bit"].iloc[0]) >> block_bits], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    @F.pandas_udf("bigint")
    def place(ids: pd.DataFrame) -> pd.Series:
        return pd.Series(bit_of([ids[c].to_numpy().astype(np.uint64) for c in ids]).astype(np.int64))

    bits = phrases.select(place(F.struct(*(f"w{i + 1}" for i in range(words)))).alias("bit")).distinct()
    out = np.zeros((1 << BITMAP_BITS - block_bits, 1 << block_bits - 3), np.uint8)
    for row in bits.groupBy(F.shiftright("bit", block_bits)).applyInPandas(block, "block bigint, bits binary").collect():
        out[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def spelled(phrases: DataFrame, known: DataFrame, words: int) -> DataFrame:
    """``lang, words, f`` of phrases given by word ids."""
    for i in range(words):
        lang = ["lang"] if i == 0 else []
        phrases = phrases.join(known.select(F.col("id").alias(f"w{i + 1}"), F.col("word").alias(f"t{i + 1}"), *lang), f"w{i + 1}")
    return phrases.select("lang", F.array(*(f"t{i + 1}" for i in range(words))).alias("words"), "f")


def frequent_phrases(docs: DataFrame, least: int, lang: str = "lang", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Phrases of one to four words that occur ``least`` times (``lang, words, f``), and all word occurrences per language (``lang, n``)."""
    spark = docs.sparkSession
    folder = f"{checkpoint_dir(spark)}/phrases-{uuid.uuid4()}"

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    coded = stored(texts.mapInArrow(code_words, _CODED_DDL), "coded")
    seen = coded.select("chunk", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("at", "w"))
    seen = seen.select("chunk", "lang", (F.col("at") + 2).alias("code"), F.col("w.words").alias("word"), F.col("w.counts").alias("n"))
    totals = seen.groupBy("lang").agg(F.sum("n").alias("n"))
    known = stored(vocabulary(seen, least), "vocabulary")

    pairs = seen.join(known, ["lang", "word"]).groupBy("chunk").agg(F.collect_list(F.struct("code", "id")).alias("pairs"))
    chunks = coded.select("chunk", "codes").join(pairs, "chunk").select("codes", F.col("pairs.code").alias("known"), F.col("pairs.id").alias("ids"))
    chunks = stored(chunks.mapInArrow(with_common_ids, "ids binary"), "chunks")

    size = known.agg(F.coalesce(F.max("id"), F.lit(1)).alias("id"), F.coalesce(F.sum("f"), F.lit(0)).alias("f")).first()
    bits, range_bits = size["id"].bit_length(), (size["f"] // RANGE).bit_length()
    found, frequent = known.select("lang", F.array("word").alias("words"), "f"), None
    for words in range(2, LONGEST + 1):
        phrases = stored(count_phrases(chunks, words, bits, range_bits, least, frequent), f"of-{words}")
        found = found.unionByName(spelled(phrases, known, words))
        if words < LONGEST:
            frequent = spark.sparkContext.broadcast(bitmap(phrases, words))
    return stored(found, "phrases"), totals


def collocations(
    docs: DataFrame, least: int = 30, best: int = 2000, covered_percent: int = 80, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The ``best`` phrases of two to four words per language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase that occurs ``a`` times scores 2,000,000 a / (l + r), rounded
    down, where ``l`` and ``r`` count its two parts at the cut that scores
    least (the first of equal ones). A phrase is left out if a longer one
    around it occurs at least ``covered_percent`` percent as often. ``n``
    counts all words of the language.

    Words are lower-cased (A to Z only) and end at white space; a phrase never
    spans punctuation or a line end. A null language counts as ``und``, a null
    text as empty; repeated rows count each time, very long texts as a whole.
    No rows give no phrases. Other columns of ``docs`` are not read.
    """
    found, totals = frequent_phrases(docs, least, lang, text)
    spoken = lambda words: F.array_join(words, " ")
    f = found.select("lang", spoken("words").alias("part"), F.col("f").alias("part_f"))
    long = found.where(F.size("words") > 1).select("lang", "words", F.col("f").alias("a"))

    size = F.size("words")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda k: F.transform(F.sequence(F.lit(1), size - k + 1), lambda i: spoken(F.slice("words", i, k))),
        )
    )
    around = long.where(size > 2).select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("outer"))
    around = around.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))

    cuts = long.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select(
        "lang", "a", "k", spoken("words").alias("phrase"),
        spoken(F.slice("words", F.lit(1), F.col("k"))).alias("first"), spoken(F.slice("words", F.col("k") + 1, size)).alias("rest"),
    )
    cuts = cuts.join(f.toDF("lang", "first", "l"), ["lang", "first"]).join(f.toDF("lang", "rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = scored.join(around, ["lang", "phrase"], "left").where(
        F.col("outer").isNull() | (F.col("outer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * covered_percent)
    )
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    ranked = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= best)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
