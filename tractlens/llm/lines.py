"""Boilerplate lines by log templates.

Lines are parsed as log messages are: a tree of fixed depth leads by the number
of tokens and by the leading tokens to a leaf. The lines of a leaf are cut into
short blocks at the same places. Blocks that recur in unlike documents are the
template, all others are variable fields, wherever they stand. So "Posted by
Ann under the heading sports and filed in section B for all our readers" and
its variants share a template. Lines whose template recurs in documents that
are otherwise unlike each other are boilerplate, and are dropped.

Copies of a document share their lines without being boilerplate. They count
once, because copies and near copies are recognised by where the text that is
most their own stands first. Most lines stand in one document or in copies of
it only; they leave before any block is looked at.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.session import checkpoint_dir, materialize

VARIABLE = "<*>"
#: Leading tokens that lead to a leaf.
DEPTH = 2
#: Lines with fewer tokens often recur by chance; those with fewer than the second number have no fields but numbers.
SHORTEST, GENERAL_FROM = 3, 9
#: Blocks that a line is cut into, and the share of them that a template must fix.
BLOCKS, FIXED = 12, 0.6
#: Short lines must stand in so many times more documents than others.
SHORT_FACTOR = 20
#: Lines with this many tokens are passages, which two documents do not share by chance.
PASSAGE = 50
#: Quantiles that describe a document: the median without a line that makes up 0, 1, ... 9 tenths of it.
LEVELS = [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]
#: Tokens in an anchor, and lines by which a document is recognised.
RUN, SAMPLE = 4, 16


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def tokens(line: Column) -> Column:
    """White-space tokens of a line, with every token that holds a digit replaced by a wildcard."""
    plain = F.split(F.btrim(line, F.lit(" \t\r")), r"[ \t\r]+")
    masked = F.transform(plain, lambda t: F.when(t.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(t))
    return F.when(line.rlike("[0-9]"), masked).otherwise(plain)


def blocks(parts: Column) -> Column:
    """Hashes of the blocks of a line after its leading tokens; a line too short for fields is one block."""
    n = F.size(parts)
    body, count = n - DEPTH, F.least(n - DEPTH, F.lit(BLOCKS))
    start = lambda i: F.floor(i * body / count).cast("int")
    cut = lambda i: F.hash(F.slice(parts, start(i) + DEPTH + 1, start(i + 1) - start(i)))
    return F.when(n >= GENERAL_FROM, F.transform(F.sequence(F.lit(0), count - 1), cut)).otherwise(F.array(F.lit(0)))


def leaf(parts: Column) -> Column:
    """The leaf of a line, by its number of tokens and the leading ones; by all tokens if it is too short for fields."""
    n = F.size(parts)
    return F.xxhash64(n, F.when(n >= GENERAL_FROM, F.slice(parts, 1, DEPTH)).otherwise(parts))


def anchors(parts: Column) -> Column:
    """Hashes of short runs of tokens at both ends of a line. An edited line mostly keeps one of them."""
    n = F.size(parts)

    def run(start: Column | int) -> Column:
        return F.xxhash64(F.slice(parts, start, RUN))

    ends = [run(1), run(F.greatest(n - RUN + 1, F.lit(1)))]
    return F.when(n >= 4 * RUN, F.array(*ends, run(RUN + 1), run(n - 2 * RUN + 1))).otherwise(F.array(*ends))


def parsed(texts: DataFrame) -> DataFrame:
    """Per text ``k``, ``tokens``, ``lines`` that can be boilerplate, and ``ends``, the anchors of ``SAMPLE`` lines at most.

    Lines are sampled by their least anchor, so near copies mostly sample the same ones.
    """

    def described(line: Column) -> Column:
        parse = lambda parts: F.struct(
            line["at"].alias("line"),
            F.size(parts).alias("n"),
            leaf(parts).alias("leaf"),
            blocks(parts).alias("blocks"),
            anchors(parts).alias("anchors"),
            ((F.size(parts) >= SHORTEST) | line["text"].rlike(r"\p{L}")).alias("words"),
        )
        return bound(tokens(line["text"]), parse)

    split = F.transform(F.split("text", "\n"), lambda t, i: F.struct((i + 1).alias("at"), t.alias("text")))
    found = F.transform(F.filter(split, lambda line: line["text"].rlike(r"[^ \t\r]")), described)
    ends = F.array_sort(F.transform("found", lambda f: F.struct(F.array_min(f["anchors"]).alias("least"), f["n"], f["anchors"])))
    kept = F.transform(F.filter("found", lambda f: f["words"]), lambda f: F.struct(f["line"], f["n"], f["leaf"], f["blocks"]))
    return texts.select("k", found.alias("found")).select(
        "k", F.aggregate("found", F.lit(0), lambda total, f: total + f["n"]).alias("tokens"), kept.alias("lines"), F.slice(ends, 1, SAMPLE).alias("ends")
    )


def identities(found: DataFrame) -> DataFrame:
    """``k``, ``tokens`` and ``levels``: numbers that near copies of a document share.

    Every line is known by the first document, in the order of hashed texts,
    that holds one of its anchors. Lines that many documents share are known by
    early ones, a document's own lines by itself or its first copy. ``levels``
    are the quantiles ``LEVELS`` of these over the tokens: one at 0.9 tells
    documents apart that have a tenth of own text. Scattered edits change none.
    """
    ends = found.select("k", "tokens", F.posexplode("ends").alias("at", "end"))
    ends = ends.select("k", "tokens", "at", "end.n", F.explode("end.anchors").alias("anchor"))
    shared = ends.groupBy("anchor").agg(F.min("k").alias("first"), F.max("k").alias("last")).where("first < last")
    known = ends.join(shared.select("anchor", "first"), "anchor", "left").repartition("k")
    known = known.groupBy("k", "tokens", "at", "n").agg(F.min(F.coalesce("first", "k")).alias("first"))
    levels = F.percentile("first", F.array(*map(F.lit, LEVELS)), F.col("n"))
    return known.groupBy("k", "tokens").agg(levels.alias("levels"))


def recurring(held: DataFrame, by: list[str], documents: int) -> DataFrame:
    """The values of ``by`` that stand in at least ``documents`` unlike documents, however many copies of these there are.

    Short lines need ``SHORT_FACTOR`` times as many. Long ones do not recur by
    chance, so two documents are enough if most of their other text is unlike.
    """
    needed = F.when(F.col("n") < SHORTEST, SHORT_FACTOR * documents).otherwise(documents)
    unlike = held.groupBy(*by, needed.alias("needed"), "who").agg(F.min("mostly").alias("least"), F.max("mostly").alias("most"))
    counts = unlike.groupBy(*by, "needed").agg(F.count(F.lit(1)).alias("unlike"), F.min("least").alias("least"), F.max("most").alias("most"))
    return counts.where((F.col("unlike") >= F.col("needed")) | (F.col("least") < F.col("most"))).select(*by)


def boilerplate(found: DataFrame, documents: int) -> DataFrame:
    """``k`` and ``line`` of the lines whose template recurs."""
    lines = found.select("k", F.explode("lines").alias("l")).select("k", "l.*")
    spread = lines.groupBy("leaf").agg(F.min("k").alias("first"), F.max("k").alias("last")).where("first < last")
    shared = materialize(lines.join(spread.select("leaf"), "leaf"))
    about = identities(found.select("k", "tokens", "ends").join(shared.select("k").distinct(), "k", "left_semi"))
    # The median without a shared line is a higher quantile with it; a text that is nothing else has none.
    others = F.get("levels", F.floor(10 * F.col("n") / F.col("tokens")).cast("int"))
    held = materialize(
        shared.join(about, "k").select(
            "k", "line", "n", "leaf", "blocks",
            F.get("levels", F.lit(LEVELS.index(0.9))).alias("who"), F.when(F.col("n") >= PASSAGE, others).alias("mostly"),
        )
    )
    held = held.join(recurring(held, ["leaf"], documents), "leaf")

    cut = held.select("k", "line", "n", "leaf", "who", "mostly", F.size("blocks").alias("size"), F.posexplode("blocks").alias("at", "block"))
    fixed = cut.join(recurring(cut, ["leaf", "at", "block"], documents), ["leaf", "at", "block"])
    line = ["k", "line", "n", "leaf", "who", "mostly", "size"]
    known = fixed.groupBy(*line).agg(F.array_sort(F.collect_set(F.struct("at", "block"))).alias("template"))
    known = known.where(F.size("template") >= FIXED * F.col("size"))
    return known.join(recurring(known, ["leaf", "template"], documents), ["leaf", "template"]).select("k", "line")


def without_lines(text: Column, dropped: Column) -> Column:
    """``text`` without the lines numbered in the sorted array ``dropped``; cuts between them, so time stays linear."""
    lines = F.split(text, "\n")
    ends = F.concat(F.array(F.lit(0)), dropped, F.array(F.size(lines) + 1))
    kept = F.transform(
        F.sequence(F.lit(1), F.size(ends) - 1),
        lambda i: F.slice(lines, F.get(ends, i - 1) + 1, F.get(ends, i) - F.get(ends, i - 1) - 1),
    )
    return F.array_join(F.flatten(kept), "\n")


def drop_recurring_lines(docs: DataFrame, text: str = "text", documents: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and ``dropped_lines``, how many those were.

    All rows and columns stay. A text made only of boilerplate becomes empty, a
    null text stays null, and texts without boilerplate are unchanged to the
    character, at any length. Equal texts lose the same lines, whatever else
    their rows hold. An existing column ``dropped_lines`` is replaced.
    """
    spark = docs.sparkSession
    path = f"{checkpoint_dir(spark)}/lines-{uuid.uuid4()}"
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("k"), F.col(text).alias("text"))
    parsed(texts).write.option("compression", "zstd").parquet(path)  # read often, parsed once
    hits = boilerplate(spark.read.parquet(path), documents)
    dropped = hits.groupBy("k").agg(F.array_sort(F.collect_set("line")).alias("lines"))
    rows = docs.drop("dropped_lines").select(F.struct("*").alias("row"), F.xxhash64(text).alias("k"))
    rows = rows.join(dropped, "k", "left").select("row.*", F.col("lines").alias("dropped_lines"))
    return rows.withColumns(
        {
            text: F.when(F.col("dropped_lines").isNull(), F.col(text)).otherwise(without_lines(F.col(text), F.col("dropped_lines"))),
            "dropped_lines": F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long"),
        }
    )
