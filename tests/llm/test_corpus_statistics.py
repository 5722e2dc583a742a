"""Collocations, exact duplicates and vector codes against brute force, odd rows included."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens.llm import duplicates, phrases, vector_codes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def slow_collocations(rows, least, best):
    counts, n = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in often.items():
            around = [b for q, b in often.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= 80 * a for b in around):
                continue
            score, _, left, right = min(
                (2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))
            )
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def spoken():
    # Invented words, dealt out so that some stand together often.
    rng = np.random.default_rng(5)
    words = ["New", "york", "CITY", "é b", "Ünd", "a", "b", "c", "\x1cd", "x\x00"]
    marks = [" ", " ", " ", "\t", "  ", ". ", "\n", ",", "\r"]
    texts = []
    for _ in range(120):
        n = int(rng.integers(0, 60))
        texts.append("".join(words[i] + marks[j] for i, j in zip(rng.integers(0, 10, n), rng.integers(0, 9, n))))
    texts += [None, "", "...", "new york city " * 200] + ["New York"] * 40
    langs = ["en", "en", None, "de"]
    return [(langs[i % 4], t) for i, t in enumerate(texts)]


def test_collocations_equal_brute_force(spark, spoken):
    docs = spark.createDataFrame(spoken, "lang string, text string").withColumn("n", F.lit("other")).withColumn("w1", F.lit(1))
    got = sorted(tuple(r) for r in phrases.collocations(docs, least=5, best=60).collect())
    assert got == slow_collocations(spoken, 5, 60)
    assert len(got) > 100


def test_small_chunks_and_ranges_change_nothing(spark, spoken, monkeypatch):
    docs = spark.createDataFrame(spoken * 2, "lang string, text string").repartition(3)
    want = slow_collocations(spoken * 2, 5, 60)
    for name, value in {"RANGE": 100, "STEP_BITS": 2, "SLOT_BITS": 1}.items():
        monkeypatch.setattr(phrases, name, value)
    assert sorted(tuple(r) for r in phrases.collocations(docs, least=5, best=60).collect()) == want


def test_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(empty).count() == 0
    assert phrases.collocations(spark.createDataFrame([(None, None), ("en", "one two")], "lang string, text string")).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 20, 32])
@pytest.mark.parametrize("words", [2, 3, 4])
def test_filters_restore_every_phrase(words, bits):
    rng = np.random.default_rng(bits)
    ids = [rng.integers(0, 1 << bits, 3000, dtype=np.uint64) for _ in range(words)]
    width = phrases.widths(words, bits)
    counted = phrases.merged(*phrases.permuted(ids, bits), np.ones(3000, np.int64))
    range_bits = min(3, width[0])
    parts = [phrases.counters(i, data, width, range_bits) for i, data in phrases.filters(*counted, width, range_bits)]
    left, right, n = map(np.concatenate, zip(*parts))
    got = Counter(dict(zip(zip(*(w.tolist() for w in phrases.restored(left, right, words, bits))), n.tolist())))
    assert got == Counter(zip(*(w.tolist() for w in ids)))


DOCS = "doc_id long, text string, keep_id string, hash int"


@pytest.mark.parametrize("smallest", [True, False])
def test_exact_duplicates_equal_brute_force(spark, smallest):
    rng = np.random.default_rng(6)
    texts = [None, "", " ", "Ä", "ä", "A b", "a B", "long " * 50_000, "long " * 50_000 + "x", "same start of a text, one", "same start of a text, two"]
    rows = [(i, texts[int(j)]) for i, j in enumerate(rng.integers(0, len(texts), 60))]
    rows += [(i, "COPY" if i % 2 else "copy") for i in range(100, 1400)]  # more than one row in a thousand
    rows += [(200, "copy"), (3, rows[3][1]), (None, "copy"), (None, "alone"), (None, "alone")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    got = duplicates.exact_duplicates(docs, keep_smallest=smallest).collect()

    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    best = min if smallest else max
    want = []
    for text, ids in groups.items():
        keep = best((i for i in ids if i is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i in set(ids):
            want += [(i, keep, len(ids), i == keep and nth == 0, digest) for nth in range(ids.count(i))]
    order = lambda r: (r[4], str(r[0]), r[3])
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)
    assert duplicates.exact_duplicates(docs.limit(0)).count() == 0


def slow_codes(rows, rounds=4):
    rows = sorted((r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    values = np.floor(1024 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int).reshape(len(rows), 4, -1)
    books = values[:256].transpose(1, 0, 2).copy()

    def assign():
        apart = ((values[:, :, None] - books[None]) ** 2).sum(-1)
        return apart.argmin(2), apart.min(2).sum(1)

    for _ in range(rounds):
        codes, _ = assign()
        for p in range(4):
            for e in set(codes[:, p]):
                books[p, e] = values[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    codes, errors = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    labels = Counter()
    for r, e in zip(rows, errors):
        labels[r[2]] += int(e)
    return sorted((r[0], bytes(c.tolist()).hex(), int(e), labels[r[2]], digest) for r, c, e in zip(rows, codes, errors))


@pytest.mark.parametrize("n", [3, 900])
def test_vector_codes_equal_brute_force(spark, n):
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.normal(size=8).round(1)], [None, 1, 2][i % 3]) for i in range(n)]
    rows += [(n + i, v, 1) for i, v in enumerate([None, [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] * 8, [], [0.0] * 8, [0.0] * 8])]
    vectors = spark.createDataFrame([(*r, "x", [1]) for r in rows], "vec_id long, embedding array<float>, label int, code string, values array<int>")
    got = sorted(map(tuple, vector_codes.vector_codes(vectors.repartition(3)).collect()))
    assert got == slow_codes(rows)


def test_vector_codes_of_nothing(spark):
    got = vector_codes.vector_codes(spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<float>, label int"))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"] and got.count() == 0
