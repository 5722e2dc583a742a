"""Operators that compare texts or vectors with each other, against brute force on small tables."""

import os
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tractlens.llm import components, decontamination, fingerprints, lines, neighbors, packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string"


def words(rng, n):
    return ["".join(rng.choice(list("abcdefghiklmnoprstu"), rng.integers(2, 8))) for _ in range(n)]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (130, 129), (201, 200), (200, 201)]
    got = {r[0]: r[1] for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 131)} | {201: 200}
    assert got == want
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def slow_simhash(text, width=3):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i : i + width]) for i in range(max(1, len(tokens) - width + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_equals_plain_counting():
    rng = np.random.default_rng(0)
    for text in (None, "", " \t", "One", "one TWO", "É é\x0bx  y", " ".join(words(rng, 50)), "a a a a a a"):
        assert fingerprints.simhash(text, 3) & (1 << 64) - 1 == slow_simhash(text)


def test_near_pairs_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    prints = {int(x) for x in rng.integers(-(2**63), 2**63 - 1, 60)} | {0, -1, 1 << 31, -(1 << 63)}
    for x in list(prints):
        for bits in (1, 2, 3, 4):
            y = x
            for b in rng.choice(64, bits, replace=False):
                y ^= int(np.int64(np.uint64(1) << np.uint64(b)))
            prints.add(y)
    rows = list(enumerate(sorted(prints)))
    got = {tuple(r) for r in fingerprints.near_pairs(spark.createDataFrame(rows, "k long, f long"), "f", "k").collect()}
    want = {(i, j) for i, x in rows for j, y in rows if i < j and ((x ^ y) & (1 << 64) - 1).bit_count() <= 3}
    assert got == want and len(want) > 100


def test_near_duplicates_cover_every_row(spark):
    rng = np.random.default_rng(2)
    base = words(rng, 400)
    changed = [*base[:200], "other", *base[201:]]
    rows = [(5, " ".join(base)), (3, " ".join(base)), (9, " ".join(changed)), (1, None), (2, ""), (7, " ".join(words(rng, 300)))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("component", F.lit("x")).withColumn("k", F.lit(1))
    got = {r["doc_id"]: r["component"] for r in fingerprints.near_duplicates(docs).collect()}
    near = (slow_simhash(rows[0][1]) ^ slow_simhash(rows[2][1])).bit_count() <= 3
    assert got == {5: 3, 3: 3, 9: 3 if near else 9, 1: 1, 2: 1, 7: 7}
    assert fingerprints.near_duplicates(docs.where("false")).count() == 0


def test_recurring_templates_go_and_copies_stay(spark):
    rng = np.random.default_rng(3)
    line = lambda n=12: " ".join(words(rng, n))
    rows = [(i, "\n".join([line(), f"Copyright {1990 + i} by the authors of {line(2)} and all rights are reserved here", line(), line()])) for i in range(8)]
    copy = "\n".join(line() for _ in range(5))
    rows += [(100 + i, copy) for i in range(20)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, "unique words\r\n  stand here ")]
    docs = spark.createDataFrame(rows, DOCS).withColumns({"line": F.lit(1), "k": F.lit(2), "template": F.lit(3)})
    got = {r["doc_id"]: r for r in lines.drop_recurring_lines(docs).collect()}
    assert len(got) == len(rows) and set(docs.columns) < set(got[0].asDict())
    for key, text in rows:
        if key < 100:
            text = "\n".join(t for t in text.split("\n") if not t.startswith("Copyright"))
        assert (got[key]["text"], got[key]["dropped_lines"]) == (text, int(key < 100))
    assert lines.drop_recurring_lines(docs.where("false")).count() == 0


def test_boilerplate_goes_however_many_copies_hold_it(spark):
    rng = np.random.default_rng(8)
    line = lambda n=12: " ".join(words(rng, n))
    notice, share = line(), line(4)
    page = lambda: [line(), share, line(), share, line(), share, line(), notice]
    copied = page()
    rows = [(i, "\n".join(page())) for i in range(10)] + [(100 + i, "\n".join(copied)) for i in range(60)]
    story = [words(rng, 30) for _ in range(8)]
    for i in range(60):  # near copies: one word in thirty is another
        rows.append((200 + i, "\n".join(" ".join(w if rng.random() > 1 / 30 else "changed" + line(1) for w in s) for s in story)))
    got = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    for key, text in rows:
        assert got[key] == "\n".join(t for t in text.split("\n") if t not in (notice, share)), key


def test_pages_that_share_most_lines_are_unlike(spark):
    rng = np.random.default_rng(9)
    shared = [" ".join(words(rng, 12)) for _ in range(7)]
    own = [" ".join(words(rng, 12)) for _ in range(30)]
    rows = [(i, "\n".join([*shared[:4], text, *shared[4:]])) for i, text in enumerate(own)]
    got = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == dict(enumerate(own))


def test_long_passages_recur_from_two_unlike_documents_on(spark):
    rng = np.random.default_rng(10)
    line = lambda n: " ".join(words(rng, n))
    passage, short = line(55), line(12)
    rows = [(i, "\n".join([line(15), passage, short, line(15)])) for i in range(2)]
    copied = [line(60) for _ in range(4)]
    rows += [(10, "\n".join(copied)), (11, "\n".join([*copied, line(20)])), (12, "\n".join(copied[:3]))]
    got = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {k: t.replace(passage + "\n", "") for k, t in rows}


def test_fields_may_stand_anywhere(spark):
    rng = np.random.default_rng(12)
    line = lambda: " ".join(words(rng, 12))
    posted = lambda: "Posted by {} under the heading news and filed in section {} for all our readers".format(*words(rng, 2))
    rows = [(i, "\n".join([line(), posted(), line()])) for i in range(200)]
    got = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {k: "\n".join(t.split("\n")[::2]) for k, t in rows}


def test_equal_keys_do_not_mix_texts(spark):
    rng = np.random.default_rng(13)
    notice = " ".join(words(rng, 12))
    rows = [(1, "\n".join([notice, " ".join(words(rng, 12))] if i % 2 else [" ".join(words(rng, 12)), notice])) for i in range(30)]
    got = sorted(r["text"] for r in lines.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect())
    assert got == sorted(t.replace(notice, "").strip("\n") for _, t in rows)


def test_short_lines_go_only_if_many_documents_hold_them(spark):
    rng = np.random.default_rng(11)
    line = lambda: " ".join(words(rng, 12))
    rows = [(i, "\n".join([line(), "Read more", "}", "Summary" if i < 20 else line(), line()])) for i in range(110)]
    got = {r["doc_id"]: r["text"] for r in lines.drop_recurring_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {k: t.replace("Read more\n", "") for k, t in rows}


def test_encoder_equals_the_tokenizer():
    rng = np.random.default_rng(4)
    texts = ["", " a\t b", "it's 'T don't <|endoftext|> x<|startoftext|>y", "ΑΣ ß ẞ İ ı", "a\x1cb c\x85d", "é e ́x", "漢字. 🙂!!", "ſ Å K"]
    texts += [" ".join(words(rng, 200)).title() + ". " + ", ".join(words(rng, 50)) for _ in range(5)]
    encoder, plain = packing.Encoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    key = packing.hilbert_key(grid, 3)
    assert sorted(key) == list(range(512))
    assert np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(axis=1).max() == 1


def test_sequences_hold_every_token_once(spark):
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(words(rng, int(rng.integers(0, 90))))) for i in range(60)] + [(90, None), (91, ""), (92, " ".join(words(rng, 3000)))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("ids", F.lit(0))
    pieces = packing.pack(docs, TOKENIZER, length=256).toPandas()
    plain = Tokenizer.from_file(TOKENIZER)
    for key, text in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own, at = pieces[pieces.doc_id == key].sort_values("start"), 0
        for p in own.itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for number, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() == 256 or number == pieces.sequence_id.max()
    assert packing.pack(docs.where("false"), TOKENIZER).count() == 0


def test_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(6)
    data = rng.normal(size=(1500, 16))
    data[100:500] = data[100]  # a large group of equal vectors
    data[600] = 3 * data[100]
    rows = [(i, x.tolist()) for i, x in enumerate(data)]
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [float("inf")] + [1.0] * 15), (9200, [None] * 16)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = neighbors.nearest_neighbours(table, F.col("vec_id") % 50 == 0).toPandas()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    right = 0
    for q in range(0, 1500, 50):
        score = unit @ unit[q]
        score[q] = -9
        best = np.lexsort((np.arange(1500), -score.round(12)))[:5]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine["rank"].tolist() == [1, 2, 3, 4, 5] and mine.score.tolist() == pytest.approx(score[mine.vec_id].tolist())
        right += len(set(best) & set(mine.vec_id))
    assert set(got.query_id) == set(range(0, 1500, 50)) and right >= 0.9 * 150
    few = neighbors.nearest_neighbours(table.where("vec_id < 3 or vec_id > 8000"), F.col("vec_id") % 50 == 0).collect()
    assert sorted((r["query_id"], r["rank"]) for r in few) == [(0, 1), (0, 2)]
    assert neighbors.nearest_neighbours(table.where("vec_id > 8000"), F.col("vec_id") % 50 == 0).count() == 0


def test_true_neighbours_stay_within_reach_of_many_pivots(spark):
    rng = np.random.default_rng(12)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    data = unit(rng.normal(size=(200, 32)))
    data[1::2] = unit(data[::2] + 1.2 * unit(rng.normal(size=(100, 32))))  # every other vector lies near the one before it
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(data)], "vec_id long, embedding array<double>")
    pivots = unit(rng.normal(size=(1024, 32)))
    settings = neighbors.Settings()
    order = max(settings.least_order, int(settings.order * len(pivots)))
    rows = neighbors.posted(neighbors.usable(table, "vec_id", "embedding"), pivots, order, 1).toPandas()
    near = np.stack([np.frombuffer(x, neighbors.packed(1024)) for x in rows.sort_values("k")["near"]])
    apart = np.array([neighbors.footrule(near[i], near[i + 1 : i + 2], 1024)[0] for i in range(0, 200, 2)])
    assert (apart <= settings.reach).mean() > 0.95


def test_changed_benchmark_items_are_found(spark):
    item = "If Anna buys 12 apples for 3 dollars each and Anna sells 12 of them again, how much money does she have left by then?"
    changed = "If Peter buys 45 apples for 8 dollars each and Peter sells 45 of them again, how much money does she have left by then?"
    broken = "If Peter buys 45 apples for 8 dollars each and Maria sells 61 of them again, how much money does she have left by then?"
    rng = np.random.default_rng(7)
    around = lambda text: f"{' '.join(words(rng, 30))}. {text} {' '.join(words(rng, 30))}"
    rows = [(1, around(item)), (2, around(changed)), (3, around(broken)), (4, around(item[:60])), (5, None), (6, ""), (7, around("tiny item here")), (8, item)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("item", F.lit("x"))
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "tiny item here")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, bench).collect()}
    assert got == {(1, 1), (2, 1), (7, 4), (8, 1)}
    assert decontamination.leaked_items(docs, bench.where("false")).count() == 0
    assert decontamination.leaked_items(docs.where("false"), bench).count() == 0


def test_bare_values_do_not_leak(spark):
    numbers = lambda start, n: " ".join(map(str, range(start, start + n)))
    texts = ["We met in 2019 and he saw London once, in May.", "The answer:\n 42. \nThat was all", numbers(1, 3000), numbers(5000, 3000), "so it was the cat again"]
    items = ["42", "Paris", numbers(5100, 40), "the cat"]
    docs, bench = (spark.createDataFrame(list(enumerate(t)), s) for t, s in ((texts, DOCS), (items, "item_id long, text string")))
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(docs, bench).collect()} == {(1, 0), (3, 2)}


def test_changed_items_may_repeat_a_value_that_the_item_does_not(spark):
    item = "There are 3 red boxes and 5 blue boxes on the long table, so how many boxes are there on it in all?"
    changed = item.replace("3", "4").replace("5", "4")
    docs, bench = spark.createDataFrame([(1, changed)], DOCS), spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r["coverage"] for r in decontamination.leaked_items(docs, bench).collect()] == [1.0]


def test_items_with_longer_names_and_added_words_are_found(spark):
    item = "Anna has 12 apples and gives 3 of them to her friend, so how many apples does she have left by then for the pie?"
    texts = [
        item.replace("Anna", "Mary Ann"),
        "Some words before. " + item.replace("Anna", "Peter"),
        item.replace("friend, so how", "friend, so now how"),
        item.replace("her friend, so how many apples", "a shop and buys ten more, what weight"),
    ]
    bench = spark.createDataFrame([(1, item), (2, "If Anna sells a box to Tom Smith, who owns the box?")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaked_items(spark.createDataFrame(list(enumerate(texts)), DOCS), bench).collect()}
    assert got == {(0, 1), (1, 1), (2, 1)}
    assert decontamination.template("If Anna Lee met Tom. Lee left")[1] == ["anna lee", "tom", "lee"]


def test_neighbour_search_compares_few_pivot_orders(monkeypatch):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    held, asking, pivots = unit(rng.normal(size=(3000, 16))), unit(rng.normal(size=(20, 16))), unit(rng.normal(size=(64, 16)))
    order = lambda x: np.argsort(-(x @ pivots.T), axis=1)[:, :32].astype(np.uint8)
    compared, footrule = [], neighbors.footrule
    monkeypatch.setattr(neighbors, "footrule", lambda query, others, *rest: compared.append(len(others)) or footrule(query, others, *rest))
    sides = [(np.arange(len(x)) + start, x, order(x)) for x, start in ((asking, 5000), (held, 0))]
    got = neighbors.best_of_block(*sides, 64, 5, 1.0)
    assert got["vec_id"].tolist() == np.argsort(-(asking @ held.T), axis=1)[:, :5].ravel().tolist()
    assert sum(compared) <= 20 * 25  # not all 60,000 pairs
