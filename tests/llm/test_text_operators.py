"""Operators that look at one text at a time, against plain restatements and held-out accuracy."""

import base64
import gzip
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tractlens.llm import boosting, language, main_text, personal_data, quality, warc

WORDS = {
    "en": "the of and to in that was his he it with is for as had you not be her on at by which have or from this him but all".split(),
    "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach".split(),
}


def prose(rng, n, lang="en"):
    words = [WORDS[lang][i] for i in rng.integers(len(WORDS[lang]), size=n)]
    return " ".join(w + "." if i % 9 == 8 else w for i, w in enumerate(words))


def test_boosted_trees_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(3000, 4))
    y = x[:, 0] * x[:, 1] > 0
    trees = boosting.fit(x[:2000], y[:2000])
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93


def slow_base_spans(text):
    """The strict patterns as they read, without the shortcuts of the library."""
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or personal_data.luhn(digits)):
                out.append((kind, *m.span()))
    return out


def test_base_spans_equal_the_plain_patterns():
    rng = np.random.default_rng(1)
    letters = list("ab.@-+ 0123456789()_%\n") + ["é", "a@b.c", "1.2.3.4", "4111111111111111", "+49 (30) 1234567", "256.1.1.1"]
    for _ in range(4000):
        text = "".join(rng.choice(letters, rng.integers(0, 40)))
        assert personal_data.base_spans(text) == slow_base_spans(text), text


def test_scorer_adds_what_runs_together_and_leaves_look_alikes():
    # Invented numbers and addresses.
    scorer = personal_data.train(["some words stand around the values of this text"])
    text = "call +1 (269) 555-3296 4539578763621486 now or write jo [at] home [dot] org"
    base, added = personal_data.find_spans(text, scorer)
    assert base == []
    assert [(k, text[a:b]) for k, a, b in sorted(added, key=lambda s: s[1])] == [
        ("phone", "+1 (269) 555-3296"),
        ("card", "4539578763621486"),
        ("email", "jo [at] home [dot] org"),
    ]
    for text in ("version 3.", "order 123-456-7890", "4539578763621487", "2012-2013 2014-2015", ""):
        assert personal_data.find_spans(text, scorer) == ([], [])


def test_personal_data_of_null_empty_and_long_texts(spark):
    rows = [(1, None), (2, ""), (3, "a@b.cd " + "9" * 200_000), (4, "é 10.0.0.1")]  # made up for the test
    scorer = personal_data.train([])
    docs = spark.createDataFrame(rows, "id long, text string")
    got = docs.select("id", personal_data.personal_data(F.col("text"), scorer).alias("s")).select("id", "s.*").collect()
    assert {r["id"]: r["base"] for r in got} == {1: "", 2: "", 3: "email:0:6", 4: "ip:2:10"}


def test_archives_return_every_payload(spark, tmp_path):
    body = "<p>é</p>" * 300
    rows = [(1, "http://a b/\n", body), (2, None, body), (3, "x", "short"), (4, "y", "short"), (5, "z", ""), (6, "z", body), (7, "l", "ab" * 10**6)]
    pages = spark.createDataFrame(rows, "id long, url string, html string").withColumn("p", F.encode("html", "UTF-8"))
    path = "file:" + str(tmp_path / "archives")
    marked = warc.with_revisits(pages, "id", "p")
    warc.write_archives(marked, path, F.col("id").cast("string"), F.col("url"), F.col("p"), F.col("refers_to").cast("string"))
    got = {int(r["record_id"]): r for r in warc.read_archives(spark, path).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7] and all(r["intact"] for r in got.values())
    for key, _, html in rows:
        r = got[key]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(html.encode()), hashlib.sha1(html.encode()).hexdigest())
        if key in (1, 2):
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", "6", None)
        else:
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, html.encode())


def test_broken_archives_are_noticed():
    whole = warc.record("a", None, b"x" * 3000, None, "d")
    assert [r[-1] for r in warc.read_records(whole + warc.EMPTY_MEMBER + whole)] == [True, True]
    assert [r[-1] for r in warc.read_records(whole + whole[: len(whole) // 2])] == [True, False]
    data = gzip.decompress(whole)
    assert [r[-1] for r in warc.read_records(gzip.compress(data.replace(b"xxx", b"xyx", 1)))] == [False]
    assert base64.b32encode(hashlib.sha1(b"x" * 3000).digest()) in data
    head = data[: data.index(b"Content-Length: ") + len(b"Content-Length: ")]
    for cut in (head, head + b"3", head + b"x\r\n\r\n"):
        assert [r[-1] for r in warc.read_records(gzip.compress(cut))] == [False]


def test_main_text_drops_furniture_and_keeps_every_article_block():
    rng = np.random.default_rng(3)
    model = main_text.train([prose(rng, 400) for _ in range(20)])
    article = [prose(rng, 40) for _ in range(4)]
    html = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><ul><li><a href=x>Home</a><li><a href=y>News</a></ul></nav>"
        f"<div class='ad'>{prose(rng, 12)}</div><article><h1>A &amp; B</h1><p><b>{article[0]}<br><p>{article[1]}\n  end</p><p>{article[2]}"
        f"<p>{article[3]}</article><section class='comments'><div class='comment'><p>{prose(rng, 15)}</p></div></section><footer>&copy; x</footer>"
    )
    got = main_text.main_texts([html, None, "", "<p>", "<nav><a>x</a></nav>"], model)
    assert got[0] == "\n".join(["A & B", article[0], article[1] + " end", article[2], article[3]])
    assert got[1:4] == ["", "", ""]


def test_composed_pages_are_separated():
    rng = np.random.default_rng(4)
    model = main_text.train([prose(rng, 400) for _ in range(20)])
    good = 0
    for _ in range(200):
        page = main_text.composed_page(rng, [prose(rng, 300).split()])
        want = [t.replace(main_text.MARK, "") for _, t in main_text.Page(page).blocks if main_text.MARK in t]
        good += main_text.main_texts([page.replace(main_text.MARK, "")], model)[0] == "\n".join(want)
    assert good >= 180


def test_decoding_keeps_no_child_of_a_dropped_element():
    assert main_text.decode([-1, 0, 1, 1], [5.0, -9.0, 3.0, 2.0]) == [True, False, False, False]
    assert main_text.decode([-1, 0, 1, 1], [5.0, -1.0, 3.0, -2.0]) == [True, True, True, False]


def slow_code_length(text, texts):
    """PPM code length of ``text`` from plain counts of the training text."""
    data, out = b"\n\n\n" + texts.encode(), 0.0
    raw = b"\n\n\n" + text.encode()
    for i in range(3, len(raw)):
        for order in (3, 2, 1, 0, -1):
            if order < 0:
                out += 8
                break
            context = raw[i - order : i]
            follow = [data[j] for j in range(3, len(data)) if data[j - order : j] == context]
            total, kinds = len(follow), len(set(follow))
            if raw[i] in follow:
                out += np.log2((total + kinds) / follow.count(raw[i]))
                break
            out += np.log2((total + kinds) / kinds) if total else 0
    return out


def test_code_lengths_equal_plain_counting():
    texts = {"a": ["abracadabra abba"], "b": ["the cat sat on the mat"]}
    trees = language.train(texts)
    for text in ("abba cat", "zz", "the cab", ""):
        want = [slow_code_length(text, texts[k][0]) for k in trees.languages]
        assert language.code_lengths(text, trees) == pytest.approx(want, rel=2e-3)


def test_languages_are_told_apart(spark):
    rng = np.random.default_rng(5)
    rows = [(i, prose(rng, 60, lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "de"), (902, "the", None)], "doc_id long, text string, lang string")
    trees = language.trees_for(docs.where("doc_id < 60"))
    got = docs.select("doc_id", "lang", language.language(spark, F.col("text"), trees).alias("p")).select("doc_id", "lang", "p.lang", "p.score").collect()
    assert all(r[1] == r[2] for r in got if r[0] < 900) and all(0 <= r[3] <= 1 for r in got)
    assert {r[0]: r[2] for r in got if r[0] >= 900} == {900: "und", 901: "und", 902: "en"}
    none = language.trees_for(docs.where("false"))
    assert docs.select(language.language(spark, F.col("text"), none)["lang"]).distinct().collect() == [("und",)]


def test_quality_scorer_rejects_junk_it_saw_no_label_for(spark):
    rng = np.random.default_rng(6)
    names = ["".join(rng.choice(list("abcdefghiklmnoprstu"), rng.integers(3, 9))) for _ in range(3000)]
    text = lambda n: " ".join(names[i] for i in rng.integers(len(names), size=n))
    junk = [
        lambda: " ".join(w.upper() + "!!" for w in text(80).split()),
        lambda: " ".join(w + "%%%" for w in text(80).split()),
        lambda: " ".join(w + " |" for w in text(80).split()),
        lambda: " ".join(w for w in text(6).split() for _ in range(20)),
    ]
    rows = [(i, junk[i % 4]() if i % 5 == 0 else text(80), i % 5 != 0) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, False), (901, " \n", False)], "id long, text string, sound boolean")
    scorer = quality.scorer_for(docs.where("id < 300 or id >= 900"))
    got = docs.select("id", "sound", (quality.quality(F.col("text"), scorer) >= quality.KEEP_FROM).alias("keep")).collect()
    assert np.mean([r["keep"] == r["sound"] for r in got if r["id"] >= 300]) > 0.97
    assert not any(r["keep"] for r in got if r["id"] >= 900)
    assert quality.scorer_for(docs.where("false")).score("some words") > 0.5


def test_pages_with_tags_left_open():
    text = lambda html: [t for _, t in main_text.Page(html).blocks]
    assert text("<html><head><title>No</title><meta charset=x><p>One<p>Two") == ["One", "Two"]
    assert text("<title>No</title><article><p>One</article>") == ["One"]
    assert text("<head><script>var a = '<p>';</script><style>p {}</style></head><p>One") == ["One"]
    assert text("<article><div><button>Share<p>this</p></div><p>One</p></article><p>Two") == ["One", "Two"]
    assert text("<div><button><div>a</div>b</button><p>One</p></div>") == ["One"]


def test_an_objection_never_speaks_for_a_text():
    n = len(quality.LABELLERS)
    pattern = lambda *poor: "".join(quality.POOR if i in poor else quality.SOUND for i in range(n))
    counts = {pattern(): 10_000, pattern(3): 200, pattern(3, 4): 60, pattern(0, 1, 2): 500, pattern(7): 300}
    posterior = dict(zip(counts, quality.estimate(counts).posterior(list(counts))))
    assert posterior[pattern()] > 0.9 and all(posterior[p] < posterior[pattern()] for p in counts if p != pattern())
    assert posterior[pattern(3, 4)] < posterior[pattern(3)] and max(posterior[pattern(0, 1, 2)], posterior[pattern(7)]) < 0.5


def test_insults_count_in_short_texts_only():
    calm = "The review calls the plan stupid and goes on to the next point. " + "word " * 30  # made-up sentences
    assert quality.statistics(calm)["insults"] < 1 <= quality.statistics("You idiot, you are pathetic!")["insults"]
