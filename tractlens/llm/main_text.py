"""Main text of web pages: the article without page furniture.

A page is parsed into a tree of block elements. Boosted trees score each
element by its tag, attribute words, depth, text density and siblings: does
its subtree hold article text? Decoding then chooses the most likely set of
kept elements in which no kept element lies inside a dropped one.

The trees are trained on pages composed from text of the given pages: an
article in one of several markups among menus, adverts, notices, forms,
sidebars, comments and footers, so that every label is known.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tractlens.llm import boosting

#: Pages whose text the composed training pages use, and the number of composed pages.
SAMPLE_PAGES = 300
TRAINING_PAGES = 500

INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br img picture".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold article text, whatever surrounds them.
SILENT = frozenset("head script style noscript template svg math iframe object canvas select button textarea title".split())
#: All that can stand in a head; any other element ends it.
IN_HEAD = frozenset("base link meta noscript script style template title head".split())
#: Silent elements that hold other elements. If left open, they end with the element around them.
NESTING = frozenset("button object canvas template noscript".split())
#: An open element of the first set ends where one of the second begins.
ENDS = {
    "p": frozenset(
        "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu "
        "nav ol p pre section table ul".split()
    ),
    "li": frozenset(["li"]),
    "dt": frozenset(["dt", "dd"]),
    "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "tbody", "tfoot"]),
    "td": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "th": frozenset(["td", "th", "tr", "tbody", "tfoot"]),
    "option": frozenset(["option", "optgroup"]),
}
#: Elements that keep what is open around them from ending.
SCOPES = frozenset("table td th li div article section aside main ul ol dl blockquote body".split())

TAGS = ("article", "main", "section", "div", "p", "h", "ul", "li", "nav", "header", "footer", "aside", "form", "table")
TAG_CODES = {t: i for i, t in enumerate(TAGS)} | {f"h{i}": TAGS.index("h") for i in range(1, 7)}
#: Stands before article text in composed pages, to label it; a private-use character.
MARK = "\ue000"


@dataclass
class Node:
    tag: str
    words: tuple[str, ...]
    depth: int
    parent: int
    inline: list[str] = field(default_factory=list)  # text pieces of the block now open in this element
    linked: int = 0


class Page(HTMLParser):
    """``nodes`` in page order and ``blocks``: (node, text) of every text block, in page order."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", (), 0, -1)]
        self.blocks: list[tuple[int, str]] = []
        self.open = [0]
        self.silent: list[str] = []
        self.within: dict[str, int] = {}  # elements opened inside a silent one
        self.links = 0
        self.feed(html)
        self.close()
        while self.open:
            self._end_block(self.open.pop())

    def _end_block(self, at: int) -> None:
        node = self.nodes[at]
        if node.inline:
            text = " ".join("".join(node.inline).split())
            if text:
                self.blocks.append((at, text))
            node.inline = []

    def handle_starttag(self, tag, attrs):
        if self.silent == ["head"] and tag not in IN_HEAD:
            self.silent = []
        if tag in SILENT:
            if tag not in VOID:
                self.within = self.within if self.silent else {}
                self.silent.append(tag)
            return
        if self.silent:
            if tag != "body":
                self.within[tag] = self.within.get(tag, 0) + (tag not in VOID)
                return
            self.silent = []  # a head that was never closed ends at the body
        if tag == "br":
            self.nodes[self.open[-1]].inline.append(" ")
        if tag == "a":
            self.links += 1
        if tag in INLINE or tag in ("html", "body"):
            return
        for i in range(len(self.open) - 1, 0, -1):
            name = self.nodes[self.open[i]].tag
            if tag in ENDS.get(name, ()):
                self._close_to(i)
                break
            if name in SCOPES:
                break
        self._end_block(self.open[-1])
        if tag in VOID:
            return
        words = tuple(
            w for k, v in attrs if v and k in ("class", "id", "role", "aria-label", "itemprop") for w in re.findall(r"[a-z]+", v.lower())
        )
        self.nodes.append(Node(tag, words, len(self.open), self.open[-1]))
        self.open.append(len(self.nodes) - 1)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def _close_to(self, i: int) -> None:
        while len(self.open) > i:
            self._end_block(self.open.pop())

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                del self.silent[self.silent.index(tag) :]
                return
            around = any(self.nodes[i].tag == tag for i in self.open[1:])
            if not around or self.within.get(tag) or not NESTING.issuperset(self.silent):
                self.within[tag] = max(0, self.within.get(tag, 0) - 1)
                return
            self.silent = []  # the element around a button that was never closed
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE or tag in ("html", "body"):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.nodes[self.open[i]].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        if self.silent:
            return
        node = self.nodes[self.open[-1]]
        node.inline.append(data)
        if self.links:
            node.linked += len(data)


def features(pages: list[Page], words: dict[str, float]) -> np.ndarray:
    """One row per node of all pages: tag, attribute words, depth, density of the subtree, siblings and place."""
    nodes: list[Node] = []
    parent: list[int] = []
    root: list[int] = []
    own: list[int] = []
    marks: list[int] = []
    first: list[float] = []
    for page in pages:
        start = len(nodes)
        nodes += page.nodes
        parent += [start + max(n.parent, 0) for n in page.nodes]
        root += [start] * len(page.nodes)
        own += [0] * len(page.nodes)
        marks += [0] * len(page.nodes)
        first += [1.0] * len(page.nodes)
        for i, (at, text) in enumerate(page.blocks):
            own[start + at] += len(text)
            marks[start + at] += text.count(".") + text.count(",")
            first[start + at] = min(first[start + at], i / len(page.blocks))
    n = len(nodes)
    chars, links, size = own, [node.linked for node in nodes], [1] * n
    paragraphs = [int(node.tag == "p") for node in nodes]
    attribute = [sum(words.get(w, 0.0) for w in node.words) if node.words else 0.0 for node in nodes]
    inherited = attribute.copy()
    children = [0] * n
    alike: dict[tuple[int, str], int] = {}
    for i, node in enumerate(nodes):
        p = parent[i]
        if p != i:
            children[p] += 1
            inherited[i] = min(attribute[i], inherited[p])
        alike[p, node.tag] = alike.get((p, node.tag), 0) + 1
    for i in range(n - 1, -1, -1):  # children come after their parents
        p = parent[i]
        if p != i:
            chars[p] += chars[i]
            links[p] += links[i]
            marks[p] += marks[i]
            size[p] += size[i]
            paragraphs[p] += paragraphs[i]
            first[p] = min(first[p], first[i])
    above, top, length = np.array(parent), np.array(root), np.array(chars, dtype=float)
    codes = np.array([TAG_CODES.get(node.tag, len(TAGS)) for node in nodes])
    tags = np.eye(len(TAGS) + 1)[codes]
    return np.column_stack([
        tags, tags[above], attribute, inherited, [node.depth for node in nodes], np.log1p(length),
        np.array(links) / (length + 1), length / size, np.array(marks) / (length + 1), children, paragraphs,
        [alike[p, node.tag] for p, node in zip(parent, nodes)], length / (length[above] + 1), length / (length[top] + 1), first,
    ])


def decode(parent: list[int], margin: list[float]) -> list[bool]:
    """The likeliest kept nodes such that every ancestor of a kept node is kept. ``margin`` are log-odds."""
    keep, drop = list(margin), [-m for m in margin]
    for i in range(len(parent) - 1, 0, -1):
        keep[parent[i]] += max(keep[i], drop[i])
        drop[parent[i]] += drop[i]
    kept = [True] * len(parent)
    for i in range(1, len(parent)):
        kept[i] = kept[parent[i]] and keep[i] >= drop[i]
    return kept


@dataclass(frozen=True)
class TextModel:
    trees: boosting.BoostedTrees
    words: dict[str, float]


def main_texts(htmls: list[str | None], model: TextModel) -> list[str]:
    """Article text of each page: blocks in page order, one per line. Empty if the page has none or is null."""
    pages = [Page(html or "") for html in htmls]
    margin = model.trees.margin(features(pages, model.words)).tolist() if pages else []
    out, start = [], 0
    for page in pages:
        end = start + len(page.nodes)
        kept = decode([n.parent for n in page.nodes], margin[start:end])
        out.append("\n".join(text for at, text in page.blocks if kept[at]))
        start = end
    return out


#: Markup of the articles and of the furniture of composed pages; ``{t}`` takes a short text, ``{p}`` paragraphs, ``{l}`` links.
ARTICLES = (
    "<article><h1>{t}</h1>{p}</article>",
    '<article class="post"><header><h1>{t}</h1></header><div class="entry-content">{p}</div></article>',
    "<main><h1>{t}</h1>{p}</main>",
    '<main id="main"><article>{p}<h2>{t}</h2>{p}</article></main>',
    '<div id="content"><h1>{t}</h1><div class="article-body">{p}<ul><li>{t}</li><li>{t}</li></ul>{p}</div></div>',
    '<div class="story text"><h2>{t}</h2>{p}<blockquote>{t}</blockquote>{p}</div>',
    "<article><h1>{t}</h1><section>{p}</section><section><h2>{t}</h2>{p}</section></article>",
    "<article>{p}</article>",
    "<article><h1>{t}</h1><table><tr><td>{t}</td><td>{t}</td></tr></table>{p}</article>",
)
BEFORE = (
    "<nav><ul>{l}</ul></nav>",
    '<header class="site-header"><div>{t}</div><nav>{l}</nav></header>',
    "<header><h1>{t}</h1><p>{t}</p></header>",
    '<div class="ad">{t}</div>',
    '<div class="advert banner"><p>{t}</p></div>',
    '<div id="cookie-notice" class="notice"><p>{t}</p><button>OK</button></div>',
    '<div class="cookie consent banner">{t}</div>',
    '<ul class="menu">{l}</ul>',
    '<div class="breadcrumb">{l}</div>',
    '<form action="/search"><label>{t}</label><input name="q"></form>',
)
AFTER = (
    "<footer>{t}</footer>",
    '<footer class="site-footer"><p>{t}</p><ul>{l}</ul></footer>',
    "<aside><h3>{t}</h3><p>{t}</p></aside>",
    '<aside class="sidebar">{p}</aside>',
    '<div class="sidebar widget"><h3>{t}</h3><ul>{l}</ul></div>',
    '<section class="comments"><h2>{t}</h2><div class="comment"><b>{t}</b><p>{t}</p></div><div class="comment">{p}</div></section>',
    '<div id="comments"><ol><li class="comment">{p}</li><li class="comment"><p>{t}</p></li></ol></div>',
    '<div class="related"><h3>{t}</h3><ul>{l}</ul></div>',
    '<div class="newsletter subscribe"><form><p>{t}</p><input></form></div>',
    '<div class="share social">{l}</div>',
    '<div class="sponsored promo"><p>{t}</p></div>',
    '<div class="ad">{t}</div>',
)
#: Furniture that also stands inside articles.
WITHIN = ('<div class="ad">{t}</div>', "<aside><p>{t}</p></aside>", '<div class="share">{l}</div>', '<form><p>{t}</p><input></form>')


def composed_page(rng: np.random.Generator, texts: list[list[str]]) -> str:
    """A page of random layout filled with words of ``texts``; ``MARK`` stands before every piece of article text."""

    def text(most: int) -> str:
        words = texts[rng.integers(len(texts))]
        at = rng.integers(max(1, len(words) - most))
        return " ".join(words[at : at + rng.integers(1, most + 1)]).replace("&", "&amp;").replace("<", "&lt;")

    def fill(markup: str, mark: str) -> str:
        def part(m: re.Match) -> str:
            if m[1] == "t":
                return mark + text(25)
            if m[1] == "l":
                return "".join(f'<li><a href="/x">{mark}{text(2)}</a></li>' for _ in range(rng.integers(2, 8)))
            most, count = rng.choice([8, 25, 90]), rng.choice([1, 1, 2, 4, 7])
            out = "".join(f"<p>{mark}{text(most)}</p>" for _ in range(count))
            if mark == MARK and rng.random() < 0.15:
                out += fill(WITHIN[rng.integers(len(WITHIN))], "")
            return out

        return re.sub(r"\{([tpl])\}", part, markup)

    pick = lambda some, most: [some[i] for i in rng.permutation(len(some))[: rng.integers(0, most + 1)]]
    body = [fill(m, "") for m in pick(BEFORE, 4)]
    body.append(fill(ARTICLES[rng.integers(len(ARTICLES))], MARK))
    body += [fill(m, "") for m in pick(AFTER, 4)]
    html = "".join(body)
    if rng.random() < 0.3:
        html = f'<div class="wrapper page">{html}</div>'
    return html


def train(texts: list[str], seed: int = 11) -> TextModel:
    """Attribute word weights and boosted trees from composed pages; ``texts`` supply their words."""
    split = [t.split() for t in texts if t.strip()] or ["a text of some words. it has a few sentences, and no more.".split()]
    rng = np.random.default_rng(seed)
    pages, labels = [], []
    for _ in range(TRAINING_PAGES):
        page = Page(composed_page(rng, split))
        label = np.zeros(len(page.nodes), dtype=bool)
        for i, (at, text) in enumerate(page.blocks):
            label[at] |= MARK in text
            page.blocks[i] = (at, text.replace(MARK, ""))
        for i in range(len(label) - 1, 0, -1):
            label[page.nodes[i].parent] |= label[i]
        pages.append(page)
        labels.append(label)
    seen: dict[str, list[int]] = {}
    for page, label in zip(pages, labels):
        for node, good in zip(page.nodes, label):
            for w in set(node.words):
                seen.setdefault(w, [1, 1])[int(good)] += 1
    words = {w: float(np.log(good / bad)) for w, (bad, good) in seen.items()}
    return TextModel(boosting.fit(features(pages, words), np.concatenate(labels), rounds=40), words)


def model_for(pages: DataFrame, html: str = "html") -> TextModel:
    """A model whose composed pages draw their words from at most ``SAMPLE_PAGES`` of ``pages``."""
    rows = pages.select(F.col(html).alias("h")).where("h is not null").limit(SAMPLE_PAGES).collect()
    return train([text for r in rows for _, text in Page(r["h"]).blocks])


def extract(html: Column, model: TextModel) -> Column:
    """The main text of each page; empty for a null page."""

    @F.pandas_udf("string")
    def texts(pages: pd.Series) -> pd.Series:
        pages = list(pages)
        parts = [main_texts(pages[i : i + 200], model) for i in range(0, len(pages), 200)]
        return pd.Series([text for part in parts for text in part], dtype=object)

    return texts(html)
