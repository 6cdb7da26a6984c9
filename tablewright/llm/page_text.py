"""The main text of web pages, by a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks of text. Each block is described
by the tags, classes and ids of its ancestors and by its text (length, share of
links, punctuation). The field weighs these features together with the change
from one block to the next, and Viterbi decoding finds the best labelling of the
page as a whole, so a short paragraph amid an article stays and a long advert
between menus goes.

It is trained on labelled pages: layouts with a label for each block, and up to
``SAMPLE_PAGES`` of the pages at hand whose own markup says which part is the
article. Only this training is bounded; every page is decoded whole.

Defined results: a NULL or empty page, and one without an article, has an empty
text. Unclosed and wrongly nested tags are accepted, ``head`` and ``body`` may be
left out. Repeated rows are decoded each. An empty table gives an empty result.
Other columns are passed on unless they have the name of a result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

SAMPLE_PAGES = 300
SILENT = {"script", "style", "head", "title", "noscript", "template", "iframe", "svg", "object"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# What a page's head may hold; anything else starts its body, with or without a tag for it.
IN_HEAD = {"base", "link", "meta", "title", "style", "script", "noscript", "template"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
    "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
ASIDE = re.compile(
    r"(^|[-_ ])(ads?|advert\w*|banner|promo\w*|sponsor\w*|side-?bar|menu|nav\w*|breadcrumbs?|header|footer|cookies?|consent|notice|"
    r"alert|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|form|login|search|widget|pagination|tags)($|[-_ ])"
)
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "textarea", "dialog", "menu"}

# Labelled layouts, made up to show what pages call their parts. A block is its
# ancestors, the number of its words and whether it belongs to the main text.
LAYOUTS = [
    [("nav ul li", 1, 0)] * 4 + [("div.ad", 12, 0), ("article h1", 7, 1), *[("article p", 40, 1)] * 4, ("footer", 9, 0)],
    [("header h1", 3, 0), ("nav a", 1, 0), ("main h1", 6, 1), ("main p", 60, 1), ("main p", 2, 1), ("aside.sidebar p", 30, 0), ("footer p", 9, 0)],
    [("div#cookie-notice p", 25, 0), ("div.header a", 2, 0), ("div#content h2", 5, 1), *[("div#content p", 45, 1)] * 3, ("div.comments p", 40, 0), ("div.comments p", 9, 0)],
    [("ul.menu li", 1, 0), ("div.post h1", 6, 1), ("div.post p", 50, 1), ("div.post blockquote", 20, 1), ("div.post li", 8, 1), ("div.related li", 6, 0), ("form.newsletter p", 12, 0)],
    [("div.breadcrumbs a", 1, 0), ("article h1", 8, 1), ("article p", 50, 1), ("article aside p", 30, 0), ("article div.ad", 14, 0), ("article p", 35, 1), ("section#comments p", 45, 0), ("footer", 6, 0)],
    [("div.banner p", 15, 0), ("article header h1", 8, 1), ("article p", 3, 1), ("article p", 40, 1), ("article form p", 6, 0), ("article footer p", 8, 0), ("article section.comments p", 30, 0)],
    [("div.alert p", 18, 0), ("td.nav a", 1, 0), ("td.story p", 50, 1), ("td.story p", 30, 1), ("td.sidebar p", 20, 0), ("div.footer p", 10, 0)],
]


class _Blocks(HTMLParser):
    """Collects a page's leaf blocks: (ancestors, text, characters inside links)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[tuple[str, ...], str, int]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((tuple(label for tag, label in self.open if tag not in INLINE), text, self.linked))
        self.parts, self.linked = [], 0

    def leave(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and what it holds, unless a ``within`` tag holds it."""
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in within:
                return

    def in_head(self) -> bool:
        return bool(self.open) and self.open[-1][0] == "head"

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or self.in_head() and tag not in IN_HEAD:
            self.leave("head")
        if tag in ("br", "hr", "img"):
            self.parts.append(" ")
        if tag not in INLINE and tag not in VOID:
            self.flush()
            self.leave("p", ("div", "section", "article", "main", "aside", "td", "li", "blockquote", "body"))
            if tag == "li":
                self.leave("li", ("ul", "ol", "menu"))
        if tag not in VOID:
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            self.open.append((tag, f"{tag}.{named}" if named else tag))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE and tag not in VOID:
            self.flush()
        self.leave(tag, () if tag not in INLINE else ("p", "div", "li", "td", "article", "section"))

    def handle_data(self, data: str) -> None:
        if self.in_head() and data.strip():
            self.leave("head")
        if not any(tag in SILENT for tag, _ in self.open):
            self.parts.append(data)
            if any(tag == "a" for tag, _ in self.open):
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[tuple[str, ...], str, int]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return parser.blocks


def _features(ancestors: tuple[str, ...], text: str, linked: int) -> list[str]:
    found = {"own " + re.split(r"[.#]", ancestors[-1])[0] if ancestors else "own none"}
    for label in ancestors:
        tag, _, named = label.replace("#", ".").partition(".")
        found.add("in " + tag)
        found.update("named " + word for word in re.findall(r"[a-z]+", named))
        if tag in ASIDE_TAGS and not (tag == "header" and "article" in ancestors) or ASIDE.search(named):
            found.add("beside the text")
    found.add(f"words {min(len(text.split()), 64).bit_length()}")
    found.add(f"links {round(4 * min(linked / max(len(text), 1), 1))}")
    found.add("sentence" if text[-1:] in ".!?…\"”" else "no sentence")
    return sorted(found)


def _marked(ancestors: tuple[str, ...]) -> int | None:
    """Whether the page's own markup puts a block in the article."""
    inside = [k for k, label in enumerate(ancestors) if re.split(r"[.#]", label)[0] in ("article", "main")]
    if not inside:
        return 0
    return int(not any(re.split(r"[.#]", x)[0] in ASIDE_TAGS - {"header"} or ASIDE.search(x.partition(".")[2]) for x in ancestors))


class ChainField:
    """A two-label linear-chain conditional random field over named features."""

    def __init__(self) -> None:
        self.place: dict[str, int] = {}
        self.weights = np.zeros((0, 2))
        self.change = np.zeros((2, 2))

    def scores(self, page: list[list[str]]) -> np.ndarray:
        known = [[self.place[f] for f in block if f in self.place] for block in page]
        return np.array([self.weights[k].sum(axis=0) for k in known]).reshape(-1, 2)

    def fit(self, pages: list[tuple[list[list[str]], list[int]]], rounds: int = 12, rate: float = 0.2) -> ChainField:
        """Maximise the likelihood of the labels by gradient steps, one page at a time."""
        for page, _ in pages:
            for block in page:
                for feature in block:
                    self.place.setdefault(feature, len(self.place))
        self.weights = np.zeros((len(self.place), 2))
        for turn in range(rounds):
            step = rate / (1 + turn)
            for page, labels in pages:
                unary, n = self.scores(page), len(page)
                ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
                ahead[0] = unary[0]
                for k in range(1, n):
                    ahead[k] = unary[k] + np.logaddexp(*(ahead[k - 1][:, None] + self.change))
                for k in range(n - 2, -1, -1):
                    behind[k] = np.logaddexp(*(self.change + unary[k + 1] + behind[k + 1]).T)
                total = np.logaddexp(*ahead[-1])
                share = np.exp(ahead + behind - total)
                want = np.eye(2)[labels]
                for block, off in zip(page, want - share):
                    self.weights[[self.place[f] for f in block]] += step * off
                for k in range(1, n):
                    both = np.exp(ahead[k - 1][:, None] + self.change + unary[k] + behind[k] - total)
                    self.change += step * (np.outer(want[k - 1], want[k]) - both) / n
            self.weights *= 0.999
        return self

    def decode(self, page: list[list[str]]) -> list[int]:
        """The most probable labels of a page's blocks (Viterbi)."""
        if not page:
            return []
        unary, back = self.scores(page), []
        best = unary[0]
        for row in unary[1:]:
            paths = best[:, None] + self.change
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        labels = [int(best.argmax())]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def fit_extractor(pages: list[str]) -> ChainField:
    """A field trained on the built-in layouts and on pages whose markup names their article."""
    examples = [
        ([_features(tuple(where.split()), "word " * (n - 1) + ("word." if n > 4 else "word"), 5 * n if n < 3 and not kept else 0)
          for where, n, kept in layout], [kept for *_, kept in layout])
        for layout in LAYOUTS
    ] * 10
    for html in pages:
        blocks = page_blocks(html)
        labels = [_marked(ancestors) for ancestors, *_ in blocks]
        if any(labels):
            examples.append(([_features(*block) for block in blocks], labels))
    return ChainField().fit(examples)


def extract_text(field: ChainField, html: str | None) -> str:
    blocks = page_blocks(html)
    labels = field.decode([_features(*block) for block in blocks])
    return "\n".join(text for (_, text, _), kept in zip(blocks, labels) if kept)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with its html replaced by ``text``, the main text, and ``n_chars``."""
    sample = pages.select(html_col).where(F.col(html_col).isNotNull()).limit(SAMPLE_PAGES).collect()
    field = fit_extractor([row[0] for row in sample])
    others = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [extract_text(field, html) for html in batch["html"]]
            yield batch[others].assign(text=text, n_chars=[len(t) for t in text])

    columns = ", ".join(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others)
    return pages.select(*[F.col(f"`{c}`") for c in others], F.col(html_col).alias("html")).mapInPandas(
        extract, f"{columns}, text string, n_chars bigint"
    )
