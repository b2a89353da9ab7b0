"""The main text of web pages, by labelling the blocks of their trees.

A page becomes the sequence of its leaf blocks: runs of text between tags that end a
line. A linear-chain conditional random field tells from the tags, classes and roles
around a block, from its text and links, and from its neighbours whether it belongs to
the article. The most likely labelling of the whole page is kept (Viterbi).

The field is trained on labelled pages that ``sample_pages`` lays out in the manner of
common sites: the place of the article is known there because it was put there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.chain import fit, most_likely
from rentlens.llm.common import text_slices

#: Tags, comments and declarations. An attribute value in quotes may hold ">"; quotes elsewhere mean nothing.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>", re.DOTALL
)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_SPACE = re.compile(r"\s+")
#: Elements whose content is no text of the page.
_SILENT = set("script style noscript template svg math iframe object canvas title textarea select option datalist".split())
#: Their end tags. They are searched for directly, as code may hold what looks like another tag.
_END = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in _SILENT}
#: Elements within a line of text.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter output picture q ruby rt rp s "
    "samp small source span strike strong sub sup time tt u var wbr br button input".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group closes.
_CLOSES = {"body": {"head"}, "p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in class, id and role that name a part of a page.
_NAMES = {
    "menu": "nav menu navbar breadcrumb breadcrumbs toc pagination pager tabs navigation skip",
    "edge": "header footer masthead banner topbar copyright colophon foot legal contentinfo bottom",
    "side": "sidebar aside related widget recommended popular trending complementary rail more teaser",
    "notice": "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe signup paywall dialog toast",
    "advert": "ad ads advert advertisement sponsored sponsor promo banner-ad adsbygoogle promotion",
    "comment": "comment comments disqus reply replies discussion respond reader-comments",
    "share": "share social sharing tags meta byline author follow",
    "form": "form search login contact",
    "main": "article content main post entry story body text prose page-content article-body post-content",
}
_KIND_OF = {word: kind for kind, words in _NAMES.items() for word in words.split()}
_TAGS = ("article", "main", "section", "nav", "header", "footer", "aside", "form", "table", "ul", "ol", "dialog", "figure", "blockquote", "pre")
_LEAVES = ("p", "li", "h1", "h2", "h3", "h4", "td", "div", "figcaption", "blockquote", "pre")
_HIDDEN = "hidden"
_FEATURES = [*("in " + t for t in _TAGS), *("leaf " + t for t in _LEAVES), *_NAMES, _HIDDEN]
_AT = {name: i for i, name in enumerate(_FEATURES)}
_TEXT = 8
_OWN = len(_FEATURES) + _TEXT
#: Features that speak against a block because of what is around it.
_AROUND = np.array([not f.startswith("leaf ") and f not in ("in article", "in main", "main") for f in _FEATURES])


#: What ``_marks`` found before: attributes repeat from page to page.
_SEEN: dict[str, frozenset[str]] = {}


def _marks(attributes: str) -> frozenset[str]:
    """Which parts of a page the attributes of a tag name."""
    if attributes in _SEEN:
        return _SEEN[attributes]
    found = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and re.search(r"display\s*:\s*none", value):
            found.add(_HIDDEN)
        elif name in ("class", "id", "role"):
            for word in re.split(r"[\s_]+", value):
                found |= {_KIND_OF[part] for part in (word, *word.split("-")) if part in _KIND_OF}
    if len(_SEEN) > 50_000:
        _SEEN.clear()
    _SEEN[attributes] = frozenset(found)
    return _SEEN[attributes]


def blocks(html: str) -> list[tuple[str, np.ndarray]]:
    """Text and features of every leaf block, in page order."""
    out: list[tuple[str, np.ndarray]] = []
    open_tags: list[tuple[str, frozenset[str]]] = []
    text: list[str] = []
    linked = 0
    links = 0

    def end() -> None:
        nonlocal linked, links
        line = _SPACE.sub(" ", "".join(text)).strip()
        text.clear()
        if line:
            x = np.zeros(_OWN)
            for tag, marks in open_tags:
                if tag in _TAGS:
                    x[_AT["in " + tag]] = 1
                for mark in marks:
                    x[_AT[mark]] = 1
            leaf = next((tag for tag, _ in reversed(open_tags) if tag in _LEAVES), "")
            if leaf:
                x[_AT["leaf " + leaf]] = 1
            words = line.count(" ") + 1
            x[-_TEXT:] = (
                min(1, np.log1p(len(line)) / 7), words < 4, words > 15, min(1, linked / len(line)), links > 0,
                line[-1] in ".!?:\"”»", "©" in line, min(1, line.count("|") + line.count("·")),
            )
            out.append((line, x))
        linked = links = 0

    at, link_depth = 0, 0
    while m := _TAG.search(html, at):
        closing, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
        if m.start() > at:
            part = unescape(html[at : m.start()])
            text.append(part)
            linked += len(part) if link_depth else 0
        at = m.end()
        if not tag:
            continue
        if tag == "a":
            link_depth = 0 if closing else 1
            links += not closing
        if tag == "br":
            text.append(" ")
        if tag in _SILENT and not closing and not attributes.endswith("/"):
            over = _END[tag].search(html, at)
            at = over.end() if over else len(html)
        elif tag not in _INLINE:
            end()
            if closing:
                place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
                if place is not None:
                    del open_tags[place:]
            elif tag not in _VOID:
                while open_tags and open_tags[-1][0] in _CLOSES.get(tag, ()):
                    open_tags.pop()
                open_tags.append((tag, _marks(attributes)))
    if at < len(html):
        text.append(unescape(html[at:]))
    end()
    if len(out) > 2:
        # What is around all blocks, like a form over the whole page, tells none of them apart.
        everywhere = np.flatnonzero(_AROUND & np.all([x[: len(_FEATURES)] for _, x in out], axis=0))
        for _, x in out:
            x[everywhere] = 0
    return out


def _rows(found: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Own features, those of both neighbours' texts, and a constant."""
    x = np.stack([f for _, f in found])
    near = np.vstack([np.zeros((1, _OWN)), x, np.zeros((1, _OWN))])
    return np.hstack([x, near[:-2, -_TEXT:], near[2:, -_TEXT:], np.ones((len(x), 1))])


def _prose(rng: np.random.Generator, words: int) -> str:
    """Invented sentences: only their shape matters to the field."""
    out = ["".join(rng.choice(list("aeioulnrstdm"), rng.integers(2, 10))) for _ in range(words)]
    for i in range(0, words, 11):
        out[i] = out[i].capitalize()
        out[min(words - 1, i + 10)] += "."
    return " ".join(out)


def sample_pages(count: int, seed: int = 5) -> Iterator[tuple[str, list[str]]]:
    """Made-up pages in varied layouts, each with the blocks of its article."""
    rng = np.random.default_rng(seed)

    def pick(*options):
        return options[rng.integers(len(options))]

    def items(low: int, high: int) -> str:
        names = [_prose(rng, int(rng.integers(1, 5)))[:40] for _ in range(rng.integers(low, high))]
        return "".join(f'<li><a href="/x">{name}</a></li>' for name in names)

    def boxed(name: str, body: str) -> str:
        return f'<div class="{name}">{body}</div>'

    def short() -> str:
        return f"<p>{_prose(rng, int(rng.integers(2, 30)))}</p>"

    def plain() -> str:
        return pick(_prose(rng, int(rng.integers(3, 30))), short())

    def choose(parts: list[str]) -> str:
        return "".join(parts[i] for i in rng.permutation(len(parts))[: rng.integers(1, len(parts))])

    for _ in range(count):
        before = [
            pick(f"<nav><ul>{items(2, 9)}</ul></nav>", boxed(pick("menu", "navbar", "nav-main"), f"<ul>{items(2, 9)}</ul>")),
            f"<header>{pick('', '<h1>' + _prose(rng, 2) + '</h1>')}{short()}</header>",
            boxed(pick("ad", "advert", "sponsored", "promo"), plain()),
            boxed(pick("cookie-notice", "cookie-banner", "consent", "newsletter"), plain() + "<button>OK</button>"),
            boxed("breadcrumb", '<a href="/">' + _prose(rng, 1) + "</a> &gt; " + _prose(rng, 2)),
        ]
        after = [
            f"<footer>{pick('&copy; ', '')}{_prose(rng, int(rng.integers(3, 20)))}</footer>",
            boxed(pick("footer", "site-footer"), plain()),
            pick(f"<aside><h3>{_prose(rng, 2)}</h3><ul>{items(2, 7)}</ul></aside>", f"<aside>{short()}</aside>", boxed("sidebar", short() + f"<ul>{items(2, 7)}</ul>")),
            pick(f'<section id="comments"><h2>{_prose(rng, 2)}</h2>{short()}{short()}</section>', boxed("comments", boxed("comment", short()) + boxed("comment", short()))),
            f"<form><label>{_prose(rng, 2)}</label><input name=q><p>{_prose(rng, 5)}</p><button>{_prose(rng, 1)}</button></form>",
            boxed("related", f"<h3>{_prose(rng, 2)}</h3><ul>{items(2, 6)}</ul>"),
        ]
        texts, body = [], []
        for k in range(int(rng.integers(1, 9))):
            n = int(pick(1, 3, 8, 20, 40, 90))
            line = _prose(rng, n)
            tag = "h1" if k == 0 and rng.random() < 0.7 else pick("p", "p", "p", "p", "h2", "li", "blockquote", "div")
            shown = line.replace(" ", ' <a href="/y">', 1) + "</a>" if n > 8 and rng.random() < 0.2 else line
            texts.append(line)
            body.append(f"<ul><li>{shown}</li></ul>" if tag == "li" else f"<{tag}>{shown}</{tag}>")
            if rng.random() < 0.08:
                body.append(pick(boxed("ad", plain()), boxed("share", f"<a href=/s>{_prose(rng, 1)}</a>"), f"<aside>{short()}</aside>"))
        open_tag, close_tag = pick(
            ("<article>", "</article>"), ("<article>", "</article>"), ("<main>", "</main>"), ("<main><article>", "</article></main>"),
            ('<div class="content">', "</div>"), ('<div id="main"><div class="post">', "</div></div>"), ('<div class="article-body">', "</div>"), ("<div>", "</div>"),
        )
        yield f"<html><head><title>{_prose(rng, 3)}</title></head><body>{choose(before)}{open_tag}{''.join(body)}{close_tag}{choose(after)}</body></html>", texts


class ArticleModel:
    """The trained field."""

    def __init__(self, pages: Iterator[tuple[str, list[str]]] | None = None) -> None:
        """Learn from pages and the blocks of their articles; by default from ``sample_pages``."""
        made = []
        for page, texts in sample_pages(700) if pages is None else pages:
            if found := blocks(page):
                made.append((_rows(found), np.array([float(t in set(texts)) for t, _ in found])))
        weight = 1 / sum(len(y) for _, y in made)
        self.w, self.step = fit([x for x, _ in made], [y for _, y in made], [np.full(len(y), weight) for _, y in made])

    def extract(self, html: str) -> str:
        """The article's blocks, joined by an empty line; empty if there is none."""
        found = blocks(html)
        if not found:
            return ""
        labels = most_likely(_rows(found) @ self.w, self.step)
        return "\n\n".join(line for (line, _), label in zip(found, labels, strict=True) if label)


def main_texts(pages: DataFrame, model: ArticleModel, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text)``: the article of every page, one row per input row.

    Character references are decoded and white space within a block is one space.
    NULL and empty pages give an empty text, an empty table an empty one. Other columns are
    ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("text"),
    )

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 4 << 20):
            texts = [model.extract(h) for h in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return rows.mapInArrow(look, "page_id long, url string, text string")
