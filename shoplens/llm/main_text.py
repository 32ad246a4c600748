"""The main text of web pages, by gradient-boosted trees over the nodes of the page.

A page becomes a tree of blocks. Each block is described by its tag, the
words in its attributes, its depth, the density of text and links below it and
its place among its siblings. Boosted trees give the log odds that a block
belongs to the article. Decoding goes from the leaves up: for each block
the best consistent choice is either to take it whole, to leave it whole,
or to let its children choose. So no block is in the article while a block
around it was thrown out, and the other way round.

Pages carry no labels. The trees learn from pages composed of sampled real
paragraphs: an article among menus, adverts, notices, comments and other
blocks in many arrangements, where the place of every paragraph is known.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.llm.boosting import BoostedTrees
from shoplens.llm.page_samples import MARK, labelled_pages

# Elements whose content is never text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "math", "iframe", "object", "canvas", "audio", "video",
          "textarea", "select", "option", "datalist", "button"}
# Elements whose content the parser must not read as markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "img"}
# A start tag in the first column ends an open element of the second without an end tag.
CLOSES = {**dict.fromkeys(("p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "section",
                           "article", "aside", "header", "footer", "nav", "main", "form", "hr", "address", "figure"), {"p"}),
          "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
# Elements that an unclosed inner element does not reach beyond.
FENCES = {"ul", "ol", "dl", "table", "td", "th", "div", "section", "article", "aside", "header", "footer", "nav", "main", "form", "body"}

# Words in class, id and role that speak for or against the article.
ATTRIBUTE_WORDS = [
    ("article content entry post story main text body prose reader", "content"),
    ("nav menu breadcrumb pagination pager toc tabs skip links", "menu"),
    ("sidebar side aside rail widget related recommended popular more trending", "side"),
    ("ad ads advert advertisement sponsor sponsored promo banner affiliate", "advert"),
    ("comment comments reply replies discussion respond disqus reviews", "comment"),
    ("cookie consent notice alert gdpr popup modal overlay newsletter subscribe signup paywall", "notice"),
    ("footer header masthead copyright legal colophon share social author byline tags meta", "frame"),
    ("form search login contact", "form"),
]
TAG_GROUPS = [("article main", "content"), ("nav menu", "menu"), ("aside", "side"), ("header footer", "frame"),
              ("form fieldset dialog", "form"), ("p blockquote pre", "paragraph"), ("h1 h2 h3 h4 h5 h6", "heading"), ("ul ol li dl dt dd", "list"),
              ("table tr td th tbody thead", "table")]
_WORD_GROUP = {w: i for i, (group, _) in enumerate(ATTRIBUTE_WORDS) for w in group.split()}
_TAG_GROUP = {w: i for i, (group, _) in enumerate(TAG_GROUPS) for w in group.split()}

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
                    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>])*+)(?:>|\Z)", re.S)
_NAMES = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ATTRIBUTE = re.compile(r"([^\s=/>\"'][^\s=/>]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_NO_DISPLAY = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)


@dataclass(slots=True)
class Block:
    """An element that is not inline, or a run of text between such elements (tag ``#text``)."""

    tag: str
    names: str = ""
    depth: int = 0
    children: list[Block] = field(default_factory=list)
    text: str = ""
    linked: int = 0


def parse(page: str) -> Block:
    """The page as a tree of blocks. Bad markup never fails: stray end tags are skipped, open elements end with the page."""
    root = Block("body")
    stack, pieces, at, linked, links = [root], [], 0, 0, 0
    # End tags of blocks beyond the greatest depth close nothing.
    unopened: Counter[str] = Counter()

    def flush() -> None:
        nonlocal pieces, linked
        text = " ".join(entities.unescape("".join(pieces)).split())
        if text:
            stack[-1].children.append(Block("#text", depth=len(stack), text=text, linked=min(linked, len(text))))
        pieces, linked = [], 0

    def add(text: str) -> None:
        nonlocal linked
        pieces.append(text)
        if links:
            linked += len(text)

    while match := _TOKEN.search(page, at):
        add(page[at:match.start()])
        at = match.end()
        end, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        # What may stand in a head is hidden or void by itself, so an open head needs no end.
        hidden = not end and tag != "head" and _hides(attributes)
        if tag in HIDDEN or hidden and (tag in INLINE or tag in VOID or tag in ("html", "body") or attributes.endswith("/")):
            if not end and tag not in VOID and not attributes.endswith("/"):
                at = _skip(page, at, tag, stack[-1].tag)
            continue
        if tag in INLINE:
            links = max(0, links + (tag == "a") * (-1 if end else 1))
            continue
        flush()
        links = 0
        if tag in VOID:
            continue
        if end:
            if unopened[tag]:
                unopened[tag] -= 1
                continue
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth and not any(b.tag in FENCES for b in stack[depth + 1:] if tag not in FENCES):
                del stack[depth:]
            continue
        if tag in ("html", "head", "body"):
            continue
        while len(stack) > 1 and stack[-1].tag in CLOSES.get(tag, ()):
            stack.pop()
        names = " ".join(filter(None, (x for m in _NAMES.findall(attributes) for x in m)))
        block = Block(tag, names, len(stack))
        # A hidden block ends as any other does, but hangs on no tree.
        if not hidden:
            stack[-1].children.append(block)
        # Very deep nesting is flattened: its blocks become siblings.
        if hidden or len(stack) < 200:
            stack.append(block)
        else:
            unopened[tag] += 1
    add(page[at:])
    flush()
    return root


def _hides(attributes: str) -> bool:
    """Whether an element with these attributes is hidden: by the attribute for it, its own style or aria-hidden."""
    lower = attributes.lower()
    if "hidden" not in lower and "display" not in lower:
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value.strip().lower() == "true" or name == "style" and _NO_DISPLAY.search(value):
            return True
    return False


def _end_tag(page: str, at: int, stop: int, tag: str) -> re.Match | None:
    """The end tag, before ``stop``, of an element that begins before ``at``; nested ones of the same name have their own."""
    depth = 1
    for match in re.compile(rf"<(/?){re.escape(tag)}(?=[\s/>])[^>]*>?", re.I).finditer(page, at, stop):
        depth += -1 if match[1] else int(tag not in RAW)
        if depth == 0:
            return match
    return None


def _skip(page: str, at: int, tag: str, parent: str) -> int:
    """The place after the element that begins before ``at``. One without an end tag ends with its parent; at the top it hides nothing."""
    own = _end_tag(page, at, len(page), tag)
    if tag in RAW:
        return own.end() if own else len(page)
    outer = _end_tag(page, at, own.start() if own else len(page), parent)
    return outer.start() if outer else own.end() if own else at


def describe(root: Block) -> tuple[list[Block], np.ndarray]:
    """All blocks with text, parents before children, and a row of features for each."""
    blocks: list[Block] = []
    rows: list[list[float]] = []

    def visit(block: Block, above: np.ndarray, place: int, siblings: int) -> tuple[int, int, int, int, int]:
        own = np.zeros(len(ATTRIBUTE_WORDS) + len(TAG_GROUPS))
        for word in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", block.names).lower()):
            if (group := _WORD_GROUP.get(word)) is not None:
                own[group] = 1
        if (group := _TAG_GROUP.get(block.tag)) is not None:
            own[len(ATTRIBUTE_WORDS) + group] = 1
        number = len(blocks)
        blocks.append(block)
        rows.append([])
        chars, linked, nodes, stops = len(block.text), block.linked, 1, sum(map(block.text.count, ".,;!?"))
        around = np.maximum(above, own)
        longest = chars
        for i, child in enumerate(block.children):
            c, k, n, s, m = visit(child, around, i, len(block.children))
            chars, linked, nodes, stops, longest = chars + c, linked + k, nodes + n, stops + s, max(longest, m)
        rows[number] = [*own, *above, block.depth, np.log1p(chars), linked / max(chars, 1), np.log1p(chars / nodes),
                        100 * stops / max(chars, 1), np.log1p(longest), place, siblings - place, len(block.children)]
        return chars, linked, nodes, stops, longest

    visit(root, np.zeros(len(ATTRIBUTE_WORDS) + len(TAG_GROUPS)), 0, 1)
    return blocks, np.array(rows, np.float32)


def decode(root: Block, odds: dict[int, float]) -> list[str]:
    """Texts of the chosen blocks in page order: the consistent choice with the greatest sum of log odds."""
    def best(block: Block) -> tuple[float, float, float, list[str], list[str]]:
        """(score if taken whole, if left whole, of the best choice, its texts, all texts)."""
        own = odds[id(block)]
        if not block.children:
            return own, -own, abs(own), [block.text] if own > 0 else [], [block.text]
        parts = [best(c) for c in block.children]
        take, leave = own + sum(p[0] for p in parts), -own + sum(p[1] for p in parts)
        split = sum(p[2] for p in parts)
        everything = [t for p in parts for t in p[4]]
        chosen = max((take, everything), (leave, []), (split, [t for p in parts for t in p[3]]), key=lambda x: x[0])
        return take, leave, chosen[0], chosen[1], everything

    return best(root)[3]


def extract(pages: list[str], model: BoostedTrees) -> list[str]:
    """The main text of each page: its blocks in page order, joined by a blank."""
    trees = [parse(p) for p in pages]
    described = [describe(t) for t in trees]
    odds = model.log_odds(np.concatenate([f for _, f in described])) if described else np.empty(0)
    out, at = [], 0
    for tree, (blocks, _) in zip(trees, described, strict=True):
        own = {id(b): float(x) for b, x in zip(blocks, odds[at:at + len(blocks)], strict=True)}
        at += len(blocks)
        out.append(" ".join(filter(None, decode(tree, own))))
    return out


def article_shares(root: Block) -> list[float]:
    """For each block, in the order of ``describe``, how much of its text is the article's. Takes the marks away."""
    shares: list[float] = []

    def visit(block: Block) -> tuple[int, int]:
        number = len(shares)
        shares.append(0.0)
        mine = block.text.startswith(MARK)
        block.text = block.text.replace(MARK, "")
        block.linked = min(block.linked, len(block.text))
        total, article = len(block.text), len(block.text) * mine
        for child in block.children:
            t, a = visit(child)
            total, article = total + t, article + a
        shares[number] = article / max(total, 1)
        return total, article

    visit(root)
    return shares


def train(pages: DataFrame, samples: int = 400, composed: int = 1500, html: str = "html", seed: int = 5) -> BoostedTrees | None:
    """Trees fitted on ``composed`` pages made of the paragraphs of at most ``samples`` pages, chosen by hash.

    None if no page has a paragraph to learn from.
    """
    rows = pages.where(F.length(html) > 0).select(F.substring(html, 1, 50_000).alias("html"), F.xxhash64(html).alias("ticket"))
    # Only the tickets are ranked; the pages follow once it is known which are few enough to fetch.
    last = rows.select("ticket").distinct().orderBy("ticket").limit(samples).agg(F.max("ticket")).first()[0]
    chosen = rows.where(F.col("ticket") <= last).dropDuplicates(["ticket"]).orderBy("ticket").collect() if last is not None else []
    paragraphs = [b.text for r in chosen for b in describe(parse(r.html))[0] if len(b.text) > 20]
    features, shares = [], []
    for page in labelled_pages(paragraphs, composed, seed):
        tree = parse(page)
        shares += article_shares(tree)
        features.append(describe(tree)[1])
    return BoostedTrees.fit(np.concatenate(features), np.array(shares)) if features else None


def main_text(model: BoostedTrees | None, pages: DataFrame, html: str = "html") -> Column:
    """Column with the main text of each page; empty where the page is null, empty or has none."""
    if model is None:
        return F.lit("")
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(found: pd.Series) -> pd.Series:
        texts = [p or "" for p in found]
        return pd.Series([t for i in range(0, len(texts), 500) for t in extract(texts[i:i + 500], shared.value)], dtype=object)

    return F.pandas_udf(run, StringType())(F.coalesce(F.col(html), F.lit("")))
