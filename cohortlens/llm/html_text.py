"""Main text of web pages by the maximum-scoring subsequence.

A page is a row of words and tags. Words score positive and tags negative; how
much depends on the element they belong to and is learned from pages that mark
their content themselves, with ``article`` or ``main``. One scan finds the
contiguous region with the highest sum. Menus, adverts, forms, notices and
comments that are marked as such are no part of the row, unless they hold the
page's content. The region is then widened to the ends of the element that it
lies in, so short closing lists or a byline aren't lost.
"""

from __future__ import annotations

import html as references
import re
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|([^<]+|<)""", re.DOTALL)
#: Elements whose content is no page text; it ends at their own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select"}
#: Elements that hold others; only these are tracked as open.
HOLDERS = {"article", "main", "nav", "header", "footer", "aside", "form", "section", "div", "ul", "ol", "table", "dialog", "figure", "head", "body"}
ASIDE = {"nav", "footer", "aside", "form", "dialog", "head"}
#: Elements that start a new block of text.
BLOCKS = HOLDERS | {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "dl", "dt", "dd", "blockquote", "pre", "hr", "figcaption", "address", "caption"}
#: Names that mark an element as no content, and words that change nothing in them.
ASIDE_WORD = r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|menu|nav|navbar|navigation|breadcrumbs?|sidebar|comments?|footer|share|social|related|newsletter|subscribe|popup|modal|login|search)"
PLAIN_WORD = r"(?:site|main|page|top|bottom|left|right|primary|secondary|box|bar|block|widget|section|area|container|wrapper|inner|list|links?|buttons?|icons?|form|signup|posts|slot|unit|\d+)"
#: A whole class, id, role or label: "cookie-banner", but not "has-sidebar" or "social-policy".
ASIDE_NAME = re.compile(rf"(?:{PLAIN_WORD}[-_]+)*{ASIDE_WORD}(?:[-_]+(?:{ASIDE_WORD}|{PLAIN_WORD}))*")
MARK = re.compile(r"""\b(class|id|role|aria-label)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
NAMES = BLOCKS | {"a", "b", "i", "em", "strong", "span", "br", "img", "td", "th", "label", "button", "input", "code", "html", "meta", "link"}
#: What a tag costs at most, in words.
TAG_COST = 3.0


def marked_aside(attributes: str) -> bool:
    """Whether a class, id, role or label as a whole names no content."""
    for name, value in MARK.findall(attributes):
        names = value.strip("\"'").lower().split()
        if any(ASIDE_NAME.fullmatch(x) for x in (["-".join(names)] if name.lower() == "aria-label" else names)):
            return True
    return False


class Holder:
    """An element that holds others, and how many words stand in it."""

    __slots__ = ("name", "parent", "labelled", "aside", "words")

    def __init__(self, name: str, parent: Holder | None, aside: bool):
        self.name, self.parent, self.aside, self.words = name, parent, aside, 0
        self.labelled = name in ("article", "main") or parent is not None and parent.labelled


def keep_content(holders: list[Holder]) -> None:
    """Settle which elements are aside. One that holds the page's ``main`` or
    longest ``article``, or most words of a page without either, never is."""
    for h in reversed(holders[1:]):
        h.parent.words += h.words
    for name in ("main", "article"):
        if content := max((h for h in holders if h.name == name and h.words), key=lambda h: h.words, default=None):
            while content:
                content.aside, content = False, content.parent
            break
    else:
        for h in holders:
            h.aside = h.aside and 2 * h.words <= holders[0].words
    for h in holders[1:]:
        h.aside = h.aside or h.parent.aside


def tokens_of(page: str) -> list[tuple[str, str, str, Holder]]:
    """``kind, name, text, holder`` of each tag and piece of text.

    ``holder`` is the innermost element around it that holds others. An element
    that holds none is one ``break``. An end tag closes everything opened since.
    """
    holders = [Holder("", None, False)]
    parts, opened, at, inner = [], holders[:], 0, "body"
    while m := TOKEN.search(page, at):
        at = m.end()
        name = (m[2] or "").lower()
        if m[4]:
            opened[-1].words += len(m[4].split())
            parts.append(("text", inner, m[4], opened[-1]))
            continue
        if not name:
            continue
        if name in RAW:
            if not m[1] and (end := re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)):
                at = end.end()
            elif not m[1] and name in ("script", "style"):
                break
            continue
        if name in HOLDERS:
            if m[1]:
                for i in range(len(opened) - 1, 0, -1):
                    if opened[i].name == name:
                        del opened[i:]
                        break
            else:
                off = name in ASIDE or name not in ("body", "article", "main") and marked_aside(m[3]) or name == "header" and not opened[-1].labelled
                holders.append(Holder(name, opened[-1], off))
                opened.append(holders[-1])
        inner = name if not m[1] else "body"
        parts.append(("tag", name, "", opened[-1]))
    keep_content(holders)
    found, was_aside = [], False
    for kind, name, text, holder in parts:
        if kind == "tag" and (holder.aside or was_aside):
            found.append(("break", "", "", holder))
        elif not holder.aside:
            found.append((kind, name, text, holder))
        was_aside = holder.aside
    return found


def _key(kind: str, name: str) -> str:
    return f"{kind} {name if name in NAMES else 'other'}"


def learn_weights(pages: DataFrame, html: str = "html") -> dict[str, float]:
    """Weights by kind and element name, from all pages that mark their
    content: a word's is the share of such words inside the marks, a tag's is
    the share of such tags outside, times ``-TAG_COST``. Names are a fixed
    list, so the table has under 200 entries at any size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                found = tokens_of(page)
                if any(t[3].labelled for t in found):
                    for kind, name, text, holder in found:
                        seen[_key(kind, name), holder.labelled] += len(text.split()) if text else 1
        rows = [(k, n if inside else 0, 0 if inside else n) for (k, inside), n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))], names=["key", "inside", "outside"])

    counts = pages.where(F.col(html).isNotNull()).select(html).mapInArrow(count, "key string, inside long, outside long")
    rows = counts.groupBy("key").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect()
    weights = {}
    for r in rows:
        inside = (r.inside + 0.01) / (r.inside + r.outside + 0.02)
        weights[r.key] = inside if r.key.startswith("text") else -TAG_COST * (1 - inside)
    return weights


def best_region(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the highest positive sum."""
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, region = total, (start, i + 1)
    return region


def around(holder: Holder | None) -> list[Holder]:
    """An element and all those around it, innermost first."""
    chain = []
    while holder:
        chain.append(holder)
        holder = holder.parent
    return chain


def widen(found: list[tuple[str, str, str, Holder]], start: int, end: int) -> tuple[int, int]:
    """The region up to the ends of the ``article`` or ``main`` that it lies in.

    Without one it grows within the element around it: back over text of that element
    itself, on over lists, tables and figures too, but not into the page's body."""
    common = None
    for holder in {id(t[3]): t[3] for t in found[start:end] if t[0] == "text" and t[2].strip()}.values():
        chain = around(holder)
        common = chain if common is None else [h for h in common if h in chain]
    if not common:
        return start, end
    content = next((h for h in common if h.name in ("article", "main")), None)
    inside = {}

    def within(holder: Holder, through: set[str] | None) -> bool:
        key = id(holder), through is None or bool(through)
        if key not in inside:
            goal = content or common[0]
            inside[key] = holder is goal or holder.parent is not None and (through is None or holder.name in through) and within(holder.parent, through)
        return inside[key]

    if not content and common[0].name in ("", "body"):
        return start, end
    while start and within(found[start - 1][3], None if content else set()):
        start -= 1
    while end < len(found) and within(found[end][3], None if content else {"ul", "ol", "table", "figure"}):
        end += 1
    return start, end


def main_text(page: str, weights: dict[str, float]) -> str:
    """Blocks of the best region, parted by an empty line."""
    found, scores = tokens_of(page), []
    for kind, name, text, _ in found:
        key = _key(kind, name)
        scores.append(0.0 if kind == "break" else weights.get(key, 0.5) * len(text.split()) if text else weights.get(key, -TAG_COST / 2))
    region = widen(found, *best_region(scores))
    blocks = [[]]
    for kind, name, text, _ in found[slice(*region)]:
        if kind == "text":
            blocks[-1].append(text)
        elif kind == "break" or name in BLOCKS:
            blocks.append([])
        elif name in ("br", "td", "th", "img"):
            blocks[-1].append(" ")
    # Joined first: a reference or a word may run over an inline tag.
    lines = (" ".join(references.unescape("".join(b)).split()) for b in blocks)
    return "\n\n".join(x for x in lines if x)


def extract_text(pages: DataFrame, weights: dict[str, float] | None = None, html: str = "html") -> DataFrame:
    """Every row of ``pages`` with its main text in ``text``.

    Without ``weights`` they are learned from ``pages`` first. A null or empty
    page, or one without words, has an empty text. Repeated rows get the same
    text, an empty table stays empty, and a column named ``text`` is replaced.
    """
    if weights is None:
        weights = learn_weights(pages, html)
    rest = pages.drop("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p or "", weights) for p in batch.column(html).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return rest.mapInArrow(work, rest.select("*", F.lit("").alias("text")).schema)
