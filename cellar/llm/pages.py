"""Main text of web pages, by a template per host.

Pages of a host share markup and some text.  Tokens are the elements of a page, each with the elements around it, and its blocks of
text.  Tokens that occur equally often on every page of a host form a class; classes that most pages have, nested by their elements,
make up the host's template.  What the template leaves open are its slots: the main one is found by following the text inwards for as
long as one element holds nearly all of it.  A page's text is what lies in this slot, less the text of the template, which every page
repeats, and less menus, forms, notices and the like.

Names such as "sidebar" are only a hint: they decide between slots and drop small parts of the main one.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.common import stored

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)
                         |<(/?)([a-z][\w:-]*)((?:[^>"']|"[^"]*"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

CONTAINERS = frozenset("body div section article main td".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time "
                   "tt u var wbr img".split())
#: Elements that are never main text, and words in the class, id or role of others that hint at it.
ASIDE = frozenset("nav header footer aside form button dialog menu".split())
ASIDE_WORDS = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|"
                         r"nav\w*|newsletter|notices?|popup|promo\w*|related|repl(?:y|ies)|share|sharing|sidebar|site-header|social|"
                         r"sponsor\w*|subscribe|widget)(?:$|[^a-z])", re.I)
#: Names that say what an element has beside it, not what it is.
BESIDE = re.compile(r"\b(?:has|with|without|no|not|hide|hidden|show)[-_]+[\w-]*", re.I)
#: Part of a host's pages that must have an element, or a block of text, of its template, and pages that show a text to be repeated.
SUPPORT, TEXT_SUPPORT, TEXT_PAGES = 0.5, 0.9, 10
#: Part of the text around it that an element holds if the search goes on inside; an article needs less, and a hint weighs so much.
MOST, ARTICLE, HINTED = 0.8, 0.2, 0.1

Path = tuple[str, ...]


def _elements(page: str) -> Iterator[tuple[str, str, str, bool]]:
    """(text before, tag or "", signature, closes) for each piece of markup; scripts, comments and the like have no tag."""
    end = 0
    for m in _MARKUP.finditer(page):
        tag = (m[3] or "").lower()
        names = " ".join(sorted(a or b or c for _, a, b, c in _NAMES.findall(m[4]))) if m[4] and not m[2] else ""
        # Numbers in names tell pages apart, not elements.
        yield page[end:m.start()], tag, f"{tag}.{re.sub('[0-9]+', '#', names)}" if names else tag, bool(m[2])
        end = m.end()
    yield page[end:], "", "", False


@lru_cache(maxsize=10_000)
def _tag(signature: str) -> str:
    return signature.partition(".")[0]


@lru_cache(maxsize=10_000)
def _is_hinted(signature: str) -> bool:
    """Whether an element's names say that it is no main text."""
    return bool(ASIDE_WORDS.search(BESIDE.sub(" ", signature.partition(".")[2])))


def _unclosed(elements: list[tuple[str, str, str, bool]]) -> set[int]:
    """Numbers of the asides that are never closed."""
    open_: dict[str, list[int]] = defaultdict(list)
    for i, (_, tag, _, closes) in enumerate(elements):
        if tag in ASIDE:
            if not closes:
                open_[tag].append(i)
            elif open_[tag]:
                open_[tag].pop()
    return {i for numbers in open_.values() for i in numbers}


def blocks(page: str | None) -> Iterator[tuple[Path, str, tuple[int, ...]]]:
    """(path, text, elements) for every block of text in page order, as shown.

    The path are the containers and asides around it; the numbers tell these from others with the same path.
    """
    elements = list(_elements(page or ""))
    unclosed = _unclosed(elements)
    stack: list[tuple[str, int]] = []
    path: Path = ()
    parts: list[str] = []
    for i, (text, tag, signature, closes) in enumerate(elements):
        parts.append(text)
        if tag in INLINE or not tag and i < len(elements) - 1:
            continue
        block = " ".join(html.unescape("".join(parts)).split())
        parts = []
        if block:
            yield path, block, tuple(number for _, number in stack)
        if tag not in CONTAINERS and tag not in ASIDE:
            continue
        if not closes:
            if tag in ("article", "main"):
                stack = [s for s in stack if s[1] not in unclosed]
            stack.append((signature, i))
        elif any(_tag(s) == tag for s, _ in stack):
            while _tag(stack.pop()[0]) != tag:
                pass
        path = tuple(s for s, _ in stack)


def _is_aside(path: Path, i: int) -> bool:
    """Whether element ``i`` of a path is no main text by its tag; the header of an article is."""
    tag = _tag(path[i])
    return tag in ASIDE and not (tag == "header" and any(_tag(s) in ("article", "main") for s in path[:i]))


def text_sizes(found: list[tuple[Path, str, tuple[int, ...]]]) -> Counter[Path]:
    """Characters of text in each element that can be main text, by its path."""
    sizes: Counter[Path] = Counter()
    for path, text, _ in found:
        if not any(_is_aside(path, i) for i in range(len(path))):
            for depth in range(len(path) + 1):
                sizes[path[:depth]] += len(text)
    return sizes


def main_slot(sizes: dict[Path, int]) -> Path:
    """The innermost element that holds nearly all text, from the characters in each element."""
    inner: dict[Path, list[Path]] = defaultdict(list)
    articles = set()
    for path in sizes:
        if path:
            inner[path[:-1]].append(path)
        if path and _tag(path[-1]) in ("article", "main") and not _is_hinted(path[-1]):
            articles |= {path[:depth] for depth in range(1, len(path) + 1)}
    at: Path = ()
    while inner[at]:
        hinted = {p for p in inner[at] if _is_hinted(p[-1]) and p not in articles}
        named = [p for p in inner[at] if _tag(p[-1]) in ("article", "main") and p not in hinted and sizes[p] >= ARTICLE * sizes[at]]
        best = max(named or inner[at], key=lambda p: (sizes[p] * (HINTED if p in hinted else 1), p))
        around = sizes[at] - sum(sizes[p] for p in hinted if p != best)
        if not named and sizes[best] < MOST * around:
            break
        at = best
    return at


def main_text(page: str | None, slot: Path | None = None, repeated: frozenset[int] = frozenset()) -> str:
    """Text of a page's main slot, a line per block, without ``repeated`` blocks; a page that lacks the slot shows its own."""
    found = list(blocks(page))
    if slot is None or not any(path[:len(slot)] == slot for path, _, _ in found):
        slot = main_slot(text_sizes(found))
    depth = len(slot)
    whole = depth and _tag(slot[-1]) != "body"

    def shown(path: Path) -> bool:
        return path[:depth] == slot and not any(
            _is_hinted(path[i]) or _is_aside(path, i) and not (whole and _tag(path[i]) == "header") for i in range(depth, len(path)))

    return "\n".join(text for path, text, _ in found if shown(path) and not (repeated and _digest(text) in repeated))


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _tokens(pages: DataFrame) -> DataFrame:
    """(host, page, path, text, times, chars) for the tokens of each page: its elements, by path, and its blocks, by digest.

    ``page`` is the digest of its longest block, so that copies of one article count as one page.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for host, page in zip(*(c.to_pylist() for c in batch.columns)):
                found = list(blocks(page))
                longest = _digest(max((text for _, text, _ in found), key=len, default=""))
                sizes = text_sizes(found)
                elements = {(path[:depth], numbers[:depth]) for path, _, numbers in found for depth in range(len(path) + 1)}
                times = Counter(path for path, _ in elements)
                rows += [(host, longest, list(path), None, times[path], size) for path, size in (sizes or {(): 0}).items()]
                rows += [(host, longest, None, digest, n, 0) for digest, n in Counter(_digest(text) for _, text, _ in found).items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    names = ["host", "page", "path", "text", "times", "chars"]
    types = [pa.string(), pa.int64(), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.int64()]
    return pages.select("host", "html").mapInArrow(run, "host string, page long, path array<string>, text long, times long, chars long")


def page_templates(pages: DataFrame) -> DataFrame:
    """(host, slot, repeated): the path of each host's main slot and the digests of the text that its template holds.

    Only what most pages of a host have is brought together, so a host's row is no larger than a page.
    """
    once = _tokens(pages).groupBy("host", "path", "text", "page").agg(F.max("times").alias("times"), F.sum("chars").alias("chars"))
    # Tokens that occur equally often on every page have the same ``vector``.
    tokens = stored(once.groupBy("host", "path", "text").agg(
        F.sum(F.xxhash64("page", "times").cast("decimal(38,0)")).alias("vector"), F.count("*").alias("pages"), F.sum("chars").alias("chars"))
        .where(F.col("text").isNull() | (F.col("pages") >= TEXT_PAGES)), "page-tokens")
    totals = tokens.where(F.size("path") == 0).select("host", F.col("pages").alias("total"))
    enough = F.when(F.col("text").isNull(), F.col("pages") >= SUPPORT * F.col("total")).otherwise(
        F.col("pages") >= TEXT_SUPPORT * F.col("total"))
    common = tokens.join(totals, "host").where(enough)
    hosts = common.groupBy("host").agg(F.collect_list(F.struct("path", "text", "vector", "chars")).alias("tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, repeated = [], []
            for tokens in batch.column(1).to_pylist():
                size = Counter(t["vector"] for t in tokens)
                valid = [t for t in tokens if size[t["vector"]] > 1 or not t["path"]]
                slots.append(main_slot(nested({tuple(t["path"]): t["chars"] for t in valid if t["path"] is not None})))
                repeated.append([t["text"] for t in valid if t["text"] is not None])
            yield pa.record_batch([batch.column(0), pa.array(slots, pa.list_(pa.string())), pa.array(repeated, pa.list_(pa.int64()))],
                                  ["host", "slot", "repeated"])

    return hosts.mapInArrow(run, "host string, slot array<string>, repeated array<long>")


def nested(sizes: dict[Path, int]) -> dict[Path, int]:
    """The elements of a template: those whose surrounding elements belong to it, too."""
    kept: dict[Path, int] = {}
    for path in sorted(sizes, key=len):
        if not path or path[:-1] in kept:
            kept[path] = sizes[path]
    return kept


def extracted_pages(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of ``pages`` (page_id, url, html).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by newlines.  Pages
    without a usable url share one template.  NULL and empty pages, and those without main text, give an empty text.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    # Stored templates have a known size: Spark sends them to the pages while they are small, and splits large hosts otherwise.
    placed = hosted.join(stored(page_templates(hosted), "page-templates"), "host", "left").select("page_id", "url", "html", "slot", "repeated")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page, None if slot is None else tuple(slot), frozenset(repeated or ()))
                     for page, slot, repeated in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return placed.mapInArrow(run, "page_id long, url string, text string")
