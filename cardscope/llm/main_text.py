"""Main text of web pages by the maximum-scoring run of blocks.

A page is read as a sequence of text blocks and tags. The words of a block score
by the elements around them and tags cost a little; both weights are learned from
labelled pages. One linear scan finds the contiguous run with the highest total,
and the blocks of that run, less those in boilerplate elements, are the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled pages that the weights are learned from at most.
SAMPLE = 2000

_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that close by themselves when another block starts; they are not kept on the stack of open elements.
_LOOSE = set("p li dt dd tr td th option thead tbody tfoot".split()) | _INLINE
#: Elements that say nothing about their text on pages without an ``article`` or ``main`` element.
_GENERIC = set("div section center table tbody tr td".split())
#: Elements that hold no article text wherever they stand.
_BOILERPLATE = set("head nav footer aside form menu dialog fieldset".split())
#: Words that name such a box in a class, id or role, alone or as a part ("cookie-banner", "userComments").
_BOX_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus masthead menu modal "
    "nav navbar navigation newsletter notice popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Parts after which such a word tells of the page around the article, not of the box ("with-sidebar").
_ABOUT_PAGE = set("with has no without".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|svg|iframe|noscript|textarea|select|button|object|title)(?=[\s/>])(?:(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<(/?)([a-z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?][^>]*+>?"
    r"|(<?[^<]*+)",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def _tokens(page: str) -> Iterator[re.Match]:
    """Tags and texts of a page, without the elements that hold no text to read.

    A self-closed one is empty, and one that is never closed is only a tag; an open script or style runs to the end.
    """
    at, unclosed = 0, set()
    while at < len(page):
        token = _TOKEN.match(page, at)
        at = token.end()
        name = (token[1] or "").lower()
        if name and page[at - 2] != "/" and name not in unclosed:
            if end := re.compile(rf"</{name}\s*+>", re.I).search(page, at):
                at = end.end()
            elif name in ("script", "style"):
                return
            else:
                unclosed.add(name)
        yield token


def _names_box(name: str, in_article: bool) -> bool:
    """Whether a class, id or role names a box without article text; an article's own header and footer parts may hold some."""
    parts = [x.lower() for x in _PARTS.findall(name)]
    if parts[-1:] in (["header"], ["footer"]) and (len(parts) == 1 or not in_article):
        return True
    return any(x in _BOX_WORDS and before not in _ABOUT_PAGE for before, x in zip(["", *parts], parts))


@dataclass
class Block:
    """Words between two block tags, with the elements around them and the tags just before them."""

    text: str
    around: tuple[str, ...]
    boilerplate: bool
    tags: list[str] = field(default_factory=list)


def read_blocks(page: str) -> Iterator[Block]:
    """All text blocks of a page in order; character references are decoded and white space runs are one space."""
    opened: list[tuple[str, tuple[str, ...], bool]] = []
    pieces: list[str] = []
    tags: list[str] = []
    loose = ""

    def close() -> Iterator[Block]:
        text = " ".join("".join(pieces).split())
        pieces.clear()
        if text:
            keys = tuple(key for _, names, _ in opened for key in names) + ((loose,) if loose else ())
            yield Block(text, keys, any(x for _, _, x in opened), tags.copy())
            tags.clear()

    for token in _tokens(page):
        _, ending, name, rest, text = token.groups()
        if text:
            pieces.append(html.unescape(text))
        if not name:
            continue
        name = name.lower()
        if name in _INLINE:
            continue
        yield from close()
        tags.append(name)
        if name in _LOOSE or name in _EMPTY:
            loose = "" if ending else name
        elif ending:
            loose = ""
            if any(x == name for x, _, _ in opened):
                while opened.pop()[0] != name:
                    pass
        elif not rest.endswith("/") and name not in ("html", "body"):
            loose = ""
            names = [x for found in _NAMES.findall(rest) for x in "".join(found).split()]
            in_article = any(x in ("article", "main") for x, _, _ in opened)
            bad = name in _BOILERPLATE or name == "header" and not in_article or any(_names_box(x, in_article) for x in names)
            opened.append((name, (name, *("." + x.lower() for x in names)), bad and name not in ("article", "main")))
    yield from close()


@dataclass
class Weights:
    """Score of a word by the elements around it, and cost of each tag."""

    words: dict[str, float] = field(default_factory=dict)
    tags: dict[str, float] = field(default_factory=dict)

    def of(self, block: Block, marked: bool = True) -> float:
        """Score of a block; ``marked`` is whether the page has an ``article`` or ``main`` element."""
        if block.boilerplate:  # left out of the result anyway, so it must not split an article around it
            return 0.0
        each = max((self.words[x] for x in block.around if x in self.words and (marked or x not in _GENERIC)), default=1.0)
        return each * len(block.text.split()) - sum(self.tags.get(x, 0.1) for x in block.tags)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and end of the contiguous run with the highest sum; the first of equals, empty if no sum is positive."""
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for at, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, at
        total += score
        if total > best:
            best, found = total, (start, at + 1)
    return found


def main_text(page: str, weights: Weights) -> str:
    """The blocks of the best run, joined by one space."""
    blocks = list(read_blocks(page))
    marked = any(x in ("article", "main") for block in blocks for x in block.around)
    start, end = best_run([weights.of(x, marked) for x in blocks])
    return " ".join(x.text for x in blocks[start:end] if not x.boilerplate)


def marked_text(page: str) -> str | None:
    """Main text of a page that marks it by an ``article`` or ``main`` element; None for other pages."""
    found = [x.text for x in read_blocks(page) if not x.boilerplate and ("article" in x.around or "main" in x.around)]
    return " ".join(found) or None


def count_evidence(page: str, known: str) -> Counter:
    """Words by the elements around them, and tags, inside and outside the known main text: (kind, key, inside) to count."""
    counts, at = Counter(), 0
    for block in read_blocks(page):
        place = known.find(block.text, at)
        words = len(block.text.split())
        inside = place >= 0 and not block.boilerplate
        if inside:
            at = place + len(block.text)
        if not block.boilerplate:
            counts.update({("word", x, inside): words for x in set(block.around)})
        counts.update(("tag", x, inside) for x in block.tags)
    return counts


def weigh(evidence: Iterable[tuple[str, str, int, int]]) -> Weights:
    """Weights from (kind, key, count inside, count outside): log odds of words, and share of tags outside."""
    found = Weights()
    for kind, key, inside, outside in evidence:
        if kind == "word":
            found.words[key] = max(-3.0, min(3.0, math.log((inside + 1) / (outside + 1))))
        else:
            found.tags[key] = 0.01 + 0.5 * outside / (inside + outside)
    return found


def fit(pages: DataFrame) -> Weights:
    """Learn from a bounded sample of pages (``page_id``, ``html``) that mark their article themselves.

    The pages are read on the executors; only the counts of their elements and names come back.
    """
    marked = pages.filter(F.lower("html").rlike("<(article|main)[ >]")).select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for page in batch.column("html"):
                if known := marked_text(page.as_py() or ""):
                    counts.update(count_evidence(page.as_py(), known))
            rows = [{"kind": kind, "key": key, "inside": n * inside, "outside": n * (not inside)} for (kind, key, inside), n in counts.items()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"kind": pa.string(), "key": pa.string(), "inside": pa.int64(), "outside": pa.int64()}))

    counted = pages.select("page_id", "html").join(F.broadcast(marked), "page_id", "left_semi").mapInArrow(run, "kind string, key string, inside long, outside long")
    return weigh(counted.groupBy("kind", "key").agg(F.sum("inside"), F.sum("outside")).collect())


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every page.

    NULL and empty pages, and pages without article text, give an empty text.
    Pages are read whole; repeated rows give equal texts, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_text(x.as_py() or "", weights) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")
