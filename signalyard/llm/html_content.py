"""HTML extraction: the main text of a page as its best-scoring stretch.

A page is read as a sequence of words and tags.  Each has a weight: how much
likelier it is inside the main content than outside, learnt from the pages
that label their own content with an `article` or `main` element.  Words come
out positive, menu and layout tags negative.  One linear scan finds the
stretch of the highest total, whose text is returned without the parts that
are no content wherever they stand (scripts, menus, forms, adverts, comments
of readers and the like).  Those parts weigh nothing, so they don't cut a
stretch in two.

Character references are decoded, white space within a block, line breaks
included, becomes one space, and blocks (table cells too) are joined by a line feed.

Defined results: a null or empty page, and one without words, has an empty
text; unclosed elements end where the next item, cell or paragraph starts, or with the page; repeated rows give the same text;
an empty table gives an empty table.  A tag that no labelled page holds weighs
nothing; without any labelled page, words weigh +1 and tags -1.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg(?![^>]*/>)|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<""",
    re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
CONTENT = {"article", "main"}
#: Elements whose class, id or role says how the page is laid out, not that they are no content.
FRAMES = CONTENT | {"html", "body"}
BLOCKS = set("address article aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form "
             "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td "
             "tfoot th thead title tr ul".split())
VOID = set("area base br col embed hr img input link meta param source svg track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
             "sub sup time tt u var".split())
#: Elements that end an open one of the first names, unless one of the second names lies between.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table", "tr"}), "th": ({"td", "th"}, {"table", "tr"}),
        "option": ({"option"}, {"select"})}
NEVER_CONTENT = set("aside button dialog footer form head header menu nav select title".split())
NEVER_NAMED = set("ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
                  "consent cookie cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo "
                  "promotion related replies search share sharing sidebar social sponsor sponsored subscribe".split())
#: Names that an article's own sections also bear: there, they bar an element only if links make up most of its words.
AMBIGUOUS = set("banner menu notice related replies search social".split())

KNOWN = BLOCKS | VOID | INLINE | NEVER_CONTENT | {"audio", "canvas", "colgroup", "map", "math", "object", "optgroup",
                                                  "option", "picture", "ruby", "video"}


@dataclass(slots=True)
class Token:
    """A word run or a tag of a page."""

    feature: str
    text: str = ""
    starts_block: bool = False
    in_content: bool = False
    barred: bool = False


@dataclass(slots=True)
class Element:
    """An open element: whether it labels content and bars its text, and, if its links decide that, its start."""

    name: str
    content: bool
    bars: bool
    start: int = -1
    words: int = 0
    linked: int = 0


def read_page(page: str) -> list[Token]:
    """The page's words and tags in order."""
    tokens: list[Token] = []
    open_tags: list[Element] = []
    link_lists: list[tuple[int, int]] = []
    labelled = barred = links = words = linked = 0

    def close(at: int) -> None:
        nonlocal labelled, barred, links
        for element in reversed(open_tags[at:]):
            labelled, barred, links = labelled - element.content, barred - element.bars, links - (element.name == "a")
            if element.start >= 0 and 2 * (linked - element.linked) > words - element.words:
                link_lists.append((element.start, len(tokens)))
        del open_tags[at:]

    for m in TOKEN.finditer(page):
        name = (m[3] or "").lower()
        if not name:
            if m[0][0] != "<" or m[0] == "<":
                tokens.append(Token("word", m[0], False, labelled > 0, barred > 0))
                n = len(m[0].split())
                words, linked = words + n, linked + n * (links > 0)
            continue
        known = name if name in KNOWN else "other"
        if m[2]:
            was_barred = barred > 0
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i].name == name), None)
            if at is not None:
                close(at)
            tokens.append(Token("/" + known, "", name in BLOCKS, labelled > 0, was_barred))
            continue
        if name in ENDS:
            ended, within = ENDS[name]
            at = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i].name in ended | within), None)
            if at is not None and open_tags[at].name in ended:
                close(at)
        elif name in BLOCKS:  # a block ends the paragraph before it
            at = len(open_tags)
            while at and open_tags[at - 1].name in INLINE:
                at -= 1
            if at and open_tags[at - 1].name == "p":
                close(at - 1)
        named = {part for found in NAMES.findall(m[4]) for part in re.split(r"[^a-z0-9]+", "".join(found).lower())}
        never = set() if name in FRAMES else named & NEVER_NAMED
        by_links = bool(never) and labelled > 0 and never <= AMBIGUOUS
        bars = bool(never) and not by_links or name in NEVER_CONTENT and not (name == "header" and labelled)
        content = name in CONTENT
        if name not in VOID:
            open_tags.append(Element(name, content, bars, len(tokens) if by_links else -1, words, linked))
            labelled, barred, links = labelled + content, barred + bars, links + (name == "a")
        tokens.append(Token(known + ("." + min(never) if never else ""), " " if name == "br" else "", name in BLOCKS,
                            labelled > 0, barred > 0 or bars))
    close(0)
    done = 0
    for start, end in sorted(link_lists):
        for token in tokens[max(start, done):end]:
            token.barred = True
        done = max(done, end)
    return tokens


def learn_weights(df: DataFrame, page: str = "html") -> dict[str, float]:
    """Log odds of every tag, and of words, inside against outside of labelled content, over all labelled pages."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[tuple[str, bool]] = Counter()
            for value in batch.column(0):
                for token in read_page(value.as_py()):
                    seen[token.feature, token.in_content] += len(token.text.split()) if token.feature == "word" else 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([f for f, _ in seen], pa.string()), pa.array([i for _, i in seen], pa.bool_()),
                 pa.array(list(seen.values()), pa.int64())], names=["feature", "inside", "n"])

    labelled = df.select(F.col(f"`{page}`").alias("page")).where(F.col("page").rlike("(?i)<(article|main)[ >]"))
    sums = labelled.mapInArrow(count, "feature string, inside boolean, n bigint").groupBy("feature").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n"))
    found = sums.collect()  # one row for each known tag and barring name at most
    inside, total = sum(r.inside for r in found), sum(r.n for r in found)
    return {r.feature: math.log((r.inside + 1) / (inside + 2)) - math.log((r.n - r.inside + 1) / (total - inside + 2))
            for r in found}


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text of the page's best-scoring stretch."""
    tokens = read_page(page or "")
    best, best_from, best_to, total, begin = 0.0, 0, 0, 0.0, 0
    word, unseen = max(weights.get("word", 1.0), 0.01), 0.0 if weights else -1.0
    for i, token in enumerate(tokens):
        if token.barred:
            continue
        total += word * len(token.text.split()) if token.feature == "word" else weights.get(token.feature, unseen)
        if total <= 0:
            total, begin = 0.0, i + 1
        elif total > best:
            best, best_from, best_to = total, begin, i + 1
    blocks: list[list[str]] = [[]]
    for token in tokens[best_from:best_to]:
        if token.starts_block and blocks[-1]:
            blocks.append([])
        if not token.barred:
            blocks[-1].append(token.text)
    joined = (" ".join(html.unescape("".join(parts)).split()) for parts in blocks)
    return "\n".join(block for block in joined if block)


def extract(df: DataFrame, key: str = "page_id", url: str = "url", page: str = "html",
            weights: dict[str, float] | None = None) -> DataFrame:
    """`key`, `url` and the main text of every page; weights are learnt from the same pages unless given."""
    learnt = learn_weights(df, page) if weights is None else weights

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(value.as_py(), learnt) for value in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())],
                                             names=["key", "url", "text"])

    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{url}`").alias("url"), F.col(f"`{page}`").alias("page"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(read, f"key {kind}, url string, text string").toDF(key, url, "text")
