"""Main text of web pages, by comparison with the nearest page of the same host.

Pages of a host come from templates.  Two pages whose addresses are close in URL order
mostly come from the same one, so the lines that they share are menus, notices and the
like, and what differs is the text.  Each page is aligned with its neighbours in URL order by
the longest common subsequence of their lines, and the shared lines are deleted.

Markup tells more where it says what a part is for, and is asked last.  What an article or
main element holds is text even if the neighbour repeats it, and such a page has no text
outside.  Of other pages, forms, navigation, sidebars and parts named as adverts or comments
go even where they differ, unless they hold an article: then they are wrappers of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.llm._arrow import slices
from ledgerlens.llm._store import read_table

#: Elements whose content isn't shown as text.
UNSEEN = set(
    "script style noscript template head title button select textarea iframe object svg canvas "
    "audio video".split()
)
#: Elements that aren't text of the page, even if it is shown.
PARTS = set("nav aside footer form dialog menu".split())
#: Elements whose end tags are never written.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that don't interrupt a line of text.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr img".split()
)
#: Whole class names, ids and roles of parts without text of the page.  Names that wrappers of
#: the text have as well, such as widget or banner, are left to the comparison of pages.
PART_NAMES = set(
    "ad ads ad-box ad-banner ad-container ad-slot ad-unit ad-wrapper adsbygoogle advert adverts "
    "advertisement advertising sponsored sidebar side-bar menu main-menu nav navbar navigation "
    "breadcrumb breadcrumbs footer site-footer cookie-banner cookie-notice cookie-consent gdpr "
    "newsletter newsletter-signup social-share share-buttons sharing related-posts "
    "related-articles comments comment-list disqus_thread complementary contentinfo search".split()
)
MAIN = {"article", "main"}
#: Where a line can be; WRAPPED is an article inside of a part, until the page is read.
NOWHERE, PART, BODY, ARTICLE, WRAPPED = 0, 1, 2, 3, 4
#: A neighbour that shares so much of a page's text is a copy of it and shows no template.
COPY = 0.8

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)(?:>|$)|<[!?][^>]*(?:>|$)",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.IGNORECASE)


def _is_part(tag: str, attributes: str) -> bool:
    """Whether an element is no text of the page by its attributes."""
    if not attributes or tag in ("body", "html") or tag in MAIN:
        return False
    names = (x for found in _NAMED.findall(attributes) for x in "".join(found).lower().split())
    return not PART_NAMES.isdisjoint(names) or bool(_HIDDEN.search(attributes))


def lines_of(html: str) -> list[tuple[str, int]]:
    """The lines of a page in order, each with the place it is in: PART, BODY or ARTICLE.

    A line is the text of a block element, with character references decoded and white
    space turned into single spaces.  Unclosed elements end with the element around them.
    An article inside of a part counts as BODY if the page has no other, and a main element
    is always an ARTICLE.
    """
    lines: list[tuple[str, int]] = []
    text: list[str] = []
    open_tags: list[tuple[str, int]] = []  # with the place before each
    place, position = BODY, 0

    def end_line() -> None:
        if text:
            if line := " ".join(unescape("".join(text)).split()):
                lines.append((line, place))
            text.clear()

    for m in _TOKEN.finditer(html):
        if place != NOWHERE:
            text.append(html[position : m.start()])
        position = m.end()
        closing, tag, attributes = m[2], (m[3] or "").lower(), m[4] or ""
        if tag not in INLINE and (tag or m[1]):
            end_line()
        if closing:
            if any(tag == name for name, _ in open_tags):
                while True:
                    name, before = open_tags.pop()
                    if place != before:
                        end_line()
                        place = before
                    if name == tag:
                        break
        elif tag and tag not in VOID and not attributes.endswith("/"):
            if tag == "p" and open_tags and open_tags[-1][0] == "p":
                open_tags.pop()
            open_tags.append((tag, place))
            if tag in UNSEEN:
                inner = NOWHERE
            elif tag in PARTS or tag == "header" and place < ARTICLE or _is_part(tag, attributes):
                inner = PART
            elif tag in MAIN and place == PART:
                # Articles in a part of an article, such as comments, stay in that part.
                inside = tag == "article" and any(before >= ARTICLE for _, before in open_tags)
                inner = PART if inside else ARTICLE if tag == "main" else WRAPPED
            else:
                inner = ARTICLE if tag in MAIN and place == BODY else place
            if inner < place or place == BODY or place == PART and inner >= ARTICLE:
                if inner != place:
                    end_line()
                place = inner
    if place != NOWHERE:
        text.append(html[position:])
    end_line()
    wrapped = PART if any(place == ARTICLE for _, place in lines) else BODY
    return [(line, wrapped if place == WRAPPED else place) for line, place in lines]


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of ``a`` and ``b``.

    A number holds a whole row of the usual table: its bit for a line of ``b`` is 0 where the
    length grows.  So long pages take no more than a few operations for each line.  Lines that only one
    page has are left out first, as they can't be in a common subsequence.
    """
    common = set(a).intersection(b)
    known = [i for i, line in enumerate(a) if line in common]
    a, b = [a[i] for i in known], [line for line in b if line in common]
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    every = (1 << len(b)) - 1
    rows = [every]
    for line in a:
        matched = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + matched | rows[-1] - matched) & every)
    found, i, j = set(), len(a), len(b)
    while i and j:
        if rows[i] >> j - 1 & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j - 1 & 1:
                found.add(known[i])
                j -= 1
    return found


def main_text(lines: list[tuple[str, int]], neighbours: list[list[str]]) -> str:
    """Text of a page: lines that differ from its neighbours', or those of its article.

    Blocks are set apart by an empty line.  ``neighbours`` are the lines of other pages outside of their
    articles.
    """
    outside = [i for i, (_, place) in enumerate(lines) if place != ARTICLE]
    own = [lines[i][0] for i in outside]
    size, shared = sum(map(len, own)), set()
    for other in neighbours:
        found = shared_lines(own, other)
        if len(outside) < len(lines) or sum(len(own[i]) for i in found) < COPY * size:
            shared |= {outside[i] for i in found}
    left = [line for i, line in enumerate(lines) if i not in shared]
    least = ARTICLE if len(outside) < len(lines) else BODY
    return "\n\n".join(line for line, place in left if place >= least)


def extract_text(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every page.

    Pages are sorted by host, path and id across the cluster, so one shuffle puts neighbours
    side by side, however many pages a host has.  The first and last page of a partition have one
    neighbour, and a host's only page has none.  A missing page has an empty text.  Pages
    without a URL are neighbours of each other.  Repeated pages are compared one by one.
    """
    url = F.coalesce(pages[url_col], F.lit(""))
    sorted_pages = (
        pages.select(
            pages[id_col].alias("id"),
            pages[html_col].alias("html"),
            pages[url_col].alias("url"),
            F.lower(F.regexp_extract(url, r"^(?:[^/?#]*:)?//([^/?#]*)", 1)).alias("host"),
            F.regexp_replace(url, r"^(?:[^/?#]*:)?//[^/?#]*", "").alias("path"),
        )
        .repartitionByRange("host", "path", "id")
        .sortWithinPartitions("host", "path", "id")
        .drop("path")
    )
    schema = StructType([pages.schema[id_col], pages.schema[url_col], *StructType.fromDDL("text string")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, page = None, None  # (host, id and url, lines, lines outside of the article)
        done: list[tuple] = []

        def finish(after) -> None:
            near = [x[3] for x in (before, after) if x and x[0] == page[0]]
            done.append((*page[1], main_text(page[2], near)))

        def flush() -> pa.RecordBatch:
            arrays = [pa.array(x, f.type) for x, f in zip(zip(*done, strict=True), kinds, strict=True)]
            done.clear()
            return pa.RecordBatch.from_arrays(arrays, schema.names)

        kinds = None
        for batch in batches:
            kinds = kinds or [batch.schema.field(0), batch.schema.field(2), pa.field("text", pa.string())]
            for part in slices(batch):
                for number, html, url, host in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    lines = lines_of(html or "")
                    new = (host, (number, url), lines, [x for x, place in lines if place != ARTICLE])
                    if page:
                        finish(new)
                    before, page = page, new
                if done:
                    yield flush()
        if page:
            finish(None)
            yield flush()

    return sorted_pages.mapInArrow(run, schema)


def page_text_report(pages: DataFrame) -> DataFrame:
    """Text of every page and its length in code points."""
    return extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def page_text_job(spark: SparkSession, path: str) -> DataFrame:
    """Text of all pages under ``path``."""
    return page_text_report(read_table(spark, path, "pages"))
