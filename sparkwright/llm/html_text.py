"""Main text of web pages by two-pass block rules.

A page is cut into text blocks at block-level tags. The first pass decides each block from
its length, link density and stop-word density and from the element it stands in; blocks
too short or too plain to decide stay open. The second pass gives open blocks the label of
their nearest decided neighbours, first of those in the same section of the page. Where a page marks its ``article`` or ``main`` part, only
that part is judged, its linked lists leave as menus and its borders count as good; other
pages are bordered by boilerplate, unless no block of theirs is long enough to be good. Where no block of such a page holds a known stop word, its
language cannot be judged by them, and length and links alone decide.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sparkwright.llm.words import ALL_STOP_WORDS
from sparkwright.sources.tables import read_table

SHORT_CHARS = 70
LONG_CHARS = 200
MAX_LINK_DENSITY = 0.5
STOP_WORDS_LOW = 0.08
STOP_WORDS_HIGH = 0.2
# Link-only list items in a row that make a menu rather than part of an article.
MENU_ITEMS = 3

GOOD, BAD, OPEN = 1, 0, None

# Elements whose content is no page text at all.
RAW_TAGS = "script style noscript template textarea select iframe object svg canvas audio video math title".split()
BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre
    section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset("a abbr b bdi bdo cite code del dfn em i ins kbd label mark q s samp small span strong sub sup time u var".split())
# Elements that hold the parts of a page.
SECTION_TAGS = frozenset("article body div main section".split())
# Elements that a new one of the same kind ends, and the elements that such an end never crosses.
SIBLINGS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
            "option": (("option",), ("select",)), "tr": (("tr",), ("table",)),
            "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog button".split())
BOILERPLATE_ROLES = frozenset("""navigation banner contentinfo complementary search form dialog alertdialog alert
    menu menubar toolbar""".split())
BOILERPLATE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising adsense adslot banner sponsor
    sponsored promo promotion cookie cookies consent gdpr notice notices popup modal overlay newsletter subscribe
    subscription signup login sidebar sidebars widget widgets menu menus nav navbar navigation breadcrumb breadcrumbs
    footer masthead toolbar share sharing social related recommended pagination pager copyright skip""".split())
HEADER_NAMES = frozenset(["header", "topbar"])
COMMENT_NAMES = frozenset("comment comments commentlist disqus replies respond discussion".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(RAW_TAGS)})\b(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[!?/][^>]*+>", re.IGNORECASE | re.DOTALL)
_ATTRIBUTE = re.compile(r"(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.IGNORECASE)
_NAME = re.compile(r"[a-z]+")
_WORD = re.compile(r"[^\W\d_]+")
_UNSEEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass
class Block:
    text: str
    link_chars: int
    dropped: bool
    article: int
    item: bool
    section: int


def _context(tag: str, attributes: str, in_article: int) -> str:
    """'' for plain content, 'soft' for boilerplate, 'hard' for what an inner article cannot undo."""
    if tag in BOILERPLATE_TAGS or tag == "header" and not in_article:
        found = "soft"
    else:
        found = ""
    if not attributes or tag in ("body", "html"):
        return found
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "style" and _UNSEEN.search(value):
            return "hard"
        if name == "role" and value in BOILERPLATE_ROLES:
            found = found or "soft"
        if name in ("class", "id"):
            names = set(_NAME.findall(value))
            if names & COMMENT_NAMES:
                return "hard"
            if names & BOILERPLATE_NAMES or names & HEADER_NAMES and not in_article:
                found = found or "soft"
    return "" if tag in ("article", "main") and found == "soft" else found


def _close(stack: list[tuple[str, str, int, int]], tags: tuple[str, ...], barriers: tuple[str, ...] = ()) -> None:
    """Pop the stack through the innermost of ``tags``, unless one of ``barriers`` is met first."""
    for depth in range(len(stack) - 1, -1, -1):
        if stack[depth][0] in tags:
            del stack[depth:]
            return
        if stack[depth][0] in barriers:
            return


def blocks(page: str) -> Iterator[Block]:
    """Text blocks of a page in order, with their markup context."""
    stack: list[tuple[str, str, int, int]] = []
    drop, article, articles, section, sections = "", 0, 0, 0, 0
    pieces: list[str] = []
    link_chars, in_link, item, position = 0, False, False, 0

    for match in _TOKEN.finditer(page):
        if match.start() > position:
            pieces.append(page[position:match.start()])
            link_chars += in_link * len(pieces[-1].strip())
        position = match.end()
        tag, ends = (match[3] or "").lower(), bool(match[2])
        if tag in BLOCK_TAGS:
            if text := " ".join(html.unescape("".join(pieces)).split()):
                yield Block(text, link_chars, bool(drop), article, item, section)
            pieces, link_chars, in_link = [], 0, False
            item = tag == "li" and not ends
            if stack and stack[-1][0] == "p":
                stack.pop()
        elif tag == "a":
            in_link = not ends
        elif tag == "br":
            pieces.append(" ")
        if not tag or tag in VOID_TAGS or tag in INLINE_TAGS:
            continue
        _close(stack, *((tag,),) if ends else SIBLINGS.get(tag, ((),)))
        drop, article, section = stack[-1][1:] if stack else ("", 0, 0)
        if not ends:
            context = _context(tag, match[4], article)
            if tag in ("article", "main") and drop != "hard" and not context:
                articles += 1
                drop, article = "", articles
            elif drop != "hard":
                drop = context or drop
            if tag in SECTION_TAGS:
                sections += 1
                section = sections
            stack.append((tag, drop, article, section))
    if text := " ".join(html.unescape("".join(pieces) + page[position:]).split()):
        yield Block(text, link_chars, bool(drop), article, item, section)


def _first_pass(block: Block) -> int | None:
    length = len(block.text)
    if block.link_chars > MAX_LINK_DENSITY * length:
        return OPEN if block.article and not block.item else BAD
    if length < SHORT_CHARS:
        return OPEN
    words = _WORD.findall(block.text.lower())
    density = sum(map(ALL_STOP_WORDS.__contains__, words)) / max(len(words), 1)
    if density >= STOP_WORDS_HIGH or length >= LONG_CHARS and density >= STOP_WORDS_LOW:
        return GOOD
    return OPEN if block.article or density >= STOP_WORDS_LOW else BAD


def _menus(found: list[Block], labels: list[int | None]) -> set[int]:
    """Positions in runs of at least ``MENU_ITEMS`` linked list items."""
    menus: set[int] = set()
    start = 0
    for i in range(len(found) + 1):
        if i == len(found) or labels[i] != BAD:
            if i - start >= MENU_ITEMS:
                menus.update(range(start, i))
            start = i + 1
    return menus


def _second_pass(labels: list[int | None], border: int) -> list[int]:
    """Open blocks take the label of the nearest decided one; a tie between both sides is good."""
    nearest: list[list[tuple[int, int]]] = [[] for _ in labels]
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        label, distance = border, 0
        for i in order:
            label, distance = (label, distance + 1) if labels[i] is OPEN else (labels[i], 0)
            nearest[i].append((distance, -label))
    return [-min(sides)[1] for sides in nearest]


def _by_section(found: list[Block], labels: list[int | None]) -> dict[int, int]:
    """Labels of all blocks in sections that hold a good one; such a section has no bad border."""
    members: dict[int, list[int]] = {}
    for i, block in enumerate(found):
        members.setdefault(block.section, []).append(i)
    decided: dict[int, int] = {}
    for places in members.values():
        own = [labels[i] for i in places]
        if GOOD in own:
            decided.update(zip(places, _second_pass(own, GOOD)))
    return decided


def main_text(page: str | None) -> str:
    """The article text of ``page``: good blocks in page order, one per line; empty if none."""
    found = [b for b in blocks(page or "") if not b.dropped]
    in_article = any(b.article for b in found)
    if in_article:
        found = [b for b in found if b.article]
    labels = [_first_pass(b) for b in found]
    if not in_article and GOOD not in labels and all(ALL_STOP_WORDS.isdisjoint(_WORD.findall(b.text.lower())) for b in found):
        labels = [GOOD if len(b.text) >= SHORT_CHARS and b.link_chars <= MAX_LINK_DENSITY * len(b.text) else label
                  for b, label in zip(found, labels)]
    if in_article:
        menus = _menus(found, labels)
        found = [b for i, b in enumerate(found) if i not in menus]
        labels = [label or OPEN for i, label in enumerate(labels) if i not in menus]
    decided = _second_pass(labels, GOOD if in_article or GOOD not in labels else BAD)
    if not in_article:
        for i, label in _by_section(found, labels).items():
            decided[i] = label
    return "\n".join(b.text for b, label in zip(found, decided) if label == GOOD)


@F.pandas_udf(StringType())
def extract_text(pages: pd.Series) -> pd.Series:
    """Column form of ``main_text``; null pages give an empty text."""
    return pages.map(main_text, na_action=None)


def page_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    Null and empty pages have an empty text; repeated rows are kept; other columns of
    ``pages`` are not read.
    """
    return (pages.select("page_id", "url", extract_text("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))


def page_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return page_texts(read_table(spark, source_dir, "pages"))
