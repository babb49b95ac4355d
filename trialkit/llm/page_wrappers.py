"""Main text of web pages, with the template of each host inferred from its pages.

A page is a stream of text blocks, each named by the elements around it.  Runs of
equal names, and of equal groups of names, fold into repeated groups.  Pages of one
host are aligned one after the other: a block that only some have becomes optional,
and text that differs becomes a slot.  What is left, a regular expression without
alternatives, is the host's wrapper.  The element that holds most of the text in its
slots is the article of a page that marks none.  An article keeps all its text, also
what other pages share, less the parts that tags and class names show to be something else.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from html import unescape
from itertools import count
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialkit.llm.storage import stored
from trialkit.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|select|textarea|button|iframe|title)(?![^\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][a-z0-9:-]*)((?>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)|[^>]*)>"
    r"|([^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"\shidden\b|display\s*:\s*none|aria-hidden\s*=\s*.?true", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements inside a line of text; they do not end a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that can hold a whole article.
CONTAINERS = frozenset("html body main article section div center table tbody tr td".split())
# Tags that name no block; pages may leave out the end of their head.
UNNAMED = VOID | {"head"}
# Elements, and words in class, id or role, of parts that are not the article.
OTHER_PARTS = frozenset("nav footer aside form menu dialog".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie"
    " cookies disqus footer menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promotion recommended"
    " related replies reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
COMMENT_WORDS = frozenset("comment comments replies reply".split())
# Only outside an article: there, a header holds its title.
HEADERS = frozenset("header banner".split())
LONGEST_GROUP = 4
# A text belongs to the template if so many different pages of the host have it; two may just be copies of one article.
TEMPLATE_PAGES = 3
# Partial wrappers of a host are merged in so many groups before the last merge.
MERGE_GROUPS = 256


class Block(NamedTuple):
    name: str
    text: str
    in_article: bool
    other_part: bool
    # Numbers of the containers around it, from the outside in.
    inside: tuple[int, ...] = ()


class Item(NamedTuple):
    """A wrapper's part: ``name`` of a block or group, ``text`` hash (0: a slot), whether some pages lack it.

    ``pages`` are codes of different pages with that text, ``TEMPLATE_PAGES`` at most.
    """

    name: str
    text: int
    optional: bool
    pages: tuple[int, ...] = ()


def page_blocks(html: str | None) -> list[Block]:
    """Text blocks of a page in order, white space collapsed and character references decoded."""
    blocks: list[Block] = []
    # Open elements: tag, name, inside an article, inside another part, containers.
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = [("", "", False, False, ())]
    held: list[str] = []
    numbers = count()

    def end_block():
        text = " ".join("".join(held).split())
        held.clear()
        if text:
            blocks.append(Block(stack[-1][1], text, *stack[-1][2:]))

    for match in TOKEN.finditer(html or ""):
        raw, tag = match[5], match[3]
        if raw is not None:
            held.append(unescape(raw))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            continue
        end_block()
        if match[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
        elif tag not in UNNAMED:
            if stack[-1][0] == "p" or (tag in ("li", "td", "tr", "dd", "dt", "option") and stack[-1][0] == tag):
                stack.pop()
            attributes = match[4]
            names = " ".join("".join(found) for found in NAMES.findall(attributes))
            words = {w.lower() for w in WORDS.findall(names)}
            _, above, article, other, inside = stack[-1]
            if tag in ("html", "body", "main"):
                own = False
            elif tag == "article":
                own = bool(words & COMMENT_WORDS)
            else:
                own = tag in OTHER_PARTS or bool(words & OTHER_WORDS) or (not article and (tag in HEADERS or bool(words & HEADERS)))
            other = other or own or bool(HIDDEN.search(attributes))
            inside = (*inside, next(numbers)) if tag in CONTAINERS else inside
            stack.append((tag, f"{above}/{tag}" + "".join(f".{w}" for w in sorted(words)), article or tag in ("article", "main"), other, inside))
    end_block()
    return blocks


def text_code(name: str, text: str) -> int:
    return (xxhash.xxh64_intdigest(f"{name}\n{text}") >> 1) or 1


def repeats(names: list[str]) -> list[tuple[str, int, int]]:
    """``names`` with runs of equal groups of up to ``LONGEST_GROUP`` as one repeated group each, short groups first.

    Each comes with the start and end of the names it stands for.
    """
    found = [(name, i, i + 1) for i, name in enumerate(names)]
    for size in range(1, LONGEST_GROUP + 1):
        out, i = [], 0
        names = [name for name, _, _ in found]
        while i < len(found):
            end = i + size
            while end < len(found) and names[end : end + size] == names[i : i + size]:
                end += size
            if end > i + size:
                out.append((f"({' '.join(names[i : i + size])})+", found[i][1], found[end - 1][2]))
                i = end
            else:
                out.append(found[i])
                i += 1
        found = out
    return found


def fold_repeats(items: list[Item]) -> list[Item]:
    """``items`` with one item for each repeated group; its text is that of all its members."""

    def group(name: str, members: list[Item]) -> Item:
        return Item(name, text_code(name, " ".join(str(m.text) for m in members)), False, members[0].pages)

    return [items[a] if b == a + 1 else group(name, items[a:b]) for name, a, b in repeats([item.name for item in items])]


def page_items(blocks: list[Block]) -> list[Item]:
    codes = [text_code(b.name, b.text) for b in blocks]
    page = (text_code("", " ".join(map(str, codes))),)
    return fold_repeats([Item(b.name, code, False, page) for b, code in zip(blocks, codes)])


def align(wrapper: list[Item], other: list[Item]) -> list[Item]:
    """The wrapper that both match: unmatched parts become optional, different texts slots, one or many a group."""

    def single(name: str) -> str:
        return name[1:-2] if name.endswith(")+") and " " not in name else name

    names = [[single(item.name) for item in items] for items in (wrapper, other)]
    merged: list[Item] = []
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], other[c:d]):
                name = max(x.name, y.name, key=len)
                if x.text == y.text != 0:
                    pages = x.pages if x.pages == y.pages else tuple(sorted({*x.pages, *y.pages})[:TEMPLATE_PAGES])
                    merged.append(Item(name, x.text, x.optional or y.optional, pages))
                else:
                    merged.append(Item(name, 0, x.optional or y.optional))
        else:
            merged += [item._replace(optional=True) for item in (*wrapper[a:b], *other[c:d])]
    return merged


def merge_wrappers(wrappers: Iterable[list[Item]]) -> list[Item]:
    merged: list[Item] | None = None
    for wrapper in wrappers:
        merged = wrapper if merged is None else merged if merged == wrapper else align(merged, wrapper)
    return merged or []


def _host(url: str = "url"):
    return F.struct(F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)).alias("host"))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``names``, ``texts``, ``optionals`` and ``holders`` of each host's wrapper (``pages`` has url and html).

    Each task folds its own pages of a host first, so a host with many pages costs
    one partial wrapper a task; those are merged in two steps.
    """
    parts = "host struct<host: string>, names array<string>, texts array<long>, optionals array<boolean>, holders array<array<long>>"

    def rows(found: dict[str, list[Item]]) -> pd.DataFrame:
        columns = [[[item[k] for item in items] for items in found.values()] for k in range(4)]
        hosts = [{"host": host} for host in found]
        return pd.DataFrame({"host": hosts, "names": columns[0], "texts": columns[1], "optionals": columns[2], "holders": columns[3]})

    def from_pages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[str, list[Item]] = {}
        for frame in frames:
            for host, html in zip(frame["host"], frame["html"]):
                items = page_items(page_blocks(html))
                host = host["host"]
                found[host] = merge_wrappers([found[host], items]) if host in found else items
        if found:
            yield rows(found)

    def merged(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        partials = zip(frame["names"], frame["texts"], frame["optionals"], frame["holders"])
        wrappers = [[Item(*item, tuple(held.tolist())) for *item, held in zip(*columns)] for columns in partials]
        return rows({frame["host"].iloc[0]["host"]: merge_wrappers(wrappers)})

    partial = pages.select(_host().alias("host"), "html").mapInPandas(from_pages, parts)
    grouped = partial.withColumn("step", F.spark_partition_id() % MERGE_GROUPS).groupBy("host", "step").applyInPandas(merged, parts)
    return grouped.groupBy("host").applyInPandas(merged, parts)


def in_slots(blocks: list[Block], template: frozenset[int]) -> list[Block]:
    """The blocks of a page that are not the template's: those in slots of its host's wrapper."""
    parts = zip(page_items(blocks), repeats([b.name for b in blocks]))
    return [b for item, (_, start, end) in parts if item.text not in template for b in blocks[start:end]]


def article_region(slots: list[Block]) -> tuple[int, ...]:
    """The innermost container that holds two thirds of the text in slots."""
    region: tuple[int, ...] = ()
    total = sum(len(b.text) for b in slots)
    while True:
        held: dict[tuple[int, ...], int] = {}
        for b in slots:
            if len(b.inside) > len(region) and b.inside[: len(region)] == region:
                inner = b.inside[: len(region) + 1]
                held[inner] = held.get(inner, 0) + len(b.text)
        most = max(held, key=held.get, default=region)
        if most == region or 3 * held[most] < 2 * total:
            return region
        region = most


def main_text(html: str | None, template: frozenset[int]) -> str:
    """The text of a page's article, without other parts.

    Pages without an article element keep the whole element that holds most of the
    text in the wrapper's slots, and what stands in slots around it, such as a title.
    """
    blocks = page_blocks(html)
    own = [b for b in blocks if not b.other_part]
    found = [b for b in own if b.in_article]
    if not found:
        slots = [b for b in in_slots(blocks, template) if not b.other_part]
        region, fresh = article_region(slots), {id(b) for b in slots}
        found = [b for b in own if id(b) in fresh or b.inside[: len(region)] == region]
    return " ".join(b.text for b in found)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` (url, html and others) with ``text`` in place of html.

    Null and empty pages have an empty text.  Hosts with fewer than ``TEMPLATE_PAGES``
    different pages have no template texts; pages without a url share one host.
    """
    fixed = F.filter(F.arrays_zip("texts", "holders"), lambda item: F.size(item["holders"]) >= TEMPLATE_PAGES)
    templates = stored(host_wrappers(pages).select("host", fixed["texts"].alias("template")))

    @F.pandas_udf("string")
    def text(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, frozenset(() if t is None else t)) for h, t in zip(html, template)], dtype=object)

    rows = pages.select(_host().alias("host"), F.struct(*pages.columns).alias("page")).join(templates, "host", "left")
    kept = [F.col("page")[c].alias(c) for c in pages.columns if c not in ("html", "text")]
    return rows.select(*kept, F.coalesce(text("page.html", "template"), F.lit("")).alias("text"))


def main_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
