"""Main text of web pages, without what a site repeats on many of its pages.

A page is read as nested elements.  Parts that say what they are, such as menus,
forms or adverts, are dropped.  Every element subtree gets a hash; Spark counts
the pages of each host that hold it, and subtrees that recur on many of them are
deleted from the host's pages.  Inside a marked article only containers such as
boxes and lists are deleted, never single paragraphs, and never most of the
article.  The text is that of the page's articles, or of all that is left where
it marks none.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.components import stored
from ledgerflow.llm.texts import map_texts

#: A subtree is a site's template if so many of the host's pages hold it, and this share of them or ``MANY_PAGES``.
LEAST_PAGES, LEAST_SHARE, MANY_PAGES = 5, 0.1, 1000

TOKEN = re.compile(
    r"<!--.*?-->|<!\[CDATA\[.*?\]\]>"
    r"|<(script|style|noscript|template|textarea|title|iframe|svg|object|select|button)\b[^>]*+>.*?</\1\s*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|<[!?/][^>]*+>",
    re.DOTALL | re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: Elements that an element of the same name closes.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: What may stand in the head of a page; anything else ends it.
METADATA = frozenset("title style script noscript template object base link meta".split())
#: Elements inside an article that may hold something else.
CONTAINERS = frozenset("article center details div dl fieldset figure li main ol section table ul".split())
DROPPED = frozenset("head nav aside footer form dialog menu".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())
#: First or last parts of class names and ids of what does not belong to an article. Inside articles the first part must be
#: one, and the others must be too or tell what kind of box it is.
NAMES = frozenset("ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie "
                  "cookies consent gdpr notice comment comments disqus replies respond sidebar menu nav navbar navigation "
                  "breadcrumb breadcrumbs footer masthead share sharing social related newsletter subscribe popup modal "
                  "pagination pager login".split())
BOXES = frozenset("area bar block box button buttons container form inner item items link links list post posts section "
                  "signup slot thread unit widget wrap wrapper".split())
#: Ids that name reader comments. Other ids of one part may be the anchor of a section.
COMMENTS = frozenset("comments disqus respond replies".split())
NAMED = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.IGNORECASE)


#: More than any number of elements around an article.
HIDDEN = 1 << 32


def _named_away(tag: str, attributes: str, inside: bool) -> int:
    """1 if the role or name of an element says that it is no part of an article, ``HIDDEN`` if nobody sees it, else 0."""
    away = 0
    for name, value in NAMED.findall(attributes):
        name, value = name.lower(), value.strip("\"'").lower()
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return HIDDEN
        if name == "role" and value in ROLES:
            away = 1
        elif inside or tag == "article":
            for word in value.split() if tag in CONTAINERS or tag == "p" and name == "class" else ():
                first, *others = re.split("[-_]+", word)
                if first in NAMES and all(x in NAMES or x in BOXES for x in others) and (
                        name == "class" or others or first in COMMENTS):
                    away = 1
        elif name in ("class", "id") and tag not in ("html", "body", "main"):
            for word in value.split():
                parts = re.split("[-_]+", word)
                if parts[0] in NAMES or parts[-1] in NAMES and parts[0] not in ("has", "with", "no", "without"):
                    away = 1
    return away


def read_page(html: str, templates: frozenset[int] | set[int] = frozenset()) -> tuple[str, set[int], set[int]]:
    """The text of a page, and hashes of the subtrees that it comes from and of those around them.

    Subtrees whose hash is in ``templates`` are deleted, but inside an article
    only if they hold less than half of its text together.  Where all articles
    stand in elements that would be dropped, those in the fewest count.  A form
    that holds half of the text or more wraps the page and stays.
    """
    articles: dict[int, list[str]] = {}
    rest: list[str] = []
    forms: list[tuple[int, int]] = []
    hashes: set[int] = set()
    boxes: set[int] = set()
    repeated: dict[int, list[tuple[int, int]]] = {}
    # Open elements: name, where its text goes if anywhere, in an article, hash so far, where its text begins there,
    # and how many elements from here up do not belong to an article.
    stack: list[list] = [["", rest, False, 0, 0, 0]]

    def close() -> None:
        tag, out, inside, value, start, around = stack.pop()
        if out is rest and tag not in INLINE and len(rest) > start:
            if value in templates:
                del rest[start:]
                while forms and forms[-1][0] >= start:
                    forms.pop()
            elif any(map(str.strip, rest[start:start + 8])) or any(map(str.strip, rest[start:])):
                hashes.add(value)
                if tag == "form":
                    forms.append((start, len(rest)))
        elif inside and out is not None and tag in CONTAINERS and tag != "article" and any(map(str.strip, out[start:])):
            boxes.add(value)
            if value in templates:
                repeated.setdefault(around, []).append((start, len(out)))
        stack[-1][3] = xxhash.xxh3_64_intdigest(tag, value ^ stack[-1][3] * 3 & 0xFFFFFFFFFFFFFFFF)

    def write(text: str) -> None:
        if stack[-1][0] == "head" and text.strip():
            close()
        top = stack[-1]
        if top[1] is not None:
            top[1].append(text)
            top[3] = xxhash.xxh3_64_intdigest(text, top[3])

    at = 0
    for match in TOKEN.finditer(html):
        if match.start() > at:
            text = html[at:match.start()]
            write(unescape(text) if "&" in text else text)
        at = match.end()
        slash, tag, attributes = match.group(2, 3, 4) if match[3] else match.group(5, 6, 7)
        if not tag:
            if match[1]:
                write(" ")
            continue
        tag = tag.lower()
        if tag not in INLINE:
            write(" ")
        if slash:
            if any(x[0] == tag for x in reversed(stack)):
                while stack[-1][0] != tag:
                    close()
                close()
                if tag not in INLINE:
                    write(" ")
        elif tag not in VOID:
            if tag == "body":
                while any(x[0] == "head" for x in stack):
                    close()
            elif tag in SELF_CLOSING and stack[-1][0] == tag or stack[-1][0] == "head" and tag not in METADATA:
                close()
            _, out, inside, _, _, around = stack[-1]
            away = _named_away(tag, attributes, inside) if attributes else 0
            if tag in DROPPED and (inside or tag != "form") or tag == "header" and not inside:
                away = away or 1
            if inside:
                out = None if away else out
            else:
                around += away
                inside = tag == "article"
                out = None if around >= HIDDEN else articles.setdefault(around, []) if inside else None if around else rest
            stack.append([tag, out, inside, 0, len(out or ()), around])
    if at < len(html):
        write(unescape(html[at:]))
    while len(stack) > 1:
        close()
    for around in sorted(articles):
        parts = articles[around]
        if text := " ".join("".join(parts).split()):
            left = list(parts)
            for start, end in repeated.get(around, ()):
                left[start:end] = [""] * (end - start)
            shorter = " ".join("".join(left).split())
            return shorter if 2 * len(shorter) > len(text) else text, boxes, hashes
    sizes = [len(x.strip()) for x in rest]
    for start, end in forms:
        if 2 * sum(sizes[start:end]) < sum(sizes):
            rest[start:end] = [""] * (end - start)
    return " ".join("".join(rest).split()), hashes, boxes


def host_of(url: Column) -> Column:
    """The host in an address, in lower case; empty if there is none."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def main_texts(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE,
               many_pages: int = MANY_PAGES) -> DataFrame:
    """Main text of every page from its whole markup: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, white space becomes one space, and blocks
    are joined by a space.  Pages without markup or without text have an empty
    ``text``.  Pages without a host share one.  Repeated rows are read each;
    rows with the same ``page_id`` share what is deleted from them.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))

    def outline():
        def apply(batch: pa.RecordBatch) -> dict:
            found = [read_page(h or "") for h in batch.column("html").to_pylist()]
            return {"page_id": batch.column("page_id"), "host": batch.column("host"),
                    **{name: pa.array([[h - (1 << 63) for h in x[i]] for x in found], pa.list_(pa.int64()))
                       for i, name in ((1, "parts"), (2, "around"))}}
        return apply

    outlines = stored(map_texts(rows.withColumn("host", host_of(F.col("url"))), outline,
                                "page_id long, host string, parts array<bigint>, around array<bigint>", "html"), "outlines")
    hosts = outlines.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    parts = outlines.select("host", F.explode(F.array_union("parts", "around")).alias("part")).groupBy("host", "part").agg(
        F.count("*").alias("held")).where(F.col("held") >= least_pages)
    templates = parts.join(hosts, "host").where(
        F.col("held") >= F.least(least_share * F.col("pages"), F.lit(many_pages))).select("host", "part")
    # Articles are read without what stands around them, so only what is in them needs to be deleted.
    read = outlines.select("page_id", "host", F.explode("parts").alias("part"))
    deleted = stored(read.join(templates, ["host", "part"]).groupBy(F.col("page_id").alias("_page")).agg(
        F.collect_set("part").alias("deleted")), "deleted")

    def extract():
        def apply(batch: pa.RecordBatch) -> dict:
            texts = [read_page(h or "", {d + (1 << 63) for d in x or ()})[0]
                     for h, x in zip(batch.column("html").to_pylist(), batch.column("deleted").to_pylist())]
            return {"page_id": batch.column("page_id"), "url": batch.column("url"), "text": texts,
                    "n_chars": [len(t) for t in texts]}
        return apply

    joined = rows.join(deleted, F.col("page_id") == F.col("_page"), "left").drop("_page")
    return map_texts(joined, extract, "page_id long, url string, text string, n_chars long", "html")
