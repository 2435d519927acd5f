"""Main text of web pages: article blocks, and a suffix index per host for pages that mark none.

Markup tells most furniture apart: menus, headers, footers, sidebars, adverts,
forms, notices and reader comments are dropped by their elements and names, and
a page with an article gives the article's blocks. The text around articles
joins one token stream per page. Its suffixes, cut at a fixed number of tokens,
are grouped by host and content; a group with at least half of the host's
distinct pages, and more than one, is furniture. Pages without an article lose
what such substrings cover and keep the rest, also sentences that a few pages share.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake.llm.passages import cut_words
from clicklake.llm.stored import stored
from clicklake.llm.text_arrays import values
from clicklake.llm.url_filter import url_parts

SUFFIX_TOKENS = 8
_FURNITURE_SHARE = 0.5

# Elements whose content is never text of the page.
_RAW = "script|style|noscript|template|svg|iframe|object|textarea|select|title"
# Elements and names (of class, id or role) of page furniture.
_FURNITURE = {"nav", "footer", "aside", "form", "button", "dialog", "menu"}
_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "sponsor", "sponsored", "promo", "banner", "cookie", "cookies", "consent", "notice",
    "sidebar", "menu", "nav", "navbar", "navigation", "breadcrumb", "breadcrumbs", "footer", "comment", "comments", "newsletter", "popup",
    "modal", "share", "social", "related", "contentinfo", "complementary",
}
_MAIN = {"article", "main"}
# Elements that do not end a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
    "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_RAW})\b[^>]*>.*?(?:</(?:{_RAW})\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
_LABEL = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CLASS = re.compile(r"\b(?:class|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def _is_furniture(name: str, attributes: str, in_main: bool) -> bool:
    """Whether an element is page furniture.

    Inside an article only whole class names count, as names like ``notice-period``
    or ``share-prices`` belong to its text there.
    """
    if name in _FURNITURE or (name == "header" and not in_main):
        return True
    if name in ("html", "body") or "=" not in attributes:
        return False
    labels = " ".join("".join(found) for found in (_CLASS if in_main else _LABEL).findall(attributes)).lower()
    return not _NAMES.isdisjoint(labels.split() if in_main else re.split(r"[^a-z]+", labels))


def page_text(page: str | None) -> tuple[str | None, str]:
    """Text of the page's articles (None without any), and the text around them with its furniture.

    Without an article the second text is the page's own, without its furniture.
    Blocks are joined by one space, in page order, and white space inside them
    is one space too; character references are decoded.
    """
    inside: list[str] = []
    plain: list[str] = []
    around: list[str] = []
    articles = 0
    found = False
    skipped, depth = "", 0  # the furniture element being left out, and how many of its name are open
    at = 0
    source = page or ""
    for tag in _MARKUP.finditer(source):
        text = source[at : tag.start()]
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name not in _INLINE and not text.endswith(" ") and not tag[0].startswith("<!--"):
            text += " "
        for part in (inside,) if articles and not skipped else (around,) if skipped else (around, plain):
            part.append(text)
        if not name or name in _EMPTY:
            continue
        closes = bool(tag["end"])
        furniture = not closes and _is_furniture(name, tag["rest"], articles > 0)
        if skipped and name in _MAIN and not closes and not furniture and not articles:
            skipped = ""  # an article starts: the furniture before it was never closed
        if skipped:
            depth += (name == skipped) * (-1 if closes else 1)
            skipped = skipped if depth else ""
        elif furniture:
            skipped, depth = name, 1
        elif name in _MAIN:
            articles = max(0, articles + (-1 if closes else 1))
            found = True
    for part in (inside,) if articles and not skipped else (around,) if skipped else (around, plain):
        part.append(source[at:])
    clean = lambda parts: " ".join(html.unescape("".join(parts)).split())
    return (clean(inside), clean(around)) if found else (None, clean(plain))


def page_texts(page: Column) -> Column:
    """Struct (article, around) of each page, as :func:`page_text` gives it."""

    @F.arrow_udf("article string, around string")
    def parse(pages: pa.Array) -> pa.Array:
        rows: Iterator = map(page_text, values(pages))
        columns = list(zip(*rows)) or [(), ()]
        return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], ["article", "around"])

    return parse(page)


def repeated_on_host(around: DataFrame, tokens: int = SUFFIX_TOKENS) -> DataFrame:
    """Per page text (host, text_key, around) the ``spans`` of ``tokens`` tokens that half of its host's texts have.

    Pages with the same text are one page here, so copies never erase each other.
    """
    long = around.where(F.size(F.split("around", " ")) >= tokens)
    pages = long.select("host", "text_key", F.split("around", " ").alias("t")).distinct()
    starts = F.sequence(F.lit(1), F.size("t") - tokens + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice("t", i, F.lit(tokens))))
    shared = pages.select("host", F.explode(F.array_distinct(hashes)).alias("suffix")).groupBy("host", "suffix").agg(F.count("*").alias("n")).where("n > 1")
    hosts = long.groupBy("host").agg(F.count_distinct("text_key").alias("n_pages"))
    groups = shared.join(hosts, "host").where(F.col("n") >= F.col("n_pages") * _FURNITURE_SHARE)
    suffixes = pages.select("host", "text_key", F.posexplode(hashes).alias("start", "suffix"))
    found = suffixes.join(groups, ["host", "suffix"], "left_semi")
    return found.groupBy("host", "text_key").agg(F.collect_list(F.struct("start", F.lit(1).alias("length"))).alias("spans"))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url and the main text of every page (page_id, url, html).

    Every row gives one row; null and empty pages, and pages of furniture only,
    have an empty text.
    """
    host, _ = url_parts(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), page_texts(F.col("html")).alias("p")).select("page_id", "url", "host", "p.*")
    parsed = stored(parsed.withColumn("text_key", F.xxhash64("around")), "page-texts")
    bare = parsed.where("article is null")
    judged = bare.join(repeated_on_host(parsed), ["host", "text_key"], "left")
    rest = judged.select("page_id", "url", cut_words(F.col("around"), F.col("spans"), SUFFIX_TOKENS)["kept"].alias("text"))
    return parsed.where("article is not null").select("page_id", "url", F.col("article").alias("text")).union(rest)


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page.

    Columns: page_id, url, text, n_chars (code points).
    """
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet"))
    return main_texts(pages).withColumn("n_chars", F.char_length("text").cast("long"))
