"""Main text of web pages, with each site's template deduced from its pages.

Pages of a host come from one template. Its parts - containers such as a banner, and what they
say - occur on the same pages, so their occurrence vectors over the host's pages are equal. Parts
with equal vectors form a class. A container in one class with its own wording says the same
wherever it stands, so it belongs to the template, nested in the page frame if it is on some
pages only. Any other container is a slot that pages fill. A slot is read whole: a heading that
all articles share is part of them. Slots outside the article that hold mostly links all over the
host are menus. A container is known by its path from the root, and tag and class names tell
which slot is the article.

Vectors are compared by a sum of page hashes, so a host of any size is counted in parallel.
Copies of a page count once, else their text would look like a template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import materialize

MIN_PAGES = 10
MENU_LINKS = 0.6

#: Comments; elements whose content is no text; tags; text. Repeats are possessive: no backtracking.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|title|textarea|iframe|select|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?+[a-z][a-z0-9:-]*+)((?:[^>\"']|\"[^\"<>]*+\"|'[^'<>]*+')*+)>|<(/?+[a-z][a-z0-9:-]*+)([^>]*+)(?:>|\Z)|<[!?/][^>]*+>|[^<]++|<",
    re.S | re.I)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span "
             "strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = set("article aside body div footer form header main nav section table ul ol dl".split())
ARTICLE = {"article", "main"}
ASIDE = set("aside button dialog footer form head menu nav".split())
#: Words in class, id and role that mark what isn't the article.
ASIDE_NAMES = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent "
                  "cookie cookies disqus footer gdpr header login masthead menu modal nav navbar navigation newsletter notice "
                  "notices pagination popup promo promoted promotion related search share sharing sidebar signup social "
                  "sponsor sponsored subscribe toolbar widget".split())
#: In a class such as no-sidebar or has-footer these say what stands beside the text, not what it is.
BESIDE = set("no not without with has hide".split())


class Page:
    """Blocks of text in page order, each with its container and whether the article holds it."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, str, int, bool]] = []
        self.containers = Counter(["body"])
        # Open containers: tag, name, not article, inside an article.
        self.open = [("body", "body", False, False)]
        self.text: list[str] = []
        self.linked, self.in_link = 0, False
        for match in TOKEN.finditer(html):
            tag = match[2] or match[4]
            if tag:
                self.tag(tag.lower(), match[3] or match[5] or "")
            elif match[0][0] != "<" or match[0] == "<":
                self.text.append(match[0])
                self.linked += len(match[0]) if self.in_link else 0
        self.end_block()
        if any(inside for *_, inside in self.blocks):
            self.blocks = [b for b in self.blocks if b[3]]

    def end_block(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        _, name, aside, inside = self.open[-1]
        if text and not aside:
            self.blocks.append((name, text, min(self.linked, len(text)), inside))
        self.text, self.linked = [], 0

    def tag(self, tag: str, attributes: str) -> None:
        closes, tag = tag[0] == "/", tag.lstrip("/")
        if tag == "a":
            self.in_link = not closes
        if tag in VOID:
            self.text.append(" ")
            return
        if closes:
            at = next((i for i in range(len(self.open) - 1, 0, -1) if self.open[i][0] == tag), 0)
            if at or tag not in INLINE:
                self.end_block()
            if at:
                del self.open[at:]
            return
        labels = [re.findall("[a-z]+", label) for found in NAMES.findall(attributes) for label in "".join(found).lower().split()]
        names = sorted({w for words in labels for w in words})
        named_aside = any(BESIDE.isdisjoint(words) and not ASIDE_NAMES.isdisjoint(words) for words in labels) and tag not in ARTICLE and tag != "body"
        if tag in INLINE and not named_aside:
            return
        self.end_block()
        if tag in CONTAINERS or tag in ASIDE or named_aside:
            _, path, aside, inside = self.open[-1]
            if tag in ARTICLE and not inside:  # whatever still stands open before it was never closed
                aside = False
            aside = aside or named_aside or tag in ASIDE or (tag == "header" and not inside)
            name = path + "/" + ".".join([tag, *names])
            self.containers[name] += 1
            self.open.append((tag, name, aside, inside or tag in ARTICLE))


def _token(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2 ** 63


BLOCK = "struct<token:bigint,container:bigint,text:string>"
PART = "struct<token:bigint,wording:bigint,times:int,chars:int,linked:int>"


def _parsed(pages: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in pages:
        rows = []
        for html in batch:
            page = Page(html or "")
            blocks = [(_token(text), _token(name), text) for name, text, _, _ in page.blocks]
            said: dict[str, list[str]] = {}
            linked = Counter()
            for name, text, links, inside in page.blocks:
                if not inside:
                    said.setdefault(name, []).append(text)
                    linked[name] += links
            parts = [(_token(n), _token("\n".join(texts)), page.containers[n], sum(map(len, texts)), linked[n]) for n, texts in said.items()]
            rows.append(([dict(zip(("token", "container", "text"), b)) for b in blocks],
                         [dict(zip(("token", "wording", "times", "chars", "linked"), x)) for x in parts]))
        yield pd.DataFrame(rows, columns=["blocks", "parts"])


def site_templates(pages: DataFrame) -> DataFrame:
    """(host, template): the containers of a host's pages that are no slot for the pages' own text.

    Takes host, ``content`` (equal for copies of a page) and ``parts``.
    """
    on_pages = pages.select("host", "content", F.explode("parts").alias("p")).select("host", "content", "p.*")
    once = on_pages.groupBy("host", "content", "token", "wording").agg(*(F.max(c).alias(c) for c in ("times", "chars", "linked")))
    vector = F.bit_xor(F.xxhash64("content", "times")).alias("vector")
    wordings = materialize(once.groupBy("host", "token", "wording").agg(
        F.count(F.lit(1)).alias("n"), vector, F.sum("chars").alias("chars"), F.sum("linked").alias("linked")), "wordings")
    # Vectors are sums over pages, so a container's is the sum of those of its wordings.
    containers = wordings.groupBy("host", "token").agg(
        F.sum("n").alias("n"), F.bit_xor("vector").alias("vector"), F.collect_set(F.when(F.col("n") >= MIN_PAGES, F.col("vector"))).alias("classes"),
        F.sum("chars").alias("chars"), F.sum("linked").alias("linked")).where(F.col("n") >= MIN_PAGES)
    fixed, menu = F.array_contains("classes", F.col("vector")), F.col("linked") >= MENU_LINKS * F.col("chars")
    return materialize(containers.where(fixed | menu).groupBy("host").agg(F.collect_set("token").alias("template")), "templates")


def main_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """``row`` (the columns of ``pages`` but the html) and ``text``, blocks joined by line breaks.

    Null or empty pages give an empty text, pages without a host share one. Repeated rows get the
    same text. A heading inside the article is part of it.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*:?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    parse = F.pandas_udf(_parsed, f"blocks array<{BLOCK}>, parts array<{PART}>")
    parsed = materialize(pages.select(F.struct(*(F.col(c) for c in pages.columns if c != html)).alias("row"), host.alias("host"),
                                      parse(F.col(html)).alias("page")).select("row", "host", "page.*")
                         .withColumn("content", F.xxhash64(F.transform("blocks", lambda b: b["token"]))), "pages")
    sites = site_templates(parsed.select("host", "content", "parts")).withColumnRenamed("host", "of")
    own = F.filter("blocks", lambda b: F.col("of").isNull() | ~F.array_contains("template", b["container"]))
    return parsed.select("row", "host", "blocks").join(sites, F.col("host") == F.col("of"), "left").select(
        "row", F.array_join(F.transform(own, lambda b: b["text"]), "\n").alias("text"))
