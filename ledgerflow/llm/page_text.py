"""Main text of web pages, by removing what a site repeats on its pages.

1. Every block element of a page is a subtree.  Its hash covers the tags, attributes
   and texts in it, comments aside.  Spark counts on how many different pages of the
   host each subtree stands, copies of a whole page counting once.
2. Subtrees on ``min_pages`` or more pages of their host are its template and go.
   Elements without attributes inside an article are its prose and are never counted:
   paragraphs that several articles quote stay.
3. Small hosts repeat too little to be counted.  Elements whose tag or class name says
   that they are navigation, adverts, forms, comments and the like therefore go as well.
4. What is left is the text of the page's articles, of its ``main`` element where it has
   no article, and else of the whole body.

Character references are decoded, white space within a block becomes one space, a line
break counts as white space, and blocks are joined by one newline.  A null or empty page
has an empty text.  A page without a host in its address has no template.  Repeated rows
each return their text.  A page is handled as a whole by one task, at any length.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.tables import stored

MIN_PAGES = 10
BROADCAST_TEMPLATES = 500_000
RESULTS = ("text", "n_templates")

_TOKEN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z)))""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements whose content is not markup.
_RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: A start tag of the key closes an open element of these names.
_ENDS = {name: frozenset({name}) for name in "li tr option".split()} | dict.fromkeys(("td", "th"), frozenset({"td", "th"})) | dict.fromkeys(
    ("dt", "dd"), frozenset({"dt", "dd"}))
_PARAGRAPH = frozenset({"p"})
_ASIDE = frozenset("head nav footer aside form button select svg template dialog menu object canvas audio video".split())
#: First or last part of a class name that marks an element as no part of the text.
_ASIDE_FIRST = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice notices pagination popup promo related share sharing sidebar skip social sponsor sponsored "
    "subscribe widget".split())
_ASIDE_LAST = frozenset("ad ads advert banner comments consent footer menu nav navigation notice sidebar".split())
_SITE_HEADER = frozenset({"header", "site-header", "page-header", "masthead"})
_BODY, _MAIN, _ARTICLE = range(3)
#: Stands between blocks while a page is read; pages cannot show it.
_BLOCK = "\0"
_BY_TAG, _BY_CLASS = 1, 2


def _aside(tag: str, attributes: str, region: int) -> int:
    """How an element is marked as no part of the text; 0 if it isn't."""
    if tag in _ASIDE or tag == "header" and region == _BODY:
        return _BY_TAG
    for found in _NAMES.findall(attributes) if attributes else ():
        for name in found.strip("\"'").lower().split():
            parts = name.replace("_", "-").split("-")
            if parts[0] in _ASIDE_FIRST or parts[-1] in _ASIDE_LAST or region == _BODY and name in _SITE_HEADER:
                return _BY_CLASS
    return 0


class _Element:
    __slots__ = ("tag", "aside", "plain", "region", "starts", "mains", "titles", "parts")

    def __init__(self, tag: str, aside: int, plain: bool, region: int, starts: tuple, mains: int, titles: int, parts: list):
        self.tag, self.aside, self.plain, self.region = tag, aside, plain, region
        self.starts, self.mains, self.titles, self.parts = starts, mains, titles, parts


def read_page(html: str, host: bytes, templates: Iterable[bytes] = ()) -> tuple[str, set[bytes], int]:
    """The page's text without ``templates``, the keys of its subtrees, and how many subtrees were templates."""
    html = html.replace(_BLOCK, " ")
    texts: tuple[list[str], ...] = ([], [], [])
    stack = [_Element("", 0, False, _BODY, (0, 0, 0), 0, 0, [])]
    opened: dict[str, int] = {}
    keys: set[bytes] = set()
    seen = [True, False, False]
    mains = titles = removed = at = 0

    def close() -> None:
        nonlocal removed
        e = stack.pop()
        opened[e.tag] -= 1
        digest = xxhash.xxh3_128_hexdigest("\0".join(e.parts).encode("utf-8", "replace"))
        stack[-1].parts.append(digest)
        whole = e.mains != mains  # it holds the main text
        drop = e.aside and not whole and (e.aside == _BY_TAG or e.titles == titles)
        if not whole and e.tag not in _INLINE and not (e.plain and e.region):
            keys.add(key := xxhash.xxh3_128_digest(host + digest.encode()))
            if key in templates:
                drop, removed = True, removed + 1
        if drop:
            for text, start in zip(texts, e.starts):
                del text[start:]
        if e.tag not in _INLINE:
            texts[e.region].append(_BLOCK)

    def say(raw: str) -> None:
        stack[-1].parts.append(raw)
        texts[stack[-1].region].append(unescape(raw))

    while token := _TOKEN.search(html, at):
        if token.start() > at:
            say(html[at : token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            if opened.get(tag):
                while stack[-1].tag != tag:
                    close()
                close()
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in _VOID:
            texts[stack[-1].region].append(_BLOCK if tag == "hr" else " ")
            continue
        ends = _ENDS.get(tag) or (frozenset() if tag in _INLINE else _PARAGRAPH)
        if any(map(opened.get, ends)):
            depth = len(stack) - 1
            while stack[depth].tag in _INLINE:
                depth -= 1
            if stack[depth].tag in ends:
                while len(stack) > depth:
                    close()
        attributes = token[3].rstrip("/> \t\r\n")
        region = stack[-1].region
        aside = 0 if tag in ("html", "body") else _aside(tag, attributes, region)
        element = _Element(tag, aside, not attributes, region, tuple(map(len, texts)), mains, titles, [token[0]])
        if tag in ("article", "main") and not aside and not any(e.aside == _BY_TAG for e in stack):
            element.region = max(region, _ARTICLE if tag == "article" else _MAIN)
            seen[element.region] = True
            mains += 1
        titles += tag == "h1"
        if tag not in _INLINE:
            texts[element.region].append(_BLOCK)
        stack.append(element)
        opened[tag] = opened.get(tag, 0) + 1
    if at < len(html):
        say(html[at:])
    while len(stack) > 1:
        close()
    region = _ARTICLE if seen[_ARTICLE] else _MAIN if seen[_MAIN] else _BODY
    blocks = (" ".join(block.split()) for block in "".join(texts[region]).split(_BLOCK))
    return "\n".join(block for block in blocks if block), keys, removed


def _host(url: str) -> F.Column:
    return F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages, keys = [], []
        for page, host, html in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if host:
                found = read_page(html, host.encode())[1]
                keys.extend(found)
                pages.extend([page] * len(found))
        yield pa.record_batch([pa.array(pages, pa.binary()), pa.array(keys, pa.binary())], ["page", "subtree"])


def _texts(batches: Iterator[pa.RecordBatch], known: Broadcast | None) -> Iterator[pa.RecordBatch]:
    """Texts of rows (own, host, html, templates); ``known`` has the templates of all hosts, where they are few."""
    for batch in batches:
        texts, removed = [], []
        for host, html, templates in zip(*(batch.column(i).to_pylist() for i in range(1, 4))):
            text, _, n = read_page(html, host.encode(), known.value if known else frozenset(templates or ()))
            texts.append(text)
            removed.append(n)
        yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["own", *RESULTS])


def template_subtrees(subtrees: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Keys of the subtrees on ``min_pages`` or more different pages of a host."""
    return subtrees.groupBy("subtree").count().where(F.col("count") >= min_pages).select("subtree")


def extract_text(pages: DataFrame, keep: list[str], min_pages: int = MIN_PAGES, broadcast_templates: int = BROADCAST_TEMPLATES) -> DataFrame:
    """``text`` and ``n_templates`` (subtrees removed as templates) of each row, after its columns ``keep``.

    ``pages`` has ``url`` and ``html``.  A kept column named like one of the results gives way to it.
    Up to ``broadcast_templates`` templates (about 80 bytes each) are sent to every task; more
    are joined to the pages they stand on.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select(
        F.struct(F.lit(0).alias("_"), *[c for c in keep if c not in RESULTS]).alias("own"), _host(F.col("url")).alias("host"), html.alias("html"))
    keyed = keyed.withColumn("page", F.unhex(F.md5(F.concat_ws("\n", "host", "html").cast("binary"))))
    subtrees = keyed.select("page", "host", "html").mapInArrow(_subtrees, "page binary, subtree binary").distinct()
    templates = stored(template_subtrees(subtrees, min_pages), "page-templates")
    known = None
    if templates.count() <= broadcast_templates:
        known = pages.sparkSession.sparkContext.broadcast(frozenset(bytes(row.subtree) for row in templates.collect()))
        keyed = keyed.withColumn("templates", F.lit(None).cast("array<binary>"))
    else:
        cuts = subtrees.join(templates, "subtree").groupBy("page").agg(F.collect_list("subtree").alias("templates"))
        keyed = keyed.join(stored(cuts, "page-cuts"), "page", "left")
    schema = T.StructType([keyed.schema["own"], T.StructField("text", T.StringType()), T.StructField("n_templates", T.LongType())])
    return keyed.select("own", "host", "html", "templates").mapInArrow(
        lambda batches: _texts(batches, known), schema).select("own.*", *RESULTS).drop("_")
