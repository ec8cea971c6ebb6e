"""Main text of web pages, with a style tree per site.

The pages of one host are merged into a style tree: elements with the same path of names are one node. A node's importance
is the larger of two entropies over the host's pages: how much its children's layout varies, and how much its text varies.
Menus and notices that a site repeats on every page vary little; articles do. Branches of low importance are cut from each
page, beside elements whose name says what they are (navigation, forms, adverts, comments and the like).

Nulls: a null page has an empty text; pages without a URL form one host. Hosts with fewer than MIN_PAGES pages, or whose
pages hardly differ at all, give no evidence, so only names count there.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.words import slices

MIN_PAGES = 8
LEAST_IMPORTANCE = 0.2
#: Each host's pages are read by up to this many tasks, every one with a copy of the site's short list of unimportant nodes.
SITE_SLICES = 64

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg|select|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:"[^"]*"|'[^']*'|[^>"'])*+|[^>]*)>"""
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var img wbr".split())
#: Start tags that end an open element of the same group.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
             "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div main body".split())
_CUT_TAGS = frozenset("head nav footer aside form button dialog menu".split())
_CUT_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
_CUT_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo banner menu menus nav navbar navigation "
    "breadcrumb breadcrumbs sidebar widget footer masthead header topbar cookie cookies consent gdpr notice notices alert popup "
    "modal overlay newsletter subscribe subscription signup login search share sharing social related recommended comment "
    "comments disqus respond replies reply pagination pager".split())
#: Labels such as "no-sidebar" or "has-comments" speak of the page, not of the element.
_NEGATIONS = frozenset("no has with without".split())
_NEVER_CUT = frozenset("html body h1 h2 h3 h4 h5 h6".split())
_ARTICLE = frozenset(("article", "main"))


@dataclass
class Page:
    """Elements in page order (parent, name, path, whether its name marks it as no article text) and the text between tags.

    ``texts`` holds (element, text); a text of None stands for the edge of a block.
    """

    parents: list[int] = field(default_factory=lambda: [0])
    names: list[str] = field(default_factory=lambda: [""])
    paths: list[int] = field(default_factory=lambda: [0])
    cut: list[bool] = field(default_factory=lambda: [False])
    texts: list[tuple[int, str | None]] = field(default_factory=list)


def _is_cut(name: str, labels: list[tuple[str, str]], in_article: bool) -> bool:
    if name in _CUT_TAGS or name == "header" and not in_article:
        return True
    if name in _NEVER_CUT:
        return False
    for kind, value in labels:
        for label in re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower().split():
            words = {label} if name in _ARTICLE else set(re.split(r"[^a-z]+", label))
            if words & (_CUT_ROLES if kind == "role" else _CUT_WORDS) and not words & _NEGATIONS:
                return not (in_article and "header" in words)
    return False


def parse(html: str) -> Page:
    """Reads a page as browsers do with missing or stray end tags: open paragraphs end where the next block starts."""
    page = Page()
    stack, done, inside = [0], 0, [False]
    for token in _TOKEN.finditer(html):
        if token.start() > done:
            page.texts.append((stack[-1], html[done : token.start()]))
        done = token.end()
        if token["name"] is None:
            continue
        name = token["name"].lower()
        if name == "br" or name in ("td", "th"):
            page.texts.append((stack[-1], " "))
        elif name not in _INLINE:
            page.texts.append((stack[-1], None))
        if name in _VOID:
            continue
        if token["close"]:
            ends, scope = {name}, () if name in _SCOPES else _SCOPES
        elif name in _SIBLINGS:
            ends, scope = _SIBLINGS[name], _SCOPES
        elif name not in _INLINE:
            ends, scope = {"p"}, _SCOPES
        else:
            ends, scope = (), ()
        if ends:
            for depth in range(len(stack) - 1, 0, -1):
                if page.names[stack[depth]] in ends:
                    del stack[depth:]
                    break
                if page.names[stack[depth]] in scope:
                    break
        if token["close"]:
            continue
        labels = [(k.lower(), a or b or c) for k, a, b, c in _NAMED.findall(token["attributes"])] if token["attributes"] else []
        parent = stack[-1]
        page.parents.append(parent)
        page.names.append(name)
        page.paths.append(crc32(re.sub(r"\d+", "0", f"{name} {labels}").encode(), page.paths[parent]))
        page.cut.append(page.cut[parent] or _is_cut(name, labels, inside[parent]))
        inside.append(inside[parent] or name in _ARTICLE)
        stack.append(len(page.names) - 1)
    if done < len(html):
        page.texts.append((stack[-1], html[done:]))
    return page


def _profile(page: Page) -> Iterator[tuple[int, int, int]]:
    """(path, layout, content) of each node of the style tree that the page has."""
    layout, content = [0] * len(page.names), [0] * len(page.names)
    for i, text in page.texts:
        if text and not text.isspace():
            content[i] += crc32(text.encode())
    for i in range(len(page.names) - 1, 0, -1):
        layout[page.parents[i]] = crc32(page.names[i].encode(), layout[page.parents[i]])
        content[page.parents[i]] += content[i]
    sums: dict[int, list[int]] = defaultdict(lambda: [0, 0])
    for path, a, b in zip(page.paths, layout, content):
        sums[path][0] += a
        sums[path][1] += b
    return ((path, a, b) for path, (a, b) in sums.items())


def extract(page: Page, unimportant: frozenset[int]) -> str:
    """The blocks of the article, one per line, without cut elements and without branches of low importance."""
    cut, inside, holds = page.cut[:], [False] * len(page.names), [n in _ARTICLE for n in page.names]
    for i in range(len(page.names) - 1, 0, -1):
        holds[page.parents[i]] |= holds[i]
    for i in range(1, len(page.names)):
        parent = page.parents[i]
        cut[i] |= cut[parent] or (page.paths[i] in unimportant and not holds[i])
        inside[i] = inside[parent] or page.names[i] in _ARTICLE
    kept = [(i, text) for i, text in page.texts if not cut[i] or text is None]
    if any(inside[i] and text and not text.isspace() for i, text in kept):
        kept = [(i, text) for i, text in kept if inside[i] or text is None]
    blocks, block = [], []
    for _, text in [*kept, (0, None)]:
        if text is not None:
            block.append(text)
        elif block:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
    return "\n".join(b for b in blocks if b)


def style_trees(pages: DataFrame) -> DataFrame:
    """Per host: the paths of its style tree's nodes of low importance.

    Only nodes on at least half of the host's pages count, so a tree is never larger than two average pages.
    """

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = [(host, *node) for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist())
                    for node in _profile(parse(html or ""))]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                             names=["host", "path", "layout", "content"])

    nodes = pages.select("host", "html").mapInArrow(profile, "host string, path long, layout long, content long")
    seen = nodes.select("host", "path", F.explode(F.array(
        F.struct(F.lit("layout").alias("kind"), F.col("layout").alias("value")),
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")))).alias("look")).select("host", "path", "look.*")
    n = F.col("n")
    entropy = seen.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n")).groupBy("host", "path", "kind") \
        .agg(F.sum("n").alias("pages"), F.sum(n * F.log(n)).alias("s")).where(F.col("pages") >= MIN_PAGES) \
        .select("host", "path", "pages", ((F.log("pages") - F.col("s") / F.col("pages")) / F.log("pages")).alias("entropy"))
    importance = entropy.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))
    low = F.col("importance") < LEAST_IMPORTANCE
    # The root, path 0, is on every page of its host.
    roots = importance.where("path = 0").where(~low).select(F.col("host").alias("site"), F.col("pages").alias("site_pages"))
    return importance.where(low).join(roots, F.col("host").eqNullSafe(F.col("site"))).where("2 * pages >= site_pages") \
        .groupBy("site").agg(F.collect_list("path").alias("unimportant"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url and text."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    trees = style_trees(pages).withColumn("site_slice", F.explode(F.sequence(F.lit(0), F.lit(SITE_SLICES - 1))))
    dealt = pages.withColumn("page_slice", F.pmod(F.xxhash64("page_id"), F.lit(SITE_SLICES)).cast("int"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [extract(parse(html or ""), frozenset(paths or ()))
                     for html, paths in zip(batch["html"].to_pylist(), batch["unimportant"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    schema = T.StructType([pages.schema["page_id"], pages.schema["url"], T.StructField("text", T.StringType())])
    return dealt.join(trees, (dealt.host == trees.site) & (dealt.page_slice == trees.site_slice), "left").select("page_id", "url", "html", "unimportant").mapInArrow(read, schema)
