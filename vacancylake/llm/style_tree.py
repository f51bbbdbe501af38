"""Main text of web pages by a site style tree.

The element trees of all pages of a host are merged, whole pages with menus and all. A node is a path of
elements with their classes and places. Its importance is the entropy of what pages show there, in content (the
text below it) and in presentation (the elements below it), scaled to 0 to 1 by the number of pages. Equal
pages of a host count once, so a page that is stored many times doesn't make its text look like a template's.
Menus, notices and footers that a template repeats come near 0, articles near 1; branches of low importance
are taken out of each page, but never the whole page or what it marks as its article.

A page's own marks add to that: elements that by name or class are no main text go in any case, within a line too,
and if a page marks its article, only that is read. A class counts by any of its parts ("site-footer"), unless it
says what the element has or lacks ("has-sidebar").

Character references are decoded, white space within a block becomes one space, and blocks are joined by
one space. A null or empty html gives an empty text. Pages without a host are read by their own marks alone.
Repeated rows are read alike, further columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import html as references
import re
from collections import Counter
from collections.abc import Container, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from vacancylake.llm.common import text_blocks
from vacancylake.session import materialize

# A branch is noise if at least this many pages of the host have it and its importance stays below the limit.
MIN_PAGES = 10
MIN_IMPORTANCE = 0.3

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|[^<]+|<", re.S)
CLASSES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements that hold raw text, have no end, or stay within a line of text.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
# Opening one of these ends an open element of the same group; blocks end an open paragraph.
PARAGRAPH_ENDS = set(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6"
    " header hgroup hr main menu nav ol p pre search section summary table ul".split()
)
CLOSES = dict.fromkeys(PARAGRAPH_ENDS, {"p"}) | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
    "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"},
}
# These hold the page or its main text and are never taken out as a branch.
HOLDERS = {"html", "body", "article", "main"}
NOISE_ELEMENTS = RAW | set("head nav footer aside form button select svg canvas object audio video dialog menu".split())
NOISE_CLASSES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies"
    " disqus footer header masthead menu nav navbar navigation newsletter notice pagination popup promo related"
    " reply replies share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Parts of a class that tells what an element has or lacks, not what it is.
ABOUT = {"has", "with", "no", "without"}


class Node(NamedTuple):
    """An element of a page."""

    parent: int  # its place among the page's nodes
    name: str
    path: int  # hash of the names, classes and places that lead to it
    noise: bool  # no main text by the name or class of it or of an element around it
    marked: bool  # in an article or main element


def page_tree(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's elements, parents first, and (place of the element, text) of each block of text, in page order."""
    nodes = [Node(0, "", 0, False, False)]
    stack = [0]
    blocks: list[tuple[int, str]] = []
    words: list[str] = []
    alike: Counter[int] = Counter()  # elements by path, without their place among their like
    is_open: Counter[str] = Counter()
    at = 0

    def close_block() -> None:
        text = " ".join(references.unescape("".join(words)).split())
        words.clear()
        if text:
            blocks.append((stack[-1], text))

    def close(depth: int) -> None:
        while len(stack) > depth:
            is_open[nodes[stack.pop()].name] -= 1

    def below_inline() -> int:
        depth = len(stack) - 1
        while nodes[stack[depth]].name in INLINE:
            depth -= 1
        return depth

    while match := TOKEN.match(page, at):
        at, name, attributes = match.end(), (match["name"] or "").lower(), match["rest"] or ""
        if not name:
            if match[0][0] != "<" or match[0] == "<":
                words.append(match[0])
        elif match["end"]:
            # The end of an element within a line reaches no further than the block around it.
            if is_open[name]:
                first = below_inline() + 1 if name in INLINE else 1
                depth = next((d for d in range(len(stack) - 1, first - 1, -1) if nodes[stack[d]].name == name), None)
                if depth is not None:
                    close_block()
                    close(depth)
        elif name in INLINE and nodes[stack[-1]].name not in INLINE and not _noise_class(attributes):
            continue  # part of the block; within an inline element that is noise, all are followed to find its end
        elif name in VOID:
            close_block()
            if name == "hr" and nodes[stack[below_inline()]].name == "p":
                close(below_inline())
        else:
            close_block()
            while name not in INLINE and nodes[stack[depth := below_inline()]].name in CLOSES.get(name, ()):
                close(depth)
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
                continue
            parent = nodes[stack[-1]]
            noise = parent.noise or name in NOISE_ELEMENTS or (name == "header" and not parent.marked)
            noise = noise or (name not in ("html", "body", "main") and _noise_class(attributes))
            own = _code(parent.path, name, *(re.sub(r"\d+", "", word) for word in _classes(attributes)))
            alike[own] += 1
            stack.append(len(nodes))
            is_open[name] += 1
            nodes.append(Node(stack[-2], name, _code(own, alike[own]), noise, parent.marked or name in ("article", "main")))
    close_block()
    return nodes, blocks


def _classes(attributes: str) -> list[str]:
    return [word for found in CLASSES.findall(attributes) for word in "".join(found).lower().split()] if "=" in attributes else []


def _noise_class(attributes: str) -> bool:
    parts = [(word, *re.split(r"[-_]+", word)) for word in _classes(attributes)]
    return any(not NOISE_CLASSES.isdisjoint(own) and ABOUT.isdisjoint(own) for own in parts)


def _code(*values: int | str) -> int:
    return xxh3_64_intdigest("\0".join(map(str, values)).encode("utf-8", "replace")) - 2**63


def main_text(page: str, low: Container[int] = ()) -> str:
    """The page's main text without the branches whose paths are in ``low``."""
    nodes, blocks = page_tree(page)
    blocks = [block for block in blocks if not nodes[block[0]].noise]
    blocks = [block for block in blocks if nodes[block[0]].marked] or blocks
    gone = [False] * len(nodes)
    for i, node in enumerate(nodes):
        gone[i] = gone[node.parent] or node.path in low
    return " ".join(text for i, text in blocks if not gone[i])


def page_features(page: str) -> tuple[int, list[tuple[int, int, int]]]:
    """A hash of the page, and (path, content, presentation) of each of its branches with text that may be taken out."""
    nodes, blocks = page_tree(page)
    content, shape = [0] * len(nodes), [0] * len(nodes)
    for i, text in blocks:
        content[i] = _code(content[i], text)
    for i in range(len(nodes) - 1, 0, -1):  # children come after their parents
        node = nodes[i]
        if content[i]:
            content[node.parent] = _code(content[node.parent], content[i])
            shape[node.parent] = _code(shape[node.parent], node.name, shape[i])
    found = [(node.path, content[i], shape[i]) for i, node in enumerate(nodes) if i and content[i] and node.name not in HOLDERS]
    return _code(content[0], shape[0]), found


def site_features(pages: DataFrame) -> DataFrame:
    """(host, path, feature, value, pages): on how many different pages of a host a branch shows a value.

    Feature 0 is the content, 1 the presentation.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hosts, texts in text_blocks(batches):
            found = [page_features(text) for text in texts]
            parts = [pa.array([[node[i] for node in nodes] for _, nodes in found], pa.list_(pa.int64())) for i in range(3)]
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array([page for page, _ in found], pa.int64()), *parts], names)

    names = ["host", "page", "path", "content", "shape"]
    types = "host string, page bigint, path array<bigint>, content array<bigint>, shape array<bigint>"
    each = pages.where("host is not null").select("host", "html").mapInArrow(parse, types).dropDuplicates(["host", "page"])
    nodes = each.select("host", F.explode(F.arrays_zip("path", "content", "shape")).alias("node"))
    values = nodes.select("host", "node.path", F.posexplode(F.array("node.content", "node.shape")).alias("feature", "value"))
    return values.groupBy("host", "path", "feature", "value").agg(F.count(F.lit(1)).alias("pages"))


def importance(features: DataFrame) -> DataFrame:
    """(host, path, pages, importance): the larger entropy of a branch's two features, 0 if all pages agree, 1 if none do."""
    n = F.col("pages")
    sums = features.groupBy("host", "path", "feature").agg(F.sum(n).alias("pages"), F.sum(n * F.log(n)).alias("known"))
    entropy = F.when(n > 1, 1 - F.col("known") / (n * F.log(n))).otherwise(1.0)
    return sums.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max(entropy).alias("importance"))


def main_texts(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page in (page_id, url, html)."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select(pages["page_id"].cast("bigint").alias("page_id"), "url", "html", F.when(host != "", host).alias("host"))
    low = importance(site_features(pages)).where((F.col("pages") >= MIN_PAGES) & (F.col("importance") < MIN_IMPORTANCE))
    # Written first, so that Spark knows its size: pages are shuffled only if the branches are too many to send along.
    branches = materialize(low.groupBy("host").agg(F.collect_list("path").alias("low")), "template-branches")

    @F.arrow_udf("string")
    def read(htmls: pa.Array, lows: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py() or "", set(low.as_py() or ())) for page, low in zip(htmls, lows, strict=True)], pa.string())

    found = pages.join(branches, "host", "left").withColumn("text", read.asNondeterministic()("html", "low"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
