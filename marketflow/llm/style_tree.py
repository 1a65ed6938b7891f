"""Main text of web pages, found with a style tree for each site.

The container elements of all pages of a host are merged by their path: tags, classes and ids
from the root. Each path has an importance, from how it looks and what it says:

* its layout counts by its entropy: articles are built in many ways, menus and notices in one;
* its text counts by how little each block returns on other pages. The words of a menu may be mixed anew
  on every page, but they return.

The deepest element that holds most of the text that does not return is the site's main region. What lies
outside it, has much less importance and much less such text is cut from each page.

Pages with the same article count as one page, and what a page marks as its article is never cut for
its importance.

Elements whose tag or names say what they are (nav, footer, class "sidebar") are cut on any site, as
many have too few pages to compare. Inside a marked article only adverts, forms, comments and the like are
cut by name, so that its headings stay. Where a page marks its article, only that counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketflow.llm.html_tree import Node, read_page
from marketflow.llm.shared import with_columns, written
from marketflow.llm.words import slices

#: Pages with different articles that must have an element before its importance is judged.
MIN_PAGES = 5
#: Importance, as a share of that of the main region, below which a branch is cut.
MIN_IMPORTANCE = 0.6
#: Share of a site's own text that its main region has at least.
MAIN_SHARE = 0.5
#: Paths of cut branches that may be broadcast, 8 bytes each.
BROADCAST_PATHS = 1_000_000

_NEVER_TEXT = {"head", "nav", "menu", "footer", "aside", "form", "dialog"}
#: Words in classes, ids and roles of elements around an article.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|sidebar|complementary|"
    r"header|masthead|footer|contentinfo|cookies?|consent|gdpr|notice|notification|popup|modal|overlay|comments?|disqus|replies|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|widget|pagination|pager|toolbar|skip)(?=$|[\s_-])"
)
#: Words of these that are cut inside a marked article too.
_WITHIN = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|cookies?|consent|gdpr|comments?|disqus|replies|share|sharing|related|recommended|newsletter|subscribe|signup|pagination|pager)(?=$|[\s_-])")
_MAIN = {"article", "main"}


def _marks(nodes: list[Node], cut: set[int], region: int | None) -> tuple[list[bool], list[bool]]:
    """For each container: whether it is outside the main text, and whether it is in a marked article."""
    above = set()  # the region and what holds it, up to the root
    for k in (k for k, node in enumerate(nodes) if node.path == region):
        while k >= 0 and k not in above:
            above.add(k)
            k = nodes[k].parent
    if above:
        above.update(k for k, node in enumerate(nodes) if node.tag in ("html", "body"))
    out, low, main = [False], [False], [False]
    for k, node in enumerate(nodes[1:], 1):
        up = node.parent
        around = node.tag in _NEVER_TEXT or node.tag == "header" and not main[up] or node.hidden
        words = _WITHIN if main[up] else _AROUND
        named = node.tag not in ("html", "body", "article", "main") and bool(node.names) and bool(words.search(node.names))
        named = named or node.tag == "article" and "comment" in node.names
        out.append(out[up] or around or named)
        main.append(main[up] or node.tag in _MAIN)
        # Where the region is known, branches beside it are cut or kept whole.
        judged = not above or up in above and k not in above and (not region or nodes[up].path != region)
        low.append(not main[-1] and (low[up] or judged and node.path in cut))
    return [a or b for a, b in zip(out, low)], main


def _article(nodes: list[Node], blocks: list[tuple[int, str]], cut: set[int], region: int | None = None) -> str:
    out, main = _marks(nodes, cut, region)
    kept = [(main[k], text) for k, text in blocks if not out[k]]
    marked = any(m for m, _ in kept)
    return "\n".join(text for m, text in kept if m or not marked)


def main_text(html: str | None, cut: set[int] = frozenset(), region: int | None = None) -> str:
    """The text blocks of a page's article, one a line. cut: paths of branches that hold none of it, beside the region of that path."""
    return _article(*read_page(html), cut, region) if html else ""


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=7).digest())


_ALL = {"", "html", "body"}  #: elements around everything


def _features(html: str | None) -> list[tuple[int, int, int]]:
    """Hashes of the page's article, of each container path (0 for the whole page), and of what is there.

    What is there is a text block, with its number of characters in the low 16 bits, or (below 0) the
    path's layout, with its depth in the low 8 bits.
    """
    nodes, blocks = read_page(html or "")
    article = _hash(_article(nodes, blocks, set()) or "\n".join(text for _, text in blocks))
    layout: dict[int, int] = {}
    depth: list[int] = []
    for node in nodes:
        depth.append(depth[node.parent] + 1 if depth else 0)
        if node.tag not in _ALL or not node.path:
            layout[node.path] = crc32(" ".join(node.shape).encode(), layout.get(node.path, 0)) & ~255 | min(depth[-1], 255)
    found = {(article, path, ~what) for path, what in layout.items()}
    for k, text in blocks:
        block = _hash(text) >> 9 << 16 | min(len(text), 65535)
        while k >= 0:
            if nodes[k].path in layout:
                found.add((article, nodes[k].path, block))
            k = nodes[k].parent
    return list(found)


def _host() -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^[^:/?#]*:?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def _site() -> F.Column:
    return F.xxhash64(_host())


def site_branches(pages: DataFrame) -> DataFrame:
    """(site, cut, region): the paths of low importance of each host that has any, and the path of its main region. site is the host's hash."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = [(site, *found) for site, html in zip(batch.column("site").to_pylist(), batch.column("html").to_pylist()) for found in _features(html)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["site", "article", "path", "what"])

    seen = pages.where("html is not null").where(_host() != "").select(_site().alias("site"), "html").mapInArrow(scan, "site long, article long, path long, what long")
    # One page speaks for all with its article. Of copies with several layouts, one counts.
    once = seen.groupBy("site", "path", "article", F.greatest("what", F.lit(0)).alias("block")).agg(F.min("what").alias("what"))
    counts = written(once.groupBy("site", "path", "what").agg(F.count("*").alias("n")), "style-tree")
    is_block = F.col("what") >= 0
    counts = counts.select("site", "path", "n", F.when(~is_block, F.bitwise_not("what").bitwiseAND(255)).alias("depth"), F.when(is_block, F.col("what").bitwiseAND(65535)).alias("chars"))

    n, chars = F.col("n"), F.col("n") * F.col("chars")
    paths = counts.groupBy("site", "path").agg(
        F.sum(F.when(F.col("depth").isNotNull(), n)).alias("pages"), F.sum(F.when(F.col("depth").isNotNull(), n * F.log(n))).alias("same_layout"), F.min("depth").alias("depth"),
        F.coalesce(F.sum(chars), F.lit(0)).alias("chars"), F.coalesce(F.sum(chars * F.log(n)), F.lit(0.0)).alias("returning"),
    ).where(F.col("pages") >= MIN_PAGES)
    most = F.log("pages")
    paths = paths.withColumn("own", F.col("chars") - F.col("returning") / most)  # characters, less as they return on more pages
    layout = 1 - F.col("same_layout") / F.col("pages") / most
    text = F.when(F.col("chars") > 0, F.col("own") / F.col("chars")).otherwise(0)
    # The root's layout says nothing.
    paths = paths.select("site", "path", "depth", "own", F.when(F.col("path") == 0, text).otherwise((layout + text) / 2).alias("importance"))
    whole = paths.where("path = 0").select("site", F.col("own").alias("all"))
    paths = paths.join(whole, "site").withColumn("large", F.col("own") >= MAIN_SHARE * F.col("all"))
    region = paths.where("large").groupBy("site").agg(F.max_by(F.struct("path", "importance", "own"), F.struct("depth", "own")).alias("region"))
    low = paths.where("not large").join(region, "site").where((F.col("importance") + 1e-9 < MIN_IMPORTANCE * F.col("region.importance")) & (F.col("own") < MAIN_SHARE * F.col("region.own")))
    return low.groupBy("site").agg(F.collect_set("path").alias("cut"), F.first("region.path").alias("region"))


def extract_text(pages: DataFrame) -> DataFrame:
    """pages, in its own columns, with the main text last (text); an earlier column text is replaced.

    pages needs url and html. A null page has an empty text. Pages without a host are read on
    their own. Repeated pages get the same text each.
    """
    pages = pages.drop("text")
    branches = written(site_branches(pages), "site-branches")
    small = (branches.agg(F.sum(F.size("cut") + 10)).first()[0] or 0) <= BROADCAST_PATHS
    branches = branches.withColumnsRenamed({"site": "_site", "cut": "_cut", "region": "_region"})
    known = pages.withColumn("_of_site", _site())
    known = known.join(F.broadcast(branches) if small else branches, known["_of_site"] == branches["_site"], "left").drop("_of_site", "_site")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html, set(cut or ()), region) for html, cut, region in zip(*(batch.column(c).to_pylist() for c in ("html", "_cut", "_region")))]
            rest = batch.drop_columns(["_cut", "_region"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string())], [*rest.schema.names, "text"])

    return known.mapInArrow(scan, with_columns(pages, "text string"))
