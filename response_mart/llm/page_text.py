"""Main text of web pages, with each site's template removed.

Pages are cut into text blocks under a tree of elements. Every element gets a hash of
its whole subtree. Subtrees that recur across many different pages of a host are its
template, and their blocks go. Elements that say what they are (menus, footers,
adverts, comments and so on) go wherever they stand. Pages are read twice, for their
hashes and for their text, so that no copy of the text is kept in between. If a page marks its article, only
that remains, less the subtrees in it that recur beside different text: a notice goes,
the paragraphs of an article that the host repeats stay.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from response_mart.llm.common import map_rows, stored, table

#: Comments, other declarations, and tags; a quoted attribute value may hold ">".
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.DOTALL)
UNFINISHED_TAG = re.compile(r"<[!?/a-zA-Z][^<>]*\Z")
#: Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "template"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that stand in a line of text; all others start and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that end an open element of the same group when they start.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
ENDS_PARAGRAPH = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2",
                  "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}
BOILERPLATE = {"aside", "button", "datalist", "dialog", "footer", "form", "head", "iframe", "input", "menu", "nav", "noscript",
               "script", "select", "style", "svg", "template", "textarea", "title"}
#: Whole values of class, id or role that name a part which is not main text.
NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comment-list", "comments",
         "consent", "contentinfo", "cookie", "cookie-banner", "cookie-notice", "cookies", "disqus", "disqus_thread", "footer", "menu",
         "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "promotion", "related", "related-posts",
         "replies", "share", "sharing", "sidebar", "site-footer", "site-header", "social", "sponsor", "sponsored", "subscribe", "widget"}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
SPACE = re.compile(r"\s+")


@dataclass
class Element:
    tag: str
    parent: int
    dropped: bool
    article: bool
    digest: object = field(default_factory=lambda: blake2b(digest_size=8))


def _labels(attributes: str) -> set[str]:
    return {word for value in NAMED.findall(attributes) for word in value.strip("\"'").lower().split()} if "=" in attributes else set()


def _longest_others(texts: list[str], owners: list[int], parents: list[int]) -> list[int | None]:
    """For each element with blocks, the hash of the longest block outside it, 0 if there is none; None for elements without blocks.

    An element's blocks stand in a row, so the longest one outside is the longest before or after them.
    """
    first, last = [len(texts)] * len(parents), [-1] * len(parents)
    for i, owner in enumerate(owners):
        first[owner], last[owner] = min(first[owner], i), i
    for element in range(len(parents) - 1, 0, -1):
        above = parents[element]
        first[above], last[above] = min(first[above], first[element]), max(last[above], last[element])
    none = (0, "")
    ranks = [(len(text), text) for text in texts]
    before = list(accumulate(ranks, max, initial=none))
    after = list(accumulate(reversed(ranks), max, initial=none))[::-1]
    found: list[int | None] = []
    for start, end in zip(first, last):
        longest = max(before[start], after[end + 1])[1]
        found.append(None if end < 0 else zlib.crc32(longest.encode()) + 1 if longest else 0)
    return found


def read_blocks(page: str) -> tuple[list[str], list[int], list[int], list[int], list[int | None], bool]:
    """Blocks of a page and the elements around them.

    Returns the blocks' texts and their innermost elements, each element's parent
    and subtree hash (0 for those inside an article that have no blocks), for elements
    inside an article the hash of the longest block beside them, and whether the page
    marks an article. Elements that are boilerplate by name have no
    blocks. Broken markup is read as far as it goes: an end tag without a start is
    skipped, an element without an end lasts as long as the one around it.
    """
    elements, open_elements = [Element("", -1, False, False)], [0]
    texts, owners, inside, line = [], [], [], []
    marked, waiting = False, Counter()

    def end_block():
        text = SPACE.sub(" ", html.unescape("".join(line))).strip()
        line.clear()
        if text:
            at = open_elements[-1]
            texts.append(text)
            owners.append(at)
            inside.append(elements[at].article)

    def close(depth: int):
        while len(open_elements) > depth:
            element = elements[open_elements[-1]]
            if element.tag not in INLINE:
                end_block()
            open_elements.pop()
            waiting[element.tag] -= 1
            elements[element.parent].digest.update(element.digest.digest())

    def add(text: str):
        if text:
            here = elements[open_elements[-1]]
            here.digest.update(text.encode())
            if not here.dropped:
                line.append(text)

    at = 0
    while tag := TAG.search(page, at):
        add(page[at:tag.start()])
        at = tag.end()
        ending, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if ending:
            if waiting[name] > 0:
                close(next(i for i in range(len(open_elements) - 1, 0, -1) if elements[open_elements[i]].tag == name))
            continue
        if name in VOID:
            if name not in INLINE:
                end_block()
            elif name == "br":
                line.append(" ")
            continue
        closes = CLOSES.get(name) or ({"p"} if name in ENDS_PARAGRAPH else ())
        for depth in range(len(open_elements) - 1, 0, -1) if any(waiting[tag] > 0 for tag in closes) else ():
            around = elements[open_elements[depth]].tag
            if around in closes:
                close(depth)
                break
            if around not in INLINE and around not in {"td", "th", "dd", "dt", "li", "p"} or around in {"td", "th"} and name != "td":
                break
        if name not in INLINE:
            end_block()
        above = elements[open_elements[-1]]
        labels = _labels(attributes)
        article = name in {"article", "main"} or "main" in labels and "role" in attributes.lower()
        dropped = above.dropped or name in BOILERPLATE or name == "header" and not above.article or (
            name not in {"html", "body"} and not labels.isdisjoint(NAMES))
        element = Element(name, open_elements[-1], dropped, above.article or article and not dropped)
        marked |= element.article
        element.digest.update(f"<{name} {' '.join(sorted(labels))}>".encode())
        elements.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
            above.digest.update(element.digest.digest())
        elif attributes.endswith("/") and name in {"svg", "path"}:
            continue
        else:
            open_elements.append(len(elements) - 1)
            waiting[name] += 1
    add(UNFINISHED_TAG.sub("", page[at:]))
    close(1)
    end_block()
    parents, beside = [element.parent for element in elements], [None] * len(elements)
    if marked:
        chosen = [i for i, within in enumerate(inside) if within]
        texts, owners = [texts[i] for i in chosen], [owners[i] for i in chosen]
        beside = [other if element.article else None for element, other in zip(elements, _longest_others(texts, owners, parents))]
    hashes = [0 if element.article and other is None else int.from_bytes(element.digest.digest(), "big", signed=True)
              for element, other in zip(elements, beside)]
    return texts, owners, parents, hashes, beside, marked


def _main_text(texts: list[str], owners: list[int], parents: list[int], hashes: list[int], template: list[int] | None) -> str:
    """Blocks outside the template's subtrees, one per line."""
    if template:
        known, gone = set(template), [False] * len(parents)
        for i in range(1, len(parents)):
            gone[i] = gone[parents[i]] or hashes[i] in known
        texts = [text for text, owner in zip(texts, owners) if not gone[owner]]
    return "\n".join(texts)


def extract_text(pages: DataFrame, fewest_pages: int = 5, least_share: float = 0.1, least_in_articles: float = 0.5) -> DataFrame:
    """Main text of every page: page_id, url and text.

    A subtree is template if it occurs on at least ``fewest_pages`` different pages of
    its host and on at least ``least_share`` of them; equal pages count as one. From
    a marked article it goes only if it occurs on at least ``least_in_articles`` of the
    host's pages, as authors repeat phrases too; there, pages count as one if the longest
    block beside it is equal, and at least half of the pages must differ in that. A page whose url names no host has no template. NULL or empty html gives an empty text;
    repeated rows are read each.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"), F.xxhash64(F.coalesce("html", F.lit(""))).alias("page_hash"))

    def start():
        def row(host, page_hash, page):
            *_, hashes, beside, marked = read_blocks(page or "")
            return host, page_hash, marked, [tree for tree in dict.fromkeys(zip(hashes, beside)) if tree[0]]
        return row

    read = stored(map_rows(
        pages.where("host is not null").select("host", "page_hash", "html"),
        "host string, page_hash bigint, marked boolean, trees array<struct<hash: bigint, beside: bigint>>", start), "page_trees")
    trees = read.select("host", "page_hash", "marked", F.explode("trees").alias("tree")).select("host", "page_hash", "marked", "tree.*").distinct()
    sizes = read.groupBy("host").agg(F.count_distinct("page_hash").alias("pages"))
    different = F.when(F.col("beside").isNull(), F.col("seen")).otherwise(1)
    template = (trees.groupBy("host", "hash", "beside").agg(F.count("*").alias("seen"))
                .groupBy("host", "hash").agg(F.sum("seen").alias("seen"), F.sum(different).alias("different"))
                .where(F.col("different") >= fewest_pages).join(sizes, "host")
                .where(F.col("different") >= least_share * F.col("pages"))
                .select("host", "hash", ((F.col("different") >= least_in_articles * F.col("pages")) & (2 * F.col("different") >= F.col("seen"))).alias("wide")))
    # Few marked articles hold template. What is found is written first, so that Spark knows its size and can leave the pages in place.
    found = stored(trees.join(stored(template, "template"), ["host", "hash"]).where("not marked or wide and beside is not null")
                   .groupBy("host", "page_hash").agg(F.collect_set("hash").alias("template")), "page_templates")

    def finish():
        def row(page_id, url, page, template):
            texts, owners, parents, hashes, _, _ = read_blocks(page or "")
            return page_id, url, _main_text(texts, owners, parents, hashes, template)
        return row

    return map_rows(pages.join(found, ["host", "page_hash"], "left").select("page_id", "url", "html", "template"),
                    "page_id bigint, url string, text string", finish)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page."""
    return extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
