"""Main text of web pages, without what their sites repeat on every page.

Every element of a page is hashed with all it contains.  Spark counts in how
many different pages of a host each subtree occurs; subtrees that a large share
of them have are the site's template and go.  Elements whose tag, class or role says that they are
no part of an article go as well, so rare hosts are cleaned too.  Paragraphs of
an article itself always stay: texts that a site publishes twice recur as well.
"""

from __future__ import annotations

import re
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import saved
from .text import list_batches

_TAG = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*>?|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.DOTALL)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_UNSEEN = re.compile(r"display\s*:\s*none")

# Elements whose content is no markup and no text to read.
RAW = frozenset("script style noscript template iframe svg math object textarea select".split())
# Elements that are never part of an article's text.
ASIDE = frozenset("head title nav footer aside form button dialog menu".split())
CONTAINERS = frozenset("div section ul ol dl table figure header details center".split()) | ASIDE
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr caption figcaption address hr".split())
BODY = frozenset("html body main article".split())
BLOCKS = CONTAINERS | TEXT_BLOCKS | BODY
SPACED = frozenset("br td th".split())

# Words in a class, id or role that mark menus, notices, adverts, comments and the like.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising sponsored sponsor promo promotion banner nav navbar navigation "
    "menu breadcrumb breadcrumbs sidebar complementary footer contentinfo masthead cookie cookies consent gdpr notice "
    "alert popup modal overlay newsletter subscribe signup login share sharing social related recommended search "
    "pagination pager skip".split())
# The same for what readers wrote.
COMMENTS = frozenset("comment comments commentlist disqus respond replies reply".split())
# Of LABELS, those that the frame of a whole page may carry to tell its layout, as in "layout sidebar-right".
LAYOUT = frozenset("sidebar banner nav navbar menu navigation footer".split())

# Words that say where or how large such a part is, not what it is, as in "sidebar-left".
PLACES = frozenset(
    "wrapper wrap container box block area section list item items links posts buttons bar slot unit widget inner outer "
    "left right top bottom main primary secondary thread form body".split())
# With these, a class tells what stands elsewhere on the page, as in "no-sidebar".
RELATIONS = frozenset("no not has with without".split())


def label(name: str) -> str | None:
    """The word of LABELS or COMMENTS that a class, id or role is as a whole, or by its last part that is no place."""
    parts = [part for part in re.split(r"[_-]+", name) if part]
    if RELATIONS.intersection(parts):
        return None
    while len(parts) > 1 and (parts[-1] in PLACES or parts[-1].isdigit()):
        parts.pop()
    return parts[-1] if parts and (parts[-1] in LABELS or parts[-1] in COMMENTS) else None


class Element:
    """A block element: its tag, what it holds in page order, and whether it is aside from the article.

    ``comment`` marks what readers wrote, ``layout`` an aside that may be the
    frame of the whole page.
    """

    __slots__ = ("tag", "aside", "comment", "layout", "parts", "tree", "size")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag = tag
        self.aside = tag in ASIDE
        self.comment = self.layout = False
        if attributes and (tag not in BODY or tag == "article"):
            values = {name.lower(): "".join(value).lower() for name, *value in reversed(_ATTRIBUTE.findall(attributes))}
            names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
            labels = {found for found in map(label, names) if found}
            self.comment = not labels.isdisjoint(COMMENTS)
            if tag == "article":
                self.aside = self.comment
            else:
                unseen = "hidden" in values or bool(_UNSEEN.search(values.get("style", "")))
                self.layout = bool(labels) and labels <= LAYOUT and not self.aside and not unseen
                self.aside |= bool(labels) or unseen
        self.parts: list[Element | str] = []
        self.tree = 0
        self.size = 0


def parse(html: str) -> Element:
    """Tree of block elements; text between two block tags is one string.

    Unclosed and wrongly nested tags are taken as a browser takes them in the
    common cases: a block ends an open paragraph, a closing tag ends all that
    is open within its element, and one without an opening tag is passed over.
    """
    root = Element("html")
    stack = [root]
    text: list[str] = []

    def flush() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            stack[-1].parts.append(words)

    at = 0
    while found := _TAG.search(html, at):
        text.append(html[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in RAW and not found[1]:
            if not found[3].endswith("/"):
                end = re.compile(f"</{tag}\\b[^>]*>?", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
        elif tag in SPACED:
            text.append(" ")
        elif tag in BLOCKS:
            flush()
            if found[1]:
                if any(element.tag == tag for element in stack[1:]):
                    while stack.pop().tag != tag:
                        pass
            else:
                if stack[-1].tag in TEXT_BLOCKS and not (stack[-1].tag in ("li", "dd", "blockquote") and tag != stack[-1].tag):
                    stack.pop()
                element = Element(tag, found[3])
                stack[-1].parts.append(element)
                if tag != "hr":
                    stack.append(element)
    text.append(html[at:])
    flush()
    keep_article(root)
    return root


def keep_article(root: Element) -> None:
    """What holds the main element of a page, or else its only article, is no aside.

    Neither is a frame with more than four fifths of the page's text.  Comments are no articles.
    """
    above: dict[str, list[tuple]] = {"main": [], "article": []}
    order: list[Element] = []
    waiting: list[tuple[Element, tuple, bool]] = [(root, (), False)]
    while waiting:
        element, asides, comment = waiting.pop()
        order.append(element)
        comment |= element.comment
        if element.tag == "main" or element.tag == "article" and not comment:
            above[element.tag].append(asides)
        if element.aside:
            asides = (element, asides)
        waiting.extend((part, asides, comment) for part in element.parts if isinstance(part, Element))
    found = above["main"] or above["article"]
    asides = found[0] if len(found) == 1 else ()
    while asides:
        element, asides = asides
        element.aside = False
    if not found and any(element.layout for element in order):
        for element in reversed(order):
            element.size = sum(len(part) if isinstance(part, str) else part.size if part.layout or not part.aside else 0
                               for part in element.parts)
        whole = root.size
        for element in order:
            element.aside &= not (element.layout and 5 * element.size > 4 * whole)
            element.size = 0


def hash_trees(root: Element) -> None:
    """Give every element the hash of its tag and of all it holds, and the length of its text outside asides."""
    order = [root]
    for element in order:
        order.extend(part for part in element.parts if isinstance(part, Element))
    for element in reversed(order):
        digest = xxhash.xxh3_64(element.tag)
        for part in element.parts:
            digest.update(part if isinstance(part, str) else part.tree.to_bytes(8, "little"))
            digest.update(b"\0")
            element.size += len(part) if isinstance(part, str) else 0 if part.aside else part.size
        element.tree = digest.intdigest()


def template_candidates(root: Element) -> set[int]:
    """Subtrees that may be template: all but an article, its own text blocks, and what holds it or most of its text."""
    found, largest, holders = set(), 0, ()
    waiting = [(root, None, ())]
    while waiting:
        element, article, above = waiting.pop()
        if element.tag in ("article", "main") and not element.aside:
            article = element.size
            if article > largest:
                largest, holders = article, above
        if element.tag not in BODY and (article is None or element.tag in CONTAINERS and 2 * element.size < article):
            found.add(element.tree)
        above = (element.tree, above)
        waiting.extend((part, article, above) for part in element.parts if isinstance(part, Element))
    while holders:
        tree, holders = holders
        found.discard(tree)
    return found


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """Text blocks outside templates and asides, with an empty line between two.

    If there is an article or main element, only its blocks count.
    """
    blocks: list[tuple[str, bool]] = []
    waiting: list[tuple[Element | str, bool]] = [(root, False)]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            blocks.append((part, inside))
        elif not part.aside and part.tree not in template and (part.tag != "header" or inside):
            inside |= part.tag in ("article", "main")
            waiting.extend((below, inside) for below in reversed(part.parts))
    articles = any(inside for _, inside in blocks)
    return "\n\n".join(block for block, inside in blocks if inside or not articles)


def extract_text(pages: DataFrame, min_pages: int = 3, percent: int = 50) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  A subtree found in at
    least ``percent`` per cent of the different pages of a host, and in
    ``min_pages`` or more, is template.  Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``, its length in
    characters.  A null or empty page, and one without text, gives an empty
    text.  Pages without a host are cleaned by their own marks only; repeated
    rows count once.  Other columns are ignored.
    """
    host = F.lower(F.nullif(F.regexp_extract("url", r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                         F.xxhash64(host, "html").alias("version"))
    schema = pa.schema([("host", pa.string()), ("version", pa.int64()), ("trees", pa.list_(pa.int64()))])

    def hashes(batches):
        for batch in batches:
            rows = []
            for site, version, html in zip(*(column.to_pylist() for column in batch.columns)):
                root = parse(html)
                hash_trees(root)
                trees = np.fromiter(template_candidates(root), np.uint64)
                rows.append((site, version, trees.view(np.int64)))
            yield from list_batches(iter(rows), schema)

    trees = saved(pages.select(host.alias("host"), "version", "html").where("host is not null and html is not null")
                  .mapInArrow(hashes, "host string, version long, trees array<long>")
                  .select("host", "version", F.explode_outer("trees").alias("tree")).distinct(), "trees")
    sizes = trees.groupBy("host").agg(F.count_distinct("version").alias("pages")).where(F.col("pages") >= min_pages)
    often = trees.where("tree is not null").groupBy("host", "tree").count().where(F.col("count") >= min_pages)
    template = often.join(sizes, "host").where(100 * F.col("count") >= percent * F.col("pages")).select("host", "tree")
    cut = trees.join(template, ["host", "tree"]).groupBy("version").agg(F.collect_set("tree").alias("cut"))
    schema_out = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("text", pa.string()), ("n_chars", pa.int64())])

    def extract(page_id, url, html, trees):
        root = parse(html or "")
        if trees:
            hash_trees(root)
        text = main_text(root, frozenset(np.array(trees or [], np.int64).view(np.uint64).tolist()))
        return page_id, url, text, len(text)

    def run(batches):
        for batch in batches:
            yield from list_batches(map(extract, *(column.to_pylist() for column in batch.columns)), schema_out, 500)

    return pages.join(cut, "version", "left").select("page_id", "url", "html", "cut").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
