"""Main text of web pages by composite text density.

Every block element of a page gets a density: its characters per block tag, adjusted for the
share of characters and tags that belong to links. The subtree whose children have the largest
sum of densities holds the main text. The lowest density on the way from it to the body is the
threshold for other subtrees that belong to the same text.

Menus and footers are left out by their element. A class, id or role such as ``sidebar`` only leaves out
elements beside the article or small parts of it, never the article or what holds most of the text. Reader
comments may be longer than the article: they go unless next to nothing else is left.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+(?:>|\Z)""", re.S)
LABEL = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)

# Elements that run on within a line of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small "
                   "span strike strong sub sup time tt u var".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title iframe".split())
SELF_CLOSED = re.compile(r"""(?:^|[\s"'])/\s*\Z""")
# Elements within a line that hold no text of it.
OBJECTS = frozenset("noscript template svg object select button".split())
# Elements that are never part of an article; elements that rarely are, and names in class, id or role that mark such elements.
ASIDE = frozenset("nav footer aside menu".split())
MAYBE_ASIDE = frozenset("form dialog".split())
HEADER_LABELS = frozenset("header masthead".split())
COMMENT_LABELS = frozenset("comment comments disqus reply replies".split())
ASIDE_LABELS = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs cookie cookies consent "
                         "footer menu nav navbar navigation newsletter notice popup promo related "
                         "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
CLOSES_PARAGRAPH = frozenset("address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form "
                             "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre search section summary table ul".split())
# Start tags that end an open element of the first names, unless one of the second names lies between.
SIBLINGS = {name: (names, within) for names, within in (
    (("li",), ("ul", "ol", "menu")), (("dt", "dd"), ("dl",)), (("option",), ("select",)), (("td", "th"), ("tr", "table")),
    (("tr",), ("table",)), (("thead", "tbody", "tfoot"), ("table",))) for name in names}


class Node:
    """A block element: its own runs of text and its children in page order, and counts of its subtree."""

    __slots__ = ("name", "parent", "parts", "chars", "link_chars", "tags", "link_tags", "density", "total", "maybe_aside", "comments", "size")

    def __init__(self, name: str, parent: "Node | None"):
        self.name, self.parent, self.parts = name, parent, []
        self.chars = self.link_chars = self.link_tags = 0
        self.tags, self.density, self.total = 1, 0.0, 0.0
        self.maybe_aside, self.comments, self.size = False, False, 0


def _labels(attributes: str) -> set[str]:
    """The names in class, id and role, and the first word of compound ones: ``comments-area`` is about
    comments, ``has-comments`` isn't."""
    names = {x for value in LABEL.findall(attributes) for x in value.strip("\"'").lower().split()}
    return names | {re.split("[-_]", x)[0] for x in names}


def _maybe_aside(name: str, labels: set[str], parent: Node) -> bool:
    """Whether the element's name or a name in its class, id or role speaks against its text."""
    if name in MAYBE_ASIDE:
        return True
    if not ASIDE_LABELS.isdisjoint(labels):
        return True
    # The header of an article holds its headline.
    return (name == "header" or not HEADER_LABELS.isdisjoint(labels)) and _within(parent, "article", "main") is None


def parse_page(page: str) -> Node:
    """The page's block elements without menus, notices, forms, scripts and the like.

    What is left out is parsed like the rest, so that it ends where a browser ends it, and its parent does not list it.
    """
    root = node = Node("body", None)
    links = at = 0
    while True:
        tag = TAG.search(page, at)
        text = page[at:tag.start() if tag else len(page)]
        if text:
            text = html.unescape(text)
            node.parts.append(text)
            n = len(text) - text.count(" ")
            node.chars += n
            if links:
                node.link_chars += n
        if not tag:
            _leave_out_asides(root)
            return root
        at = tag.end()
        end, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in RAW and not end:
            if not SELF_CLOSED.search(attributes):
                close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
        elif name == "a":
            links = 0 if end else 1
            node.link_tags += not end
        elif name in INLINE or name in ("html", "head", "body"):
            continue
        elif end and name not in EMPTY:
            up = node
            while up and up.name != name:
                up = up.parent
            if up and up.parent:
                node, links = up.parent, 0
        else:
            if name in CLOSES_PARAGRAPH and node.name == "p" and node.parent:
                node, links = node.parent, 0
            if name in EMPTY:
                node.parts.append(" ")
                continue
            if name in SIBLINGS:
                names, within = SIBLINGS[name]
                up = node
                while up.parent and up.name not in names and up.name not in within:
                    up = up.parent
                if up.name in names:
                    node, links = up.parent, 0
            child = Node(name, node)
            if name not in OBJECTS:
                node.parts.append(" " if name in ASIDE else child)
                labels = _labels(attributes) if attributes else set()
                child.comments = not COMMENT_LABELS.isdisjoint(labels)
                child.maybe_aside = child.comments or _maybe_aside(name, labels, node)
            if not SELF_CLOSED.search(attributes):
                node = child


def _within(node: Node | None, *names: str) -> Node | None:
    """The outermost element of these names that holds ``node``, itself included."""
    found = None
    while node:
        found, node = (node if node.name in names else found), node.parent
    return found


def _walk(root: Node) -> list[Node]:
    nodes = [root]
    for node in nodes:
        nodes.extend(x for x in node.parts if isinstance(x, Node))
    return nodes


def _leave_out_asides(root: Node) -> None:
    """Take out the possible asides, but none that holds the article or most of its text."""
    nodes = _walk(root)
    if not any(x.maybe_aside for x in nodes):
        return
    for node in reversed(nodes):
        node.size += node.chars
        if node.parent:
            node.parent.size += node.size
    articles = [x for x in nodes if x.name == "article" and not x.comments] or [x for x in nodes if x.name == "main"]
    article = max(articles, key=lambda x: x.size, default=root)
    # A teaser is no article of the page.
    if 10 * article.size < root.size:
        article = root
    kept, up = set(), article
    while up:
        kept.add(up)
        up = up.parent
    kept.update(x for x in _walk(article) if (10 * x.size > 9 * article.size if x.comments else 2 * x.size > article.size))
    for node in nodes:
        node.parts = [" " if isinstance(x, Node) and x.maybe_aside and x not in kept else x for x in node.parts]


def find_main(root: Node) -> list[Node]:
    """The subtrees that hold the main text, in page order."""
    nodes = _walk(root)
    for node in reversed(nodes):
        if node.parent:
            for name in ("chars", "link_chars", "tags", "link_tags"):
                setattr(node.parent, name, getattr(node.parent, name) + getattr(node, name))
    share = root.link_chars / max(1, root.chars)
    for node in nodes:
        c, linked = node.chars, node.link_chars
        base = math.log(c / max(1, c - linked) * linked + share * c + math.e)
        spread = max(1.0, c / max(1, linked) * node.tags / max(1, node.link_tags))
        node.density = c / node.tags * math.log(spread) / max(1.0, math.log(base) if base > math.e else 1.0)
        if node.parent:
            node.parent.total += node.density
    best = max(nodes, key=lambda x: x.total)
    whole = _within(best, "article")
    if whole:
        # A page may set its headline above the article.
        return [*(x for x in nodes if x.name == "h1" and _within(x, "main") and not _within(x, "article")), whole]
    path, up = [], best
    while up:
        path.append(up)
        up = up.parent
    threshold = min(x.density for x in path)
    chosen, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node is best or node not in path and node.density >= threshold:
            chosen.append(node)
        elif node in path:
            waiting.extend(x for x in reversed(node.parts) if isinstance(x, Node))
    return chosen


def _blocks(node: Node) -> list[str]:
    """Texts of the subtree's blocks in page order."""
    out, held, stack = [], [], [iter(node.parts)]
    while stack:
        part = next(stack[-1], None)
        if isinstance(part, str):
            held.append(part)
            continue
        text = " ".join("".join(held).split())
        held = []
        if text:
            out.append(text)
        if part is None:
            stack.pop()
        else:
            stack.append(iter(part.parts))
    return out


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty for a null page or one without text."""
    return "\n".join(text for node in find_main(parse_page(page or "")) for text in _blocks(node))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` without its html, as a struct ``page``, with the article's ``text``.

    Character references are decoded, white space within a block becomes one space, blocks are
    joined by line feeds. Pages that are cut off are read to their end. Every input row gives one row;
    a null or empty page gives an empty text.
    """
    rest = [x for x in pages.columns if x != html_col]
    rows = pages.select(F.struct(*rest).alias("page"), html_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], ["page", "text"])
    return rows.mapInArrow(run, T.StructType([rows.schema["page"], T.StructField("text", T.StringType())]))
