"""Main text of web pages by composite text density."""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.sources.tables import read_table

# A comment, a declaration, an element whose content is no markup, or a tag.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(script|style|textarea|title|noscript|iframe)\b[^>]*+>.*?(?:</\1\b[^>]*+>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>", re.DOTALL | re.IGNORECASE)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s "
                   "samp small span strong sub sup time tt u var wbr".split())
# An element of the key's kind ends an open one of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Parts of a page that are not its article, by element and by a word of the class, id or role.
ASIDE_TAGS = frozenset("aside button dialog footer form head header menu nav select svg template".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter "
    "notice popup sidebar sponsor sponsored subscribe toolbar".split())
# Names such as "has-sidebar" tell of another part of the page.
ELSEWHERE = frozenset("has no with without hide show".split())
# Parts with these names may be prose, like a section on related work. Their density tells.
DOUBTFUL_NAMES = frozenset("promo related share social widget".split())
# Elements that are text however much of it is linked.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th blockquote pre caption figcaption summary".split())
# A menu has at least so many links, with labels of at most so many characters on average.
MENU_LINKS, MENU_LABEL_CHARS = 3, 20


class Node:
    """An element with the counts of its whole subtree."""

    __slots__ = ("tag", "parent", "aside", "doubtful", "depth", "block", "article", "chars", "tags", "link_chars",
                 "link_tags", "links", "prose", "density", "total")

    def __init__(self, tag: str, parent: Node | None, names: set[str] = frozenset()):
        self.tag, self.parent = tag, parent
        self.depth = parent.depth + 1 if parent else 0
        # The innermost block and article around this element's content.
        self.block = self if parent is None or tag not in INLINE else parent.block
        self.article = self if tag in ("article", "main") else parent and parent.article
        is_header = tag == "header" or "header" in names
        self.aside = bool(parent) and (parent.aside or bool(names & ASIDE_NAMES) or (
            not self.article if is_header else tag in ASIDE_TAGS))
        self.doubtful = bool(names & DOUBTFUL_NAMES)
        self.chars = self.tags = self.link_chars = self.link_tags = self.links = 0
        self.prose = tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6")
        self.density = self.total = 0.0


def _names(attributes: str) -> set[str]:
    """The words of an element's class, id and role."""
    names = [re.split(r"[-_]+", name) for m in NAMES.findall(attributes) for name in "".join(m).lower().split()]
    return {word for words in names if ELSEWHERE.isdisjoint(words) for word in words}


def _parse(html: str) -> tuple[list[Node], list[tuple[Node, str | None]]]:
    """The elements in page order, and the article's text pieces; None marks the edge of a block."""
    stack = [Node("body", None)]
    nodes, pieces, at, is_open = stack[:], [], 0, Counter()

    def close(depth: int) -> None:
        """End the open elements from ``depth`` on."""
        is_open.subtract(node.tag for node in stack[depth:])
        del stack[depth:]

    def text(until: int) -> None:
        if until > at and not stack[-1].aside:
            pieces.append((stack[-1], unescape(html[at:until])))

    for m in MARKUP.finditer(html):
        text(m.start())
        at = m.end()
        closing, tag, attributes = m[2], (m[3] or "").lower(), m[4]
        if not tag or tag in ("html", "body"):
            continue
        if tag not in INLINE:
            pieces.append((stack[-1], None))
            # A paragraph ends where the next block starts.
            ended = ENDS.get(tag, set()) if closing else ENDS.get(tag, set()) | {"p"}
            block = stack[-1].block
            if not closing and block.parent and block.tag in ended:
                close(block.depth)
        elif tag == "br":
            pieces.append((stack[-1], " "))
        if closing:
            if is_open[tag] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
            continue
        node = Node(tag, stack[-1], _names(attributes))
        nodes.append(node)
        if tag not in VOID and not attributes.endswith("/"):
            stack.append(node)
            is_open[tag] += 1
    text(len(html))
    return nodes, pieces


def _measure(nodes: list[Node], pieces: list[tuple[Node, str | None]]) -> None:
    """Composite text density of every node, and the sum over its children.

    Density is characters per tag, lowered by the share of links among both.
    """
    for node, piece in pieces:
        if piece:
            node.chars += len("".join(piece.split()))
    for node in reversed(nodes):
        if node.tag == "a":
            node.link_chars, node.link_tags, node.links = node.chars, node.tags + 1, 1
        if node.parent and not node.aside:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.links += node.links
            up.prose |= node.prose
    page = nodes[0]
    page_links = page.link_chars / max(page.chars, 1)
    for node in nodes:
        if node.aside or not node.chars:
            continue
        links, tags = max(node.link_chars, 1), max(node.tags, 1)
        base = math.log(node.chars / max(node.chars - links, 1) * links + page_links * node.chars + math.e)
        share = node.chars / links * tags / max(node.link_tags, 1)
        node.density = node.chars / tags * max(math.log(share), 0) / math.log(base)
        if node.parent:
            node.parent.total += node.density


def _is_menu(node: Node) -> bool:
    """Whether a block is nothing but several short links, with at most a separator for each.

    A block that holds a heading or a paragraph is no menu, nor is a list of linked titles.
    """
    return (node.tag not in INLINE and node.tag not in PROSE and not node.prose and node.links >= MENU_LINKS
            and node.chars - node.link_chars <= node.links and node.link_chars <= MENU_LABEL_CHARS * node.links)


def _select(nodes: list[Node]) -> tuple[Node, float]:
    """The subtree that holds the article, and the least density of its parts.

    It starts as the node with the largest sum of densities among its children. The
    least density on the way from there to the page's body is the threshold. While a
    neighbour reaches it, the article is spread over several blocks and the subtree
    grows to hold them. A subtree inside an article element grows to that element.
    """
    way = [max(nodes, key=lambda n: n.total)]
    while way[-1].parent:
        way.append(way[-1].parent)
    best, above = way[0], set(way[1:])
    threshold = min(n.density for n in way)
    spread = [n.parent for n in nodes if n.parent in above and n not in above and n is not best and n.tag not in INLINE
              and not n.aside and not _is_menu(n) and n.density >= threshold > 0]
    return min([best, best.article or best, *spread], key=lambda n: n.depth), threshold


def main_text(html: str | None) -> str:
    """The article of one page: its blocks in page order, one per line."""
    nodes, pieces = _parse(html or "")
    _measure(nodes, pieces)
    best, threshold = _select(nodes)
    inside = {best}
    for node in nodes:
        if node.parent in inside and not _is_menu(node) and not (node.doubtful and node.density < threshold):
            inside.add(node)
    blocks, block = [], []
    for node, piece in [*pieces, (best, None)]:
        if piece is None:
            blocks.append(" ".join("".join(block).split()))
            block = []
        elif node in inside:
            block.append(piece)
    return "\n".join(filter(None, blocks))


def extract_text(html: Column) -> Column:
    """The main text of HTML pages; empty for a null page or one without text.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
    comments are left out. Linked headings, paragraphs and references of the article
    stay. White space inside a block becomes one space.
    """
    @F.arrow_udf("string")
    def of_pages(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return of_pages(html)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length for every page."""
    return (read_table(spark, root, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
