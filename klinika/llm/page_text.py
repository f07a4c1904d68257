"""Main text of web pages by composite text density.

A page becomes a tree. Every node has a density: its characters per tag,
reduced by the share of characters that stand in links. Articles are nodes
whose children are dense, so the node with the largest sum of its children's
densities is the main part. The lowest density on the way from the body to
that node is the threshold: parts beside it that are as dense, and not mostly
links, belong to the text as well. So do titles and sections with short
paragraphs around it, wherever most text beside it isn't links.

Menus, forms, scripts, notices, adverts and reader comments are left out by
their tags, roles and class names before densities are computed. Names also
describe layouts (``has-sidebar``) and contents (``side-effects``), and some
pages stand in one form as a whole. So a form or a name doesn't rule out a part
that must hold the article, and a name with other words in it only rules out
parts that consist of links to a third or more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
DROPPED = frozenset(
    "head title script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "audio video dialog menu input".split()
)
#: Elements whose text doesn't run on into what stands before or after.
BLOCKS = frozenset(
    "html body article section main div header p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address hr details summary center".split()
)
#: Start tags that end an open element of these names, unless a list or table lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
FENCES = frozenset("ul ol dl table html body article section main div td th blockquote".split())
#: Words in class names, ids and roles of parts that aren't article text.
NOISE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar side widget menu nav navbar "
    "navigation breadcrumb breadcrumbs footer masthead topbar toolbar cookie cookies consent gdpr notice notification alert popup "
    "modal overlay newsletter subscribe subscription signup login share sharing social related recommended recommendations "
    "comment comments respond disqus pagination pager skip search complementary contentinfo".split()
)
#: Words that say nothing about a part's contents beside those.
LAYOUT = frozenset(
    "area article bar block body bottom box btn button buttons card cards center col column container content entry footer fixed form "
    "global group header holder icons inner item items js label layout left link links list main message module outer page panel post "
    "posts primary region right row secondary section site slot small sticky text title top unit wrap wrapper large zone".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SPACE = re.compile(r"\s+")
_NAMES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "up", "parts", "noise", "doubtful", "mixed", "chars", "tags", "linked", "density", "total", "plain", "article")

    def __init__(self, tag: str, up: Node | None = None, noise: bool = False, doubtful: bool = False, mixed: bool = False) -> None:
        self.tag, self.up, self.noise, self.doubtful, self.mixed = tag, up, noise, doubtful, mixed
        self.parts: list[Node | str] = []


class _Tree(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def _close(self, names: set[str] | frozenset[str], fences: frozenset[str]) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in names:
                del self.open[k:]
                return
            if self.open[k].tag in fences:
                return

    def _noisy(self, tag: str, named: dict) -> bool:
        if tag in DROPPED and tag != "form" or tag == "label" and "for" in named or tag == "header" and not any(n.tag in ("article", "main") for n in self.open):
            return True
        if tag in ("html", "body", "article", "main"):
            return False
        return "hidden" in named or named.get("aria-hidden") == "true" or "display:none" in (named.get("style") or "").replace(" ", "")

    def _doubtful(self, tag: str, named: dict) -> tuple[bool, bool]:
        """Whether it is a form or has a name that parts without article text have, and whether each such name has other words in it."""
        names = [] if tag in ("html", "body") else " ".join(named.get(k) or "" for k in ("class", "id", "role")).split()
        words = [{x.lower() for x in _NAMES.findall(name)} for name in names]
        noisy = [own for own in words if not own.isdisjoint(NOISE)]
        return tag == "form" or bool(noisy), tag != "form" and all(own - NOISE - LAYOUT for own in noisy)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body") and any(n.tag == tag for n in self.open[1:]):
            return
        if tag in BLOCKS:
            self._close({"p"}, FENCES)
        if tag in ENDS:
            self._close(ENDS[tag], FENCES - ENDS[tag])
        named = dict(attrs)
        node = Node(tag, self.open[-1], self._noisy(tag, named), *self._doubtful(tag, named))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset() if tag in BLOCKS or tag in DROPPED else FENCES)

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _measure(root: Node) -> list[Node]:
    """Set chars, tags, linked chars and density of every node without noise; nodes in page order."""
    order, stack = [], [root]
    while stack:
        node = stack.pop()
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.noise]
        order.append(node)
        stack += [p for p in reversed(node.parts) if isinstance(p, Node)]
    for node in reversed(order):
        inner = [p for p in node.parts if isinstance(p, Node)]
        own = sum(len(_SPACE.sub("", p)) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(p.chars for p in inner)
        node.tags = len(inner) + sum(p.tags for p in inner)
        node.linked = node.chars if node.tag == "a" else sum(p.linked for p in inner)
        node.density = (node.chars - node.linked) / max(1, node.tags) * (1 - node.linked / max(1, node.chars))
        node.total = sum(p.density for p in inner)
    return order


def _judge_doubtful(root: Node) -> None:
    """Mark forms and parts with doubtful names as noise unless they hold the article or, where none is marked up, most of the text."""
    order = _measure(root)
    for node in reversed(order):
        inner = [p for p in node.parts if isinstance(p, Node)]
        # Text outside links and doubtful parts, and the most of it that an article inside has.
        own = node.chars - sum(p.chars for p in inner)
        node.plain = 0 if node.tag == "a" else own + sum(p.plain for p in inner if not p.doubtful or p.tag in ("article", "main"))
        node.article = max((p.article for p in inner), default=0)
        if node.tag in ("article", "main") and not node.doubtful:
            node.article = max(node.article, node.plain)
    for node in order:
        if node.doubtful and node.tag not in ("article", "main"):
            # Articles with less than a quarter of the page's text are teasers.
            text = root.chars - root.linked
            most = 2 * (node.chars - node.linked) > text > 4 * root.article
            told = node.mixed and 3 * node.linked < node.chars
            node.noise = not (told or most or 2 * node.article > root.article)


def _around(path: list[Node]) -> Node:
    """The highest node on the way to the last one where most text beside the way isn't links; lists of links there are dropped."""
    top, links = path[-1], []
    for node, below in zip(path[-2::-1], path[:0:-1], strict=True):
        beside = [p for p in node.parts if isinstance(p, Node) and p is not below]
        linked = sum(p.linked for p in beside if p.tag not in HEADINGS)
        links.append((node, {id(p) for p in beside if p.tag in BLOCKS - HEADINGS and 3 * p.linked >= p.chars > 0}))
        if 3 * linked < node.chars - below.chars:
            top = node
            for above, dropped in links:
                above.parts = [p for p in above.parts if id(p) not in dropped]
            links = []
    return top


def _main_parts(root: Node) -> set[int]:
    """The nodes that hold the main text."""
    _judge_doubtful(root)
    order = _measure(root)
    body = next((n for n in order if n.tag == "body"), root)
    best = max(order, key=lambda n: n.total)
    path, node = [best], best
    while node is not body and node.up is not None:
        node = node.up
        path.append(node)
    path.reverse()
    if path[0] is not body or best.total == 0:
        return {id(body)}
    least = min(n.density for n in path)
    beside = {
        id(p)
        for node, below in zip(path, path[1:], strict=False)
        for p in node.parts
        if isinstance(p, Node) and p is not below and p.density >= least > 0 and 3 * p.linked < p.chars
    }
    # A title or a lone text directly in an article belongs to it even if one long section outweighs the rest.
    top = next((n for n in path if n.tag in ("article", "main")), None) or _around(path)
    return beside | {id(top)}


def _blocks(node: Node, chosen: set[int], inside: bool, out: list[list[str]]) -> None:
    stack: list[tuple[Node | str | None, bool]] = [(node, inside)]
    while stack:
        part, inside = stack.pop()
        if part is None:
            out.append([])
        elif isinstance(part, str):
            if inside:
                out[-1].append(part)
        else:
            inside = inside or id(part) in chosen
            if part.tag == "br":
                stack.append((" ", inside))
            edge = [(None, inside)] if part.tag in BLOCKS else []
            stack += edge + [(p, inside) for p in reversed(part.parts)] + edge


def main_text(html: str | None) -> str:
    """Blocks of the main text, white space inside each made one space, joined by an empty line."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    out: list[list[str]] = [[]]
    _blocks(tree.root, _main_parts(tree.root), False, out)
    texts = (_SPACE.sub(" ", "".join(b)).strip() for b in out)
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` (its characters) to every page.

    Null and empty pages, and those without text outside menus and the like,
    have an empty text. Input columns with these names are replaced.
    """

    @F.arrow_udf("string")
    def extracted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(main_text, batch.to_pylist()), pa.string())

    return pages.withColumn("text", extracted.asNondeterministic()(html)).withColumn("n_chars", F.length("text").cast("long"))
