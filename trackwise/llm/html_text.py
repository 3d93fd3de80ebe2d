"""The main text of web pages, found by scoring the page's tree.

Every block of text passes points to its container and, discounted, to the
containers further up: points for its length and its commas, less the share of
its text that is in links. The best container holds the article; what stands
beside it and is not mostly links is kept with it. Parts around the article, by
element or by the words of their class or id, are left out first, unless they
turn out to hold the article.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, functions as F

#: Elements whose content is never article text.
DROPPED = frozenset("""head title script style noscript template svg math canvas iframe object embed audio video map
    select textarea input option datalist""".split())
#: Elements around an article.
OUTER = frozenset("nav header footer aside button dialog menu".split())
#: Elements that stand in a head; any other ends it.
IN_HEAD = frozenset("base link meta title style script noscript template".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow within a block; they don't end it.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby
    s samp small span strike strong sub sup time tt u var wbr br img""".split())
HEADINGS = frozenset(f"h{n}" for n in range(1, 7))
#: Elements that an opening one of the same group ends.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
            "th": ("td", "th"), "tbody": ("thead", "tbody", "tr", "td", "th")}
#: Where ending an element of :data:`SIBLINGS` stops.
ENCLOSING = frozenset("ul ol dl table".split())
#: Words in a class, id or role of parts that surround an article.
AROUND = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
    cookies consent notice notices popup modal overlay newsletter subscribe subscription signup login nav navbar
    navigation menu breadcrumb breadcrumbs pagination pager header footer masthead sidebar aside widget widgets related
    recommended share sharing social comment comments commentlist disqus respond reply replies toolbar skip
    contentinfo complementary search""".split())
#: Those of parts with texts of their own, which may be longer than the article.
APART = frozenset("""comment comments commentlist disqus respond reply replies related recommended""".split())
#: Classes that only say what the element goes with.
BESIDE = frozenset("has with no without".split())
#: Classes of an element that is the article.
ARTICLE = frozenset("article post entry post-content entry-content article-content article-body story".split())
SPACE = re.compile(r"\s+")
KEPT_SHARE = 0.2


@dataclass(eq=False)
class Node:
    """A container; ``items`` are blocks of text and containers in order."""
    tag: str
    parent: Node | None
    items: list = field(default_factory=list)
    points: float = 0.0
    dropped: bool = False
    article: bool = False
    mark: str = ""  # the word or element name that places it around the article
    closed: bool = False
    prose: int = 0  # characters outside links, with those of inner containers
    open_tags: frozenset = frozenset()  # names of this element and those around it

    def __post_init__(self) -> None:
        around = self.parent.open_tags if self.parent else frozenset()
        self.open_tags = around if self.tag in around else around | {self.tag}


@dataclass(eq=False)
class Block:
    text: str
    linked: int


class TreeBuilder(HTMLParser):
    """Builds the tree of containers from a page, as far as it is given."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.here = Node("html", None)
        self.nodes = [self.root]
        self.run: list[str] = []
        self.linked = 0
        self.in_link = False
        self.hidden: list[str] = []
        self.hidden_mark = ""
        self.plain = False

    def end_block(self) -> None:
        """Ends a block of text. It is left out if all of it stands in marked
        inline elements; within other text they are part of the sentence."""
        text = SPACE.sub(" ", "".join(self.run)).strip()
        if text and self.plain and not self.here.dropped:
            self.here.items.append(Block(text, self.linked))
        self.run, self.linked, self.in_link, self.plain = [], 0, False, False

    def open(self, node: Node) -> None:
        self.here.items.append(node)
        self.nodes.append(node)
        self.here = node

    def leave_head(self) -> None:
        node, head = self.here, None
        while node.parent:
            head = node if node.tag in ("head", "title") else head
            node = node.parent
        if head:
            self.end_block()
            self.here = head.parent

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self.here.tag in ("head", "title") and tag not in IN_HEAD:
            self.leave_head()
        if tag == "br":
            self.run.append(" ")
        if tag in INLINE:
            if self.hidden:
                if tag == self.hidden[-1]:
                    self.hidden.append(tag)
            elif tag == "a":
                self.in_link = True
            elif tag not in VOID and (mark := surrounds(tag, attrs)):
                self.hidden.append(tag)
                self.hidden_mark = mark
            return
        if self.hidden and tag in VOID:
            return
        self.end_block()
        if tag in VOID:
            return
        if self.here.tag == "p" or self.here.tag in HEADINGS:
            self.here = self.here.parent
        elif self.hidden and tag not in SIBLINGS:  # blocks in an inline element: it is a container
            self.open(Node(self.hidden[0], self.here, dropped=self.here.dropped, mark=self.hidden_mark))
        self.hidden.clear()
        if tag in SIBLINGS:
            node = self.here
            while node.parent and node.tag not in ENCLOSING and node.tag not in SIBLINGS[tag]:
                node = node.parent
            while node.parent and node.tag in SIBLINGS[tag]:
                node = node.parent
                self.here = node
        article = tag in ("article", "main")
        words = names(attrs) if attrs else []
        if article:
            article = all(APART.isdisjoint(w.split("-")) for w in words)
        self.open(Node(tag, self.here, dropped=self.here.dropped or tag in DROPPED,
                       article=article or not ARTICLE.isdisjoint(words),
                       mark=tag if tag in OUTER or tag == "form" else surrounds(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in INLINE:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            if self.hidden:
                if tag == self.hidden[-1]:
                    self.hidden.pop()
                return
            self.in_link = self.in_link and tag != "a"
            if self.here.tag != tag:
                return
        self.end_block()
        self.hidden.clear()
        if tag not in self.here.open_tags:
            return
        node = self.here
        while node.parent and node.tag != tag:
            node = node.parent
        if node.parent:
            node.closed = True
            self.here = node.parent

    def handle_data(self, data: str) -> None:
        if self.here.tag == "head" and data.strip():
            self.leave_head()
        if not self.here.dropped:
            self.run.append(data)
            self.plain = self.plain or not self.hidden and not data.isspace()
            if self.in_link:
                self.linked += len(data.strip())


def names(attrs: list) -> list[str]:
    """The class names, id and role of an element, with dashes between words."""
    found = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
    return re.sub(r"[^a-z\s]+", "-", re.sub(r"([a-z])([A-Z])", r"\1-\2", found).lower()).split()


def surrounds(tag: str, attrs: list) -> str:
    """The word that marks an element as outside the article, if any."""
    if not attrs or tag in ("html", "body", "article", "main"):
        return ""
    words = [w for n in names(attrs) if (w := n.split("-"))[0] not in BESIDE]
    found = [x for w in words for x in w if x in AROUND and not (x == "header" and tag in HEADINGS)]
    if any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs):
        found.append("hidden")
    return next((x for x in found if x in APART), found[0] if found else "")


def weigh(nodes: list[Node]) -> int:
    """Set every container's ``prose``; returns the page's."""
    for node in nodes:
        node.prose = 0 if node.dropped else sum(len(i.text) - i.linked for i in node.items if isinstance(i, Block))
    for node in reversed(nodes):
        if node.parent:
            node.parent.prose += node.prose
    return nodes[0].prose


def holders(articles: list[Node]) -> set[Node]:
    """The containers around any of ``articles``."""
    found: set[Node] = set()
    for node in articles:
        while node.parent and node.parent not in found:
            node = node.parent
            found.add(node)
    return found


def drop_surroundings(nodes: list[Node]) -> None:
    """Take the text out of the marked containers, given in page order.

    A mark does not count on a container that holds the article: an article
    element, or most of the page's prose. Nor does a word that marks most of
    the prose in many small containers. Elements and words for parts with
    texts of their own count, unless no article has a paragraph outside such
    parts; then the one with the longest article is kept.
    """
    total = weigh(nodes)
    articles = [n for n in nodes if n.article and n.tag in ("article", "main") and n.prose]
    around = holders(articles)
    inner = [n for n in articles if n not in around]
    apart, told, inside = set(), False, set(articles)  # articles and what is in them
    for node in nodes:
        of_article = node.parent in inside
        if of_article:
            inside.add(node)
        if node.mark in OUTER or node.mark in APART or node.parent in apart:
            apart.add(node)
        elif node.tag == "p" and node.prose and not told:
            told = of_article
    around_longest = holders([max(inner, key=lambda n: n.prose)] if inner and not told else [])
    unread = {n for n in nodes if n.dropped}
    for node in nodes:
        if node.mark in OUTER or node.mark in APART:
            if node in around_longest or not node.closed and 2 * node.prose > total:
                node.mark = ""
            else:
                node.dropped = True
        node.dropped = node.dropped or node.parent is not None and node.parent.dropped
    total = weigh(nodes)
    marked, within = set(), set()  # inside a marked container, inside an article
    for node in nodes:
        if node.mark or node.parent in marked:
            marked.add(node)
        if node.article or node.parent in within:
            within.add(node)
    # beside a known article, a marked part must hold nearly all prose to count as one
    most = 0.8 if any(n.article and n.prose and n not in marked for n in nodes) else 0.5
    for node in nodes:
        if node.mark and not node.dropped and (
                node in around or node.prose > (0.5 if node in within else most) * total
                or node.tag in INLINE and not node.closed):
            node.mark = ""
    by_word: dict[str, int] = {}
    under: dict[Node | None, frozenset] = {None: frozenset()}
    for node in nodes:
        under[node] = under[node.parent] | {node.mark} if node.mark else under[node.parent]
        if under[node] and not node.dropped:
            own = sum(len(i.text) - i.linked for i in node.items if isinstance(i, Block))
            for word in under[node]:
                by_word[word] = by_word.get(word, 0) + own
    titles = set()  # an article's own header and the containers in it
    for node in nodes:
        above = node.parent
        lost = above is not None and above.dropped
        node.dropped = node in unread or lost or bool(node.mark) and (
            node.mark in OUTER or node.mark in APART or by_word.get(node.mark, 0) <= most * total)
        if node.tag == "header" and above.article and not lost or above in titles and not node.mark:
            titles.add(node)
            if node.tag == "p" or node.tag in HEADINGS:
                node.dropped = node in unread
        if node.dropped:
            node.items = [i for i in node.items if isinstance(i, Node)]


def give_points(root: Node) -> list[Node]:
    """Pass every block's points up; returns the containers with points."""
    scored: dict[Node, None] = {}
    stack = [root]
    while stack:
        node = stack.pop()
        for item in node.items:
            if isinstance(item, Node):
                stack.append(item)
                continue
            text = item.text
            prose = 1 - min(1.0, item.linked / len(text))
            points = prose * (1 + text.count(",") + min(len(text) / 100, 3))
            holder = node.parent if node.parent and (node.tag == "p" or node.tag in HEADINGS) else node
            for share in (1.0, 0.5, 0.25):
                holder.points += points * share
                scored[holder] = None
                if holder.parent is None:
                    break
                holder = holder.parent
    return list(scored)


def blocks(node: Node) -> list[str]:
    """Text blocks under a container in page order."""
    out, stack = [], [node]
    while stack:
        item = stack.pop()
        if isinstance(item, Block):
            out.append(item.text)
        else:
            stack.extend(reversed(item.items))
    return out


def density(node: Node) -> tuple[int, float]:
    """Characters under a container and the share of them in links."""
    size = linked = 0
    stack = [node]
    while stack:
        item = stack.pop()
        if isinstance(item, Block):
            size, linked = size + len(item.text), linked + item.linked
        else:
            stack.extend(item.items)
    return size, linked / size if size else 0.0


def belongs(item: Node, best: Node) -> bool:
    """Whether a container outside the best one is part of the article. Beside
    a known article it must score well; else any text beside the best
    container counts, and further up any that has paragraphs."""
    size, linked = density(item)
    if not size or linked >= 0.5:
        return False
    if best.article:
        return (item.article or item.tag in HEADINGS or item.points >= KEPT_SHARE * best.points
                or item.tag == "p" and size > 80 and linked < 0.25)
    return item.parent is best.parent or item.tag in HEADINGS or has_paragraph(item)


def has_paragraph(node: Node) -> bool:
    stack = [node]
    while stack:
        item = stack.pop()
        if item.tag == "p" and item.items:
            return True
        stack.extend(i for i in item.items if isinstance(i, Node))
    return False


def main_text(html: str | None) -> str:
    """The article of a page, one block per line; empty if there is none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    builder.end_block()
    drop_surroundings(builder.nodes)
    scored = give_points(builder.root)
    if not scored:
        return ""
    best = max(scored, key=lambda n: n.points)
    node = best
    while node.parent:  # an article cut into sections is one text
        node = node.parent
        if node.article and not node.dropped:
            best = node
    kept, levels = {best}, [best.parent] if best.parent else []
    while levels and levels[-1].parent and not best.article:
        levels.append(levels[-1].parent)
    above = set(levels)
    for level in levels:
        kept.update(item for item in level.items if isinstance(item, Node) and item not in above
                    and belongs(item, best))
    out, stack = [], [levels[-1] if levels else best]
    while stack:
        item = stack.pop()
        if item in kept:
            out += blocks(item)
        elif item in above:
            stack.extend(reversed(item.items))
        elif isinstance(item, Block) and item.linked < 0.5 * len(item.text):
            out.append(item.text)
    return "\n".join(out)


def extract(html: Column | str) -> Column:
    """Main text of a column of pages; null or empty pages give an empty
    text. White space within a block becomes one space, character references
    are decoded."""
    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())
    return texts(html)
