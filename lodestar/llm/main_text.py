"""The main text of a web page, by composite text density.

Every element gets its characters per tag, lowered by the share of them that
stands in links. The element whose children's densities add up to most holds
the article. The lowest density on the path from it up to the body is the
threshold that text beside that path has to reach to belong to the article.
Forms, and elements named like the parts around an article, are left out unless
they wrap the article.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.llm.common import decoded

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that are never part of an article.
SKIPPED = frozenset("script style noscript template head title nav footer aside button select textarea iframe object svg canvas dialog menu".split())
#: Words in class, id or role that name the parts around an article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu menubar "
    "modal nav navbar navigation newsletter popup promo promoted promotion respond share sharing sidebar signup sponsor sponsored "
    "subscribe widget".split()
)
#: Words that name such parts outside an article; inside, its own parts are named like that too.
MAYBE_AROUND = frozenset("banner complementary consent form header masthead notice related social toolbar".split())
#: Words that name what readers wrote.
COMMENTS = frozenset("comment comments disqus respond".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Characters outside links that a page without its comments must have to be worth it.
LEFT = 80
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SCOPES = frozenset("ul ol dl table tbody thead tfoot body html article section main div".split())


class Node:
    __slots__ = ("tag", "parent", "parts", "skip", "named", "main", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: Node | None, skip: bool, named: frozenset[str] = frozenset()):
        self.tag, self.parent, self.skip = tag, parent, skip or bool(parent and parent.skip)
        self.named = named
        self.main = tag in ("article", "main") or bool(parent and parent.main)
        self.parts: list[Node | str] = []
        self.clear()

    @property
    def around(self) -> bool:
        """Whether this is a form or named like a part around an article. Once
        weighed, a doubtful name counts inside an article if most of the element is links."""
        if self.tag in ("article", "main"):
            return False
        doubtful = self.named & MAYBE_AROUND and (not self.main or 2 * self.link_chars > self.chars)
        return self.tag == "form" or bool(self.named & AROUND or doubtful)

    def clear(self) -> None:
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


class Page(HTMLParser):
    """A tree of the page's elements that forgives missing and stray end tags."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None, False)
        self.nodes = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            ends = CLOSED_BY.get(tag, set()) | {"p"}
            up = self.at
            while up.parent and up.tag not in SCOPES:
                if up.tag in ends:
                    self.at = up.parent
                up = up.parent
        named = frozenset(w for k, v in attrs if k in ("class", "id", "role") and v for w in re.split(r"[^a-z]+", v.lower()))
        skip = tag in SKIPPED or tag == "header" and not self.at.main
        node = Node(tag, self.at, skip or any(k == "hidden" for k, _ in attrs), named)
        self.at.parts.append(node)
        self.nodes.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        up = self.at
        while up.parent and up.tag != tag:
            if tag in INLINE and up.tag not in INLINE:
                return
            up = up.parent
        if up.parent:
            self.at = up.parent

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """HTML has no ``<![...]>``; browsers read it as a comment."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        self.at.parts.append(data)


def text_of(node: Node, above: frozenset[Node] = frozenset(), kept: frozenset[Node] = frozenset(), least: float = math.inf) -> str:
    """The text below ``node``. Elements right below one of ``above`` must be in
    ``kept`` or of density ``least``."""
    out: list[str] = []
    work: list[Node | str] = [node]
    while work:
        x = work.pop()
        if isinstance(x, str):
            out.append(x)
        elif x.tag == "br":
            out.append(" ")
        elif not x.skip and (x.parent not in above or x in kept or x.density >= least):
            edge = [] if x.tag in INLINE else [" "]
            work += [*edge, *reversed(x.parts), *edge]
    return " ".join("".join(out).split())


def densest(page: Page) -> Node | None:
    """Weigh all elements that aren't skipped; the one whose children's
    densities add up to most, None for a page without text."""
    for x in reversed(page.nodes):  # children come after their parents
        if x.skip:
            continue
        x.chars += sum(len("".join(p.split())) for p in x.parts if isinstance(p, str))
        if x.tag == "a":
            x.link_chars, x.link_tags = x.chars, x.tags + 1
        if x.parent:
            up = x.parent
            up.chars, up.tags = up.chars + x.chars, up.tags + x.tags + 1
            up.link_chars, up.link_tags = up.link_chars + x.link_chars, up.link_tags + x.link_tags
    body = page.root
    if not body.chars:
        return None
    around = body.link_chars / body.chars
    for x in page.nodes:
        if x.skip or not x.chars:
            continue
        c, t, lc, lt = x.chars, max(x.tags, 1), max(x.link_chars, 1), max(x.link_tags, 1)
        base = math.log(c / max(c - x.link_chars, 1) * x.link_chars + around * c + math.e)
        x.density = c / t * math.log(max(c / lc * t / lt, 1.0) + 1e-9) / max(math.log(base), 1.0)
        if x.parent:
            x.parent.total += x.density
    return max((x for x in page.nodes if not x.skip), key=lambda x: x.total)


def skip(page: Page, out: set[Node]) -> None:
    """Skip these elements, with all inside them, and forget all weights."""
    for x in page.nodes:
        x.skip = x.skip or x in out or bool(x.parent and x.parent.skip)
        x.clear()


def skip_comments(page: Page, best: Node) -> Node:
    """If ``best`` was written by readers and other text is left without them,
    skip them and return the densest element of the rest; else ``best``."""
    said = {x for x in page.nodes if x.named & COMMENTS and not x.skip and x.tag not in ("article", "main")}
    at: Node | None = best
    while at and at not in said:
        at = at.parent
    if not at:
        return best
    skips = [x.skip for x in page.nodes]
    skip(page, said)
    rest = densest(page)
    blocks = rest.chars - rest.link_chars if rest else 0
    if rest and blocks >= LEFT and not any(x.around for x in path_of(rest)[:-1]):
        return rest
    for x, before in zip(page.nodes, skips):
        x.skip = before
        x.clear()
    return densest(page) or best


def path_of(node: Node) -> list[Node]:
    """The element and all around it, up to the whole page."""
    path = [node]
    while path[-1].parent:
        path.append(path[-1].parent)
    return path


def skip_around(page: Page, best: Node) -> None:
    """Skip forms and elements named like the parts around an article, but not
    those that hold an article or main element or, on pages without, ``best``."""
    articles = [x for x in page.nodes if x.tag in ("article", "main") and x.chars and not x.named & (AROUND | MAYBE_AROUND) and not x.parent.main]
    wrappers = {x for inner in articles or [best] for x in path_of(inner)}
    skip(page, {x for x in page.nodes if x.around and x not in wrappers})


def main_text(html: str | None) -> str:
    """The article of a page as one line; '' if there is none."""
    page = Page(html or "")
    best = densest(page)
    if best and any((x.named or x.tag == "form") and x.around and not x.skip for x in page.nodes):
        if not best.main:
            best = skip_comments(page, best)
        skip_around(page, best)
        best = densest(page)
    if not best:
        return ""
    path = path_of(best)
    if best.main:
        inner = next(i for i, x in enumerate(path) if x.tag in ("article", "main"))
        outer = max(i for i, x in enumerate(path) if x.tag in ("article", "main"))
        titles = {x for up, on in zip(path[inner + 1 : outer + 1], path[inner:]) for x in up.parts[: up.parts.index(on)] if titled(x)}
        return text_of(path[outer], frozenset(path[inner + 1 : outer + 1]), frozenset(path) | titles)
    titles = {x for up in path[1:] for x in up.parts if isinstance(x, Node) and x.tag in HEADINGS}
    return text_of(page.root, frozenset(path[1:]), frozenset(path) | titles, min(x.density for x in path))


def titled(part: Node | str) -> bool:
    """Whether this is a heading or a block that opens with one, such as a header."""
    while isinstance(part, Node) and part.tag not in HEADINGS:
        part = next((x for x in part.parts if isinstance(x, Node) or x.strip()), "")
    return isinstance(part, Node)


def extract(html: str = "html") -> Column:
    """The main text of a column of pages: character references decoded, white
    space turned into single spaces. NULL and empty pages give ''."""

    @F.arrow_udf("string")
    def article(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in decoded(pages)], pa.string())

    return article.asNondeterministic()(F.col(html).cast("binary"))
