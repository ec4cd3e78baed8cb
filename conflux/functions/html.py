"""A small HTML reader for job pages, built on the standard library's ``html.parser``.

It turns one page into a light element tree and answers the few questions
the postings jobs ask: the cards of a search page and the description text
of a detail page. It runs inside Spark tasks (``mapInPandas``), one page at a
time; all joins, dedup and state changes stay in Spark.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HIDDEN_TAGS = {"script", "style"}
# A new list item or paragraph ends an open one, unless one of these lies between.
ITEM_SCOPE = {"ul", "ol", "menu", "table", "#document"}


class Node:
    __slots__ = ("tag", "classes", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict | None = None, parent: "Node | None" = None):
        self.tag = tag
        self.attrs = attrs or {}
        self.classes = set((self.attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent

    def iter(self):
        """Elements below this one, in document order."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, Node):
                yield child
                waiting.extend(reversed(child.children))

    def find(self, tag: str, cls: str | None = None) -> "Node | None":
        for node in self.iter():
            if node.tag == tag and (cls is None or cls in node.classes):
                return node
        return None

    def find_all(self, tag: str, cls: str | None = None) -> list["Node"]:
        return [n for n in self.iter() if n.tag == tag and (cls is None or cls in n.classes)]

    def strings(self):
        """Text nodes below this one, skipping scripts and styles (comments are never kept)."""
        waiting = self.children[::-1]
        while waiting:
            child = waiting.pop()
            if isinstance(child, str):
                yield child
            elif child.tag not in HIDDEN_TAGS:
                waiting.extend(reversed(child.children))

    def text(self, separator: str = "") -> str:
        return separator.join(self.strings())


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.stack = [self.root]
        self.open = Counter()

    def _close(self, index: int) -> None:
        self.open.subtract(node.tag for node in self.stack[index:])
        del self.stack[index:]

    def _end_item(self) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag in ITEM_SCOPE:
                return
            if self.stack[i].tag == "li":
                return self._close(i)

    def handle_starttag(self, tag, attrs):
        if tag == "li" and self.open["li"]:
            self._end_item()
        elif tag == "p" and self.stack[-1].tag == "p":
            self._close(len(self.stack) - 1)
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)
            self.open[tag] += 1

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        if self.open[tag] > 0:
            self._close(next(i for i in range(len(self.stack) - 1, 0, -1) if self.stack[i].tag == tag))

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first(scope: Node, selectors: list[tuple[str, str]]) -> Node | None:
    for tag, cls in selectors:
        node = scope.find(tag, cls)
        if node is not None:
            return node
    return None


# Card selectors as (tag, class) pairs, tried in order, and the value used when none matches.
CARD_LINK = [("a", "base-card__full-link"), ("a", "base-search-card__title-link")]
CARD_TITLE = ([("h3", "base-search-card__title")], "Unknown Title")
CARD_COMPANY = ([("h4", "base-search-card__subtitle"), ("a", "hidden-nested-link")], "Unknown Company")
CARD_LOCATION = ([("span", "job-search-card__location")], "Israel")
# Description blocks of a detail page, in priority order.
DESCRIPTION_SELECTORS = [("div", "description__text"), ("div", "show-more-less-html__markup"), ("section", "description")]


def cards(html: str | None) -> list[dict]:
    """Every ``<li>`` of a page with its link href and card fields (href None when absent)."""
    if not html:
        return []
    out = []
    for pos, li in enumerate(parse(html).find_all("li")):
        link = _first(li, CARD_LINK)
        fields = {}
        for name, (selectors, default) in (("title", CARD_TITLE), ("company", CARD_COMPANY), ("location", CARD_LOCATION)):
            node = _first(li, selectors)
            fields[name] = node.text().strip() if node is not None else default
        out.append({"card_pos": pos, "href": link.attrs.get("href") if link is not None else None, **fields})
    return out


def link_hrefs(html: str | None) -> list[str]:
    """The href of every card link anchor of a page, in document order."""
    if not html:
        return []
    wanted = {cls for _, cls in CARD_LINK}
    return [a.attrs["href"] for a in parse(html).find_all("a") if a.classes & wanted and "href" in a.attrs]


def main_text(html: str | None, selectors: list[tuple[str, str]] = DESCRIPTION_SELECTORS) -> str | None:
    """Text of the first matching description block (else the whole page), nodes joined by newlines."""
    if html is None:
        return None
    root = parse(html)
    node = _first(root, selectors) or root
    return node.text("\n").strip()


# Header fields of a detail page, as (tag, class) selectors.
DETAIL_TITLE = [("h1", "top-card-layout__title")]
DETAIL_COMPANY = [("a", "topcard__org-name-link")]


def detail(html: str | None) -> dict:
    """Title, company (None when absent) and description text of a detail page."""
    if html is None:
        return {"title": None, "company": None, "description": None}
    root = parse(html)
    title = _first(root, DETAIL_TITLE)
    company = _first(root, DETAIL_COMPANY)
    block = _first(root, DESCRIPTION_SELECTORS) or root
    return {
        "title": title.text().strip() if title is not None else None,
        "company": company.text().strip() if company is not None else None,
        "description": block.text("\n").strip(),
    }
