"""A small, forgiving DOM over the standard library's ``html.parser``.

Saved pages are read once per page inside an Arrow batch task; this module
is the per-page helper: it builds an element tree (unclosed tags tolerated,
script and style kept as raw text), renders element text the way a browser
shows it, and answers the few structural queries the extractors need.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset({
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
})
RAW_TEXT_TAGS = frozenset({"script", "style"})
#: Start tags that end an open element of the given name, as in a browser.
CLOSES = {"a": "a", "li": "li"} | dict.fromkeys(
    ("p", "div", "ul", "ol", "dl", "table", "section", "article", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "form"), "p")
#: Elements that a start tag looks through for one to end; any other keeps it open.
INLINE = frozenset({"b", "i", "em", "strong", "u", "s", "small", "font", "span", "a"})
_HTML_SPACE = re.compile(r"[ \t\n\r\f]+")
_SPACES = re.compile(r" {2,}")
_AROUND_NEWLINE = re.compile(r" *\n *")


class Element:
    """``page`` lists all elements of the page in document order; this one is at ``at`` and its
    descendants follow it, up to ``last``."""
    __slots__ = ("tag", "attrs", "children", "parent", "page", "at", "last")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None", page: list["Element"]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.page = page
        self.at = self.last = len(page)
        page.append(self)

    # -- attributes -------------------------------------------------------
    def attr(self, name: str) -> str | None:
        return self.attrs.get(name)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, *tokens: str) -> bool:
        own = self.classes()
        return all(t in own for t in tokens)

    def class_contains(self, text: str) -> bool:
        return text in (self.attrs.get("class") or "")

    # -- traversal --------------------------------------------------------
    def iter(self):
        """Descendant elements in document order (self excluded)."""
        return iter(self.page[self.at + 1:self.last + 1])

    def named(self, tag: str) -> list["Element"]:
        """Descendant elements of one tag in document order."""
        return [e for e in self.page[self.at + 1:self.last + 1] if e.tag == tag]

    def find_all(self, pred) -> list["Element"]:
        return [e for e in self.iter() if pred(e)]

    def find(self, pred) -> "Element | None":
        for e in self.iter():
            if pred(e):
                return e
        return None

    def ancestors(self):
        p = self.parent
        while p is not None:
            yield p
            p = p.parent

    def following_siblings(self):
        if self.parent is None:
            return
        seen = False
        for c in self.parent.children:
            if c is self:
                seen = True
            elif seen and isinstance(c, Element):
                yield c

    def preceding_siblings(self):
        if self.parent is None:
            return
        for c in self.parent.children:
            if c is self:
                return
            if isinstance(c, Element):
                yield c

    # -- text -------------------------------------------------------------
    def own_text(self) -> str:
        return "".join(c for c in self.children if isinstance(c, str))

    def text(self) -> str:
        """Rendered text: entities decoded, <br> as newline, script/style skipped,
        white-space runs collapsed, Unicode white space stripped at both ends."""
        parts: list[str] = []
        _render(self, parts)
        s = "".join(parts)
        s = _AROUND_NEWLINE.sub("\n", _SPACES.sub(" ", s))
        return s.strip()


def _render(el: Element, out: list[str]) -> None:
    stack = [iter(el.children)]
    while stack:
        c = next(stack[-1], None)
        if c is None:
            stack.pop()
        elif isinstance(c, str):
            out.append(_HTML_SPACE.sub(" ", c))
        elif c.tag == "br":
            out.append("\n")
        elif c.tag not in RAW_TEXT_TAGS:
            stack.append(iter(c.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, [])
        self.cur = self.root

    def updatepos(self, i, j):
        """Skip the count of lines and columns: no one reads it."""
        return j

    def handle_starttag(self, tag, attrs):
        node = self.cur
        while tag in CLOSES and node.tag in INLINE and node.tag != CLOSES[tag]:
            node = node.parent
        if node.parent is not None and node.tag == CLOSES.get(tag):
            self.cur = node.parent
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur, self.root.page)
        self.cur.children.append(el)
        if tag not in VOID_TAGS:
            self.cur = el

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur, self.root.page)
        self.cur.children.append(el)

    def handle_endtag(self, tag):
        # Close the nearest open element with this tag; stray end tags are ignored.
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node.parent is not None:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def _drop_cut_tag(html: str) -> str:
    """A page cut off inside a tag ends with '<...' and no '>': drop that fragment, as a
    browser does at end of input, instead of showing it as text."""
    lt = html.rfind("<")
    return html[:lt] if lt > html.rfind(">") else html


def parse(html: str | None) -> Element:
    """Element tree of a page; cut-off or malformed markup yields what was read."""
    b = _TreeBuilder()
    if html:
        html = _drop_cut_tag(html)
        try:
            b.feed(html)
            b.close()
        except Exception:  # malformed declarations: keep the tree built so far
            pass
    for el in reversed(b.root.page):
        if el.parent is not None and el.parent.last < el.last:
            el.parent.last = el.last
    return b.root


def release(root: Element) -> None:
    """Take a tree apart after use. Its elements refer to each other, so it would otherwise stay in
    memory until Python next looks for such cycles."""
    for el in root.page:
        el.parent = None
    root.page.clear()


def page_title(root: Element) -> str:
    el = root.find(lambda e: e.tag == "title")
    return el.text() if el is not None else ""
