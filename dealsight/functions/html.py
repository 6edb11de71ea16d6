"""A small, forgiving HTML reader for stored pages (standard library only).

It builds a light element tree with the implicit closes browsers apply (a new
``td`` closes the open cell, a new ``tr`` the open row, an end tag closes every
element opened inside it), so a missing closing tag never loses a cell. Script
and style contents are kept apart from text. It runs inside Spark tasks, one
page at a time, as a small per-row helper.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Opening one of these closes an open element of the listed kinds first.
IMPLIED_CLOSE = {
    "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "li": {"li"}, "p": {"p"}, "option": {"option"},
    "tbody": {"td", "th", "tr", "thead", "tbody"}, "thead": {"td", "th", "tr", "tbody"},
}
# Implicit closes never cross these.
SCOPE = {"table", "ul", "ol", "div", "body", "html", "section"}
HIDDEN = {"script", "style"}
WS_RUN = re.compile(r"\s+")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def iter(self, tag: str | None = None):
        """Descendant elements in document order."""
        for node in self.walk():
            if isinstance(node, Node) and (tag is None or node.tag == tag):
                yield node

    def walk(self, skip=frozenset()):
        """Descendant elements and texts in document order, however deep; tags in ``skip`` with all they hold left out."""
        ahead = [self.children[::-1]]
        while ahead:
            if not ahead[-1]:
                ahead.pop()
                continue
            node = ahead[-1].pop()
            if isinstance(node, Node):
                if node.tag in skip:
                    continue
                ahead.append(node.children[::-1])
            yield node

    def find(self, tag: str):
        return next(self.iter(tag), None)

    def text(self, hidden: bool = True) -> str:
        """Text content (entities decoded); ``hidden=False`` leaves out script and style."""
        return "".join(x for x in self.walk(frozenset() if hidden else HIDDEN) if isinstance(x, str))


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        closes = IMPLIED_CLOSE.get(tag)
        if closes:
            node = self.cur
            while node is not self.root and node.tag not in SCOPE:
                if node.tag in closes:
                    self.cur = node.parent
                    node = self.cur
                    continue
                node = node.parent
        el = Node(tag, {k: (v or "") for k, v in attrs}, self.cur)
        self.cur.children.append(el)
        if tag not in VOID:
            self.cur = el

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, {k: (v or "") for k, v in attrs}, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)

    def parse_html_declaration(self, i):
        try:
            return super().parse_html_declaration(i)
        except AssertionError:  # an unknown declaration; browsers take it for a comment
            return self.parse_bogus_comment(i)


def parse(html: str) -> Node:
    """Parse ``html`` into an element tree; never raises on malformed markup."""
    b = _Builder()
    b.feed(html or "")
    b.close()
    return b.root


def first_listing_table(doc: Node):
    """The first ``table`` whose class list holds ``cstm-table``."""
    return next((t for t in doc.iter("table") if "cstm-table" in t.classes()), None)


def body_rows(table: Node) -> list[Node]:
    """Rows of the table body: ``tr`` under ``tbody`` (or directly under the table when there is none)."""
    bodies = [c for c in table.children if isinstance(c, Node) and c.tag == "tbody"]
    if bodies:
        return [tr for b in bodies for tr in b.iter("tr")]
    return [c for c in table.children if isinstance(c, Node) and c.tag == "tr"]


def first_href(cell: Node, marker: str):
    """The href of the first link in ``cell`` whose href contains ``marker``."""
    for a in cell.iter("a"):
        href = a.attrs.get("href")
        if href and marker in href:
            return href
    return None


def listing_rows(table: Node) -> list[dict]:
    """Body rows with at least nine cells: stripped cell texts plus company and industry link targets."""
    out = []
    for tr in body_rows(table):
        cells = [td for td in tr.iter("td")]
        if len(cells) < 9:
            continue
        out.append({
            "cells": [c.text().strip() for c in cells[:9]],
            "company_href": first_href(cells[1], "/company/"),
            "industry_href": first_href(cells[5], "/industry/"),
        })
    return out


def pagination_labels(doc: Node) -> list[str]:
    """Texts of links inside list items of any ``ul`` whose class contains ``pagination``."""
    labels = []
    for ul in doc.iter("ul"):
        if "pagination" not in (ul.attrs.get("class") or ""):
            continue
        for li in ul.iter("li"):
            for a in li.iter("a"):
                labels.append(a.text().strip())
    return labels


CARD_LABELS = ("Funding ", "Valuation: ", "Revenue ", "Growth ")


def update_cards(doc: Node) -> list[dict]:
    """Update cards in page order; a card is well formed with an ``h4`` link and at least four spans."""
    cards = []
    for div in doc.iter("div"):
        if "recent-card-maping" not in div.classes():
            continue
        link = next((a for h4 in div.iter("h4") for a in h4.iter("a")), None)
        spans = list(div.iter("span"))
        ok = link is not None and len(spans) >= 4
        values = [None] * 4
        if ok:
            for i, label in enumerate(CARD_LABELS):
                values[i] = spans[i].text().strip().replace(label, "", 1)
        cards.append({"ok": ok, "company": link.text().strip() if link is not None else None,
                      "funding": values[0], "valuation": values[1], "revenue": values[2], "growth": values[3]})
    return cards


def page_text(html: str) -> tuple[str, str]:
    """Title and visible body text with white space runs collapsed to one space.

    Script and style contents are dropped, then comments, then tags; pieces join
    with no separator. Without a ``body`` element the whole document minus its
    ``head`` is used.
    """
    doc = parse(html)
    title_el = doc.find("title")
    title = title_el.text(hidden=False) if title_el is not None else ""
    body = doc.find("body")
    if body is not None:
        text = body.text(hidden=False)
    else:
        text = "".join(x for x in doc.walk(HIDDEN | {"head"}) if isinstance(x, str))
    return WS_RUN.sub(" ", title).strip(), WS_RUN.sub(" ", text).strip()

