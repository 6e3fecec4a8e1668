"""Splitting HTML into blocks of text, each with its place in the page's structure."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>""", re.S
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_DIGIT = re.compile(r"[0-9]")

RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "svg", "math", "title", "select", "object"}
"""Elements whose content is no text of the page."""
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark",
          "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
"""Elements that do not end a block."""
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track"}
MAIN = {"article", "main"}
ASIDE = {"nav", "footer", "aside", "form", "menu", "dialog", "button", "head"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "sidebar", "menu", "nav", "navbar", "navigation",
               "breadcrumb", "breadcrumbs", "cookie", "cookies", "consent", "notice", "popup", "modal", "newsletter", "subscribe", "share",
               "social", "related", "comment", "comments", "footer", "complementary", "contentinfo", "search", "pagination", "widget"}
"""Whole values of class, id or role that mark what is not the page's own text."""
FIRM_NAMES = {"ad", "ads", "advert", "advertisement", "sponsored", "comment", "comments", "related"}
"""Of these, what holds for articles inside too: comments and teasers often are articles of their own."""
PART_OF = {"area", "banner", "bar", "body", "box", "container", "content", "form", "inner", "item", "items", "links", "list", "popup", "posts",
           "section", "text", "thread", "widget", "wrap", "wrapper"}
"""Second words of names such as comments-area and cookie-banner, which mark as their first word does."""
WHOLE = {"html", "body"} | MAIN
"""Elements that no name can mark so, neither their own nor, unless it is one of FIRM_NAMES, that of what encloses a main or outermost article element."""
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
"""Elements whose id is an anchor made of their text."""
NEVER_MAIN = {"html", "body", "header", "nav", "footer"}
"""Elements that are not the main part even if they are named main."""
TOP = {"header", "banner"}
"""The same, but only outside the main part, which may have a header of its own."""


def _mark(name: str) -> str:
    """The name itself, or the first word of one like comments-area."""
    first, *second = re.split("[-_]+", name)
    return first if len(second) == 1 and second[0] in PART_OF else name


class Block(NamedTuple):
    """path: enclosing elements with those names that a site gives to places, not to single pages; main: inside an article or main element, or one named main; aside: in a part that is never text."""

    path: str
    main: bool
    aside: bool
    text: str


def text_blocks(html: str) -> Iterator[Block]:
    """The page's non-empty blocks in order, references decoded and white space turned into single spaces.

    Unclosed and stray tags are borne as browsers do: a new block ends an open paragraph,
    and an end tag closes what is open inside its element.
    """
    stack = [("", "", False, False, 0)]  # the last is 1 in a part that a name marks, 2 if the name is firm
    parts: list[str] = []
    at = 0

    def block() -> Iterator[Block]:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            _, path, main, part, named = stack[-1]
            yield Block(path, main, part or named > 0, text)

    while tag := _TAG.search(html, at):
        parts.append(html[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag.groups()
        if name is None:
            continue
        name = name.lower()
        if name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in RAW:
            if not closing and not attributes.endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            continue
        yield from block()
        if closing:
            if any(name == opened for opened, *_ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in VOID:
            continue
        if stack[-1][0] == "p" or stack[-1][0] == name and name in ("li", "td", "th", "tr", "dt", "dd", "option"):
            stack.pop()
        _, path, main, part, named = stack[-1]
        found = [(kind.lower(), "".join(values).lower()) for kind, *values in _NAMES.findall(attributes)] if attributes else []
        marks = {x for kind, value in found if kind != "id" or name not in HEADINGS for x in value.split()}
        main = main or name in MAIN or "main" in marks and name not in NEVER_MAIN
        if name == "main" or name == "article" and named < 2 and all(opened != name for opened, *_ in stack):
            named = 0
        elif name not in WHOLE:
            told = {_mark(x) for x in marks}
            named = max(named, 2 * bool(told & FIRM_NAMES), bool(told & ASIDE_NAMES), not main and bool(marks & TOP))
        part = part or name in ASIDE or not main and name in TOP
        lasting = [] if name in WHOLE or name in HEADINGS else sorted(x for x in marks if x.isascii() and not _DIGIT.search(x))
        stack.append((name, ".".join([f"{path}>{name}", *lasting]), main, part, named))
    parts.append(html[at:])
    yield from block()
