"""Tokenize possibly malformed HTML into a sequence of tags and visible text in linear time."""

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Standard HTML elements, grouped by how they affect the surrounding text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header label menu nav object select svg video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate rather than main content.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_HEADER_NAMES = frozenset({"header"})

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|[!?][^>]*>?|(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*)>?)""",
    re.DOTALL,
)
_NON_RENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in _NON_RENDERED_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# Modifier classes such as "has-sidebar" or "tag-social" describe a property of an element, not its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]\S+"
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element, including the state inherited from its ancestors.

    ``block`` is the tag name of the nearest non-inline element. ``is_furniture`` flags boilerplate: the
    element is hidden or marked up as part of a menu, header, footer, sidebar, notice, ad, form or user
    comment. ``in_landmark`` is true inside an ``article`` or ``main`` element. Elements have the same
    ``path`` if they have the same sequence of tag names and classes from the root.
    """

    name: str = "body"
    parent: "Element | None" = None
    names: frozenset[str] = frozenset()
    block: str = "body"
    in_link: bool = False
    in_landmark: bool = False
    is_furniture: bool = False
    path: int = 0
    n_chars: int = 0
    holds_title: bool = False


class Token(NamedTuple):
    """A text node within an element, or one of the element's tags if ``text`` is None."""

    element: Element
    text: str | None = None


def read_page(page: str) -> list[Token]:
    """Parse a page into ordered tag and text tokens, skipping comments, scripts, styles and other non-rendered content."""
    tokens, elements = [], []
    stack, open_counts = [Element()], Counter()

    def close_innermost() -> Element:
        open_counts[stack[-1].name] -= 1
        tokens.append(Token(stack[-1]))
        return stack.pop()

    def close_element(name: str) -> None:
        while close_innermost().name != name:
            pass

    for text, is_end_tag, name, attributes in _scan_tags(page):
        if text:
            tokens.append(Token(stack[-1], _decode_entities(text)))
            stack[-1].n_chars += len(text.strip())
        if name in _VOID_TAGS or (
            not is_end_tag and name in ("svg", "path") and attributes.endswith("/")
        ):
            tokens.append(Token(_create_element(name, attributes, stack[-1])))
            elements.append(tokens[-1].element)
        elif is_end_tag and open_counts[name]:
            close_element(name)
        elif is_end_tag and name == "p":
            tokens.append(Token(_create_element(name, "", stack[-1])))
        elif name and not is_end_tag:
            while name not in _INLINE_TAGS and (
                stack[-1].block == "p"
                or name in _IMPLICITLY_CLOSED_BY.get(stack[-1].block, ())
            ):
                close_element(stack[-1].block)
            stack.append(_create_element(name, attributes, stack[-1]))
            open_counts[name] += 1
            elements.append(stack[-1])
            tokens.append(Token(stack[-1]))
    _mark_boilerplate(stack[0], elements)
    return tokens


def _scan_tags(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is end tag, name, attributes) for each tag. Comments have an empty name."""
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        text = page[position : tag.start()]
        position = tag.end()
        name = (tag[2] or "").lower()
        if name in _NON_RENDERED_END_PATTERNS:
            if not tag[1] and not tag[3].endswith("/"):
                position = _NON_RENDERED_END_PATTERNS[name].search(page, position).end()
            name = ""
        yield text, bool(tag[1]), name, tag[3]
    yield page[position:], False, "", ""


def _decode_entities(text: str) -> str:
    """Decode entities, truncating decimal ones to eight digits (already out of range) to avoid Python's int parsing limit."""
    return (
        html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _create_element(name: str, attributes: str, parent: Element) -> Element:
    attrs = (
        {
            groups[0].lower(): "".join(groups[1:])
            for groups in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        if attributes
        else {}
    )
    identifiers = " ".join(
        _MODIFIER_CLASS_PATTERN.sub("", attrs[key])
        for key in ("class", "id", "role")
        if key in attrs
    )
    return Element(
        name,
        parent,
        (
            _BOILERPLATE_NAMES.intersection(
                map(str.lower, _NAME_PART_PATTERN.findall(identifiers))
            )
            if identifiers
            else frozenset()
        ),
        parent.block if name in _INLINE_TAGS else name,
        parent.in_link or (name == "a" and "href" in attrs),
        parent.in_landmark
        or name in ("article", "main")
        or attrs.get("role") in ("article", "main"),
        "hidden" in attrs
        or ("style" in attrs and bool(_HIDDEN_STYLE_PATTERN.search(attrs["style"]))),
        hash((parent.path, name, attrs.get("class"))),
    )


def _mark_boilerplate(root: Element, elements: list[Element]) -> None:
    for element in reversed(elements):
        element.parent.n_chars += element.n_chars
        element.parent.holds_title |= element.holds_title or element.name in (
            "h1",
            "main",
        )
    for element in elements:
        if element.name in ("html", "body", "main"):
            continue
        flagged_by_tag = element.name in _BOILERPLATE_TAGS
        flagged_by_name = element.name == "form" or bool(element.names)
        if element.holds_title:
            # Exempt page-level wrappers (which may be a form or be named "sidebar-left") and the article's own header.
            is_article_header = element.in_landmark and (
                element.name == "header" or element.names == _HEADER_NAMES
            )
            flagged_by_tag &= not is_article_header
            flagged_by_name &= (
                not is_article_header and 2 * element.n_chars <= root.n_chars
            )
        element.is_furniture |= (
            flagged_by_tag or flagged_by_name or element.parent.is_furniture
        )


def blocks(tokens: Iterable[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield (first token index, last token index, whitespace-normalized text) for each non-boilerplate text block."""
    first_index, last_index, fragments = 0, 0, []
    for i, (element, text) in enumerate([*tokens, Token(Element())]):
        if text is None:
            if fragments and element.name not in _INLINE_TAGS:
                if words := "".join(fragments).split():
                    yield first_index, last_index, " ".join(words)
                fragments = []
        elif not element.is_furniture:
            first_index = first_index if fragments else i
            last_index = i
            fragments.append(text)


def plain_text(tokens: Iterable[Token]) -> str:
    """Return the non-boilerplate text blocks joined by single spaces."""
    return " ".join(text for _, _, text in blocks(tokens))
