"""Parse HTML, including malformed markup, into block elements and their text."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

# Standard HTML elements: block elements, void elements, and raw text elements, whose content is
# not markup and is never extracted.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Block elements used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav td".split()
)
# Open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dd", "dt"),
    "dd": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_COMMENT_WORDS = frozenset("comment comments disqus replies reply".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS | frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs "
    "complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related search share "
    "sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Keywords that distinguish an article header from the page header.
_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

_TOKEN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Class names such as "has-sidebar" or "tag-social" describe an element's content or state.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
# Truncate to eight digits: no valid code point is that long, and int() rejects thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text blocks from ``start`` to ``stop`` (exclusive)."""

    tag: str
    start: int
    stop: int = 0
    is_furniture: bool = False  # has a boilerplate tag or is hidden
    looks_like_furniture: bool = (
        False  # named like boilerplate, but may be an article wrapper
    )
    holds_comments: bool = False
    is_article: bool = False
    in_article: bool = False
    subtree_hash: int = 0
    parts: list[str] = field(default_factory=list)


class Outline:
    """A page's text ``blocks`` in document order, and their enclosing ``elements`` in post-order.

    A subtree's hash covers its block structure and text but ignores attributes and inline markup,
    so a menu hashes the same whichever link is highlighted. For each block, ``link_chars`` holds
    the length of its link text and ``containers`` holds its innermost layout container.
    """

    def __init__(self, markup: str):
        self.blocks: list[str] = []
        self.link_chars: list[int] = []
        self.containers: list[Element] = []
        self.elements: list[Element] = []
        self.whole = Element("", 0)
        self._open, self._open_containers, self._open_tags = (
            [self.whole],
            [self.whole],
            Counter(),
        )
        self._text = []
        self._linked = 0
        self._in_link = False
        self._skipped_tag = ""
        self._skipped_depth = 0
        self._skipped_in = None
        for text, is_end_tag, tag, attributes in _tokenize_html(markup):
            if text and not self._skipped_depth:
                self._text.append(_decode_entities(text))
                self._linked += self._in_link * len(self._text[-1].strip())
            if tag in ("br", "hr"):
                self._end_block()
            elif tag in _BLOCK_TAGS:
                self._on_block_tag(tag, is_end_tag, attributes)
            elif tag and tag not in _VOID_TAGS:
                self._on_inline_tag(tag, is_end_tag, attributes)
        self._end_block()
        while len(self._open) > 1:
            self._close_innermost()
        self.whole.stop = len(self.blocks)

    def _on_block_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        self._end_block()
        if is_end_tag:
            while self._open_tags[tag] and self._close_innermost() != tag:
                pass
            return
        for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
            if self._open[-1].tag == implied_tag:
                self._close_innermost()
        self._open.append(
            _classify_element(tag, attributes, self._open[-1], len(self.blocks))
        )
        self._open_tags[tag] += 1
        if tag in _CONTAINER_TAGS:
            self._open_containers.append(self._open[-1])

    def _on_inline_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        """Track link state and skip inline boilerplate text without ending the block."""
        if tag == "a":
            self._in_link = not is_end_tag and "href" in attributes.lower()
        if attributes.endswith("/"):
            return
        if self._skipped_depth:
            self._skipped_depth += (tag == self._skipped_tag) * (
                -1 if is_end_tag else 1
            )
        elif (
            not is_end_tag
            and tag not in ("html", "body")
            and (attributes or tag in _BOILERPLATE_TAGS)
        ):
            element = _classify_element(tag, attributes, self._open[-1], 0)
            # Inside <pre>, class names such as "comment" are only syntax highlighting.
            if (
                element.is_furniture
                or element.looks_like_furniture
                and not self._open_tags["pre"]
            ):
                self._skipped_tag, self._skipped_depth, self._skipped_in = (
                    tag,
                    1,
                    self._open[-1],
                )

    def _end_block(self) -> None:
        if self._text and (text := " ".join("".join(self._text).split())):
            self.blocks.append(text)
            self.link_chars.append(min(self._linked, len(text)))
            self.containers.append(self._open_containers[-1])
            self._open[-1].parts.append(text)
        self._text, self._linked = [], 0

    def _close_innermost(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        element.stop = len(self.blocks)
        if element.tag in _CONTAINER_TAGS:
            self._open_containers.pop()
        if element is self._skipped_in:
            self._skipped_depth = 0
        if element.parts:
            content = "\n".join([element.tag, *element.parts]).encode(errors="replace")
            element.subtree_hash = (
                xxh3_64_intdigest(content, seed=element.in_article) >> 1
            )
            self._open[-1].parts.append(f"<{element.subtree_hash}>")
            self.elements.append(element)
        return element.tag


def _tokenize_html(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)`` per tag, then the trailing text."""
    position = 0
    while token := _TOKEN.search(markup, position):
        end_slash, tag, attributes = token.groups("")
        text = markup[position : token.start()]
        position = token.end()
        tag = tag.lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not end_slash and not attributes.endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
            tag = ""
        yield text, bool(end_slash), tag, attributes
    yield markup[position:], False, "", ""


def _decode_entities(text: str) -> str:
    return (
        html.unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _classify_element(
    tag: str, attributes: str, parent: Element, start: int
) -> Element:
    element = Element(
        tag, start, is_furniture=tag in _BOILERPLATE_TAGS, is_article=tag == "article"
    )
    words = {tag}
    if attributes:
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        # A heading's id is generated from its text, so it does not indicate the element's role.
        name_attrs = ("class", "role") if tag[1:].isdigit() else ("class", "role", "id")
        names = _DESCRIPTIVE_NAME.sub(
            "", " ".join(attr_values.get(name, "") for name in name_attrs)
        )
        words.update(word.lower() for word in _NAME_WORD.findall(names))
        element.is_article |= attr_values.get("itemprop") == "articleBody"
        if "hidden" in attr_values or _HIDDEN_STYLE.search(
            attr_values.get("style", "")
        ):
            element.is_furniture = True
    is_page_header = "header" in words and not (
        parent.in_article or words & _ARTICLE_WORDS
    )
    element.looks_like_furniture = (
        tag == "form" or is_page_header or bool(words & _BOILERPLATE_WORDS)
    )
    element.holds_comments = bool(words & _COMMENT_WORDS) and not element.is_article
    element.in_article = parent.in_article or element.is_article
    return element
