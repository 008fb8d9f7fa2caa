"""Parse an HTML page, even a malformed one, into a sequence of tokens: element starts, element ends and text blocks.

Each token is a hash that includes its DOM path, so the same tag or text under different paths gets different tokens.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Elements that do not interrupt a line of text.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements with no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not parsed as markup and is never rendered as page text.
_RAW_TEXT_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
)
# Start tags that do not open an element. Raw text tags reach the tag handler only when self-closing.
_NON_NESTING_TAGS = _VOID_TAGS | {"html", "head", "body", *_RAW_TEXT_TAGS}
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li", "p"},
    "dd": {"dd", "dt", "p"},
    "dt": {"dd", "dt", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "tr": {"tr", "td", "th", "p"},
    "option": {"option"},
}
_PHRASING_TAGS = _INLINE_TAGS | {
    "audio",
    "button",
    "canvas",
    "object",
    "select",
    "svg",
    "video",
}

# Tags, and keywords in a class, id or role attribute, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus foot footer gdpr masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies share sharing side sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Keywords that mark an element as main content.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Class name prefixes that describe a layout or topic rather than the element itself, as in "has-sidebar".
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|({'|'.join(_RAW_TEXT_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1[^>]*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# An out-of-range character reference with enough digits to risk exceeding Python's str-to-int conversion limit.
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{4000,};?")
_TOKEN_MASK = 2**63 - 1


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element. ``role`` is its start token; ``kin`` is that hash without its index among matching siblings.

    ``kind`` is its tag, or the semantic tag implied by its attributes.
    """

    tag: str
    kind: str
    parent: "Element | None"
    role: int
    kin: int
    is_aside: bool = False
    is_content: bool = False
    children: list["Element"] = field(default_factory=list)

    @property
    def end_token(self) -> int:
        return self.role ^ 1


@dataclass(eq=False, slots=True)
class Block:
    """A run of text between block element boundaries, with entities decoded and whitespace collapsed."""

    text: str
    element: Element
    token: int
    position: int
    is_link: bool


class Page:
    """A parsed HTML page, with its ``tokens``, ``elements`` and ``blocks`` in document order."""

    def __init__(self, html: str | None):
        self.elements = [Element("body", "body", None, 0, 0)]
        self.blocks: list[Block] = []
        self.tokens = [self.elements[0].role]
        self._open = self.elements[0]
        self._n_open = Counter()
        self._n_seen = Counter()
        self._pieces: list[str] = []
        self._in_link = self._has_link_text = self._has_plain_text = False

        parts = iter(
            _MARKUP.split(
                _OVERSIZED_CHAR_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", html or "")
            )
        )
        self._add_text(next(parts))
        for _, slash, tag, attributes, text in zip(*[parts] * 5):
            if tag:
                (self._end_tag if slash else self._start_tag)(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self._in_link:
            self._has_link_text = True
        elif not self._has_plain_text:
            self._has_plain_text = any(map(str.isalnum, self._pieces[-1]))

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _NON_NESTING_TAGS or (tag == "svg" and attributes.endswith("/")):
            if tag not in _INLINE_TAGS:
                self._pieces.append(" ")
            return
        kind, keywords, is_boilerplate = _classify_start_tag(tag, attributes)
        if (
            tag in _INLINE_TAGS
            and (self._n_open["pre"] or not is_boilerplate)
            and not self._n_open[tag]
        ):
            self._in_link = self._in_link or tag == "a"
            return
        if tag not in _PHRASING_TAGS:
            while (
                self._open.tag in _IMPLIED_END_TAGS.get(tag, ("p",))
                or self._open.tag in _INLINE_TAGS
            ):
                self._close()
        self._end_block()
        start_token = path_hash = _hash_token(
            " ".join([tag, *keywords]), self._open.role
        )
        if tag in ("div", "td") and not keywords:
            self._n_seen[self._open, tag] += 1
            start_token = _hash_token(str(self._n_seen[self._open, tag]), path_hash)
        element = Element(
            tag,
            kind,
            self._open,
            start_token,
            path_hash,
            is_boilerplate,
            not _CONTENT_WORDS.isdisjoint([kind, *keywords]),
        )
        self._open.children.append(element)
        self.elements.append(element)
        self.tokens.append(start_token)
        self._open = element
        self._n_open[tag] += 1

    def _end_tag(self, tag: str, _attributes: str) -> None:
        self._in_link = self._in_link and tag != "a"
        if self._n_open[tag]:
            while self._close() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self._pieces.append(" ")

    def _close(self) -> str:
        self._end_block()
        closed, self._open = self._open, self._open.parent
        self.tokens.append(closed.end_token)
        self._n_open[closed.tag] -= 1
        return closed.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = _hash_token(text, self._open.end_token)
            is_link = self._has_link_text and not self._has_plain_text
            self.blocks.append(
                Block(text, self._open, token, len(self.tokens), is_link)
            )
            self.tokens.append(token)
        self._pieces, self._has_link_text, self._has_plain_text = [], False, False


def _classify_start_tag(tag: str, attributes: str) -> tuple[str, list[str], bool]:
    """Return the element's kind, its class/id/role keywords, and whether it is boilerplate or hidden."""
    if not attributes:
        return tag, [], tag in _BOILERPLATE_TAGS
    attr_values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    # A heading's id is generated from its text, so it describes the topic rather than the element.
    keyword_attrs = ("class",) if tag in HEADINGS else ("class", "id", "role")
    names = " ".join(
        attr_values.get(attribute, "") for attribute in keyword_attrs
    ).split()
    keywords = [
        word.lower()
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in _LETTERS.findall(name)
    ]
    is_hidden = "hidden" in attr_values or "display:none" in attr_values.get(
        "style", ""
    ).replace(" ", "")
    is_header = "header" in keywords and tag in ("div", "section", "table")
    kind = (
        "main" if attr_values.get("role") == "main" else "header" if is_header else tag
    )
    return (
        kind,
        keywords,
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or not _BOILERPLATE_WORDS.isdisjoint(keywords),
    )


def _hash_token(content: str, seed: int) -> int:
    return xxh3_64_intdigest(content, seed) & _TOKEN_MASK
