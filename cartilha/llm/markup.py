"""Tokenize an HTML page into block element starts, block element ends and text blocks.

Each token is a hash of its content and its path from the root, so the same tag or text under
different paths yields different tokens. The two lowest bits encode the token kind.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

TEXT, START, CONTAINER_START, END = range(4)

# HTML tag categories: containers, prose, boilerplate, and all tags that end a text block.
CONTAINER_TAGS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
PROSE_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog template".split()
)
BLOCK_TAGS = (
    CONTAINER_TAGS
    | PROSE_TAGS
    | BOILERPLATE_TAGS
    | set(
        "ul ol li dl dt dd thead tfoot th caption figure figcaption details summary".split()
    )
    | set("address fieldset legend hgroup".split())
)
BREAK_TAGS = frozenset(["br", "hr"])
VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
CONTROL_TAGS = frozenset("button select svg canvas video audio object".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement sponsored promo banner cookie cookies consent notice
    popup modal newsletter subscribe nav navbar navigation menu breadcrumb breadcrumbs pagination
    header masthead footer contentinfo sidebar complementary related share sharing social comment
    comments""".split()
)
# Prefixes of class names that describe an element's content or topic rather than its role.
DESCRIPTIVE_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the token indices ``start`` to ``end``."""

    tag: str
    path: int
    parent: "Element | None"
    start: int
    furniture: bool = False
    end: int = 0
    children: list["Element"] = field(default_factory=list)


class TextBlock(NamedTuple):
    at: int
    element: Element
    text: str


class ParsedPage:
    """An HTML page parsed in linear time, tolerating malformed input as a browser would.

    ``sizes`` holds each token's number of candidate article characters, meaning those outside
    links and outside elements marked as boilerplate (``Element.furniture``).
    """

    def __init__(self, source: str):
        self.tokens = []
        self.sizes = []
        self.elements = []
        self.texts = []
        self._open_tags, self._current = Counter(), None
        self._pieces, self._linked = [], 0
        self._start("", "")
        parts = MARKUP_PATTERN.split(source)
        in_link, skipped_tag, skip_depth = False, None, 0
        tag_groups = (parts[group::5] + [None] for group in (2, 3, 4))
        for text, closing, tag, attributes in zip(parts[::5], *tag_groups):
            if text and not skip_depth:
                self._add_text(text, in_link)
            tag = tag and tag.lower()
            if tag in BLOCK_TAGS:
                self._end_block()
                skip_depth, in_link = 0, in_link and not closing
                self._end(tag) if closing else self._start(tag, attributes)
            elif skip_depth:
                skip_depth += (tag == skipped_tag) * (-1 if closing else 1)
            elif tag in BREAK_TAGS:
                self._end_block()
            elif tag == "a":
                in_link = not closing
            elif (
                tag
                and not closing
                and tag not in VOID_TAGS
                and not attributes.endswith("/")
            ):
                skipped_tag = tag
                skip_depth = int(
                    tag in CONTROL_TAGS or bool(_parse_attributes(attributes)[1])
                )
        self._end_block()
        self._end("")

        for element in self.elements[1:]:
            element.furniture |= element.parent.furniture
        for block in self.texts:
            self.sizes[block.at] *= not block.element.furniture

    def _add_text(self, text: str, in_link: bool) -> None:
        if "&" in text:
            text = html.unescape(
                OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._pieces.append(text)
        self._linked += in_link and len("".join(text.split()))

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            self.texts.append(TextBlock(len(self.tokens), self._current, text))
            size = len(text) - len(words) + 1 - self._linked
            self._emit(xxhash.xxh3_64_intdigest(text, self._current.path), TEXT, size)
        self._pieces, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        implied_end_tags = IMPLIED_END_TAGS.get(tag, ())
        while tag and (
            self._current.tag == "p" or self._current.tag in implied_end_tags
        ):
            self._end(self._current.tag)
        name, markers = _parse_attributes("" if tag in ("html", "body") else attributes)
        markers = markers | {tag} if tag in BOILERPLATE_TAGS else markers
        if markers and self._open_tags["article"]:
            markers = markers - {"header"}
        if tag in ("main", "article", "h1") and self._open_tags["form"] == 1:
            # Some sites wrap the whole page in a form.
            self._form.furniture = False

        parent = self._current
        path_hash = xxhash.xxh3_64_intdigest(
            f"<{tag} {name}", parent.path if parent else 0
        )
        self._current = Element(tag, path_hash, parent, len(self.tokens), bool(markers))
        if parent:
            parent.children.append(self._current)
        if tag == "form":
            self._form = self._current
        self.elements.append(self._current)
        self._open_tags[tag] += 1
        self._emit(path_hash, CONTAINER_START if tag in CONTAINER_TAGS else START)

    def _end(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its open descendants."""
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            element = self._current
            closed_tag = self._current.tag
            element.end, self._current = len(self.tokens), element.parent
            self._open_tags[closed_tag] -= 1
            self._emit(element.path, END)

    def _emit(self, token_hash: int, kind: int, size: int = 0) -> None:
        self.tokens.append(token_hash >> 3 << 2 | kind)
        self.sizes.append(size)


def get_token_kind(token: int) -> int:
    return token & 3


def _parse_attributes(attributes: str) -> tuple[str, frozenset[str]]:
    """Return the name used in an element's path, with digits removed, and its boilerplate markers."""
    if not attributes:
        return "", frozenset()
    values = {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    # Ignore names with many words: they are heading slugs rather than element roles.
    word_lists = (
        re.findall("[a-z]+", name)
        for name in names
        if not name.startswith(DESCRIPTIVE_PREFIXES)
    )
    markers = BOILERPLATE_KEYWORDS & {
        word for words in word_lists if len(words) < 4 for word in words
    }
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    return re.sub(r"\d", "", names[0]) if names else "", markers
