"""Parse an HTML page into text fragments in document order and a subtree hash for each block."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import accumulate

from xxhash import xxh3_64_intdigest

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Keywords in class names, ids and roles that indicate boilerplate around an article.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies disqus footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Maps a start tag to the open elements it implicitly closes, whose end tags may be omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}
# Unterminated markup matches to the end of the input, so nothing is scanned twice.
_MARKUP = re.compile(
    r"""<(?:
        (script|style|textarea|title)(?=[\s>]).*?(?:</\1[^>]*+|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)
        | !(?=--).*?(?:--(?=>)|\Z)
        | [!?/][^>]*+
    )(?:>|\Z)""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Character references this long are invalid, and Python rejects integers with thousands of digits.
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{100,}")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True)
class Element:
    """An HTML element whose text is ``Outline.pieces[start:end]``.

    ``kind`` is ``article``, ``main``, ``unseen`` (hidden or non-text), ``header``, ``furniture``
    (boilerplate) or empty.
    """

    tag: str
    kind: str
    start: int
    end: int = 0
    digest: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    has_title: bool = False
    content: list[str] = field(default_factory=list)


class Outline:
    """HTML parser that tolerates malformed markup like a browser and has no nesting limit.

    ``pieces`` holds the decoded text fragments, with ``None`` at block boundaries. ``elements``
    holds the elements that contain text, in post-order. Digests cover tags and text but not
    attributes, so a menu has the same hash regardless of which entry is highlighted.
    """

    def __init__(self, html: str) -> None:
        self.pieces: list[str | None] = []
        self.elements: list[Element] = []
        self.root = Element("", "", 0)
        self._open = [self.root]
        self._open_blocks = [""]
        self._n_open: Counter[str] = Counter()
        text, *tokens = _MARKUP.split(html)
        self._add_text(text)
        for closing_slash, tag, attributes, text in zip(
            *(tokens[group::5] for group in range(1, 5))
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close_innermost()
        self.root.end = len(self.pieces)

    def coverage(self, elements: Iterable[Element]) -> list[int]:
        """Count how many of ``elements`` contain each text fragment."""
        deltas = [0] * (len(self.pieces) + 1)
        for element in elements:
            deltas[element.start] += 1
            deltas[element.end] -= 1
        return list(accumulate(deltas))

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            if tag in ("br", "hr"):
                self.pieces.append(None)
            return
        if tag in BLOCK_TAGS:
            while (
                block := self._open_blocks[-1]
            ) == "p" or block in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block)
            self._open_blocks.append(tag)
            self.pieces.append(None)
        self._n_open[tag] += 1
        self._open.append(
            Element(tag, _classify_element(tag, attributes), len(self.pieces))
        )
        if attributes[-2:] in ("/", " /", '"/', "'/"):
            self._end(tag)

    def _end(self, tag: str) -> None:
        if self._n_open[tag]:
            # A misnested inline end tag must not close its enclosing block.
            can_close_blocks = tag in BLOCK_TAGS or tag in _NON_TEXT_TAGS
            while can_close_blocks or self._open[-1].tag not in BLOCK_TAGS:
                if self._close_innermost() == tag:
                    break
        elif tag in ("p", "br"):
            self.pieces.append(None)

    def _add_text(self, text: str) -> None:
        decoded = unescape(_OVERLONG_CHAR_REF.sub("&#0", text)) if "&" in text else text
        self.pieces.append(decoded)
        if stripped := decoded.strip():
            self._open[-1].content.append(stripped)
            self._open[-1].n_chars += len(stripped)

    def _close_innermost(self) -> str:
        element = self._open.pop()
        tag, parent = element.tag, self._open[-1]
        self._n_open[tag] -= 1
        element.end = len(self.pieces)
        if tag in BLOCK_TAGS:
            self._open_blocks.pop()
            self.pieces.append(None)
        if element.n_chars:
            self.elements.append(element)
            element.digest = (
                xxh3_64_intdigest("\0".join([tag, *element.content]).encode()) >> 1
            )
            element.content.clear()
            element.has_title |= tag == "h1" or element.kind == "main"
            if element.kind != "unseen":
                parent.content.append(str(element.digest))
                parent.n_chars += element.n_chars
                parent.n_link_chars += (
                    element.n_chars if tag == "a" else element.n_link_chars
                )
                parent.has_title |= element.has_title
        return tag


def _classify_element(tag: str, attribute_text: str) -> str:
    if tag in _NON_TEXT_TAGS:
        return "unseen"
    markers = {tag} & _BOILERPLATE_TAGS
    if attribute_text and tag not in ("html", "body"):
        attribute_pairs = _ATTRIBUTE.findall(attribute_text)
        attributes = {
            name.lower(): value.strip("\"'") for name, value in attribute_pairs
        }
        if "hidden" in attributes or _HIDDEN_STYLE.search(attributes.get("style", "")):
            return "unseen"
        if attributes.get("role") in ("main", "article"):
            return attributes["role"]
        if attributes.get("itemprop") == "articleBody":
            return "article"
        # Classes and ids on headings and inline elements describe their topic, not their role.
        if tag in BLOCK_TAGS and tag not in HEADING_TAGS or tag == "ins":
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            markers |= {
                word.lower() for word in _NAME_WORD.findall(names)
            } & _BOILERPLATE_KEYWORDS
    if markers and tag != "main":
        return "header" if markers == {"header"} else "furniture"
    return tag if tag in ("article", "main") else ""
