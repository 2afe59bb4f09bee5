"""A lenient, single-pass HTML parser that turns a page into a sequence of tag and text tokens."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile
from typing import NamedTuple

# Tag names, grouped by how the HTML standard parses or renders them.
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_AND_MEDIA_TAGS = set(
    "audio button canvas object select svg template video".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure hr li ol p pre summary table tbody td "
    "tfoot th thead tr ul".split()
)
_LANDMARK_TAGS = set("article aside dialog footer form header main menu nav".split())
_CONTAINER_TAGS = _LANDMARK_TAGS | set(
    "body center details div fieldset hgroup html legend section".split()
)
_TEXT_KINDS = dict.fromkeys(_HEADING_TAGS, "heading text") | {
    "h1": "title text",
    "a": "link text",
}

# A header whose class name contains one of these words belongs to the article.
ARTICLE_WORDS = {"article", "entry", "post", "story"}
# In a class name, words after one of these describe the element's contents or topic, not its type.
_QUALIFIERS = {"category", "has", "no", "tag", "with", "without"}

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SELF_CLOSING_PATTERN = re.compile(r"""(?<![^\s"'])/\Z""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.I) for name in _RAW_TEXT_TAGS
}
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_OVERLONG_REFERENCE_PATTERN = re.compile(r"&#0*+([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element, with a category for its tags (``kind``) and for its text (``text_kind``).

    ``hints`` maps features from its name, role, classes and id to strengths of at most 1.
    ``article`` is the index of the innermost enclosing element marked as main content, which may be
    this element, or 0 if there is none.
    """

    name: str
    kind: str = "container"
    text_kind: str = "text"
    parent: int = 0
    article: int = 0
    hints: dict[str, float] = field(default_factory=dict)
    is_hidden: bool = False
    holds_blocks: bool = False
    n_characters: int = 0
    n_linked: int = 0


class Token(NamedTuple):
    """A text node directly inside an element, or one of the element's tags if ``text`` is None."""

    element: int
    text: str | None = None
    ends_block: bool = False


class Block(NamedTuple):
    """A rendered block of text with whitespace collapsed, and the index range of its tokens."""

    span: range
    text: str


class Page(NamedTuple):
    """The visible content of a parsed page. Element 0 is the document root."""

    elements: list[Element]
    tokens: list[Token]
    blocks: list[Block]


def parse_page(source: str, *, blind: bool = False) -> Page:
    """Parse a page, skipping only scripts, styles, comments, controls and hidden elements.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored. If ``blind``
    is set, every container is treated as a ``div`` and no hints are extracted.
    """
    parser = _PageParser(blind)
    for is_end_tag, name, content in _events(source):
        if not name:
            parser.add_text(content)
        elif is_end_tag:
            parser.end(name)
        else:
            parser.start(name, content)
    return parser.finish()


def _events(page: str) -> Iterator[tuple[bool, str, str]]:
    """Yield (is_end_tag, name, attributes) for tags and (False, "", text) for text nodes."""
    position = 0
    while tag := _MARKUP_PATTERN.search(page, position):
        if position < tag.start():
            yield False, "", page[position : tag.start()]
        position = tag.end()
        slash, name, attributes = tag.groups("")
        name = name.lower()
        if name in _RAW_TEXT_TAGS:
            if not slash and not _SELF_CLOSING_PATTERN.search(attributes):
                position = _RAW_TEXT_END_PATTERNS[name].search(page, position).start()
        elif name:
            yield bool(slash), name, attributes
    if position < len(page):
        yield False, "", page[position:]


def _iter_blocks(tokens: list[Token]) -> Iterator[Block]:
    parts: list[str] = []
    first = last = None
    for idx, token in enumerate([*tokens, Token(0, ends_block=True)]):
        if token.text is not None:
            parts.append(token.text)
            if not token.text.isspace():
                first, last = idx if first is None else first, idx
        elif token.ends_block:
            if first is not None:
                yield Block(range(first, last + 1), " ".join("".join(parts).split()))
            parts, first = [], None


def _extract_hints(
    name: str, attributes: dict[str, str], in_article: bool
) -> dict[str, float]:
    """Extract weighted hints from an element's name, role, classes and id.

    The last word of a class name identifies the element's type, so earlier words get less weight.
    """
    if name in ("html", "body"):
        return {}
    # Ignore heading ids, which only repeat the heading text.
    element_id = "" if name in _HEADING_TAGS else attributes.get("id", "")
    hints: dict[str, float] = {}
    for identifier in f"{attributes.get('class', '')} {element_id}".split():
        words = map(str.lower, _NAME_WORD_PATTERN.findall(identifier))
        words = list(takewhile(lambda word: word not in _QUALIFIERS, words))
        for word in words:
            hints[word] = max(
                hints.get(word, 0), 1 if word == words[-1] else 1 / len(words)
            )
    if role := attributes.get("role"):
        hints[f"role={role.lower()}"] = 1
    if name in _LANDMARK_TAGS:
        hints[f"<{name}>"] = 1
    if in_article or ARTICLE_WORDS.intersection(hints):
        hints.pop("header", None)
        hints.pop("<header>", None)
    return hints


def _adjust_hint_weights(element: Element, page_characters: int) -> None:
    """Boost hints by link density, and discount forms by size since one may wrap the whole page."""
    uncertainty = 1 - (element.n_linked / element.n_characters) ** 2
    element.hints = {
        hint: 1 - (1 - strength) * uncertainty
        for hint, strength in element.hints.items()
    }
    if "<form>" in element.hints:
        element.hints["<form>"] = 1 - element.n_characters / page_characters


class _PageParser:
    """Tracks the open elements of a page and collects its tokens."""

    def __init__(self, blind: bool):
        self._blind = blind
        self._elements = [Element("")]
        self._tokens: list[Token] = []
        self._innermost = 0
        self._n_open: Counter[str] = Counter()

    def add_text(self, text: str) -> None:
        parent = self._elements[self._innermost]
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE_PATTERN.sub(r"&#\1", text))
        if text and not parent.is_hidden:
            self._tokens.append(Token(self._innermost, text))
            parent.n_characters += len(text.strip())

    def start(self, name: str, attributes: str) -> None:
        if name == "br":
            return self._line_break()
        is_block = name in _PROSE_TAGS or name in _CONTAINER_TAGS
        if is_block:
            self.end("p")
        matches_open_tag = self._elements[self._innermost].name == name
        if matches_open_tag and name in ("a", "li", "dd", "dt", "td", "th"):
            self.end(name)
        self._open(name, attributes)
        if (
            name in _VOID_TAGS
            or attributes.endswith("/")
            and not (is_block or name == "a")
        ):
            self._close()

    def end(self, name: str) -> None:
        while self._n_open[name] and self._close() != name:
            pass

    def finish(self) -> Page:
        while self._innermost:
            self._close()
        for element in self._elements:
            if element.hints and element.n_characters:
                _adjust_hint_weights(element, self._elements[0].n_characters)
        return Page(self._elements, self._tokens, list(_iter_blocks(self._tokens)))

    def _open(self, name: str, attribute_text: str) -> None:
        matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {key.lower(): "".join(values) for key, *values in matches}
        parent = self._elements[self._innermost]
        element_idx = len(self._elements)
        hints = (
            {} if self._blind else _extract_hints(name, attributes, parent.article > 0)
        )
        kind = (
            "prose"
            if name in _PROSE_TAGS
            else "container" if name in _CONTAINER_TAGS else "inline"
        )
        if hints.keys() & {"<article>", "<main>", "role=article", "role=main"}:
            kind = "article"
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        is_hidden = (
            name in _CONTROL_AND_MEDIA_TAGS
            or is_hidden
            and name not in ("html", "body")
        )
        element = Element(
            name,
            kind,
            text_kind=_TEXT_KINDS.get(name, parent.text_kind),
            parent=self._innermost,
            article=element_idx if kind == "article" else parent.article,
            hints=hints,
            is_hidden=is_hidden or parent.is_hidden,
        )
        self._elements.append(element)
        self._innermost = element_idx
        self._n_open[name] += 1
        self._add_tag()

    def _close(self) -> str:
        self._add_tag()
        element = self._elements[self._innermost]
        parent = self._elements[element.parent]
        self._innermost = element.parent
        self._n_open[element.name] -= 1
        parent.n_characters += element.n_characters
        parent.n_linked += (
            element.n_characters if element.name == "a" else element.n_linked
        )
        parent.holds_blocks |= element.holds_blocks or element.kind != "inline"
        if element.kind == "container" and not element.holds_blocks:
            element.kind = "leaf"
        elif (
            element.name in ("td", "li")
            and element.kind == "prose"
            and element.holds_blocks
        ):
            element.kind = "container"
        elif element.kind == "inline" and not element.holds_blocks:
            # Inline text is kept or dropped with its sentence, regardless of its class.
            element.hints = {}
        return element.name

    def _add_tag(self) -> None:
        element = self._elements[self._innermost]
        if not element.is_hidden:
            self._tokens.append(
                Token(self._innermost, ends_block=element.kind != "inline")
            )

    def _line_break(self) -> None:
        """Treat one ``br`` as whitespace and a second consecutive one as a block boundary."""
        parent = self._elements[self._innermost]
        if parent.is_hidden:
            return
        recent_tokens = [
            token for token in self._tokens[-3:] if not (token.text or "").isspace()
        ]
        follows_break = (
            bool(recent_tokens)
            and self._elements[recent_tokens[-1].element].name == "br"
        )
        self._tokens.append(Token(len(self._elements), ends_block=follows_break))
        self._elements.append(Element("br", "inline", parent=self._innermost))
        self.add_text(" ")
