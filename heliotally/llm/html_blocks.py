"""Parse real-world HTML into text blocks, each with its tag path from the root."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Elements that end a line of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements, plus the html, head and body elements that every page has implicitly.
_VOID_AND_ROOT_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe".split()
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "br": set(),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas datalist dialog footer header label menu nav select svg template
    video""".split()
)
_BOILERPLATE_ROLES = frozenset("alertdialog dialog search".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
# Modifiers that cancel a boilerplate keyword in the same label, as in "has-sidebar" or "tag-social".
_MODIFIER_WORDS = frozenset("category has layout no tag with without".split())
# Section and table heading elements, on which "header" does not indicate boilerplate.
_HEAD_TAGS = _HEADINGS | {"caption", "th", "thead", "tr"}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
        |!--.*?(?:-->|\Z)
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A trailing slash in an unquoted attribute value is part of the value and does not close the tag.
_SELF_CLOSED = re.compile(r"""(?:\A|[\s"'])/\Z""")
# Split only between whole words, so generated names like "kXaAdBc" do not match a keyword by chance.
_CAMEL_CASE_BOUNDARY = re.compile("(?<=[a-z]{3})(?=[A-Z][a-z]{2})")
# Truncate to eight digits: that already exceeds Unicode, and int() rejects thousands of digits.
_DECIMAL_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class TagPath(NamedTuple):
    """The last node of a tag path. ``parent`` is the index of the parent path.

    ``labels`` holds the class, id and role tokens that distinguish elements with the same tag.
    ``is_furniture`` is set for boilerplate tags and hidden elements, and ``is_labelled`` is set
    when the labels indicate boilerplate.
    """

    parent: int
    tag: str
    labels: tuple[str, ...]
    is_furniture: bool
    is_labelled: bool


class Block(NamedTuple):
    path: int
    text: str
    link_chars: int


@dataclass
class Page:
    """A parsed page. Paths and blocks are in document order, with the root path at index 0."""

    paths: list[TagPath] = field(
        default_factory=lambda: [TagPath(0, "", (), False, False)]
    )
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str) -> Page:
    """Parse HTML into tag paths and text blocks, tolerating any malformed input.

    Unclosed elements end with their parent, and unmatched end tags are ignored. As in XHTML, any
    element may be self-closing, in which case it is empty.
    """
    parser, pos = _BlockParser(), 0
    while match := _MARKUP.search(markup, pos):
        parser.add_text(markup[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif _SELF_CLOSED.search(attributes[-2:]):
            parser.start(tag, attributes)
            parser.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(markup, pos).start()
        else:
            parser.start(tag, attributes)
    parser.add_text(markup[pos:])
    parser.end_block()
    return parser.page


def _classify_element(tag: str, attributes: str) -> tuple[tuple[str, ...], bool, bool]:
    """Return an element's labels, with digits stripped, and its two ``TagPath`` boilerplate flags."""
    if not attributes:
        return (), tag in _BOILERPLATE_TAGS, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    label_text = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    variants = f"{label_text} {_CAMEL_CASE_BOUNDARY.sub('-', label_text)}".lower()
    labels = tuple(dict.fromkeys(re.findall("[a-z][a-z_-]*", variants)))
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE.search(attrs.get("style", "").lower())
    )
    word_sets = (set(re.split("[_-]", label)) for label in labels)
    if tag in _HEAD_TAGS:
        word_sets = (words - {"header"} for words in word_sets)
    has_boilerplate_label = any(
        words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS
        for words in word_sets
    )
    has_boilerplate_role = attrs.get("role", "").lower() in _BOILERPLATE_ROLES
    return (
        labels,
        tag in _BOILERPLATE_TAGS or is_hidden,
        has_boilerplate_label or has_boilerplate_role,
    )


class _OpenElement(NamedTuple):
    tag: str
    path: int
    # Stack index of the nearest block element, which may be this element itself.
    block_depth: int
    is_muted: bool


class _BlockParser:
    """Builds a ``Page``. Only block elements form paths, so inline tags do not split sentences."""

    def __init__(self) -> None:
        self.page = Page()
        self._numbers: dict[TagPath, int] = {}
        self._stack = [_OpenElement("", 0, 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._texts: list[str] = []
        self._link_chars = 0

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._stack[-1].is_muted:
            self._texts.append(html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text)))
            if self._open_tags["a"]:
                self._link_chars += len(self._texts[-1].strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            link_chars = min(self._link_chars, len(text))
            self.page.blocks.append(Block(self._stack[-1].path, text, link_chars))
        self._texts, self._link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, {"p"})
            while self._nearest_block() in tags_to_close:
                self._close_from(self._stack[-1].block_depth)
        if tag in _VOID_AND_ROOT_TAGS:
            return
        parent, (labels, is_boilerplate, has_boilerplate_label) = self._stack[
            -1
        ], _classify_element(tag, attributes)
        # Inside code blocks, classes such as "comment" are syntax highlighting, not boilerplate.
        has_boilerplate_label = has_boilerplate_label and not (
            self._open_tags["pre"] or self._open_tags["code"]
        )
        if tag in _BLOCK_TAGS:
            tag_path = TagPath(
                parent.path, tag, labels, is_boilerplate, has_boilerplate_label
            )
            if tag_path not in self._numbers:
                self._numbers[tag_path] = len(self.page.paths)
                self.page.paths.append(tag_path)
            self._stack.append(
                _OpenElement(
                    tag, self._numbers[tag_path], len(self._stack), parent.is_muted
                )
            )
        else:
            skip_text = parent.is_muted or is_boilerplate or has_boilerplate_label
            self._stack.append(
                _OpenElement(tag, parent.path, parent.block_depth, skip_text)
            )
        self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _HEADINGS and self._nearest_block() in _HEADINGS:
            tag = self._nearest_block()
        if self._open_tags[tag]:
            depth = len(self._stack) - 1
            while self._stack[depth].tag != tag:
                depth -= 1
            if depth <= self._stack[-1].block_depth:
                self.end_block()
            self._close_from(depth)

    def _nearest_block(self) -> str:
        return self._stack[self._stack[-1].block_depth].tag

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._open_tags[self._stack.pop().tag] -= 1
