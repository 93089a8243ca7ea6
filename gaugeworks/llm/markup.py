"""A lenient HTML tokenizer that converts a page to a balanced stream of block tags and text."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# Block-level tags, which delimit text blocks. All other tags are treated as inline markup.
_BLOCK_TAGS = frozenset(
    "address article aside audio blockquote button canvas caption center dd details dialog div dl"
    " dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu"
    " nav object ol p pre search section select summary table tbody td tfoot th thead tr ul"
    " video".split()
)
# Inline tags that may contain an ad or hidden text within a block.
_SKIPPABLE_INLINE_TAGS = frozenset("a ins small span".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Maps each tag with an optional end tag to the open elements that its start tag implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Tags, and keywords in a class, id or role, that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object search select"
    " video".split()
)
_AD_WORDS = frozenset("ad adbox ads adsbygoogle advert advertisement sponsored".split())
_BOILERPLATE_WORDS = _AD_WORDS | frozenset(
    "alert complementary contentinfo dialog disqus gdpr header modal promo related replies reply"
    " respond share sharing social".split()
)
# These stems are unambiguous even as substrings, e.g. in commentlist or topnav.
_BOILERPLATE_STEM_RE = re.compile(
    "advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|footer|masthead|menu"
    "|nav(?:bar|igation)?$|newsletter|notice|pagination|popup|sidebar|sponsor|subscribe$"
)
# Deeper elements are flattened into their parent, preserving their text, unless they add a new
# boilerplate or landmark marker.
MAX_DEPTH = 64
_LANDMARK_TAGS = HEADING_TAGS | {"article", "main"}

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|(script|style|title|textarea|noscript|template|iframe|svg)(?![\w-]){_ATTRIBUTES_PATTERN}"
    r"(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_SELF_CLOSING_RE = re.compile(r"""(?:["']|\s[^\s=/]*+)/\Z""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z][a-z0-9]*|[A-Z]+(?![a-z])")
# Classes such as has-sidebar, comments-open or entry-header do not indicate boilerplate.
_IGNORED_NAME_RE = re.compile(
    r"\b(?:has|with|without|no|category|tag)[-_]\S*"
    r"|(?<!\S)[a-z]++[-_](?:open|closed|enabled|disabled)(?!\S)"
    r"|\b(?:article|entry|post|story)[-_]+header\b"
)
_SERIAL_NUMBER_RE = re.compile(r"[-_]\d+|\d{3,}")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
_OVERLONG_CHAR_REF_RE = re.compile(r"&#\d{32,};?")


class StartTag(NamedTuple):
    """An element's start tag.

    ``name`` is its first class or its id, with serial numbers stripped. ``furniture`` is true for
    boilerplate or hidden elements.
    """

    tag: str
    name: str = ""
    furniture: bool = False


class TextBlock(NamedTuple):
    """A block of visible text and the number of its characters that are inside links."""

    text: str
    link_chars: int


END_TAG = None


class _OpenElementStack:
    """Stack of open elements, including those nested too deeply to emit tokens."""

    def __init__(self):
        self.tags: list[str] = []
        self._counts = Counter()
        self._deep_marks: dict[int, tuple] = {}

    def __contains__(self, tag: str) -> bool:
        return self._counts.get(tag, 0) > 0

    def open(self, tag: str, start_tag: StartTag) -> Iterator[StartTag]:
        """Push an element and yield its start tag, unless the element is flattened.

        Beyond ``MAX_DEPTH``, a marker nested in an identical one is redundant and is skipped,
        which bounds the depth of the token stream.
        """
        if len(self.tags) < MAX_DEPTH:
            yield start_tag
        elif start_tag.furniture or start_tag.tag in _LANDMARK_TAGS:
            kind = (
                start_tag.tag
                if start_tag.tag in _LANDMARK_TAGS or tag in _BOILERPLATE_TAGS
                else ""
            )
            marker = kind, start_tag.furniture, "article" in self, "main" in self
            if marker not in self._deep_marks.values():
                self._deep_marks[len(self.tags)] = marker
                yield start_tag
        self.tags.append(tag)
        self._counts[tag] += 1

    def close(self, tag: str) -> Iterator[None]:
        """Close the innermost open element with this tag, if any, and its open descendants."""
        while tag in self:
            self._counts[innermost := self.tags.pop()] -= 1
            if len(self.tags) < MAX_DEPTH or self._deep_marks.pop(len(self.tags), None):
                yield END_TAG
            if innermost == tag:
                break


def tokenize(html: str) -> Iterator[StartTag | TextBlock | None]:
    """Tokenize a page. Every ``StartTag`` gets a matching ``END_TAG``, even in malformed HTML.

    Comments, scripts, styles and the title are skipped, as are inline ads and hidden text. In a
    ``TextBlock``, character references are decoded and whitespace is collapsed to single spaces.
    """
    stack = _OpenElementStack()
    text_parts: list[str] = []
    link_chars, in_link = 0, False
    for text, closing, tag, attributes in _iter_visible_segments(html, stack):
        if text:
            text_parts.append(
                unescape(_OVERLONG_CHAR_REF_RE.sub("\ufffd", text))
                if "&" in text
                else text
            )
            link_chars += len(text_parts[-1].strip()) if in_link else 0
        if not _is_block(tag) and tag != "html":
            if tag in ("br", "hr"):
                text_parts.append(" ")
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            continue
        if text_parts and (block_text := " ".join("".join(text_parts).split())):
            yield TextBlock(block_text, min(link_chars, len(block_text)))
        text_parts, link_chars = [], 0
        if closing:
            yield from stack.close(tag)
        elif tag != "html":
            while _closes_current_element(tag, stack):
                yield from stack.close(stack.tags[-1])
            yield from stack.open(tag, _build_start_tag(tag, attributes, stack))
    while stack.tags:
        yield from stack.close(stack.tags[-1])


def _iter_visible_segments(
    html: str, stack: _OpenElementStack
) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text segment with the closing slash, name and attributes of the following tag.

    Inline ads and hidden elements are skipped. If one is never closed, skipping stops at the end
    of the enclosing block. ``stack`` is the tokenizer's stack of open blocks.
    """
    skipped_tag, open_counts = "", Counter()
    parts = _MARKUP_RE.split(html) + [None, "/", "html", ""]
    for text, closing, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = tag.lower() if tag else ""
        if not skipped_tag:
            if (
                tag in _SKIPPABLE_INLINE_TAGS
                and not closing
                and _is_hidden_or_ad(attributes)
            ):
                skipped_tag, open_counts = tag, Counter([tag])
            yield text, closing, "" if skipped_tag else tag, attributes
        elif closing and open_counts[tag]:
            open_counts[tag] -= 1
            skipped_tag = skipped_tag if open_counts[skipped_tag] else ""
        elif (
            (tag in stack or tag == "html")
            if closing
            else _closes_current_element(tag, stack)
        ):
            skipped_tag = ""
            yield "", closing, tag, attributes
        elif not closing:
            open_counts[tag] += 1


def _is_block(tag: str) -> bool:
    """Check for a block-level tag or a boilerplate custom element such as ``<cookie-banner>``."""
    return tag in _BLOCK_TAGS or "-" in tag and bool(_find_boilerplate_words(tag))


def _closes_current_element(tag: str, stack: _OpenElementStack) -> bool:
    return (
        bool(stack.tags)
        and _is_block(tag)
        and stack.tags[-1] in ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
    )


def _is_hidden_or_ad(attributes: str) -> bool:
    if not attributes or _SELF_CLOSING_RE.search(attributes):
        return False
    attr_map = _parse_attributes(attributes)
    return (
        _is_hidden(attr_map)
        or "class" in attr_map
        and bool(_split_name_words(attr_map["class"]) & _AD_WORDS)
    )


def _parse_attributes(attributes: str) -> dict[str, str]:
    return {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_RE.findall(attributes)
    }


def _is_hidden(attr_map: dict[str, str]) -> bool:
    return "hidden" in attr_map or bool(
        _HIDDEN_STYLE_RE.search(attr_map.get("style", ""))
    )


def _split_name_words(names: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD_RE.findall(_IGNORED_NAME_RE.sub("", names))))


def _find_boilerplate_words(names: str) -> set[str]:
    return {
        w
        for w in _split_name_words(names)
        if w in _BOILERPLATE_WORDS or _BOILERPLATE_STEM_RE.search(w)
    }


def _build_start_tag(tag: str, attributes: str, stack: _OpenElementStack) -> StartTag:
    name = ""
    boilerplate_signals = (
        _find_boilerplate_words(tag) if "-" in tag else {tag} & _BOILERPLATE_TAGS
    )
    if attributes:
        attr_map = _parse_attributes(attributes)
        # A heading's id is usually a slug of its text, e.g. related-work, so ignore it.
        if tag in HEADING_TAGS and not attr_map.get("id", "").isalnum():
            attr_map.pop("id", None)
        names = f"{attr_map.get('class', '')} {attr_map.get('id', '')} {attr_map.get('role', '')}"
        name = _SERIAL_NUMBER_RE.sub("", next(iter(names.split()), ""))[:64]
        boilerplate_signals |= (
            _find_boilerplate_words(names) | {attr_map.get("role")} & _BOILERPLATE_TAGS
        )
        if _is_hidden(attr_map):
            boilerplate_signals.add("hidden")
        if attr_map.get("role") == "main":
            tag = "main"
    # A header inside an article contains the headline, so it is not boilerplate.
    if boilerplate_signals and ("article" in stack or "main" in stack):
        boilerplate_signals.discard("header")
    return StartTag(tag, name, bool(boilerplate_signals))
