"""Typed content parts and the chat template that renders them as training text.

Each turn is rendered as ``<|turn|>role<|says|>content<|end|>`` plus a newline. Attachments appear
in the content as placeholders such as ``<|image|>``. Control strings in roles and text, including
those of other common templates, are escaped with a backslash after their first character.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, isfinite
from typing import NamedTuple, Protocol

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>\n"

_CONTROL_LOOKAHEAD = r"(?=\\*+(?:\||/?s>|/?INST\]|/?SYS>>))"
_UNESCAPED_CONTROL_RE = re.compile(rf"([<\[]){_CONTROL_LOOKAHEAD}")
_ESCAPED_CONTROL_RE = re.compile(rf"([<\[])\\{_CONTROL_LOOKAHEAD}")
_FORMATTED_TURN_RE = re.compile(
    "(.*?)".join(map(re.escape, (TURN, SAYS, END))), re.DOTALL
)
_PLACEHOLDER_RE = re.compile(r"<\|\w+\|>")


def escape(text: str) -> str:
    """Escape control strings. Those that already look escaped get an extra backslash."""
    return _UNESCAPED_CONTROL_RE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED_CONTROL_RE.sub(r"\1", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield ``(role, text)`` for each formatted turn, with attachment placeholders removed."""
    for role, content in _FORMATTED_TURN_RE.findall(formatted):
        yield unescape(role), "".join(map(unescape, _PLACEHOLDER_RE.split(content)))


@dataclass(frozen=True)
class MediaTokenCosts:
    """Rates that determine how many tokens a placeholder expands to (always at least one)."""

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256


class PartVisitor(Protocol):
    def visit_text(self, part: TextPart) -> None: ...

    def visit_image(self, part: ImagePart) -> None: ...

    def visit_audio(self, part: AudioPart) -> None: ...

    def visit_document(self, part: DocumentPart) -> None: ...


class TextPart(NamedTuple):
    text: str

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class ImagePart(NamedTuple):
    uri: str | None
    width: float
    height: float

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class AudioPart(NamedTuple):
    uri: str | None
    seconds: float

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class DocumentPart(NamedTuple):
    uri: str | None
    pages: float

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


def parse_part(fields: Mapping) -> TextPart | ImagePart | AudioPart | DocumentPart:
    """Parse a struct into a typed part. An unknown type with a ``uri`` is treated as a document."""

    def get_clamped_size(name: str) -> float:
        value = fields.get(name) or 0
        return min(value, 1 << 24) if isfinite(value) and value > 0 else 0

    part_type = fields.get("type")
    uri = fields.get("uri")
    if part_type == "image":
        return ImagePart(uri, get_clamped_size("width"), get_clamped_size("height"))
    if part_type == "audio":
        return AudioPart(uri, get_clamped_size("seconds"))
    if part_type == "document" or part_type != "text" and uri is not None:
        return DocumentPart(uri, get_clamped_size("pages"))
    return TextPart(fields.get("text") or "")


class TurnRenderer:
    """Visitor that renders turns and records attachment offsets and loss spans.

    ``texts`` holds the strings to tokenize. ``fixed_tokens`` counts everything else: one token
    per template marker, plus the expanded size of each attachment.
    """

    def __init__(self, costs: MediaTokenCosts = MediaTokenCosts()):
        self.written: list[str] = []
        self.texts: list[str] = []
        self.loss_spans: list[tuple[int, int]] = []
        self.attachments: list[tuple[str, str | None, int, int]] = []
        self.n_turns = self.n_chars = self.fixed_tokens = 0
        self._costs = costs
        self._waiting: list[str] = []
        self._trained = False

    def add_turn(
        self, role: str, parts: list[Mapping | None], is_trained: bool
    ) -> None:
        self._write_mark(TURN)
        self._waiting.append(role)
        self._write_mark(SAYS)
        self._trained = is_trained
        for fields in filter(None, parts):
            parse_part(fields).accept(self)
        self._write_mark(END)
        self._trained = False
        self.n_turns += 1

    def visit_text(self, part: TextPart) -> None:
        # Buffer adjacent text parts and escape them together, since a control string may span them.
        self._waiting.append(part.text)

    def visit_image(self, part: ImagePart) -> None:
        patch_size = self._costs.patch_pixels
        self._attach(
            "image",
            part.uri,
            ceil(part.width / patch_size) * ceil(part.height / patch_size),
        )

    def visit_audio(self, part: AudioPart) -> None:
        self._attach(
            "audio", part.uri, ceil(part.seconds * self._costs.tokens_per_second)
        )

    def visit_document(self, part: DocumentPart) -> None:
        self._attach(
            "document", part.uri, ceil(part.pages) * self._costs.tokens_per_page
        )

    def _attach(self, part_type: str, uri: str | None, n_tokens: int) -> None:
        placeholder = f"<|{part_type}|>"
        n_tokens = max(n_tokens, 1)
        self._write_mark(placeholder, n_tokens)
        self.attachments.append(
            (part_type, uri, self.n_chars - len(placeholder), n_tokens)
        )

    def _write_mark(self, marker: str, n_tokens: int = 1) -> None:
        if text := escape("".join(self._waiting)):
            self.texts.append(text)
            if self._trained:
                self.loss_spans.append((self.n_chars, self.n_chars + len(text)))
        self._waiting.clear()
        self.written += text, marker
        self.n_chars += len(text) + len(marker)
        self.fixed_tokens += n_tokens
