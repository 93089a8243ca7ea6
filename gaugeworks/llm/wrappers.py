"""Wrapper induction: infer union-free regular expressions over page tokens by aligning pages.

Based on Crescenzi, Mecca and Merialdo, "RoadRunner" (2001). The first page is the initial wrapper,
and each subsequent page is aligned with it. A text mismatch turns a constant into a slot. On a tag
mismatch, the unmatched terms become a repeated group if they match the adjacent structure, and
optional otherwise. Two wrappers align the same way as a wrapper and a page, so wrappers can be
learned on subsets of a host's pages and then merged.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from itertools import groupby
from typing import NamedTuple
from zlib import crc32

from xxhash import xxh64_intdigest

from gaugeworks.llm.markup import END_TAG, StartTag, TextBlock

TEXT, GROUP, PAGE = StartTag("#text"), StartTag("#group"), StartTag("#page")

# Adjacent same-label siblings with these tags count as a repetition based on a single page.
_LIST_TAGS = frozenset("#text p li tr".split())
# In sequences longer than this, any similar adjacent siblings count as a repetition.
_SHORT_SEQUENCE_LENGTH = 12
# Sequences still longer than this after collapsing are treated as unordered: (a? b? c?)+.
_MAX_SEQUENCE_LENGTH = 48
_MAX_GROUP_LENGTH = 4


class SlotStats(NamedTuple):
    """Statistics for one text slot. ``constant`` is a hash of the text, or None if it varies.

    ``blocks`` holds the indices of this slot's text blocks in the page being extracted.
    """

    pages: int
    chars: int
    link_chars: int
    constant: int | None
    blocks: tuple[int, ...] = ()


class Term(NamedTuple):
    """An element, text node or group of terms, with an optional ``?``, ``+`` or ``*`` quantifier."""

    label: StartTag
    children: tuple[Term, ...] = ()
    slot: SlotStats | None = None
    optional: bool = False
    repeated: bool = False


def build_page_expression(
    tokens: Iterable[StartTag | TextBlock | None], numbered: bool = False
) -> Term:
    """Build the expression for a single page.

    With ``numbered``, slots record block indices for extraction and do not add to page counts.
    """
    stack: list[tuple[StartTag, list[Term]]] = [(PAGE, [])]
    n_blocks = 0
    for token in tokens:
        if token is END_TAG:
            label, children = stack.pop()
            if children:
                stack[-1][1].append(Term(label, _collapse_repetitions(children)))
        elif isinstance(token, TextBlock):
            text_stats = len(token.text), token.link_chars, crc32(token.text.encode())
            slot = (
                SlotStats(0, *text_stats, (n_blocks,))
                if numbered
                else SlotStats(1, *text_stats)
            )
            stack[-1][1].append(Term(TEXT, (), slot))
            n_blocks += 1
        else:
            stack.append((token, []))
    return Term(PAGE, _collapse_repetitions(stack[0][1]))


def generalise(a: Term, b: Term, same_pages: bool = False) -> Term:
    """Merge two terms with the same label into one that matches anything either matches."""
    if a.slot:
        return Term(
            TEXT,
            (),
            _merge_slots([a.slot, b.slot], same_pages),
            *_merge_quantifiers(a, b),
        )
    return Term(
        a.label,
        _align_sequences(a.children, b.children, same_pages),
        None,
        *_merge_quantifiers(a, b),
    )


def pattern(term: Term) -> str:
    """Render the expression as a string, e.g. ``<article><h1>#</h1>(<p>#</p>)+</article>``."""
    rendered = "#" if term.slot else "".join(map(pattern, term.children))
    tag, name, is_boilerplate = term.label
    if not tag.startswith("#"):
        rendered = (
            f"<{tag}{'.' * bool(name)}{name}{'!' * is_boilerplate}>{rendered}</{tag}>"
        )
    quantifier = ("", "?", "+", "*")[term.optional + 2 * term.repeated]
    return f"({rendered}){quantifier}" if quantifier else rendered


def walk(term: Term) -> Iterator[Term]:
    """Yield the term and all of its descendants."""
    stack = [term]
    while stack:
        yield (term := stack.pop())
        stack += term.children


def count_unordered_terms(term: Term) -> int:
    """Count the terms in unordered groups ``(a? b? c?)+``, which shorter sequences cannot align with."""
    groups = (node.children for node in walk(term) if node.label == GROUP)
    return sum(len(body) for body in groups if all(child.optional for child in body))


def iter_slots_with_path_hash(
    term: Term, path_hash: int = 0
) -> Iterator[tuple[int, SlotStats]]:
    """Yield ``(path_hash, slot)`` in document order. A path has the same hash in every wrapper.

    Each path step is a label and its position among the siblings with that label.
    """
    if term.slot:
        yield path_hash, term.slot
    label_counts = Counter()
    for child in _flatten_groups(term.children):
        label_counts[child.label] += 1
        step = ascii((*child.label, label_counts[child.label]))
        yield from iter_slots_with_path_hash(
            child, xxh64_intdigest(step.encode(), path_hash) >> 1
        )


def replace_slots(term: Term, slots: Iterator[SlotStats]) -> Term:
    """Return a copy of the term using ``slots``, given in :func:`iter_slots_with_path_hash` order."""
    if term.slot:
        return term._replace(slot=next(slots))
    return term._replace(
        children=tuple([replace_slots(child, slots) for child in term.children])
    )


def to_json(term: Term) -> str:
    return json.dumps(term, separators=(",", ":"))


def from_json(text: str) -> Term:
    def parse_term(
        label: list, children: list, slot: list | None, *quantifiers: bool
    ) -> Term:
        child_terms = tuple(parse_term(*child) for child in children)
        return Term(
            StartTag(*label), child_terms, slot and SlotStats(*slot[:-1]), *quantifiers
        )

    return parse_term(*json.loads(text))


def _merge_quantifiers(a: Term, b: Term) -> tuple[bool, bool]:
    return a.optional or b.optional, a.repeated or b.repeated


def _merge_slots(slots: Sequence[SlotStats], same_pages: bool) -> SlotStats:
    pages, chars, link_chars, constants, blocks = zip(*slots)
    constant = constants[0] if len(set(constants)) == 1 else None
    # Within a single page, hash a repetition's texts as one value, which other pages may match.
    if constant is None and same_pages and max(pages) <= 1 and None not in constants:
        constant = crc32(repr(constants).encode())
    return SlotStats(
        max(pages) if same_pages else sum(pages),
        sum(chars),
        sum(link_chars),
        constant,
        tuple(index for indices in blocks for index in indices),
    )


def _collapse_repetitions(siblings: list[Term]) -> tuple[Term, ...]:
    """Collapse the repetitions that are unambiguous from a single page."""
    if len(siblings) == 1:
        return tuple(siblings)
    terms = []
    for label, run in groupby(siblings, lambda term: term.label):
        run = list(run)
        terms += (
            [_to_repeated_term(run)]
            if len(run) > 1 and label.tag in _LIST_TAGS
            else run
        )
    if len(terms) <= _SHORT_SEQUENCE_LENGTH:
        return tuple(terms)
    return _cap_sequence_length(
        [
            term
            for term, _ in _collapse_unmatched_repeats([(term, True) for term in terms])
        ]
    )


def _to_repeated_term(run: list[Term]) -> Term:
    """Merge a run of terms with the same label into one repeated term."""
    if all(len(term.children) == 1 and term.children[0].slot for term in run):
        texts = [term.children[0] for term in run]
        slot = _merge_slots([text.slot for text in texts], same_pages=True)
        text = Term(TEXT, (), slot, repeated=any(text.repeated for text in texts))
        return Term(run[0].label, (text,), None, run[0].optional, True)
    while len(run) > 1:
        merged = [
            generalise(a, b, same_pages=True) for a, b in zip(run[::2], run[1::2])
        ]
        run = merged + run[2 * len(merged) :]
    return run[0]._replace(repeated=True)


def _align_sequences(
    a: Sequence[Term], b: Sequence[Term], same_pages: bool
) -> tuple[Term, ...]:
    if _labels(a) == _labels(b):
        return tuple([generalise(x, y, same_pages) for x, y in zip(a, b)])
    aligned = [
        (generalise(x, y, same_pages), False) if x and y else (x or y, True)
        for x, y in _match_terms(_group_matching_runs(a, b), _group_matching_runs(b, a))
    ]
    return _cap_sequence_length(
        [
            term._replace(optional=True) if unmatched else term
            for term, unmatched in _collapse_unmatched_repeats(aligned)
        ]
    )


def _labels(terms: Sequence[Term]) -> list[StartTag]:
    return [term.label for term in terms]


def _shallow_signature(term: Term) -> tuple:
    return term.label, frozenset(_labels(term.children))


def _group_matching_runs(
    terms: Sequence[Term], other: Sequence[Term]
) -> Sequence[Term]:
    """Wrap each run of ``terms`` in a group if its labels match the body of a group in ``other``."""
    for body in (_labels(term.children) for term in other if term.label == GROUP):
        labels, grouped, pos = _labels(terms), [], 0
        while pos < len(terms):
            size = len(body) if labels[pos : pos + len(body)] == body else 0
            grouped.append(
                Term(GROUP, tuple(terms[pos : pos + size])) if size else terms[pos]
            )
            pos += size or 1
        terms = grouped
    return terms


def _match_terms(
    a: Sequence[Term], b: Sequence[Term], by_label: bool = False
) -> Iterator[tuple[Term | None, Term | None]]:
    """Pair terms in order, matching by shallow signature first and falling back to labels."""
    keys = (
        _labels(side) if by_label else list(map(_shallow_signature, side))
        for side in (a, b)
    )
    for opcode, a_start, a_end, b_start, b_end in SequenceMatcher(
        None, *keys, False
    ).get_opcodes():
        left, right = a[a_start:a_end], b[b_start:b_end]
        if opcode == "equal":
            yield from zip(left, right)
        elif opcode == "replace" and not by_label:
            yield from _match_terms(left, right, by_label=True)
        else:
            yield from [(term, None) for term in left] + [
                (None, term) for term in right
            ]


def _collapse_unmatched_repeats(
    entries: list[tuple[Term, bool]],
) -> list[tuple[Term, bool]]:
    """Merge two similar adjacent runs into a repeated term if either is flagged as unmatched."""
    result: list[tuple[Term, bool]] = []
    for entry in entries:
        result.append(entry)
        for size in range(1, min(_MAX_GROUP_LENGTH, len(result) - 1) + 1):
            follows_group = size > 1 and result[-size - 1][0].label == GROUP
            prev_run, last_run = (
                result[-size - (1 if follows_group else size) : -size],
                result[-size:],
            )
            unmatched = [all(flag for _, flag in run) for run in (prev_run, last_run)]
            if any(unmatched) and _is_similar(
                first := _run_to_term(prev_run), second := _run_to_term(last_run)
            ):
                result[-len(prev_run) - size :] = [
                    (_to_repeated_term([first, second]), all(unmatched))
                ]
                break
    return result


def _run_to_term(run: list[tuple[Term, bool]]) -> Term:
    return run[0][0] if len(run) == 1 else Term(GROUP, tuple(term for term, _ in run))


def _is_similar(a: Term, b: Term) -> bool:
    if a.label == b.label == GROUP:
        return len(a.children) == len(b.children) and all(
            map(_is_similar, a.children, b.children)
        )
    # An unnamed <div> or <td> is too generic to match on label alone, so compare child labels too.
    is_distinctive = a.label.name or a.label.tag not in ("div", "td")
    return a.label == b.label and bool(
        is_distinctive or _shallow_signature(a) == _shallow_signature(b)
    )


def _flatten_groups(terms: Sequence[Term]) -> Iterator[Term]:
    stack = list(reversed(terms))
    while stack:
        if (term := stack.pop()).label == GROUP:
            stack += term.children[::-1]
        else:
            yield term


def _cap_sequence_length(terms: list[Term]) -> tuple[Term, ...]:
    if len(terms) <= _MAX_SEQUENCE_LENGTH:
        return tuple(terms)
    by_label: dict[StartTag, list[Term]] = {}
    for term in _flatten_groups(terms):
        by_label.setdefault(term.label, []).append(term)
    optional_terms = tuple(
        _to_repeated_term(run)._replace(optional=True) for run in by_label.values()
    )
    return (Term(GROUP, optional_terms, repeated=True),)
