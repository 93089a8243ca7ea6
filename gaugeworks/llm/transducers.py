"""State machines for byte-level BPE: encoding bytes to tokens and decoding tokens to text."""

from collections.abc import Iterable, Mapping, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from gaugeworks.llm.arrays import expand_counts, flatten_bytes, prefix_sum
from gaugeworks.llm.splitting import PreTokenizer

# Follows the last byte of each piece and flushes the transducer.
END_SYMBOL = 256

_NO_RANK = 1 << 62
_ROW_WIDTH = (END_SYMBOL >> 4) + 1
_SYMBOL_BATCH_SIZE = 1 << 17
# Below this many remaining pieces, a Python loop is faster than a vectorized numpy step.
_SMALL_BATCH_PIECES = 16


class MergeTransducer:
    """Encodes bytes as token ids in a single left-to-right pass, without backtracking.

    A token sequence is the BPE encoding of its bytes if and only if applying the merges preserves
    every adjacent pair (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The
    merges therefore define a nondeterministic transducer that guesses where each token ends and
    validates it against the previous token. Each state here represents all candidate tokenizations
    that are still viable, and is keyed by the pending bytes on which they disagree. A token is
    emitted as soon as all candidates start with it. The output lag depends on the vocabulary, not
    on the input.

    The full deterministic transducer is far too large to build, so states and arcs are created
    lazily and cached. The cache is cleared whenever it exceeds ``max_arcs`` arcs.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 400_000):
        self._ranks = ranks
        self._max_arcs = max_arcs
        self._prefixes = {
            (prefix := token[:end]): prefix
            for token in ranks
            for end in range(1, len(token) + 1)
        }
        self._begin_anew(b"", at_start=True)

    @property
    def held_back(self) -> bytes:
        """The pending bytes that have been read but not yet emitted."""
        return self._names[self._state][0]

    def feed(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Consume bytes and ``END_SYMBOL`` markers. Return the emitted ids and count per symbol."""
        ids = [np.empty(0, np.int32)]
        counts = np.empty(len(symbols), np.int32)
        for offset in range(0, len(symbols), _SYMBOL_BATCH_SIZE):
            if self._n_arcs > self._max_arcs:
                self._begin_anew(*self._names[self._state])
            arcs = self._walk(symbols[offset : offset + _SYMBOL_BATCH_SIZE])
            output_starts = self._output_ends[arcs - 1]
            counts[offset : offset + len(arcs)] = (
                self._output_ends[arcs] - output_starts
            )
            symbol_indices, token_offsets = expand_counts(
                counts[offset : offset + len(arcs)]
            )
            ids.append(self._outputs[output_starts[symbol_indices] + token_offsets])
        return np.concatenate(ids), counts

    def _walk(self, symbols: np.ndarray) -> np.ndarray:
        """Return the arc taken at each symbol, vectorized across pieces as they are independent."""
        path = np.empty(len(symbols), np.intp)
        has_next = np.append(symbols[:-1] != END_SYMBOL, False)
        positions = np.append(0, np.flatnonzero(symbols[:-1] == END_SYMBOL) + 1)
        states = np.zeros(len(positions), np.int32)
        states[0] = self._state
        while len(positions) >= _SMALL_BATCH_PIECES:
            inputs = symbols[positions]
            arcs = self._table[
                self._table[states + (inputs >> 4)] + (inputs & 15) + _ROW_WIDTH
            ]
            misses = np.flatnonzero(arcs == 0)
            arcs[misses] = list(
                map(self._arc, states[misses].tolist(), inputs[misses].tolist())
            )
            path[positions] = arcs
            unfinished = np.flatnonzero(has_next[positions])
            positions = positions[unfinished] + 1
            states = self._targets[arcs[unfinished]]
        for start, state in zip(positions.tolist(), states.tolist()):
            for position in range(start, start + int(has_next[start:].argmin()) + 1):
                path[position] = arc = self._arc(state, symbols.item(position))
                state = self._targets.item(arc)
        self._state = self._targets.item(path[-1])
        return path

    def _begin_anew(self, pending: bytes, at_start: bool) -> None:
        """Clear all cached states and arcs, preserving only the current state.

        A state is a row offset in ``_table``, a two-level lookup table. A symbol's high bits select
        a second-level row, and its low bits select the arc. Zero marks a cache miss at both levels.
        This works because second-level offsets are relative to the row after the start state,
        which is always empty.
        """
        capacity = self._max_arcs + _SYMBOL_BATCH_SIZE + 2
        self._table = np.zeros(2 * _ROW_WIDTH * capacity, np.int32)
        self._targets, self._output_ends, self._outputs = np.zeros(
            (3, capacity), np.int32
        )
        self._table_end, self._n_arcs = 2 * _ROW_WIDTH, 0
        self._names = {0: (b"", True)}
        self._states = {(b"", True): 0}
        self._encodings: dict[bytes, tuple[bytes, ...]] = {b"": ()}
        self._state = self._state_named(pending, at_start)

    def _arc(self, state: int, symbol: int) -> int:
        if not self._table.item(row_slot := state + (symbol >> 4)):
            self._table[row_slot] = self._new_row() - _ROW_WIDTH
        if not self._table.item(
            arc_slot := self._table.item(row_slot) + (symbol & 15) + _ROW_WIDTH
        ):
            tokens, target = self._transition(*self._names[state], symbol)
            start = self._output_ends.item(self._n_arcs)
            if (end := start + len(tokens)) > len(self._outputs):
                self._outputs = np.resize(self._outputs, 2 * end)
            self._outputs[start:end] = [self._ranks[token] for token in tokens]
            self._table[arc_slot] = self._n_arcs = self._n_arcs + 1
            self._targets[self._n_arcs], self._output_ends[self._n_arcs] = target, end
        return self._table.item(arc_slot)

    def _transition(
        self, pending: bytes, at_start: bool, symbol: int
    ) -> tuple[Sequence[bytes], int]:
        if symbol == END_SYMBOL:
            # Rank files may list tokens that are unreachable by merges. These match whole pieces.
            return (
                [pending]
                if at_start and pending in self._ranks
                else self._encoding(pending)
            ), 0
        pending += bytes([symbol])
        common_tokens = commonprefix([tokens for tokens, _ in self._guesses(pending)])
        remainder = pending[sum(map(len, common_tokens)) :]
        return common_tokens, self._state_named(
            remainder, at_start and pending in self._prefixes
        )

    def _guesses(self, data: bytes) -> list[tuple[tuple[bytes, ...], bytes]]:
        """Return all candidate splits of ``data`` into complete tokens and a token prefix."""
        return [
            (self._encoding(data[:split_index]), prefix)
            for split_index in range(len(data))
            if (prefix := self._prefixes.get(data[split_index:]))
        ]

    def _encoding(self, data: bytes) -> tuple[bytes, ...]:
        """Return the only valid tokenization of ``data``, assuming the input ends there."""
        if data not in self._encodings:
            *candidates, fallback = (
                (*tokens, last)
                for tokens, last in self._guesses(data)
                if last in self._ranks
            )
            valid_candidates = (
                tokens for tokens in candidates if self._survive_merges(tokens[-2:])
            )
            self._encodings[data] = next(valid_candidates, fallback)
        return self._encodings[data]

    def _survive_merges(self, tokens: tuple[bytes, ...]) -> bool:
        parts = [bytes([byte]) for byte in b"".join(tokens)]
        while ranks := [
            self._ranks.get(a + b, _NO_RANK) for a, b in zip(parts, parts[1:])
        ]:
            if (min_rank := min(ranks)) == _NO_RANK:
                break
            index = ranks.index(min_rank)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return tuple(parts) == tokens

    def _state_named(self, pending: bytes, at_start: bool) -> int:
        if (key := (pending, at_start)) not in self._states:
            self._states[key] = state = self._new_row()
            self._names[state] = key
        return self._states[key]

    def _new_row(self) -> int:
        self._table_end += _ROW_WIDTH
        return self._table_end - _ROW_WIDTH


class TextEncoder:
    """Pre-tokenizes texts with a regex pattern and encodes the pieces with the transducer."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._transducer = MergeTransducer(ranks)
        self._splitter = PreTokenizer(pattern)

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Return the token ids of each text."""
        pieces, text_bounds = [], [0]
        for text in texts:
            pieces += self._splitter.split(text)
            text_bounds.append(len(pieces))
        data, offsets = flatten_bytes(pa.array(pieces, pa.large_string()))
        ids, counts = self._transducer.feed(
            np.insert(data.astype(np.int32), offsets[1:], END_SYMBOL)
        )
        id_offsets = prefix_sum(counts)[offsets[text_bounds] + text_bounds]
        return pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)


# Well-formed UTF-8 sequences, from table 3-7 of the Unicode Standard. Each entry pairs a range of
# lead bytes with the valid ranges of its continuation bytes.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead: ranges for leads, ranges in _UTF8_SEQUENCES for lead in leads
}


def token_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build an id-to-bytes lookup table. Unassigned ids and the extra last entry map to U+FFFD."""
    table = np.full(
        max(ranks.values()) + 2, "\N{REPLACEMENT CHARACTER}".encode(), object
    )
    for token, rank in ranks.items():
        table[rank] = token
    return table


class StreamingDecoder:
    """Incrementally decodes token ids to text, handling characters that span multiple tokens.

    The state holds the bytes of the incomplete character and the valid ranges for its remaining
    bytes. The output does not depend on how the ids are chunked. Invalid UTF-8 and unknown ids
    decode to U+FFFD.
    """

    def __init__(self, tokens: np.ndarray):
        self._tokens = tokens
        self._open = b""
        self._awaited: tuple[range, ...] = ()

    def feed(self, ids: Sequence[int]) -> str:
        """Consume ``ids`` and return the characters they complete."""
        clipped_ids = np.asarray(ids, np.int64).clip(-1, len(self._tokens) - 1)
        new_bytes = b"".join(self._tokens[clipped_ids].tolist())
        data = self._open + new_bytes
        # UTF-8 is self-synchronizing, so the state depends only on the last four bytes.
        for byte in new_bytes[-4:]:
            self._advance(byte)
        return data[: len(data) - len(self._open)].decode(errors="replace")

    def finish(self) -> str:
        """Flush the decoder. Return U+FFFD if a character is incomplete, else an empty string."""
        pending, self._open, self._awaited = self._open, b"", ()
        return pending.decode(errors="replace")

    def _advance(self, byte: int) -> None:
        if self._awaited and byte in self._awaited[0]:
            prefix, self._awaited = self._open, self._awaited[1:]
        else:
            prefix, self._awaited = b"", _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
        self._open = prefix + bytes([byte]) if self._awaited else b""
