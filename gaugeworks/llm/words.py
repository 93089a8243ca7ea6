"""Vectorized word and line statistics for a batch of texts, using flat numpy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugeworks.llm.arrays import (
    RollingHash,
    to_binary_array,
    flatten_bytes,
    prefix_sum,
    mix64,
)


class TextBatch:
    """A batch of UTF-8 texts, split into words on ASCII whitespace (space and bytes 9 to 13)."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.data, self.offsets = flatten_bytes(texts)
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        self.word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.word_ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.n_words = np.diff(np.searchsorted(self.word_starts, self.offsets))
        self.word_text = np.repeat(np.arange(len(texts)), self.n_words)
        char_offsets = prefix_sum((self.data & 0xC0) != 0x80)
        self.word_chars = char_offsets[self.word_ends] - char_offsets[self.word_starts]
        words = to_binary_array(self.data[in_word], self.word_ends - self.word_starts)
        self.word_keys = _factorize_per_text(self.word_text, words)

    def sum_over_words(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word integer ``values`` for each text."""
        return np.diff(prefix_sum(values)[prefix_sum(self.n_words)])

    def sum_by_text(
        self, text_indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        """Sum ``values`` grouped by text index, or count the items if ``values`` is omitted."""
        return np.bincount(text_indices, values, len(self.texts)).astype(np.int64)

    def byte_counts(self) -> np.ndarray:
        """Return a byte histogram with one row per text and one column per byte value."""
        row_offsets = np.repeat(np.arange(len(self.texts)) << 8, np.diff(self.offsets))
        return np.bincount(
            row_offsets | self.data, minlength=len(self.texts) << 8
        ).reshape(-1, 256)

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word character count and duplicate flag of each non-blank line.

        A line is flagged as a duplicate if it occurred earlier in the same text.
        """
        lines_by_text = pc.split_pattern(self.texts, "\n")
        lines = lines_by_text.flatten()
        text_indices = lines_by_text.value_parent_indices().to_numpy()
        newlines_before = np.arange(len(lines)) - text_indices
        line_ends = np.cumsum(pc.binary_length(lines).to_numpy()) + newlines_before
        cumulative_chars = prefix_sum(self.word_chars)[
            np.searchsorted(self.word_starts, line_ends)
        ]
        char_counts = np.diff(cumulative_chars, prepend=0)
        _, seen_before = flag_duplicates(_factorize_per_text(text_indices, lines))
        has_words = char_counts > 0
        return text_indices[has_words], char_counts[has_words], seen_before[has_words]

    def repeated_ngrams(
        self, sizes: Iterable[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find the n-grams that repeat within a text, for each size in ascending order.

        Yields the size, the starting word indices of all occurrences, and the same indices
        excluding each n-gram's first occurrence.
        """
        rolling_hash = RollingHash(mix64(self.word_keys))
        starts = np.arange(len(self.word_keys))
        remaining_words = np.cumsum(self.n_words)[self.word_text] - starts
        for size in sorted(sizes):
            # An n-gram can only repeat if its prefix does, so few candidates remain to check.
            starts = starts[remaining_words[starts] >= size]
            is_repeated, seen_before = flag_duplicates(
                rolling_hash.windows(size)[starts]
            )
            yield size, starts[is_repeated], starts[seen_before]
            starts = starts[is_repeated]

    def covered(self, starts: np.ndarray, size: int, values: np.ndarray) -> np.ndarray:
        """For each text, sum ``values`` over the words covered by any of the given n-grams."""
        ends = np.minimum(starts + size, np.append(starts[1:], len(values)))
        cumulative = prefix_sum(values)
        return self.sum_by_text(
            self.word_text[starts], cumulative[ends] - cumulative[starts]
        )


def flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: keys that occur more than once, and occurrences after the first."""
    # Dictionary codes are assigned in order of appearance, so a new key raises the running maximum.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    seen_before = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    return np.bincount(codes)[codes] > 1, seen_before


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide two counts, treating a zero denominator as 1 so that 0 / 0 returns 0."""
    return numerator / np.maximum(denominator, 1)


def _factorize_per_text(text_indices: np.ndarray, strings: pa.Array) -> np.ndarray:
    """Return an integer key per string that uniquely identifies its (text index, value) pair."""
    return (
        text_indices.astype(np.int64) << 32
        | strings.dictionary_encode().indices.to_numpy()
    )
