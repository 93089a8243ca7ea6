"""Build an enhanced suffix array over one shard of short pieces and find its maximal repeats.

The LCP interval tree traversal follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees
with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gaugeworks.llm.arrays import RollingHash, expand_counts, prefix_sum, mix64
from gaugeworks.llm.words import flag_duplicates

# Sentinel preceding the first byte of a piece. Treated as unequal to every value, itself included.
_BOUNDARY_SENTINEL = -1


class EnhancedSuffixArray:
    """A sorted array of the suffixes that are at least ``min_length`` bytes long.

    For each suffix it stores the ``piece`` index, the ``offset`` within that piece, the ``length``,
    the preceding byte (``before``), and the length of the longest common prefix (LCP) with the
    previous suffix (``common``). A suffix that is not a whole piece and whose first ``min_length``
    bytes are unique cannot be in any relevant interval, so it is filtered out before sorting.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, min_length: int):
        sizes = np.diff(offsets)
        piece, offset = expand_counts(sizes - min_length + 1)
        is_repeated, _ = flag_duplicates(
            hash_byte_windows(data, min_length)[offsets[piece] + offset]
        )
        piece = piece[is_repeated | (offset == 0)]
        offset = offset[is_repeated | (offset == 0)]
        starts = offsets[piece] + offset
        lengths = sizes[piece] - offset
        keys = _build_sort_keys(data, starts, lengths)
        order = np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")
        keys = keys[order]
        self.min_length = min_length
        self.piece = piece[order]
        self.offset = offset[order]
        self.length = lengths[order]
        self.before = np.where(
            self.offset > 0,
            data[starts[order] - 1].astype(np.int16),
            _BOUNDARY_SENTINEL,
        )
        mismatches = keys[1:] != keys[:-1]
        mismatches[:, -1] = True
        max_lcp = np.minimum(self.length[1:], self.length[:-1])
        self.common = np.append(0, np.minimum(mismatches.argmax(axis=1), max_lcp))

    def maximal_repeats(self, piece_counts: np.ndarray) -> np.ndarray:
        """Return one ``(length, start rank, exclusive stop rank)`` row per maximal repeat.

        An LCP interval cannot be extended to the right. It is a maximal repeat if it is also
        left-diverse, meaning that its suffixes are not all preceded by the same byte. Piece ``i``
        represents ``piece_counts[i]`` identical pieces.
        """
        change_counts = prefix_sum(np.diff(self.before) != 0)
        boundary_counts = prefix_sum(self.before == _BOUNDARY_SENTINEL)

        def is_left_diverse(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            return (change_counts[stop - 1] > change_counts[start]) | (
                boundary_counts[stop] > boundary_counts[start]
            )

        # Prune subtrees that are not left-diverse, since no interval inside them can be either.
        bounds = np.append(
            np.flatnonzero(self.common < self.min_length), len(self.common)
        )
        ranks = np.flatnonzero(
            np.repeat(is_left_diverse(bounds[:-1], bounds[1:]), np.diff(bounds))
        )
        intervals = np.array(
            list(self._intervals(ranks, piece_counts)), np.int64
        ).reshape(-1, 3)
        return intervals[is_left_diverse(intervals[:, 1], intervals[:, 2])]

    def _intervals(
        self, ranks: np.ndarray, piece_counts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the LCP intervals of whole subtrees bottom-up, using a stack of open intervals."""
        next_lcps = np.append(self.common[1:], 0)[ranks]
        next_lcps[next_lcps < self.min_length] = 0
        duplicate_lcps = np.where(
            piece_counts[self.piece[ranks]] > 1, self.length[ranks], 0
        )
        stack = [(0, 0)]
        for rank, duplicate_lcp, next_lcp in zip(
            ranks.tolist(), duplicate_lcps.tolist(), next_lcps.tolist()
        ):
            if duplicate_lcp > stack[-1][0]:
                stack.append((duplicate_lcp, rank))
            start = rank
            while next_lcp < stack[-1][0]:
                depth, start = stack.pop()
                yield depth, start, rank + 1
            if next_lcp > stack[-1][0]:
                stack.append((next_lcp, start))


def hash_byte_windows(data: np.ndarray, size: int) -> np.ndarray:
    """Return the rolling hash of every full window of ``size`` bytes."""
    return RollingHash(mix64(np.arange(256)).take(data)).windows(size).view(np.int64)


def _build_sort_keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Zero-pad each suffix and append its length, which breaks ties caused by trailing zeros."""
    width = int(lengths.max()) + 4
    keys = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    padding_mask = np.repeat(np.array([255, 0], np.uint8), width)
    keys &= sliding_window_view(padding_mask, width)[width - lengths]
    keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    return keys
