"""Near-duplicate detection using SimHash, with pigeonring filtering of candidate pairs.

A fingerprint is treated as a ring of ``d + 1`` segments. If two fingerprints differ in at most
``d`` bits, there is a starting segment from which every chain of ``l`` consecutive segments
differs in at most ``l * d / (d + 1)`` bits (Qin and Xiao, "Pigeonring: A Principle for Faster
Thresholded Similarity Search", 2018). The first two segments of a chain form the bucket key, which
determines the fingerprints compared within a task. Longer chains prune the candidate pairs in that
task, and the full Hamming distance is computed only for the remaining pairs.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from gaugeworks.llm.batches import (
    Columns,
    map_batches,
    rebatch_by_key,
    with_batch_columns,
)
from gaugeworks.llm.columns import row_key, unique_column_name, to_utf8_bytes
from gaugeworks.operators.components import connected_components
from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import materialize

# Buckets with more distinct fingerprints than this are split into blocks of about this size.
BLOCK_SIZE = 1024

_SEED = 42
# The second segment of a chain may differ in one bit, so all but one of its parts must match.
_PARTS = 4
_HASH_BATCH_SIZE = 1 << 16


def with_fingerprints(
    docs: DataFrame, *, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a SimHash ``fingerprint`` column: the bits set in over half of the XXH64 shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. All shingles in the text are
    used, weighted by frequency. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null texts and texts with no words get a fingerprint of zero.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return {
            "fingerprint": [
                _compute_simhash(data, shingle_words) for data in texts.to_pylist()
            ]
        }

    return with_batch_columns(
        docs, compute_fingerprints, "fingerprint long", to_utf8_bytes(text)
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are connected components, with an edge between fingerprints that differ in at most
    ``max_distance`` bits. Null and empty texts are treated like any other. Each row is grouped by
    its own text, even if its id is null or duplicated. If all ids in a group are null, its
    ``component_id`` is null.
    """
    members = _assign_components(docs, shingle_words, max_distance, doc_id, text)
    component_ids = members.groupBy("root").agg(F.min("key.id").alias("component_id"))
    return balanced_join(members, component_ids, ["root"]).select(
        col("key.id").alias(doc_id), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, columns unchanged.

    The row with the minimum id is kept, with nulls ordered last. Ties are broken by a hash of the
    text, then by a hash of the whole row.
    """
    members = _assign_components(docs, shingle_words, max_distance, doc_id, text)
    key_col = unique_column_name(docs, "_key")
    row_number_col = unique_column_name(docs, "_place")
    min_key = min_by("key", struct(isnull("key.id"), "key"))
    retained_keys = members.groupBy("root").agg(min_key.alias(key_col)).select(key_col)
    dedup_window = Window.partitionBy(key_col).orderBy(
        xxhash64(struct("*").cast("string"))
    )
    # Cast the keys to the same type so the window and the join share one shuffle of the texts.
    return (
        docs.withColumn(
            key_col, row_key(doc_id, text).cast(retained_keys.schema[key_col].dataType)
        )
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(retained_keys.hint("merge"), key_col)
        .drop(key_col, row_number_col)
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``(a, b)`` that yield the same components as all pairs within ``max_distance``.

    The ``fingerprint`` values in ``fingerprints`` must be distinct. Oversized buckets are split
    into blocks and each pair of blocks is compared in its own tile, so no task has to hold the
    whole bucket and no pair is missed. A tile emits at most one edge per fingerprint, regardless
    of how many of its pairs match.
    """
    if not 0 <= max_distance < 64 // _PARTS:
        raise ValueError(f"max_distance must be between 0 and {64 // _PARTS - 1}")
    ring = _split_bit_range(range(64), max_distance + 1)
    tiles = _build_tiles(_assign_buckets(fingerprints, ring), block_size)

    def find_tile_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "tile"):
            tile_ids, chain_starts, values = (
                column.to_numpy() for column in batch.columns
            )
            roots = np.arange(len(values))
            for a, b in _iter_close_pairs(
                tile_ids, chain_starts, values.view(np.uint64), ring
            ):
                roots = _union_sets(roots, a, b)
            non_roots = np.flatnonzero(roots != np.arange(len(values)))
            yield {"a": values[non_roots], "b": values[roots[non_roots]]}

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return map_batches(sorted_tiles, find_tile_edges, "a long, b long")


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[offset : offset + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``root`` (its group's minimum fingerprint)."""
    keyed = docs.select(row_key(doc_id, text).alias("key"), col(text).alias("text"))
    rows = materialize(
        with_fingerprints(keyed, shingle_words=shingle_words).drop("text")
    )
    edges = find_spanning_edges(
        materialize(rows.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    joined = balanced_join(rows, roots, ["fingerprint"], "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _split_bit_range(bits: range, count: int) -> list[range]:
    bounds = [len(bits) * part // count for part in range(count + 1)]
    return [bits[start:end] for start, end in pairwise(bounds)]


def _bit_mask(bits: range) -> np.uint64:
    return np.uint64((1 << bits.stop) - (1 << bits.start))


def _assign_buckets(fingerprints: DataFrame, ring: list[range]) -> DataFrame:
    """Assign each fingerprint to one bucket per possible two-segment chain prefix."""
    bucket_structs = []
    for start, segment in enumerate(ring):
        next_segment = ring[(start + 1) % len(ring)]
        for ignored_bits in _split_bit_range(next_segment, _PARTS):
            mask = int(
                (
                    _bit_mask(segment)
                    | (_bit_mask(next_segment) & ~_bit_mask(ignored_bits))
                ).view(np.int64)
            )
            bucket = xxhash64(
                lit(len(bucket_structs)), col("fingerprint").bitwiseAND(mask)
            )
            bucket_structs.append(
                struct(bucket.alias("bucket"), lit(start).alias("start"))
            )
    return fingerprints.select("fingerprint", inline(array(*bucket_structs)))


def _build_tiles(buckets: DataFrame, block_size: int) -> DataFrame:
    block_counts = buckets.groupBy("bucket").agg(
        ceil(F.count("*") / block_size).alias("blocks")
    )
    joined = balanced_join(
        buckets, block_counts.filter("blocks > 1"), ["bucket"], "left"
    )
    block_pairs = joined.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), coalesce(blocks, 1)) AS own",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
    )
    tile_id = xxhash64("bucket", least("own", "other"), greatest("own", "other"))
    return block_pairs.select(tile_id.alias("tile"), "start", "fingerprint")


def _iter_close_pairs(
    tile_ids: np.ndarray,
    chain_starts: np.ndarray,
    values: np.ndarray,
    ring: list[range],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the same-tile row index pairs that pass the chain filter and the Hamming check.

    Vectorized across all tiles, with one iteration per gap between row indices.
    """
    masks = np.array([_bit_mask(segment) for segment in ring])
    max_distance = len(ring) - 1
    chain_masks = np.cumsum(
        [np.roll(masks, -shift) for shift in range(len(ring))], axis=0
    )
    left = np.arange(len(tile_ids))
    rows_after = np.searchsorted(tile_ids, tile_ids, side="right") - left - 1
    for gap in range(1, rows_after.max() + 1):
        left = left[rows_after[left] >= gap]
        candidates = left
        diff_bits = values[left] ^ values[left + gap]
        for length in range(2, len(ring)):
            threshold = length * max_distance // len(ring)
            is_viable = (
                np.bitwise_count(
                    diff_bits & chain_masks[length - 1, chain_starts[candidates]]
                )
                <= threshold
            )
            candidates = candidates[is_viable]
            diff_bits = diff_bits[is_viable]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        yield candidates, candidates + gap


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets of each ``(a, b)`` pair. ``roots`` maps each member to its set's minimum."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
