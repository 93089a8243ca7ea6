"""Exact substring deduplication and repeat search using sharded suffix arrays.

1. Each window of ``min_length`` bytes has an *anchor* (a minimizer): the minimum hash of its
   shorter substrings. Consecutive windows with the same anchor form a *piece*. Identical windows
   have identical anchors, so shards partitioned by anchor can be processed independently.
2. Anchors are counted without shuffling their text. A piece whose anchor occurs only once cannot
   contain a repeat and is dropped.
3. Identical pieces are deduplicated and counted. Skewed anchors that still have too many pieces
   are split again with longer anchors, up to the window length. This bounds the shard size.
4. Maximal repeats are computed per shard and joined back to all copies of their pieces.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    lit,
    nullif,
    sequence,
    struct,
    substring,
    xxhash64,
)

from gaugeworks.llm.arrays import (
    to_binary_array,
    expand_counts,
    flatten_bytes,
    prefix_sum,
    sliding_min,
)
from gaugeworks.llm.batches import (
    Columns,
    map_batches,
    rebatch_by_key,
    with_batch_columns,
)
from gaugeworks.llm.columns import to_utf8_bytes
from gaugeworks.llm.suffix_array import EnhancedSuffixArray, hash_byte_windows
from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import checkpoint, materialize, releasing_shuffles

# Maximum number of distinct pieces per anchor. A shard holds fewer than twice this many.
PIECES_PER_SHARD = 2048
# Maximum number of windows per passage. Longer texts are split into overlapping passages.
PASSAGE_WINDOWS = 1 << 19

_DOCUMENT_KEY = ["doc", "text_hash"]
_MAX_DOC_ID = (1 << 63) - 1


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_length: int = 100,
    shard_pieces: int = PIECES_PER_SHARD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that has an earlier occurrence.

    Occurrences are ordered by integer document id, then by start offset. Substrings are compared
    as UTF-8 bytes, may overlap and never span documents. Adds ``removed_spans``, the merged spans
    as ``(start, end)`` byte offsets, and ``kept_bytes``. The latter is binary because a span may
    split a multi-byte character; use ``make_valid_utf8`` to convert it to text.

    Texts may have any length, and null is treated as an empty string. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document: all of them are returned, with the same result.
    """
    *key_cols, content = _document_columns(doc_id, text)
    with releasing_shuffles(docs.sparkSession):
        occurrences = _find_repeat_occurrences(
            docs.select(*key_cols, content), min_length, shard_pieces, nested=False
        )
        duplicates = occurrences.filter("(doc, text_hash, start) != first")
        span = struct("start", (col("start") + col("length")).alias("end"))
        spans = checkpoint(
            duplicates.groupBy(*_DOCUMENT_KEY).agg(collect_set(span).alias("spans"))
        )
    # The spans grow with the corpus and are keyed by document, so use a plain sort-merge join.
    packed_df = docs.select(struct("*").alias("row"), *key_cols)
    joined_df = packed_df.join(spans.hint("merge"), _DOCUMENT_KEY, "left")
    schema = "removed_spans array<struct<start: int, end: int>>, kept_bytes binary"
    deduped_df = with_batch_columns(
        joined_df,
        _remove_spans,
        schema,
        to_utf8_bytes(f"row.{text}"),
        array_sort("spans"),
    )
    row = col("row")
    for name in ("removed_spans", "kept_bytes"):
        row = row.withField(name, col(name))
    return deduped_df.select(row.alias("row")).select("row.*")


def find_maximal_repeats(
    docs: DataFrame,
    *,
    min_length: int = 100,
    shard_pieces: int = PIECES_PER_SHARD,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes.

    Returns one row per occurrence, with ``group_id``, ``length``, ``n_occurrences``, the document
    id and the byte offset ``start``. A repeat that contains a more frequent one may be reported as
    the segments on either side of it, which avoids a combinatorial blowup of the output. Nulls and
    duplicate rows are handled as in :func:`remove_duplicate_substrings`.
    """
    with releasing_shuffles(docs.sparkSession):
        texts = docs.select(*_document_columns(doc_id, text))
        occurrences = materialize(
            _find_repeat_occurrences(
                texts, min_length, shard_pieces, nested=True
            ).distinct()
        )
    # Sharding splits a long repeat into overlapping fragments whose occurrences have the same
    # relative offsets. Fingerprint that layout to merge the fragments back together.
    position_hash = xxhash64(*_DOCUMENT_KEY, col("start") - col("first.start"))
    fragments = occurrences.groupBy("first", "length").agg(
        bit_xor(position_hash).alias("layout"), count("*").alias("n_occurrences")
    )
    layout_window = Window.partitionBy("layout", "n_occurrences").orderBy(
        "first", "length"
    )
    end = col("first.start") + col("length")
    prev_max_end = F.max(end).over(
        layout_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chains = fragments.withColumn("gap", col("first.start") > prev_max_end).withColumn(
        "chain", count_if("gap").over(layout_window)
    )
    merged_repeats = chains.groupBy("layout", "n_occurrences", "chain").agg(
        F.min(struct("first", "length")).alias("head"), F.max(end).alias("end")
    )
    head_fragments = merged_repeats.select("head.*", "end", "n_occurrences")
    return balanced_join(occurrences, head_fragments, ["first", "length"]).select(
        xxhash64("first", "end").alias("group_id"),
        (col("end") - col("first.start")).alias("length"),
        "n_occurrences",
        nullif("doc", lit(_MAX_DOC_ID)).alias(doc_id),
        "start",
    )


def _document_columns(doc_id: str, text: str) -> list[Column]:
    return [
        coalesce(col(doc_id).cast("long"), lit(_MAX_DOC_ID)).alias("doc"),
        F.hash(to_utf8_bytes(text)).alias("text_hash"),
        to_utf8_bytes(text).alias("content"),
    ]


def _find_repeat_occurrences(
    texts: DataFrame, window_size: int, shard_pieces: int, nested: bool
) -> DataFrame:
    """Return repeat occurrences from all shards, with each repeat's ``length`` and ``first`` position.

    If ``nested`` is false, occurrences that cannot extend the removed spans are omitted.
    """
    initial_size, *longer_sizes = sorted(
        {max(window_size * ninths // 9, 1) for ninths in (3, 6, 8, 9)}
    )
    pieces = _find_shared_anchor_pieces(
        _split_into_passages(texts, window_size), window_size, initial_size
    )
    unskewed_dfs = []
    for anchor_size in longer_sizes:
        variant_counts = pieces.groupBy("anchor").agg(
            count_distinct("digest").alias("variants")
        )
        skewed_anchors = materialize(
            variant_counts.filter(col("variants") > shard_pieces)
        )
        if skewed_anchors.isEmpty():
            break
        joined_df = balanced_join(pieces, skewed_anchors, ["anchor"], "left")
        unskewed_dfs.append(joined_df.filter("variants IS NULL").drop("variants"))
        pieces = _split_into_pieces(
            joined_df.filter("variants IS NOT NULL"),
            window_size,
            anchor_size,
            lit(None),
        )
    pieces = reduce(DataFrame.unionByName, unskewed_dfs, pieces)

    def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_key(batches, "anchor"):
            anchors = batch["anchor"].to_numpy()
            shard_starts = np.unique(np.searchsorted(anchors, anchors[::shard_pieces]))
            for start, end in zip(shard_starts, [*shard_starts[1:], len(batch)]):
                yield _find_shard_repeats(batch[start:end], window_size, nested)

    distinct_pieces = pieces.groupBy("anchor", "content").agg(
        count("*").alias("copies"),
        F.min(struct(*_DOCUMENT_KEY, "start")).alias("first"),
    )
    repeats = map_batches(
        _with_digest(
            distinct_pieces.repartition("anchor").sortWithinPartitions("anchor")
        ),
        scan_shards,
        "digest long, anchor long, offset int, length int,"
        " first struct<doc: long, text_hash: int, start: int>",
    )
    return balanced_join(
        pieces.drop("content"), repeats, ["digest", "anchor"]
    ).selectExpr(*_DOCUMENT_KEY, "start + offset AS start", "length", "first")


def _split_into_passages(texts: DataFrame, window_size: int) -> DataFrame:
    last_start = greatest(F.length("content") - window_size, lit(0))
    starts = explode(sequence(lit(0), last_start, lit(PASSAGE_WINDOWS)))
    passage = substring("content", col("start") + 1, PASSAGE_WINDOWS + window_size - 1)
    return texts.withColumn("start", starts).withColumn("content", passage)


def _find_shared_anchor_pieces(
    passages: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Return the pieces whose anchor occurs more than once.

    Only the offsets of singleton anchors are joined back to their passages. This avoids a join on
    the anchor, so hot keys are collapsed by partial aggregation and cause no skew.
    """
    passage_key = [*_DOCUMENT_KEY, "start"]

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["content"])
            hashes, anchors = _compute_anchors(data, window_size, anchor_size)
            row, offset, _, anchor = _compute_piece_bounds(
                anchors, offsets, window_size
            )
            counts = 1 + np.isin(anchor, _find_recurring_anchors(hashes, anchors))
            columns = {"anchor": anchor, "offset": offset, "uses": counts}
            yield columns | {name: batch[name].take(row) for name in passage_key}

    schema = "anchor long, doc long, text_hash int, start int, offset int, uses int"
    singleton_offsets = (
        map_batches(passages, extract_anchors, schema)
        .groupBy("anchor")
        .agg(
            F.sum("uses").alias("uses"),
            *(F.min(name).alias(name) for name in [*passage_key, "offset"]),
        )
        .filter("uses = 1")
        .repartition(*passage_key)
        .groupBy(*passage_key)
        .agg(collect_list("offset").alias("lone"))
    )
    # Both sides grow with the corpus, so use a sort-merge join. Deduplicate before the shuffle.
    joined_df = passages.dropDuplicates(passage_key).join(
        checkpoint(singleton_offsets).hint("merge"), passage_key, "left"
    )
    return _split_into_pieces(joined_df, window_size, anchor_size, col("lone"))


def _split_into_pieces(
    passages: DataFrame, window_size: int, anchor_size: int, skip_offsets: Column
) -> DataFrame:
    """Split passages into pieces, excluding those at ``skip_offsets``, and materialize them."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["content"])
            keep_mask = np.ones(len(data), bool)
            skipped = batch["skipped"]
            keep_mask[
                offsets[skipped.value_parent_indices()] + skipped.flatten().to_numpy()
            ] = False
            bounds = _compute_piece_bounds(
                _compute_anchors(data, window_size, anchor_size)[1],
                offsets,
                window_size,
            )
            row, offset, size, anchor = np.array(bounds)[
                :, keep_mask[offsets[bounds[0]] + bounds[1]]
            ]
            buffer, piece_starts = data.tobytes(), (offsets[row] + offset).tolist()
            yield {name: batch[name].take(row) for name in _DOCUMENT_KEY} | {
                "start": batch["start"].to_numpy()[row] + offset,
                "anchor": anchor,
                "content": [
                    buffer[pos : pos + n] for pos, n in zip(piece_starts, size.tolist())
                ],
            }

    skip_offsets = skip_offsets.cast("array<int>").alias("skipped")
    pieces = map_batches(
        passages.select(*_DOCUMENT_KEY, "start", "content", skip_offsets),
        extract_pieces,
        "doc long, text_hash int, start int, anchor long, content binary",
    )
    return materialize(_with_digest(pieces))


def _with_digest(pieces: DataFrame) -> DataFrame:
    """Add a content hash that identifies a piece within its anchor once ``content`` is dropped."""
    return pieces.withColumn("digest", xxhash64("content"))


def _compute_anchors(
    data: np.ndarray, window_size: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of ``anchor_size`` bytes at each position and the minimum hash per window."""
    hashes = hash_byte_windows(data, anchor_size)
    return hashes, sliding_min(hashes, window_size - anchor_size + 1)


def _find_recurring_anchors(hashes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Return anchors selected twice in a row. A piece with one may contain an internal repeat."""
    if not len(anchors):
        return anchors
    padding = len(hashes) - len(anchors)
    max_covering_anchor = ~sliding_min(
        ~np.pad(anchors, padding, mode="edge"), padding + 1
    )
    minimizers = hashes[hashes == max_covering_anchor]
    return minimizers[1:][minimizers[1:] == minimizers[:-1]]


def _compute_piece_bounds(
    anchors: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each piece's row, offset, size and anchor. Every window is in exactly one piece."""
    change_points = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    boundaries = np.unique(
        np.concatenate(
            [change_points, offsets, np.maximum(offsets - window_size + 1, 0)]
        )
    )
    row = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    n_windows = np.diff(boundaries) * (
        boundaries[:-1] + window_size <= offsets[row + 1]
    )
    # The anchor never changes within periodic text, so split long runs to bound the piece size.
    run_idx, chunk_idx = expand_counts(-(-n_windows // window_size))
    start = boundaries[run_idx] + chunk_idx * window_size
    size = (
        np.minimum(n_windows[run_idx] - chunk_idx * window_size, window_size)
        + window_size
        - 1
    )
    return row[run_idx], start - offsets[row[run_idx]], size, anchors[start]


def _find_shard_repeats(
    shard: pa.RecordBatch, window_size: int, nested: bool
) -> Columns:
    """Return one row per occurrence of each maximal repeat in the shard's pieces."""
    suffix_array = EnhancedSuffixArray(*flatten_bytes(shard["content"]), window_size)
    piece = suffix_array.piece
    offset = suffix_array.offset
    groups = suffix_array.maximal_repeats(shard["copies"].to_numpy())
    length, bounds = groups[:, 0], groups[:, 1:]

    doc, text_hash, start = (
        field.to_numpy()[piece] for field in shard["first"].flatten()
    )
    start = start + offset.astype(np.int32)
    corpus_order = np.lexsort((start, text_hash, doc))
    earliest_rank = corpus_order[
        np.minimum.reduceat(np.append(corpus_order.argsort(), 0), bounds.ravel())[::2]
    ]

    if nested:
        group, member_idx = expand_counts(bounds[:, 1] - bounds[:, 0])
        rank = bounds[group, 0] + member_idx
    else:
        group, rank = _find_longest_matches(bounds, earliest_rank, len(piece))
        span_key = 2 * piece[rank] + (earliest_rank[group] == rank)
        outermost_idx = _find_outermost_spans(
            span_key, offset[rank], offset[rank] + length[group]
        )
        group, rank = group[outermost_idx], rank[outermost_idx]
    first_position = [field[earliest_rank[group]] for field in (doc, text_hash, start)]
    return {name: shard[name].take(piece[rank]) for name in ("digest", "anchor")} | {
        "offset": offset[rank],
        "length": length[group],
        "first": pa.StructArray.from_arrays(first_position, [*_DOCUMENT_KEY, "start"]),
    }


def _find_longest_matches(
    bounds: np.ndarray, earliest_rank: np.ndarray, n_suffixes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each suffix with its deepest group, and each group's earliest suffix with its parent.

    The pairs include every suffix's longest match with an earlier position and take linear space.
    Groups must be in post-order, as the scan emits them: each follows the groups nested in it.
    """
    deepest_group = np.full(n_suffixes, -1)
    parent_group = np.empty(len(bounds), np.int64)
    for group, (start, stop) in reversed(list(enumerate(bounds.tolist()))):
        parent_group[group] = deepest_group[start]
        deepest_group[start:stop] = group
    group = np.append(deepest_group, parent_group)
    rank = np.append(np.arange(n_suffixes), earliest_rank)
    return group[group >= 0], rank[group >= 0]


def _find_outermost_spans(
    span_key: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the indices of spans that are not contained in another span with the same key."""
    order = np.lexsort((-end, start, span_key))
    running_max_end = np.maximum.accumulate((span_key << 32 | end)[order])
    return order[np.diff(running_max_end, prepend=-1) > 0]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
    """Merge each text's overlapping or adjacent spans and remove them. Spans must be sorted."""
    data, offsets = flatten_bytes(texts)
    row = spans.value_parent_indices().to_numpy().astype(np.int64)
    start, end = (row << 32 | field.to_numpy() for field in spans.flatten().flatten())
    running_max_end = np.maximum.accumulate(end)
    is_new_span = start > np.append(-1, running_max_end)[:-1]
    row = row[is_new_span]
    start = start[is_new_span] - (row << 32)
    end = running_max_end[np.roll(is_new_span, -1)] - (row << 32)
    boundaries = np.column_stack([offsets[row] + start, offsets[row] + end]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed_bytes = np.bincount(row, end - start, len(texts)).astype(np.int64)
    merged_spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
    list_offsets = pa.array(
        prefix_sum(np.bincount(row, minlength=len(texts))), pa.int32()
    )
    return {
        "removed_spans": pa.ListArray.from_arrays(list_offsets, merged_spans),
        "kept_bytes": to_binary_array(
            data[keep_mask], np.diff(offsets) - n_removed_bytes
        ),
    }
