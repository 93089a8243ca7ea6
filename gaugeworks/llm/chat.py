"""Format conversations with typed content parts as training text."""

from collections.abc import Collection, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct

from gaugeworks.llm.arrays import prefix_sum
from gaugeworks.llm.batches import BATCH_BYTES, Columns, iter_rows, map_batches
from gaugeworks.llm.bpe import Vocabulary
from gaugeworks.llm.chat_template import TurnRenderer, MediaTokenCosts
from gaugeworks.llm.transducers import TextEncoder

# Supported content part fields. `type` is one of text, image, audio or document.
PART_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"

_SEGMENT_SCHEMA = """
    block long, segment int, n_turns int, text string, n_tokens long,
    loss_spans array<struct<start: int, end: int>>,
    attachments array<struct<type: string, uri: string, start: int, n_tokens: long>>"""
_MAX_TURN_INDEX = (1 << 63) - 1


def to_text_parts(text: str = "text") -> Column:
    """Wrap a text column in the ``parts`` array of a text-only turn."""
    return array(
        struct(lit("text").alias("type"), col(text).cast("string").alias("text"))
    )


def format_chats(
    turns: DataFrame,
    vocabulary: Vocabulary,
    *,
    costs: MediaTokenCosts = MediaTokenCosts(),
    trained_roles: Collection[str] = ("assistant",),
    block_turns: int = 1024,
    segment_chars: int = 1 << 20,
) -> DataFrame:
    """Render ``turns (conv_id, turn, role, parts)`` in turn order; other columns are ignored.

    Each output row has the formatted ``text``, ``n_turns``, ``loss_spans`` covering the text of
    the trained roles, ``attachments`` in placeholder order, and ``n_tokens`` with placeholders
    expanded. Offsets are measured in code points within the row's text.

    A conversation usually produces one row. Long conversations are partitioned into blocks of
    ``block_turns`` turn numbers, and each block starts a new segment after ``segment_chars``.
    Sort by ``block`` and ``segment`` to reassemble a conversation; turns are never split.

    A null role, text or parts list is treated as empty, and null parts are skipped. An attachment
    without a valid size counts as one token. Null turn numbers sort last, ties are broken by role
    and then parts, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation.
    """
    shared_encoder = vocabulary.shared_encoder(turns.sparkSession)

    def iter_segments(rows: Iterable[tuple]) -> Iterator[tuple[tuple, TurnRenderer]]:
        for key, block_rows in groupby(rows, lambda row: row[:2]):
            segment_index, renderer = 0, TurnRenderer(costs)
            for _, _, role, parts in block_rows:
                if renderer.n_chars >= segment_chars:
                    yield (*key, segment_index), renderer
                    segment_index = segment_index + 1
                    renderer = TurnRenderer(costs)
                renderer.add_turn(role or "", parts or [], role in trained_roles)
            yield (*key, segment_index), renderer

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, n_chars = [], 0
        for key, renderer in iter_segments(iter_rows(batches)):
            buffer.append((key, renderer))
            if (n_chars := n_chars + renderer.n_chars) >= BATCH_BYTES:
                yield _build_segment_batch(buffer, shared_encoder())
                buffer, n_chars = [], 0
        if buffer:
            yield _build_segment_batch(buffer, shared_encoder())

    turn_index = coalesce(col("turn").cast("long"), lit(_MAX_TURN_INDEX))
    sorted_turns = (
        turns.select("conv_id", turn_index.alias("turn"), "role", "parts")
        .withColumn("block", expr(f"turn div {block_turns}"))
        .repartition("conv_id", "block")
        .sortWithinPartitions("conv_id", "turn", "role", "parts")
        .select("conv_id", "block", "role", "parts")
    )
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return map_batches(
        sorted_turns, render_partition, f"conv_id {id_type}, {_SEGMENT_SCHEMA}"
    )


def _build_segment_batch(
    segments: list[tuple[tuple, TurnRenderer]], encoder: TextEncoder
) -> Columns:
    keys, renderers = zip(*segments)
    token_ids = encoder.encode(
        text for renderer in renderers for text in renderer.texts
    )
    token_offsets = token_ids.offsets.to_numpy()[
        prefix_sum([len(renderer.texts) for renderer in renderers])
    ]
    return dict(zip(("conv_id", "block", "segment"), zip(*keys))) | {
        "n_turns": [renderer.n_turns for renderer in renderers],
        "text": ["".join(renderer.written) for renderer in renderers],
        "n_tokens": np.diff(token_offsets)
        + [renderer.fixed_tokens for renderer in renderers],
        "loss_spans": [renderer.loss_spans for renderer in renderers],
        "attachments": [renderer.attachments for renderer in renderers],
    }
