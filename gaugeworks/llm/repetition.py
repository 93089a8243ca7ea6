"""Quality filters based on duplicate lines and n-grams within a document."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.llm.batches import Columns, with_batch_columns
from gaugeworks.llm.columns import to_utf8_bytes
from gaugeworks.llm.words import TextBatch, safe_divide

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds that a text must meet to pass the repetition filter.

    The coverage thresholds are from Rae et al., "Scaling Language Models" (2021), table A1.
    """

    min_words: int = 20
    window_words: int = 8
    repeat_word_percent: int = 30
    line_coverage: float = 0.20
    ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


def measure_repetition(
    docs: DataFrame,
    limits: RepetitionLimits = RepetitionLimits(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add repetition metrics and filter flags, computed on the full text without a shuffle.

    ``n_words``, ``word_chars``, ``n_symbols``
        Number of words, of code points in those words, and of characters in ``SYMBOLS``.
    ``n_dup_lines``
        Number of lines that contain a word and duplicate an earlier line.
    ``n_repeat_words``
        Number of words covered by any occurrence of a repeated n-gram of ``window_words`` words.
    ``line_coverage``, ``ngram_coverage_<n>``
        Fraction of word characters in lines or n-grams that duplicate an earlier one.
    ``base_failed``, ``kept``
        Whether the text has too few words or too many repeated words, and whether it passes all
        thresholds.

    Null or empty texts get zero for every metric and fail the filter. Thresholds are inclusive.
    Rows are evaluated independently, so duplicates are preserved. N-grams are compared by 64-bit
    rolling hashes; words and lines are compared exactly.
    """
    count_cols = "n_words word_chars n_symbols n_dup_lines n_repeat_words".split()
    coverage_cols = [
        "line_coverage",
        *(f"ngram_coverage_{size}" for size in limits.ngram_coverage),
    ]
    fields = [f"{name} long" for name in count_cols] + [
        "base_failed boolean",
        "kept boolean",
    ]
    fields += [f"{name} double" for name in coverage_cols]
    return with_batch_columns(
        docs,
        partial(_compute_repetition_metrics, limits),
        ", ".join(fields),
        to_utf8_bytes(text),
    )


def _compute_repetition_metrics(limits: RepetitionLimits, texts: pa.Array) -> Columns:
    batch = TextBatch(texts)
    word_chars = batch.sum_over_words(batch.word_chars)
    line_text_idx, line_chars, is_duplicate = batch.lines()
    metrics = {
        "n_words": batch.n_words,
        "word_chars": word_chars,
        "n_symbols": batch.byte_counts()[:, list(SYMBOLS)].sum(axis=1),
        "n_dup_lines": batch.sum_by_text(line_text_idx[is_duplicate]),
        "line_coverage": safe_divide(
            batch.sum_by_text(line_text_idx, line_chars * is_duplicate), word_chars
        ),
    }
    within_limits = metrics["line_coverage"] <= limits.line_coverage
    for size, all_starts, duplicate_starts in batch.repeated_ngrams(
        {limits.window_words, *limits.ngram_coverage}
    ):
        if size == limits.window_words:
            metrics["n_repeat_words"] = batch.covered(
                all_starts, size, np.ones_like(batch.word_chars)
            )
        if size in limits.ngram_coverage:
            coverage = safe_divide(
                batch.covered(duplicate_starts, size, batch.word_chars), word_chars
            )
            metrics[f"ngram_coverage_{size}"] = coverage
            within_limits &= coverage <= limits.ngram_coverage[size]
    is_repetitive = (
        100 * metrics["n_repeat_words"] > limits.repeat_word_percent * batch.n_words
    )
    base_failed = (batch.n_words < limits.min_words) | is_repetitive
    return metrics | {"base_failed": base_failed, "kept": within_limits & ~base_failed}
