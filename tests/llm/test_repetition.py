import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from gaugeworks.llm.jobs import repetition_rules
from gaugeworks.llm.repetition import RepetitionLimits, measure_repetition
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_records,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LIMITS = RepetitionLimits()


def brute_force_metrics(text: str | None) -> dict:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    word_chars = sum(map(len, words))
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    duplicate_lines = list((Counter(lines) - Counter(set(lines))).elements())

    def find_covered_positions(size: int, include_first: bool) -> set[int]:
        ngrams = list(zip(*(words[i:] for i in range(size))))
        counts = Counter(ngrams)
        first_index = {ngram: i for i, ngram in reversed([*enumerate(ngrams)])}
        repeat_starts = (i for i, ngram in enumerate(ngrams) if counts[ngram] > 1)
        starts = (
            i for i in repeat_starts if include_first or i > first_index[ngrams[i]]
        )
        return {i + offset for i in starts for offset in range(size)}

    n_repeat_words = len(find_covered_positions(8, include_first=True))
    line_coverage = sum(
        map(len, WORD_PATTERN.findall(" ".join(duplicate_lines)))
    ) / max(word_chars, 1)
    coverage = {
        size: sum(
            len(words[i]) for i in find_covered_positions(size, include_first=False)
        )
        / max(word_chars, 1)
        for size in LIMITS.ngram_coverage
    }
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    within_limits = all(
        coverage[size] <= limit for size, limit in LIMITS.ngram_coverage.items()
    )
    return {f"ngram_coverage_{size}": value for size, value in coverage.items()} | {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": n_repeat_words,
        "line_coverage": line_coverage,
        "base_failed": base_failed,
        "kept": not base_failed
        and within_limits
        and line_coverage <= LIMITS.line_coverage,
    }


def test_metrics_match_brute_force_for_edge_case_long_and_duplicate_rows(spark):
    rng = Random(0)
    fragments = ["a", "é", "#|", " ", " ", "\n", "\t", "x y z x y z x y "]
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(1, 80),
        make_prose(1, 80),
        make_prose(2, 8000) * 2,
        "w " * 9,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(200)]
    metrics_df = measure_repetition(
        make_documents_df(spark, [(None, t) for t in texts], "kept", "other")
    )
    assert "Exchange" not in get_physical_plan(metrics_df)
    for text, row in zip(texts, collect_records(metrics_df), strict=True):
        assert row == {
            "doc_id": None,
            "text": text,
            "other": "other",
        } | brute_force_metrics(text)


@pytest.mark.parametrize(("n_words", "failed"), [(60, False), (59, True)])
def test_repeat_word_ratio_threshold_is_inclusive(spark, n_words, failed):
    words = [f"w{n}" for n in range(n_words - 9)]
    [row] = collect_records(
        measure_repetition(make_documents_df(spark, [(1, " ".join(words + words[:9]))]))
    )
    assert (row["n_repeat_words"], row["base_failed"]) == (18, failed)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_preserves_row_count(spark, rows):
    assert len(
        collect_records(measure_repetition(make_documents_df(spark, rows)))
    ) == len(rows)


def test_job_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    result = {
        row.pop("doc_id"): row
        for row in collect_records(repetition_rules(spark, str(data_dir)))
    }
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    assert result == {doc["doc_id"]: brute_force_metrics(doc["text"]) for doc in docs}
