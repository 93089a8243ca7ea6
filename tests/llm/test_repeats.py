import re
from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gaugeworks.llm import repeats
from gaugeworks.llm.arrays import flatten_bytes
from gaugeworks.llm.jobs import suffix_array_dedup
from gaugeworks.llm.repeats import remove_duplicate_substrings, find_maximal_repeats
from gaugeworks.llm.suffix_array import EnhancedSuffixArray
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_records,
)


def brute_force_deduplicate(rows, min_length: int) -> dict:
    """Return each row's removed spans and kept bytes, using a set of all previously seen windows."""
    seen, result = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if data[i : i + min_length] in seen:
                mask[i : i + min_length] = b"x" * min_length
            seen.add(data[i : i + min_length])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", mask)
        ]
        result[doc_id, text] = spans, bytes(
            b for b, is_removed in zip(data, mask) if not is_removed
        )
    return result


def assert_matches_brute_force(spark, rows, min_length: int, **options) -> None:
    docs_df = make_documents_df(
        spark, rows, "doc", "content", "row", "spans", "kept_bytes"
    )
    result = collect_records(
        remove_duplicate_substrings(docs_df, min_length=min_length, **options)
    )
    expected = brute_force_deduplicate(rows, min_length)
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(rows)
    for row in result:
        assert (row["removed_spans"], row["kept_bytes"]) == expected[
            row["doc_id"], row["text"]
        ]
        assert (row["doc"], row["content"], row["row"]) == ("doc", "content", "row")


@pytest.mark.parametrize("seed", range(20))
def test_interval_scan_finds_exactly_the_maximal_repeats(seed):
    rng = Random(seed)
    pieces = [bytes(rng.choices(b"ab\0", k=rng.randint(3, 14))) for _ in range(6)]
    copy_counts = np.array([rng.choice([1, 1, 2]) for _ in pieces])
    occurrences_by_substring = defaultdict(list)
    for piece_index, piece in enumerate(pieces):
        for start in range(len(piece)):
            for end in range(start + 3, len(piece) + 1):
                for _ in range(copy_counts[piece_index]):
                    before = piece[:start][-1:] or object()
                    after = piece[end:][:1] or object()
                    occurrences_by_substring[piece[start:end]].append(
                        (piece_index, start, before, after)
                    )
    expected = {
        (len(substring), frozenset(occ[:2] for occ in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({occ[2] for occ in occurrences}) > 1
        and len({occ[3] for occ in occurrences}) > 1
    }
    suffix_array = EnhancedSuffixArray(*flatten_bytes(pa.array(pieces)), 3)
    assert expected == {
        (
            length,
            frozenset(
                zip(suffix_array.piece[first:stop], suffix_array.offset[first:stop])
            ),
        )
        for length, first, stop in suffix_array.maximal_repeats(copy_counts)
    }


def test_dedup_handles_edge_cases_overlaps_and_multi_passage_texts(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PASSAGE_WINDOWS", 1000)
    passage = make_prose(1, 60)
    letters = "".join(Random(0).choices("abcdefgh", k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        f"{make_prose(2, 400)} {passage} {make_prose(3, 3000)} {passage}",
        passage,
        "z" * 5000,
        "é한" * 300,
        "0123456789" * 11,
        letters,
        f"<{letters[:99]}> <{letters[100:]}>",
        letters[:60],
        letters[60:130],
    ]
    rows = [
        *enumerate(texts),
        (-1, make_prose(4, 50)),
        (-1, make_prose(4, 50)),
        (-1, "x"),
        (None, passage),
    ]
    assert_matches_brute_force(spark, rows, 100)


def test_resharding_skewed_anchors_does_not_change_result(spark):
    rng = Random(5)

    def random_text(size: int) -> str:
        return "".join(rng.choices("ab\0", k=size))

    rows = [
        (n, random_text(rng.randint(0, 30)) + "common line" + random_text(20))
        for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, 12, shard_pieces=4)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(remove_duplicate_substrings(make_documents_df(spark, []))) == []
    )


def test_repeat_group_lists_all_occurrences_of_full_passage(spark):
    frequent, rare = (
        make_prose(seed, 90).encode("ascii", "ignore").decode() for seed in (6, 7)
    )
    texts = [
        f"0{frequent}1",
        f"22{frequent}3{rare}4{frequent}5",
        frequent,
        f"666{rare}",
        None,
    ]
    groups = defaultdict(set)
    for row in collect_records(
        find_maximal_repeats(make_documents_df(spark, enumerate(texts)))
    ):
        occurrence = row["doc_id"], row["start"]
        groups[row["group_id"], row["length"], row["n_occurrences"]].add(occurrence)
    assert {key[1:]: occurrences for key, occurrences in groups.items()} == {
        (len(frequent), 4): {
            (0, 1),
            (1, 2),
            (1, 4 + len(frequent) + len(rare)),
            (2, 0),
        },
        (len(rare), 2): {(1, 3 + len(frequent)), (3, 3)},
    }


def test_job_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pydict()
    expected = brute_force_deduplicate(list(zip(docs["doc_id"], docs["text"])), 100)
    assert Counter(
        map(tuple, suffix_array_dedup(spark, str(data_dir)).collect())
    ) == Counter(
        (
            doc_id,
            size := len(text.encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in expected.items()
    )
