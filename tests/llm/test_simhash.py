import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64

from gaugeworks.llm.jobs import simhash_near_dedup
from gaugeworks.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
    with_fingerprints,
)
from tests.building import row_multiset, make_df
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_records,
)

ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_counts = Counter(
        xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = [
        sum(n for h, n in hash_counts.items() if h >> bit & 1) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def brute_force_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def find_close_pairs(fingerprints, max_distance: int):
    return (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "a tie of votes", make_prose(1, 100) * 800]
    rows = collect_records(
        with_fingerprints(make_documents_df(spark, enumerate(texts), "fingerprint"))
    )
    assert [row["fingerprint"] & ALL_BITS for row in rows] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("distance", "block_size"), [(3, 1024), (3, 8), (6, 30), (1, 8), (0, 8)]
)
def test_spanning_edges_yield_same_components_as_all_close_pairs(
    spark, distance, block_size
):
    rng, values = Random(distance), set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(6):
            flipped_bits = rng.sample(range(64), distance + rng.randint(0, 1))
            values.add(value := value ^ sum(1 << bit for bit in flipped_bits))
    values |= {ALL_BITS ^ rng.getrandbits(16) << 20 for _ in range(150)}
    signed_df = make_df(
        spark, "fingerprint bigint", [(v - (v >> 63 << 64),) for v in values]
    )
    edge_rows = find_spanning_edges(signed_df, distance, block_size).collect()
    edges = [(a & ALL_BITS, b & ALL_BITS) for a, b in edge_rows]
    assert brute_force_components(values, edges) == brute_force_components(
        values, find_close_pairs(values, distance)
    )


def test_groups_edge_case_rows_and_keeps_one_row_per_group(spark):
    text = make_prose(1, 3000)
    other_text = make_prose(2, 50)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (3, other_text),
    ]
    rows += [(9, None), (8, " "), (None, "all alone here")]
    docs_df = make_documents_df(spark, rows, "_key", "_place", "root", "fingerprint")
    groups = row_multiset(find_near_duplicate_groups(docs_df), "doc_id", "component_id")
    assert groups == {
        (5, 3): 1,
        (3, 3): 3,
        (None, 3): 1,
        (9, 8): 1,
        (8, 8): 1,
        (None, None): 1,
    }
    extra_values = ("_key", "_place", "root", "fingerprint")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert (
        len(
            re.findall(
                r"\) Exchange\nInput .*\btext#", get_physical_plan(deduplicated_df)
            )
        )
        == 1
    )
    assert row_multiset(deduplicated_df) == Counter(
        rows[n] + extra_values for n in (1, 4, 6, 7)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_records(find_near_duplicate_groups(make_documents_df(spark, []))) == []
    )


def test_job_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    docs = pq.read_table(data_dir / "documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: fingerprint(doc["text"]) for doc in docs}
    components = brute_force_components(
        fingerprints.values(), find_close_pairs(fingerprints.values(), 3)
    )
    assert row_multiset(simhash_near_dedup(spark, str(data_dir))) == Counter(
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    )
