import re
from collections import Counter
from math import ceil, log
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import col, explode

from gaugeworks.llm.decontamination import (
    MatchConfig,
    block_keys,
    drop_contaminated,
    find_contamination,
    build_hamming_index,
)
from gaugeworks.llm.jobs import benchmark_decontamination
from tests.building import row_multiset, make_df
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_records,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None) -> list[tuple]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_similarities(docs, items, threshold: float) -> dict:
    """Return the best weighted Jaccard similarity over all windows for each pair meeting ``threshold``."""
    bags = {
        item_id: Counter(shingles(text)) for item_id, text in items if shingles(text)
    }
    item_freq = Counter(shingle for item in bags.values() for shingle in item)

    def idf_weight(bag: Counter) -> int:
        return sum(
            n * ceil(1000 * log(1 + len(bags) / max(item_freq[s], 1)))
            for s, n in bag.items()
        )

    best_scores = {}
    for doc_id, text in docs:
        for item_id, item in bags.items():
            padded = shingles(text) + [None] * item.total()
            for start in range(len(padded) - item.total()):
                window = Counter(padded[start : start + item.total()])
                if len(window.keys() & item) and (
                    similarity := idf_weight(window & item) / idf_weight(window | item)
                ) >= max(threshold, best_scores.get((doc_id, item_id), 0)):
                    best_scores[doc_id, item_id] = similarity
    return best_scores


def test_hamming_index_finds_every_fingerprint_within_radius(spark):
    rng = Random(0)

    def to_int64(bits: int) -> int:
        return bits - (bits >> 63 << 64)

    items = [rng.getrandbits(64) for _ in range(10)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), 14)) for _ in range(2000)
    ]
    probes = [
        (n, to_int64(item), to_int64(item ^ flip_masks[n]))
        for n, item in enumerate(items * 200)
    ]
    index_df = build_hamming_index(
        make_df(spark, "item bigint", [(to_int64(i),) for i in items]), "item", 14, 5
    )
    probes_df = make_df(spark, "n int, item bigint, probe bigint", probes).withColumn(
        "block_key", explode(block_keys(col("probe"), 5))
    )
    assert probes_df.join(index_df, ["item", "block_key"]).select(
        "n"
    ).distinct().count() == len(probes)


def test_near_duplicate_similarity_matches_brute_force(spark):
    rng = Random(1)
    prefix = "which of the following statements is true "
    items = [(n, prefix * (n % 2) + make_prose(n, 20 + 9 * n)) for n in range(5)]
    items += [
        (5, "la di da " * 8),
        items[0],
        (None, make_prose(9, 12)),
        (7, None),
        (8, "too short"),
    ]
    docs = [
        (100 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prefix * 5, "la di da " * 150])
    ]
    for n in range(30):
        words = items[n % 8][1].split()
        for _ in range(n % 3):
            words[rng.randrange(len(words))] = rng.choice(["", "other", "two more"])
        docs.append(
            (
                n,
                f"{make_prose(50 + n, n % 4 * 9)} {' '.join(words).upper()} {make_prose(90, n % 5)}",
            )
        )
    docs += [docs[-3], (None, items[1][1])]
    config = MatchConfig(threshold=0.6, radius=23, blocks=8)
    docs_df = make_documents_df(spark, docs, "shingle", "key", "item_id")
    matches = collect_records(
        find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, items), config)
    )
    expected = brute_force_similarities(docs, items, 0.6)
    assert len(matches) == len(expected) > 15
    assert {
        (r["doc_id"], r["item_id"]): r["similarity"] for r in matches
    } == pytest.approx(expected)


def make_near_threshold_copies(n_items: int) -> tuple[list, list]:
    """Return (docs, items). Copies drop an end word of a 15-word item or replace an inner one of 49."""
    docs, items = [], []
    for n in range(n_items):
        words = make_prose(n, 49 if n % 10 == 0 else 15).split()
        variants = [words[1:], words[:-1]]
        if n % 10 == 0:
            variants = [[*words[:i], "other", *words[i + 1 :]] for i in range(4, 45, 2)]
        items.append((n, " ".join(words)))
        docs += [f"Quiz time: {' '.join(variant)} The end." for variant in variants]
    return list(enumerate(docs)), items


def test_default_config_finds_near_duplicates_outside_radius(spark):
    docs, items = make_near_threshold_copies(100)
    matches = collect_records(
        find_contamination(
            make_documents_df(spark, docs), make_df(spark, ITEMS_SCHEMA, items)
        )
    )
    expected = brute_force_similarities(docs, items, MatchConfig().threshold)
    assert {
        (r["doc_id"], r["item_id"]): r["similarity"] for r in matches
    } == pytest.approx(expected)
    assert any(row["distance"] > MatchConfig().radius for row in matches)


def test_matches_are_independent_of_radius(spark):
    docs, items = make_near_threshold_copies(20)
    items += [(50, f"{items[0][1]} and so on"), (None, "la di da " * 8 + "and so on")]
    input_dfs = make_documents_df(spark, [*docs, (None, "la di da " * 150)]), make_df(
        spark, ITEMS_SCHEMA, items
    )
    zero_radius_df = find_contamination(*input_dfs, MatchConfig(radius=0))
    assert row_multiset(zero_radius_df) == row_multiset(find_contamination(*input_dfs))


def test_locates_long_item_within_long_document(spark):
    item = make_prose(1, 4000)
    docs_df = make_documents_df(
        spark, [(1, f"{make_prose(2, 31_000)} {item} {make_prose(3, 50)}")]
    )
    matches_df = find_contamination(docs_df, make_df(spark, ITEMS_SCHEMA, [(7, item)]))
    assert row_multiset(matches_df) == {(1, 7, 31_000, 4000, 0, 1.0): 1}


def test_drops_contaminated_rows_and_preserves_columns(spark):
    item = make_prose(1, 30)
    rows = [
        (1, "clean"),
        (1, "clean"),
        (None, None),
        (1, item),
        (None, f"Quiz: {item}!"),
    ]
    docs_df = make_documents_df(spark, rows, "_key", "doc")
    assert row_multiset(
        drop_contaminated(docs_df, make_df(spark, ITEMS_SCHEMA, [(7, item)]))
    ) == row_multiset(docs_df.limit(3))


def test_empty_input(spark):
    assert (
        collect_records(
            find_contamination(
                make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, [])
            )
        )
        == []
    )


def test_job_finds_verbatim_items_without_python_udfs(spark, sample):
    docs_pdf = pd.read_parquet(sample / "documents.parquet")
    items_pdf = pd.read_parquet(sample / "benchmark.parquet")
    verbatim_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs_pdf.assign(text=docs_pdf.text.str.upper()).itertuples()
        for item in items_pdf.itertuples()
        if item.text.upper() in doc.text
    }
    matches_df = benchmark_decontamination(spark, str(sample))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(matches_df)
    )
    matched_pairs = set(row_multiset(matches_df, "doc_id", "item_id"))
    assert verbatim_pairs <= matched_pairs and len(matched_pairs) <= 1.1 * len(
        verbatim_pairs
    )
