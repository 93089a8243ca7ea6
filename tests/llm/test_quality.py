import numpy as np
import pandas as pd
import pytest

from gaugeworks.llm.boosting import BoostingParams, fit_trees
from gaugeworks.llm.jobs import fit_quality_classifier, quality_classifier
from gaugeworks.llm.quality import drop_low_quality, score_quality, train_classifier
from tests.building import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_records,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_junk_text(seed: int) -> str:
    # Deliberately corrupt the prose to simulate a low-quality document.
    return "### ".join(make_prose(seed, 60).upper().split())


@pytest.fixture(scope="module")
def labelled(spark):
    return make_documents_df(
        spark,
        [
            (n, make_junk_text(n) if n % 4 == 0 else make_prose(n, 60))
            for n in range(120)
        ],
    )


@pytest.fixture(scope="module")
def model(spark, labelled):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (3, 1), (999, 0)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(120)] + edge_case_labels,
    )
    return train_classifier(labelled.union(labelled.limit(5)), labels_df, max_rows=100)


def test_trees_generalise_feature_interaction_to_unseen_rows():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) != (features[:, 2] > -0.5)).astype(float)
    trees = fit_trees(features[:2000], labels[:2000], BoostingParams(trees=30))
    assert ((trees.predict(features[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97


def test_vectorised_prediction_matches_per_tree_traversal():
    rows = np.random.default_rng(1).integers(0, 5, size=(200, 3)).astype(float)
    trees = fit_trees(
        rows,
        (rows.sum(axis=1) % 3 == 0).astype(float),
        BoostingParams(trees=5, depth=3),
    )

    def compute_margin(row):
        total = trees.base
        for features, thresholds, leaves in zip(
            trees.features, trees.thresholds, trees.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            total += leaves[node - len(features)]
        return total

    np.testing.assert_allclose(
        trees.predict(rows), [1 / (1 + np.exp(-compute_margin(r))) for r in rows]
    )


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        make_prose(500, 60),
        make_prose(500, 60),
        make_junk_text(501),
        make_prose(502, 500) * 300,
    ]
    scored = collect_records(
        score_quality(
            make_documents_df(spark, [(None, t) for t in texts], "score"), model
        )
    )
    assert all(
        0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in scored
    )
    assert scored[0]["score"] == scored[1]["score"]
    assert [row["predicted"] for row in scored[-4:-1]] == [1, 1, 0]


def test_drops_low_quality_rows_and_preserves_columns(spark, model):
    docs_df = make_documents_df(
        spark,
        [(1, make_prose(600, 60)), (2, make_junk_text(601))],
        "score",
        "predicted",
        "row",
    )
    assert (
        collect_records(drop_low_quality(docs_df, model))
        == collect_records(docs_df)[:1]
    )


def test_model_trained_without_labels_rejects_nothing(spark, labelled):
    empty_model = train_classifier(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert {
        row["score"] for row in collect_records(score_quality(labelled, empty_model))
    } == {0.5}
    assert (
        collect_records(score_quality(make_documents_df(spark, []), empty_model)) == []
    )


def test_held_out_labels_do_not_leak_into_training(spark, labelled):
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, int(n % 4 > 0)) for n in range(120)])
    flip_expr = "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    flipped_model = fit_quality_classifier(
        labelled, labels_df.selectExpr("doc_id", flip_expr)
    )
    np.testing.assert_array_equal(
        flipped_model.leaves, fit_quality_classifier(labelled, labels_df).leaves
    )


def test_job_is_accurate_on_held_out_documents(spark, sample):
    scores_pdf = quality_classifier(spark, str(sample)).toArrow().to_pandas()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(sample / "labels.parquet")
    )
    assert len(scores_pdf) == len(pd.read_parquet(sample / "documents.parquet"))
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.85
