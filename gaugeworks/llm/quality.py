"""A document quality classifier using gradient-boosted trees on text-only features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

from gaugeworks.llm.batches import Columns, with_batch_columns
from gaugeworks.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from gaugeworks.llm.columns import to_utf8_bytes
from gaugeworks.llm.words import TextBatch, safe_divide

_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "mark_share": _PUNCTUATION.encode(),
    "symbol_share": string.punctuation.encode().translate(None, _PUNCTUATION.encode()),
    "space_share": string.whitespace.encode(),
    "non_ascii_share": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    "n_words",
    "word_length",
    "word_length_spread",
    "line_length",
    *_BYTE_CLASSES,
    "byte_entropy",
    "symbol_ending_share",
    "repeated_line_share",
    # Shorter n-grams repeat in any long text and would bias the model against long documents.
    "repeated_4gram_share",
    "repeated_8gram_share",
)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> BoostedTrees:
    """Train a binary classifier on up to ``max_rows`` labelled documents, sampled by id hash.

    Features (``FEATURE_NAMES``) are computed on the executors, so the texts are never collected
    to the driver. Labels that are null, not 0 or 1, or have no matching document are ignored.
    Multiple labels for one id are averaged, and documents are deduplicated by id. If the training
    set is empty, the model scores every text 0.5.
    """
    texts = docs.select(col(doc_id).alias("id"), to_utf8_bytes(text).alias("text"))
    sampled_labels = (
        labels.select(col(doc_id).alias("id"), col(label).cast("double").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "left_semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_rows)
    )
    schema = ", ".join(f"{name} double" for name in FEATURE_NAMES)
    features_df = with_batch_columns(
        texts.join(broadcast(sampled_labels), "id"),
        _compute_features,
        schema,
        texts.text,
    )
    examples = features_df.groupBy("id").agg(
        F.min(struct("label", *FEATURE_NAMES)).alias("example")
    )
    table = examples.select("id", "example.*").toArrow().sort_by("id")
    return fit_trees(_to_feature_matrix(table), table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: BoostedTrees, *, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if score >= 0.5.

    Texts are not truncated, and null is treated as an empty string. Rows are scored independently,
    so duplicates are preserved and no shuffle is needed.
    """

    def score_batch(texts: pa.Array) -> Columns:
        score = model.predict(_to_feature_matrix(_compute_features(texts)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return with_batch_columns(
        docs, score_batch, "score double, predicted int", to_utf8_bytes(text)
    )


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, *, text: str = "text"
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts as high quality, preserving the schema."""
    packed_df = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return score_quality(packed_df, model).filter("predicted = 1").select("row.*")


def _compute_features(texts: pa.Array) -> Columns:
    batch = TextBatch(texts)
    n_words = batch.n_words
    word_chars = batch.sum_over_words(batch.word_chars)
    word_length = safe_divide(word_chars, n_words)
    byte_freqs = safe_divide(batch.byte_counts(), np.diff(batch.offsets)[:, None])
    ends_in_symbol = np.isin(
        batch.data[batch.word_ends - 1], list(_BYTE_CLASSES["symbol_share"])
    )
    line_text_idx, line_chars, is_duplicate = batch.lines()
    repeated_line_chars = batch.sum_by_text(line_text_idx, line_chars * is_duplicate)
    features = {
        "n_words": n_words.astype(float),
        "word_length": word_length,
        "word_length_spread": safe_divide(
            batch.sum_over_words(batch.word_chars**2), n_words
        )
        - word_length**2,
        "line_length": safe_divide(n_words, batch.sum_by_text(line_text_idx)),
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(
            axis=1
        ),
        "symbol_ending_share": safe_divide(
            batch.sum_over_words(ends_in_symbol), n_words
        ),
        "repeated_line_share": safe_divide(repeated_line_chars, word_chars),
    }
    for name, class_bytes in _BYTE_CLASSES.items():
        features[name] = byte_freqs[:, list(class_bytes)].sum(axis=1)
    for size, _, duplicate_starts in batch.repeated_ngrams((4, 8)):
        n_duplicates = batch.sum_by_text(batch.word_text[duplicate_starts])
        features[f"repeated_{size}gram_share"] = safe_divide(n_duplicates, n_words)
    return features


def _to_feature_matrix(features: Columns | pa.Table) -> np.ndarray:
    return np.column_stack([np.asarray(features[name]) for name in FEATURE_NAMES])
