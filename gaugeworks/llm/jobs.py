"""Jobs that run the text operators on an input directory with production settings.

The directory contains ``documents (doc_id, text, source, ...)``, ``labels (doc_id, quality)``,
``benchmark (item_id, text)`` and ``pages (page_id, url, html)``, each as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    expr,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from gaugeworks.llm.boosting import BoostedTrees
from gaugeworks.llm.bpe import Vocabulary, encode_and_decode
from gaugeworks.llm.decontamination import find_contamination
from gaugeworks.llm.extraction import extract_text
from gaugeworks.llm.quality import score_quality, train_classifier
from gaugeworks.llm.repeats import remove_duplicate_substrings
from gaugeworks.llm.repetition import measure_repetition
from gaugeworks.llm.secret_scan import scan_secrets, train_forest
from gaugeworks.llm.simhash import find_near_duplicate_groups
from gaugeworks.llm.starter_findings import generate_synthetic_findings


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return compute_round_trip(docs, Vocabulary.load(rank_file)).drop("token_ids")


def compute_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each document's token ids, token count and checksums for verifying a stored copy."""
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return encode_and_decode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "token_ids",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with boosted trees trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_classifier(docs, read_table(spark, data_dir, "labels"))
    scored = score_quality(docs, model)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def fit_quality_classifier(docs: DataFrame, labels: DataFrame) -> BoostedTrees:
    """Train the quality classifier, holding out a third of the labels for evaluation."""
    return train_classifier(docs, labels.filter(~_is_held_out()))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings and report removal stats per document."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = expr(
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the benchmark items found in each document, with match position and similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark)


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return measure_repetition(docs).drop("text")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a wrapper for each host and use it to extract the article text of every page."""
    extracted = extract_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List candidate secrets with their offset and prediction, exposing only a hash of the value."""
    forest = train_forest(generate_synthetic_findings(spark))
    findings = scan_secrets(read_table(spark, data_dir, "documents"), forest)
    return findings.select(
        "doc_id",
        "start",
        length("value").alias("length"),
        sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
