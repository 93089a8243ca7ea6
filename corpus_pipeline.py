"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage consumes the output of the previous one, and all but the last preserve the input
columns. Every stage accepts an empty table. Handling of null, empty, very long and duplicate
rows is documented on the operator that each stage calls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from gaugeworks.llm.bpe import Vocabulary
from gaugeworks.llm.decontamination import drop_contaminated
from gaugeworks.llm.jobs import fit_quality_classifier, read_table, compute_round_trip
from gaugeworks.llm.quality import drop_low_quality
from gaugeworks.llm.secret_scan import redact_secrets, train_forest
from gaugeworks.llm.simhash import drop_near_duplicates
from gaugeworks.llm.starter_findings import generate_synthetic_findings
from gaugeworks.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep them all."""
    return drop_low_quality(
        docs, fit_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group. Null and empty texts form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for affected rows. Other rows are unchanged."""
    nested_docs = docs.select(struct("*").alias("row"), "text", "source")
    redacted = redact_secrets(
        nested_docs, train_forest(generate_synthetic_findings(spark))
    )
    n_chars = when(col("n_secrets") > 0, length("text")).otherwise(col("row.n_chars"))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document and decode it for a round-trip digest. Null text yields no tokens."""
    return compute_round_trip(docs, Vocabulary.load())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("byte_bpe_round_trip", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
