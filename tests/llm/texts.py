"""Helpers for building small document DataFrames. All text is synthetic test data."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "an ble ch de é en er ing la ñ on ou re st th tion über wh 한".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "a\x00b\x00 \x00\x00",
    "non breaking　spaces stay ÉTÉ 😀😀 é",
    "same line\nsame line\n\n \n \nsame line\r\nsame line",
]


def make_prose(seed: int, n_words: int) -> str:
    """Generate sentences of random pseudo-words, with a line break about every 12 words."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 10 + [", ", ".\n"]) for word in words
    ).rstrip()


def make_documents_df(spark: SparkSession, rows, *extra_columns: str) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows. Each extra column is filled with its name."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {name: lit(name) for name in extra_columns}
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()
