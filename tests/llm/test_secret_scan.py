"""Tests for secret scanning. All credentials are fake and generated from random characters."""

import re
import string
from random import Random

import pandas as pd
import pytest
from pyspark.sql.functions import expr, lit

from gaugeworks.llm.jobs import read_table
from gaugeworks.llm.secret_scan import redact_secrets, scan_secrets, train_forest
from gaugeworks.llm.starter_findings import generate_synthetic_findings
from tests.building import row_multiset, make_df
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_records,
)

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret int"
)

_rng = Random(0)
HEX_SECRET = "".join(_rng.choices("0123456789abcdef", k=40))
ALPHANUMERIC_SECRET = "".join(_rng.choices(string.ascii_letters + string.digits, k=36))


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_synthetic_findings(spark))


def test_forest_is_accurate_on_holdout_findings(spark, forest):
    holdout_df = generate_synthetic_findings(spark, rows=1000, seed=1).selectExpr(
        "int(is_secret) AS label",
        "concat(before, value, after) AS text",
        "path AS source",
    )
    redacted_df = redact_secrets(holdout_df, forest)
    detection_rates = dict(
        redacted_df.groupBy("label").agg(expr("avg(least(n_secrets, 1))")).collect()
    )
    assert detection_rates[1] > 0.95 and detection_rates[0] < 0.05


def test_redacts_secrets_and_preserves_similar_non_secrets(spark, forest):
    expected_redactions = {
        f'é token = "{HEX_SECRET}"!! x': 'é token = "[SECRET]"!! x',
        f"use ghp_{ALPHANUMERIC_SECRET} and api_key={ALPHANUMERIC_SECRET}": "use [SECRET] and api_key=[SECRET]",
        f"redis://app:{ALPHANUMERIC_SECRET[:14]}@cache.invalid/0": "redis://app:[SECRET]@cache.invalid/0",
    }
    non_secrets = [
        *EDGE_CASE_TEXTS,
        f"fixed in commit {HEX_SECRET} today",
        'api_key = "YOUR_API_KEY_HERE"',
        "call defaultSessionFactoryProvider2 or 4225039295678253",
        "THEN!! ENCHBERKEITVERUNGSCH!! OF",
    ]
    rows = [
        (None, text)
        for text in [*expected_redactions, *non_secrets, *expected_redactions]
    ]
    redacted_df = redact_secrets(
        make_documents_df(spark, rows, "source", "n_secrets", "d", "row"), forest
    )
    assert not re.search("Exchange|Python|Pandas|Arrow", get_physical_plan(redacted_df))
    for (_, text), row in zip(rows, collect_records(redacted_df), strict=True):
        expected = expected_redactions.get(text, text)
        assert (row["text"], row["n_secrets"]) == (
            expected,
            (expected or "").count("[SECRET]"),
        )
        assert (row["d"], row["row"]) == ("d", "row")


def redact_texts(spark, forest, texts) -> list[str]:
    docs_df = make_documents_df(spark, list(enumerate(texts)), "source")
    return [row["text"] for row in collect_records(redact_secrets(docs_df, forest))]


def test_fully_redacts_private_keys_across_formats(spark, forest):
    body = f"{ALPHANUMERIC_SECRET}+{HEX_SECRET[:27]}\n" * 3
    headers = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{HEX_SECRET[:32]}\n\n"

    def make_pem_block(label: str, content: str) -> str:
        return f"-----BEGIN {label}-----\n{content}-----END {label}-----"

    private_keys = [
        make_pem_block("PRIVATE KEY", body),
        make_pem_block("RSA PRIVATE KEY", headers + body),
        make_pem_block("RSA PRIVATE KEY", headers + body).replace("\n", " "),
        make_pem_block(
            "PGP PRIVATE KEY BLOCK", f"Comment: made up here\n\n{body}=AbC1\n"
        ),
        f"-----BEGIN OPENSSH PRIVATE KEY-----\n{body * 5000}".strip(),
    ]
    certificate = make_pem_block("CERTIFICATE", body)
    redacted = redact_texts(
        spark, forest, [*(f"see {key} and so on" for key in private_keys), certificate]
    )
    assert redacted == ["see [SECRET] and so on"] * len(private_keys) + [certificate]


def test_fully_redacts_passwords_across_assignment_styles(spark, forest):
    short_password = ALPHANUMERIC_SECRET[:12]
    symbol_password = f"{ALPHANUMERIC_SECRET[:9]}(&{ALPHANUMERIC_SECRET[9:14]}"
    assignments = [
        ("'password' => '{}',", short_password),
        ("password:\t{}", short_password),
        ("password:    {}", short_password),
        ("<password>{}</password>", short_password),
        ("DB_PASS={}", short_password),
        ('password = "{}"', symbol_password),
        ("Authorization: Basic {}", f"{ALPHANUMERIC_SECRET[:26]}=="),
        ('href="/page?access_token={}&page=2"', ALPHANUMERIC_SECRET),
        ("log in with {} first", f"hf_{ALPHANUMERIC_SECRET[:34]}"),
    ]
    non_secrets = [
        f"https://video.invalid/watch?v={ALPHANUMERIC_SECRET[:11]}",
        f"<code>{short_password}</code>",
        'password = "${DB_PASSWORD}"',
        'password = "<your-password>"',
        "fetch = hf_hub_download",
    ]
    texts = [template.format(value) for template, value in assignments]
    expected = [template.format("[SECRET]") for template, _ in assignments]
    assert redact_texts(spark, forest, texts + non_secrets) == expected + non_secrets


def test_findings_report_offsets_in_long_and_duplicate_texts(spark, forest):
    text = (
        f'😀 commit {HEX_SECRET} {make_prose(1, 40_000)} token = "{HEX_SECRET}"'
        + f" secret={ALPHANUMERIC_SECRET}" * 300
    )
    docs_df = make_documents_df(spark, [(None, text), (None, text), (2, None)])
    findings = collect_records(
        scan_secrets(docs_df.withColumn("source", lit(None)), forest)
    )
    assert len(findings) == 302 and sum(row["is_secret"] for row in findings) == 301
    assert all(text.startswith(row["value"], row["start"]) for row in findings)


def test_forest_learns_false_positive_paths_from_custom_labels(spark):
    rows = [
        (f"{n}{HEX_SECRET}", "token=", None, ("tests/a", "src/a")[n % 2], n % 2)
        for n in range(60)
    ]
    custom_forest = train_forest(
        make_df(spark, FINDINGS_SCHEMA, [*rows, *rows, (None,) * 5])
    )
    docs_df = make_df(
        spark, "doc_id int, source string", [(0, "tests/b.py"), (1, "src/b.py")]
    )
    findings_df = scan_secrets(
        docs_df.withColumn("text", lit(f"token={HEX_SECRET}")), custom_forest
    )
    assert row_multiset(findings_df, "doc_id", "is_secret") == {
        (0, False): 1,
        (1, True): 1,
    }


def test_handles_empty_documents_and_empty_training_data(spark, forest):
    assert (
        collect_records(scan_secrets(make_documents_df(spark, [], "source"), forest))
        == []
    )
    untrained_forest = train_forest(make_df(spark, FINDINGS_SCHEMA, []))
    assert (
        redact_secrets(
            make_documents_df(spark, [(1, HEX_SECRET)], "source"), untrained_forest
        )
        .first()
        .n_secrets
        == 1
    )


def test_flags_exactly_the_token_assignments_in_sample_data(spark, sample, forest):
    expected = {
        (doc.doc_id, match.start(1))
        for doc in pd.read_parquet(sample / "documents.parquet").itertuples()
        for match in re.finditer(r'(?i)token = "(\w{40})"', doc.text)
    }
    secrets_df = scan_secrets(
        read_table(spark, str(sample), "documents"), forest
    ).where("is_secret")
    assert expected and set(row_multiset(secrets_df, "doc_id", "start")) == expected
