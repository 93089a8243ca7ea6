from hashlib import sha256

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from gaugeworks.runtime import materialize
from tests.building import make_arrow_table
from tests.llm.texts import make_prose, collect_records

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, score string, row string"
# Synthetic credential, used only for testing.
FAKE_TOKEN = sha256(b"made up").hexdigest()[:40]


def write_tables(data_dir, documents, labels, benchmark) -> str:
    for name, schema, rows in (
        ("documents", DOCUMENTS_SCHEMA, documents),
        ("labels", "doc_id bigint, quality int", labels),
        ("benchmark", "item_id bigint, text string", benchmark),
    ):
        pq.write_table(make_arrow_table(schema, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path, expected_ids):
    item = make_prose(999, 30)
    # Odd-numbered documents are deliberately corrupted.
    texts = {
        n: "$$$ ".join(make_prose(n, 80).split()) if n % 2 else make_prose(n, 80)
        for n in range(40)
    }
    texts |= {
        50: texts[0],
        51: f"{make_prose(51, 40)} {item} {make_prose(52, 40)}",
        52: f'{make_prose(53, 150)} token = "{FAKE_TOKEN}" {make_prose(54, 150)}',
        53: make_prose(55, 20_000),
        54: None,
        55: "",
        None: make_prose(56, 80),
    }
    rows = [
        (doc_id, text, None, None, "mine", "mine") for doc_id, text in texts.items()
    ]
    labels = [(n, 1 - n % 2) for n in range(40)] + [(n, 1) for n in (52, 53, 54, 55)]
    data_dir = write_tables(tmp_path, [*rows, rows[2]], labels, [(1, item)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for _, stage in STAGES:
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            collect_records(docs_df := materialize(stage(spark, docs_df, data_dir)))
        )
    filtered, deduped, decontaminated, redacted, encoded = (
        {r["doc_id"]: r for r in rows} for rows in stage_outputs
    )

    assert texts.keys() - filtered.keys() - {54, 55} == set(range(1, 40, 2))
    assert filtered.keys() - deduped.keys() - {55} == {50} and len(
        stage_outputs[1]
    ) == len(deduped)
    assert deduped.keys() - decontaminated.keys() == {51}
    redacted_text = texts[52].replace(FAKE_TOKEN, "[SECRET]")
    assert redacted == decontaminated | {
        52: decontaminated[52] | {"text": redacted_text, "n_chars": len(redacted_text)}
    }
    assert {doc_id: row["token_ids"] for doc_id, row in encoded.items()} == {
        doc_id: expected_ids(row["text"] or "") for doc_id, row in redacted.items()
    }


def test_empty_input(spark, tmp_path):
    assert collect_records(run(spark, write_tables(tmp_path, [], [], []))) == []
