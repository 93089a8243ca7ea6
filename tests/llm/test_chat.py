"""Tests for chat formatting. All chat turns are synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm.chat import PART_SCHEMA, format_chats, to_text_parts
from gaugeworks.llm.chat_template import TurnRenderer, escape, parse_turns, unescape
from tests.building import make_df
from tests.llm.texts import make_prose, collect_records

CONTROL_TOKENS = [
    "<|end|>",
    "<|turn|>",
    "<|image|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
]
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_TOKENS, *"<[|\\/s>\n é", "INST]"])
).map("".join)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, block string, segment string"


def collect_formatted(spark, vocabulary, rows, **options) -> list[dict]:
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumn("parts", to_text_parts())
    result_df = format_chats(turns_df.repartition(3), vocabulary, **options)
    return collect_records(result_df.orderBy("conv_id", "block", "segment"))


@settings(deadline=None)
@given(ADVERSARIAL_TEXT)
def test_escaping_is_reversible_and_leaves_no_control_tokens(text):
    assert unescape(escape(text)) == text
    assert not any(token in escape(text) for token in CONTROL_TOKENS)


@settings(deadline=None)
@given(ADVERSARIAL_TEXT, st.lists(ADVERSARIAL_TEXT | st.none()))
def test_adversarial_parts_cannot_inject_a_turn(role, texts):
    renderer = TurnRenderer()
    renderer.add_turn(
        role, [{"type": "image"} if t is None else {"text": t} for t in texts], True
    )
    rendered = "".join(renderer.written)
    content = "".join(filter(None, texts))
    assert list(parse_turns(rendered)) == [(role, content)]
    assert (
        "".join(unescape(rendered[start:end]) for start, end in renderer.loss_spans)
        == content
    )
    assert rendered.count("<|image|>") == len(renderer.attachments) == texts.count(None)


def test_attachments_become_ordered_placeholders(spark, vocabulary, expected_ids):
    user_parts = [
        {"type": "text", "text": "Compare "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 29},
        None,
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "document", "uri": "c.pdf", "pages": 2},
    ]
    assistant_parts = [
        {"text": "Like "},
        {"type": "video", "uri": "d.mp4"},
        {"text": " this."},
    ]
    rows = [
        ("c", 1, "assistant", assistant_parts),
        ("c", 0, "user", user_parts),
        ("c", 2, "user", None),
    ]
    schema = (
        f"conv_id string, turn int, role string, parts array<struct<{PART_SCHEMA}>>"
    )
    [chat] = collect_records(
        format_chats(spark.createDataFrame(rows, schema), vocabulary)
    )
    text = chat["text"]
    assert text == (
        "<|turn|>user<|says|>Compare <|image|><|audio|><|document|><|end|>\n"
        "<|turn|>assistant<|says|>Like <|document|> this.<|end|>\n"
        "<|turn|>user<|says|><|end|>\n"
    )
    assert [text[span["start"] : span["end"]] for span in chat["loss_spans"]] == [
        "Like ",
        " this.",
    ]
    token_counts = [(a["uri"], a["n_tokens"]) for a in chat["attachments"]]
    assert token_counts == [("a.png", 4), ("b.wav", 38), ("c.pdf", 512), ("d.mp4", 1)]
    assert all(
        text.startswith(f"<|{a['type']}|>", a["start"]) for a in chat["attachments"]
    )
    words = ["user", "Compare ", "assistant", "Like ", " this.", "user"]
    assert chat["n_tokens"] == 555 + 3 * 3 + sum(
        len(expected_ids(word)) for word in words
    )


def test_handles_nulls_ties_and_duplicate_rows(spark, vocabulary):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, "assistant", None),
        (1, -1, None, "first"),
        (None, 0, "user", "stray"),
    ]
    null_id_row, *segments = collect_formatted(spark, vocabulary, rows)
    assert (null_id_row["conv_id"], null_id_row["n_turns"]) == (None, 1)
    assert [turn for row in segments for turn in parse_turns(row["text"])] == [
        ("", "first"),
        ("assistant", ""),
        *(("user", text) for text in ("a", "a", "b", "last")),
    ]


def test_long_conversation_is_segmented_without_data_loss(spark, vocabulary):
    turns = [
        ("assistant", make_prose(n, 30_000 if n == 17 else 10)) for n in range(100)
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(turns)]
    segments = collect_formatted(
        spark, vocabulary, rows, block_turns=30, segment_chars=1000
    )
    assert max(row["n_turns"] for row in segments) < 15
    assert [turn for row in segments for turn in parse_turns(row["text"])] == turns


def test_empty_input(spark, vocabulary):
    assert collect_formatted(spark, vocabulary, []) == []
