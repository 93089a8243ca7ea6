from hashlib import sha256
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm.bpe import Vocabulary, decode, encode
from gaugeworks.llm.jobs import byte_bpe_round_trip
from gaugeworks.llm.splitting import PreTokenizer
from gaugeworks.llm.transducers import (
    END_SYMBOL,
    MergeTransducer,
    StreamingDecoder,
    TextEncoder,
    token_table,
)
from tests.comparing import get_physical_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_prose,
    collect_records,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary.ranks, vocabulary.pattern)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8") | st.sampled_from(" \n'est한😀"))))
def test_encoder_matches_tiktoken_on_arbitrary_text(encoder, expected_ids, texts):
    assert encoder.encode(texts).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_unicode_character_classes_match_tiktoken(kind):
    text = "".join(
        chr(codepoint)
        for codepoint in range(0x110000)
        if not 0xD800 <= codepoint < 0xE000
    )
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=BYTE_RANKS, special_tokens={}
    )
    matched = PreTokenizer(kind).split(text)
    assert set(matched) == set(reference.decode(reference.encode_ordinary(text)))


def test_token_ids_are_stable_for_newly_assigned_code_points(encoder, expected_ids):
    texts = ["a\ua7ce's 1\U00011de0't", "\U000323b0'll do", "café's"]
    assert encoder.encode(texts).to_pylist() == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(10))
def test_encoder_handles_arbitrary_rank_order_and_unreachable_tokens(seed):
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: 256 + rank for rank, token in enumerate(tokens)}
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(200)]
    reference = tiktoken.Encoding(
        "small", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    ids = TextEncoder(ranks, ".+").encode(texts).to_pylist()
    assert ids == list(map(reference.encode_ordinary, texts))


@pytest.mark.parametrize("piece", ["a" * 3000, "=" * 1500, "thequickbrownfox" * 200])
def test_transducer_emits_tokens_with_bounded_lookahead_under_state_eviction(
    vocabulary, expected_ids, piece
):
    transducer = MergeTransducer(vocabulary.ranks, max_arcs=5)
    ids = []
    for chunk in np.array_split(np.array(list(piece.encode())), 7):
        ids += transducer.feed(chunk)[0].tolist()
        assert len(transducer.held_back) <= 2 * max(map(len, vocabulary.ranks))
    assert ids + transducer.feed(np.array([END_SYMBOL]))[0].tolist() == expected_ids(
        piece
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"aé한😀".encode(), 0xE0, 0xA0, 0xF4, 0xC0]), max_size=6
        )
    )
)
def test_decoded_text_is_independent_of_chunk_boundaries(chunks):
    decoder = StreamingDecoder(token_table(BYTE_RANKS))
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_decoder_buffers_incomplete_utf8_sequences():
    decoder = StreamingDecoder(token_table(BYTE_RANKS))
    assert [decoder.feed([byte]) for byte in "a😀".encode()] == ["a", "", "", "", "😀"]


def test_round_trip_preserves_edge_case_long_and_duplicate_rows(
    spark, vocabulary, expected_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        make_prose(1, 500) * 400,
        "twice",
        "twice",
    ]
    docs_df = make_documents_df(
        spark, [(None, text) for text in texts], "token_ids", "_record", "other"
    )
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert "Exchange" not in get_physical_plan(result_df)
    for text, row in zip(texts, collect_records(result_df), strict=True):
        assert row["token_ids"] == expected_ids(text or "")
        assert (row["decoded_text"], row["_record"]) == (text or "", "_record")


def test_invalid_token_ids_decode_to_replacement_characters(spark, vocabulary):
    letter_id = vocabulary.ranks[b"a"]
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    rows = [(None,), ([],), ([letter_id, None, -5, 10**9, lead_byte_id],)]
    decoded_df = decode(spark.createDataFrame(rows, "token_ids array<int>"), vocabulary)
    assert [row["decoded_text"] for row in collect_records(decoded_df)] == [
        "",
        "",
        "a" + "�" * 4,
    ]


def test_empty_input(spark, vocabulary):
    assert (
        collect_records(
            decode(encode(make_documents_df(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_vocabulary_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


def test_job_returns_digests_for_every_document(spark, data_root, expected_ids):
    data_dir = data_root / "sf0.001"
    result = {
        row.pop("doc_id"): row
        for row in collect_records(byte_bpe_round_trip(spark, str(data_dir)))
    }
    for doc in pq.read_table(data_dir / "documents.parquet").to_pylist():
        ids = expected_ids(doc["text"])
        assert result.pop(doc["doc_id"]) == {
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(doc["text"].encode()).hexdigest(),
        }
    assert not result
