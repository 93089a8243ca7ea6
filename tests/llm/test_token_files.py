from collections import Counter

import numpy as np
import pytest

from gaugeworks.llm.token_files import count_tokens
from tests.building import row_multiset

END_TOKEN_ID = 0x0102


def build_expected_rows(file_name: str, tokens: list[int]) -> list[tuple]:
    rows, start = [], 0
    for i, token in enumerate(tokens):
        if token == END_TOKEN_ID:
            rows.append((file_name, len(rows), start, i - start, True))
            start = i + 1
    if start < len(tokens):
        rows.append((file_name, len(rows), start, len(tokens) - start, False))
    return rows


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 7), (4, 1 << 20)])
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, token_bytes, block_tokens
):
    files = {
        "random": np.random.default_rng(0)
        .choice([END_TOKEN_ID, 5, 6, 7, 8, 9], 120)
        .tolist(),
        "long": [1] * 100 + [END_TOKEN_ID] + [2] * 30,
        "on_edges": ([3] * 6 + [END_TOKEN_ID]) * 3 + [END_TOKEN_ID, END_TOKEN_ID],
        "separator_bytes_between_tokens": [0x0200, 0x0001, END_TOKEN_ID],
        "unterminated": [4] * 14,
        "empty": [],
    }
    input_dir = tmp_path / "token files"
    input_dir.mkdir()
    for name, tokens in files.items():
        trailing_bytes = b"\x02" if name == "long" else b""
        (input_dir / name).write_bytes(
            np.array(tokens, f"<u{token_bytes}").tobytes() + trailing_bytes
        )
    counts_df = count_tokens(
        spark,
        str(input_dir),
        END_TOKEN_ID,
        token_bytes=token_bytes,
        block_tokens=block_tokens,
        scan_width=3,
    )
    actual_df = counts_df.selectExpr(
        "substring_index(file, '/', -1)", "* EXCEPT (file)"
    )
    assert row_multiset(actual_df) == Counter(
        row for file in files.items() for row in build_expected_rows(*file)
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END_TOKEN_ID).isEmpty()


def test_rejects_separator_outside_token_range(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, str(tmp_path), 100_257)
