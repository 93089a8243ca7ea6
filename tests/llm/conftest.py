import pytest
import tiktoken

from gaugeworks.llm.bpe import Vocabulary


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def expected_ids(vocabulary):
    """Reference encoder that maps text to token IDs using tiktoken."""
    return tiktoken.Encoding(
        "expected",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary
