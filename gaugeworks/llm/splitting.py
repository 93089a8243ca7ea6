"""Pre-tokenization: split text into pieces whose boundaries no token may cross."""

import re

import regex

# Hexadecimal code points that became letters or numbers after Unicode 16.0.
_POST_UNICODE_16_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()
_POST_UNICODE_16_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in _POST_UNICODE_16_CODE_POINTS
)
# The broad leading character class rejects Latin, Greek and Cyrillic letters in one comparison.
_POST_UNICODE_16_RE = re.compile(
    f"[{_POST_UNICODE_16_RANGES[0]}-{_POST_UNICODE_16_RANGES[-1]}](?<=[{_POST_UNICODE_16_RANGES}])"
)


class PreTokenizer:
    """Splits text into regex matches, using the Unicode 16.0 definition of letters and numbers.

    This is the version tiktoken uses. The ``regex`` module supports later versions, which would
    produce different token ids for the text around newly assigned characters.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)

    def split(self, text: str) -> list[str]:
        """Return the pieces of ``text`` in order."""
        if text.isascii() or not _POST_UNICODE_16_RE.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked_text = _POST_UNICODE_16_RE.sub("\N{REPLACEMENT CHARACTER}", text)
        return [
            text[slice(*match.span())] for match in self._pattern.finditer(masked_text)
        ]
