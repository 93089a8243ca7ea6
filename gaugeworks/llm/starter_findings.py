"""Labelled training data to bootstrap the secret scanner until a team has labelled its own.

All findings are synthetic: random characters in published credential formats, plus harmless
strings that commonly cause false positives.
"""

import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.llm.secret_scan import CONTEXT_CHARS, COMMON_WORDS

# In a template, {name:a-b} expands to between a and b random samples from the named alphabet.
_ALPHABETS = {
    "hex": list("0123456789abcdef"),
    "HEX": list("0123456789ABCDEF"),
    "digit": list(string.digits),
    "base32": list(string.ascii_uppercase + "234567"),
    "base62": list(string.ascii_letters + string.digits),
    "base64": list(string.ascii_letters + string.digits + "+/"),
    "typed": list(string.ascii_letters + string.digits * 2 + "!#$%&()*?^"),
    "syllable": "ble ch con de en er eau ing ion is la ment nd ou re sch st th ung ver".split(),
    "word": COMMON_WORDS,
    "Word": [word.title() for word in COMMON_WORDS],
    "WORD_": [f"{word.upper()}_" for word in COMMON_WORDS],
    "x": ["x"],
}
_ALPHABETS["SYLLABLE"] = [syllable.upper() for syllable in _ALPHABETS["syllable"]]

# The text surrounding a value. "?" is the placeholder for the value.
_SECRET_CONTEXTS = (
    'token = "?"',
    'TOKEN = "?"',
    "api_key=?",
    'client_secret: "?",',
    '"password": "?",',
    "export SECRET_ACCESS_KEY=?",
    "Authorization: Bearer ?",
    "the password is ?",
    "passwd: ?",
    '"password" => "?",',
    "<password>?</password>",
    "Authorization: Basic ?",
    "DB_PASS=?",
)
_NON_SECRET_CONTEXTS = (
    "commit ?",
    'sha256 = "?"',
    "checksum: ?",
    '"request_id": "?",',
    "etag=?",
    'name = "?"',
    "version: ?",
    "md5 ?",
    'public_key = "?"',
)
_NEUTRAL_CONTEXTS = ("?", "?.", "(?)", 'value = "?"', "see: ?")
_REFERENCE_CONTEXTS = ("v=?", "ref=?", 'class="?"', "<code>?</code>", "order: ?")
_URL_CONTEXTS = ("postgres://app:?@db.invalid/main", "https://deploy:?@git.invalid/")
_EXAMPLE_CONTEXTS = (
    'for example token = "?"',
    'api_key = "?" # dummy value',
    "fake password: ?",
)
_MIXED_CONTEXTS = _SECRET_CONTEXTS + _NEUTRAL_CONTEXTS * 2

_RANDOM_TEMPLATES = (
    "{hex:32-32}",
    "{hex:40-40}",
    "{HEX:40-40}",
    "{hex:20-64}",
    "{base62:20-48}",
)
_PROVIDER_KEY_TEMPLATES = (
    "AKIA{base32:16-16}",
    "ghp_{base62:36-36}",
    "AIza{base62:35-35}",
    "sk_live_{base62:24-32}",
    "xoxb-{digit:11-12}-{digit:11-13}-{base62:24-24}",
    "sk-{base62:32-48}",
    "hf_{base62:34-34}",
    "npm_{base62:36-36}",
    "eyJ{base62:17-33}.eyJ{base62:24-90}.{base62:43-43}",
    "-----BEGIN RSA PRIVATE KEY----- DEK-Info: AES-128-CBC,{HEX:32-32} {base64:64-400}",
    "-----BEGIN PRIVATE KEY----- {base64:64-400} -----END PRIVATE KEY-----",
)
_PLACEHOLDER_TEMPLATES = (
    "{WORD_:2-3}HERE",
    "your-{word:1-1}-{word:1-1}",
    "{x:8-40}",
    "{word:2-3}",
    "sk-{x:20-40}",
    "{word:1-1}.{word:1-1}.{word:1-2}",
    "{word:1-1}{Word:1-4}",
    "ghp_{x:36-36}",
    "hf_{word:1-1}_{word:1-2}",
    "npm_{word:1-1}_{word:1-2}",
)
_NON_SECRET_TEMPLATES = (
    "{digit:13-19}",
    "{digit:4-4}-{digit:4-4}-{digit:4-4}-{digit:4-4}",
    "{SYLLABLE:5-10}",
    "{syllable:3-9}",
    "{word:1-1}{Word:2-4}{digit:0-2}",
    "/{word:1-1}/{word:1-2}/v{digit:1-2}",
    "{hex:8-8}-{hex:4-4}-{hex:4-4}-{hex:4-4}-{hex:12-12}",
    "{syllable:2-5}{Word:1-1}{syllable:2-4}",
    "20{digit:2-2}-0{digit:1-1}-1{digit:1-1}T{digit:2-6}",
    "{WORD_:2-4}{digit:1-3}",
)
# One (is_secret, value templates, contexts) tuple per finding type.
_FINDING_SPECS = (
    (True, _RANDOM_TEMPLATES + ("{base64:40-44}",), _SECRET_CONTEXTS),
    (
        True,
        _RANDOM_TEMPLATES + ("{typed:10-20}",) * 3,
        _SECRET_CONTEXTS + _URL_CONTEXTS,
    ),
    (True, _PROVIDER_KEY_TEMPLATES, _MIXED_CONTEXTS),
    (
        False,
        _RANDOM_TEMPLATES + ("{base64:40-86}==",),
        _NON_SECRET_CONTEXTS + _NEUTRAL_CONTEXTS[:3] + _EXAMPLE_CONTEXTS,
    ),
    (
        False,
        ("{base62:10-22}", "{typed:10-20}"),
        _NON_SECRET_CONTEXTS + _REFERENCE_CONTEXTS * 2,
    ),
    (
        False,
        _PLACEHOLDER_TEMPLATES,
        _SECRET_CONTEXTS + _URL_CONTEXTS + _EXAMPLE_CONTEXTS,
    ),
    (False, _NON_SECRET_TEMPLATES, _NON_SECRET_CONTEXTS + _NEUTRAL_CONTEXTS * 3),
)
_COMMON_PATHS = (
    "",
    "",
    "web/page",
    "src/app/main.py",
    "config/settings.yml",
    "docs/setup.md",
)
_PATHS_BY_LABEL = {
    True: _COMMON_PATHS * 2 + (".env", "deploy/secrets.yml", "tests/conftest.py"),
    False: _COMMON_PATHS * 2
    + ("tests/fixtures.py", "examples/demo.py", "package-lock.json"),
}


def generate_synthetic_findings(
    spark: SparkSession, rows: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate ``rows`` findings as input for :func:`~gaugeworks.llm.secret_scan.train_forest`."""

    def sample_sql(choices: str, salt: str) -> str:
        return (
            f"get({choices}, int(pmod(xxhash64(id, {seed}, {salt}), size({choices}))))"
        )

    specs_sql = ", ".join(
        f"named_struct('is_secret', {is_secret}, 'formats', {_array_sql(templates)},"
        f" 'places', {_array_sql(contexts)}, 'paths', {_array_sql(_PATHS_BY_LABEL[is_secret])})"
        for is_secret, templates, contexts in _FINDING_SPECS
    )
    alphabets_sql = ", ".join(
        f"'{name}', {_array_sql(alphabet)}" for name, alphabet in _ALPHABETS.items()
    )
    min_sql = "int(split(field, '[:-]')[1])"
    max_sql = "int(split(field, '[:-]')[2])"
    count_sql = (
        f"{min_sql} + int(pmod(xxhash64(id, {seed}, i), {max_sql} - {min_sql} + 1))"
    )
    element_sql = sample_sql("stocks[substring_index(field, ':', 1)]", "i, n")
    field_sql = f"array_join(transform(array_repeat(0, {count_sql}), (zero, n) -> {element_sql}), '')"
    value_sql = f"transform(split(format, '[{{}}]'), (field, i) -> if(i % 2 = 0, field, {field_sql}))"
    filler_sql = [sample_sql("stocks['syllable']", str(-n)) for n in range(1, 5)]
    return (
        spark.range(rows)
        .selectExpr(
            "id", f"map({alphabets_sql}) AS stocks", f"array({specs_sql}) AS kinds"
        )
        .selectExpr("id", "stocks", f"{sample_sql('kinds', '0.1')} AS kind")
        .selectExpr(
            "*",
            f"{sample_sql('kind.formats', '0.2')} AS format",
            f"{sample_sql('kind.places', '0.3')} AS place",
        )
        .selectExpr(
            f"array_join({value_sql}, '') AS value",
            f"right(concat_ws(' ', {filler_sql[0]}, {filler_sql[1]}, substring_index(place, '?', 1)),"
            f" {CONTEXT_CHARS}) AS before",
            f"concat_ws(' ', substring_index(place, '?', -1), {filler_sql[2]}, {filler_sql[3]}) AS after",
            f"{sample_sql('kind.paths', '0.4')} AS path",
            "kind.is_secret",
        )
    )


def _array_sql(values: Iterable[str]) -> str:
    return "array(" + ", ".join(f"'{value}'" for value in values) + ")"
