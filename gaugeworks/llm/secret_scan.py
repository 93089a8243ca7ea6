"""Secret detection and redaction using only Spark SQL expressions.

A high-recall regex extracts candidates, and a random forest filters out false positives. The forest
is trained with Spark ML and compiled to a single SQL expression, so scoring is a plain projection.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from gaugeworks.llm.columns import row_key
from gaugeworks.runtime import create_scratch_folder

_ASSIGNMENT_PATTERN = r"(?:[=:]|=>)[ \t]{0,8}"
_VALUE_PATTERN = r"[!#$%*+\-./0-9=?@A-Z^_a-z~]{8,}+"
# URLs are excluded as values so that their query parameters can be matched individually.
_URL_PATTERN = r"//|[\w./-]*+\?\w++="
_CANDIDATE_ALTERNATIVES = (
    # A PEM or PGP private key with optional header lines, possibly truncated.
    r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:\s++[\w-]++: (?:[^\r\n]{0,80}+(?=[\r\n])|\S++)){0,4}+"
    r"(?:[A-Za-z0-9+/=\s\\]++-----END [A-Z ]{1,36}-----|(?:\s*+[A-Za-z0-9+/=\\]{20,}+)++)",
    # The password in a URL.
    r"(?<=:)(?<=://[^\s:/@]{1,64}:)[^\s/@]{4,}+(?=@)",
    # A quoted assigned value, which allows more symbols. Variable references are excluded.
    rf"""(?<=["'])(?<={_ASSIGNMENT_PATTERN}["'])(?![$%]?[{{(<])[!#-&(-.0-9;<>-~]{{8,}}+(?=["'])""",
    # Any other assigned value, or the entire content of an XML element.
    rf"""(?=\S{{8}})(?<={_ASSIGNMENT_PATTERN}["']?)(?!=|{_URL_PATTERN}){_VALUE_PATTERN}(?!\p{{L}})""",
    rf"(?<=>){_VALUE_PATTERN}(?=</)",
    # A long token with a digit or an uppercase letter after its first character.
    r"(?<![_+/-])(?=[\w+/-]{16})(?=.[a-z_+/-]*+[A-Z0-9])[\w+/-]++(?:\.[\w-]{16,}+){0,2}+={0,2}",
)
CANDIDATE_PATTERN = f"(?<![A-Za-z0-9])(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"
CONTEXT_CHARS = 48

# Words that are common in identifiers, prose and placeholders but rare in random strings.
COMMON_WORDS = """
    account add admin all and api app application auth back base build cache change class client
    code com config connect control create data default delete demo dev dummy enable end env error
    event example factory fake file for form from get group handler here host http image index info
    insert item java key lib list load local log main manager message model module name new none
    not null number object open option package page pass password path placeholder private process
    project provider public read redacted release replace report request resource response result
    sample secret server service session set source src start state store string system table test
    text the this time tion token true type update user util value version view with word work your
""".split()
# Keywords before a value that indicate either a credential or a non-secret.
_SECRET_WORDS = (
    "secret|token|passw(?:or)?d|_pass|pwd|passphrase|credentials?|key"
    "|bearer|authorization(?:: basic)?"
)
_NON_SECRET_WORDS = r"sha\d*|md5|hash|digest|checksum|commit|revision|etag|uuid|id|version|name|public.key"
_EXAMPLE_WORDS = r"example|sample|dummy|fake|placeholder|e\.g\."
# Key prefixes used by common providers.
_PROVIDER_PREFIXES = "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|hf_|npm_|xox[abprs]-|[sr]k[-_]|eyJ|-----BEGIN"
# Path patterns for tests and examples, config files, and lock or checksum files.
_PATH_PATTERNS = (
    "test|example|sample|fixture|mock",
    r"\.env|config|secret|credential",
    r"lock|\.sum",
)

_VOWEL = "[aeiou]"
_CONSONANT = "[b-df-hj-np-tv-z]"


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. ``sql`` computes the secret probability from feature array ``f``."""

    sql: str


def train_forest(
    findings: DataFrame, *, max_rows: int = 20_000, trees: int = 24, depth: int = 8
) -> SecretForest:
    """Train a random forest on up to ``max_rows`` labelled findings, sampled by hash.

    ``findings`` needs ``value``, ``before``, ``after``, ``path`` and ``is_secret``, as in reviewed
    output of :func:`scan_secrets`. Unlabelled and duplicate rows are dropped, and other nulls are
    treated as empty strings. If the training set is empty, every candidate is classed as a secret.
    """
    text_cols = [
        _string_or_empty(name).alias(name)
        for name in ("value", "before", "after", "path")
    ]
    labelled_df = findings.select(
        struct(*text_cols).alias("c"), expr("double(is_secret) AS label")
    )
    sampled_df = (
        labelled_df.dropna().distinct().orderBy(xxhash64("c"), "label").limit(max_rows)
    )
    examples = sampled_df.select(
        array_to_vector(expr(_features_sql())).alias("features"), "label"
    ).cache()
    try:
        if examples.isEmpty():
            return SecretForest("1d")
        classifier = RandomForestClassifier(
            numTrees=trees,
            maxDepth=depth,
            featureSubsetStrategy="0.4",
            minInstancesPerNode=2,
            seed=1,
        )
        model = classifier.fit(examples)
    finally:
        examples.unpersist()
    model_dir = create_scratch_folder(findings.sparkSession) / "forest"
    model.save(model_dir.path)
    node_rows = findings.sparkSession.read.parquet((model_dir / "data").path).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}
    score_sum_sql = " + ".join(_tree_sql(nodes, tree_id, 0) for tree_id in range(trees))
    return SecretForest(f"({score_sum_sql}) / {trees}")


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    threshold: float = 0.5,
    doc_id: str = "doc_id",
    text: str = "text",
    path: str = "source",
) -> DataFrame:
    """Scan each text in full and return one row per candidate, with the forest's prediction.

    The columns are the id, ``start`` (0-based, in code points), ``value``, the ``before`` and
    ``after`` context, ``path``, ``score`` and ``is_secret`` (``score >= threshold``). Null or
    empty texts have no candidates, and a null path is treated as an empty string. Ids may be null
    or non-unique; rows are deduplicated on id, text and path. The output contains plaintext
    credentials and must be stored securely.
    """
    keyed_df = docs.select(
        row_key(doc_id, text).alias("doc"), _document_struct(text, path).alias("d")
    )
    candidates_df = keyed_df.select(
        "doc", posexplode(expr(_candidates_sql())).alias("number", "c")
    ).distinct()
    cumulative_window = (
        Window.partitionBy("doc", "c.path")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(col("c.gap") + length("c.value")).over(cumulative_window)
    scored_df = candidates_df.withColumn("start", end - length("c.value")).select(
        col("doc.id").alias(doc_id),
        "start",
        *(f"c.{name}" for name in ("value", "before", "after", "path")),
        expr(_score_sql(forest)).alias("score"),
    )
    return scored_df.withColumn("is_secret", col("score") >= threshold)


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    *,
    threshold: float = 0.5,
    mask: str = "[SECRET]",
    text: str = "text",
    path: str = "source",
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` detects with ``mask`` and add ``n_secrets``.

    All rows are returned, and texts without secrets, including nulls, are unchanged. Rows are
    processed independently, so duplicates are preserved and no shuffle is needed.
    """
    masked_values_sql = f"transform({_candidates_sql()}, c -> if({_score_sql(forest)} >= {threshold}d, null, c.value))"
    redacted_text_sql = f"""array_join(transform(split(d.text, {_sql_raw_string(CANDIDATE_PATTERN)}), (gap, i) ->
        concat(gap, if(i < size(shown), coalesce(shown[i], d.mask), ''))), '')"""
    n_secrets_sql = "size(shown) - size(array_compact(shown))"
    result_sql = f"named_struct('text', if({n_secrets_sql} > 0, {redacted_text_sql}, d.given), 'n', {n_secrets_sql})"
    document = _document_struct(text, path).withField("mask", lit(mask))
    packed_df = docs.select(
        struct("*").alias("row"), document.withField("given", col(text)).alias("d")
    )
    redacted_df = packed_df.select(
        "row",
        inline(expr(f"transform(array({masked_values_sql}), shown -> {result_sql})")),
    )
    row = col("row").withField(text, col("text")).withField("n_secrets", col("n"))
    return redacted_df.select(row.alias("row")).select("row.*")


def _string_or_empty(column: str) -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def _document_struct(text: str, path: str) -> Column:
    return struct(
        _string_or_empty(text).alias("text"), _string_or_empty(path).alias("path")
    )


def _sql_raw_string(pattern: str) -> str:
    """Escape and quote a regex as a SQL string literal."""
    return "'" + re.sub(r"[\\']", r"\\\g<0>", pattern) + "'"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _candidates_sql() -> str:
    """Build SQL for the candidates in document ``d``. ``gap`` is the distance from the prior one."""
    candidate_sql = f"""named_struct(
        'value', found, 'gap', length(gaps[i]), 'path', d.path,
        'before', right(concat(coalesce(get(matches, i - 1), ''), gaps[i]), {CONTEXT_CHARS}),
        'after', left(gaps[i + 1], {CONTEXT_CHARS}))"""
    gaps_sql = f"if(size(matches) > 0, split(d.text, {_sql_raw_string(CANDIDATE_PATTERN)}), null)"
    array_sql = _let_sql(
        "gaps", gaps_sql, f"transform(matches, (found, i) -> {candidate_sql})"
    )
    return _let_sql(
        "matches",
        f"regexp_extract_all(d.text, {_sql_raw_string(CANDIDATE_PATTERN)}, 0)",
        array_sql,
    )


def _score_sql(forest: SecretForest) -> str:
    return _let_sql("f", _features_sql(), forest.sql)


def _features_sql() -> str:
    """Build SQL for the feature array of candidate ``c``."""
    return (
        "array("
        + ", ".join(f"double({feature})" for feature in _iter_feature_sql())
        + ")"
    )


def _iter_feature_sql() -> Iterator[str]:
    length_sql = "greatest(length(c.value), 1)"
    yield length_sql

    # Transition rates: character class changes, vowel/consonant changes and repeated characters.
    for transition_pattern in (
        "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+",
        f"(?i){_VOWEL}(?={_CONSONANT})|{_CONSONANT}(?={_VOWEL})",
        r"(.)(?=\1)",
        "[0-9](?=[0-9])",
        "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
        "[A-Za-z0-9](?=[-_/.])",
    ):
        yield f"regexp_count(c.value, {_sql_raw_string(transition_pattern)}) / {length_sql}"
    yield f"c.value RLIKE {_sql_raw_string(f'^(?:{_PROVIDER_PREFIXES})')}"

    common_words_pattern = "|".join(sorted(COMMON_WORDS, key=len, reverse=True))
    yield f"1 - length(regexp_replace(lower(c.value), '{common_words_pattern}', '')) / {length_sql}"

    for path_pattern in _PATH_PATTERNS:
        yield f"lower(c.path) RLIKE {_sql_raw_string(path_pattern)}"

    for context_pattern in (
        rf"(?:{_SECRET_WORDS})(?: is)?\W{{0,8}}$",
        rf"(?<![a-z])(?:{_NON_SECRET_WORDS})\W{{0,8}}$",
        rf"""{_ASSIGNMENT_PATTERN}["']?$""",
        r"://[^\s:/@]+:$",
    ):
        yield f"lower(c.before) RLIKE {_sql_raw_string(context_pattern)}"
    example_pattern = rf"(?<![a-z.@])(?:{_EXAMPLE_WORDS})(?![a-z.])"
    yield f"lower(concat(c.before, ' ', c.after)) RLIKE {_sql_raw_string(example_pattern)}"


def _tree_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1):.4f}d"
    left, right = (
        _tree_sql(nodes, tree_id, child_id)
        for child_id in (node.leftChild, node.rightChild)
    )
    threshold = node.split.leftCategoriesOrThreshold[0]
    return f"if(f[{node.split.featureIndex}] <= {threshold!r}d, {left}, {right})"
