"""Detect benchmark items in documents using only Spark SQL expressions.

1. Split texts into word shingles with IDF weights: the more items contain a shingle, the lower its
   weight. Unknown shingles, which appear in no item, get the maximum weight.
2. For each distinct item size, compute a SimHash over sliding windows of that many shingles, using
   only shingles known from the benchmark. Prefix sums make this constant work per window.
3. Look up all items within the Hamming radius in a multi-index over blocks of their fingerprints
   (Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
4. A true match can fall outside any radius by chance, so recover those with a prefix filter. Each
   must contain one of the item's rarest shingles, as the rest weigh too little for the threshold.
5. Verify candidates by the exact weighted Jaccard similarity of the two shingle multisets.

A window is pruned only if it cannot be the best match: its fraction of known shingles is below the
threshold, no item of its size has a shingle nearby, or it starts with an unknown shingle. As a
result, the corpus is scanned once and only the hashes of known shingles are shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, pairwise
from math import ceil, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    least,
    lit,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
)

from gaugeworks.llm.columns import row_key, unique_column_name
from gaugeworks.operators.joins import balanced_join
from gaugeworks.runtime import checkpoint, materialize

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
# Weights are fixed-point integers (thousandths), so sums do not depend on aggregation order.
_WEIGHT_SCALE = 1000
_EPSILON = 1e-9


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching document windows to benchmark items.

    At a similarity of 0.8, fingerprints differ in about 7 bits, half of the default ``radius``.
    ``radius`` and ``blocks`` only affect whether the index or the prefix filter finds a match;
    they do not change the results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark (item_id, text)`` item that it contains.

    Each row has both ids and the best window's ``start_word`` (0-based), ``n_words``, Hamming
    ``distance`` and ``similarity``. Ties go to the earliest window. Words are case-insensitive runs
    of letters and digits, and texts are searched in full regardless of length. If a window extends
    past the end of the text, the missing shingles count as unknown.

    Documents and items that are null or shorter than one shingle never match. Ids may be null or
    duplicated; rows with the same id and text are deduplicated.
    """
    return _find_matches(docs, benchmark, config, doc_id, text).select(
        col("doc.id").alias(doc_id), col("item.id").alias("item_id"), "best.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, leaving the columns unchanged."""
    key_col = unique_column_name(docs, "_key")
    matched_keys = (
        _find_matches(docs, benchmark, config, doc_id, text)
        .select(col("doc").alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(key_col, row_key(doc_id, text))
    return balanced_join(keyed_docs, matched_keys, [key_col], "left_anti").drop(key_col)


def block_keys(fingerprint: Column, blocks: int) -> Column:
    """Split a fingerprint into blocks and return one key per block, packing its index and bits."""
    keys = (
        shiftrightunsigned(fingerprint, low).bitwiseAND((1 << high - low) - 1)
        + (block << 32)
        for block, (low, high) in enumerate(
            pairwise(64 * n // blocks for n in range(blocks + 1))
        )
    )
    return array(*keys)


def build_hamming_index(
    items: DataFrame, fingerprint_col: str, radius: int, blocks: int
) -> DataFrame:
    """Explode each item into one row per ``block_key`` needed for lookups within ``radius``.

    Two fingerprints within ``radius`` differ by at most ``radius // blocks`` bits in some block,
    so the index is guaranteed to contain one of the :func:`block_keys` of every such fingerprint.
    """
    if not 2 <= blocks <= 64:
        raise ValueError("blocks must be between 2 and 64")
    bits = [1 << bit for bit in range(ceil(64 / blocks))]
    flip_masks = [
        sum(subset)
        for n in range(radius // blocks + 1)
        for subset in combinations(bits, n)
    ]
    keyed_items = items.withColumn(
        "block_key", explode(block_keys(col(fingerprint_col), blocks))
    )
    expanded_items = keyed_items.withColumn("flip", explode(_array_literal(flip_masks)))
    return expanded_items.withColumn("block_key", expr("block_key ^ flip")).drop("flip")


class _SimHashCounters:
    """The 64 per-bit vote counters of a SimHash, bit-packed into an array of longs.

    Long ``i`` holds the counters for bits ``i``, ``i + width`` and so on, in ``width``-bit lanes.
    """

    def __init__(self, max_votes: int):
        self.width = 16 if max_votes < 1 << 15 else 32
        self._ones = sum(1 << bit for bit in range(0, 64, self.width))

    def tally(self, sum_fn: Callable[[Column], Column]) -> Column:
        """Build the packed counters, using ``sum_fn`` to sum each expression over shingle rows."""
        votes = (
            f"shiftrightunsigned(shingle, {i}) & {self._ones}L"
            for i in range(self.width)
        )
        return array(*(sum_fn(expr(vote)) for vote in votes))

    def fingerprint(self, counter_sql: Callable[[int], str], voters: str) -> Column:
        """Compute the fingerprint by adding a bias so only majority lanes set their carry bit."""
        carry_bit = self.width - 2
        bias = f"({(1 << carry_bit) - 1} - {voters} div 2) * {self._ones}L"
        bits = (
            f"shiftleft(shiftrightunsigned({counter_sql(i)} + {bias}, {carry_bit}) & {self._ones}L, {i})"
            for i in range(self.width)
        )
        return reduce(lambda a, b: a.bitwiseOR(b), map(expr, bits))


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, doc_id: str, text: str
) -> DataFrame:
    item_shingles = materialize(
        _explode_shingles(benchmark, "item_id", "text", config.shingle_words)
        .groupBy(col("key").alias("item"), "shingle")
        .agg(size(collect_set("position")).alias("copies"))
        .withColumn(
            "size", F.sum("copies").over(Window.partitionBy("item")).cast("int")
        )
    )
    size_counts = item_shingles.groupBy("size").agg(count_distinct("item"))
    # Safe to collect: n distinct sizes require a benchmark of over n * n / 2 words.
    n_items_by_size = dict(size_counts.collect())
    n_items = sum(n_items_by_size.values())
    sizes = sorted(n_items_by_size) or [1]
    unknown_weight = ceil(_WEIGHT_SCALE * log(1 + n_items))
    idf = F.log(1 + n_items / count("*"))
    weight = least(F.ceil(_WEIGHT_SCALE * idf), lit(unknown_weight))
    size_range = F.min("size").alias("smallest"), F.max("size").alias("largest")
    weights = materialize(
        item_shingles.groupBy("shingle").agg(weight.alias("weight"), *size_range)
    )

    counters = _SimHashCounters(_chunk_stride(sizes) + sizes[-1])
    weighted_shingles = balanced_join(item_shingles, weights, ["shingle"])
    items = materialize(
        weighted_shingles.groupBy("item", "size")
        .agg(
            F.sum(col("copies") * col("weight")).alias("item_weight"),
            counters.tally(lambda vote: F.sum(vote * col("copies"))).alias("votes"),
        )
        .withColumn(
            "item_fingerprint", counters.fingerprint("votes[{}]".format, "size")
        )
        .drop("votes")
    )
    index = build_hamming_index(items, "item_fingerprint", config.radius, config.blocks)

    doc_shingles = _explode_shingles(
        docs, doc_id, text, config.shingle_words
    ).withColumnRenamed("key", "doc")
    known_shingles = balanced_join(doc_shingles, weights, ["shingle"])
    chunks = checkpoint(
        _build_chunks(known_shingles, sizes, counters, config.threshold)
    )
    windows = _fingerprint_windows(chunks, sizes, counters, config.threshold)
    probes = windows.withColumn(
        "block_key", explode(block_keys(windows.fingerprint, config.blocks))
    )
    index_candidates = balanced_join(probes, index, ["size", "block_key"]).drop(
        "block_key"
    )

    chunk_items = _find_candidate_chunks(
        chunks, _prefixes(weighted_shingles, items, config.threshold), config.threshold
    )
    candidate_sizes = chunk_items.groupBy("doc", "origin").agg(
        collect_set("size").alias("sizes")
    )
    candidate_chunks = chunks.drop("sizes").join(candidate_sizes, ["doc", "origin"])
    prefix_candidates = _fingerprint_windows(
        candidate_chunks, sizes, counters, config.threshold
    ).join(chunk_items, ["doc", "origin", "size"])
    distance = expr("bit_count(fingerprint ^ item_fingerprint)")
    candidates = (
        index_candidates.filter(distance <= config.radius)
        .unionByName(prefix_candidates.filter(distance > config.radius))
        .withColumn("distance", distance)
        .drop("fingerprint", "item_fingerprint")
    )
    scored_candidates = _with_weighted_jaccard(
        candidates, chunks, item_shingles.drop("size"), unknown_weight
    )
    match_struct = struct(
        col("start").alias("start_word"),
        (col("size") + config.shingle_words - 1).alias("n_words"),
        "distance",
        "similarity",
    )
    return (
        scored_candidates.filter(col("similarity") >= config.threshold)
        .groupBy("doc", "item")
        .agg(max_by(match_struct, struct("similarity", -col("start"))).alias("best"))
    )


def _explode_shingles(
    df: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    words = regexp_extract_all(
        lower(col(text_col).cast("string")), lit(_WORD_PATTERN), 0
    )
    hash_args = ", ".join(
        f"get(words, position + {offset})" for offset in range(shingle_words)
    )
    last_position = f"size(words) - {shingle_words}"
    positions = f"if({last_position} >= 0, sequence(0, {last_position}), null)"
    return (
        df.select(row_key(id_col, text_col).alias("key"), words.alias("words"))
        .selectExpr("key", "words", f"explode({positions}) AS position")
        .selectExpr("key", "position", f"xxhash64({hash_args}) AS shingle")
    )


def _chunk_stride(sizes: list[int]) -> int:
    return 8 * sizes[-1]


def _build_chunks(
    known_shingles: DataFrame,
    sizes: list[int],
    counters: _SimHashCounters,
    threshold: float,
) -> DataFrame:
    """Group each document's known shingles into chunks that overlap by the largest window size.

    ``hits`` holds the shingles in position order. ``votes[i]`` holds the counters for the first
    ``i`` hits, and ``hits_before[p]`` counts the hits in the first ``p`` positions from ``origin``.
    ``sizes`` includes the size of every item that shares a shingle with the chunk.
    """
    stride = _chunk_stride(sizes)
    earliest_start = f"greatest(position - {sizes[-1] - 1}, 0)"
    chunk_indices = f"sequence({earliest_start} div {stride}, position div {stride})"
    cumulative_window = (
        Window.partitionBy("doc", "origin")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    gap = "hit.position - if(i = 0, origin - 1, hits[i - 1].position)"
    return (
        known_shingles.withColumn("origin", explode(expr(chunk_indices)))
        .withColumn("origin", (col("origin") * stride).cast("int"))
        .repartition("doc", "origin")
        .distinct()
        .withColumn(
            "votes", counters.tally(lambda vote: F.sum(vote).over(cumulative_window))
        )
        .groupBy("doc", "origin")
        .agg(
            expr(
                "sort_array(collect_list(struct(position, shingle, weight, votes))) AS hits"
            ),
            F.min("smallest").alias("smallest"),
            F.max("largest").alias("largest"),
        )
        .filter(size("hits") >= threshold * col("smallest") - _EPSILON)
        .withColumn("sizes", _array_literal(sizes))
        .selectExpr(
            "doc",
            "origin",
            "filter(sizes, size -> size BETWEEN smallest AND largest) AS sizes",
            "transform(hits, hit -> struct(hit.position, hit.shingle, hit.weight)) AS hits",
            f"array_prepend(hits.votes, array_repeat(0L, {counters.width})) AS votes",
            f"flatten(transform(hits, (hit, i) -> array_repeat(i, {gap}))) AS hits_before",
        )
    )


def _fingerprint_windows(
    chunks: DataFrame, sizes: list[int], counters: _SimHashCounters, threshold: float
) -> DataFrame:
    """Compute the SimHash of each sliding window, which covers ``hits[first:stop]``."""
    stop = expr("coalesce(get(hits_before, start - origin + size), size(hits))")
    counter_sql = "votes[stop][{0}] - votes[first][{0}]".format
    fingerprint = counters.fingerprint(counter_sql, voters="(stop - first)")
    return (
        chunks.select("*", posexplode("hits.position").alias("first", "start"))
        .filter(col("start") - col("origin") < _chunk_stride(sizes))
        .withColumn("size", explode("sizes"))
        .withColumn("stop", stop)
        .filter(col("stop") - col("first") >= threshold * col("size") - _EPSILON)
        .select(
            "doc",
            "origin",
            "start",
            "size",
            "first",
            "stop",
            fingerprint.alias("fingerprint"),
        )
    )


def _prefixes(
    weighted_shingles: DataFrame, items: DataFrame, threshold: float
) -> DataFrame:
    """Select each item's rarest shingles, until the rest weigh too little to meet the threshold."""
    most_common_first = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative_weight = F.sum(col("copies") * col("weight")).over(most_common_first)
    return (
        balanced_join(
            weighted_shingles.select(
                "item", "shingle", cumulative_weight.alias("so_far")
            ),
            items,
            ["item"],
        )
        .filter(col("so_far") / col("item_weight") >= threshold - _EPSILON)
        .drop("so_far")
    )


def _find_candidate_chunks(
    chunks: DataFrame, prefixes: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct (chunk, item) pairs that pass the prefix filter."""
    hits = chunks.selectExpr(
        "doc", "origin", "size(hits) AS n_hits", "explode(hits.shingle) AS shingle"
    )
    return (
        balanced_join(hits, prefixes, ["shingle"])
        .filter(col("n_hits") >= threshold * col("size") - _EPSILON)
        .drop("shingle", "n_hits")
        .repartition("doc", "origin")
        .distinct()
    )


def _with_weighted_jaccard(
    candidates: DataFrame,
    chunks: DataFrame,
    item_shingles: DataFrame,
    unknown_weight: int,
) -> DataFrame:
    """Add ``similarity``, the weighted Jaccard similarity of each candidate window and item."""
    candidate_cols = candidates.columns
    window_shingles = (
        candidates.repartition("doc", "origin")
        .distinct()
        .join(chunks.select("doc", "origin", "hits"), ["doc", "origin"])
        .select(*candidate_cols, inline(expr("slice(hits, first + 1, stop - first)")))
        .groupBy(*candidate_cols, "shingle", "weight")
        .agg(count("*").alias("seen"))
    )
    union_weight = f"known_weight + bigint(size - stop + first) * {unknown_weight} + item_weight - shared"
    return (
        balanced_join(window_shingles, item_shingles, ["item", "shingle"], "left")
        .groupBy(*candidate_cols)
        .agg(
            expr("sum(weight * seen) AS known_weight"),
            expr("sum(weight * least(seen, zeroifnull(copies))) AS shared"),
        )
        .withColumn("similarity", expr(f"shared / ({union_weight})"))
    )


def _array_literal(values: list[int]) -> Column:
    return expr(f"array({', '.join(map(str, values))})")
