"""Skew-aware joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    isnull,
    last,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gaugeworks.runtime import checkpoint

# Maximum uncompressed size of a broadcast table.
MAX_BROADCAST_BYTES = 16 << 20
# A key is hot if it would fill half a task, i.e. it holds more than 1/N of the rows with
# N = 2 * shuffle partitions. N is clamped to these bounds; there are always fewer than N hot keys.
HOT_KEY_SHARES = (100, 10_000)
# Bloom filter size in 64-bit words. The false positive rate is about 2% at three million keys.
FILTER_WORDS = 1 << 19

_ROW_OVERHEAD_BYTES = 32


def balanced_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    only_if: Column | None = None,
    keys_like: DataFrame | None = None,
    sparse: bool = False,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a table with one or a few rows per key.

    Use this instead of a window over ``keys``, which sends all rows of a key to one task. ``how``
    must be an inner or left (outer, semi, anti) join type. Keys are compared null-safely.

    ``other`` is checkpointed eagerly to estimate its size. If it is small, it is broadcast and
    ``rows`` is not shuffled. Otherwise the hot keys of ``rows`` are salted. Adaptive query
    execution is not enough: it detects skew by compressed size, and duplicate rows compress to
    almost nothing. If ``rows`` is expensive to scan twice, pass ``keys_like`` to detect hot keys
    from that DataFrame instead.

    Set ``sparse`` when most ``rows`` have no match. A Bloom filter then keeps those rows out of
    the shuffle even if ``other`` is large, at the cost of an extra scan of ``rows``.
    """
    other = checkpoint(other)
    if _estimate_size_bytes(other) <= MAX_BROADCAST_BYTES:
        return join_on(rows, broadcast(other), keys, how, only_if=only_if)
    if not sparse:
        return _salted_join(rows, other, keys, how, only_if, keys_like)
    candidates, unmatched = _split_by_bloom_filter(rows, other, keys)
    joined = _salted_join(candidates, other, keys, how, only_if, keys_like)
    if how == "inner" or how.endswith("semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose key may be in ``other`` and those whose key is definitely not.

    The Bloom filter has a fixed size, so more keys only raise the false positive rate.
    """
    key_hash = _key_hash(rows, keys)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {n}) & 63))" for n in (46, 52, 58)
    )
    bloom_cols = {"_word": pmod("_hash", FILTER_WORDS), "_bits": expr(bitmask_sql)}
    probe_df, build_df = (
        side.withColumn("_hash", key_hash).withColumns(bloom_cols)
        for side in (rows, other)
    )
    bloom_filter = checkpoint(
        build_df.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    )
    joined = probe_df.join(broadcast(bloom_filter), "_word", "left")
    might_match = expr("(zeroifnull(_set) & _bits) = _bits")
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    key_types = dict(rows.dtypes)
    return xxhash64(*(col(key).cast(key_types[key]) for key in keys))


def _salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str,
    only_if: Column | None,
    keys_like: DataFrame | None,
) -> DataFrame:
    other = other.hint("merge")
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_hashes = find_hot_key_hashes(keys_like or rows, keys, num_partitions)
    if not hot_key_hashes:
        return join_on(rows, other, keys, how, only_if=only_if)

    num_salts = when(
        _key_hash(rows, keys).isin(hot_key_hashes), 4 * num_partitions
    ).otherwise(1)
    # Derive the salt from the input partition ID. Unlike a hash of the values, this spreads out
    # duplicate rows, and unlike a random salt, it is deterministic across task retries.
    salted = rows.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_on(salted, replicated, [*keys, "_salt"], how, only_if=only_if).drop(
        "_salt"
    )


def join_on(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    only_if: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) join without skew handling."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    if only_if is not None:
        condition &= only_if
    return rows.join(other.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_as_of(
    rows: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Join each row to its key's latest state at or before the row's time, or nulls if none exists.

    ``states`` must be unique per key and ``state_time_col``. States are forward-filled over each
    key's distinct timestamps rather than its rows, and the join never fans out.
    """
    payload_cols = [name for name in states.columns if name not in keys]
    lookup_times = rows.select(*keys, time_col).distinct()
    state_updates = states.select(
        *keys,
        col(state_time_col).alias(time_col),
        struct(*payload_cols).alias("_state"),
    )
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(time_col, isnull("_state"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_states = (
        lookup_times.unionByName(state_updates, allowMissingColumns=True)
        .withColumn("_latest", last("_state", ignorenulls=True).over(cumulative_window))
        .filter("_state IS NULL")
        .select(*keys, time_col, "_latest.*")
    )
    return balanced_join(rows, effective_states, [*keys, time_col], "left")


def _estimate_size_bytes(table: DataFrame) -> int:
    size_exprs = [str(_ROW_OVERHEAD_BYTES + 8 * len(table.columns))]
    for name, data_type in table.dtypes:
        if data_type.startswith(("string", "binary", "array", "map", "struct")):
            size_exprs.append(f"zeroifnull(octet_length(string(`{name}`)))")
    return table.agg(expr(f"sum({' + '.join(size_exprs)})")).first()[0] or 0


def find_hot_key_hashes(
    rows: DataFrame, keys: Sequence[str], num_partitions: int
) -> list[int]:
    """Return the ``xxhash64`` of each hot key, using a frequent-items sketch to avoid shuffling rows."""
    k = min(max(2 * num_partitions, HOT_KEY_SHARES[0]), HOT_KEY_SHARES[1])
    top_k_expr = expr(f"approx_top_k(hash, {k}, {20 * k})")
    row_count, top_k = (
        rows.select(xxhash64(*keys).alias("hash")).agg(F.count("*"), top_k_expr).first()
    )
    return [key_hash for key_hash, count in top_k if count * k > row_count]
