"""Skew-tolerant joins against lookup tables with few rows per key."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.sources import files

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
# A key with at least this fraction of the rows is hot, so there are at most 200 hot keys.
HOT_KEY_MIN_FRACTION = 0.005
SALTS_PER_CORE = 4
# The Bloom filter sets bits in a single 64-bit word per key. Its bit array is capped at 16 MB.
FILTER_KEYS_PER_WORD = 4
FILTER_BITS_PER_KEY = 4
MAX_FILTER_WORDS = 1 << 21


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input files are small enough to broadcast.

    The check is valid for a file-backed table and any filter or aggregate of one. Other sources do
    not report their size and are treated as too large.
    """
    paths = files.list_input_files(rows)
    cumulative_sizes = accumulate(files.size(rows.sparkSession, path) for path in paths)
    return bool(paths) and all(size <= MAX_BROADCAST_BYTES for size in cumulative_sizes)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with an inner, left, semi or anti join.

    Small lookup tables are broadcast; all others use ``salted_join``.
    """
    if not is_broadcastable(lookup):
        return salted_join(rows, lookup, key, how, nulls_match, counts)
    join_fn = join_null_safe if nulls_match else type(rows).join
    return join_fn(rows, F.broadcast(lookup), list(key), how)


def anti_join_keys(
    rows: DataFrame,
    keys: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Anti join ``rows`` against ``keys``, shuffling only rows that are likely to match.

    If the keys are too large to broadcast, a Bloom filter lets most non-matching rows skip the
    shuffle. The remaining candidates are joined, so the result is exact.

    This scans the input three times per use of the result. If ``materialize_fn`` is given to
    persist the filter and the candidates, the input is scanned once up front and once per use.
    """
    columns = rows.columns
    materialize_fn = materialize_fn or (lambda df: df)
    if is_broadcastable(keys):
        return look_up(rows, keys, keys.columns, "left_anti").select(*columns)

    # Cast keys to a common type, since equal values of different types hash differently.
    common_schema = rows.select(*keys.columns).union(keys).schema
    key_exprs = {
        f"_key_{field.name}": F.col(field.name).cast(field.dataType)
        for field in common_schema
    }
    rows, keys = rows.withColumns(key_exprs), keys.withColumns(key_exprs).select(
        *key_exprs
    )

    num_words = min(keys.count() // FILTER_KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    word_index = (F.shiftrightunsigned("_hash", 32) % num_words).alias("_word")
    bit_positions = (
        F.shiftright("_hash", 6 * n).bitwiseAND(63) for n in range(FILTER_BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    hashed_keys, hashed_rows = (
        df.withColumn("_hash", F.xxhash64(*key_exprs)) for df in (keys, rows)
    )
    bloom_filter = materialize_fn(
        hashed_keys.groupBy(word_index).agg(F.bit_or(key_mask).alias("_bits"))
    )

    probed = hashed_rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    # Keep the original partition ID: materialized candidates have too few splits to salt a hot key.
    partition_id = F.spark_partition_id().alias("_split")
    candidates = materialize_fn(
        probed.filter(might_match).select(*columns, *key_exprs, partition_id)
    )
    false_positives = salted_join(
        candidates, keys, list(key_exprs), "left_anti", split="_split"
    ).select(*columns)
    # False positives are rare, so rebalance them to avoid writing one small file per task.
    return (
        probed.filter(~might_match)
        .select(*columns)
        .union(materialize_fn(false_positives.hint("rebalance")))
    )


def is_hot_key(
    rows: DataFrame, key: Sequence[str], counts: DataFrame | None = None
) -> Column:
    """Return a predicate that matches hot keys, possibly with a few false positives.

    Detection takes one scan of the key columns. To skip it, pass a ``counts`` table with the row
    ``count`` of at least the frequent keys.
    """
    key_hash = F.xxhash64(*key)
    if counts is None:
        (hot_hashes,) = (
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_MIN_FRACTION)
            .first()
        )
    else:
        top_keys = counts.orderBy(F.desc("count")).limit(
            round(1 / HOT_KEY_MIN_FRACTION)
        )
        hot_hashes = [value for (value,) in top_keys.select(key_hash).collect()]
    return key_hash.isin(hot_hashes)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    counts: DataFrame | None = None,
    split: str | None = None,
) -> DataFrame:
    """Join with hot keys salted across tasks, replicating their lookup rows for each salt.

    ``counts`` is passed to ``is_hot_key``. The salt is derived from the input partition ID, or
    from the column named by ``split`` if given.
    """
    join_fn = join_null_safe if nulls_match else type(rows).join
    max_salts = SALTS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    num_salts = F.when(is_hot_key(rows, key, counts), max_salts).otherwise(1)
    # Unlike a random salt, this is stable across task retries. It also distributes duplicate rows.
    salted_rows = rows.withColumn(
        "_salt", (F.col(split) if split else F.spark_partition_id()) % num_salts
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return join_fn(salted_rows, salted_lookup, [*key, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join, keeping the key columns from ``left``."""
    aliases = {column: f"_right_{column}" for column in key}
    conditions = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
