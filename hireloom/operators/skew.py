"""Detect hot keys without shuffling their rows, and salt them to reduce join skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.sources.tables import (
    MAX_BROADCAST_ROWS,
    is_small,
    create_local_table,
    repartition_for_fanout,
    get_shuffle_partitions,
)

# The sketch tracks this many items per possible heavy hitter, which keeps the count error under 4% of the threshold.
_TRACKED_ITEMS_PER_HEAVY_HITTER = 50
_MAX_TRACKED_ITEMS = 1_000_000

# Keys with fewer rows are not worth splitting, regardless of their share of the table.
MIN_HOT_KEY_ROWS = 1000


def find_heavy_hitters(rows: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Find each non-null key ``value`` whose ``rows_estimate`` reaches ``min_share`` of the exact ``total_rows``."""
    max_hitters = math.ceil(1 / min_share)
    sketch_sizes = (
        F.lit(min(_MAX_TRACKED_ITEMS, factor * max_hitters))
        for factor in (2, _TRACKED_ITEMS_PER_HEAVY_HITTER)
    )
    return (
        rows.filter(key.isNotNull())
        .agg(
            F.call_function("approx_top_k", key, *sketch_sizes).alias("top"),
            F.count("*").alias("total_rows"),
        )
        .select(F.inline("top").alias("value", "rows_estimate"), "total_rows")
        .filter(F.col("rows_estimate") >= min_share * F.col("total_rows"))
    )


def build_hot_key_filter(
    rows: DataFrame, *keys: str, min_rows: int = MIN_HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate matching keys with too many rows for one task, or None if there are none.

    A hot key fills at least half an average shuffle partition, so there are at most two per partition. Callers route
    these keys through a slower path that splits them; both paths produce the same rows.
    """
    hot_keys = _estimate_hot_key_fractions(rows, keys, min_rows)
    return F.xxhash64(*keys).isin(*hot_keys) if hot_keys else None


def add_salt(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    min_rows: int = MIN_HOT_KEY_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt`` to both sides of a join as an extra join key. Key types must match on both sides.

    Each hot key in ``rows`` is split by hashing ``spread_by`` into buckets of half an average shuffle partition, and
    matching rows in ``other`` are replicated to every bucket. All remaining keys get salt 0.
    """
    spark = rows.sparkSession
    hot_keys = _estimate_hot_key_fractions(rows, keys, min_rows)
    if not hot_keys:
        return rows.withColumn("salt", F.lit(0)), other.withColumn("salt", F.lit(0))
    bucket_counts = [
        (key_hash, math.ceil(2 * share * get_shuffle_partitions(spark)))
        for key_hash, share in hot_keys.items()
    ]
    bucket_lookup = F.broadcast(
        create_local_table(spark, bucket_counts, "_group long, _pieces int")
    )
    num_buckets = F.coalesce("_pieces", F.lit(1))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return side.join(
            bucket_lookup, F.xxhash64(*keys) == F.col("_group"), "left"
        ).select(*side.columns, salt.alias("salt"))

    hashed_salt = F.pmod(F.hash(spread_by), num_buckets)
    exploded_salt = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    return with_salt(rows, hashed_salt), with_salt(other, exploded_salt)


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting the hot keys in ``rows`` to distribute them across tasks."""
    rows, other = add_salt(rows, other, keys, spread_by)
    return rows.join(other, [*keys, "salt"], how).drop("salt")


def salted_many_to_many_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], spread_by: str | Column
) -> DataFrame:
    """Run a salted many-to-many join, repartitioning both sides for full parallelism.

    Adaptive execution sizes partitions by the join's input, so it would coalesce small inputs and would not split
    keys that produce a large output.
    """
    sides = add_salt(rows, other, keys, spread_by)
    # The optimizer drops a constant salt from the join keys, which would shuffle both sides a second time.
    has_constant_salt = sides[0].sameSemantics(rows.withColumn("salt", F.lit(0)))
    join_keys = list(keys) if has_constant_salt else [*keys, "salt"]
    rows, other = (repartition_for_fanout(side, *join_keys) for side in sides)
    return rows.join(other.hint("merge"), join_keys).drop("salt")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join a stored table, using a broadcast join if it has at most ``max_rows`` rows and a salted join otherwise."""
    if is_small(table, max_rows):
        return rows.join(F.broadcast(table), list(keys), how)
    return salted_join(rows, table, keys, spread_by, how)


def _estimate_hot_key_fractions(
    rows: DataFrame, keys: Sequence[str], min_rows: int
) -> dict[int, float]:
    """Map the hash of each hot key to its estimated fraction of the rows."""
    heavy_hitters = find_heavy_hitters(
        rows, F.xxhash64(*keys), 0.5 / get_shuffle_partitions(rows.sparkSession)
    )
    hot_keys = heavy_hitters.filter(F.col("rows_estimate") >= min_rows).collect()
    return {row.value: row.rows_estimate / row.total_rows for row in hot_keys}
