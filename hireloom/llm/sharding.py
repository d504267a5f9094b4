"""Uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

The number of rows each source block sends to each target block is sampled first, from the exact distribution those
counts have under a uniform permutation. Each source then randomly assigns its rows to targets according to its matrix
row, and each target permutes the rows it receives (Gustedt, "Efficient Sampling of Random Permutations", 2008).

Each side has about sqrt(n) blocks of about sqrt(n) rows. A shard is a contiguous range of target blocks, so no task
has to hold a whole shard. The matrix is never materialized: each source derives its own row from the seed. Blocks are
defined by row content, not by files or partitions, so the result is stable across task retries and input layouts.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.llm.batches import Batches, offsets, group_sorted_batches
from hireloom.llm.corpus import hash_rows, read_corpus, unpack_rows

NUM_SHARDS = 24

# Size of a record in a shard, excluding its text.
RECORD_OVERHEAD_BYTES = 8


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, draws: int
) -> np.ndarray:
    """Sample ``draws`` items without replacement and return the count per category, for any population size.

    Bernoulli sampling gives a uniform subset of random size, which stays uniform when the surplus is removed or the
    shortfall is filled in the same way. Each iteration reduces the size error to about its square root.
    """
    sample_counts, sign = np.zeros_like(counts), 1
    while draws:
        drawn = rng.binomial(counts, draws / counts.sum())
        sample_counts += sign * drawn
        surplus = drawn.sum() - draws
        counts, draws, sign = (
            (drawn, surplus, -sign) if surplus > 0 else (counts - drawn, -surplus, sign)
        )
    return sample_counts


def sample_transfer_counts(
    source: int, source_sizes: np.ndarray, target_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that block ``source`` sends to each target block.

    Target capacity is split between the two halves of the sources, then recursively within the half containing
    ``source``. Each split has its own seed, so all sources get the same result for the splits they share.
    """
    low = 0
    high = len(source_sizes)
    capacity = target_sizes
    while high - low > 1:
        mid = (low + high) // 2
        left_counts = sample_hypergeometric(
            np.random.default_rng([0, low, high, seed]),
            capacity,
            source_sizes[low:mid].sum(),
        )
        low, high, capacity = (
            (low, mid, left_counts)
            if source < mid
            else (mid, high, capacity - left_counts)
        )
    return capacity


def shuffle_into_shards(
    docs: DataFrame, shards: int = NUM_SHARDS, seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` in it, both zero-based. Shard sizes differ by at most one.

    Null, empty and long texts get no special handling. Rows with duplicate or null ids each get their own slot, and
    large numbers of them are spread across tasks. With fewer rows than shards, or no rows, trailing shards are empty.
    Other columns pass through, but existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    n_blocks = math.isqrt(docs.count()) + 1
    hashed = hash_rows(docs).withColumn("block", F.pmod("hash", F.lit(n_blocks)))
    source_sizes = np.zeros(n_blocks, np.int64)
    for block, size in hashed.groupBy("block").count().collect():
        source_sizes[block] = size

    schema = (
        hashed.select("row")
        .schema.add("shard", "long")
        .add("first_slot", "long")
        .add("draw", "long")
    )
    # Only identical rows may tie in the sort: a retry that swapped distinct rows would duplicate one and lose the other.
    source_blocks = hashed.repartition("block").sortWithinPartitions(
        "block", "hash", F.col("row").cast("string")
    )
    assigned = source_blocks.mapInArrow(
        partial(_assign_target_blocks, source_sizes, shards, seed % 2**64), schema
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", "first_slot").orderBy("draw", "row.doc_id")
    )
    with_slots = assigned.withColumn("slot", F.col("first_slot") + row_num - 1)
    return unpack_rows(with_slots, shard=F.col("shard").cast("int"), slot=F.col("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=<n>`` Parquet partition per shard without another shuffle. Each file is sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def run_shuffle_into_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 24-shard manifest with each document's shard and slot, and its post-shuffle size and checksum.

    Shards are balanced by row count, as recorded in ``law``. Changing the shard count resamples the assignment, so
    ``grown_shard`` (the assignment after adding one shard) is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return shuffle_into_shards(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _split_evenly(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def _assign_target_blocks(
    source_sizes: np.ndarray, shards: int, seed: int, batches: Batches
) -> Batches:
    """Assign each row a target block and a random sort key, ``draw``. Only target ids are permuted, not the rows."""
    blocks_per_shard = math.ceil(len(source_sizes) / shards)
    layout = [
        _split_evenly(size, blocks_per_shard)
        for size in _split_evenly(source_sizes.sum(), shards)
    ]
    target_sizes = np.concatenate(layout)
    first_slots = np.concatenate([offsets(sizes)[:-1] for sizes in layout])
    for source, source_batches in group_sorted_batches(batches, "block"):
        rng = np.random.default_rng([1, source, seed])
        transfer_counts = sample_transfer_counts(
            source, source_sizes, target_sizes, seed
        )
        remaining_targets = rng.permutation(
            np.arange(len(transfer_counts)).repeat(transfer_counts)
        )
        for batch in source_batches:
            targets = remaining_targets[: len(batch)]
            remaining_targets = remaining_targets[len(batch) :]
            if len(targets) < len(batch):
                raise ValueError("The input has gained rows since it was counted.")
            target_cols = {
                "shard": targets // blocks_per_shard,
                "first_slot": first_slots[targets],
            }
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    **target_cols,
                    "draw": rng.integers(2**63, size=len(batch)),
                }
            )
        if len(remaining_targets):
            raise ValueError("The input has lost rows since it was counted.")
