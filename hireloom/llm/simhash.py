"""Near-duplicate document detection with SimHash.

Texts are ASCII-lowercased, split on ASCII whitespace and converted to shingles of consecutive words. A fingerprint bit
is set if it is set in more than half of the shingles' XXH64 hashes. Documents are linked if their fingerprints are
within a maximum Hamming distance, and groups are the connected components. No pair within that distance is missed.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.llm.corpus import read_corpus, unpack_rows, pack_row
from hireloom.llm.gray_index import find_spanning_edges
from hireloom.operators.components import connected_components
from hireloom.operators.skew import salted_join
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import ensure_min_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash(text: Column | str, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint as a long.

    Every occurrence of a shingle counts. A text shorter than ``shingle_size`` words forms a single shingle; a text that
    is null or has no words hashes to 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py() or b"", shingle_size) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(
        (F.col(text) if isinstance(text, str) else text).cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` (its group's minimum id) and ``group_size``.

    Null and empty texts have fingerprint 0 and are grouped like any others; long texts are not truncated. Duplicate
    rows are preserved. Rows with a null id are grouped too, but ``component_id`` is null only if every id in the group
    is null. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    with Scratch(docs.sparkSession) as scratch:
        members = materialize(_assign_groups(docs, shingle_size, max_distance, scratch))
    groups = members.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("group_size")
    )
    joined = salted_join(members, groups, ["root"], "doc_id")
    return joined.select("doc_id", "fingerprint", "component_id", "group_size")


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Deduplicate to exactly one row per group, keeping the row with the smallest id and all its columns.

    Ties on the id are broken by row content, so the result does not depend on partitioning.
    """
    row_key = {
        "unnamed": F.isnull("doc_id"),
        "id": F.zeroifnull("doc_id"),
        "text_hash": F.col("text_hash"),
    }
    with Scratch(docs.sparkSession) as scratch:
        members = _assign_groups(docs, shingle_size, max_distance, scratch).withColumns(
            row_key
        )
        min_keys = materialize(
            members.groupBy("root")
            .agg(F.min(F.struct(*row_key)).alias("first"))
            .select("first.*")
        )
    keyed = docs.select(
        pack_row(), "doc_id", F.xxhash64("text").alias("text_hash")
    ).withColumns(row_key)
    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_num = F.row_number().over(Window.partitionBy(*row_key).orderBy(tiebreaker))
    # Spark drops duplicates within each task before the window's shuffle, and the join reuses that partitioning.
    return unpack_rows(
        keyed.withColumn("copy", row_num)
        .filter(F.col("copy") == 1)
        .join(min_keys, list(row_key))
    )


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, with its fingerprint formatted as 16 hex digits."""
    groups = find_near_duplicate_groups(
        ensure_min_partitions(read_corpus(spark, data_dir))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _assign_groups(
    docs: DataFrame, shingle_size: int, max_distance: int, scratch: Scratch
) -> DataFrame:
    """Label each document with its group's ``root`` fingerprint. Exact duplicates share a fingerprint, indexed once."""
    fingerprint = simhash("text", shingle_size).alias("fingerprint")
    hashed = scratch.keep(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint)
    )
    edges = find_spanning_edges(hashed, max_distance, scratch)
    roots = connected_components(edges, scratch.keep).toDF("fingerprint", "root")
    joined = salted_join(hashed, roots, ["fingerprint"], "doc_id", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_size, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()
