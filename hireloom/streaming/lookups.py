"""Lookups and compaction that keep a micro-batch's cost proportional to its size as the stored tables grow.

Small folders are compacted into larger ones sorted by posting id. Each micro-batch filters the stored rows on its own
ids, so predicate pushdown lets Parquet skip row groups and pages.
"""

import math
from collections.abc import Callable
from functools import partial, reduce
from itertools import batched
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.concurrency import run_concurrently
from hireloom.sources.store import TableStore

MAX_FOLDERS = 16
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Use IN lists for up to this many ids. Beyond that, filter on their min/max range and leave exact matching to the join.
MAX_IN_LIST_IDS = 500

# Spark pushes an IN list down to Parquet as individual values only up to this length.
_IN_PUSHDOWN_THRESHOLD = 10


def build_posting_id_prefilter(df: DataFrame) -> Column:
    """Build a scan predicate that matches every ``posting_id`` in ``df``, and possibly others."""
    ids = df.select("posting_id").dropna()
    distinct_ids = sorted(
        row.posting_id for row in ids.distinct().take(MAX_IN_LIST_IDS + 1)
    )
    if len(distinct_ids) > MAX_IN_LIST_IDS:
        return F.col("posting_id").between(
            *ids.agg(F.min("posting_id"), F.max("posting_id")).first()
        )
    return reduce(
        or_,
        (
            F.col("posting_id").isin(*chunk)
            for chunk in batched(distinct_ids, _IN_PUSHDOWN_THRESHOLD)
        ),
        F.lit(False),
    )


def lookup_stored_rows(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the stored rows whose ``posting_id`` appears in ``keys_df``."""
    return stored_df.filter(build_posting_id_prefilter(keys_df)).join(
        keys_df.select("posting_id").distinct(), "posting_id", "left_semi"
    )


def compact_small_folders(
    store: TableStore,
    max_folders: int = MAX_FOLDERS,
    prune: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Compact the newest folders of each table that has more than ``max_folders``.

    An older folder is included only once the newer ones add up to its size, so large folders are rarely rewritten.
    """
    change = store.begin()
    tables_to_compact = {
        table: count
        for table, entry in change.tables.items()
        if (count := len(entry["written"])) > max_folders
    }

    def compact_table(table: str) -> None:
        sizes = [
            store.files.size(folder)
            for folder in reversed(change.folders(table)[-tables_to_compact[table] :])
        ]
        candidate_counts = (
            index + 1 for index, size in enumerate(sizes) if size <= sum(sizes[:index])
        )
        num_folders = max([len(sizes) - max_folders + 1, *candidate_counts])
        num_files = math.ceil(sum(sizes[:num_folders]) / TARGET_FILE_BYTES)

        def cluster_by_key(df: DataFrame) -> DataFrame:
            key = "posting_id" if "posting_id" in df.columns else df.columns[0]
            partitioned = df.repartitionByRange(num_files, key)
            return (prune(partitioned) if prune else partitioned).sortWithinPartitions(
                key
            )

        change.rewrite_newest(table, num_folders, cluster_by_key)

    if tables_to_compact:
        run_concurrently(
            store.spark, [partial(compact_table, table) for table in tables_to_compact]
        )
        change.commit()
