"""Load directories of scraped CSV files into the warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.dictionaries import Dictionaries
from hireloom.operators.validation import constraints, first_broken
from hireloom.plans.load import (
    StagedFeed,
    merge_feed,
    build_single_batch_df,
    stage_feed,
    read_stored_postings,
)
from hireloom.sources.csv_feed import CsvFeed, read_feed_csv, unpacked_feed
from hireloom.sources.scratch import Scratch, new_output_path
from hireloom.sources.store import Snapshot, TableStore
from hireloom.warehouse import ensure_warehouse_tables


def full_load(store: TableStore, csv_dir: str, dictionaries: Dictionaries) -> Snapshot:
    """Rebuild the warehouse from all files in a directory, treated as a single batch.

    The five tables are recreated and populated in one transaction. On failure the error propagates and readers
    still see the previous warehouse.
    """
    return load_csv(store, csv_dir, dictionaries, fresh=True)


def load_csv(
    store: TableStore, csv_dir: str, dictionaries: Dictionaries, fresh: bool = False
) -> Snapshot:
    """Load all files in a directory into the warehouse as a single batch."""
    txn = store.begin(fresh)
    ensure_warehouse_tables(txn)
    with Scratch(store.spark) as scratch:
        feed = read_feed_csv(store.spark, csv_dir, scratch.keep)
        staged = stage_feed(
            feed.records.withColumnRenamed("record_no", "ingest_seq"),
            dictionaries,
            scratch,
        )
        txn.append("quarantined_records", feed.overlong)
        merge_feed(
            txn, staged, dictionaries, scratch, build_single_batch_df(store.spark)
        )
    return txn.commit()


def stage_files(
    feed: CsvFeed, dictionaries: Dictionaries, scratch: Scratch
) -> StagedFeed:
    """Stage each file as a separate batch, using its ``file_id`` as the ``batch_id``."""
    raw_df = feed.records.withColumns(
        {"batch_id": F.col("file_id"), "ingest_seq": F.col("record_no")}
    )
    return stage_feed(raw_df, dictionaries, scratch)


def count_rows_per_file(table_df: DataFrame, count_column: str) -> DataFrame:
    """Count the rows each file inserted into a warehouse table."""
    return table_df.groupBy(F.col("added_batch").alias("file_id")).agg(
        F.count("*").alias(count_column)
    )


def strict_load(
    store: TableStore, csv_dir: str, dictionaries: Dictionaries
) -> DataFrame:
    """Load each file as its own batch, rejecting the whole file if any deduplicated record violates a constraint.

    Returns each file's ``status``, its most severe rejection ``reason`` and the number of postings it added. The
    same rows are appended to the store's ``file_outcomes`` table.
    """
    txn = store.begin()
    ensure_warehouse_tables(txn)
    with Scratch(store.spark) as scratch:
        feed = read_feed_csv(store.spark, csv_dir, scratch.keep)
        staged = stage_files(feed, dictionaries, scratch)
        reason = first_broken(
            {
                name: F.bool_or(is_violated)
                for name, is_violated in constraints().items()
            }
        )
        reasons_df = staged.kept.groupBy("file_id").agg(reason.alias("reason"))
        validation_df = scratch.keep(
            feed.files.select("file_id").join(reasons_df, "file_id", "left")
        )
        accepted_df = validation_df.filter(F.col("reason").isNull()).select(
            F.col("file_id").alias("batch_id")
        )
        txn.append("quarantined_records", feed.overlong)
        valid_feed = replace(
            staged, kept=staged.kept.join(accepted_df, "batch_id", "left_semi")
        )
        merge_feed(txn, valid_feed, dictionaries, scratch, accepted_df)
        outcomes_df = validation_df.join(
            count_rows_per_file(txn.added("postings"), "postings_added"),
            "file_id",
            "left",
        ).select(
            "file_id",
            F.when(F.col("reason").isNull(), "loaded")
            .otherwise("rejected")
            .alias("status"),
            "reason",
            F.coalesce("postings_added", F.lit(0)).alias("postings_added"),
        )
        txn.append("file_outcomes", outcomes_df)
    return txn.commit().added("file_outcomes")


def run_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse from the archived CSV files and return its postings."""
    store = TableStore(spark, new_output_path(spark, "warehouse"))
    with unpacked_feed(spark, data_dir) as csv_dir:
        snapshot = full_load(store, csv_dir, Dictionaries.read(spark, data_dir))
    return read_stored_postings(snapshot).drop("inserted_batch")


def run_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived CSV files into a new warehouse with constraints enforced and return each file's outcome."""
    store = TableStore(spark, new_output_path(spark, "warehouse"))
    with unpacked_feed(spark, data_dir) as csv_dir:
        return strict_load(store, csv_dir, Dictionaries.read(spark, data_dir))
