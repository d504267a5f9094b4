"""Streaming ingestion: load CSV files into the warehouse and clean a live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.dictionaries import Dictionaries
from hireloom.functions.text import join_with_pipes
from hireloom.operators.cleaning import clean_fields
from hireloom.plans.csv_load import count_rows_per_file, stage_files
from hireloom.plans.load import merge_feed
from hireloom.schemas import COUNTER_COLUMNS
from hireloom.sources.csv_feed import (
    parse_files,
    scan_files,
    unpack_files,
    with_line_numbers,
)
from hireloom.sources.many_files import read_many_files
from hireloom.sources.scratch import Scratch, new_output_path
from hireloom.sources.store import Change, Snapshot, TableStore
from hireloom.sources.tables import read_table
from hireloom.streaming.lookups import build_posting_id_prefilter
from hireloom.streaming.replay import (
    build_file_stream_reader,
    create_inbox,
    replay,
    replay_feed,
)
from hireloom.streaming.sink import emit_new_keys, write_to_store
from hireloom.warehouse import init_warehouse

CLEANED_COLUMNS = (
    "posting_id",
    "ingest_seq",
    "title",
    "company",
    "source",
    "posted_date_parsed",
    "salary_min_lpa",
    "salary_max_lpa",
    "location_clean",
    "skills_found",
)


def stream_csv_load(
    spark: SparkSession,
    csv_folder: str,
    location: str,
    dictionaries: Dictionaries,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each new file in ``csv_folder`` into the warehouse exactly once, as a batch with its own log row.

    Files are processed oldest first, up to ``max_files`` per micro-batch, and in ``file_id`` order within each one.
    """

    def load_batch(change: Change, batch_df: DataFrame) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            scanned = scratch.keep(with_line_numbers(batch_df))
            used_ids = change.read("load_log").select("added_batch")
            feed = parse_files(
                scanned.filter("NOT is_large"),
                scanned.filter("is_large"),
                scratch.keep,
                used_ids,
            )
            change.append("quarantined_records", feed.overlong)
            batch_ids = feed.files.select(F.col("file_id").alias("batch_id"))
            staged = stage_files(feed, dictionaries, scratch)
            merge_feed(
                change,
                staged,
                dictionaries,
                scratch,
                batch_ids,
                relevant=build_posting_id_prefilter(staged.kept),
            )

    store = TableStore(spark, location)
    if store.latest_version() == 0:
        init_warehouse(store)
    file_stream = read_many_files(
        spark,
        lambda session: scan_files(
            lambda: build_file_stream_reader(session, max_files), csv_folder
        ),
    )
    return write_to_store(
        file_stream, location, "csv_load", load_batch, interval=interval
    )


def loaded_files(snapshot: Snapshot) -> DataFrame:
    """Return each file in the load log with its counters and the number of postings and links it added."""
    load_log = (
        snapshot.read("load_log")
        .select(F.col("added_batch").alias("file_id"), *COUNTER_COLUMNS)
        .dropna(subset=["file_id"])
    )
    return (
        load_log.join(
            count_rows_per_file(snapshot.read("postings"), "postings_added"),
            "file_id",
            "left",
        )
        .join(
            count_rows_per_file(snapshot.read("posting_skills"), "links_added"),
            "file_id",
            "left",
        )
        .fillna({"postings_added": 0, "links_added": 0})
    )


def stream_clean_postings(
    feed: DataFrame,
    location: str,
    dictionaries: Dictionaries,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each posting's first occurrence to ``cleaned_postings`` and rows without an id to ``quarantined_rows``.

    The deduplication state tracks ids rather than full rows. A marker for each new id is unioned with the feed, and
    only the marked rows are cleaned.
    """
    has_id = F.col("posting_id").isNotNull()
    markers = emit_new_keys(
        feed.filter(has_id), ["posting_id"], F.min("ingest_seq").alias("first_seq")
    )

    def append_batch(change: Change, batch_df: DataFrame) -> None:
        with Scratch(batch_df.sparkSession) as scratch:
            batch_df = scratch.keep(batch_df)
            first_seqs = batch_df.select(
                F.col("first_seq").alias("ingest_seq")
            ).dropna()
            cleaned = clean_fields(
                batch_df.join(first_seqs, "ingest_seq", "left_semi"), dictionaries
            )
            change.append("cleaned_postings", cleaned.select(*CLEANED_COLUMNS))
            change.append(
                "quarantined_rows",
                batch_df.filter(~has_id).select(
                    *feed.columns, F.lit("missing_id").alias("reason")
                ),
            )

    feed_with_markers = feed.unionByName(markers, allowMissingColumns=True)
    return write_to_store(
        feed_with_markers, location, "clean_postings", append_batch, "update", interval
    )


def run_stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archived CSV files into a new warehouse and return per-file load metrics."""
    location = new_output_path(spark, "warehouse")
    dictionaries = Dictionaries.read(spark, data_dir)
    with Scratch(spark) as scratch:
        inbox = create_inbox(
            read_table(spark, data_dir, "feed_files"), scratch.new_path(), unpack_files
        )
        replay(
            lambda: stream_csv_load(spark, inbox.folder, location, dictionaries), inbox
        )
    return loaded_files(TableStore(spark, location).snapshot())


def run_stream_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored feed through the cleaning job and return the cleaned table."""
    snapshot = replay_feed(
        spark, data_dir, stream_clean_postings, Dictionaries.read(spark, data_dir)
    )
    return snapshot.read("cleaned_postings").withColumn(
        "skills_found", join_with_pipes("skills_found")
    )
