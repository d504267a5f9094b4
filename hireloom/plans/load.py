"""Load raw feeds into the warehouse.

Each batch is deduplicated to its first row per posting. Rows missing an ID or title are quarantined. Loads are
insert-only: new companies, skills, postings and posting-skill links are added, so an existing posting keeps its
fields but can gain skills. Every batch is logged. Loads are atomic, and idempotent except for the load log.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.concurrency import run_concurrently
from hireloom.dictionaries import Dictionaries
from hireloom.functions.text import join_with_pipes
from hireloom.operators import inserts
from hireloom.operators.audit import (
    BLANK_FLAGS,
    audit_batches,
    compute_audit_counters,
    with_blank_flags,
)
from hireloom.operators.cleaning import clean_fields, parse_fields
from hireloom.operators.dedup import dedup_keep_first
from hireloom.operators.picking import ROW_ID, pick_rows, with_row_ids
from hireloom.operators.skill_sets import get_links_with_skill_details
from hireloom.operators.tagging import tag_skills
from hireloom.schemas import COUNTER_COLUMNS, FEED_COLUMNS
from hireloom.sources.scratch import Scratch
from hireloom.sources.store import ZSTD_PARQUET, Change, Snapshot, TableStore
from hireloom.sources.tables import (
    create_local_table,
    read_table,
    ensure_min_partitions,
)
from hireloom.warehouse import (
    Warehouse,
    ensure_warehouse_tables,
    shallow_clone_warehouse,
)


@dataclass(frozen=True)
class StagedFeed:
    """Cleaned rows deduplicated within each batch (``kept``), and per-batch audit counts (``counters``)."""

    kept: DataFrame
    counters: DataFrame


def load_feed(
    store: TableStore,
    raw_df: DataFrame,
    dictionaries: Dictionaries,
    fresh: bool = False,
    run_time: datetime | None = None,
) -> Snapshot:
    """Load ``raw_df`` in ascending ``batch_id`` order, or as a single batch if that column is missing.

    With ``fresh`` the load starts from empty tables, which replace the existing ones only if it succeeds.
    """
    txn = store.begin(fresh)
    with Scratch(store.spark) as scratch:
        staged = stage_feed(raw_df, dictionaries, scratch)
        batches_df = (
            None if "batch_id" in raw_df.columns else build_single_batch_df(store.spark)
        )
        merge_feed(txn, staged, dictionaries, scratch, batches_df, run_time)
    return txn.commit()


def build_single_batch_df(spark: SparkSession) -> DataFrame:
    """Return a one-row ``batch_id`` DataFrame for a feed loaded as a single batch."""
    return create_local_table(spark, [(1,)], "batch_id long")


def deduplicate_within_batches(feed_df: DataFrame) -> DataFrame:
    """Keep the first row per posting in each batch."""
    return dedup_keep_first(
        feed_df, ["batch_id", "posting_id"], ["file_id", "ingest_seq"]
    )


def stage_feed(
    raw_df: DataFrame, dictionaries: Dictionaries, scratch: Scratch
) -> StagedFeed:
    """Clean and deduplicate the feed once, for reuse by all target tables.

    All rows, including duplicates, are cleaned map-side, and only their keys are shuffled for deduplication.
    """
    cleaned_df = with_blank_flags(
        clean_fields(
            ensure_min_partitions(inserts.select_feed_columns(raw_df)), dictionaries
        )
    )
    rows_df = scratch.keep(with_row_ids(cleaned_df), **ZSTD_PARQUET.write_options)
    keys_df = rows_df.select(
        *inserts.ARRIVAL_ORDER_COLUMNS, "posting_id", ROW_ID, *BLANK_FLAGS
    )
    deduped_keys_df = scratch.keep(
        deduplicate_within_batches(keys_df).select(
            "batch_id", ROW_ID, "copies", *BLANK_FLAGS
        )
    )
    return StagedFeed(
        pick_rows(rows_df, deduped_keys_df, scratch.keep),
        compute_audit_counters(deduped_keys_df, "batch_id"),
    )


def merge_feed(
    txn: Change,
    staged: StagedFeed,
    dictionaries: Dictionaries,
    scratch: Scratch,
    batches_df: DataFrame | None = None,
    run_time: datetime | None = None,
    relevant: Column | str = "true",
) -> None:
    """Merge staged rows within an open transaction. ``batches_df`` lists the batches to log, if some may be empty.

    The ``relevant`` predicate limits which existing postings and links are read; it must match all staged postings.
    """
    run_time = run_time or datetime.now(UTC)
    ensure_warehouse_tables(txn)
    valid_df = inserts.select_valid_rows(staged.kept)

    def append_log_rows() -> None:
        counters_df = staged.counters
        if batches_df is not None:
            counters_df = batches_df.join(counters_df, "batch_id", "left").fillna(
                0, list(COUNTER_COLUMNS)
            )
        txn.append(
            "load_log",
            inserts.build_new_log_rows(
                txn.read("load_log"), counters_df, run_time, scratch.keep
            ),
        )

    run_concurrently(
        valid_df.sparkSession,
        [
            lambda: merge_postings(txn, valid_df, scratch, run_time, relevant),
            lambda: merge_skills(txn, valid_df, dictionaries, relevant),
            append_log_rows,
            lambda: txn.append(
                "quarantined_rows", inserts.select_rejected_rows(staged.kept)
            ),
        ],
    )


def merge_postings(
    txn: Change,
    parsed_df: DataFrame,
    scratch: Scratch,
    run_time: datetime,
    relevant: Column | str = "true",
) -> None:
    """Insert new companies and postings in an open transaction. ``parsed_df`` must be materialized with ``row_id``."""
    txn.append(
        "companies",
        inserts.build_new_companies(txn.read("companies"), parsed_df, scratch.keep),
    )
    existing_df = txn.read("postings").filter(relevant)
    txn.append(
        "postings",
        inserts.build_new_postings(
            existing_df, parsed_df, txn.read("companies"), run_time, scratch.keep
        ),
    )


def merge_skills(
    txn: Change,
    tagged_df: DataFrame,
    dictionaries: Dictionaries,
    relevant: Column | str = "true",
) -> None:
    """Insert new skills and posting-skill links from tagged rows in an open transaction."""
    txn.append(
        "skills",
        inserts.build_new_skills(
            txn.read("skills"), tagged_df, dictionaries.skill_catalog
        ),
    )
    existing_df = txn.read("posting_skills").filter(relevant)
    txn.append(
        "posting_skills",
        inserts.build_new_posting_skills(existing_df, tagged_df, txn.read("skills")),
    )


def with_company_and_skill_names(
    postings_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add ``company_name`` and a pipe-delimited ``skills`` string to each posting."""
    skills_df = (
        get_links_with_skill_details(warehouse)
        .groupBy("posting_id")
        .agg(F.sort_array(F.collect_set("skill_name")).alias("skills"))
    )
    enriched_df = postings_df.join(warehouse.companies, "company_id", "left").join(
        skills_df, "posting_id", "left"
    )
    return enriched_df.withColumn("skills", join_with_pipes("skills"))


def read_stored_postings(snapshot: Snapshot) -> DataFrame:
    """Return stored postings with company and skill names and ``inserted_batch``, excluding the description."""
    return with_company_and_skill_names(
        snapshot.read("postings"), Warehouse.of(snapshot)
    ).select(
        "posting_id",
        "title",
        "company_id",
        "company_name",
        "location_raw",
        "location_clean",
        "posted_date",
        "salary_min_lpa",
        "salary_max_lpa",
        "source",
        "skills",
        F.col("added_batch").alias("inserted_batch"),
    )


def _read_loadable_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    feed_df = inserts.select_feed_columns(read_table(spark, data_dir, "raw_postings"))
    return inserts.select_valid_rows(
        deduplicate_within_batches(
            feed_df.select(
                *inserts.ARRIVAL_ORDER_COLUMNS, "posting_id", "title", *columns
            )
        )
    )


def run_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's batches on top of the existing warehouse and return all its postings."""
    raw_df = read_table(spark, data_dir, "raw_postings")
    snapshot = load_feed(
        shallow_clone_warehouse(spark, data_dir),
        raw_df,
        Dictionaries.read(spark, data_dir),
    )
    return read_stored_postings(snapshot).drop("company_id")


def run_load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the feed's postings and companies and return the full ``postings`` table without ``loaded_at``."""
    txn = shallow_clone_warehouse(spark, data_dir).begin()
    valid_df = _read_loadable_rows(spark, data_dir, *FEED_COLUMNS[2:])
    with Scratch(spark) as scratch:
        parsed_df = scratch.keep(
            with_row_ids(
                parse_fields(
                    valid_df, read_table(spark, data_dir, "location_spellings")
                )
            )
        )
        merge_postings(txn, parsed_df, scratch, datetime.now(UTC))
    return txn.commit().read("postings").drop("loaded_at")


def run_load_posting_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the feed's posting-skill links and skills and return the full ``posting_skills`` table."""
    txn = shallow_clone_warehouse(spark, data_dir).begin()
    dictionaries = Dictionaries.read(spark, data_dir)
    with Scratch(spark) as scratch:
        tagged_df = tag_skills(
            _read_loadable_rows(spark, data_dir, "description"), dictionaries
        )
        merge_skills(
            txn,
            scratch.keep(tagged_df.select("posting_id", "batch_id", "skills_found")),
            dictionaries,
        )
    return txn.commit().read("posting_skills")


def run_load_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the feed's companies and return the full ``companies`` table."""
    txn = shallow_clone_warehouse(spark, data_dir).begin()
    valid_df = _read_loadable_rows(spark, data_dir, "company")
    with Scratch(spark) as scratch:
        txn.append(
            "companies",
            inserts.build_new_companies(txn.read("companies"), valid_df, scratch.keep),
        )
    return txn.commit().read("companies")


def run_load_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the feed's skills and return the full ``skills`` table."""
    txn = shallow_clone_warehouse(spark, data_dir).begin()
    dictionaries = Dictionaries.read(spark, data_dir)
    tagged_df = tag_skills(
        _read_loadable_rows(spark, data_dir, "description"), dictionaries
    )
    txn.append(
        "skills",
        inserts.build_new_skills(
            txn.read("skills"), tagged_df, dictionaries.skill_catalog
        ),
    )
    return txn.commit().read("skills")


def run_append_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the feed's batches without loading them and return the full load log, excluding the run timestamp."""
    txn = shallow_clone_warehouse(spark, data_dir).begin()
    counters_df = audit_batches(read_table(spark, data_dir, "raw_postings"))
    with Scratch(spark) as scratch:
        log_rows_df = inserts.build_new_log_rows(
            txn.read("load_log"), counters_df, datetime.now(UTC), scratch.keep
        )
        txn.append("load_log", log_rows_df)
    return txn.commit().read("load_log").select("load_id", *COUNTER_COLUMNS, "notes")
