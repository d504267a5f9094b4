"""Build the rows that a feed inserts into each warehouse table.

Loads are insert-only and the first write of a key wins. Loading batches sequentially is therefore equivalent to
taking each key's earliest occurrence across all of them, so any number of batches can be loaded in one pass.
Every output row records its source batch in ``added_batch``.
"""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import to_wall_clock_timestamp
from hireloom.functions.salaries import to_stored_band
from hireloom.operators.dedup import dedup_keep_first
from hireloom.operators.ordering import Materializer, with_position
from hireloom.operators.picking import ROW_ID, look_up, pick_rows
from hireloom.operators.tagging import categorize_skills, explode_skill_mentions
from hireloom.operators.validation import first_broken, required_fields
from hireloom.schemas import COUNTER_COLUMNS, FEED_COLUMNS, WAREHOUSE_SCHEMAS
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import broadcast_if_small, is_auto_broadcastable

# Columns that define arrival order. ``file_id`` is null unless the rows were read from files.
ARRIVAL_ORDER_COLUMNS = ("batch_id", "file_id", "ingest_seq")

LOAD_NOTE = "Automated ETL run"


def select_feed_columns(raw: DataFrame) -> DataFrame:
    """Select the columns needed for a load. Input without a ``batch_id`` column is treated as a single batch."""
    defaults = {"batch_id": F.lit(1).cast("long"), "file_id": F.lit(None).cast("long")}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in raw.columns
    }
    return raw.withColumns(missing_columns).select(
        *ARRIVAL_ORDER_COLUMNS, *FEED_COLUMNS
    )


def select_valid_rows(deduped: DataFrame) -> DataFrame:
    """Return the deduplicated rows that have an id and a title."""
    return deduped.dropna(subset=["posting_id", "title"])


def select_rejected_rows(deduped: DataFrame) -> DataFrame:
    """Return rows missing an id or title, with the ``reason``. Plain null checks let the scan skip all-valid pages."""
    rules = required_fields()
    return deduped.filter(reduce(or_, rules.values())).withColumn(
        "reason", first_broken(rules)
    )


def _filter_to_feed_postings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Filter existing rows to the feed's postings. A broadcastable feed avoids shuffling the existing table."""
    return existing.join(incoming.select("posting_id"), "posting_id", "left_semi")


def _get_max_id(existing: DataFrame, id_column: str) -> Column:
    return existing.agg(F.coalesce(F.max(id_column), F.lit(0))).scalar()


def build_new_companies(
    existing: DataFrame, incoming: DataFrame, keep: Materializer = materialize
) -> DataFrame:
    """Build new companies from valid rows, assigning ids after the current maximum in arrival order.

    The company count grows with the feed, so ids are assigned in parallel; skills are few enough for a global window.
    """
    with_company = incoming.select(
        F.col("company").alias("company_name"), *ARRIVAL_ORDER_COLUMNS
    ).dropna(subset=["company_name"])
    first_seen = dedup_keep_first(with_company, ["company_name"], ARRIVAL_ORDER_COLUMNS)
    new_companies = first_seen.join(
        existing.select("company_name"), "company_name", "left_anti"
    )
    company_id = F.col("position") + _get_max_id(existing, "company_id")
    numbered = with_position(new_companies.orderBy(*ARRIVAL_ORDER_COLUMNS), keep=keep)
    return numbered.select(
        company_id.alias("company_id"),
        "company_name",
        F.col("batch_id").alias("added_batch"),
    )


def build_new_skills(
    existing: DataFrame, incoming: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Build new, categorized skills from tagged rows, assigning ids after the current maximum by batch and name."""
    first_seen = (
        explode_skill_mentions(incoming, "batch_id")
        .groupBy("skill_name")
        .agg(F.min("batch_id").alias("added_batch"))
    )
    new_skills = categorize_skills(
        first_seen.join(existing.select("skill_name"), "skill_name", "left_anti"),
        catalog,
    )
    skill_id = F.row_number().over(
        Window.orderBy("added_batch", "skill_name")
    ) + _get_max_id(existing, "skill_id")
    return new_skills.select(
        skill_id.alias("skill_id"), "skill_name", "skill_category", "added_batch"
    )


def build_new_postings(
    existing: DataFrame,
    incoming: DataFrame,
    companies: DataFrame,
    run_time: datetime,
    keep: Materializer = materialize,
) -> DataFrame:
    """Build new postings from cleaned, valid rows with a ``row_id``. ``companies`` must include the new companies.

    Deduplication uses only the key columns to avoid shuffling the text.
    """
    first_seen = dedup_keep_first(
        incoming.select("posting_id", "batch_id", ROW_ID), ["posting_id"], ["batch_id"]
    )
    existing_ids = existing.select("posting_id")
    # Without a broadcast the existing ids are shuffled anyway, so pre-filtering would only add a scan of the feed.
    if is_auto_broadcastable(incoming.select("posting_id")):
        existing_ids = _filter_to_feed_postings(existing_ids, incoming)
    new_keys = first_seen.join(existing_ids, "posting_id", "left_anti")
    company_ids = companies.select(F.col("company_name").alias("company"), "company_id")
    target_columns = {
        **to_stored_band(),
        "location_raw": F.col("location"),
        "posted_date": F.col("posted_date_parsed"),
        "loaded_at": to_wall_clock_timestamp(run_time),
        "added_batch": F.col("batch_id"),
    }
    new_postings = look_up(
        pick_rows(incoming, new_keys, keep), company_ids, "company", keep
    ).withColumns(target_columns)
    return new_postings.select(*WAREHOUSE_SCHEMAS["postings"].names, "added_batch")


def build_new_posting_skills(
    existing: DataFrame, incoming: DataFrame, skills: DataFrame
) -> DataFrame:
    """Build new skill links from tagged rows, even for existing postings. ``skills`` must include the new skills.

    Skill arrays are exploded after the shuffle, which moves several times less data than one row per link.
    """
    skill_lookup = broadcast_if_small(skills.select("skill_id", "skill_name"))
    existing_links = _filter_to_feed_postings(existing, incoming).join(
        skill_lookup, "skill_id"
    )
    linked_skills = existing_links.groupBy("posting_id").agg(
        F.collect_set("skill_name").alias("linked")
    )
    unlinked_skills = F.array_except("skills_found", F.coalesce("linked", F.array()))
    return (
        incoming.select("posting_id", "batch_id", "skills_found")
        .repartition("posting_id")
        .join(linked_skills, "posting_id", "left")
        .withColumn("skill_name", F.explode(unlinked_skills))
        .groupBy("posting_id", "skill_name")
        .agg(F.min("batch_id").alias("added_batch"))
        .join(skill_lookup, "skill_name")
        .select("posting_id", "skill_id", "added_batch")
    )


def build_new_log_rows(
    existing: DataFrame,
    counters: DataFrame,
    run_time: datetime,
    keep: Materializer = materialize,
) -> DataFrame:
    """Build one load log row per batch in ``counters``, assigning ids after the current maximum."""
    return with_position(counters.orderBy("batch_id"), keep=keep).select(
        (F.col("position") + _get_max_id(existing, "load_id")).alias("load_id"),
        to_wall_clock_timestamp(run_time).alias("run_timestamp"),
        *COUNTER_COLUMNS,
        F.lit(LOAD_NOTE).alias("notes"),
        F.col("batch_id").alias("added_batch"),
    )
