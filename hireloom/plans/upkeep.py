"""Warehouse maintenance: cascading deletes, backfills, re-tagging and compaction."""

from functools import partial, reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.concurrency import run_concurrently
from hireloom.dictionaries import Dictionaries
from hireloom.functions.salaries import to_stored_band
from hireloom.functions.text import is_blank
from hireloom.operators.cleaning import clean_dates, clean_salaries
from hireloom.operators.skill_sets import collect_posting_skill_sets, with_skill_name
from hireloom.operators.tagging import tag_skills
from hireloom.plans.load import merge_skills
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.store import Change, Snapshot, TableStore
from hireloom.sources.tables import (
    broadcast_if_small,
    read_table,
    ensure_min_partitions,
)
from hireloom.warehouse import shallow_clone_warehouse

# Tables affected by a removal request, mapped to the join keys used to delete their rows.
REMOVAL_KEYS = {
    "postings": ("posting_id",),
    "skills": ("skill_id",),
    "posting_skills": ("skill_id", "posting_id"),
}

# Fields eligible for backfill, mapped to the columns that must come from the same source record.
FILLABLE_FIELDS = {
    "posted_date": ["posted_date"],
    "salary": ["salary_min_lpa", "salary_max_lpa"],
    "description": ["description"],
}


def cascade_delete(store: TableStore, requests: DataFrame) -> Snapshot:
    """Delete the postings and skills in ``requests``, along with their posting-skill links, in one transaction.

    Null, unknown and duplicate IDs have no effect.
    """
    txn = store.begin()
    remove_requested(txn, requests)
    return txn.commit()


def remove_requested(txn: Change, requests: DataFrame) -> None:
    """Apply removal requests within an open transaction."""

    def delete_from(table: str) -> None:
        df = txn.read(table)
        for key in REMOVAL_KEYS[table]:
            df = df.join(ids_to_delete[key], key, "left_anti")
        txn.replace(table, df.select(*txn.read(table).columns))

    with Scratch(requests.sparkSession) as scratch:
        ids_to_delete = {
            key: scratch.keep(requests.select(key).dropna().distinct())
            for key in ("posting_id", "skill_id")
        }
        run_concurrently(
            requests.sparkSession,
            [partial(delete_from, table) for table in REMOVAL_KEYS],
        )


def filter_unknown_skill_ids(requests: DataFrame, skills: DataFrame) -> DataFrame:
    """Null out requested skill IDs missing from ``skills``, since a later load may assign them to other skills."""
    known_ids = skills.select("skill_id", F.col("skill_id").alias("known_id"))
    return (
        requests.join(known_ids, "skill_id", "left")
        .withColumn("skill_id", F.col("known_id"))
        .drop("known_id")
    )


def retag_stored_postings(store: TableStore, dictionaries: Dictionaries) -> DataFrame:
    """Re-tag all stored descriptions and insert missing skills and posting-skill links. No links are deleted.

    Returns every link with its ``status``: ``added``, ``confirmed``, or ``unsupported`` if the given dictionaries do
    not match the skill in the description.
    """
    txn = store.begin()
    descriptions = ensure_min_partitions(
        txn.read("postings").select("posting_id", "description")
    )
    tagged = materialize(tag_skills(descriptions, dictionaries).drop("description"))
    merge_skills(
        txn, tagged.withColumn("batch_id", F.lit(None).cast("long")), dictionaries
    )
    snapshot = txn.commit()

    added_skill_sets = collect_posting_skill_sets(
        snapshot.added("posting_skills")
    ).withColumnRenamed("skill_ids", "added_ids")
    links = (
        collect_posting_skill_sets(snapshot.read("posting_skills"))
        .join(added_skill_sets, "posting_id", "left")
        .join(tagged, "posting_id", "left")
        .withColumn("skill_id", F.explode("skill_ids"))
    )
    status = (
        F.when(F.array_contains("added_ids", F.col("skill_id")), "added")
        .when(F.array_contains("skills_found", F.col("skill_name")), "confirmed")
        .otherwise("unsupported")
    )
    links_with_names = with_skill_name(
        links, broadcast_if_small(snapshot.read("skills"))
    )
    return links_with_names.select("posting_id", "skill_name", status.alias("status"))


def backfill_stored_postings(store: TableStore, raw_df: DataFrame) -> Snapshot:
    """Backfill each stored posting's missing date, salary and description from the earliest record with that field.

    Existing values are never overwritten and no postings are inserted, so the backfill is idempotent. The
    ``backfills`` table logs each updated posting's ``filled_fields``.
    """
    txn = store.begin()
    postings = txn.read("postings")
    is_missing = _build_missing_field_conditions()
    parsed = clean_salaries(clean_dates(raw_df.filter(F.col("posting_id").isNotNull())))
    source_records = parsed.withColumns(
        {**to_stored_band(), "posted_date": F.col("posted_date_parsed")}
    )
    first_value_aggs = (
        F.min_by(
            F.struct(*columns), F.when(~is_missing[field], F.col("ingest_seq"))
        ).alias(f"new_{field}")
        for field, columns in FILLABLE_FIELDS.items()
    )
    fill_values = {
        f"new_{field}": F.when(is_missing[field], F.col(f"new_{field}"))
        for field in FILLABLE_FIELDS
    }
    filled_fields = F.concat_ws(
        "|", *(F.when(F.isnotnull(f"new_{field}"), field) for field in FILLABLE_FIELDS)
    )
    update_exprs = {
        name: F.coalesce(f"new_{field}.{name}", name)
        for field in is_missing
        for name in FILLABLE_FIELDS[field]
    }
    with Scratch(store.spark) as scratch:
        updates = scratch.keep(
            postings.filter(reduce(or_, is_missing.values()))
            .join(
                source_records.groupBy("posting_id").agg(*first_value_aggs),
                "posting_id",
            )
            .withColumns(fill_values)
            .select("posting_id", *fill_values, filled_fields.alias("filled_fields"))
            .filter(F.col("filled_fields") != "")
        )
        txn.append("backfills", updates.select("posting_id", "filled_fields"))
        if not updates.isEmpty():
            txn.replace(
                "postings",
                postings.join(updates, "posting_id", "left").withColumns(update_exprs)[
                    postings.columns
                ],
            )
    return txn.commit()


def _build_missing_field_conditions() -> dict[str, Column]:
    is_salary_missing = F.isnull("salary_min_lpa") & F.isnull("salary_max_lpa")
    return {
        "posted_date": F.isnull("posted_date"),
        "salary": is_salary_missing,
        "description": is_blank("description"),
    }


def compact(store: TableStore, max_folders: int = 32) -> Snapshot:
    """Compact each table that spans more than ``max_folders`` folders, leaving its rows unchanged."""
    txn = store.begin()
    fragmented_tables = [
        table for table in txn.tables if len(txn.folders(table)) > max_folders
    ]
    run_concurrently(
        store.spark,
        [partial(txn.replace, table, txn.read(table)) for table in fragmented_tables],
    )
    return txn.commit()


def run_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the removal requests and return the keys of all remaining postings, skills and links."""
    snapshot = cascade_delete(
        shallow_clone_warehouse(spark, data_dir),
        read_table(spark, data_dir, "removal_requests"),
    )
    remaining_keys = [
        snapshot.read(name).select(F.lit(name).alias("table_name"), *keys)
        for name, keys in REMOVAL_KEYS.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), remaining_keys
    )


def run_retag_stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-tag the stored postings with the current dictionaries and return the status of every posting-skill link."""
    return retag_stored_postings(
        shallow_clone_warehouse(spark, data_dir), Dictionaries.read(spark, data_dir)
    )


def run_backfill_stored_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the stored postings from the feed and return each posting's fillable columns and ``filled_fields``."""
    snapshot = backfill_stored_postings(
        shallow_clone_warehouse(spark, data_dir),
        read_table(spark, data_dir, "raw_postings"),
    )
    postings = snapshot.read("postings").select(
        "posting_id", *chain(*FILLABLE_FIELDS.values())
    )
    return postings.join(snapshot.added("backfills"), "posting_id", "left").fillna(
        {"filled_fields": ""}
    )
