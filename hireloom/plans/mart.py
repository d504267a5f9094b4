"""Single-batch pipelines that turn a raw feed into cleaned postings, a denormalized mart or summary reports."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.concurrency import run_concurrently
from hireloom.dictionaries import STARTER_SKILLS, Dictionaries
from hireloom.functions.numbers import compute_decimal_means
from hireloom.functions.text import join_with_pipes
from hireloom.operators.audit import (
    BLANK_FLAGS,
    compute_audit_counters,
    with_blank_flags,
)
from hireloom.operators.cleaning import clean_postings
from hireloom.operators.ordering import Materializer, with_position
from hireloom.operators.tagging import categorize_skills, explode_skill_mentions
from hireloom.reports.demand import SHORT_GAP_LABEL, gap_status
from hireloom.schemas import FEED_COLUMNS
from hireloom.sources.scratch import Scratch, materialize, new_output_path
from hireloom.sources.store import Snapshot, TableStore
from hireloom.sources.tables import broadcast_if_small, read_table

FLAT_COLUMNS = (
    "posting_id",
    "title",
    "company",
    "location_clean",
    "posted_date",
    "salary_min_lpa",
    "salary_max_lpa",
    "source",
)


@dataclass(frozen=True)
class Mart:
    """Denormalized postings and their skills, with per-skill aggregates and the batch's audit counters."""

    postings: DataFrame
    skills: DataFrame
    skill_totals: DataFrame
    counters: DataFrame

    @classmethod
    def from_feed(
        cls,
        raw_df: DataFrame,
        dictionaries: Dictionaries,
        keep: Materializer | None = materialize,
    ) -> Self:
        """Build the mart from a raw feed, retaining rows without a title and dropping the row with a null ID.

        ``keep`` materializes the cleaned feed so it is computed once. If it is None, each read recomputes only the
        columns it needs.
        """
        cleaned = with_blank_flags(clean_postings(raw_df, dictionaries))
        cleaned = cleaned.withColumn("posted_date", F.col("posted_date_parsed"))
        cleaned = cleaned.select(*FLAT_COLUMNS, "skills_found", "copies", *BLANK_FLAGS)
        cleaned = keep(cleaned) if keep else cleaned
        valid_postings = cleaned.filter(F.col("posting_id").isNotNull())
        mentions = explode_skill_mentions(
            valid_postings, "posting_id", "salary_max_lpa"
        )
        catalog = broadcast_if_small(dictionaries.skill_catalog)
        skills = categorize_skills(mentions, catalog).select(
            "posting_id", "skill_name", "skill_category"
        )
        return cls(
            valid_postings.select(*FLAT_COLUMNS),
            skills,
            _aggregate_skill_totals(mentions),
            compute_audit_counters(cleaned),
        )

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        """Read the mart from a store snapshot."""
        postings = snapshot.read("flat_postings")
        skills = snapshot.read("flat_skills")
        return cls(
            postings,
            skills,
            _aggregate_skill_totals(skills.join(postings, "posting_id")),
            snapshot.read("counters"),
        )


def _aggregate_skill_totals(mentions: DataFrame) -> DataFrame:
    """Compute posting counts and the mean maximum salary per skill.

    Exact decimal arithmetic is slow, so rows are pre-aggregated by skill and salary.
    """
    means = compute_decimal_means(
        mentions.groupBy("skill_name", "salary_max_lpa").count(),
        "skill_name",
        "salary_max_lpa",
        1,
    )
    return means.toDF("skill_name", "n", "postings_with_salary", "avg_max_lpa")


def write_cleaned_batch(
    store: TableStore, raw_df: DataFrame, dictionaries: Dictionaries
) -> Snapshot:
    """Overwrite the store with the feed's ``cleaned_postings`` and single-row ``counters`` tables."""
    txn = store.begin(fresh=True)
    cleaned = clean_postings(raw_df.select(*FEED_COLUMNS, "ingest_seq"), dictionaries)
    txn.append("cleaned_postings", with_blank_flags(cleaned))
    txn.append("counters", compute_audit_counters(txn.read("cleaned_postings")))
    return txn.commit()


def refresh_mart(
    store: TableStore, raw_df: DataFrame, dictionaries: Dictionaries
) -> Mart:
    """Overwrite the store with a mart built from the feed and return the mart read from the new snapshot."""
    with Scratch(store.spark) as scratch:
        mart = Mart.from_feed(raw_df, dictionaries, scratch.keep)
        tables = {
            "flat_postings": mart.postings,
            "flat_skills": mart.skills,
            "counters": mart.counters,
        }
        return Mart.of(store.publish(tables))


def get_mart_top_skills(mart: Mart, k: int = 10) -> DataFrame:
    """Return the top ``k`` skills by posting count."""
    return (
        mart.skill_totals.select("skill_name", "n")
        .orderBy(F.desc("n"), "skill_name")
        .limit(k)
    )


def get_mart_top_paying_skills(
    mart: Mart, min_count: int = 10, k: int = 10
) -> DataFrame:
    """Return the top ``k`` skills by mean maximum salary, among those with at least ``min_count`` salaries."""
    eligible_skills = mart.skill_totals.filter(
        F.col("postings_with_salary") >= min_count
    ).drop("n")
    return eligible_skills.orderBy(F.desc("avg_max_lpa"), "skill_name").limit(k)


def get_mart_location_counts(mart: Mart) -> DataFrame:
    """Return the posting count per location, in descending order."""
    counts = mart.postings.groupBy("location_clean").agg(
        F.count("*").alias("postings_count")
    )
    return counts.orderBy(F.desc("postings_count"), "location_clean")


def get_mart_skill_gap(
    mart: Mart, held: Collection[str] = STARTER_SKILLS, k: int = 15
) -> DataFrame:
    """Return the top ``k`` skills by posting count, flagging those not in ``held`` as gaps."""
    top_skills = get_mart_top_skills(mart, k)
    return top_skills.select(
        "skill_name",
        F.col("n").alias("demand_count"),
        gap_status(held, SHORT_GAP_LABEL),
    )


def build_market_summary(
    raw_df: DataFrame,
    dictionaries: Dictionaries,
    held: Collection[str] = STARTER_SKILLS,
    keep: Materializer = materialize,
) -> dict[str, DataFrame]:
    """Return the feed's four ranked summary reports, unioned as ``lines``, and its audit ``counters``."""
    mart = Mart.from_feed(raw_df, dictionaries, keep)
    tasks = [
        partial(keep, mart.skill_totals),
        partial(with_position, get_mart_location_counts(mart), keep=keep),
    ]
    skill_totals, locations = run_concurrently(raw_df.sparkSession, tasks)
    mart = replace(mart, skill_totals=skill_totals)

    def rank_skills(df: DataFrame, order_col: str, count_col: str) -> DataFrame:
        position = F.row_number().over(Window.orderBy(F.desc(order_col), "skill_name"))
        return df.withColumn("position", position).withColumnsRenamed(
            {"skill_name": "name", count_col: "postings"}
        )

    reports = {
        "top_skills": rank_skills(get_mart_top_skills(mart), "n", "n"),
        "top_paying_skills": rank_skills(
            get_mart_top_paying_skills(mart), "avg_max_lpa", "postings_with_salary"
        ),
        "locations": locations.toDF("name", "postings", "position"),
        "skill_gap": rank_skills(
            get_mart_skill_gap(mart, held), "demand_count", "demand_count"
        ),
    }
    labelled_reports = (
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    summary = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_reports
    )
    columns = ("report", "position", "name", "postings", "avg_max_lpa", "status")
    return {"lines": summary.select(*columns), "counters": mart.counters}


def _read_feed_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dictionaries]:
    return read_table(spark, data_dir, "raw_postings"), Dictionaries.read(
        spark, data_dir
    )


def run_clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned feed and its audit counters, and return one row per posting ID."""
    snapshot = write_cleaned_batch(
        TableStore(spark, new_output_path(spark, "cleaned")),
        *_read_feed_inputs(spark, data_dir)
    )
    cleaned = snapshot.read("cleaned_postings").drop("copies", *BLANK_FLAGS)
    return cleaned.withColumn("skills_found", join_with_pipes("skills_found"))


def run_flat_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart and return one row per posting and skill; a posting without skills appears once."""
    mart = refresh_mart(
        TableStore(spark, new_output_path(spark, "mart")),
        *_read_feed_inputs(spark, data_dir)
    )
    return mart.postings.join(mart.skills, "posting_id", "left")


def run_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summary reports and the batch's audit counters, and return the report rows."""
    with Scratch(spark) as scratch:
        summary = build_market_summary(
            *_read_feed_inputs(spark, data_dir), keep=scratch.keep
        )
        return (
            TableStore(spark, new_output_path(spark, "summary"))
            .publish(summary)
            .read("lines")
        )


def run_mart_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top 10 skills by posting count."""
    return get_mart_top_skills(
        Mart.from_feed(*_read_feed_inputs(spark, data_dir), keep=None)
    )


def run_mart_top_paying_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's top 10 skills by mean maximum salary."""
    return get_mart_top_paying_skills(
        Mart.from_feed(*_read_feed_inputs(spark, data_dir), keep=None)
    )


def run_mart_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's posting count per location."""
    return get_mart_location_counts(
        Mart.from_feed(*_read_feed_inputs(spark, data_dir), keep=None)
    )


def run_mart_skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the feed's top 15 skills by posting count with the starter profile."""
    return get_mart_skill_gap(
        Mart.from_feed(*_read_feed_inputs(spark, data_dir), keep=None)
    )
