"""Streaming jobs that maintain skill demand and daily data quality tables. Results do not depend on arrival order."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.dictionaries import STARTER_SKILLS, Dictionaries
from hireloom.functions.text import is_blank
from hireloom.operators.tagging import explode_skill_mentions, tag_skills
from hireloom.reports.demand import SHORT_GAP_LABEL, gap_status
from hireloom.schemas import LONG, TEXT, schema
from hireloom.sources.scratch import Scratch
from hireloom.sources.store import Change
from hireloom.streaming.lookups import lookup_stored_rows
from hireloom.streaming.replay import replay_feed
from hireloom.streaming.sink import write_to_store

MENTIONS_SCHEMA = schema(posting_id=TEXT, skill_name=TEXT)
SKILL_DEMAND_SCHEMA = schema(
    skill_name=TEXT, demand_count=LONG, position=LONG, status=TEXT
)


def stream_skill_gap(
    feed: DataFrame,
    location: str,
    dictionaries: Dictionaries,
    held: Collection[str] = STARTER_SKILLS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``skill_demand``: each skill's distinct posting count, rank and gap status.

    A posting counts if any of its feed rows mentions the skill. Each micro-batch is tagged as a static DataFrame, so
    the dictionary can be any size. ``mentions`` stores the (posting, skill) pairs already counted.
    """

    def update_skill_demand(change: Change, observations: DataFrame) -> None:
        change.declare("mentions", MENTIONS_SCHEMA)
        change.declare("skill_demand", SKILL_DEMAND_SCHEMA)
        with Scratch(observations.sparkSession) as scratch:
            batch_mentions = scratch.keep(
                explode_skill_mentions(
                    tag_skills(observations, dictionaries), "posting_id"
                ).distinct()
            )
            unseen_mentions = batch_mentions.join(
                lookup_stored_rows(change.read("mentions"), batch_mentions),
                MENTIONS_SCHEMA.names,
                "left_anti",
            )
            change.append(
                "mentions", unseen_mentions.sortWithinPartitions("posting_id")
            )
        stored_counts = change.read("skill_demand").select("skill_name", "demand_count")
        counts_by_skill = stored_counts.union(
            change.added("mentions").select("skill_name", F.lit(1))
        ).groupBy("skill_name")
        position = (
            F.row_number()
            .over(Window.orderBy(F.desc("demand_count"), "skill_name"))
            .cast("long")
        )
        demand = counts_by_skill.agg(F.sum("demand_count").alias("demand_count"))
        change.replace(
            "skill_demand",
            demand.withColumns(
                {"position": position, "status": gap_status(held, SHORT_GAP_LABEL)}
            ),
        )

    descriptions = feed.select("posting_id", "description").dropna()
    return write_to_store(
        descriptions, location, "skill_gap", update_skill_demand, interval=interval
    )


def stream_daily_quality(
    feed: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_quality``: row and missing-value counts per source and day. Late rows update their scrape day."""
    daily_metrics = (
        feed.filter(F.col("scraped_at").isNotNull())
        .groupBy(F.col("scraped_at").cast("date").alias("day"), "source")
        .agg(
            F.count("*").alias("rows_in_raw"),
            F.count_if(F.col("posting_id").isNull()).alias("rows_missing_id"),
            F.count_if(is_blank("salary_range")).alias("rows_missing_salary"),
            F.count_if(is_blank("description")).alias("rows_missing_description"),
        )
    )

    def overwrite_metrics(change: Change, all_metrics: DataFrame) -> None:
        change.replace("daily_quality", all_metrics)

    return write_to_store(
        daily_metrics,
        location,
        "daily_quality",
        overwrite_metrics,
        "complete",
        interval,
    )


def run_stream_skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed and return the final skill demand, compared against the starter profile."""
    return replay_feed(
        spark, data_dir, stream_skill_gap, Dictionaries.read(spark, data_dir)
    ).read("skill_demand")


def run_stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed and return the final daily quality metrics."""
    return replay_feed(spark, data_dir, stream_daily_quality).read("daily_quality")
