"""Skill and location demand reports. Ties are broken by name so that ordering is deterministic."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.dictionaries import STARTER_SKILLS
from hireloom.functions.numbers import mean_salary
from hireloom.operators.skill_sets import (
    count_links_per_skill,
    get_links_with_skill_details,
    with_skill_name,
)
from hireloom.reports.kpis import (
    CUBE_DIMENSIONS,
    join_posting_dimensions,
    aggregate_cube,
)
from hireloom.warehouse import Warehouse

HELD_LABEL = "Already have"
GAP = "GAP - not yet on resume"
SHORT_GAP_LABEL = "GAP"


def gap_status(held: Collection[str], gap_label: str = GAP) -> Column:
    """Build the ``status`` column: ``HELD_LABEL`` if ``skill_name`` is in ``held`` (exact match), else ``gap_label``."""
    return (
        F.when(F.col("skill_name").isin(*held), HELD_LABEL)
        .otherwise(gap_label)
        .alias("status")
    )


def top_skills(warehouse: Warehouse, k: int = 20) -> DataFrame:
    """Return the top ``k`` skills by posting count."""
    return (
        count_links_per_skill(warehouse, "postings_mentioning")
        .filter(F.col("postings_mentioning") > 0)
        .select("skill_name", "skill_category", "postings_mentioning")
        .orderBy(F.desc("postings_mentioning"), "skill_name")
        .limit(k)
    )


def skill_gap(
    warehouse: Warehouse, held: Collection[str] = STARTER_SKILLS, k: int = 15
) -> DataFrame:
    """Return the top ``k`` skills by demand, each labeled as held or as a gap."""
    demand_count = F.col("postings_mentioning").alias("demand_count")
    return top_skills(warehouse, k).select("skill_name", demand_count, gap_status(held))


def skill_demand_rank(warehouse: Warehouse, by: Sequence[str] = ()) -> DataFrame:
    """Rank skills by posting count. Ties share a rank and leave gaps in the sequence.

    The overall ranking includes every stored skill. When grouped by the posting columns in ``by``, each group
    includes only the skills linked to its postings.
    """
    return _rank_by_demand(
        (
            _count_links_per_group(warehouse, by)
            if by
            else count_links_per_skill(warehouse, "demand_count")
        ),
        by,
    )


def skill_rank_by_filter(
    warehouse: Warehouse, filters: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Rank linked skills by demand for every combination of dashboard filters."""
    totals = aggregate_cube(
        _count_links_per_group(warehouse, filters), filters, ["skill_name"]
    )
    return _rank_by_demand(totals, ["filters", *filters])


def _count_links_per_group(warehouse: Warehouse, by: Sequence[str]) -> DataFrame:
    links = (
        join_posting_dimensions(warehouse, by)
        .select("posting_id", *by)
        .join(warehouse.posting_skills, "posting_id")
    )
    counts = links.groupBy(*by, "skill_id").agg(F.count("*").alias("demand_count"))
    return with_skill_name(counts, warehouse.skills).drop("skill_id")


def _rank_by_demand(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    rank = (
        F.rank()
        .over(Window.partitionBy(*by).orderBy(F.desc("demand_count")))
        .cast("long")
    )
    return counts.select(*by, "skill_name", "demand_count", rank.alias("demand_rank"))


def category_demand(warehouse: Warehouse) -> DataFrame:
    """Count posting-skill links and distinct postings per skill category."""
    return (
        get_links_with_skill_details(warehouse)
        .groupBy("skill_category")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("posting_id").alias("postings"),
        )
    )


def location_demand(warehouse: Warehouse) -> DataFrame:
    """Return the posting count and mean maximum salary per location, ordered by count descending."""
    return (
        warehouse.postings.groupBy("location_clean")
        .agg(
            F.count("*").alias("postings_count"),
            mean_salary("salary_max_lpa", 1).alias("avg_max_salary_lpa"),
        )
        .orderBy(F.desc("postings_count"), F.asc_nulls_last("location_clean"))
    )


def get_top_skills_per_group(warehouse: Warehouse, by: str, k: int) -> DataFrame:
    """Return the top ``k`` skills per value of the posting column ``by``, with ``postings_count`` and ``position``."""
    links = warehouse.posting_skills.join(
        warehouse.postings.select("posting_id", by), "posting_id"
    )
    counts = links.groupBy(by, "skill_id").agg(F.count("*").alias("postings_count"))
    position = F.row_number().over(
        Window.partitionBy(by).orderBy(F.desc("postings_count"), "skill_name")
    )
    ranked = with_skill_name(counts, warehouse.skills).withColumn("position", position)
    return ranked.filter(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("long")
    )


def top_skills_by_location(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return the top ``k`` skills by demand for each location.

    ``share`` is the fraction of the location's postings that mention the skill. ``concentration`` is that share
    divided by the skill's share of all postings.
    """
    location_totals = warehouse.postings.groupBy(
        F.col("location_clean").alias("place")
    ).agg(F.count("*").alias("place_postings"))
    skill_totals = warehouse.posting_skills.groupBy("skill_id").agg(
        F.count("*").alias("skill_postings")
    )
    total_postings = warehouse.postings.agg(F.count("*")).scalar()
    share = F.col("postings_count") / F.col("place_postings")
    return (
        get_top_skills_per_group(warehouse, "location_clean", k)
        .join(location_totals, F.col("location_clean").eqNullSafe(F.col("place")))
        .join(skill_totals, "skill_id")
        .select(
            "location_clean",
            "position",
            "skill_name",
            "postings_count",
            share.alias("share"),
            (share / (F.col("skill_postings") / total_postings)).alias("concentration"),
        )
    )


def run_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the top 20 skills by demand."""
    return top_skills(Warehouse.read(spark, data_dir))


def run_skill_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compare the starter profile with the top 15 skills by demand."""
    return skill_gap(Warehouse.read(spark, data_dir))


def run_skill_demand_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and rank every skill by demand."""
    return skill_demand_rank(Warehouse.read(spark, data_dir))


def run_skill_rank_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and rank skills by demand for every combination of month, location and source."""
    return skill_rank_by_filter(Warehouse.read(spark, data_dir))


def run_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute demand per skill category."""
    return category_demand(Warehouse.read(spark, data_dir))


def run_location_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute demand and mean maximum salary per location."""
    return location_demand(Warehouse.read(spark, data_dir))


def run_top_skills_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the top 5 skills by demand for each location."""
    return top_skills_by_location(Warehouse.read(spark, data_dir))
