"""Salary reports, in lakhs per annum (LPA).

Salaries are stored with five digits of precision, so the number of distinct values is bounded regardless of group
size. Exact medians and quartiles are computed from histograms of these values, without sorting each group's rows.
"""

from collections.abc import Collection, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import mean_lpa
from hireloom.operators.skill_sets import aggregate_skill_sets, with_skill_name
from hireloom.sources.scratch import materialize
from hireloom.warehouse import Warehouse

# A posting is assigned to the first combination that is a subset of its required skills.
SKILL_COMBOS = {
    "Python + SQL": ("Python", "SQL"),
    "SQL + Power BI": ("SQL", "Power BI"),
    "SQL only": ("SQL",),
}
OTHER_COMBO = "Other combo"


def filter_disclosed_max_salary(postings: DataFrame) -> DataFrame:
    """Return the postings with a non-null maximum salary."""
    return postings.filter(F.col("salary_max_lpa").isNotNull())


def salary_by_skill(
    warehouse: Warehouse, min_count: int = 10, sets: DataFrame | None = None
) -> DataFrame:
    """Return the mean salary range per skill with at least ``min_count`` non-null minimum salaries, highest first."""
    max_salary_count = F.sum(F.when(F.col("has_max"), F.col("postings")))
    salary_ranges = (
        (aggregate_skill_sets(warehouse) if sets is None else sets)
        .filter("has_min")
        .withColumn("skill_id", F.explode("skill_ids"))
        .groupBy("skill_id")
        .agg(
            F.sum("postings").alias("postings_with_salary"),
            mean_lpa(F.sum("min_pay"), F.sum("postings"), 1).alias("avg_min_lpa"),
            mean_lpa(F.sum("pay"), max_salary_count, 1).alias("avg_max_lpa"),
        )
        .filter(F.col("postings_with_salary") >= min_count)
    )
    return (
        with_skill_name(salary_ranges, warehouse.skills)
        .select("skill_name", "postings_with_salary", "avg_min_lpa", "avg_max_lpa")
        .orderBy(F.desc_nulls_first("avg_max_lpa"), "skill_name")
    )


def salary_by_combo(
    warehouse: Warehouse,
    combos: Mapping[str, Collection[str]] = SKILL_COMBOS,
    sets: DataFrame | None = None,
) -> DataFrame:
    """Return the mean maximum salary of postings with skills, per combination. The rank uses the unrounded mean."""

    def requires_skill(skill: str) -> Column:
        skill_id = (
            warehouse.skills.filter(F.col("skill_name") == skill)
            .select("skill_id")
            .scalar()
        )
        return F.array_contains("skill_ids", skill_id)

    labels = (
        F.when(reduce(and_, map(requires_skill, skills)), label)
        for label, skills in combos.items()
    )
    salary_sum = F.col("pay")
    posting_count = F.col("postings")
    return (
        (aggregate_skill_sets(warehouse) if sets is None else sets)
        .filter("has_max")
        .withColumn("skill_combo", F.coalesce(*labels, F.lit(OTHER_COMBO)))
        .groupBy("skill_combo")
        .agg(F.sum(posting_count).alias("postings"), F.sum(salary_sum).alias("pay"))
        .select(
            "skill_combo",
            posting_count,
            mean_lpa(salary_sum, posting_count, 1).alias("avg_max_salary_lpa"),
            F.rank()
            .over(Window.orderBy(mean_lpa(salary_sum, posting_count).desc()))
            .cast("long")
            .alias("salary_rank"),
        )
        .orderBy(F.desc("avg_max_salary_lpa"), "skill_combo")
    )


def salary_quartiles_by_skill(warehouse: Warehouse, min_count: int = 10) -> DataFrame:
    """Return exact, linearly interpolated maximum-salary quartiles per skill with at least ``min_count`` salaries."""
    skill_salaries = filter_disclosed_max_salary(warehouse.postings).join(
        warehouse.posting_skills, "posting_id"
    )
    histogram = skill_salaries.groupBy("skill_id", "salary_max_lpa").agg(
        F.count("*").alias("postings")
    )
    summary = histogram.groupBy("skill_id").agg(
        F.sum("postings").alias("postings_with_salary"),
        F.percentile("salary_max_lpa", [0.25, 0.5, 0.75], F.col("postings")).alias(
            "quartiles"
        ),
    )
    quartiles = (
        F.col("quartiles")[i].alias(name)
        for i, name in enumerate(("p25_lpa", "median_lpa", "p75_lpa"))
    )
    eligible_skills = summary.filter(F.col("postings_with_salary") >= min_count)
    return with_skill_name(eligible_skills, warehouse.skills).select(
        "skill_name", "postings_with_salary", *quartiles
    )


def compute_median_salaries(postings: DataFrame, *by: str) -> DataFrame:
    """Return the count (``salaries``) and lower median (``typical_lpa``) of non-null maximum salaries per group."""
    histogram = (
        filter_disclosed_max_salary(postings)
        .groupBy(*by, "salary_max_lpa")
        .agg(F.count("*").alias("postings"))
    )
    window = Window.partitionBy(*by)
    cumulative_counts = histogram.withColumns(
        {
            "so_far": F.sum("postings").over(window.orderBy("salary_max_lpa")),
            "salaries": F.sum("postings").over(window),
        }
    )
    upper_half = cumulative_counts.filter(F.col("so_far") * 2 >= F.col("salaries"))
    return upper_half.groupBy(*by).agg(
        F.max("salaries").alias("salaries"),
        F.min("salary_max_lpa").alias("typical_lpa"),
    )


def salary_outliers(
    warehouse: Warehouse, factor: int = 4, min_count: int = 10
) -> DataFrame:
    """Return postings whose maximum salary is above ``median * factor`` or below ``median / factor`` for the location.

    These are mostly monthly salaries or years of experience parsed as LPA. Locations with fewer than ``min_count``
    salaries fall back to the global median.
    """
    salaries = filter_disclosed_max_salary(warehouse.postings).select(
        "posting_id", "location_clean", "salary_max_lpa"
    )
    location_stats = compute_median_salaries(salaries, "location_clean").filter(
        F.col("salaries") >= min_count
    )
    location_medians = materialize(
        location_stats.select(F.col("location_clean").alias("place"), "typical_lpa")
    )
    global_median = compute_median_salaries(salaries).select("typical_lpa").scalar()
    salary = F.col("salary_max_lpa")
    median = F.col("typical_lpa")
    return (
        salaries.join(
            location_medians, F.col("location_clean").eqNullSafe(F.col("place")), "left"
        )
        .select(
            *salaries.columns, F.coalesce(median, global_median).alias("typical_lpa")
        )
        .withColumn(
            "direction",
            F.when(salary > median * factor, "high").when(
                salary * factor < median, "low"
            ),
        )
        .filter(F.col("direction").isNotNull())
    )


def run_salary_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the mean salary range per skill."""
    return salary_by_skill(Warehouse.read(spark, data_dir))


def run_salary_by_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compare SQL salaries with and without Python or Power BI."""
    return salary_by_combo(Warehouse.read(spark, data_dir))


def run_salary_quartiles_by_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the salary quartiles per skill."""
    return salary_quartiles_by_skill(Warehouse.read(spark, data_dir))


def run_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return salary outliers, which are likely parsing errors."""
    return salary_outliers(Warehouse.read(spark, data_dir))
