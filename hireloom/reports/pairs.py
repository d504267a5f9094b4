"""Co-occurrence and salary reports for skill pairs. In each pair, ``skill_a`` has the lower ID."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.dictionaries import CATALOG_SKILLS
from hireloom.functions.numbers import mean_lpa
from hireloom.operators.skill_sets import (
    build_cooccurrence_matrix,
    count_postings_per_skill_set,
    get_named_skill_pairs,
    aggregate_skill_sets,
    with_skill_name,
)
from hireloom.warehouse import Warehouse

_NON_LETTER_PATTERN = "[^a-z]+"


def skill_pairs(
    warehouse: Warehouse, min_count: int = 5, k: int = 20, sets: DataFrame | None = None
) -> DataFrame:
    """Return the ``k`` most frequent skill pairs that co-occur in at least ``min_count`` postings."""
    matrix = build_cooccurrence_matrix(
        count_postings_per_skill_set(warehouse.posting_skills) if sets is None else sets
    )
    return (
        get_named_skill_pairs(
            matrix.filter(F.col("postings") >= min_count), warehouse.skills
        )
        .select("skill_a", "skill_b", F.col("postings").alias("postings_with_both"))
        .orderBy(F.desc("postings_with_both"), "skill_a", "skill_b")
        .limit(k)
    )


def skill_pair_matrix(
    warehouse: Warehouse,
    catalog: DataFrame | None = None,
    sets: DataFrame | None = None,
) -> DataFrame:
    """Pivot the top pairs into one row per ``skill_a`` and one column per catalog skill (e.g. ``power_bi``).

    Pivot columns come from the catalog (the built-in one by default), so the dashboard schema is independent of the data.
    """
    skill_names = (
        CATALOG_SKILLS
        if catalog is None
        else sorted(row[0] for row in catalog.select("skill_name").collect())
    )
    pivot_values = list(
        dict.fromkeys(
            re.sub(_NON_LETTER_PATTERN, "_", skill.lower()) for skill in skill_names
        )
    )
    pivot_column = F.regexp_replace(F.lower("skill_b"), _NON_LETTER_PATTERN, "_")
    pairs = skill_pairs(warehouse, sets=sets).withColumn("column", pivot_column)
    return (
        pairs.groupBy("skill_a").pivot("column", pivot_values).sum("postings_with_both")
    )


def top_paying_pairs(warehouse: Warehouse, min_count: int = 5, k: int = 3) -> DataFrame:
    """Return the top ``k`` pairs by mean maximum salary, among those with at least ``min_count`` disclosed salaries."""
    matrix = build_cooccurrence_matrix(
        aggregate_skill_sets(warehouse).filter("has_max"), ["postings", "pay"]
    )
    salary_sum = F.col("pay")
    posting_count = F.col("postings")
    return (
        get_named_skill_pairs(
            matrix.filter(posting_count >= min_count), warehouse.skills
        )
        .orderBy(mean_lpa(salary_sum, posting_count).desc(), "skill_a", "skill_b")
        .limit(k)
        .select(
            "skill_a",
            "skill_b",
            posting_count.alias("postings_with_salary"),
            mean_lpa(salary_sum, posting_count, 1).alias("avg_max_lpa"),
        )
    )


def skill_pair_lift(warehouse: Warehouse, min_count: int = 5) -> DataFrame:
    """Compute support, confidence and lift for each association rule ``skill_name`` -> ``other_skill``.

    Only postings with at least one linked skill are counted.
    """
    linked_posting_count = warehouse.posting_skills.agg(
        F.count_distinct("posting_id")
    ).scalar()
    matrix = build_cooccurrence_matrix(
        count_postings_per_skill_set(warehouse.posting_skills)
    ).withColumns(
        {
            "own": _diagonal_total("postings", "skill_id"),
            "others": _diagonal_total("postings", "other_id"),
            "linked": linked_posting_count,
        }
    )
    pair_count = F.col("postings")
    confidence = pair_count / F.col("own")
    return _label_matrix_cells(
        matrix.filter(pair_count >= min_count),
        warehouse.skills,
        "skill_name",
        "other_skill",
    ).select(
        "skill_name",
        "other_skill",
        pair_count.alias("postings_with_both"),
        (pair_count / F.col("linked")).alias("support"),
        confidence.alias("confidence"),
        (
            pair_count.cast("double")
            * F.col("linked")
            / (F.col("own").cast("double") * F.col("others"))
        ).alias("lift"),
    )


def skill_addon_premium(warehouse: Warehouse, min_count: int = 10) -> DataFrame:
    """Compare each skill's mean maximum salary with and without a second skill.

    Both groups must have at least ``min_count`` disclosed salaries.
    """
    matrix = build_cooccurrence_matrix(
        aggregate_skill_sets(warehouse).filter("has_max"), ["postings", "pay"]
    ).withColumns(
        {
            f"{measure}_without": _diagonal_total(measure, "skill_id") - F.col(measure)
            for measure in ("postings", "pay")
        }
    )
    eligible_pairs = matrix.filter(F.least("postings", "postings_without") >= min_count)
    mean_with = mean_lpa(F.col("pay"), F.col("postings"))
    mean_without = mean_lpa(F.col("pay_without"), F.col("postings_without"))
    return _label_matrix_cells(
        eligible_pairs, warehouse.skills, "base_skill", "added_skill"
    ).select(
        "base_skill",
        "added_skill",
        F.col("postings").alias("postings_with"),
        "postings_without",
        mean_with.alias("avg_with_lpa"),
        mean_without.alias("avg_without_lpa"),
        F.try_divide(mean_with, mean_without).alias("pay_ratio"),
    )


def _diagonal_total(measure: str, partition_key: str) -> Column:
    """Propagate each skill's total from the co-occurrence matrix diagonal to every cell in its row or column."""
    return F.max(F.when(F.col("skill_id") == F.col("other_id"), F.col(measure))).over(
        Window.partitionBy(partition_key)
    )


def _label_matrix_cells(
    matrix: DataFrame, skills: DataFrame, row_name: str, column_name: str
) -> DataFrame:
    off_diagonal = matrix.filter(F.col("skill_id") != F.col("other_id"))
    return with_skill_name(
        with_skill_name(off_diagonal, skills, name=row_name),
        skills,
        "other_id",
        column_name,
    )


def run_skill_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the 20 most frequent skill pairs."""
    return skill_pairs(Warehouse.read(spark, data_dir))


def run_skill_pair_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and pivot the most frequent pairs into a matrix using the built-in catalog."""
    return skill_pair_matrix(Warehouse.read(spark, data_dir))


def run_top_paying_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the 3 highest-paying skill pairs."""
    return top_paying_pairs(Warehouse.read(spark, data_dir))


def run_skill_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute association rule metrics for skill pairs."""
    return skill_pair_lift(Warehouse.read(spark, data_dir))


def run_skill_addon_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute the salary premium of pairing each skill with a second one."""
    return skill_addon_premium(Warehouse.read(spark, data_dir))
