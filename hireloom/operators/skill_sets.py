"""Aggregate postings by the set of skills they require.

Skill combination analyses run on distinct sets weighted by posting count. Set size is bounded by the catalog,
and there are far fewer sets than postings, so after one shuffle of the posting-skill links the cost no longer
depends on how many postings share a set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.numbers import to_hundredths
from hireloom.sources.tables import broadcast_if_small
from hireloom.warehouse import Warehouse


def count_links_per_skill(warehouse: Warehouse, name: str) -> DataFrame:
    """Return every stored skill with its posting count in column ``name``, including zero counts."""
    counts = warehouse.posting_skills.groupBy("skill_id").agg(F.count("*").alias(name))
    return warehouse.skills.join(counts, "skill_id", "left").fillna({name: 0})


def with_skill_name(
    rows: DataFrame,
    skills: DataFrame,
    id_column: str = "skill_id",
    name: str = "skill_name",
) -> DataFrame:
    """Add the name of the skill in ``id_column``."""
    return rows.join(
        skills.select(
            F.col("skill_id").alias(id_column), F.col("skill_name").alias(name)
        ),
        id_column,
    )


def get_links_with_skill_details(warehouse: Warehouse) -> DataFrame:
    """Return the posting-skill links with each skill's name and category."""
    return warehouse.posting_skills.join(
        broadcast_if_small(warehouse.skills), "skill_id"
    )


def collect_posting_skill_sets(links: DataFrame) -> DataFrame:
    """Collect the sorted ``skill_ids`` of each linked posting."""
    return links.groupBy("posting_id").agg(
        F.sort_array(F.collect_set("skill_id")).alias("skill_ids")
    )


def count_postings_per_skill_set(links: DataFrame) -> DataFrame:
    """Count the ``postings`` for each distinct set of ``skill_ids``."""
    return (
        collect_posting_skill_sets(links)
        .groupBy("skill_ids")
        .agg(F.count("*").alias("postings"))
    )


def aggregate_skill_sets(warehouse: Warehouse) -> DataFrame:
    """Aggregate postings by skill set and the salary flags ``has_min`` and ``has_max``.

    Each row has a ``postings`` count and the summed minimum and maximum salaries in hundredths (``min_pay``, ``pay``).
    Reports accept these totals as ``sets``, so a job that publishes several reports shuffles the links only once.
    """
    salary_flags = [
        F.col(f"salary_{bound}_lpa").isNotNull().alias(f"has_{bound}")
        for bound in ("min", "max")
    ]
    return (
        collect_posting_skill_sets(warehouse.posting_skills)
        .join(warehouse.postings, "posting_id")
        .groupBy("skill_ids", *salary_flags)
        .agg(
            F.count("*").alias("postings"),
            F.sum(to_hundredths("salary_min_lpa")).alias("min_pay"),
            F.sum(to_hundredths("salary_max_lpa")).alias("pay"),
        )
    )


def build_cooccurrence_matrix(
    skill_sets: DataFrame, measures: Sequence[str] = ("postings",)
) -> DataFrame:
    """Build a symmetric co-occurrence matrix by summing each measure per ``skill_id`` and ``other_id``.

    The diagonal holds each skill's own total. Pairs are aggregated map-side, so no task
    shuffles more rows than the matrix has cells.
    """
    exploded = skill_sets.select(
        F.explode("skill_ids").alias("skill_id"), "skill_ids", *measures
    )
    pairs = exploded.select(
        "skill_id", F.explode("skill_ids").alias("other_id"), *measures
    )
    return pairs.groupBy("skill_id", "other_id").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )


def get_named_skill_pairs(matrix: DataFrame, skills: DataFrame) -> DataFrame:
    """Return each unordered pair in a co-occurrence matrix once; ``skill_a`` names the skill with the lower id."""
    upper_triangle = matrix.filter(F.col("skill_id") < F.col("other_id"))
    return with_skill_name(
        with_skill_name(upper_triangle, skills, name="skill_a"),
        skills,
        "other_id",
        "skill_b",
    )
