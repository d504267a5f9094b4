"""Analyze the skill co-occurrence graph, where an edge's weight is the number of postings that require both skills."""

from collections.abc import Collection

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.dictionaries import STARTER_SKILLS
from hireloom.models.skill_matrix import (
    SkillMatrix,
    diagonal_value,
    vector_literal,
    skill_matrix,
    solve_conjugate_gradient,
)
from hireloom.operators.skill_sets import count_postings_per_skill_set
from hireloom.sources.tables import create_local_table
from hireloom.warehouse import Warehouse

# A community reassignment must increase modularity by more than this.
MIN_GAIN = 1e-9


def skill_centrality(
    warehouse: Warehouse, held: Collection[str] = STARTER_SKILLS, damping: float = 0.85
) -> DataFrame:
    """Compute each skill's PageRank (``centrality``) and PageRank personalized to ``held`` (``closeness_to_held``).

    ``closeness_to_held`` is null if none of the held skills is stored. The stationary distribution is proportional to
    the expected visits between restarts, which, divided by each skill's strength, solve a symmetric linear system.
    """
    with skill_matrix(
        count_postings_per_skill_set(warehouse.posting_skills), warehouse.skills
    ) as matrix:
        diagonal, strength = _compute_diagonal_and_strength(matrix)
        out_degree = np.maximum(strength, 1)
        restart_vectors = np.array(
            [np.ones(len(out_degree)), [name in held for name in matrix.names]]
        )
        visit_rates = solve_conjugate_gradient(
            lambda x: out_degree * x - damping * (matrix.times(x) - diagonal * x),
            out_degree,
            restart_vectors,
        )
    expected_visits = abs(visit_rates) * out_degree
    scores = [
        (visits / visits.sum()).tolist() if visits.any() else [None] * len(visits)
        for visits in expected_visits
    ]
    rows = zip(matrix.names, *scores, strict=True)
    return create_local_table(
        warehouse.spark,
        rows,
        "skill_name string, centrality double, closeness_to_held double",
    )


def skill_communities(warehouse: Warehouse) -> DataFrame:
    """Detect communities of co-occurring skills, naming each after its first skill.

    The result is a local optimum: neither moving one skill nor merging two communities increases modularity.
    ``strength`` is the sum of a skill's edge weights. The greedy search starts from singletons and moves individual
    skills, then whole communities when no single-skill move helps.
    """
    with skill_matrix(
        count_postings_per_skill_set(warehouse.posting_skills), warehouse.skills
    ) as matrix:
        _, strength = _compute_diagonal_and_strength(matrix)
        singletons = np.arange(len(strength))
        labels = np.arange(len(strength))
        improving = strength.any()
        while improving:
            improving = any(
                _reassign_communities(matrix, strength, unit_ids, labels)
                for unit_ids in (singletons, labels.copy())
            )
    name_by_label: dict[int, str] = {}
    communities = [
        name_by_label.setdefault(label, name)
        for label, name in zip(labels, matrix.names, strict=True)
    ]
    rows = zip(matrix.names, communities, map(int, strength), strict=True)
    return create_local_table(
        warehouse.spark, rows, "skill_name string, community string, strength long"
    )


def _compute_diagonal_and_strength(
    matrix: SkillMatrix,
) -> tuple[np.ndarray, np.ndarray]:
    diagonal, row_totals = matrix.row_sums(
        diagonal_value("postings"), F.col("postings")
    )
    return diagonal, row_totals - diagonal


def _reassign_communities(
    matrix: SkillMatrix, strength: np.ndarray, unit_ids: np.ndarray, labels: np.ndarray
) -> bool:
    """Reassign units (groups of skills that share a label), updating ``labels`` in place. Return whether any moved.

    Spark finds each unit's best neighbouring community; a new community never beats both that and the current one.
    Moves are applied in a batch. No community is both a source and a target in a round, so each move raises modularity.
    """
    total_strength = strength.sum()
    unit_strengths = np.bincount(unit_ids, strength, len(unit_ids))
    community_strengths = np.bincount(labels, strength, len(unit_ids))
    unit_labels = np.zeros_like(labels)
    unit_labels[unit_ids] = labels
    row, column, unit, community = map(F.col, ("row", "column", "unit", "community"))
    is_current_community = vector_literal(unit_labels)[unit] == community
    move_score = (
        F.col("weight")
        - vector_literal(unit_strengths / total_strength)[unit]
        * vector_literal(community_strengths)[community]
    )
    candidate_moves = (
        matrix.cells.filter(
            vector_literal(unit_ids)[row] != vector_literal(unit_ids)[column]
        )
        .groupBy(
            vector_literal(unit_ids)[row].alias("unit"),
            vector_literal(labels)[column].alias("community"),
        )
        .agg(F.sum("postings").alias("weight"))
        .groupBy("unit")
        .agg(
            F.max(
                F.when(
                    ~is_current_community, F.struct(move_score, "community", "weight")
                )
            ).alias("best"),
            F.zeroifnull(F.max(F.when(is_current_community, F.col("weight")))).alias(
                "home_weight"
            ),
        )
        .select("best", "unit", "home_weight")
        .dropna()
    )
    sources, targets = set(), set()
    for (_, target, target_weight), unit_id, source_weight in sorted(
        candidate_moves.collect(), reverse=True
    ):
        source = unit_labels[unit_id]
        unit_strength = unit_strengths[unit_id]
        gain = (
            2
            * (
                target_weight
                - source_weight
                - unit_strength
                * (
                    community_strengths[target]
                    - community_strengths[source]
                    + unit_strength
                )
                / total_strength
            )
            / total_strength
        )
        if gain > MIN_GAIN and source not in targets and target not in sources:
            sources.add(source)
            targets.add(target)
            community_strengths[[source, target]] += [-unit_strength, unit_strength]
            unit_labels[unit_id] = target
    labels[:] = unit_labels[unit_ids]
    return bool(sources)


def run_skill_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored skill's PageRank, both global and personalized to the starter profile."""
    return skill_centrality(Warehouse.read(spark, data_dir))


def run_skill_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored skill to a community."""
    return skill_communities(Warehouse.read(spark, data_dir))
