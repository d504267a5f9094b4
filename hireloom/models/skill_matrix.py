"""A distributed sparse skill co-occurrence matrix, for models that only need pairwise totals.

As in Spark MLlib, each iteration sends a vector with one value per skill to the executors and collects one back.
The matrix can grow quadratically with the skill catalog, so it is never collected to the driver.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.operators.skill_sets import build_cooccurrence_matrix
from hireloom.sources.scratch import Scratch
from hireloom.sources.tables import create_local_table

# Convergence tolerance for the solver, relative to the initial residual.
TOLERANCE = 1e-13


@dataclass(frozen=True)
class SkillMatrix:
    """Sparse matrix with skill ``names`` in code-point order and ``cells`` (``row``, ``column``) with nonzero ``postings``."""

    names: list[str]
    cells: DataFrame

    def row_sums(self, *values: Column) -> np.ndarray:
        """Return one vector of row sums for each expression in ``values``."""
        totals = (
            self.cells.groupBy("row")
            .agg(*(F.zeroifnull(F.sum(value)) for value in values))
            .toArrow()
        )
        row_indices, *sums = (column.to_numpy() for column in totals.columns)
        vectors = np.zeros((len(values), len(self.names)))
        vectors[:, row_indices] = sums
        return vectors

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the matrix by each vector in a single pass over the cells."""
        return self.row_sums(
            *(
                F.col("postings") * vector_literal(vector)[F.col("column")]
                for vector in vectors
            )
        )


@contextmanager
def skill_matrix(
    sets: DataFrame, skills: DataFrame, *more_measures: str
) -> Iterator[SkillMatrix]:
    """Yield the co-occurrence matrix of weighted skill sets. It is valid only inside the ``with`` block."""
    sorted_skills = sorted(skills.select("skill_name", "skill_id").collect())
    index_rows = [(skill.skill_id, index) for index, skill in enumerate(sorted_skills)]
    skill_index = create_local_table(
        skills.sparkSession, index_rows, "skill_id long, row int"
    )
    totals = build_cooccurrence_matrix(sets, ("postings", *more_measures))
    cells = totals.join(skill_index, "skill_id").join(
        skill_index.toDF("other_id", "column"), "other_id"
    )
    with Scratch(skills.sparkSession) as scratch:
        yield SkillMatrix(
            [skill.skill_name for skill in sorted_skills],
            scratch.keep(cells.drop("skill_id", "other_id")),
        )


def vector_literal(vector: np.ndarray) -> Column:
    """Convert a NumPy vector to a constant array column."""
    element_type = "int" if vector.dtype.kind == "i" else "double"
    return F.from_json(F.lit(json.dumps(vector.tolist())), f"array<{element_type}>")


def diagonal_value(measure: str) -> Column:
    """Return ``measure`` for diagonal cells and null for off-diagonal cells."""
    return F.when(F.col("row") == F.col("column"), F.col(measure))


def solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric positive definite system for each row of ``rhs`` by Jacobi-preconditioned conjugate gradient."""

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * right).sum(axis=1, keepdims=True)

    solutions = np.zeros_like(rhs)
    residuals = rhs
    directions = rhs / diagonal
    errors = initial_errors = dot(residuals, directions)
    while (unconverged := errors > TOLERANCE**2 * initial_errors).any():
        products = matvec(directions)
        alpha = np.divide(
            errors,
            dot(directions, products),
            out=np.zeros_like(errors),
            where=unconverged,
        )
        solutions = solutions + alpha * directions
        residuals = residuals - alpha * products
        errors, previous_errors = dot(residuals, residuals / diagonal), errors
        beta = np.divide(
            errors, previous_errors, out=np.zeros_like(errors), where=unconverged
        )
        directions = residuals / diagonal + beta * directions
    return solutions
