"""Shared helpers for exact and approximate vector search."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The standard searches retrieve this many neighbours for every row whose id is a multiple of QUERY_STRIDE.
NUM_NEIGHBOURS = 5
QUERY_STRIDE = 50


def is_finite(number: Column) -> Column:
    """Return a boolean column that is false for null, NaN and infinite values."""
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` per ``vec_id``, keeping the minimum when duplicates conflict.

    Rows are dropped if the id is null, or the vector is null, empty or has a null or non-finite component.
    """
    is_valid = (
        F.isnotnull("vec_id")
        & (F.size("embedding") > 0)
        & F.forall("embedding", is_finite)
    )
    return (
        vectors.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def select_standard_queries(vectors: DataFrame) -> DataFrame:
    """Select the query vectors for the standard searches."""
    return vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)


def top_k_per_query(
    scored: DataFrame,
    k: int,
    query_col: str = "query_id",
    neighbour_col: str = "vec_id",
) -> DataFrame:
    """Return the top ``k`` rows per query by ``score`` with their ``rank``, breaking ties by ascending id.

    Spark limits each task to ``k`` rows per query before the shuffle.
    """
    rank = F.row_number().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), neighbour_col)
    )
    return scored.select(query_col, rank.alias("rank"), neighbour_col, "score").filter(
        F.col("rank") <= k
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a NumPy matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)
