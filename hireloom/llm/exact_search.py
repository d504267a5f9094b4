"""Exact top-k inner product search using vector-approximation files (VA-files).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell indices. Scanning the
cells gives a lower and an upper bound on every score. Exact vectors are then read in descending order of their score's
upper bound (the lower bound on distance) until none can beat the k-th result (Weber, Schek and Blott, "A Quantitative
Analysis and Performance Study for Similarity-Search Methods in High-Dimensional Spaces", 1998).

Vectors and queries are both partitioned into blocks of bounded size, and a task holds one block of each at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hireloom.llm.corpus import read_corpus
from hireloom.llm.vectors import (
    NUM_NEIGHBOURS,
    as_matrix,
    top_k_per_query,
    is_finite,
    select_standard_queries,
    select_valid_vectors,
)
from hireloom.sources.tables import repartition_for_fanout

BLOCK_ROWS = 16_384
CELL_BITS = 6

# Scale factor that the standard search uses to quantize vector components to integers.
STEPS_PER_UNIT = 256

_QUERIES_PER_SCAN = 64
_LONG_RANGE = (-(2**63), 2**63 - 1)


class ApproximationFile:
    """VA-file index over one block of vectors. ``reads`` counts the exact vectors that were scored."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, cell_bits: int = CELL_BITS
    ):
        self.ids = ids
        self.vectors = vectors
        self.reads = 0
        axes = vectors.T.astype(float)
        boundaries = np.quantile(
            axes, np.linspace(0, 1, 2**cell_bits + 1), axis=1, method="nearest"
        ).T
        cells = np.array(
            [
                np.searchsorted(edges[1:-1], axis, "right")
                for edges, axis in zip(boundaries, axes, strict=True)
            ]
        )
        self._centres = np.take_along_axis(
            (boundaries[:, 1:] + boundaries[:, :-1]) / 2, cells, axis=1
        )
        self._half_widths = np.take_along_axis(np.diff(boundaries) / 2, cells, axis=1)
        self._extents = np.abs(boundaries).max(axis=1)

    def search(
        self, queries: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of each query's top ``k`` vectors, breaking ties by smaller id."""
        k = min(k, len(self.ids))
        for start in range(0, len(queries), _QUERIES_PER_SCAN):
            batch = queries[start : start + _QUERIES_PER_SCAN]
            magnitudes = np.abs(batch.astype(float))
            max_abs_scores = magnitudes @ self._extents
            estimates = batch @ self._centres
            # The second term allows for rounding error in the bounds themselves.
            margins = magnitudes @ self._half_widths + 1e-9 * max_abs_scores[:, None]
            for query, estimate, margin, max_abs_score in zip(
                batch, estimates, margins, max_abs_scores, strict=True
            ):
                may_overflow = query.dtype.kind == "i" and max_abs_score >= 2**62
                yield self._refine(
                    query, estimate - margin, estimate + margin, k, may_overflow
                )

    def _refine(
        self,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
        may_overflow: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        if may_overflow:
            lower_bounds = lower_bounds.clip(*_LONG_RANGE)
            upper_bounds = upper_bounds.clip(*_LONG_RANGE)
        candidates = np.flatnonzero(upper_bounds >= np.partition(lower_bounds, -k)[-k])
        candidates = candidates[np.argsort(-upper_bounds[candidates])]
        ids, scores, num_read = self.ids[:0], query[:0], 0
        while num_read < len(candidates) and (
            num_read < k or upper_bounds[candidates[num_read]] >= scores[-1]
        ):
            rows = candidates[num_read : num_read + max(k, num_read // 2)]
            exact_scores = (
                (self.vectors[rows] @ query.astype(object))
                .clip(*_LONG_RANGE)
                .astype(np.int64)
                if may_overflow
                else (self.vectors[rows] * query).sum(axis=1)
            )
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, exact_scores])
            top_indices = np.lexsort((~ids, scores))[::-1][:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            num_read = num_read + len(rows)
        self.reads += num_read
        return ids, scores


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    skip_own_id: bool = True,
    cell_bits: int = CELL_BITS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's ``k`` largest inner products, or all if there are fewer: query_id, rank, vec_id and score.

    Both inputs need ``vec_id`` and ``embedding``; see ``select_valid_vectors`` for row filtering and duplicate
    handling. Other columns are ignored. Only vectors of the same dimension are compared. Ties go to the smaller id, and
    empty input yields no rows. Scores are doubles, or exact longs if both inputs hold integers; integer scores are
    clamped to the long range on overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (vectors, queries)
    ]
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    num_vector_blocks, num_query_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (vectors, queries)
    )
    tile_keys = ("vector_block", "query_block", "dimensions")

    def assign_tiles(
        df: DataFrame, is_query: bool, *block_columns: Column
    ) -> DataFrame:
        embedding = F.col("embedding").cast(f"array<{numeric_type}>")
        tiled = select_valid_vectors(df).select(
            *block_columns, F.size("embedding"), F.lit(is_query), "vec_id", embedding
        )
        return tiled.toDF(*tile_keys, "is_query", "vec_id", "embedding")

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, k + skip_own_id, cell_bits)

    rows = assign_tiles(
        vectors,
        False,
        _assign_block(num_vector_blocks),
        _explode_blocks(num_query_blocks),
    ).union(
        assign_tiles(
            queries,
            True,
            _explode_blocks(num_vector_blocks),
            _assign_block(num_query_blocks),
        )
    )
    scored = (
        repartition_for_fanout(rows, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(search, f"query_id long, vec_id long, score {numeric_type}")
    )
    return top_k_per_query(
        scored.filter(F.col("query_id") != F.col("vec_id")) if skip_own_id else scored,
        k,
    )


def run_exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five other rows for every 50th embedding, by inner product of the integer-quantized vectors."""
    quantized = F.transform(
        "embedding",
        lambda x: F.when(is_finite(x), F.floor(STEPS_PER_UNIT * x.cast("double"))),
    )
    vectors = read_corpus(spark, data_dir, "embeddings").select(
        "vec_id", quantized.alias("embedding")
    )
    return exact_top_k(vectors, select_standard_queries(vectors))


def _assign_block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_blocks(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_tile(tile: pa.Table, k: int, cell_bits: int) -> pa.Table:
    queries = tile.filter(tile["is_query"])
    vectors = tile.filter(pc.invert(tile["is_query"]))
    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": tile["embedding"].type.value_type,
        }
    )
    if not (len(queries) and len(vectors)):
        return schema.empty_table()
    va_file = ApproximationFile(
        vectors["vec_id"].to_numpy(), as_matrix(vectors["embedding"]), cell_bits
    )
    ids, scores = map(
        np.array, zip(*va_file.search(as_matrix(queries["embedding"]), k), strict=True)
    )
    return pa.table(
        [
            queries["vec_id"].to_numpy().repeat(ids.shape[1]),
            ids.ravel(),
            scores.ravel(),
        ],
        schema=schema,
    )
