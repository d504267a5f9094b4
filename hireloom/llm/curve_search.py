"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

Every vector is mapped onto several Hilbert curves, and Spark range-sorts each curve. Similar vectors tend to be close
on at least one curve, so a query searches only a window around its position on each. The top candidates from all
windows are merged and reranked using the original vectors (Liao, Lopez and Leutenegger, "High Dimensional Similarity
Search with Space Filling Curves", 2001).

The required window size depends on the data, so it is calibrated: the true neighbours of a small sample are found by
brute force, and the smallest window that reaches the target recall is used.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.llm.batches import Batches
from hireloom.llm.corpus import read_corpus
from hireloom.llm.hilbert import Curves, normalize_vectors
from hireloom.llm.vectors import (
    NUM_NEIGHBOURS,
    as_matrix,
    top_k_per_query,
    select_standard_queries,
    select_valid_vectors,
)
from hireloom.operators.ordering import with_position
from hireloom.operators.skew import salted_join
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import repartition_for_fanout

_PAIRS_SCHEMA = "asker long, point long, score double"
_PROBE_BATCH_SIZE = 32


@dataclass(frozen=True)
class CurveSettings:
    """Tuning parameters for the Hilbert curve search.

    More ``curves`` allow smaller windows, at the cost of shuffling a half-precision copy of the vectors per curve.
    ``sample_rows`` caps the sample used to centre the grids and calibrate the window to the target ``recall``. A window
    spans at least ``min_window`` positions on each side. A task processes ``page_rows`` positions at a time.
    """

    curves: int = 32
    recall: float = 0.97
    sample_rows: int = 256
    min_window: int = 32
    page_rows: int = 4096
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = NUM_NEIGHBOURS,
    skip_own_id: bool = True,
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours: query_id, rank, vec_id and score (the exact cosine).

    The output also has ``window``, the number of positions searched on each side, and ``sample_recall``, the fraction
    of the sample's true neighbours within that window. Both inputs need ``vec_id`` and ``embedding``; see
    ``select_valid_vectors`` for row filtering and duplicate handling. Zero vectors are also excluded. Only vectors of
    the same dimension are compared. Ties go to the smaller id, other columns are ignored, and empty input yields no
    rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    search_k = k + skip_own_id
    with Scratch(vectors.sparkSession) as scratch:
        queries = scratch.keep(_prepare_vectors(queries))
        points = scratch.keep(
            _deduplicate_vectors(_prepare_vectors(vectors), queries, search_k)
        )
        sample = _sample_points(points, settings.sample_rows)
        index = scratch.keep(_add_curve_positions(points, sample, settings, scratch))
        gaps = _compute_neighbour_gaps(index, sample, k)
        window = max(
            settings.min_window,
            search_k,
            int(np.quantile(gaps, settings.recall, method="higher")),
        )

        # Half precision can reorder near ties, so keep twice as many candidates for exact reranking.
        candidate_pairs = _search_windows(
            index, window, 2 * search_k, settings.page_rows
        )
        candidates = candidate_pairs.join(points, "point").select(
            "asker", "ids", F.col("embedding").alias("candidate")
        )
        query_points = queries.select(
            F.col("vec_id").alias("query_id"),
            F.col("point").alias("asker"),
            "embedding",
        )
        scored = salted_join(query_points, candidates, ["asker"], "query_id").select(
            "query_id",
            _cosine_similarity("embedding", "candidate").alias("score"),
            F.explode("ids").alias("vec_id"),
        )
        top_k = top_k_per_query(
            (
                scored.filter(F.col("query_id") != F.col("vec_id"))
                if skip_own_id
                else scored
            ),
            k,
        )
        metrics = {
            "window": F.lit(window).cast("long"),
            "sample_recall": F.lit(float(np.mean(gaps <= window))),
        }
        return materialize(top_k.withColumns(metrics))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, select_standard_queries(vectors))


def _inner_product(left: str, right: str) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _cosine_similarity(left: str, right: str) -> Column:
    return _inner_product(left, right) / (
        F.sqrt(_inner_product(left, left)) * F.sqrt(_inner_product(right, right))
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return the valid non-zero vectors in double precision, with the embedding hash as the ``point`` key."""
    vectors = select_valid_vectors(df).withColumn(
        "embedding", F.col("embedding").cast("array<double>")
    )
    return vectors.filter(_inner_product("embedding", "embedding") > 0).withColumn(
        "point", F.xxhash64("embedding")
    )


def _deduplicate_vectors(
    vectors: DataFrame, queries: DataFrame, max_ids: int
) -> DataFrame:
    """Return one row per distinct vector, with its smallest ``ids`` and an ``asks`` flag marking query vectors.

    Duplicates beyond ``max_ids`` would always lose the tie-break, so they are dropped and add no search cost.
    """
    duplicate_rank = F.row_number().over(
        Window.partitionBy("point", "embedding").orderBy("vec_id")
    )
    capped_vectors = vectors.withColumn("copy", duplicate_rank).filter(
        F.col("copy") <= max_ids
    )
    combined = capped_vectors.unionByName(
        queries.drop("vec_id"), allowMissingColumns=True
    )
    return combined.groupBy("point", "embedding").agg(
        F.collect_list("vec_id").alias("ids"),
        F.bool_or(F.isnull("vec_id")).alias("asks"),
    )


def _group_by_dimension(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the point ids and unit vectors of each batch, grouped by vector dimension."""
    for batch in batches:
        dims = pc.list_value_length(batch["embedding"]).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            yield rows["point"].to_numpy(), normalize_vectors(
                as_matrix(rows["embedding"])
            )


def _sample_points(
    points: DataFrame, sample_size: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Sample the points with the lowest hashes and return their ids and unit vectors, keyed by dimension."""
    sample = (
        points.select("point", "embedding")
        .orderBy("point")
        .limit(sample_size)
        .toArrow()
    )
    return {
        unit_vectors.shape[1]: (point_ids, unit_vectors)
        for point_ids, unit_vectors in _group_by_dimension([sample])
    }


def _add_curve_positions(
    points: DataFrame, sample: dict, settings: CurveSettings, scratch: Scratch
) -> DataFrame:
    """Add each point's position on every curve as ``places`` and its half-precision unit vector as ``sketch``."""
    centres = {
        dim: unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
        for dim, (_, unit_vectors) in sample.items()
    }
    curves = Curves(settings.curves, settings.seed, centres)

    def compute_curve_keys(batches: Batches) -> Batches:
        for point_ids, unit_vectors in _group_by_dimension(batches):
            for curve, keys in enumerate(curves.keys(unit_vectors)):
                curve_columns = {
                    "dimensions": np.full(len(keys), unit_vectors.shape[1]),
                    "curve": np.full(len(keys), curve),
                }
                yield pa.record_batch(curve_columns | {"key": keys, "point": point_ids})

    @F.arrow_udf("binary")
    def encode_sketch(vectors: pa.Array) -> pa.Array:
        unit_vectors = (
            normalize_vectors(vector.values.to_numpy()[None]) for vector in vectors
        )
        return pa.array(
            [unit_vector.astype(np.float16).tobytes() for unit_vector in unit_vectors],
            pa.binary(),
        )

    keyed = points.select("point", "embedding").mapInArrow(
        compute_curve_keys, "dimensions long, curve long, key long, point long"
    )
    ranked = with_position(
        keyed.orderBy(*keyed.columns).select("point", "curve"), "place", scratch.keep
    )
    positions = ranked.groupBy("point").agg(
        F.sort_array(F.collect_list(F.struct("curve", "place"))).alias("places")
    )
    return points.join(positions, "point").withColumn(
        "sketch", encode_sketch("embedding")
    )


def _compute_neighbour_gaps(index: DataFrame, sample: dict, k: int) -> np.ndarray:
    """Return the minimum position gap over all curves between each sampled point and each of its true neighbours."""

    def search_brute_force(batches: Batches) -> Batches:
        for point_ids, unit_vectors in _group_by_dimension(batches):
            if unit_vectors.shape[1] in sample:
                query_point_ids, query_vectors = sample[unit_vectors.shape[1]]
                yield _select_top_k_pairs(
                    query_point_ids,
                    point_ids,
                    query_vectors @ unit_vectors.T,
                    query_point_ids[:, None] != point_ids,
                    k,
                )

    scored = (
        index.filter(F.size("ids") > 0)
        .select("point", "embedding")
        .mapInArrow(search_brute_force, _PAIRS_SCHEMA)
    )
    pairs = (
        top_k_per_query(scored, k, "asker", "point").select("asker", "point").collect()
    )
    paired_points = index.sparkSession.createDataFrame(
        pa.table({"point": np.unique(np.array(pairs, np.int64))})
    )
    positions = dict(
        index.join(F.broadcast(paired_points), "point")
        .select("point", "places.place")
        .collect()
    )
    gaps = [
        min(
            abs(a - b) for a, b in zip(positions[query], positions[point], strict=False)
        )
        for query, point in pairs
    ]
    return np.array(gaps or [0])


def _search_windows(
    index: DataFrame, window: int, num_candidates: int, page_rows: int
) -> DataFrame:
    """Return the top candidates per query point (``asker``), probing every page that overlaps one of its windows."""
    positions = index.select("point", "ids", "asks", "sketch", F.inline("places"))
    first_page, entry_page, last_page = (
        F.expr(f"(place + {offset}) DIV {page_rows}") for offset in (-window, 0, window)
    )
    columns = ("point", "curve", "place", "sketch", F.length("sketch").alias("width"))
    entries = positions.filter(F.size("ids") > 0).select(
        *columns, F.lit(False).alias("asks"), entry_page.alias("page")
    )
    probes = positions.filter("asks").select(
        *columns, "asks", F.explode(F.sequence(first_page, last_page)).alias("page")
    )
    pages = repartition_for_fanout(
        entries.unionByName(probes), "curve", "page", "width"
    ).groupBy("curve", "page", "width")

    def search(page: pa.Table) -> pa.Table:
        return _search_page(page, window, num_candidates)

    merged = (
        pages.applyInArrow(search, _PAIRS_SCHEMA)
        .groupBy("asker", "point")
        .agg(F.max("score").alias("score"))
    )
    return top_k_per_query(merged, num_candidates, "asker", "point")


def _search_page(page: pa.Table, window: int, num_candidates: int) -> pa.Table:
    page = page.sort_by("place")
    point_ids, positions, is_query = (
        page[name].to_numpy() for name in ("point", "place", "asks")
    )
    unit_vectors = normalize_vectors(
        np.frombuffer(b"".join(page["sketch"].to_pylist()), np.float16).reshape(
            len(page), -1
        )
    )
    probes = np.flatnonzero(is_query)
    entries = np.flatnonzero(~is_query)
    results = []
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = probes[start : start + _PROBE_BATCH_SIZE]
        candidates = entries[
            slice(
                *np.searchsorted(
                    positions[entries],
                    positions[batch[[0, -1]]] + [-window, window + 1],
                )
            )
        ]
        in_window = np.abs(positions[batch, None] - positions[candidates]) <= window
        results.append(
            _select_top_k_pairs(
                point_ids[batch],
                point_ids[candidates],
                unit_vectors[batch] @ unit_vectors[candidates].T,
                in_window,
                num_candidates,
            )
        )
    return pa.Table.from_batches(
        results,
        pa.schema({"asker": pa.int64(), "point": pa.int64(), "score": pa.float64()}),
    )


def _select_top_k_pairs(
    query_point_ids: np.ndarray,
    point_ids: np.ndarray,
    scores: np.ndarray,
    valid_mask: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Return the ``k`` highest-scoring pairs in each row of ``scores``, restricted to ``valid_mask``."""
    sort_keys = np.where(valid_mask, -scores, np.inf)
    top_indices = (
        np.argpartition(sort_keys, k, axis=1)[:, :k]
        if len(point_ids) > k
        else np.argsort(sort_keys, axis=1)
    )
    rows, ranks = np.nonzero(np.take_along_axis(valid_mask, top_indices, axis=1))
    columns = top_indices[rows, ranks]
    return pa.record_batch(
        {
            "asker": query_point_ids[rows],
            "point": point_ids[columns],
            "score": scores[rows, columns],
        }
    )
