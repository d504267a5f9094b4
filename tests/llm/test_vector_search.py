import itertools

import duckdb
import numpy as np
import pytest

from hireloom.llm.curve_search import (
    CurveSettings,
    nearest_neighbours,
    run_nearest_neighbours,
)
from hireloom.llm.exact_search import ApproximationFile, exact_top_k, run_exact_top_k
from hireloom.llm.exact_search_sql import TOP_INNER_PRODUCTS
from hireloom.llm.hilbert import compute_hilbert_keys
from tests.llm.support import (
    make_embeddings,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_sample_dir, collect_tuples

INVALID_VECTORS = [
    (10, None),
    (11, []),
    (12, [1.0, None]),
    (13, [float("nan"), 1.0]),
    (14, [float("-inf"), 1.0]),
    (15, [1.0, 1.0, 1.0]),
    (None, [9.0, 9.0]),
    (1, [2.0, 0.0]),
]


def get_top_k_neighbors(scores: np.ndarray, query_id: int, k: int = 5) -> list[int]:
    return [
        int(vec_id)
        for vec_id in np.argsort(-scores, kind="stable")
        if vec_id != query_id
    ][:k]


def recall(results, vectors: np.ndarray, stride: int) -> float:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(unit_vectors), stride)
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in get_top_k_neighbors(
            (unit_vectors * unit_vectors[query_id]).sum(axis=1), query_id
        )
    }
    assert len(results) == len(ground_truth)
    assert all(
        row.score
        == pytest.approx(
            unit_vectors[row.query_id] @ unit_vectors[row.vec_id], abs=1e-14
        )
        for row in results
    )
    return sum((row.query_id, row.vec_id) in ground_truth for row in results) / len(
        ground_truth
    )


def test_exact_search_on_sample_matches_sql(spark, sample):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'")
    result_df = run_exact_top_k(spark, sample)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(collect_tuples(result_df)) == sorted(
        conn.execute(TOP_INNER_PRODUCTS).fetchall()
    )


def test_exact_search_breaks_ties_by_id_across_blocks(spark):
    vectors = np.random.default_rng(1).integers(-2, 3, (240, 4))
    vectors[::3] = 2
    embeddings_df = make_embeddings(spark, vectors, "long")
    expected = [
        (query_id, rank, vec_id, vectors[query_id] @ vectors[vec_id])
        for query_id in range(240)
        for rank, vec_id in enumerate(
            get_top_k_neighbors(vectors @ vectors[query_id], query_id), 1
        )
    ]
    assert (
        sorted(
            collect_tuples(
                exact_top_k(embeddings_df, embeddings_df, cell_bits=1, block_rows=70)
            )
        )
        == expected
    )


def test_approximation_file_prunes_most_vector_reads():
    vectors = np.random.default_rng(2).normal(size=(5000, 32))
    index = ApproximationFile(np.arange(5000), vectors)
    for query, (ids, _) in zip(
        vectors[:20], index.search(vectors[:20], 5), strict=True
    ):
        assert ids.tolist() == get_top_k_neighbors(vectors @ query, -1)
    assert index.reads < 0.01 * 20 * 5000


def test_exact_scores_are_clamped_to_long_range(spark):
    embeddings_df = make_embeddings(
        spark, [[2**62, 1], [4, 0], [-4, 0], [0, 7], [9, 0]], "long"
    )
    result_df = exact_top_k(embeddings_df, embeddings_df.filter("vec_id = 0")).select(
        "vec_id", "score"
    )
    assert collect_tuples(result_df) == [
        (1, 2**63 - 1),
        (4, 2**63 - 1),
        (3, 7),
        (2, -(2**63)),
    ]


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (exact_top_k, [(1, 2.0), (2, 0.0), (3, 0.0)]),
        (nearest_neighbours, [(1, 1.0), (2, 0.0)]),
    ],
)
def test_invalid_vectors_are_excluded(spark, search, expected):
    vectors = [[1.0, 0.0], [2.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    embeddings_df = with_conflicting_columns(
        make_embeddings(spark, vectors, more=INVALID_VECTORS)
    )
    result_df = search(
        embeddings_df, embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert (
        collect_tuples(result_df.orderBy("rank").select("vec_id", "score")) == expected
    )


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_empty_input_returns_no_neighbours(spark, search):
    assert search(make_embeddings(spark, []), make_embeddings(spark, [])).isEmpty()


@pytest.mark.parametrize(("axes", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_approximate_search_recall_on_sample(spark):
    data_dir = get_sample_dir("sf0.1")
    vectors = np.array(
        [row["embedding"] for row in read_sample_rows(data_dir, "embeddings")]
    )
    assert recall(run_nearest_neighbours(spark, data_dir).collect(), vectors, 50) >= 0.9


def test_narrow_windows_maintain_recall_on_low_rank_vectors_with_duplicates(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(6000, 5)) @ rng.normal(size=(5, 40)) + 3
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, vectors)
    settings = CurveSettings(curves=6, min_window=1, page_rows=300)
    results = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 20 = 0"), settings=settings
    ).collect()
    assert recall(results, vectors, 20) >= 0.9
    assert 2 * results[0].window * settings.curves < 0.15 * len(vectors)
