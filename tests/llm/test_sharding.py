import zlib
from collections import Counter
from math import comb, prod

import numpy as np
import pytest

from hireloom.llm.sharding import (
    sample_hypergeometric,
    sample_transfer_counts,
    run_shuffle_into_shards,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_skewed_id_documents,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import in_any_order


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    counts = np.array([3, 0, 2, 4])
    frequencies = Counter(
        tuple(sample_hypergeometric(rng, counts, 4)) for _ in range(8000)
    )
    for outcome, frequency in frequencies.items():
        assert sum(outcome) == 4
        assert frequency / 8000 == pytest.approx(
            prod(map(comb, counts, outcome)) / comb(9, 4), abs=0.015
        )


def test_separately_sampled_transfer_counts_have_exact_marginals_at_scale():
    source_sizes = np.array([7, 0, 3, 9, 1]) * 10**12
    target_sizes = np.array([5, 5, 0, 10]) * 10**12
    matrix = np.array(
        [
            sample_transfer_counts(source, source_sizes, target_sizes, seed=3)
            for source in range(5)
        ]
    )
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()
    assert matrix == pytest.approx(
        np.outer(source_sizes, target_sizes / target_sizes.sum()), rel=1e-4
    )


def test_sample_produces_balanced_shards_with_contiguous_slots(spark, sample):
    rows = run_shuffle_into_shards(spark, sample).collect()
    texts_by_id = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample, "documents")
    }
    assert sorted((row.doc_id, row.size, row.text_crc32) for row in rows) == [
        (doc_id, len(text) + 8, zlib.crc32(text))
        for doc_id, text in sorted(texts_by_id.items())
    ]
    assert sorted(row.slot * 24 + row.shard for row in rows) == list(
        range(len(texts_by_id))
    )
    correlations = np.corrcoef(
        np.array([(row.doc_id, row.shard, row.slot) for row in rows]).T
    )[0, 1:]
    assert np.abs(correlations).max() < 0.12


def test_shuffle_order_depends_on_seed_not_partitioning(spark):
    docs = make_documents(spark, ["copy"] * 300)
    baseline = in_any_order(shuffle_into_shards(docs, 3))
    assert baseline == in_any_order(shuffle_into_shards(docs.repartition(7), 3))
    assert baseline != in_any_order(shuffle_into_shards(docs, 3, seed=-1))


def test_written_shards_preserve_edge_case_rows(spark, tmp_path):
    write_shards(
        shuffle_into_shards(
            with_conflicting_columns(make_documents(spark, more=EDGE_CASE_ROWS)), 12
        ),
        str(tmp_path / "out"),
    )
    shards_df = spark.read.parquet(str(tmp_path / "out"))
    assert in_any_order(
        shards_df.select(*shards_df.columns[:5], "block")
    ) == in_any_order((*r, "extra") for r in EDGE_CASE_ROWS)
    assert sorted(shards_df.select("shard", "slot").collect()) == [
        (shard, 0) for shard in range(len(EDGE_CASE_ROWS))
    ]
    assert shuffle_into_shards(make_documents(spark)).isEmpty()


def test_skewed_ids_produce_shards_with_contiguous_slots(spark):
    docs = make_skewed_id_documents(spark)
    rows = shuffle_into_shards(docs, 7).collect()
    assert in_any_order(row[:5] for row in rows) == in_any_order(docs)
    assert sorted(row.slot * 7 + row.shard for row in rows) == list(range(len(rows)))


def test_shard_assignment_is_deterministic_for_rows_with_same_id_and_text(spark):
    rows = [(1, "same", "en", f"source {i}", 4) for i in range(20)]
    forward_df, reversed_df = (
        shuffle_into_shards(make_documents(spark, more=input_rows), 3)
        for input_rows in (rows, rows[::-1])
    )
    assert in_any_order(forward_df) == in_any_order(reversed_df)
