from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from hireloom.llm import mixing
from hireloom.llm.mixing import (
    Level,
    MixingConfig,
    mix,
    build_mixing_plan,
    run_mix_sources,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_skewed_id_documents,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import in_any_order

MIXTURE_LEVELS = [
    Level("lang", {"en": 1, "de": 1, "xx": 0}),
    Level("source", {"a": 2, "b": 1, "c": 1}),
]
TOKEN_COUNTS = {
    ("en", "a"): 100,
    ("en", "b"): 150,
    ("en", "c"): 1000,
    ("de", "a"): 5000,
    ("xx", "a"): 9000,
}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        pytest.param(200, [50, 25, 25, 100], id="no shortage"),
        pytest.param(1000, [100, 150, 250, 500], id="siblings cover shortages"),
        pytest.param(
            4001, [100, 150, 1000, 2751], id="a short parent passes the rest on"
        ),
        pytest.param(99_999, [100, 150, 1000, 5000], id="the corpus runs short"),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, total, budgets
):
    docs = make_documents(
        spark, more=[(0, "", *leaf, tokens) for leaf, tokens in TOKEN_COUNTS.items()]
    )
    plan_df = build_mixing_plan(
        docs, MixingConfig(MIXTURE_LEVELS, total, max_epochs=1), F.col("n_chars")
    )
    assert {tuple(row.leaf): row.budget for row in plan_df.collect()} == dict(
        zip(TOKEN_COUNTS, budgets, strict=False)
    )


@pytest.mark.parametrize("few_leaves", [True, False])
def test_each_leaf_selects_epoch_prefix_closest_to_budget(
    spark, monkeypatch, few_leaves
):
    monkeypatch.setattr("hireloom.operators.skew.is_small", lambda *_: few_leaves)
    docs = make_documents(
        spark,
        more=[
            (n, "", "en", "a" if n % 9 == 0 else "b", 1 + n * n % 37)
            for n in range(2000)
        ],
    )
    config = MixingConfig(MIXTURE_LEVELS[1:], total_tokens=15_000, max_epochs=4, seed=5)
    epochs_df = docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(3)))
    )
    remaining_budget = {"a": 10_000, "b": 5_000}
    expected = []
    for row in epochs_df.orderBy(
        "epoch", config.draw(F.xxhash64("doc_id"), "epoch")
    ).collect():
        if row.n_chars / 2 <= remaining_budget[row.source]:
            expected.append((row.doc_id, row.epoch))
        remaining_budget[row.source] -= row.n_chars
    assert max(epoch for _, epoch in expected) == 2
    mixed_df = mix(docs.repartition(3), config, F.col("n_chars"))
    assert in_any_order(mixed_df.select("doc_id", "epoch")) == in_any_order(expected)


def test_sample_mix_matches_target_weights_without_shuffle(spark, sample):
    mixed_df = run_mix_sources(spark, sample)
    assert_no_python_udfs(mixed_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    token_counts = Counter()
    for row in mixed_df.collect():
        token_counts[row.domain] += len(row.text.split())
    shares = {
        domain: count / token_counts.total() for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(
        mixing.STANDARD_MIXING_CONFIG.levels[0].weights, abs=0.02
    )


def test_edge_case_rows_are_repeated_per_epoch(spark):
    config = MixingConfig(
        [Level("lang"), Level("source")], corpus_share=2, max_epochs=2
    )
    mixed_df = mix(
        with_conflicting_columns(make_documents(spark, more=EDGE_CASE_ROWS)), config
    )
    nonempty_leaf_rows = [row for row in EDGE_CASE_ROWS if row[3]]
    expected = [
        (*row, "extra", epoch) for row in nonempty_leaf_rows for epoch in (0, 1)
    ]
    assert in_any_order(
        mixed_df.select(*mixed_df.columns[:5], "budget", "epoch")
    ) == in_any_order(expected)
    assert mix(make_documents(spark), replace(config, total_tokens=5)).isEmpty()


def test_budget_is_respected_with_skewed_ids(spark):
    mixed_df = mix(
        make_skewed_id_documents(spark),
        MixingConfig([Level("source")], total_tokens=4500),
    )
    assert_no_python_udfs(mixed_df)
    counts_by_id = Counter(row.doc_id for row in mixed_df.collect())
    assert counts_by_id.total() == 2250
    assert [counts_by_id[None], counts_by_id[-1]] == pytest.approx([750, 750], rel=0.1)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})
