import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from hireloom.llm import gray_index
from hireloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    run_simhash_groups,
)
from hireloom.sources.scratch import Scratch
from hireloom.sources.tables import create_local_table
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_skewed_id_documents,
    make_documents,
    get_physical_plan,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import in_any_order, spark_settings, collect_tuples


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hashes)]
            for column in zip(*hashes, strict=True)
        ),
        2,
    )


def compute_component_labels(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_hamming_pairs(
    fingerprints: dict[int, int], max_distance: int
) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_sample_groups_match_brute_force(spark, sample):
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    labels = compute_component_labels(
        fingerprints, brute_force_hamming_pairs(fingerprints, 3)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", labels[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert (
        sorted(collect_tuples(run_simhash_groups(spark, sample).drop("group_size")))
        == expected
    )


def test_near_duplicates_are_grouped_transitively(spark):
    texts = [
        " ".join(f"word{i}" for i in range(start, start + 1500))
        for start in range(0, 900, 12)
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    labels = compute_component_labels(
        fingerprints, brute_force_hamming_pairs(fingerprints, 3)
    )
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, component_id in labels.items()
    )
    assert (
        dict(
            find_near_duplicate_groups(make_documents(spark, texts))
            .select("doc_id", "component_id")
            .collect()
        )
        == labels
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(3, 7), (3, 65_536), (0, 50), (6, 40)]
)
def test_index_preserves_connectivity_in_dense_clusters_and_across_pages(
    spark, distance, page_size
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(150))]
    noisy_values = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for centre in centres * 3
    ]
    dense_cluster = [centres[2] ^ rng.getrandbits(14) << 9 for _ in range(120)]
    fingerprints = {
        value - 2**63: value - 2**63 for value in noisy_values + dense_cluster
    }
    with Scratch(spark) as scratch:
        fingerprints_df = create_local_table(
            spark, zip(fingerprints), "fingerprint long"
        )
        edges = collect_tuples(
            gray_index.find_spanning_edges(
                fingerprints_df, distance, scratch, page_size
            )
        )
    assert compute_component_labels(fingerprints, edges) == compute_component_labels(
        fingerprints, brute_force_hamming_pairs(fingerprints, distance)
    )


def test_adjacent_gray_codes_differ_by_one_bit(spark):
    fingerprints_df = create_local_table(
        spark, [((value << 58) - 2**63,) for value in range(64)], "fingerprint long"
    )
    codes = np.array(
        [
            row.code
            for row in gray_index._sort_by_gray_rank(fingerprints_df, 1, 64).collect()
        ]
    ).view(np.uint64)
    assert codes[0] == 0 and (np.bitwise_count(codes[1:] ^ codes[:-1]) == 1).all()


def test_assigns_groups_to_edge_case_rows(spark):
    groups_df = find_near_duplicate_groups(
        with_conflicting_columns(make_documents(spark, more=EDGE_CASE_ROWS))
    )
    canonical_ids = {901: 900, 902: 900}
    expected = [
        (doc_id, plain_fingerprint(text), canonical_ids.get(doc_id, doc_id))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert in_any_order(
        [
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id, _ in groups_df.collect()
        ]
    ) == in_any_order(expected)


def test_deduplication_keeps_one_complete_row_per_group(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    docs = with_conflicting_columns(
        make_documents(
            spark, [text, text + " end", *["A  copied text"] * 3000], EDGE_CASE_ROWS
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert in_any_order(deduplicated_df.select("doc_id")) == in_any_order(
        zip([0, 2, 900, 903, 904, 905, None, -907, 2**62])
    )


def test_duplicate_rows_are_dropped_before_shuffle(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            drop_near_duplicates(make_skewed_id_documents(spark, 30))
        )
    assert plan.index("Join") < plan.index("Exchange") < plan.index(", Partial")


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark)).isEmpty()
