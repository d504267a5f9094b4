import itertools
import math
from collections import Counter

import numpy as np
import pytest

from hireloom.llm.language_model import run_language_model_scores, score, train
from hireloom.llm.markov import Chain, add_expected_counts, log10_likelihoods
from hireloom.llm.vocabulary import count_words
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, in_any_order


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def assert_matches_reference_counts(rows, texts_by_id: dict, train_texts: list) -> None:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for row in rows:
        frequencies = [counts[token] for token in tokenize(texts_by_id[row.doc_id])]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(frequencies),
            sum(map(bool, frequencies)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 1) / (total + len(counts) + 1)) for c in frequencies)
        )
        assert -math.inf < row.score < 0


@pytest.mark.parametrize("segment_tokens", [1, 2, 100])
def test_forward_backward_matches_brute_force(monkeypatch, segment_tokens):
    monkeypatch.setattr("hireloom.llm.markov.SEGMENT_TOKENS", segment_tokens)
    rng = np.random.default_rng(0)
    chain = Chain(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    )
    sequences = [rng.integers(4, size=length) for length in (2, 5, 1, 5, 3)]
    expected = Chain.of(np.zeros((8, 3)))
    log_likelihoods = []
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        transition_probs = chain.moves[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        joint_probs = (
            chain.start[paths[:, 0]]
            * transition_probs
            * chain.emissions[symbols, paths].prod(axis=1)
        )
        log_likelihoods.append(math.log10(joint_probs.sum()))
        for path, posterior in zip(paths, joint_probs / joint_probs.sum(), strict=True):
            expected.start[path[0]] += posterior
            np.add.at(expected.moves, (path[:-1], path[1:]), posterior)
            np.add.at(expected.emissions, (symbols, path), posterior)
    counts = np.zeros((8, 3))
    add_expected_counts(Chain.of(counts), chain, sequences)
    assert counts == pytest.approx(np.vstack(expected))
    assert log10_likelihoods(chain, sequences) == pytest.approx(log_likelihoods)


def test_model_outperforms_unigram_baseline_on_held_out_data(spark, sample):
    texts_by_id = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample, "documents")
    }
    rows = run_language_model_scores(spark, sample).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id)
    assert_matches_reference_counts(
        rows, texts_by_id, [texts_by_id[row.doc_id] for row in rows if not row.held_out]
    )
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.9 * sum(
        row.base_score for row in held_out
    )


def test_training_increases_likelihood_and_separates_languages_by_state(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(list(words), 40)) for words in ("abcd", "wxyz") * 40]
    docs = make_documents(spark, texts).repartition(3)
    vocabulary = count_words(docs)
    one_pass_model, five_pass_model = (
        train(docs, states=2, passes=passes, vocabulary=vocabulary) for passes in (1, 5)
    )
    assert (
        score(docs, five_pass_model).groupBy().sum("score").first()
        > score(docs, one_pass_model).groupBy().sum("score").first()
    )
    # One state transition costs about as much as three words from the other language; these texts have twelve.
    reordered_docs = make_documents(
        spark, ["a b c d " * 3 + "w x y z " * 3, "a w b x c y d z " * 3]
    )
    grouped, interleaved = (
        score(reordered_docs, five_pass_model).orderBy("doc_id").collect()
    )
    assert (
        grouped.base_score == pytest.approx(interleaved.base_score)
        and grouped.score > interleaved.score + 10
    )


def test_edge_case_scores_match_for_broadcast_and_joined_vocabulary(spark):
    texts = [
        "One two two " + "y" * 200,
        "three three three",
        "unseen one " + "y" * 200 + " " + "y" * 201,
    ]
    docs = with_conflicting_columns(make_documents(spark, texts, EDGE_CASE_ROWS))
    train_docs = docs.filter("doc_id IS DISTINCT FROM 2")
    models = (
        train(train_docs, passes=1, vocabulary=count_words(train_docs, 0, head_words))
        for head_words in (0, 10_000)
    )
    joined_rows, broadcast_rows = (score(docs, model).collect() for model in models)
    assert_same_rows(in_any_order(joined_rows), in_any_order(broadcast_rows))
    assert len(joined_rows) == docs.count()
    assert_matches_reference_counts(
        joined_rows,
        dict(docs["doc_id", "text"].collect()),
        [row.text for row in train_docs.collect()],
    )


def test_model_trained_on_empty_corpus_can_score(spark):
    model = train(make_documents(spark), passes=1)
    assert_matches_reference_counts(
        score(make_documents(spark, ["a b"]), model).collect(), {0: "a b"}, []
    )
    assert score(make_documents(spark), model).isEmpty()
