"""Score texts with a hidden Markov language model trained on the corpus itself.

Each Baum-Welch pass computes expected counts per partition over the full training texts. Spark aggregates them, and
only the totals, one row per symbol, are used to re-estimate the parameters. The hidden states learn to represent
languages, topics and types of noise. A text's score is its exact likelihood, summed over all state paths.

The emission probability of a word factorizes as P(word | state) = P(symbol | state) * P(word | symbol). The second
factor does not depend on the state, so it is accumulated outside the recursion, from the word count table.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.llm.batches import Batches, offsets
from hireloom.llm.corpus import in_fold, read_corpus
from hireloom.llm.markov import Chain, add_expected_counts, log10_likelihoods
from hireloom.llm.vocabulary import (
    NUM_WORD_CLASSES,
    DISCOUNT,
    END_SYMBOL,
    Vocabulary,
    count_words,
    look_up_words,
    tokenize_batches,
)
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import ensure_min_partitions

NUM_STATES = 8
NUM_PASSES = 4

# The standard run holds out one of seven folds.
HELD_OUT_FOLD, FOLDS = 2, 7

# Smoothing prior: each state gets this many pseudo-counts per symbol, distributed by corpus unigram frequency.
_PRIOR_TOKENS = 0.1
_INITIAL_SELF_TRANSITION_PROB = 0.9999
_INITIAL_SPREAD = 0.4

_PARTIAL_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, score double, rare array<binary>, unseen array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """The training word counts and the HMM parameters over their symbols."""

    vocabulary: Vocabulary
    chain: Chain


def train(
    docs: DataFrame,
    states: int = NUM_STATES,
    passes: int = NUM_PASSES,
    seed: int = 0,
    vocabulary: Vocabulary | None = None,
) -> LanguageModel:
    """Fit a model to the full ``text`` of every row. Null texts are treated as empty and duplicate rows all count.

    ``vocabulary`` is built from the texts by default. Empty input gives a uniform distribution over symbols.
    """
    vocabulary = vocabulary or count_words(docs)
    unigram_probs = (vocabulary.symbol_counts + 0.5) / (
        vocabulary.symbol_counts + 0.5
    ).sum()
    chain = _initialize_chain(unigram_probs, states, seed)
    with Scratch(docs.sparkSession) as scratch:
        encoded_df = scratch.keep(
            docs.select("text").mapInArrow(
                partial(_encode, vocabulary.head), "symbols binary"
            )
        )
        for _ in range(passes):
            chain = _reestimate_chain(
                _compute_expected_counts(encoded_df, chain), unigram_probs
            )
    return LanguageModel(vocabulary, chain)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row, regardless of doc_id, with the text's log10 probability as ``score``.

    ``n_tokens`` counts the words plus the end token, so a null or empty text has one token. ``n_known`` of them occur
    among the model's ``train_tokens``. ``base_score`` is the log10 probability under a unigram baseline with add-one
    smoothing. The model treats all unseen words of a class as one word, as the baseline does with all unseen words.

    Texts are never truncated, duplicate rows get equal scores, other columns are ignored, and empty input returns no
    rows.
    """
    vocabulary = model.vocabulary
    train_tokens = int(vocabulary.symbol_counts.sum())
    score_partition = partial(
        _score_head,
        model.chain,
        vocabulary.head,
        vocabulary.symbol_counts,
        vocabulary.class_words,
    )
    schema = StructType(
        [docs.schema["doc_id"], *StructType.fromDDL(_PARTIAL_SCORES_SCHEMA)]
    )
    with Scratch(docs.sparkSession) as scratch:
        partial_scores_df = docs.select("doc_id", "text").mapInArrow(
            score_partition, schema
        )
        partial_scores_df = scratch.keep(
            partial_scores_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_words_df = partial_scores_df.select(
            "row", F.inline(F.arrays_zip("rare", "unseen")).alias("word", "unseen")
        )
        corrections_df = (
            rare_words_df.join(vocabulary.tail, "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("more_known"),
                F.sum(F.log10(F.col("count") + 1)).alias("more_log_counts"),
                F.sum(F.log10((F.col("count") - DISCOUNT) / F.col("unseen"))).alias(
                    "more_score"
                ),
            )
        )
        log_counts = F.col("log_counts") + F.zeroifnull("more_log_counts")
        scores_df = partial_scores_df.join(corrections_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.zeroifnull("more_known")).alias("n_known"),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (
                log_counts
                - F.col("n_tokens") * F.log10(F.lit(train_tokens + vocabulary.size + 1))
            ).alias("base_score"),
            (F.col("score") + F.zeroifnull("more_score")).alias("score"),
        )
        return materialize(scores_df)


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on those that are not ``held_out``."""
    docs = read_corpus(spark, data_dir)
    is_held_out = in_fold(HELD_OUT_FOLD, FOLDS)
    scores_df = score(
        ensure_min_partitions(docs),
        train(ensure_min_partitions(docs.filter(~is_held_out))),
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def _initialize_chain(unigram_probs: np.ndarray, states: int, seed: int) -> Chain:
    """Initialize sticky states with randomly perturbed emissions, so similar texts soon converge to the same states."""
    emissions = unigram_probs[:, None] * np.random.default_rng(seed).lognormal(
        0, _INITIAL_SPREAD, (len(unigram_probs), states)
    )
    transitions = (
        _INITIAL_SELF_TRANSITION_PROB * np.eye(states)
        + (1 - _INITIAL_SELF_TRANSITION_PROB) / states
    )
    return Chain(
        np.full(states, 1 / states), transitions, emissions / emissions.sum(axis=0)
    )


def _reestimate_chain(counts: Chain, unigram_probs: np.ndarray) -> Chain:
    start = counts.start + _PRIOR_TOKENS
    transitions = counts.moves + _PRIOR_TOKENS
    emissions = (
        counts.emissions + _PRIOR_TOKENS * len(unigram_probs) * unigram_probs[:, None]
    )
    return Chain(
        start / start.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _encode(head: Broadcast, batches: Batches) -> Batches:
    for _, tokens in tokenize_batches(batches):
        symbols, _ = look_up_words(head.value, tokens.distinct)
        yield pa.record_batch(
            {"symbols": [sequence.tobytes() for sequence in tokens.sequences(symbols)]}
        )


def _compute_expected_counts(encoded_df: DataFrame, chain: Chain) -> Chain:
    """Run one E-step over the corpus. Each task emits its counts once: a start row, plus one per state and symbol."""
    stacked_counts = np.zeros_like(np.vstack(chain))
    state_cols = [f"state_{state}" for state in range(len(chain.start))]

    def accumulate_counts(batches: Batches) -> Batches:
        counts = np.zeros_like(np.vstack(chain))
        for batch in batches:
            sequences = [
                np.frombuffer(symbols, np.uint16)
                for symbols in batch["symbols"].to_pylist()
            ]
            add_expected_counts(Chain.of(counts), chain, sequences)
        row_indices = np.flatnonzero(counts.any(axis=1))
        yield pa.record_batch(
            [row_indices, *counts[row_indices].T], ["row", *state_cols]
        )

    partial_counts_df = encoded_df.mapInArrow(
        accumulate_counts,
        ", ".join(["row long", *(f"{name} double" for name in state_cols)]),
    )
    row_indices, *totals = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("row")
        .sum(*state_cols)
        .toArrow()
        .columns
    )
    stacked_counts[row_indices] = np.column_stack(totals)
    return Chain.of(stacked_counts)


def _score_head(
    chain: Chain,
    head: Broadcast,
    symbol_counts: np.ndarray,
    class_words: np.ndarray,
    batches: Batches,
) -> Batches:
    """Score each text treating words outside the vocabulary head as unseen, and list those words in ``rare``.

    ``unseen`` holds the placeholder count used for each, so the join with the tail can replace it with the true count.
    """
    unseen_counts = DISCOUNT * class_words + 1
    class_totals = symbol_counts[:NUM_WORD_CLASSES] + 1
    for batch, tokens in tokenize_batches(batches):
        symbols, counts = look_up_words(head.value, tokens.distinct)
        classes = np.minimum(symbols, NUM_WORD_CLASSES - 1)
        within_class_probs = (
            np.where(counts > 0, counts - DISCOUNT, unseen_counts[classes])
            / class_totals[classes]
        )
        within_symbol_log_probs = tokens.totals(
            np.where(symbols < NUM_WORD_CLASSES, np.log10(within_class_probs), 0)
        )
        rare_indices = tokens.indices[(counts == 0)[tokens.indices]]
        n_words = np.diff(tokens.bounds)
        n_rare = tokens.totals(counts == 0)
        rare_offsets = offsets(n_rare).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": n_words + 1,
                "n_known": n_words - n_rare + (symbol_counts[END_SYMBOL] > 0),
                "log_counts": tokens.totals(np.log10(counts + 1))
                + np.log10(symbol_counts[END_SYMBOL] + 1),
                "score": log10_likelihoods(chain, tokens.sequences(symbols))
                + within_symbol_log_probs,
                "rare": pa.ListArray.from_arrays(
                    rare_offsets, tokens.distinct.take(rare_indices)
                ),
                "unseen": pa.ListArray.from_arrays(
                    rare_offsets, unseen_counts[classes[rare_indices]]
                ),
            }
        )
