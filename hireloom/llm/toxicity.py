"""Toxicity scoring based on abusive clauses matched by a weighted grammar.

A clause's weight is exp(sum of the weights on its grammar path). Clauses are combined with a noisy-OR, giving the
score 1 - exp(-(background + sum of clause weights)). If labels are available, they are used to add new insult stems to
the lexicon and to fit the weights; otherwise the grammar's default weights apply.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.llm.abuse_grammar import (
    CUE_WEIGHTS,
    INSULT,
    LEXICON,
    TOKEN_PATTERN,
    Matcher,
    normalize_token,
)
from hireloom.llm.corpus import in_fold, read_corpus, unpack_rows, pack_row
from hireloom.sources.scratch import Scratch
from hireloom.sources.tables import repartition_for_fanout, ensure_min_partitions

THRESHOLD = 0.3
MAX_EXAMPLES = 10_000

# The standard run holds out one of four folds from training.
HELD_OUT_FOLD, FOLDS = 2, 4

# Baseline weight applied to every text, covering toxicity that no clause matches.
BACKGROUND = "<background>"
PRIOR_WEIGHTS = {BACKGROUND: -4.5, **CUE_WEIGHTS}

# A candidate entry gains 1 evidence per toxic example containing it and loses this much per non-toxic one.
_CLEAN_PENALTY = 3
_MIN_EVIDENCE = 3

_ENTRIES_PER_EXAMPLE = 3
_MIN_SUPPORTING_EXAMPLES = 10
_STEM_LENGTHS = range(3, 11)

_PRIOR_VARIANCE = 4.0
_FITTING_STEPS = 400

_CLAUSES_SCHEMA = "array<struct<start: int, end: int, entry: string, cues: array<string>, weight: double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon mapping entries to grammar roles, plus weights for cues and entries. Missing weights default to 0."""

    lexicon: Mapping[str, str] = field(default_factory=LEXICON.copy)
    weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)

    def clauses(self, text: Column) -> Column:
        """Return the clauses matched in the full text: start and end in code points, lexicon entry, cues and weight."""
        lexicon = dict(self.lexicon)
        weights = Counter(self.weights)
        fields = {
            "start": pa.int32(),
            "end": pa.int32(),
            "entry": pa.string(),
            "cues": pa.list_(pa.string()),
        }
        result_type = pa.list_(pa.struct(fields | {"weight": pa.float64()}))

        @F.arrow_udf(_CLAUSES_SCHEMA)
        def match_clauses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = Matcher(lexicon)

            def get_weighted_clauses(text: bytes | None) -> list[tuple]:
                matches = matcher.clauses((text or b"").decode(errors="replace"))
                return [
                    (*m, np.exp(sum(weights[name] for name in (m.entry, *m.cues))))
                    for m in matches
                ]

            for texts in batches:
                yield pa.array(
                    [get_weighted_clauses(text.as_py()) for text in texts], result_type
                )

        return match_clauses(text.cast("binary"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    prior: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled texts, sampled by id hash and then by text hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are ignored. Identical texts are deduplicated into one
    example, which is toxic if any copy is labelled toxic. With no examples, the result equals ``prior``.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(
        max_examples
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = (
        texts.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("example", F.xxhash64("text"))
    )
    with Scratch(docs.sparkSession) as scratch:
        examples = scratch.keep(repartition_for_fanout(deduplicated, "example"))
        # Any number of texts can share an id, so limiting the ids alone is not enough.
        max_hash = (
            examples.select("example")
            .orderBy("example")
            .limit(max_examples)
            .agg(F.max("example"))
            .first()[0]
        )
        examples = examples.filter(F.col("example") <= max_hash)
        lexicon = dict.fromkeys(
            _discover_insults(examples, prior, scratch), INSULT
        ) | dict(prior.lexicon)
        return ToxicityModel(
            lexicon, _fit_weights(examples, ToxicityModel(lexicon, prior.weights))
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add the matched ``clauses`` and a toxicity ``score`` from 0 to 1, computed from each row's ``text`` alone.

    All rows are preserved, including duplicates, and empty input gives empty output. Null and empty texts have no
    clauses and get the background score; long texts are not truncated. Other columns pass through, but existing
    ``clauses`` and ``score`` columns are overwritten.
    """
    matched = docs.select(pack_row(), model.clauses(F.col("text")).alias("clauses"))
    background = F.exp(F.lit(model.weights[BACKGROUND]))
    total_weight = F.aggregate(
        "clauses", background, lambda acc, clause: acc + clause["weight"]
    )
    return unpack_rows(matched, clauses=F.col("clauses"), score=-F.expm1(-total_weight))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    return unpack_rows(
        score_toxicity(docs.select(pack_row(), "text"), model).filter(
            F.col("score") < threshold
        )
    )


def fit_standard_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a model on ``docs`` using the labels in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(~in_fold(HELD_OUT_FOLD, FOLDS)))


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and ``predicted`` label, and whether its label was ``held_out`` from training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return score_toxicity(
        ensure_min_partitions(docs), fit_standard_model(docs, data_dir)
    ).select(
        "doc_id",
        in_fold(HELD_OUT_FOLD, FOLDS).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def _discover_insults(
    examples: DataFrame, model: ToxicityModel, scratch: Scratch
) -> list[str]:
    """Find new insult words and stems in the toxic examples where the model matches no clause.

    Each such example contributes only its top few candidates, which bounds the result size. Its top-ranked candidate is
    always accepted. The others must be productive stems (not dominated by a single word) supported by many examples, so
    ordinary words in a heavily duplicated text are not flagged.
    """

    @F.arrow_udf("array<string>")
    def generate_candidates(texts: pa.Array) -> pa.Array:
        def extract_entries(text: bytes) -> pa.Array:
            words = set(
                TOKEN_PATTERN.findall(normalize_token(text.decode(errors="replace")))
            )
            stems = {
                f"{word[:length]}*"
                for length in _STEM_LENGTHS
                for word in words
                if length < len(word)
            }
            return pa.array([[*words, *stems]], pa.list_(pa.string()))

        return pa.concat_arrays([extract_entries(text.as_py()) for text in texts])

    unmatched_toxic = scratch.keep(
        examples.filter("toxic").filter(F.size(model.clauses(F.col("text"))) == 0)
    )
    entry = F.explode(generate_candidates(F.col("text").cast("binary"))).alias("entry")
    supported_entries = (
        unmatched_toxic.union(examples.filter("NOT toxic"))
        .select("toxic", entry)
        .groupBy("entry")
        .agg(
            F.sum(F.when(F.col("toxic"), 1).otherwise(-_CLEAN_PENALTY)).alias(
                "evidence"
            )
        )
        .filter(F.col("evidence") >= _MIN_EVIDENCE)
    )
    is_word = ~F.col("entry").endswith("*")
    # Break ties on evidence by preferring the most specific entry.
    best_entry = F.max(F.struct("evidence", is_word, F.length("entry"), "entry")).alias(
        "best"
    )
    is_productive = F.max("evidence") >= 2 * F.zeroifnull(
        F.max(F.when(is_word, F.col("evidence")))
    )
    top_candidates = (
        unmatched_toxic.select("example", entry)
        .join(supported_entries, "entry")
        .groupBy("example", F.substring("entry", 1, _STEM_LENGTHS.start))
        .agg(best_entry, is_productive.alias("productive"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("example").orderBy(F.desc("best"))),
        )
        .filter(F.col("place") <= _ENTRIES_PER_EXAMPLE)
        .groupBy("best.entry")
        .agg(
            (
                (F.min("place") == 1)
                | (F.count_if("productive") >= _MIN_SUPPORTING_EXAMPLES)
            ).alias("accepted")
        )
    )
    return sorted(row.entry for row in top_candidates.filter("accepted").collect())


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """Fit maximum a posteriori (MAP) weights under a Gaussian prior whose mean is the model's current weights.

    Spark aggregates counts per example and grammar path; gradient ascent on the driver needs only those counts.
    """
    paths = F.transform(
        model.clauses(F.col("text")),
        lambda clause: F.array_append(clause["cues"], clause["entry"]),
    )
    path = F.explode(F.array_append(paths, F.lit([BACKGROUND]))).alias("path")
    rows = sorted(
        examples.select("example", "toxic", path)
        .groupBy("example", "toxic", "path")
        .count()
        .collect()
    )
    if not rows:
        return dict(model.weights)
    example_ids, is_toxic, path, counts = zip(*rows, strict=True)
    example_ids = np.unique(example_ids, return_inverse=True)[1]
    is_toxic = np.array(is_toxic)
    counts = np.array(counts)
    feature_names, feature_indices = np.unique(
        np.concatenate(path), return_inverse=True
    )
    row_indices = np.arange(len(rows)).repeat([len(features) for features in path])

    prior = np.array([model.weights.get(name, 0.0) for name in feature_names])
    weights = prior.copy()
    mean_sq_gradient = np.zeros(len(feature_names))
    for step in range(_FITTING_STEPS):
        path_weights = counts * np.exp(
            np.bincount(row_indices, weights[feature_indices])
        )
        example_totals = np.bincount(example_ids, path_weights)[example_ids]
        path_gradient = (
            np.where(is_toxic, np.exp(-example_totals) / -np.expm1(-example_totals), -1)
            * path_weights
        )
        gradient = (
            np.bincount(feature_indices, path_gradient[row_indices])
            - (weights - prior) / _PRIOR_VARIANCE
        )
        mean_sq_gradient = 0.9 * mean_sq_gradient + 0.1 * gradient**2
        weights += (
            0.1
            * (1 - step / _FITTING_STEPS)
            * gradient
            / np.sqrt(mean_sq_gradient + 0.01)
        )
    return dict(model.weights) | dict(
        zip(feature_names.tolist(), weights.tolist(), strict=True)
    )
