"""Discover candidate skills and aliases that are missing from the dictionary.

A phrase's *context* is the token before it and the token after it, such as ``with ... would`` or two commas. A
context's strength is the fraction of its occurrences that surround a known skill. A phrase that appears repeatedly in
several strong contexts is likely to be a skill.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.dictionaries import Dictionaries
from hireloom.functions.text import extract_ngrams, strip
from hireloom.operators.tagging import resolve_skill_terms
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import read_table

STRONG_CONTEXT_THRESHOLD = 0.5

# Minimum length for fuzzy matching. Shorter names are too often one edit away from an unrelated word.
MIN_MISSPELT_LENGTH = 6

_SENTENCE_END_PATTERN = r"[.!?]+(?:\s+|$)|\n|<[^<>]*>"
# A word may contain the symbols in names such as c++, node.js and a/b; any other symbol is a separate token.
_TOKEN_PATTERN = (
    r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+(?:[-./_\xA0][\p{L}\p{M}\p{N}]++)*+(?:\+\+|#)?|\S"
)
_BOUNDARY_TOKEN = "."


def discover_skill_terms(
    raw: DataFrame,
    dictionaries: Dictionaries,
    min_mentions: int = 3,
    min_slots: int = 3,
    min_score: float = 0.4,
    extra_words: int = 2,
) -> DataFrame:
    """Return unknown phrases that appear in the same contexts as known skills, most mentioned first.

    ``score`` is the mean strength of a phrase's contexts and ``slots`` is the number of strong contexts. ``proposal``
    is ``alias`` if the phrase is a spelling variant of the known skill ``alias_of``, otherwise ``new_skill``.
    Descriptions are deduplicated so that a promoted ad cannot inflate the counts. Phrases may be ``extra_words`` longer
    than the longest dictionary term, so every known term counts as evidence and the limit grows with the dictionary.
    """
    is_known = F.col("skill_name").isNotNull()
    mentions = F.col("mentions")
    strength = (F.sum(F.when(is_known, mentions)) / F.sum(mentions)).alias("strength")
    with Scratch(raw.sparkSession) as scratch:
        known_terms = scratch.keep(resolve_skill_terms(dictionaries))
        max_words = (
            known_terms.agg(
                F.max(F.regexp_count("term", F.lit(_TOKEN_PATTERN)))
            ).first()[0]
            or 1
        ) + extra_words
        ngram_counts = scratch.keep(
            _extract_ngrams_with_context(_extract_sentences(raw), max_words)
            .groupBy("before", "term", "after")
            .agg(F.sum("mentions").alias("mentions"))
            .join(known_terms, "term", "left")
        )
        context_strengths = scratch.keep(
            ngram_counts.groupBy("before", "after").agg(strength).dropna()
        )
        candidates = scratch.keep(
            ngram_counts.filter(~is_known)
            .join(context_strengths, ["before", "after"], "left")
            .groupBy("term")
            .agg(
                F.sum(mentions).alias("mentions"),
                F.count_if(F.col("strength") >= STRONG_CONTEXT_THRESHOLD).alias(
                    "slots"
                ),
                F.round(F.sum(F.col("strength") * mentions) / F.sum(mentions), 3).alias(
                    "score"
                ),
            )
            .filter(
                (mentions >= min_mentions)
                & (F.col("slots") >= min_slots)
                & (F.col("score") >= min_score)
            )
        )
        proposals = materialize(
            candidates.join(
                _find_compound_terms(candidates, known_terms, max_words),
                "term",
                "left_anti",
            )
            .join(_find_spelling_variants(candidates, known_terms), "term", "left")
            .withColumn(
                "proposal",
                F.when(F.col("alias_of").isNull(), "new_skill").otherwise("alias"),
            )
            .select("term", "proposal", "alias_of", "mentions", "slots", "score")
        )
    return proposals.orderBy(F.desc("mentions"), "term")


def _extract_sentences(raw: DataFrame) -> DataFrame:
    """Count each sentence across the distinct descriptions, which deduplicates boilerplate before tokenization."""
    descriptions = raw.select("description").dropna().distinct()
    sentences = descriptions.select(
        F.explode(F.split(F.lower("description"), _SENTENCE_END_PATTERN)).alias(
            "sentence"
        )
    )
    return sentences.groupBy(strip("sentence").alias("sentence")).agg(
        F.count("*").alias("mentions")
    )


def _extract_ngrams_with_context(sentences: DataFrame, max_words: int) -> DataFrame:
    """Return each n-gram of up to ``max_words`` words as ``term``, with the tokens ``before`` and ``after`` it."""
    padding = F.array(F.lit(_BOUNDARY_TOKEN))
    tokens = F.concat(
        padding, F.regexp_extract_all("sentence", F.lit(_TOKEN_PATTERN), 0), padding
    )
    start, length = F.col("start"), F.col("length")
    return (
        sentences.select("mentions", tokens.alias("tokens"))
        .withColumn(
            "is_word", F.transform("tokens", lambda token: token.rlike(r"^\p{L}"))
        )
        .withColumn("start", F.explode(F.sequence(F.lit(2), F.size("tokens"))))
        .withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(max_words))))
        .filter(F.array_min(F.slice("is_word", start, length)))
        .select(
            F.get("tokens", start - 2).alias("before"),
            F.array_join(F.slice("tokens", start, length), " ").alias("term"),
            F.get("tokens", start + length - 1).alias("after"),
            "mentions",
        )
    )


def _find_compound_terms(
    candidates: DataFrame, known_terms: DataFrame, max_words: int
) -> DataFrame:
    """Return candidates that contain a known term (e.g. "advanced sql") or a candidate with more strong contexts."""
    parts = candidates.withColumn(
        "part", F.explode(extract_ngrams(F.split("term", "[ /_.-]"), max_words))
    )
    all_terms = (
        candidates.select("term", "slots")
        .union(known_terms.select("term", F.lit(None)))
        .toDF("part", "part_slots")
    )
    return parts.join(all_terms, "part").filter(
        F.col("part_slots").isNull() | (F.col("part_slots") > F.col("slots"))
    )


def _find_spelling_variants(candidates: DataFrame, known_terms: DataFrame) -> DataFrame:
    """Match each candidate to a known skill that differs only by separators, a version number or one typo.

    Spellings one edit apart are equal after deleting at most one character from each, so an equi-join can match them.
    """

    def with_deletion_variants(df: DataFrame, normalized_col: str) -> DataFrame:
        text = F.col(normalized_col)
        deletions = F.transform(
            F.sequence(F.lit(1), F.length(text)),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )
        variants = F.when(
            F.length(text) >= MIN_MISSPELT_LENGTH, F.array_append(deletions, text)
        ).otherwise(F.array(text))
        normalized = df.withColumn(
            normalized_col,
            F.regexp_replace("term", r"[^\p{L}\p{M}\p{N}+#]|[\d.]+$", ""),
        )
        return normalized.filter(F.length(text) > 1).withColumn(
            "variant", F.explode(variants)
        )

    pairs = with_deletion_variants(candidates.select("term"), "new").join(
        with_deletion_variants(known_terms, "old").drop("term"), "variant"
    )
    closest_skill = F.min_by(
        "skill_name", F.struct(F.levenshtein("new", "old"), "skill_name")
    )
    return pairs.groupBy("term").agg(closest_skill.alias("alias_of"))


def run_discover_skill_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new dictionary skills and aliases from the raw posting descriptions."""
    return discover_skill_terms(
        read_table(spark, data_dir, "raw_postings"), Dictionaries.read(spark, data_dir)
    )
