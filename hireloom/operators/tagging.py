"""Extract skills from free text by dictionary matching.

The search terms are the lowercased catalog names and the aliases. Text is lowercased and scanned from left to right.
A match cannot be adjacent to an ASCII letter or digit, the longest term wins at each position, and matches never
overlap. For example, ``Advanced Excel`` does not also match Excel, and ``Reporting`` does not match R.
"""

import re
from collections.abc import Collection, Mapping
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.dictionaries import Dictionaries
from hireloom.functions.text import fingerprint, join_with_pipes, string_array_literal
from hireloom.sources.tables import read_table, ensure_min_partitions

# Dictionaries with up to this many terms are compiled into a single regex; larger ones are matched with a join.
MAX_COMPILED_TERMS = 2000

OTHER_CATEGORY = "Other"

# A token is a maximal run of ASCII letters and digits, or any other single character. Matches span whole tokens.
_TOKEN_PATTERN = r"(?s)[a-z0-9]+|."


def resolve_skill_terms(dictionaries: Dictionaries) -> DataFrame:
    """Map each ``term`` to its ``skill_name``. An alias overrides a catalog name with the same spelling."""
    return (
        _union_names_and_aliases(dictionaries)
        .groupBy("term")
        .agg(F.max_by("skill_name", "is_alias").alias("skill_name"))
    )


def tag_skills(
    df: DataFrame,
    dictionaries: Dictionaries,
    column: str = "description",
    max_compiled: int = MAX_COMPILED_TERMS,
) -> DataFrame:
    """Add ``skills_found``: the distinct skills mentioned anywhere in ``column``, sorted by code point."""
    terms = _union_names_and_aliases(dictionaries).coalesce(1).take(max_compiled + 1)
    if len(terms) <= max_compiled:
        skill_by_term = {
            row.term: row.skill_name
            for row in sorted(terms, key=lambda row: row.is_alias)
        }
        return df.withColumn("skills_found", _scan(F.col(column), skill_by_term))
    return _tag_by_join(df, resolve_skill_terms(dictionaries), column)


def explode_skill_mentions(tagged_df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns with one row per matched ``skill_name``.

    A plain ``explode`` makes the optimizer add an empty-array filter, which would scan the text two more times.
    """
    return tagged_df.select(
        *columns, F.explode_outer("skills_found").alias("skill_name")
    ).dropna(subset=["skill_name"])


def categorize_skills(
    df: DataFrame, catalog_df: DataFrame, column: str = "skill_name"
) -> DataFrame:
    """Add ``skill_category`` by exact name lookup in the catalog, defaulting to ``Other``."""
    categories_df = catalog_df.select(
        F.col("skill_name").alias(column), "skill_category"
    )
    return df.join(categories_df, column, "left").fillna(
        {"skill_category": OTHER_CATEGORY}
    )


def _union_names_and_aliases(dictionaries: Dictionaries) -> DataFrame:
    names_df = dictionaries.skill_catalog.select(
        F.lower("skill_name"), "skill_name", F.lit(False)
    )
    aliases_df = dictionaries.skill_aliases.select(
        "spelling", "skill_name", F.lit(True)
    )
    return names_df.union(aliases_df).toDF("term", "skill_name", "is_alias")


def _build_term_pattern(terms: Collection[str]) -> str:
    """Build a regex whose first group captures the longest term at a boundary. The text must start with a space.

    Consuming the boundary is twice as fast as a lookbehind, and equivalent unless a term such as ``.net`` starts
    with a symbol.
    """
    first_chars = "".join(sorted({term[0] for term in terms}))
    boundary = (
        "[^a-z0-9]" if re.fullmatch("[a-z0-9]+", first_chars) else "(?<=[^a-z0-9])"
    )
    return f"{boundary}(?=[{re.escape(first_chars)}])({_build_trie_regex(sorted(terms))})(?![a-z0-9])"


def _build_trie_regex(terms: list[str]) -> str:
    """Build a longest-match regex from sorted terms, factoring out common prefixes so each is tested only once."""
    if len(terms) == 1:
        return re.escape(terms[0])
    prefix = commonprefix(terms)
    suffixes = (term[len(prefix) :] for term in terms)
    branches = [
        _build_trie_regex(list(group))
        for _, group in groupby(suffixes, key=lambda suffix: suffix[:1])
    ]
    return f"{re.escape(prefix)}(?:{'|'.join(reversed(branches))})"


def _scan(text: Column, skill_by_term: Mapping[str, str]) -> Column:
    if not skill_by_term:
        return F.array().cast("array<string>")
    matches = F.regexp_extract_all(
        F.concat_ws("", F.lit(" "), F.lower(text)),
        F.lit(_build_term_pattern(skill_by_term)),
        1,
    )
    skill_map = F.map_from_arrays(
        string_array_literal(skill_by_term),
        string_array_literal(skill_by_term.values()),
    )
    return F.sort_array(
        F.array_distinct(F.transform(matches, lambda term: skill_map[term]))
    )


def _tag_by_join(df: DataFrame, terms_df: DataFrame, column: str) -> DataFrame:
    """Tag with a dictionary of any size: join each distinct text's n-grams to the terms, then resolve overlaps."""
    keyed_df = df.withColumn("_text", fingerprint(F.col(column)))
    texts_df = keyed_df.select("_text", column).dropna().dropDuplicates(["_text"])
    matches_df = _extract_ngrams(texts_df, column, terms_df).join(terms_df, "term")
    match = F.struct(
        "start", (-F.col("atoms")).alias("longest_first"), "atoms", "skill_name"
    )

    def add_if_no_overlap(acc: Column, candidate: Column) -> Column:
        names = F.array_union(acc["names"], F.array(candidate["skill_name"]))
        next_state = F.struct(
            (candidate["start"] + candidate["atoms"]).alias("free"),
            names.alias("names"),
        )
        return F.when(candidate["start"] >= acc["free"], next_state).otherwise(acc)

    empty_array = F.array().cast("array<string>")
    initial_state = F.struct(F.lit(0).alias("free"), empty_array.alias("names"))
    final_state = F.aggregate(
        F.sort_array(F.collect_list(match)), initial_state, add_if_no_overlap
    )
    skills_df = matches_df.groupBy("_text").agg(
        F.sort_array(final_state["names"]).alias("_found")
    )
    return keyed_df.join(skills_df, "_text", "left").select(
        *df.columns, F.coalesce("_found", empty_array).alias("skills_found")
    )


def _extract_ngrams(texts_df: DataFrame, column: str, terms_df: DataFrame) -> DataFrame:
    """Return every n-gram that is delimited by boundaries and has the same token count as at least one term."""
    term_lengths = terms_df.agg(
        F.collect_set(F.regexp_count("term", F.lit(_TOKEN_PATTERN)))
    ).scalar()
    tokenized_df = texts_df.select(
        "_text",
        F.regexp_extract_all(F.lower(column), F.lit(_TOKEN_PATTERN), 0).alias("_atoms"),
    )
    tokens = F.col("_atoms")

    def is_boundary(index: Column) -> Column:
        return ~F.coalesce(F.get(tokens, index), F.lit(" ")).rlike("^[a-z0-9]")

    def build_ngram(_: Column, start: Column) -> Column:
        end = start + F.col("atoms")
        ngram = F.array_join(F.slice(tokens, start + 1, F.col("atoms")), "")
        is_valid = (end <= F.size(tokens)) & is_boundary(start - 1) & is_boundary(end)
        return F.when(is_valid, F.struct(start.alias("start"), ngram.alias("term")))

    per_length_df = tokenized_df.withColumn("_lengths", term_lengths).withColumn(
        "atoms", F.explode("_lengths")
    )
    return per_length_df.select(
        "_text", "atoms", F.inline(F.array_compact(F.transform(tokens, build_ngram)))
    )


def run_tag_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills mentioned in each raw posting's description, and their count."""
    raw_df = read_table(spark, data_dir, "raw_postings").select(
        "ingest_seq", "description"
    )
    return tag_skills(
        ensure_min_partitions(raw_df), Dictionaries.read(spark, data_dir)
    ).select(
        "ingest_seq",
        join_with_pipes("skills_found").alias("skills_found"),
        F.size("skills_found").cast("long").alias("skill_count"),
    )


def run_categorize_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill listed by job seekers, with its category and the number of profiles that list it."""
    profiles_df = read_table(spark, data_dir, "seeker_profiles")
    profile_skills_df = profiles_df.select(
        F.explode(F.array_distinct("held_skills")).alias("skill_name")
    ).dropna()
    counts_df = profile_skills_df.groupBy("skill_name").agg(
        F.count("*").alias("profiles")
    )
    catalog_df = read_table(spark, data_dir, "skill_catalog")
    return categorize_skills(counts_df, catalog_df).select(
        "skill_name", "skill_category", "profiles"
    )
