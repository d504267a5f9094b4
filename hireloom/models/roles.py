"""Map free-form job titles to standard roles and seniority levels.

A title such as ``Sr. MIS Executive II (Hybrid)`` consists of a seniority level, a core title and qualifiers. Standard
roles are not a fixed list: they are the core titles that many postings use. A less frequent core title maps to the
longest standard role that it contains, falling back to the role with the most similar skills.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.text import (
    extract_ngrams,
    join_with_pipes,
    normalize_whitespace,
    title_case,
    words,
)
from hireloom.operators.skew import lookup_join
from hireloom.operators.skill_sets import with_skill_name
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import repartition_for_fanout
from hireloom.warehouse import Warehouse

# Keyword patterns per seniority level, highest first. "Lead generation" is a job function, not a level.
SENIORITY_KEYWORDS = {
    "Principal": "principal|chief|head(?: of)?",
    "Lead": "lead(?! gen)",
    "Senior": "senior|sr|snr",
    "Junior": "junior|jr|jnr|entry.level",
    "Trainee": "trainee|intern|apprentice|fresher",
}

# Grades determine the level when no keyword matches. A title with neither defaults to mid-level.
SENIORITY_GRADES = {"Senior": "iii|iv", "Mid": "ii", "Junior": "i"}
DEFAULT_SENIORITY = "Mid"

OTHER_ROLE = "Other"

_BRACKETED_PATTERN = r"\([^()]*\)|\[[^\[\]]*\]"
_EXTRA_SEPARATOR = r"[,|;:@–—]|\s[-/]\s"
_PEER_GROUP_KEYS = ("standard_role", "seniority")

# Use a lower broadcast row limit than usual, because each skill's row can list every standard role.
_MAX_BROADCAST_SKILLS = 500


def _build_whole_word_pattern(alternatives: str) -> str:
    return rf"(?iU)\b(?:{alternatives})\b\.?"


def seniority(title: Column) -> Column:
    """Extract the seniority level from a title."""
    level_patterns = [*SENIORITY_KEYWORDS.items(), *SENIORITY_GRADES.items()]
    return F.coalesce(
        *(
            F.when(title.rlike(_build_whole_word_pattern(pattern)), level)
            for level, pattern in level_patterns
        ),
        F.lit(DEFAULT_SENIORITY),
    )


def extract_core_title(title: Column) -> Column:
    """Remove bracketed text and seniority terms, then return the first segment with a letter, preserving case."""
    seniority_pattern = _build_whole_word_pattern(
        "|".join([*SENIORITY_KEYWORDS.values(), *SENIORITY_GRADES.values()])
    )
    parts = F.split(
        F.regexp_replace(title, f"{_BRACKETED_PATTERN}|{seniority_pattern}", " "),
        _EXTRA_SEPARATOR,
    )
    return F.coalesce(
        normalize_whitespace(
            F.get(F.filter(parts, lambda part: part.rlike(r"\p{L}")), 0)
        ),
        F.lit(""),
    )


def title_roles(
    warehouse: Warehouse, min_count: int = 3, min_share: float = 0.0005
) -> DataFrame:
    """Return each distinct title with its ``standard_role``, ``seniority`` and match method (``matched_by``).

    A standard role needs at least ``min_count`` postings and ``min_share`` of the total, which bounds the role count.
    """
    with Scratch(warehouse.spark) as scratch:
        titles = scratch.keep(
            warehouse.postings.groupBy("title")
            .agg(F.count("*").alias("postings"))
            .withColumns(
                {
                    "seniority": seniority(F.col("title")),
                    "written": extract_core_title(F.col("title")),
                }
            )
            .withColumn("core", F.array_join(words("written"), " "))
        )
        roles = scratch.keep(_find_standard_roles(titles, min_count, min_share))
        titles_with_roles = scratch.keep(
            titles.join(
                _match_longest_role(titles.select("core").distinct(), roles),
                "core",
                "left",
            )
        )
        matched_by = F.when(F.col("standard_role").isNotNull(), "title").when(
            F.col("nearest").isNotNull(), "skills"
        )
        return materialize(
            titles_with_roles.join(
                _match_role_by_skills(titles_with_roles, warehouse, scratch),
                "core",
                "left",
            ).select(
                "title",
                F.coalesce("standard_role", "nearest", F.lit(OTHER_ROLE)).alias(
                    "standard_role"
                ),
                "seniority",
                matched_by.otherwise("none").alias("matched_by"),
            )
        )


def standardize_job_titles(warehouse: Warehouse) -> DataFrame:
    """Return each posting's role and seniority, with the posting count and median maximum salary of that peer group."""
    postings = _with_roles(warehouse)
    return postings.join(
        materialize(_aggregate_peer_groups(postings)), list(_PEER_GROUP_KEYS)
    ).select(
        "posting_id",
        "title",
        *_PEER_GROUP_KEYS,
        "matched_by",
        "salary_max_lpa",
        F.col("postings_count").alias("peer_postings"),
        F.col("median_max_lpa").alias("peer_median_lpa"),
    )


def role_ladder(warehouse: Warehouse, k: int = 3) -> DataFrame:
    """Return the posting count, median maximum salary and top ``k`` skills for each role and seniority level."""
    postings = _with_roles(warehouse)
    skill_counts = (
        postings.join(warehouse.posting_skills, "posting_id")
        .groupBy(*_PEER_GROUP_KEYS, "skill_id")
        .count()
    )
    ranked_skills = F.sort_array(
        F.collect_list(F.struct((-F.col("count")).alias("order"), "skill_name"))
    )["skill_name"]
    top_skills = (
        with_skill_name(skill_counts, warehouse.skills)
        .groupBy(*_PEER_GROUP_KEYS)
        .agg(F.slice(ranked_skills, 1, k).alias("top_skills"))
    )
    return (
        _aggregate_peer_groups(postings)
        .join(top_skills, list(_PEER_GROUP_KEYS), "left")
        .withColumn("top_skills", join_with_pipes("top_skills"))
    )


def _with_roles(warehouse: Warehouse) -> DataFrame:
    return warehouse.postings.join(title_roles(warehouse), "title")


def _aggregate_peer_groups(postings: DataFrame) -> DataFrame:
    return postings.groupBy(*_PEER_GROUP_KEYS).agg(
        F.count("*").alias("postings_count"),
        F.median("salary_max_lpa").alias("median_max_lpa"),
    )


def _find_standard_roles(
    titles: DataFrame, min_count: int, min_share: float
) -> DataFrame:
    """Return the frequent core titles, each named by its most common mixed-case spelling to preserve acronyms."""
    spelling = F.col("written")
    is_mixed_case = (spelling != F.lower(spelling)) & (spelling != F.upper(spelling))
    spelling_counts = (
        titles.filter(F.col("core") != "")
        .groupBy("core", "written")
        .agg(F.sum("postings").alias("postings"))
    )
    canonical_name = F.max_by(
        F.when(is_mixed_case, spelling).otherwise(title_case(spelling)),
        F.struct(is_mixed_case, "postings", spelling),
    )
    min_postings = F.greatest(
        F.lit(min_count), min_share * titles.agg(F.sum("postings")).scalar()
    )
    return (
        spelling_counts.groupBy(F.col("core").alias("role_core"))
        .agg(
            canonical_name.alias("standard_role"),
            F.sum("postings").alias("role_postings"),
        )
        .filter(F.col("role_postings") >= min_postings)
    )


def _match_longest_role(core_titles: DataFrame, roles: DataFrame) -> DataFrame:
    """Match each core title to the longest role among its n-grams, generated up to the maximum role length."""
    max_words = roles.agg(F.max(F.size(F.split("role_core", " ")))).first()[0] or 1
    tokenized = core_titles.withColumn("words", F.split("core", " "))
    ngrams = tokenized.select(
        "core", F.explode(extract_ngrams(F.col("words"), max_words)).alias("role_core")
    )
    longest_role = F.max_by(
        "standard_role", F.struct(F.length("role_core"), "role_postings", "role_core")
    )
    return (
        ngrams.join(roles, "role_core")
        .groupBy("core")
        .agg(longest_role.alias("standard_role"))
    )


def _match_role_by_skills(
    titles: DataFrame, warehouse: Warehouse, scratch: Scratch
) -> DataFrame:
    """Assign each unmatched core title the nearest role by cosine similarity of skill counts.

    Each of a core title's skills joins to one lookup row of role weights. The lookup is broadcast if it is small
    enough, so that each core title is scored within a single task; otherwise the skewed skill keys are salted.
    """
    title_skills = warehouse.postings.select("posting_id", "title").join(
        warehouse.posting_skills, "posting_id"
    )
    title_skill_counts = (
        title_skills.groupBy("title", "skill_id").count().join(titles, "title")
    )
    group_keys = "standard_role", F.when(
        F.isnull("standard_role"), F.col("core")
    ).alias("core")
    skill_counts = scratch.keep(
        title_skill_counts.groupBy(*group_keys, "skill_id").agg(
            F.sum("count").alias("links")
        )
    )
    l2_norm = F.sqrt(F.sum(F.pow("links", 2)).over(Window.partitionBy("standard_role")))
    weighted_role = F.struct(
        "standard_role", (F.col("links") / l2_norm).alias("weight")
    )
    role_weights = skill_counts.dropna(subset=["standard_role"]).withColumn(
        "role", weighted_role
    )
    roles_by_skill = scratch.keep(
        role_weights.groupBy("skill_id").agg(F.collect_list("role").alias("roles"))
    )
    unmatched_counts = skill_counts.select("core", "skill_id", "links").dropna()
    return (
        lookup_join(
            repartition_for_fanout(unmatched_counts, "core"),
            roles_by_skill,
            ["skill_id"],
            "core",
            max_rows=_MAX_BROADCAST_SKILLS,
        )
        .select("core", "links", F.inline("roles"))
        .groupBy("core", "standard_role")
        .agg(F.round(F.sum(F.col("links") * F.col("weight")), 9).alias("likeness"))
        .groupBy("core")
        .agg(
            F.max_by("standard_role", F.struct("likeness", "standard_role")).alias(
                "nearest"
            )
        )
    )


def run_standardize_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard role and seniority level of each stored posting."""
    return standardize_job_titles(Warehouse.read(spark, data_dir))


def run_role_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize demand, salary and skills by standard role and seniority level for the stored warehouse."""
    return role_ladder(Warehouse.read(spark, data_dir))
