"""Recommend postings to job seekers using an exact top-k Jaccard similarity join on skill sets within each city.

Skill sets are deduplicated per city. The ``offer`` column identifies a posting set and ``want`` a profile set.

1. Close matches need no pairwise comparison. Each side generates subsets (the ``core`` column) by dropping a few
   skills. Among the posting sets with a given subset the smallest are the most similar, so ``k`` are kept per subset
   and profile sets are joined on their own subsets. This is linear in both inputs.
2. A profile set's ``k``-th best similarity so far is a pruning threshold (the ``bar`` column). It bounds the size and
   minimum overlap of the remaining posting sets that could exceed it, so they must contain one of the profile set's
   rarest skills (prefix filtering). Only those candidates are compared. The denser a city's postings, the higher the
   thresholds and the fewer profile sets reach this step.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.operators.skew import lookup_join, salted_many_to_many_join
from hireloom.operators.skill_bits import SkillBitmaskEncoder
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import read_table, ensure_min_partitions
from hireloom.warehouse import Warehouse

# Maximum number of skills a subset may drop. Large sets drop only one to bound the fan-out; step 2 covers the rest.
PROFILE_SLACK = 3
POSTING_SLACK = 2
LARGE_SET_SIZE = 12


def profile_job_matches(
    profiles: DataFrame, warehouse: Warehouse, k: int = 5
) -> DataFrame:
    """Return each profile's ``k`` most similar postings among those in its city that share at least one skill."""
    encoder = SkillBitmaskEncoder.of(warehouse)
    encoded_profiles = materialize(
        encoder.of_profiles(profiles).filter(
            F.col("city").isNotNull() & (F.size("bits") > 0)
        )
    )
    with Scratch(warehouse.spark) as scratch:
        profile_sets = scratch.keep(
            encoded_profiles.groupBy("city", "bits")
            .agg(F.min("profile_id").alias("want"))
            .withColumns({"held": encoder.mask("bits"), "held_size": F.size("bits")})
        )
        posting_sets = scratch.keep(_group_postings_by_skill_set(warehouse, encoder, k))
        broad_matches = _find_broad_matches(profile_sets, posting_sets, encoder, k)
        close_matches = scratch.keep(
            _merge_top_k(
                _find_close_matches(profile_sets, posting_sets, encoder, k),
                broad_matches,
                k,
            )
        )
        top_matches = _merge_top_k(
            close_matches,
            _find_distant_matches(
                profile_sets, posting_sets, close_matches, encoder, k
            ),
            k,
        )
        matches = F.collect_list(
            F.struct("position", "posting_id", "similarity")
        ).alias("matches")
        matches_by_set = materialize(
            profile_sets.join(top_matches.groupBy("want").agg(matches), "want").select(
                "city", "bits", "matches"
            )
        )
    return lookup_join(
        encoded_profiles, matches_by_set, ["city", "bits"], "profile_id"
    ).select("profile_id", F.inline("matches"))


def _top_k_per_key(df: DataFrame, keys: list[str], order_by: list, k: int) -> DataFrame:
    """Return the top ``k`` rows per key with their ``position``. Spark applies the limit per task before shuffling."""
    ranked = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("long")
    )


def _group_postings_by_skill_set(
    warehouse: Warehouse, encoder: SkillBitmaskEncoder, k: int
) -> DataFrame:
    """Group postings by city and skill set. Postings in a group tie, so only the first ``k`` ids can be recommended."""
    cities = warehouse.postings.select(
        "posting_id", F.col("location_clean").alias("city")
    ).dropna()
    postings = encoder.of_postings(warehouse.posting_skills).join(cities, "posting_id")
    return (
        _top_k_per_key(postings, ["city", "bits"], ["posting_id"], k)
        .groupBy("city", "bits")
        .agg(
            F.min("posting_id").alias("offer"),
            F.collect_list("posting_id").alias("posting_ids"),
        )
        .withColumns({"asked": encoder.mask("bits"), "size": F.size("bits")})
    )


def _compute_slack(size_col: str, max_slack: int) -> Column:
    """Return how many skills may be dropped from a set of the given size. Subsets are never empty."""
    return F.when(F.col(size_col) > LARGE_SET_SIZE, 1).otherwise(
        F.least(F.col(size_col) - 1, F.lit(max_slack))
    )


def _jaccard_similarity(encoder: SkillBitmaskEncoder) -> Column:
    overlap = encoder.shared("held", "asked")
    return overlap / (F.col("held_size") + F.col("size") - overlap)


def _select_top_postings(
    pairs: DataFrame, encoder: SkillBitmaskEncoder, k: int
) -> DataFrame:
    """Return the postings of the ``k`` most similar posting sets for each profile set in ``pairs``."""
    scored = pairs.select(
        "want", "offer", "posting_ids", _jaccard_similarity(encoder).alias("similarity")
    )
    top_pairs = _top_k_per_key(scored, ["want"], [F.desc("similarity"), "offer"], k)
    return top_pairs.select(
        "want", F.explode("posting_ids").alias("posting_id"), "similarity"
    )


def _merge_top_k(left: DataFrame, right: DataFrame, k: int) -> DataFrame:
    merged = left.select(*right.columns).union(right).repartition("want").distinct()
    return _top_k_per_key(merged, ["want"], [F.desc("similarity"), "posting_id"], k)


def _find_close_matches(
    profile_sets: DataFrame,
    posting_sets: DataFrame,
    encoder: SkillBitmaskEncoder,
    k: int,
) -> DataFrame:
    def explode_subsets(
        sets: DataFrame, mask_col: str, size_col: str, max_slack: int
    ) -> DataFrame:
        exploded = encoder.with_subsets(
            ensure_min_partitions(sets),
            "left_out",
            max_slack,
            _compute_slack(size_col, max_slack),
        )
        return exploded.withColumn("core", encoder.without(mask_col, "left_out")).drop(
            "bits", "left_out"
        )

    smallest_sets = _top_k_per_key(
        explode_subsets(posting_sets, "asked", "size", POSTING_SLACK),
        ["core", "city"],
        ["size", "offer"],
        k,
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could otherwise broadcast these rows.
    pairs = (
        explode_subsets(profile_sets, "held", "held_size", PROFILE_SLACK)
        .hint("merge")
        .join(smallest_sets, ["core", "city"])
    )
    # Deduplicate pairs on their full intersection. A posting set kept for any shared subset is also kept for that one.
    return _select_top_postings(
        pairs.filter(encoder.shared("held", "asked") == encoder.shared("held", "core")),
        encoder,
        k,
    )


def _find_broad_matches(
    profile_sets: DataFrame,
    posting_sets: DataFrame,
    encoder: SkillBitmaskEncoder,
    k: int,
) -> DataFrame:
    """Match large profiles to their city's ``k`` largest posting sets, to seed a threshold when no subset matches."""
    largest_sets = _top_k_per_key(
        posting_sets.drop("bits"), ["city"], [F.desc("size"), "offer"], k
    )
    large_profile_sets = profile_sets.filter(F.col("held_size") > PROFILE_SLACK + 1)
    pairs = large_profile_sets.join(largest_sets, "city").filter(
        encoder.shared("held", "asked") > 0
    )
    return _select_top_postings(pairs, encoder, k)


def _find_distant_matches(
    profile_sets: DataFrame,
    posting_sets: DataFrame,
    close_matches: DataFrame,
    encoder: SkillBitmaskEncoder,
    k: int,
) -> DataFrame:
    thresholds = close_matches.filter(F.col("position") == k).select(
        "want", F.col("similarity").alias("bar")
    )
    profile_size = F.col("held_size")
    posting_size = F.col("size")
    threshold = F.col("bar")
    min_overlap = F.col("needed")
    # Minimum overlap to exceed the threshold. The epsilon only offsets rounding error; the ratios differ by far more.
    min_overlap_expr = (
        F.floor(
            threshold * (profile_size + posting_size) / (1 + threshold) + 1e-9
        ).cast("int")
        + 1
    )
    exceeds_slack = (
        profile_size - min_overlap > _compute_slack("held_size", PROFILE_SLACK)
    ) | (posting_size - min_overlap > _compute_slack("size", POSTING_SLACK))
    prefix_probes = (
        profile_sets.join(thresholds, "want", "left")
        .fillna({"bar": 0.0})
        .withColumn("sizes", posting_sets.agg(F.collect_set("size")).scalar())
        .withColumn("size", F.explode("sizes"))
        .withColumn("needed", min_overlap_expr)
        .filter((min_overlap <= F.least(profile_size, posting_size)) & exceeds_slack)
        .select(
            "*",
            F.posexplode(F.slice("bits", 1, profile_size - min_overlap + 1)).alias(
                "index", "bit"
            ),
        )
        .withColumn("rarer", encoder.mask(F.slice("bits", 1, F.col("index"))))
        .drop("bits", "sizes")
    )
    inverted_index = posting_sets.withColumn("bit", F.explode("bits")).drop("bits")
    # Deduplicate pairs by keeping each one only for its rarest shared skill.
    is_better_match = (encoder.shared("rarer", "asked") == 0) & (
        encoder.shared("held", "asked") >= min_overlap
    )
    return _select_top_postings(
        salted_many_to_many_join(
            inverted_index, prefix_probes, ["city", "size", "bit"], "offer"
        ).filter(is_better_match),
        encoder,
        k,
    )


def run_profile_job_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five postings for each stored profile."""
    return profile_job_matches(
        read_table(spark, data_dir, "seeker_profiles"), Warehouse.read(spark, data_dir)
    )
