"""Skill gap reports and next-skill recommendations for job seekers.

Profile skills are matched by exact name. A posting with at least one linked skill is *open* to a profile that has
all of its required skills.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.dictionaries import STARTER_SKILLS
from hireloom.operators.skew import lookup_join, salted_many_to_many_join
from hireloom.operators.skill_bits import SkillBitmaskEncoder
from hireloom.operators.skill_sets import get_links_with_skill_details
from hireloom.reports.demand import (
    GAP,
    HELD_LABEL,
    get_top_skills_per_group,
    top_skills,
)
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import (
    create_local_table,
    read_table,
    repartition_for_fanout,
)
from hireloom.warehouse import Warehouse

# Profiles with up to this many skills are joined on all their subsets. Longer profiles have too many subsets, so they
# are joined on signatures: small subsets that index each required skill set by its rarest skills.
LONG_PROFILE_THRESHOLD = 12
NUM_SIGNATURE_SKILLS = 3

# Number of most common skills excluded from the subset join key and compared after the join. Each one halves the
# lookups for a profile that has it, and at most doubles the candidate sets per lookup.
NUM_COMMON_SKILLS = 6


def profile_skill_gaps(
    profiles: DataFrame, warehouse: Warehouse, k: int = 15
) -> DataFrame:
    """Compare each profile with its city's top ``k`` skills, or the global top ``k`` if the city has no skill links."""
    entry = F.struct(
        (-F.col("postings_count")).alias("order"), "skill_name", "postings_count"
    )
    ranking = F.sort_array(F.collect_list(entry)).alias("chart")
    city_top_k = (
        get_top_skills_per_group(warehouse, "location_clean", k)
        .groupBy(F.col("location_clean").alias("city"))
        .agg(ranking)
    )
    global_top_k = (
        top_skills(warehouse, k)
        .withColumnRenamed("postings_mentioning", "postings_count")
        .agg(ranking)
        .scalar()
    )
    enriched_profiles = profiles.join(
        materialize(city_top_k), "city", "left"
    ).withColumns(
        {
            "market": F.when(F.col("chart").isNull(), "all").otherwise("city"),
            "chart": F.coalesce("chart", global_top_k),
        }
    )
    return enriched_profiles.select(
        "profile_id",
        "held_skills",
        "market",
        F.posexplode("chart").alias("index", "entry"),
    ).select(
        "profile_id",
        (F.col("index") + 1).cast("long").alias("position"),
        "market",
        "entry.skill_name",
        F.col("entry.postings_count").alias("demand_count"),
        F.when(F.array_contains("held_skills", F.col("entry.skill_name")), HELD_LABEL)
        .otherwise(GAP)
        .alias("status"),
    )


def profile_next_skill(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return each profile's open posting count and the additional skill that would increase it the most."""
    encoder = SkillBitmaskEncoder.of(warehouse)
    encoded_profiles = materialize(
        encoder.of_profiles(profiles).select(
            "profile_id", "bits", encoder.mask("bits").alias("held")
        )
    )
    is_long_profile = F.size("bits") > LONG_PROFILE_THRESHOLD
    skill_lookup = encoder.skills.select(
        encoder.single(F.col("bit")).alias("lacking"), "skill_name"
    )
    has_missing_skill = F.col("skill_name").isNotNull()
    sort_key = F.struct(-F.col("postings"), "skill_name")
    with Scratch(warehouse.spark) as scratch:
        set_counts = (
            encoder.of_postings(warehouse.posting_skills)
            .groupBy("bits")
            .agg(F.count("*").alias("postings"))
        )
        required_sets = scratch.keep(
            set_counts.withColumn("asked", encoder.mask("bits"))
        )
        profile_sets = scratch.keep(encoded_profiles.select("bits", "held").distinct())
        recommendations = materialize(
            _match_by_subsets(
                profile_sets.filter(~is_long_profile), required_sets, encoder
            )
            .union(
                _match_by_signatures(
                    profile_sets.filter(is_long_profile), required_sets, encoder
                )
            )
            .transform(_sum_by_missing_skill, encoder)
            .join(skill_lookup, "lacking", "left")
            .groupBy("held")
            .agg(
                F.sum(F.when(~has_missing_skill, F.col("postings"))).alias(
                    "open_postings"
                ),
                F.min_by("skill_name", F.when(has_missing_skill, sort_key)).alias(
                    "next_skill"
                ),
                F.max(F.when(has_missing_skill, F.col("postings"))).alias(
                    "extra_postings"
                ),
            )
        )
    profile_recommendations = lookup_join(
        encoded_profiles, recommendations, ["held"], "profile_id", "left"
    )
    return profile_recommendations.select(
        "profile_id", "open_postings", "next_skill", "extra_postings"
    ).fillna(0)


def _sum_by_missing_skill(reached: DataFrame, coding: SkillBitmaskEncoder) -> DataFrame:
    """Sum ``postings`` by profile skill set (``held``) and missing skill (``lacking``).

    For small catalogs, each skill is summed in its own column, so a task shuffles one row per set, not one per skill.
    """
    if coding.words > 1:
        return reached.groupBy("held", "lacking").agg(
            F.sum("postings").alias("postings")
        )
    masks = [0, *(1 << bit for bit in range(coding.size))]
    sums = F.array(
        *(F.expr(f"sum(postings) FILTER (WHERE lacking = {mask})") for mask in masks)
    )
    totals = reached.groupBy("held").agg(
        F.map_from_arrays(F.lit(masks).cast("array<long>"), sums).alias("totals")
    )
    return totals.select(
        "held", F.explode("totals").alias("lacking", "postings")
    ).dropna(subset=["postings"])


def _match_by_subsets(
    profile_sets: DataFrame, required_sets: DataFrame, coding: SkillBitmaskEncoder
) -> DataFrame:
    """Return matches missing at most one skill, as ``held`` and ``lacking`` bitmasks with a ``postings`` count.

    Each required set is indexed by its ``core`` join keys: its skills excluding the most common, with at most one more
    removed. Profiles join on every subset of their own less common skills. The catalog size bounds the sets per key, so
    the cost scales with the number of profiles plus the number of postings rather than their product.
    """
    rare_bits = F.filter("bits", lambda bit: bit < coding.size - NUM_COMMON_SKILLS)
    skipped_mask = F.explode(
        F.array_append(F.transform(rare_bits, coding.single), coding.empty())
    )
    indexed_sets = (
        required_sets.withColumn("rarer", coding.mask(rare_bits))
        .withColumn("skipped", skipped_mask)
        .select(
            coding.without("rarer", "skipped").alias("core"),
            "asked",
            "skipped",
            "postings",
        )
    )
    subsets = repartition_for_fanout(profile_sets).select(
        "held", F.explode(coding.all_subsets(rare_bits)).alias("core")
    )
    # Spark's size estimate ignores the fan-out of explode, so hint a sort-merge join to avoid an oversized broadcast.
    return _filter_near_matches(
        lookup_join(subsets.hint("merge"), indexed_sets, ["core"], "held"), coding
    )


def _match_by_signatures(
    profile_sets: DataFrame, required_sets: DataFrame, coding: SkillBitmaskEncoder
) -> DataFrame:
    """Match long profiles using an exact set-containment join, with the same output as ``_match_by_subsets``.

    A profile missing at most one skill of a required set must contain the set's few rarest skills, or its few rarest
    after skipping the missing one. Sets are indexed by these signatures, and only pairs that share one are compared.
    """
    profile_signatures = coding.with_subsets(
        repartition_for_fanout(profile_sets),
        "signature",
        NUM_SIGNATURE_SKILLS,
        F.lit(NUM_SIGNATURE_SKILLS),
    )
    prefix_bits = F.slice(
        "bits", 1, NUM_SIGNATURE_SKILLS + F.col("skip").isNotNull().cast("int")
    )
    skipped_bit = F.explode(
        F.array_append(
            F.slice("bits", 1, NUM_SIGNATURE_SKILLS), F.lit(None).cast("int")
        )
    )
    indexed_sets = (
        required_sets.withColumn("skip", skipped_bit)
        .withColumns(
            {
                "skipped": coding.single(F.col("skip")),
                "leading": coding.mask(prefix_bits),
            }
        )
        .withColumn("signature", coding.without("leading", "skipped"))
    )
    return _filter_near_matches(
        salted_many_to_many_join(
            indexed_sets.drop("bits"),
            profile_signatures.drop("bits"),
            ["signature"],
            "asked",
        ),
        coding,
    )


def _filter_near_matches(pairs: DataFrame, coding: SkillBitmaskEncoder) -> DataFrame:
    """Keep the candidate pairs where the profile (``held``) is missing at most one required skill (``asked``)."""
    missing_count = coding.shared("asked", "asked") - coding.shared("asked", "held")
    # Require the skipped skill to be missing from the profile, so each set is counted under exactly one join key.
    is_near_match = (missing_count <= 1) & (coding.shared("skipped", "held") == 0)
    return pairs.filter(is_near_match).select(
        "held", coding.without("asked", "held").alias("lacking"), "postings"
    )


def skill_learning_path(
    warehouse: Warehouse, held: Collection[str] = STARTER_SKILLS, steps: int = 8
) -> DataFrame:
    """Greedily select up to ``steps`` skills to learn, maximizing the additional open postings at each step.

    The posting-skill links are scanned once and reduced to distinct sets of missing skills. Each step runs one
    aggregation over those sets and collects a single row.
    """
    missing_skill = F.when(~F.col("skill_name").isin(*held), F.col("skill_name"))
    links = get_links_with_skill_details(warehouse)
    posting_gaps = links.groupBy("posting_id").agg(
        F.sort_array(F.collect_set(missing_skill)).alias("lacking")
    )
    path, learned_skills = [], []
    with Scratch(warehouse.spark) as scratch:
        gap_counts = scratch.keep(
            posting_gaps.filter(F.size("lacking") <= steps).groupBy("lacking").count()
        )
        open_postings = (
            gap_counts.filter(F.size("lacking") == 0).agg(F.sum("count")).first()[0]
            or 0
        )
        for step in range(1, steps + 1):
            remaining = F.array_except(
                "lacking", F.lit(learned_skills).cast("array<string>")
            )
            candidates = gap_counts.filter(F.size(remaining) == 1).groupBy(
                F.get(remaining, 0).alias("skill_name")
            )
            best = (
                candidates.agg(F.sum("count").alias("opened"))
                .orderBy(F.desc("opened"), "skill_name")
                .first()
            )
            if best is None:
                break
            learned_skills.append(best.skill_name)
            open_postings += best.opened
            path.append((step, best.skill_name, best.opened, open_postings))
    return create_local_table(
        warehouse.spark,
        path,
        "step long, skill_name string, extra_postings long, open_postings long",
    )


def run_profile_skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill gap report for every stored profile."""
    return profile_skill_gaps(
        read_table(spark, data_dir, "seeker_profiles"), Warehouse.read(spark, data_dir)
    )


def run_profile_next_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the next skill for every stored profile."""
    return profile_next_skill(
        read_table(spark, data_dir, "seeker_profiles"), Warehouse.read(spark, data_dir)
    )


def run_skill_learning_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a learning path of up to eight skills for the starter profile."""
    return skill_learning_path(Warehouse.read(spark, data_dir))
