"""Infer skills from a posting's title when its description is missing or mentions no skills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.text import extract_ngrams, words
from hireloom.models.salary import TRAINING_CUTOFF
from hireloom.operators.skill_sets import collect_posting_skill_sets, with_skill_name
from hireloom.sources.scratch import Scratch, materialize
from hireloom.warehouse import Warehouse

# A feature seen in this many postings gets a shrinkage factor of 0.5.
SHRINKAGE_PRIOR_COUNT = 5

# Every title has the empty feature. Its low-weight vote falls back to common skills when no other feature is known.
ANY_TITLE_FEATURE = ""
FALLBACK_WEIGHT = 1e-4

# Votes are scaled to integers so that their sums do not depend on the order of addition.
VOTE_SCALE = 10**12


def infer_skills_from_title(
    warehouse: Warehouse, cutoff: date = TRAINING_CUTOFF, k: int = 3
) -> DataFrame:
    """Predict the top ``k`` skills for each posting outside the training set (linked postings before ``cutoff``).

    Features are the title's unigrams and bigrams. Each votes for skills by their frequency in its postings, weighted
    by how far those frequencies exceed the base rates. ``is_linked`` marks predictions that match a stored link.
    """
    with_skills = warehouse.postings.join(
        collect_posting_skill_sets(warehouse.posting_skills), "posting_id", "left"
    )
    is_training = F.coalesce(
        F.col("skill_ids").isNotNull() & (F.col("posted_date") < cutoff), F.lit(False)
    )
    postings = materialize(
        with_skills.select(
            "posting_id",
            F.lower("title").alias("title"),
            "skill_ids",
            is_training.alias("training"),
        )
    )
    to_predict = postings.filter("not training")
    position = F.row_number().over(
        Window.partitionBy("title").orderBy(F.desc("score"), "skill_name")
    )
    with Scratch(warehouse.spark) as scratch:
        predictions = materialize(
            _explode_title_features(to_predict.select("title").distinct())
            .join(
                scratch.keep(_compute_skill_votes(postings.filter("training"))), "cue"
            )
            .groupBy("title", "skill_id")
            .agg(F.sum("vote").alias("score"))
            .transform(with_skill_name, warehouse.skills)
            .select("title", "skill_id", "skill_name", position.alias("position"))
            .filter(F.col("position") <= k)
        )
    return to_predict.join(predictions, "title").select(
        "posting_id",
        F.col("position").cast("long"),
        "skill_name",
        F.coalesce(
            F.array_contains("skill_ids", F.col("skill_id")), F.lit(False)
        ).alias("is_linked"),
    )


def _explode_title_features(titles: DataFrame) -> DataFrame:
    features = F.array_union(
        extract_ngrams(F.col("words"), 2), F.array(F.lit(ANY_TITLE_FEATURE))
    )
    return (
        titles.withColumn("words", words("title"))
        .withColumn("cue", F.explode(features))
        .drop("words")
    )


def _compute_skill_votes(training: DataFrame) -> DataFrame:
    """Compute each feature's ``vote`` for each skill. A null skill id is a sentinel for counting total postings."""
    labels = training.select(
        "title",
        F.explode(F.array_append("skill_ids", F.lit(None).cast("long"))).alias(
            "skill_id"
        ),
    )
    feature_window = Window.partitionBy("cue")
    shares = (
        _explode_title_features(labels.groupBy("title", "skill_id").count())
        .groupBy("cue", "skill_id")
        .agg(F.sum("count").alias("n"))
        .withColumn("postings", F.max("n").over(feature_window))
        .withColumn("share", F.col("n") / F.col("postings"))
        .filter(F.col("skill_id").isNotNull())
    )
    total_postings = training.agg(F.count("*")).scalar()
    base_rates = (
        labels.groupBy("skill_id")
        .count()
        .select("skill_id", (F.col("count") / total_postings).alias("usual"))
    )
    shrinkage = F.col("postings") / (F.col("postings") + SHRINKAGE_PRIOR_COUNT)
    excess = F.greatest(F.col("share") - F.col("usual"), F.lit(0.0)) * shrinkage
    distance = F.sum(excess * excess).over(feature_window)
    weight = F.when(F.col("cue") == ANY_TITLE_FEATURE, FALLBACK_WEIGHT).otherwise(
        distance * distance
    )
    vote = (weight * F.col("share") * VOTE_SCALE).cast("decimal(28,0)")
    return shares.join(base_rates, "skill_id").select(
        "cue", "skill_id", vote.alias("vote")
    )


def run_infer_skills_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict three skills for each stored posting that has no skill links or falls outside the training period."""
    return infer_skills_from_title(Warehouse.read(spark, data_dir))
