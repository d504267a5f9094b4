"""Mine frequent skill sets and cluster postings into role types."""

import math
from fractions import Fraction
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.concurrency import run_concurrently
from hireloom.functions.numbers import mean_lpa
from hireloom.functions.text import join_with_pipes
from hireloom.operators.skill_sets import (
    collect_posting_skill_sets,
    aggregate_skill_sets,
    with_skill_name,
)
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import create_local_table
from hireloom.warehouse import Warehouse

_AGGREGATE_COLUMNS = ("postings", "salaries", "pay")


def frequent_skill_sets(
    warehouse: Warehouse, max_size: int = 5, min_count: int = 5, min_share: float = 0.01
) -> DataFrame:
    """Return frequent sets of 2 to ``max_size`` skills among postings with skills, with their mean maximum salary.

    Itemsets (stacks) are extended one frequent skill at a time within the distinct skill sets. Infrequent itemsets are
    pruned at each level.
    """
    salary_count = F.when(F.col("has_max"), F.col("postings"))
    sum_exprs = [F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS]
    with Scratch(warehouse.spark) as scratch:
        skill_sets = scratch.keep(
            aggregate_skill_sets(warehouse).withColumn("salaries", salary_count)
        )
        total_postings = skill_sets.agg(F.sum("postings")).first()[0] or 0
        is_frequent = F.col("postings") >= max(
            min_count, math.ceil(Fraction(str(min_share)) * total_postings)
        )

        frequent_skills = (
            skill_sets.withColumn("skill_id", F.explode("skill_ids"))
            .groupBy("skill_id")
            .agg(*sum_exprs)
            .filter(is_frequent)
        )
        remaining_skills = F.array_intersect(
            "skill_ids", frequent_skills.agg(F.collect_list("skill_id")).scalar()
        )
        prefixes = _extend_stacks(
            skill_sets.select(
                F.array().cast("array<long>").alias("stack"),
                remaining_skills.alias("rest"),
                *_AGGREGATE_COLUMNS,
            )
        )
        frequent_by_level = []
        for _ in range(2, max_size + 1):
            candidates = scratch.keep(
                _extend_stacks(prefixes).groupBy("stack", "rest").agg(*sum_exprs)
            )
            frequent_by_level.append(
                candidates.groupBy("stack").agg(*sum_exprs).filter(is_frequent)
            )
            prefixes = candidates.join(
                frequent_by_level[-1].select("stack"), "stack", "left_semi"
            )
        stack_skills = materialize(
            reduce(DataFrame.union, frequent_by_level)
        ).withColumn("skill_id", F.explode("stack"))
    return (
        with_skill_name(stack_skills, warehouse.skills)
        .groupBy("stack", *_AGGREGATE_COLUMNS)
        .agg(
            join_with_pipes(F.sort_array(F.collect_list("skill_name"))).alias(
                "skill_set"
            )
        )
        .select(
            "skill_set",
            F.size("stack").cast("long").alias("set_size"),
            F.col("postings").alias("postings_count"),
            mean_lpa(F.col("pay"), F.col("salaries")).alias("avg_max_salary_lpa"),
        )
    )


def _extend_stacks(stacks: DataFrame) -> DataFrame:
    """Extend each stack by one skill, producing a row for each remaining skill in its source set."""
    return stacks.select("*", F.posexplode("rest").alias("index", "next")).select(
        F.concat("stack", F.array("next")).alias("stack"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        *_AGGREGATE_COLUMNS,
    )


def posting_role_clusters(links: DataFrame, k: int = 8, starts: int = 3) -> DataFrame:
    """Cluster postings by skills with k-means, returning each one's ``cluster`` and squared distance to the centroid.

    The model is fitted to the distinct skill sets as sparse vectors, weighted by posting count. The lowest-cost model
    from ``starts`` random initializations is used.
    """
    spark = links.sparkSession
    skill_ids = sorted(
        row.skill_id for row in links.select("skill_id").distinct().collect()
    )
    if not skill_ids:
        return create_local_table(
            spark,
            [],
            "posting_id string, cluster long, skill_count long, squared_distance double",
        )
    encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, skill_ids)), "words", "features"
    )

    def with_features(df: DataFrame) -> DataFrame:
        return encoder.transform(
            df.withColumn("words", F.col("skill_ids").cast("array<string>"))
        )

    postings = materialize(collect_posting_skill_sets(links))
    estimators = [
        KMeans(
            k=k,
            weightCol="postings",
            predictionCol="cluster",
            maxIter=100,
            tol=2e-3,
            seed=seed,
        )
        for seed in range(starts)
    ]
    with Scratch(spark) as scratch:
        training_set = with_features(
            scratch.keep(
                postings.groupBy("skill_ids").agg(F.count("*").alias("postings"))
            )
        )
        models = run_concurrently(
            spark, [partial(estimator.fit, training_set) for estimator in estimators]
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        centroids = F.broadcast(
            materialize(_compute_centroids(best_model.transform(training_set)))
        )

    def add_centroid_weight(acc, skill_id):
        return acc + F.col("mean")[skill_id]

    squared_distance = (
        F.size("skill_ids")
        - 2 * F.aggregate("skill_ids", F.lit(0.0), add_centroid_weight)
        + F.col("squared_length")
    )
    return (
        best_model.transform(with_features(postings))
        .join(centroids, "cluster", "left")
        .select(
            "posting_id",
            F.col("cluster").cast("long"),
            F.size("skill_ids").cast("long").alias("skill_count"),
            F.greatest(squared_distance, F.lit(0.0)).alias("squared_distance"),
        )
    )


def _compute_centroids(skill_sets: DataFrame) -> DataFrame:
    """Return each cluster's centroid (the fraction of its postings that require each skill) and its squared norm."""
    cluster_sizes = skill_sets.groupBy("cluster").agg(F.sum("postings").alias("size"))
    cluster_skills = skill_sets.select(
        "cluster", "postings", F.explode("skill_ids").alias("skill_id")
    )
    skill_counts = (
        cluster_skills.groupBy("cluster", "skill_id")
        .agg(F.sum("postings").alias("postings"))
        .join(cluster_sizes, "cluster")
    )
    share = F.col("postings") / F.col("size")
    return skill_counts.groupBy("cluster").agg(
        F.map_from_entries(F.collect_list(F.struct("skill_id", share))).alias("mean"),
        F.sum(share * share).alias("squared_length"),
    )


def run_frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sets of up to five skills that appear in at least 1% of postings with skills."""
    return frequent_skill_sets(Warehouse.read(spark, data_dir))


def run_posting_role_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting with skills to one of eight role clusters."""
    return posting_role_clusters(Warehouse.read(spark, data_dir).posting_skills)
