"""Approximate reports using bounded-size, mergeable sketches, for metrics that would otherwise need a full shuffle."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.operators.skew import find_heavy_hitters
from hireloom.operators.skill_sets import with_skill_name
from hireloom.reports.pay import filter_disclosed_max_salary
from hireloom.reports.trends import get_dated_postings
from hireloom.sources.scratch import new_output_path
from hireloom.sources.store import TableStore
from hireloom.sources.tables import read_table
from hireloom.warehouse import Warehouse

# HyperLogLog with 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REGISTER_BITS = 14

# Bounds the rank error of a percentile at 0.1% of the group size.
PERCENTILE_ACCURACY = 1000


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality. The self-union forces a register-only estimate, unaffected by row order or duplicates."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_hiring_companies(warehouse: Warehouse) -> DataFrame:
    """Count postings and estimate distinct employers (which a single agency cannot inflate) per skill and month."""
    monthly_stats = (
        get_dated_postings(warehouse)
        .join(warehouse.posting_skills, "posting_id")
        .groupBy("skill_id", "month")
        .agg(
            F.count("*").alias("postings_count"),
            F.hll_sketch_agg("company_id", REGISTER_BITS).alias("companies"),
        )
    )
    estimate = _estimate_distinct_count(F.col("companies")).alias("companies_estimate")
    return with_skill_name(monthly_stats, warehouse.skills).select(
        "skill_name", "month", "postings_count", estimate
    )


def approx_salary_percentiles(warehouse: Warehouse, min_count: int = 10) -> DataFrame:
    """Estimate the p10, p50 and p90 maximum salary per location and skill with at least ``min_count`` salaries."""
    quantiles = {"p10_lpa": 0.1, "p50_lpa": 0.5, "p90_lpa": 0.9}
    salary_stats = (
        filter_disclosed_max_salary(warehouse.postings)
        .join(warehouse.posting_skills, "posting_id")
        .groupBy("location_clean", "skill_id")
        .agg(
            F.count("*").alias("postings_with_salary"),
            F.percentile_approx(
                "salary_max_lpa", list(quantiles.values()), PERCENTILE_ACCURACY
            ).alias("percentiles"),
        )
        .filter(F.col("postings_with_salary") >= min_count)
    )
    percentiles = (
        F.col("percentiles")[index].alias(name) for index, name in enumerate(quantiles)
    )
    stats_with_names = with_skill_name(salary_stats, warehouse.skills)
    return stats_with_names.select(
        "location_clean", "skill_name", "postings_with_salary", *percentiles
    )


def update_reach_summaries(store: TableStore, raw: DataFrame) -> DataFrame:
    """Write one sketch per source and batch in ``raw``, overwriting those batches, and return all stored sketches."""
    transaction = store.begin()
    summaries = raw.groupBy("source", "batch_id").agg(
        F.count("*").alias("rows_in_raw"),
        # The sketch ignores empty strings, so add a prefix to ensure that an empty ID is counted.
        F.hll_sketch_agg(F.concat(F.lit("#"), "posting_id"), REGISTER_BITS).alias(
            "postings"
        ),
    )
    transaction.declare("reach_summaries", summaries.schema)
    other_batches = transaction.read("reach_summaries").join(
        raw.select("batch_id").distinct(), "batch_id", "left_anti"
    )
    transaction.replace("reach_summaries", summaries.unionByName(other_batches))
    return transaction.commit().read("reach_summaries")


def approx_feed_reach(summaries: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct postings for each source, using only the stored sketches."""
    cumulative_sketch = F.hll_union_agg("postings").over(
        Window.partitionBy("source").orderBy("batch_id")
    )
    return summaries.withColumn("to_date", cumulative_sketch).select(
        "source",
        "batch_id",
        "rows_in_raw",
        _estimate_distinct_count(F.col("postings")).alias("batch_postings"),
        _estimate_distinct_count(F.col("to_date")).alias("postings_to_date"),
    )


def approx_top_advertisers(raw: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find companies with at least ``min_share`` of the rows that have a company, in one pass without shuffling names.

    The threshold is 10% below ``min_share`` so that estimation error cannot cause false negatives.
    """
    return find_heavy_hitters(raw, F.col("company"), 0.9 * min_share).withColumnRenamed(
        "value", "company"
    )


def run_approx_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and estimate distinct employers per skill and month."""
    return approx_hiring_companies(Warehouse.read(spark, data_dir))


def run_approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and estimate salary percentiles per location and skill."""
    return approx_salary_percentiles(Warehouse.read(spark, data_dir))


def run_approx_feed_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches of the raw feed and use them to estimate distinct postings per source."""
    store = TableStore(spark, new_output_path(spark, "reach"))
    return approx_feed_reach(
        update_reach_summaries(store, read_table(spark, data_dir, "raw_postings"))
    )


def run_approx_top_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed and return its most frequent companies."""
    return approx_top_advertisers(read_table(spark, data_dir, "raw_postings"))
