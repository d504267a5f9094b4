"""Employer reports: hiring profiles, repost detection and entity resolution for company names."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.numbers import mean_salary
from hireloom.operators.components import connected_components
from hireloom.operators.ordering import with_position
from hireloom.operators.skew import MIN_HOT_KEY_ROWS, build_hot_key_filter
from hireloom.reports.demand import get_top_skills_per_group
from hireloom.sources.scratch import Scratch, materialize
from hireloom.sources.tables import read_table
from hireloom.warehouse import Warehouse

VACANCY_KEYS = ("company_id", "title", "location_clean")

_VACANCY_DAY_KEYS = (*VACANCY_KEYS, "posted_date")

# Number of salt buckets used to spread postings with the same vacancy and date across join keys.
_NUM_BUCKETS = 256


def company_hiring_profile(warehouse: Warehouse) -> DataFrame:
    """Return each company's posting count, location count, active period, mean maximum salary and top skill.

    Companies with no postings are included.
    """
    activity = warehouse.postings.groupBy("company_id").agg(
        F.count("*").alias("postings_count"),
        F.count_distinct("location_clean").alias("locations"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
        mean_salary("salary_max_lpa").alias("avg_max_salary_lpa"),
    )
    top_skills = get_top_skills_per_group(warehouse, "company_id", 1).select(
        "company_id", F.col("skill_name").alias("top_skill")
    )
    return (
        warehouse.companies.join(activity, "company_id", "left")
        .join(top_skills, "company_id", "left")
        .fillna({"postings_count": 0, "locations": 0})
    )


def repost_chains(
    warehouse: Warehouse, max_gap_days: int = 45, min_hot_rows: int = MIN_HOT_KEY_ROWS
) -> DataFrame:
    """Group postings for the same vacancy into repost chains and return each posting's position in its chain.

    Postings in a chain share a company, title and location, with no gap longer than ``max_gap_days``. A posting with
    a null company, title, location or date forms a chain of size one.
    """
    postings = warehouse.postings.select("posting_id", *_VACANCY_DAY_KEYS)
    singleton_chains = postings.filter(
        F.greatest(*map(F.isnull, _VACANCY_DAY_KEYS))
    ).select("posting_id", "posting_id", F.lit(0), F.lit(1))
    complete_postings = postings.dropna()
    is_hot_key = build_hot_key_filter(
        complete_postings, *VACANCY_KEYS, min_rows=min_hot_rows
    )
    if is_hot_key is None:
        return _build_repost_chains(complete_postings, max_gap_days).union(
            singleton_chains
        )
    skewed_chains = _build_skewed_repost_chains(
        complete_postings.filter(is_hot_key), max_gap_days
    )
    return (
        _build_repost_chains(complete_postings.filter(~is_hot_key), max_gap_days)
        .union(skewed_chains)
        .union(singleton_chains)
    )


def _with_chain_number(df: DataFrame, max_gap_days: int) -> DataFrame:
    """Sessionize each vacancy's rows into chains using a running count of gaps longer than ``max_gap_days``."""
    vacancy_window = Window.partitionBy(*VACANCY_KEYS).orderBy("posted_date")
    gaps = df.withColumn(
        "gap", F.datediff("posted_date", F.lag("posted_date").over(vacancy_window))
    )
    return gaps.withColumn(
        "chain", F.count_if(F.col("gap") > max_gap_days).over(vacancy_window)
    )


def _build_repost_chains(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Build repost chains for vacancies whose postings fit in a single task."""
    chain_window = Window.partitionBy(*VACANCY_KEYS, "chain").orderBy(
        "posted_date", "posting_id"
    )
    unbounded_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _with_chain_number(postings, max_gap_days).select(
        "posting_id",
        F.first("posting_id").over(unbounded_window).alias("first_posting_id"),
        (F.row_number().over(chain_window) - 1).cast("long").alias("repost_no"),
        F.count("*").over(unbounded_window).alias("chain_size"),
    )


def _build_skewed_repost_chains(postings: DataFrame, max_gap_days: int) -> DataFrame:
    """Build repost chains for hot vacancy keys.

    Row positions come from a distributed sort, so the windows only process aggregates per day and salt bucket.
    """
    salted = with_position(
        postings.orderBy(*_VACANCY_DAY_KEYS, "posting_id"), "place"
    ).withColumn("lane", F.col("place") % _NUM_BUCKETS)
    bucket_stats = salted.groupBy(*_VACANCY_DAY_KEYS, "lane").agg(
        F.count("*").alias("postings"),
        F.min("place").alias("first_place"),
        F.min("posting_id").alias("first_id"),
    )
    chain_window = Window.partitionBy(*VACANCY_KEYS, "chain")
    chains = _with_chain_number(bucket_stats, max_gap_days).withColumns(
        {
            "first_posting_id": F.min_by("first_id", "first_place").over(chain_window),
            "chain_start": F.min("first_place").over(chain_window),
            "chain_size": F.sum("postings").over(chain_window),
        }
    )
    repost_no = (F.col("place") - F.col("chain_start")).alias("repost_no")
    return salted.join(chains, [*_VACANCY_DAY_KEYS, "lane"]).select(
        "posting_id", "first_posting_id", repost_no, "chain_size"
    )


def company_name_groups(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Group each employer's name variants, using the most frequent one in the feed as the canonical name.

    Two names are linked if they match ignoring case and non-alphanumeric characters, or if they appear on raw records
    with the same ``posting_id``. Each group is a connected component of the resulting graph.
    """
    feed_names = raw.select(
        "posting_id", F.col("company").alias("company_name")
    ).dropna(subset=["company_name"])
    # Names with the same normalized form share a node; a name with no letters or digits gets its own node.
    normalized_name = F.regexp_replace(F.lower("company_name"), r"[^\p{L}\p{Nd}]+", "")
    node = F.coalesce(
        F.nullif(normalized_name, F.lit("")), F.concat(F.lit(" "), "company_name")
    )
    name_counts = materialize(
        feed_names.select("company_name", F.lit(1).alias("sightings"))
        .union(companies.select("company_name", F.lit(0)))
        .groupBy("company_name")
        .agg(F.sum("sightings").alias("sightings"))
        .withColumn("node", node)
    )
    # An edge from each of a posting's names to one anchor node is enough to connect them all.
    posting_nodes = feed_names.dropna().select("posting_id", node.alias("a"))
    node_bounds = posting_nodes.groupBy("posting_id").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    with Scratch(raw.sparkSession) as scratch:
        anchors = scratch.keep(
            node_bounds.filter(F.col("b") != F.col("last")).drop("last")
        )
        components = connected_components(
            posting_nodes.join(anchors, "posting_id").select("a", "b")
        )
    members = name_counts.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    groups = members.groupBy("root").agg(
        F.min_by("company_name", F.struct(-F.col("sightings"), "company_name")).alias(
            "group_name"
        ),
        F.count("*").alias("group_size"),
    )
    return members.join(materialize(groups), "root").select(
        "company_name", "sightings", "group_name", "group_size"
    )


def run_company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and build a hiring profile for every company."""
    return company_hiring_profile(Warehouse.read(spark, data_dir))


def run_repost_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and assign every posting to a repost chain."""
    return repost_chains(Warehouse.read(spark, data_dir))


def run_company_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every company name in the feed and the warehouse to its canonical name."""
    return company_name_groups(
        read_table(spark, data_dir, "raw_postings"),
        read_table(spark, data_dir, "companies"),
    )
