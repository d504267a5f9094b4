"""The dashboard data model and its three headline KPIs, computed for any combination of filters."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.dates import truncate_to_month
from hireloom.functions.numbers import to_hundredths, mean_lpa
from hireloom.operators.skill_sets import (
    get_links_with_skill_details,
    collect_posting_skill_sets,
)
from hireloom.sources.tables import broadcast_if_small
from hireloom.warehouse import Warehouse

CUBE_DIMENSIONS = ("month", "location_clean", "source")


def posting_model(warehouse: Warehouse) -> DataFrame:
    """Return one denormalized row per posting and skill, with the company name. Postings without skills appear once."""
    return (
        warehouse.postings.join(warehouse.companies, "company_id", "left")
        .join(
            collect_posting_skill_sets(warehouse.posting_skills), "posting_id", "left"
        )
        .withColumn("skill_id", F.explode_outer("skill_ids"))
        .join(broadcast_if_small(warehouse.skills), "skill_id", "left")
        .select(*warehouse.postings.columns, "company_name", *warehouse.skills.columns)
    )


def join_posting_dimensions(warehouse: Warehouse, by: Sequence[str]) -> DataFrame:
    """Return postings with the dimensions in ``by``, which may include ``month`` and any ``posting_model`` column.

    Only the required tables are joined. A posting appears once per group, even if several of its skills belong to it.
    """
    postings = warehouse.postings.withColumn("month", truncate_to_month("posted_date"))
    if "company_name" in by:
        postings = postings.join(warehouse.companies, "company_id", "left")
    if skill_columns := [name for name in by if name in warehouse.skills.columns]:
        links = get_links_with_skill_details(warehouse).select(
            "posting_id", *skill_columns
        )
        postings = postings.join(links.distinct(), "posting_id")
    return postings


def aggregate_cube(
    df: DataFrame, filters: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Group by ``keys`` and each subset of ``filters``, summing all other columns.

    The ``filters`` output column identifies the subset, with ``all`` for the empty one. Input rows are replicated
    once per grouping set, so pass pre-aggregated totals rather than individual postings.
    """
    grouping_sets = [
        [*subset, *keys]
        for size in range(len(filters) + 1)
        for subset in combinations(filters, size)
    ]
    label = F.concat_ws(
        "|", *(F.when(F.grouping(name) == 0, name) for name in filters)
    ).alias("filters")
    measure_columns = [name for name in df.columns if name not in (*filters, *keys)]
    totals = df.groupingSets(grouping_sets, *filters, *keys).agg(
        label, *(F.sum(name).alias(name) for name in measure_columns)
    )
    return totals.replace("", "all", "filters").select(
        "filters", *filters, *keys, *measure_columns
    )


def headline_measures(warehouse: Warehouse, by: Sequence[str] = ()) -> DataFrame:
    """Compute the posting count, mean maximum salary and salary disclosure rate, overall or per group."""
    return (
        join_posting_dimensions(warehouse, by)
        .groupBy(*by)
        .agg(*_base_aggregates())
        .select(*by, *_kpi_measures())
    )


def total_postings(warehouse: Warehouse, by: Sequence[str] = ()) -> DataFrame:
    """Count postings, overall or per group."""
    return headline_measures(warehouse, by).select(*by, "total_postings")


def avg_max_salary(warehouse: Warehouse, by: Sequence[str] = ()) -> DataFrame:
    """Compute the unrounded mean of non-null maximum salaries, overall or per group."""
    return headline_measures(warehouse, by).select(*by, "avg_max_salary_lpa")


def salary_disclosure_rate(warehouse: Warehouse, by: Sequence[str] = ()) -> DataFrame:
    """Compute the fraction of postings with a non-null maximum salary, overall or per group."""
    return headline_measures(warehouse, by).select(*by, "salary_disclosure_rate")


def kpi_cube(
    warehouse: Warehouse, filters: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute the KPIs for every subset of ``filters``, labeled in the ``filters`` column (``all`` if empty)."""
    base_totals = (
        join_posting_dimensions(warehouse, filters)
        .groupBy(*filters)
        .agg(*_base_aggregates())
    )
    return aggregate_cube(base_totals, filters).select(
        "filters", *filters, *_kpi_measures()
    )


def kpis_by_skill_filter(warehouse: Warehouse) -> DataFrame:
    """Compute the KPIs for each skill and skill category with linked postings, counting a posting once per group."""

    def compute_kpis(filter_type: str, column: str) -> DataFrame:
        measures = headline_measures(warehouse, [column]).withColumnRenamed(
            column, "filter_value"
        )
        return measures.select(F.lit(filter_type).alias("filter_type"), "*")

    return compute_kpis("skill", "skill_name").union(
        compute_kpis("category", "skill_category")
    )


def _base_aggregates() -> list[Column]:
    return [
        F.count("*").alias("total_postings"),
        F.count("salary_max_lpa").alias("salaries"),
        F.sum(to_hundredths("salary_max_lpa")).alias("pay"),
    ]


def _kpi_measures() -> list[Column]:
    return [
        F.col("total_postings"),
        mean_lpa(F.col("pay"), F.col("salaries")).alias("avg_max_salary_lpa"),
        F.try_divide("salaries", "total_postings").alias("salary_disclosure_rate"),
    ]


def run_posting_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return it as a single denormalized dataset."""
    return posting_model(Warehouse.read(spark, data_dir))


def run_total_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and count its postings."""
    return total_postings(Warehouse.read(spark, data_dir))


def run_avg_max_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute the mean maximum salary."""
    return avg_max_salary(Warehouse.read(spark, data_dir))


def run_salary_disclosure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute the fraction of postings that disclose a salary."""
    return salary_disclosure_rate(Warehouse.read(spark, data_dir))


def run_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute the KPIs for every combination of month, location and source."""
    return kpi_cube(Warehouse.read(spark, data_dir))


def run_kpis_by_skill_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and compute the KPIs for every skill and category filter."""
    return kpis_by_skill_filter(Warehouse.read(spark, data_dir))
