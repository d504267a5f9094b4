"""Publish the analysis reports and dashboard datasets from a single warehouse snapshot."""

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.concurrency import run_concurrently
from hireloom.dictionaries import STARTER_SKILLS, Dictionaries
from hireloom.operators.ordering import with_position
from hireloom.operators.skill_sets import aggregate_skill_sets
from hireloom.plans.load import load_feed
from hireloom.reports import demand, kpis, pairs, pay, quality, trends
from hireloom.sources.fixed_folders import FixedFolders, publish_folders
from hireloom.sources.scratch import Scratch, new_output_path
from hireloom.sources.store import TableStore
from hireloom.sources.tables import read_table, count_table_rows
from hireloom.warehouse import Warehouse


def build_analysis_reports(
    warehouse: Warehouse, skill_sets: DataFrame, held_skills: Collection[str]
) -> dict[str, DataFrame]:
    """Build the eight sorted standard reports, keyed by name. ``skill_sets`` holds the skill-set aggregates."""
    return {
        "top_skills": demand.top_skills(warehouse),
        "skill_pairs": pairs.skill_pairs(warehouse, sets=skill_sets),
        "monthly_demand": trends.monthly_demand(warehouse),
        "salary_by_skill": pay.salary_by_skill(warehouse, sets=skill_sets),
        "salary_by_combo": pay.salary_by_combo(warehouse, sets=skill_sets),
        "location_demand": demand.location_demand(warehouse),
        "skill_gap": demand.skill_gap(warehouse, held_skills),
        "load_history": quality.load_history(warehouse),
    }


def build_dashboard_datasets(
    warehouse: Warehouse,
    skill_sets: DataFrame,
    held_skills: Collection[str],
    catalog: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the datasets for the dashboard's overview, skill demand, salary, skill gap and data quality pages."""
    return {
        "cards": kpis.headline_measures(warehouse),
        "monthly_demand": trends.monthly_demand(warehouse),
        "monthly_growth": trends.monthly_growth(warehouse),
        "location_demand": demand.location_demand(warehouse),
        "top_skills": demand.top_skills(warehouse),
        "skill_demand_rank": demand.skill_demand_rank(warehouse),
        "category_demand": demand.category_demand(warehouse),
        "skill_pair_matrix": pairs.skill_pair_matrix(warehouse, catalog, skill_sets),
        "salary_by_skill": pay.salary_by_skill(warehouse, sets=skill_sets),
        "salary_by_combo": pay.salary_by_combo(warehouse, sets=skill_sets),
        "skill_gap": demand.skill_gap(warehouse, held_skills),
        "quality_rates": quality.quality_rates(warehouse),
    }


def publish_reports(
    warehouse: Warehouse, location: str, held_skills: Collection[str] = STARTER_SKILLS
) -> FixedFolders:
    """Write each analysis report to ``<location>/<report>``, with a ``position`` column recording its sort order."""
    with Scratch(warehouse.spark) as scratch:
        reports = build_analysis_reports(
            warehouse, scratch.keep(aggregate_skill_sets(warehouse)), held_skills
        )
        tasks = [
            partial(with_position, report, keep=scratch.keep)
            for report in reports.values()
        ]
        numbered_reports = dict(
            zip(reports, run_concurrently(warehouse.spark, tasks), strict=True)
        )
        return publish_folders(warehouse.spark, location, numbered_reports)


def load_and_publish_reports(
    raw_df: DataFrame,
    dictionaries: Dictionaries,
    warehouse_location: str,
    report_location: str,
    held_skills: Collection[str] = STARTER_SKILLS,
) -> FixedFolders:
    """Create the warehouse, load the feed as one batch, and publish the reports from the resulting snapshot."""
    snapshot = load_feed(
        TableStore(raw_df.sparkSession, warehouse_location),
        raw_df.drop("batch_id"),
        dictionaries,
        fresh=True,
    )
    return publish_reports(Warehouse.of(snapshot), report_location, held_skills)


def register_views(warehouse: Warehouse) -> None:
    """Register the five warehouse tables and ``posting_model`` as temporary views."""
    for name, table in {
        **warehouse.tables(),
        "posting_model": kpis.posting_model(warehouse),
    }.items():
        table.createOrReplaceTempView(name)


def refresh_dashboard(
    warehouse: Warehouse,
    location: str,
    held_skills: Collection[str] = STARTER_SKILLS,
    catalog: DataFrame | None = None,
) -> FixedFolders:
    """Register the views and overwrite the datasets at ``<location>/<dataset>``.

    The skill pair matrix has one column per skill in ``catalog``, which defaults to the built-in catalog.
    """
    register_views(warehouse)
    with Scratch(warehouse.spark) as scratch:
        datasets = build_dashboard_datasets(
            warehouse,
            scratch.keep(aggregate_skill_sets(warehouse)),
            held_skills,
            catalog,
        )
        return publish_folders(warehouse.spark, location, datasets)


def summarize_reports(reports: FixedFolders) -> DataFrame:
    """Union the published reports, keeping each row's ``label``, main count (``quantity``) and metric (``figure``)."""
    null_col = F.lit(None)
    columns_by_report = {
        "top_skills": ("skill_name", "postings_mentioning", null_col),
        "skill_pairs": (
            F.concat_ws("|", "skill_a", "skill_b"),
            "postings_with_both",
            null_col,
        ),
        "monthly_demand": (F.col("month").cast("string"), "postings_count", null_col),
        "salary_by_skill": ("skill_name", "postings_with_salary", "avg_max_lpa"),
        "salary_by_combo": ("skill_combo", "postings", "avg_max_salary_lpa"),
        "location_demand": ("location_clean", "postings_count", "avg_max_salary_lpa"),
        "skill_gap": ("skill_name", "demand_count", null_col),
        "load_history": (null_col, "rows_in_raw", "dupe_pct"),
    }
    summaries = (
        reports.read(name).select(F.lit(name), "position", *columns)
        for name, columns in columns_by_report.items()
    )
    return reduce(DataFrame.union, summaries).toDF(
        "report", "position", "label", "quantity", "figure"
    )


def run_feed_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw feed, publish the eight reports and return their summary."""
    raw_df = read_table(spark, data_dir, "raw_postings")
    dictionaries = Dictionaries.read(spark, data_dir)
    reports = load_and_publish_reports(
        raw_df,
        dictionaries,
        new_output_path(spark, "warehouse"),
        new_output_path(spark, "reports"),
    )
    return summarize_reports(reports)


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard and return each dataset's row count, with the overview KPIs on the ``cards`` row."""
    catalog = read_table(spark, data_dir, "skill_catalog")
    published = refresh_dashboard(
        Warehouse.read(spark, data_dir),
        new_output_path(spark, "dashboard"),
        catalog=catalog,
    )
    row_counts = count_table_rows(
        {(name,): published.read(name) for name in published.tables if name != "cards"},
        "dataset",
    )
    cards = published.read("cards").withColumn("dataset", F.lit("cards"))
    return row_counts.unionByName(
        cards.groupBy(cards.columns).agg(F.count("*").alias("row_count")),
        allowMissingColumns=True,
    )
