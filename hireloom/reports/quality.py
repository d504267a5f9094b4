"""Data quality metrics over time, computed from the load log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.numbers import percentage
from hireloom.warehouse import Warehouse


def load_history(warehouse: Warehouse) -> DataFrame:
    """Return the load audit log, latest run first, with duplicates as a percentage of raw rows."""
    return warehouse.load_log.select(
        "load_id",
        "run_timestamp",
        "rows_in_raw",
        "duplicates_removed",
        percentage("duplicates_removed", "rows_in_raw").alias("dupe_pct"),
        "rows_missing_salary",
        "rows_missing_description",
    ).orderBy(F.desc("run_timestamp"), F.desc("load_id"))


def quality_rates(warehouse: Warehouse) -> DataFrame:
    """Return each run's missing salaries and descriptions as percentages of its deduplicated rows."""
    return warehouse.load_log.select(
        "load_id",
        "run_timestamp",
        "duplicates_removed",
        percentage("rows_missing_salary", "rows_after_dedup").alias(
            "missing_salary_pct"
        ),
        percentage("rows_missing_description", "rows_after_dedup").alias(
            "missing_description_pct"
        ),
    )


def run_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return its load audit log."""
    return load_history(Warehouse.read(spark, data_dir))


def run_quality_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the warehouse and return the missing-value rates per load run."""
    return quality_rates(Warehouse.read(spark, data_dir))
