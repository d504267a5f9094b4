"""Compute the five data-quality counters for each batch.

Blanks are counted after deduplication and before parsing, so ``Negotiable`` is not a missing
salary, and rows without an id or title are still counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.text import is_blank
from hireloom.sources.tables import read_table

# Maps each flag column used by the counters to the field it checks for blanks.
BLANK_FLAGS = {"no_salary": "salary_range", "no_description": "description"}


def with_blank_flags(rows: DataFrame) -> DataFrame:
    """Add the blank flags so that counting does not have to read or shuffle the text columns."""
    return rows.withColumns(
        {flag: is_blank(field) for flag, field in BLANK_FLAGS.items()}
    )


def compute_audit_counters(deduped: DataFrame, *group_by: str) -> DataFrame:
    """Compute counters from deduplicated rows with ``copies`` and blank flags; one row if ``group_by`` is empty."""
    rows_in_raw = F.coalesce(F.sum("copies"), F.lit(0))
    return deduped.groupBy(*group_by).agg(
        rows_in_raw.alias("rows_in_raw"),
        F.count("*").alias("rows_after_dedup"),
        (rows_in_raw - F.count("*")).alias("duplicates_removed"),
        F.count_if("no_salary").alias("rows_missing_salary"),
        F.count_if("no_description").alias("rows_missing_description"),
    )


def audit_batches(raw: DataFrame) -> DataFrame:
    """Compute the audit counters for each batch of a raw feed."""
    first_flags = (F.min_by(flag, "ingest_seq").alias(flag) for flag in BLANK_FLAGS)
    deduped = (
        with_blank_flags(raw)
        .groupBy("batch_id", "posting_id")
        .agg(F.count("*").alias("copies"), *first_flags)
    )
    return compute_audit_counters(deduped, "batch_id")


def run_audit_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, duplicates and blanks per ingested batch."""
    return audit_batches(read_table(spark, data_dir, "raw_postings"))
