"""DuckDB SQL implementations of the load log reports."""

from hireloom.functions.expressions_sql import rounded_ratio

LOAD_HISTORY = f"""
SELECT load_id, run_timestamp, rows_in_raw, duplicates_removed,
       {rounded_ratio("100 * duplicates_removed", "rows_in_raw", 2)} AS dupe_pct,
       rows_missing_salary, rows_missing_description
FROM load_log ORDER BY run_timestamp DESC NULLS LAST, load_id DESC
"""

QUALITY_RATES = f"""
SELECT load_id, run_timestamp, duplicates_removed,
       {rounded_ratio("100 * rows_missing_salary", "rows_after_dedup", 2)} AS missing_salary_pct,
       {rounded_ratio("100 * rows_missing_description", "rows_after_dedup", 2)} AS missing_description_pct
FROM load_log
"""
