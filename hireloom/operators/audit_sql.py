"""DuckDB SQL for the batch audit counters."""

from hireloom.functions.expressions_sql import is_blank
from hireloom.operators.dedup_sql import FIRST_ROW_PER_BATCH

COUNTER_COLUMNS = f"""
    coalesce(sum(copies), 0)::BIGINT AS rows_in_raw,
    count(copies) AS rows_after_dedup,
    coalesce(sum(copies - 1), 0)::BIGINT AS duplicates_removed,
    count(copies) FILTER ({is_blank("salary_range")}) AS rows_missing_salary,
    count(copies) FILTER ({is_blank("description")}) AS rows_missing_description
"""

BATCH_COUNTERS = (
    f"SELECT batch_id, {COUNTER_COLUMNS} FROM ({FIRST_ROW_PER_BATCH}) GROUP BY batch_id"
)
