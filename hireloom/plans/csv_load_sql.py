"""DuckDB SQL for the expected results of CSV loads."""

from hireloom.operators.cleaning_sql import build_parse_query
from hireloom.operators.dedup_sql import build_dedup_query
from hireloom.plans.load_sql import NAMED_POSTINGS, build_load_ctes
from hireloom.sources.csv_feed_sql import FILE_RECORDS

BATCH_PER_FILE = (
    f"(SELECT *, file_id AS batch_id, record_no AS ingest_seq FROM ({FILE_RECORDS}))"
)

_ALL_FILES_BATCH = f"""(
    SELECT *, 1 AS batch_id, row_number() OVER (ORDER BY file_id, record_no) AS ingest_seq FROM ({FILE_RECORDS})
)"""

_REJECTED_FILES = f"""(
    SELECT file_id, CASE WHEN bool_or(posting_id IS NULL) THEN 'missing_id'
                         WHEN bool_or(title IS NULL) THEN 'missing_title'
                         WHEN max(salary_max_lpa) >= 999.995 THEN 'salary_overflow' END AS reason
    FROM {build_parse_query(build_dedup_query(BATCH_PER_FILE, "file_id, posting_id"))}
    GROUP BY file_id HAVING reason IS NOT NULL
)"""

POSTINGS_FROM_FILES = f"{build_load_ctes(_ALL_FILES_BATCH, fresh=True)} SELECT * EXCLUDE (inserted_batch) FROM {NAMED_POSTINGS}"

FILE_LOAD_STATUSES = f"""
{build_load_ctes(f"(FROM {BATCH_PER_FILE} ANTI JOIN {_REJECTED_FILES} USING (file_id))", fresh=True)}
SELECT file_id, if(reason IS NULL, 'loaded', 'rejected') AS status, reason,
       (SELECT count(*) FROM final_postings WHERE added_batch = file_id) AS postings_added
FROM feed_files LEFT JOIN {_REJECTED_FILES} USING (file_id)
"""
