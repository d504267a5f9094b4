"""DuckDB SQL for the final results of the ingestion streams."""

from hireloom.operators.audit_sql import COUNTER_COLUMNS
from hireloom.plans.csv_load_sql import BATCH_PER_FILE
from hireloom.plans.load_sql import build_load_ctes
from hireloom.plans.mart_sql import CLEANED_POSTINGS

LOADED_FILES = f"""
{build_load_ctes(BATCH_PER_FILE, fresh=True)}
SELECT *, (SELECT count(*) FROM final_postings WHERE added_batch = file_id) AS postings_added,
       (SELECT count(*) FROM final_posting_skills WHERE added_batch = file_id) AS links_added
FROM (SELECT file_id, {COUNTER_COLUMNS} FROM feed_files LEFT JOIN kept USING (file_id) GROUP BY file_id)
"""

FIRST_OBSERVATIONS_CLEANED = f"""
SELECT posting_id, ingest_seq, title, company, source, posted_date_parsed, salary_min_lpa, salary_max_lpa,
       location_clean, skills_found
FROM ({CLEANED_POSTINGS}) WHERE posting_id IS NOT NULL
"""
