"""DuckDB SQL for the expected results of exports."""

from hireloom.plans.load_sql import NAMED_POSTINGS, SINGLE_BATCH_FEED, build_load_ctes
from hireloom.schemas import WAREHOUSE_SCHEMAS

STORED_POSTINGS = "SELECT * FROM postings"

PUBLISHED_POSTINGS = """
SELECT posting_id, title, company_name, posted_date, salary_max_lpa, description, count(skill_id) AS skill_count
FROM postings LEFT JOIN companies USING (company_id) LEFT JOIN posting_skills USING (posting_id)
GROUP BY ALL
"""

DATABASE_POSTINGS_AFTER_LOAD = f"""{build_load_ctes("raw_postings")}
SELECT named.* EXCLUDE (company_id, skills, inserted_batch), description, skills
FROM {NAMED_POSTINGS} named JOIN final_postings USING (posting_id)
"""

_COUNTS_PER_REFRESH = " UNION ALL ".join(
    f"SELECT '{refresh}' AS refresh, '{table}' AS table_name, count(*) AS row_count FROM {prefix}{table}"
    for refresh, prefix in {
        "stored": "",
        "loaded": "final_",
        "removed": "left_",
    }.items()
    for table in WAREHOUSE_SCHEMAS
)

RECORDS_PER_REFRESH = f"""{build_load_ctes(SINGLE_BATCH_FEED)},
retired AS (FROM removal_requests SEMI JOIN skills USING (skill_id)),
left_companies AS (FROM final_companies),
left_load_log AS (FROM final_load_log),
left_skills AS (FROM final_skills ANTI JOIN retired USING (skill_id)),
left_postings AS (FROM final_postings ANTI JOIN removal_requests USING (posting_id)),
left_posting_skills AS (
    FROM (FROM final_posting_skills ANTI JOIN removal_requests USING (posting_id)) ANTI JOIN retired USING (skill_id)
)
{_COUNTS_PER_REFRESH}
"""
