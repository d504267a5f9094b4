"""DuckDB SQL for the results of cascading deletes, re-tagging and backfills."""

from hireloom.functions.expressions_sql import is_blank, to_stored_salary
from hireloom.operators.cleaning_sql import build_parse_query
from hireloom.operators.tagging_sql import tag_skills_sql

KEYS_AFTER_REMOVALS = """
SELECT 'postings' AS table_name, posting_id, NULL::BIGINT AS skill_id
FROM postings ANTI JOIN removal_requests USING (posting_id)
UNION ALL
SELECT 'skills', NULL, skill_id FROM skills ANTI JOIN removal_requests USING (skill_id)
UNION ALL
SELECT 'posting_skills', posting_id, skill_id
FROM (FROM posting_skills ANTI JOIN removal_requests USING (posting_id)) ANTI JOIN removal_requests USING (skill_id)
"""

LINK_STATUSES = f"""
SELECT posting_id, skill_name,
       CASE WHEN linked IS NULL THEN 'added' WHEN found IS NULL THEN 'unsupported' ELSE 'confirmed' END AS status
FROM (SELECT posting_id, unnest(skills_found) AS skill_name, true AS found FROM {tag_skills_sql("postings")})
FULL JOIN (SELECT DISTINCT posting_id, skill_name, true AS linked FROM posting_skills JOIN skills USING (skill_id))
USING (posting_id, skill_name)
"""

BACKFILLED_POSTINGS = f"""
WITH sightings AS (
    SELECT posting_id, ingest_seq, posted_date_parsed AS day, if({is_blank("description")}, NULL, description) AS text,
           {to_stored_salary("salary_min_lpa")} AS low, {to_stored_salary("salary_max_lpa")} AS high
    FROM {build_parse_query("raw_postings")}
), firsts AS (
    SELECT posting_id, arg_min(day, ingest_seq) AS day, arg_min(text, ingest_seq) AS text,
           arg_min(low, ingest_seq) AS low, arg_min(high, ingest_seq) AS high
    FROM sightings GROUP BY posting_id
), compared AS (
    SELECT *, posted_date IS NULL AND day IS NOT NULL AS dated, {is_blank("description")} AND text IS NOT NULL AS told,
           salary_min_lpa IS NULL AND salary_max_lpa IS NULL AND high IS NOT NULL AS paid
    FROM postings LEFT JOIN firsts USING (posting_id)
)
SELECT posting_id, if(dated, day, posted_date) AS posted_date, if(paid, low, salary_min_lpa) AS salary_min_lpa,
       if(paid, high, salary_max_lpa) AS salary_max_lpa, if(told, text, description) AS description,
       concat_ws('|', if(dated, 'posted_date', NULL), if(paid, 'salary', NULL), if(told, 'description', NULL))
       AS filled_fields
FROM compared
"""
