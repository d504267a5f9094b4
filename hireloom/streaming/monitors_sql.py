"""DuckDB SQL queries that reproduce the final results of the monitoring streams."""

from hireloom.functions.expressions_sql import STARTER_SKILLS_SQL, is_blank
from hireloom.operators.tagging_sql import tag_skills_sql

SKILL_DEMAND = f"""
SELECT skill_name, count(DISTINCT posting_id) AS demand_count,
       row_number() OVER (ORDER BY demand_count DESC, skill_name) AS position,
       if(skill_name IN {STARTER_SKILLS_SQL}, 'Already have', 'GAP') AS status
FROM (SELECT posting_id, unnest(skills_found) AS skill_name FROM {tag_skills_sql("raw_postings")})
WHERE posting_id IS NOT NULL GROUP BY skill_name
"""

DAILY_QUALITY = f"""
SELECT scraped_at::DATE AS day, source, count(*) AS rows_in_raw, count(*) - count(posting_id) AS rows_missing_id,
       count(*) FILTER ({is_blank("salary_range")}) AS rows_missing_salary,
       count(*) FILTER ({is_blank("description")}) AS rows_missing_description
FROM raw_postings WHERE scraped_at IS NOT NULL GROUP BY ALL
"""
