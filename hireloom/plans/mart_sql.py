"""DuckDB SQL for the cleaned feed, the denormalized mart and its reports."""

from hireloom.functions.expressions_sql import (
    STARTER_SKILLS_SQL,
    join_with_pipes,
    rounded_mean,
)
from hireloom.operators.cleaning_sql import build_parse_query
from hireloom.operators.dedup_sql import build_dedup_query
from hireloom.operators.tagging_sql import tag_skills_sql

_CLEANED_FEED = tag_skills_sql(
    build_parse_query(build_dedup_query("raw_postings", "posting_id"))
)

_MART_CTES = f"""
WITH flat AS MATERIALIZED (FROM {_CLEANED_FEED} WHERE posting_id IS NOT NULL),
links AS (SELECT posting_id, salary_max_lpa AS pay, unnest(skills_found) AS skill_name FROM flat),
demand AS (SELECT skill_name, count(*) AS n FROM links GROUP BY ALL),
most_asked AS (FROM demand ORDER BY n DESC, skill_name LIMIT 10),
best_paid AS (
    SELECT skill_name, count(pay) AS postings_with_salary, {rounded_mean("pay")} AS avg_max_lpa
    FROM links GROUP BY skill_name HAVING count(pay) >= 10 ORDER BY avg_max_lpa DESC, skill_name LIMIT 10
),
places AS (SELECT location_clean, count(*) AS postings_count FROM flat GROUP BY ALL),
gaps AS (
    SELECT skill_name, n AS demand_count, if(skill_name IN {STARTER_SKILLS_SQL}, 'Already have', 'GAP') AS status
    FROM demand ORDER BY n DESC, skill_name LIMIT 15
)
"""

CLEANED_POSTINGS = f"""
SELECT posting_id, title, company, location, description, posted_date, salary_range, source, ingest_seq,
       posted_date_parsed, salary_min_lpa, salary_max_lpa, location_clean, {join_with_pipes("skills_found")} AS skills_found
FROM {_CLEANED_FEED}
"""

FLAT_MART = f"""{_MART_CTES}
SELECT posting_id, title, company, location_clean, posted_date_parsed AS posted_date, salary_min_lpa, salary_max_lpa,
       source, skill_name, if(skill_name IS NULL, NULL, coalesce(skill_category, 'Other')) AS skill_category
FROM flat LEFT JOIN links USING (posting_id) LEFT JOIN skill_catalog USING (skill_name)
"""

TOP_SKILLS = f"{_MART_CTES} SELECT * FROM most_asked"
TOP_PAYING_SKILLS = f"{_MART_CTES} SELECT * FROM best_paid"
LOCATION_COUNTS = f"{_MART_CTES} SELECT * FROM places"
SKILL_GAP = f"{_MART_CTES} SELECT * FROM gaps"

MARKET_SUMMARY = f"""{_MART_CTES}
SELECT 'top_skills' AS report, row_number() OVER (ORDER BY n DESC, skill_name) AS position, skill_name AS name,
       n AS postings, NULL::DOUBLE AS avg_max_lpa, NULL::VARCHAR AS status
FROM most_asked
UNION ALL
SELECT 'top_paying_skills', row_number() OVER (ORDER BY avg_max_lpa DESC, skill_name), *, NULL FROM best_paid
UNION ALL
SELECT 'locations', row_number() OVER (ORDER BY postings_count DESC, location_clean), *, NULL, NULL FROM places
UNION ALL
SELECT 'skill_gap', row_number() OVER (ORDER BY demand_count DESC, skill_name), skill_name, demand_count, NULL, status
FROM gaps
"""
