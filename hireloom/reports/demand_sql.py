"""DuckDB SQL equivalents of the demand reports."""

from hireloom.functions.expressions_sql import STARTER_SKILLS_SQL, rounded_mean

TOP_SKILLS = """
SELECT skill_name, skill_category, count(*) AS postings_mentioning
FROM posting_skills JOIN skills USING (skill_id)
GROUP BY ALL ORDER BY postings_mentioning DESC, skill_name LIMIT 20
"""

SKILL_GAP = f"""
SELECT skill_name, count(*) AS demand_count,
       if(skill_name IN {STARTER_SKILLS_SQL}, 'Already have', 'GAP - not yet on resume') AS status
FROM posting_skills JOIN skills USING (skill_id)
GROUP BY skill_name ORDER BY demand_count DESC, skill_name LIMIT 15
"""

SKILL_DEMAND_RANK = """
SELECT skill_name, count(posting_id) AS demand_count, rank() OVER (ORDER BY count(posting_id) DESC) AS demand_rank
FROM skills LEFT JOIN posting_skills USING (skill_id) GROUP BY skill_name
"""

CATEGORY_DEMAND = """
SELECT skill_category, count(*) AS mentions, count(DISTINCT posting_id) AS postings
FROM posting_skills JOIN skills USING (skill_id) GROUP BY ALL
"""

LOCATION_DEMAND = f"""
SELECT location_clean, count(*) AS postings_count, {rounded_mean("salary_max_lpa")} AS avg_max_salary_lpa
FROM postings GROUP BY ALL ORDER BY postings_count DESC, location_clean NULLS LAST
"""

TOP_SKILLS_BY_LOCATION = """
WITH counts AS (
    SELECT location_clean, skill_name, count(*) AS postings_count
    FROM postings JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id) GROUP BY ALL
), shares AS (
    SELECT *, row_number() OVER (PARTITION BY location_clean ORDER BY postings_count DESC, skill_name) AS position,
           postings_count / (SELECT count(*) FROM postings p
                             WHERE p.location_clean IS NOT DISTINCT FROM c.location_clean) AS share,
           sum(postings_count) OVER (PARTITION BY skill_name) / (SELECT count(*) FROM postings) AS usual
    FROM counts c
)
SELECT location_clean, position, skill_name, postings_count, share, share / usual AS concentration
FROM shares WHERE position <= 5
"""

SKILL_RANK_BY_FILTER = """
WITH counts AS (
    SELECT concat_ws('|', if(grouping(month) = 0, 'month', NULL),
                     if(grouping(location_clean) = 0, 'location_clean', NULL),
                     if(grouping(source) = 0, 'source', NULL)) AS subset,
           month, location_clean, source, skill_name, count(*) AS demand_count
    FROM (SELECT *, date_trunc('month', posted_date)::DATE AS month FROM postings)
    JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id)
    GROUP BY CUBE (month, location_clean, source), skill_name
)
SELECT if(subset = '', 'all', subset) AS filters, * EXCLUDE (subset),
       rank() OVER (PARTITION BY subset, month, location_clean, source ORDER BY demand_count DESC) AS demand_rank
FROM counts
"""
