"""DuckDB SQL implementations of the job seeker reports."""

from hireloom.functions.expressions_sql import STARTER_SKILLS_SQL

_REQUIRED_SKILL_SETS_CTE = """
asked AS (
    SELECT names, count(*) AS n
    FROM (
        SELECT list(DISTINCT skill_name ORDER BY skill_name) AS names
        FROM posting_skills JOIN skills USING (skill_id) GROUP BY posting_id
    )
    GROUP BY names
)"""

PROFILE_SKILL_GAPS = """
WITH links AS (
    SELECT location_clean, skill_name FROM postings JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id)
),
demand AS (
    SELECT location_clean AS place, skill_name, count(*) AS n FROM links WHERE location_clean IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT NULL, skill_name, count(*) FROM links GROUP BY ALL
), charts AS (
    SELECT *, row_number() OVER (PARTITION BY place ORDER BY n DESC, skill_name) AS position FROM demand
)
SELECT profile_id, position, if(p.place IS NULL, 'all', 'city') AS market, skill_name, n AS demand_count,
       if(list_contains(held_skills, skill_name), 'Already have', 'GAP - not yet on resume') AS status
FROM (SELECT *, if(city IN (SELECT place FROM demand), city, NULL) AS place FROM seeker_profiles) p
JOIN charts ON charts.place IS NOT DISTINCT FROM p.place AND position <= 15
"""

PROFILE_NEXT_SKILL = f"""
WITH {_REQUIRED_SKILL_SETS_CTE},
near AS (
    SELECT profile_id, lacking[1] AS skill_name, sum(n)::BIGINT AS n
    FROM (
        SELECT profile_id, n, [name FOR name IN names IF list_contains(held_skills, name) IS NOT TRUE] AS lacking
        FROM seeker_profiles, asked
    )
    WHERE len(lacking) <= 1 GROUP BY ALL
)
SELECT profile_id, coalesce(max(n) FILTER (skill_name IS NULL), 0) AS open_postings,
       first(skill_name ORDER BY n DESC, skill_name) FILTER (skill_name IS NOT NULL) AS next_skill,
       coalesce(max(n) FILTER (skill_name IS NOT NULL), 0) AS extra_postings
FROM seeker_profiles LEFT JOIN near USING (profile_id) GROUP BY profile_id
"""

SKILL_LEARNING_PATH = f"""
WITH RECURSIVE {_REQUIRED_SKILL_SETS_CTE},
gaps AS (SELECT [name FOR name IN names IF name NOT IN {STARTER_SKILLS_SQL}] AS names, n FROM asked),
path AS (
    SELECT 0::BIGINT AS step, NULL::VARCHAR AS skill_name, 0::BIGINT AS extra_postings,
           coalesce(sum(n), 0)::BIGINT AS open_postings, []::VARCHAR[] AS learned
    FROM gaps WHERE len(names) = 0
    UNION ALL
    SELECT step + 1, skill, opened, open_postings + opened, list_append(learned, skill)
    FROM (
        SELECT step, open_postings, learned, lacking[1] AS skill, sum(n)::BIGINT AS opened
        FROM (SELECT *, [name FOR name IN names IF NOT list_contains(learned, name)] AS lacking FROM path, gaps)
        WHERE step < 8 AND len(lacking) = 1 GROUP BY ALL ORDER BY opened DESC, skill LIMIT 1
    )
)
SELECT step, skill_name, extra_postings, open_postings FROM path WHERE step > 0
"""
