"""DuckDB SQL implementation of frequent skill set mining."""

FREQUENT_SKILL_SETS = """
WITH RECURSIVE named AS (SELECT DISTINCT posting_id, skill_name FROM posting_skills JOIN skills USING (skill_id)),
stacks AS (
    SELECT posting_id, skill_name AS skill_set, skill_name AS last_name, 1::BIGINT AS set_size FROM named
    UNION ALL
    SELECT posting_id, skill_set || '|' || skill_name, skill_name, set_size + 1
    FROM stacks JOIN named USING (posting_id) WHERE skill_name > last_name AND set_size < 5
)
SELECT skill_set, set_size, count(*) AS postings_count, avg(salary_max_lpa) AS avg_max_salary_lpa
FROM stacks JOIN postings USING (posting_id) WHERE set_size >= 2
GROUP BY skill_set, set_size
HAVING count(*) >= 5 AND 100 * count(*) >= (SELECT count(DISTINCT posting_id) FROM posting_skills)
"""
