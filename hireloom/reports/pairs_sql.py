"""DuckDB SQL equivalents of the skill pair reports."""

import re

from hireloom.dictionaries import CATALOG_SKILLS
from hireloom.functions.expressions_sql import rounded_mean

_PAIR_CTES = """
WITH named AS (SELECT DISTINCT posting_id, skill_id, skill_name FROM posting_skills JOIN skills USING (skill_id)),
pairs AS (
    SELECT posting_id, a.skill_name AS skill_a, b.skill_name AS skill_b, a.skill_id < b.skill_id AS in_id_order
    FROM named a JOIN named b USING (posting_id) WHERE a.skill_id <> b.skill_id
)
"""

SKILL_PAIRS = f"""{_PAIR_CTES}
SELECT skill_a, skill_b, count(*) AS postings_with_both FROM pairs WHERE in_id_order
GROUP BY ALL HAVING postings_with_both >= 5 ORDER BY postings_with_both DESC, skill_a, skill_b LIMIT 20
"""

_PIVOT_COLUMNS = ", ".join(
    f"sum(postings_with_both) FILTER (regexp_replace(lower(skill_b), '[^a-z]+', '_', 'g') = '{name}')::BIGINT AS {name}"
    for name in (re.sub("[^a-z]+", "_", skill.lower()) for skill in CATALOG_SKILLS)
)

SKILL_PAIR_MATRIX = (
    f"SELECT skill_a, {_PIVOT_COLUMNS} FROM ({SKILL_PAIRS}) GROUP BY skill_a"
)

TOP_PAYING_PAIRS = f"""{_PAIR_CTES}
SELECT skill_a, skill_b, count(*) AS postings_with_salary, {rounded_mean("salary_max_lpa")} AS avg_max_lpa
FROM pairs JOIN postings USING (posting_id) WHERE in_id_order AND salary_max_lpa IS NOT NULL
GROUP BY skill_a, skill_b HAVING count(*) >= 5 ORDER BY avg(salary_max_lpa) DESC, skill_a, skill_b LIMIT 3
"""

SKILL_PAIR_LIFT = f"""{_PAIR_CTES},
singles AS (
    SELECT skill_name, count(*) AS n, (SELECT count(DISTINCT posting_id) FROM named) AS linked FROM named GROUP BY 1
),
together AS (SELECT skill_a, skill_b, count(*) AS n FROM pairs GROUP BY ALL HAVING n >= 5)
SELECT skill_a AS skill_name, skill_b AS other_skill, t.n AS postings_with_both, t.n / a.linked AS support,
       t.n / a.n AS confidence, (t.n / a.n) / (b.n / b.linked) AS lift
FROM together t JOIN singles a ON a.skill_name = skill_a JOIN singles b ON b.skill_name = skill_b
"""

SKILL_ADDON_PREMIUM = """
WITH paid AS (
    SELECT salary_max_lpa AS pay, list(DISTINCT skill_name) AS names
    FROM postings JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id)
    WHERE salary_max_lpa IS NOT NULL GROUP BY posting_id, salary_max_lpa
), sides AS (
    SELECT base_skill, skill_name AS added_skill, pay, list_contains(names, skill_name) AS has_it
    FROM (SELECT *, unnest(names) AS base_skill FROM paid) JOIN skills ON skill_name <> base_skill
)
SELECT base_skill, added_skill, count(*) FILTER (has_it) AS postings_with,
       count(*) FILTER (NOT has_it) AS postings_without,
       avg(pay) FILTER (has_it) AS avg_with_lpa, avg(pay) FILTER (NOT has_it) AS avg_without_lpa,
       avg_with_lpa / nullif(avg_without_lpa, 0) AS pay_ratio
FROM sides GROUP BY base_skill, added_skill HAVING postings_with >= 10 AND postings_without >= 10
"""
