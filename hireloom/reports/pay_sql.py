"""DuckDB SQL implementations of the salary reports."""

from hireloom.functions.expressions_sql import rounded_mean

_POSTING_SKILLS_JOIN = (
    "postings JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id)"
)

SALARY_BY_SKILL = f"""
SELECT skill_name, count(*) AS postings_with_salary, {rounded_mean("salary_min_lpa")} AS avg_min_lpa,
       {rounded_mean("salary_max_lpa")} AS avg_max_lpa
FROM (SELECT DISTINCT * FROM {_POSTING_SKILLS_JOIN}) WHERE salary_min_lpa IS NOT NULL
GROUP BY ALL HAVING postings_with_salary >= 10 ORDER BY avg_max_lpa DESC NULLS FIRST, skill_name
"""

SALARY_BY_COMBO = f"""
SELECT CASE WHEN list_has_all(names, ['Python', 'SQL']) THEN 'Python + SQL'
            WHEN list_has_all(names, ['SQL', 'Power BI']) THEN 'SQL + Power BI'
            WHEN list_has_all(names, ['SQL']) THEN 'SQL only' ELSE 'Other combo' END AS skill_combo,
       count(*) AS postings, {rounded_mean("pay")} AS avg_max_salary_lpa,
       rank() OVER (ORDER BY avg(pay) DESC) AS salary_rank
FROM (SELECT posting_id, salary_max_lpa AS pay, list(skill_name) AS names FROM {_POSTING_SKILLS_JOIN} GROUP BY ALL)
WHERE pay IS NOT NULL GROUP BY skill_combo ORDER BY avg_max_salary_lpa DESC, skill_combo
"""

SALARY_QUARTILES_BY_SKILL = f"""
SELECT skill_name, count(pay) AS postings_with_salary, quantile_cont(pay, 0.25) AS p25_lpa,
       quantile_cont(pay, 0.5) AS median_lpa, quantile_cont(pay, 0.75) AS p75_lpa
FROM (SELECT skill_name, salary_max_lpa::DOUBLE AS pay FROM {_POSTING_SKILLS_JOIN})
GROUP BY ALL HAVING postings_with_salary >= 10
"""

SALARY_OUTLIERS = """
WITH paid AS (SELECT posting_id, location_clean, salary_max_lpa FROM postings WHERE salary_max_lpa IS NOT NULL),
medians AS (
    SELECT location_clean AS place,
           if(count(*) >= 10, list_sort(list(salary_max_lpa))[(count(*) + 1) // 2],
              (SELECT list_sort(list(salary_max_lpa))[(count(*) + 1) // 2] FROM paid)) AS typical_lpa
    FROM paid GROUP BY location_clean
)
SELECT paid.*, typical_lpa,
       CASE WHEN salary_max_lpa > 4 * typical_lpa THEN 'high' WHEN 4 * salary_max_lpa < typical_lpa THEN 'low' END
           AS direction
FROM paid JOIN medians ON place IS NOT DISTINCT FROM location_clean WHERE direction IS NOT NULL
"""
