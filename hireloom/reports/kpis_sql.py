"""DuckDB SQL equivalents of the dashboard data model and KPIs."""

MEASURES = """
    count(*) AS total_postings, avg(salary_max_lpa) AS avg_max_salary_lpa,
    count(salary_max_lpa) / nullif(count(*), 0) AS salary_disclosure_rate
"""

TOTAL_POSTINGS = f"SELECT total_postings FROM (SELECT {MEASURES} FROM postings)"
AVG_MAX_SALARY = f"SELECT avg_max_salary_lpa FROM (SELECT {MEASURES} FROM postings)"
SALARY_DISCLOSURE_RATE = (
    f"SELECT salary_disclosure_rate FROM (SELECT {MEASURES} FROM postings)"
)

POSTING_MODEL = """
SELECT postings.*, company_name, skill_id, skill_name, skill_category
FROM postings LEFT JOIN companies USING (company_id)
LEFT JOIN (SELECT DISTINCT * FROM posting_skills) USING (posting_id) LEFT JOIN skills USING (skill_id)
"""

KPI_CUBE = f"""
SELECT ['month|location_clean|source', 'month|location_clean', 'month|source', 'month', 'location_clean|source',
        'location_clean', 'source', 'all'][grouping(month, location_clean, source) + 1] AS filters,
       month, location_clean, source, {MEASURES}
FROM (SELECT *, date_trunc('month', posted_date)::DATE AS month FROM postings)
GROUP BY CUBE (month, location_clean, source) HAVING count(*) > 0
"""

KPIS_BY_SKILL_FILTER = f"""
SELECT filter_type, filter_value, {MEASURES}
FROM (
    SELECT 'skill' AS filter_type, skill_name AS filter_value, posting_id
    FROM posting_skills JOIN skills USING (skill_id)
    UNION
    SELECT 'category', skill_category, posting_id FROM posting_skills JOIN skills USING (skill_id)
) JOIN postings USING (posting_id)
GROUP BY ALL
"""
