"""DuckDB SQL for the saved results of the employer script."""

EMPLOYER_BREAKDOWNS = """
WITH labelled AS (
    SELECT 1::BIGINT AS query_no, posting_id, location_clean AS label FROM postings
    UNION SELECT 2, posting_id, skill_category FROM posting_skills JOIN skills USING (skill_id)
)
SELECT query_no, company_id, company_name, label, count(*) AS postings_count, avg(salary_max_lpa) AS avg_max_salary_lpa
FROM labelled JOIN postings USING (posting_id) LEFT JOIN companies USING (company_id)
GROUP BY ALL
"""
