"""DuckDB SQL that fully recomputes the skill totals after each change."""

from hireloom.plans.load_sql import build_load_ctes

TOTALS_AFTER_EACH_CHANGE = f"""{build_load_ctes("raw_postings")},
retired AS (FROM removal_requests SEMI JOIN skills USING (skill_id)),
moments AS (
    SELECT batch_id, posting_id, skill_id
    FROM final_posting_skills
    JOIN (SELECT DISTINCT batch_id FROM raw_postings) ON added_batch IS NULL OR added_batch <= batch_id
    UNION
    SELECT NULL, posting_id, skill_id
    FROM (FROM final_posting_skills ANTI JOIN removal_requests USING (posting_id)) ANTI JOIN retired USING (skill_id)
), named AS (SELECT batch_id, posting_id, skill_name FROM moments JOIN final_skills USING (skill_id))
SELECT a.batch_id, a.skill_name AS skill_a, b.skill_name AS skill_b, count(*) AS postings_count,
       count(salary_max_lpa) AS postings_with_salary, avg(salary_max_lpa) AS avg_max_lpa
FROM named a
JOIN named b ON a.posting_id = b.posting_id AND a.batch_id IS NOT DISTINCT FROM b.batch_id
JOIN final_postings p ON p.posting_id = a.posting_id
WHERE a.skill_name <= b.skill_name
GROUP BY ALL
"""
