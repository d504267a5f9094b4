"""DuckDB SQL implementations of the monthly reports."""

from hireloom.functions.expressions_sql import STARTER_SKILLS_SQL

_MONTHLY_CTES = """
WITH dated AS (SELECT *, date_trunc('month', posted_date)::DATE AS month FROM postings WHERE posted_date IS NOT NULL),
totals AS (SELECT month, count(*) AS total FROM dated GROUP BY ALL),
counts AS (
    SELECT skill_name, month, count(*) AS n
    FROM dated JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id) GROUP BY ALL
)"""

MONTHLY_DEMAND = (
    f"{_MONTHLY_CTES} SELECT month, total AS postings_count FROM totals ORDER BY month"
)

MONTHLY_GROWTH = f"""{_MONTHLY_CTES},
calendar AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM totals)
SELECT month, coalesce(total, 0) AS postings_count, lag(postings_count) OVER (ORDER BY month) AS prev_count,
       (postings_count - prev_count) / nullif(prev_count, 0) AS growth
FROM calendar LEFT JOIN totals USING (month)
"""

MONTHLY_DEMAND_AS_OF = f"""{_MONTHLY_CTES}
SELECT DISTINCT month, loaded_at, count(*) OVER (PARTITION BY month, loaded_at) AS added,
       count(*) OVER (PARTITION BY month ORDER BY loaded_at) AS postings_count,
       postings_count / count(*) OVER (PARTITION BY month) AS completeness
FROM dated WHERE loaded_at IS NOT NULL
"""

SKILL_MONTHLY_TREND = f"""{_MONTHLY_CTES}
SELECT s.skill_name, t.month, coalesce(now.n, 0) AS postings_count, postings_count / total AS share,
       rank() OVER (PARTITION BY t.month ORDER BY coalesce(now.n, 0) DESC) AS demand_rank,
       (postings_count - earlier.n) / earlier.n AS growth
FROM skills s JOIN totals t ON true
LEFT JOIN counts now ON now.skill_name = s.skill_name AND now.month = t.month
LEFT JOIN counts earlier ON earlier.skill_name = s.skill_name AND earlier.month = t.month - INTERVAL 1 MONTH
"""

GAP_SKILL_ALERTS = f"""{_MONTHLY_CTES},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, skill_name) AS position,
           (SELECT max(month) FROM counts WHERE month < c.month) AS month_before
    FROM counts c
)
SELECT now.month, now.skill_name, now.position, now.n AS demand_count, earlier.position AS prev_position
FROM ranked now LEFT JOIN ranked earlier ON earlier.skill_name = now.skill_name AND earlier.month = now.month_before
WHERE now.month_before IS NOT NULL AND now.position <= 10 AND coalesce(earlier.position > 10, true)
  AND now.skill_name NOT IN {STARTER_SKILLS_SQL}
"""

SKILL_DEMAND_FORECAST = f"""{_MONTHLY_CTES},
calendar AS (
    SELECT x, ((SELECT max(month) FROM totals) + to_months(x::INT - 24))::DATE AS month FROM generate_series(1, 27) t(x)
), lines AS (
    SELECT skill_name, regr_slope(coalesce(n, 0), x) AS slope, regr_intercept(coalesce(n, 0), x) AS intercept
    FROM skills JOIN calendar ON x <= 24 LEFT JOIN counts USING (skill_name, month) GROUP BY ALL
)
SELECT skill_name, month, round(slope, 4) AS monthly_slope, round(greatest(intercept + slope * x, 0), 4) AS forecast
FROM lines JOIN calendar ON x > 24 WHERE month IS NOT NULL
"""

MONTHLY_GROWTH_BY_FILTER = """
WITH dated AS (SELECT *, date_trunc('month', posted_date)::DATE AS posted FROM postings WHERE posted_date IS NOT NULL),
span AS (SELECT min(posted) AS first_month, max(posted) AS last_month FROM dated),
calendar AS (
    SELECT first_month, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month FROM span
), filtered AS (
    SELECT 'location_clean' AS filters, location_clean, NULL AS source, posted FROM dated
    UNION ALL SELECT 'source', NULL, source, posted FROM dated
    UNION ALL SELECT 'location_clean|source', location_clean, source, posted FROM dated
)
SELECT filters, location_clean, source, month, count(*) FILTER (posted = month) AS postings_count,
       CASE WHEN month > first_month THEN count(*) FILTER (posted < month) END AS prev_count,
       (postings_count - prev_count) / nullif(prev_count, 0) AS growth
FROM filtered JOIN calendar ON month BETWEEN posted AND posted + INTERVAL 1 MONTH
GROUP BY filters, location_clean, source, month, first_month
"""
