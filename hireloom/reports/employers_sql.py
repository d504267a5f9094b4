"""DuckDB SQL equivalents of the employer reports."""

COMPANY_HIRING_PROFILE = """
SELECT company_id, company_name, count(posting_id) AS postings_count, count(DISTINCT location_clean) AS locations,
       min(posted_date) AS first_posted, max(posted_date) AS last_posted, avg(salary_max_lpa) AS avg_max_salary_lpa,
       any_value(skill_name) AS top_skill
FROM companies LEFT JOIN postings USING (company_id) LEFT JOIN (
    SELECT company_id, skill_name FROM postings JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id)
    GROUP BY company_id, skill_name
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY count(*) DESC, skill_name) = 1
) USING (company_id)
GROUP BY ALL
"""

REPOST_CHAINS = """
WITH gaps AS (
    SELECT *, posted_date - lag(posted_date)
                  OVER (PARTITION BY company_id, title, location_clean ORDER BY posted_date) AS gap,
           if(company_id IS NULL OR location_clean IS NULL OR posted_date IS NULL, posting_id, NULL) AS alone
    FROM postings
), chains AS (
    SELECT *, count(*) FILTER (gap > 45)
                  OVER (PARTITION BY company_id, title, location_clean ORDER BY posted_date) AS chain
    FROM gaps
)
SELECT posting_id, first_value(posting_id) OVER w AS first_posting_id, row_number() OVER w - 1 AS repost_no,
       count(*) OVER w AS chain_size
FROM chains
WINDOW w AS (PARTITION BY company_id, title, location_clean, chain, alone ORDER BY posted_date, posting_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

COMPANY_NAME_GROUPS = r"""
WITH RECURSIVE names AS (
    SELECT name, sum(seen)::BIGINT AS sightings, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS letters
    FROM (SELECT company AS name, 1 AS seen FROM raw_postings UNION ALL SELECT company_name, 0 FROM companies)
    WHERE name IS NOT NULL GROUP BY name
), ties AS (
    SELECT company AS a, min(company) OVER (PARTITION BY posting_id) AS b
    FROM raw_postings WHERE posting_id IS NOT NULL AND company IS NOT NULL
    UNION
    SELECT name, min(name) OVER (PARTITION BY letters) FROM names WHERE letters <> ''
), reach AS (
    SELECT name AS origin, name FROM names WHERE name NOT IN (SELECT a FROM ties WHERE b < a)
    UNION
    SELECT origin, b FROM reach JOIN (SELECT a, b FROM ties UNION SELECT b, a FROM ties) ON name = a
)
SELECT name AS company_name, sightings,
       first_value(name) OVER (PARTITION BY root ORDER BY sightings DESC, name) AS group_name,
       count(*) OVER (PARTITION BY root) AS group_size
FROM (SELECT name, min(origin) AS root FROM reach GROUP BY name) JOIN names USING (name)
"""
