"""DuckDB SQL equivalents of the feed reports."""

from hireloom.functions.expressions_sql import is_blank, to_stored_salary, strip
from hireloom.operators.cleaning_sql import build_parse_query
from hireloom.operators.dedup_sql import build_dedup_query
from hireloom.schemas import FEED_COLUMNS

SOURCE_SCORECARD = f"""
SELECT source, count(*) AS rows_in_raw, count(DISTINCT posting_id) AS distinct_postings,
       count(posting_id) FILTER (ingest_seq = first_seq) AS first_sightings, count(salary_max_lpa) AS rows_with_salary,
       count(posted_date_parsed) AS rows_with_date, avg(scraped_at::DATE - posted_date_parsed) AS avg_age_days
FROM (SELECT *, min(ingest_seq) OVER (PARTITION BY posting_id) AS first_seq FROM {build_parse_query("raw_postings")})
GROUP BY source
"""

SOURCE_OVERLAP = """
WITH carried AS (
    SELECT posting_id, source, min(ingest_seq) AS first_seq, count(*) OVER (PARTITION BY source) AS total
    FROM raw_postings WHERE posting_id IS NOT NULL GROUP BY posting_id, source
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_postings,
       count(*) FILTER (a.first_seq < b.first_seq) AS a_first, count(*) / (a.total + b.total - count(*)) AS overlap
FROM carried a JOIN carried b USING (posting_id) WHERE a.source < b.source
GROUP BY a.source, b.source, a.total, b.total
"""

DUPLICATE_CONFLICTS = " UNION ALL ".join(f"""
    SELECT '{field}' AS field, count(*) AS repeated_postings, count(*) FILTER (kinds > 1) AS conflicting,
           count(*) FILTER (kept_blank AND kinds > 0) AS recoverable
    FROM (
        SELECT count(DISTINCT {field}) FILTER (NOT {is_blank(field)}) AS kinds,
               arg_min({is_blank(field)}, ingest_seq) AS kept_blank
        FROM raw_postings WHERE posting_id IS NOT NULL GROUP BY posting_id HAVING count(*) > 1
    )
    """ for field in FEED_COLUMNS[1:])

UNMAPPED_LOCATIONS = f"""
SELECT *, (
    SELECT first(location_clean ORDER BY length(known.spelling) DESC, known.spelling)
    FROM location_spellings known WHERE contains(seen.spelling, known.spelling)
) AS suggested_location
FROM (
    SELECT lower({strip("location")}) AS spelling, count(*) AS sightings, count(DISTINCT posting_id) AS postings
    FROM raw_postings GROUP BY ALL
) seen
WHERE spelling <> '' AND spelling NOT IN (SELECT spelling FROM location_spellings)
"""

FEED_STORE_RECONCILIATION = f"""
WITH compared AS (
    SELECT posting_id, f.posting_id IS NOT NULL AS fed, p.posting_id IS NOT NULL AS stored, concat_ws('|',
        if(f.title IS DISTINCT FROM p.title, 'title', NULL),
        if(f.company IS DISTINCT FROM p.company_name, 'company', NULL),
        if(f.location_clean IS DISTINCT FROM p.location_clean, 'location_clean', NULL),
        if(f.posted_date_parsed IS DISTINCT FROM p.posted_date, 'posted_date', NULL),
        if(f.low IS DISTINCT FROM p.salary_min_lpa OR f.high IS DISTINCT FROM p.salary_max_lpa, 'salary', NULL),
        if(f.description IS DISTINCT FROM p.description, 'description', NULL)) AS differences
    FROM (
        SELECT *, {to_stored_salary("salary_min_lpa")} AS low, {to_stored_salary("salary_max_lpa")} AS high
        FROM {build_parse_query(build_dedup_query("raw_postings", "posting_id"))} WHERE posting_id IS NOT NULL
    ) f
    FULL JOIN (FROM postings LEFT JOIN companies USING (company_id)) p USING (posting_id)
)
SELECT posting_id,
       CASE WHEN NOT stored THEN 'new' WHEN NOT fed THEN 'not_seen' WHEN differences = '' THEN 'same' ELSE 'changed' END
           AS status,
       if(fed AND stored, differences, NULL) AS changed_fields
FROM compared
"""
