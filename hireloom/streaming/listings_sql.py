"""DuckDB SQL queries that reproduce the final results of the listing streams."""

LISTING_SESSIONS = """
WITH gaps AS (
    SELECT posting_id, scraped_at,
           scraped_at > lag(scraped_at) OVER (PARTITION BY posting_id ORDER BY scraped_at)
                        + INTERVAL 168 HOUR AS after_gap
    FROM raw_postings WHERE posting_id IS NOT NULL AND scraped_at IS NOT NULL
)
SELECT posting_id, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen, count(*) AS sightings
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY posting_id ORDER BY scraped_at) AS spell FROM gaps)
GROUP BY posting_id, spell
"""

REMOVED_STILL_LISTED = """
SELECT DISTINCT request_id, ingest_seq, posting_id, source, requested_at, scraped_at
FROM raw_postings JOIN removal_requests USING (posting_id)
WHERE scraped_at > requested_at AND scraped_at <= requested_at + INTERVAL 336 HOUR
"""
