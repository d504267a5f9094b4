"""DuckDB SQL for the change history of postings."""

POSTING_VERSIONS = """
WITH marked AS (
    SELECT *, [title, salary_range, description]
              IS DISTINCT FROM lag([title, salary_range, description]) OVER w AS starts
    FROM raw_postings WHERE posting_id IS NOT NULL
    WINDOW w AS (PARTITION BY posting_id ORDER BY batch_id, ingest_seq)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY posting_id ORDER BY batch_id, ingest_seq) AS version
    FROM marked
), versions AS (
    SELECT posting_id, version, title, salary_range, description, min(ingest_seq) FILTER (starts) AS from_seq,
           count(*) AS sightings
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (sightings), lead(from_seq) OVER (PARTITION BY posting_id ORDER BY version) AS to_seq, sightings
FROM versions
"""
