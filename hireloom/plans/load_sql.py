"""DuckDB SQL for the expected results of warehouse loads."""

from hireloom.functions.expressions_sql import join_with_pipes, to_stored_salary
from hireloom.operators.audit_sql import COUNTER_COLUMNS
from hireloom.operators.cleaning_sql import build_parse_query
from hireloom.operators.dedup_sql import build_dedup_query
from hireloom.operators.tagging_sql import tag_skills_sql

SINGLE_BATCH_FEED = "(SELECT * REPLACE (1::BIGINT AS batch_id) FROM raw_postings)"


def build_load_ctes(feed: str, fresh: bool = False) -> str:
    """Build a WITH clause defining ``kept`` and the five ``final_`` tables after loading on top of the stored ones."""
    existing_filter = "WHERE false" if fresh else ""
    batches_query = (
        "SELECT 1 AS batch_id"
        if feed == SINGLE_BATCH_FEED
        else "SELECT DISTINCT batch_id FROM kept"
    )
    return f"""
    WITH kept AS MATERIALIZED {tag_skills_sql(build_parse_query(build_dedup_query(feed, "batch_id, posting_id")))},
    loadable AS (FROM kept WHERE posting_id IS NOT NULL AND title IS NOT NULL),
    found AS (SELECT posting_id, batch_id, unnest(skills_found) AS skill_name FROM loadable),
    final_companies AS (
        SELECT *, NULL::BIGINT AS added_batch FROM companies {existing_filter}
        UNION ALL
        SELECT (SELECT coalesce(max(company_id), 0) FROM companies {existing_filter})
               + row_number() OVER (ORDER BY batch_id, ingest_seq), company, batch_id
        FROM {build_dedup_query("(SELECT company, batch_id, ingest_seq FROM loadable)", "company", "batch_id, ingest_seq")}
        WHERE company IS NOT NULL AND company NOT IN (SELECT company_name FROM companies {existing_filter})
    ), final_skills AS (
        SELECT *, NULL::BIGINT AS added_batch FROM skills {existing_filter}
        UNION ALL
        SELECT (SELECT coalesce(max(skill_id), 0) FROM skills {existing_filter})
               + row_number() OVER (ORDER BY min(batch_id), skill_name),
               skill_name, coalesce(any_value(skill_category), 'Other'), min(batch_id)
        FROM found LEFT JOIN skill_catalog USING (skill_name)
        WHERE skill_name NOT IN (SELECT skill_name FROM skills {existing_filter})
        GROUP BY skill_name
    ), final_postings AS (
        SELECT * EXCLUDE (loaded_at), NULL::BIGINT AS added_batch FROM postings {existing_filter}
        UNION ALL
        SELECT posting_id, title, company_id, location, location_clean, posted_date_parsed,
               {to_stored_salary("salary_min_lpa")}, {to_stored_salary("salary_max_lpa")}, source, description, batch_id
        FROM loadable LEFT JOIN final_companies ON company = company_name
        WHERE posting_id NOT IN (SELECT posting_id FROM postings {existing_filter})
        QUALIFY batch_id = min(batch_id) OVER (PARTITION BY posting_id)
    ), final_posting_skills AS (
        SELECT *, NULL::BIGINT AS added_batch FROM posting_skills {existing_filter}
        UNION ALL
        SELECT posting_id, skill_id, min(batch_id)
        FROM found JOIN final_skills USING (skill_name)
        ANTI JOIN (FROM posting_skills {existing_filter}) USING (posting_id, skill_id)
        GROUP BY ALL
    ), final_load_log AS (
        SELECT * FROM load_log {existing_filter}
        UNION ALL
        SELECT (SELECT coalesce(max(load_id), 0) FROM load_log {existing_filter}) + row_number() OVER (ORDER BY batch_id),
               NULL, {COUNTER_COLUMNS}, 'Automated ETL run'
        FROM ({batches_query}) LEFT JOIN kept USING (batch_id) GROUP BY batch_id
    )
    """


NAMED_POSTINGS = f"""(
    SELECT posting_id, title, company_id, company_name, location_raw, location_clean, posted_date, salary_min_lpa,
           salary_max_lpa, source, {join_with_pipes("names")} AS skills, p.added_batch AS inserted_batch
    FROM final_postings p
    LEFT JOIN final_companies USING (company_id)
    LEFT JOIN (
        SELECT posting_id, list(DISTINCT skill_name ORDER BY skill_name) AS names
        FROM final_posting_skills JOIN final_skills USING (skill_id) GROUP BY posting_id
    ) USING (posting_id)
)"""

_LOAD_CTES = build_load_ctes("raw_postings")

NAMED_POSTINGS_AFTER_LOAD = (
    f"{_LOAD_CTES} SELECT * EXCLUDE (company_id) FROM {NAMED_POSTINGS}"
)
COMPANIES_AFTER_LOAD = f"{_LOAD_CTES} SELECT * FROM final_companies"
SKILLS_AFTER_LOAD = f"{_LOAD_CTES} SELECT * FROM final_skills"
POSTINGS_AFTER_LOAD = f"{_LOAD_CTES} SELECT * FROM final_postings"
LINKS_AFTER_LOAD = f"{_LOAD_CTES} SELECT * FROM final_posting_skills"
LOG_AFTER_LOAD = f"{_LOAD_CTES} SELECT * EXCLUDE (run_timestamp) FROM final_load_log"
