"""DuckDB SQL for feed validation."""

from hireloom.functions.expressions_sql import is_blank
from hireloom.operators.cleaning_sql import build_parse_query

_RULES = (
    ("missing_id", True, "posting_id IS NULL"),
    ("missing_title", True, "title IS NULL"),
    ("salary_overflow", True, "salary_max_lpa >= 999.995"),
    (
        "unparsed_date",
        False,
        f"NOT {is_blank('posted_date')} AND posted_date_parsed IS NULL",
    ),
    (
        "unparsed_salary",
        False,
        f"NOT {is_blank('salary_range')} AND salary_max_lpa IS NULL",
    ),
    (
        "unmapped_location",
        False,
        f"NOT {is_blank('location')} AND known_location IS NULL",
    ),
)

FAILURES_PER_RULE = f"WITH checked AS {build_parse_query('raw_postings')}" + " UNION ALL ".join(
    f"""
    SELECT batch_id, '{rule}' AS rule, {is_constraint} AS breaks_constraint, count(*) AS rows_checked,
           count(*) FILTER ({failure_condition}) AS rows_failed, min(ingest_seq) FILTER ({failure_condition}) AS first_ingest_seq
    FROM checked GROUP BY batch_id
    """ for rule, is_constraint, failure_condition in _RULES
)
