"""DuckDB SQL for field cleaning."""

from hireloom.functions.expressions_sql import (
    parse_date,
    extract_salary_numbers,
    strip,
    title_case,
)


def build_parse_query(source: str) -> str:
    """Build a subquery that adds the parsed date, salary band and standardized location."""
    return f"""(
        SELECT r.*, {parse_date("posted_date")} AS posted_date_parsed,
               list_min({extract_salary_numbers("salary_range")}) AS salary_min_lpa,
               list_max({extract_salary_numbers("salary_range")}) AS salary_max_lpa,
               known.location_clean AS known_location,
               CASE WHEN coalesce(location, '') = '' THEN 'Unknown'
                    ELSE coalesce(known.location_clean, {title_case(strip("location"))}) END AS location_clean
        FROM {source} r LEFT JOIN location_spellings known ON spelling = lower({strip("location")})
    )"""


PARSED_DATES = (
    f"SELECT ingest_seq, posted_date_parsed FROM {build_parse_query('raw_postings')}"
)
SALARY_BANDS = f"SELECT ingest_seq, salary_min_lpa, salary_max_lpa FROM {build_parse_query('raw_postings')}"
STANDARD_LOCATIONS = (
    f"SELECT ingest_seq, location_clean FROM {build_parse_query('raw_postings')}"
)
