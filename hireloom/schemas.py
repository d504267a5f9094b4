"""Schema definitions for the feed, warehouse, lookup tables and user input.

Salaries are in LPA: lakhs (100,000 rupees) per annum. Timestamps have no time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
TIMESTAMP = TimestampNTZType()
SALARY = DecimalType(5, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Raw columns that a job board provides for each posting, all as strings.
FEED_COLUMNS = (
    "posting_id",
    "title",
    "company",
    "location",
    "description",
    "posted_date",
    "salary_range",
    "source",
)
FEED_COLUMN_TYPES = dict.fromkeys(FEED_COLUMNS, TEXT)

# Data quality counters logged for each batch.
COUNTER_COLUMNS = (
    "rows_in_raw",
    "rows_after_dedup",
    "duplicates_removed",
    "rows_missing_salary",
    "rows_missing_description",
)

WAREHOUSE_SCHEMAS = {
    "companies": schema(company_id=LONG, company_name=TEXT),
    "skills": schema(skill_id=LONG, skill_name=TEXT, skill_category=TEXT),
    "postings": schema(
        posting_id=TEXT,
        title=TEXT,
        company_id=LONG,
        location_raw=TEXT,
        location_clean=TEXT,
        posted_date=DateType(),
        salary_min_lpa=SALARY,
        salary_max_lpa=SALARY,
        source=TEXT,
        description=TEXT,
        loaded_at=TIMESTAMP,
    ),
    "posting_skills": schema(posting_id=TEXT, skill_id=LONG),
    "load_log": schema(
        load_id=LONG,
        run_timestamp=TIMESTAMP,
        **dict.fromkeys(COUNTER_COLUMNS, LONG),
        notes=TEXT
    ),
}

TABLE_SCHEMAS = {
    **WAREHOUSE_SCHEMAS,
    "raw_postings": schema(
        ingest_seq=LONG, batch_id=LONG, scraped_at=TIMESTAMP, **FEED_COLUMN_TYPES
    ),
    "feed_files": schema(file_id=LONG, content=TEXT),
    "skill_catalog": schema(skill_name=TEXT, skill_category=TEXT),
    "skill_aliases": schema(spelling=TEXT, skill_name=TEXT),
    "location_spellings": schema(spelling=TEXT, location_clean=TEXT),
    "seeker_profiles": schema(profile_id=LONG, city=TEXT, held_skills=ArrayType(TEXT)),
    "removal_requests": schema(
        request_id=LONG, posting_id=TEXT, skill_id=LONG, requested_at=TIMESTAMP
    ),
}
