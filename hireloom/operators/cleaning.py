"""Parse a feed's free-text fields into typed columns. Rows are never dropped for invalid values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.dictionaries import Dictionaries
from hireloom.functions.dates import DATE_FORMATS, parse_date
from hireloom.functions.salaries import build_salary_band, extract_salary_numbers
from hireloom.functions.text import normalize_whitespace, strip, title_case
from hireloom.operators.dedup import dedup_keep_first
from hireloom.operators.tagging import tag_skills
from hireloom.sources.tables import broadcast_if_small, read_table

UNKNOWN_LOCATION = "Unknown"


def clean_dates(
    rows: DataFrame,
    column: str = "posted_date",
    forms: Mapping[str, str] = DATE_FORMATS,
) -> DataFrame:
    """Add ``posted_date_parsed``, ignoring case and extra whitespace. Unparseable dates become null."""
    normalized = rows.withColumn("_date_text", normalize_whitespace(column))
    return normalized.withColumn(
        "posted_date_parsed", parse_date(F.col("_date_text"), forms)
    ).drop("_date_text")


def clean_salaries(rows: DataFrame, column: str = "salary_range") -> DataFrame:
    """Add ``salary_min_lpa`` and ``salary_max_lpa`` without rounding or capping them."""
    with_numbers = rows.withColumn("_figures", extract_salary_numbers(F.col(column)))
    return with_numbers.withColumns(build_salary_band(F.col("_figures"))).drop(
        "_figures"
    )


def normalize_location(column: str = "location") -> Column:
    """Trim and lowercase a location to match the lookup table's keys."""
    return F.lower(strip(column))


def look_up_locations(
    rows: DataFrame, spellings: DataFrame, column: str = "location"
) -> DataFrame:
    """Add ``known_location``: the canonical name, or null if the spelling is not in the lookup table."""
    lookup = spellings.select(
        F.col("spelling").alias("_spelling"),
        F.col("location_clean").alias("known_location"),
    )
    join_condition = normalize_location(column) == F.col("_spelling")
    return rows.join(broadcast_if_small(lookup), join_condition, "left").drop(
        "_spelling"
    )


def clean_locations(
    rows: DataFrame, spellings: DataFrame, column: str = "location"
) -> DataFrame:
    """Add ``location_clean``: the canonical name, else the trimmed text in title case; ``Unknown`` if null or empty."""
    name = F.coalesce("known_location", title_case(strip(column)))
    cleaned = F.when(F.col(column) != "", name).otherwise(UNKNOWN_LOCATION)
    return (
        look_up_locations(rows, spellings, column)
        .withColumn("location_clean", cleaned)
        .drop("known_location")
    )


def parse_fields(rows: DataFrame, spellings: DataFrame) -> DataFrame:
    """Add the parsed date, salary band and standardized location."""
    return (
        rows.transform(clean_dates)
        .transform(clean_salaries)
        .transform(clean_locations, spellings)
    )


def clean_fields(rows: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add the parsed fields and ``skills_found``."""
    return tag_skills(parse_fields(rows, dictionaries.location_spellings), dictionaries)


def clean_postings(
    raw: DataFrame,
    dictionaries: Dictionaries,
    keys: Sequence[str] = ("posting_id",),
    order_by: Sequence[str] = ("ingest_seq",),
) -> DataFrame:
    """Return the earliest record for each posting, cleaned, with its number of ``copies``.

    Deduplication runs first to avoid parsing the text of duplicates.
    """
    return clean_fields(dedup_keep_first(raw, keys, order_by), dictionaries)


def run_clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed posting date of each raw record."""
    return clean_dates(read_table(spark, data_dir, "raw_postings")).select(
        "ingest_seq", "posted_date_parsed"
    )


def run_clean_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the salary band of each raw record."""
    raw = read_table(spark, data_dir, "raw_postings")
    return clean_salaries(raw).select("ingest_seq", "salary_min_lpa", "salary_max_lpa")


def run_clean_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized location of each raw record."""
    raw, spellings = (
        read_table(spark, data_dir, name)
        for name in ("raw_postings", "location_spellings")
    )
    return clean_locations(raw, spellings).select("ingest_seq", "location_clean")
