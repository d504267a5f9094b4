"""Lookup tables that configure cleaning, with built-in defaults for analyst jobs in India."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hireloom.schemas import TABLE_SCHEMAS
from hireloom.sources.tables import create_local_table, read_table

# Canonical skill names, by category.
SKILLS_BY_CATEGORY = {
    "Analytical": ("A/B Testing", "Machine Learning", "Statistics"),
    "BI Tool": ("Looker", "Power BI", "Tableau"),
    "Cloud": ("AWS", "Azure", "GCP"),
    "Data Engineering": ("Airflow", "Data Warehousing", "ETL", "Snowflake", "dbt"),
    "Database": ("MySQL", "PostgreSQL", "SQL"),
    "Engineering": ("Git",),
    "Office Tool": ("Advanced Excel", "Excel", "Google Sheets", "PowerPoint", "VBA"),
    "Programming": ("NumPy", "Pandas", "Python", "R"),
    "Soft Skill": ("Communication Skills", "Stakeholder Management"),
}

# Lowercase aliases for canonical skill names.
ALIASES_BY_SKILL = {
    "Communication Skills": ("communication",),
    "Excel": ("ms excel", "excel/vba"),
    "Machine Learning": ("ml",),
    "PostgreSQL": ("postgres",),
    "Power BI": ("pbi", "power-bi"),
    "Stakeholder Management": ("stakeholder mgmt",),
}

# Known lowercase spellings of each canonical location.
SPELLINGS_BY_LOCATION = {
    "Bangalore": ("bangalore", "bengaluru", "bengaluru, karnataka"),
    "Chennai": ("chennai",),
    "Delhi": ("delhi", "new delhi", "delhi ncr"),
    "Gurugram": ("gurugram", "gurgaon"),
    "Hyderabad": ("hyderabad", "hyderabad, tg"),
    "Mumbai": ("mumbai", "mumbai, mh"),
    "Noida": ("noida",),
    "Pune": ("pune",),
    "Remote": ("remote", "remote - india"),
}

# Default job seeker skills for skill gap reports.
STARTER_SKILLS = (
    "Excel",
    "Power BI",
    "SQL",
    "Python",
    "Communication Skills",
    "Stakeholder Management",
    "PowerPoint",
)

CATALOG_SKILLS = tuple(
    sorted(name for names in SKILLS_BY_CATEGORY.values() for name in names)
)


@dataclass(frozen=True)
class Dictionaries:
    """Lookup tables. The first column of each is a case-insensitive unique key; spellings are lowercase."""

    skill_catalog: DataFrame
    skill_aliases: DataFrame
    location_spellings: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the dictionaries from Parquet tables in ``data_dir``."""
        table_names = ("skill_catalog", "skill_aliases", "location_spellings")
        return cls(**{name: read_table(spark, data_dir, name) for name in table_names})

    @classmethod
    def built_in(cls, spark: SparkSession) -> Self:
        """Return the dictionaries that ship with the library."""

        def build_lookup_table(
            name: str, groups: dict[str, tuple[str, ...]]
        ) -> DataFrame:
            return create_local_table(
                spark,
                [(key, value) for value, keys in groups.items() for key in keys],
                TABLE_SCHEMAS[name],
            )

        return cls(
            build_lookup_table("skill_catalog", SKILLS_BY_CATEGORY),
            build_lookup_table("skill_aliases", ALIASES_BY_SKILL),
            build_lookup_table("location_spellings", SPELLINGS_BY_LOCATION),
        )
