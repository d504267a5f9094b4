"""Helpers for building small test tables and comparing Spark results with DuckDB queries on the same files."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.dictionaries import (
    ALIASES_BY_SKILL,
    SKILLS_BY_CATEGORY,
    SPELLINGS_BY_LOCATION,
)
from hireloom.schemas import TABLE_SCHEMAS
from hireloom.sources.tables import create_local_table
from hireloom.warehouse import Warehouse

SQL_TYPES = {"string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def get_sample_dir(name: str) -> str:
    """Return the directory of the named sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def write_tables(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, ())), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=50)
    return str(output_dir)


def build_dictionary_tables() -> dict[str, list[dict]]:
    """Convert the built-in lookup dictionaries to input table rows, keyed by table name."""
    lookups = {
        "skill_catalog": SKILLS_BY_CATEGORY,
        "skill_aliases": ALIASES_BY_SKILL,
        "location_spellings": SPELLINGS_BY_LOCATION,
    }
    return {
        name: [
            dict(zip(TABLE_SCHEMAS[name].names, (key, value), strict=True))
            for value in lookup
            for key in lookup[value]
        ]
        for name, lookup in lookups.items()
    }


def table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling omitted columns with null."""
    return create_local_table(
        spark,
        [[row.get(column) for column in TABLE_SCHEMAS[name].names] for row in rows],
        TABLE_SCHEMAS[name],
    )


def feed(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a ``raw_postings`` DataFrame in the given ingest order, with a default batch ID and title."""
    rows_with_defaults = [
        {"ingest_seq": seq, "batch_id": 1, "title": "Analyst", **row}
        for seq, row in enumerate(rows)
    ]
    return table(spark, "raw_postings", rows_with_defaults)


def build_job_warehouse(
    spark: SparkSession, *posting_specs: Mapping, load_log: Iterable[Mapping] = ()
) -> Warehouse:
    """Build a warehouse from job postings with optional ``skills``, ``pay`` and posting columns.

    Skill IDs are assigned in order of first appearance.
    """
    skill_names = list(
        dict.fromkeys(name for spec in posting_specs for name in spec.get("skills", ()))
    )
    postings, posting_skills = [], []
    for index, spec in enumerate(posting_specs):
        salary = Decimal(str(spec["pay"])) if "pay" in spec else None
        posting_id = f"P{index:04d}"
        postings.append(
            {
                "posting_id": posting_id,
                "title": "Analyst",
                "salary_min_lpa": salary,
                "salary_max_lpa": salary,
                **spec,
            }
        )
        posting_skills += [
            {"posting_id": posting_id, "skill_id": skill_names.index(name)}
            for name in spec.get("skills", ())
        ]
    skills = [
        {"skill_id": index, "skill_name": name}
        for index, name in enumerate(skill_names)
    ]
    rows = {
        "companies": [],
        "skills": skills,
        "postings": postings,
        "posting_skills": posting_skills,
        "load_log": load_log,
    }
    return Warehouse(**{name: table(spark, name, rows[name]) for name in rows})


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return conn


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the input tables and return its rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    return [tuple(row) for row in df.collect()]


def in_any_order(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Sort rows for order-independent comparison, rounding floats in the sort key to ignore floating-point noise."""
    rows = collect_tuples(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        rows,
        key=lambda row: [
            f"{v + 0.0:.6g}" if isinstance(v, float) else repr(v) for v in row
        ],
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match in order, within floating-point tolerance."""

    def values_match(left, right) -> bool:
        both_float = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12)
            if both_float
            else left == right
        )

    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    actual_schema = [
        (name, SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    expected_schema = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    normalize_order = list if ordered else in_any_order
    assert_same_rows(
        normalize_order(collect_tuples(df)), normalize_order(cursor.fetchall())
    )
