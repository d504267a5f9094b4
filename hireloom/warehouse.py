"""The five normalized warehouse tables, written by loads and read by reports."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from hireloom.schemas import FEED_COLUMN_TYPES, LONG, TEXT, WAREHOUSE_SCHEMAS, schema
from hireloom.sources.scratch import new_output_path
from hireloom.sources.store import Change, Snapshot, TableStore
from hireloom.sources.tables import read_table, table_path

# Audit column that records which batch inserted each row. It is null for rows not inserted by a load.
ADDED_BATCH_FIELD = StructField("added_batch", LONG)

# Rejected input is quarantined alongside the warehouse tables, with the rejection reason.
QUARANTINE_SCHEMAS = {
    "quarantined_rows": schema(
        batch_id=LONG, file_id=LONG, ingest_seq=LONG, **FEED_COLUMN_TYPES, reason=TEXT
    ),
    "quarantined_records": schema(file_id=LONG, record=TEXT, reason=TEXT),
}


@dataclass(frozen=True)
class Warehouse:
    """A consistent view of the warehouse. Each ``posting_skills`` row, called a link, maps a posting to a skill."""

    companies: DataFrame
    skills: DataFrame
    postings: DataFrame
    posting_skills: DataFrame
    load_log: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the warehouse from five plain Parquet tables in ``data_dir``."""
        return cls(
            **{name: read_table(spark, data_dir, name) for name in WAREHOUSE_SCHEMAS}
        )

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        """Read the warehouse from a store snapshot."""
        return cls(
            **{
                name: snapshot.read(name).drop(ADDED_BATCH_FIELD.name)
                for name in WAREHOUSE_SCHEMAS
            }
        )

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.postings.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the five tables, keyed by name."""
        return {name: getattr(self, name) for name in WAREHOUSE_SCHEMAS}


def ensure_warehouse_tables(change: Change) -> None:
    """Create an empty table for each warehouse or quarantine table that does not exist yet."""
    for name, table_schema in WAREHOUSE_SCHEMAS.items():
        change.declare(name, StructType([*table_schema, ADDED_BATCH_FIELD]))
    for name, table_schema in QUARANTINE_SCHEMAS.items():
        change.declare(name, table_schema)


def init_warehouse(store: TableStore) -> Snapshot:
    """Drop the warehouse tables and recreate them empty."""
    change = store.begin(fresh=True)
    ensure_warehouse_tables(change)
    return change.commit()


def register_external_warehouse(store: TableStore, data_dir: str) -> Snapshot:
    """Replace the contents of ``store`` with five external Parquet tables. Their files are never copied or modified."""
    change = store.begin(fresh=True)
    ensure_warehouse_tables(change)
    for name in WAREHOUSE_SCHEMAS:
        change.attach(name, table_path(data_dir, name))
    return change.commit()


def shallow_clone_warehouse(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a writable store in the shared folder as a shallow clone of the warehouse in ``data_dir``."""
    store = TableStore(spark, new_output_path(spark, "warehouse"))
    register_external_warehouse(store, data_dir)
    return store
