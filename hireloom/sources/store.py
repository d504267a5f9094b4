"""A versioned table store with atomic multi-table commits.

Spark commits one folder at a time, but a load writes five tables. Each write therefore goes to a new folder, and a job
commits by publishing a small manifest that lists each table's folders. Readers use the latest manifest, so they never
see a failed job's output. Nothing is overwritten, which gives running reports snapshot isolation.

    <location>/_commits/0000000002.json
    <location>/0000000002-<run>/<table>/part-*
"""

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.concurrency import run_concurrently
from hireloom.sources.files import HadoopFileSystem
from hireloom.sources.tables import create_local_table


class ConcurrentChangeError(RuntimeError):
    """Raised when another job commits first. None of this job's writes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# Postings are mostly free text, which Zstandard compresses much better than Spark's default codec.
ZSTD_PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})


class TableStore:
    """Versioned tables under ``location``. ``on_write`` is called with the table name after each write."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: FileFormat = ZSTD_PARQUET,
        on_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.file_format = file_format
        self.on_write = on_write
        self.files = HadoopFileSystem(spark, self.location)

    def manifest_path(self, version: int) -> str:
        """Return the manifest path for a version, whether or not it exists yet."""
        return f"{self.location}/_commits/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version, or 0 if none. Versions are contiguous, so exponential search avoids a listing."""

        def is_uncommitted(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def snapshot(self, version: int | None = None) -> "Snapshot":
        """Return the snapshot at ``version``, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return Snapshot(self, 0, {}, {})
        return Snapshot(
            self,
            version,
            **json.loads(self.files.read_text(self.manifest_path(version))),
        )

    def begin(self, fresh: bool = False) -> "Change":
        """Begin a transaction from the latest version, or with no tables if ``fresh`` is set."""
        base = self.snapshot()
        return Change(
            self, base.version + 1, {} if fresh else base.tables, base.progress
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> "Snapshot":
        """Replace the store's contents with ``tables``, writing them concurrently."""
        change = self.begin(fresh=True)
        run_concurrently(
            self.spark,
            [partial(change.append, name, df) for name, df in tables.items()],
        )
        return change.commit()


@dataclass
class Snapshot:
    """One version of a store. ``progress`` holds the last processed position of each incremental job."""

    store: TableStore
    version: int
    tables: dict[str, dict]
    progress: dict[str, int | str]

    def folders(self, table: str) -> list[str]:
        """Return the paths that contain the table's data files."""
        entry = self.tables[table]
        return entry["attached"] + [
            f"{self.store.location}/{folder}" for folder in entry["written"]
        ]

    def read(self, table: str) -> DataFrame:
        """Read the table using its declared schema."""
        if table not in self.tables:
            raise LookupError(f"{self.store.location} has no table {table!r}")
        return self._scan(table, self.folders(table))

    def read_part(self, table: str, folders: list[str]) -> DataFrame:
        """Read a subset of the table's folders."""
        return self._scan(table, folders)

    def added(self, table: str) -> DataFrame:
        """Read only the rows that this version wrote to the table."""
        version_prefix = f"{self.store.location}/{self.version:010d}-"
        return self._scan(
            table,
            [
                folder
                for folder in self.folders(table)
                if folder.startswith(version_prefix)
            ],
        )

    def superseded_folders(self) -> list[str]:
        """List folders from earlier versions that this one no longer references, for a retention job to expire."""

        def get_written_folders(snapshot: Snapshot) -> set[str]:
            return {
                folder
                for entry in snapshot.tables.values()
                for folder in entry["written"]
            }

        previous_folders = {
            folder
            for version in range(1, self.version)
            for folder in get_written_folders(self.store.snapshot(version))
        }
        return [
            f"{self.store.location}/{folder}"
            for folder in sorted(previous_folders - get_written_folders(self))
        ]

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        spark = self.store.spark
        file_format = self.store.file_format
        schema = StructType.fromJson(self.tables[table]["schema"])
        if not folders:
            return create_local_table(spark, [], schema)
        return (
            spark.read.format(file_format.name)
            .options(**file_format.read_options)
            .schema(schema)
            .load(folders)
        )


@dataclass
class Change(Snapshot):
    """An open transaction. It reads its own writes (one per table), which are hidden from others until ``commit``."""

    run: str = field(default_factory=lambda: uuid4().hex[:12])

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        self.tables.setdefault(
            table,
            {"schema": schema.toNullable().jsonValue(), "attached": [], "written": []},
        )

    def attach(self, table: str, path: str) -> None:
        """Register external files as part of a declared table."""
        self.tables[table]["attached"].append(
            HadoopFileSystem(self.store.spark, path).qualified(path)
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df``, matching columns by name. The table is created if it does not exist."""
        self.declare(table, df.schema)
        entry = self.tables[table]
        file_format = self.store.file_format
        folder = f"{self.version:010d}-{self.run}/{table}"
        schema = StructType.fromJson(entry["schema"])
        writer = (
            df.select(*schema.names)
            .to(schema)
            .write.format(file_format.name)
            .options(**file_format.write_options)
        )
        writer.save(f"{self.store.location}/{folder}")
        entry["written"].append(folder)
        if self.store.on_write:
            self.store.on_write(table)

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self.tables.pop(table, None)
        self.append(table, df)

    def rewrite_newest(
        self, table: str, num_folders: int, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the table's latest ``num_folders`` folders into one, applying ``transform`` to their rows."""
        df = self._scan(table, self.folders(table)[-num_folders:])
        del self.tables[table]["written"][-num_folders:]
        self.append(table, transform(df))

    def commit(self) -> Snapshot:
        """Atomically make all writes visible to readers."""
        manifest = json.dumps(
            {"tables": self.tables, "progress": self.progress}, sort_keys=True
        )
        if not self.store.files.publish_text(
            self.store.manifest_path(self.version), manifest
        ):
            raise ConcurrentChangeError(
                f"version {self.version} of {self.store.location} was committed by another job"
            )
        return self.store.snapshot(self.version)
