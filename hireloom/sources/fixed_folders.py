"""Publish results to stable paths, for dashboards and other tools that read a folder directly.

    <location>/<table>/part-*
    <location>/_replaced/<time>-<run>/<table>/part-*

All tables are first written to a staging folder, so a failed write leaves the previous results intact. Each folder is
then swapped in by renaming; readers may briefly find it missing, or incomplete on object stores, where a rename is a
copy. Previous results are archived under ``_replaced`` and never deleted.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hireloom.concurrency import run_concurrently
from hireloom.sources.files import HadoopFileSystem
from hireloom.sources.store import PARQUET, FileFormat

REPLACED_FOLDER = "_replaced"

# Empty marker file that identifies a published folder. Folders without it are never replaced.
_PUBLISHED_MARKER = "_PUBLISHED"


@dataclass(frozen=True)
class FixedFolders:
    """The ``tables`` published at a location, with their schemas."""

    spark: SparkSession
    location: str
    file_format: FileFormat
    tables: Mapping[str, StructType]

    def folders(self, table: str) -> list[str]:
        """Return the table's data folder as a single-element list."""
        return [f"{self.location}/{table}"]

    def read(self, table: str) -> DataFrame:
        """Read all files currently under the table's path, using the table's schema."""
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options
        )
        return reader.schema(self.tables[table]).load(
            self.folders(table), recursiveFileLookup=True
        )


def publish_folders(
    spark: SparkSession,
    location: str,
    tables: Mapping[str, DataFrame],
    file_format: FileFormat = PARQUET,
) -> FixedFolders:
    """Replace everything published at ``location`` with ``tables``. Write errors are annotated with the table name."""
    location = str(location).rstrip("/")
    fs = HadoopFileSystem(spark, location)
    fs.make_folder(location)
    existing = set(fs.names_in(location))
    published = {
        name for name in existing if fs.exists(f"{location}/{name}/{_PUBLISHED_MARKER}")
    }
    if conflicts := sorted((existing - published) & tables.keys()):
        raise FileExistsError(
            f"{location} holds {', '.join(conflicts)}, which no earlier run published"
        )

    def stage_table(name: str) -> None:
        try:
            tables[name].write.format(file_format.name).options(
                **file_format.write_options
            ).save(f"{staging.path}/{name}")
        except Exception as error:
            error.add_note(f"while writing {name}")
            raise
        fs.publish_text(f"{staging.path}/{name}/{_PUBLISHED_MARKER}", "")

    staging = fs.make_private_folder(f"{location}/_incoming")
    archive = f"{location}/{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    try:
        run_concurrently(spark, [partial(stage_table, name) for name in tables])
        for name in sorted(published | tables.keys()):
            if name in published:
                fs.move(f"{location}/{name}", f"{archive}/{name}")
            if name in tables:
                fs.move(f"{staging.path}/{name}", f"{location}/{name}")
    finally:
        staging.remove()
    return FixedFolders(
        spark, location, file_format, {name: df.schema for name, df in tables.items()}
    )
