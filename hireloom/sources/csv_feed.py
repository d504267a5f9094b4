"""Read scraped CSV files as string columns, preserving record order.

Spark's CSV source applies one header to all files, rewrites quoted line breaks, cannot distinguish too few fields
from too many and cannot split files with multiline fields. Records and fields are therefore parsed with regular
expressions. Small files are parsed in the task that reads them; large or compressed files are chunked first.

Files are ordered by ``file_id``: the number in the path (``17.csv`` or ``file_id=17/...``) if every file has a unique
one, otherwise the file's position when sorted by path.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hireloom.functions.text import string_array_literal
from hireloom.operators.ordering import Materializer, with_position
from hireloom.schemas import FEED_COLUMNS
from hireloom.sources import csv_records
from hireloom.sources.files import HadoopFileSystem
from hireloom.sources.many_files import read_many_files
from hireloom.sources.scratch import Scratch, materialize, new_output_path
from hireloom.sources.store import TableStore
from hireloom.sources.tables import read_table

# Field values parsed as null. These match the pandas defaults.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Maximum file size that a single task parses in memory.
MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

_FILE_ID_PATTERN = r"/(?:file_id=(?=[^/]*/[^/]*$)|(?=[^/]*$))(-?\d+)(?:[./]|$)"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class CsvFeed:
    """A parsed folder: its ``files`` (including empty ones), valid ``records`` and quarantined ``overlong`` records."""

    files: DataFrame
    records: DataFrame
    overlong: DataFrame

    def as_raw(self) -> DataFrame:
        """Return the records as a raw feed for cleaning, with an ``ingest_seq`` that orders them across files."""
        return self.records.select(
            F.struct("file_id", "record_no").alias("ingest_seq"), *FEED_COLUMNS
        )


def read_feed_csv(
    spark: SparkSession,
    folder: str,
    keep: Materializer = materialize,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> CsvFeed:
    """Read all files under ``folder``, resolving the feed columns from each file's own header.

    Values remain untrimmed strings and missing fields are null. Records with more fields than the header are
    quarantined as malformed. ``record_no`` numbers each file's valid records from 1.
    """
    scanned = read_many_files(
        spark,
        lambda session: scan_files(lambda: session.read, folder, whole_file_bytes),
    )
    return parse_files(
        scanned.where("NOT is_large"),
        with_line_numbers(scanned.where("is_large")),
        keep,
    )


def scan_files(
    reader_factory: Callable[[], DataFrameReader | DataStreamReader],
    folder: str,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Scan files into ``text`` in batch or streaming mode: one row per file, or per line if the file ``is_large``."""
    path = F.col("_metadata.file_path")
    size = F.col("_metadata.file_size")
    is_large = (size > whole_file_bytes) | path.endswith(".gz") | path.endswith(".bz2")

    def scan(source_format: str, schema: str, text_col: str, large: bool) -> DataFrame:
        df = (
            reader_factory()
            .format(source_format)
            .schema(schema)
            .load(str(folder), recursiveFileLookup=True, lineSep="\n")
        )
        filtered = df.where(is_large == large)
        return filtered.select(
            path,
            "_metadata.file_block_start",
            F.col(text_col).cast("string"),
            F.lit(large),
        )

    small_df = scan("binaryFile", _BINARY_FILE_SCHEMA, "content", False)
    large_df = scan("text", "value string", "value", True)
    return small_df.union(large_df).toDF("path", "split", "text", "is_large")


def with_line_numbers(scanned: DataFrame) -> DataFrame:
    """Add ``line_no``, which increases within each split. The input must come directly from the scan."""
    return scanned.withColumn("line_no", F.monotonically_increasing_id())


def parse_files(
    whole_files: DataFrame,
    lines: DataFrame,
    keep: Materializer,
    used_ids: DataFrame | None = None,
) -> CsvFeed:
    """Parse ``whole_files`` and the numbered ``lines`` of large files, assigning file ids not in ``used_ids``."""
    with Scratch(whole_files.sparkSession) as scratch:
        blocks = (
            None
            if lines.isEmpty()
            else scratch.keep(csv_records.group_lines_into_blocks(lines))
        )
        paths = whole_files.select("path")
        if blocks is not None:
            paths = paths.union(keep(blocks.select("path").distinct()))
        with_file_id = _build_file_id_transform(paths, used_ids, keep)
        parsed = keep(
            _parse_csv_texts(
                with_file_id(whole_files).withColumn(
                    "text", F.concat("text", F.lit("\n"))
                ),
                "file_id",
            )
        )
        if blocks is not None:
            parsed = parsed.unionByName(
                _parse_chunks(
                    with_file_id(csv_records.pieces(blocks, scratch.keep)), keep
                )
            )
    return CsvFeed(
        files=with_file_id(paths).select("file_id", "path"),
        records=parsed.where(F.col("record").isNull()).drop("record"),
        overlong=parsed.select(
            "file_id", "record", F.lit("too_many_fields").alias("reason")
        ).dropna(),
    )


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Write each (``file_id``, ``content``) row to a separate UTF-8 file under ``folder``, from the executors."""
    target = HadoopFileSystem(archive.sparkSession, folder).qualified(folder)
    if not target.startswith("file:"):
        archive.write.mode("append").partitionBy("file_id").text(target, lineSep="\r\n")
        return
    # On a local or mounted disk, plain files are much cheaper to write and list than partition directories.
    local_dir = target.removeprefix("file:")
    os.makedirs(local_dir, exist_ok=True)

    def write_file(row) -> None:
        temp_path = os.path.join(local_dir, f".draft-{uuid4().hex}")
        with open(temp_path, "wb") as out:
            out.write(row.content or b"")
        os.replace(temp_path, os.path.join(local_dir, f"{row.file_id}.csv"))

    archive.select("file_id", F.col("content").cast("binary")).foreach(write_file)


@contextmanager
def unpacked_feed(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Yield a temporary folder containing the CSV files archived in the ``feed_files`` table."""
    with Scratch(spark) as scratch:
        folder = scratch.new_path()
        unpack_files(read_table(spark, data_dir, "feed_files"), folder)
        yield folder


def _build_file_id_transform(
    paths: DataFrame, used_ids: DataFrame | None, keep: Materializer
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that adds ``file_id``: from ``path`` if all ids are unique and unused, else sequentially."""
    id_from_path = F.regexp_extract("path", _FILE_ID_PATTERN, 1).try_cast("long")
    ids = paths.select(id_from_path.alias("id"), F.lit(0).cast("long").alias("used"))
    if used_ids is not None:
        ids = ids.union(used_ids.toDF("id").dropna().distinct().select("id", "id"))
    all_unique, max_used_id = ids.agg(
        F.count("*") == F.count_distinct("id"), F.max("used")
    ).first()
    if all_unique:
        return lambda df: df.withColumn("file_id", id_from_path)
    numbered_paths = with_position(paths.orderBy("path"), "file_id", keep)
    file_ids = keep(
        numbered_paths.withColumn("file_id", F.col("file_id") + max_used_id)
    )
    return lambda df: df.join(file_ids, "path")


def _parse_csv_texts(texts: DataFrame, *keys: str) -> DataFrame:
    """Parse each ``text`` into records numbered from 1. Overlong records retain their raw text in ``record``."""
    records = F.array_remove(csv_records.records(F.col("text")), "")
    data_records = F.filter("records", lambda _, index: index > 0)
    tokenized = F.transform(
        data_records,
        lambda text: F.struct(
            text.alias("record"), csv_records.fields(text).alias("fields")
        ),
    )
    column_indices = F.transform(
        string_array_literal(FEED_COLUMNS),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    layouts = (
        texts.select(*keys, records.alias("records"))
        .select(
            *keys,
            csv_records.fields(F.get("records", 0)).alias("header"),
            tokenized.alias("cut"),
        )
        .select(
            *keys,
            F.size("header").alias("width"),
            column_indices.alias("places"),
            "cut",
        )
    )

    def fits_header(row: Column) -> Column:
        return F.size(row["fields"]) <= F.col("width")

    def parse_field(field: Column) -> Column:
        return F.when(
            ~F.array_contains(string_array_literal(NULL_MARKERS), field),
            F.replace(field, F.lit('""'), F.lit('"')),
        )

    # Move overlong records to the end so that array positions number the valid records without gaps.
    ordered = F.concat(
        F.filter("cut", fits_header), F.filter("cut", lambda row: ~fits_header(row))
    )
    exploded = layouts.select(
        *keys, "width", "places", F.posexplode(ordered).alias("index", "row")
    ).select(
        *keys,
        (F.col("index") + 1).cast("long").alias("record_no"),
        F.transform(
            F.transform("places", lambda index: F.get("row.fields", index)), parse_field
        ).alias("values"),
        F.when(~fits_header(F.col("row")), F.col("row.record")).alias("record"),
    )
    columns = (f"values[{index}] AS {name}" for index, name in enumerate(FEED_COLUMNS))
    return exploded.selectExpr(*keys, "record_no", *columns, "record")


def _parse_chunks(chunks: DataFrame, keep: Materializer) -> DataFrame:
    """Parse the chunks of large files and number the records consecutively within each file."""
    chunk_keys = ["file_id", "block"]
    parsed = keep(_parse_csv_texts(chunks, *chunk_keys))
    record_counts = parsed.groupBy(*chunk_keys).agg(
        F.count_if(F.col("record").isNull()).alias("size")
    )
    offset = F.sum("size").over(Window.partitionBy("file_id").orderBy("block")) - F.col(
        "size"
    )
    with_offsets = parsed.join(
        keep(record_counts.select(*chunk_keys, offset.alias("before"))), chunk_keys
    )
    return with_offsets.withColumn(
        "record_no", F.col("record_no") + F.col("before")
    ).drop("block", "before")


def run_read_feed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records of the archived CSV files and write overlong ones to a quarantine table."""
    with unpacked_feed(spark, data_dir) as folder:
        feed = read_feed_csv(spark, folder)
    TableStore(spark, new_output_path(spark, "quarantine")).publish(
        {"quarantined_records": feed.overlong}
    )
    return feed.records
