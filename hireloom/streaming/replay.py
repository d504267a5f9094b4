"""File stream sources, and helpers that replay stored tables through a streaming job for backfills or test runs."""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from hireloom.operators.ordering import compute_range_boundaries
from hireloom.schemas import TABLE_SCHEMAS
from hireloom.sources.files import HadoopFileSystem
from hireloom.sources.many_files import read_many_files
from hireloom.sources.scratch import Scratch, new_output_path
from hireloom.sources.store import Snapshot, TableStore
from hireloom.sources.tables import read_table, ensure_min_partitions

NUM_CHUNKS = 3


def build_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes new files oldest first, up to ``max_files`` per trigger.

    ``maxFileAge`` is raised because by default Spark skips a file that is moved in with a modification time a week
    older than the newest file's.
    """
    rate_limit_options = {"maxFilesPerTrigger": max_files} if max_files else {}
    return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


def read_stream(
    spark: SparkSession, folder: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the declared schema of ``table``."""
    return read_many_files(
        spark,
        lambda session: build_file_stream_reader(session, max_files)
        .schema(TABLE_SCHEMAS[table])
        .parquet(str(folder)),
    )


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").parquet(folder)


@dataclass(frozen=True)
class Inbox:
    """A stream's input ``folder`` and the pending chunks (``pieces``) that ``deliver`` writes to it."""

    folder: str
    pieces: list[DataFrame]
    deliver: Callable[[DataFrame, str], None]


def create_inbox(
    rows: DataFrame,
    folder: str,
    write_chunk: Callable[[DataFrame, str], None] = _append_parquet,
    pieces: int = NUM_CHUNKS,
) -> Inbox:
    """Create an inbox at ``folder``, splitting ``rows`` into chunks by ascending ranges of the first column."""
    key = F.col(rows.columns[0])
    upper_bound_filters = [
        F.lit(False),
        *(
            key <= boundary
            for boundary in compute_range_boundaries(rows, rows.columns[0], pieces)
        ),
        F.lit(True),
    ]
    HadoopFileSystem(rows.sparkSession, folder).make_folder(folder)
    return Inbox(
        folder,
        [
            ensure_min_partitions(rows.filter(current & ~previous))
            for previous, current in pairwise(upper_bound_filters)
        ],
        write_chunk,
    )


def replay(start_query: Callable[[], StreamingQuery], *inboxes: Inbox) -> None:
    """Write the next chunk to each inbox and run the query until it catches up, repeating until no chunks remain.

    The query stops between chunks, so each run after the first restarts from its checkpoint.
    """
    for chunks in zip_longest(*(inbox.pieces for inbox in inboxes)):
        for inbox, chunk in zip(inboxes, chunks, strict=True):
            if chunk is not None:
                inbox.deliver(chunk, inbox.folder)
        start_query().awaitTermination()


def replay_feed(
    spark: SparkSession, data_dir: str, job: Callable[..., StreamingQuery], *job_args
) -> Snapshot:
    """Replay ``raw_postings`` through ``job(feed, location, *job_args)`` into a new store and return its snapshot."""
    location = new_output_path(spark, job.__name__)
    with Scratch(spark) as scratch:
        inbox = create_inbox(
            read_table(spark, data_dir, "raw_postings"), scratch.new_path()
        )
        feed = read_stream(spark, inbox.folder, "raw_postings")
        replay(lambda: job(feed, location, *job_args), inbox)
    return TableStore(spark, location).snapshot()
