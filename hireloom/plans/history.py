"""Track the change history of postings (SCD Type 2), which a first-write-wins load discards.

A posting's observations are ordered by batch and ``ingest_seq``. A version starts at the first observation and
whenever a tracked column changes. ``to_seq`` is the start of the next version, or null for the current version.
"""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.operators.ordering import compute_range_boundaries
from hireloom.operators.skew import MIN_HOT_KEY_ROWS, build_hot_key_filter
from hireloom.schemas import LONG, TEXT, schema
from hireloom.sources.scratch import Scratch, new_output_path
from hireloom.sources.store import TableStore
from hireloom.sources.tables import read_table, get_shuffle_partitions

TRACKED_COLUMNS = ("title", "salary_range", "description")

HISTORY_SCHEMA = schema(
    posting_id=TEXT,
    version=LONG,
    **dict.fromkeys(TRACKED_COLUMNS, TEXT),
    from_seq=LONG,
    to_seq=LONG,
    sightings=LONG,
)

# Per-batch metadata, used to distinguish an identical redelivery from one with different rows.
MERGED_BATCHES_SCHEMA = schema(batch_id=LONG, rows=LONG, checksum=LONG)

_SLICE_KEYS = ("posting_id", "batch_id", "slice")


class LateBatchError(ValueError):
    """Raised when new observations precede merged ones. Stored versions lack the detail to insert them in order."""


def update_history(
    store: TableStore,
    raw_df: DataFrame,
    min_hot_key_rows: int = MIN_HOT_KEY_ROWS,
    rebuild: bool = False,
) -> DataFrame:
    """Merge new batches from ``raw_df`` into the stored history and return the full history.

    Incremental merges produce the same rows as a single merge because each current version is treated as its
    posting's first observation: its batch is null, so it sorts first. A batch that precedes a merged one, or is
    redelivered with different rows, raises ``LateBatchError``; use ``rebuild`` to recompute from ``raw_df``.
    """
    txn = store.begin(fresh=rebuild)
    txn.declare("posting_versions", HISTORY_SCHEMA)
    txn.declare("merged_batches", MERGED_BATCHES_SCHEMA)
    merged_batches_df = txn.read("merged_batches")
    incoming_batches_df = raw_df.groupBy("batch_id").agg(
        F.count("*"), F.bit_xor(F.xxhash64("ingest_seq"))
    )
    txn.append(
        "merged_batches",
        incoming_batches_df.toDF(*MERGED_BATCHES_SCHEMA.names).subtract(
            merged_batches_df
        ),
    )
    first_new_batch = txn.added("merged_batches").agg(F.min("batch_id")).first()[0]
    if first_new_batch is not None:
        if not merged_batches_df.filter(F.col("batch_id") >= first_new_batch).isEmpty():
            raise LateBatchError(
                f"Batch {first_new_batch} comes too late; rebuild the history from all batches."
            )
        new_rows_df = raw_df.filter(F.col("batch_id") >= first_new_batch)
        with Scratch(store.spark) as scratch:
            txn.replace(
                "posting_versions",
                _merge_history(
                    txn.read("posting_versions"), new_rows_df, scratch, min_hot_key_rows
                ),
            )
    return txn.commit().read("posting_versions")


def _merge_history(
    history_df: DataFrame, raw_df: DataFrame, scratch: Scratch, min_hot_key_rows: int
) -> DataFrame:
    observations_df = raw_df.filter(F.col("posting_id").isNotNull()).select(
        "posting_id",
        "batch_id",
        F.col("ingest_seq").alias("from_seq"),
        *TRACKED_COLUMNS,
        F.lit(1).alias("sightings"),
    )
    is_current = F.col("to_seq").isNull()
    finalized_df = history_df.filter(~is_current)
    current_df = history_df.filter(is_current).drop("to_seq")
    is_hot_key = build_hot_key_filter(
        observations_df, "posting_id", min_rows=min_hot_key_rows
    )
    if is_hot_key is not None:
        sliced_df = _assign_slices(observations_df.filter(is_hot_key)).unionByName(
            current_df.filter(is_hot_key), allowMissingColumns=True
        )
        finalized_df = finalized_df.union(_build_skewed_versions(sliced_df, scratch))
        observations_df = observations_df.filter(~is_hot_key)
        current_df = current_df.filter(~is_hot_key)
    return finalized_df.union(
        _build_versions(
            observations_df.unionByName(current_df, allowMissingColumns=True)
        )
    )


def _build_versions(df: DataFrame) -> DataFrame:
    """Build versions for postings whose observations fit in a single task, using one shuffle and one sort."""
    window = Window.partitionBy("posting_id").orderBy("batch_id", "from_seq")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = F.struct(*TRACKED_COLUMNS)
    counts_df = df.withColumns(
        {
            "starts": ~tracked_values.eqNullSafe(F.lag(tracked_values).over(window)),
            "before": F.sum("sightings").over(running_window) - F.col("sightings"),
            "in_all": F.sum("sightings").over(full_window),
        }
    )
    return counts_df.filter("starts").select(
        "posting_id",
        F.sum(F.coalesce("version", F.lit(1))).over(running_window).alias("version"),
        *TRACKED_COLUMNS,
        "from_seq",
        F.lead("from_seq").over(window).alias("to_seq"),
        (F.coalesce(F.lead("before").over(window), "in_all") - F.col("before")).alias(
            "sightings"
        ),
    )


def _build_skewed_versions(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Build versions for hot-key postings by processing their observations in slices and merging the results."""
    runs_df = _assign_version_numbers(scratch.keep(_collapse_runs(df)))
    # Also emit each run under the previous version, to supply that version's to_seq.
    exploded_df = runs_df.withColumn(
        "back", F.explode(F.sequence(F.lit(0), (F.col("version") > 1).cast("int")))
    )
    is_own_version = F.col("back") == 0
    versions_df = exploded_df.groupBy(
        "posting_id", (F.col("version") - F.col("back")).alias("version")
    ).agg(
        F.min_by(
            "from_seq", F.when(is_own_version, F.struct("batch_id", "from_seq"))
        ).alias("from_seq"),
        F.min_by(
            "from_seq", F.when(~is_own_version, F.struct("batch_id", "from_seq"))
        ).alias("to_seq"),
        F.sum(F.when(is_own_version, F.col("sightings"))).alias("sightings"),
    )
    tracked_values_df = df.select("posting_id", "from_seq", *TRACKED_COLUMNS)
    return versions_df.join(tracked_values_df, ["posting_id", "from_seq"]).select(
        *HISTORY_SCHEMA.names
    )


def _assign_slices(observations_df: DataFrame) -> DataFrame:
    """Bucket observations into ``from_seq`` ranges of similar size, one per shuffle partition."""
    num_slices = get_shuffle_partitions(observations_df.sparkSession)
    boundaries = sorted(
        {
            float(boundary)
            for boundary in compute_range_boundaries(
                observations_df, "from_seq", num_slices
            )
        }
    ) or [0.0]
    return Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="from_seq",
        outputCol="slice",
    ).transform(observations_df)


def _collapse_runs(df: DataFrame) -> DataFrame:
    """Collapse consecutive identical observations in each slice into zero-indexed runs, each with a content hash."""
    digest = F.unhex(F.sha2(F.to_json(F.struct(*TRACKED_COLUMNS)), 256))
    window = Window.partitionBy(*_SLICE_KEYS).orderBy("from_seq")
    return (
        df.select(
            *_SLICE_KEYS, "from_seq", "version", "sightings", digest.alias("digest")
        )
        .withColumn("edited", F.col("digest") != F.lag("digest").over(window))
        .withColumn("run", F.count_if("edited").over(window))
        .groupBy(*_SLICE_KEYS, "run", "digest", "version")
        .agg(F.min("from_seq").alias("from_seq"), F.sum("sightings").alias("sightings"))
    )


def _assign_version_numbers(runs_df: DataFrame) -> DataFrame:
    """Assign each run a version number, using a cumulative sum over one summary row per posting and slice."""
    slices_df = runs_df.groupBy(*_SLICE_KEYS).agg(
        F.min_by("digest", "run").alias("opens_with"),
        F.max_by("digest", "run").alias("ends_with"),
        F.max("run").alias("edits"),
        F.max("version").alias("stored_version"),
    )
    window = Window.partitionBy("posting_id").orderBy("batch_id", "slice")
    starts_new_version = ~F.col("opens_with").eqNullSafe(
        F.lag("ends_with").over(window)
    )
    counts_df = slices_df.withColumn(
        "started",
        F.coalesce("stored_version", starts_new_version.cast("long")) + F.col("edits"),
    )
    offsets_df = counts_df.select(
        *_SLICE_KEYS,
        (F.sum("started").over(window) - F.col("edits")).alias("first_version"),
    )
    joined_df = runs_df.join(offsets_df, list(_SLICE_KEYS), "left")
    return joined_df.withColumn(
        "version", F.coalesce("version", F.col("first_version") + F.col("run"))
    )


def run_posting_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of the feed's postings and return it, one row per version."""
    return update_history(
        TableStore(spark, new_output_path(spark, "history")),
        read_table(spark, data_dir, "raw_postings"),
    )
