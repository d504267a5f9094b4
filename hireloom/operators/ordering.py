"""Compute row numbers and range boundaries without moving all rows to a single partition."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.sources.scratch import materialize

Materializer = Callable[[DataFrame], DataFrame]


def with_position(
    ordered: DataFrame, name: str = "position", keep: Materializer = materialize
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame.

    Rows are numbered within each partition, then offset by the preceding row count. ``keep`` materializes the
    partitions, since rerunning the sort could sample different boundaries. The offset table has one row per partition.
    """
    indexed = keep(
        ordered.withColumns(
            {"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy("_part").agg(
        F.count("*").alias("_rows"), F.max("_row").alias("_last")
    )
    offsets = partition_stats.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_last")).alias("_shift"),
    )
    position = (F.col("_row") + F.col("_shift")).alias(name)
    return indexed.join(F.broadcast(offsets), "_part").select(
        *ordered.columns, position
    )


def compute_range_boundaries(rows: DataFrame, column: str, num_ranges: int) -> list:
    """Return ascending boundaries that split a numeric column into at most ``num_ranges`` similarly sized ranges."""
    if num_ranges < 2:
        return []
    quantiles = [i / num_ranges for i in range(1, num_ranges)]
    boundaries = rows.agg(
        F.percentile_approx(column, quantiles, max(1000, 10 * num_ranges))
    ).first()[0]
    return sorted(set(boundaries or []))
