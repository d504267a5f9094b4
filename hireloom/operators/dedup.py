"""Deduplicate records, keeping the entire earliest row for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.sources.tables import read_table


def dedup_keep_first(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("ingest_seq",)
) -> DataFrame:
    """Keep the earliest row per key and add ``copies``, the key's row count. Null keys form one group.

    Uses an aggregate rather than a window to get map-side partial aggregation: even a posting that makes up a third
    of the feed is shuffled only once per task.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    sort_key = F.struct(*order_by) if len(order_by) > 1 else F.col(order_by[0])
    groups = rows.groupBy(*keys).agg(
        F.min_by(F.struct(*value_columns), sort_key).alias("_first"),
        F.count("*").alias("copies"),
    )
    return groups.select(*keys, "_first.*", "copies").select(*rows.columns, "copies")


def run_dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest record for each posting in each batch of the feed."""
    return dedup_keep_first(
        read_table(spark, data_dir, "raw_postings"), ["batch_id", "posting_id"]
    )
