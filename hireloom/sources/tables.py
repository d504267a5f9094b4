"""Plain Parquet tables, each stored as a ``<name>.parquet`` file or folder."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from hireloom.schemas import LONG, TABLE_SCHEMAS, TEXT, schema

MAX_BROADCAST_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], table_schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or fitted coefficients, whose size is known to the optimizer."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    records = [dict(zip(table_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(table_schema)), table_schema
    )


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Return whether ``df`` is small enough to broadcast, counting at most ``max_rows + 1`` rows."""
    return df.coalesce(1).limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a lookup table of short names if it has at most ``max_rows`` rows.

    Intended for joins with postings or links, where shuffling on so few keys would be heavily skewed. The join
    strategy should not depend on the session's broadcast threshold or the lookup table's number of small files.
    """
    return F.broadcast(lookup_df) if is_small(lookup_df, max_rows) else lookup_df


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the auto-broadcast threshold. No data is read."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def count_table_rows(
    tables: Mapping[tuple[str, ...], DataFrame], *key_cols: str
) -> DataFrame:
    """Compute each table's ``row_count`` (0 if empty) in one job. ``key_cols`` names the elements of the keys."""
    spark = next(iter(tables.values())).sparkSession
    zeros = create_local_table(
        spark,
        [(*key, 0) for key in tables],
        schema(**dict.fromkeys(key_cols, TEXT), rows=LONG),
    )
    ones = (df.select(*map(F.lit, key), F.lit(1)) for key, df in tables.items())
    return (
        reduce(DataFrame.union, ones, zeros)
        .groupBy(*key_cols)
        .agg(F.sum("rows").alias("row_count"))
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count before a fan-out; AQE would coalesce the small input."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few splits for expensive text processing."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() * 2 <= cores else df
