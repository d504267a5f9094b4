"""Scan folders containing large numbers of small files.

By default, Spark lists each file or subfolder in a separate task and reads only a few files per task. Each task
result is several times the size of a file's listing entry, and a stream repeats the listing on every trigger.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Estimated cost of opening a file, used when packing files into partitions.
OPEN_COST_BYTES = 256 * 1024


def read_many_files(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Return the batch or stream from ``read_fn``, listing files with one task per core unless configured otherwise.

    A file source keeps using the configuration of the session that created it, so it is built in an isolated session
    and exposed through a global temp view. Queries on the result run in ``spark``, whose configuration is unchanged.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": str(OPEN_COST_BYTES),
        **spark.conf.getAll,
    }
    scan_session = spark.newSession()
    view_name = f"files_{uuid4().hex}"
    for key, value in settings.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(key, value)
    read_fn(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
