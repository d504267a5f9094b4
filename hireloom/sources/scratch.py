"""Materialize intermediate tables in the cluster's shared folder.

Results reused across steps or iterations are written once as Parquet. Unlike cached data they survive executor
loss, and their accurate size statistics let Spark decide whether to use a broadcast join.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hireloom.session import is_local
from hireloom.sources.files import HadoopFileSystem


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hireloom-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for jobs with no explicit output location."""
    return f"{get_shared_folder(spark)}/hireloom/{label}-{uuid4().hex}"


class Scratch:
    """Temporary storage for intermediate tables, deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession):
        parent = f"{get_shared_folder(spark)}/hireloom"
        self._folder = HadoopFileSystem(spark, parent).make_private_folder(parent)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        """Return a unique path in this scratch space."""
        return f"{self._folder.path}/{uuid4().hex}"

    def keep(self, rows: DataFrame, **options: str) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back. ``options`` are passed to the writer."""
        path = self.new_path()
        rows.write.options(**options).parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet and read them back. The result is readable until the application exits."""
    return Scratch(rows.sparkSession).keep(rows)
