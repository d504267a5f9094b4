"""Fault-injection drill that demonstrates loads are atomic and idempotent on the target storage."""

from collections import defaultdict
from collections.abc import Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.dictionaries import Dictionaries
from hireloom.plans.load import load_feed
from hireloom.schemas import WAREHOUSE_SCHEMAS
from hireloom.sources.store import Snapshot, TableStore
from hireloom.sources.tables import read_table, count_table_rows
from hireloom.warehouse import shallow_clone_warehouse


class InjectedLoadError(Exception):
    """Raised by the recovery drill to simulate a failure during a load."""


def _fail_after_companies(table: str) -> None:
    if table == "companies":
        raise InjectedLoadError(
            "stopped after the companies were written and before the postings"
        )


def simulate_load_recovery(
    spark: SparkSession, location: str, raw_df: DataFrame, dictionaries: Dictionaries
) -> DataFrame:
    """Load ``raw_df`` three times: fail between writes (``stopped``), retry (``restarted``) and replay (``repeated``).

    The runs share only the storage. Returns each table's row count as visible to readers after each run.
    """
    with suppress(InjectedLoadError):
        load_feed(
            TableStore(spark, location, on_write=_fail_after_companies),
            raw_df,
            dictionaries,
        )
    snapshots = {"stopped": TableStore(spark, location).snapshot()}
    for run in ("restarted", "repeated"):
        load_feed(TableStore(spark, location), raw_df, dictionaries)
        snapshots[run] = TableStore(spark, location).snapshot()
    return count_snapshot_rows(snapshots)


def count_snapshot_rows(snapshots: Mapping[str, Snapshot]) -> DataFrame:
    """Return the ``row_count`` of each table in each run's snapshot. Run names must not contain commas.

    Data folders are immutable, so a folder shared by several snapshots is read once and counted towards each.
    """
    table_parts = {
        (",".join(runs), name): snapshots[runs[0]].read_part(name, folders)
        for name in WAREHOUSE_SCHEMAS
        for runs, folders in _group_folders_by_runs(snapshots, name).items()
    }
    counts = count_table_rows(table_parts, "runs", "table_name").withColumn(
        "run", F.explode(F.split("runs", ","))
    )
    return counts.groupBy("run", "table_name").agg(
        F.sum("row_count").alias("row_count")
    )


def _group_folders_by_runs(
    snapshots: Mapping[str, Snapshot], table: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the table's folders by the runs that reference them. Every run appears in a group, possibly empty."""
    runs_by_folder = defaultdict(list)
    for run, snapshot in snapshots.items():
        for folder in snapshot.folders(table):
            runs_by_folder[folder].append(run)
    folders_by_runs = {tuple(snapshots): []}
    for folder, runs in runs_by_folder.items():
        folders_by_runs.setdefault(tuple(runs), []).append(folder)
    return folders_by_runs


def run_recovery_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on a shallow clone of the warehouse, loading the whole feed as one batch."""
    raw_df = read_table(spark, data_dir, "raw_postings").drop("batch_id")
    return simulate_load_recovery(
        spark,
        shallow_clone_warehouse(spark, data_dir).location,
        raw_df,
        Dictionaries.read(spark, data_dir),
    )
