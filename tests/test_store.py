"""Tests for multi-table transactions and scratch space."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from hireloom.plans.upkeep import compact
from hireloom.sources.scratch import Scratch, materialize, get_shared_folder
from hireloom.sources.store import ConcurrentChangeError


def add(store, start, stop):
    txn = store.begin()
    txn.append("numbers", store.spark.range(start, stop))
    return txn


def collect_sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_uncommitted_writes_are_visible_only_to_their_transaction(store):
    add(store, 0, 2).commit()
    txn = add(store, 2, 3)
    assert collect_sorted_ids(txn.read("numbers")) == [0, 1, 2]
    assert collect_sorted_ids(store.snapshot().read("numbers")) == [0, 1]
    assert collect_sorted_ids(txn.commit().added("numbers")) == [2]
    assert collect_sorted_ids(store.snapshot().read("numbers")) == [0, 1, 2]


def test_second_concurrent_commit_fails(store):
    first_txn = add(store, 0, 1)
    second_txn = add(store, 5, 6)
    first_txn.commit()
    with pytest.raises(ConcurrentChangeError):
        second_txn.commit()
    assert collect_sorted_ids(store.snapshot().read("numbers")) == [0]


def test_latest_version_increments_with_each_commit(store):
    for version in range(18):
        assert store.latest_version() == version
        store.begin().commit()


def test_publish_replaces_all_tables_and_keeps_old_snapshots_readable(spark, store):
    old_snapshot = add(store, 0, 2).commit()
    new_snapshot = store.publish({"others": spark.range(1)})
    with pytest.raises(LookupError):
        new_snapshot.read("numbers")
    assert collect_sorted_ids(old_snapshot.read("numbers")) == [0, 1]
    assert new_snapshot.superseded_folders() == old_snapshot.folders("numbers")


def test_failed_publish_leaves_tables_unchanged(spark, store):
    add(store, 0, 2).commit()
    with pytest.raises(Exception, match="disk on fire"):
        store.publish(
            {
                "numbers": spark.range(9),
                "broken": spark.range(1).select(
                    F.raise_error("disk on fire").cast("int")
                ),
            }
        )
    assert collect_sorted_ids(store.snapshot().read("numbers")) == [0, 1]


def test_compaction_preserves_rows(store):
    for start in range(3):
        add(store, start, start + 1).commit()
    compacted = compact(store, max_folders=2)
    assert len(compacted.folders("numbers")) == 1
    assert collect_sorted_ids(compacted.read("numbers")) == [0, 1, 2]


def test_scratch_space_uses_shared_folder_and_deletes_only_its_own_files(spark):
    unrelated_df = materialize(spark.range(2))
    with Scratch(spark) as scratch:
        files = [
            Path(urlparse(file).path)
            for file in scratch.keep(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.exists()
            and file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert collect_sorted_ids(unrelated_df) == [0, 1]
