"""Tests for the recovery drill's row counts and the number of warehouse scans needed to compute them."""

import re

from hireloom.plans import recovery, recovery_sql
from hireloom.schemas import WAREHOUSE_SCHEMAS
from hireloom.warehouse import init_warehouse
from tests.support import assert_matches_sql, in_any_order, spark_settings, table


def test_recovery_drill_counts_scan_each_folder_once(spark, awkward, capsys):
    counts_df = recovery.run_recovery_drill(spark, awkward)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        counts_df.explain("formatted")
    scanned_folders = ", ".join(
        re.findall(r"Location: \w+ \[(.*)]", capsys.readouterr().out)
    ).split(", ")
    assert f"file:{awkward}/postings.parquet" in scanned_folders and len(
        scanned_folders
    ) == len(set(scanned_folders))
    assert_matches_sql(counts_df, recovery_sql.ROW_COUNTS_PER_RUN, awkward)


def test_snapshot_row_counts_for_empty_appended_and_replaced_tables(spark, store):
    posting_skills_df = table(
        spark, "posting_skills", [{"posting_id": "A", "skill_id": 1}] * 2 + [{}]
    )
    snapshots = {"empty": init_warehouse(store)}
    for run, write_method in (
        ("filled", "replace"),
        ("doubled", "append"),
        ("replaced", "replace"),
    ):
        txn = store.begin()
        getattr(txn, write_method)("posting_skills", posting_skills_df)
        snapshots[run] = txn.commit()
    expected = [
        (run, name, snapshot.read(name).count())
        for run, snapshot in snapshots.items()
        for name in WAREHOUSE_SCHEMAS
    ]
    assert [
        row_count for _, name, row_count in expected if name == "posting_skills"
    ] == [0, 3, 6, 3]
    assert in_any_order(recovery.count_snapshot_rows(snapshots)) == in_any_order(
        expected
    )
