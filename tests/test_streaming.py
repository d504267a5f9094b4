"""Tests for streaming jobs with out-of-order data, different micro-batch boundaries and crashes."""

import gzip
import os
import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from hireloom.functions.text import join_with_pipes
from hireloom.operators.tagging import MAX_COMPILED_TERMS
from hireloom.sources.csv_feed import unpack_files
from hireloom.sources.scratch import Scratch
from hireloom.sources.store import Change
from hireloom.sources.tables import read_table
from hireloom.streaming import (
    ingest,
    ingest_sql,
    listings,
    listings_sql,
    monitors,
    monitors_sql,
)
from hireloom.streaming.lookups import (
    MAX_IN_LIST_IDS,
    compact_small_folders,
    lookup_stored_rows,
)
from hireloom.streaming.replay import create_inbox, read_stream, replay
from hireloom.streaming.sink import LostCheckpointError
from tests.support import (
    assert_matches_sql,
    feed,
    in_any_order,
    fetch_sql_rows,
    table,
    collect_tuples,
)


def create_postings_stream(spark, folder, rows):
    feed(spark, *rows).write.mode("append").parquet(folder)
    return read_stream(spark, folder, "raw_postings")


def create_reversed_stream(spark, data_dir, table_name):
    inbox = create_inbox(
        read_table(spark, data_dir, table_name), Scratch(spark).new_path(), pieces=2
    )
    inbox.pieces.reverse()
    return inbox, read_stream(spark, inbox.folder, table_name)


def skill_gap_job(spark, data_dir, location, dictionaries):
    inbox, stream = create_reversed_stream(spark, data_dir, "raw_postings")
    start_query = partial(monitors.stream_skill_gap, stream, location, dictionaries)
    return (
        start_query,
        [inbox],
        lambda snapshot: snapshot.read("skill_demand"),
        monitors_sql.SKILL_DEMAND,
    )


def spells_job(spark, data_dir, location, _):
    inbox, stream = create_reversed_stream(spark, data_dir, "raw_postings")
    start_query = partial(listings.stream_listing_spells, stream, location)
    return start_query, [inbox], listings.listing_spells, listings_sql.LISTING_SESSIONS


def still_listed_job(spark, data_dir, location, _):
    table_names = ("raw_postings", "removal_requests")
    inboxes, streams = zip(
        *(create_reversed_stream(spark, data_dir, name) for name in table_names),
        strict=True,
    )
    start_query = partial(listings.stream_removed_still_listed, *streams, location)
    return (
        start_query,
        inboxes,
        lambda snapshot: snapshot.read("still_listed"),
        listings_sql.REMOVED_STILL_LISTED,
    )


def cleaning_job(spark, data_dir, location, dictionaries):
    inbox = create_inbox(
        read_table(spark, data_dir, "raw_postings"), Scratch(spark).new_path(), pieces=2
    )
    stream = read_stream(spark, inbox.folder, "raw_postings")

    def read_cleaned_postings(snapshot):
        return snapshot.read("cleaned_postings").withColumn(
            "skills_found", join_with_pipes("skills_found")
        )

    start_query = partial(ingest.stream_clean_postings, stream, location, dictionaries)
    return (
        start_query,
        [inbox],
        read_cleaned_postings,
        ingest_sql.FIRST_OBSERVATIONS_CLEANED,
    )


def quality_job(spark, data_dir, location, _):
    inbox, stream = create_reversed_stream(spark, data_dir, "raw_postings")
    start_query = partial(monitors.stream_daily_quality, stream, location)
    return (
        start_query,
        [inbox],
        lambda snapshot: snapshot.read("daily_quality"),
        monitors_sql.DAILY_QUALITY,
    )


def csv_job(spark, data_dir, location, dictionaries):
    inbox = create_inbox(
        read_table(spark, data_dir, "feed_files"),
        Scratch(spark).new_path(),
        unpack_files,
        pieces=2,
    )
    start_query = partial(
        ingest.stream_csv_load, spark, inbox.folder, location, dictionaries
    )
    return start_query, [inbox], ingest.loaded_files, ingest_sql.LOADED_FILES


@pytest.mark.parametrize(
    "job",
    [skill_gap_job, spells_job, still_listed_job, cleaning_job, quality_job, csv_job],
)
def test_writes_exactly_once_despite_crashes_before_and_after_commit(
    spark, awkward, dictionaries, store, monkeypatch, job
):
    start_query, inboxes, read_result, expected_sql = job(
        spark, awkward, store.location, dictionaries
    )
    start_query().awaitTermination()
    for inbox in inboxes:
        inbox.deliver(inbox.pieces.pop(0), inbox.folder)
    original_commit = Change.commit

    def crash(_):
        raise OSError("power cut")

    for failing_commit in (crash, lambda txn: crash(original_commit(txn))):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Change, "commit", failing_commit)
            start_query().awaitTermination()
    replay(start_query, *inboxes)
    assert_matches_sql(read_result(store.snapshot()), expected_sql, awkward)


def test_skill_gap_stream_handles_dictionary_too_large_to_compile(
    spark, dictionaries, store, tmp_path
):
    catalog_df = table(
        spark,
        "skill_catalog",
        [{"skill_name": f"Tool{n}"} for n in range(MAX_COMPILED_TERMS + 1)],
    )
    stream = create_postings_stream(
        spark,
        str(tmp_path / "inbox"),
        [{"posting_id": "A", "description": "tool2000 and pbi"}] * 2,
    )
    monitors.stream_skill_gap(
        stream, store.location, replace(dictionaries, skill_catalog=catalog_df)
    ).awaitTermination()
    demand_df = store.snapshot().read("skill_demand")
    assert in_any_order(demand_df) == [
        ("Power BI", 1, 1, "Already have"),
        ("Tool2000", 1, 2, "GAP"),
    ]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, store, tmp_path):
    stream = create_postings_stream(
        spark, str(tmp_path / "inbox"), [{"scraped_at": datetime(2025, 1, 1)}]
    )
    monitors.stream_daily_quality(stream, store.location).awaitTermination()
    restored_path = shutil.copytree(
        store.location,
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(LostCheckpointError):
        monitors.stream_daily_quality(stream, str(restored_path))


def test_same_named_files_in_different_triggers_get_distinct_ids(
    spark, dictionaries, store, tmp_path
):
    compressed = gzip.compress(b'posting_id,title\nB,x\nC,"y\nz"')
    files = {"mon/1.csv": b"posting_id,title\nA,Analyst", "tue/1.csv.gz": compressed}
    for name, content in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True)
        (tmp_path / "inbox" / name).write_bytes(content)
        ingest.stream_csv_load(
            spark, str(tmp_path / "inbox"), store.location, dictionaries
        ).awaitTermination()
    assert in_any_order(
        ingest.loaded_files(store.snapshot()).select("file_id", "postings_added")
    ) == [(1, 1), (2, 2)]


def test_compaction_merges_small_folders_and_skips_large_ones(spark, store):
    for start, end in [(10, 50_000), *((number, number + 1) for number in range(6))]:
        txn = store.begin()
        txn.append(
            "seen",
            spark.range(start, end, numPartitions=1).selectExpr(
                "string(id) AS posting_id"
            ),
        )
        txn.commit()
        compact_small_folders(store, max_folders=3)
    folders = store.snapshot().folders("seen")
    assert len(folders) <= 3 and folders[:1] == store.snapshot(1).folders("seen")
    assert sorted(int(key) for (key,) in store.snapshot().read("seen").collect()) == [
        *range(6),
        *range(10, 50_000),
    ]


@pytest.mark.parametrize(
    ("count", "pushed"),
    [(MAX_IN_LIST_IDS, "Or("), (MAX_IN_LIST_IDS + 1, "GreaterThanOrEqual(")],
)
def test_lookup_pushes_id_filter_down_to_scan(spark, capsys, count, pushed):
    def create_ids_df(end, step):
        return spark.range(0, end, step).selectExpr("string(id) AS posting_id")

    matched_df = lookup_stored_rows(
        Scratch(spark).keep(create_ids_df(5000, 1)), create_ids_df(3 * count, 3)
    )
    matched_df.explain()
    assert pushed in capsys.readouterr().out.partition("PushedFilters")[2]
    assert in_any_order(matched_df) == in_any_order(create_ids_df(3 * count, 3))


def test_max_files_per_trigger_does_not_change_load_results(
    spark, awkward, dictionaries, store, tmp_path
):
    folder = tmp_path / "inbox"
    folder.mkdir()
    for mtime_offset, (file_id, content) in enumerate(
        fetch_sql_rows(awkward, "FROM feed_files ORDER BY file_id")
    ):
        (folder / f"{file_id}.csv").write_bytes(content.encode())
        os.utime(folder / f"{file_id}.csv", (1e9, 1e9 + mtime_offset))
    ingest.stream_csv_load(
        spark, str(folder), store.location, dictionaries, max_files=4
    ).awaitTermination()
    assert store.snapshot().progress["csv_load"] == 1
    assert_matches_sql(
        ingest.loaded_files(store.snapshot()), ingest_sql.LOADED_FILES, awkward
    )


def test_cleaning_stream_drops_later_duplicates_and_quarantines_null_ids(
    spark, dictionaries, store, tmp_path
):
    folder = str(tmp_path / "inbox")
    for batch in ([(5, "A"), (4, "A"), (6, None)], [(1, "A"), (7, "B"), (8, None)]):
        stream = create_postings_stream(
            spark,
            folder,
            [{"ingest_seq": seq, "posting_id": key} for seq, key in batch],
        )
        ingest.stream_clean_postings(
            stream, store.location, dictionaries
        ).awaitTermination()
    snapshot = store.snapshot()
    assert in_any_order(
        snapshot.read("cleaned_postings").select("posting_id", "ingest_seq")
    ) == [("A", 4), ("B", 7)]
    assert in_any_order(snapshot.read("quarantined_rows").select("ingest_seq")) == [
        (6,),
        (8,),
    ]


def test_late_observation_merges_two_sessions(spark, store, tmp_path):
    folder = str(tmp_path / "inbox")
    first_ts = datetime(2025, 3, 2, 2, 30)
    week = timedelta(days=7)

    def ingest_and_get_sessions(*timestamps):
        stream = create_postings_stream(
            spark, folder, [{"posting_id": "A", "scraped_at": ts} for ts in timestamps]
        )
        listings.stream_listing_spells(
            stream, store.location, max_folders=2
        ).awaitTermination()
        return sorted(
            collect_tuples(listings.listing_spells(store.snapshot()).drop("posting_id"))
        )

    third_ts = first_ts + 2 * week
    after_gap_ts = first_ts + 3 * week + timedelta(microseconds=1)
    assert ingest_and_get_sessions(first_ts, third_ts, after_gap_ts) == [
        (first_ts, first_ts, 1),
        (third_ts, third_ts, 1),
        (after_gap_ts, after_gap_ts, 1),
    ]
    assert ingest_and_get_sessions(first_ts + week) == [
        (first_ts, third_ts, 3),
        (after_gap_ts, after_gap_ts, 1),
    ]
    assert ingest_and_get_sessions(None) == [
        (first_ts, third_ts, 3),
        (after_gap_ts, after_gap_ts, 1),
    ]
    assert store.snapshot().read("spell_revisions").count() == 2


def test_stream_join_matches_late_rows_from_either_side(spark, awkward, store):
    (feed_inbox, feed_stream), (request_inbox, request_stream) = (
        create_reversed_stream(spark, awkward, table_name)
        for table_name in ("raw_postings", "removal_requests")
    )
    request_inbox.pieces.append(request_inbox.pieces[0])
    replay(
        lambda: listings.stream_removed_still_listed(
            feed_stream, request_stream, store.location
        ),
        feed_inbox,
        request_inbox,
    )
    assert fetch_sql_rows(awkward, listings_sql.REMOVED_STILL_LISTED)
    assert_matches_sql(
        store.snapshot().read("still_listed"),
        listings_sql.REMOVED_STILL_LISTED,
        awkward,
    )


def test_late_file_with_old_mtime_updates_daily_quality(spark, store, tmp_path):
    folder = tmp_path / "inbox"
    row = {"scraped_at": datetime(2020, 1, 1, 23, 59)}
    monitors.stream_daily_quality(
        create_postings_stream(spark, str(folder), [row]), store.location
    ).awaitTermination()
    stream = create_postings_stream(spark, str(folder), [row])
    for file in folder.iterdir():
        os.utime(file, (1e9, 1e9))
    monitors.stream_daily_quality(stream, store.location).awaitTermination()
    assert collect_tuples(store.snapshot().read("daily_quality")) == [
        (row["scraped_at"].date(), None, 2, 2, 2, 2)
    ]


def test_starting_a_stream_preserves_session_config(spark, store, tmp_path):
    original_provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    monitors.stream_daily_quality(
        create_postings_stream(spark, str(tmp_path / "inbox"), []), store.location
    ).awaitTermination()
    assert (
        spark.conf.get("spark.sql.streaming.stateStore.providerClass")
        == original_provider
    )
