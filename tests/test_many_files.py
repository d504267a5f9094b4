"""Tests for Spark task counts on directories with many small files. The file contents are synthetic."""

import pytest

from hireloom.sources.csv_feed import read_feed_csv, unpack_files
from hireloom.streaming.ingest import loaded_files, stream_csv_load
from hireloom.streaming.replay import read_stream
from tests.support import spark_settings, table

NUM_FILES = 48


@pytest.fixture
def widest_stage(spark):
    """Return a function that reports the maximum task count of any stage since its previous call."""
    tracker = spark.sparkContext.statusTracker()
    seen_job_ids = set()

    def get_max_task_count(*job_groups):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids = {
            job_id
            for group in (None, *job_groups)
            for job_id in tracker.getJobIdsForGroup(group)
        } - seen_job_ids
        seen_job_ids.update(job_ids)
        stages = (
            tracker.getStageInfo(stage_id)
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        return max((stage.numTasks for stage in stages if stage), default=0)

    seen_job_ids.update(tracker.getJobIdsForGroup(None))
    return get_max_task_count


@pytest.fixture
def inbox(tmp_path):
    for file_id in range(NUM_FILES):
        board_dir = tmp_path / "inbox" / f"board{file_id}"
        board_dir.mkdir(parents=True)
        (board_dir / f"{file_id}.csv").write_text(
            f"posting_id,title\nP{file_id},Analyst\n"
        )
    return str(tmp_path / "inbox")


def test_csv_stream_avoids_one_task_per_file(
    spark, inbox, store, dictionaries, widest_stage
):
    query = stream_csv_load(spark, inbox, store.location, dictionaries)
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()
    assert 0 < widest_stage(query.runId) < NUM_FILES / 2
    assert (
        loaded_files(store.snapshot()).filter("postings_added = 1").count() == NUM_FILES
    )


def test_table_stream_avoids_one_task_per_file(spark, tmp_path, widest_stage):
    df = spark.range(NUM_FILES, numPartitions=1).toDF("ingest_seq")
    df.write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "inbox"))
    writer = read_stream(spark, tmp_path / "inbox", "raw_postings").writeStream.trigger(
        availableNow=True
    )
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert 0 < widest_stage(query.runId) < NUM_FILES / 2
    assert sum(progress.numInputRows for progress in query.recentProgress) == NUM_FILES


def test_file_listing_parallelism_is_capped_unless_overridden(
    spark, inbox, widest_stage
):
    assert read_feed_csv(spark, inbox).records.count() == NUM_FILES
    assert 0 < widest_stage() < NUM_FILES / 2
    with spark_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "40"}
    ):
        read_feed_csv(spark, inbox)
    assert widest_stage() == 40


def test_unpack_files_on_cluster_writes_plain_files_to_mounted_disk(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster")
    unpack_files(
        table(
            spark, "feed_files", [{"file_id": 1, "content": "title\né"}, {"file_id": 2}]
        ),
        str(tmp_path),
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["1.csv", "2.csv"]
    assert [(tmp_path / name).read_bytes() for name in ("1.csv", "2.csv")] == [
        "title\né".encode(),
        b"",
    ]
