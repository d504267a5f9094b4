"""Streaming jobs that sessionize posting observations and detect postings still listed after a removal request."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hireloom.schemas import LONG, TEXT, TIMESTAMP, schema
from hireloom.sources.scratch import Scratch, new_output_path
from hireloom.sources.store import Change, Snapshot, TableStore
from hireloom.sources.tables import read_table
from hireloom.streaming.lookups import MAX_FOLDERS, lookup_stored_rows
from hireloom.streaming.replay import create_inbox, read_stream, replay, replay_feed
from hireloom.streaming.sink import write_to_store

# Whenever a posting is observed, all of its sessions are rewritten with a higher revision.
SESSION_REVISIONS_SCHEMA = schema(
    posting_id=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    sightings=LONG,
    revision=LONG,
)

OBSERVATIONS_SCHEMA = schema(
    posting_id=TEXT, ingest_seq=LONG, source=TEXT, scraped_at=TIMESTAMP
)
REQUESTS_SCHEMA = schema(posting_id=TEXT, request_id=LONG, requested_at=TIMESTAMP)


def _time_bucket(timestamp_col: str, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket that contains the timestamp."""
    origin = F.lit("0001-01-01").cast("timestamp_ntz")
    seconds = F.timestamp_diff("second", origin, F.col(timestamp_col))
    return F.floor(seconds / bucket_size.total_seconds())


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each posting's sessions (``first_seen``, ``last_seen``, ``sightings``) at most ``max_gap`` apart."""
    window = Window.partitionBy("posting_id").orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap", F.col("first_seen") > previous_end + F.lit(max_gap)
        )
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy("posting_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("spell")
    )


def _get_latest_revisions(revisions: DataFrame) -> DataFrame:
    revision_rank = F.rank().over(
        Window.partitionBy("posting_id").orderBy(F.desc("revision"))
    )
    return (
        revisions.withColumn("age", revision_rank).filter(F.col("age") == 1).drop("age")
    )


def stream_listing_spells(
    feed: DataFrame,
    location: str,
    max_gap: timedelta = timedelta(days=7),
    max_folders: int = MAX_FOLDERS,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each posting's listing sessions (spells). A gap longer than ``max_gap`` starts a new session.

    A late observation can merge two sessions of any age. A session window could support that only by emitting every
    session on every trigger, so the stored sessions serve as state and only the observed postings are rewritten.
    Observations in the same ``max_gap`` time bucket always share a session, so they are pre-aggregated: the window sees
    one row per bucket, however often a posting was observed. Superseded revisions are dropped during compaction.
    """

    def upsert_sessions(change: Change, observations: DataFrame) -> None:
        change.declare("spell_revisions", SESSION_REVISIONS_SCHEMA)
        buckets = observations.groupBy(
            "posting_id", _time_bucket("scraped_at", max_gap).alias("period")
        ).agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count("*").alias("sightings"),
        )
        with Scratch(observations.sparkSession) as scratch:
            incoming = scratch.keep(buckets.drop("period"))
            stored = _get_latest_revisions(
                lookup_stored_rows(change.read("spell_revisions"), incoming)
            ).drop("revision")
            sessions = merge_sessions(
                stored.unionByName(incoming), max_gap
            ).sortWithinPartitions("posting_id")
            change.append(
                "spell_revisions",
                sessions.withColumn("revision", F.lit(change.version)),
            )

    valid_observations = feed.select("posting_id", "scraped_at").dropna()
    return write_to_store(
        valid_observations,
        location,
        "spells",
        upsert_sessions,
        interval=interval,
        max_folders=max_folders,
        shed=_get_latest_revisions,
    )


def listing_spells(snapshot: Snapshot) -> DataFrame:
    """Return the listing sessions found so far, including open ones."""
    return _get_latest_revisions(snapshot.read("spell_revisions")).drop("revision")


def stream_removed_still_listed(
    feed: DataFrame,
    requests: DataFrame,
    location: str,
    within: timedelta = timedelta(days=14),
    lanes: int = 8,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``still_listed`` each observation of a posting made up to ``within`` after a request to remove it.

    Either side can arrive arbitrarily late, so both are persisted in the ``sightings`` and ``requests`` tables rather
    than in stream-stream join state. Each micro-batch looks up only its own postings in those tables.
    """

    def join_batch(change: Change, batch: DataFrame) -> None:
        change.declare("sightings", OBSERVATIONS_SCHEMA)
        change.declare("requests", REQUESTS_SCHEMA)
        prior_observations = change.read("sightings")
        with Scratch(batch.sparkSession) as scratch:
            batch_requests = scratch.keep(
                batch.select(*REQUESTS_SCHEMA.names).dropna().distinct()
            )
            unseen_requests = batch_requests.join(
                lookup_stored_rows(change.read("requests"), batch_requests),
                "request_id",
                "left_anti",
            )
            change.append(
                "requests", unseen_requests.sortWithinPartitions("posting_id")
            )
        change.append(
            "sightings",
            batch.dropna(subset=["scraped_at"]).sortWithinPartitions("posting_id"),
        )
        new_observations = change.added("sightings")
        new_requests = change.added("requests")
        new_observation_matches = _join_observations_to_requests(
            new_observations,
            lookup_stored_rows(change.read("requests"), new_observations),
            within,
            lanes,
        )
        prior_observation_matches = _join_observations_to_requests(
            lookup_stored_rows(prior_observations, new_requests),
            new_requests,
            within,
            lanes,
        )
        change.append(
            "still_listed", new_observation_matches.union(prior_observation_matches)
        )

    events = feed.select(*OBSERVATIONS_SCHEMA.names).unionByName(
        requests.select(*REQUESTS_SCHEMA.names), allowMissingColumns=True
    )
    return write_to_store(
        events.dropna(subset=["posting_id"]),
        location,
        "still_listed",
        join_batch,
        interval=interval,
    )


def _join_observations_to_requests(
    observations: DataFrame, requests: DataFrame, within: timedelta, lanes: int
) -> DataFrame:
    """Range-join observations to requests, using the posting id, time bucket and salt (``lane``) as the join key.

    Each request is replicated to its own and the next bucket, and to every salt value; an observation gets one of each.
    This spreads a hot posting across many tasks and compares a request only with observations close to it in time.
    """
    salted_observations = observations.withColumns(
        {
            "period": _time_bucket("scraped_at", within),
            "lane": F.pmod(F.hash("ingest_seq"), F.lit(lanes)),
        }
    )
    request_bucket = _time_bucket("requested_at", within)
    replicated_requests = requests.withColumn(
        "period", F.explode(F.array(request_bucket, request_bucket + 1))
    )
    replicated_requests = replicated_requests.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))
    )
    requested_at = F.col("requested_at")
    scraped_at = F.col("scraped_at")
    return (
        salted_observations.join(replicated_requests, ["posting_id", "period", "lane"])
        .filter(
            (scraped_at > requested_at) & (scraped_at <= requested_at + F.lit(within))
        )
        .select(
            "request_id",
            "ingest_seq",
            "posting_id",
            "source",
            "requested_at",
            "scraped_at",
        )
    )


def run_stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed and return every posting's listing sessions."""
    return listing_spells(replay_feed(spark, data_dir, stream_listing_spells))


def run_stream_removed_still_listed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored feed and removal requests and return their matches."""
    location = new_output_path(spark, "still-listed")
    tables = ("raw_postings", "removal_requests")
    with Scratch(spark) as scratch:
        inboxes = {
            table: create_inbox(read_table(spark, data_dir, table), scratch.new_path())
            for table in tables
        }
        feed, requests = (
            read_stream(spark, inbox.folder, table) for table, inbox in inboxes.items()
        )
        replay(
            lambda: stream_removed_still_listed(feed, requests, location),
            *inboxes.values()
        )
    return TableStore(spark, location).snapshot().read("still_listed")
