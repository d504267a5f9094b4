"""Incrementally maintain demand and salary aggregates per skill and skill pair across loads and deletes.

The totals are stored with the warehouse tables and updated in the same commit: ``skill_totals`` holds the current
values and ``skill_total_history`` the values after each change. Only the affected postings are aggregated. Names in a
pair are sorted by code point, and a skill paired with itself holds that skill's own totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.dictionaries import Dictionaries
from hireloom.functions.numbers import to_hundredths, mean_lpa
from hireloom.operators.skill_sets import with_skill_name
from hireloom.plans.load import merge_feed, stage_feed
from hireloom.plans.upkeep import filter_unknown_skill_ids, remove_requested
from hireloom.sources.scratch import Scratch
from hireloom.sources.store import Change, Snapshot, TableStore
from hireloom.sources.tables import read_table
from hireloom.warehouse import shallow_clone_warehouse

_PAIR_KEYS = ("skill_a", "skill_b")
_MEASURE_COLUMNS = ("postings_count", "postings_with_salary", "pay")


def refresh_skill_totals(store: TableStore) -> Snapshot:
    """Fully recompute the totals unless they are up to date. Any commit by another job makes them stale."""
    snapshot = store.snapshot()
    if snapshot.progress.get("skill_totals") == snapshot.version:
        return snapshot
    txn = store.begin()
    return _commit_totals(
        txn, _aggregate_pair_totals(_mark_as_existing(txn.read("posting_skills")), txn)
    )


def load_with_totals(
    store: TableStore, raw_df: DataFrame, dictionaries: Dictionaries
) -> Snapshot:
    """Load the batches in ``raw_df`` and record the running totals after each batch."""
    refresh_skill_totals(store)
    txn = store.begin()
    existing_links = txn.read("posting_skills")
    with Scratch(store.spark) as scratch:
        staged = stage_feed(raw_df, dictionaries, scratch)
        merge_feed(txn, staged, dictionaries, scratch)
        new_links = txn.added("posting_skills")
        affected_links = _mark_as_existing(
            existing_links.join(new_links, "posting_id", "left_semi")
        ).unionByName(new_links)
        batch_deltas = _aggregate_pair_totals(affected_links, txn).dropna(
            subset=["batch_id"]
        )
        deltas = scratch.keep(
            batch_deltas.unionByName(txn.read("skill_totals"), allowMissingColumns=True)
        )
        txn.append(
            "skill_total_history",
            _compute_running_totals(deltas, staged.counters.select("batch_id")),
        )
        return _commit_totals(txn, deltas)


def remove_with_totals(store: TableStore, requests: DataFrame) -> Snapshot:
    """Apply removal requests and record the resulting totals with a null ``batch_id``."""
    snapshot = refresh_skill_totals(store)
    txn = store.begin()
    remove_requested(txn, requests)
    removed_totals = _aggregate_pair_totals(
        _mark_as_existing(
            snapshot.read("posting_skills").join(requests, "posting_id", "left_semi")
        ),
        snapshot,
    )
    deltas = snapshot.read("skill_totals").union(
        removed_totals.select(*_PAIR_KEYS, *(-F.col(name) for name in _MEASURE_COLUMNS))
    )
    for key in _PAIR_KEYS:
        deltas = deltas.join(
            txn.read("skills").select(F.col("skill_name").alias(key)), key, "left_semi"
        )
    txn.append(
        "skill_total_history",
        _sum_deltas(deltas).select(F.lit(None).cast("long").alias("batch_id"), "*"),
    )
    return _commit_totals(txn, txn.added("skill_total_history"))


def with_mean_salary(totals: DataFrame) -> DataFrame:
    """Replace the stored salary sum (``pay``) with ``avg_max_lpa``, the unrounded mean maximum salary."""
    return totals.withColumn(
        "avg_max_lpa", mean_lpa(F.col("pay"), F.col("postings_with_salary"))
    ).drop("pay")


def run_maintain_skill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals after each feed batch and after applying the removal requests."""
    store = shallow_clone_warehouse(spark, data_dir)
    load_with_totals(
        store,
        read_table(spark, data_dir, "raw_postings"),
        Dictionaries.read(spark, data_dir),
    )
    requests = filter_unknown_skill_ids(
        *(read_table(spark, data_dir, name) for name in ("removal_requests", "skills"))
    )
    return with_mean_salary(
        remove_with_totals(store, requests).read("skill_total_history")
    )


def _mark_as_existing(posting_skills: DataFrame) -> DataFrame:
    """Set ``added_batch`` to null to mark posting-skill links that predate the current transaction."""
    return posting_skills.withColumn("added_batch", F.lit(None).cast("long"))


def _aggregate_pair_totals(posting_skills: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Aggregate measures by skill pair and ``batch_id``, the batch that added the later of the pair's two links."""
    link_set = F.sort_array(F.collect_set(F.struct("skill_id", "added_batch"))).alias(
        "links"
    )
    skill_sets = (
        posting_skills.groupBy("posting_id")
        .agg(link_set)
        .join(snapshot.read("postings"), "posting_id")
        .groupBy("links")
        .agg(
            F.count("*"),
            F.count("salary_max_lpa"),
            F.zeroifnull(F.sum(to_hundredths("salary_max_lpa"))),
        )
        .toDF("links", *_MEASURE_COLUMNS)
    )
    batch_id = F.greatest("one.added_batch", "other.added_batch").alias("batch_id")
    pairs = (
        skill_sets.select("*", F.posexplode("links").alias("index", "one"))
        .withColumn(
            "other", F.explode(F.slice("links", F.col("index") + 1, F.size("links")))
        )
        .groupBy(
            batch_id,
            F.col("one.skill_id").alias("one_id"),
            F.col("other.skill_id").alias("other_id"),
        )
        .agg(*(F.sum(name).alias(name) for name in _MEASURE_COLUMNS))
    )
    for side in ("one", "other"):
        pairs = with_skill_name(pairs, snapshot.read("skills"), f"{side}_id", side)
    sorted_names = F.least("one", "other").alias("skill_a"), F.greatest(
        "one", "other"
    ).alias("skill_b")
    return pairs.select("batch_id", *sorted_names, *_MEASURE_COLUMNS)


def _compute_running_totals(deltas: DataFrame, batches: DataFrame) -> DataFrame:
    """Compute running totals per skill pair, forward-filling batches in which the pair has no delta."""
    pair_window = Window.partitionBy(*_PAIR_KEYS).orderBy("batch_id")
    running_totals = deltas.withColumns(
        {
            **{name: F.sum(name).over(pair_window) for name in _MEASURE_COLUMNS},
            "until": F.lead("batch_id").over(pair_window),
            "batches": batches.agg(F.collect_set("batch_id")).scalar(),
        }
    )
    batches_in_range = F.filter(
        "batches",
        lambda x: ~((x < F.col("batch_id")) | (x >= F.col("until"))).eqNullSafe(True),
    )
    return running_totals.select(
        F.explode(batches_in_range).alias("batch_id"), *_PAIR_KEYS, *_MEASURE_COLUMNS
    )


def _sum_deltas(deltas: DataFrame) -> DataFrame:
    totals = deltas.groupBy(*_PAIR_KEYS).agg(
        *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS)
    )
    return totals.filter(F.col("postings_count") > 0)


def _commit_totals(txn: Change, deltas: DataFrame) -> Snapshot:
    txn.replace("skill_totals", _sum_deltas(deltas))
    txn.progress["skill_totals"] = txn.version
    return txn.commit()
