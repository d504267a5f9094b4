"""Tests for the warehouse state after load and maintenance jobs."""

import csv
import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hireloom.operators.integrity import check_integrity
from hireloom.plans import (
    csv_load_sql,
    history,
    history_sql,
    mart,
    publishing,
    saved_queries,
    totals,
)
from hireloom.plans.csv_load import full_load, strict_load
from hireloom.plans.load import load_feed, read_stored_postings
from hireloom.plans.upkeep import (
    backfill_stored_postings,
    cascade_delete,
    retag_stored_postings,
)
from hireloom.schemas import WAREHOUSE_SCHEMAS
from hireloom.sources.csv_feed import unpack_files
from hireloom.sources.scratch import materialize
from hireloom.sources.store import TableStore
from hireloom.sources.tables import read_table
from hireloom.warehouse import Warehouse, shallow_clone_warehouse, init_warehouse
from tests.support import (
    assert_matches_sql,
    feed,
    in_any_order,
    build_job_warehouse,
    spark_settings,
    table,
    collect_tuples,
    write_tables,
)

RUN_TIME = datetime(2025, 3, 9, 2, 30)


def collect_tables(warehouse):
    return {name: in_any_order(df) for name, df in warehouse.tables().items()}


def get_integrity_violations(warehouse):
    return in_any_order(check_integrity(warehouse).filter("violations > 0"))


def csv_folder(path, *bodies):
    path.mkdir()
    for file_id, body in enumerate(bodies, 1):
        (path / f"{file_id}.csv").write_text(
            f"posting_id,title,company,salary_range,description\n{body}"
        )
    return str(path)


def test_init_creates_empty_tables_with_expected_schemas(store):
    store.publish({"postings": store.spark.range(1)})
    tables = Warehouse.of(init_warehouse(store)).tables()
    assert {name: df.schema for name, df in tables.items()} == WAREHOUSE_SCHEMAS
    assert all(df.isEmpty() for df in tables.values())


def test_single_pass_load_matches_incremental_loads(spark, awkward, dictionaries):
    raw_df = read_table(spark, awkward, "raw_postings")
    single_pass_warehouse = Warehouse.of(
        load_feed(
            shallow_clone_warehouse(spark, awkward),
            raw_df.repartition(7),
            dictionaries,
            run_time=RUN_TIME,
        )
    )
    incremental_store = shallow_clone_warehouse(spark, awkward)
    for (batch_id,) in sorted(collect_tuples(raw_df.select("batch_id").distinct())):
        load_feed(
            incremental_store,
            raw_df.filter(F.col("batch_id") == batch_id),
            dictionaries,
            run_time=RUN_TIME,
        )
    assert collect_tables(Warehouse.of(incremental_store.snapshot())) == collect_tables(
        single_pass_warehouse
    )
    assert get_integrity_violations(single_pass_warehouse) == []


def test_load_avoids_shuffling_descriptions_and_writes_zstd_files(
    spark, sample, dictionaries, monkeypatch, capsys
):
    original_init = DataFrameWriter.__init__

    def init_with_explain(writer, df):
        df.explain("formatted")
        original_init(writer, df)

    raw_df = materialize(read_table(spark, sample, "raw_postings").repartition(4))
    monkeypatch.setattr(DataFrameWriter, "__init__", init_with_explain)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        snapshot = load_feed(
            shallow_clone_warehouse(spark, sample), raw_df, dictionaries
        )
    shuffle_inputs = re.findall(r"\d\) Exchange\n(.*)", capsys.readouterr().out)
    assert shuffle_inputs and not any(
        re.search(r"\bdescription#", columns) for columns in shuffle_inputs
    )
    assert {
        file.split(".")[-2] for file in snapshot.added("postings").inputFiles()
    } == {"zstd"}


@pytest.mark.parametrize(
    ("threshold", "feed_scans"), [("-1", 1), ("10m", 2)], ids=["shuffled", "broadcast"]
)
def test_load_rescans_feed_ids_only_to_avoid_shuffling_stored_postings(
    spark, dictionaries, written_plans, tmp_path, threshold, feed_scans
):
    stored_postings = [
        {"posting_id": posting_id, "title": "Old"}
        for posting_id in ("A", "A", "Z", None)
    ]
    store = shallow_clone_warehouse(
        spark, write_tables(tmp_path, postings=stored_postings)
    )
    feed_rows = [
        ("A", "Known", 1),
        ("B", "First", 1),
        ("B", "Copy", 1),
        ("B", "Later", 2),
        ("", "Blank", 1),
    ]
    feed_rows += [
        (None, "No id", 1),
        (None, None, 2),
        ("C", None, 1),
        ("C", "Titled", 2),
    ]
    raw_df = feed(
        spark,
        *(
            dict(zip(("posting_id", "title", "batch_id"), row, strict=True))
            for row in feed_rows
        ),
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with spark_settings(spark, settings):
        snapshot = load_feed(store, raw_df, dictionaries)

    added_df = snapshot.added("postings").select("posting_id", "title")
    assert in_any_order(added_df) == [("", "Blank"), ("B", "First"), ("C", "Titled")]
    quarantined_df = snapshot.read("quarantined_rows").select("ingest_seq", "reason")
    assert in_any_order(quarantined_df) == [
        (5, "missing_id"),
        (6, "missing_id"),
        (7, "missing_title"),
    ]
    (anti_join_plan,) = [
        plan
        for plan in written_plans
        if re.search(r"Join \[posting_id.*LeftAnti", plan)
    ]
    assert (
        len(re.findall(r"FileScan parquet \[[^]]*title#", anti_join_plan)) == feed_scans
    )
    assert any(
        "PushedFilters: [Or(IsNull(posting_id),IsNull(title))" in plan
        for plan in written_plans
    )


def test_existing_posting_keeps_its_fields_and_gains_skills(spark, store, dictionaries):
    load_feed(
        store,
        feed(spark, {"posting_id": "A", "description": "SQL"}),
        dictionaries,
        run_time=RUN_TIME,
    )
    second_feed_df = feed(
        spark,
        {"posting_id": "A", "description": "Python", "company": "Late"},
        {},
        {"posting_id": "B", "title": None},
    )
    snapshot = load_feed(store, second_feed_df, dictionaries)
    assert collect_tuples(
        snapshot.read("postings").select("description", "company_id", "loaded_at")
    ) == [("SQL", None, RUN_TIME)]
    assert collect_tuples(read_stored_postings(snapshot).select("skills")) == [
        ("Python|SQL",)
    ]
    assert collect_tuples(Warehouse.of(snapshot).companies) == [(1, "Late")]
    assert set(
        collect_tuples(snapshot.read("quarantined_rows").select("ingest_seq", "reason"))
    ) == {
        (1, "missing_id"),
        (2, "missing_title"),
    }


def test_failed_full_load_propagates_error_and_leaves_warehouse_unchanged(
    spark, store, dictionaries, tmp_path
):
    initial_snapshot = full_load(
        store,
        csv_folder(tmp_path / "old", "A,Analyst,Acme,,SQL\nB,a,b,c,d,e"),
        dictionaries,
    )
    assert collect_tuples(initial_snapshot.read("quarantined_records")) == [
        (1, "B,a,b,c,d,e", "too_many_fields")
    ]
    assert collect_tuples(
        Warehouse.of(initial_snapshot).load_log.drop("run_timestamp")
    ) == [(1, 1, 1, 0, 1, 0, "Automated ETL run")]

    def fail_on_postings_write(table_name):
        if table_name == "postings":
            raise OSError("no space left")

    with pytest.raises(OSError, match="no space left"):
        full_load(
            TableStore(spark, store.location, on_write=fail_on_postings_write),
            csv_folder(tmp_path / "new", "Z,Chef"),
            dictionaries,
        )
    assert collect_tables(Warehouse.of(store.snapshot())) == collect_tables(
        Warehouse.of(initial_snapshot)
    )


def test_full_load_supports_hadoop_file_system_uris(spark, awkward, dictionaries):
    unpack_files(read_table(spark, awkward, "feed_files"), "viewfs://cluster/data/feed")
    snapshot = full_load(
        TableStore(spark, "viewfs://cluster/data/store"),
        "viewfs://cluster/data/feed",
        dictionaries,
    )
    assert_matches_sql(
        read_stored_postings(snapshot).drop("inserted_batch"),
        csv_load_sql.POSTINGS_FROM_FILES,
        awkward,
    )


def test_strict_load_writes_nothing_from_rejected_files(store, dictionaries, tmp_path):
    csv_bodies = (
        "A,Analyst,Ghost,1000,Looker\nB,,Ghost,,",
        "",
        "A,Analyst,Acme,5,SQL\nA,,,9999,",
        "A,Analyst,Ghost,999.995,R",
    )
    assert in_any_order(
        strict_load(store, csv_folder(tmp_path / "in", *csv_bodies), dictionaries)
    ) == [
        (1, "rejected", "missing_title", 0),
        (2, "loaded", None, 0),
        (3, "loaded", None, 1),
        (4, "rejected", "salary_overflow", 0),
    ]
    tables = collect_tables(Warehouse.of(store.snapshot()))
    assert (tables["companies"], tables["skills"]) == (
        [(1, "Acme")],
        [(1, "SQL", "Database")],
    )
    assert [row[2] for row in tables["load_log"]] == [0, 2]


def test_cascade_delete_preserves_referential_integrity_and_is_idempotent(
    spark, awkward
):
    store = shallow_clone_warehouse(spark, awkward)
    requests_df = read_table(spark, awkward, "removal_requests")
    after_delete = Warehouse.of(cascade_delete(store, requests_df))
    assert {
        name: df.schema for name, df in after_delete.tables().items()
    } == WAREHOUSE_SCHEMAS
    assert get_integrity_violations(after_delete) == []
    assert collect_tables(
        Warehouse.of(cascade_delete(store, requests_df))
    ) == collect_tables(after_delete)


def test_retagging_is_idempotent(spark, awkward, dictionaries):
    store = shallow_clone_warehouse(spark, awkward)
    assert (
        not retag_stored_postings(store, dictionaries)
        .filter("status = 'added'")
        .isEmpty()
    )
    assert (
        retag_stored_postings(store, dictionaries).filter("status = 'added'").isEmpty()
    )
    assert get_integrity_violations(Warehouse.of(store.snapshot())) == []


def test_backfill_fills_missing_fields_with_first_valid_value_and_is_idempotent(
    spark, store, dictionaries
):
    load_feed(
        store,
        feed(
            spark, {"posting_id": "A", "posted_date": "2025-01-01", "description": " "}
        ),
        dictionaries,
    )
    updates = [
        {"salary_range": "5000", "posted_date": "2025-02-02"},
        {"salary_range": "4-6"},
        {"salary_range": "9"},
    ]
    raw_df = feed(
        spark,
        *({"posting_id": "A"} | row for row in updates),
        {"posting_id": "B", "description": "New"},
    )
    snapshot = backfill_stored_postings(store, raw_df)
    postings_df = snapshot.read("postings").select(
        "posted_date", "salary_min_lpa", "salary_max_lpa", "description"
    )
    assert collect_tuples(postings_df) == [(date(2025, 1, 1), 4, 6, " ")]
    assert collect_tuples(snapshot.added("backfills")) == [("A", "salary")]
    assert backfill_stored_postings(store, raw_df).added("backfills").isEmpty()


def test_totals_remain_correct_after_intervening_load(spark, store, dictionaries):
    init_warehouse(store)
    initial_df = feed(
        spark, {"posting_id": "A", "description": "R", "salary_range": "4"}
    )
    totals.load_with_totals(store, initial_df, dictionaries)
    load_feed(
        store, feed(spark, {"posting_id": "B", "description": "SQL"}), dictionaries
    )
    update_df = feed(
        spark, {"posting_id": "A", "description": "SQL", "salary_range": "99"}
    )
    totals_df = totals.with_mean_salary(
        totals.load_with_totals(store, update_df, dictionaries).read("skill_totals")
    )
    assert in_any_order(totals_df) == [
        ("R", "R", 1, 1, 4.0),
        ("R", "SQL", 1, 1, 4.0),
        ("SQL", "SQL", 2, 1, 4.0),
    ]


def test_integrity_check_counts_each_violation_type(spark):
    warehouse = build_job_warehouse(
        spark,
        {"skills": ["SQL", "SQL"]},
        {"posting_id": "P0000", "title": None, "skills": ["R"]},
        {"company_id": 4},
    )
    unnamed_companies_df = table(
        spark, "companies", [{"company_id": 1}, {"company_id": 2}]
    )
    assert get_integrity_violations(
        Warehouse(**warehouse.tables() | {"companies": unnamed_companies_df})
    ) == [
        ("companies", "company_name", "not_null", 2),
        ("posting_skills", "posting_id", "foreign_key", 1),
        ("posting_skills", "posting_id,skill_id", "unique", 1),
        ("postings", "company_id", "foreign_key", 1),
        ("postings", "posting_id", "unique", 1),
        ("postings", "title", "not_null", 1),
    ]


@pytest.mark.parametrize("min_hot_rows", [1, 10**9], ids=["sliced", "whole"])
def test_incremental_history_matches_full_rebuild(spark, awkward, store, min_hot_rows):
    raw_df = read_table(spark, awkward, "raw_postings")
    for batch_filter in ("batch_id <= 2", "batch_id >= 2"):
        history.update_history(store, raw_df.filter(batch_filter), min_hot_rows)
    assert_matches_sql(
        history.update_history(store, raw_df), history_sql.POSTING_VERSIONS, awkward
    )


@pytest.mark.parametrize(
    "withheld",
    ["batch_id = 2", "batch_id = 2 AND ingest_seq % 2 = 0"],
    ids=["batch", "rows"],
)
def test_history_rejects_late_arriving_rows_until_rebuilt(
    spark, awkward, store, withheld
):
    raw_df = read_table(spark, awkward, "raw_postings")
    history.update_history(store, raw_df.filter(f"NOT ({withheld})"))
    with pytest.raises(history.LateBatchError, match="Batch 2"):
        history.update_history(store, raw_df.filter("batch_id = 2"))
    assert_matches_sql(
        history.update_history(store, raw_df, rebuild=True),
        history_sql.POSTING_VERSIONS,
        awkward,
    )


def test_mart_refresh_overwrites_previous_mart(spark, store, dictionaries):
    mart.refresh_mart(
        store, feed(spark, {"posting_id": "Old", "description": "R"}), dictionaries
    )
    refreshed_mart = mart.refresh_mart(
        store,
        feed(spark, {"posting_id": "New", "description": "SQL"}, {}, {}),
        dictionaries,
    )
    assert collect_tuples(refreshed_mart.skills) == [("New", "SQL", "Database")]
    assert collect_tuples(refreshed_mart.counters) == [(3, 2, 1, 2, 1)]
    assert collect_tuples(mart.get_mart_skill_gap(refreshed_mart, held=[])) == [
        ("SQL", 1, "GAP")
    ]


def test_dashboard_refresh_reuses_output_paths_and_pivots_on_custom_catalog(
    spark, tmp_path
):
    catalog_df = table(
        spark, "skill_catalog", [{"skill_name": "Rust"}, {"skill_name": "Go"}]
    )
    for num_postings in (9, 5):
        publishing.refresh_dashboard(
            build_job_warehouse(spark, *[{"skills": ["Go", "Rust"]}] * num_postings),
            tmp_path,
            catalog=catalog_df,
        )
    matrix_df = spark.read.parquet(str(tmp_path / "skill_pair_matrix"))
    assert [row.asDict() for row in matrix_df.collect()] == [
        {"skill_a": "Go", "go": None, "rust": 5}
    ]


def test_registered_views_support_ad_hoc_sql(spark):
    publishing.register_views(build_job_warehouse(spark, {"skills": ["SQL", "R"]}, {}))
    counts_df = spark.sql(
        "SELECT count(*), count(skill_name), (SELECT count(*) FROM postings) FROM posting_model"
    )
    assert collect_tuples(counts_df) == [(3, 2, 2)]


def test_each_query_result_is_saved_with_its_own_schema(spark, tmp_path):
    script = r"""
    -- it's; a comment
    SELECT 'a;\'b' AS `c;d`, r'\' AS raw FROM skills;;
    /* one; /* nested; */ still; */
    WITH none AS (SELECT * FROM postings WHERE false) SELECT posted_date FROM none -- end
    ; -- nothing more
    """
    saved_results = saved_queries.save_sql_results(
        build_job_warehouse(spark, {"skills": ["SQL"]}), script, str(tmp_path)
    )
    first_df, second_df = (
        spark.read.parquet(str(tmp_path / name)) for name in saved_results.tables
    )
    assert first_df.first().asDict() == {"c;d": "a;'b", "raw": "\\"}
    assert second_df.dtypes == [("posted_date", "date")] and second_df.isEmpty()


@pytest.mark.parametrize(
    ("query", "error"),
    [
        ("SELECT nope", "UNRESOLVED"),
        ("SELECT 1 / skill_id FROM skills", "DIVIDE"),
        ("DROP VIEW skills", "SYNTAX"),
    ],
)
def test_query_error_reports_position_in_script(spark, tmp_path, query, error):
    with pytest.raises(Exception, match=f"(?s){error}.*query_2"):
        saved_queries.save_sql_results(
            build_job_warehouse(spark, {"skills": ["SQL"]}),
            f"SELECT 1; {query}",
            str(tmp_path),
        )
    assert not list(tmp_path.glob("query_*"))
