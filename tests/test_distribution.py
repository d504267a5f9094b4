"""Tests for skew-handling operators and for query plans that minimize scans and shuffles."""

import re
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from hireloom.operators import audit, cleaning, dedup
from hireloom.operators.components import connected_components
from hireloom.operators.ordering import with_position
from hireloom.operators.skew import (
    build_hot_key_filter,
    lookup_join,
    salted_many_to_many_join,
    add_salt,
)
from hireloom.operators.skill_sets import aggregate_skill_sets
from hireloom.plans import mart
from hireloom.plans.publishing import build_analysis_reports
from hireloom.reports import employers, employers_sql, kpis, pay, trends
from hireloom.schemas import WAREHOUSE_SCHEMAS
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import broadcast_if_small, create_local_table, read_table
from hireloom.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    in_any_order,
    build_job_warehouse,
    spark_settings,
    collect_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "9",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("size", [0, 3, 5000])
def test_positions_are_consecutive_across_partitions(spark, size):
    with spark_settings(spark, NO_COALESCE_CONF):
        numbered_df = with_position(spark.range(size).orderBy(F.desc("id")))
    assert sorted(collect_tuples(numbered_df)) == [
        (row_id, size - row_id) for row_id in range(size)
    ]


def test_salting_splits_hot_keys_and_preserves_join_results(spark):
    left_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 1000) AS key"
    )
    right_df = spark.range(1500).selectExpr("id % 500 AS key", "id AS partner")
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        salted_df, replicated_df = add_salt(left_df, right_df, ["key"], "id")
        assert (
            salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0]
            < 30_000 / 16
        )
        assert replicated_df.count() < 1500 + 3 * 16
        joined_df = salted_many_to_many_join(left_df, right_df, ["key"], "id")
        assert (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
            < joined_df.count() / 4
        )
        assert in_any_order(joined_df) == in_any_order(left_df.join(right_df, "key"))
        left_joined_df = lookup_join(
            left_df, right_df, ["key"], "id", "left", max_rows=10
        )
        assert in_any_order(left_joined_df) == in_any_order(
            left_df.join(right_df, "key", "left")
        )


def test_hot_key_filter_matches_only_skewed_keys(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, id % 50) AS key")
    assert collect_tuples(df.filter(build_hot_key_filter(df, "key")).distinct()) == [
        (None,)
    ]
    assert build_hot_key_filter(df.dropna(), "key") is None


def test_repost_chains_match_sql_when_hot_keys_are_split(spark, awkward):
    with spark_settings(spark, NO_COALESCE_CONF):
        warehouse = Warehouse.read(spark, awkward)
        eligible_df = warehouse.postings.dropna(
            subset=[*employers.VACANCY_KEYS, "posted_date"]
        )
        assert (
            build_hot_key_filter(eligible_df, *employers.VACANCY_KEYS, min_rows=1)
            is not None
        )
        assert_matches_sql(
            employers.repost_chains(warehouse, min_hot_rows=1),
            employers_sql.REPOST_CHAINS,
            awkward,
        )


def test_reports_on_shared_aggregates_do_not_reshuffle_by_posting_id(
    spark, sample, plan_of
):
    warehouse = Warehouse.read(spark, sample)
    with spark_settings(spark, NO_BROADCAST_CONF):
        for report_df in build_analysis_reports(
            warehouse, materialize(aggregate_skill_sets(warehouse)), []
        ).values():
            assert not re.search(r"hashpartitioning\(.*posting_id", plan_of(report_df))


@pytest.mark.parametrize("report", [kpis.posting_model, pay.salary_outliers])
def test_aqe_splits_skewed_join_when_broadcast_is_disabled(spark, plan_of, report):
    def build_skewed_column(hot_value, other_values):
        return F.when(F.col("id") % 3 == 0, hot_value).otherwise(other_values)

    columns = {
        "posting_id": F.md5(F.col("id").cast("string")),
        "company_id": build_skewed_column(1, F.col("id") % 500),
        "location_clean": build_skewed_column(
            "Pune", (F.col("id") % 500).cast("string")
        ),
        "salary_max_lpa": F.when(F.col("id") == 0, 99).otherwise(5),
    }
    warehouse = replace(
        build_job_warehouse(spark, {"skills": ["SQL"]}),
        postings=spark.range(12_000, numPartitions=8)
        .withColumns(columns)
        .to(WAREHOUSE_SCHEMAS["postings"]),
        companies=spark.range(500).selectExpr(
            "id AS company_id", "string(id) AS company_name"
        ),
    )
    with spark_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        result_df = report(warehouse)
        result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_lookup_table_is_broadcast_only_within_row_limit(spark, plan_of):
    with spark_settings(spark, NO_BROADCAST_CONF):
        plans = [
            plan_of(
                spark.range(99).join(broadcast_if_small(spark.range(size), 10), "id")
            )
            for size in (10, 11)
        ]
    assert ["BroadcastHashJoin" in plan for plan in plans] == [True, False]


def test_connected_components_handles_long_paths_and_star_graph(spark):
    path_nodes = Random(5).sample(range(100, 160), 60)
    edges = [(n, n + 1) for n in range(40)] + list(
        zip(path_nodes, path_nodes[1:], strict=False)
    )
    edges += [(9999, leaf) for leaf in range(1000, 3000)] + [
        (500, 500),
        (0, 1),
        (None, 7),
    ]
    root_by_node = dict(
        collect_tuples(
            connected_components(create_local_table(spark, edges, "a long, b long"))
        )
    )
    expected_components = {
        0: range(1, 41),
        100: range(101, 160),
        1000: [*range(1001, 3000), 9999],
    }
    assert root_by_node == {
        node: root for root, nodes in expected_components.items() for node in nodes
    }


def test_deduplication_uses_partial_aggregation_and_one_shuffle(spark, sample, plan_of):
    plan = plan_of(dedup.run_dedup_keep_first(spark, sample))
    assert (
        "partial_min_by" in plan
        and "Window" not in plan
        and len(re.findall(r"\d\) Exchange", plan)) == 1
    )


def test_cleaning_uses_one_shuffle_and_no_python_udfs(
    spark, sample, dictionaries, plan_of
):
    plan = plan_of(
        cleaning.clean_postings(read_table(spark, sample, "raw_postings"), dictionaries)
    )
    assert len(re.findall(r"\d\) Exchange", plan)) == 1 and "EvalPython" not in plan


def test_descriptions_are_scanned_for_skills_once(spark, sample, plan_of):
    assert (
        plan_of(mart.run_mart_top_skills(spark, sample)).count("lower(description") == 1
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    plan = plan_of(trends.run_monthly_demand(spark, sample))
    assert (
        "ReadSchema: struct<posted_date:date>" in plan
        and "IsNotNull(posted_date)" in plan
    )
    plan = plan_of(pay.run_salary_by_skill(spark, sample))
    assert "description" not in plan and "IsNotNull(salary_min_lpa)" in plan


def test_audit_does_not_shuffle_free_text_columns(spark, sample, plan_of):
    shuffle_inputs = re.findall(
        r"\d\) Exchange\n(.*)", plan_of(audit.run_audit_batches(spark, sample))
    )
    assert shuffle_inputs and not any(
        re.search(r"\b(description|salary_range)#", columns)
        for columns in shuffle_inputs
    )
