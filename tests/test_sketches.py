"""Tests comparing sketch-based approximations with exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from hireloom.reports import sketches
from hireloom.sources.store import TableStore
from tests.support import in_any_order, fetch_sql_rows, collect_tuples

POSTING_SKILLS_JOIN = (
    "postings JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id)"
)


def index_by_group_key(rows):
    return {row[:2]: row[2:] for row in rows}


def assert_counts_and_estimates_match(result, exact):
    assert result.keys() == exact.keys()
    for key, (count, *exact_values) in exact.items():
        assert result[key][0] == count
        for estimate, exact_value in zip(result[key][1:], exact_values, strict=True):
            assert abs(estimate - exact_value) <= 0.03 * exact_value


def test_hiring_companies(spark, data_dir):
    sql = f"""
        SELECT skill_name, date_trunc('month', posted_date)::DATE, count(*), count(DISTINCT company_id)
        FROM {POSTING_SKILLS_JOIN} WHERE posted_date IS NOT NULL GROUP BY ALL"""
    result_df = sketches.run_approx_hiring_companies(spark, data_dir)
    assert_counts_and_estimates_match(
        index_by_group_key(collect_tuples(result_df)),
        index_by_group_key(fetch_sql_rows(data_dir, sql)),
    )


def test_feed_reach(spark, data_dir):
    sql = """
        SELECT DISTINCT source, batch_id, count(*) OVER batch, count(DISTINCT posting_id) OVER batch,
               count(DISTINCT posting_id) OVER (PARTITION BY source ORDER BY batch_id)
        FROM raw_postings WINDOW batch AS (PARTITION BY source, batch_id)"""
    result_df = sketches.run_approx_feed_reach(spark, data_dir)
    assert_counts_and_estimates_match(
        index_by_group_key(collect_tuples(result_df)),
        index_by_group_key(fetch_sql_rows(data_dir, sql)),
    )


def test_reach_sketches_have_bounded_size_and_ignore_order_duplicates_and_redelivery(
    spark, store, tmp_path
):
    raw_df = spark.range(300_000).selectExpr(
        "'board' AS source",
        "id div 150000 AS batch_id",
        "string(id % 200000) AS posting_id",
    )
    full_load_df = sketches.update_reach_summaries(
        TableStore(spark, str(tmp_path / "other")), raw_df.coalesce(1)
    )
    for batch_id in (0, 1, 1):
        incremental_df = sketches.update_reach_summaries(
            store, raw_df.union(raw_df).filter(F.col("batch_id") == batch_id)
        )
    estimates = in_any_order(
        sketches.approx_feed_reach(incremental_df).drop("rows_in_raw")
    )
    assert estimates == in_any_order(
        sketches.approx_feed_reach(full_load_df).drop("rows_in_raw")
    )
    assert abs(estimates[-1][-1] - 200_000) < 6_000
    assert all(len(row.postings) < 17_000 for row in incremental_df.collect())


def test_salary_percentiles(spark, data_dir):
    sql = f"""
        SELECT location_clean, skill_name, list(salary_max_lpa ORDER BY salary_max_lpa)
        FROM {POSTING_SKILLS_JOIN} WHERE salary_max_lpa IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""
    exact = index_by_group_key(fetch_sql_rows(data_dir, sql))
    result = index_by_group_key(
        collect_tuples(sketches.run_approx_salary_percentiles(spark, data_dir))
    )
    assert result.keys() == exact.keys()
    for key, (salaries,) in exact.items():
        count, *estimates = result[key]
        assert count == len(salaries)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            ranks = range(
                bisect_left(salaries, estimate) + 1,
                bisect_right(salaries, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def assert_heavy_hitter_companies(result_df, counts):
    total = sum(counts.values())
    estimates = {
        company: estimate
        for company, estimate, row_count in collect_tuples(result_df)
        if row_count == total
    }
    assert {
        name for name, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    assert all(
        counts[name] >= 0.004 * total
        and abs(estimates[name] - counts[name]) <= 0.001 * total
        for name in estimates
    )


def test_top_advertisers(spark, data_dir):
    counts = dict(
        fetch_sql_rows(
            data_dir,
            "SELECT company, count(*) FROM raw_postings WHERE company IS NOT NULL GROUP BY ALL",
        )
    )
    assert_heavy_hitter_companies(
        sketches.run_approx_top_advertisers(spark, data_dir), counts
    )


def test_top_advertisers_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "if(id % 200 = 1, 'edge', if(id % 300 = 2, 'light', if(id % 4 = 0, 'flood', string(id))))"
    raw_df = spark.range(120_000).selectExpr(f"{company_expr} AS company")
    assert_heavy_hitter_companies(
        sketches.approx_top_advertisers(raw_df),
        dict(collect_tuples(raw_df.groupBy("company").count())),
    )
