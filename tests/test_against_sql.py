"""Every job whose result SQL can state, compared with that SQL on realistic, awkward and empty tables."""

from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from hireloom.concurrency import run_concurrently
from hireloom.models import stacks, stacks_sql
from hireloom.operators import (
    audit,
    audit_sql,
    cleaning,
    cleaning_sql,
    dedup,
    dedup_sql,
    integrity,
    integrity_sql,
    tagging,
    tagging_sql,
)
from hireloom.plans import (
    csv_load,
    csv_load_sql,
    history,
    history_sql,
    load,
    load_sql,
    mart,
    mart_sql,
    publishing,
    publishing_sql,
    recovery,
    recovery_sql,
    saved_queries,
    saved_queries_sql,
    totals,
    totals_sql,
    upkeep,
    upkeep_sql,
)
from hireloom.reports import (
    demand,
    demand_sql,
    employers,
    employers_sql,
    feeds,
    feeds_sql,
    kpis,
    kpis_sql,
    pairs,
    pairs_sql,
    pay,
    pay_sql,
    quality,
    quality_sql,
    seekers,
    seekers_sql,
    trends,
    trends_sql,
)
from hireloom.sources import csv_feed, csv_feed_sql
from hireloom.streaming import (
    ingest,
    ingest_sql,
    listings,
    listings_sql,
    monitors,
    monitors_sql,
)
from tests.support import assert_matches_sql

SQL = {
    audit.run_audit_batches: audit_sql.BATCH_COUNTERS,
    cleaning.run_clean_dates: cleaning_sql.PARSED_DATES,
    cleaning.run_clean_salaries: cleaning_sql.SALARY_BANDS,
    cleaning.run_clean_locations: cleaning_sql.STANDARD_LOCATIONS,
    dedup.run_dedup_keep_first: dedup_sql.FIRST_ROW_PER_BATCH,
    integrity.run_stored_integrity: integrity_sql.STORED_VIOLATIONS,
    tagging.run_tag_skills: tagging_sql.SKILLS_PER_OBSERVATION,
    tagging.run_categorize_skills: tagging_sql.LISTED_SKILL_CATEGORIES,
    csv_feed.run_read_feed_csv: csv_feed_sql.FILE_RECORDS,
    csv_load.run_full_load: csv_load_sql.POSTINGS_FROM_FILES,
    csv_load.run_strict_load: csv_load_sql.FILE_LOAD_STATUSES,
    history.run_posting_versions: history_sql.POSTING_VERSIONS,
    load.run_incremental_load: load_sql.NAMED_POSTINGS_AFTER_LOAD,
    load.run_load_companies: load_sql.COMPANIES_AFTER_LOAD,
    load.run_load_skills: load_sql.SKILLS_AFTER_LOAD,
    load.run_load_postings: load_sql.POSTINGS_AFTER_LOAD,
    load.run_load_posting_skills: load_sql.LINKS_AFTER_LOAD,
    load.run_append_load_log: load_sql.LOG_AFTER_LOAD,
    mart.run_clean_postings: mart_sql.CLEANED_POSTINGS,
    mart.run_flat_mart_refresh: mart_sql.FLAT_MART,
    mart.run_market_summary: mart_sql.MARKET_SUMMARY,
    mart.run_mart_top_skills: mart_sql.TOP_SKILLS,
    mart.run_mart_top_paying_skills: mart_sql.TOP_PAYING_SKILLS,
    mart.run_mart_location_counts: mart_sql.LOCATION_COUNTS,
    mart.run_mart_skill_gap: mart_sql.SKILL_GAP,
    publishing.run_feed_to_reports: publishing_sql.REPORT_SUMMARY,
    publishing.run_dashboard_refresh: publishing_sql.DASHBOARD_SUMMARY,
    recovery.run_recovery_drill: recovery_sql.ROW_COUNTS_PER_RUN,
    upkeep.run_cascade_delete: upkeep_sql.KEYS_AFTER_REMOVALS,
    upkeep.run_retag_stored_postings: upkeep_sql.LINK_STATUSES,
    demand.run_top_skills: demand_sql.TOP_SKILLS,
    demand.run_location_demand: demand_sql.LOCATION_DEMAND,
    demand.run_skill_gap: demand_sql.SKILL_GAP,
    demand.run_skill_demand_rank: demand_sql.SKILL_DEMAND_RANK,
    demand.run_category_demand: demand_sql.CATEGORY_DEMAND,
    demand.run_top_skills_by_location: demand_sql.TOP_SKILLS_BY_LOCATION,
    employers.run_company_hiring_profile: employers_sql.COMPANY_HIRING_PROFILE,
    employers.run_repost_chains: employers_sql.REPOST_CHAINS,
    employers.run_company_name_groups: employers_sql.COMPANY_NAME_GROUPS,
    feeds.run_reconcile_feed_with_store: feeds_sql.FEED_STORE_RECONCILIATION,
    feeds.run_source_scorecard: feeds_sql.SOURCE_SCORECARD,
    feeds.run_source_overlap: feeds_sql.SOURCE_OVERLAP,
    feeds.run_duplicate_conflicts: feeds_sql.DUPLICATE_CONFLICTS,
    feeds.run_unmapped_locations: feeds_sql.UNMAPPED_LOCATIONS,
    kpis.run_total_postings: kpis_sql.TOTAL_POSTINGS,
    kpis.run_avg_max_salary: kpis_sql.AVG_MAX_SALARY,
    kpis.run_salary_disclosure_rate: kpis_sql.SALARY_DISCLOSURE_RATE,
    kpis.run_kpi_cube: kpis_sql.KPI_CUBE,
    kpis.run_kpis_by_skill_filter: kpis_sql.KPIS_BY_SKILL_FILTER,
    kpis.run_posting_model: kpis_sql.POSTING_MODEL,
    pairs.run_skill_pairs: pairs_sql.SKILL_PAIRS,
    pairs.run_top_paying_pairs: pairs_sql.TOP_PAYING_PAIRS,
    pairs.run_skill_pair_matrix: pairs_sql.SKILL_PAIR_MATRIX,
    pairs.run_skill_pair_lift: pairs_sql.SKILL_PAIR_LIFT,
    pairs.run_skill_addon_premium: pairs_sql.SKILL_ADDON_PREMIUM,
    pay.run_salary_by_skill: pay_sql.SALARY_BY_SKILL,
    pay.run_salary_by_combo: pay_sql.SALARY_BY_COMBO,
    pay.run_salary_quartiles_by_skill: pay_sql.SALARY_QUARTILES_BY_SKILL,
    pay.run_salary_outliers: pay_sql.SALARY_OUTLIERS,
    quality.run_load_history: quality_sql.LOAD_HISTORY,
    quality.run_quality_rates: quality_sql.QUALITY_RATES,
    seekers.run_profile_skill_gaps: seekers_sql.PROFILE_SKILL_GAPS,
    seekers.run_profile_next_skill: seekers_sql.PROFILE_NEXT_SKILL,
    seekers.run_skill_learning_path: seekers_sql.SKILL_LEARNING_PATH,
    trends.run_monthly_demand: trends_sql.MONTHLY_DEMAND,
    trends.run_monthly_growth: trends_sql.MONTHLY_GROWTH,
    trends.run_monthly_demand_as_of: trends_sql.MONTHLY_DEMAND_AS_OF,
    trends.run_skill_monthly_trend: trends_sql.SKILL_MONTHLY_TREND,
    trends.run_gap_skill_alerts: trends_sql.GAP_SKILL_ALERTS,
    trends.run_forecast_skill_demand: trends_sql.SKILL_DEMAND_FORECAST,
    stacks.run_frequent_skill_sets: stacks_sql.FREQUENT_SKILL_SETS,
    ingest.run_stream_csv_load: ingest_sql.LOADED_FILES,
    ingest.run_stream_clean_postings: ingest_sql.FIRST_OBSERVATIONS_CLEANED,
    listings.run_stream_listing_spells: listings_sql.LISTING_SESSIONS,
    listings.run_stream_removed_still_listed: listings_sql.REMOVED_STILL_LISTED,
    monitors.run_stream_skill_gap: monitors_sql.SKILL_DEMAND,
    monitors.run_stream_daily_quality: monitors_sql.DAILY_QUALITY,
    totals.run_maintain_skill_totals: totals_sql.TOTALS_AFTER_EACH_CHANGE,
    upkeep.run_backfill_stored_postings: upkeep_sql.BACKFILLED_POSTINGS,
    saved_queries.run_save_sql_results: saved_queries_sql.EMPLOYER_BREAKDOWNS,
    trends.run_monthly_growth_by_filter: trends_sql.MONTHLY_GROWTH_BY_FILTER,
    demand.run_skill_rank_by_filter: demand_sql.SKILL_RANK_BY_FILTER,
}

# The reports whose order is part of the result.
ORDERED_QUERIES = {
    demand.run_top_skills,
    demand.run_skill_gap,
    demand.run_location_demand,
    pairs.run_skill_pairs,
    pairs.run_top_paying_pairs,
    pay.run_salary_by_skill,
    pay.run_salary_by_combo,
    quality.run_load_history,
    trends.run_monthly_demand,
}

FORBIDDEN_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def explained_writes(monkeypatch):
    """Print the plan of every table that a job writes, since that is where much of its work is done."""
    start_writing = DataFrameWriter.__init__

    def explain_first(writer, rows):
        rows.explain()
        start_writing(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_first)


@pytest.mark.parametrize("job", SQL, ids=lambda job: job.__name__)
def test_result_equals_sql(spark, every_data_dir, job, explained_writes, capsys):
    def compare(data_dir):
        result = job(spark.newSession(), data_dir)
        assert_matches_sql(result, SQL[job], data_dir, ordered=job in ORDERED_QUERIES)
        result.explain()

    run_concurrently(spark, [partial(compare, data_dir) for data_dir in every_data_dir])
    plans = capsys.readouterr().out
    assert plans.count("== Physical Plan ==") >= len(every_data_dir)
    assert not [step for step in FORBIDDEN_PLAN_OPERATORS if step in plans]
