"""Tests for report thresholds, tie-breaking and rounding, using hand-calculated expected values."""

from datetime import date, timedelta

from hireloom.reports import (
    demand,
    employers,
    kpis,
    pairs,
    pay,
    quality,
    seekers,
    trends,
)
from tests.support import in_any_order, build_job_warehouse, table, collect_tuples


def test_skill_pairs_require_five_postings_and_list_lower_id_first(spark):
    warehouse = build_job_warehouse(
        spark, *[{"skills": ["SQL", "AWS"]}] * 5, *[{"skills": ["R", "SQL"]}] * 4
    )
    assert collect_tuples(pairs.skill_pairs(warehouse)) == [("SQL", "AWS", 5)]


def test_salary_by_skill_requires_ten_postings_with_salary(spark):
    warehouse = build_job_warehouse(
        spark,
        *[{"skills": ["SQL", "R"], "pay": 6}] * 9,
        {"skills": ["SQL"], "pay": 8.5},
        {"skills": ["R"]}
    )
    assert collect_tuples(pay.salary_by_skill(warehouse)) == [("SQL", 10, 6.3, 6.3)]


def test_salary_by_combo_uses_first_match_and_ranks_by_unrounded_mean(spark):
    warehouse = build_job_warehouse(
        spark,
        {"skills": ["Python", "SQL", "Power BI"], "pay": 7.04},
        {"skills": ["SQL", "Git"], "pay": 7.04},
        {"skills": ["Python"], "pay": 7.01},
        {"pay": 50},
    )
    expected = [
        ("Other combo", 1, 7.0, 3),
        ("Python + SQL", 1, 7.0, 1),
        ("SQL only", 1, 7.0, 1),
    ]
    assert collect_tuples(pay.salary_by_combo(warehouse)) == expected


def test_location_demand_counts_all_postings_but_averages_non_null_salaries(spark):
    pune = {"location_clean": "Pune"}
    warehouse = build_job_warehouse(
        spark,
        pune | {"pay": 8.1},
        pune | {"pay": 8.2},
        pune,
        {},
        {"location_clean": ""},
    )
    assert collect_tuples(demand.location_demand(warehouse)) == [
        ("Pune", 3, 8.2),
        ("", 1, None),
        (None, 1, None),
    ]


def test_skill_gap_breaks_top_k_ties_by_code_point_and_deduplicates_held_skills(spark):
    warehouse = build_job_warehouse(spark, {"skills": ["dbt", "Airflow", "AWS"]})
    expected = [("AWS", 1, "Already have"), ("Airflow", 1, "GAP - not yet on resume")]
    assert (
        collect_tuples(demand.skill_gap(warehouse, ["AWS", "AWS", "airflow"], k=2))
        == expected
    )


def test_load_history_reports_duplicate_percentage(spark):
    log = [
        {"load_id": 1, "rows_in_raw": 787, "duplicates_removed": 37},
        {"load_id": 2, "rows_in_raw": 0, "duplicates_removed": 0},
    ]
    assert collect_tuples(
        quality.load_history(build_job_warehouse(spark, load_log=log)).select(
            "dupe_pct"
        )
    ) == [(None,), (4.7,)]


def test_growth_across_an_empty_month(spark):
    warehouse = build_job_warehouse(
        spark,
        *(
            {"posted_date": date(2024, month, 28)}
            for month in [1] * 2 + [2] * 3 + [4] * 4
        ),
        {}
    )
    monthly_rows = trends.monthly_growth(warehouse).orderBy("month").collect()
    assert [row.growth for row in monthly_rows] == [None, 0.5, -1.0, None]


def test_declining_forecast_is_clamped_at_zero(spark):
    postings = (
        {"posted_date": date(2024, month, 1), "skills": ["VBA"]}
        for month in [1] * 7 + [2] * 5 + [3] * 3
    )
    forecast_df = trends.forecast_skill_demand(
        build_job_warehouse(spark, *postings), history=3, ahead=2
    )
    assert in_any_order(forecast_df) == [
        ("VBA", date(2024, 4, 1), -2.0, 1.0),
        ("VBA", date(2024, 5, 1), -2.0, 0.0),
    ]


def test_measures_count_a_posting_once_under_any_filter(spark):
    warehouse = build_job_warehouse(
        spark,
        {"skills": ["SQL", "R"], "pay": 10},
        {"skills": ["R"], "pay": 4},
        {"skills": ["R"]},
        {"pay": 99},
    )
    group_cols = ["skill_category", "company_name", "month"]
    assert collect_tuples(kpis.headline_measures(warehouse, group_cols)) == [
        (None, None, None, 3, 7.0, 2 / 3)
    ]


def test_measures_count_a_posting_once_despite_duplicate_skill_links(spark):
    warehouse = build_job_warehouse(
        spark, {"skills": ["SQL", "SQL"], "pay": 10}, {"skills": ["SQL"], "pay": 4}
    )
    expected = [("category", None, 2, 7.0, 1.0), ("skill", "SQL", 2, 7.0, 1.0)]
    assert in_any_order(kpis.kpis_by_skill_filter(warehouse)) == expected


def test_repost_chain_splits_when_gap_exceeds_45_days(spark):
    posting = {"company_id": 1, "location_clean": "Pune"}
    warehouse = build_job_warehouse(
        spark,
        *(
            posting | {"posted_date": date(2024, 1, 1) + timedelta(day)}
            for day in (45, 0, 90, 136)
        ),
        posting
    )
    assert in_any_order(employers.repost_chains(warehouse)) == [
        ("P0000", "P0001", 1, 3),
        ("P0001", "P0001", 0, 3),
        ("P0002", "P0001", 2, 3),
        ("P0003", "P0003", 0, 1),
        ("P0004", "P0004", 0, 1),
    ]


def test_company_names_are_grouped_transitively_by_posting_id_and_normalized_name(
    spark,
):
    observations = [
        ("1", "Acme"),
        ("1", "Acme Ltd"),
        ("2", "ACME-LTD."),
        ("2", "Apex"),
        ("3", "Apex"),
        (None, "?"),
        (None, "!"),
    ]
    raw_df = table(
        spark,
        "raw_postings",
        [
            {"posting_id": posting_id, "company": name}
            for posting_id, name in observations
        ],
    )
    groups_df = employers.company_name_groups(
        raw_df, table(spark, "companies", [{"company_name": "acme"}])
    )
    assert dict(collect_tuples(groups_df.select("group_name", "group_size"))) == {
        "Apex": 5,
        "?": 1,
        "!": 1,
    }


def test_learning_path_stops_when_no_single_skill_adds_a_matching_posting(spark):
    skill_sets = (
        ["SQL"],
        ["SQL", "R"],
        ["SQL", "R", "Git"],
        ["SQL", "R", "Git"],
        ["AWS", "GCP"],
    )
    path_df = seekers.skill_learning_path(
        build_job_warehouse(spark, *({"skills": skills} for skills in skill_sets)),
        held=["SQL"],
    )
    assert collect_tuples(path_df) == [(1, "R", 1, 2), (2, "Git", 2, 4)]


def test_demand_rank_and_monthly_growth_grouped_by_location(spark):
    january, february, march, april = (date(2024, month, 1) for month in (1, 2, 3, 4))
    pune_rows = [(january, ["SQL", "R"]), (january, ["SQL", "R"]), (february, ["Git"])]
    postings = [
        {"location_clean": "Pune", "posted_date": day, "skills": skills}
        for day, skills in pune_rows
    ]
    warehouse = build_job_warehouse(
        spark, *postings, {"posted_date": april, "skills": ["Git"]}
    )
    assert in_any_order(demand.skill_demand_rank(warehouse, by=["location_clean"])) == [
        ("Pune", "Git", 1, 3),
        ("Pune", "R", 2, 1),
        ("Pune", "SQL", 2, 1),
        (None, "Git", 1, 1),
    ]
    assert in_any_order(trends.monthly_growth(warehouse, by=["location_clean"])) == [
        ("Pune", january, 2, None, None),
        ("Pune", february, 1, 2, -0.5),
        ("Pune", march, 0, 1, -1.0),
        (None, april, 1, 0, None),
    ]
