"""DuckDB SQL for the summaries of the published reports and dashboard datasets."""

from hireloom.plans.load_sql import SINGLE_BATCH_FEED, build_load_ctes
from hireloom.reports import (
    demand_sql,
    kpis_sql,
    pairs_sql,
    pay_sql,
    quality_sql,
    trends_sql,
)
from hireloom.schemas import WAREHOUSE_SCHEMAS

# Report name -> (query, sort order, select list for label, quantity and figure).
_REPORTS = {
    "top_skills": (
        demand_sql.TOP_SKILLS,
        "postings_mentioning DESC, skill_name",
        "skill_name, postings_mentioning, NULL",
    ),
    "skill_pairs": (
        pairs_sql.SKILL_PAIRS,
        "postings_with_both DESC, skill_a, skill_b",
        "skill_a || '|' || skill_b, postings_with_both, NULL",
    ),
    "monthly_demand": (
        trends_sql.MONTHLY_DEMAND,
        "month",
        "month::VARCHAR, postings_count, NULL",
    ),
    "salary_by_skill": (
        pay_sql.SALARY_BY_SKILL,
        "avg_max_lpa DESC NULLS FIRST, skill_name",
        "skill_name, postings_with_salary, avg_max_lpa",
    ),
    "salary_by_combo": (
        pay_sql.SALARY_BY_COMBO,
        "avg_max_salary_lpa DESC, skill_combo",
        "skill_combo, postings, avg_max_salary_lpa",
    ),
    "location_demand": (
        demand_sql.LOCATION_DEMAND,
        "postings_count DESC, location_clean NULLS LAST",
        "location_clean, postings_count, avg_max_salary_lpa",
    ),
    "skill_gap": (
        demand_sql.SKILL_GAP,
        "demand_count DESC, skill_name",
        "skill_name, demand_count, NULL",
    ),
    "load_history": (
        quality_sql.LOAD_HISTORY,
        "load_id DESC",
        "NULL, rows_in_raw, dupe_pct",
    ),
}

_DATASETS = {
    "monthly_demand": trends_sql.MONTHLY_DEMAND,
    "monthly_growth": trends_sql.MONTHLY_GROWTH,
    "location_demand": demand_sql.LOCATION_DEMAND,
    "top_skills": demand_sql.TOP_SKILLS,
    "skill_demand_rank": demand_sql.SKILL_DEMAND_RANK,
    "category_demand": demand_sql.CATEGORY_DEMAND,
    "skill_pair_matrix": pairs_sql.SKILL_PAIR_MATRIX,
    "salary_by_skill": pay_sql.SALARY_BY_SKILL,
    "salary_by_combo": pay_sql.SALARY_BY_COMBO,
    "skill_gap": demand_sql.SKILL_GAP,
    "quality_rates": quality_sql.QUALITY_RATES,
}

_LOADED_TABLE_CTES = ", ".join(
    f"{table} AS (FROM final_{table})" for table in WAREHOUSE_SCHEMAS
)
_REPORT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}', row_number() OVER (ORDER BY {order}), {columns} FROM ({sql})"
    for name, (sql, order, columns) in _REPORTS.items()
)

REPORT_SUMMARY = f"""
{build_load_ctes(SINGLE_BATCH_FEED, fresh=True)}
SELECT * FROM (WITH {_LOADED_TABLE_CTES} {_REPORT_ROWS}) lines(report, position, label, quantity, figure)
"""

DASHBOARD_SUMMARY = (
    f"SELECT 'cards' AS dataset, 1::BIGINT AS row_count, {kpis_sql.MEASURES} FROM postings"
    + "".join(
        f" UNION ALL SELECT '{name}', count(*), NULL, NULL, NULL FROM ({sql})"
        for name, sql in _DATASETS.items()
    )
)
