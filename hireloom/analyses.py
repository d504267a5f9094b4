"""Registry of read-only analyses that the CLI or a scheduler can run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hireloom.models import (
    discovery,
    matching,
    network,
    roles,
    salary,
    stacks,
    title_skills,
)
from hireloom.operators.audit import audit_batches
from hireloom.reports import (
    demand,
    employers,
    feeds,
    kpis,
    pairs,
    pay,
    quality,
    seekers,
    sketches,
    trends,
)

_ANALYSIS_FUNCTIONS = (
    demand.top_skills,
    demand.skill_gap,
    demand.skill_demand_rank,
    demand.skill_rank_by_filter,
    demand.category_demand,
    demand.location_demand,
    demand.top_skills_by_location,
    pairs.skill_pairs,
    pairs.skill_pair_matrix,
    pairs.skill_pair_lift,
    pairs.top_paying_pairs,
    pairs.skill_addon_premium,
    pay.salary_by_skill,
    pay.salary_by_combo,
    pay.salary_quartiles_by_skill,
    pay.salary_outliers,
    trends.monthly_demand,
    trends.monthly_growth,
    trends.monthly_growth_by_filter,
    trends.monthly_demand_as_of,
    trends.skill_monthly_trend,
    trends.gap_skill_alerts,
    trends.forecast_skill_demand,
    kpis.posting_model,
    kpis.headline_measures,
    kpis.kpi_cube,
    kpis.kpis_by_skill_filter,
    quality.load_history,
    quality.quality_rates,
    employers.company_hiring_profile,
    employers.repost_chains,
    employers.company_name_groups,
    seekers.profile_skill_gaps,
    seekers.profile_next_skill,
    seekers.skill_learning_path,
    matching.profile_job_matches,
    audit_batches,
    feeds.source_scorecard,
    feeds.source_overlap,
    feeds.duplicate_conflicts,
    feeds.unmapped_locations,
    feeds.reconcile_feed_with_store,
    sketches.approx_hiring_companies,
    sketches.approx_salary_percentiles,
    sketches.approx_top_advertisers,
    stacks.frequent_skill_sets,
    stacks.posting_role_clusters,
    network.skill_centrality,
    network.skill_communities,
    salary.skill_pay_effects,
    salary.estimate_missing_salaries,
    title_skills.infer_skills_from_title,
    roles.standardize_job_titles,
    roles.role_ladder,
    discovery.discover_skill_terms,
)

ANALYSES: dict[str, Callable[..., DataFrame]] = {
    function.__name__: function for function in _ANALYSIS_FUNCTIONS
}


def get_analysis_summary(name: str) -> str:
    """Return the first line of an analysis's docstring as plain text."""
    return inspect.getdoc(ANALYSES[name]).splitlines()[0].replace("``", "")


def run_analysis(name: str, **input_loaders: Callable[[], object]) -> DataFrame:
    """Run an analysis, calling only the ``input_loaders`` that match its parameter names."""
    parameters = inspect.signature(ANALYSES[name]).parameters
    return ANALYSES[name](
        **{
            parameter: loader()
            for parameter, loader in input_loaders.items()
            if parameter in parameters
        }
    )
