"""Tests for fitted models, validated against brute-force implementations or by accuracy on held-out postings."""

from dataclasses import replace
from datetime import date
from itertools import combinations
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireloom.dictionaries import STARTER_SKILLS
from hireloom.models import discovery, network, roles, salary, stacks, title_skills
from hireloom.sources.tables import read_table
from hireloom.warehouse import Warehouse
from tests.support import (
    feed,
    in_any_order,
    build_job_warehouse,
    fetch_sql_rows,
    table,
    collect_tuples,
)

TRAINING_FILTER = "posted_date < DATE '2024-07-01'"
EARLY, LATE = date(2024, 1, 1), date(2024, 7, 1)


def build_incidence_matrix(data_dir, where="true"):
    """Return the skill names, posting IDs and a binary posting-by-skill matrix."""
    names = sorted(
        name for (name,) in fetch_sql_rows(data_dir, "SELECT skill_name FROM skills")
    )
    join_sql = "postings LEFT JOIN posting_skills USING (posting_id) LEFT JOIN skills USING (skill_id)"
    skills_by_posting = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT posting_id, list(skill_name) FROM {join_sql} WHERE {where} GROUP BY 1 ORDER BY 1",
        )
    )
    indicators = [
        [name in skills for name in names] for skills in skills_by_posting.values()
    ]
    return (
        names,
        list(skills_by_posting),
        np.array(indicators, float).reshape(len(skills_by_posting), len(names)),
    )


def build_cooccurrence_matrix(data_dir):
    names, _, incidence = build_incidence_matrix(data_dir)
    return names, incidence.T @ incidence * (1 - np.eye(len(names)))


@pytest.fixture(params=["sample", "awkward"])
def filled(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        network.run_skill_centrality,
        network.run_skill_communities,
        stacks.run_posting_role_clusters,
        salary.run_skill_pay_effects,
        salary.run_estimate_missing_salaries,
        title_skills.run_infer_skills_from_title,
        discovery.run_discover_skill_terms,
        roles.run_standardize_job_titles,
        roles.run_role_ladder,
    ],
)
def test_empty_input_returns_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


def test_centrality_matches_pagerank_stationary_distribution(spark, filled):
    names, weights = build_cooccurrence_matrix(filled)
    result = sorted(collect_tuples(network.run_skill_centrality(spark, filled)))
    for column, seed_mask in enumerate(
        [np.ones(len(names)), np.isin(names, STARTER_SKILLS)], 1
    ):
        restart = seed_mask / seed_mask.sum()
        transitions = np.array(
            [
                0.85 * row / row.sum() + 0.15 * restart if row.any() else restart
                for row in weights
            ]
        )
        assert [row[column] for row in result] == pytest.approx(
            restart @ np.linalg.matrix_power(transitions, 500), abs=1e-10
        )


def test_closeness_is_zero_when_unreachable_and_null_without_held_skills(spark):
    warehouse = build_job_warehouse(
        spark, {"skills": ["SQL", "R"]}, {"skills": ["AWS", "GCP"]}
    )
    assert collect_tuples(
        network.skill_centrality(warehouse, ["SQL"]).select("closeness_to_held")
    )[:2] == [(0.0,), (0.0,)]
    assert (
        collect_tuples(
            network.skill_centrality(warehouse, ["Go"]).select("closeness_to_held")
        )
        == [(None,)] * 4
    )


def test_communities_locally_maximize_modularity(spark, filled):
    names, weights = build_cooccurrence_matrix(filled)
    result = sorted(collect_tuples(network.run_skill_communities(spark, filled)))
    labels = [community for _, community, _ in result]

    def compute_modularity(partition):
        masks = [np.array(partition) == label for label in set(partition)]
        return sum(
            weights[m][:, m].sum() / weights.sum()
            - (weights[m].sum() / weights.sum()) ** 2
            for m in masks
        )

    moves = [
        [*labels[:i], label, *labels[i + 1 :]]
        for i in range(len(names))
        for label in {*labels, "new"}
    ]
    merges = [
        [target if label == source else label for label in labels]
        for target, source in combinations(set(labels), 2)
    ]
    assert (
        max(map(compute_modularity, moves + merges))
        <= compute_modularity(labels) + 1e-8
    )
    assert [strength for *_, strength in result] == weights.sum(axis=0).tolist()
    assert all(label == names[labels.index(label)] for label in labels)
    assert all(
        labels.count(community) == 1
        for _, community, strength in result
        if strength == 0
    )


def test_pay_effects_match_ridge_regression_solution(spark, filled):
    names, _, incidence = build_incidence_matrix(filled, "salary_max_lpa > 0")
    log_pay = fetch_sql_rows(
        filled,
        "SELECT ln(salary_max_lpa) FROM postings WHERE salary_max_lpa > 0 ORDER BY posting_id",
    )
    design_matrix = np.block(
        [
            [incidence, np.ones((len(log_pay), 1))],
            [np.eye(len(names)), np.zeros((len(names), 1))],
        ]
    )
    *factors, base_pay = np.exp(
        np.linalg.lstsq(design_matrix, np.append(log_pay, np.zeros(len(names))))[0]
    )
    result = np.array(
        [
            row[1:]
            for row in sorted(
                collect_tuples(salary.run_skill_pay_effects(spark, filled))
            )
        ]
    )
    assert result == pytest.approx(
        np.column_stack([incidence.sum(axis=0), factors, [base_pay] * len(names)]),
        rel=1e-9,
    )


def test_clusters_converge_with_low_inertia(spark, filled, sample):
    _, posting_ids, points = build_incidence_matrix(filled, "skill_id IS NOT NULL")
    actual_ids, clusters, skill_counts, distances = map(
        np.array,
        zip(
            *sorted(collect_tuples(stacks.run_posting_role_clusters(spark, filled))),
            strict=True,
        ),
    )
    centroid_distances = {
        cluster: ((points - points[clusters == cluster].mean(axis=0)) ** 2).sum(axis=1)
        for cluster in set(clusters)
    }
    assert actual_ids.tolist() == posting_ids and set(clusters) <= set(range(8))
    assert skill_counts.tolist() == points.sum(axis=1).tolist()
    assert distances == pytest.approx(
        [centroid_distances[cluster][i] for i, cluster in enumerate(clusters)], abs=1e-9
    )
    assert (
        np.mean(distances <= np.min(list(centroid_distances.values()), axis=0) + 1e-9)
        >= 0.99
    )
    assert (
        distances.sum()
        <= (0.7 if filled == sample else 1)
        * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_skill_models_scale_to_thousands_of_skills(spark):
    triples = [
        [f"S{3 * group + offset:04d}" for offset in range(3)] for group in range(1400)
    ]
    warehouse = build_job_warehouse(
        spark,
        *(
            {"skills": names, "pay": (2, 8)[group % 2]}
            for group, names in enumerate(triples)
        ),
    )
    assert [
        row.centrality for row in network.skill_centrality(warehouse).collect()
    ] == pytest.approx([1 / 4200] * 4200)
    expected_communities = [(name, names[0], 2) for names in triples for name in names]
    assert in_any_order(network.skill_communities(warehouse)) == expected_communities
    factors = [2 ** (-1 / 4)] * 3 + [2 ** (1 / 4)] * 3
    assert [
        row[2] for row in in_any_order(salary.skill_pay_effects(warehouse))
    ] == pytest.approx(factors * 700)
    assert (
        stacks.posting_role_clusters(warehouse.posting_skills, starts=1).count() == 1400
    )


def test_fewer_skill_sets_than_clusters(spark):
    posting_skills_df = build_job_warehouse(
        spark, {"skills": ["SQL"]}, {"skills": ["SQL"]}, {"skills": ["R"]}
    ).posting_skills
    first, second, third = in_any_order(stacks.posting_role_clusters(posting_skills_df))
    assert (
        first[1:] == second[1:] and first[1] != third[1] and first[3] == third[3] == 0
    )


def test_salary_estimates_beat_median_baseline_without_target_leakage(spark, sample):
    warehouse = Warehouse.read(spark, sample)
    training_sql = f"SELECT posting_id, salary_max_lpa::DOUBLE AS pay FROM postings WHERE {TRAINING_FILTER} AND pay IS NOT NULL"
    training_pay = dict(fetch_sql_rows(sample, training_sql))
    result = sorted(collect_tuples(salary.estimate_missing_salaries(warehouse)))
    assert len(result) + len(
        training_pay
    ) == warehouse.postings.count() and not training_pay.keys() & {
        row[0] for row in result
    }
    baseline = median(training_pay.values())
    errors = np.array(
        [
            (abs(float(pay) - estimate), abs(float(pay) - baseline))
            for _, pay, estimate in result
            if pay is not None
        ]
    )
    assert errors[:, 0].mean() <= 0.6 * errors[:, 1].mean()

    masked_df = warehouse.postings.withColumn(
        "salary_max_lpa", F.when(F.expr(TRAINING_FILTER), F.col("salary_max_lpa"))
    )
    masked_result = sorted(
        collect_tuples(
            salary.estimate_missing_salaries(
                replace(warehouse, postings=masked_df.drop("salary_min_lpa"))
            )
        )
    )
    assert [row[2] for row in masked_result] == [row[2] for row in result]


def test_salary_estimates_use_every_location_and_company_and_are_robust_to_outliers(
    spark,
):
    postings = [
        {"location_clean": f"Town {n}", "pay": (5, 20)[n % 2]} for n in range(600)
    ]
    postings += [{"company_id": n, "pay": (7, 14)[n % 2]} for n in range(600)]
    training = [
        row | {"posted_date": EARLY}
        for row in postings * 6 + [row | {"pay": 900} for row in postings[::20]]
    ]
    result = in_any_order(
        salary.estimate_missing_salaries(
            build_job_warehouse(spark, *postings, *training)
        )
    )
    for segment in (result[:600], result[600:]):
        assert (
            np.mean([(pay > 10) == (estimate > 10) for _, pay, estimate in segment])
            > 0.93
        )
    assert max(estimate for *_, estimate in result) < 25


@pytest.mark.parametrize(
    "pays", [[], [7], [0, 0, 9], [0, 9], [5, 5], [1, 900]], ids=str
)
def test_salary_estimates_stay_within_range_of_small_training_sets(spark, pays):
    holdout = [
        {"title": "", "posted_date": date(9999, 1, 1), "skills": ["R"]},
        {"title": "Chef"},
    ]
    warehouse = build_job_warehouse(
        spark, *({"pay": pay, "posted_date": EARLY} for pay in pays), *holdout
    )
    estimates = [
        row.estimate_lpa
        for row in salary.estimate_missing_salaries(warehouse).collect()
    ]
    assert len(estimates) == 2
    assert all(
        min(pays) <= estimate <= max(pays) if pays else estimate is None
        for estimate in estimates
    )


def test_inferred_skills_beat_popularity_baseline(spark, sample):
    join_sql = "postings JOIN posting_skills USING (posting_id)"
    top_skills_sql = f"SELECT skill_id FROM {join_sql} WHERE {TRAINING_FILTER} GROUP BY 1 ORDER BY count(*) DESC LIMIT 3"
    [(baseline,)] = fetch_sql_rows(
        sample,
        f"SELECT count(*) FROM {join_sql} WHERE ({TRAINING_FILTER}) IS NOT TRUE AND skill_id IN ({top_skills_sql})",
    )
    holdout_ids = fetch_sql_rows(
        sample,
        f"SELECT posting_id FROM postings EXCEPT SELECT posting_id FROM {join_sql} WHERE {TRAINING_FILTER}",
    )
    linked_pairs = set(
        fetch_sql_rows(
            sample,
            "SELECT posting_id, skill_name FROM posting_skills JOIN skills USING (skill_id)",
        )
    )
    result = sorted(
        collect_tuples(title_skills.run_infer_skills_from_title(spark, sample))
    )
    assert [row[:2] for row in result] == [
        (key, rank) for (key,) in sorted(holdout_ids) for rank in (1, 2, 3)
    ]
    assert all(
        is_linked == ((key, name) in linked_pairs) for key, _, name, is_linked in result
    )
    assert sum(row[3] for row in result) >= 1.5 * baseline


def test_skill_inference_ignores_case_and_falls_back_to_common_skills(spark):
    training = [{"title": "Cloud Engineer", "skills": ["AWS"]}] * 9 + [
        {"title": "Clerk", "skills": ["Excel"]}
    ] * 20
    holdout = [
        {"title": title, "posted_date": LATE, "skills": ["Go"]}
        for title in ("CLOUD lead", "Astronaut", "")
    ]
    result_df = title_skills.infer_skills_from_title(
        build_job_warehouse(
            spark, *holdout, *(posting | {"posted_date": EARLY} for posting in training)
        )
    )
    assert [row[2] for row in in_any_order(result_df)] == [
        "AWS",
        "Excel",
        "Excel",
        "AWS",
        "Excel",
        "AWS",
    ]


def test_discovery_recovers_skills_removed_from_the_dictionary(
    spark, sample, dictionaries
):
    removed_skills = ["Tableau", "Google Sheets", "A/B Testing", "dbt"]
    reduced_dictionaries = replace(
        dictionaries,
        skill_catalog=dictionaries.skill_catalog.filter(
            ~F.col("skill_name").isin(removed_skills)
        ),
    )
    raw_df = read_table(spark, sample, "raw_postings")
    proposals = {
        row.term: row
        for row in discovery.discover_skill_terms(
            raw_df, reduced_dictionaries
        ).collect()
    }
    assert all(
        proposals[name.lower()].proposal == "new_skill" for name in removed_skills
    )
    assert proposals["powerbi"].alias_of == "Power BI"
    assert len(proposals) < 25 and not proposals.keys() & {
        "sql",
        "and",
        "experience",
        "google",
        "you",
    }
    assert not [term for term in proposals if {"and", "would"} & set(term.split())]


def test_discovery_distinguishes_misspellings_from_new_skills_and_ignores_duplicates(
    spark, dictionaries
):
    # The tool "Gridwise" and the misspelling are made up for the test.
    templates = ("We use {} daily.", "Know {}, please.", "Bonus: {}.")
    texts = [
        template.format(tool)
        for template in templates
        for tool in ("SQL", "R", "Git", "AWS", "Gridwise", "Tablaeu")
    ]
    duplicates = [template.format("hype") for template in templates[:2]] * 50
    proposals_df = discovery.discover_skill_terms(
        feed(spark, *({"description": text} for text in texts + duplicates)),
        dictionaries,
    )
    assert [row[:3] for row in collect_tuples(proposals_df)] == [
        ("gridwise", "new_skill", None),
        ("tablaeu", "alias", "Tableau"),
    ]


def test_discovery_learns_from_and_proposes_multiword_terms(spark, dictionaries):
    # The tool names are made up for the test.
    known_skills = [
        f"Gridwise Cloud Data Studio {edition}" for edition in ("One", "Two", "Three")
    ]
    catalog_df = table(
        spark, "skill_catalog", [{"skill_name": name} for name in known_skills]
    )
    templates = ("We use {} daily.", "Know {}, please.", "Bonus: {}.")
    postings = [
        {"description": template.format(tool)}
        for template in templates
        for tool in [*known_skills, "Open Ledger Query Kit"]
    ]
    proposals_df = discovery.discover_skill_terms(
        feed(spark, *postings), replace(dictionaries, skill_catalog=catalog_df)
    )
    assert [row.term for row in proposals_df.collect()] == ["open ledger query kit"]


def test_multiword_role_maps_to_itself(spark):
    titles = ["Regional Sales And Market Data Quality Analyst", "Quality Analyst"]
    title_roles_df = roles.title_roles(
        build_job_warehouse(spark, *({"title": title} for title in titles * 3))
    )
    assert {row.title: row.standard_role for row in title_roles_df.collect()} == {
        title: title for title in titles
    }


def test_titles_map_to_roles_and_seniority_levels(spark):
    expected = {
        "MIS Executive": ("MIS Executive", "Mid", "title"),
        "JUNIOR MIS EXECUTIVE ": ("MIS Executive", "Junior", "title"),
        "Sr. MIS Executive II (Contract)": ("MIS Executive", "Senior", "title"),
        "mis executive III - Night Shift": ("MIS Executive", "Senior", "title"),
        "Intern: Data Engineer | Pune": ("Data Engineer", "Trainee", "title"),
        "Lead Big Data Engineer": ("Data Engineer", "Lead", "title"),
        "Lead Generation Wizard": ("Data Engineer", "Mid", "skills"),
        "???": ("Other", "Mid", "none"),
    }
    skills_by_title = {
        "Lead Generation Wizard": ["Airflow"],
        "MIS Executive": ["Excel"],
    }
    postings = [
        {"title": title, "skills": skills_by_title.get(title, [])} for title in expected
    ]
    warehouse = build_job_warehouse(
        spark,
        *postings,
        *(
            {"title": "Data Engineer", "skills": ["Airflow"], "pay": pay}
            for pay in (5, 6, 90)
        ),
    )
    result = {
        row[1]: row[2:5]
        for row in collect_tuples(roles.standardize_job_titles(warehouse))
    }
    assert result == expected | {"Data Engineer": ("Data Engineer", "Mid", "title")}
    assert ("Data Engineer", "Mid", 4, 6.0, "Airflow") in collect_tuples(
        roles.role_ladder(warehouse)
    )


def test_standardized_titles_cover_every_posting_and_pay_increases_with_seniority(
    spark, sample
):
    result_df = roles.run_standardize_job_titles(spark, sample)
    assert in_any_order(result_df.select("posting_id")) == in_any_order(
        fetch_sql_rows(sample, "SELECT posting_id FROM postings")
    )
    assert (
        result_df.select("standard_role").distinct().count() * 10
        < result_df.select("title").distinct().count()
    )
    median_pay_df = (
        result_df.groupBy("seniority")
        .agg(F.median("salary_max_lpa").alias("pay"))
        .orderBy("pay")
    )
    assert [row.seniority for row in median_pay_df.collect()] == [
        "Trainee",
        "Junior",
        "Mid",
        "Senior",
        "Lead",
        "Principal",
    ]
