"""Tests for the skill set joins between job seekers and postings, validated against a brute-force comparison."""

import re
from collections import defaultdict
from functools import partial
from random import Random

import pytest

from hireloom.models.matching import run_profile_job_matches
from hireloom.operators.skew import lookup_join
from hireloom.reports import seekers, seekers_sql
from tests.support import (
    assert_matches_sql,
    fetch_sql_rows,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def wide_catalog(tmp_path_factory):
    """Write a dataset with 150 skills, so bitmasks span three words, and skill sets of widely varying sizes."""
    rng = Random(3)
    skill_stacks = [rng.sample(range(150), size) for size in (4, 7, 12, 18, 45)]

    def sample_skills():
        return sorted(
            {skill for skill in rng.choice(skill_stacks) if rng.random() < 0.9}
            | {rng.randrange(150)}
        )

    cities = ("Pune", "Pune", "Pune", "Goa")
    profiles = [
        [f"S{skill}" for _ in range(rng.choice([1, 1, 9])) for skill in sample_skills()]
        for _ in range(60)
    ]
    return write_tables(
        tmp_path_factory.mktemp("wide"),
        skills=[{"skill_id": skill, "skill_name": f"S{skill}"} for skill in range(150)],
        postings=[
            {
                "posting_id": f"P{n}",
                "title": "Analyst",
                "location_clean": rng.choice(cities),
            }
            for n in range(300)
        ],
        posting_skills=[
            {"posting_id": f"P{n}", "skill_id": skill}
            for n in range(300)
            for skill in sample_skills()
        ],
        seeker_profiles=[
            {"profile_id": n, "city": rng.choice(cities), "held_skills": skills}
            for n, skills in enumerate(profiles)
        ],
    )


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty", "wide_catalog"])
def test_job_matches_are_top_five_by_jaccard_similarity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    known_skills = {
        name for (name,) in fetch_sql_rows(data_dir, "SELECT skill_name FROM skills")
    }
    join_sql = (
        "postings JOIN posting_skills USING (posting_id) JOIN skills USING (skill_id)"
    )
    postings = fetch_sql_rows(
        data_dir,
        f"SELECT posting_id, location_clean, list(skill_name) FROM {join_sql} GROUP BY ALL",
    )
    matches = defaultdict(list)
    for profile_id, *match in sorted(
        collect_tuples(run_profile_job_matches(spark, data_dir))
    ):
        matches[profile_id].append(match)

    for profile_id, city, raw_skills in fetch_sql_rows(
        data_dir, "SELECT profile_id, city, held_skills FROM seeker_profiles"
    ):
        held_skills = known_skills.intersection(raw_skills or ())
        similarity = {
            posting_id: len(held_skills.intersection(required_skills))
            / len(held_skills.union(required_skills))
            for posting_id, location, required_skills in postings
            if city is not None
            and location == city
            and held_skills.intersection(required_skills)
        }
        ranked_ids = sorted(
            {posting_id for _, posting_id, _ in matches[profile_id]},
            key=lambda key: (-similarity[key], key),
        )
        assert matches[profile_id] == [
            [rank, key, similarity[key]] for rank, key in enumerate(ranked_ids, 1)
        ]
        assert [similarity[key] for key in ranked_ids] == sorted(
            similarity.values(), reverse=True
        )[:5]


def test_next_skill_with_a_wide_catalog(spark, wide_catalog):
    result_df = seekers.run_profile_next_skill(spark, wide_catalog)
    assert_matches_sql(result_df, seekers_sql.PROFILE_NEXT_SKILL, wide_catalog)
    assert not result_df.filter("open_postings > 0 AND extra_postings > 0").isEmpty()


@pytest.mark.parametrize("size", [3, 63])
def test_next_skill_handles_dirty_data_without_broadcast_joins(
    spark, tmp_path, monkeypatch, size
):
    rng = Random(size)
    used_skill_ids = sorted({*range(0, size, 4), 1, size - 1})

    def sample_skills(limit):
        return rng.choices([*used_skill_ids, None, 999], k=rng.randrange(limit))

    profiles = [
        None,
        *(
            [skill if skill is None else f"S{skill}" for skill in sample_skills(40)]
            for _ in range(80)
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        skills=[
            {"skill_id": skill, "skill_name": f"S{skill}"} for skill in range(size)
        ],
        posting_skills=[
            {"posting_id": key, "skill_id": n}
            for key in [None, *map(str, range(300))]
            for n in sample_skills(7)
        ],
        seeker_profiles=[
            {"profile_id": n, "held_skills": skills}
            for n, skills in enumerate([[], *profiles])
        ],
    )
    monkeypatch.setattr(seekers, "lookup_join", partial(lookup_join, max_rows=0))
    assert_matches_sql(
        seekers.run_profile_next_skill(spark, data_dir),
        seekers_sql.PROFILE_NEXT_SKILL,
        data_dir,
    )


def test_next_skill_limits_lookup_rows_and_shuffles_one_totals_row_per_set(
    spark, tmp_path, monkeypatch, written_plans
):
    lookup_row_counts = []

    def count_and_join(df, *args):
        lookup_row_counts.append(df.count())
        return lookup_join(df, *args, max_rows=0)

    data_dir = write_tables(
        tmp_path,
        skills=[{"skill_id": skill, "skill_name": f"S{skill}"} for skill in range(10)],
        posting_skills=[
            {"posting_id": f"P{n}", "skill_id": skill}
            for n in range(10)
            for skill in range(n + 1)
        ],
        seeker_profiles=[
            {"profile_id": 1, "held_skills": [f"S{skill}" for skill in range(9)]}
        ],
    )
    monkeypatch.setattr(seekers, "lookup_join", count_and_join)
    assert collect_tuples(seekers.run_profile_next_skill(spark, data_dir)) == [
        (1, 9, "S9", 1)
    ]
    assert lookup_row_counts[0] == 2**3
    (next_skill_plan,) = [plan for plan in written_plans if "next_skill#" in plan]
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)#\d+L?, (\w+)", next_skill_plan
    )
    assert [key for key, _ in shuffle_keys].count("signature") == 2
    assert [next_arg for key, next_arg in shuffle_keys if key == "held"] == [
        spark.conf.get("spark.sql.shuffle.partitions")
    ]
