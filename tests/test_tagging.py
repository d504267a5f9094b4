"""Tests for skill tagging with the compiled regex and the join fallback for large dictionaries."""

from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hireloom.operators.tagging import MAX_COMPILED_TERMS, tag_skills
from hireloom.schemas import TABLE_SCHEMAS
from hireloom.sources.tables import create_local_table
from tests.support import in_any_order, collect_tuples

TAGGING_CASES = {
    "python, SQL, Postgres": ["PostgreSQL", "Python", "SQL"],
    "PBI or power-bi or Power BI": ["Power BI"],
    "Excel/VBA": ["Excel"],
    "Excel/VBAs": ["Excel"],
    "Excel / VBA": ["Excel", "VBA"],
    "MS Excel/VBA": ["Excel", "VBA"],
    "Advanced Excel": ["Advanced Excel"],
    "Advanced Excel/VBA": ["Advanced Excel", "VBA"],
    "MySQL and NoSQL": ["MySQL"],
    "my_sql_db": ["SQL"],
    "R&D": ["R"],
    "résumé": ["R"],
    "🚀git🚀etl": ["ETL", "Git"],
    "500 ml": ["Machine Learning"],
    "dbt, Airflow, AWS, A/B testing": ["A/B Testing", "AWS", "Airflow", "dbt"],
    "filler " * 20_000 + "Looker": ["Looker"],
    "Reporting, HTML, python3, PowerBI, Power  BI": [],
    "": [],
    None: [],
}

PARAMETRIZE_MATCH_STRATEGIES = pytest.mark.parametrize(
    "max_compiled", [MAX_COMPILED_TERMS, 0], ids=["pattern", "join"]
)


def collect_skill_tags(spark, texts, dictionaries, max_compiled=MAX_COMPILED_TERMS):
    df = create_local_table(spark, [(text,) for text in texts], "description string")
    return collect_tuples(tag_skills(df, dictionaries, max_compiled=max_compiled))


def with_skill_terms(spark, dictionaries, names=(), aliases=()):
    return replace(
        dictionaries,
        skill_catalog=create_local_table(
            spark, [(name, "Tool") for name in names], TABLE_SCHEMAS["skill_catalog"]
        ),
        skill_aliases=create_local_table(
            spark, aliases, TABLE_SCHEMAS["skill_aliases"]
        ),
    )


def reference_tag_skills(text, terms):
    def is_boundary(character):
        return not (character.isascii() and character.isalnum())

    padded, matched_terms, pos = f"\0{text.lower()}\0", set(), 1
    while pos < len(padded):
        candidates = [
            term
            for term in terms
            if padded.startswith(term, pos) and is_boundary(padded[pos + len(term)])
        ]
        match = (
            max(candidates, key=len, default="") if is_boundary(padded[pos - 1]) else ""
        )
        matched_terms.add(match)
        pos += len(match) or 1
    return sorted(matched_terms - {""})


@PARAMETRIZE_MATCH_STRATEGIES
def test_tags_descriptions_with_expected_skills(spark, dictionaries, max_compiled):
    actual = collect_skill_tags(spark, [*TAGGING_CASES] * 2, dictionaries, max_compiled)
    assert in_any_order(actual) == in_any_order([*TAGGING_CASES.items()] * 2)


@PARAMETRIZE_MATCH_STRATEGIES
def test_alias_overrides_matching_catalog_name(spark, dictionaries, max_compiled):
    custom_dictionaries = with_skill_terms(
        spark, dictionaries, ["Go", "Golang"], [("go", "Golang")]
    )
    assert collect_skill_tags(spark, ["GO"], custom_dictionaries, max_compiled) == [
        ("GO", ["Golang"])
    ]


def test_empty_dictionary_returns_no_tags(spark, dictionaries):
    assert collect_skill_tags(
        spark, ["SQL"], with_skill_terms(spark, dictionaries)
    ) == [("SQL", [])]


@pytest.mark.parametrize("size", [MAX_COMPILED_TERMS, MAX_COMPILED_TERMS + 1])
def test_tags_skills_at_and_above_compiled_term_limit(spark, dictionaries, size):
    custom_dictionaries = with_skill_terms(
        spark, dictionaries, [f"Tool {number}" for number in range(size)]
    )
    assert collect_skill_tags(
        spark, [f"tool 1, tool {size - 1}, tool {size}"], custom_dictionaries
    )[0][1] == ["Tool 1", f"Tool {size - 1}"]


@PARAMETRIZE_MATCH_STRATEGIES
@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    terms=st.sets(
        st.text("ab1 .+&^]\\é🚀", min_size=1, max_size=3), min_size=8, max_size=30
    ),
    random=st.randoms(use_true_random=True),
)
def test_matches_reference_implementation_for_arbitrary_literal_terms(
    spark, dictionaries, max_compiled, terms, random
):
    texts = {
        "".join(random.choices([*sorted(terms), " ", "A", "_"], k=6)) for _ in range(60)
    }
    actual = dict(
        collect_skill_tags(
            spark, texts, with_skill_terms(spark, dictionaries, terms), max_compiled
        )
    )
    assert actual == {text: reference_tag_skills(text, terms) for text in texts}
