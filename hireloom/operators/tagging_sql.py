"""DuckDB SQL for skill tagging.

Uses word boundaries instead of lookarounds, so terms must start and end with a letter.
"""

from hireloom.functions.expressions_sql import join_with_pipes

_TERM_MATCHER = r"""(
    SELECT '\b(?:' || string_agg(regexp_escape(term), '|' ORDER BY length(term) DESC) || ')\b' AS pattern,
           map(list(term), list(skill_name)) AS skill_of
    FROM (
        SELECT spelling AS term, skill_name FROM skill_aliases
        UNION ALL
        SELECT lower(skill_name), skill_name FROM skill_catalog
        WHERE lower(skill_name) NOT IN (SELECT spelling FROM skill_aliases)
    )
)"""


def tag_skills_sql(source: str) -> str:
    """Build a subquery that adds the ``skills_found`` list column to ``source``."""
    terms = "regexp_extract_all(replace(lower(coalesce(description, '')), '_', '#'), pattern)"
    return f"""(
        SELECT r.*, list_sort(list_distinct([skill_of[term] FOR term IN {terms}])) AS skills_found
        FROM {source} r, {_TERM_MATCHER}
    )"""


SKILLS_PER_OBSERVATION = f"""
SELECT ingest_seq, {join_with_pipes("t.skills_found")} AS skills_found, len(t.skills_found) AS skill_count
FROM {tag_skills_sql("raw_postings")} t
"""

LISTED_SKILL_CATEGORIES = """
SELECT skill_name, coalesce(any_value(skill_category), 'Other') AS skill_category,
       count(DISTINCT profile_id) AS profiles
FROM (SELECT profile_id, unnest(held_skills) AS skill_name FROM seeker_profiles)
LEFT JOIN skill_catalog USING (skill_name)
WHERE skill_name IS NOT NULL
GROUP BY skill_name
"""
