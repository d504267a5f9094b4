"""DuckDB SQL for the integrity check."""

_KEY_COLUMNS = (
    "companies.company_id",
    "companies.company_name",
    "skills.skill_id",
    "skills.skill_name",
    "postings.posting_id",
    "load_log.load_id",
)
_NOT_NULL_COLUMNS = (
    *_KEY_COLUMNS,
    "posting_skills.posting_id",
    "posting_skills.skill_id",
    "postings.title",
)
_UNIQUE_KEYS = (*_KEY_COLUMNS, "posting_skills.posting_id,skill_id")
_FOREIGN_KEYS = {
    "postings.company_id": "companies",
    "posting_skills.posting_id": "postings",
    "posting_skills.skill_id": "skills",
}


def build_violations_sql(prefix: str = "") -> str:
    """Build a query that counts violations per rule in the five tables whose names start with ``prefix``."""
    queries = []
    for rule, targets in {
        "not_null": _NOT_NULL_COLUMNS,
        "unique": _UNIQUE_KEYS,
        "foreign_key": _FOREIGN_KEYS,
    }.items():
        for target in targets:
            table, column = target.split(".")
            is_not_null = " AND ".join(
                f"{name} IS NOT NULL" for name in column.split(",")
            )
            count_sql = {
                "not_null": f"count(*) FROM {prefix}{table} WHERE {column} IS NULL",
                "unique": f"count(*) - count(DISTINCT ({column})) FROM {prefix}{table} WHERE {is_not_null}",
                "foreign_key": f"""count(*) FROM {prefix}{table}
                                   ANTI JOIN {prefix}{_FOREIGN_KEYS.get(target)} USING ({column}) WHERE {is_not_null}""",
            }
            queries.append(f"SELECT '{table}', '{column}', '{rule}', {count_sql[rule]}")
    return f"SELECT * FROM ({' UNION ALL '.join(queries)}) counted(table_name, column_name, rule, violations)"


STORED_VIOLATIONS = build_violations_sql()
