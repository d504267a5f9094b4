"""DuckDB SQL equivalents of the column expressions.

Each ``*_sql`` module is a reference implementation of its sibling module in plain DuckDB SQL over the input tables,
written for clarity rather than scalability. No job runs this SQL; the tests compare job output against it.
"""

_WHITESPACE_PATTERN = r"[\t\n\v\f\r\x{85}\pZ]"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"
_MONTHS = "january february march april may june july august september october november december".split()
_FULL = "|".join(_MONTHS)
_SHORT = "|".join(month[:3] for month in _MONTHS)

STARTER_SKILLS_SQL = "('Excel', 'Power BI', 'SQL', 'Python', 'Communication Skills', 'Stakeholder Management', 'PowerPoint')"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def is_blank(text: str) -> str:
    """Return a SQL predicate for null, empty or whitespace-only text."""
    return f"(coalesce({strip(text)}, '') = '')"


def title_case(text: str) -> str:
    """Return SQL that capitalizes each run of cased letters."""
    segments = f"regexp_extract_all({text}, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+')"
    return f"coalesce(array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN {segments}], ''), '')"


def parse_date(text: str) -> str:
    """Return SQL that parses a date in any of the five supported formats."""
    normalized = (
        f"lower(regexp_replace({strip(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"
    )
    formats = {
        "%Y-%m-%d": r"\d{4}-\d{1,2}-\d{1,2}",
        "%d/%m/%Y": r"\d{1,2}/\d{1,2}/\d{4}",
        "%d-%b-%Y": rf"\d{{1,2}}-({_SHORT})-\d{{4}}",
        "%b %Y": rf"({_SHORT}) \d{{4}}",
        "%d %B, %Y": rf"\d{{1,2}} ({_FULL}), \d{{4}}",
    }
    when_clauses = (
        f"WHEN regexp_full_match({normalized}, '{pattern}') THEN try_strptime({normalized}, '{fmt}')"
        for fmt, pattern in formats.items()
    )
    return (
        f"(CASE WHEN {text} LIKE '%0000%' THEN NULL {' '.join(when_clauses)} END)::DATE"
    )


def extract_salary_numbers(text: str) -> str:
    """Return SQL that extracts the first two numbers from a salary string."""
    for token in ("₹", "INR", "Rs", ",00,000", ","):
        text = f"replace({text}, '{token}', '')"
    return rf"(regexp_extract_all({text}, '[0-9]+(\.[0-9]+)?')[:2])::DOUBLE[]"


def to_stored_salary(bound: str) -> str:
    """Return SQL that casts a salary bound to the warehouse's decimal type; null if the band overflows."""
    return (
        f"CASE WHEN salary_max_lpa < 999.995 THEN {bound}::VARCHAR::DECIMAL(5, 2) END"
    )


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero."""
    dividend = f"({numerator})::HUGEINT"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    scaled_quotient = (
        f"(2 * {10**scale} * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    )
    return f"(sign({dividend}) * sign({divisor}) * ({scaled_quotient}))::DOUBLE / {10**scale}"


def rounded_mean(salary_col: str) -> str:
    """Return SQL for the exact mean of a salary column, rounded to one decimal place."""
    return rounded_ratio(
        f"sum({salary_col}::VARCHAR::DECIMAL(24, 6)) * 1000000",
        f"count({salary_col}) * 1000000",
        1,
    )


def join_with_pipes(names: str) -> str:
    """Return SQL that joins a list into a pipe-delimited string."""
    return f"coalesce(array_to_string({names}, '|'), '')"
