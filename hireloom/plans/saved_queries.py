"""Run a user-supplied SQL script against the warehouse and save each query result as a table."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.plans.publishing import register_views
from hireloom.sources.fixed_folders import FixedFolders, publish_folders
from hireloom.sources.scratch import new_output_path
from hireloom.warehouse import Warehouse

EMPLOYER_SCRIPT = """
-- Where each employer hires; postings without an employer or a location form groups of their own.
SELECT company_id, company_name, label, postings_count, avg_max_salary_lpa
FROM (
    SELECT company_id, location_clean AS label, count(*) AS postings_count,
           try_divide(double(sum(salary_max_lpa)), count(salary_max_lpa)) AS avg_max_salary_lpa
    FROM postings
    GROUP BY ALL
) LEFT JOIN companies USING (company_id);

/* What each employer's postings ask for; a posting counts once per category. */
SELECT company_id, company_name, label, postings_count, avg_max_salary_lpa
FROM (
    SELECT company_id, skill_category AS label, count(*) AS postings_count,
           try_divide(double(sum(salary_max_lpa)), count(salary_max_lpa)) AS avg_max_salary_lpa
    FROM postings
    JOIN (SELECT DISTINCT posting_id, skill_category FROM posting_skills JOIN skills USING (skill_id))
    USING (posting_id)
    GROUP BY ALL
) LEFT JOIN companies USING (company_id);
"""

# Matches a line comment, a block comment opener, a raw or regular string literal, a backquoted identifier,
# a word or any other non-whitespace character.
_SQL_TOKEN_PATTERN = re.compile(
    r"""--[^\n]*|/\*|[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|\w+|\S""",
    re.DOTALL,
)
_COMMENT_DELIMITER_PATTERN = re.compile(r"/\*|\*/")


def split_script(script: str) -> list[str]:
    """Split a SQL script on semicolons outside comments and quotes, skipping comment-only segments."""
    queries = []
    start = 0
    pos = 0
    comment_depth = 0
    has_code = False
    while match := (
        _COMMENT_DELIMITER_PATTERN if comment_depth else _SQL_TOKEN_PATTERN
    ).search(script, pos):
        token, pos = match[0], match.end()
        if token in ("/*", "*/"):
            comment_depth += 1 if token == "/*" else -1
        elif token == ";":
            queries += [script[start : match.start()]] if has_code else []
            start, has_code = pos, False
        elif not token.startswith("--"):
            has_code = True
    return [*queries, script[start:]] if has_code or comment_depth else queries


def execute_sql_script(warehouse: Warehouse, script: str) -> dict[str, DataFrame]:
    """Run each query against the same warehouse snapshot and return the results as ``query_1``, ``query_2``, etc.

    Each query is wrapped as a subquery, so DDL and DML statements are rejected. Errors are annotated with the
    query's position in the script.
    """
    register_views(warehouse)
    results = {}
    for query_no, query in enumerate(split_script(script), 1):
        try:
            results[f"query_{query_no}"] = warehouse.spark.sql(f"({query}\n)")
        except Exception as error:
            error.add_note(f"while reading query_{query_no}")
            raise
    return results


def save_sql_results(warehouse: Warehouse, script: str, location: str) -> FixedFolders:
    """Write each full result to ``<location>/query_<n>``. If any query fails, previously saved results are kept."""
    return publish_folders(
        warehouse.spark, location, execute_sql_script(warehouse, script)
    )


def run_save_sql_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each employer's posting count and mean salary by location and by skill category, and return the union."""
    published = save_sql_results(
        Warehouse.read(spark, data_dir),
        EMPLOYER_SCRIPT,
        new_output_path(spark, "results"),
    )
    by_location, by_category = (
        published.read(name).select(F.lit(query_no).cast("long").alias("query_no"), "*")
        for query_no, name in enumerate(published.tables, 1)
    )
    return by_location.union(by_category)
