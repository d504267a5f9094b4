"""Count violations of the warehouse constraints, which Parquet cannot enforce on write."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.sources.tables import create_local_table
from hireloom.warehouse import Warehouse


class Constraint(NamedTuple):
    """Integrity rules for one column or key. A foreign key references the column of the same name in ``parent``."""

    table: str
    columns: tuple[str, ...]
    rules: tuple[str, ...]
    parent: str | None = None


CONSTRAINTS = (
    Constraint("companies", ("company_id",), ("not_null", "unique")),
    Constraint("companies", ("company_name",), ("not_null", "unique")),
    Constraint("skills", ("skill_id",), ("not_null", "unique")),
    Constraint("skills", ("skill_name",), ("not_null", "unique")),
    Constraint("postings", ("posting_id",), ("not_null", "unique")),
    Constraint("postings", ("title",), ("not_null",)),
    Constraint("postings", ("company_id",), ("foreign_key",), "companies"),
    Constraint(
        "posting_skills", ("posting_id",), ("not_null", "foreign_key"), "postings"
    ),
    Constraint("posting_skills", ("skill_id",), ("not_null", "foreign_key"), "skills"),
    Constraint("posting_skills", ("posting_id", "skill_id"), ("unique",)),
    Constraint("load_log", ("load_id",), ("not_null", "unique")),
)


def check_integrity(warehouse: Warehouse) -> DataFrame:
    """Count ``violations`` per table, column and rule, including zero counts.

    ``not_null`` counts nulls, ``unique`` counts duplicates beyond the first row, and ``foreign_key`` counts orphaned
    rows. All rules share one pre-aggregated shuffle on (constraint, value), which avoids joining on hot keys.
    """
    tables = warehouse.tables()
    projections = []
    for constraint_id, constraint in enumerate(CONSTRAINTS):
        key_columns = (F.lit(constraint_id), _serialize_key(constraint))
        projections.append(
            tables[constraint.table].select(*key_columns, F.lit(1), F.lit(False))
        )
        if constraint.parent:
            projections.append(
                tables[constraint.parent].select(*key_columns, F.lit(0), F.lit(True))
            )
    value_counts = (
        reduce(DataFrame.union, projections)
        .toDF("number", "value", "rows", "in_parent")
        .groupBy("number", "value")
        .agg(F.sum("rows").alias("rows"), F.bool_or("in_parent").alias("in_parent"))
    )
    is_not_null = F.col("value").isNotNull()
    row_count = F.col("rows")
    violations = {
        "not_null": F.when(~is_not_null, row_count),
        "unique": F.when(is_not_null & (row_count > 1), row_count - 1),
        "foreign_key": F.when(is_not_null & ~F.col("in_parent"), row_count),
    }
    totals = value_counts.groupBy("number").agg(
        *(F.sum(count).alias(rule) for rule, count in violations.items())
    )
    rules = create_local_table(
        warehouse.spark,
        [
            (i, spec.table, ",".join(spec.columns), rule)
            for i, spec in enumerate(CONSTRAINTS)
            for rule in spec.rules
        ],
        "number int, table_name string, column_name string, rule string",
    )
    rule_counts = rules.join(
        totals.unpivot("number", list(violations), "rule", "violations"),
        ["number", "rule"],
        "left",
    )
    return rule_counts.select(
        "table_name",
        "column_name",
        "rule",
        F.coalesce("violations", F.lit(0)).alias("violations"),
    )


def _serialize_key(constraint: Constraint) -> Column:
    """Serialize a key to a string, or null if any part is null.

    Only the first part can be free text, so the separator is unambiguous.
    """
    parts = [F.col(name).cast("string") for name in constraint.columns]
    key = reduce(lambda left, right: F.concat(left, F.lit(","), right), parts)
    return F.when(key.isNotNull(), "") if constraint.rules == ("not_null",) else key


def run_stored_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each rule in the stored warehouse."""
    return check_integrity(Warehouse.read(spark, data_dir))
