from pyspark.sql import functions as F

from hireloom.llm.corpus import hash_rows
from tests.llm.support import (
    make_skewed_id_documents,
    make_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import in_any_order


def test_rows_with_skewed_ids_get_unique_hashes(spark):
    docs = with_conflicting_columns(make_skewed_id_documents(spark)).withColumn(
        "tags", F.create_map("lang", "source")
    )
    hashed = hash_rows(docs).collect()
    assert in_any_order(row.row for row in hashed) == in_any_order(docs)
    assert len({row.hash for row in hashed}) == len(hashed)
    assert in_any_order(hashed) == in_any_order(hash_rows(docs.repartition(7)))


def test_rows_with_unique_ids_are_hashed_without_a_shuffle(spark):
    assert "Exchange" not in get_physical_plan(
        hash_rows(make_documents(spark, ["copy"] * 3000))
    )
