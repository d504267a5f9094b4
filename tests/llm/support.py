"""Small test corpora and helpers. All texts in this folder are synthetic."""

from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.sources.tables import create_local_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' intermediate and output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row salt rank score shard slot block draw pool leaf epoch tokens budget found clauses pseudonyms fingerprint root"
    " identity copy point example toxic turns word count ids a.b x`y"
).split()

EDGE_CASE_ROWS = [
    (900, None, None, None, None),
    (901, "", "en", "web", 0),
    (902, " \t\n\x0b\x0c\r", "en", None, 6),
    (903, "One", None, "web", None),
    (904, "ÉCOLE İi ß 日本語 text 😀\x00 \x1c<|endoftext|> é ́", "fr", "web", 7),
    (905, "the same row twice", "en", "web", 18),
    (905, "the same row twice", "en", "web", 18),
    (None, "a row without an id", "en", "web", 19),
    (-907, "x" * 5000, "en", "web", 5000),
    (
        2**62,
        " ".join(f"w{number * number % 997}" for number in range(30_000)),
        "de",
        "web",
        1,
    ),
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] = (), more: Sequence[tuple] = ()
) -> DataFrame:
    """Create documents from ``texts`` with ids starting at 0, followed by the complete rows in ``more``."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_local_table(spark, [*rows, *more], DOCUMENTS_SCHEMA)


def make_skewed_id_documents(spark: SparkSession, num_rows: int = 4500) -> DataFrame:
    """Create documents where a third have unique ids, a third have null ids, and a third are duplicates of one row."""
    id_text_pairs = [
        [(n, f"text {n}"), (None, f"text {n}"), (-1, "a copy")][n % 3]
        for n in range(num_rows)
    ]
    return make_documents(
        spark,
        more=[(doc_id, text, "en", "web", len(text)) for doc_id, text in id_text_pairs],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add every column in ``CONFLICTING_COLUMNS`` with the literal value "extra"."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_embeddings(
    spark: SparkSession,
    vectors: Iterable,
    element_type: str = "double",
    more: Sequence = (),
) -> DataFrame:
    """Create embeddings from ``vectors`` with ids starting at 0, followed by the (id, vector) pairs in ``more``."""
    return create_local_table(
        spark,
        [*enumerate(map(list, vectors)), *more],
        f"vec_id long, embedding array<{element_type}>",
    )


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of a sample table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan has no Python execution nodes."""
    assert not any(
        node in get_physical_plan(df) for node in ("Python", "Pandas", "Arrow")
    )
