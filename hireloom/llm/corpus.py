"""Corpus tables and helpers shared by the operators that process them.

``documents`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id and toxic; ``embeddings`` has vec_id and
embedding; ``conversations`` has conv_id, turn, role and text. Operators ignore or pass through extra columns regardless
of name; a column added by an operator overwrites any existing column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.operators.skew import build_hot_key_filter
from hireloom.sources.scratch import materialize
from hireloom.sources.tables import repartition_for_fanout, table_path

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DUPLICATES_PER_CHUNK = 256


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the doc_id string, modulo ``num_folds``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return F.struct("*").alias("row")


def unpack_rows(rows: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into top-level columns and add ``new_columns``."""
    row = F.col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def hash_rows(docs: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with a ``hash`` that is evenly distributed even when ids are skewed.

    By default only doc_id is hashed, so counting by hash does not read the text. Rows with a hot key (an id, or null,
    with too many rows for one task) are hashed by content and duplicate index instead. Duplicates are counted before
    the shuffle and re-expanded across many tasks. The hashes are independent of the input partitioning.
    """
    id_hash_columns = pack_row(), F.xxhash64("doc_id").alias("hash")
    is_hot = build_hot_key_filter(docs, "doc_id")
    if is_hot is None:
        return docs.select(*id_hash_columns)
    row_counts = docs.filter(is_hot).select(pack_row()).groupBy("row").count()
    chunk_start = F.explode(
        F.sequence(F.lit(1), "count", F.lit(_DUPLICATES_PER_CHUNK))
    ).alias("first")
    chunks = row_counts.select(
        "*", F.xxhash64(F.col("row").cast("string")).alias("contents"), chunk_start
    )
    duplicate_index = F.explode(
        F.sequence(
            "first", F.least(F.col("first") + _DUPLICATES_PER_CHUNK - 1, "count")
        )
    )
    duplicates = repartition_for_fanout(chunks, "contents", "first").withColumn(
        "copy", duplicate_index
    )
    # Materialize: callers read the rows more than once, and Spark 4.1 fails to prune struct fields across two explodes.
    content_hashed = materialize(
        duplicates.select("row", F.xxhash64("contents", "copy").alias("hash"))
    )
    return docs.filter(~is_hot).select(*id_hash_columns).union(content_hashed)
