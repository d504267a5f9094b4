"""DuckDB SQL for deduplication."""


def build_dedup_query(source: str, keys: str, order_by: str = "ingest_seq") -> str:
    """Build a subquery that returns the first row per key with its number of copies."""
    return f"""(
        SELECT *, count(*) OVER (PARTITION BY {keys}) AS copies FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1
    )"""


FIRST_ROW_PER_BATCH = (
    f"SELECT * FROM {build_dedup_query('raw_postings', 'batch_id, posting_id')}"
)
