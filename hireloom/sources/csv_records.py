"""Tokenize CSV text and split large files into chunks aligned to record boundaries.

A quote at the start of a field opens it, and the next unescaped quote closes it. Any other quote is literal, as is an
opening quote with no later quote in the file. Whole files and chunks are parsed with the same patterns, so the
records do not depend on a file's size, compression or splits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.operators.ordering import Materializer

LINES_PER_BLOCK = 4096

# Without a limit, a quote closed much later in the file could produce a record too large for a task's memory.
MAX_RECORD_CHARACTERS = 64 * 1024 * 1024

_QUOTED_PATTERN = r'(?:"(?>[^"]*)")*+'
_FIELD_PATTERN = rf"{_QUOTED_PATTERN}(?>[^,\n]*)"
# Matches a field with no unclosed quote.
_CLOSED_FIELD_PATTERN = rf'{_QUOTED_PATTERN}(?!")(?>[^,\n]*)'
# Matches a field and its trailing comma. Captures the text between the quotes or, if unquoted, before the comma.
_FIELD_VALUE_PATTERN = r'"?+((?<=")(?:[^"]+|"")*+(?=",)|[^,]*)"?,'
_BOM_PATTERN = r"\A\x{FEFF}*+"

_BLOCK_KEYS = ["path", "block"]


def records(text: Column) -> Column:
    """Split newline-terminated text into records without line endings. Empty lines yield empty strings."""
    last_field = rf"{_QUOTED_PATTERN}[^,\n]*(?<!\r(?=\n))"
    pattern = rf"(?:{_BOM_PATTERN})?+((?:{_FIELD_PATTERN},)*+{last_field})\r?\n"
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def fields(record: Column) -> Column:
    """Split a record into fields and strip the enclosing quotes. Inner quotes remain escaped (doubled)."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_VALUE_PATTERN), 1
    )


def group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Group lines (``path``, ``split``, ``line_no``) into blocks of ``text`` with their quote state transitions.

    Whether a block starts inside a quoted field is not yet known, so both cases are evaluated.
    """
    block = F.struct(
        "split", F.expr(f"line_no DIV {LINES_PER_BLOCK}").alias("number")
    ).alias("block")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"]
    blocks = lines.groupBy("path", block).agg(
        F.concat_ws("\n", sorted_lines, F.lit("")).alias("text")
    )
    text = F.col("text")
    quote_prefixed = F.concat(F.lit('"'), "text")
    all_closed_pattern = rf"\A(?:{_CLOSED_FIELD_PATTERN}[,\n])*+\z"
    record_pattern = rf"(?:{_CLOSED_FIELD_PATTERN},)*+{_CLOSED_FIELD_PATTERN}\n"
    return blocks.withColumns(
        {
            "length": F.length(text),
            "has_quote": text.contains('"'),
            "opens": ~text.rlike(all_closed_pattern),
            "stays_open": ~quote_prefixed.rlike(all_closed_pattern),
            "rest_of_record": F.length(
                F.regexp_extract(quote_prefixed, rf"(?s)\A(?:{record_pattern}|.*)", 0)
            )
            - 1,
            "opening": F.regexp_extract(
                text, rf"(?s){_BOM_PATTERN}(?:\r?\n)*+({record_pattern}|.*)", 1
            ),
        }
    )


def pieces(blocks: DataFrame, keep: Materializer) -> DataFrame:
    """Convert each ``block`` to a standalone CSV ``text``: the header plus the records that start in that block.

    Only the tails of records that span block boundaries are moved between blocks.
    """
    boundaries = keep(_resolve_record_boundaries(blocks.drop("text")))
    texts = blocks.select(*_BLOCK_KEYS, "text")
    record_tails = (
        texts.join(boundaries.filter("torn > 0"), _BLOCK_KEYS)
        .select(
            "path",
            "owner",
            F.struct("block", F.left("text", "torn").alias("text")).alias("part"),
        )
        .groupBy("path", F.col("owner").alias("block"))
        .agg(
            F.array_join(F.sort_array(F.collect_list("part"))["text"], "").alias("end")
        )
    )
    chunk_parts = boundaries.join(record_tails, _BLOCK_KEYS, "left")
    file_header = F.when(
        F.col("block") == F.col("top"),
        F.get(records(F.concat_ws("", "opening", "end")), 0),
    )
    header = F.when(
        F.col("block") > F.col("top"),
        F.max(file_header).over(Window.partitionBy("path")),
    )
    chunk_parts = keep(
        chunk_parts.select(
            *_BLOCK_KEYS, "torn", "end", F.concat(header, F.lit("\r\n")).alias("header")
        )
    )
    content = F.concat_ws("", "header", F.substr("text", F.col("torn") + 1), "end")
    return texts.join(chunk_parts, _BLOCK_KEYS).select(
        *_BLOCK_KEYS, content.alias("text")
    )


def _resolve_record_boundaries(blocks: DataFrame) -> DataFrame:
    """Count each block's leading characters (``torn``) that continue a record from an earlier block (``owner``).

    A block resets the quote state to a known value, preserves it or toggles it. The state after a block is therefore
    the last reset combined with the toggles since. ``top`` is the block in which the header starts.
    """
    file_window = Window.partitionBy("path")
    running_window = file_window.orderBy("block")
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    block = F.col("block")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + F.col("flips")),
        ignorenulls=True,
    ).over(running_window)
    is_continuation = F.lag("open_after").over(running_window) & (
        block <= F.max(F.when(F.col("has_quote"), block)).over(file_window)
    )
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    too_long = (
        F.sum("torn").over(Window.partitionBy("path", "owner")) > MAX_RECORD_CHARACTERS
    )
    error_message = F.format_string(
        "%s has a record of over %d characters", "path", F.lit(MAX_RECORD_CHARACTERS)
    )
    return (
        blocks.withColumn("flips", F.count_if(opens & ~stays_open).over(running_window))
        .withColumn("open_after", (F.zeroifnull(last_reset) + F.col("flips")) % 2 == 1)
        .withColumn(
            "torn", F.when(is_continuation, F.col("rest_of_record")).otherwise(0)
        )
        .withColumn(
            "owner",
            F.max(F.when(F.col("torn") < F.col("length"), block)).over(
                preceding_window
            ),
        )
        .withColumn(
            "torn",
            F.when(too_long, F.raise_error(error_message)).otherwise(F.col("torn")),
        )
        .withColumn(
            "top", F.min(F.when(F.col("opening") != "", block)).over(file_window)
        )
        .select(*_BLOCK_KEYS, "torn", "owner", "opening", "top")
    )
