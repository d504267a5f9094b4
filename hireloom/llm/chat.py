r"""Convert conversations into training examples, one per assistant reply, using only built-in Spark functions.

Each turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent marker injection, ``<|`` in the text is
escaped by inserting a backslash between the two characters, even if backslashes already separate them. The rest of the
text is unchanged and roles are percent-encoded, so turns always round-trip exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.sources.tables import repartition_for_fanout

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
REPLY_ROLE = "assistant"
EXAMPLES_PER_TASK = 16


def escape_markers(text: Column) -> Column:
    """Escape any sequence in the text that could be parsed as a turn marker."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    """Reverse ``escape_markers`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def build_prefix_examples(
    turns: DataFrame,
    keep_unanswered: bool = False,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> DataFrame:
    """Build one example per assistant turn: conv_id, ``n_turns``, ``text``, ``loss_start`` and ``loss_length``.

    The text holds the conversation's first n_turns turns, ending with that reply. Only the reply text is trainable:
    loss_length code points from the zero-based offset loss_start. With ``keep_unanswered``, a conversation that does
    not end in a reply yields one extra example with all turns and no trainable text. ``is_whole`` flags the examples
    that contain all turns.

    Rows are ordered by turn, nulls first, then by role and text; duplicate rows become duplicate turns. A null role or
    text is treated as empty, and rows with a null conv_id form one conversation. Other columns are ignored, and empty
    input yields no examples. Nothing is truncated, so a conversation, like its last example, must fit in a single row.
    Output size is quadratic in conversation length, so long conversations are flagged ``is_spread`` and split across
    tasks that build ``examples_per_task`` examples each.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    ordered = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", role, text))).alias("turns")
    )

    def format_turn(turn: Column) -> Column:
        header = F.concat(F.lit(TURN_START), F.url_encode(turn["role"]), F.lit("\n"))
        return F.concat(header, escape_markers(turn["text"]), F.lit(TURN_END))

    def get_example_end(turn: Column, index: Column) -> Column:
        return F.when(
            (turn["role"] == REPLY_ROLE)
            | (index + 1 == F.size("turns")) & keep_unanswered,
            index + 1,
        )

    conversations = ordered.select(
        "conv_id",
        F.size("turns").alias("all_turns"),
        F.transform("turns", format_turn).alias("written"),
        F.array_compact(F.transform("turns", get_example_end)).alias("ends"),
    )
    is_long = F.size("ends") > examples_per_task
    chunks = (
        conversations.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(1), F.size("ends"), F.lit(examples_per_task))),
        )
        .withColumn("ends", F.slice("ends", "first", F.lit(examples_per_task)))
        .withColumn("written", F.slice("written", 1, F.array_max("ends")))
    )
    unsplit = conversations.filter(~is_long).withColumn("is_spread", F.lit(False))
    combined = unsplit.unionByName(
        repartition_for_fanout(chunks, "conv_id", "first")
        .drop("first")
        .withColumn("is_spread", F.lit(True))
    )

    reply_header = f"{TURN_START}{REPLY_ROLE}\n"
    last_turn = F.element_at("written", F.col("n_turns"))
    reply_length = F.when(
        last_turn.startswith(reply_header),
        F.length(last_turn) - len(reply_header + TURN_END),
    ).otherwise(0)
    examples = combined.withColumn("n_turns", F.explode("ends")).withColumns(
        {
            "text": F.array_join(F.slice("written", 1, F.col("n_turns")), ""),
            "loss_length": reply_length,
        }
    )
    loss_start = (F.length("text") - len(TURN_END) - F.col("loss_length")).alias(
        "loss_start"
    )
    is_whole = (F.col("n_turns") == F.col("all_turns")).alias("is_whole")
    return examples.select(
        "conv_id", "n_turns", "text", loss_start, "loss_length", is_whole, "is_spread"
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape_markers(
        F.substr("text", F.col("loss_start") + 1, F.col("loss_length"))
    )


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from the example texts, for reconciliation with the source.

    ``n_turns`` and ``turns_sha256`` cover the ``is_whole`` example: the role and text of each turn, each followed by a
    line feed. They are null if the conversation has no such example. ``loss_chars`` and ``loss_sha256`` cover all
    trainable text, in order, and ``formatted_chars`` is the total length of all ``n_examples`` examples.
    """
    # Examples of unsplit conversations are still co-partitioned, so aggregating them separately avoids shuffling them.
    return _compute_digests(examples.filter("NOT is_spread")).union(
        _compute_digests(examples.filter("is_spread"))
    )


def _compute_digests(examples: DataFrame) -> DataFrame:
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = examples.withColumn(
        "turns", F.when(F.col("is_whole"), parse_turns(F.col("text")))
    ).select(
        "conv_id",
        F.array_size("turns").cast("long").alias("turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("digest"),
        F.struct("n_turns", extract_trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
    )
    totals = parsed.groupBy("conv_id").agg(
        F.max("turns").alias("n_turns"),
        F.max("digest").alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias(
            "trained"
        ),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    loss_columns = F.length("trained").cast("long").alias("loss_chars"), F.sha2(
        "trained", 256
    ).alias("loss_sha256")
    return totals.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_columns,
        "formatted_chars",
        "n_examples",
    )
