"""Mix sources to target weights by hierarchical budget allocation, using only built-in Spark functions.

The corpus is modeled as a tree, e.g. domain, language and source. The token budget is allocated top-down, each node
splitting its budget among its children by weight. A child's shortfall is redistributed to its siblings, and only their
combined shortfall goes to the parent's siblings. Each leaf then contributes whole epochs of its documents plus a prefix
of one more, in a seeded random order.

The plan is built from token counts alone. The texts are only filtered and replicated, so they need no shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.llm.corpus import (
    WORD_PATTERN,
    hash_rows,
    read_corpus,
    unpack_rows,
    pack_row,
)
from hireloom.operators.skew import lookup_join
from hireloom.sources.scratch import Scratch, materialize

_DRAW_RANGE = 2**62


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that identifies its nodes, and their weights relative to their siblings.

    ``groups`` maps several values to one node, e.g. sources to a domain; unmapped values then fall into
    ``other_group``. A null value is a regular node. A node with weight 0 gets no budget, even to cover a shortfall.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    groups: Mapping[str, Sequence[str]] = field(default_factory=dict)
    other_group: str = "other"

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default_weight, *self.weights.values())
        ):
            raise ValueError("Weights must be finite and not negative.")

    def node(self) -> Column:
        """Return the node that a document belongs to."""
        value = F.col(self.column).cast("string")
        group_by_member = {
            member: group
            for group, members in self.groups.items()
            for member in members
        }
        return (
            _lookup_or_default(value, group_by_member, self.other_group)
            if group_by_member
            else value
        )

    def weight(self, node: Column) -> Column:
        """Return the weight of a node."""
        return _lookup_or_default(
            node,
            {name: float(weight) for name, weight in self.weights.items()},
            self.default_weight,
        )


@dataclass(frozen=True)
class MixingConfig:
    """The tree levels, from the root down, and the token budget.

    The budget is ``total_tokens`` or, if unset, ``corpus_share`` of the corpus's tokens. Each leaf is capped at
    ``max_epochs`` times its tokens, so the mix falls below the budget if the corpus's total capacity is insufficient.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def leaf(self) -> Column:
        """Return a document's node path, from the top level down."""
        return F.array(*(level.node() for level in self.levels))

    def draw(self, row_hash: Column | str, epoch_col: str) -> Column:
        """Return the seeded random sort key that orders a document within an epoch."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), epoch_col, row_hash), 2
        )


STANDARD_MIXING_CONFIG = MixingConfig(
    [
        Level(
            "source",
            {"web": 0.5, "books": 0.3, "news": 0.2},
            groups={
                "books": ["src1", "src2", "src3", "src4"],
                "news": ["src5", "src6", "src7", "src8", "src9"],
            },
            other_group="web",
        ),
        Level(
            "lang", {"en": 0.5, "de": 0.15, "fr": 0.15, "es": 0.15}, default_weight=0.05
        ),
        Level("source"),
    ]
)


def word_count(text_col: str = "text") -> Column:
    """Count words, the default proxy for tokens when the caller provides no token count."""
    return F.regexp_count(text_col, F.lit(WORD_PATTERN))


def build_mixing_plan(
    docs: DataFrame, config: MixingConfig, token_count: Column | None = None
) -> DataFrame:
    """Return the ``documents`` count, ``leaf_tokens`` and ``budget`` of each ``leaf`` with nonzero capacity.

    A leaf contributes ``whole_epochs`` plus the documents of the next epoch whose draw is below ``cutoff``. That is the
    prefix closest to the budget, so the error is at most half a document.
    """
    return _build_plan(_measure_documents(docs, config, token_count), config)


def mix(
    docs: DataFrame, config: MixingConfig, token_count: Column | None = None
) -> DataFrame:
    """Return each document once per sampled ``epoch`` (0-based), with its ``tokens``, ``leaf`` and ``leaf_budget``.

    ``token_count`` defaults to the word count. Null or negative counts are treated as 0. Such documents are still
    sampled with their epoch, but a leaf with no tokens contributes nothing. Rows of a leaf that share an id are kept or
    dropped together, unless there are so many that ``hash_rows`` distinguishes them. Documents are never truncated.
    Other columns pass through unless their names collide with the added ones. The result is independent of input
    partitioning, and empty input returns no rows.
    """
    measured_df = _measure_documents(docs, config, token_count)
    n_epochs = F.col("whole_epochs") + (
        config.draw("hash", "whole_epochs") < F.col("cutoff")
    ).cast("long")
    epoch = F.explode(
        F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs.cast("int") - 1))
    )
    sampled_df = _join_leaf_columns(
        measured_df, _build_plan(measured_df, config)
    ).withColumn("epoch", epoch)
    return unpack_rows(
        sampled_df,
        **{name: F.col(name) for name in ("epoch", "tokens", "leaf")},
        leaf_budget=F.col("budget"),
    )


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the corpus to its original size with the standard config, adding each document's ``domain``."""
    mixed_df = mix(read_corpus(spark, data_dir), STANDARD_MIXING_CONFIG)
    return mixed_df.withColumn("domain", F.col("leaf")[0]).drop("leaf")


def _lookup_or_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    return F.coalesce(
        F.try_element_at(F.create_map(*map(F.lit, chain(*mapping.items()))), key),
        F.lit(default),
    )


def _measure_documents(
    docs: DataFrame, config: MixingConfig, token_count: Column | None
) -> DataFrame:
    """Pack each document into a ``row`` struct and add its ``leaf``, ``tokens`` and ``hash``."""
    clamped_count = F.greatest(
        (word_count() if token_count is None else token_count).cast("long"), F.lit(0)
    )
    packed_df = docs.select(
        pack_row(), "doc_id", config.leaf().alias("leaf"), clamped_count.alias("tokens")
    )
    return hash_rows(packed_df).select("row.row", "row.leaf", "row.tokens", "hash")


def _build_plan(measured_df: DataFrame, config: MixingConfig) -> DataFrame:
    with Scratch(measured_df.sparkSession) as scratch:
        doc_sizes_df = scratch.keep(measured_df.drop("row"))
        totals_df = doc_sizes_df.groupBy("leaf").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("leaf_tokens")
        )
        leaves_df = scratch.keep(totals_df)
        budgets_df = leaves_df.join(_allocate_budgets(leaves_df, config), "leaf")
        budgets_df = scratch.keep(
            budgets_df.withColumn("whole_epochs", F.expr("budget DIV leaf_tokens"))
        )
        cutoffs_df = _compute_cutoffs(doc_sizes_df, budgets_df, config, scratch)
        return materialize(
            budgets_df.join(cutoffs_df, "leaf", "left").fillna(0, "cutoff")
        )


def _join_leaf_columns(docs: DataFrame, leaves_df: DataFrame) -> DataFrame:
    """Join documents to a per-leaf table without shuffling a large leaf into a single partition."""
    return lookup_join(docs, leaves_df, ["leaf"], "hash")


def _allocate_budgets(leaves_df: DataFrame, config: MixingConfig) -> DataFrame:
    """Allocate a ``budget`` to each ``leaf`` with nonzero capacity. A node's capacity is the sum over its leaves."""
    weights = F.array(
        *(
            level.weight(F.col("leaf")[depth])
            for depth, level in enumerate(config.levels)
        )
    )
    capacity = F.when(
        F.array_min(weights) > 0,
        F.floor(F.col("leaf_tokens") * float(config.max_epochs)),
    ).otherwise(0)

    def aggregate_nodes(depth: int) -> DataFrame:
        leaves_by_node = leaves_df.groupBy(F.slice("leaf", 1, depth).alias("node"))
        totals_df = leaves_by_node.agg(
            F.sum(capacity).alias("capacity"), F.sum("leaf_tokens").alias("tokens")
        )
        return totals_df.filter(F.col("capacity") > 0)

    target_tokens = F.coalesce(
        F.lit(config.total_tokens),
        F.round(F.col("tokens") * config.corpus_share).cast("long"),
    )
    budgets_df = aggregate_nodes(0).select("node", F.least(target_tokens, "capacity"))
    for depth, level in enumerate(config.levels):
        children_df = aggregate_nodes(depth + 1).withColumns(
            {
                "parent": F.slice("node", 1, depth),
                "weight": level.weight(F.col("node")[depth]),
            }
        )
        budgets_df = _allocate_sibling_budgets(
            children_df.join(budgets_df.toDF("parent", "parent_budget"), "parent")
        )
    return budgets_df.toDF("leaf", "budget")


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Allocate each ``node`` its share by water-filling: equal tokens per unit of weight, capped at its capacity.

    Siblings saturate in order of capacity per weight. If the first few are saturated, the others split the remainder
    at some rate, and the highest of these rates is the one that uses the full budget. Rounding the running total keeps
    the sum exact.
    """
    sibling_window = Window.partitionBy("parent")
    capacity_per_weight = F.col("capacity") / F.col("weight")
    asc_window = sibling_window.orderBy(capacity_per_weight, "node")
    desc_window = sibling_window.orderBy(capacity_per_weight.desc(), F.desc("node"))
    remaining_budget = (
        F.col("parent_budget") - F.sum("capacity").over(asc_window) + F.col("capacity")
    )
    return (
        children_df.withColumn(
            "rate", remaining_budget / F.sum("weight").over(desc_window)
        )
        .withColumn(
            "share",
            F.least("capacity", F.col("weight") * F.max("rate").over(sibling_window)),
        )
        .withColumn("spent", F.round(F.sum("share").over(asc_window)).cast("long"))
        .select("node", F.col("spent") - F.lag("spent", 1, 0).over(asc_window))
    )


def _compute_cutoffs(
    doc_sizes_df: DataFrame,
    leaves_df: DataFrame,
    config: MixingConfig,
    scratch: Scratch,
) -> DataFrame:
    """Compute the ``cutoff`` of each ``leaf`` whose last epoch is partial.

    The draws of a leaf's n documents are split into about sqrt(n) range buckets. One window sums the buckets and
    another the documents in the bucket where the budget runs out, so neither processes much more than sqrt(n) rows.
    """
    partial_epochs_df = leaves_df.select(
        "leaf",
        "whole_epochs",
        (F.col("budget") % F.col("leaf_tokens")).alias("wanted"),
        F.expr(f"{_DRAW_RANGE} DIV ceil(sqrt(documents))").alias("width"),
    ).filter(F.col("wanted") > 0)
    draws_df = _join_leaf_columns(doc_sizes_df, partial_epochs_df).withColumn(
        "draw", config.draw("hash", "whole_epochs")
    )
    draws_df = draws_df.withColumn("slice_end", F.expr("(draw DIV width + 1) * width"))

    def sum_preceding_tokens(order_col: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy("leaf").orderBy(order_col)
        ) - F.col("tokens")

    cutoff_buckets_df = scratch.keep(
        draws_df.groupBy("leaf", "wanted", "slice_end")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("room", F.col("wanted") - sum_preceding_tokens("slice_end"))
        .filter((F.col("room") >= 0) & (F.col("room") < F.col("tokens")))
        .select("leaf", F.col("slice_end").alias("last_end"), "room")
    )
    return (
        _join_leaf_columns(draws_df, cutoff_buckets_df)
        .filter(F.col("slice_end") == F.col("last_end"))
        .groupBy("leaf", "last_end", "room", "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "beyond", sum_preceding_tokens("draw") + F.col("tokens") / 2 > F.col("room")
        )
        .groupBy("leaf")
        .agg(
            F.min(
                F.when(F.col("beyond"), F.col("draw")).otherwise(F.col("last_end"))
            ).alias("cutoff")
        )
    )
