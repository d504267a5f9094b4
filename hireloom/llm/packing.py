"""Pack tokenized documents into sequences of roughly equal training cost.

Attention does not cross document boundaries, so a piece of n tokens costs n for the dense layers plus a multiple of n
squared. Sequences of equal length can therefore differ widely in cost, and a training step waits for the most
expensive one. Pieces are assigned greedily, longest first, to the lowest-cost sequence with enough free space.

Documents are hash-partitioned into pools of a few megabytes, which are packed independently. This mixes the sources,
bounds memory per task, and makes the output independent of input partitioning.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.batches import (
    Batches,
    offsets,
    rebatch_by_size,
    group_sorted_batches,
    text_sizes,
)
from hireloom.llm.corpus import hash_rows, read_corpus
from hireloom.llm.tokenizing import Encoder, get_standard_tokenizer_path
from hireloom.sources.tables import get_shuffle_partitions

POOL_BYTES = 4 * 2**20

_TOKEN_ID_DTYPE = np.dtype("<u4")
_SEQUENCES_SCHEMA = (
    "sequence_id long, n_tokens long, cost double, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)


@dataclass(frozen=True)
class SequenceFormat:
    """Sequence layout: at most ``capacity`` tokens, with ``end_id`` after each document and ``pad_id`` as padding.

    ``attention_parity`` is the length at which a piece's attention cost equals its dense-layer cost. A document that
    fits in no sequence is split across the free space if ``cut_to_fill`` is set; otherwise it starts a new sequence,
    which adds padding.
    """

    capacity: int = 2048
    end_id: int = 1
    pad_id: int = 0
    attention_parity: float = 6144.0
    cut_to_fill: bool = True

    def cost(self, length: int) -> float:
        """Return the training cost of a piece, in units of one token's pass through the dense layers."""
        return length + length * length / self.attention_parity

    def padded(self, length: int) -> int:
        """Return the padded sequence length: ``length`` if it is a power of two, otherwise ``capacity``."""
        return length if length.bit_count() == 1 else self.capacity


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the document at pool index ``document``."""

    document: int
    start: int
    length: int


def balance_sequences(
    doc_lengths: Iterable[int], form: SequenceFormat
) -> list[list[Piece]]:
    """Assign documents of the given lengths to cost-balanced sequences and return each sequence's pieces.

    A document over the capacity first fills whole sequences. The rest go into as few sequences as their tokens need.
    """
    sequences, pending = [], []
    for doc_idx, length in enumerate(doc_lengths):
        n_full, remainder = divmod(length, form.capacity)
        sequences += (
            [Piece(doc_idx, i * form.capacity, form.capacity)] for i in range(n_full)
        )
        if remainder:
            heapq.heappush(pending, (-remainder, doc_idx, length - remainder))

    # Pieces are processed longest first, so a sequence stays in space_heap until the current piece fits in it.
    min_sequences = math.ceil(-sum(entry[0] for entry in pending) / form.capacity)
    cost_heap = []
    space_heap = [
        (-form.capacity, 0.0, len(sequences) + i) for i in range(min_sequences)
    ]
    sequences += ([] for _ in range(min_sequences))
    while pending:
        neg_length, doc_idx, start = heapq.heappop(pending)
        while space_heap and space_heap[0][0] <= neg_length:
            neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, neg_free_space, seq_idx))
        if cost_heap:
            cost, neg_free_space, seq_idx = heapq.heappop(cost_heap)
        elif form.cut_to_fill:
            neg_free_space, cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(
                pending, (neg_length - neg_free_space, doc_idx, start - neg_free_space)
            )
        else:
            neg_free_space = -form.capacity
            cost = 0.0
            seq_idx = len(sequences)
            sequences.append([])
        length = min(-neg_length, -neg_free_space)
        sequences[seq_idx].append(Piece(doc_idx, start, length))
        heapq.heappush(
            space_heap, (neg_free_space + length, cost + form.cost(length), seq_idx)
        )
    return sequences


def pack(
    docs: DataFrame,
    encoder: Encoder,
    form: SequenceFormat = SequenceFormat(),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Return one row per packed sequence: a unique ``sequence_id``, ``n_tokens``, ``cost``, ``ids`` and ``pieces``.

    The ids are little-endian 32-bit integers and include padding, by default less than one sequence's worth per pool.
    Each piece has its doc_id, its ``start`` and ``length`` within that document's ``doc_tokens``, and its ``offset``
    in the sequence. A null or empty text encodes to just the end id, and a long text spans as many sequences as needed.
    Every row is packed, even with a null or duplicate doc_id; ties in length are broken by doc_id. Other columns are
    ignored, and empty input returns no sequences.
    """
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 8)).first()[0]
        or 1
    )
    pool_id = (
        F.pmod("hash", F.lit(math.ceil(total_bytes / pool_bytes)))
        .cast("int")
        .alias("pool")
    )
    pooled_df = hash_rows(docs.select("doc_id", "text")).select(pool_id, "row.*")
    # Pools are few and large, so assign them round-robin; hash partitioning would heavily skew the load across tasks.
    partitioned_df = pooled_df.repartitionById(
        get_shuffle_partitions(docs.sparkSession), "pool"
    )
    sorted_df = partitioned_df.sortWithinPartitions("pool", "doc_id", "text")
    return sorted_df.mapInArrow(
        partial(_pack_pools, encoder, form, pool_bytes), _SEQUENCES_SCHEMA
    )


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, with its slice of the sequence's ``ids`` and their checksum ``ids_crc32``."""
    byte_offset, byte_length = (
        (F.col(name) * _TOKEN_ID_DTYPE.itemsize).cast("int")
        for name in ("offset", "length")
    )
    pieces_df = sequences_df.select("sequence_id", "ids", F.inline("pieces"))
    return pieces_df.withColumn(
        "ids", F.substring("ids", byte_offset + 1, byte_length)
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def load_standard_encoder(spark: SparkSession) -> Encoder:
    """Load the standard tokenizer, which encodes word by word."""
    return Encoder(spark, get_standard_tokenizer_path(), by_word=True)


def run_pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return the position of every document piece."""
    return explode_pieces(
        pack(read_corpus(spark, data_dir), load_standard_encoder(spark))
    ).drop("ids")


def _pack_pools(
    encoder: Encoder, form: SequenceFormat, pool_bytes: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """A pool far above its intended size, as one id on many rows can make it, is packed in portions."""
    for pool_id, pool_batches in group_sorted_batches(batches, "pool"):
        next_sequence_id = pool_id << 32
        for docs in rebatch_by_size(pool_batches, 2 * pool_bytes, text_sizes):
            sequences = _pack_pool(docs, encoder, form, next_sequence_id)
            next_sequence_id += len(sequences)
            yield sequences


def _pack_pool(
    docs: pa.RecordBatch, encoder: Encoder, form: SequenceFormat, first_sequence_id: int
) -> pa.RecordBatch:
    token_ids, bounds = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, bounds[1:], form.end_id).astype(
        _TOKEN_ID_DTYPE, copy=False
    )
    doc_lengths = np.diff(bounds).astype(np.int64) + 1
    encoded_docs = np.split(token_ids, offsets(doc_lengths)[1:-1])
    sequences = balance_sequences(doc_lengths.tolist(), form)

    def serialize_padded_ids(pieces: list[Piece]) -> bytes:
        unpadded = np.concatenate(
            [
                encoded_docs[doc_idx][start : start + length]
                for doc_idx, start, length in pieces
            ]
        )
        return (
            unpadded.tobytes()
            + np.full(
                form.padded(len(unpadded)) - len(unpadded), form.pad_id, _TOKEN_ID_DTYPE
            ).tobytes()
        )

    token_counts = [sum(piece.length for piece in pieces) for pieces in sequences]
    piece_counts = [len(pieces) for pieces in sequences]
    doc_idx, start, length = np.array(
        [piece for pieces in sequences for piece in pieces]
    ).T
    offset = offsets(length)[:-1] - offsets(token_counts)[:-1].repeat(piece_counts)
    fields = {
        "doc_id": docs["doc_id"].cast(pa.int64()).take(doc_idx),
        "start": start,
        "length": length,
    }
    piece_structs = pa.record_batch(
        fields | {"doc_tokens": doc_lengths[doc_idx], "offset": offset}
    ).to_struct_array()
    return pa.record_batch(
        {
            "sequence_id": first_sequence_id + np.arange(len(sequences)),
            "n_tokens": token_counts,
            "cost": np.add.reduceat(form.cost(length), offsets(piece_counts)[:-1]),
            "ids": [serialize_padded_ids(pieces) for pieces in sequences],
            "pieces": pa.ListArray.from_arrays(
                offsets(piece_counts).astype(np.int32), piece_structs
            ),
        }
    )
