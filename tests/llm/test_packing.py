import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hireloom.llm.packing import (
    SequenceFormat,
    balance_sequences,
    pack,
    run_pack_sequences,
    load_standard_encoder,
)
from hireloom.llm.tokenizing import Encoder, get_standard_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_skewed_id_documents,
    make_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import in_any_order


@pytest.fixture(scope="module")
def token_ids():
    tokenizer = Tokenizer.from_file(get_standard_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def encoder(spark):
    return load_standard_encoder(spark)


@given(st.lists(st.integers(1, 40), max_size=30))
def test_packs_each_token_once_into_fewest_sequences(lengths):
    sequences = balance_sequences(lengths, SequenceFormat(capacity=16))
    assert len(sequences) == math.ceil(sum(lengths) / 16)
    assert all(0 < sum(piece.length for piece in pieces) <= 16 for pieces in sequences)
    assert all(piece.length > 0 for pieces in sequences for piece in pieces)
    packed_tokens = sorted(
        (doc, start + n)
        for pieces in sequences
        for doc, start, length in pieces
        for n in range(length)
    )
    assert packed_tokens == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]


def test_assigns_piece_to_lowest_cost_sequence_not_shortest():
    def get_piece_lengths(attention_parity):
        seq_format = SequenceFormat(capacity=16, attention_parity=attention_parity)
        return [
            [piece.length for piece in pieces]
            for pieces in balance_sequences([10, 4, 4, 4, 2], seq_format)
        ]

    assert get_piece_lengths(1) == [[10], [4, 4, 4, 2]]
    assert get_piece_lengths(math.inf) == [[10, 2], [4, 4, 4]]


def test_overflowing_document_is_split_or_starts_new_sequence():
    def get_piece_lengths(cut_to_fill):
        seq_format = SequenceFormat(capacity=16, cut_to_fill=cut_to_fill)
        return [
            [piece.length for piece in pieces]
            for pieces in balance_sequences([10, 10, 10], seq_format)
        ]

    assert (get_piece_lengths(True), get_piece_lengths(False)) == (
        [[10, 6], [10, 4]],
        [[10], [10], [10]],
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.text(" \t\n'sdJΣ.1̌ \x1c"), min_size=1, max_size=5
    )
)
def test_cached_word_encoding_matches_tokenizer(encoder, token_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [[*doc_tokens, 1] for doc_tokens in np.split(ids, offsets[1:-1])] == [
        token_ids(text) for text in texts
    ]


def test_packs_entire_sample_into_fewest_sequences(spark, sample, token_ids):
    tokens_by_doc = {
        row["doc_id"]: np.array(token_ids(row["text"]), "<u4")
        for row in read_sample_rows(sample, "documents")
    }
    pieces = run_pack_sequences(spark, sample).collect()
    seq_lengths, doc_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == seq_lengths[piece.sequence_id]
        seq_lengths[piece.sequence_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    assert doc_lengths == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }
    assert max(seq_lengths.values()) == 2048 and len(seq_lengths) == math.ceil(
        seq_lengths.total() / 2048
    )


def test_edge_case_packing_is_independent_of_partitioning(spark, encoder, token_ids):
    docs = with_conflicting_columns(
        make_documents(
            spark,
            more=EDGE_CASE_ROWS + [(7, "one id on many rows", "en", "web", 19)] * 400,
        )
    )
    seq_format = SequenceFormat(capacity=64, pad_id=99_999)
    sequences = pack(docs, encoder, seq_format, pool_bytes=2000).collect()
    assert in_any_order(sequences) == in_any_order(
        pack(docs.repartition(5), encoder, seq_format, pool_bytes=2000)
    )
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    token_counts = Counter()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == (
            row.n_tokens if row.n_tokens in (1, 2, 4, 8, 16, 32) else 64
        )
        assert (ids[row.n_tokens :] == 99_999).all()
        token_counts.update(
            (p.doc_id, p.start + n, ids[p.offset + n])
            for p in row.pieces
            for n in range(p.length)
        )
    assert token_counts == Counter(
        (row.doc_id, *token)
        for row in docs.collect()
        for token in enumerate(token_ids(row.text))
    )
    assert pack(make_documents(spark), encoder).isEmpty()


def test_whitespace_preserving_tokenizer_round_trips(spark):
    tokenizer_path = str(
        Path(get_standard_tokenizer_path()).with_name("byte_bpe_50k.json")
    )
    text = "Two  spaces,\n\ta tab and 日本語"
    sequence = pack(
        make_documents(spark, [text]), Encoder(spark, tokenizer_path)
    ).first()
    assert (
        Tokenizer.from_file(tokenizer_path).decode(
            np.frombuffer(sequence.ids, "<u4")[: sequence.n_tokens - 1]
        )
        == text
    )


def test_skewed_ids_are_distributed_across_partitions(spark, encoder):
    sequences_df = pack(make_skewed_id_documents(spark), encoder, pool_bytes=5000)
    first_pieces = (
        sequences_df.selectExpr("spark_partition_id() AS task", "inline(pieces)")
        .filter("start = 0")
        .collect()
    )
    for doc_id in (None, -1):
        docs_per_task = Counter(
            row.task for row in first_pieces if row.doc_id == doc_id
        )
        assert docs_per_task.total() == 1500 and max(docs_per_task.values()) < 600
