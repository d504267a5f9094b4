"""Exact corpus word counts and the mapping from words to hidden Markov model (HMM) observation symbols.

Each text is tokenized into ASCII-lowercased words followed by an end token. The most frequent words get dedicated
symbols. Every other word, seen or unseen, maps to a class based on its suffix, with a within-class probability
derived from its count. This keeps the HMM small as the vocabulary grows with the corpus.

Counts are stored in a DataFrame. Only a bounded head of frequent words is broadcast; the remaining words are looked up
with a join, which has no hot keys because every frequent word is in the head.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.batches import (
    Batches,
    offsets,
    rebatch_by_size,
    split_words,
    text_sizes,
)
from hireloom.sources.scratch import materialize

SYMBOL_WORDS = 2**14
HEAD_WORDS = 2**19

# Symbol id order: word classes, the end token, then words with dedicated symbols.
NUM_WORD_CLASSES = 2039
END_SYMBOL = NUM_WORD_CLASSES

# Absolute discount subtracted from each word's count in a class and reserved for that class's unseen words.
DISCOUNT = 0.7

# Words below this count are too rare to estimate their emission probabilities reliably.
_MIN_SYMBOL_COUNT = 8
_MAX_WORD_BYTES = 64
_TEXT_BYTES_PER_BATCH = 4 * 2**20


class Tokens(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, each token's index into them, and each text's start offset."""

    distinct: pa.Array
    indices: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize texts. Overlong words become space-padded digests, so they share a class and match no real word."""
        words, bounds = split_words(pc.ascii_lower(texts))
        encoded = words.dictionary_encode()
        is_long = pc.greater(pc.binary_length(encoded.dictionary), _MAX_WORD_BYTES)
        digests = [
            hashlib.sha256(word).digest() + b"   "
            for word in encoded.dictionary.filter(is_long).tolist()
        ]
        distinct = pc.replace_with_mask(
            encoded.dictionary, is_long, pa.array(digests, pa.binary())
        )
        return cls(distinct, encoded.indices.to_numpy(), bounds)

    def sequences(self, symbols: np.ndarray) -> list[np.ndarray]:
        """Return each text's symbol sequence, terminated by ``END_SYMBOL``, given one symbol per distinct word."""
        terminated = np.insert(symbols[self.indices], self.bounds[1:], END_SYMBOL)
        return np.split(terminated, offsets(np.diff(self.bounds) + 1)[1:-1])

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        sums = np.add.reduceat(np.append(values[self.indices], 0), self.bounds[:-1])
        return np.where(np.diff(self.bounds) > 0, sums, 0)


def tokenize_batches(batches: Batches) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    """Yield size-bounded batches, each paired with the tokens of its ``text`` column."""
    return (
        (batch, Tokens.of(batch["text"]))
        for batch in rebatch_by_size(batches, _TEXT_BYTES_PER_BATCH, text_sizes)
    )


def look_up_words(
    head: pa.RecordBatch, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's symbol and count. Words not in ``head`` get their class symbol and a count of 0."""
    matches = head.select(["symbol", "count"]).take(
        pc.index_in(words, head["word"].cast(pa.binary()))
    )
    symbols, counts = (column.fill_null(0).to_numpy() for column in matches.columns)
    return (
        np.where(counts > 0, symbols, _assign_word_classes(words)).astype(np.uint16),
        counts,
    )


@dataclass(frozen=True)
class Vocabulary:
    """Word counts split into ``head`` (word, count, symbol) and ``tail`` (word, count). ``size`` includes the end token.

    ``symbol_counts`` is the token count per symbol, and ``class_words`` is the distinct word count per class.
    """

    head: Broadcast
    tail: DataFrame
    size: int
    symbol_counts: np.ndarray
    class_words: np.ndarray


def count_words(
    docs: DataFrame, symbol_words: int = SYMBOL_WORDS, head_words: int = HEAD_WORDS
) -> Vocabulary:
    """Build the vocabulary, with at most ``symbol_words`` dedicated symbols and ``head_words`` words in the head."""
    if not 0 <= symbol_words <= min(head_words, 2**16 - END_SYMBOL - 1):
        raise ValueError(
            "The words that are symbols must fit in the head, and all symbols in 16 bits."
        )
    partial_counts = docs.select("text").mapInArrow(
        _count_words_per_batch, "word binary, symbol long, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word", "symbol").agg(F.sum("count").alias("count"))
    )

    # Bucket counts by power of two, so ranking words needs only a small histogram instead of a global sort.
    count_bucket = F.expr("shiftleft(1L, length(bin(count)) - 1)")
    histogram = (
        word_counts.groupBy("symbol", count_bucket)
        .agg(F.count("*"), F.sum("count"))
        .toArrow()
    )
    classes, buckets, n_words, n_tokens = (
        column.to_numpy() for column in histogram.columns
    )

    def find_min_count(max_words: int) -> int:
        return next(
            2**power
            for power in range(63)
            if n_words[buckets >= 2**power].sum() <= max_words
        )

    min_head_count = find_min_count(head_words)
    min_symbol_count = max(_MIN_SYMBOL_COUNT, find_min_count(symbol_words))
    head = (
        word_counts.filter(F.col("count") >= min_head_count)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    counts = head["count"].to_numpy()
    symbols = np.where(
        counts >= min_symbol_count,
        END_SYMBOL + 1 + np.arange(len(head)),
        head["symbol"].to_numpy(),
    )
    head_batch = pa.record_batch(
        {"word": head["word"].combine_chunks(), "count": counts, "symbol": symbols}
    )

    in_class = buckets < min_symbol_count
    n_docs = docs.count()
    class_tokens, class_words = (
        np.bincount(classes[in_class], n[in_class], NUM_WORD_CLASSES)
        for n in (n_tokens, n_words)
    )
    return Vocabulary(
        head=docs.sparkSession.sparkContext.broadcast(head_batch),
        tail=word_counts.filter(F.col("count") < min_head_count).select(
            "word", "count"
        ),
        size=int(n_words.sum()) + (n_docs > 0),
        symbol_counts=np.concatenate(
            [class_tokens, [n_docs], counts[counts >= min_symbol_count]]
        ).astype(np.int64),
        class_words=class_words,
    )


def _assign_word_classes(words: pa.Array) -> np.ndarray:
    """Assign each word a class based on its last three bytes."""
    padded = pc.binary_join_element_wise(b"    ", words, b"")
    suffixes = (
        pc.binary_slice(padded, -4).cast(pa.binary(4)).view(pa.uint32()).to_numpy()
    )
    return (suffixes.astype(np.int64) >> 8) % NUM_WORD_CLASSES


def _count_words_per_batch(batches: Batches) -> Batches:
    for _, tokens in tokenize_batches(batches):
        counts = np.bincount(tokens.indices, minlength=len(tokens.distinct))
        yield pa.record_batch(
            {
                "word": tokens.distinct,
                "symbol": _assign_word_classes(tokens.distinct),
                "count": counts,
            }
        )
