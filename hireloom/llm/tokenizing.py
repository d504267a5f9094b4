"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` package."""

import os
from collections.abc import Sequence
from itertools import batched
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hireloom.llm.batches import offsets, split_words

STANDARD_TOKENIZER = "word_bpe_49k.json"

# A worker stops caching new words once its cache reaches this size.
_MAX_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 200


def get_standard_tokenizer_path() -> str:
    """Return the path of the standard tokenizer under ``$TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / STANDARD_TOKENIZER)


class Encoder:
    """A broadcast tokenizer for use in Spark tasks. The file is read once on the driver; executors do not need it.

    Set ``by_word`` only if the tokenizer discards whitespace and encodes whitespace-separated words independently. Each
    Python worker then tokenizes a word once and caches its ids, which gives the same output several times faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, by_word: bool = False):
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = by_word
        # Workers reuse their copy of a broadcast value, so the word cache persists across tasks.
        cache = SimpleNamespace(
            words=pa.array([], pa.binary()), ids=pa.array([], pa.list_(pa.uint32()))
        )
        self._shared = spark.sparkContext.broadcast((tokenizer, cache))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, without special tokens, and the start offset of each text's ids."""
        tokenizer, cache = self._shared.value
        if not self._by_word:
            encoded = [
                np.uint32(tokenizer.encode(text, add_special_tokens=False).ids)
                for text in _decode_strings(texts)
            ]
            return np.concatenate(encoded), offsets([len(ids) for ids in encoded])

        words, word_offsets = split_words(texts)
        encoded = words.dictionary_encode()
        ids = _encode_words_cached(tokenizer, cache, encoded.dictionary).take(
            encoded.indices
        )
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets]


def _decode_strings(texts: pa.Array) -> list[str]:
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]


def _encode_words_cached(
    tokenizer: Tokenizer, cache: SimpleNamespace, words: pa.Array
) -> pa.ListArray:
    """Return token ids for distinct words. The hash table is built on ``words`` and probed with the larger cache."""
    indices = pc.index_in(cache.words, words)
    hits = indices.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words)), hits)
    new_ids = [
        _encode_words(tokenizer, batch)
        for batch in batched(_decode_strings(words.take(misses)), _WORDS_PER_CALL)
    ]
    ids = pa.concat_arrays([cache.ids.filter(indices.is_valid()), *new_ids])
    if cache.words.nbytes + cache.ids.nbytes < _MAX_CACHE_BYTES:
        cache.words, cache.ids = pa.concat_arrays(
            [cache.words, words.take(misses)]
        ), pa.concat_arrays([cache.ids, *new_ids])
    return ids.take(np.argsort(np.concatenate([hits, misses])))


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> pa.ListArray:
    encoded = tokenizer.encode(" ".join(words), add_special_tokens=False)
    char_offsets = offsets([len(word) + 1 for word in words])
    token_offsets = np.searchsorted(
        [start for start, _ in encoded.offsets], char_offsets
    )
    return pa.ListArray.from_arrays(
        token_offsets.astype(np.int32), np.uint32(encoded.ids)
    )
