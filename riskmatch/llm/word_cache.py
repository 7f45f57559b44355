"""Caches for per-word token ids and for reusing tokenizers across a worker's tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from riskmatch.llm import arrays
from riskmatch.llm.texts import TokenizedTexts

Built = TypeVar("Built")

ID_DTYPE = np.dtype("<u4")

_MAX_WORDS = 300_000
_MAX_WORD_BYTES = 32


def cache_per_worker(
    spark: SparkSession, source: Any, factory: Callable[[Any], Built]
) -> Callable[[], Built]:
    """Return a getter that lazily evaluates `factory(source)` once per Python worker.

    The source (e.g. the contents of a vocabulary file) is broadcast, so executors do not need
    access to the file.
    """
    broadcast_state = spark.sparkContext.broadcast({"source": source})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["source"])
        return state["built"]

    return get_or_create


class WordCache:
    """A token id cache for texts whose words can be encoded independently.

    `encode` takes a list of words and returns each word's ids as bytes. The cache is bounded and
    never evicts: it keeps the first words it sees, which tend to be the most frequent. Other words
    are re-encoded on each call.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        self._encode = encode
        self._known: dict[bytes, bytes] = {}

    def ids(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        vocabulary = words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, vocabulary))
        cache_misses = [code for code, ids in enumerate(encoded) if ids is None]
        newly_encoded = self._encode(
            [vocabulary[code].decode(errors="replace") for code in cache_misses]
        )
        for code, ids in zip(cache_misses, newly_encoded):
            encoded[code] = ids
            if (
                len(self._known) < _MAX_WORDS
                and len(vocabulary[code]) <= _MAX_WORD_BYTES
            ):
                self._known[vocabulary[code]] = ids
        data, offsets = arrays.buffers(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        return data.view(ID_DTYPE), offsets[words.offsets] // ID_DTYPE.itemsize
