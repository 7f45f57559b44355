"""Word-level substring deduplication using prefix doubling.

A window of words can only repeat if both of its halves do. Short windows are therefore counted
first, using a 4-byte hash, and only the repeated ones are extended to twice the length and counted
again. A block with no remaining candidates sends no more keys. Few windows reach the full length,
so each can afford a longer hash and the document id that determines the first occurrence.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.llm import arrays
from riskmatch.llm.blocks import Block, BlockRequest, ExchangeRound, run_block_protocol
from riskmatch.llm.texts import unique_column_name, split_words, find_word_starts

# 31 bits of the window hash, plus 1 bit flagging whether the window repeats within its block.
# A hash collision only passes an extra candidate to the next level.
_SHORT_KEY_DTYPE = np.dtype("<u4")
# The 96-bit hash of a full-length window, plus the id of its first document in the block.
_FULL_KEY_DTYPE = np.dtype([("high", "<u8"), ("low", "<u4"), ("id", "<i8")])
_BLOCKS_PER_BUCKET = 3


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, levels: int = 3, block_bytes: int | None = None
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller `doc_id`, or starts earlier in
    the same document. Words are split on ASCII whitespace and compared without normalisation, and
    all matches are computed on the original input. Each word is removed with its trailing
    whitespace; all other bytes are preserved. The search starts at `window` halved `levels - 1`
    times; `levels` does not affect the result.

    Returns every row with the updated `text`, `n_words` (before removal) and `n_removed`,
    replacing any existing columns with those names. Null texts stay null and have zero words,
    texts shorter than the window are unchanged, and long texts are not split. Null ids sort last.
    Rows with the same id are separate documents ordered by a digest, so one row in each set of
    duplicates keeps its words. Empty input returns an empty DataFrame.
    """
    if window < 1 or levels < 1:
        raise ValueError("window and levels must be at least 1")
    lengths = sorted({math.ceil(window / 2**level) for level in range(levels)})
    rounds = [
        ExchangeRound(_SHORT_KEY_DTYPE, _flag_repeated_keys, _BLOCKS_PER_BUCKET)
    ] * (len(lengths) - 1)
    rounds.append(
        ExchangeRound(_FULL_KEY_DTYPE, _flag_later_occurrences, _BLOCKS_PER_BUCKET)
    )

    has_text_col = unique_column_name(docs, "has_text")
    deduped_df = run_block_protocol(
        docs.withColumn(has_text_col, F.col("text").isNotNull()),
        partial(_dedup_by_prefix_doubling, lengths=lengths),
        rounds,
        "text binary, n_words long, n_removed long",
        block_bytes,
    )
    text = F.when(F.col(has_text_col), F.col("text").cast("string"))
    return deduped_df.withColumn("text", text).drop(has_text_col)


def _dedup_by_prefix_doubling(block: Block, lengths: list[int]):
    words = split_words(block.texts)
    word_hashes = words.hashes()
    doc_indices = arrays.offsets_to_segment_ids(words.offsets)
    words_remaining = words.offsets[1:][doc_indices] - np.arange(len(doc_indices))

    hashes = arrays.rolling_hashes(word_hashes[0][words.codes], lengths[0])
    starts = np.flatnonzero(words_remaining >= lengths[0])
    for length, next_length in pairwise(lengths):
        keys, key_indices, counts = np.unique(
            hashes[starts], return_inverse=True, return_counts=True
        )
        is_repeated = yield BlockRequest(
            keys, keys.astype(_SHORT_KEY_DTYPE) << 1 | (counts > 1)
        )
        starts = starts[is_repeated[key_indices]]
        is_candidate = np.zeros(len(doc_indices), bool)
        is_candidate[starts] = True

        step = next_length - length
        starts = starts[words_remaining[starts] >= next_length]
        starts = starts[is_candidate[starts + step]]
        hashes = arrays.combine(hashes[:-step], hashes[step:])

    high = hashes[starts]
    low = arrays.rolling_hashes(word_hashes[1][words.codes], lengths[-1])[
        starts
    ].astype("<u4")
    order = np.lexsort((low, high))
    starts = starts[order]
    high = high[order]
    low = low[order]
    is_first = arrays.run_start_mask(high, low)
    key_fields = [
        high[is_first],
        low[is_first],
        block.ids[doc_indices[starts[is_first]]],
    ]
    seen_earlier = yield BlockRequest(
        key_fields[0], np.rec.fromarrays(key_fields, dtype=_FULL_KEY_DTYPE)
    )

    duplicate_starts = np.append(starts[~is_first], starts[is_first][seen_earlier])
    is_removed = arrays.span_mask(
        len(doc_indices), duplicate_starts, duplicate_starts + lengths[-1]
    )
    n_removed = np.diff(arrays.sizes_to_offsets(is_removed)[words.offsets])
    deduped_texts = _remove_words(block.texts, is_removed, doc_indices)
    return [deduped_texts, pa.array(np.diff(words.offsets)), pa.array(n_removed)]


def _remove_words(
    texts: pa.Array, is_removed: np.ndarray, doc_indices: np.ndarray
) -> pa.Array:
    data, offsets = arrays.buffers(texts)
    starts = find_word_starts(data, offsets)
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[1:][doc_indices])
    starts = starts[is_removed]
    ends = ends[is_removed]
    bytes_removed_before = arrays.sizes_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    kept_bytes = data[~arrays.span_mask(len(data), starts, ends)]
    return arrays.from_buffers(kept_bytes, offsets - bytes_removed_before).cast(
        pa.binary()
    )


def _flag_repeated_keys(keys: np.ndarray, senders: np.ndarray, payload: np.ndarray):
    _, key_indices, counts = np.unique(
        keys >> 1, return_inverse=True, return_counts=True
    )
    return (counts[key_indices] > 1) | (keys & 1 == 1), 1


def _flag_later_occurrences(
    windows: np.ndarray, senders: np.ndarray, payload: np.ndarray
):
    order = np.lexsort((senders, windows["id"], windows["low"], windows["high"]))
    flags = np.empty(len(order), bool)
    flags[order] = ~arrays.run_start_mask(windows["high"][order], windows["low"][order])
    return flags, 1
