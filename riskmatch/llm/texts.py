"""Running a vectorised kernel over whole texts, and cutting texts into words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmatch.llm import arrays

# Kernels need some tens of bytes per byte of text, so they get a batch in portions of this size.
CHUNK_BYTES = 1 << 20


def utf8(text: Column | str) -> Column:
    """A text's bytes; a null text is empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string").cast("binary"), F.lit(b""))


def quoted_col(name: str) -> Column:
    """The column of that name, even if the name holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """A name for a working column that none of the caller's columns has."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns; they replace columns of the same name."""
    name = unique_column_name(rows, "result")
    rows = rows.withColumn(name, result)
    fields = rows.schema[name].dataType.names
    return rows.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Spans of rows that hold about a portion of text each. A longer text stays whole."""
    return arrays.iter_chunk_bounds(arrays.buffers(texts)[1], CHUNK_BYTES)


def apply_in_chunks(
    kernel: Callable[[pa.Array], pa.Array], texts: pa.Array
) -> pa.Array:
    texts = arrays.to_binary_array(texts)
    return pa.concat_arrays(
        [kernel(texts[start:end]) for start, end in iter_text_chunks(texts)]
    )


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[..., Column]:
    """Turn a kernel from non-null UTF-8 texts to one value each into a function of a column."""

    def run(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(kernel, texts)

    # Otherwise a filter on the result is pushed down, and the kernel runs a second time for it.
    function = F.arrow_udf(run, result_type).asNondeterministic()
    return lambda text: function(utf8(text))


def decode_utf8(texts: pa.Array) -> list[str]:
    """Python strings; bytes that are not UTF-8 become the replacement character."""
    raw = arrays.to_binary_array(texts).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


class TokenizedTexts(NamedTuple):
    """Texts as sequences of numbers: text `i` is `codes[offsets[i]:offsets[i + 1]]`."""

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.LargeBinaryArray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> TokenizedTexts:
        encoded = words.dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            offsets,
            arrays.to_binary_array(encoded.dictionary),
        )

    def hashes(self) -> np.ndarray:
        """Two independent 64-bit hashes of each word of the vocabulary, as two rows."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        digests = b"".join(map(xxhash.xxh3_128_digest, words))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def split_words(texts: pa.Array, lower_case: bool = False) -> TokenizedTexts:
    """The runs of bytes between ASCII white space; `lower_case` changes only A to Z."""
    # Arrow's `ascii_lower` misreads an array whose first value does not start its buffer.
    strings = arrays.from_buffers(*arrays.buffers(texts)).view(pa.large_string())
    parts = pc.ascii_split_whitespace(
        pc.ascii_lower(strings) if lower_case else strings
    )
    words = TokenizedTexts.of(parts.flatten(), parts.offsets.to_numpy())
    # White space at either end of a text leaves an empty word there.
    empty = np.flatnonzero(words.codes == pc.index(words.vocabulary, b"").as_py())
    offsets = words.offsets - np.searchsorted(empty, words.offsets)
    return TokenizedTexts(
        np.delete(words.codes, empty), offsets.astype(np.int64), words.vocabulary
    )


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The byte position of each word that `split_words` finds."""
    blank = (data == 32) | ((data >= 9) & (data <= 13))
    after_break = np.append(True, blank)
    after_break[offsets] = True
    return np.flatnonzero(~blank & after_break[:-1])
