"""Document fingerprinting with closed syncmers (Edgar, 2021).

A k-mer (a string of k bytes) is a closed syncmer if its first or last s-mer has the minimum hash
of all its s-mers. This depends only on the k-mer, so a passage has the same anchors in any
document, and an edit changes only the anchors it overlaps. Any k - s consecutive k-mers include a
syncmer, so every shared passage of at least 2k - s bytes is detected.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmatch.llm import arrays
from riskmatch.llm.texts import apply_in_chunks, make_text_udf, utf8

# An anchor's hash and its byte offset from the start of the previous anchor.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("gap", "u1")])
_PASSAGES_SCHEMA = "array<struct<start: long, other_start: long, length: long>>"


@dataclass(frozen=True)
class SyncmerFingerprinter:
    """Fingerprints text with `k`-byte anchors, about one per (`k` - `s` + 1) / 2 bytes.

    The column methods are row-wise and need no shuffle. They are therefore independent of other
    columns and their names, duplicate rows get equal results, and empty input gives empty output.
    """

    k: int = 20
    s: int = 4

    def __post_init__(self):
        if not 1 <= self.s < self.k <= 255:
            raise ValueError("need 1 <= s < k <= 255")

    def fingerprint(self, text: Column | str) -> Column:
        """Return the Base64-encoded anchors of the full text, including their positions.

        Null or empty text has an empty fingerprint. Text too short to contain a syncmer is hashed
        as a single anchor. If several s-mers tie for the minimum hash, any of them qualifies.
        """
        return make_text_udf(self._fingerprints, "string")(text)

    def likeness(self, first: Column | str, second: Column | str) -> Column:
        """Return the fraction (0 to 1) of two fingerprinted texts covered by shared anchors.

        Identical fingerprints score 1, even if empty. A null fingerprint is treated as empty.
        """
        return self._pairwise(self._likeness, "double", pa.float64(), first, second)

    def compare(self, text: Column | str, **others: Column | str) -> Column:
        """Fingerprint `text` and compare it with each of `others` in a single Python worker.

        Returns a struct of `fingerprint` and, per keyword, a struct of `fingerprint` and `likeness`.
        """
        fields = (
            f"`{name}` struct<fingerprint: string, likeness: double>" for name in others
        )
        names = ["fingerprint", *others]

        def fingerprint_and_compare(*columns: pa.Array) -> pa.Array:
            reference, *other_fingerprints = (
                apply_in_chunks(self._fingerprints, texts) for texts in columns
            )
            comparisons = [
                pa.StructArray.from_arrays(
                    [
                        fingerprints,
                        _compare_pairwise(
                            self._likeness, pa.float64(), reference, fingerprints
                        ),
                    ],
                    ["fingerprint", "likeness"],
                )
                for fingerprints in other_fingerprints
            ]
            return pa.StructArray.from_arrays([reference, *comparisons], names)

        compare_udf = F.arrow_udf(
            fingerprint_and_compare, ", ".join(["fingerprint string", *fields])
        )
        return compare_udf.asNondeterministic()(*map(utf8, [text, *others.values()]))

    def shared_passages(self, first: Column | str, second: Column | str) -> Column:
        """Return the passages two fingerprinted texts share, as byte offsets in both and a length.

        A passage is a run of anchors with the same spacing in both texts. An anchor that occurs
        more than once in the second text is matched to its first occurrence.
        """
        passage_type = pa.struct(
            {name: pa.int64() for name in ("start", "other_start", "length")}
        )
        return self._pairwise(
            self._passages, _PASSAGES_SCHEMA, pa.list_(passage_type), first, second
        )

    def positions(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of the closed syncmers in a byte array."""
        smer_hashes = arrays.hash_byte_windows(data, self.s)
        min_hashes = arrays.rolling_min(smer_hashes, self.k - self.s + 1)
        return np.flatnonzero(
            (smer_hashes[: len(min_hashes)] == min_hashes)
            | (smer_hashes[self.k - self.s :] == min_hashes)
        )

    def _fingerprints(self, texts: pa.Array) -> pa.Array:
        data, offsets = arrays.buffers(texts)
        starts = self.positions(data)
        words = arrays.read_big_endian_windows(data, min(self.k, 8))
        hashes = np.zeros(len(starts), np.uint64)
        for word_offset in range(0, self.k, 8):
            hashes = arrays.combine(
                hashes, words[starts + min(word_offset, max(self.k - 8, 0))]
            )
        anchors = np.rec.fromarrays(
            [hashes, np.diff(starts, prepend=0)], dtype=_ANCHOR_DTYPE
        )
        anchors = anchors.view(np.ndarray)

        lower_bounds = np.searchsorted(starts, offsets[:-1])
        upper_bounds = np.searchsorted(starts, offsets[1:] - self.k, "right")
        fingerprints = []
        for start, end, lo, hi in zip(offsets, offsets[1:], lower_bounds, upper_bounds):
            doc_anchors = anchors[lo:hi]
            if len(doc_anchors):
                doc_anchors["gap"][0] = starts[lo] - start
            elif end > start:
                doc_anchors = np.array(
                    [(xxhash.xxh32_intdigest(data[start:end]), 0)], _ANCHOR_DTYPE
                )
            fingerprints.append(base64.b64encode(doc_anchors.tobytes()))
        return pa.array(fingerprints, pa.string())

    @staticmethod
    def _pairwise(
        compare_fn, result_type: str, arrow_type: pa.DataType, first, second
    ) -> Column:
        def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
            return _compare_pairwise(compare_fn, arrow_type, left, right)

        return F.arrow_udf(compare_batch, result_type)(first, second)

    def _likeness(self, first: np.ndarray, second: np.ndarray) -> float:
        if not len(first) or not len(second):
            return float(len(first) == len(second))
        shared_bytes = total_bytes = 0
        for anchors, other_anchors in ((first, second), (second, first)):
            # Weight each anchor by the number of bytes up to the next one.
            weights = np.append(anchors["gap"][1:], self.k)
            other_hashes = np.sort(other_anchors["hash"])
            is_shared = (
                other_hashes[np.searchsorted(other_hashes[:-1], anchors["hash"])]
                == anchors["hash"]
            )
            shared_bytes = shared_bytes + weights[is_shared].sum()
            total_bytes = total_bytes + weights.sum()
        return shared_bytes / total_bytes

    def _passages(
        self, first: np.ndarray, second: np.ndarray
    ) -> list[tuple[int, int, int]]:
        other_hashes, first_seen_idx = np.unique(second["hash"], return_index=True)
        match_idx = np.flatnonzero(np.isin(first["hash"], other_hashes))
        other_match_idx = first_seen_idx[
            np.searchsorted(other_hashes, first["hash"][match_idx])
        ]
        starts = np.cumsum(first["gap"], dtype=np.int64)[match_idx]
        other_starts = np.cumsum(second["gap"], dtype=np.int64)[other_match_idx]
        is_run_start = arrays.run_start_mask(
            starts - other_starts, match_idx - np.arange(len(match_idx))
        )
        ends = starts[np.roll(is_run_start, -1)] + self.k
        columns = (
            starts[is_run_start],
            other_starts[is_run_start],
            ends - starts[is_run_start],
        )
        return list(zip(*(column.tolist() for column in columns)))


def _compare_pairwise(
    compare_fn, result_type: pa.DataType, left: pa.Array, right: pa.Array
) -> pa.Array:
    def decode_anchors(fingerprint: pa.Scalar) -> np.ndarray:
        return np.frombuffer(base64.b64decode(fingerprint.as_py() or ""), _ANCHOR_DTYPE)

    pairs = zip(map(decode_anchors, left), map(decode_anchors, right))
    return pa.array([compare_fn(first, second) for first, second in pairs], result_type)
