"""SentencePiece encoding with streaming Viterbi search, and decoding.

The search keeps only the boundaries from which a piece can still be completed, so its window is
never longer than the longest piece. Once all their backpointers converge on one boundary, the ids
before it are final and are emitted.

A unigram model scores a path by summing its piece scores. BPE scores are merge ranks, which cannot
be meaningfully summed. For BPE, a transition is allowed only if re-running the merges on the
characters of the two adjacent pieces reproduces those pieces. Exactly one path consists entirely
of such transitions: the BPE encoding.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskmatch.llm import arrays
from riskmatch.llm.piece_model import PieceModel
from riskmatch.llm.texts import TokenizedTexts, decode_utf8, make_text_udf
from riskmatch.llm.word_cache import WordCache, cache_per_worker

# An out-of-vocabulary character scores this much lower than the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_STEPS = 1 << 17
# Trie key for the piece that ends at a node. It cannot collide with any character.
_PIECE_KEY = ""


class PieceTokenizer:
    """Column functions for a SentencePiece model. Executors do not need access to the model file.

    The functions run row by row without a shuffle, so they are independent of other columns,
    duplicate rows get identical results, and empty input gives empty output.
    """

    def __init__(self, spark: SparkSession, model_file: str):
        model_proto = Path(model_file).read_bytes()
        PieceModel.parse(model_proto)
        self._codec = cache_per_worker(spark, model_proto, _BatchCodec)

    def encode(self, text: Column | str) -> Column:
        """Encode a text to token ids without truncation; null or empty text gives an empty array.

        Out-of-vocabulary characters fall back to bytes. Ties between unigram paths are broken in
        favour of the longer last piece.
        """
        get_codec = self._codec
        return make_text_udf(lambda texts: get_codec().encode(texts), "array<int>")(
            text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. A null array gives ""; null or out-of-range ids are skipped.

        This is the inverse of `encode`, except for the model's normalisation and its whitespace
        marker character, which is decoded as a space.
        """
        get_codec = self._codec

        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return get_codec().decode(id_lists)

        return F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")(ids).cast("string")
        )

    def encode_checked(self, text: Column | str) -> Column:
        """Return a struct of `ids` and `round_trips`, true if the ids decode to the exact input."""
        get_codec = self._codec

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = get_codec().encode(texts)
            round_trips = pc.equal(
                arrays.to_binary_array(get_codec().decode(ids)), texts
            )
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["ids", "round_trips"]
            )

        return make_text_udf(encode_and_verify, "ids array<int>, round_trips boolean")(
            text
        )


class StreamingViterbi:
    """Finds the best segmentation of a stream of normalised characters.

    A path is a tuple (end, score, last piece, previous path, ids of the last piece).
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._longest = max(map(len, model.pieces))
        self._unknown_score = min(model.scores) - _UNKNOWN_PENALTY
        self._trie: dict = {}
        for piece, piece_id in model.pieces.items():
            node = self._trie
            for character in piece:
                node = node.setdefault(character, {})
            node[_PIECE_KEY] = (piece, model.scores[piece_id], (piece_id,))
        self._may_follow = lru_cache(_MAX_CACHED_STEPS)(self._survives_merging)

    def encode(self, characters: Iterable[str]) -> Iterator[int]:
        """Yield ids as they become final, checking for convergence once per window length."""
        trie = self._trie
        is_bpe = self._model.is_bpe
        may_follow = self._may_follow
        path = (0, 0.0, "", None, ())
        window: list[tuple[dict, tuple]] = []
        committed = 0
        for end, character in enumerate(characters, 1):
            window.append((trie, path))
            window = [
                (node[character], start) for node, start in window if character in node
            ]
            best = None
            for node, start in window:
                if _PIECE_KEY in node:
                    piece, score, ids = node[_PIECE_KEY]
                    if is_bpe:
                        if may_follow(start[2], piece):
                            best = (end, 0.0, piece, start, ids)
                            break
                    elif best is None or start[1] + score > best[1]:
                        best = (end, start[1] + score, piece, start, ids)
            path = best or self._as_bytes(character, path)

            if end % self._longest == 0:
                prefix = _longest_common_prefix([path, *(start for _, start in window)])
                if prefix[0] > committed:
                    yield from _ids_since(prefix, committed)
                    committed = prefix[0]
                    path, *starts = _drop_committed_prefix(
                        prefix, [path, *(start for _, start in window)]
                    )
                    window = [(node, start) for (node, _), start in zip(window, starts)]
        yield from _ids_since(path, committed)

    def _as_bytes(self, character: str, path: tuple) -> tuple:
        ids = tuple(self._model.byte_ids[byte] for byte in character.encode())
        return path[0] + 1, path[1] + self._unknown_score, "", path, ids

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether running BPE on the characters of two pieces reproduces those pieces."""
        piece_to_id = self._model.pieces
        scores = self._model.scores
        symbols = list(left + right)
        while True:
            best_score, best_pos = -math.inf, None
            for pos in range(len(symbols) - 1):
                piece_id = piece_to_id.get(symbols[pos] + symbols[pos + 1])
                if piece_id is not None and scores[piece_id] > best_score:
                    best_score, best_pos = scores[piece_id], pos
            if best_pos is None:
                return symbols == ([left, right] if left else [right])
            symbols[best_pos : best_pos + 2] = [
                symbols[best_pos] + symbols[best_pos + 1]
            ]


def _longest_common_prefix(paths: list[tuple]) -> tuple:
    """Return the longest path that is a prefix of all the given paths."""
    paths_by_end = {path[0]: path for path in paths}
    while len(paths_by_end) > 1:
        parent = paths_by_end.pop(max(paths_by_end))[3]
        paths_by_end[parent[0]] = parent
    return paths_by_end.popitem()[1]


def _ids_since(path: tuple, boundary: int) -> Iterator[int]:
    ids: list[int] = []
    while path[0] > boundary:
        ids += path[4][::-1]
        path = path[3]
    return reversed(ids)


def _drop_committed_prefix(prefix: tuple, paths: list[tuple]) -> list[tuple]:
    """Rebuild the paths without their committed prefix so that its memory can be freed."""
    rebuilt = {prefix[0]: (*prefix[:3], None, ())}
    for path in paths:
        steps = []
        while path[0] not in rebuilt:
            steps.append(path)
            path = path[3]
        for end, score, piece, parent, ids in reversed(steps):
            rebuilt[end] = (end, score, piece, rebuilt[parent[0]], ids)
    return [rebuilt[path[0]] for path in paths]


class _BatchCodec:
    """Encodes and decodes batches of texts in one worker."""

    def __init__(self, model_proto: bytes):
        self._model = model = PieceModel.parse(model_proto)
        self._normalize = SentencePieceProcessor(model_proto=model_proto).normalize
        viterbi = StreamingViterbi(model)
        self._cache = WordCache(
            lambda words: [array("I", viterbi.encode(word)).tobytes() for word in words]
        )
        self._surfaces = pa.array([*model.surfaces, b""], pa.large_binary())
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for piece in model.pieces:
            piece_bytes = list(piece.encode())
            self._joined[piece_bytes[:-1], piece_bytes[1:]] = True

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Split texts at boundaries that no piece can span, and encode each distinct segment once.

        All paths converge at these boundaries regardless of context. The segments are mostly words.
        """
        normalized = pa.array(
            [self._normalize(text) for text in decode_utf8(texts)], pa.large_string()
        )
        data, offsets = arrays.buffers(normalized)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = TokenizedTexts.of(
            arrays.from_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
        )
        ids, offsets = self._cache.ids(segments)
        return arrays.to_list_array(ids.astype(np.int32), offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        empty_surface_id = len(self._surfaces) - 1
        ids = np.where((ids < 0) | (ids > empty_surface_id), empty_surface_id, ids)
        data, offsets = arrays.buffers(self._surfaces.take(ids))
        list_offsets = arrays.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        texts = arrays.from_buffers(data, offsets[list_offsets])
        if self._model.adds_leading_space:
            has_space = pc.starts_with(texts, " ")
            texts = pc.if_else(
                has_space, pc.binary_replace_slice(texts, 0, 1, b""), texts
            )
        return texts.cast(pa.binary())
