"""Near-duplicate embedding detection using sorted random projections (Charikar, 2002).

A random hyperplane hashes a vector to one bit, and similar vectors usually get the same bit. Each
pass sorts all vectors lexicographically by a concatenation of these bits, which tends to place
similar vectors together, and compares each vector with a sliding window of those that follow. Only
keys and short sketches are sorted. Neighbours with similar sketches are verified on their full
vectors, and the verified pairs from all passes are merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.llm import arrays, components
from riskmatch.llm.groups import GroupedRows, explode_range
from riskmatch.sources.files import stage

_SIGNATURE_SCHEMA = "digest binary, keys array<long>, sketch binary"
_SKETCH_BITS = 128
# Number of sort key bits that follow the prefix a pass relies on.
_EXTRA_BITS = 12
_ROWS_PER_BATCH = 256
# Cosines this close to the threshold are recomputed with fsum, so tiling cannot affect the result.
_COSINE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class EmbeddingDeduplicator:
    """Links vectors with the same label and a float64 cosine similarity of at least `threshold`.

    There are no false positives, and a pair exactly at the threshold is missed with probability at
    most `miss_rate` regardless of table size: larger tables use longer keys and more passes.
    `window` does not limit recall, because when more vectors share a key prefix than fit in the
    window, all of them are compared. Each task compares about `tile_rows` x `tile_rows` vectors.
    """

    threshold: float = 0.98
    window: int = 128
    miss_rate: float = 1e-4
    tile_rows: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.threshold < 1 or not 0 < self.miss_rate < 1 or self.window < 1:
            raise ValueError(
                "need a threshold and a miss rate between 0 and 1, and a window"
            )

    def components(self, vectors: DataFrame) -> DataFrame:
        """Return (`vec_id`, `n_links`, `component_id`, `kept`) for each input row.

        `vectors` must have `vec_id`, `embedding` and `label`; other columns are ignored. `n_links`
        is the number of other rows linked directly, `component_id` is the smallest id in the row's
        connected component, and `kept` is true if that is the row's own id.

        A row has no links if its label is null, or if its vector is null, empty, all zeros or has
        a null or non-finite element. Vectors of different dimensions never link. Duplicate rows
        link to each other and each produce an output row. Rows with null ids link normally, but
        `component_id` is null only if all ids in the component are. Empty input gives empty output.
        """
        # Only vectors with the same dimension and label are compared.
        blocking_key = F.concat_ws(
            ":", F.size("embedding"), F.col("label").cast("string")
        )
        rows = vectors.select(
            F.col("vec_id").cast("long"),
            F.when(F.col("label").isNotNull(), F.col("embedding")).alias("vector"),
            blocking_key.cast("binary").alias("space"),
        )
        max_count_df = (
            vectors.where("label IS NOT NULL")
            .groupBy("label")
            .count()
            .agg(F.max("count"))
        )
        n_passes, prefix_bits = self.passes(max_count_df.first()[0] or 1)

        def compute_hashes(blocking_keys: pa.Array, embeddings: pa.Array) -> pa.Array:
            return self._hashes(
                blocking_keys, embeddings, n_passes, prefix_bits + _EXTRA_BITS
            )

        rows = rows.withColumn(
            "hashes", F.arrow_udf(compute_hashes, _SIGNATURE_SCHEMA)("space", "vector")
        )
        rows = rows.select(
            "*", "hashes.*", F.monotonically_increasing_id().alias("row")
        )
        rows = stage(rows.drop("hashes"))

        # Collapse exact duplicates into one node, so they cost no more than a single vector.
        rows_by_digest = GroupedRows(rows, "digest", "row")
        nodes = rows_by_digest.summary(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
            *(F.first(name).alias(name) for name in ("space", "keys", "sketch")),
        )
        nodes = stage(nodes.where("digest IS NOT NULL"))
        node_vectors = rows.select(F.col("row").alias("node"), "space", "vector")
        labels = components.components_within_groups(
            self._candidates(nodes), node_vectors, self._link_test, self.tile_rows
        )

        node_stats = self._with_links(
            nodes.drop("space", "keys", "sketch"), labels, node_vectors
        )
        component_id = F.coalesce("component_id", "vec_id")
        return rows_by_digest.joined(node_stats, "left").select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )

    def passes(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of passes and the shared prefix length that guarantees a comparison.

        The length, in bits, is chosen so that each prefix holds about `window` / 4 vectors.
        """
        prefix_bits = max(math.ceil(math.log2(4 * n_vectors / self.window)), 1)
        collision_prob = (1 - self._flip_chance()) ** prefix_bits
        return (
            math.ceil(math.log(self.miss_rate / 2) / math.log1p(-collision_prob)),
            prefix_bits,
        )

    def _flip_chance(self) -> float:
        """Return the probability that a hyperplane separates a pair exactly at the threshold."""
        return math.acos(self.threshold) / math.pi

    def _most_flips(self) -> int:
        """Return the maximum Hamming distance between sketches, using half the miss rate budget."""
        flip_prob = self._flip_chance()
        n_bits = _SKETCH_BITS
        tail_prob = 0.0
        for distance in range(n_bits, 0, -1):
            tail_prob += (
                math.comb(n_bits, distance)
                * flip_prob**distance
                * (1 - flip_prob) ** (n_bits - distance)
            )
            if tail_prob > self.miss_rate / 2:
                return distance
        return 0

    def _hashes(
        self, blocking_keys: pa.Array, vectors: pa.Array, n_passes: int, key_bits: int
    ) -> pa.StructArray:
        """Compute each vector's per-pass sort keys, sketch and digest (null if it cannot link)."""
        digests = [None] * len(vectors)
        blocking_keys = blocking_keys.to_pylist()
        keys = np.zeros((len(vectors), n_passes), np.int64)
        sketches = np.zeros((len(vectors), _SKETCH_BITS // 8), np.uint8)
        dims = vectors.value_lengths().fill_null(0).to_numpy()
        for dim in np.unique(dims[dims > 0]).tolist():
            shape = dim, _SKETCH_BITS + n_passes * key_bits
            hyperplanes = np.random.default_rng(self.seed).standard_normal(shape)
            same_dim_idx = np.flatnonzero(dims == dim)
            for batch_idx in np.array_split(
                same_dim_idx, math.ceil(len(same_dim_idx) / _ROWS_PER_BATCH)
            ):
                matrix = _to_scaled_matrix(vectors.take(batch_idx))
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                batch_idx = batch_idx[is_valid]
                matrix = matrix[is_valid]
                sketch, bits = np.split(
                    matrix @ hyperplanes > 0, [_SKETCH_BITS], axis=1
                )
                sketches[batch_idx] = np.packbits(sketch, axis=1)
                keys[batch_idx] = bits.reshape(len(batch_idx), n_passes, key_bits) @ (
                    1 << np.arange(key_bits)
                )
                for row, vector in zip(batch_idx.tolist(), matrix):
                    digests[row] = xxhash.xxh3_128_digest(
                        blocking_keys[row] + vector.tobytes()
                    )
        row_offsets = np.arange(len(vectors) + 1)
        fields = [
            pa.array(digests, pa.binary()),
            arrays.to_list_array(keys.ravel(), row_offsets * n_passes),
            arrays.from_buffers(sketches.ravel(), row_offsets * sketches.shape[1]).cast(
                pa.binary()
            ),
        ]
        return pa.StructArray.from_arrays(fields, ["digest", "keys", "sketch"])

    def _candidates(self, nodes: DataFrame) -> DataFrame:
        """Sort the keys of all passes together and return the candidate groups to verify."""
        pass_keys = nodes.select(
            "node", "space", "sketch", F.posexplode("keys").alias("pass", "key")
        )
        pass_keys = pass_keys.select(
            F.xxhash64("pass", "space").alias("order"), "key", "node", "sketch"
        )
        pass_keys = pass_keys.repartitionByRange("order", "key", "node")
        groups = pass_keys.sortWithinPartitions("order", "key", "node").mapInArrow(
            partial(
                _find_neighbour_groups,
                window=self.window,
                most_flips=self._most_flips(),
            ),
            "group long, node long",
        )
        return stage(groups.distinct()).withColumns(
            {"weight": F.lit(1), "rank": F.lit(0)}
        )

    def _link_test(self, tile: pa.RecordBatch):
        vectors = _TileVectors(tile, self.threshold)

        @lru_cache(maxsize=1)
        def get_batch_links(start: int) -> np.ndarray:
            return vectors.links(slice(start, start + _ROWS_PER_BATCH), slice(None))

        def is_linked(query_idx: int, candidate_idx: np.ndarray) -> np.ndarray:
            return get_batch_links(query_idx - query_idx % _ROWS_PER_BATCH)[
                query_idx % _ROWS_PER_BATCH, candidate_idx
            ]

        return is_linked

    def _with_links(
        self, nodes: DataFrame, labels: DataFrame, node_vectors: DataFrame
    ) -> DataFrame:
        """Add `component_id` and `n_links`, counting links tile by tile within each component."""
        nodes = nodes.join(labels, "node", "left").withColumn(
            "label", F.coalesce("label", "node")
        )
        nodes = GroupedRows(nodes, "label", "node").with_aggregates(
            F.count("*").alias("size"), F.min("first_id").alias("component_id")
        )
        nodes = stage(nodes)

        n_chunks = F.ceil(F.col("size") / self.tile_rows)
        assignments = nodes.where("size > 1").join(node_vectors, "node")
        tile_cols = components.get_tile_and_role(
            "label", F.pmod(F.xxhash64("node"), n_chunks), F.col("partner")
        )
        assignments = assignments.withColumn("partner", explode_range(n_chunks))
        assignments = assignments.select(
            *tile_cols, "node", "copies", "space", "vector"
        ).repartition("tile")
        counts = assignments.sortWithinPartitions("tile").mapInArrow(
            partial(_count_links, threshold=self.threshold), "node long, n_others long"
        )
        counts = counts.groupBy("node").agg(F.sum("n_others").alias("n_others"))
        n_links = F.coalesce("n_others", F.lit(0)) + F.col("copies") - 1
        nodes = nodes.join(counts, "node", "left")
        return nodes.select("digest", "salts", "component_id", n_links.alias("n_links"))


class _TileVectors:
    """Holds a tile's vectors for exact cosine similarity comparisons."""

    def __init__(self, tile: pa.RecordBatch, threshold: float):
        self.matrix = _to_scaled_matrix(tile["vector"])
        self.threshold = threshold
        self.squares = np.einsum("ij,ij->i", self.matrix, self.matrix)
        self.spaces = tile["space"].dictionary_encode().indices.to_numpy()

    def links(self, query_idx, candidate_idx) -> np.ndarray:
        """Return a boolean adjacency matrix with a row per query and a column per candidate."""
        left = self.matrix[query_idx]
        right = self.matrix[candidate_idx]
        margin = (
            left
            @ right.T
            / np.sqrt(np.outer(self.squares[query_idx], self.squares[candidate_idx]))
        )
        margin -= self.threshold
        for row, column in zip(*np.nonzero(np.abs(margin) < _COSINE_TOLERANCE)):
            u, v = left[row], right[column]
            norm_product = math.sqrt(math.fsum(u * u) * math.fsum(v * v))
            margin[row, column] = math.fsum(u * v) / norm_product - self.threshold
        return (margin >= 0) & (
            self.spaces[query_idx][:, None] == self.spaces[candidate_idx]
        )


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two to keep squares in range."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()))
    values = (
        vectors.flatten().cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return (
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]) + 0.0
    )


def _find_neighbour_groups(
    batches: Iterator[pa.RecordBatch], window: int, most_flips: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate groups of sorted rows connected by similar sketches within a sliding window.

    A run of keys with the same prefix is emitted as one group if it is longer than the window, or
    if it touches a batch boundary and so may continue in another task.
    """
    for batch in batches:
        order, keys, nodes = (
            batch[name].to_numpy() for name in ("order", "key", "node")
        )
        sketches = (
            arrays.buffers(batch["sketch"])[0].view(np.uint64).reshape(len(batch), -1)
        )
        words = np.ascontiguousarray(sketches.T)
        prefix_hashes = arrays.combine(
            order.view(np.uint64), (keys >> _EXTRA_BITS).view(np.uint64)
        )
        run_ids = np.cumsum(arrays.run_start_mask(prefix_hashes)) - 1
        in_run_group = (
            (np.bincount(run_ids)[run_ids] > window + 1)
            | (run_ids == 0)
            | (run_ids == run_ids[-1])
        )

        src = [np.zeros(0, np.int64)]
        dst = [np.zeros(0, np.int64)]
        for offset in range(1, min(window + 1, len(batch))):
            distances = sum(
                np.bitwise_count(word[offset:] ^ word[:-offset]) for word in words
            )
            match_idx = np.flatnonzero(distances <= most_flips)
            is_covered = in_run_group[match_idx] & (
                run_ids[match_idx] == run_ids[match_idx + offset]
            )
            src.append(
                match_idx[(order[match_idx] == order[match_idx + offset]) & ~is_covered]
            )
            dst.append(src[-1] + offset)
        roots = components.min_reachable_nodes(
            *map(np.concatenate, (src, dst)), len(batch)
        )

        # Derive the group id from its members, so a group found by many passes is verified once.
        group_hashes = np.zeros(len(batch), np.uint64)
        np.add.at(
            group_hashes, roots, arrays.combine(nodes.view(np.uint64), np.uint64(1))
        )
        has_neighbours = np.bincount(roots)[roots] > 1
        groups = np.append(
            group_hashes[roots[has_neighbours]], prefix_hashes[in_run_group]
        ).view(np.int64)
        members = np.append(nodes[has_neighbours], nodes[in_run_group])
        yield pa.record_batch({"group": groups, "node": members})


def _count_links(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for rows, tiles in components.iter_tile_batches(batches):
        roles = rows["role"].to_numpy()
        copies = rows["copies"].to_numpy()
        counts = np.zeros(len(rows), np.int64)
        for tile in tiles:
            vectors = _TileVectors(rows[tile], threshold)
            weights = copies[tile]
            tile_counts = counts[tile]
            query_idx = np.flatnonzero(roles[tile] & components.ASKS)
            candidate_idx = np.flatnonzero(roles[tile] & components.IS_ASKED)
            is_candidate_only = roles[tile][candidate_idx] == components.IS_ASKED
            for start in range(0, len(query_idx), _ROWS_PER_BATCH):
                batch_idx = query_idx[start : start + _ROWS_PER_BATCH]
                links = vectors.links(batch_idx, candidate_idx) & (
                    is_candidate_only | (batch_idx[:, None] < candidate_idx)
                )
                tile_counts[batch_idx] += links @ weights[candidate_idx]
                tile_counts[candidate_idx] += weights[batch_idx] @ links
        yield pa.record_batch({"node": rows["node"], "n_others": counts})
