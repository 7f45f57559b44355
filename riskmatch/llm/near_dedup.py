"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

Documents that match on a band of MinHash samples are candidates. An odd sketch (Mitzenmacher,
Pagh and Pham, 2014) hashes all of a document's samples into one parity bitmap. Shared samples
cancel in the XOR of two sketches, so its popcount estimates their difference, most accurately when
the difference is small. Candidates that pass this filter are clustered, and only their texts are
fetched to verify each match on the full shingle sets. Large clusters with few verified matches,
such as pages generated from one template, are split by prefix filtering on their rarest shingles.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmatch.llm import arrays
from riskmatch.llm.components import components_within_groups, get_component_members
from riskmatch.llm.groups import GroupedRows
from riskmatch.llm.prefix_filter import find_candidate_clusters
from riskmatch.llm.texts import (
    TokenizedTexts,
    make_text_udf,
    unique_column_name,
    split_words,
    utf8,
)
from riskmatch.operators.bloom import BloomFilter
from riskmatch.sources.files import stage

_SIGNATURE_SCHEMA = (
    "n_shingles long, set_digest binary, bands array<long>, sketch binary"
)
_SHINGLES_PER_BATCH = 256
# Estimated overhead per document in bytes, added to its text length when sizing tiles.
_ROW_WEIGHT = 1024


@dataclass(frozen=True)
class MinHashDeduplicator:
    """Matches documents whose word shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle yields
    one shingle; a null or blank text yields none and matches nothing. Long texts are not truncated.
    There are no false positives, and the false negative rate for pairs exactly at the threshold is
    about `miss_rate`. Each task compares about `tile_bytes` of text at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 256
    sketch_bits: int = 512
    miss_rate: float = 1e-6
    tile_bytes: int = 2 << 20

    def __post_init__(self):
        if (
            not 0.5 <= self.threshold < 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "need 0.5 <= threshold < 1, a word per shingle and whole 64-bit words"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

        `component_id` is the smallest id in the row's connected component, and `kept` is true if
        that is the row's own id. Rows with null ids are matched normally, but `component_id` is
        null only if every id in the component is. Duplicate rows each get a result. Other columns
        are ignored, and empty input gives empty output.
        """
        rows = self._classified(docs)
        is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
        return rows.select(
            "doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            is_canonical.alias("kept"),
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping all columns of the smallest-id row in each component.

        Rows with the same id and text are deduplicated. Ties on id are broken by row digest.
        """
        rows = self._classified(docs).groupBy("doc_id", "row_key")
        rows = rows.agg(
            F.expr("every(row_key = first.row_key) AS stays"), F.count("*").alias("n")
        )
        affected = stage(rows.where("n > 1 OR NOT stays"))
        # Use a Bloom filter so that only rows that might be dropped are shuffled.
        id_filter = BloomFilter(affected, "doc_id")
        key_col = unique_column_name(docs, "row_key")
        keys_to_drop = affected.where("NOT stays").select(
            F.col("row_key").alias(key_col)
        )
        retained = (
            id_filter.sift(docs)
            .withColumn(key_col, _row_key())
            .join(keys_to_drop, key_col, "anti")
        )
        return id_filter.sift_out(docs).union(
            retained.dropDuplicates([key_col]).drop(key_col)
        )

    def banding(self) -> tuple[int, int]:
        """Return the LSH band count and band size, using the largest size that meets `miss_rate`."""
        for band_size in range(min(self.samples, 16), 0, -1):
            n_bands = math.ceil(
                math.log(self.miss_rate) / math.log1p(-(self.threshold**band_size))
            )
            if n_bands * band_size <= self.samples:
                return n_bands, band_size
        raise ValueError("too few samples for this miss rate")

    def estimate(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of an odd sketch to each of `others` from their XOR."""
        hamming_distances = np.bitwise_count(others ^ sketch).sum(axis=1)
        parity_bias = np.maximum(
            1 - 2 * hamming_distances / self.sketch_bits, 1 / self.sketch_bits
        )
        return 1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias)

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's shingle count, shingle set digest, LSH band keys and odd sketch."""
        shingle_sets = _hash_shingle_sets(texts, self.shingle_words)
        sample_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        seeds = arrays.combine(sample_ids, sample_ids)
        multipliers = seeds.astype(np.uint32) | 1
        increments = (seeds >> np.uint64(32)).astype(np.uint32)
        minhashes = np.array(
            [
                _compute_minhashes(shingles, multipliers, increments)
                for shingles in shingle_sets
            ]
        )
        samples = arrays.combine(minhashes.astype(np.uint64), seeds)

        n_bands, band_size = self.banding()
        bands = np.zeros((len(shingle_sets), n_bands), np.uint64)
        for i in range(band_size):
            bands = arrays.combine(bands, samples[:, i * n_bands : (i + 1) * n_bands])
        band_keys = bands.view(np.int64).ravel()
        parity = np.zeros((len(shingle_sets), self.sketch_bits), np.uint8)
        np.bitwise_xor.at(
            parity,
            (np.arange(len(shingle_sets))[:, None], samples % self.sketch_bits),
            1,
        )

        fields = {
            "n_shingles": pa.array(
                [len(shingles) for shingles in shingle_sets], pa.int64()
            ),
            "set_digest": pa.array(
                [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
            ),
            "bands": arrays.to_list_array(
                band_keys, np.arange(0, len(band_keys) + 1, n_bands)
            ),
            "sketch": pa.array(
                [bits.tobytes() for bits in np.packbits(parity, axis=1)]
            ),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def _classified(self, docs: DataFrame) -> DataFrame:
        """Annotate each row with `first`, the id and row key of its component's canonical row."""
        signatures = docs.select(
            "doc_id",
            _row_key().alias("row_key"),
            (F.length(utf8("text")) + _ROW_WEIGHT).alias("weight"),
            make_text_udf(self.signatures, _SIGNATURE_SCHEMA)("text").alias(
                "signature"
            ),
        )
        signatures = signatures.select(
            "*", "signature.*", F.monotonically_increasing_id().alias("row")
        )
        dedup_key = F.when(F.col("n_shingles") > 0, F.col("set_digest")).otherwise(
            F.col("row_key")
        )
        signatures = stage(
            signatures.withColumn("set_digest", dedup_key).drop("signature")
        )

        # Collapse identical shingle sets into one node so exact duplicates cost the same as one document.
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "weight"
        )
        by_digest = GroupedRows(signatures, "set_digest", "row")
        nodes = by_digest.summary(
            F.min("row").alias("node"),
            F.min(sort_key).alias("earliest"),
            *(F.first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
        nodes = stage(nodes)
        labels = self._labels(
            nodes.where("n_shingles > 0").select("*", "earliest.*"), docs
        )

        nodes = nodes.drop("n_shingles", "bands", "sketch").join(labels, "node", "left")
        nodes = nodes.withColumn("label", F.coalesce("label", "node"))
        nodes = GroupedRows(nodes, "label", "node").with_aggregates(
            F.min("earliest").alias("first")
        )
        return by_digest.joined(nodes).select(
            "doc_id", "row_key", "n_shingles", "first"
        )

    def _labels(self, nodes: DataFrame, docs: DataFrame) -> DataFrame:
        """Compute connected component labels for the distinct shingle sets."""
        node_bands = nodes.select("node", F.explode("bands").alias("band"))
        shared_bands = stage(node_bands.groupBy("band").count().where("count > 1"))
        # Key each bucket by a hash of its members, so a group found by many bands is only tested once.
        buckets = GroupedRows(
            BloomFilter(shared_bands, "band").sift(node_bands), "band", "node"
        ).with_aggregates(
            F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias("group")
        )
        # The source text that others were derived from shares the most bands, so it is the best pivot.
        candidates = (
            buckets.where("count > 1")
            .groupBy("node")
            .agg(F.collect_set("group").alias("groups"), F.sum("count").alias("rank"))
        )
        node_attributes = nodes.select("node", "doc_id", "row_key", "weight", "sketch")
        candidates = stage(candidates.join(node_attributes, "node"))

        bucket_members = candidates.select(
            F.explode("groups").alias("group"),
            "node",
            "rank",
            F.lit(_ROW_WEIGHT).alias("weight"),
        )
        sketches = candidates.select("node", "sketch")
        clusters = components_within_groups(
            bucket_members, sketches, self._sketch_test, self.tile_bytes
        )

        clustered = stage(
            get_component_members(clusters).join(candidates.drop("groups"), "node")
        )
        texts = BloomFilter(clustered, "doc_id").sift(docs.select("doc_id", "text"))
        texts = texts.select(_row_key().alias("row_key"), utf8("text").alias("text"))
        clustered = stage(texts.dropDuplicates(["row_key"]).join(clustered, "row_key"))
        texts = clustered.select("node", "sketch", "text")
        return components_within_groups(
            clustered.select("group", "node", "rank", "weight"),
            texts,
            self._exact_test,
            self.tile_bytes,
            lambda members: self._by_rare_shingles(members, texts),
        )

    def _by_rare_shingles(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Split clusters by prefix filtering, keeping every matching pair in the same cluster."""

        def hash_shingles(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    hashes.view(np.int64)
                    for hashes in _hash_shingle_sets(texts, self.shingle_words)
                ]
            )

        shingle_sets = texts.join(members, "node", "semi")
        shingle_sets = shingle_sets.select(
            "node",
            make_text_udf(hash_shingles, "array<long>")("text").alias("elements"),
        )
        clusters = get_component_members(
            find_candidate_clusters(shingle_sets, self._share())
        )
        return clusters.join(members.select("node", "rank", "weight"), "node")

    def _share(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def _sketch_test(self, tile: pa.RecordBatch):
        """Return a predicate that rejects pairs estimated over six standard errors below the threshold."""
        sketches = (
            arrays.buffers(tile["sketch"])[0].view(np.uint64).reshape(len(tile), -1)
        )
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.samples)
        min_similarity = self.threshold - 6 * std_error
        return (
            lambda pivot, others: self.estimate(sketches[pivot], sketches[others])
            >= min_similarity
        )

    def _exact_test(self, tile: pa.RecordBatch):
        """Return a predicate that checks the threshold on full shingle sets, comparing actual words."""
        sketch_filter = self._sketch_test(tile)
        shingles, offsets = _encode_shingle_sets(tile["text"], self.shingle_words)
        sizes = np.diff(offsets)
        in_pivot = np.zeros(len(shingles), bool)
        threshold = self._share()

        def is_match(pivot: int, others: np.ndarray) -> np.ndarray:
            passed = sketch_filter(pivot, others)
            others = others[passed]
            if len(others):
                pivot_shingles = shingles[offsets[pivot] : offsets[pivot + 1]]
                in_pivot[pivot_shingles] = True
                hits = in_pivot[shingles[arrays.ranges(offsets[others], sizes[others])]]
                in_pivot[pivot_shingles] = False
                intersection = np.add.reduceat(
                    hits, arrays.sizes_to_offsets(sizes[others])[:-1], dtype=np.int64
                )
                union = sizes[pivot] + sizes[others] - intersection
                passed[passed] = (
                    intersection * threshold.denominator >= union * threshold.numerator
                )
            return passed

        return is_match


def _row_key() -> Column:
    """Return a digest of the row's id and text. Unlike the id, it is never null or accidentally reused."""
    composite_key = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.md5(utf8("text"))
    )
    return F.unhex(F.md5(composite_key))


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[arrays.run_start_mask(values)]


def _build_shingles(
    words: TokenizedTexts, shingle_size: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return one array of word codes per shingle position, and the offsets of each text's shingles.

    Texts shorter than a shingle are padded with an out-of-vocabulary code.
    """
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = arrays.ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    codes = np.append(words.codes, len(words.vocabulary))
    word_indices = (
        np.where(starts + i < ends, starts + i, -1) for i in range(shingle_size)
    )
    return [codes[indices] for indices in word_indices], arrays.sizes_to_offsets(counts)


def _hash_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles."""
    words = split_words(texts, lower_case=True)
    columns, offsets = _build_shingles(words, shingle_size)
    word_hashes = np.append(words.hashes()[0], np.uint64(0))
    hashes = np.zeros(offsets[-1], np.uint64)
    for codes in columns:
        hashes = arrays.combine(hashes, word_hashes[codes])
    return [
        _sorted_unique(hashes[start:end]) for start, end in zip(offsets, offsets[1:])
    ]


def _encode_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode each text's distinct shingles, returning collision-free ids and offsets."""
    words = split_words(texts, lower_case=True)
    columns, offsets = _build_shingles(words, shingle_size)
    shingle_ids = np.zeros(offsets[-1], np.int64)
    for codes in columns:
        _, shingle_ids = np.unique(shingle_ids << 32 | codes, return_inverse=True)
    postings = _sorted_unique(
        arrays.offsets_to_segment_ids(offsets) << 32 | shingle_ids
    )
    return postings & 0xFFFFFFFF, np.searchsorted(
        postings >> 32, np.arange(len(texts) + 1)
    )


def _compute_minhashes(
    shingles: np.ndarray, multipliers: np.ndarray, increments: np.ndarray
) -> np.ndarray:
    """Return the minimum shingle hash under each permutation `multiplier * x + increment`."""
    minhashes = np.full(len(multipliers), 0xFFFFFFFF, np.uint32)
    shingles = shingles.astype(np.uint32)
    for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
        permuted = shingles[start : start + _SHINGLES_PER_BATCH, None] * multipliers
        permuted += increments
        np.minimum(minhashes, permuted.min(axis=0), out=minhashes)
    return minhashes
