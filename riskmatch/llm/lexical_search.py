"""BM25 ranked retrieval in integer arithmetic, using K2-treaps over the term-document matrix.

A term's contribution to a score is its corpus-level IDF weight times its impact in the document.
The index stores one treap of impacts per block of documents and is built map-side, without a
shuffle. Weights are computed at query time, for the query terms only.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskmatch.llm import arrays, k2_treap
from riskmatch.llm.groups import explode_range
from riskmatch.llm.texts import TokenizedTexts, make_text_udf, split_words, utf8
from riskmatch.session import get_shuffle_partitions
from riskmatch.sources import files

# Broadcast the queries if the total size of their terms is at most this many bytes.
BROADCAST_BYTES = 16 << 20
# Maximum number of query groups whose top-k results a task caches to prune later searches.
MAX_CACHED_GROUPS = 64

_BLOCK_SCHEMA = "doc_ids array<long>, terms array<binary>, n_holders array<int>, treap array<binary>"
_CORPUS_STATS_FILE = "_corpus.json"
# Each block is one large row, and by default Parquet writes at least 100 rows per row group.
_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}
# Estimated overhead per term in bytes, on top of its length.
_TERM_BYTES = 16
# Queries are batched until their term count times the block's document count reaches this limit.
_PATHS_PER_BATCH = 1 << 21

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_NORMALISATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenise texts into runs of ASCII alphanumeric and non-ASCII characters, lowercasing A-Z."""
    data, offsets = arrays.buffers(texts)
    return split_words(arrays.from_buffers(_normalise_bytes(data), offsets))


@dataclass(frozen=True)
class LexicalIndex:
    """A BM25 index of all terms in `n_documents` texts with `n_terms` term occurrences in total.

    With N = `n_documents` and L = `n_terms`, a document of n terms has the length norm
    m = 50 + (50 n N) div L. A term with term frequency tf has the impact
    (10^9 tf) div (1000 tf + 20 m), and a term with document frequency df has the weight
    floor(1000 ln((2 N + 2) / (2 df + 1))).
    """

    blocks: DataFrame
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, block_bytes: int = 4 << 20
    ):
        """Index each full `text` by `doc_id`, writing to a new `path` or else a scratch directory.

        Other columns and rows with a null id are ignored. Texts that are null or have no terms are
        neither counted nor returned. A text larger than a block is not split. Rows are not
        deduplicated, so each duplicate is counted and returned. Empty input gives an empty index.
        """
        spark = docs.sparkSession
        texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
        texts = texts.where("doc_id IS NOT NULL")
        doc_lengths = texts.select(
            make_text_udf(_count_terms, "long")("text").alias("n")
        )
        n_documents, n_terms = doc_lengths.selectExpr(
            "count_if(n > 0)", "coalesce(sum(n), 0)"
        ).first()
        stats = {"n_documents": n_documents, "n_terms": n_terms}

        path = path or f"{files.new_scratch_folder(spark, 'lexical')}/index"
        blocks = texts.mapInArrow(
            partial(_build_index_blocks, block_bytes=block_bytes, **stats),
            _BLOCK_SCHEMA,
        )
        blocks.write.options(**_ROW_GROUP_OPTIONS).parquet(path)
        files.write_text(spark, f"{path}/{_CORPUS_STATS_FILE}", json.dumps(stats))
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str):
        stats = json.loads(files.read_text(spark, f"{path}/{_CORPUS_STATS_FILE}"))
        return cls(spark.read.schema(_BLOCK_SCHEMA).parquet(path), **stats)

    def search(
        self, queries: DataFrame, k: int = 50, block_bytes: int = 1 << 20
    ) -> DataFrame:
        """Return each query's exact top `k` documents as (`item_id`, `rank`, `doc_id`, `score`).

        The score is the sum of weight times impact over the distinct terms of the query's full
        `text`. Only positive scores are returned, so a query may have fewer than `k` results, and
        a null or blank text has none. Ties are broken by the smaller `doc_id`. Other columns and
        rows with a null `item_id` are ignored. Rows are deduplicated by `item_id`, keeping the
        lexicographically smallest text. Empty input gives empty output.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        query_terms = files.stage(self._weighted_terms(queries))
        n_bytes = query_terms.agg(F.sum("n_bytes")).first()[0] or 1
        n_groups = math.ceil(n_bytes / block_bytes)
        groups = query_terms.groupBy(
            F.pmod(F.hash("item_id"), F.lit(n_groups)).alias("group")
        )
        groups = groups.agg(F.collect_list(F.struct("item_id", "terms")).alias("items"))

        # Cross join document blocks with query groups, producing one row per pair.
        blocks = self.blocks.drop("n_holders").withColumn(
            "group", explode_range(n_groups)
        )
        if n_bytes <= BROADCAST_BYTES:
            block_pairs = blocks.join(F.broadcast(groups), "group")
        else:
            n_salts = math.ceil(get_shuffle_partitions(queries.sparkSession) / n_groups)
            blocks = blocks.withColumn(
                "lane", F.pmod(F.hash("doc_ids"), F.lit(n_salts))
            )
            block_pairs = blocks.join(
                groups.withColumn("lane", explode_range(n_salts)), ["group", "lane"]
            )

        search_partition = partial(_search_blocks, k=k, remembered=MAX_CACHED_GROUPS)
        candidates = block_pairs.mapInArrow(
            search_partition, "item_id long, doc_id long, score long"
        )
        score_window = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
        ranked = candidates.withColumn("rank", F.row_number().over(score_window))
        return ranked.where(F.col("rank") <= k).select(
            "item_id", "rank", "doc_id", "score"
        )

    def _weighted_terms(self, queries: DataFrame) -> DataFrame:
        """Return each query's `terms` that can contribute to a score, with their IDF weights."""
        queries = queries.select(
            F.col("item_id").cast("long"), utf8("text").alias("text")
        )
        queries = queries.dropna().groupBy("item_id").agg(F.min("text").alias("text"))
        terms = F.array_distinct(make_text_udf(_list_terms, "array<binary>")("text"))
        query_terms = queries.select("item_id", terms.alias("terms"))
        query_terms = files.stage(
            query_terms.select("item_id", F.explode("terms").alias("term"))
        )

        doc_freqs = self.blocks.select(
            F.inline(F.arrays_zip("terms", "n_holders"))
        ).toDF("term", "df")
        doc_freqs = (
            doc_freqs.join(query_terms, "term", "semi")
            .groupBy("term")
            .agg(F.sum("df").alias("df"))
        )
        idf = F.floor(1000 * F.ln((2 * self.n_documents + 2) / (2 * F.col("df") + 1)))
        weights = doc_freqs.select("term", idf.alias("weight")).where("weight > 0")
        by_query = query_terms.join(files.stage(weights), "term").groupBy("item_id")
        return by_query.agg(
            F.collect_list(F.struct("term", "weight")).alias("terms"),
            F.sum(F.length("term") + _TERM_BYTES).alias("n_bytes"),
        )


def _normalise_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8)


def _count_terms(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.buffers(texts)
    in_term = _normalise_bytes(data) != ord(" ")
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(in_term & ~prev_in_term[:-1]), offsets))
    )


def _list_terms(texts: pa.Array) -> pa.Array:
    terms = split_terms(texts)
    return arrays.to_list_array(
        terms.vocabulary.take(terms.codes).cast(pa.binary()), terms.offsets
    )


def _build_index_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, n_documents: int, n_terms: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.iter_chunk_bounds(
            arrays.buffers(batch["text"])[1], block_bytes
        ):
            terms = split_terms(batch["text"][start:end])
            if len(terms.codes):
                yield _block(batch["doc_id"][start:end], terms, n_documents, n_terms)


def _block(
    doc_ids: pa.Array, terms: TokenizedTexts, n_documents: int, n_terms: int
) -> pa.RecordBatch:
    occurrences = arrays.offsets_to_segment_ids(terms.offsets) << 32 | terms.codes
    postings, term_freqs = np.unique(occurrences, return_counts=True)
    columns = postings >> 32
    codes = postings & 0xFFFFFFFF
    # Use Python ints because the product can overflow 64 bits on a very large corpus.
    doc_lengths = np.diff(terms.offsets).tolist()
    norms = np.array(
        [50 + 50 * length * n_documents // n_terms for length in doc_lengths]
    )
    impacts = 10**9 * term_freqs // (1000 * term_freqs + 20 * norms[columns])

    # Sort terms by descending document frequency. The stable sort keeps rare terms in order of first
    # occurrence, which clusters their points along diagonals and leaves most cells empty.
    doc_freqs = np.bincount(codes, minlength=len(terms.vocabulary))
    row_to_code = np.argsort(-doc_freqs, kind="stable")[: np.count_nonzero(doc_freqs)]
    code_to_row = np.zeros_like(doc_freqs)
    code_to_row[row_to_code] = np.arange(len(row_to_code))
    fields = {
        "doc_ids": doc_ids,
        "terms": terms.vocabulary.take(row_to_code).cast(pa.binary()),
        "n_holders": doc_freqs[row_to_code].astype(np.int32),
        "treap": pa.array(
            k2_treap.serialise_treap(code_to_row[codes], columns, impacts), pa.binary()
        ),
    }
    list_arrays = [
        arrays.to_list_array(values, [0, len(values)]) for values in fields.values()
    ]
    return pa.record_batch(list_arrays, list(fields))


class _TopKAccumulator:
    """Tracks the top-k documents for each query in a group, across the blocks one task searches."""

    def __init__(self, queries: pa.StructArray, k: int):
        self.k = k
        self.item_ids = queries.field("item_id").to_numpy()
        self.terms, self.weights = queries.field("terms").flatten().flatten()
        self.offsets = arrays.sizes_to_offsets(
            queries.field("terms").value_lengths().to_numpy()
        )
        self.best = np.zeros((0, 3), np.int64)
        self.floors = np.zeros(len(queries), np.int64)

    def visit(
        self, doc_ids: np.ndarray, terms: pa.Array, treap: k2_treap.K2Treap
    ) -> None:
        rows = pc.index_in(self.terms, terms).fill_null(-1).to_numpy()
        matched = np.flatnonzero(rows >= 0)
        rows = rows[matched]
        weights = self.weights.to_numpy()[matched]
        offsets = np.searchsorted(matched, self.offsets)
        candidates = [self.best]
        for start, end in arrays.iter_chunk_bounds(
            offsets, max(_PATHS_PER_BATCH // len(doc_ids), 1)
        ):
            chunk = slice(offsets[start], offsets[end])
            chunk_offsets = offsets[start : end + 1]
            queries = k2_treap.QueryBatch(
                rows[chunk], weights[chunk], chunk_offsets - chunk.start
            )
            query_index, column, score = treap.top(
                queries, self.k, self.floors[start:end]
            ).T
            candidates.append(
                np.column_stack([start + query_index, doc_ids[column], score])
            )

        candidates = np.vstack(candidates)
        ranks = arrays.rank_within_groups(
            candidates[:, 0], -candidates[:, 2], candidates[:, 1]
        )
        self.best, kth = candidates[ranks < self.k], candidates[ranks == self.k - 1]
        self.floors[kth[:, 0]] = kth[:, 2]

    def results(self) -> pa.RecordBatch:
        query_index, doc_id, score = self.best.T
        return pa.record_batch(
            {"item_id": self.item_ids[query_index], "doc_id": doc_id, "score": score}
        )


def _search_blocks(
    batches: Iterator[pa.RecordBatch], k: int, remembered: int
) -> Iterator[pa.RecordBatch]:
    accumulators: dict[int, _TopKAccumulator] = {}
    for row in (row for batch in batches for row in batch.to_struct_array()):
        group = row["group"].as_py()
        if group not in accumulators:
            if len(accumulators) == remembered:
                yield accumulators.pop(next(iter(accumulators))).results()
            accumulators[group] = _TopKAccumulator(row["items"].values, k)
        treap = k2_treap.K2Treap(row["treap"].as_py())
        accumulators[group].visit(
            row["doc_ids"].values.to_numpy(), row["terms"].values, treap
        )
    yield from (accumulator.results() for accumulator in accumulators.values())
