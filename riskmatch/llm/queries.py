"""Jobs that run each corpus operator on a dataset directory and return compact per-document results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.llm.bit_sliced_search import top_k
from riskmatch.llm.embedding_dedup import EmbeddingDeduplicator
from riskmatch.llm.language_id import LanguageProfiles
from riskmatch.llm.lexical_search import LexicalIndex
from riskmatch.llm.near_dedup import MinHashDeduplicator
from riskmatch.llm.packing import tokenize_and_split, pack_pieces
from riskmatch.llm.piece_coding import PieceTokenizer
from riskmatch.llm.sharding import shard_by_bytes
from riskmatch.llm.substring_dedup import remove_repeated_passages
from riskmatch.llm.suffix_dedup import remove_repeated_bytes
from riskmatch.llm.texts import utf8
from riskmatch.llm.toxicity import ToxicityModel

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file; the directory defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether `doc_id` hashes to `fold` out of `n_folds`; null ids belong to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return F.coalesce(checksum % n_folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(5, 0)
    model = ToxicityModel.fit(docs, table(spark, data_dir, "labels").where(~held_out))
    return model.classify(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def byte_balanced_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, with a checksum in place of its text."""
    docs = table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(utf8("text"))
    )
    return shard_by_bytes(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 20
) -> DataFrame:
    """Return each document's count of words removed as repeated passages and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(docs, window)
    # The pattern skips single spaces, which are by far the most common and need no replacement.
    normalized_text = F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    digest = F.sha2(utf8(F.trim(normalized_text)), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` embeddings by inner product, using every 50th `vec_id` as a query."""
    vectors = table(spark, data_dir, "embeddings")
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles."""
    return MinHashDeduplicator(shingle_words=4).components(
        table(spark, data_dir, "documents")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    docs = table(spark, data_dir, "documents")
    pieces = tokenize_and_split(
        docs, get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, with a quarter of the documents held out from training."""
    docs = table(spark, data_dir, "documents")
    held_out = _in_fold(4, 2)
    predictions = LanguageProfiles.fit(docs.where(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    tokenizer = PieceTokenizer(
        spark, get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    docs = table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", tokenizer.encode_checked("text").alias("coded"))
    return encoded.select(
        "doc_id", F.size("coded.ids").cast("long").alias("n_ids"), "coded.*"
    )


def repeated_bytes(spark: SparkSession, data_dir: str, depth: int = 200) -> DataFrame:
    """Return each document's count of bytes in repeated substrings and a digest of the rest."""
    docs = table(spark, data_dir, "documents")
    docs = docs.select(
        "doc_id", "text", F.length(utf8("text")).cast("long").alias("n_bytes")
    )
    return remove_repeated_bytes(docs, depth).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """Return the top `k` matching documents for each benchmark item, to detect contamination."""
    index = LexicalIndex.build(table(spark, data_dir, "documents"))
    return index.search(table(spark, data_dir, "benchmark"), k)


def near_vector_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster within its label."""
    return EmbeddingDeduplicator().components(table(spark, data_dir, "embeddings"))
