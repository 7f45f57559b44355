"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve their input columns. The two filters are trained on the `documents` and `labels`
tables in the dataset directory `sf_dir`.

Every stage handles nulls, duplicate rows, very long texts and empty input. Input columns are never
overwritten when their names collide with an operator's output columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.llm.language_id import LanguageProfiles
from riskmatch.llm.near_dedup import MinHashDeduplicator
from riskmatch.llm.packing import tokenize_and_split, pack_pieces
from riskmatch.llm.queries import (
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER_FILE,
    table,
    get_tokenizer_path,
)
from riskmatch.llm.substring_dedup import remove_repeated_passages
from riskmatch.llm.texts import unique_column_name
from riskmatch.llm.toxicity import ToxicityModel
from riskmatch.sources.files import stage

# Random letters and Base64 score about 0.3. Even two words in a known language score twice that.
MIN_LANGUAGE_SCORE = 0.35


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that match no known language, such as null texts or ones with no letters.

    The score threshold is inclusive, and ties between languages do not affect the result.
    """
    profiles = LanguageProfiles.fit(table(spark, sf_dir, "documents"))
    return docs.where(profiles.nearest("text")["score"] >= MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of 0.5 or more. Null text is scored as empty."""
    model = ToxicityModel.fit(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return docs.where(model.score("text") < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate identical rows."""
    return MinHashDeduplicator(shingle_words=5, threshold=0.8).drop(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents that lose all their words.

    `n_chars` is recomputed for modified texts. Null and empty texts pass through unchanged.
    """
    temp_names = {
        name: unique_column_name(docs, f"own_{name}")
        for name in ("n_words", "n_removed")
    }
    deduped = remove_repeated_passages(docs.withColumnsRenamed(temp_names))
    is_unchanged = F.col("n_removed") == 0
    deduped = deduped.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
        deduped = deduped.withColumn("n_chars", n_chars)
    deduped = deduped.drop(*temp_names).withColumnsRenamed(
        {new: old for old, new in temp_names.items()}
    )
    return deduped.to(docs.schema.toNullable())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids`, `sequence_id` and `offset`.

    A null or empty text yields one piece containing only the end-of-document id. Pieces of equal
    length are packed individually, in input order.
    """
    return pack_pieces(
        tokenize_and_split(
            docs, get_tokenizer_path(WORD_TOKENIZER_FILE), END_OF_DOCUMENT_ID
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared directory as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
