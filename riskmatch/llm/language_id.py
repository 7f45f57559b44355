"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams by descending frequency. A text is assigned the
language whose profile has the smallest out-of-place distance to the text's own top n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmatch.llm import arrays
from riskmatch.llm.texts import decode_utf8, make_text_udf, utf8, with_struct_fields

UNDETERMINED = "und"

_SPACE = ord(" ")
_CODE_POINT_BITS = 21
# Counting n-grams uses about 100 bytes of memory per byte of text.
_COUNT_CHUNK_SIZE = 1 << 17


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct character 1- to 3-grams in lexicographic order, and their counts.

    N-grams are extracted from each run of letters, lowercased and padded with a space on both
    sides. Each n-gram is encoded as a single integer that packs its code points.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    code_points = np.where(is_letter, code_points, _SPACE).astype(np.int64)
    unigrams = code_points << 2 * _CODE_POINT_BITS
    bigrams = unigrams[:-1] | code_points[1:] << _CODE_POINT_BITS
    trigrams = bigrams[:-1] | code_points[2:]
    ngrams = [
        unigrams[is_letter],
        bigrams[is_letter[:-1] | is_letter[1:]],
        trigrams[is_letter[1:-1]],
    ]
    return np.unique(np.concatenate(ngrams), return_counts=True)


@dataclass(frozen=True)
class LanguageProfiles:
    """N-grams by descending frequency for each language, with languages in alphabetical order."""

    profiles: dict[str, list[int]]
    profile_size: int
    text_size: int

    @classmethod
    def fit(cls, docs: DataFrame, profile_size: int = 1000, text_size: int = 300):
        """Fit language profiles on the full `text` of every row labelled with a `lang`.

        Rows with a null language or no letters are ignored, and duplicate rows are counted each
        time. Frequency ties are broken lexicographically. Only the profiles are collected to the
        driver.
        """
        labelled = docs.select(F.col("lang").cast("string"), utf8("text").alias("text"))
        counts = labelled.where("lang IS NOT NULL").mapInArrow(
            _count_ngrams_by_language, "lang string, gram long, count long"
        )
        counts = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
        ranked = counts.withColumn("rank", F.row_number().over(frequency_window))
        ranked = ranked.where(F.col("rank") <= profile_size).groupBy("lang")
        ranked = ranked.agg(
            F.array_sort(F.collect_list(F.struct("rank", "gram")))["gram"]
        )
        return cls(
            dict(sorted(ranked.collect())), profile_size, min(text_size, profile_size)
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the `lang_pred` and `score` columns, using each row's full `text`.

        The score is 1 minus the out-of-place distance divided by its maximum. The result is `und`
        with score 0 if the text is null or has no letters, or if no languages were fitted. Ties
        are broken alphabetically by language. Rows are classified independently with no shuffle,
        so duplicate rows get identical results and empty input gives empty output.
        """
        return with_struct_fields(docs, self.nearest("text"))

    def nearest(self, text: Column | str) -> Column:
        """Return the predicted language and its score as a (`lang_pred`, `score`) struct column."""
        return make_text_udf(self._kernel(), "lang_pred string, score double")(text)

    def _kernel(self):
        languages = list(self.profiles)
        max_penalty = self.profile_size
        # The last entry is a sentinel that never matches an n-gram.
        vocabulary = np.unique(
            np.concatenate([*self.profiles.values(), [np.iinfo(np.int64).max]])
        )
        # The default rank is large enough that an n-gram missing from a profile gets the max penalty.
        ranks = np.full((len(vocabulary), len(languages)), 2 * max_penalty, np.int32)
        for lang_index, ngrams in enumerate(self.profiles.values()):
            ranks[np.searchsorted(vocabulary, ngrams), lang_index] = np.arange(
                len(ngrams)
            )

        def predict(text: str) -> tuple[str, float]:
            ngrams, counts = count_ngrams(text)
            if not len(ngrams) or not languages:
                return UNDETERMINED, 0.0
            top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self.text_size]]
            indices = np.searchsorted(vocabulary, top_ngrams)
            indices[vocabulary[indices] != top_ngrams] = -1
            rank_diffs = np.abs(ranks[indices] - np.arange(len(top_ngrams))[:, None])
            distances = np.minimum(rank_diffs, max_penalty).sum(axis=0)
            best = distances.argmin()
            return languages[best], 1 - distances[best] / (
                max_penalty * len(top_ngrams)
            )

        def predict_batch(texts: pa.Array) -> pa.Array:
            result_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
            return pa.array([predict(text) for text in decode_utf8(texts)], result_type)

        return predict_batch


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            texts = arrays.to_binary_array(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for start, end in arrays.iter_chunk_bounds(
                arrays.buffers(texts)[1], _COUNT_CHUNK_SIZE
            ):
                ngrams, counts = count_ngrams(" ".join(decode_utf8(texts[start:end])))
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": ngrams, "count": counts}
                )
