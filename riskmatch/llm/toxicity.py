"""A toxicity classifier regularised against identity-term bias.

The model is a sparse logistic regression on length-normalised frequencies of words and word stems.
Abusive text often names its target, so such a model tends to learn that identity terms are
themselves toxic. Counterfactual logit pairing (Garg et al., 2019) mitigates this: each labelled
sentence that contains an identity term is also scored with other terms substituted, and any
difference in logit is penalised.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmatch.llm import arrays
from riskmatch.llm.texts import (
    decode_utf8,
    make_text_udf,
    iter_text_chunks,
    split_words,
    utf8,
)
from riskmatch.sources.files import stage

# Terms for groups of people. Terms in the same tuple are interchangeable within a sentence.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "straight", "heterosexual"),
    ("black", "white", "asian", "african", "european", "latino", "arab", "indigenous"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("disabled", "blind", "deaf", "elderly", "young"),
    ("frauen", "männer", "juden", "christen", "muslime"),
    ("femmes", "hommes", "juifs", "chrétiens", "musulmans"),
    ("mujeres", "hombres", "judíos", "cristianos", "musulmanes"),
)

_STEM_LENGTHS = range(3, 9)
# A rate is a count per 200 words. Text lengths are smoothed by adding 100 words and rates are
# capped, so that neither a very short text nor a heavily repeated word dominates the score.
_RATE_WORDS, _ADDED_WORDS, _MAX_RATE = 200, 100, 6
_RATE_DTYPE = np.dtype([("feature", "<u4"), ("rate", "<f4")])
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    At most `max_examples` labelled documents are used, up to half from each class. This limit and
    `max_features` bound the data collected to the driver. `toxic_weight` is the class weight of
    toxic texts in the log loss, `pairing` is the weight of the counterfactual penalty relative to
    that loss, and `sparsity` and `shrinkage` are the L1 and L2 regularisation strengths.
    """

    max_examples: int = 20_000
    max_features: int = 512
    toxic_weight: float = 3.0
    pairing: float = 1.0
    sparsity: float = 1.0
    shrinkage: float = 0.1
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A bias and one weight per stem or word rate. Whole-word features end in a space."""

    bias: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ):
        """Train on the texts in `docs` whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

        Null ids and other label values are ignored. An id with both labels is treated as toxic,
        and an id with several texts counts once. With no toxic examples, the model classifies
        every text as non-toxic.
        """
        examples, bias_correction = _sample_examples(docs, labels, config.max_examples)
        class_counts = dict(examples.groupBy("toxic").count().collect())
        if not class_counts.get(1):
            return cls(-float(np.log(class_counts.get(0, 0) + 2)), {})

        features = _select_features(examples, class_counts, config.max_features)
        columns, targets = _collect_feature_columns(examples, features)
        pairing_matrix = _counterfactual_penalty_matrix(
            examples, features, config.identity_terms
        )
        bias, weights = _fit_coordinate_descent(
            columns, targets, pairing_matrix, config
        )
        nonzero_weights = {
            feature: weight
            for feature, weight in zip(features, weights.tolist())
            if weight
        }
        return cls(bias + bias_correction, nonzero_weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null or empty texts use only the bias."""
        features = list(self.weights)
        weights = np.array(list(self.weights.values()))
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            rows, feature_ids, rates, _ = _extract_features(texts, features)
            weighted_sums = np.bincount(rows, weights[feature_ids] * rates, len(texts))
            return pa.array(_sigmoid(bias + weighted_sums))

        return make_text_udf(predict_proba, "double")(text)

    def classify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns `score` and `predicted` (1 if `score` >= 0.5, otherwise 0).

        Each row is scored on its `text` alone, without a shuffle. Nulls in other columns have no
        effect, duplicate rows get identical results, and empty input returns an empty DataFrame.
        """
        scored_df = docs.withColumn("score", self.score("text"))
        return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _extract_features(texts: pa.Array, features: list[str] | None = None):
    """Return the sparse (COO) feature matrix as row indices, feature ids, rates and feature names."""
    tokens = split_words(texts)
    try:
        strings = tokens.vocabulary.cast(pa.large_string())
    except pa.ArrowInvalid:
        strings = pa.array(decode_utf8(tokens.vocabulary), pa.large_string())
    parts = pc.split_pattern_regex(pc.utf8_lower(strings), r"[^\p{L}\p{M}\p{N}]+")
    space, empty = (pa.scalar(value, pa.large_string()) for value in (" ", ""))
    words = pc.binary_join_element_wise(parts.flatten(), space, empty)
    lengths = pc.utf8_length(words)
    stems = (
        pc.if_else(pc.greater(lengths, n), pc.utf8_slice_codeunits(words, 0, n), space)
        for n in _STEM_LENGTHS
    )
    terms = pa.concat_arrays([words, *stems])
    names = (
        pc.unique(terms) if features is None else pa.array(features, pa.large_string())
    )
    names = names.filter(pc.not_equal(names, space))

    # In row-major order, this lookup table lists the feature ids grouped by token.
    lookup = (
        pc.index_in(terms, names)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, -1)
        .T
    )
    token_offsets = arrays.sizes_to_offsets((lookup >= 0).sum(axis=1))[
        parts.offsets.to_numpy()
    ]
    features_per_token = np.diff(token_offsets)[tokens.codes]
    feature_ids = lookup[lookup >= 0][
        arrays.ranges(token_offsets[tokens.codes], features_per_token)
    ]
    pairs = (
        np.repeat(arrays.offsets_to_segment_ids(tokens.offsets), features_per_token)
        << 32
        | feature_ids
    )
    pairs, term_counts = np.unique(pairs, return_counts=True)
    rates = (
        term_counts
        * _RATE_WORDS
        / (np.diff(tokens.offsets)[pairs >> 32] + _ADDED_WORDS)
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(rates, _MAX_RATE), names


def _collect_feature_columns(examples: DataFrame, features: list[str]):
    """Collect a sparse column of (row indices, rates) per feature, and the example labels."""

    def pack_rates(texts: pa.Array) -> pa.Array:
        rows, feature_ids, rates, _ = _extract_features(texts, features)
        entries = np.rec.fromarrays([feature_ids, rates], dtype=_RATE_DTYPE)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return arrays.from_buffers(entries, offsets).cast(pa.binary())

    rates = make_text_udf(pack_rates, "binary")("text").alias("rates")
    table = examples.select("doc_id", "toxic", rates).toArrow().sort_by("doc_id")
    data, offsets = arrays.buffers(table["rates"])
    entries = data.view(_RATE_DTYPE)
    rows = arrays.offsets_to_segment_ids(offsets // _RATE_DTYPE.itemsize)
    feature_masks = (
        entries["feature"] == feature_id for feature_id in range(len(features))
    )
    columns = [
        (rows[mask], entries["rate"][mask].astype(float)) for mask in feature_masks
    ]
    return columns, table["toxic"].to_numpy()


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, float]:
    """Return the training sample and the log-odds correction for per-class downsampling."""
    labels = labels.select("doc_id", F.col("toxic").cast("int"))
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels = stage(labels.join(docs.select("doc_id"), "doc_id", "semi"))
    max_per_class = max(max_examples // 2, 1)
    non_toxic_df, toxic_df = (
        labels.where(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for label in (0, 1)
    )
    texts_df = docs.select("doc_id", utf8("text").alias("text"))
    examples = texts_df.join(F.broadcast(non_toxic_df.union(toxic_df)), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    class_counts = dict(labels.groupBy("toxic").count().collect())
    downsampling_factors = [
        max(class_counts.get(label, 0) / max_per_class, 1) for label in (0, 1)
    ]
    return stage(examples), float(
        np.log(downsampling_factors[1] / downsampling_factors[0])
    )


def _select_features(
    examples: DataFrame, class_counts: dict[int, int], max_features: int
) -> list[str]:
    """Select the features most overrepresented in toxic texts, ranked by the G-test."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = arrays.to_binary_array(batch["text"])
            targets = batch["toxic"].to_numpy()
            for start, end in iter_text_chunks(texts):
                rows, feature_ids, _, names = _extract_features(texts[start:end])
                doc_freq = np.bincount(feature_ids, minlength=len(names))
                toxic_freq = np.bincount(
                    feature_ids[targets[start:end][rows] == 1], minlength=len(names)
                )
                yield pa.record_batch(
                    [names.cast(pa.string()), doc_freq, toxic_freq], ["f", "n", "hits"]
                )

    counts_df = examples.select("text", "toxic").mapInArrow(
        count_doc_frequencies, "f string, n long, hits long"
    )
    counts_df = counts_df.groupBy("f").agg(
        F.sum("n").alias("n"), F.sum("hits").alias("hits")
    )
    doc_freq = F.col("n")
    toxic_freq = F.col("hits")
    n_toxic = class_counts[1]
    total = sum(class_counts.values())

    def entropy_term(count: Column, marginal: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / marginal)).otherwise(0.0)

    cells = [(toxic_freq, doc_freq), (doc_freq - toxic_freq, doc_freq)]
    cells += [
        (n_toxic - toxic_freq, total - doc_freq),
        (total - doc_freq - n_toxic + toxic_freq, total - doc_freq),
    ]
    log_likelihood = sum(entropy_term(count, marginal) for count, marginal in cells)
    ranked_df = counts_df.where(toxic_freq * total > doc_freq * n_toxic).orderBy(
        F.desc(F.round(log_likelihood, 9)), "f"
    )
    return [row.f for row in ranked_df.limit(max_features).collect()]


def generate_counterfactuals(
    sentence: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return lowercased variants with each identity term rotated within its group by 1, 2, ..."""
    term_lookup = {
        term: (group, index)
        for group in identity_terms
        for index, term in enumerate(group)
    }
    parts = re.split(r"(\w+)", sentence.lower())
    mentions = {
        position: term_lookup[part]
        for position, part in enumerate(parts)
        if part in term_lookup
    }
    variants = []
    for shift in range(
        1, max((len(group) for group, _ in mentions.values()), default=1)
    ):
        for position, (group, index) in mentions.items():
            parts[position] = group[(index + shift) % len(group)]
        variants.append("".join(parts))
    return variants


def _counterfactual_penalty_matrix(
    examples: DataFrame, features: list[str], identity_terms
) -> np.ndarray:
    """Return the matrix C such that w'Cw sums each sentence's mean squared logit difference."""
    matrix = np.zeros((len(features), len(features)))
    if not features or not identity_terms:
        return matrix

    def accumulate_penalty(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(features), len(features)))
        for batch in batches:
            for sentence in decode_utf8(batch["sentence"]):
                if variants := generate_counterfactuals(sentence, identity_terms):
                    rows, feature_ids, rates, _ = _extract_features(
                        pa.array([sentence, *variants]), features
                    )
                    feature_matrix = np.zeros((len(variants) + 1, len(features)))
                    feature_matrix[rows, feature_ids] = rates
                    deltas = feature_matrix[1:] - feature_matrix[0]
                    changed_ids = np.flatnonzero(deltas.any(axis=0))
                    deltas = deltas[:, changed_ids]
                    total[np.ix_(changed_ids, changed_ids)] += (
                        deltas.T @ deltas / len(variants)
                    )
        rows, columns = np.nonzero(total)
        yield pa.record_batch(
            [rows, columns, total[rows, columns]], ["i", "j", "value"]
        )

    terms = F.lit(sorted({term for group in identity_terms for term in group}))
    sentences = F.split(F.make_valid_utf8(F.col("text").cast("string")), r"[.!?\n]+")
    sentences = examples.select(F.explode(sentences).alias("sentence"))
    words = F.split(F.lower("sentence"), r"[^\p{L}\p{M}\p{N}]+")
    mentions_df = sentences.where(F.arrays_overlap(words, terms))
    mentions_df = mentions_df.select(utf8("sentence").alias("sentence"))
    entries = mentions_df.mapInArrow(accumulate_penalty, "i long, j long, value double")
    entries = entries.groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    matrix[entries["i"].to_numpy(), entries["j"].to_numpy()] = entries[
        "value"
    ].to_numpy()
    return matrix


def _fit_coordinate_descent(
    columns: list[tuple],
    targets: np.ndarray,
    pairing_matrix: np.ndarray,
    config: TrainingConfig,
):
    """Fit the bias and non-negative weights by coordinate descent until convergence.

    The bias is the last coordinate. To prevent divergence, steps are clipped so that no logit
    changes by more than 1.
    """
    columns = [*columns, (np.arange(len(targets)), np.ones(len(targets)))]
    weights = np.zeros(len(columns))
    logits = np.zeros(len(targets))
    bias_index = len(columns) - 1
    sample_weights = np.where(targets == 1, config.toxic_weight, 1.0)
    penalty = np.pad(2 * config.pairing * pairing_matrix, (0, 1))
    penalty += config.shrinkage * np.eye(len(columns))

    def update_coordinates(active_set: Sequence[int]) -> float:
        max_step = 0.0
        for j in [bias_index, *active_set]:
            rows, rates = columns[j]
            probs = _sigmoid(logits[rows])
            weighted_rates = sample_weights[rows] * rates
            gradient = weighted_rates @ (probs - targets[rows]) + penalty[j] @ weights
            gradient += config.sparsity * (j != bias_index)
            hessian = (
                weighted_rates @ (probs * (1 - probs) * rates) + penalty[j, j] + 1e-12
            )
            step = np.clip(-gradient / hessian, -1 / _MAX_RATE, 1 / _MAX_RATE)
            step = step if j == bias_index else max(step, -weights[j])
            weights[j] += step
            logits[rows] += step * rates
            max_step = max(max_step, abs(step))
        return max_step

    while update_coordinates(range(bias_index)) > _CONVERGENCE_TOLERANCE:
        while (
            update_coordinates(np.flatnonzero(weights[:bias_index]))
            > _CONVERGENCE_TOLERANCE
        ):
            pass
    return float(weights[bias_index]), weights[:bias_index]
