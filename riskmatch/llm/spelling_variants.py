"""Group spelling variants by composing the vocabulary with a one-edit transducer.

Let A be the minimised acceptor of the vocabulary and T a transducer that makes exactly one edit.
Then A ∘ T ∘ A accepts the word pairs at edit distance 1. A is too large for a single task, but one
edit leaves either the first or the second half of a word intact. Every accepted pair therefore has
a path that reaches the state after its first half without an edit, either in A or in the acceptor
of the reversed words. Each such state is the initial state of a partition, and a task needs only
the states reachable from it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, groupby
from os.path import commonprefix
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmatch.operators.joins import join_skewed
from riskmatch.sources.files import stage

WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"

_PAIRS_PER_BATCH = 1 << 16


def extract_words(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return (`doc_id`, `word`) for each match of `pattern` in `text`, after lowercasing A to Z.

    Other columns are ignored. Null or empty text yields no words, and duplicate rows yield
    duplicate words.
    """
    lowercased = F.translate(
        F.col("text").cast("string"), ascii_uppercase, ascii_lowercase
    )
    matches = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return docs.select("doc_id", F.explode(matches).alias("word"))


def vocabulary(tokens: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Return each distinct `word` that meets `min_length` and `min_count`, with its count `n`."""
    words = tokens.where(F.length("word") >= min_length).groupBy("word")
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def group_variants(
    words: DataFrame, ratio: float = 2, partition_size: int = 1 << 20
) -> DataFrame:
    """Map each `word` to the more frequent spelling that it is probably a variant of.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. Returns
    `word`, its count `n` and its number of neighbours `n_near`. `form` is the most frequent
    neighbour (lexicographically smallest on a tie) if its count `form_n` is at least `ratio` times
    `n`; otherwise both are null. `root` is the end of the chain of forms, or the word itself if it
    has no form.

    Other columns are ignored, as are rows with a null word or without a positive count. Counts of
    duplicate words are summed, long words are not truncated, and empty input gives empty output.
    """
    if ratio <= 1:
        raise ValueError("the ratio must be above 1, or forms could lead in a circle")
    word_counts = words.select("word", "n").where("word IS NOT NULL AND n > 0")
    word_counts = stage(
        word_counts.groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    )

    symmetric_pairs = find_near_pairs(word_counts, partition_size).selectExpr(
        "inline(array(struct(word, -other_n AS rarity, other),"
        " struct(other AS word, -n AS rarity, word AS other)))"
    )
    neighbor_stats = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct("rarity", "other")).alias("best")
    )
    is_variant = -F.col("best.rarity") >= ratio * F.col("n")
    forms = word_counts.join(neighbor_stats, "word", "left").select(
        "word",
        F.when(is_variant, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, -F.col("best.rarity")).alias("form_n"),
    )
    return _propagate_roots(stage(forms)).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def find_near_pairs(words: DataFrame, partition_size: int = 1 << 20) -> DataFrame:
    """Return (`word`, `n`, `other`, `other_n`) once for each pair of words at edit distance 1.

    The input words must be distinct. A task builds an acceptor over at most about `partition_size`
    code points at a time.
    """
    entries = _partition_words(words, partition_size).select(
        "state", "shorter", "rest", "word", "n"
    )
    entries = entries.repartition("state").sortWithinPartitions("state", "rest")
    pairs = entries.mapInArrow(
        _find_pairs_by_partition, "word string, n long, other string, other_n long"
    )
    # Deduplicate: doubling a middle letter leaves both halves intact, so that pair is found twice.
    return pairs.distinct()


class MinimalAcceptor:
    """The minimal acceptor of a sorted list of distinct words (Daciuk et al., 2000).

    States that accept the same suffixes are merged. Each arc stores the number of words it skips,
    so summing these along a word's path gives its index in the sorted list.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.is_final: list[bool] = []
        self.n_words: list[int] = []
        self._known: dict[tuple, int] = {}

        # States on the previous word's path, which can still gain arcs, stored as [is_final, *arcs].
        prev_word, pending_states = "", [[False]]
        for word in words:
            prefix_len = len(commonprefix([prev_word, word]))
            self._finish(pending_states, prev_word[prefix_len:])
            pending_states += ([False] for _ in word[prefix_len:])
            prev_word, pending_states[-1][0] = word, True
        self._finish(pending_states, prev_word)
        self.initial = self._state(tuple(pending_states[0]))

    def one_edit_pairs(self) -> Iterator[tuple[int, int]]:
        """Yield the word indices of each pair that A ∘ T ∘ A accepts, longer word first.

        T copies letters, deletes or substitutes one, and then copies the rest. To accept each pair
        only once, it substitutes only a later letter and deletes only the first letter of a run.
        """
        stack = [(self.initial, 0, "")]
        while stack:
            state, index, prev_letter = stack.pop()
            transitions = {
                letter: (target, index + skip)
                for letter, (target, skip) in self.arcs[state].items()
            }
            edits = [
                (transition, (state, index))
                for letter, transition in transitions.items()
                if letter != prev_letter
            ]
            edits += combinations(transitions.values(), 2)
            yield from self._after_edit([(*left, *right) for left, right in edits])
            stack += (
                (target, next_index, letter)
                for letter, (target, next_index) in transitions.items()
                if self.n_words[target] > 1
            )

    def _after_edit(self, stack: list[tuple[int, ...]]) -> Iterator[tuple[int, int]]:
        """Follow matching arcs on both sides from each (left state, index, right state, index)."""
        arcs, is_final = self.arcs, self.is_final
        while stack:
            left, left_index, right, right_index = stack.pop()
            if is_final[left] and is_final[right]:
                yield left_index, right_index
            for letter in arcs[left].keys() & arcs[right].keys():
                (next_left, left_skip), (next_right, right_skip) = (
                    arcs[left][letter],
                    arcs[right][letter],
                )
                stack.append(
                    (
                        next_left,
                        left_index + left_skip,
                        next_right,
                        right_index + right_skip,
                    )
                )

    def _finish(self, pending_states: list[list], suffix: str) -> None:
        for letter in reversed(suffix):
            target = self._state(tuple(pending_states.pop()))
            pending_states[-1].append((letter, target))

    def _state(self, signature: tuple) -> int:
        """Return the id of the state with this (is_final, *arcs) signature, creating it if needed."""
        if signature not in self._known:
            self._known[signature] = len(self.arcs)
            arcs, word_count = {}, int(signature[0])
            for letter, target in signature[1:]:
                arcs[letter] = target, word_count
                word_count += self.n_words[target]
            self.arcs.append(arcs)
            self.is_final.append(signature[0])
            self.n_words.append(word_count)
        return self._known[signature]


def _partition_words(words: DataFrame, partition_size: int) -> DataFrame:
    """Return a row per word and partition, with the initial `state` and the unread suffix `rest`.

    A partition covers the pairs whose shorter suffix has `shorter` code points. Oversized
    partitions are split repeatedly, down to suffixes of one or two code points if necessary.
    """
    entries = words.selectExpr(
        "word",
        "n",
        "word AS rest",
        "explode(array(length(word), length(word) - 1)) AS shorter",
    )
    entries = _split_partitions(
        entries.where("shorter >= 0").selectExpr("*", "string(shorter) AS state")
    )
    within_limit = entries.limit(0)
    while True:
        sizes = (
            entries.where("shorter > 1")
            .groupBy("state")
            .agg(F.sum("shorter").alias("size"))
        )
        oversized = stage(sizes.where(F.col("size") > partition_size).select("state"))
        if oversized.isEmpty():
            return within_limit.unionByName(entries)
        within_limit = within_limit.unionByName(
            join_skewed(entries, oversized, ["state"], "word", "anti")
        )
        entries = stage(
            _split_partitions(
                join_skewed(entries, oversized, ["state"], "word", "semi")
            )
        )


def _split_partitions(entries: DataFrame) -> DataFrame:
    """Emit two rows per entry, extending `state` by the first or reversed second half of `rest`."""

    def build_advance_expr(direction: str, rest_expr: str, count_expr: str) -> str:
        return f"""struct(
            concat(state, '{direction}', left({rest_expr}, {count_expr})) AS state,
            substring({rest_expr}, {count_expr} + 1) AS rest,
            shorter - {count_expr} AS shorter)"""

    forward_expr = build_advance_expr(">", "rest", "int(shorter DIV 2)")
    backward_expr = build_advance_expr("<", "reverse(rest)", "int((shorter + 1) DIV 2)")
    return entries.selectExpr(
        "word", "n", f"inline(array({forward_expr}, {backward_expr}))"
    )


def _find_pairs_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(pairs: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(list, zip(*pairs))), ["word", "n", "other", "other_n"]
        )

    columns = (
        [column.to_numpy(zero_copy_only=False) for column in b.columns] for b in batches
    )
    rows, pairs = (row for batch in columns for row in zip(*batch)), []
    for _, partition in groupby(rows, lambda row: row[0]):
        _, (shorter_len, *other_lens), suffixes, words, counts = zip(*partition)
        for left, right in (
            MinimalAcceptor(suffixes).one_edit_pairs() if other_lens else ()
        ):
            if len(suffixes[right]) == shorter_len:
                left, right = sorted((left, right), key=words.__getitem__)
                pairs.append((words[left], counts[left], words[right], counts[right]))
            if len(pairs) == _PAIRS_PER_BATCH:
                yield to_record_batch(pairs)
                pairs = []
    if pairs:
        yield to_record_batch(pairs)


def _propagate_roots(forms: DataFrame) -> DataFrame:
    """Propagate `root` from each form to its variants, one tree level at a time.

    Counts drop by at least a fixed ratio per level, so there are few iterations. A word has no
    more children than neighbours, so these joins have no hot keys.
    """
    resolved = frontier = forms.where("form IS NULL").withColumn("root", F.col("word"))
    while True:
        parents = frontier.select(F.col("word").alias("form"), "root")
        frontier = stage(forms.join(parents, "form"))
        if frontier.isEmpty():
            return resolved
        resolved = resolved.unionByName(frontier)
