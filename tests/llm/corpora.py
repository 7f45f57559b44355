"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string"

# Names that the operators use for output or temporary columns.
COLLIDING_COLUMN_NAMES = """
    block bucket bytes digest first group has_text id key kept label length node offset part
    row_key result row score sequence_id shard size slot weight n_words column_0
""".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ner su tä vo zin é pu"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(
    long_doc_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, rare characters, repetitive and long texts, ties and duplicates."""
    duplicate_text = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "x"),
        (5, "12 34 !?"),
        (6, "non breaking   \x00 \x1f é İ ß 梦 \U0001f600 <|endoftext|> it's"),
        (7, duplicate_text),
        (7, duplicate_text),
        (8, duplicate_text),
        (9, "a" * 5000),
        (10, "ab cd " * 400),
        (-(2**63), generate_text(2, 40)),
        (2**63 - 2, "  " + generate_text(3, 50).replace(" ", " \n", 9) + "\n"),
        (11, generate_text(4, long_doc_words)),
        (None, generate_text(5, 45)),
        (None, None),
    ]


def create_df(spark: SparkSession, rows, schema: str = SCHEMA) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def with_colliding_columns(docs_df: DataFrame) -> DataFrame:
    extra_cols = {name: F.lit("mine") for name in [*COLLIDING_COLUMN_NAMES, "a.b"]}
    return docs_df.withColumns(
        extra_cols | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def assert_columns_preserved(rows: list, *output_cols: str) -> None:
    """Assert that the string columns from `with_colliding_columns` are unchanged, except `output_cols`."""
    assert rows
    for name in {*COLLIDING_COLUMN_NAMES, "a.b"} - set(output_cols):
        assert {row[name] for row in rows} == {"mine"}, name


def in_order(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
