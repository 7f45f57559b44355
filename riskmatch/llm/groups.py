"""Join group aggregates back to their rows, using salting to avoid skew on large groups.

A plain join would send all rows of a group to one task. Instead, each row gets one of a fixed
number of salts, the aggregate lists the salts present in its group, and the join uses both the
group key and the salt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmatch.session import get_shuffle_partitions


class GroupedRows:
    """Groups `rows` by `key`, salted by a hash of `salt_col`, which should vary within a group."""

    def __init__(self, rows: DataFrame, key: str, salt_col: str):
        salt = F.pmod(
            F.xxhash64(salt_col), F.lit(get_shuffle_partitions(rows.sparkSession))
        )
        self.rows = rows.withColumn("salt", salt)
        self.key = key

    def summary(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per group, adding a `salts` column that `joined` requires."""
        return self.rows.groupBy(self.key).agg(
            *aggregates, F.collect_set("salt").alias("salts")
        )

    def joined(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join each row to its group's summary on the key and salt."""
        summary = summary.withColumn("salt", F.explode("salts")).drop("salts")
        return self.rows.join(summary, [self.key, "salt"], how).drop("salt")

    def with_aggregates(self, *aggregates: Column) -> DataFrame:
        return self.joined(self.summary(*aggregates))


def explode_range(count: Column | int) -> Column:
    """Explode into one row per integer in [0, `count`). `count` must be at least 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1))
