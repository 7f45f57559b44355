"""Prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but block pushdown of later filters and join predicates on them.

    Catalyst pushes filters below a projection by inlining its expressions, which would parse or
    score each row several times. It does not inline generator output, so the values are passed
    through a single-row generator.
    """
    passthrough_cols = (f"`{name}`" for name in df.columns if name not in columns)
    generator_sql = f"inline(array(struct({', '.join(columns)})))"
    return df.withColumns(dict(columns)).selectExpr(*passthrough_cols, generator_sql)
