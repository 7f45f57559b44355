"""Product suitability predicates, and score and age bands for reporting.

Predicates are SQL strings so that they can be embedded in larger expressions or passed to `where`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Investment goal flag columns on requests and products, respectively.
GOAL_FLAGS = ("income_investment", "accumulation_investment")
PRODUCT_FLAGS = ("income", "accumulation")

N_BANDS = 10


def shares_goal(left_flags: Sequence[str], right_flags: Sequence[str]) -> str:
    """Return a predicate that is true when two pairs of goal flags match on either flag.

    Flags are compared for equality, so 0 matches 0. A null flag never matches, so the result
    then depends on the other flag.
    """
    return " OR ".join(
        f"{left} = {right}" for left, right in zip(left_flags, right_flags, strict=True)
    )


def within_risk_appetite(risk: str, score: str) -> str:
    """Return a predicate for `risk <= score` with a finite score. In Spark, any risk is <= NaN."""
    return f"{risk} <= {score} AND abs({score}) < double('inf')"


def risk_band(score: str) -> Column:
    """Bin a score into ten equal bands over 0..1, clamping out-of-range scores to the end bands."""
    band = f"int(floor(least(greatest({score} * {N_BANDS}, 0), {N_BANDS - 1})))"
    return F.expr(f"if({score} IS NULL, NULL, {band})")


def age_band() -> Column:
    """Round a request's age down to a multiple of ten."""
    return F.expr("floor(age / 10) * 10 AS age_band")
