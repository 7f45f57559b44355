"""Transformations from admitted events to advice, shared by the backfill and streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskmatch.models.network import Scorer
from riskmatch.operators.events import parse_events
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.per_key import (
    DEFAULT_QUOTA,
    apply_quota,
    apply_remaining_quota,
    earliest_per_key,
)
from riskmatch.operators.scoring import SCORE_COL, with_risk_assessment
from riskmatch.schemas import (
    ADVICE_SCHEMA,
    EVENTS_SCHEMA,
    PROFILE_SCHEMA,
    REJECTED_REQUESTS_SCHEMA,
)

# The only request columns that are updated when advice is written back.
WRITE_BACK_COLUMNS = (SCORE_COL, "financial_status")


def deduplicate_events(admitted_df: DataFrame) -> DataFrame:
    """Return the earliest event per id. Duplicates consume quota but produce no further advice."""
    return earliest_per_key(admitted_df.selectExpr(*EVENTS_SCHEMA.names), ["id"], "seq")


def score_events(events_df: DataFrame, needs_df: DataFrame, model: Scorer) -> DataFrame:
    """Join deduplicated events to their requests and add a score or a rejection `reason`.

    Quota and reporting use the event's client; the client on the request is ignored.
    """
    profiles_df = needs_df.selectExpr("id", *PROFILE_SCHEMA.names, "true AS known")
    return (
        with_risk_assessment(events_df.join(profiles_df, "id", "left"), model)
        .withColumn("model_name", model.label())
        .selectExpr(
            *(name for name in ADVICE_SCHEMA.names if name != "n_products"),
            "if(known, reason, 'unknown_id') AS reason",
            "if(known, bad_column, NULL) AS bad_column",
        )
    )


def advised(outcomes_df: DataFrame) -> DataFrame:
    """Return the outcomes that have a score."""
    return outcomes_df.where(f"{SCORE_COL} IS NOT NULL").drop("reason", "bad_column")


def get_rejected_outcomes(outcomes_df: DataFrame) -> DataFrame:
    """Return the outcomes that have no score, with their rejection reason."""
    return outcomes_df.where(f"{SCORE_COL} IS NULL").selectExpr(
        *REJECTED_REQUESTS_SCHEMA.names
    )


def score_message_log(
    messages_df: DataFrame,
    needs_df: DataFrame,
    model: Scorer,
    quota: int = DEFAULT_QUOTA,
    spent: DataFrame | None = None,
) -> DataFrame:
    """Score a full message log. The quota is applied first, so unknown ids count against it.

    `spent` holds per-client counts of events that are no longer in the log.
    """
    events_df = parse_events(messages_df)
    admitted_df = (
        apply_quota(events_df, quota)
        if spent is None
        else apply_remaining_quota(events_df, spent, quota)
    )
    return score_events(deduplicate_events(admitted_df), needs_df, model)


def advise(
    messages_df: DataFrame,
    needs_df: DataFrame,
    products_df: DataFrame,
    model: Scorer,
    quota: int = DEFAULT_QUOTA,
) -> DataFrame:
    """Return the risk score and suitable product count for each client's requests within quota."""
    return ProductCatalogue(products_df).count(
        advised(score_message_log(messages_df, needs_df, model, quota))
    )
