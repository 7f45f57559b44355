"""Scheduled cutover from one model to another."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskmatch.functions.times import utc_literal
from riskmatch.models.network import Scorer


@dataclass(frozen=True)
class ModelSwitch:
    """A `Scorer` that uses `before` for events sent before the UTC time `at`, otherwise `after`.

    Routing is based on event time (`sent_at`), so arriving late does not change an event's model.
    """

    before: Scorer
    after: Scorer
    at: datetime

    def label(self) -> Column:
        return self._choose(self.before.label(), self.after.label())

    def inputs(self) -> list[Column]:
        return list(map(self._choose, self.before.inputs(), self.after.inputs()))

    def score(self, inputs: Sequence[Column]) -> Column:
        # Spark calls both models for every row, so pass a null to make the unused model skip it.
        first_input, *other_inputs = inputs
        before_score = self.before.score(
            [self._choose(first_input, None), *other_inputs]
        )
        after_score = self.after.score([self._choose(None, first_input), *other_inputs])
        return self._choose(before_score, after_score)

    def _choose(
        self, before_value: Column | None, after_value: Column | None
    ) -> Column:
        return F.when(F.col("sent_at") < utc_literal(self.at), before_value).otherwise(
            after_value
        )
