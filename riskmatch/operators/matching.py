"""Match requests to suitable products.

A product is suitable for a request if they agree on either goal flag and the product's risk is at
most the request's score. That condition has no equi-join key, so joining on it directly would
compare every request with every product. Two observations avoid this:

* The flags have low cardinality. Each possible pair of values is a *goal*; exploding each product
  into the goals that it matches makes the goal a join key.
* Within a goal, the result changes only where the score crosses a product's risk. It is computed
  once per such score bucket (`step`), and each request is bucketed by binary search.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskmatch.functions.features import finite_or_null
from riskmatch.functions.suitability import (
    GOAL_FLAGS,
    PRODUCT_FLAGS,
    shares_goal,
    within_risk_appetite,
)
from riskmatch.operators import joins, ordered
from riskmatch.operators.per_key import top_n_per_key
from riskmatch.operators.scoring import SCORE_COL
from riskmatch.session import get_shuffle_partitions
from riskmatch.sources.files import stage

# A catalogue of up to this many products is held in memory, like the build side of a join.
SMALL_PRODUCTS = 1_000

# Above this many distinct risks, fall back to a sort-based as-of join.
MAX_STEPS = 50_000

# Above this many goals, fall back to a separate join on each flag.
MAX_GOALS = 256

_MAX_CUTS = 1_024

# Computes a cumulative aggregate up to the current row, over a window ordered by risk.
Accumulator = Callable[[Column, WindowSpec], Column]


class ProductCatalogue:
    """A product catalogue, with one row per product, prepared for matching.

    Requests need the two goal flags, a score and a unique `id`. A null or non-finite score matches
    nothing. Catalogue statistics are collected first and determine each method's join strategy:

    * If `is_small`, all results are precomputed and broadcast.
    * If `steps` holds the distinct risks, one running total per goal and risk is broadcast.
    * Otherwise nothing is broadcast, and requests are as-of joined to the running totals.
    * If flag cardinality is too high to enumerate `goals`, every method falls back to `pairs`.
    """

    def __init__(self, products: DataFrame):
        self.spark = products.sparkSession
        self.products = products.drop("product_name").where(
            "risk IS NOT NULL AND NOT isnan(risk)"
        )
        head = self.products.limit(SMALL_PRODUCTS + 1).toArrow()
        if head.num_rows <= SMALL_PRODUCTS:
            self.products = self.spark.createDataFrame(head, self.products.schema)
            self.n_products = head.num_rows
            risks = head["risk"].to_pylist()
            self.flag_pairs = set(
                zip(*(head[flag].to_pylist() for flag in PRODUCT_FLAGS))
            )
        else:
            self.n_products, self.flag_pairs, risks = self._measure()

        # None represents any flag value that does not occur in the catalogue.
        self.flag_values = [
            [None, *sorted({pair[i] for pair in self.flag_pairs} - {None})]
            for i in (0, 1)
        ]
        has_goals = math.prod(map(len, self.flag_values)) <= MAX_GOALS
        self.goals = list(itertools.product(*self.flag_values)) if has_goals else []
        steps = ordered.sorted_distinct_finite(risks)
        num_buckets = len(self.goals) * (len(steps) + 1)
        can_broadcast = (
            has_goals
            and len(risks) <= MAX_STEPS
            and 2 * num_buckets <= joins.BROADCAST_ROWS
        )
        self.steps = steps if can_broadcast else None
        self.is_small = (
            can_broadcast
            and self.n_products <= SMALL_PRODUCTS
            and self.n_products * num_buckets <= joins.BROADCAST_ROWS
        )

    def goal(self, flag_cols: Sequence[str] = GOAL_FLAGS) -> Column:
        """Encode a pair of flag columns as an index into `goals`."""

        def encode_flag(flag: str, values: Sequence[int | None]) -> str:
            cases = " ".join(
                f"WHEN {value} THEN {i}" for i, value in enumerate(values) if i
            )
            return f"CASE {flag} {cases} ELSE 0 END" if cases else "0"

        income_sql, accumulation_sql = map(encode_flag, flag_cols, self.flag_values)
        return F.expr(f"{income_sql} * {len(self.flag_values[1])} + {accumulation_sql}")

    def flags_of(self, goal: int) -> list[str]:
        """Return the two flag values of a goal as SQL literals."""
        return [
            f"int({'NULL' if value is None else value})" for value in self.goals[goal]
        ]

    @cached_property
    def offers(self) -> DataFrame:
        """The products, exploded to one row per matching `goal`."""
        matching_goals_sql = ", ".join(
            f"if({shares_goal(PRODUCT_FLAGS, self.flags_of(goal))}, {goal}, NULL)"
            for goal in range(len(self.goals))
        )
        exploded_df = self.products.withColumn(
            "goal", F.expr(f"explode(array({matching_goals_sql}))")
        )
        return exploded_df.where("goal IS NOT NULL").drop(*PRODUCT_FLAGS)

    def pairs(
        self, requests_df: DataFrame, score: str = SCORE_COL, also: Column | None = None
    ) -> DataFrame:
        """Return one row per request and suitable product, with `also` as an extra join condition."""
        condition = F.expr(within_risk_appetite("risk", score))
        condition = condition if also is None else condition & also
        if not self.goals:
            return self._pairs_by_flags(requests_df, condition)
        requests_df = requests_df.withColumn("goal", self.goal())
        offers_df = self.offers
        keys = ["goal"]
        if self.n_products * len(self.goals) <= joins.BROADCAST_ROWS:
            offers_df = F.broadcast(offers_df)
        else:
            # There are only a few goals, so every goal is a hot key and needs salting.
            num_salts = get_shuffle_partitions(self.spark)
            keys = ["goal", "_salt"]
            requests_df = requests_df.withColumn(
                "_salt", F.expr(f"pmod(hash(id), {num_salts})")
            )
            offers_df = offers_df.withColumn(
                "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
            )
        return joins.join_on(requests_df, offers_df, keys, "inner", condition).drop(
            *keys
        )

    def summarise(
        self, requests_df: DataFrame, *agg_exprs: Column, score: str = SCORE_COL
    ) -> DataFrame:
        """Add aggregates over each request's suitable products; null where there are none.

        Unless the catalogue is small, this generates every matching pair, which `count` and `best` avoid.
        """
        if not self.is_small:
            projected_df = requests_df.select("id", score, *GOAL_FLAGS)
            aggregated_df = (
                self.pairs(projected_df, score).groupBy("id").agg(*agg_exprs)
            )
            return requests_df.join(aggregated_df, "id", "left")
        lookup_df = self._cells.groupBy("goal", "step").agg(*agg_exprs)
        bucketed_df = self._place(requests_df, score, self.steps)
        return bucketed_df.join(F.broadcast(lookup_df), ["goal", "step"], "left").drop(
            "goal", "step"
        )

    def count(
        self, requests_df: DataFrame, score: str = SCORE_COL, name: str = "n_products"
    ) -> DataFrame:
        """Add the number of suitable products for each request, or 0 if there are none."""

        def running_sum(value: Column, window: WindowSpec) -> Column:
            return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0))

        count_expr = F.expr(f"count(*) AS {name}")
        if self.is_small or not self.goals:
            counts_df = self.summarise(requests_df, count_expr, score=score)
        else:
            per_risk_df = self.offers.groupBy("goal", "risk").agg(count_expr)
            counts_df = self._climb(requests_df, score, per_risk_df, name, running_sum)
        return counts_df.withColumn(name, F.expr(f"coalesce({name}, 0)"))

    def best(
        self, requests_df: DataFrame, limit: int, score: str = SCORE_COL
    ) -> DataFrame:
        """Add `best`: up to `limit` suitable products as (risk, product_id), by descending risk.

        Ties are broken by the lowest product id. The array is null if no product is suitable.
        """

        def take_top_n(products: Column) -> Column:
            return F.slice(F.array_sort(products, _compare_by_risk_desc), 1, limit)

        def running_top_n(value: Column, window: WindowSpec) -> Column:
            # Every row holds at least one product, so the top N are within the last `limit` rows.
            return take_top_n(
                F.flatten(F.collect_list(value).over(window.rowsBetween(1 - limit, 0)))
            )

        product_list = F.collect_list(F.struct("risk", "product_id"))
        if self.is_small:
            return self.summarise(
                requests_df, take_top_n(product_list).alias("best"), score=score
            )
        if not self.goals:
            pairs_df = self.pairs(requests_df.select("id", score, *GOAL_FLAGS), score)
            top_df = top_n_per_key(
                pairs_df, ["id"], ["risk DESC", "product_id"], limit, "place"
            )
            return requests_df.join(
                top_df.groupBy("id").agg(take_top_n(product_list).alias("best")),
                "id",
                "left",
            )
        top_df = top_n_per_key(
            self.offers, ["goal", "risk"], ["product_id"], limit, "place"
        )
        per_risk_df = top_df.groupBy("goal", "risk").agg(product_list.alias("best"))
        return self._climb(requests_df, score, per_risk_df, "best", running_top_n)

    def _measure(self) -> tuple[int, set[tuple[int | None, int | None]], list[float]]:
        """Collect the product count, distinct flag pairs and distinct risks in one scan.

        Truncation is safe: a truncated result still exceeds the limits of the strategies that use it.
        """
        grouping_cols = [*PRODUCT_FLAGS, "risk"]
        counts_df = self.products.groupingSets(
            [list(PRODUCT_FLAGS), ["risk"]], *grouping_cols
        ).count()
        flags_first_df = counts_df.orderBy(F.col("risk").isNotNull()).limit(
            MAX_GOALS + MAX_STEPS + 1
        )
        stats = flags_first_df.toArrow()
        flag_stats = stats.filter(stats["risk"].is_null())
        flag_pairs = set(zip(*(flag_stats[flag].to_pylist() for flag in PRODUCT_FLAGS)))
        return (
            sum(flag_stats["count"].to_pylist()),
            flag_pairs,
            stats["risk"].drop_null().to_pylist(),
        )

    def _pairs_by_flags(self, requests_df: DataFrame, condition: Column) -> DataFrame:
        """Union two disjoint equi-joins: on the first flag, and on the second where the first differs."""
        flag_aliases = [f"_offered_{flag}" for flag in PRODUCT_FLAGS]
        products = self.products.withColumnsRenamed(
            dict(zip(PRODUCT_FLAGS, flag_aliases))
        )
        predicates = [
            condition,
            condition & F.expr(f"({GOAL_FLAGS[0]} = {flag_aliases[0]}) IS NOT TRUE"),
        ]
        first_flag_df, second_flag_df = (
            joins.join_skewed(
                requests_df,
                products.withColumn(key, F.col(alias)),
                [key],
                "id",
                also=predicate,
            )
            for key, alias, predicate in zip(GOAL_FLAGS, flag_aliases, predicates)
        )
        return first_flag_df.unionByName(second_flag_df).drop(*flag_aliases)

    @cached_property
    def _cells(self) -> DataFrame:
        """A small catalogue's products, exploded to one row per matching (goal, step) bucket."""
        offers_df = self.offers.where("risk < double('inf')").coalesce(1)
        bucketed_df = ordered.with_range_id(offers_df, "risk", self.steps, "step")
        return bucketed_df.withColumn(
            "step", F.expr(f"explode(sequence(step, {len(self.steps)}))")
        )

    @cached_property
    def _cuts(self) -> list[float]:
        """Range bounds that split the distinct risks into buckets of about equal size."""
        if self.steps is None:
            return ordered.sample_range_bounds(
                self.products.select("risk").distinct(), "risk"
            )
        return self.steps[:: 1 + len(self.steps) // _MAX_CUTS]

    def _place(
        self, requests_df: DataFrame, score: str, bounds: Sequence[float]
    ) -> DataFrame:
        with_goal_df = requests_df.withColumn("goal", self.goal())
        return ordered.with_range_id(
            with_goal_df, finite_or_null(score), bounds, "step"
        )

    def _climb(
        self,
        requests_df: DataFrame,
        score: str,
        per_risk_df: DataFrame,
        name: str,
        accumulate: Accumulator,
    ) -> DataFrame:
        """Join each request to the cumulative `name` for its goal, over all risks up to its score."""
        keys = ["goal", "step"]
        cumulative_df = _build_cumulative_ranges(
            per_risk_df, self._cuts, name, accumulate
        )
        bucketed_df = self._place(requests_df, score, self._cuts)
        if self.steps is None:
            joined_df = joins.join_as_of(
                stage(bucketed_df), cumulative_df, keys, score, "_from", "id"
            )
        else:
            # Each request is compared only with the intervals in its own bucket: at most 50.
            in_interval = F.expr(f"_from <= {score} AND {score} < _below")
            joined_df = joins.join_on(
                bucketed_df, F.broadcast(cumulative_df), keys, "left", in_interval
            )
        return joined_df.drop(*keys, "_from", "_below")


def _build_cumulative_ranges(
    per_risk_df: DataFrame, bounds: Sequence[float], name: str, accumulate: Accumulator
) -> DataFrame:
    """Accumulate `name`, given one row per goal and risk, into intervals [`_from`, `_below`).

    Each bucket is accumulated separately, starting from a carry-over row that holds the aggregate
    of all lower buckets, so no single task processes a whole goal.
    """
    value = F.col(name)
    bucket_window = Window.partitionBy("goal", "step").orderBy(
        F.asc_nulls_first("risk")
    )
    goal_window = Window.partitionBy("goal").orderBy("step")
    per_risk_df = ordered.with_range_id(per_risk_df, "risk", bounds, "step")
    carry_over_df = (
        per_risk_df.withColumn(name, accumulate(value, bucket_window))
        .groupBy("goal", "step")
        .agg(F.max_by(name, "risk").alias(name))
        .withColumns(
            {
                name: accumulate(value, goal_window),
                "_next": F.lead("step", 1, len(bounds)).over(goal_window),
            }
        )
        .where("step < _next")
        .selectExpr("goal", "explode(sequence(step + 1, _next)) AS step", name)
    )
    return per_risk_df.unionByName(carry_over_df, allowMissingColumns=True).select(
        "goal",
        "step",
        F.coalesce("risk", F.lit(-math.inf)).alias("_from"),
        F.lead("risk", 1, math.inf).over(bucket_window).alias("_below"),
        accumulate(value, bucket_window).alias(name),
    )


def _compare_by_risk_desc(one: Column, other: Column) -> Column:
    def sort_key(product: Column) -> Column:
        return F.struct(
            (-product["risk"]).alias("caution"), product["product_id"].alias("id")
        )

    return F.when(sort_key(one) < sort_key(other), -1).otherwise(1)
