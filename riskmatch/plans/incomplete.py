"""Provisional advice for requests whose profile has missing or invalid values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmatch.functions.features import get_validation_rules
from riskmatch.models.network import Scorer
from riskmatch.operators.matching import ProductCatalogue
from riskmatch.operators.quantiles import lower_medians
from riskmatch.operators.scoring import SCORE_COL, with_scores
from riskmatch.schemas import (
    DOUBLE,
    LONG,
    PROFILE_SCHEMA,
    STRING,
    create_local_df,
    build_schema,
)
from riskmatch.sources.dataset import Dataset
from riskmatch.sources.files import new_work_folder
from riskmatch.sources.tables import write_tables

FILL_VALUES_SCHEMA = build_schema(column_name=STRING, fill_value=DOUBLE, n_values=LONG)


def compute_fill_values(needs: DataFrame) -> dict[str, tuple[float | None, int]]:
    """Return the lower median and count of the valid values in each profile column.

    Unlike the mean, the lower median is robust to outliers and is always an observed value, so
    binary flags stay binary.
    """
    valid_cols = {
        name: F.when(~_has_invalid_values(name), F.col(name).cast("double"))
        for name in PROFILE_SCHEMA.names
    }
    return lower_medians(needs.withColumns(valid_cols).select(PROFILE_SCHEMA.names))


def impute_invalid_values(
    needs: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Select requests with invalid values, impute them and list the columns in `filled_columns`."""
    invalid_names = F.array_compact(
        F.array(
            *(F.when(_has_invalid_values(name), name) for name in PROFILE_SCHEMA.names)
        )
    )
    fill_cols = {
        field.name: F.lit(fill_values[field.name]).cast(field.dataType)
        for field in PROFILE_SCHEMA
    }
    imputed_cols = {
        name: F.when(_has_invalid_values(name), fill_cols[name]).otherwise(F.col(name))
        for name in fill_cols
    }
    incomplete_df = needs.where(_has_invalid_values(*PROFILE_SCHEMA.names))
    return incomplete_df.withColumns({"filled_columns": invalid_names, **imputed_cols})


def write_provisional_advice(
    needs: DataFrame, products: DataFrame, model: Scorer, output_dir: str
) -> DataFrame:
    """Write the `provisional_advice` and `fill_values` tables and return the advice.

    The score and product count are null if a column has no valid values or the score overflows.
    """
    fill_stats = compute_fill_values(needs)
    imputed_df = impute_invalid_values(
        needs, {name: value for name, (value, _) in fill_stats.items()}
    )
    product_counts_df = ProductCatalogue(products).count(
        with_scores(imputed_df, {SCORE_COL: model})
    )
    n_products = F.when(F.col(SCORE_COL).isNotNull(), F.col("n_products")).alias(
        "n_products"
    )
    records = [
        dict(zip(FILL_VALUES_SCHEMA.names, (name, *stats)))
        for name, stats in fill_stats.items()
    ]
    advice_df, _ = write_tables(
        output_dir,
        provisional_advice=product_counts_df.select(
            "id", "client_id", "filled_columns", SCORE_COL, n_products
        ),
        fill_values=create_local_df(needs.sparkSession, records, FILL_VALUES_SCHEMA),
    )
    return advice_df


def _has_invalid_values(*col_names: str) -> Column:
    return F.expr(
        " OR ".join(
            rule for name in col_names for rule in get_validation_rules(name).values()
        )
    )


def advise_incomplete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests with invalid values using median imputation and match them to products.

    This gives the client a provisional result while the form is returned for correction. It is
    stored separately from regular advice, uses no quota and does not modify the request table.
    """
    dataset = Dataset(spark, data_dir)
    work_dir = new_work_folder(spark, "incomplete")
    return write_provisional_advice(
        dataset["needs"], dataset["products"], dataset.model(), work_dir
    )
