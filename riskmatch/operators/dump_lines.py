"""Parse text exports of the request table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from riskmatch.operators.evaluation import with_columns_no_pushdown
from riskmatch.schemas import DOUBLE, NEEDS_SCHEMA

REQUIRED_COLUMNS = ("id", "client_id")

_DECIMAL_PATTERN = r"\A-?[0-9]++(\.[0-9]++)?\z"
_INTEGER_PATTERN = r"\A-?[0-9]++(\.0++)?\z"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the comma-separated fields of each `line` into the request columns, by position.

    A valid field is empty or a plain decimal number; integer columns require a whole number in
    range. For invalid lines, `reason` holds the first error and all request columns are null.
    """
    num_fields = len(NEEDS_SCHEMA.fields)
    split_df = lines_df.withColumn("_fields", F.split("line", ",", num_fields + 1))
    trimmed_df = split_df.selectExpr(
        "*",
        *(
            f"btrim(get(_fields, {i}), ' \\t\\r') AS _{name}"
            for i, name in enumerate(NEEDS_SCHEMA.names)
        ),
    )
    typed_df = trimmed_df.selectExpr(
        "*", *(f"{_value(field)} AS {field.name}" for field in NEEDS_SCHEMA.fields)
    )
    error_cases = [
        "WHEN line IS NULL OR line = '' THEN 'empty_line'",
        f"WHEN size(_fields) != {num_fields} THEN 'wrong_field_count'",
        *(f"WHEN _{name} = '' THEN 'missing_{name}'" for name in REQUIRED_COLUMNS),
        *(
            f"WHEN _{name} != '' AND {name} IS NULL THEN 'bad_{name}'"
            for name in NEEDS_SCHEMA.names
        ),
    ]
    validated_df = with_columns_no_pushdown(
        typed_df, {"reason": F.expr(f"CASE {' '.join(error_cases)} END")}
    )
    value_exprs = (
        f"if(reason IS NULL, {name}, NULL) AS {name}" for name in NEEDS_SCHEMA.names
    )
    return validated_df.selectExpr(*lines_df.columns, *value_exprs, "reason")


def _value(field: StructField) -> str:
    """Build SQL that casts a field to its type, giving null if it is empty or invalid."""
    raw_col = f"_{field.name}"
    if field.dataType == DOUBLE:
        return f"if({raw_col} RLIKE r'{_DECIMAL_PATTERN}', double({raw_col}), NULL)"
    integer_sql = f"try_cast(substring_index({raw_col}, '.', 1) AS {field.dataType.simpleString()})"
    return f"if({raw_col} RLIKE r'{_INTEGER_PATTERN}', {integer_sql}, NULL)"
