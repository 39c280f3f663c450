"""Pass input columns through an operator without name collisions with its working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def nest_input_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest all input columns in a `carried` struct and add the working columns alongside it."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(struct("*").alias("carried"), *aliased_cols)


def restore_input_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unnest the input columns and append `result_cols`, which replace inputs of the same name."""
    input_cols = [
        c for c in df.schema["carried"].dataType.names if c.lower() not in result_cols
    ]
    return df.select(*(col("carried")[c].alias(c) for c in input_cols), *result_cols)
