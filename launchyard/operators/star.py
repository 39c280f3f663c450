"""Union, join and summarise the star schema tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from launchyard.model import DIMENSIONS, LAUNCHES, Table
from launchyard.operators.skew import find_hot_keys, lookup
from launchyard.sources.tables import fits_broadcast

TableReader = Callable[[Table], DataFrame]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_table_name(dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Union one DataFrame per table, adding `table_name` as the first column."""
    return union_all(
        df.select(lit(table.name).alias("table_name"), "*") for table, df in dfs.items()
    )


def unpivot_dimension_keys(dimensions: Sequence[Table]) -> Column:
    """Unpivot a row's dimension keys to one `(table_name, key_value)` row each."""
    entries = ", ".join(f"'{table.name}', {table.key}" for table in dimensions)
    return expr(f"stack({len(dimensions)}, {entries}) AS (table_name, key_value)")


def read_dimension_keys(read: TableReader, dimensions: Sequence[Table]) -> DataFrame:
    """Return `(table_name, key_value)` for every row of the given dimensions."""
    return union_with_table_name(
        {t: read(t).selectExpr(f"{t.key} AS key_value") for t in dimensions}
    )


def count_keys(**sources: DataFrame) -> DataFrame:
    """Count each `(table_name, key_value)`, with one count column named after each source.

    Uses a single aggregation instead of joins, so hot keys are reduced before the only shuffle.
    """
    combined = union_all(
        keys_df.withColumn("source", lit(index))
        for index, keys_df in enumerate(sources.values())
    )
    return combined.groupBy("table_name", "key_value").agg(
        *(
            count_if(col("source") == index).alias(name)
            for index, name in enumerate(sources)
        )
    )


def enrich_launches(read: TableReader, attributes: Sequence[str]) -> DataFrame:
    """Left-join the given dimension attributes onto launches; unmatched keys yield nulls."""
    enriched = launches = read(LAUNCHES)
    dimension_dfs = {
        dimension.key: read(dimension).select(dimension.key, *selected_cols)
        for dimension in DIMENSIONS
        if (
            selected_cols := [
                column for column in attributes if column in dimension.columns
            ]
        )
    }
    shuffle_keys = [
        [key] for key, df in dimension_dfs.items() if not fits_broadcast(df)
    ]
    get_hot_keys = cache(lambda: find_hot_keys(launches, *shuffle_keys))
    for key, df in dimension_dfs.items():
        enriched = lookup(
            enriched, df, [key], spread_by="launch_id", keys_from=get_hot_keys
        )
    return enriched.select(*LAUNCHES.columns, *attributes)


def summarise_tables(read: TableReader, tables: Sequence[Table]) -> DataFrame:
    """Return each table's row count, key range and null count, excluding load timestamps."""

    def summarise_table(table: Table) -> DataFrame:
        columns = [column for column in table.columns if column != "last_updated_db"]
        return read(table).selectExpr(
            "count(*) AS row_count",
            f"min({table.key}) AS min_key",
            f"max({table.key}) AS max_key",
            f"{' + '.join(f'count_if({column} IS NULL)' for column in columns)} AS null_values",
        )

    return union_with_table_name({table: summarise_table(table) for table in tables})
