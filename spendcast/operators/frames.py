"""Schema-agnostic helpers for combining and projecting DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_origin(dfs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`union_by_name`, adding a leading ``origin`` column that names each row's source DataFrame."""
    return union_by_name(
        *(df.select(lit(name).alias("origin"), "*") for name, df in dfs_by_name.items())
    )


def select_without_inlining(
    df: DataFrame, keep: Sequence[str], columns: Mapping[str, Column]
) -> DataFrame:
    """Select ``keep`` and add the expensive ``columns``, evaluating each once per row.

    Wrapping them in a one-row generator stops Spark from inlining them into every filter or lambda that uses them.
    """
    row = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(*keep, inline(array(row)))
