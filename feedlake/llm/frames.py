"""Helpers for adding result columns to DataFrames with arbitrary column names."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline

from feedlake.operators.joins import join_dimension


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except those in `names`, matched case-insensitively."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def with_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    The fields are expanded by a generator, which blocks predicate pushdown for filters on them.
    The struct is therefore evaluated once per row, however its fields are used downstream.
    """
    fields = inline(array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def left_join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Left join to `lookup_df` on its `key` column, nesting the input columns in a `row` struct.

    Lookup columns are null for unmatched rows. The lookup table is broadcast if its measured size
    is small, which avoids shuffling the texts; otherwise hot keys are salted.
    """
    return join_dimension(
        df.select(join_key.alias("key"), F.struct("*").alias("row")),
        lookup_df,
        "key",
        "left",
    )
