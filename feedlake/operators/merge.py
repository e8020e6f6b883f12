"""Row-level merge operations, expressed as transformations that produce a table's new contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from feedlake.operators.joins import join_dimension


def get_new_rows(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not yet in the target.

    Null source keys are dropped. Unlike with SQL's NOT IN, a null target key excludes no rows.
    """
    has_key = col(key).isNotNull()
    return source.filter(has_key).join(
        target.filter(has_key).select(key), key, "left_anti"
    )


def increment(
    target: DataFrame, deltas: DataFrame, key: str, counter: str, by: str
) -> DataFrame:
    """Sum the deltas per key and add the total to `counter` in every matching target row.

    Null counters stay null, a null delta makes a counter null, and unmatched rows are unchanged.
    """
    total = when(count(by) == count("*"), F.sum(by)).alias("_gain")
    totals = deltas.groupBy(key).agg(total, count("*").alias("_matches"))
    incremented = col(counter) + when(isnull("_matches"), 0).otherwise(col("_gain"))
    return (
        join_dimension(target, totals, key, "left")
        .withColumn(counter, incremented)
        .select(*target.columns)
    )


def overwrite(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Update matching target rows with the source's non-key columns, including nulls.

    No rows are inserted. The job fails if a target row matches multiple source rows.
    """
    columns = [name for name in source.columns if name != key]
    new_values = (first(name).alias(f"_new_{name}") for name in columns)
    source_by_key = source.groupBy(key).agg(*new_values, count("*").alias("_matches"))
    duplicate_key_error = raise_error(
        concat(lit(f"several source rows have {key} "), col(key))
    )
    match_count = coalesce("_matches", lit(0))

    def merge_column(name: str) -> Column:
        new = when(match_count > 1, duplicate_key_error).when(
            match_count == 1, col(f"_new_{name}")
        )
        return new.otherwise(col(name))

    joined = join_dimension(target, source_by_key, key, "left")
    return joined.withColumns({name: merge_column(name) for name in columns}).select(
        *target.columns
    )


def carry_changes(
    target: DataFrame, before: DataFrame, after: DataFrame, key: str
) -> DataFrame:
    """Apply the diff between another writer's `before` and `after` snapshots to the target.

    Deletes and column-level updates are applied, and new rows are inserted unless already in the
    target. All other target values are preserved. Each input must have one row per key.
    """
    columns = [name for name in target.columns if name != key]
    snapshots = {"own": target, "old": before, "new": after}
    current, old, new = (
        snapshots[name].select(key, struct(*columns).alias(name)) for name in snapshots
    )
    joined = current.join(old, key, "full").join(new, key, "full")
    retained = joined.filter("old IS NULL OR own IS NOT NULL AND new IS NOT NULL")

    def merge_column(name: str) -> Column:
        current, old, new = (col(alias)[name] for alias in snapshots)
        is_changed = isnotnull("old") & ~old.eqNullSafe(new)
        return when(isnull("own") | is_changed, new).otherwise(current).alias(name)

    return retained.select(key, *map(merge_column, columns))


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: list[str],
    update_columns: list[str],
    only_if: Column | None = None,
) -> DataFrame:
    """Insert unmatched source rows and update the `update_columns` of matched target rows.

    Both inputs must have the same columns and one row per non-null key. `only_if` is an update
    condition that can reference the target row as `old` and the source row as `new`. The added
    `change` column marks each row as 'inserted', 'updated' or 'kept'.
    """
    columns = [name for name in target.columns if name not in key]
    old = target.dropna(subset=key).select(*key, struct(*columns).alias("old"))
    new = source.dropna(subset=key).select(*key, struct(*columns).alias("new"))
    is_insert = col("old").isNull()
    is_update = col("new").isNotNull() & (lit(True) if only_if is None else only_if)

    def merge_column(name: str) -> Column:
        use_source = is_insert | is_update if name in update_columns else is_insert
        return (
            when(use_source, col("new")[name]).otherwise(col("old")[name]).alias(name)
        )

    change_type = (
        when(is_insert, "inserted").when(is_update, "updated").otherwise("kept")
    )
    merged = old.join(new, key, "full").select(
        *key, *map(merge_column, columns), change_type.alias("change")
    )
    # Null keys never match and would skew the join into one task, so these rows bypass it.
    null_key_rows = target.filter(" OR ".join(f"`{name}` IS NULL" for name in key))
    return null_key_rows.withColumn("change", lit("kept")).unionByName(merged)
