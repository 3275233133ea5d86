"""Skew-tolerant joins for data in which one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def join_aggregates(
    df: DataFrame, aggregates_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to aggregates grouped by ``key``, using null-safe key equality.

    Adaptive query execution splits a hot key across tasks, but only if both sides come directly
    from a shuffle. Aggregates already partitioned by the key would skip their shuffle and so pin
    all rows of a hot key to one task. Wrapping the key in a struct forces a new shuffle, and
    prepending its hash gives the join's sort a cheap, evenly distributed first column.
    """
    columns = ", ".join(key)
    join_cols = {
        "_key_hash": expr(f"xxhash64({columns})"),
        "_key": expr(f"struct({columns})"),
    }
    right_df = aggregates_df.withColumns(join_cols).drop(*key)
    return (
        df.withColumns(join_cols).join(right_df, list(join_cols), how).drop(*join_cols)
    )


def join_on(
    left_df: DataFrame,
    left_key: Sequence[str],
    right_df: DataFrame,
    right_key: Sequence[str],
    how: str,
) -> DataFrame:
    """Join on keys given as SQL expressions over each side's own columns. Nulls never match.

    As in ``join_aggregates``, a hash of the key leads the sort and gives both sides a splittable
    shuffle. Here it appears only in the join condition, so neither the hash nor a second copy of
    the key is shuffled. This suits long, high-cardinality keys.
    """
    join_keys = (
        [f"xxhash64({', '.join(parts)})", *parts] for parts in (left_key, right_key)
    )
    return left_df.join(
        right_df, expr(" AND ".join(map("({}) = ({})".format, *join_keys))), how
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by name, as a balanced tree that is cheap to analyse."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))
