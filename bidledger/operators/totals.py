"""Generic filter, aggregation and ranking operators, parameterized by keys and measure.

Every ranking breaks ties by its keys and puts nulls last, so results never depend on partitioning.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.operators.joins import sized_join

MAX_BROADCAST_KEYS = 10_000


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where all of ``columns`` are non-null. Unlike ``dropna``, this keeps NaN."""
    return df.filter(
        reduce(operator.and_, (F.col(name).isNotNull() for name in columns))
    )


def sum_by(
    df: DataFrame, keys: Sequence[str], measure: str, total_col: str = "total"
) -> DataFrame:
    """Sum ``measure`` per group. Null keys form groups, and a group with only null values sums to null."""
    return df.groupBy(*keys).agg(F.sum(measure).alias(total_col))


def most_frequent(column: str, count_col: str = "count") -> Column:
    """Build an aggregate for the mode of values pre-counted in ``count_col``. Ties go to the lowest value."""
    return F.min(F.struct(-F.col(count_col), column))[column].alias(column)


def descending_order(measure: str, ties: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``measure`` descending, then ``ties`` ascending, all with nulls last."""
    return [F.desc_nulls_last(measure), *(F.asc_nulls_last(name) for name in ties)]


def sort_totals(df: DataFrame, total_col: str, ties: Sequence[str]) -> DataFrame:
    """Sort rows by ``total_col`` descending, using ``ties`` as tie-breakers."""
    return df.orderBy(*descending_order(total_col, ties))


def top_n_rows(df: DataFrame, measure: str, n: int, ties: Sequence[str]) -> DataFrame:
    """Return the top ``n`` rows by ``measure``. Each task keeps ``n`` rows, which avoids a full sort."""
    return sort_totals(df, measure, ties).limit(n)


def top_n_groups(
    df: DataFrame, keys: Sequence[str], measure: str, n: int, total_col: str = "total"
) -> DataFrame:
    """Return the ``n`` groups with the largest sum of ``measure``."""
    return top_n_rows(sum_by(df, keys, measure, total_col), total_col, n, keys)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def join_group_keys(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Semi-join ``df`` on ``key`` to ``groups``, such as a table of totals. Null keys never match."""
    return sized_join(df, groups.select(key), [key], "left_semi")


def join_top_keys(df: DataFrame, key: str, measure: str, n: int) -> DataFrame:
    """Return rows whose ``key`` is among the top ``n`` by sum of ``measure``.

    The null key is ranked like any other, but matches no rows in the join.
    """
    top_keys = top_n_groups(df, [key], measure, n).select(key)
    if n > MAX_BROADCAST_KEYS:
        return join_group_keys(df, top_keys, key)
    return df.join(F.broadcast(top_keys), key, "left_semi")
