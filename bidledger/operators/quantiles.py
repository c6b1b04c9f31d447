"""Exact quantiles per group, without sorting a group's rows in one task.

A quantile is specified by a fraction q and is the value at 1-based rank ceil(q * n) among the group's n
non-null values in ascending order. ``MEDIAN`` instead selects the mean of the two middle values.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from bidledger.operators.joins import sized_join
from bidledger.operators.totals import filter_not_null

MEDIAN = "median"
SKETCH_ACCURACY = 10_000

Quantile = Fraction | str


def build_histogram(df: DataFrame, keys: Sequence[str], value: str) -> GroupedData:
    """Return each group's distinct non-null values and their counts (``copies``), to aggregate with ``quantile``.

    Rows are pre-aggregated by value, so the window processes only a group's distinct values.
    """
    counts = (
        filter_not_null(df, value)
        .groupBy(*keys, value)
        .agg(F.count("*").alias("copies"))
    )
    window = Window.partitionBy(*keys)
    window_counts = {
        "size": F.sum("copies").over(window),
        "reached": F.sum("copies").over(window.orderBy(value)),
    }
    return counts.withColumns(window_counts).groupBy(*keys)


def quantile(value: str, q: Quantile) -> Column:
    """Return an aggregate expression for quantile ``q`` over the output of ``build_histogram``."""
    cumulative_count = F.col("reached")
    size = F.col("size")

    def min_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col(value)))

    if q == MEDIAN:
        return (
            min_where(2 * cumulative_count >= size).cast("double")
            + min_where(2 * cumulative_count > size)
        ) / 2
    return min_where(cumulative_count * q.denominator >= size * q.numerator)


def discrete_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, **quantiles: Quantile
) -> DataFrame:
    """Return each group's ``size`` and the named quantiles of a low-cardinality column, such as days."""
    quantile_exprs = [quantile(value, q).alias(name) for name, q in quantiles.items()]
    return build_histogram(df, keys, value).agg(
        F.sum("copies").alias("size"), *quantile_exprs
    )


def continuous_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    accuracy: int = SKETCH_ACCURACY,
    **quantiles: Quantile,
) -> DataFrame:
    """Compute quantiles like ``discrete_quantiles``, but for a high-cardinality double column.

    A sketch with a guaranteed rank error first bounds each quantile to an interval. Values outside the intervals
    are then rounded down to the upper bound of the preceding one. This preserves the rank of every value inside
    an interval, so the result is exact, while the histogram shrinks to about 8 / accuracy of the group for
    each quantile. ``df`` is scanned twice, so pass a materialized DataFrame.
    """
    margin = 4 / accuracy
    targets = sorted({0.5 if q == MEDIAN else float(q) for q in quantiles.values()})
    percentiles = [
        bound
        for target in targets
        for bound in (max(target - margin, 0.0), min(target + margin, 1.0))
    ]
    # Sketches depend on merge order. The join materializes them, so all tasks see the same bounds.
    non_null_df = filter_not_null(df, value).select(
        *keys, value, F.struct(*keys).alias("_group")
    )
    bounds = non_null_df.groupBy("_group").agg(
        F.percentile_approx(value, percentiles, accuracy).alias("brackets")
    )
    with_bounds = sized_join(non_null_df, bounds, ["_group"])

    binned_value = F.lit(float("-inf"))
    for index in range(len(targets)):
        lower_bound = F.col("brackets")[2 * index]
        upper_bound = F.col("brackets")[2 * index + 1]
        binned_value = F.when(
            F.col(value) >= lower_bound, F.least(F.col(value), upper_bound)
        ).otherwise(binned_value)
    return discrete_quantiles(
        with_bounds.withColumn(value, binned_value), keys, value, **quantiles
    )
