import math
import random
import statistics
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from bidledger.operators.ordering import add_global_rank, add_running_sums
from bidledger.operators.quantiles import (
    MEDIAN,
    continuous_quantiles,
    discrete_quantiles,
)
from tests.support import assert_same_rows, final_plan

QUANTILES = {"low": Fraction(1, 4), "middle": MEDIAN, "high": Fraction(9, 10)}


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    return {
        **{
            f"size {size}": [rng.random() for _ in range(size)] for size in range(1, 45)
        },
        "spread": [rng.lognormvariate(0, 3) - 1 for _ in range(20_000)],
        "tied": [rng.choice([1.0, 1.0, rng.random() * 2]) for _ in range(5_001)],
        "two halves": [0.0, 7.0] * 500,
        None: [2.0, 1.0],
    }


def create_grouped_values_df(spark, groups):
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    return spark.createDataFrame(
        [*rows, ("only nulls", None)], "key string, value double"
    ).repartition(5)


def exact_quantiles(groups):
    def quantile(values, q):
        return sorted(values)[math.ceil(q * len(values)) - 1]

    return [
        (
            key,
            len(values),
            quantile(values, QUANTILES["low"]),
            statistics.median(values),
            quantile(values, QUANTILES["high"]),
        )
        for key, values in groups.items()
    ]


def test_discrete_quantiles_are_exact(spark, groups):
    actual = discrete_quantiles(
        create_grouped_values_df(spark, groups), ["key"], "value", **QUANTILES
    )
    assert_same_rows(actual, exact_quantiles(groups))


@pytest.mark.parametrize("accuracy", [5, 50, 200, 10_000])
def test_continuous_quantiles_are_exact_regardless_of_sketch_accuracy(
    spark, groups, accuracy
):
    actual = continuous_quantiles(
        create_grouped_values_df(spark, groups), ["key"], "value", accuracy, **QUANTILES
    )
    assert_same_rows(actual, exact_quantiles(groups))


def test_running_sums_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    amounts = [
        rng.choice([None, Decimal(rng.randint(-(10**17), 10**17)) / 100])
        for _ in range(500)
    ]
    df = spark.createDataFrame(
        rng.sample(list(enumerate(amounts)), 500), "id int, amount decimal(18,2)"
    )

    actual = add_running_sums(df, ["id"], spent=F.col("amount"))

    expected = list(accumulate((amount or Decimal(0) for amount in amounts)))
    assert_same_rows(
        actual, [(i, amounts[i], expected[i], expected[-1]) for i in range(500)]
    )
    assert "SinglePartition" not in final_plan(actual)


def test_global_rank_is_unique_and_consecutive(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert_same_rows(
        add_global_rank(spark.range(300), [F.desc("id")]),
        [(i, 300 - i) for i in range(300)],
    )
