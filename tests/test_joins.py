import pytest
from pyspark.sql import functions as F

from bidledger.operators.joins import (
    BROADCAST_BYTES_CONF,
    lookup_join,
    salted_join,
    sized_join,
    tiled_join,
)
from bidledger.operators.totals import top_n_per_group
from tests.support import assert_same_rows, final_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FIXED_PARTITIONS_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where 50% of rows have join key 0 and 10% have a null key."""
    join_key = F.expr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 1000 END"
    )
    return spark.range(32_000, numPartitions=32).withColumn("key", join_key)


@pytest.fixture
def table(spark):
    return spark.range(0, 1000, 3).selectExpr("id AS key", "-id AS label")


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_lookup_join_matches_null_keys(skewed):
    joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert joined.columns == ["id", "key", "count"]
    assert joined.filter("key IS NULL AND count = 3200").count() == 3200


def test_lookup_join_allows_aqe_skew_join_between_aggregations_on_join_key(
    skewed, configure
):
    configure(
        {
            **NO_BROADCAST_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert "skew=true" in final_plan(
        joined.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, table, configure, how):
    configure(NO_BROADCAST_CONF)
    assert_same_rows(
        salted_join(skewed, table, ["key"], how), skewed.join(table, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    skewed, table, configure
):
    configure(FIXED_PARTITIONS_CONF)
    duplicates = skewed.select("key")
    assert largest_partition_fraction(duplicates.join(table, "key", "left")) > 0.5
    assert (
        largest_partition_fraction(salted_join(duplicates, table, ["key"], "left"))
        < 0.25
    )


def test_sized_join_broadcasts_only_within_size_threshold(skewed, table, configure):
    configure(NO_BROADCAST_CONF)
    assert "BroadcastHashJoin" in final_plan(sized_join(skewed, table, ["key"]))
    configure({BROADCAST_BYTES_CONF: "1000"})
    assert "Broadcast" not in final_plan(sized_join(skewed, table, ["key"]))


def test_tiled_join_distributes_large_group_across_partitions(spark, configure):
    configure(FIXED_PARTITIONS_CONF)
    members = spark.range(4000).withColumns(
        {"group": F.lit(1) + F.col("id") * 0, "size": F.lit(4000)}
    )
    pairs = tiled_join(
        members.filter("id < 50"),
        members.withColumnRenamed("id", "other"),
        ["group"],
        "size",
    )
    assert pairs.count() == pairs.distinct().count() == 50 * 4000
    assert largest_partition_fraction(pairs) < 0.4


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    top_rows = top_n_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert "row_number(), 2, Partial" in final_plan(top_rows)
    assert_same_rows(top_rows.filter("key = 0"), [(31998, 0, 1), (31996, 0, 2)])
