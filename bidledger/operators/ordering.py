"""Global ranks and running sums that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Sequence
from decimal import Context, localcontext

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from bidledger.storage.workspace import materialize


def add_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based global rank as ``place``. ``order_by`` must order the rows without ties."""
    return add_running_sums(df, order_by, place=F.lit(1)).drop("final_place")


def add_running_sums(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """For each ``name=expr``, add its running sum as ``name`` and its grand total as ``final_<name>``.

    Rows are range-partitioned by ``order_by``, which must order them without ties. Each partition is summed by
    its own task and offset by the total of the preceding partitions. Nulls count as zero.
    """
    terms = {name: F.coalesce(expr, F.lit(0)) for name, expr in exprs.items()}
    # Materialize the partitions because range bounds are sampled and can differ between evaluations.
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_sums = partitioned.groupBy("_range").agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    offsets, totals = _offsets(partition_sums)

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: F.col(name) + F.sum(term).over(running_window)
        for name, term in terms.items()
    }
    grand_totals = {f"final_{name}": F.lit(total) for name, total in totals.items()}
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns({**running_sums, **grand_totals})
        .drop("_range")
    )


def _offsets(partition_sums: DataFrame) -> tuple[DataFrame, dict]:
    """Return each partition's starting offset and the grand totals. Collects one row per shuffle partition."""
    totals = dict.fromkeys(partition_sums.columns[1:], 0)
    offsets = []
    with localcontext(Context(prec=38)):
        for row in sorted(partition_sums.collect()):
            offsets.append({"_range": row["_range"], **totals})
            totals = {name: total + row[name] for name, total in totals.items()}
    arrow_table = pa.Table.from_pylist(offsets, to_arrow_schema(partition_sums.schema))
    return (
        partition_sums.sparkSession.createDataFrame(arrow_table, partition_sums.schema),
        totals,
    )
