"""Shared helpers for corpus operators: batched text UDFs, and applying per-row decisions to documents."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bidledger.operators.joins import SizedTable

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024
SLICE_BYTES = 1024 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it is stored in too few row groups to use every core; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if (
        size_bytes < parallelism * ROW_GROUP_BYTES
        and 0 < len(df.inputFiles()) < parallelism
    ):
        return df.repartition(parallelism)
    return df


def or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to ``BATCH_BYTES``, unless the session already configures one.

    Every running task holds several copies of a batch off-heap. A text larger than the limit is not split.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def iter_slices(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``target_bytes`` each, without splitting any string."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    _, starts = np.unique((np.cumsum(sizes) - sizes) // target_bytes, return_index=True)
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def map_texts(
    text: Column,
    init_task: Callable[[], Callable[[list[str]], Sequence]],
    return_type: str,
) -> Column:
    """Compute a column of type ``return_type`` with an Arrow UDF that processes about 1 MB of text at a time.

    Each task calls ``init_task`` once, then applies the returned function to lists of texts. Nulls are passed
    as empty strings, and invalid UTF-8 bytes as the replacement character.
    """
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_texts = init_task()
        for batch in batches:
            for texts in iter_slices(batch):
                yield pa.array(process_texts(texts.to_pylist()), arrow_type)
                # Arrow retains freed buffers and Spark reuses the worker, so release the memory for later stages.
                pa.default_memory_pool().release_unused()

    # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF for a filter on its result.
    return F.arrow_udf(process_batches, spark_type).asNondeterministic()(
        F.make_valid_utf8(or_empty(text))
    )


def row_key(doc_id: str, *content_cols: str) -> Column:
    """Build a non-null key from the id and a content hash, which distinguishes different rows with the same id."""
    digests = (F.xxhash64(name, F.col(name).isNull()) for name in content_cols)
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(*digests).alias("content"))


def replicate_documents(
    docs: DataFrame, key: Column, decisions: DataFrame
) -> DataFrame:
    """Return the requested number of copies of each document, with exactly the input columns.

    Rows that share a ``key`` are one document. Summed by key, ``decisions`` must give the number of ``rows`` a
    document has in ``docs`` and the number of ``copies`` to output.
    """
    row_count = F.col("rows")
    copy_count = F.col("copies")
    changes = decisions.groupBy("key").agg(
        F.sum(row_count).alias("rows"), F.sum(copy_count).alias("copies")
    )
    changes = SizedTable(
        changes.where((row_count != 1) | (copy_count != 1)),
        shared=F.count_if((row_count > 1) & (copy_count > 0)),
    )
    joined = changes.join(
        docs.select(F.struct("*").alias("doc"), key.alias("key")), ["key"], "left"
    )
    joined = joined.fillna({"rows": 1, "copies": 1}).where(copy_count > 0)
    if changes.measured["shared"]:
        joined = joined.where(row_count == 1).union(
            joined.where(row_count > 1).dropDuplicates(["key"])
        )
    return joined.select("doc", F.explode(F.sequence(F.lit(1), copy_count))).select(
        "doc.*"
    )
