import pyarrow as pa
from pyspark.sql import functions as F

from bidledger.llm.rows import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    map_texts,
    configure_arrow_batch_size,
)


def test_arrow_batch_size_is_limited_by_default(spark):
    spark.conf.unset(BATCH_BYTES_CONF)
    configure_arrow_batch_size(spark)
    batch_bytes = F.arrow_udf(lambda batch: pa.repeat(batch.nbytes, len(batch)), "long")
    texts = spark.range(200, numPartitions=1).select(
        F.lpad(F.col("id").cast("string"), 100_000, "x").alias("text")
    )
    assert (
        texts.select(batch_bytes("text").alias("bytes")).agg(F.max("bytes")).first()[0]
        < 1.1 * BATCH_BYTES
    )


def test_custom_batch_size_is_preserved_and_oversized_texts_are_not_truncated(
    spark, configure
):
    configure({BATCH_BYTES_CONF: "1000"})
    length = map_texts(
        F.repeat(F.lit("x"), F.col("id").cast("int")),
        lambda: lambda texts: [*map(len, texts)],
        "long",
    )
    assert [
        size for (size,) in spark.range(0, 15_000, 5000, 1).select(length).collect()
    ] == [0, 5000, 10_000]
    assert spark.conf.get(BATCH_BYTES_CONF) == "1000"
