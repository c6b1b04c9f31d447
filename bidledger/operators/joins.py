"""Join strategies that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.storage.workspace import materialize, materialize_measuring

BROADCAST_BYTES_CONF = "spark.bidledger.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
HOT_KEY_SHARE = 0.001
TILE_ROWS = 256
FILTER_ROW_BYTES = 32


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Lazily join ``df`` to ``lookup_df``, which must be unique on ``keys``, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits skewed
    partitions. It only splits a join whose shuffles are not used by another operator, which rules out the usual
    join of a DataFrame to its own aggregate. The null-safe comparison gives the join its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


class SizedTable:
    """An eagerly materialized lookup ``table`` with its size, row count and any extra metrics in ``metric_exprs``."""

    def __init__(self, lookup_df: DataFrame, **metric_exprs: Column):
        size_bytes = F.sum(F.octet_length(F.to_json(F.struct(*lookup_df.columns))))
        self.table, self.measured = materialize_measuring(
            lookup_df, bytes=size_bytes, rows=F.count("*"), **metric_exprs
        )

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join a wide ``df`` to the table, which must be unique on ``keys``, avoiding a shuffle where possible.

        Uses a broadcast join for tables up to ``spark.bidledger.maxBroadcastBytes``, and a salted join otherwise.
        Null keys never match.
        """
        if (self.measured["bytes"] or 0) <= _broadcast_limit(df):
            return df.join(F.broadcast(self.table), list(keys), how)
        return salted_join(df, self.table, keys, how)


def _broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
    )


def sized_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a single-use ``SizedTable``. Filter ``df`` first: a salted join blocks predicate pushdown."""
    return SizedTable(lookup_df).join(df, keys, how)


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, lookup_hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by its 64-bit ``key_hash`` into possible matches and definite non-matches, without shuffling it.

    The ``hash`` column of ``lookup_hashes`` is broadcast as a Bloom filter, in which each value sets three bits of
    one word. ``spark.bidledger.maxBroadcastBytes`` caps the number of words, so adding more hashes only
    increases the false positive rate.
    """
    num_words = max(_broadcast_limit(df) // FILTER_ROW_BYTES, 1)
    words = lookup_hashes.groupBy(F.pmod("hash", num_words).alias("_word")).agg(
        F.bit_or(_bits(F.col("hash"))).alias("_bits")
    )
    words = F.broadcast(materialize(words))
    missing_bits = _bits(key_hash).bitwiseAND(F.bitwise_not("_bits"))
    might_contain = (F.pmod(key_hash, num_words) == F.col("_word")) & (
        missing_bits == 0
    )
    return df.join(words, might_contain, "left_semi"), df.join(
        words, might_contain, "left_anti"
    )


def _bits(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in (46, 52, 58)
    )
    mask1, mask2, mask3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return mask1.bitwiseOR(mask2).bitwiseOR(mask3)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left-sided shuffle join, salting each hot key of ``df`` across all partitions.

    A first pass over the join keys finds at most ``1 / HOT_KEY_SHARE`` hot keys, and only their rows in
    ``lookup_df`` are replicated. The salt comes from the input partition id: unlike a random number it is
    stable across task retries, and unlike a row hash it also separates duplicate rows.
    """
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        df.select(key_hash.alias("key"))
        .stat.freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = F.when(key_hash.isin(hot_hashes), 4 * num_partitions).otherwise(1)
    salted = df.withColumn("_salt", F.spark_partition_id() % num_buckets)
    replicated = lookup_df.withColumn("_salt", explode_salt_buckets(num_buckets))
    return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], size_column: str
) -> DataFrame:
    """Run a many-to-many inner join, splitting large key groups into tiles that are spread across tasks.

    On both sides, ``size_column`` must hold the same estimate of how many rows ``right`` has for the key.
    Those rows are split into tiles of about ``TILE_ROWS``, and each left row is replicated to every tile. The join
    always shuffles to a fixed partition count: a broadcast would leave a group's entire output in the task that
    holds it, and so would coalescing partitions based on their small input size.
    """
    num_tiles = num_salt_buckets(F.col(size_column), TILE_ROWS)
    tiled_right = right.withColumn(
        "_tile", F.pmod(F.hash(*right.columns), num_tiles)
    ).drop(size_column)
    replicated_left = left.withColumn("_tile", explode_salt_buckets(num_tiles))
    replicated_left, tiled_right = (
        repartition_for_fanout(df, *keys, "_tile")
        for df in (replicated_left, tiled_right)
    )
    return replicated_left.join(tiled_right.hint("merge"), [*keys, "_tile"]).drop(
        "_tile"
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, with an explicit partition count to prevent AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def num_salt_buckets(row_count: Column, rows_per_bucket: int) -> Column:
    """Return the number of salt buckets needed for ``row_count`` rows, with a minimum of one."""
    return F.greatest(F.ceil(row_count / rows_per_bucket).cast("int"), F.lit(1))


def explode_salt_buckets(num_buckets: Column) -> Column:
    """Replicate a row once for each salt value from 0 to ``num_buckets - 1``."""
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))
