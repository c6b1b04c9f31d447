"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, once per epoch, and the resulting stream is split
into blocks. In apportionment terms, a source is a ``party`` and a block slot in the mix is a ``seat``. Seats fill
shards in allocation order, so every shard and every contiguous range of shards is itself a proportional mix.
A source that is too small or too close to its limit to be rounded to whole blocks ends with one partial block.
"""

import math
import random
from collections.abc import Callable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, count, cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.llm.rows import or_empty, row_key, spread, replicate_documents
from bidledger.operators.ordering import add_running_sums
from bidledger.storage.workspace import intermediates

# Limit the number of sources because the per-source plan is built on the driver and broadcast.
MAX_SOURCES = 1_000_000
# With at least this many blocks, rounding to whole blocks changes a source's size by at most about 0.5%.
MIN_ROUNDED_BLOCKS = 200

Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)


class MixPlan(NamedTuple):
    """The result of ``mix_sources``.

    ``documents``: doc_id, source, size, source_size, target, taken (sampled words) and key for each input row.
    ``pieces``: segments for a data loader to read, with shard, seat, source, block, doc_id, first_word and words.
    """

    documents: DataFrame
    pieces: DataFrame


def cycling_weights(*pattern: float) -> Weights:
    """Return a function that assigns the ``pattern`` weights to sources cyclically, in code point order, null last."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def mix_sources(
    docs_df: DataFrame,
    weights: Weights,
    size_ratio: float = 1.0,
    max_repeats: int = 3,
    longest_block: int = 2048,
    fewest_blocks: int = 16_384,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix weighted by ``source``, targeting ``size_ratio`` times the total word count of ``text``.

    No word is sampled more than ``max_repeats`` times. Blocks have ``longest_block`` words, or fewer if needed to
    reach ``fewest_blocks`` blocks. Small or capped sources meet their target to the nearest word; others deviate
    only by block rounding. Each source's documents are repeated evenly, and at most one is truncated.

    Words are split on ASCII whitespace; null or blank text has size 0 and is never sampled. Long texts span
    blocks. Null is a valid source, and sources without a weight are not sampled. Duplicate rows count separately,
    ids may be null or duplicated, and quotient ties go to the earlier source. The result depends on the rows and
    the seed, not on row order. Other columns are ignored, and empty input produces empty output.
    """
    spark = docs_df.sparkSession
    word_count = F.regexp_count(
        or_empty(F.col("text")), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    df = spread(docs_df.select("doc_id", "text", "source"))
    df = df.select(
        _document_key().alias("key"),
        F.col("source").cast("string"),
        word_count.alias("size"),
    )
    with intermediates(spark) as keep:
        df = keep(df.withColumn("row", F.monotonically_increasing_id()))
        sizes = _source_sizes(df)
        weights = weights(list(sizes)) if callable(weights) else weights
        limits = [max_repeats * word_count for word_count in sizes.values()]
        targets = compute_capped_targets(
            [weights.get(name, 0) for name in sizes],
            limits,
            size_ratio * sum(sizes.values()),
        )
        block_size = int(min(max(sum(targets) // fewest_blocks, 1), longest_block))
        lengths = _stream_lengths(
            np.array(targets), np.array(limits, np.int64), block_size
        )
        block_counts = -(-lengths // block_size)
        apportionment = Apportionment(np.array(targets), block_counts)
        total_blocks = int(block_counts.sum())

        plan_df = _build_source_plan(
            spark, sizes, targets, lengths.tolist(), block_counts.tolist(), seed
        )
        df = df.join(plan_df, F.col("source").eqNullSafe(F.col("name")))
        assignments_df = _assign_blocks(
            compute_shard_quotas(
                spark, apportionment, total_blocks, blocks_per_shard
            ).join(plan_df, "party")
        )
        segments_df = _split_at_block_boundaries(df, block_size, seed).join(
            assignments_df, ["party", "block"]
        )
        segments_df = keep(
            segments_df.select(
                "shard",
                "seat",
                "source",
                "block",
                "doc_id",
                "first_word",
                "words",
                "row",
            )
        )

    sampled_words_df = segments_df.groupBy("row").agg(F.sum("words").alias("taken"))
    doc_stats_df = df.join(sampled_words_df, "row", "left").fillna({"taken": 0})
    columns = ("source", "size", "source_size", "target", "taken", "key")
    return MixPlan(
        doc_stats_df.select(F.col("key.id").alias("doc_id"), *columns),
        segments_df.drop("row"),
    )


def apply_mix(docs_df: DataFrame, mix: MixPlan) -> DataFrame:
    """Replicate the rows of ``docs_df`` according to ``mix``, rounding truncated documents to whole copies."""
    copies = F.coalesce(F.round(F.try_divide("taken", "size")), F.lit(0)).cast("int")
    return replicate_documents(
        docs_df,
        _document_key(),
        mix.documents.select("key", F.lit(1).alias("rows"), copies.alias("copies")),
    )


def compute_capped_targets(
    weights: Sequence[float], limits: Sequence[int], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's limit to the other sources."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights cannot be negative")
    weights = [Fraction(weight) for weight in weights]
    targets = [0.0] * len(weights)
    remaining_total = Fraction(total)
    remaining_weight = sum(weights)
    nonzero_indices = (index for index, weight in enumerate(weights) if weight)
    for index in sorted(
        nonzero_indices, key=lambda index: limits[index] / weights[index]
    ):
        target = min(limits[index], remaining_total * weights[index] / remaining_weight)
        targets[index] = float(target)
        remaining_total = remaining_total - target
        remaining_weight = remaining_weight - weights[index]
    return targets


class Apportionment(NamedTuple):
    """Allocates seats in proportion to ``votes``, with each party capped by its entry in ``limits``."""

    votes: np.ndarray
    limits: np.ndarray

    def seats(self, total_seats: int) -> np.ndarray:
        """Count each party's quotients (votes / 1, votes / 3, votes / 5, ...) among the ``total_seats`` highest.

        The cutoff quotient is found by bisection, so runtime does not grow with ``total_seats``.
        """
        limits = np.where(self.votes > 0, self.limits, 0)
        if total_seats >= limits.sum():
            return limits

        def count_seats(cutoff: float) -> np.ndarray:
            # Compare the marginal seat's quotient directly so that equal quotients round consistently.
            base_seats = self.votes // (2 * cutoff)
            return np.minimum(
                base_seats + (self.votes / (2 * base_seats + 1) >= cutoff), limits
            ).astype(np.int64)

        low, high = 0.0, 2 * self.votes.max()
        while low < (middle := (low + high) / 2) < high:
            low, high = (
                (middle, high)
                if count_seats(middle).sum() > total_seats
                else (low, middle)
            )
        allocated = count_seats(high)
        tied = count_seats(low) - allocated
        return allocated + np.diff(
            np.minimum(np.cumsum(tied), total_seats - allocated.sum()), prepend=0
        )


def compute_shard_quotas(
    spark: SparkSession,
    apportionment: Apportionment,
    total_seats: int,
    seats_per_shard: int,
) -> DataFrame:
    """Return each ``party``'s integer ``quota`` per ``shard`` and its seat count in earlier shards (``before``).

    Increasing the total never reduces a party's allocation, so each shard can be computed independently as the
    difference between two cumulative apportionments.
    """

    def apportion(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets = apportionment.seats(shard * seats_per_shard)
            quotas = (
                apportionment.seats(min((shard + 1) * seats_per_shard, total_seats))
                - offsets
            )
            party_ids = np.flatnonzero(quotas)
            columns = [
                np.full(len(party_ids), shard),
                party_ids,
                offsets[party_ids],
                quotas[party_ids],
            ]
            yield pa.record_batch(columns, ["shard", "party", "before", "quota"])

    shards_df = spark.range(math.ceil(total_seats / seats_per_shard))
    return shards_df.mapInArrow(
        apportion, "shard long, party long, before long, quota long"
    )


def _document_key():
    return row_key("doc_id", "text", "source")


def _source_sizes(df: DataFrame) -> dict[str | None, int]:
    totals = df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix is limited to {MAX_SOURCES} sources; group them into larger ones first"
        )
    return dict(sorted(totals, key=lambda row: (row[0] is None, row[0])))


def _stream_lengths(
    targets: np.ndarray, limits: np.ndarray, block_size: int
) -> np.ndarray:
    """Return each source's length in words: its allocated whole blocks, or its target if it cannot be rounded."""
    max_blocks = np.ceil(targets / block_size).astype(np.int64)
    is_rounded = (targets >= MIN_ROUNDED_BLOCKS * block_size) & (
        max_blocks * block_size <= limits
    )
    votes = np.where(is_rounded, targets, 0.0)
    block_counts = Apportionment(votes, max_blocks).seats(
        round(votes.sum() / block_size)
    )
    return np.where(
        is_rounded, block_counts * block_size, np.rint(targets).astype(np.int64)
    )


def _build_source_plan(
    spark: SparkSession,
    sizes: dict,
    targets: list[float],
    lengths: list[int],
    block_counts: list[int],
    seed: int,
) -> DataFrame:
    """Build a broadcast table with one row per source. ``stride`` and ``shift`` define its seeded block permutation."""
    randrange = random.Random(seed).randrange
    int_columns = {
        "party": range(len(sizes)),
        "source_size": sizes.values(),
        "source_stop": accumulate(sizes.values()),
        "stream_stop": lengths,
        "blocks": block_counts,
        "stride": [
            next(
                step
                for step in count(randrange(1, 2**20))
                if math.gcd(step, n or 1) == 1
            )
            for n in block_counts
        ],
        "shift": [randrange(n or 1) for n in block_counts],
    }
    columns = {
        name: pa.array(values, pa.int64()) for name, values in int_columns.items()
    }
    columns |= {
        "name": pa.array(sizes, pa.string()),
        "target": pa.array(targets, pa.float64()),
    }
    return F.broadcast(spark.createDataFrame(pa.table(columns)))


def _assign_blocks(quotas_df: DataFrame) -> DataFrame:
    """Explode quotas into seats and assign each seat the next ``block`` in its source's permutation."""
    seat = F.explode(F.sequence("before", F.col("before") + F.col("quota") - 1))
    block = (F.col("seat") * F.col("stride") + F.col("shift")) % F.col("blocks")
    return quotas_df.withColumn("seat", seat).select(
        "shard", "party", "seat", block.alias("block")
    )


def _split_at_block_boundaries(df: DataFrame, block_size: int, seed: int) -> DataFrame:
    """Split documents at the block boundaries of their source's stream without loading a whole source in one task."""
    size, start, stop, block = (
        F.col(name) for name in ("size", "start", "stop", "block")
    )
    df = df.filter(size > 0).withColumn("draw", F.xxhash64(F.lit(seed), "key"))
    cumulative_df = add_running_sums(df, ["party", "draw", "key", "row"], reached=size)

    doc_offset = F.col("reached") - size - (F.col("source_stop") - F.col("source_size"))
    stream_stop = F.col("stream_stop")
    repeats_df = cumulative_df.filter(doc_offset < stream_stop)
    repeats_df = repeats_df.withColumn(
        "start", F.explode(F.sequence(doc_offset, stream_stop - 1, "source_size"))
    )
    repeats_df = repeats_df.withColumn("stop", F.least(start + size, stream_stop))
    blocks = F.expr(f"sequence(start DIV {block_size}, (stop - 1) DIV {block_size})")
    segment_start = F.greatest(start, block * block_size)
    segment_stop = F.least(stop, (block + 1) * block_size)
    return repeats_df.withColumn("block", F.explode(blocks)).withColumns(
        {
            "doc_id": F.col("key.id"),
            "first_word": segment_start - start,
            "words": segment_stop - segment_start,
        }
    )
