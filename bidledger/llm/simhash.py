"""Near-duplicate detection with SimHash and a meet-in-the-middle search over Hamming balls.

Two fingerprints are within Hamming distance r if and only if the balls of radius ceil(r / 2) around one and
floor(r / 2) around the other share a variant. Each distinct fingerprint therefore emits all variants within half
the distance, equal variants are shuffled to the same partition, and their source fingerprints are linked.

One row per variant would mean 2,081 rows per fingerprint at r = 3. Instead, variants are partitioned by a linear
hash (XOR folding), which maps a ball to a small number of buckets, called *cells*. One row represents all
of a fingerprint's variants in a cell, and the receiving task expands them.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.llm.rows import map_texts, row_key, spread, replicate_documents
from bidledger.operators.graph import connected_components
from bidledger.operators.joins import lookup_join, sized_join
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
)

BITS = 64
HASH_SEED = 42
MIN_CELL_BITS = 12
FINGERPRINTS_PER_CELL = 1024
FINGERPRINTS_PER_EMITTING_TASK = 100_000
BUNDLES_PER_PROBE = 8192


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, as a signed long.

    Words are split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in over half of the
    XXH64 hashes of all shingles. A text shorter than a shingle is one shingle; a text with no words hashes to zero.
    """
    return map_texts(
        text,
        lambda: lambda texts: [_simhash(doc_text, shingle_words) for doc_text in texts],
        "long",
    )


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``component`` and the row ``key`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked. ``component_id`` is the smallest id in the
    connected component, and ``component`` is its smallest fingerprint, which identifies it even without ids.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Texts are never truncated.
    Fingerprints are deduplicated before the search, and duplicate rows get identical results. ``component_id`` is
    null only if all ids in the component are null. Other columns are ignored, and empty input gives empty output.
    """
    keyed_docs = spread(
        docs.select(row_key(doc_id, text).alias("key"), F.col(text).alias("text"))
    )
    with intermediates(docs.sparkSession) as keep:
        keyed_docs = materialize(
            keyed_docs.select(
                "key", fingerprint(F.col("text"), shingle_words).alias("fingerprint")
            )
        )
        fingerprints = keyed_docs.groupBy("fingerprint").agg(
            F.min("key.id").alias("first"), F.count("*").alias("rows")
        )
        fingerprints, metrics = materialize_measuring(fingerprints, size=F.count("*"))
        cell_bits = max(
            MIN_CELL_BITS, (metrics["size"] // FINGERPRINTS_PER_CELL).bit_length()
        )
        num_tasks = math.ceil(metrics["size"] / FINGERPRINTS_PER_EMITTING_TASK)
        repartitioned = fingerprints.repartition(
            max(num_tasks, docs.sparkSession.sparkContext.defaultParallelism)
        )
        components = connected_components(
            link_similar_fingerprints(repartitioned, max_distance, cell_bits)
        )

        duplicates = fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        duplicates = duplicates.where(
            F.col("component").isNotNull() | (F.col("rows") > 1)
        )
        duplicates = duplicates.select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("component"),
        )
        min_ids = duplicates.groupBy("component").agg(F.min("first").alias("smallest"))
        component_lookup = lookup_join(duplicates, min_ids, ["component"]).drop("first")
        return keep(
            sized_join(keyed_docs, component_lookup, ["fingerprint"], "left").select(
                F.col("key.id").alias("doc_id"),
                "fingerprint",
                F.coalesce("smallest", "key.id").alias("component_id"),
                F.coalesce("component", "fingerprint").alias("component"),
                "key",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row, with the smallest id, per component found by ``mark_near_duplicates``."""
    with intermediates(docs.sparkSession) as keep:
        marked = mark_near_duplicates(docs, shingle_words, max_distance, doc_id, text)
        # Rows tie for the smallest id only when ids are duplicated or all null.
        canonical = marked.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        canonical = canonical.groupBy("component", "doc_id").agg(
            F.min("key.content").alias("content")
        )
        canonical_keys = canonical.select(
            F.struct(F.col("doc_id").alias("id"), "content").alias("key")
        )
        row_counts = marked.select(
            "key", F.lit(1).alias("rows"), F.lit(0).alias("copies")
        )
        decisions = keep(
            row_counts.union(canonical_keys.select("key", F.lit(0), F.lit(1)))
        )
    return replicate_documents(docs, row_key(doc_id, text), decisions)


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_bits: int = MIN_CELL_BITS
) -> DataFrame:
    """Return distinct, verified edges (``a``, ``b``) connecting all ``fingerprint`` values within ``max_distance``.

    Fingerprints that share a variant are not linked pairwise. All are linked to one of those nearest the variant,
    which is within ``max_distance`` of each, so the connected components match those of an all-pairs comparison.
    """
    outer = _HammingBall((max_distance + 1) // 2, cell_bits)
    inner = _HammingBall(max_distance // 2, cell_bits)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_cell(batches):
            sources, cells = (
                column.to_numpy().view(np.uint64) for column in table.columns
            )
            yield from _find_collisions(
                sources, cells ^ _fold_to_cell(sources, cell_bits), inner, outer
            )

    fingerprint_col = F.col("fingerprint")
    parts = (
        F.shiftrightunsigned(fingerprint_col, shift)
        for shift in range(0, BITS, cell_bits)
    )
    base_cell = reduce(lambda acc, part: acc.bitwiseXOR(part), parts).bitwiseAND(
        2**cell_bits - 1
    )
    offsets = F.explode(F.lit(np.unique(outer.steps).astype(np.int64)))
    bucketed = fingerprints.select(fingerprint_col, offsets.alias("step")).select(
        fingerprint_col, base_cell.bitwiseXOR(F.col("step"))
    )
    bucketed = (
        bucketed.toDF("fingerprint", "cell")
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges = bucketed.mapInArrow(find_edges, "a long, b long").distinct()
    return edges.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def _simhash(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _fold_to_cell(values: np.ndarray, cell_bits: int) -> np.ndarray:
    """XOR-fold each value to its cell id. Folding is linear: fold(a ^ b) == fold(a) ^ fold(b)."""
    parts = (values >> np.uint64(shift) for shift in range(0, BITS, cell_bits))
    return reduce(np.bitwise_xor, parts) & np.uint64(2**cell_bits - 1)


class _HammingBall:
    """All masks that flip at most ``radius`` bits, sorted by the XOR offset each applies to the cell id."""

    def __init__(self, radius: int, cell_bits: int):
        bit_combinations = (
            bits
            for size in range(radius + 1)
            for bits in combinations(range(BITS), size)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        self.flips = masks[np.argsort(_fold_to_cell(masks, cell_bits))]
        self.steps = _fold_to_cell(self.flips, cell_bits)

    def variants(
        self, sources: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each source fingerprint's variants in the cell at its XOR offset, and the source of each variant."""
        starts = np.searchsorted(self.steps, offsets, "left")
        counts = np.searchsorted(self.steps, offsets, "right") - starts
        masks = self.flips[
            np.arange(counts.sum())
            + np.repeat(starts - (np.cumsum(counts) - counts), counts)
        ]
        sources = np.repeat(sources, counts)
        return sources ^ masks, sources


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by ``cell`` so that no cell is split across tables."""
    pending = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        last_cell_start = int(np.searchsorted(cells, cells[-1]))
        if last_cell_start:
            yield pa.Table.from_batches([*pending, batch[:last_cell_start]])
            pending = []
        pending.append(batch[last_cell_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _find_collisions(
    sources: np.ndarray, offsets: np.ndarray, inner: _HammingBall, outer: _HammingBall
) -> Iterator[pa.RecordBatch]:
    """Hash-join outer to inner variants, linking each outer variant's source to the smallest matching source."""
    build_keys, build_sources = inner.variants(sources, offsets)
    source_order = np.argsort(build_sources)
    build_keys, first_idx = np.unique(build_keys[source_order], return_index=True)
    build_keys = pd.Index(build_keys)
    build_sources = build_sources[source_order][first_idx]
    for start in range(0, len(sources), BUNDLES_PER_PROBE):
        chunk = slice(start, start + BUNDLES_PER_PROBE)
        probe_keys, probe_sources = outer.variants(sources[chunk], offsets[chunk])
        match_idx = build_keys.get_indexer(probe_keys)
        pairs = np.stack(
            [probe_sources[match_idx >= 0], build_sources[match_idx[match_idx >= 0]]]
        ).view(np.int64)
        lower, higher = np.unique(
            np.sort(pairs[:, pairs[0] != pairs[1]], axis=0), axis=1
        )
        yield pa.record_batch({"a": higher, "b": lower})
