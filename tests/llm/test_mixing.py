import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from bidledger.llm import queries
from bidledger.llm.mixing import (
    Apportionment,
    compute_capped_targets,
    cycling_weights,
    mix_sources,
    apply_mix,
)
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows

EDGE_CASE_ROWS = [
    *(
        (doc_id, generate_text(doc_id, 20 + doc_id % 30), "hot")
        for doc_id in range(200)
    ),
    *((doc_id, generate_text(doc_id, 25), None) for doc_id in range(200, 300)),
    *[
        (300, generate_text(0, 9000), "é"),
        (301, "a\u00a0b\vc", "Z"),
        (301, "a\u00a0b\vc", "Z"),
        (None, "no id", "Z"),
    ],
    *[(302, None, "hot"), (303, " \n", "wordless")],
]


def run_mix_sources(docs, **options):
    return mix_sources(
        docs,
        cycling_weights(5, 2, 1),
        fewest_blocks=1000,
        blocks_per_shard=100,
        **options,
    )


@pytest.mark.parametrize("seed", range(8))
def test_apportionment_picks_highest_quotients_and_breaks_ties_by_index(seed):
    rng = random.Random(seed)
    weights = rng.choices([0, 1, 3, 5, 15, 40], k=6)
    limits = rng.choices([0, 2, 9, 30], k=6)
    slots = [
        (source, slot)
        for source in range(6)
        if weights[source]
        for slot in range(limits[source])
    ]
    quotients = sorted(
        (-Fraction(weights[source], 2 * slot + 1), source) for source, slot in slots
    )
    for num_slots in range(len(quotients) + 2):
        expected = Counter(source for _, source in quotients[:num_slots])
        assert Apportionment(np.array(weights, float), np.array(limits)).seats(
            num_slots
        ).tolist() == [expected[i] for i in range(6)]


def test_capped_targets_redistribute_excess_within_limits():
    assert compute_capped_targets([5, 2, 1, 1, 0], [10, 30, 999, 999, 999], 100) == [
        10,
        30,
        30,
        30,
        0,
    ]
    assert compute_capped_targets([1, 1], [3, 4], 100) == [3, 4]


def test_mix_has_equal_blocks_and_proportional_shards_and_counts_edge_cases(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = run_mix_sources(docs)
    rows = mix.documents.collect()
    pieces = mix.pieces.collect()

    sizes = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.size) for row in rows], sizes)
    total_words = sum(size for _, size in sizes)
    block_size = total_words // 1000
    words_per_weight = (total_words - 18) / 9
    targets = {
        "Z": 18,
        "hot": 2 * words_per_weight,
        "wordless": 0,
        "é": 5 * words_per_weight,
        None: 2 * words_per_weight,
    }
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= block_size
        repeats = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(repeats) <= min(3, min(repeats) + 1)
            and sum(factor % 1 > 0 for factor in repeats) <= 1
        )

    words_by_block = Counter()
    for piece in pieces:
        words_by_block[piece.shard, piece.source, piece.block] += piece.words
    assert set(words_by_block.values()) == {block_size} and len(
        {key[1:] for key in words_by_block}
    ) == len(words_by_block)
    block_counts = Counter(key[:2] for key in words_by_block)
    assert all(
        abs(block_counts[shard, name] - 100 * targets[name] / total_words) < 2
        for shard in range(10)
        for name in targets
    )

    copies = Counter(row.doc_id for row in apply_mix(docs, mix).collect())
    assert (copies[301], copies[None], copies[302], copies[300]) == (6, 3, 0, 1)


def test_small_sources_in_skewed_corpus_are_upsampled_exactly_to_cap(spark):
    # Repeated three times, these sources fill 0.4, 0.6, 14.6 and 300.6 blocks of 30 words.
    sizes = {"a": 4, "b": 6, "c": 146, "d": 3006}
    small_source_rows = [
        (n, generate_text(n, sizes[name] // 2), name)
        for n, name in enumerate([*sizes] * 2)
    ]
    docs = documents(
        spark,
        [
            *small_source_rows,
            *((n, generate_text(n, 500), "hot") for n in range(100, 200)),
        ],
    )
    mix = mix_sources(
        docs,
        cycling_weights(1),
        longest_block=30,
        fewest_blocks=1000,
        blocks_per_shard=100,
    )

    repeats = {
        (row.source, row.taken / row.size)
        for row in mix.documents.filter("source != 'hot'").collect()
    }
    assert sorted(repeats) == [(name, 3) for name in sizes]
    copies = Counter(
        row.doc_id for row in apply_mix(docs, mix).filter("source != 'hot'").collect()
    )
    assert copies == {doc_id: 3 for doc_id, _, _ in small_source_rows}
    blocks = mix.pieces.groupBy("source", "shard", "seat").sum("words").collect()
    partial_blocks = [(row.source, row[-1]) for row in blocks if row[-1] != 30]
    assert sorted(partial_blocks) == [("a", 12), ("b", 18), ("c", 18), ("d", 18)]
    assert abs(sum(row[-1] for row in blocks) - (50_000 + sum(sizes.values()))) <= 15


def test_small_targets_below_cap_are_met_exactly(spark):
    targets = {"a": 12, "b": 18, "c": 42, "d": 438, "hot": 39_990, "unwanted": 0}
    rows = [
        (n, generate_text(n, 40_000 if name == "hot" else 100), name)
        for n, name in enumerate(targets)
    ]
    mix = mix_sources(
        documents(spark, rows),
        targets,
        max_repeats=5,
        longest_block=30,
        fewest_blocks=1000,
    )
    assert {row.source: row.taken for row in mix.documents.collect()} == targets


def test_sampling_depends_on_seed_not_row_order(spark):
    def sample_documents(rows, seed):
        return (
            run_mix_sources(documents(spark, rows), seed=seed)
            .documents.select("doc_id", "taken")
            .collect()
        )

    baseline = sample_documents(EDGE_CASE_ROWS, seed=1)
    assert (
        Counter(baseline)
        == Counter(sample_documents(EDGE_CASE_ROWS[::-1], seed=1))
        != Counter(sample_documents(EDGE_CASE_ROWS, seed=2))
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_corpus_samples_no_words(spark, rows):
    result = run_mix_sources(documents(spark, rows)).documents.select(
        "size", "source_size", "target", "taken"
    )
    assert_same_rows(result, [(0, 0, 0.0, 0)] * len(rows))


def test_sample_sources_are_within_one_percent_of_target(spark, sample_dir):
    sources = (
        queries.source_mix(spark, sample_dir)
        .groupBy("source", "target", "source_size")
        .sum("taken")
        .collect()
    )
    total_words = sum(row.source_size for row in sources)
    for row, weight in zip(sorted(sources), [5, 2, 1] * 7):
        assert row.target == pytest.approx(total_words * weight / 55) and row[
            -1
        ] == pytest.approx(row.target, rel=0.01)
