import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from bidledger.llm import queries
from bidledger.llm.simhash import (
    drop_near_duplicates,
    mark_near_duplicates,
    link_similar_fingerprints,
)
from tests import brute_force
from tests.llm.corpus import documents, generate_text, table
from tests.support import assert_same_rows, read_table

LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    *[
        (9, "One  two\tthree four"),
        (4, "one two THREE\nfour"),
        (4, "one two THREE\nfour"),
    ],
    (None, "one two three four"),
    *[
        (10, "É a"),
        (11, "é a"),
        (12, "é\u00a0a"),
        (None, "no id"),
        (15, None),
        (14, ""),
        (13, " \n"),
    ],
    *[(17, LONG_TEXT), (16, LONG_TEXT + " the end"), (17, "same id, other text")],
]


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_clusters(rows):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = brute_force.connected_components(
        reference_near_pairs({simhash for _, simhash in rows}, 3)
    )
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_doc_ids = {
        components.get(simhash, simhash): doc_id for doc_id, simhash in rows_with_id
    }
    return [
        (doc_id, f"{simhash:016x}", min_doc_ids.get(components.get(simhash, simhash)))
        for doc_id, simhash in rows
    ]


def test_edge_case_clusters_match_reference(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.near_copies(spark, str(tmp_path)), reference_clusters(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark, without_broadcasts):
    deduplicated_df = drop_near_duplicates(documents(spark, EDGE_CASE_ROWS))
    assert_same_rows(
        deduplicated_df,
        documents(spark, [EDGE_CASE_ROWS[i] for i in (1, 4, 5, 6, 7, 10, 12, 13)]),
    )


@pytest.mark.parametrize(
    "distance, cell_bits", [(0, 12), (1, 12), (2, 5), (3, 12), (3, 2), (3, 27), (4, 12)]
)
def test_links_form_same_connected_components_as_brute_force(
    spark, configure, distance, cell_bits
):
    rng, fingerprints = random.Random(distance), set()
    for fingerprint in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(10))):
        for _ in range(25):
            fingerprints.add(fingerprint - 2**64 * (fingerprint >= 2**63))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
    fingerprints |= set(rng.sample(range(2**11), 100))
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})

    links = link_similar_fingerprints(
        table(spark, zip(fingerprints), "fingerprint long"), distance, cell_bits
    ).collect()

    expected_pairs = reference_near_pairs(sorted(fingerprints, reverse=True), distance)
    assert len(set(links)) == len(links) and set(links) <= set(expected_pairs)
    assert brute_force.connected_components(links) == brute_force.connected_components(
        expected_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert_same_rows(queries.near_copies(spark, sample_dir), reference_clusters(rows))
