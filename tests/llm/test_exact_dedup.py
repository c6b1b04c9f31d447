import hashlib
import re
from collections import defaultdict

from bidledger.llm import queries
from bidledger.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, read_table

LONG_TEXT = generate_text(0, 200_000)
EDGE_CASE_ROWS = [
    *[
        (5, "a  b"),
        (3, "a\t\r\n\v\fb"),
        (3, "a\t\r\n\v\fb"),
        (None, "a b"),
        (4, "a b "),
        (6, "a\u00a0b"),
    ],
    *[
        (8, None),
        (7, ""),
        (9, " "),
        (9, "same id, other text"),
        (None, "no id"),
        (None, "no id"),
    ],
    *[(10, LONG_TEXT + " x"), (11, LONG_TEXT + " y"), (12, LONG_TEXT + "\nx")],
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


def run_exact_dedup(spark, rows, **options):
    result = mark_exact_duplicates(documents(spark, rows), **options)
    return result.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest))"
    )


def test_edge_cases_match_reference(spark):
    assert_same_rows(
        run_exact_dedup(spark, EDGE_CASE_ROWS), reference_exact_dedup(EDGE_CASE_ROWS)
    )


def test_byte_comparison_resolves_hash_collisions(spark, without_broadcasts):
    rows = [
        *((doc_id, f"text {doc_id % 300}") for doc_id in range(500)),
        *EDGE_CASE_ROWS[:-3],
    ]
    assert_same_rows(
        run_exact_dedup(spark, rows, hash_bytes=1), reference_exact_dedup(rows)
    )


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    deduplicated = drop_exact_duplicates(
        documents(spark, [(2, "a"), (1, "a"), (1, "a"), (1, "b"), (None, None)])
    )
    assert_same_rows(deduplicated, documents(spark, [(1, "a"), (1, "b"), (None, None)]))


def test_empty_input_returns_no_rows(spark):
    assert run_exact_dedup(spark, []).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    assert_same_rows(
        queries.exact_copies(spark, sample_dir), reference_exact_dedup(rows)
    )
