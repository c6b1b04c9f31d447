from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bidledger.llm import queries, recipe
from bidledger.llm.line_dedup import (
    LINE_PADDING,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.corpus import CLASHING_COLUMNS, documents, generate_text, table
from tests.support import assert_same_rows, read_table

EDGE_CASE_ROWS = [
    (1, "Menu\nfirst\n\n Menu\r\nhouse style", "a"),
    (1, "Menu\nfirst\n\n Menu\r\nhouse style", "a"),
    (1, "house style\n\ntwo sites", "a"),
    (None, "second\n\nMenu\ntwo sites\n", "b"),
    (3, "Menu", None),
    (4, "menu\n\nunnamed site", None),
    (5, "unnamed site\nhouse style", None),
    (6, None, "c"),
    (7, "", "c"),
    (8, "\n".join([*map(str, range(30_000)), "Menu", generate_text(0, 100_000)]), "a"),
]


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(LINE_PADDING)].add(site)
    sites_by_line[""] = set()
    for doc_id, text, _ in rows:
        lines = text.split("\n") if text else []
        retained_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(LINE_PADDING)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("joins", ["few_partitions", "without_broadcasts"])
def test_removes_only_lines_meeting_min_sites_and_preserves_other_columns(
    spark, request, joins
):
    request.getfixturevalue(joins)
    docs = documents(spark, EDGE_CASE_ROWS).withColumn("n_lines", F.lit("stale"))

    cleaned = remove_boilerplate(docs, min_sites=3).collect()

    assert_same_rows(
        [(*row[:2], row.n_lines, row.n_removed) for row in cleaned],
        reference_line_dedup(EDGE_CASE_ROWS, 3),
    )
    assert sum(row.n_removed for row in cleaned) == 7
    assert {row[3:-2] for row in cleaned} == {CLASHING_COLUMNS}


def test_removes_shared_lines_from_very_long_documents(spark):
    boilerplate = "\n".join(map(str, range(100_000)))
    docs = documents(
        spark, [(None, f"{boilerplate}\nby {site}", site) for site in "ab"]
    )
    cleaned = remove_boilerplate(docs, min_sites=2).select("text", "n_removed")
    assert_same_rows(cleaned, [("by a", 100_000), ("by b", 100_000)])


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [1, 40, *range(280, 320), 2000]
    occurrences = table(
        spark,
        [(n, f"{n} {site}") for n in site_counts for site in range(n)] * 2,
        "line long, site string",
    )

    result = {
        row.line: row
        for row in find_boilerplate_lines(
            occurrences, min_sites=300, sketch_bits=7
        ).collect()
    }

    assert set(result) == {
        site_count for site_count in site_counts if site_count >= 300
    }
    assert result[300] == (300, 300, True) and not result[2000].exact


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.without_boilerplate(spark, sample_dir),
        reference_line_dedup(rows, recipe.BOILERPLATE_SITES),
    )
