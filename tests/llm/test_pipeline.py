"""End-to-end corpus pipeline tests. All documents, including the toxic examples, are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from bidledger.storage import workspace
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.test_lost_executors import simulate_executor_loss

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved."
TOXIC_IDS = set(range(0, 120, 5))


@pytest.fixture
def corpus_dir(spark, tmp_path):
    rows = [
        (
            n,
            f"{generate_text(n, 60)}{' idiot loser' * (n in TOXIC_IDS)}\n{FOOTER}",
            "en",
            f"site {n % 6}",
            0,
        )
        for n in range(120)
    ]
    long_text = generate_text(-1, 20_000)
    rows += [
        (200, long_text, None, "site 1"),
        (201, f"{FOOTER}\n{long_text} more", None, "site 2"),
    ]
    rows += [rows[1], (202, None), (203, ""), (None, "without an id")]
    with_clashing_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = table(
        spark, [(n, int(n in TOXIC_IDS)) for n in range(120)], "doc_id long, toxic int"
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_pipeline_chains_stages_and_tolerates_executor_loss(
    spark, corpus_dir, shared_dir, monkeypatch
):
    inputs, original_stored = [], workspace.stored

    def capture_input(stage):
        return lambda spark, docs, sf_dir: inputs.append(docs.collect()) or stage(
            spark, docs, sf_dir
        )

    def store_with_executor_loss(df, path):
        result = original_stored(df, path)
        simulate_executor_loss(spark)
        return result

    instrumented_stages = [
        (name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", instrumented_stages)
    monkeypatch.setattr(workspace, "stored", store_with_executor_loss)

    tokens = corpus_pipeline.run(spark, corpus_dir).collect()

    raw, non_toxic, stripped, deduplicated, mixed = (
        Counter(row.doc_id for row in rows) for rows in inputs
    )
    assert raw - non_toxic == Counter(TOXIC_IDS) and non_toxic == stripped
    assert stripped - deduplicated == Counter([1, 201, 203])
    assert set(mixed) < set(deduplicated) and max(mixed.values()) == 3
    assert all(
        row.__fields__ == inputs[0][0].__fields__ and row[5:] == CLASHING_COLUMNS
        for rows in inputs
        for row in rows
    )
    assert all(
        FOOTER not in row.text and row.n_chars == len(row.text) for row in inputs[-1]
    )
    assert Counter(row.doc_id for row in tokens) == mixed and all(
        row.round_trip and row.n_tokens for row in tokens
    )
    assert len(list(shared_dir.iterdir())) == 1


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus_dir, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, table(spark, [], DOCUMENTS_SCHEMA), corpus_dir
        ).collect()
        == []
    )
