"""Tests for toxicity scoring. The insults, their obfuscated forms and the surrounding text are synthetic."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from bidledger.llm import queries, recipe
from bidledger.llm.deobfuscation import Deobfuscator, fit_character_model
from bidledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import CLASHING_COLUMNS, documents, generate_text, table
from tests.support import assert_same_rows

INSULTS = ("idiot", "stupid", "loser", "trash")
DUPLICATED_TEXT = f"{generate_text(-1, 80)} a harmless zebra"


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    texts = [
        " ".join(
            [
                generate_text(n, 60),
                *rng.sample(INSULTS, 2 * (n % 5 == 0)),
                "a well kept room",
            ]
        )
        for n in range(300)
    ]
    rows = [
        *enumerate(texts),
        *((n, f"{DUPLICATED_TEXT} idiot loser {n}") for n in range(300, 330)),
    ]
    label_rows = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id, _ in rows]
    docs = documents(spark, [*rows, rows[0], (None, "no id"), (400, None), (401, "")])
    return fit_toxicity(
        docs,
        labels(
            spark,
            [*label_rows, (0, 0), (1, None), (None, 1), (400, 0), (401, 0), (999, 1)],
        ),
    )


@pytest.mark.parametrize(
    "written, meant",
    [
        ("1d10t 5tup1d l0$er tr@sh 7R45H", "idiot stupid loser trash trash"),
        (
            "the i d i o t, the s.t.u.p.i.d lo-ser t r a s h",
            "the idiot the stupid loser trash",
        ),
        ("stuuuupid loooser iddiot", "stupid loser idiot"),
        ("5 t u p 1 d the ｉｄｉｏｔ lo\u200bser", "stupid the idiot loser"),
        ("Idiot!!! (trash) loser$$$", "idiot trash loser"),
        ("A well-kept room, 1,024 € | ... हिन्दी", "a well kept room हिन्दी"),
        ("", ""),
    ],
)
def test_restores_obfuscated_words_and_preserves_plain_words(model, written, meant):
    assert Deobfuscator(model.character_costs).restore(written) == meant


def test_decodes_letterless_leetspeak_but_not_numbers_or_symbols(spark):
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 100)} a bigot is to an ass") for n in range(100)],
    )
    restore = Deobfuscator(fit_character_model(docs)).restore

    obfuscated = [
        "@$$",
        "455",
        "4 5 5",
        "@ $ $",
        "(@55!!!)",
        "81607",
        "8!607",
        "8 1 6 0 7",
    ]
    assert list(map(restore, obfuscated)) == ["ass"] * 5 + ["bigot"] * 3
    non_words = "4 15 70 444 1000 2024 4.55 $455 455€ 15.70 94551 2015-07-15 @ !!! $$$ ++ --- %".split()
    assert [token for token in (*non_words, "1234567890" * 500) if restore(token)] == []


def test_letterless_leetspeak_insult_scores_same_as_plain_insult(spark):
    docs = documents(
        spark, [(n, generate_text(n, 60) + " bigot" * (n % 5 == 0)) for n in range(200)]
    )
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 5 == 0)) for n in range(200)])
    )
    unseen = [
        (n, f"{generate_text(-5, 60)} {word}")
        for n, word in enumerate(["bigot", "81607", "81924"])
    ]

    plain, obfuscated, number = (
        row.score
        for row in sorted(score_toxicity(documents(spark, unseen), model).collect())
    )
    assert obfuscated == plain > 0.9 and number < 0.1


def test_scoring_handles_obfuscated_insults_and_edge_case_rows(spark, model):
    toxic = [
        f"{generate_text(7, 50)} {insults}"
        for insults in ("idiot the loser", "1 d 1 0 t the l000ser")
    ]
    toxic.append(generate_text(8, 100_000) + " stupid trash" * 1000)
    clean = [
        generate_text(7, 50),
        DUPLICATED_TEXT,
        generate_text(8, 100_000),
        "x1" * 20_000,
        "",
        None,
    ]
    rows = [*enumerate(toxic + clean), (0, toxic[0]), (None, clean[0])]
    docs = documents(spark, rows).withColumn("score", F.lit("stale"))

    scored_rows = score_toxicity(docs, model).collect()

    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and {row[3:-2] for row in scored_rows} == {
        CLASHING_COLUMNS
    }
    assert scores[toxic[0]] == scores[toxic[1]] and min(map(scores.get, toxic)) > 0.9
    assert len(set(map(scores.get, clean))) == 1 and scores[None] < 0.1
    assert_same_rows(
        drop_toxic(docs, model, 0.7), docs.filter("doc_id IS NULL OR doc_id > 2")
    )


@pytest.mark.parametrize(
    "rows, marks",
    [([], []), ([(1, "idiot"), (2, "fine")], [(1, 1)])],
    ids=["none", "one"],
)
def test_scores_are_constant_when_training_data_lacks_a_class(spark, rows, marks):
    docs = documents(spark, rows)
    scores = [
        row.score
        for row in score_toxicity(
            docs, fit_toxicity(docs, labels(spark, marks))
        ).collect()
    ]
    assert len(scores) == len(rows) and len(set(scores)) <= 1


def test_learns_stem_from_inflections_in_multiple_documents_but_not_one(spark):
    def inflect(stem, suffixes):
        return " ".join(stem + suffix for suffix in suffixes.split())

    toxic_terms = {n: "idiot loser" for n in range(0, 300, 10)}
    toxic_terms |= {
        1: inflect("zorg", "a el um"),
        2: inflect("zorg", "i on us"),
        3: inflect("zorg", "y ben ra"),
    }
    toxic_terms[10] += " " + inflect("quilt", "a el um i on us y ben ra")
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 60)} {toxic_terms.get(n, '')}") for n in range(300)],
    )
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n in toxic_terms)) for n in range(300)])
    )
    unseen = [
        (n, f"{generate_text(-5, 60)} {inflect(stem, 'ta mi')}")
        for n, stem in enumerate(["zorg", "quilt"])
    ]

    assert model.terms["zorg"] == (6, 0)
    assert [
        row.doc_id for row in drop_toxic(documents(spark, unseen), model, 0.7).collect()
    ] == [1]


def test_held_out_labels_are_excluded_from_training(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(
        recipe,
        "fit_toxicity",
        lambda _, labels_df: [row.doc_id for row in labels_df.collect()],
    )
    training_ids = recipe.fit_toxicity_model(documents(spark, []), sample_dir)
    assert {zlib.crc32(str(doc_id).encode()) % 3 for doc_id in training_ids} == {0, 2}


def test_held_out_recall_and_precision_meet_thresholds(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    scored_df = scored_df.join(recipe.table(spark, data_dir, "labels"), "doc_id")
    outcomes = [(row.toxic, row.predicted) for row in scored_df.collect()]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert true_pos >= 0.9 * (true_pos + false_neg) and true_pos >= 0.95 * (
        true_pos + false_pos
    )
