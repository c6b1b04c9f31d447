"""Tests for secret scanning. All keys, passwords and tokens are fake, either handwritten or generated from a seed."""

import hashlib
import random
import re
import string

import pytest

from bidledger.llm import queries
from bidledger.llm.secret_scan import (
    ENCODINGS,
    compute_fdr_cutoffs,
    find_secrets,
    run_randomness_tests,
)
from tests.llm.corpus import documents, generate_text, table
from tests.support import assert_same_rows

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
BENIGN_TEXT = """
    internationalization Donaudampfschifffahrtsgesellschaft AbstractSingletonProxyFactoryBean getElementsByTagName
    test_the_view_answers_any_statement com/products/garden-furniture/wooden-tables MAXIMUM_CONNECTION_TIMEOUT
    abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 xxxxxxxxxxxxxxxxxxxxxxxx ------------------
    Report_2021-06-30_final_v2 XyXyXyXyXyXyXyXyXyXyXyXy
"""


def reference_secret_scan(doc_id, text):
    spans = sorted(
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span[2] for span in spans)
    return (
        doc_id,
        *map(serialized.count, PATTERNS),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def test_pattern_spans_match_reference_on_edge_cases(spark, tmp_path):
    texts = [
        '𝒜é PassWord\' : "made-up.value" and APIKEY=exactly12chr but api_key=only11chars',
        "token=secret: swallowed.by.the.short.match, ſecret=not.an.ascii.keyword",
        f"AKIA{'X' * 14} AKIA{'X' * 13} xAKIA{'1' * 20} {'a' * 15} g{'ab' * 8}g",
        f"secret={'0f' * 20}",
        generate_text(1, 150_000) + " passwd=at.the.very.end",
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[3])]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        queries.secret_spans(spark, str(tmp_path)),
        [reference_secret_scan(*row) for row in rows],
    )


def test_detects_unlabelled_random_tokens_without_false_positives(spark):
    rng = random.Random(2)
    base62 = string.ascii_letters + string.digits
    key_formats = [
        (base62, 32),
        (base62 + "+/", 44),
        (base62 + "-_", 64),
        (string.ascii_uppercase + "234567", 64),
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet, length in key_formats * 25
    ]
    texts = [f"{BENIGN_TEXT} é {key} {generate_text(key, 50)}" for key in keys]

    rows = find_secrets(documents(spark, enumerate(texts))).collect()

    detections = [
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
    ]
    assert (
        set(detections) <= {("random", key) for key in keys} and len(detections) >= 95
    )


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
def test_encoding_is_inferred_and_longer_tokens_have_lower_p_values(encoding):
    token = "".join(random.Random(3).choices(encoding.alphabet, k=400))
    name, p_value = run_randomness_tests(token)
    assert name == encoding.name and p_value < min(
        run_randomness_tests(token[:20])[1], 1e-9
    )


def test_each_randomness_check_rejects_a_distinct_pattern():
    rng = random.Random(4)
    few_symbols = rng.choices("34bc", k=64)
    alternating = [rng.choice(half) for half in ("01234567", "89abcdef") * 9]
    blocks = ("00", "11", "ee", "ff", "78", "69", "5a", "4b", "2c", "3d")
    correlated = rng.choices(blocks, [1] * 4 + [2] * 6, k=3000)
    assert [
        run_randomness_tests("".join(token))[1]
        for token in (few_symbols, alternating, correlated)
    ] == [1.0] * 3


def test_fdr_cutoff_is_stricter_in_strata_with_many_benign_tokens(spark):
    scores_by_stratum = {
        "few": [25, 25, 0],
        "many": [60, 25, *[0] * 98],
        "none": [15, 0],
    }
    rows = [
        (stratum, score)
        for stratum in scores_by_stratum
        for score in scores_by_stratum[stratum]
    ]
    tokens = table(spark, rows, "stratum string, surprise int")
    assert compute_fdr_cutoffs(tokens, rate=0.01) == {"few": 25, "many": 60}


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(documents(spark, [])).collect() == []
