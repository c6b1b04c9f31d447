"""Detect secrets in text by matching well-known patterns and testing tokens for randomness.

A token's encoding is the smallest common alphabet that contains all its characters. Three tests compare it with
uniform draws from that alphabet: chi-squared on symbol counts, runs above and below the alphabet's midpoint, and
serial correlation. Passing is weak evidence for a short token, so the statistics also give a p-value for the
opposite hypothesis, that the token is ordinary text. It is reported only if it passes false discovery rate control.
"""

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.llm.rows import map_texts, spread
from bidledger.storage.workspace import materialize

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 12
# Matches of the two key patterns always lie inside a token.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
KEY_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
# A random token exceeds this absolute z-score in about one test in a thousand.
Z_SCORE_THRESHOLD = 3.3
MAX_SURPRISAL = 300


class Encoding(NamedTuple):
    """An alphabet, and the minimum deviation from randomness expected of ordinary words and identifiers in it.

    ``skew`` is the chi-squared per symbol, ``crossings`` the fraction of adjacent pairs on opposite sides of the
    alphabet's midpoint, and ``correlation`` the lag-1 serial correlation. Random text has 0, 0.5 and 0.
    """

    name: str
    alphabet: str
    skew: float
    crossings: float
    correlation: float


ENCODINGS = (
    Encoding("decimal", string.digits, 0.5, 0.4, 0.1),
    Encoding("hex", string.digits + "abcdef", 1.0, 0.35, 0.25),
    Encoding("letters", string.ascii_lowercase, 0.6, 0.5, 0.0),
    Encoding("base32", "234567" + string.ascii_lowercase, 0.8, 0.5, 0.0),
    Encoding("base36", string.digits + string.ascii_lowercase, 0.9, 0.42, 0.2),
    Encoding(
        "cased letters", string.ascii_uppercase + string.ascii_lowercase, 1.2, 0.35, 0.1
    ),
    Encoding(
        "base62",
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        1.3,
        0.32,
        0.25,
    ),
    Encoding(
        "base64",
        "+/" + string.digits + string.ascii_uppercase + string.ascii_lowercase,
        1.3,
        0.35,
        0.1,
    ),
)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, exclusive ``end``) for each input row.

    Offsets are in code points. Spans are ordered by start and then by ``KINDS``; spans of different kinds
    may overlap, but a ``random`` span never lies within another. An ``assign`` span starts at its keyword.

    The false discovery rate is controlled per stratum (encoding and length range) over the corpus's distinct
    tokens, so the many short words neither mask long keys nor get a looser threshold because of them.

    Null and empty texts have no spans, and texts are never truncated. Duplicate rows get identical results,
    and ids may be null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    span_type = "array<struct<kind: string, start: long, end: long, stratum: string, surprise: int, token: long>>"
    candidates = map_texts(F.col(text), lambda: _scan, span_type).alias("candidates")
    scanned = materialize(
        spread(docs.select(doc_id, text)).select(
            F.col(doc_id).alias("doc_id"), candidates
        )
    )
    tested_tokens = scanned.select(F.inline("candidates")).filter(
        F.col("stratum").isNotNull()
    )
    cutoffs = compute_fdr_cutoffs(
        tested_tokens.select("stratum", "surprise", "token").distinct(),
        false_discovery_rate,
    )
    cutoff_map = F.map_from_arrays(
        F.lit(list(cutoffs)), F.lit(list(cutoffs.values()))
    ).cast("map<string, int>")

    def is_finding(span: Column) -> Column:
        return span["stratum"].isNull() | (
            span["surprise"] >= F.try_element_at(cutoff_map, span["stratum"])
        )

    findings = F.filter("candidates", is_finding)
    spans = F.transform(
        findings, lambda span: span.dropFields("stratum", "surprise", "token")
    )
    return scanned.select("doc_id", spans.alias("spans"))


def compute_fdr_cutoffs(tokens: DataFrame, rate: float) -> dict[str, int]:
    """Return the minimum significant ``surprise`` per ``stratum``, using Benjamini-Hochberg on its histogram."""
    window = Window.partitionBy("stratum")
    tail_fraction = F.sum("count").over(window.orderBy(F.desc("surprise"))) / F.sum(
        "count"
    ).over(window)
    histogram = (
        tokens.groupBy("stratum", "surprise").count().withColumn("share", tail_fraction)
    )
    significant = histogram.filter(
        F.pow(10, -F.col("surprise") / 10) <= rate * F.col("share")
    )
    return dict(significant.groupBy("stratum").agg(F.min("surprise")).collect())


def run_randomness_tests(token: str) -> tuple[str, float]:
    """Return the token's encoding and its p-value under the ordinary-text hypothesis (1 if it fails any test)."""
    normalized = token.replace("-", "+").replace("_", "/")
    normalized = (
        normalized.lower()
        if normalized.isupper() and normalized.isalnum()
        else normalized
    )
    counts = Counter(normalized)
    encoding = next(
        candidate for candidate in ENCODINGS if not normalized.strip(candidate.alphabet)
    )
    radix = len(encoding.alphabet)
    length = len(token)
    num_pairs = len(token) - 1
    centered = [
        encoding.alphabet.index(symbol) - (radix - 1) / 2 for symbol in normalized
    ]
    lag_products = [prev * curr for prev, curr in zip(centered, centered[1:])]

    chi_squared = (
        sum(count * count for count in counts.values()) * radix / length - length
    )
    crossing_rate = sum(product < 0 for product in lag_products) / num_pairs
    correlation = sum(lag_products) / num_pairs / ((radix * radix - 1) / 12)

    # For each test: the observed z-score relative to random text, and the z-score expected of ordinary text.
    z_scores = [
        (
            _chi_squared_to_z_score(chi_squared, radix - 1),
            _chi_squared_to_z_score(radix - 1 + num_pairs * encoding.skew, radix - 1),
        ),
        (
            (1 - 2 * crossing_rate) * math.sqrt(num_pairs),
            (1 - 2 * encoding.crossings) * math.sqrt(num_pairs),
        ),
        (
            correlation * math.sqrt(num_pairs),
            encoding.correlation * math.sqrt(num_pairs),
        ),
    ]
    if any(abs(observed) > Z_SCORE_THRESHOLD for observed, _ in z_scores):
        return encoding.name, 1.0
    # Stouffer's method, weighting each test by its power at this length.
    combined_z = sum(
        expected * (expected - observed) for observed, expected in z_scores
    )
    combined_z /= math.hypot(*(expected for _, expected in z_scores))
    return encoding.name, math.erfc(combined_z / math.sqrt(2)) / 2


def _chi_squared_to_z_score(statistic: float, degrees_of_freedom: int) -> float:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        (max(statistic, 0) / degrees_of_freedom) ** (1 / 3) - 1 + variance
    ) / math.sqrt(variance)


def _scan(texts: list[str]) -> list[list[tuple]]:
    # Prefilter with Arrow's automaton-based regex engine, which rules out most texts far faster than backtracking.
    assignment_mask = pc.match_substring_regex(
        pa.array(texts, pa.string()), ASSIGNMENT
    ).to_pylist()
    candidates = (
        _find_candidates(text, has_assignment)
        for text, has_assignment in zip(texts, assignment_mask)
    )
    return [
        sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
        for spans in candidates
    ]


def _find_candidates(text: str, has_assignment: bool) -> Iterator[tuple]:
    """Yield all pattern matches, then randomness test results for tokens that the matches do not fully cover."""
    tokens = list(TOKEN.finditer(text))
    matches = [
        (kind, *match.span())
        for token in tokens
        for kind, pattern in KEY_PATTERNS.items()
        for match in pattern.finditer(text, *token.span())
    ]
    if has_assignment:
        assignments = re.finditer(ASSIGNMENT, text, re.ASCII)
        matches += [
            ("assign", *match.span())
            for match in assignments
            if len(match[2]) >= MIN_ASSIGNED_VALUE_LENGTH
        ]
    covered = bytearray(len(text))
    for kind, start, end in matches:
        covered[start:end] = b"\1" * (end - start)
        yield kind, start, end, None, None, None
    for token in tokens:
        if covered.find(0, *token.span()) >= 0:
            encoding, p_value = run_randomness_tests(token[0])
            stratum = f"{encoding} under {2 ** len(token[0]).bit_length()}"
            surprisal = min(
                int(-10 * math.log10(p_value or math.ulp(0))), MAX_SURPRISAL
            )
            yield "random", *token.span(), stratum, surprisal, xxhash.xxh64_intdigest(
                token[0].encode()
            ) >> 1
