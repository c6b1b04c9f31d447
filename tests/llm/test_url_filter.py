"""Tests for URL filtering. All hosts and paths in this module are synthetic."""

import math
import random
from itertools import product

import pytest

from bidledger.llm import queries, recipe
from bidledger.llm.url_filter import UNKNOWN_LETTER_ODDS, viterbi_segment, classify_urls
from tests.llm.corpus import table, with_clashing_columns
from tests.support import assert_same_rows, read_table

TEXT = (
    "the lucky garden has a royal spin and daily news of the city library www example com org net "
    * 20
)

URL_RULE_CASES = {
    "https://WWW.Example.ORG/es/1?q=/en": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/19#/es/": (
        "example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
    "x://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
    "http://city.com/DE/": ("city.com", "/DE/", None, "allow"),
    "http://city.org?next=/a": ("city.org", "", None, "allow"),
    "http://ÄB.org:80/es/": ("Äb.org:80", "/es/", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def run_url_filter(spark, rows, texts=(TEXT, None)):
    pages = with_clashing_columns(table(spark, rows, "page_id long, url string"))
    return classify_urls(
        pages, table(spark, zip(texts), "text string"), recipe.URL_RULES
    )


def test_applies_longest_matching_rule_and_classifies_edge_case_rows(spark):
    rows = [*enumerate(URL_RULE_CASES), (0, next(iter(URL_RULE_CASES))), (None, "")]
    actual_df = run_url_filter(spark, rows).select(
        "page_id", "host", "path", "rule", "verdict"
    )
    assert_same_rows(
        actual_df, [(page_id, *URL_RULE_CASES[url]) for page_id, url in rows]
    )


def test_hosts_are_segmented_and_classified_by_word_cooccurrence(spark):
    spam_hosts = ["luckycasino", "royalspinpoker", "luckyspinbets", "spinjackpot"]
    benign_hosts = [
        "dailynews",
        "citylibrary",
        "royalgarden",
        "thecitynews",
        "gardenlibrary",
    ]
    hosts = [*spam_hosts * 3, *benign_hosts * 6, "luckyspin", "citygarden" * 10_000]

    rows_by_host = {
        row.host: row
        for row in run_url_filter(
            spark, enumerate(f"http://{host}.net/" for host in hosts)
        ).collect()
    }

    assert rows_by_host["royalspinpoker.net"].words == ["royal", "spin", "poker", "net"]
    assert rows_by_host[f"{hosts[-1]}.net"].words == ["city", "garden"] * 10_000 + [
        "net"
    ]
    blocked_hosts = {
        host.removesuffix(".net")
        for host, row in rows_by_host.items()
        if row.verdict == "block"
    }
    assert blocked_hosts == {*spam_hosts, "luckyspin"}


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_finds_minimum_cost_segmentation(seed):
    rng = random.Random(seed)
    name = "".join(rng.choices("ab", k=9))
    costs = {
        "".join(rng.choices("ab", k=rng.randint(1, 4))): rng.uniform(1, 9)
        for _ in range(8)
    }

    def compute_cost(words):
        return sum(
            costs.get(word, 5 + len(word) * math.log(UNKNOWN_LETTER_ODDS))
            for word in words
        )

    segmentations = (
        "".join(map("".join, zip(name, separators))).split()
        for separators in product(("", " "), repeat=9)
    )
    actual = viterbi_segment(name, costs, unknown_cost=5)
    assert "".join(actual) == name and compute_cost(actual) == pytest.approx(
        min(map(compute_cost, segmentations))
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], texts=[]).collect() == []


def test_only_sample_spam_hosts_are_blocked_when_no_rule_matches(spark, sample_dir):
    verdicts = queries.url_verdicts(spark, sample_dir).collect()
    assert len(verdicts) == len(read_table(sample_dir, "pages"))
    assert {("-" in row.host, row.verdict) for row in verdicts if not row.rule} == {
        (True, "block"),
        (False, "allow"),
    }
