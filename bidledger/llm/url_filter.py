"""URL classification using explicit rules, with a naive Bayes fallback on words segmented from the host and path."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.llm.rows import or_empty
from bidledger.operators.joins import repartition_for_fanout, sized_join
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
)

# Words that mark a host as gambling, adult content, drug sales, advertising or abuse.
BLOCKLIST_WORDS = tuple("""
    casino poker bets betting jackpot roulette adult porn xxx escort pills viagra cialis
    ads adserver popunder spam phishing malware warez keygen
    """.split())
MAX_WORD_LENGTH = 24
# An out-of-vocabulary token gets the probability of a word seen once, divided by this factor per letter.
UNKNOWN_LETTER_ODDS = 10
SMOOTHING = 1.0


class Rule(NamedTuple):
    """A ``verdict`` that applies to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    texts: DataFrame,
    rules: Sequence[Rule] = (),
    blocklist_words: Sequence[str] = BLOCKLIST_WORDS,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and ``words`` for each row.

    The longest matching rule sets the verdict, with ties going to the first. If no rule matches, a URL is
    blocked when its score exceeds 0.5. Tokens are segmented using word frequencies from the ``text`` column of
    ``texts`` and from hyphenated hosts. The classifier is trained on all URLs, labelling those with one of the
    ``blocklist_words`` in the host as blocked, so it also learns the words that co-occur with them.

    A URL that is null or lacks ``://`` has an empty host and path, and is scored by the prior alone. URLs are
    never truncated. Each input row produces one output row, even with duplicate rows or duplicate or null ids.
    Other columns are ignored, and empty input produces empty output.
    """
    with intermediates(pages.sparkSession) as persist_result:
        host, path = split_url(F.col(url_col))
        urls = pages.select(
            F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path")
        )
        urls = materialize(urls.withColumn("row", F.monotonically_increasing_id()))
        tokens = urls.selectExpr(
            "row", "stack(2, 'host', host, 'path', path) AS (field, value)"
        )
        tokens = tokens.select(
            "row",
            "field",
            F.posexplode(_extract_words(F.col("value"))).alias("place", "name"),
        )

        hyphenated = F.regexp_extract_all(
            "host", F.lit(r"(?<!\p{L})\p{L}++(?=-)|(?<=-)\p{L}+"), 0
        )
        corpus = texts.select("text").union(urls.select(F.array_join(hyphenated, " ")))
        segmented = segment_names(
            tokens.select("name").distinct(), count_words(corpus), blocklist_words
        )
        words = sized_join(tokens, segmented, ["name"]).select(
            "*", F.posexplode("words").alias("nth", "word")
        )
        words = materialize(words.drop("name", "words"))

        scores, prior = _fit_naive_bayes(words, blocklist_words)
        score = 1 / (
            1 + F.exp(-prior - F.coalesce(F.col("evidence").cast("double"), F.lit(0.0)))
        )
        rule = _match_longest_rule(rules)
        return persist_result(
            urls.join(scores, "row", "left").select(
                "page_id",
                "host",
                "path",
                rule["name"].alias("rule"),
                F.coalesce(
                    rule["verdict"], F.when(score > 0.5, "block").otherwise("allow")
                ).alias("verdict"),
                score.alias("block_score"),
                F.coalesce("words", F.array().cast("array<string>")).alias("words"),
            )
        )


def split_url(url: Column) -> tuple[Column, Column]:
    """Extract the host after the first ``://``, with A-Z lowercased, and the path without query or fragment."""
    host, path = (
        F.regexp_extract(or_empty(url), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return (
        F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        path,
    )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each lowercased ``word`` in the ``text`` column."""
    words = texts.select(F.explode_outer(_extract_words(F.col("text"))).alias("word"))
    return words.filter(F.length("word") <= MAX_WORD_LENGTH).groupBy("word").count()


def segment_names(
    names: DataFrame, word_counts: DataFrame, common_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words``, given the unigram ``word_counts``.

    The vocabulary is never collected: each name's substrings are joined to it, and only the matches are passed
    to the Viterbi search. ``common_words`` get a minimum frequency of one in a thousand.
    """
    word_counts, metrics = materialize_measuring(word_counts, total=F.sum("count"))
    total = (metrics["total"] or 0) + 1000
    # Use a surrogate key: repeating the name on every substring row would take space quadratic in its length.
    names = materialize(names.withColumn("number", F.monotonically_increasing_id()))
    windows = F.array_distinct(
        F.regexp_extract_all("name", F.lit(f"(?=(.{{1,{MAX_WORD_LENGTH}}}))"), 1)
    )
    prefixes = F.transform(
        F.sequence(F.lit(1), F.length("window")),
        lambda length: F.left("window", length),
    )
    substrings = names.select("number", F.explode(windows).alias("window"))
    substrings = substrings.select("number", F.explode(prefixes).alias("word"))
    vocab = sized_join(
        word_counts, substrings.select("word").distinct(), ["word"], "left_semi"
    )

    count = F.greatest(
        "count", F.when(F.col("word").isin(list(common_words)), total // 1000)
    )
    edge = F.when(
        count.isNotNull(),
        F.struct("word", (math.log(total) - F.log(count)).alias("cost")),
    )
    lattices = (
        sized_join(substrings, vocab, ["word"], "left")
        .groupBy("number")
        .agg(F.collect_set(edge).alias("edges"))
    )
    lattices = repartition_for_fanout(lattices.join(names, "number"), "number")

    @F.arrow_udf("array<string>")
    def segment_udf(name_batch: pa.Array, cost_batch: pa.Array) -> pa.Array:
        pairs = zip(name_batch.to_pylist(), cost_batch.to_pylist())
        segmentations = [
            viterbi_segment(name, dict(word_costs), math.log(total))
            for name, word_costs in pairs
        ]
        return pa.array(segmentations, pa.list_(pa.string()))

    return lattices.select(
        "name", segment_udf("name", F.map_from_entries("edges")).alias("words")
    )


def viterbi_segment(
    name: str, word_costs: dict[str, float], unknown_cost: float
) -> list[str]:
    """Find the segmentation with the lowest total negative log probability using the Viterbi algorithm."""

    def get_cost(word: str) -> float:
        return word_costs.get(
            word, unknown_cost + len(word) * math.log(UNKNOWN_LETTER_ODDS)
        )

    best = [(0.0, 0)]
    for stop in range(1, len(name) + 1):
        starts = range(max(0, stop - MAX_WORD_LENGTH), stop)
        best.append(
            min(
                (best[start][0] + get_cost(name[start:stop]), start) for start in starts
            )
        )
    words, stop = [], len(name)
    while stop:
        words.append(name[best[stop][1] : stop])
        stop = best[stop][1]
    return words[::-1]


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def _fit_naive_bayes(
    words: DataFrame, blocklist_words: Sequence[str]
) -> tuple[DataFrame, float]:
    """Fit a multinomial model and return each ``row``'s ``words`` and ``evidence``, along with the prior.

    The evidence and prior are log odds. Words are deduplicated per URL for training, so that one very long URL
    cannot dominate the model.
    """
    examples = words.select("row", "field", "word").distinct()
    is_blocklisted = (F.col("field") == "host") & F.col("word").isin(
        list(blocklist_words)
    )
    urls = examples.groupBy("row").agg(
        F.max(is_blocklisted).alias("blocked"), F.count("*").alias("words")
    )
    urls, metrics = materialize_measuring(
        urls,
        urls=F.count("*"),
        blocked_urls=F.count_if("blocked"),
        words=F.sum("words"),
        blocked_words=F.sum(F.when(F.col("blocked"), F.col("words"))),
    )
    prior = math.log(
        (metrics["blocked_urls"] + 1) / (metrics["urls"] - metrics["blocked_urls"] + 1)
    )
    # Smooth each class in proportion to its size; otherwise every rare word would favour the minority class.
    blocked_share = ((metrics["blocked_words"] or 0) + 1) / (
        (metrics["words"] or 0) + 2
    )
    blocked_freq = F.count_if("blocked") / blocked_share + SMOOTHING
    allowed_freq = F.count_if(~F.col("blocked")) / (1 - blocked_share) + SMOOTHING
    # Cast to decimal so that the sum does not depend on aggregation order.
    weight = F.log(blocked_freq / allowed_freq).cast("decimal(12,6)").alias("weight")
    weights = examples.join(urls, "row").groupBy("field", "word").agg(weight)

    sorted_words = F.array_sort(
        F.collect_list(F.struct("field", "place", "nth", "word"))
    )
    words_by_url = sized_join(words, weights, ["field", "word"]).groupBy("row")
    return (
        words_by_url.agg(
            F.sum("weight").alias("evidence"), sorted_words["word"].alias("words")
        ),
        prior,
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching the row's host and path, or null."""
    host, path = F.col("host"), F.col("path")
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
