"""Toxicity scoring: texts are deobfuscated, then scored using terms learned from labelled documents.

A few words make a document toxic regardless of its length, so the model first finds the *terms* (whole words or
prefixes) that occur almost exclusively in toxic documents. An example gives a prefix more weight if it contains
several word forms with that prefix, which helps with low-resource languages. A logistic regression on a
document's term hits then gives the score.
"""

import math
from collections import Counter, defaultdict
from decimal import Decimal
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.llm.deobfuscation import Deobfuscator, fit_character_model
from bidledger.llm.rows import map_texts, spread
from bidledger.operators.joins import lookup_join
from bidledger.storage.workspace import (
    intermediates,
    materialize,
    materialize_measuring,
)

STEM_LENGTHS = range(4, 8)
# Priors: one term in a thousand is toxic, and 95% of the documents containing a toxic term are labelled toxic.
TERM_PRIOR = 1e-3
TERM_PRECISION = 0.95
# An example adds 1 to a term's count, plus 0.5 each for a second and a third matching word form.
MAX_COUNTED_FORMS = 3
EXTRA_FORM_WEIGHT = Decimal("0.5")
MAX_TERMS = 200_000
FAMILY_HASHES = 3
FAMILY_SHINGLE_WORDS = 3
L2_PENALTY = 0.1

_HITS_SCHEMA = "hits array<struct<toxic: double, clean: double, forms: int, count: long>>, words long"

Terms = dict[str, tuple[float, float]]


class ToxicityModel(NamedTuple):
    """A fitted model. ``terms`` holds each term's weighted toxic and clean example counts, ``base_rate`` the
    expected toxic fraction for a neutral word, and ``weights`` the regression coefficients.
    """

    character_costs: np.ndarray
    terms: Terms
    base_rate: float
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic as 0 or 1).

    The character model uses all documents. The classifier uses at most ``max_examples`` labelled ones, sampled
    by a hash of the id, and keeps at most ``MAX_TERMS`` terms. Labels that are null or have no document are
    ignored. Examples are deduplicated by id, taking the maximum text and counting as toxic if any label is toxic.
    Unless both classes are present, no terms are learned and all texts get the same score.
    """
    character_costs = fit_character_model(docs)
    with intermediates(docs.sparkSession):
        examples = _select_training_examples(
            docs, labels, max_examples, character_costs
        )
        weighted_word_count = F.col("weight") * F.col("variety")
        weights, metrics = materialize_measuring(
            _example_weights(examples),
            toxic=F.sum(weighted_word_count * F.col("toxic")),
            all=F.sum(weighted_word_count),
        )
        base_rate = min(
            float((metrics["toxic"] or 0) + 1) / float((metrics["all"] or 0) + 2),
            TERM_PRECISION,
        )
        examples = examples.join(
            F.broadcast(weights.select("doc_id", "weight")), "doc_id"
        )
        terms = _select_candidate_terms(examples, base_rate)
        return ToxicityModel(
            character_costs, terms, base_rate, _calibrate(examples, terms, base_rate)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add the deobfuscated text as ``restored``, and a ``score`` from 0 to 1 that depends only on the text.

    Null and empty texts score like any text without a toxic term, and texts are never truncated. Rows are
    scored independently, so duplicates get identical scores and empty input gives empty output. Other columns
    pass through, but existing ``restored`` and ``score`` columns are overwritten.
    """
    doc = (
        F.col("doc")
        .withField("restored", F.col("restored"))
        .withField("score", F.col("score"))
    )
    return _score_documents(docs, model, text).select(doc.alias("doc")).select("doc.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float, text: str = "text"
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return (
        _score_documents(docs, model, text)
        .filter(F.col("score") < threshold)
        .select("doc.*")
    )


class Lexicon:
    """Aho-Corasick term matcher for deobfuscated texts. A term that ends in a space matches a whole word."""

    def __init__(self, terms: Terms):
        self._automaton = ahocorasick.Automaton()
        for term, (toxic_count, clean_count) in terms.items():
            self._automaton.add_word(
                f" {term}",
                ((toxic_count + 1) / (clean_count + 1), toxic_count, clean_count, term),
            )
        self._automaton.make_automaton()

    def read(self, text: str) -> tuple[list[tuple], int]:
        """Return one hit per distinct word that matches a term, and the total word count.

        A hit holds the class counts of the word's most toxic term, its number of forms in the text, and the word's count.
        """
        padded = f" {text} "
        terms_by_word = defaultdict(set)
        starts_by_word = defaultdict(set)
        for end, term in self._automaton.iter(padded) if len(self._automaton) else ():
            start = end + 1 - len(term[-1])
            word = padded[start : padded.index(" ", start)]
            terms_by_word[word].add(term)
            starts_by_word[word].add(start)
        form_counts = Counter(
            term for matches in terms_by_word.values() for term in matches
        )
        top_terms = {word: max(matches) for word, matches in terms_by_word.items()}
        return [
            (*term[1:3], form_counts[term], len(starts_by_word[word]))
            for word, term in top_terms.items()
        ], text.count(" ") + 1


def _score_documents(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """Return each row as a ``doc`` struct, with its ``restored`` text and ``score``."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.character_costs, model.terms)
    )

    def init_task():
        deobfuscator = Deobfuscator(broadcast_model.value[0])
        lexicon = Lexicon(broadcast_model.value[1])
        return lambda texts: [
            (restored, *lexicon.read(restored))
            for restored in map(deobfuscator.restore, texts)
        ]

    scan_result = map_texts(
        F.col(text), init_task, f"restored string, {_HITS_SCHEMA}"
    ).alias("reading")
    features = _build_features(
        F.col("reading.hits"), F.col("reading.words"), model.base_rate
    )
    score = 1 / (
        1
        + F.exp(
            -sum(
                float(weight) * feature
                for weight, feature in zip(model.weights, features)
            )
        )
    )
    scanned = spread(docs).select(F.struct("*").alias("doc"), scan_result)
    return scanned.select("doc", "reading.restored", score.alias("score"))


def _log_odds(toxic_count: Column, clean_count: Column, base_rate: float) -> Column:
    """Compute the posterior log-odds that a term is toxic from its weighted toxic and clean example counts."""
    toxic_log_ratio = math.log(TERM_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - TERM_PRECISION) / (1 - base_rate))
    return (
        math.log(TERM_PRIOR)
        + toxic_count * toxic_log_ratio
        + clean_count * clean_log_ratio
    )


def _build_features(hits: Column, word_count: Column, base_rate: float) -> list[Column]:
    """Build the features: intercept, log total strength of distinct hits, max strength, log strength per 100 words."""

    def add_strength(hit: Column) -> Column:
        confidence = F.greatest(
            F.tanh(_log_odds(hit["toxic"], hit["clean"], base_rate) / 2), F.lit(0.0)
        )
        return hit.withField(
            "strength", confidence * F.log1p(hit["toxic"] / (hit["clean"] + 1))
        )

    def sum_hits(value_fn) -> Column:
        return F.aggregate(hits, F.lit(0.0), lambda acc, hit: acc + value_fn(hit))

    hits = F.transform(hits, add_strength)
    return [
        F.lit(1.0),
        F.log1p(sum_hits(lambda hit: hit["strength"])),
        F.greatest(F.array_max(hits["strength"]), F.lit(0.0)),
        F.log1p(
            100 * sum_hits(lambda hit: hit["strength"] * hit["count"]) / word_count
        ),
    ]


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int, character_costs: np.ndarray
) -> DataFrame:
    """Sample at most ``limit`` labelled documents, returning ``doc_id``, ``toxic`` and ``restored``."""
    sc = docs.sparkSession.sparkContext
    doc_labels = labels.filter(F.col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = doc_labels.agg(
        F.max((F.col("toxic").cast("int") > 0).cast("int")).alias("toxic")
    )
    doc_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    broadcast_costs = sc.broadcast(character_costs)

    def init_task():
        deobfuscator = Deobfuscator(broadcast_costs.value)
        return lambda texts: [deobfuscator.restore(text) for text in texts]

    restored = map_texts(F.col("text"), init_task, "string")
    return materialize(examples.select("doc_id", "toxic", restored.alias("restored")))


def _example_weights(examples: DataFrame) -> DataFrame:
    """Downweight near duplicates by cluster size, so a heavily duplicated toxic text does not mark all its words toxic.

    A document's cluster size is the median number of examples that share one of its MinHash values.
    """
    words = F.split("restored", " ")
    shingles = F.arrays_zip(
        *(
            F.slice(words, offset + 1, F.size(words))
            for offset in range(FAMILY_SHINGLE_WORDS)
        )
    )
    example_cols = ("doc_id", "toxic", "variety")
    shingled = examples.withColumn("variety", F.size(F.array_distinct(words)))
    shingled = shingled.select(
        *example_cols, F.explode_outer(shingles).alias("shingle")
    )
    minhashes = F.array(
        *(F.min(F.xxhash64(F.lit(seed), "shingle")) for seed in range(FAMILY_HASHES))
    )
    signatures = shingled.groupBy(*example_cols).agg(minhashes.alias("hashes"))
    signatures = materialize(
        signatures.select(*example_cols, F.explode("hashes").alias("hash"))
    )
    bucket_sizes = lookup_join(
        signatures, signatures.groupBy("hash").count(), ["hash"]
    ).groupBy(*example_cols)
    return bucket_sizes.agg(
        (1 / F.median("count")).cast("decimal(8,6)").alias("weight")
    )


def _select_candidate_terms(examples: DataFrame, base_rate: float) -> Terms:
    """Select the terms that are likely toxic, or would be with one fewer clean example."""
    forms = F.array_join(F.array_distinct(F.split("restored", " ")), " ")
    stems = (
        F.regexp_extract_all("forms", F.lit(f" ([^ ]{{{length}}})"), 1)
        for length in STEM_LENGTHS
    )
    terms = F.concat(
        F.regexp_extract_all("forms", F.lit("[^ ]++ "), 0), *map(F.sort_array, stems)
    )
    example_terms = examples.withColumn(
        "forms", F.concat(F.lit(" "), forms, F.lit(" "))
    ).withColumn("terms", terms)
    # Sorting makes equal stems adjacent, so a lookahead shows how many more word forms the example has.
    lookahead = F.arrays_zip(
        *(
            F.slice("terms", offset + 1, F.size("terms"))
            for offset in (0, 1, MAX_COUNTED_FORMS)
        )
    )
    example_terms = example_terms.select(
        "toxic", "weight", F.inline_outer(lookahead).alias("term", "next", "beyond")
    )
    term = F.col("term")
    form_weight = (
        F.when(term == F.col("beyond"), 0)
        .when(term == F.col("next"), EXTRA_FORM_WEIGHT)
        .otherwise(1)
    )
    contribution = F.col("weight") * form_weight
    counts = example_terms.select(
        "term", "toxic", contribution.cast("decimal(8,7)").alias("vote")
    ).groupBy("term")
    counts = counts.agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("vote"))).cast("double").alias("toxic"),
        F.sum(F.when(F.col("toxic") == 0, F.col("vote"))).cast("double").alias("clean"),
    ).fillna(0.0)
    log_odds = _log_odds(
        F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0.0)), base_rate
    )
    ranked_terms = counts.filter(F.col("term").isNotNull() & (log_odds > 0)).orderBy(
        log_odds.desc(), "term"
    )
    return {
        term: (toxic_count, clean_count)
        for term, toxic_count, clean_count in ranked_terms.limit(MAX_TERMS).collect()
    }


def _calibrate(examples: DataFrame, terms: Terms, base_rate: float) -> np.ndarray:
    """Fit the logistic regression on leave-one-out features, excluding each example from its own hits' counts."""
    broadcast_terms = examples.sparkSession.sparkContext.broadcast(terms)

    def init_task():
        lexicon = Lexicon(broadcast_terms.value)
        return lambda texts: [lexicon.read(text) for text in texts]

    def leave_one_out(hit: Column) -> Column:
        contribution = F.col("weight") * (
            1
            + (F.least(hit["forms"], F.lit(MAX_COUNTED_FORMS)) - 1) * EXTRA_FORM_WEIGHT
        )
        for field, indicator in (
            ("toxic", F.col("toxic")),
            ("clean", 1 - F.col("toxic")),
        ):
            hit = hit.withField(
                field, F.greatest(hit[field] - contribution * indicator, F.lit(0.0))
            )
        return hit

    scanned = examples.withColumn(
        "reading", map_texts(F.col("restored"), init_task, _HITS_SCHEMA)
    )
    features = _build_features(
        F.transform("reading.hits", leave_one_out), F.col("reading.words"), base_rate
    )
    rows = scanned.select(
        "doc_id", F.array("toxic", "weight", *features).cast("array<double>")
    ).collect()
    training_data = np.array([values for _, values in sorted(rows)]).reshape(
        -1, 2 + len(features)
    )
    return _fit_logistic_regression(
        training_data[:, 2:], training_data[:, 0], training_data[:, 1]
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit by damped Newton steps with an L2 penalty, dropping non-intercept features with negative coefficients."""
    active_idx = np.arange(features.shape[1])
    while True:
        inputs = features[:, active_idx]
        coefficients = np.zeros(len(active_idx))
        squared_decrement = 1.0
        while squared_decrement > 1e-12:
            predicted = 1 / (1 + np.exp(-inputs @ coefficients))
            gradient = (
                inputs.T @ (sample_weights * (targets - predicted))
                - L2_PENALTY * coefficients
            )
            hessian = (
                inputs.T * (sample_weights * predicted * (1 - predicted))
            ) @ inputs
            step = np.linalg.solve(
                hessian + L2_PENALTY * np.eye(len(active_idx)), gradient
            )
            squared_decrement = abs(step @ gradient)
            coefficients += step / (1 + math.sqrt(squared_decrement))
        if (coefficients[1:] >= 0).all():
            return np.bincount(active_idx, coefficients, features.shape[1])
        active_idx = np.delete(active_idx, 1 + coefficients[1:].argmin())
