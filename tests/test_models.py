"""Evaluate models on holdout years and test them with edge-case rows and empty training data."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from bidledger.analytics.duckdb_sql import TENDERS
from bidledger.functions.duckdb_sql import MARKET
from bidledger.models import queries
from bidledger.models.anomalies import score_anomalies
from bidledger.models.markets import classify_market_from_title
from bidledger.models.prices import estimate_missing_prices
from bidledger.models.recommendations import (
    ANY_MARKET,
    recommend_suppliers,
    compute_candidate_ranks,
)
from bidledger.models.segments import segment_buyers
from bidledger.models.single_bid import predict_single_bid
from bidledger.sources.tables import tender_rows
from tests.support import assert_same_rows, run_duckdb_query, make_df, year

HOLDOUT_LOTS_SQL = """
SELECT tender_id, lot_row_nr, max(lot_bidscount) = 1 FROM tender_rows
WHERE (tender_id || lot_row_nr) IS NOT NULL
GROUP BY tender_id, lot_row_nr HAVING year(max(tender_year)) > 2018 AND max(lot_bidscount) >= 1
"""
TRAINING_MEDIAN_SQL = f"""
WITH {TENDERS} SELECT median(price::DOUBLE) FROM tenders WHERE price > 0 AND tender_year <= 2018
"""
HOLDOUT_PRICES_SQL = f"""
WITH {TENDERS} SELECT tender_id, if(price > 0, price::DOUBLE, NULL) FROM tenders
WHERE (price > 0 AND tender_year <= 2018) IS NOT TRUE
"""
HOLDOUT_MARKETS_SQL = f"""
WITH {TENDERS} SELECT tender_id, {MARKET} AS market FROM tenders
WHERE (market IS NOT NULL AND tender_year <= 2018) IS NOT TRUE
  AND tender_id IN (SELECT tender_id FROM tender_rows WHERE tender_title IS NOT NULL)
"""
PURCHASES_SQL = f"""
SELECT DISTINCT buyer_id, {MARKET} AS market, tender_id FROM tender_rows
WHERE (buyer_id || tender_id || market) IS NOT NULL
"""
AWARDS_SQL = f"""
SELECT DISTINCT buyer_id, bidder_id, tender_country, {MARKET}, tender_id FROM tender_rows
WHERE bid_iswinning = 'yes' AND (buyer_id || bidder_id || tender_id) IS NOT NULL
"""


def fetch_duckdb_rows(data_dir, statement):
    return run_duckdb_query(data_dir, statement)[1]


def perturb_holdout_years(rows, **overrides):
    perturbed = {
        name: F.expr(f"if(year(tender_year) > 2018, {sql}, {name})")
        for name, sql in overrides.items()
    }
    return rows.withColumns(perturbed)


def test_single_bid_model_meets_holdout_auc_threshold(spark, sample_dir):
    lots = queries.predict_single_bid(spark, sample_dir).toPandas()
    positive_scores, negative_scores = (
        lots.score[lots.single_bid == label].to_numpy() for label in (True, False)
    )
    area_under_curve = (
        np.sign(positive_scores[:, None] - negative_scores).mean() + 1
    ) / 2
    assert len(lots) >= 300 and area_under_curve >= 0.68


def test_every_holdout_lot_gets_a_probability(spark, odd_dir):
    lots = queries.predict_single_bid(spark, odd_dir).collect()
    assert_same_rows(
        [lot[:3] for lot in lots], fetch_duckdb_rows(odd_dir, HOLDOUT_LOTS_SQL)
    )
    assert all(0 <= lot.score <= 1 for lot in lots)


def test_price_model_beats_median_baseline(spark, sample_dir):
    labeled = (
        queries.estimate_missing_prices(spark, sample_dir)
        .toPandas()
        .dropna(subset="final_price")
    )
    ((median,),) = fetch_duckdb_rows(sample_dir, TRAINING_MEDIAN_SQL)
    model_error = np.abs(np.log(labeled.final_price / labeled.predicted_price)).mean()
    baseline_error = np.abs(np.log(labeled.final_price / median)).mean()
    assert len(labeled) >= 200 and model_error <= 0.7 * baseline_error


def test_every_unseen_tender_gets_a_finite_price(spark, odd_dir):
    tenders = queries.estimate_missing_prices(spark, odd_dir).collect()
    assert_same_rows(
        [tender[:2] for tender in tenders],
        fetch_duckdb_rows(odd_dir, HOLDOUT_PRICES_SQL),
    )
    assert all(0 < tender.predicted_price < math.inf for tender in tenders)


def test_market_classifier_meets_accuracy_threshold(spark, sample_dir):
    labeled = (
        queries.classify_market_from_title(spark, sample_dir)
        .toPandas()
        .dropna(subset="market")
    )
    assert (
        len(labeled) >= 200
        and (labeled.market == labeled.predicted_market).mean() >= 0.6
    )


def test_every_unseen_title_gets_a_known_market(spark, odd_dir):
    tenders = queries.classify_market_from_title(spark, odd_dir).collect()
    assert_same_rows(
        [tender[:2] for tender in tenders],
        fetch_duckdb_rows(odd_dir, HOLDOUT_MARKETS_SQL),
    )
    assert {tender.predicted_market for tender in tenders} <= {"05", "11", "23"}


@pytest.mark.parametrize(
    "model, outcome, hidden",
    [
        (predict_single_bid, "single_bid", {"lot_bidscount": "2 * lot_bidscount"}),
        (
            estimate_missing_prices,
            "final_price",
            {"tender_finalprice_eur": "1D", "bid_price_eur": "1D"},
        ),
        (classify_market_from_title, "market", {"tender_maincpv": "'99'"}),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, sample_dir, model, outcome, hidden
):
    df = tender_rows(spark, sample_dir)
    before, after = (
        model(input_df).drop(outcome)
        for input_df in (df, perturb_holdout_years(df, **hidden))
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize("history", [0, 1, 2])
def test_models_handle_empty_or_minimal_training_data(spark, history):
    lot = {
        "lot_row_nr": "1",
        "lot_bidscount": 1,
        "tender_title": "",
        "tender_maincpv": "45",
    }
    training_rows = [
        lot
        | {
            "tender_id": f"t{n}",
            "tender_year": year(2018),
            "tender_finalprice_eur": 8.0 * 1000**n,
        }
        for n in range(history)
    ]
    df = make_df(
        spark, [*training_rows, lot | {"tender_id": "later", "tender_year": year(2019)}]
    )

    assert 0 < predict_single_bid(df).first().score < 1
    assert classify_market_from_title(df).first().predicted_market == (
        "45" if history else None
    )
    expected_price = [None, 8.0, math.sqrt(8 * 8000)][history]
    assert estimate_missing_prices(df).first().predicted_price == pytest.approx(
        expected_price
    )


def check_counts_and_get_segment_distances(spark, data_dir):
    """Check each buyer's counts and return squared distances to the assigned, nearest and global centroids."""
    counts = defaultdict(lambda: np.zeros(100, int))
    for buyer, market, _ in fetch_duckdb_rows(data_dir, PURCHASES_SQL):
        counts[buyer][int(market)] += 1
    buyers = queries.buyer_segments(spark, data_dir).collect()
    expected = [
        (buyer, int(by_market.sum()), f"{by_market.argmax():02d}")
        for buyer, by_market in counts.items()
    ]
    assert_same_rows([buyer[:3] for buyer in buyers], expected)

    profiles = np.array([counts[buyer.buyer_id] / buyer.purchases for buyer in buyers])
    segments = np.array([buyer.segment for buyer in buyers])
    assert set(segments) <= set(range(8))
    distances = {
        s: ((profiles - profiles[segments == s].mean(0)) ** 2).sum(1)
        for s in set(segments)
    }
    assigned = np.array(
        [distances[segment][index] for index, segment in enumerate(segments)]
    )
    return (
        assigned,
        np.min(list(distances.values()), axis=0),
        ((profiles - profiles.mean(0)) ** 2).sum(1),
    )


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    assigned, nearest, overall = check_counts_and_get_segment_distances(
        spark, sample_dir
    )
    assert (
        assigned <= nearest + 1e-12
    ).mean() >= 0.95 and assigned.sum() <= 0.65 * overall.sum()


def test_fewer_buyers_than_segments(spark, odd_dir):
    assigned, nearest, _ = check_counts_and_get_segment_distances(spark, odd_dir)
    assert (assigned <= nearest + 1e-12).all()


def test_equal_profiles_share_a_segment(spark):
    markets_by_buyer = {
        "small": ["11", "12"],
        "large": ["11", "12"] * 3,
        "other": ["13"],
    }
    rows = [
        {"buyer_id": buyer, "tender_id": f"t{i}", "tender_maincpv": market}
        for buyer, markets in markets_by_buyer.items()
        for i, market in enumerate(markets)
    ]
    segments = dict(
        segment_buyers(make_df(spark, rows)).select("buyer_id", "segment").collect()
    )
    assert segments["small"] == segments["large"] != segments["other"]


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    buyer_wins = defaultdict(Counter)
    supplier_wins = defaultdict(Counter)
    existing = defaultdict(set)
    for buyer, bidder, country, market, _ in fetch_duckdb_rows(data_dir, AWARDS_SQL):
        existing[buyer].add(bidder)
        for key in {market or ANY_MARKET, ANY_MARKET}:
            buyer_wins[buyer][country, key] += 1
            supplier_wins[country, key][bidder] += 1
    expected = []
    for buyer, market_wins in buyer_wins.items():
        scores = Counter()
        for key, wins in market_wins.items():
            total = supplier_wins[key].total()
            scores |= {
                s: wins / market_wins.total() * count / total
                for s, count in supplier_wins[key].items()
            }
        ranked = sorted(
            (-score, bidder)
            for bidder, score in scores.items()
            if bidder not in existing[buyer]
        )
        expected += [
            (buyer, rank, bidder, -score)
            for rank, (score, bidder) in enumerate(ranked[:10], 1)
        ]

    actual = queries.recommend_suppliers(spark, data_dir).select(
        "buyer_id", "place", "bidder_id", "score"
    )
    assert_same_rows(actual, expected)


def test_skewed_buyer_candidates_are_bounded_per_market_and_spread_across_partitions(
    spark,
):
    columns = (
        "'XA' AS tender_country",
        "if(id < 20000, '45', '72') AS market",
        "string(id) AS bidder_id",
    )
    suppliers = spark.range(40_000).selectExpr(
        *columns, "1L AS supplier_wins", "id + 1 AS slot"
    )
    wins = spark.range(10_000, 20_001).selectExpr(
        *columns, "'hot' AS buyer_id", "1L AS wins"
    )

    candidates = (
        compute_candidate_ranks(wins, suppliers, n=10)
        .select("market", F.spark_partition_id())
        .collect()
    )

    assert Counter(market for market, _ in candidates) == {"45": 10_010, "72": 11}
    assert (
        max(Counter(partition_id for _, partition_id in candidates).values())
        < len(candidates) / 3
    )


def test_recommendations_beat_popularity_baseline_on_new_suppliers(spark, sample_dir):
    training_pairs, holdout_pairs = (
        [
            award[:2]
            for award in fetch_duckdb_rows(
                sample_dir, f"{AWARDS_SQL} AND year(tender_year) {op} 2018"
            )
        ]
        for op in ("<=", ">")
    )
    new_pairs = set(holdout_pairs) - set(training_pairs)
    bidders_by_wins = [
        bidder
        for bidder, _ in Counter(bidder for _, bidder in training_pairs).most_common()
    ]
    known_pairs = set(training_pairs)
    baseline_pairs = {
        (buyer, bidder)
        for buyer in {buyer for buyer, _ in training_pairs}
        for bidder in [
            bidder for bidder in bidders_by_wins if (buyer, bidder) not in known_pairs
        ][:10]
    }

    training_df = tender_rows(spark, sample_dir).where(F.year("tender_year") <= 2018)
    recommended_pairs = {
        (row.buyer_id, row.bidder_id)
        for row in recommend_suppliers(training_df).collect()
    }
    assert len(recommended_pairs & new_pairs) >= 2 * len(baseline_pairs & new_pairs) > 0


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    def make_tender(index, **overrides):
        defaults = {
            "tender_id": f"t{index}",
            "tender_country": "XA",
            "tender_maincpv": "45",
            "tender_proceduretype": "OPEN",
            "tender_finalprice_eur": 5000.0 + index,
            "tender_estimatedprice_eur": 6000.0,
            "lot_bidscount": 4 + index % 3,
            "tender_biddeadline": datetime(2015, 2, 1),
            "tender_awarddecisiondate": datetime(2015, 3, 10 + index % 15),
        }
        return defaults | overrides

    anomalies = {
        "price": {"tender_finalprice_eur": 5e8, "tender_estimatedprice_eur": 6e8},
        "price_against_estimate": {"tender_estimatedprice_eur": 60.0},
        "decision_period": {"tender_awarddecisiondate": datetime(2015, 1, 1)},
        "bids": {"lot_bidscount": 1},
        "procedure": {"tender_proceduretype": "DIRECT"},
    }
    rows = [make_tender(i) for i in range(200)] * 2 + [{"tender_id": "blank"}, {}]
    rows += [
        make_tender(0, tender_id=reason, **overrides)
        for reason, overrides in anomalies.items()
    ]

    ranking = score_anomalies(make_df(spark, rows)).orderBy("place").collect()

    assert {row.tender_id: row.main_reason for row in ranking[:5]} == {
        reason: reason for reason in anomalies
    }
    assert len(ranking) == 206 and all(row.score == 0 for row in ranking[5:])


def test_every_tender_gets_a_unique_anomaly_rank(spark, data_dir):
    ranking = queries.tender_anomaly_scores(spark, data_dir).orderBy("place").collect()
    tenders = fetch_duckdb_rows(
        data_dir, f"WITH {TENDERS} SELECT tender_id FROM tenders"
    )
    assert_same_rows([row[:1] for row in ranking], tenders)
    assert [row.place for row in ranking] == list(range(1, len(ranking) + 1))
    assert all(
        math.inf > prev.score >= curr.score >= 0
        for prev, curr in zip(ranking, ranking[1:])
    )
