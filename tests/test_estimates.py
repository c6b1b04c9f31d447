from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from bidledger.analytics import estimates, queries
from bidledger.analytics.duckdb_sql import TENDERS
from tests.support import run_duckdb_query, make_df, read_table

EXACT_PARTICIPANT_COUNTS_SQL = """
SELECT tender_country, year(tender_year), count(DISTINCT tender_id), count(DISTINCT buyer_name),
       count(DISTINCT bidder_name)
FROM tender_rows WHERE tender_country IS NOT NULL AND tender_year IS NOT NULL
GROUP BY tender_country, ROLLUP (year(tender_year))
"""
SORTED_PRICES_SQL = f"""
WITH {TENDERS}
SELECT tender_country, list_sort(list(price::DOUBLE)) FROM tenders WHERE price IS NOT NULL GROUP BY ALL
"""


def generate_rows(spark, num_rows, *column_exprs):
    """Generate synthetic tender rows to test sketches at sizes they cannot represent exactly."""
    df = spark.range(num_rows, numPartitions=16).selectExpr(*column_exprs)
    return make_df(spark, []).unionByName(df, allowMissingColumns=True)


def assert_quantiles_are_close(row, prices):
    assert row.tenders == len(prices) and row.p50 <= row.p90 <= row.p99
    for quantile, price in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = range(bisect_left(prices, price) + 1, bisect_right(prices, price) + 1)
        assert (
            min(abs(rank - quantile * len(prices)) for rank in ranks)
            <= 0.005 * len(prices) + 1
        )


def assert_frequent_names_are_found(result, counts):
    total = counts.total()
    rows_by_name = {row.bidder_name: row for row in result.collect()}
    assert {name for name, count in counts.items() if count >= 0.002 * total} <= set(
        rows_by_name
    )
    for name, row in rows_by_name.items():
        assert counts[name] >= 0.001 * total >= abs(row.estimated_rows - counts[name])
        assert row.total_rows == total


def test_approx_distinct_participants_are_within_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2:]
        for row in run_duckdb_query(data_dir, EXACT_PARTICIPANT_COUNTS_SQL)[1]
    }
    approx = {
        row[:2]: row[2:]
        for row in queries.approx_distinct_participants(spark, data_dir).collect()
    }

    assert approx.keys() == exact.keys()
    for key, counts in exact.items():
        for estimate, count in zip(approx[key], counts):
            assert abs(estimate - count) <= max(2, 0.05 * count) and (
                estimate == 0
            ) == (count == 0)


def test_sketches_merge_across_selected_years_without_source_rows(spark):
    df = generate_rows(
        spark,
        600_000,
        "'XA' AS tender_country",
        "make_timestamp_ntz(int(2015 + id % 3), 1, 1, 0, 0, 0) AS tender_year",
        "string(id) AS tender_id",
        "'' AS buyer_name",
    )
    sketches = estimates.build_participant_sketches(df).filter("tender_year <> 2016")
    merged = (
        estimates.estimate_participants(sketches)
        .filter(F.col("tender_year").isNull())
        .first()
    )
    assert abs(merged.tenders - 400_000) < 20_000 and (
        merged.buyers,
        merged.bidders,
    ) == (1, 0)


def test_price_quantiles_are_within_rank_error(spark, data_dir):
    prices_by_country = dict(run_duckdb_query(data_dir, SORTED_PRICES_SQL)[1])
    rows = queries.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == len(prices_by_country)
    for row in rows:
        assert_quantiles_are_close(row, prices_by_country[row.tender_country])


def test_price_quantiles_are_within_rank_error_on_large_input(spark):
    df = generate_rows(
        spark, 200_000, "string(id) AS tender_id", "double(id) AS tender_finalprice_eur"
    )
    assert_quantiles_are_close(
        estimates.estimate_price_quantiles(df).first(), range(200_000)
    )


def test_frequent_bidders_are_found(spark, data_dir):
    names = (row["bidder_name"] for row in read_table(data_dir, "tender_rows"))
    counts = Counter(name for name in names if name is not None)
    assert_frequent_names_are_found(
        queries.approx_frequent_bidders(spark, data_dir), counts
    )


def test_frequent_bidders_are_found_in_long_tail_distribution(spark):
    name_expr = "CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1010 = 1 THEN 'just out' ELSE string(id) END"
    df = generate_rows(spark, 2_000_000, f"{name_expr} AS bidder_name")
    counts = Counter({"just in": 4000, "just out": 1981}) + Counter(
        range(2_000_000 - 5981)
    )
    assert_frequent_names_are_found(estimates.find_frequent_bidders(df), counts)
