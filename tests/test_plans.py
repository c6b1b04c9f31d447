"""Test physical plan properties that affect performance on large tables."""

import pytest

from bidledger.analytics import suppliers
from bidledger.operators.joins import BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES
from bidledger.quality import normalize, queries
from bidledger.sources.tables import tender_rows
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    initial_plan,
    get_shuffle_sizes,
    year,
)


@pytest.mark.parametrize(
    "query", [queries.price_outliers, queries.eur_conversion_check]
)
def test_prices_join_quantiles_without_a_shuffle(spark, odd_dir, configure, query):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = final_plan(query(spark, odd_dir))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_tender_merge_uses_hash_aggregation(spark, odd_dir):
    variants_plan = initial_plan(
        normalize.get_tender_variants(tender_rows(spark, odd_dir))
    )
    assert "Sort" not in variants_plan and variants_plan.count("HashAggregate") == 2
    merge_plan = final_plan(normalize.merge_tenders(tender_rows(spark, odd_dir)))
    assert merge_plan.count("FileScan") == 1


def test_only_conflicting_tenders_resolve_to_max_values(spark, tmp_path):
    rows = [
        ("a", "XA", None),
        ("a", "XA", None),
        ("b", "XA", "z"),
        ("b", "XB", None),
        ("b", None, "y"),
    ]
    columns = ("tender_id", "tender_country", "tender_title")

    tables = normalize.split_hierarchy(
        make_df(spark, [dict(zip(columns, row)) for row in rows]), str(tmp_path)
    )

    assert_same_rows(
        tables["tenders"].select(*columns), [("a", "XA", None), ("b", "XB", "z")]
    )
    assert all(
        uri.startswith(tmp_path.as_uri())
        for uri in normalize.count_hierarchy_rows(tables).inputFiles()
    )


def test_deduplication_shuffles_full_rows_only_for_duplicates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    export_df = make_df(
        spark, [{"lot_title": str(i)} for i in [*range(2000), *range(10)]]
    )

    deduped_df = normalize.drop_repeated_rows(export_df)

    assert (
        10
        <= sum(
            num_rows
            for num_columns, num_rows in get_shuffle_sizes(deduped_df)
            if num_columns > 2
        )
        <= 20
    )
    assert_same_rows(
        deduped_df.select("lot_title", "copies"),
        [(str(i), 1 + (i < 10)) for i in range(2000)],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 256, DEFAULT_BROADCAST_BYTES])
def test_duplicate_counts_are_exact_despite_hash_collisions_and_saturated_filter(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_CONF: str(broadcast_bytes)})
    nan = float("nan")
    # Hashing skips nulls, so the first two rows differ but have the same hash.
    expected = [("x", None, 1.0, 1), (None, "x", 1.0, 1), (None, None, None, 3)]
    expected += [(str(i), "y", 1.0, 1 + i % 3) for i in range(150)]
    signed_rows = [("z", "z", value) for value in (0.0, -0.0, nan, -nan)]
    rows = [
        row[:3] for copy_index in range(3) for row in expected if copy_index < row[3]
    ]

    deduped_df = normalize.drop_repeated_rows(
        spark.createDataFrame([*rows, *signed_rows], "a string, b string, c double")
    )
    assert_same_rows(deduped_df, [*expected, ("z", "z", 0.0, 2), ("z", "z", nan, 2)])


def generate_winning_bids(spark, num_rows, tender, bidder):
    """Generate ``num_rows`` winning bid rows priced at 1; ``tender`` and ``bidder`` are SQL expressions over ``id``."""
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"string({tender}) AS tender_id",
        f"string({bidder}) AS bidder_name",
        *("'1' AS lot_row_nr", "'1' AS bid_row_nr", "'yes' AS bid_iswinning"),
        *("1D AS bid_price_eur", "TIMESTAMP_NTZ '2020-01-01' AS tender_year"),
    )


def test_winning_bid_is_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    revenue = suppliers.winning_supplier_revenue(
        generate_winning_bids(spark, 2000, tender="id DIV 2", bidder="id % 2")
    )

    assert sum(num_rows for _, num_rows in get_shuffle_sizes(revenue)) <= 1010
    assert_same_rows(revenue, [("0", 2020, 1000, 500.0), ("1", 2020, 1000, 500.0)])


def test_skewed_bid_members_are_not_collected_into_one_row(spark):
    num_members = suppliers.CROWDED_BID_ROWS + 1

    revenue = suppliers.winning_supplier_revenue(
        generate_winning_bids(spark, num_members, tender="'t'", bidder="id")
    )

    assert (
        sorted(num_rows for _, num_rows in get_shuffle_sizes(revenue))[1:]
        == [num_members] * 3
    )
    assert_same_rows(
        revenue, [(str(i), 2020, 1, 1 / num_members) for i in range(num_members)]
    )


@pytest.mark.parametrize("crowded_bids", [0, 1, 100])
def test_revenue_does_not_depend_on_skewed_bid_limit(spark, monkeypatch, crowded_bids):
    monkeypatch.setattr(suppliers, "CROWDED_BID_ROWS", 0)
    monkeypatch.setattr(suppliers, "MOST_CROWDED_BIDS", crowded_bids)
    columns = ("tender_id", "bidder_name", "bid_price_eur", "tender_year")
    rows = [
        ("shared", "a", 8.0, year(2019)),
        ("shared", "", None, None),
        ("shared", None, 9.995, year(2020)),
    ]
    rows += [
        ("sole", "a", 1.0, year(2020)),
        ("unpriced", "a", float("nan"), None),
        ("unpriced", "A", 1e16, None),
    ]
    rows += [("nameless", None, 7.0, year(2020)), (None, "a", 7.0, year(2020))]
    common = {"lot_row_nr": "1", "bid_row_nr": "1", "bid_iswinning": "yes"}

    revenue = suppliers.winning_supplier_revenue(
        make_df(spark, [common | dict(zip(columns, row)) for row in rows * 2])
    )

    assert_same_rows(
        revenue,
        [
            ("a", 2020, 2, 6.0),
            ("", 2020, 1, 5.0),
            ("a", None, 1, None),
            ("A", None, 1, None),
        ],
    )
    assert_same_rows(suppliers.winning_supplier_revenue(make_df(spark, [])), [])
