"""Test each query's handling of nulls, ties and boundaries on small inputs with hand-computed results."""

import hashlib
from datetime import date, datetime

import pytest

from bidledger.registry import discover_queries
from tests.support import (
    LINES_SCHEMA,
    UPDATES_SCHEMA,
    assert_same_rows,
    line_records,
    write_parquet,
    year,
)

COLUMN_ALIASES = {
    "tender": "tender_id",
    "country": "tender_country",
    "year": "tender_year",
    "price": "tender_finalprice_eur",
    "national": "tender_finalprice",
    "currency": "tender_finalprice_currency",
    "estimate": "tender_estimatedprice_eur",
    "procedure": "tender_proceduretype",
    "cpv": "tender_maincpv",
    "call": "tender_publications_firstcallfortenderdate",
    "deadline": "tender_biddeadline",
    "award": "tender_awarddecisiondate",
    "start": "tender_estimatedstartdate",
    "completion": "tender_estimatedcompletiondate",
    "score": "tender_indicator_integrity_single_bid",
    "buyer": "buyer_id",
    "sectors": "buyer_mainactivities",
    "lot": "lot_row_nr",
    "bids": "lot_bidscount",
    "method": "lot_selectionmethod",
    "bid": "bid_row_nr",
    "offer": "bid_price_eur",
    "won": "bid_iswinning",
    "bidder": "bidder_id",
    "name": "bidder_name",
}
CONSTRUCTION_CPV_CODE = "45000000"


def rows(columns, *values, **defaults):
    """Build one record per tuple in ``values``, applying ``defaults`` and resolving column aliases."""
    records = (
        defaults | dict(zip(columns.split(), value, strict=True)) for value in values
    )
    return [
        {
            COLUMN_ALIASES.get(name, name): (
                year(value) if name == "year" and value else value
            )
            for name, value in fields
        }
        for fields in map(dict.items, records)
    ]


def day(month, day_of_month, hour=0):
    return datetime(2015, month, day_of_month, hour)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, records=(), updates=(), files=None):
        write_parquet(tmp_path / "tender_rows.parquet", list(records))
        write_parquet(
            tmp_path / "tender_updates.parquet", list(updates), UPDATES_SCHEMA
        )
        write_parquet(
            tmp_path / "csv_lines.parquet", line_records(files or {}), LINES_SCHEMA
        )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_duplicate_export_files(run):
    files = {
        "country_data/xa/b.csv": ["h", "1", "2"],
        "country_data/xa/a.csv": ["other header", "1", "2", " "],
        "country_data/xa/a copy.csv": ["h", "1", "2"],
        "country_data/xa/reordered.csv": ["h", "2", "1"],
        "country_data/xa/old/a.csv": ["h", "1", "2"],
        **dict.fromkeys(
            ["country_data/xb/empty.csv", "country_data/xc/empty.csv"], ["h"]
        ),
    }
    expected = [
        (f"country_data/xa/{name}.csv", "country_data/xa/a.csv", 2)
        for name in ("b", "a copy")
    ]
    assert_same_rows(run("duplicate_export_files", files=files), expected)


def test_export_coverage_gaps(run):
    counts = {2010: 4, 2011: 2, 2012: 1, 2014: 4, 2015: 5, None: 9}
    records = rows(
        "tender year",
        *((f"{y} {n}", y) for y in counts for n in range(counts[y])),
        country="XA",
    )
    assert_same_rows(
        run("export_coverage_gaps", records * 2),
        [("XA", 2012, 1, 4.0), ("XA", 2013, 0, 4.0)],
    )


def test_lowest_bid_lost(run):
    records = rows(
        "lot bid offer won",
        *[
            ("1", "1", 90, None),
            ("1", "2", 100, "yes"),
            ("1", "3", 120, "yes"),
            ("1", "4", 0, "no"),
        ],
        *[
            ("2", "1", 50, "no"),
            ("2", "2", 50, "yes"),
            ("3", "1", 10, "no"),
            ("3", "2", None, "yes"),
        ],
        tender="t",
        method="LOWEST_PRICE",
    )
    records += rows(
        "bid offer won",
        ("1", 1, "no"),
        ("2", 9, "yes"),
        tender="t",
        lot="4",
        method="BEST_VALUE",
    )
    assert_same_rows(
        run("lowest_bid_lost", records), [("t", "1", 3, 90.0, 100.0, 10.0)]
    )


def test_spend_counted_once(run):
    records = rows(
        "tender year price",
        ("a", 2014, 4),
        ("a", 2015, 10),
        ("b", 2015, None),
        (None, 2015, 99),
    )
    assert_same_rows(
        run("spend_counted_once", records), [(None, 2015, 2, 1, 10.0, 14.0, 1.4)]
    )


def test_sector_spend_by_year(run):
    records = rows(
        "tender sectors price",
        ("a", "X, Y,", 6),
        ("a", "Y", 6),
        ("a", None, 10),
        ("b", " ", 3),
    )
    expected = [(None, "X", 1, 5.0), (None, "Y", 1, 5.0), (None, None, 1, 3.0)]
    assert_same_rows(run("sector_spend_by_year", records), expected)


def test_procedure_mix(run):
    records = rows(
        "tender procedure price",
        ("a", "OPEN", 1),
        ("b", "OPEN", 2),
        ("c", None, 1),
        ("d", "X", None),
    )
    expected = [
        ("OPEN", 2, 3.0, 0.5, 0.75),
        (None, 1, 1.0, 0.25, 0.25),
        ("X", 1, None, 0.25, None),
    ]
    assert_same_rows(
        run("procedure_mix", records * 2), [(None, None, *row) for row in expected]
    )


def test_country_spend_growth(run):
    records = rows(
        "country year price",
        ("A", 2010, 2),
        ("A", 2011, 6),
        ("A", 2013, 1),
        ("B", 2010, 0),
        ("B", 2011, 2),
    )
    expected = [
        ("A", 2010, 2.0, None, None, 2.0, 1.0),
        ("A", 2011, 6.0, 2.0, 3.0, 8.0, 0.75),
        ("A", 2013, 1.0, None, None, 9.0, 1.0),
        ("B", 2010, 0.0, None, None, 0.0, 0.0),
        ("B", 2011, 2.0, 0.0, None, 2.0, 0.25),
    ]
    assert_same_rows(run("country_spend_growth", records), expected)


def test_dashboard_spend_cube(run):
    cube = run(
        "dashboard_spend_cube",
        rows("tender country price", ("a", "A", 1), ("a", None, 2), (None, "A", 4)),
    )
    actual = cube.filter("rolled_up IN (7, 15)").select(
        "rolled_up", "tender_country", "row_count", "tenders", "amount"
    )
    assert_same_rows(
        actual, [(7, "A", 2, 1, 5.0), (7, None, 1, 1, 2.0), (15, None, 3, 1, 7.0)]
    )


def test_active_contracts_by_month(run):
    records = rows(
        "tender start completion price",
        ("over new year", day(12, 31), year(2016), 10),
        ("unpriced", day(11, 20), day(11, 2), None),
        ("backwards", day(3, 1), day(2, 1), 5),
        ("121 months", year(2015), year(2025), 5),
    )
    expected = [
        (date(2015, 11, 1), 1, None),
        (date(2015, 12, 1), 1, 5.0),
        (date(2016, 1, 1), 1, 5.0),
    ]
    assert_same_rows(
        run("active_contracts_by_month", records).drop("tender_country"), expected
    )


def test_supplier_directory(run):
    records = rows(
        "bidder name tender year won",
        *[
            ("1", "b", "t", 2012, "yes"),
            ("1", "a", "t", 2011, "no"),
            ("1", None, None, 2019, "yes"),
        ],
        ("2", None, "t", None, "YES"),
    )
    expected = [
        ("1", "a", None, 2, 2011, 2019, 1, 1),
        ("2", None, None, 0, None, None, 1, 0),
    ]
    assert_same_rows(run("supplier_directory", records), expected)


def test_winning_supplier_revenue(run):
    records = rows(
        "bid name offer won",
        *[("1", "a", 8, "yes"), ("1", "b", 8, "yes"), ("1", None, 10, "yes")],
        *[("2", "a", None, "yes"), ("3", "b", 99, "no")],
        tender="t",
        lot="1",
    )
    assert_same_rows(
        run("winning_supplier_revenue", records * 2),
        [("a", None, 2, 5.0), ("b", None, 1, 5.0)],
    )


def test_top_suppliers_per_country_year(run):
    tied_suppliers = [(name, 1) for name in "bcdefghijklmnopq"]
    records = rows(
        "name price", *tied_suppliers, ("a", None), (None, 9), country="A", year=2015
    )
    expected = [
        ("A", 2015, rank, name, 1.0)
        for rank, name in enumerate("bcdefghijklmnop", start=1)
    ]
    assert_same_rows(run("top_suppliers_per_country_year", records), expected)


def test_supplier_spend_ranking(run):
    records = rows("name price", ("b", 3), ("a", 3), ("c", -2), ("0", None), (None, 9))
    expected = [
        ("a", 3.0, 1, 3.0, 0.75),
        ("b", 3.0, 2, 6.0, 1.5),
        ("c", -2.0, 3, 4.0, 1.0),
        ("0", None, 4, 4.0, 1.0),
    ]
    assert_same_rows(run("supplier_spend_ranking", records), expected)


def test_supplier_retention_cohorts(run):
    records = rows(
        "bidder year won",
        ("1", 2010, "yes"),
        ("1", 2012, "yes"),
        ("2", 2009, "no"),
        ("2", 2010, "yes"),
        country="A",
    )
    expected = [("A", 2010, 2010, 2, 2, 1.0), ("A", 2010, 2012, 1, 2, 0.5)]
    assert_same_rows(run("supplier_retention_cohorts", records), expected)


def test_supplier_track_record(run):
    wins = [
        ("a", "x", year(2015)),
        ("b", "x", day(1, 1, 9)),
        ("b", None, None),
        ("undated", "y", None),
    ]
    wins += [
        ("c", "x", None),
        ("c", "y", year(2016)),
        ("d", None, datetime(2016, 1, 2)),
    ]
    expected = [
        *((tender, "1", date(2015, 1, 1), 0, 0, None, False) for tender in "ab"),
        ("c", "1", date(2016, 1, 1), 2, 2, 365, True),
        ("d", "1", date(2016, 1, 2), 3, 1, 1, False),
    ]
    records = rows("tender buyer award", *wins, bidder="1", won="yes")
    assert_same_rows(run("supplier_track_record", records * 2), expected)


def test_cross_border_awards(run):
    wins = [("s", "A", "1"), ("s", "B", None), ("t", "A", "1"), ("u", None, "2")]
    records = rows("tender bidder_country bidder", *wins, buyer_country="A", won="yes")
    assert_same_rows(
        run("cross_border_awards", records),
        [("A", "A", True, 2, 1, 1.0), ("A", "B", False, 1, 0, 0.5)],
    )


def test_single_bid_rate(run):
    records = rows(
        "lot bids",
        ("1", 1),
        ("2", 1),
        ("2", 4),
        ("3", 0),
        ("4", None),
        (None, 1),
        tender="t",
    )
    assert_same_rows(run("single_bid_rate", records), [(None, None, 2, 1, 0.5, 2.5)])


def test_market_concentration(run):
    bids = [("1", 6), ("2", 1), ("3", 1), ("4", 1), ("5", 1), ("6", 0), (None, 50)]
    records = rows(
        "bidder offer",
        *bids,
        tender="t",
        lot="1",
        country="A",
        cpv=CONSTRUCTION_CPV_CODE,
        won="yes",
    )
    assert_same_rows(
        run("market_concentration", records * 2), [("A", "45", 5, 10.0, 0.4, 0.9)]
    )


def test_buyer_supplier_dependence(run):
    wins = [("x", "2", "s"), ("x", "1", "t"), ("y", "1", "u"), ("y", None, "v")]
    expected = [("x", 2, 2, "1", 1, 0.5, 0.5), ("y", 1, 1, "1", 1, 1.0, 0.5)]
    assert_same_rows(
        run("buyer_supplier_dependence", rows("buyer bidder tender", *wins, won="yes")),
        expected,
    )


def test_bid_spread_screen(run):
    lots = {"spread": (1, 2, 3), "tied": (5, 5, 5), "too few": (1, 2, 0, None)}
    records = rows(
        "lot bid offer",
        *((lot, str(n), p) for lot in lots for n, p in enumerate(lots[lot])),
        tender="t",
    )
    expected = [("t", "spread", 3, 1.0, 2.0, 0.5), ("t", "tied", 3, 5.0, 1.0, 0.0)]
    assert_same_rows(run("bid_spread_screen", records), expected)


def test_repeat_purchase_runs(run):
    calls = [
        ("a", day(1, 1), 1),
        ("b", day(1, 31, 23), None),
        ("c", day(3, 3), 4),
        ("d", None, 8),
    ]
    records = rows("tender call price", *calls, buyer="x", cpv=CONSTRUCTION_CPV_CODE)
    assert_same_rows(
        run("repeat_purchase_runs", records),
        [("x", "45", date(2015, 1, 1), date(2015, 1, 31), 2, 1.0)],
    )


def test_indicator_scores(run):
    records = rows(
        "tender score",
        ("a", "9"),
        ("a", "100"),
        ("b", "50.0"),
        ("c", "n/a"),
        ("d", "100.5"),
    )
    scores = run("indicator_scores", records).filter("scored_tenders > 0")
    assert_same_rows(scores, [(None, "integrity_single_bid", 4, 2, 75.0)])


def test_price_against_estimate(run):
    records = rows(
        "tender price estimate", ("a", 4, 4), ("b", 6, 3), ("c", 5, 0), ("d", None, 1)
    )
    assert_same_rows(
        run("price_against_estimate", records), [(None, None, 2, 1, 7.0, 10.0, 1.5)]
    )


def test_procedure_durations(run):
    records = rows(
        "tender deadline",
        *((str(n), day(1, n)) for n in range(1, 12)),
        call=day(1, 2, 23),
    )
    assert_same_rows(
        run("procedure_durations", records), [(None, "advertisement", 10, 4, 8)]
    )


def test_tender_audit_sample(run):
    tender_ids = sorted(
        map(str, range(21)),
        key=lambda tender_id: hashlib.sha256(tender_id.encode()).digest(),
    )
    sample = run("tender_audit_sample", rows("tender", *zip([*tender_ids, None])))
    assert_same_rows(
        sample, [(tender_id, None, None, None, 10.5) for tender_id in tender_ids[:2]]
    )


def test_column_completeness(run):
    records = rows(
        "name price", ("a", 0), ("  ", float("nan")), ("\t", None), (None, None)
    )
    actual = (
        run("column_completeness", records)
        .filter("null_rows < 4")
        .drop("tender_country")
    )
    assert_same_rows(
        actual,
        [("bidder_name", 4, 1, 1, 0.5), ("tender_finalprice_eur", 4, 2, 1, 0.25)],
    )


def test_tender_field_conflicts(run):
    records = rows(
        "tender country",
        ("a", "A"),
        ("a", "A"),
        ("a", None),
        ("b", "A"),
        (None, "A"),
        (None, "B"),
    )
    assert_same_rows(
        run("tender_field_conflicts", records), [("a", "tender_country", 2, 3)]
    )


def test_tender_date_checks(run):
    records = rows(
        "tender year deadline award",
        ("same day", 2010, day(1, 2, 12), day(1, 2)),
        *[("early", 2009, day(1, 2), day(1, 1)), ("early", None, day(1, 3), day(1, 1))],
    )
    expected = [("early", "award_before_deadline", 2), ("early", "award_year_far", 1)]
    assert_same_rows(run("tender_date_checks", records), expected)


def test_eur_conversion_check(run):
    prices = enumerate([20, 20, 20, 20, 30, 31, 13, 0])
    records = rows(
        "tender national",
        *((str(n), p) for n, p in prices),
        price=10,
        currency="XAC",
        year=2015,
    )
    actual = run("eur_conversion_check", records).select(
        "tender_id", "implied_rate", "usual_rate"
    )
    assert_same_rows(actual, [("5", 3.1, 2.0), ("6", 1.3, 2.0)])


def test_price_outliers(run):
    prices = [0, 0.99, 1, 8, 8, 16, 32, 32, 256, 257]
    actual = run(
        "price_outliers",
        rows(
            "tender price",
            *((str(n), p) for n, p in enumerate(prices)),
            cpv=CONSTRUCTION_CPV_CODE,
        ),
    )
    assert_same_rows(
        actual,
        [("1", "45", 0.99, 8.0, 32.0, "low"), ("9", "45", 257.0, 8.0, 32.0, "high")],
    )


def test_drop_repeated_rows(run):
    records = rows(
        "tender price", (None, float("nan")), (None, float("nan")), ("a", 1), ("a", 2)
    )
    deduplicated = run("drop_repeated_rows", records).select("tender_id", "copies")
    assert_same_rows(deduplicated, [(None, 2), ("a", 1), ("a", 1)])


def test_split_tender_hierarchy(run):
    row_keys = [
        ("a", "1", "1", "1"),
        ("a", "1", "1", "2"),
        ("a", None, "2", "1"),
        ("b", None, None, None),
    ]
    records = rows(
        "tender lot bid bidder_row_nr", *row_keys, row_keys[0], (None, "1", "1", "1")
    )
    assert_same_rows(
        run("split_tender_hierarchy", records),
        [("a", 0, 1, 1, 2, 4), ("b", 0, 0, 0, 0, 1)],
    )


def test_co_bidding_pairs(run):
    lots = {("s", "1"): "abc", ("s", "2"): "abc", ("t", "1"): "ab", ("u", None): "ac"}
    bids = (
        (*lot, bidder, "yes" if bidder == "b" else None)
        for lot in lots
        for bidder in lots[lot]
    )
    assert_same_rows(
        run("co_bidding_pairs", rows("tender lot bidder won", *bids)),
        [("a", "b", 2, 3, 0, 3)],
    )


def test_supplier_identity_clusters(run):
    records = rows(
        "name bidder price",
        ("c", "1", 1),
        ("b", "1", 2),
        ("b", "2", None),
        ("a", "2", 4),
        ("d", None, None),
    )
    expected = [*((name, "a", 3, 2, 7.0) for name in "abc"), ("d", "d", 1, 0, None)]
    assert_same_rows(run("supplier_identity_clusters", records), expected)


def test_tender_change_log_and_version_history(run):
    records = rows("tender price", ("same", 1), ("cut", 2), ("cut", 2))
    updates = rows(
        "tender price exported_at landed_at",
        *[("same", 1, day(7, 1), day(7, 2)), ("new", None, day(7, 1), day(7, 2))],
        *[("cut", 2, day(8, 1), day(8, 2)), ("cut", 9, day(7, 1), day(12, 1))],
    )
    expected_changes = [
        ("same", "unchanged", 0, 0, 1.0, 1.0),
        ("new", "new", 1, 0, None, None),
        ("cut", "changed", 0, 1, 2.0, 2.0),
    ]
    assert_same_rows(run("tender_change_log", records, updates), expected_changes)

    history = run("tender_version_history", records, updates).filter(
        "tender_id <> 'new'"
    )
    expected_versions = [
        ("same", 1, None, None, 1.0),
        ("cut", 1, None, day(7, 1), 2.0),
        ("cut", 2, day(7, 1), day(8, 1), 9.0),
        ("cut", 3, day(8, 1), None, 2.0),
    ]
    assert_same_rows(history.drop("tender_date", "procedure_type"), expected_versions)
