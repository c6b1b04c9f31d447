from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from bidledger.functions.fields import market
from bidledger.operators.curation import CURATED_SCHEMA, curate, rename_columns
from bidledger.schema import RAW_SCHEMA, UPDATE_SCHEMA
from tests.support import make_df


def curate_values(spark, raw_column, values, curated_column):
    rows = curate(make_df(spark, [{raw_column: value} for value in values])).collect()
    return [row[curated_column] for row in rows]


def test_declared_schemas_match_stored_tables(spark, sample_dir):
    for table, schema in {
        "tender_rows": RAW_SCHEMA,
        "tender_updates": UPDATE_SCHEMA,
    }.items():
        assert spark.read.parquet(
            f"{sample_dir}/{table}.parquet"
        ).schema == StructType.fromDDL(schema)


def test_curated_output_matches_declared_schema(spark):
    assert curate(make_df(spark, [{}])).schema == StructType.fromDDL(CURATED_SCHEMA)


def test_only_exact_yes_and_no_parse_as_booleans(spark):
    flags = ["yes", "no", "YES", "1", "yes ", "", None]
    assert (
        curate_values(spark, "tender_iseufunded", flags, "eu_funded")
        == [True, False] + [None] * 5
    )


def test_prices_use_decimal_half_up_rounding(spark):
    prices = {
        1.005: "1.01",
        -2.675: "-2.68",
        0.004: "0.00",
        16777217.25: "16777217.25",
        1e3: "1000.00",
    }
    actual = curate_values(spark, "tender_finalprice_eur", prices, "final_price")
    assert actual == [Decimal(text) for text in prices.values()]


def test_non_finite_and_out_of_range_prices_are_null(spark):
    prices = [float("nan"), float("inf"), 1e16, -1e16, 1e30, None]
    assert (
        curate_values(spark, "tender_finalprice_eur", prices, "final_price")
        == [None] * 6
    )


def test_award_date_is_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Kiritimati"})
    award_timestamps = [datetime(2015, 3, 4, 23, 59), datetime(201, 5, 6)]
    actual = curate_values(
        spark, "tender_awarddecisiondate", award_timestamps, "tender_date"
    )
    assert actual == [date(2015, 3, 4), date(201, 5, 6)]


def test_market_requires_two_leading_ascii_digits(spark):
    codes = make_df(
        spark,
        [
            {"tender_maincpv": code}
            for code in ("45000000", "05", "4", "unknown", "٤٥00")
        ],
    )
    assert [row[0] for row in codes.select(market()).collect()] == [
        "45",
        "05",
        None,
        None,
        None,
    ]


def test_rename_columns_raises_on_missing_column(spark):
    with pytest.raises(ValueError, match="buyer_buyertype"):
        rename_columns(make_df(spark, []).drop("buyer_buyertype"))
