"""Supplier analytics: directory, revenue, rankings, retention and award history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.functions.fields import award_date, is_winning, tender_year
from bidledger.functions.money import cast_decimals_to_double, to_money, ratio
from bidledger.operators.curation import curate
from bidledger.operators.entities import BID_KEY, COUNTRY_YEAR, filter_winning_bids
from bidledger.operators.joins import lookup_join
from bidledger.operators.ordering import add_running_sums
from bidledger.operators.totals import (
    filter_not_null,
    descending_order,
    most_frequent,
    sum_by,
    top_n_per_group,
)
from bidledger.storage.workspace import materialize

CROWDED_BID_ROWS = 10_000
MOST_CROWDED_BIDS = 1000


def supplier_directory(rows: DataFrame) -> DataFrame:
    """Return one row per bidder ID with its most frequent name and country, active years and tender counts."""
    bids = filter_not_null(rows, "bidder_id")

    def group_value_counts(column: str):
        return (
            filter_not_null(bids, column)
            .groupBy("bidder_id", column)
            .count()
            .groupBy("bidder_id")
        )

    names = group_value_counts("bidder_name").agg(
        most_frequent("bidder_name"), F.count("*").alias("spellings")
    )
    countries = group_value_counts("bidder_country").agg(
        most_frequent("bidder_country")
    )
    bidder_stats = (
        bids.groupBy("bidder_id", "tender_id")
        .agg(
            F.min(tender_year()).alias("first_year"),
            F.max(tender_year()).alias("last_year"),
            F.bool_or(is_winning()).alias("won"),
        )
        .groupBy("bidder_id")
        .agg(
            F.min("first_year").alias("first_year"),
            F.max("last_year").alias("last_year"),
            F.count("tender_id").alias("tenders"),
            F.count(F.when(F.col("won"), F.col("tender_id"))).alias("tenders_won"),
        )
    )
    return (
        bidder_stats.join(names, "bidder_id", "left")
        .join(countries, "bidder_id", "left")
        .select(
            "bidder_id",
            "bidder_name",
            "bidder_country",
            "spellings",
            *bidder_stats.columns[1:],
        )
        .fillna(0, "spellings")
    )


def winning_supplier_revenue(rows: DataFrame) -> DataFrame:
    """Compute yearly supplier revenue from deduplicated winning bids, split evenly among consortium members.

    A single shuffle aggregates each bid's amount, year and members. Skewed bids would overload a task, so they
    are grouped by member instead, and their year and per-member share are joined back.
    """
    winning_bids = filter_winning_bids(rows, *BID_KEY)
    is_skewed = _is_skewed_bid(winning_bids)
    # Rows with a null bidder name are not members, but still contribute to the bid's amount and year.
    bid_groups = winning_bids.groupBy(
        *BID_KEY, F.when(is_skewed, F.col("bidder_name")).alias("member")
    ).agg(
        F.max(to_money("bid_price_eur")).alias("price"),
        F.max(tender_year()).alias("year"),
        F.collect_set("bidder_name").alias("members"),
    )
    skewed_bids = (
        bid_groups.filter(is_skewed)
        .groupBy(*BID_KEY)
        .agg(
            F.max("year").alias("bid_year"),
            ratio(F.max("price"), F.count("member")).alias("bid_share"),
        )
    )
    return (
        lookup_join(bid_groups, F.broadcast(skewed_bids), BID_KEY, "left")
        .select(
            F.explode("members").alias("bidder_name"),
            F.coalesce("bid_year", "year").alias("tender_year"),
            F.coalesce("bid_share", ratio(F.col("price"), F.size("members"))).alias(
                "share"
            ),
        )
        .groupBy("bidder_name", "tender_year")
        .agg(F.count("*").alias("bids_won"), F.sum("share").alias("revenue"))
    )


def _is_skewed_bid(rows: DataFrame) -> Column:
    """Build a predicate matching the ``MOST_CROWDED_BIDS`` largest bids with over ``CROWDED_BID_ROWS`` rows."""
    bid_hash = F.xxhash64(*BID_KEY)
    row_counts = (
        rows.groupBy(bid_hash.alias("hash"))
        .count()
        .filter(F.col("count") > CROWDED_BID_ROWS)
    )
    return bid_hash.isin(
        [
            bid.hash
            for bid in row_counts.orderBy(F.desc("count")).take(MOST_CROWDED_BIDS)
        ]
    )


def top_suppliers_per_country_year(rows: DataFrame, n: int = 15) -> DataFrame:
    """Return the top ``n`` suppliers per country and year by row-weighted total."""
    keys = [*COUNTRY_YEAR, "bidder_name"]
    totals = sum_by(filter_not_null(curate(rows), *keys), keys, "final_price", "value")
    top_suppliers = top_n_per_group(
        totals, COUNTRY_YEAR, descending_order("value", ["bidder_name"]), n
    )
    return cast_decimals_to_double(
        top_suppliers.select(*COUNTRY_YEAR, "place", "bidder_name", "value")
    )


def supplier_spend_ranking(rows: DataFrame) -> DataFrame:
    """Rank suppliers by row-weighted total and compute the cumulative share of spending at each rank."""
    totals = sum_by(
        filter_not_null(curate(rows), "bidder_name"),
        ["bidder_name"],
        "final_price",
        "value",
    )
    value = F.col("value")
    ranking = add_running_sums(
        totals,
        descending_order("value", ["bidder_name"]),
        place=F.lit(1),
        priced=value.isNotNull().cast("int"),
        spent=value,
    )
    running_value = F.when(F.col("priced") > 0, F.col("spent"))
    return cast_decimals_to_double(
        ranking.select(
            "bidder_name",
            value,
            "place",
            running_value.alias("running_value"),
            ratio(running_value, F.col("final_spent")).alias("running_share"),
        )
    )


def supplier_retention_cohorts(rows: DataFrame) -> DataFrame:
    """Compute yearly supplier retention, with cohorts defined by country and year of first win."""
    winning_bids = filter_winning_bids(rows, *COUNTRY_YEAR, "bidder_id").withColumn(
        "tender_year", tender_year()
    )
    # This window runs after deduplication, on one row per supplier, country and year.
    first_year = F.min("tender_year").over(
        Window.partitionBy("tender_country", "bidder_id")
    )
    cohort_size = F.max("suppliers").over(
        Window.partitionBy("tender_country", "first_year")
    )
    return (
        winning_bids.select(*COUNTRY_YEAR, "bidder_id")
        .distinct()
        .withColumn("first_year", first_year)
        .groupBy("tender_country", "first_year", "tender_year")
        .agg(F.count("*").alias("suppliers"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "retained_share": F.col("suppliers") / cohort_size,
            }
        )
    )


def supplier_track_record(rows: DataFrame, recent_days: int = 365) -> DataFrame:
    """Return each dated award with its supplier's point-in-time award history.

    Only strictly earlier days count, which prevents look-ahead bias. To avoid joining each award to all earlier
    ones, counts use one row per supplier and day, so the date range bounds the window size. ``is_incumbent`` is
    true if the supplier's first award from any of this award's buyers predates it.
    """
    award_key = ["tender_id", "bidder_id"]
    pair_key = ["bidder_id", "buyer_id"]
    day_key = ["bidder_id", "award_date"]
    award_buyers = materialize(
        filter_winning_bids(rows, *award_key)
        .groupBy(*award_key, "buyer_id")
        .agg(F.max(award_date()).alias("date"))
    )
    award_dates = (
        filter_not_null(award_buyers, "date")
        .groupBy(*award_key)
        .agg(F.max("date").alias("award_date"))
    )
    dated_awards = lookup_join(award_buyers, award_dates, award_key)
    first_awards = (
        filter_not_null(dated_awards, "buyer_id")
        .groupBy(*pair_key)
        .agg(F.min("award_date").alias("since"))
    )
    awards = lookup_join(dated_awards, first_awards, pair_key, "left").groupBy(
        *award_key, "award_date"
    )
    awards = awards.agg(
        (F.count_if(F.col("since") < F.col("award_date")) > 0).alias("is_incumbent")
    )

    supplier_window = Window.partitionBy("bidder_id").orderBy(F.unix_date("award_date"))
    history_columns = {
        "earlier_awards": F.sum("count").over(supplier_window) - F.col("count"),
        "recent_awards": F.sum("count").over(
            supplier_window.rangeBetween(-recent_days, 0)
        )
        - F.col("count"),
        "days_since_last": F.datediff(
            "award_date", F.lag("award_date").over(supplier_window)
        ),
    }
    daily_history = award_dates.groupBy(*day_key).count().withColumns(history_columns)
    return lookup_join(awards, daily_history, day_key).select(
        *award_key, "award_date", *history_columns, "is_incumbent"
    )


def cross_border_awards(rows: DataFrame) -> DataFrame:
    """Count tenders won per buyer and bidder country, with their share of the buyer country's total."""
    country_pair = ["buyer_country", "bidder_country"]
    winning_bids = filter_winning_bids(rows, "tender_id", *country_pair)
    pair_counts = winning_bids.groupBy(*country_pair).agg(
        F.count_distinct("tender_id").alias("tenders"),
        F.count_distinct("bidder_id").alias("suppliers"),
    )
    country_totals = winning_bids.groupBy("buyer_country").agg(
        F.count_distinct("tender_id").alias("all_tenders")
    )
    return pair_counts.join(country_totals, "buyer_country").select(
        *country_pair,
        (F.col("buyer_country") == F.col("bidder_country")).alias("is_domestic"),
        "tenders",
        "suppliers",
        (F.col("tenders") / F.col("all_tenders")).alias("tender_share"),
    )
