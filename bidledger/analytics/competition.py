"""Tender competition metrics and standard screens for anti-competitive behaviour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidledger.functions.fields import FIRST_CALL, is_winning, market, tender_year
from bidledger.functions.money import (
    cast_decimals_to_double,
    final_price,
    to_money,
    positive_or_null,
    ratio,
)
from bidledger.operators.entities import (
    BID_KEY,
    COUNTRY_YEAR,
    LOT_KEY,
    get_awards,
    aggregate_by_key,
    aggregate_by_tender,
    filter_winning_bids,
)
from bidledger.operators.joins import lookup_join
from bidledger.operators.quantiles import MEDIAN, build_histogram, quantile
from bidledger.operators.totals import (
    filter_not_null,
    most_frequent,
    sum_by,
    top_n_per_group,
)


def single_bid_rate(df: DataFrame) -> DataFrame:
    """Compute the count and share of single-bid lots and the median reported bid count per country and year."""
    bid_count = F.col("lot_bidscount")
    lots = aggregate_by_key(
        df, LOT_KEY, "tender_country", "lot_bidscount", tender_year=tender_year()
    )
    single_bid_lots = F.sum(F.when(bid_count == 1, F.col("copies")).otherwise(0))
    return build_histogram(
        lots.filter(bid_count >= 1), COUNTRY_YEAR, "lot_bidscount"
    ).agg(
        F.sum("copies").alias("lots"),
        single_bid_lots.alias("single_bid_lots"),
        (single_bid_lots / F.sum("copies")).alias("single_bid_share"),
        quantile("lot_bidscount", MEDIAN).alias("median_bids"),
    )


def market_concentration(df: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index and the top four suppliers' share per country and market."""
    market_keys = ["tender_country", "market"]
    priced_rows = df.withColumns(
        {"market": market(), "value": positive_or_null(to_money("bid_price_eur"))}
    )
    won_lots = aggregate_by_key(
        filter_winning_bids(priced_rows, "value"),
        [*market_keys, *LOT_KEY, "bidder_id"],
        "value",
    )
    supplier_totals = sum_by(won_lots, [*market_keys, "bidder_id"], "value", "value")
    market_totals = supplier_totals.groupBy(*market_keys).agg(
        F.count("*").alias("suppliers"),
        F.sum("value").alias("amount"),
        F.sum(F.pow("value", 2)).alias("squares"),
    )
    top4_totals = sum_by(
        top_n_per_group(supplier_totals, market_keys, [F.desc("value")], 4),
        market_keys,
        "value",
        "top4",
    )
    return cast_decimals_to_double(
        market_totals.join(top4_totals, market_keys).select(
            *market_keys,
            "suppliers",
            "amount",
            F.least(F.col("squares") / F.pow("amount", 2), F.lit(1.0)).alias("hhi"),
            ratio(F.col("top4"), F.col("amount")).alias("top4_share"),
        )
    )


def buyer_supplier_dependence(df: DataFrame) -> DataFrame:
    """Return each buyer's most frequent supplier and the pair's share of each party's awarded tenders."""
    awards = get_awards(df)
    buyer_counts = awards.groupBy("buyer_id").agg(
        F.count_distinct("tender_id").alias("tenders")
    )
    bidder_counts = awards.groupBy("bidder_id").agg(
        F.count_distinct("tender_id").alias("bidder_tenders")
    )
    top_suppliers = (
        awards.groupBy("buyer_id", "bidder_id")
        .count()
        .groupBy("buyer_id")
        .agg(
            F.count("*").alias("suppliers"),
            most_frequent("bidder_id"),
            F.max("count").alias("top_tenders"),
        )
    )
    return lookup_join(
        buyer_counts.join(top_suppliers, "buyer_id"), bidder_counts, ["bidder_id"]
    ).select(
        "buyer_id",
        "tenders",
        "suppliers",
        F.col("bidder_id").alias("top_bidder_id"),
        "top_tenders",
        (F.col("top_tenders") / F.col("tenders")).alias("buyer_share"),
        (F.col("top_tenders") / F.col("bidder_tenders")).alias("supplier_share"),
    )


def bid_spread_screen(df: DataFrame, min_bids: int = 3) -> DataFrame:
    """Measure bid price dispersion per lot. Cover bids tend to cluster just above the winning bid."""
    price = F.col("price")
    lowest_price = F.col("lowest_price")
    priced_rows = filter_not_null(
        df.withColumn("price", positive_or_null(to_money("bid_price_eur"))), "price"
    )
    bids = aggregate_by_key(priced_rows, BID_KEY, "price").withColumn(
        "price", price.cast("double")
    )
    coeff_of_variation = F.when(F.min(price) == F.max(price), 0.0).otherwise(
        F.stddev_samp(price) / F.avg(price)
    )
    lot_stats = bids.groupBy(*LOT_KEY).agg(
        F.count("*").alias("bids"),
        F.min(price).alias("lowest_price"),
        coeff_of_variation.alias("variation"),
    )
    second_lowest_bids = top_n_per_group(bids, LOT_KEY, [price], 2).filter(
        F.col("place") == 2
    )
    return (
        lot_stats.filter(F.col("bids") >= min_bids)
        .join(second_lowest_bids, list(LOT_KEY))
        .select(
            *LOT_KEY,
            "bids",
            lowest_price,
            (price / lowest_price).alias("second_ratio"),
            "variation",
        )
    )


def lowest_bid_lost(df: DataFrame) -> DataFrame:
    """Find ``LOWEST_PRICE`` lots where a losing bid was cheaper than every winning bid."""
    price = F.col("price")
    lowest_price_lot_rows = df.filter(F.col("lot_selectionmethod") == "LOWEST_PRICE")
    lot_stats = (
        aggregate_by_key(
            lowest_price_lot_rows,
            BID_KEY,
            price=positive_or_null(to_money("bid_price_eur")),
            won=is_winning(),
        )
        .groupBy(*LOT_KEY)
        .agg(
            F.count(price).alias("bids"),
            F.min(price).alias("lowest_price"),
            F.min(F.when(F.col("won"), price)).alias("winning_price"),
        )
        .withColumn("extra_cost", F.col("winning_price") - F.col("lowest_price"))
    )
    return cast_decimals_to_double(lot_stats.filter(F.col("extra_cost") > 0))


def repeat_purchase_runs(df: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Find runs of closely spaced tenders per buyer and market, which may indicate contract splitting."""
    group_keys = ["buyer_id", "market"]
    tenders = aggregate_by_tender(
        df, "tender_maincpv", day=F.to_date(FIRST_CALL), final_price=final_price()
    )
    tenders = tenders.select(
        "tender_id", market().alias("market"), "day", "final_price"
    )
    tender_buyers = (
        filter_not_null(df, "tender_id", "buyer_id")
        .select("tender_id", "buyer_id")
        .distinct()
    )
    # Pre-aggregate to one row per day to bound the window partition size, even for high-volume buyers.
    daily_totals = (
        lookup_join(
            tender_buyers, filter_not_null(tenders, "market", "day"), ["tender_id"]
        )
        .groupBy(*group_keys, "day")
        .agg(F.count("*").alias("tenders"), F.sum("final_price").alias("amount"))
    )
    date_window = Window.partitionBy(*group_keys).orderBy("day")
    runs = (
        daily_totals.withColumn(
            "gap", F.datediff("day", F.lag("day").over(date_window))
        )
        .withColumn("run", F.count_if(F.col("gap") > max_gap_days).over(date_window))
        .groupBy(*group_keys, "run")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("tenders").alias("tenders"),
            F.sum("amount").alias("amount"),
        )
    )
    return cast_decimals_to_double(runs.filter(F.col("tenders") > 1).drop("run"))
