"""Price quality checks. A single mistyped amount can dominate every ranking."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import market, tender_year
from bidledger.functions.money import final_price, positive_or_null
from bidledger.operators.entities import aggregate_by_tender
from bidledger.operators.joins import sized_join
from bidledger.operators.quantiles import MEDIAN, continuous_quantiles
from bidledger.operators.totals import filter_not_null
from bidledger.storage.workspace import materialize


def eur_conversion_check(df: DataFrame, tolerance: float = 1.5) -> DataFrame:
    """Return prices whose implied exchange rate deviates from the yearly median by a factor above ``tolerance``."""

    def valid_price_or_null(column: str) -> Column:
        return F.when((F.col(column) >= 0.01) & (F.col(column) < 1e16), F.col(column))

    prices = df.select(
        "tender_id",
        tender_year().alias("tender_year"),
        F.col("tender_finalprice_currency").alias("currency"),
        valid_price_or_null("tender_finalprice").alias("national_price"),
        valid_price_or_null("tender_finalprice_eur").alias("eur_price"),
    )
    implied_rate = F.col("implied_rate")
    median_rate = F.col("usual_rate")
    conversions = materialize(
        filter_not_null(prices, *prices.columns)
        .distinct()
        .withColumn("implied_rate", F.col("national_price") / F.col("eur_price"))
    )
    keys = ["currency", "tender_year"]
    median_rates = continuous_quantiles(
        conversions, keys, "implied_rate", usual_rate=MEDIAN
    ).drop("size")
    is_outlier = (implied_rate > median_rate * tolerance) | (
        implied_rate < median_rate / tolerance
    )
    return (
        sized_join(conversions, median_rates, keys)
        .filter(is_outlier)
        .select(*conversions.columns, median_rate)
    )


def price_outliers(df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return tenders priced outside Tukey's fences for their market, computed on a log scale."""
    price = F.col("final_price")
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    tenders = aggregate_by_tender(
        df, "tender_maincpv", final_price=final_price()
    ).select(
        "tender_id",
        market().alias("market"),
        positive_or_null(price).cast("double").alias("final_price"),
    )
    tenders = materialize(filter_not_null(tenders, "market", "final_price"))
    quartiles = continuous_quantiles(
        tenders,
        ["market"],
        "final_price",
        lower_quartile=Fraction(1, 4),
        upper_quartile=Fraction(3, 4),
    )
    fence_factor = F.pow(q3 / q1, iqr_multiplier)
    outlier_side = F.when(price > q3 * fence_factor, "high").when(
        price < q1 / fence_factor, "low"
    )
    with_quartiles = sized_join(tenders, quartiles.drop("size"), ["market"])
    return filter_not_null(
        with_quartiles.select(*tenders.columns, q1, q3, outlier_side.alias("side")),
        "side",
    )
