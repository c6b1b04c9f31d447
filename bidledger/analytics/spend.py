"""Spend aggregations by country, year, sector, procedure type and month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double, final_price, ratio
from bidledger.operators.curation import curate
from bidledger.operators.entities import COUNTRY_YEAR, aggregate_by_tender
from bidledger.operators.joins import explode_salt_buckets, lookup_join
from bidledger.operators.totals import filter_not_null, sum_by

CUBE_DIMENSIONS = (*COUNTRY_YEAR, "purchase_type", "eu_funded")


def spend_counted_once(df: DataFrame) -> DataFrame:
    """Compute spend per country and year, deduplicated by tender, and the row-weighted total's overcount ratio."""
    tenders = (
        filter_not_null(curate(df), "tender_id")
        .groupBy("tender_id")
        .agg(
            *(F.max(name).alias(name) for name in (*COUNTRY_YEAR, "final_price")),
            F.sum("final_price").alias("price_by_rows"),
        )
    )
    totals = tenders.groupBy(*COUNTRY_YEAR).agg(
        F.count("*").alias("tenders"),
        F.count("final_price").alias("priced_tenders"),
        F.sum("final_price").alias("amount_once"),
        F.sum("price_by_rows").alias("amount_by_rows"),
    )
    overcount_ratio = ratio(F.col("amount_by_rows"), F.col("amount_once"))
    return cast_decimals_to_double(totals.withColumn("overcount", overcount_ratio))


def sector_spend_by_year(df: DataFrame) -> DataFrame:
    """Compute spend per year and sector, splitting each tender's price equally across its buyers' sectors."""
    exploded_activity = F.explode_outer(F.split("buyers_activities", ",")).alias(
        "piece"
    )
    # Keep rows without a sector under a null sector: they still contribute to the tender's price and year.
    tender_sectors = (
        filter_not_null(curate(df), "tender_id")
        .select("tender_id", "tender_year", "final_price", exploded_activity)
        .groupBy("tender_id", F.nullif(F.trim("piece"), F.lit("")).alias("sector"))
        .agg(F.max("tender_year").alias("year"), F.max("final_price").alias("price"))
    )
    tenders = tender_sectors.groupBy("tender_id").agg(
        F.max("year").alias("tender_year"),
        F.max("price").cast("double").alias("final_price"),
        F.count("sector").alias("sectors"),
    )
    amount_per_sector = F.col("final_price") / F.greatest("sectors", F.lit(1))
    return (
        lookup_join(tender_sectors, tenders, ["tender_id"])
        .filter(F.col("sector").isNotNull() | (F.col("sectors") == 0))
        .groupBy("tender_year", "sector")
        .agg(F.count("*").alias("tenders"), F.sum(amount_per_sector).alias("amount"))
    )


def procedure_mix(df: DataFrame) -> DataFrame:
    """Compute each procedure type's share of tenders and spend per country and year."""
    procedure_totals = (
        aggregate_by_tender(curate(df), *COUNTRY_YEAR, "procedure_type", "final_price")
        .groupBy(*COUNTRY_YEAR, "procedure_type")
        .agg(F.count("*").alias("tenders"), F.sum("final_price").alias("amount"))
    )
    country_year_window = Window.partitionBy(*COUNTRY_YEAR)
    share_exprs = {
        "tender_share": ratio(
            F.col("tenders"), F.sum("tenders").over(country_year_window)
        ),
        "amount_share": ratio(
            F.col("amount"), F.sum("amount").over(country_year_window)
        ),
    }
    return cast_decimals_to_double(procedure_totals.withColumns(share_exprs))


def country_spend_growth(df: DataFrame) -> DataFrame:
    """Compute each country's row-weighted annual spend, growth, running total and share of the annual total."""
    totals = sum_by(
        filter_not_null(curate(df), *COUNTRY_YEAR),
        COUNTRY_YEAR,
        "final_price",
        "amount",
    )
    country_window = Window.partitionBy("tender_country").orderBy("tender_year")
    amount = F.col("amount")
    previous_amount = F.sum(amount).over(country_window.rangeBetween(-1, -1))
    trend_exprs = {
        "previous_amount": previous_amount,
        "growth_factor": ratio(amount, previous_amount),
        "running_amount": F.sum(amount).over(country_window),
        "year_share": ratio(
            amount, F.sum(amount).over(Window.partitionBy("tender_year"))
        ),
    }
    return cast_decimals_to_double(totals.withColumns(trend_exprs))


def spend_cube(df: DataFrame) -> DataFrame:
    """Build a cube of row counts, exact distinct tender counts and spend over the four dashboard dimensions.

    ``rolled_up`` is a bitmask of the rolled-up dimensions. Nearly every tender falls in a single cell,
    so counts of those tenders are additive. Only tenders that span multiple cells keep their ID through
    the expansion into 16 grouping sets, where they need a distinct count.
    """
    tender_cells = (
        curate(df)
        .groupBy("tender_id", *CUBE_DIMENSIONS)
        .agg(F.count("*").alias("row_count"), F.sum("final_price").alias("amount"))
    )
    multi_cell_tenders = (
        tender_cells.groupBy("tender_id").count().filter(F.col("count") > 1)
    )
    multi_cell_tenders = multi_cell_tenders.select(
        "tender_id", F.col("tender_id").alias("straddling_id")
    )
    is_single_cell = F.col("tender_id").isNotNull() & F.col("straddling_id").isNull()
    sum_exprs = [F.sum(name).alias(name) for name in ("row_count", "amount")]
    cube = (
        lookup_join(tender_cells, multi_cell_tenders, ["tender_id"], "left")
        .groupBy(*CUBE_DIMENSIONS, "straddling_id")
        .agg(F.count_if(is_single_cell).alias("tenders"), *sum_exprs)
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            (F.sum("tenders") + F.count_distinct("straddling_id")).alias("tenders"),
            *sum_exprs,
        )
    )
    return cast_decimals_to_double(
        cube.select("rolled_up", *CUBE_DIMENSIONS, "row_count", "tenders", "amount")
    )


def active_contracts_by_month(df: DataFrame, max_months: int = 120) -> DataFrame:
    """Compute active contract counts and committed spend per country and month.

    Each tender's price is spread evenly over its planned term. Terms longer than ``max_months`` are dropped
    as data entry errors. Tenders with the same term are pre-aggregated before it is exploded into months.
    """

    def to_month_index(column: str) -> Column:
        return F.year(column) * 12 + F.month(column) - 1

    tenders = aggregate_by_tender(
        df,
        "tender_country",
        first_month=to_month_index("tender_estimatedstartdate"),
        last_month=to_month_index("tender_estimatedcompletiondate"),
        final_price=final_price(),
    )
    term_months = F.col("months")
    term_totals = (
        tenders.withColumn("months", F.col("last_month") - F.col("first_month") + 1)
        .filter(term_months.between(1, max_months))
        .groupBy("tender_country", "first_month", term_months)
        .agg(
            F.count("*").alias("contracts"),
            (F.sum("final_price").cast("double") / term_months).alias("share"),
        )
    )
    month_index = F.col("first_month") + F.col("offset")
    month_start = F.make_date(
        F.floor(month_index / 12).cast("int"), F.pmod(month_index, 12) + 1, F.lit(1)
    )
    return (
        term_totals.withColumn("offset", explode_salt_buckets(term_months))
        .groupBy("tender_country", month_start.alias("month_start"))
        .agg(F.sum("contracts").alias("contracts"), F.sum("share").alias("amount"))
    )
