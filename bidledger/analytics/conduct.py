"""Buyer conduct metrics: source-provided indicator scores, cost overruns and procedure durations."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import FIRST_CALL, advertisement_days, decision_days
from bidledger.functions.money import (
    cast_decimals_to_double,
    final_price,
    to_money,
    ratio,
)
from bidledger.operators.entities import aggregate_by_tender
from bidledger.operators.joins import lookup_join
from bidledger.operators.quantiles import (
    MEDIAN,
    continuous_quantiles,
    discrete_quantiles,
)
from bidledger.schema import columns_with_prefix
from bidledger.storage.workspace import materialize

INDICATOR_PREFIX = "tender_indicator_"

# A valid score is a plain decimal number from 0 to 100.
_SCORE_PATTERN = r"^0*(?:100(?:\.0+)?|[0-9]{1,2}(?:\.[0-9]+)?)\z"


def indicator_scores(df: DataFrame) -> DataFrame:
    """Compute the mean of each of the export's 33 indicator scores per country, deduplicated by tender."""
    # Fast path: nearly all scores are 0 or 100, so check those before evaluating the regex.
    score_exprs = {
        column.removeprefix(INDICATOR_PREFIX): F.expr(
            f"CASE WHEN {column} = '100' THEN 100D WHEN {column} = '0' THEN 0D "
            f"WHEN {column} RLIKE r'{_SCORE_PATTERN}' THEN double({column}) END"
        )
        for column in columns_with_prefix(INDICATOR_PREFIX)
    }
    summary_structs_sql = ", ".join(
        f"struct('{name}' AS indicator_name, count({name}) AS scored_tenders, avg({name}) AS mean_score)"
        for name in score_exprs
    )
    return (
        aggregate_by_tender(df, "tender_country", **score_exprs)
        .groupBy("tender_country")
        .agg(
            F.count("*").alias("tenders"),
            F.expr(f"array({summary_structs_sql})").alias("summaries"),
        )
        .select("tender_country", "tenders", F.inline("summaries"))
        .select(
            "tender_country",
            "indicator_name",
            "tenders",
            "scored_tenders",
            "mean_score",
        )
    )


def price_against_estimate(df: DataFrame) -> DataFrame:
    """Compare final prices with buyers' estimates per country and purchase type."""
    group_keys = ["tender_country", "purchase_type"]
    final_col = F.col("final")
    estimate_col = F.col("estimate")
    tenders = aggregate_by_tender(
        df,
        "tender_country",
        purchase_type=F.col("tender_supplytype"),
        final=final_price(),
        estimate=to_money("tender_estimatedprice_eur"),
    )
    price_ratios = tenders.filter((final_col > 0) & (estimate_col > 0)).withColumn(
        "ratio", ratio(final_col, estimate_col)
    )
    price_ratios = materialize(price_ratios.drop("tender_id"))
    totals = price_ratios.groupBy(*group_keys).agg(
        F.count("*").alias("tenders"),
        F.count_if(final_col > estimate_col).alias("overruns"),
        F.sum(estimate_col).alias("estimated_amount"),
        F.sum(final_col).alias("final_amount"),
    )
    medians = continuous_quantiles(
        price_ratios, group_keys, "ratio", median_ratio=MEDIAN
    ).drop("size")
    return cast_decimals_to_double(lookup_join(totals, medians, group_keys))


def procedure_durations(df: DataFrame) -> DataFrame:
    """Compute the median and p90 advertisement and decision durations, in days, per procedure type."""
    date_columns = (FIRST_CALL, "tender_biddeadline", "tender_awarddecisiondate")
    duration_exprs = [
        advertisement_days().alias("advertisement"),
        decision_days().alias("decision"),
    ]
    stage_durations = (
        aggregate_by_tender(
            df, *date_columns, procedure_type=F.col("tender_proceduretype")
        )
        .unpivot("procedure_type", duration_exprs, "stage", "days")
        .filter(F.col("days") >= 0)
    )
    return discrete_quantiles(
        stage_durations,
        ["procedure_type", "stage"],
        "days",
        median_days=Fraction(1, 2),
        p90_days=Fraction(9, 10),
    ).withColumnRenamed("size", "tenders")
