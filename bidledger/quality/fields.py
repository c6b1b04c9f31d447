"""Field-level checks on the typed export: completeness, consistency and date ordering."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.fields import FIRST_CALL, tender_year
from bidledger.operators.joins import lookup_join
from bidledger.operators.totals import filter_not_null
from bidledger.schema import AMOUNT, RAW_COLUMNS, TEXT, RawColumn

# The tender-level fields that feed the curated snapshot.
SNAPSHOT_FIELDS = (
    "tender_country",
    "tender_year",
    "tender_awarddecisiondate",
    "tender_supplytype",
    "tender_proceduretype",
    "tender_iseufunded",
    "tender_awardcriteria_count",
    "tender_finalprice_eur",
)

# Rule name -> (later stage, earlier stage). A rule is violated when the first date precedes the second.
STAGE_ORDER_RULES = {
    "deadline_before_call": ("tender_biddeadline", FIRST_CALL),
    "award_before_deadline": ("tender_awarddecisiondate", "tender_biddeadline"),
    "signed_before_award": ("tender_contractsignaturedate", "tender_awarddecisiondate"),
    "completion_before_start": (
        "tender_estimatedcompletiondate",
        "tender_estimatedstartdate",
    ),
}

COLUMNS_PER_SCAN = 46
_IS_BLANK = {TEXT: "ltrim({}) = ''", AMOUNT: "isnan({})"}


def column_completeness(df: DataFrame) -> DataFrame:
    """Compute the null count, blank count and fill rate per country and column.

    Counts are aggregated in wide format, and only the per-country result is unpivoted. Each column is read
    once, in one of a few scans that are narrow enough for whole-stage code generation.
    """
    offsets = range(0, len(RAW_COLUMNS), COLUMNS_PER_SCAN)
    batch_counts = (
        _count_values(df, RAW_COLUMNS[offset : offset + COLUMNS_PER_SCAN])
        for offset in offsets
    )
    total = F.col("total_rows")
    non_null = F.col("present_rows")
    return reduce(DataFrame.union, batch_counts).select(
        "tender_country",
        "column_name",
        total,
        (total - non_null).alias("null_rows"),
        "blank_rows",
        ((non_null - F.col("blank_rows")) / total).alias("filled_share"),
    )


def _count_values(df: DataFrame, columns: Sequence[RawColumn]) -> DataFrame:
    def build_counts_sql(name: str, column_type: str) -> str:
        blank_count = (
            f"count_if({_IS_BLANK[column_type].format(name)})"
            if column_type in _IS_BLANK
            else "0L"
        )
        return f"struct('{name}' AS column_name, count({name}) AS present_rows, {blank_count} AS blank_rows)"

    counts_sql = ", ".join(
        build_counts_sql(column.name, column.type) for column in columns
    )
    return (
        df.groupBy("tender_country")
        .agg(
            F.count("*").alias("total_rows"),
            F.expr(f"array({counts_sql})").alias("counts"),
        )
        .select("tender_country", "total_rows", F.inline("counts"))
    )


def tender_field_conflicts(df: DataFrame) -> DataFrame:
    """Find snapshot fields with conflicting values within each tender. Null counts as a distinct value.

    Only the few tenders with more than one combination of values are unpivoted and checked per field.
    """
    variants = (
        filter_not_null(df, "tender_id").groupBy("tender_id", *SNAPSHOT_FIELDS).count()
    )
    conflicting = (
        variants.groupBy("tender_id")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("variants") > 1)
    )
    string_columns = [
        F.col(name).cast("string").alias(name) for name in SNAPSHOT_FIELDS
    ]
    return (
        lookup_join(variants, conflicting, ["tender_id"])
        .unpivot(["tender_id", "row_count"], string_columns, "column_name", "value")
        .distinct()
        .groupBy("tender_id", "column_name")
        .agg(
            F.count("*").alias("distinct_values"), F.max("row_count").alias("row_count")
        )
        .filter(F.col("distinct_values") > 1)
    )


def tender_date_checks(df: DataFrame, max_years_apart: int = 5) -> DataFrame:
    """Count the rows that violate each date rule, per tender."""
    rules: dict[str, Column] = {
        name: F.to_date(later) < F.to_date(earlier)
        for name, (later, earlier) in STAGE_ORDER_RULES.items()
    }
    rules["award_year_far"] = (
        F.abs(F.year("tender_awarddecisiondate") - tender_year()) > max_years_apart
    )
    violated_rule = F.explode(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    violations = filter_not_null(
        df.select("tender_id", violated_rule.alias("rule_name")),
        "tender_id",
        "rule_name",
    )
    return violations.groupBy("tender_id", "rule_name").agg(
        F.count("*").alias("bad_rows")
    )
