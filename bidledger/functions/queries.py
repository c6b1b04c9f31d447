"""Queries that profile field conversions on ``tender_rows``: raw value, converted value and row count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.functions import fields
from bidledger.sources.tables import tender_rows


def award_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct award timestamp with its date and row count."""
    converted = fields.award_date().alias("tender_date")
    return _count_conversions(
        tender_rows(spark, data_dir), "tender_awarddecisiondate", converted
    )


def tender_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct ``tender_year`` timestamp with its calendar year and row count."""
    converted = fields.tender_year().alias("calendar_year")
    return _count_conversions(tender_rows(spark, data_dir), "tender_year", converted)


def yes_no_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct EU funding flag value with its parsed boolean and row count."""
    converted = fields.parse_yes_no("tender_iseufunded").alias("eu_funded")
    return _count_conversions(
        tender_rows(spark, data_dir), "tender_iseufunded", converted
    )


def _count_conversions(df: DataFrame, column: str, converted: Column) -> DataFrame:
    return (
        df.groupBy(column)
        .agg(F.count("*").alias("row_count"))
        .select(column, converted, "row_count")
    )
