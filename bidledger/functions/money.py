"""Monetary expressions. Amounts are summed and ranked as exact decimals, and cast to double only for output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = "decimal(18,2)"


def to_money(column: str) -> Column:
    """Cast an amount to decimal, rounding half up to cents. NaN and magnitudes of 1e16 or more become null."""
    return F.col(column).try_cast(MONEY)


def final_price() -> Column:
    """Return the tender's final price in euros, the basis of all spending totals."""
    return to_money("tender_finalprice_eur")


def positive_or_null(value: Column) -> Column:
    """Return ``value`` if it is positive, otherwise null."""
    return F.when(value > 0, value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless ``denominator`` is positive."""
    return numerator.cast("double") / positive_or_null(denominator).cast("double")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, keeping column and row order."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
