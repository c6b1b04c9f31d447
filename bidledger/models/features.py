"""Feature engineering shared by the models."""

from collections.abc import Mapping

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.money import positive_or_null


def is_dated_up_to(year: int) -> Column:
    """Check that the calendar ``tender_year`` is known and no later than ``year``. Never returns null."""
    return (F.col("tender_year") <= year).eqNullSafe(True)


def log_bucket(value: Column, base: float) -> Column:
    """Return the floor of the logarithm of ``value`` in the given ``base``, or null if the value is not positive."""
    return F.floor(F.log(base, positive_or_null(value)))


def cross_features(*values: Column) -> Column:
    """Concatenate values into one categorical feature, treating null as a category of its own."""
    return F.concat_ws(
        "|", *(F.coalesce(value.cast("string"), F.lit("?")) for value in values)
    )


def with_features(
    df: DataFrame, inputs: Mapping[str, Column], num_features: int
) -> DataFrame:
    """Add a ``features`` vector with string inputs one-hot encoded and numeric inputs unchanged.

    Inputs are hashed into ``num_features`` dimensions, so there is no vocabulary to collect and model size does
    not grow with the data.
    """
    columns = {f"input_{name}": value for name, value in inputs.items()}
    hasher = FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=num_features
    )
    return hasher.transform(df.withColumns(columns)).drop(*columns)
