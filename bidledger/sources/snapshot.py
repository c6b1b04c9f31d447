"""Read the curated snapshot as a DataFrame or expose it as a SQL view."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.storage import folders

VIEW_NAME = "data"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot using the schema in its Parquet files. Ancient dates are read without rebasing."""
    folders.require_exists(spark, path, "snapshot")
    return spark.read.option("datetimeRebaseMode", "CORRECTED").parquet(path)


def register_view(curated: DataFrame, name: str = VIEW_NAME) -> None:
    """Register ``curated`` as a session-scoped temporary view called ``name``."""
    curated.createOrReplaceTempView(name)
