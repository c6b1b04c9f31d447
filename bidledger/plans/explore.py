"""Interactive analysis: expose the snapshot as the view ``data`` and run the standard SQL reports."""

from pyspark.sql import DataFrame, SparkSession

from bidledger.reports.statements import STATEMENTS
from bidledger.sources.snapshot import read_snapshot, register_view


def explore(spark: SparkSession, snapshot: str) -> dict[str, DataFrame]:
    """Register the snapshot as the view ``data`` and return the nine reports without publishing them.

    The view remains available for further ``spark.sql`` queries.
    """
    register_view(read_snapshot(spark, snapshot))
    return {name: spark.sql(statement) for name, statement in STATEMENTS.items()}
