"""Writer for the curated snapshot."""

from pyspark.sql import Column, DataFrame, Observation


def write_snapshot(
    curated: DataFrame, path: str, files: int | None = None, **metrics: Column
) -> dict:
    """Overwrite the entire Parquet snapshot at ``path``.

    By default, each input task writes its own file without a shuffle. Setting ``files`` repartitions the
    rows evenly into that many files, at the cost of one shuffle. Returns the values of the named
    aggregates in ``metrics``, observed during the write.
    """
    output_df = curated if files is None else curated.repartition(files)
    observation = Observation()
    if metrics:
        output_df = output_df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    output_df.write.mode("overwrite").parquet(path)
    return observation.get if metrics else {}
