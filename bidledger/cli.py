"""Command-line interface with one subcommand per job, for use with a scheduler or ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from bidledger.plans import refresh
from bidledger.plans.landing import land_archives
from bidledger.plans.reconciliation import run_and_reconcile
from bidledger.plans.resume import ResumableRefresh
from bidledger.registry import discover_queries
from bidledger.session import build_session
from bidledger.sources.archives import read_downloads
from bidledger.sources.countries import read_country_list
from bidledger.sources.snapshot import read_snapshot, register_view
from bidledger.storage.workspace import intermediates
from bidledger.streaming.feeds import read_csv_stream
from bidledger.streaming.ingest import append_curated
from bidledger.updates.deliveries import curate_with_timestamps
from bidledger.updates.merged_snapshot import MergedSnapshot

MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "country_list": "comma-separated file with a header and an ISO2 column",
    "archives": "folder of data-<code>-csv.zip files, or Parquet table of downloads",
    "raw_zone": "folder that holds country_data/, or that archives are landed in",
    "snapshot": "folder of the curated Parquet snapshot",
    "files": "spread the snapshot evenly over this many files",
    "history": "folder that keeps earlier landings; by default the raw zone's name with -history",
    "namespace": "catalog namespace of the published tables",
    "run_folder": "record progress here; calling again with the same folder resumes the run",
    "store": "folder of the snapshot that updates are merged into",
    "updates": "Parquet table of export rows with exported_at and landed_at",
    "export": "Parquet table of a full export, to start the store over from",
    "checkpoint": "folder in which the stream remembers its progress",
    "every": "keep running and look for files at this interval, such as '10 minutes'",
    "statement": "SQL over the view 'data'",
    "name": "a name from the 'list' command",
    "data_dir": "folder of the Parquet input tables",
    "output": f"write the result to this new Parquet folder instead of showing {MAX_DISPLAY_ROWS} rows",
}


def monthly(
    spark: SparkSession,
    country_list: str,
    archives: str,
    snapshot: str,
    namespace: str,
    files: int | None = None,
) -> None:
    """Rebuild the snapshot and the published tables from the downloaded archives."""
    refresh.refresh_from_archives(
        spark, country_list, archives, snapshot, namespace, files
    )


def reconciled(
    spark: SparkSession,
    country_list: str,
    archives: str,
    raw_zone: str,
    snapshot: str,
    namespace: str,
    files: int | None = None,
) -> None:
    """Land, transform and publish, then reconcile all records and fail on any output mismatch."""
    run_and_reconcile(
        spark, country_list, archives, raw_zone, snapshot, files, namespace
    )


def land(
    spark: SparkSession,
    country_list: str,
    archives: str,
    raw_zone: str,
    history: str | None = None,
) -> None:
    """Extract the downloaded archives into the raw zone."""
    land_archives(
        read_country_list(spark, country_list),
        read_downloads(spark, archives),
        raw_zone,
        history,
    )


def transform(
    spark: SparkSession, raw_zone: str, snapshot: str, files: int | None = None
) -> None:
    """Rebuild the snapshot from the raw zone."""
    refresh.transform(spark, raw_zone, snapshot, files)


def publish(spark: SparkSession, snapshot: str, namespace: str) -> None:
    """Rebuild the published tables from the snapshot."""
    refresh.publish(spark, snapshot, namespace)


def rebuild(
    spark: SparkSession,
    raw_zone: str,
    snapshot: str,
    namespace: str,
    run_folder: str | None = None,
    files: int | None = None,
) -> None:
    """Rebuild the snapshot from the raw zone, then publish the tables."""
    if run_folder:
        ResumableRefresh(spark, raw_zone, snapshot, namespace, run_folder, files).run()
    else:
        refresh.refresh_from_csv(spark, raw_zone, snapshot, namespace, files)


def merge(
    spark: SparkSession,
    store: str,
    updates: str,
    export: str | None = None,
    namespace: str | None = None,
) -> None:
    """Merge incremental exports into a stored snapshot, and publish from it if a namespace is given."""
    snapshot = MergedSnapshot(spark, store)
    curated_updates = curate_with_timestamps(spark.read.parquet(updates))
    if export:
        snapshot.replace(curate_with_timestamps(spark.read.parquet(export)))
    snapshot.merge(curated_updates)
    if namespace:
        with intermediates(spark):
            refresh.publish_reports(snapshot.read(), namespace)


def follow(
    spark: SparkSession,
    raw_zone: str,
    snapshot: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream new raw-zone files into a snapshot, appending each exactly once."""
    append_curated(
        read_csv_stream(spark, raw_zone), snapshot, checkpoint, every
    ).awaitTermination()


def sql(
    spark: SparkSession, snapshot: str, statement: str, output: str | None = None
) -> None:
    """Run a SQL statement against the snapshot."""
    register_view(read_snapshot(spark, snapshot))
    _write_or_show(spark.sql(statement), output)


def query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> None:
    """Run a named query on a data folder."""
    with intermediates(spark):
        _write_or_show(discover_queries()[name](spark, data_dir), output)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="bidledger", description="Spark jobs for procurement exports."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(job=None)
    for job in (
        monthly,
        reconciled,
        land,
        transform,
        publish,
        rebuild,
        merge,
        follow,
        sql,
        query,
    ):
        _add_options(
            subparsers.add_parser(
                job.__name__, help=job.__doc__, description=job.__doc__
            ),
            job,
        )
    options = vars(parser.parse_args(argv))

    if job := options.pop("job"):
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        job(build_session(), **options)
    else:
        for name, query_fn in discover_queries().items():
            print(f"{name:32} {query_fn.__doc__}")


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add a CLI option for each job parameter except the leading SparkSession."""
    parser.set_defaults(job=job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=parameter.default is parameter.empty,
            type=int if name == "files" else str,
            choices=discover_queries() if name == "name" else None,
            metavar=name.upper(),
            help=_OPTIONS[name],
        )


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)
