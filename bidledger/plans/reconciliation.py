"""Reconciliation of a monthly run: how many records each output includes, and why the rest are excluded."""

from decimal import Decimal
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.joins import lookup_join
from bidledger.operators.totals import descending_order, sum_by, top_n_per_group
from bidledger.plans import refresh
from bidledger.plans.landing import land_archives
from bidledger.reports.spending import PRICE, PUBLISHED_REPORTS
from bidledger.sinks.catalog import publish_table, read_published
from bidledger.sources.archives import read_downloads
from bidledger.sources.countries import read_country_list
from bidledger.sources.snapshot import read_snapshot
from bidledger.storage import folders
from bidledger.storage.workspace import intermediates, materialize

TABLE = "reconciliation"
SNAPSHOT = "snapshot"
KEPT = "kept"
# Published amounts are doubles, which are precise to about sixteen significant digits.
RELATIVE_TOLERANCE = 1e-15


class ReportScope(NamedTuple):
    """A report's inclusion criteria: an optional top-N limit (``places``) and the fields it requires."""

    places: int | None = None
    ranks_null: bool = False
    needs_label: bool = True
    needs_year: bool = False
    needs_price: bool = False


REPORT_SCOPES = {
    "largest_suppliers": ReportScope(places=15),
    "largest_sectors": ReportScope(places=25),
    "procedures": ReportScope(places=12, ranks_null=True, needs_label=False),
    "values_by_country": ReportScope(needs_year=True),
    "largest_bidders_revenues": ReportScope(
        places=15, ranks_null=True, needs_year=True, needs_price=True
    ),
}


class ReconciliationError(Exception):
    """Raised when an output is missing or does not match the expected record count or amount."""


def run_and_reconcile(
    spark: SparkSession,
    country_list: str,
    archive_location: str,
    raw_zone: str,
    snapshot: str,
    files: int | None,
    namespace: str,
) -> DataFrame:
    """Land, transform, publish and ``reconcile``. Control totals are collected during the single parsing pass."""
    countries = read_country_list(spark, country_list)
    downloads = read_downloads(spark, archive_location)
    for source in (country_list, archive_location):
        folders.require_no_overlap(spark, source, snapshot)
    land_archives(countries, downloads, raw_zone)
    control_totals = refresh.transform(
        spark, raw_zone, snapshot, files, records=F.count("*"), amount=F.sum(PRICE)
    )
    refresh.publish(spark, snapshot, namespace)
    return reconcile(spark, snapshot, namespace, **control_totals)


def reconcile(
    spark: SparkSession,
    snapshot: str,
    namespace: str,
    records: int,
    amount: Decimal | None,
) -> DataFrame:
    """Publish and return the ``reconciliation`` table, given the source count ``records`` and total ``amount``.

    The table has one row per ``output_name`` and outcome (``fate``). It is written before any mismatch raises
    an error, so that failures can be investigated.
    """
    with intermediates(spark):
        outputs = (
            _read_stored_amounts(spark, snapshot, namespace, name)
            for name in (SNAPSHOT, *REPORT_SCOPES)
        )
        tolerance = (F.sum(F.abs("amount")) * RELATIVE_TOLERANCE).alias("rounding")
        totals = reduce(DataFrame.union, outputs).groupBy("output_name")
        totals = materialize(
            totals.agg(F.sum("amount").alias("stored_amount"), tolerance)
        )
        snapshot_row = [
            F.lit(SNAPSHOT),
            F.lit(KEPT),
            F.lit(records),
            F.lit(amount).cast("decimal(38,2)"),
        ]
        reconciliation = _aggregate_by_outcome(read_snapshot(spark, snapshot)).union(
            spark.range(min(records, 1)).select(*snapshot_row)
        )
        stored_totals = totals.select(
            "output_name", F.lit(KEPT).alias("fate"), "stored_amount"
        )
        publish_table(
            cast_decimals_to_double(
                reconciliation.join(stored_totals, ["output_name", "fate"], "left")
            ),
            namespace,
            TABLE,
        )
        reconciliation = read_published(spark, namespace, TABLE)
        _verify_totals(reconciliation, totals, records)
    return reconciliation


def _aggregate_by_outcome(curated: DataFrame) -> DataFrame:
    """Aggregate record counts and amounts by report and outcome, using a single scan for all reports."""
    output_name = F.col("output_name")
    label = F.col("label")
    keys = ["output_name", "label"]

    def get_scope_field(field: str) -> Column:
        return F.coalesce(
            *(
                F.when(output_name == name, getattr(scope, field))
                for name, scope in REPORT_SCOPES.items()
            )
        )

    not_null_flags = [
        F.isnotnull("tender_year").alias("has_year"),
        F.isnotnull(PRICE).alias("has_price"),
    ]
    labels = [
        F.col(PUBLISHED_REPORTS[name].label).alias(name) for name in REPORT_SCOPES
    ]
    subtotals = curated.unpivot([*not_null_flags, PRICE], labels, *keys).groupBy(
        *keys, "has_year", "has_price"
    )
    subtotals = materialize(
        subtotals.agg(F.count("*").alias("record_count"), F.sum(PRICE).alias("amount"))
    )

    label_totals = sum_by(
        subtotals.filter(label.isNotNull() | get_scope_field("ranks_null")),
        keys,
        "amount",
    )
    max_rank = max(scope.places or 0 for scope in REPORT_SCOPES.values())
    top_labels = top_n_per_group(
        label_totals, ["output_name"], descending_order("total", ["label"]), max_rank
    )
    outcome = (
        F.when(label.isNull() & get_scope_field("needs_label"), "no_label")
        .when(
            F.coalesce("place", F.lit(max_rank + 1)) > get_scope_field("places"),
            "below_cut",
        )
        .when(~F.col("has_year") & get_scope_field("needs_year"), "no_year")
        .when(~F.col("has_price") & get_scope_field("needs_price"), "no_price")
        .otherwise(KEPT)
    )
    by_outcome = lookup_join(subtotals, F.broadcast(top_labels), keys, "left").groupBy(
        output_name, outcome.alias("fate")
    )
    return by_outcome.agg(
        *(F.sum(name).alias(name) for name in ("record_count", "amount"))
    )


def _read_stored_amounts(
    spark: SparkSession, snapshot: str, namespace: str, name: str
) -> DataFrame:
    try:
        table = (
            read_snapshot(spark, snapshot)
            if name == SNAPSHOT
            else read_published(spark, namespace, name)
        )
    except (AnalysisException, FileNotFoundError) as error:
        raise ReconciliationError(f"The output {name} is missing") from error
    amount = F.col(PRICE if name == SNAPSHOT else PUBLISHED_REPORTS[name].amount)
    return table.select(
        F.lit(name).alias("output_name"), amount.cast("decimal(36,2)").alias("amount")
    )


def _verify_totals(reconciliation: DataFrame, totals: DataFrame, records: int) -> None:
    """Raise on count or amount mismatches. Both tables have only a few rows per output, so collecting is safe."""
    rows = reconciliation.collect()
    stored_totals = {row.output_name: row[1:] for row in totals.collect()}
    mismatches = []
    for name in (SNAPSHOT, *REPORT_SCOPES):
        output_rows = [row for row in rows if row.output_name == name]
        if (count := sum(row.record_count for row in output_rows)) != records:
            mismatches.append(f"{name} accounts for {count} of {records} records")
        expected = sum(row.amount or 0 for row in output_rows if row.fate == KEPT)
        actual, tolerance = (
            float(value or 0) for value in stored_totals.get(name, (0, 0))
        )
        if abs(actual - expected) > tolerance + 0.005:
            mismatches.append(f"{name} holds {actual:.2f} instead of {expected:.2f}")
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))
