from collections import Counter
from decimal import Decimal

import pytest

from bidledger.operators.curation import curate
from bidledger.plans import queries, refresh
from bidledger.plans.reconciliation import REPORT_SCOPES, ReconciliationError, reconcile
from bidledger.sinks.catalog import publish_table, read_published
from bidledger.sinks.snapshot import write_snapshot
from tests import brute_force
from tests.support import assert_same_rows, make_df, read_table, year


def test_reconcile_classifies_each_record_once_and_reports_mismatched_or_missing_outputs(
    spark, tmp_path, namespace
):
    columns = ("bidder_name", "tender_country", "tender_year", "tender_finalprice_eur")
    records = [(name, "XA", year(2015), 10) for name in "abcdefghijklmnop"]
    records += [
        (None, None, year(2015), 100),
        ("a", "XA", None, 1),
        ("a", "XA", year(2015), None),
    ]
    write_snapshot(
        curate(make_df(spark, [dict(zip(columns, record)) for record in records])),
        str(tmp_path),
        files=1,
    )
    reconcile_args = (spark, str(tmp_path), namespace, 19, Decimal(261))
    with pytest.raises(ReconciliationError, match="largest_suppliers is missing"):
        reconcile(*reconcile_args)
    refresh.publish(spark, str(tmp_path), namespace)

    assert_same_rows(
        reconcile(*reconcile_args),
        [
            ("snapshot", "kept", 19, 261.0, 261.0),
            ("largest_suppliers", "no_label", 1, 100.0, None),
            ("largest_suppliers", "below_cut", 1, 10.0, None),
            ("largest_suppliers", "kept", 17, 151.0, 151.0),
            ("largest_sectors", "no_label", 19, 261.0, None),
            ("procedures", "kept", 19, 261.0, 261.0),
            ("values_by_country", "no_label", 1, 100.0, None),
            ("values_by_country", "no_year", 1, 1.0, None),
            ("values_by_country", "kept", 17, 160.0, 160.0),
            ("largest_bidders_revenues", "no_label", 1, 100.0, None),
            ("largest_bidders_revenues", "below_cut", 2, 20.0, None),
            ("largest_bidders_revenues", "no_year", 1, 1.0, None),
            ("largest_bidders_revenues", "no_price", 1, None, None),
            ("largest_bidders_revenues", "kept", 14, 140.0, 140.0),
        ],
    )

    publish_table(
        read_published(spark, namespace, "procedures").limit(0), namespace, "procedures"
    )
    with pytest.raises(
        ReconciliationError, match="^procedures holds 0.00 instead of 261.00$"
    ):
        reconcile(*reconcile_args)


def test_monthly_run_accounts_for_all_archived_records(spark, odd_dir):
    records = brute_force.archive_records(
        read_table(odd_dir, "country_archives"), read_table(odd_dir, "country_list")
    )
    counts = Counter()
    for row in queries.reconcile_monthly_run(spark, odd_dir).collect():
        counts[row.output_name] += row.record_count
    assert counts == dict.fromkeys(["snapshot", *REPORT_SCOPES], len(records))
