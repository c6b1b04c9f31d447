import re
from datetime import date, datetime
from pathlib import Path

import pytest

from bidledger.operators.joins import BROADCAST_BYTES_CONF
from bidledger.sources.tables import tender_rows, tender_updates
from bidledger.storage import folders
from bidledger.updates import duckdb_sql, partitioned_snapshot
from bidledger.updates.deliveries import curate_with_timestamps
from bidledger.updates.merged_snapshot import MergedSnapshot
from bidledger.updates.partitioned_snapshot import (
    read_partitioned,
    refresh_changed_partitions,
    write_partitioned,
)
from bidledger.updates.restated_totals import restate_totals
from tests.support import (
    UPDATES_SCHEMA,
    assert_same_rows,
    run_duckdb_query,
    make_df,
    initial_plan,
    year,
)


def row(tender_id, bidder, country="XA", price=None):
    return {
        "tender_id": tender_id,
        "bidder_name": bidder,
        "tender_country": country,
        "tender_year": year(2015),
        "tender_finalprice_eur": price,
    }


def delivery(exported_month, landed_month, *rows):
    timestamps = {
        "exported_at": datetime(2021, exported_month, 1),
        "landed_at": datetime(2021, landed_month, 2),
    }
    return [fields | timestamps for fields in rows]


def curate_update_rows(spark, rows):
    return curate_with_timestamps(make_df(spark, rows, UPDATES_SCHEMA))


def bidders(df):
    return sorted(name for (name,) in df.select("bidder_name").collect())


@pytest.fixture
def snapshot(spark, tmp_path):
    snapshot = MergedSnapshot(spark, str(tmp_path))
    snapshot.replace(
        curate_update_rows(
            spark, [row("t1", "old a"), row("t1", "old b"), row(None, "no id")]
        )
    )
    return snapshot


def test_merge_replaces_entire_tenders_and_is_idempotent(spark, snapshot):
    updates = delivery(
        8, 8, row("t1", "new"), row("t1", "new"), row("t2", "added"), row(None, "stray")
    )
    snapshot.merge(curate_update_rows(spark, updates))
    assert bidders(snapshot.read()) == ["added", "new", "new", "no id"]
    assert bidders(snapshot.unidentified()) == ["stray"]

    snapshot.merge(curate_update_rows(spark, updates))
    assert bidders(snapshot.read()) == ["added", "new", "new", "no id"]
    assert bidders(snapshot.unidentified()) == ["stray"]


def test_merge_cleanup_retains_only_two_versions_and_all_null_id_rows(
    spark, snapshot, tmp_path, shared_dir
):
    for month in (7, 8, 9):
        snapshot.merge(
            curate_update_rows(
                spark,
                delivery(month, month, row("t1", "new"), row(None, f"stray {month}")),
            )
        )

    assert sorted(path.name for path in tmp_path.glob("edition-*")) == [
        "edition-000003",
        "edition-000004",
    ]
    assert not any(shared_dir.iterdir())
    assert bidders(snapshot.unidentified()) == ["stray 7", "stray 8", "stray 9"]


def test_late_arriving_export_does_not_overwrite_newer_export(spark, snapshot):
    snapshot.merge(curate_update_rows(spark, delivery(8, 8, row("t1", "August"))))
    snapshot.merge(curate_update_rows(spark, delivery(7, 12, row("t1", "July"))))
    assert bidders(snapshot.read()) == ["August", "no id"]


def test_failed_merge_preserves_previous_snapshot(spark, snapshot, monkeypatch):
    def raise_connection_error(*_):
        raise ConnectionError

    updates_df = curate_update_rows(spark, delivery(8, 8, row("t1", "new")))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(folders, "write_marker", raise_connection_error)
        snapshot.merge(updates_df)
    assert bidders(snapshot.read()) == ["no id", "old a", "old b"]

    snapshot.merge(updates_df)
    assert bidders(snapshot.read()) == ["new", "no id"]


def test_delivery_accumulates_across_batches_and_replays_are_idempotent(
    spark, snapshot
):
    partial_delivery_df = curate_update_rows(spark, delivery(8, 8, row("t1", "half")))
    snapshot.merge_batch(partial_delivery_df, 0)
    snapshot.merge_batch(partial_delivery_df, 0)
    assert (bidders(snapshot.read()), snapshot.pending_batches()) == (
        ["half", "no id"],
        1,
    )

    snapshot.compact()
    snapshot.merge_batch(partial_delivery_df, 0)
    assert snapshot.pending_batches() == 0

    snapshot.merge_batch(partial_delivery_df, 1)
    snapshot.merge_batch(
        curate_update_rows(spark, delivery(7, 12, row("t1", "stale"))), 2
    )
    assert bidders(snapshot.read()) == ["half", "half", "no id"]


def test_late_arriving_batch_does_not_overwrite_newer_compacted_export(spark, snapshot):
    snapshot.merge(curate_update_rows(spark, delivery(8, 8, row("t1", "August"))))
    snapshot.merge_batch(
        curate_update_rows(spark, delivery(7, 12, row("t1", "July"))), 0
    )
    assert bidders(snapshot.read()) == ["August", "no id"]


def test_refresh_prunes_partitions_with_broadcast_disabled(
    spark, tmp_path, configure, monkeypatch
):
    write_partitioned(
        curate_update_rows(spark, [row("t1", "a", "XA"), row("t2", "b", "XB")]),
        str(tmp_path),
    )
    configure({BROADCAST_BYTES_CONF: "0", "spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    monkeypatch.setattr(
        partitioned_snapshot,
        "_write_folders",
        lambda df, *_: plans.append(initial_plan(df)),
    )

    refresh_changed_partitions(
        curate_update_rows(spark, delivery(8, 8, row("t1", "new"))), str(tmp_path)
    )

    assert re.search(r"PartitionFilters: \[[^\]]*country=XA/year=2015", plans[0])


def test_refresh_rewrites_only_changed_partitions_and_clears_emptied_ones(
    spark, tmp_path
):
    initial_rows = [row("t1", "moves", "a/b %"), row("t2", "stays", "XB")]
    initial_rows += [row("t3", "apart", None), row("t4", "", "")]
    write_partitioned(curate_update_rows(spark, initial_rows), str(tmp_path))
    unchanged_df = read_partitioned(spark, str(tmp_path)).filter(
        "tender_id IN ('t3', 't4')"
    )
    unchanged_files = [
        uri.removeprefix("file:")
        for (uri,) in unchanged_df.select("_metadata.file_path").collect()
    ]
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in map(Path, unchanged_files)
    }
    assert len(original_mtimes) == 2

    updates_df = curate_update_rows(
        spark, delivery(8, 8, row("t1", "moved", "XB", 2.0))
    )
    summary_df = refresh_changed_partitions(updates_df, str(tmp_path))

    assert_same_rows(
        summary_df,
        [
            ("a/b %", 2015, 1, 0, None, True),
            ("XB", 2015, 1, 2, 2.0, True),
            (None, 2015, 1, 1, None, False),
            ("", 2015, 1, 1, None, False),
        ],
    )
    assert original_mtimes == {
        path: path.stat().st_mtime_ns for path in original_mtimes
    }

    late_summary_df = refresh_changed_partitions(
        curate_update_rows(spark, delivery(7, 12, row("t1", "stale"))), str(tmp_path)
    )
    assert late_summary_df.filter("rewritten").isEmpty()
    assert bidders(read_partitioned(spark, str(tmp_path))) == [
        "",
        "apart",
        "moved",
        "stays",
    ]


def test_restated_totals_distinguish_removed_group_from_null_total(spark, tmp_path):
    tenders_df = make_df(spark, [row("t1", "a", "XA", 5.0), row("t2", "b", "XB", 3.0)])
    updates = delivery(7, 12, row("t1", "a", "XA")) + delivery(
        9, 9, row("t1", "a", "XB", -3.0)
    )

    restated_df = restate_totals(
        tenders_df, make_df(spark, updates, UPDATES_SCHEMA), str(tmp_path)
    )

    july = date(2021, 7, 1)
    september = date(2021, 9, 1)
    expected = [
        (july, 2015, "XA", None),
        (july, 2015, "XB", 3.0),
        (september, 2015, "XB", 0.0),
    ]
    assert_same_rows(restated_df, expected)


def test_incremental_restatement_requires_only_changed_tenders(
    spark, odd_dir, tmp_path
):
    tenders_df = tender_rows(spark, odd_dir)
    updates_df = tender_updates(spark, odd_dir)
    restate_totals(
        tenders_df, updates_df.filter("exported_at < '2021-08-15'"), str(tmp_path)
    )
    changed_df = tenders_df.join(
        updates_df.filter("exported_at >= '2021-08-01'"), "tender_id", "left_semi"
    )

    restated_df = restate_totals(
        changed_df, updates_df, str(tmp_path), since=date(2021, 8, 15)
    )

    assert_same_rows(
        restated_df,
        run_duckdb_query(odd_dir, duckdb_sql.INCREMENTAL_VALUES_BY_COUNTRY)[1],
    )
