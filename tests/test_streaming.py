"""Streaming tests that feed shuffled rows in multiple micro-batches and restart the query midway."""

import os
import random
from datetime import datetime
from decimal import Decimal

import pytest

from bidledger.functions.money import cast_decimals_to_double
from bidledger.operators.joins import BROADCAST_BYTES_CONF, DEFAULT_BROADCAST_BYTES
from bidledger.schema import RAW_NAMES, RAW_SCHEMA, ROW_POSITION, UPDATE_SCHEMA
from bidledger.sinks.catalog import read_published
from bidledger.sources.tables import tender_rows
from bidledger.storage.workspace import materialize
from bidledger.streaming import duckdb_sql, ingest, totals
from bidledger.streaming.feeds import read_csv_stream, read_parquet_stream
from bidledger.streaming.standings import Leaderboard
from bidledger.updates.deliveries import curate_with_timestamps
from bidledger.updates.merged_snapshot import MergedSnapshot
from tests.support import (
    ROWS_SCHEMA,
    UPDATES_SCHEMA,
    assert_same_rows,
    run_duckdb_query,
    make_df,
    read_table,
    get_shuffle_sizes,
    write_csv,
    write_parquet,
    year,
)

SCHEMAS = {
    "tender_rows": (ROWS_SCHEMA, RAW_SCHEMA),
    "tender_updates": (UPDATES_SCHEMA, UPDATE_SCHEMA),
}


def delete_last_commit(checkpoint_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch is written, forcing a replay."""
    last_batch_id = max(
        int(path.name) for path in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


def run_with_crash_recovery(spark, data_dir, table, tmp_path, start_query):
    records = read_table(data_dir, table)
    random.Random(3).shuffle(records)
    arrow_schema, spark_schema = SCHEMAS[table]
    for file_indices in ((0, 1), (2, 3)):
        for i in file_indices:
            write_parquet(tmp_path / f"feed/{i}.parquet", records[i::4], arrow_schema)
        query = start_query(
            read_parquet_stream(
                spark, str(tmp_path / "feed"), spark_schema, batch_bytes=1
            )
        )
        query.awaitTermination()
        delete_last_commit(tmp_path / "checkpoint")
    assert [progress.batchId for progress in query.recentProgress] == [1, 2, 3]


@pytest.mark.parametrize(
    "follow, table, published, sql",
    [
        (
            totals.follow_values_by_country,
            "tender_rows",
            "values_by_country",
            "STREAM_VALUES_BY_COUNTRY",
        ),
        (
            totals.follow_largest_suppliers,
            "tender_rows",
            "largest_suppliers",
            "STREAM_LARGEST_SUPPLIERS",
        ),
        (
            totals.follow_deliveries,
            "tender_updates",
            "delivery_monitor",
            "STREAM_DELIVERY_MONITOR",
        ),
    ],
)
def test_totals_count_each_row_exactly_once(
    spark, odd_dir, tmp_path, namespace, follow, table, published, sql
):
    checkpoint_dir = str(tmp_path / "checkpoint")
    run_with_crash_recovery(
        spark,
        odd_dir,
        table,
        tmp_path,
        lambda df: follow(df, namespace, checkpoint_dir),
    )

    _, expected = run_duckdb_query(odd_dir, getattr(duckdb_sql, sql))
    assert_same_rows(read_published(spark, namespace, published), expected)


@pytest.mark.parametrize("compact_at, layers", [(0.01, 0), (100, 2)])
def test_streaming_merge_matches_batch_merge(
    spark, odd_dir, tmp_path, compact_at, layers
):
    snapshot = MergedSnapshot(spark, str(tmp_path))
    snapshot.replace(curate_with_timestamps(tender_rows(spark, odd_dir)))

    def start_query(stream_df):
        return ingest.merge_updates(
            stream_df, snapshot, compact_at=compact_at, most_layers=3
        )

    run_with_crash_recovery(spark, odd_dir, "tender_updates", tmp_path, start_query)

    _, expected = run_duckdb_query(odd_dir, duckdb_sql.STREAM_MERGE_UPDATES)
    assert_same_rows(
        cast_decimals_to_double(snapshot.read().drop("landed_at")), expected
    )
    assert snapshot.pending_batches() == layers
    null_id_count = sum(
        row["tender_id"] is None for row in read_table(odd_dir, "tender_updates")
    )
    assert snapshot.unidentified().count() == null_id_count > 0


def test_single_row_batches_do_not_rewrite_table_or_leave_temp_files(
    spark, tmp_path, shared_dir
):
    snapshot = MergedSnapshot(spark, str(tmp_path / "store"))
    tenders_df = spark.range(50_000).selectExpr("md5(string(id)) AS tender_id")
    snapshot.replace(
        curate_with_timestamps(
            make_df(spark, []).unionByName(tenders_df, allowMissingColumns=True)
        )
    )
    for i in range(10):
        update = {
            "tender_id": f"t{i}",
            "exported_at": year(2021),
            "landed_at": year(2022),
        }
        write_parquet(tmp_path / f"feed/{i}.parquet", [update], UPDATES_SCHEMA)

    stream_df = read_parquet_stream(
        spark, str(tmp_path / "feed"), UPDATE_SCHEMA, batch_bytes=1
    )
    ingest.merge_updates(stream_df, snapshot, most_layers=4).awaitTermination()

    assert not any(shared_dir.iterdir())
    files = (tmp_path / "store").glob("edition-*/rows/*.parquet")
    assert {path.parts[-3] for path in files if path.stat().st_size > 20_000} == {
        "edition-000001"
    }
    assert snapshot.read().count() == 50_010


def test_single_row_batch_emits_only_changed_supplier_total(spark, tmp_path, namespace):
    initial_rows = [
        {"bidder_name": f"firm {price}", "tender_finalprice_eur": float(price)}
        for price in range(300)
    ]
    for i, rows in enumerate(
        [initial_rows, [{"bidder_name": "firm 1", "tender_finalprice_eur": 999.0}]]
    ):
        write_parquet(tmp_path / f"feed/{i}.parquet", rows)
        stream_df = read_parquet_stream(spark, str(tmp_path / "feed"), RAW_SCHEMA)
        totals.follow_largest_suppliers(
            stream_df, namespace, str(tmp_path / "state"), n=2
        ).awaitTermination()

    assert (
        spark.read.parquet(str(tmp_path / "state/standings/changes/batch_id=1")).count()
        == 1
    )
    assert_same_rows(
        spark.table(f"{namespace}.largest_suppliers"),
        [("firm 1", 1000.0), ("firm 299", 299.0)],
    )


def test_leaderboard_stays_exact_when_top_entries_fall_below_reserve(spark, tmp_path):
    leaderboard = Leaderboard(spark, str(tmp_path), n=2, reserve=1)
    batches = [
        ({"a": None}, "a"),
        ({"b": 9, "c": 8, "d": 7, "e": 6, "f": 6, "g": 1}, "bc"),
        ({"b": 2}, "cd"),
        ({"c": 5, "h": 3}, "de"),
        ({"a": 6, "d": 0}, "ae"),
        ({"a": 0, "e": 0}, "fc"),
        ({"f": 1, "c": None}, "hb"),
    ]
    for batch_id, (changes, expected_top_n) in enumerate(batches):
        rows = [
            (name, total if total is None else Decimal(total))
            for name, total in changes.items()
        ]
        changes_df = spark.createDataFrame(
            rows, "name string, total decimal(28,2)"
        ).coalesce(1)
        assert (
            "".join(name for name, _ in leaderboard.after(changes_df, batch_id))
            == expected_top_n
        )
    assert sorted(
        rebuild_dir.name for rebuild_dir in (tmp_path / "totals").iterdir()
    ) == ["3", "5", "6"]


def test_export_date_filter_matches_only_dates_in_batch(spark):
    def make_exports(*month_days):
        return make_df(
            spark,
            [{"exported_at": datetime(2021, *day, 23)} for day in month_days],
            UPDATES_SCHEMA,
        )

    existing_df = make_exports((7, 1), (7, 15), (7, 31), (9, 1), (12, 1))
    filtered_df = existing_df.filter(
        ingest.export_date_filter(make_exports((7, 1), (7, 31), (12, 1)))
    )
    assert_same_rows(filtered_df, make_exports((7, 1), (7, 31), (12, 1)))


def test_deduplicates_redelivered_rows_across_batches(spark, odd_dir, tmp_path):
    table_path = str(tmp_path / "table")
    checkpoint_dir = str(tmp_path / "checkpoint")

    def start_query(stream_df):
        return ingest.append_deduplicated(stream_df, table_path, checkpoint_dir)

    run_with_crash_recovery(spark, odd_dir, "tender_updates", tmp_path, start_query)

    deduplicated_df = ingest.read_deduplicated(spark, table_path)
    _, expected = run_duckdb_query(odd_dir, duckdb_sql.STREAM_DROP_REDELIVERED_ROWS)
    assert_same_rows(
        deduplicated_df.select("exported_at", *ROW_POSITION, "bidder_name"), expected
    )
    assert set(RAW_NAMES) < set(deduplicated_df.columns)


def test_deduplication_shuffles_full_rows_only_for_candidate_duplicates(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def make_lots(*lot_numbers):
        base_row = {
            "exported_at": year(2021),
            "landed_at": year(2022),
            "tender_id": "t",
        }
        return make_df(
            spark,
            [base_row | {"lot_row_nr": str(number)} for number in lot_numbers],
            UPDATES_SCHEMA,
        )

    empty_df = spark.createDataFrame([], f"{UPDATE_SCHEMA}, fingerprint binary")
    existing_df = materialize(
        ingest._deduplicate_batch(make_lots(*range(1990, 3000)), empty_df)
    )
    deduplicated_df = ingest._deduplicate_batch(
        make_lots(*range(2000), *range(10)), existing_df
    )

    assert (
        20
        <= sum(row_count for _, row_count in get_shuffle_sizes(deduplicated_df))
        <= 40
    )
    assert_same_rows(
        deduplicated_df.select("lot_row_nr"), [(str(number),) for number in range(1990)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, DEFAULT_BROADCAST_BYTES])
def test_deduplicates_rows_with_same_position_by_content(
    spark, tmp_path, shared_dir, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_CONF: str(broadcast_bytes)})
    columns = ("exported_at", "landed_at", "tender_id", "lot_row_nr", "bid_price")
    export_1, export_2, landed_1, landed_2 = map(year, range(2020, 2024))
    nan = float("nan")
    # Hashing skips nulls, so the first two rows have a hash collision despite their different positions.
    early = [
        (export_1, landed_1, "x", None, None),
        (export_1, landed_1, None, "x", None),
        (export_1, landed_2, "alone", "1", 1.0),
    ]
    early += [(export_1, landed_1, None, None, price) for price in (None, 0.0, nan)]
    duplicates = [
        (export_1, landed_2, None, None, price) for price in (None, -0.0, -nan)
    ]
    late = [
        (export_1, landed_2, "alone", "1", 2.0),
        (export_2, landed_2, "alone", "1", 1.0),
    ]
    batches = [
        [*duplicates, *early, early[0]],
        [],
        [*duplicates, *late, (export_1, landed_1, "alone", "1", 1.0)],
    ]

    for i, batch in enumerate(batches):
        write_parquet(
            tmp_path / f"feed/{i}.parquet",
            [dict(zip(columns, row)) for row in batch],
            UPDATES_SCHEMA,
        )
        stream_df = read_parquet_stream(spark, str(tmp_path / "feed"), UPDATE_SCHEMA)
        ingest.append_deduplicated(
            stream_df, str(tmp_path / "table"), str(tmp_path / "checkpoint")
        ).awaitTermination()

    assert_same_rows(
        ingest.read_deduplicated(spark, str(tmp_path / "table")).select(*columns),
        [*early, *late],
    )
    assert not any(shared_dir.iterdir())


def test_appends_each_csv_file_exactly_once_regardless_of_age(spark, tmp_path):
    def ingest_available_files():
        stream_df = read_csv_stream(spark, str(tmp_path / "raw"), batch_bytes=1)
        ingest.append_curated(
            stream_df, str(tmp_path / "table"), str(tmp_path / "checkpoint")
        ).awaitTermination()

    country_data_dir = tmp_path / "raw/country_data"
    write_csv(country_data_dir / "xa/a.csv", "1;repeated", "1;repeated")
    write_csv(country_data_dir / "xa/b.csv", "1;replayed")
    write_csv(country_data_dir / "xa/old/a.csv", "1;stale")
    ingest_available_files()
    delete_last_commit(tmp_path / "checkpoint")
    write_csv(country_data_dir / "xb/a.csv", "1;late")
    os.utime(country_data_dir / "xb/a.csv", (86_400, 86_400))
    ingest_available_files()

    actual_df = spark.read.parquet(str(tmp_path / "table")).select("tender_id")
    assert_same_rows(
        actual_df, [("repeated",), ("repeated",), ("replayed",), ("late",)]
    )
