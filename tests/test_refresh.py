from datetime import date
from itertools import islice

import pytest

from bidledger.cli import main
from bidledger.operators.curation import curate
from bidledger.plans import queries, refresh, resume
from bidledger.plans.explore import explore
from bidledger.plans.resume import STEPS, ResumableRefresh
from bidledger.reports.spending import PUBLISHED_REPORTS, build_overview
from bidledger.sinks.catalog import PublishedTable, publish_table, read_published
from bidledger.sinks.queries import repartition_write
from bidledger.sources.snapshot import read_snapshot
from bidledger.storage import folders
from tests import brute_force
from tests.support import (
    UPDATES_SCHEMA,
    assert_same_rows,
    csv_line,
    csv_text,
    make_df,
    read_table,
    collect_rows,
    write_csv,
    write_parquet,
    year,
    make_zip,
)


def tender(bidder, price):
    return csv_line(
        tender_country="XA",
        tender_year="2015",
        tender_awarddecisiondate="0201-05-06",
        bidder_name=bidder,
        tender_finalprice_eur=str(price),
    )


@pytest.fixture
def raw_zone(tmp_path):
    write_csv(
        tmp_path / "raw/country_data/xa/a.csv", tender("Alfa", 5), tender("Beta", 7)
    )
    return tmp_path / "raw"


@pytest.fixture
def snapshot(tmp_path):
    return str(tmp_path / "snapshot")


@pytest.fixture
def downloads(tmp_path):
    """Return paths to a two-country list and a directory with an archive for only one of them."""
    (tmp_path / "countries.csv").write_text("ISO2\nXA\nXB\n")
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips/data-xa-csv.zip").write_bytes(
        make_zip([("a.csv", csv_text(tender("Gamma", 3)))])
    )
    return str(tmp_path / "countries.csv"), str(tmp_path / "zips")


def suppliers(spark, namespace):
    return dict(read_published(spark, namespace, "largest_suppliers").collect())


def test_monthly_refresh_publishes_reports_from_archived_records(spark, data_dir):
    inputs = read_table(data_dir, "country_archives"), read_table(
        data_dir, "country_list"
    )
    curated = curate(make_df(spark, brute_force.archive_records(*inputs)))
    expected = build_overview(
        {name: report.build(curated) for name, report in PUBLISHED_REPORTS.items()}
    )
    assert_same_rows(queries.monthly_refresh_from_archives(spark, data_dir), expected)


def test_refresh_fully_overwrites_previous_outputs(
    spark, raw_zone, downloads, snapshot, namespace
):
    refresh.refresh_from_csv(spark, str(raw_zone), snapshot, namespace)
    assert suppliers(spark, namespace) == {"Alfa": 5, "Beta": 7}

    skipped = refresh.refresh_from_archives(spark, *downloads, snapshot, namespace)

    assert suppliers(spark, namespace) == {"Gamma": 3}
    assert collect_rows(skipped.select("country")) == [("xb",)]
    curated = read_snapshot(spark, snapshot)
    assert curated.count() == 1
    for name, table in refresh.read_published_tables(spark, namespace).items():
        assert table.dtypes == PUBLISHED_REPORTS[name].build(curated).dtypes


@pytest.mark.parametrize("missing", [0, 1], ids=["country list", "archives"])
def test_missing_input_fails_before_any_write(
    spark, downloads, tmp_path, snapshot, missing
):
    inputs = [
        str(tmp_path / "nowhere") if index == missing else path
        for index, path in enumerate(downloads)
    ]
    with pytest.raises(FileNotFoundError):
        refresh.refresh_from_archives(spark, *inputs, snapshot, "never_made")
    assert not (tmp_path / "snapshot").exists() and not spark.catalog.databaseExists(
        "never_made"
    )


def test_rejects_snapshot_path_overlapping_input(spark, raw_zone):
    with pytest.raises(ValueError, match="overlaps"):
        refresh.transform(spark, str(raw_zone), str(raw_zone))
    assert (raw_zone / "country_data/xa/a.csv").exists()


def test_publish_succeeds_after_tables_are_dropped_from_catalog(
    spark, raw_zone, snapshot, namespace
):
    refresh.refresh_from_csv(spark, str(raw_zone), snapshot, namespace)
    for name in PUBLISHED_REPORTS:
        spark.sql(f"DROP TABLE {namespace}.{name}")
    assert suppliers(spark, namespace) == {"Alfa": 5, "Beta": 7}

    refresh.publish(spark, snapshot, namespace)
    assert collect_rows(read_published(spark, namespace, "values_by_country")) == [
        (2015, "XA", 12)
    ]


def test_failed_publish_leaves_table_readable(spark, namespace):
    publish_table(spark.range(2), namespace, "report")
    with pytest.raises(Exception, match="lost the source"):
        publish_table(
            spark.range(1).selectExpr("raise_error('lost the source') + id AS id"),
            namespace,
            "report",
        )
    assert sorted(collect_rows(spark.table(f"{namespace}.report"))) == [(0,), (1,)]


def test_table_points_to_latest_version_and_writer_retains_last_two(spark, namespace):
    table = PublishedTable(spark, namespace, "report")
    for expr in ("1 AS a", "2 AS a", "3 AS a", "'new' AS b"):
        table.replace(spark.sql(f"SELECT {expr}"))
        assert (
            spark.table(f"{namespace}.report").collect()
            == spark.sql(f"SELECT {expr}").collect()
        )
    location = spark.catalog.getDatabase(namespace).locationUri
    assert folders.list_child_names(spark, f"{location}/report-editions") == [
        "edition-000003",
        "edition-000004",
    ]


@pytest.mark.parametrize("job", ["monthly", "rebuild", "resumable"])
def test_full_refresh_jobs_write_requested_file_count(
    spark, downloads, tmp_path, snapshot, namespace, job
):
    tenders = [tender("Alfa", price) for price in range(9)]
    (tmp_path / "zips/data-xa-csv.zip").write_bytes(
        make_zip([("a.csv", csv_text(*tenders))])
    )
    write_csv(tmp_path / "raw/country_data/xa/a.csv", *tenders)
    rebuild_args = ["rebuild", f"--raw-zone={tmp_path / 'raw'}"]
    commands = {
        "monthly": [
            "monthly",
            f"--country-list={downloads[0]}",
            f"--archives={downloads[1]}",
        ],
        "rebuild": rebuild_args,
        "resumable": [*rebuild_args, f"--run-folder={tmp_path / 'run'}"],
    }
    main(
        [
            *commands[job],
            f"--snapshot={snapshot}",
            f"--namespace={namespace}",
            "--files=3",
        ]
    )
    assert len(read_snapshot(spark, snapshot).inputFiles()) == 3


def test_cli_follow_ingests_landed_raw_zone(spark, downloads, snapshot, tmp_path):
    raw_zone_arg = f"--raw-zone={tmp_path / 'landed'}"
    main(
        [
            "land",
            f"--country-list={downloads[0]}",
            f"--archives={downloads[1]}",
            raw_zone_arg,
        ]
    )
    main(
        [
            "follow",
            raw_zone_arg,
            f"--snapshot={snapshot}",
            f"--checkpoint={tmp_path / 'state'}",
        ]
    )
    assert collect_rows(read_snapshot(spark, snapshot).select("bidder_name")) == [
        ("Gamma",)
    ]


def test_view_supports_ad_hoc_sql_and_preserves_ancient_dates(
    spark, raw_zone, snapshot
):
    refresh.transform(spark, str(raw_zone), snapshot)
    assert len(explore(spark, snapshot)) == 9
    assert collect_rows(spark.sql("SELECT DISTINCT data.tender_date FROM data")) == [
        (date(201, 5, 6),)
    ]


def test_snapshot_rows_are_evenly_distributed_across_files(spark, sample_dir):
    row_counts = dict(repartition_write(spark, sample_dir).collect())
    assert sorted(row_counts) == list(range(48))
    assert sum(row_counts.values()) == len(read_table(sample_dir, "tender_rows"))
    assert max(row_counts.values()) - min(row_counts.values()) <= 1


def test_resumed_run_does_not_reread_csv_or_rewrite_tables(
    spark, raw_zone, snapshot, namespace, tmp_path
):
    outputs = (snapshot, namespace, str(tmp_path / "run"))
    assert list(
        islice(ResumableRefresh(spark, str(raw_zone), *outputs).attempt(), 4)
    ) == list(STEPS[:4])
    assert not spark.catalog.tableExists(f"{namespace}.values_by_country")
    original_files = read_published(spark, namespace, "procedures").inputFiles()

    resumed_run = ResumableRefresh(spark, str(tmp_path / "raw zone is gone"), *outputs)

    assert resumed_run.run() == list(STEPS[4:])
    assert list(resumed_run.finished().values()) == [1, 1, 1, 1, 2, 2, 2]
    assert read_published(spark, namespace, "procedures").inputFiles() == original_files
    assert resumed_run.run() == []


def test_partially_written_table_is_rewritten_on_retry(
    spark, raw_zone, snapshot, namespace, tmp_path, monkeypatch
):
    job = ResumableRefresh(
        spark, str(raw_zone), snapshot, namespace, str(tmp_path / "run")
    )

    def fail_after_partial_write(df, *table_args):
        publish_table(df.limit(1), *table_args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(resume, "publish_table", fail_after_partial_write)
        job.run()
    assert job.finished() == {"snapshot": 1}

    assert job.run() == list(STEPS[1:])
    assert suppliers(spark, namespace) == {"Alfa": 5, "Beta": 7}


def test_cli_lands_rebuilds_and_runs_sql(
    spark, downloads, snapshot, namespace, tmp_path, capsys
):
    raw_zone_arg = f"--raw-zone={tmp_path / 'landed'}"
    main(
        [
            "land",
            f"--country-list={downloads[0]}",
            f"--archives={downloads[1]}",
            raw_zone_arg,
        ]
    )
    main(
        ["rebuild", raw_zone_arg, f"--snapshot={snapshot}", f"--namespace={namespace}"]
    )
    main(["sql", f"--snapshot={snapshot}", "--statement=SELECT bidder_name FROM data"])

    assert suppliers(spark, namespace) == {"Gamma": 3}
    assert "Gamma" in capsys.readouterr().out


def test_cli_lists_and_runs_named_queries(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "largest_suppliers" in capsys.readouterr().out
    main(
        [
            "query",
            "--name=largest_suppliers",
            f"--data-dir={sample_dir}",
            f"--output={tmp_path / 'out'}",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 15


def test_cli_merges_and_publishes_updates(spark, namespace, tmp_path):
    original_row = {
        "tender_id": "t1",
        "bidder_name": "Alfa",
        "tender_finalprice_eur": 5.0,
    }
    updated_row = original_row | {
        "tender_finalprice_eur": 6.0,
        "exported_at": year(2021),
        "landed_at": year(2021),
    }
    write_parquet(tmp_path / "export", [original_row])
    write_parquet(tmp_path / "updates", [updated_row], UPDATES_SCHEMA)

    path_args = [
        f"--{name}={tmp_path / name}" for name in ("store", "updates", "export")
    ]
    main(["merge", *path_args, f"--namespace={namespace}"])
    assert suppliers(spark, namespace) == {"Alfa": 6}


def test_cli_publishes_from_incrementally_ingested_raw_zone(
    spark, raw_zone, snapshot, namespace, tmp_path
):
    main(
        [
            "follow",
            f"--raw-zone={raw_zone}",
            f"--snapshot={snapshot}",
            f"--checkpoint={tmp_path / 'state'}",
        ]
    )
    main(["publish", f"--snapshot={snapshot}", f"--namespace={namespace}"])
    assert suppliers(spark, namespace) == {"Alfa": 5, "Beta": 7}
