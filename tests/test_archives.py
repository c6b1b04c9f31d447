"""Tests for auditing, extracting and landing archives. The corrupt archives are synthetic."""

import hashlib
import os
import zipfile

import pytest

from bidledger.plans.landing import land_archives
from bidledger.plans.queries import land_country_archives
from bidledger.quality.queries import archive_integrity_audit
from bidledger.schema import RAW_NAMES
from bidledger.sources import archives, tables
from bidledger.sources.archives import Archives, read_downloads
from bidledger.sources.countries import (
    build_manifest,
    read_country_list,
    log_unavailable_countries,
)
from bidledger.sources.queries import archive_extract
from bidledger.sources.raw_zone import read_raw_zone
from tests import brute_force
from tests.support import (
    COUNTRIES_SCHEMA,
    DOWNLOADS_SCHEMA,
    assert_same_rows,
    csv_text,
    make_download,
    final_plan,
    make_df,
    read_table,
    make_zip,
)


@pytest.fixture
def countries(spark):
    return make_df(
        spark, [{"iso2": code} for code in ("XA", "XB", "XC")], COUNTRIES_SCHEMA
    )


def read_archive_inputs(data_dir):
    return read_table(data_dir, "country_archives"), read_table(
        data_dir, "country_list"
    )


def read_output_files(output_dir):
    """Return file contents keyed by relative path, excluding the landing reports under ``_ingest``."""
    paths = (
        path
        for path in output_dir.rglob("*")
        if path.is_file() and "_ingest" not in path.parts
    )
    return {str(path.relative_to(output_dir)): path.read_bytes() for path in paths}


def expected_landed_members(data_dir):
    return {
        f"country_data/{country}/{name}": (country, *latest_member)
        for (country, name), latest_member in brute_force.latest_members(
            *read_archive_inputs(data_dir)
        ).items()
        if not name.startswith("/") and ".." not in name.split("/")
    }


def test_audit_matches_reference(spark, data_dir):
    downloads, country_list = read_archive_inputs(data_dir)
    expected = []
    for row in downloads:
        status, _, files = brute_force.classify_download(row, country_list)
        sizes = (
            (len(files), sum(len(content) for _, content in files))
            if status == "ok"
            else (None, None)
        )
        expected.append((row["archive_id"], row["archive_name"], status, *sizes))

    assert {row[2] for row in expected} == {"ok", "corrupt", "unlisted", "unavailable"}
    assert_same_rows(archive_integrity_audit(spark, data_dir), expected)


def test_extracted_records_match_reference(spark, data_dir):
    expected = brute_force.archive_records(*read_archive_inputs(data_dir))
    lineage_columns = ("country", "member", "archive_id")
    data_columns = (
        "tender_id",
        "tender_country",
        "year",
        "buyer_name",
        "bidder_name",
        "final_price",
    )
    inputs = tables.country_list(spark, data_dir), tables.country_archives(
        spark, data_dir
    )
    records_df = Archives(*inputs).records()
    extract_df = archive_extract(spark, data_dir)

    assert_same_rows(
        records_df,
        [map(record.get, (*lineage_columns, *RAW_NAMES)) for record in expected],
    )
    assert_same_rows(
        extract_df,
        [map(record.get, lineage_columns + data_columns) for record in expected],
    )


def test_landing_lists_latest_version_of_each_member(spark, data_dir):
    expected = [
        (path, country, archive_id, len(content), hashlib.sha256(content).hexdigest())
        for path, (country, archive_id, content) in expected_landed_members(
            data_dir
        ).items()
    ]
    assert_same_rows(land_country_archives(spark, data_dir), expected)


def test_landing_writes_only_expected_members_byte_for_byte(spark, odd_dir, tmp_path):
    inputs = tables.country_list(spark, odd_dir), tables.country_archives(
        spark, odd_dir
    )
    land_archives(*inputs, str(tmp_path / "raw"))

    expected = {
        f"raw/{path}": content
        for path, (_, _, content) in expected_landed_members(odd_dir).items()
    }
    assert read_output_files(tmp_path) == expected


def test_raw_zone_contains_only_latest_successful_landing(
    spark, countries, tmp_path, shared_dir, monkeypatch
):
    def run_landing(name):
        downloads = make_df(
            spark,
            [make_download(1, "xa", make_zip([(f"{name}.csv", f"h\n1;{name}")]))],
            DOWNLOADS_SCHEMA,
        )
        land_archives(countries, downloads, str(tmp_path / "raw"))

    def raise_connection_error(*_):
        raise ConnectionError

    run_landing("old")
    run_landing("_new")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Archives, "report_skipped", raise_connection_error)
        run_landing("unfinished")

    assert read_output_files(tmp_path / "raw") == {
        "country_data/xa/_new.csv": b"h\n1;_new"
    }
    assert (tmp_path / "raw-history/edition-000001/country_data/xa/old.csv").exists()
    assert not any(shared_dir.iterdir())
    actual_df = read_raw_zone(spark, str(tmp_path / "raw")).select(
        "file_path", "tender_id"
    )
    assert_same_rows(actual_df, [("country_data/xa/_new.csv", "_new")])


def test_newer_archive_takes_precedence_for_same_normalized_path(
    spark, countries, tmp_path
):
    versions = [
        make_zip([("a.csv", "older"), ("x/./b", "older")]),
        make_zip([("./a.csv", "newer"), ("x//b", "newer")]),
    ]
    downloads = make_df(
        spark,
        [make_download(i, "xa", zip_bytes) for i, zip_bytes in enumerate(versions)],
        DOWNLOADS_SCHEMA,
    )

    landing = land_archives(countries, downloads, str(tmp_path))

    paths = ["country_data/xa/a.csv", "country_data/xa/x/b"]
    assert read_output_files(tmp_path) == dict.fromkeys(paths, b"newer")
    assert_same_rows(
        landing.files.select("file_path", "archive_id"), [(path, 1) for path in paths]
    )


def test_archive_in_table_is_split_across_tasks_without_shuffling_zip_bytes(
    spark, countries, monkeypatch
):
    plans = []
    original_materialize = archives.materialize_measuring

    def materialize_and_capture_plan(df, **metrics):
        plans.append(final_plan(df))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(archives, "PIECE_BYTES", 200)
    monkeypatch.setattr(archives, "materialize_measuring", materialize_and_capture_plan)
    zip_bytes = make_zip([(f"{number}.csv", f"h\n{number}") for number in range(40)])

    lines = Archives(
        countries, make_df(spark, [make_download(1, "xa", zip_bytes)], DOWNLOADS_SCHEMA)
    ).lines()

    assert (
        lines.count() == 80
        and lines.selectExpr("spark_partition_id()").distinct().count() > 3
    )
    post_staging_plan = plans[0].rpartition("MapInArrow")[0]
    assert post_staging_plan.count("Exchange") == plans[0].count("Exchange") == 1
    assert "zip_bytes" not in post_staging_plan + final_plan(lines)


def test_codec_error_marks_archive_corrupt(spark, countries):
    zip_bytes = make_zip([("a.csv", "text " * 100)], zipfile.ZIP_BZIP2).replace(
        b"BZh", b"XXX"
    )
    audit = Archives(
        countries, make_df(spark, [make_download(1, "xa", zip_bytes)], DOWNLOADS_SCHEMA)
    ).audit()
    assert audit.first().status == "corrupt"


def test_skipped_countries_and_archives_are_stored_and_logged(
    spark, countries, tmp_path, caplog
):
    downloads = [
        make_download(1, "xa", make_zip([])),
        make_download(2, "xb", b"cut off"),
        make_download(3, "zz", None),
    ]
    skipped_df = Archives(
        countries, make_df(spark, downloads, DOWNLOADS_SCHEMA)
    ).report_skipped(str(tmp_path))

    assert_same_rows(
        skipped_df.select("country", "archive_id", "status"),
        [
            ("xb", 2, "corrupt"),
            (None, 3, "unlisted"),
            ("xb", None, "no usable archive"),
            ("xc", None, "no usable archive"),
        ],
    )
    assert "no usable archive: 2 [xb xc]" in caplog.text


def test_zip_files_are_read_in_place_as_multiple_splits(spark, countries, tmp_path):
    versions = {
        "june": make_zip([(f"{n}.csv", csv_text(f"1;june {n}")) for n in range(6)]),
        "july": make_zip([("0.csv", csv_text("1;july 0"))]),
        "cut off": make_zip([("1.csv", csv_text("1;lost"))])[:-10],
        "empty": b"",
    }
    for mtime, (name, content) in enumerate(versions.items(), start=1):
        path = tmp_path / name / "data-xa-csv.zip"
        path.parent.mkdir()
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))

    downloads = read_downloads(spark, str(tmp_path), piece_bytes=2000)

    assert downloads.filter("archive_id = 1").first().pieces > 1
    actual_df = (
        Archives(countries, downloads).records().select("archive_id", "tender_id")
    )
    assert_same_rows(
        actual_df, [(2, "july 0"), *((1, f"june {n}") for n in range(1, 6))]
    )


def test_oversized_member_is_streamed_and_parsed_by_multiple_tasks(
    spark, countries, monkeypatch
):
    monkeypatch.setattr(archives, "PIECE_BYTES", 1000)
    data_lines = [f"{number};{'é' * 100}" for number in range(2, 40_000)]
    downloads = [
        make_download(
            1, "xa", make_zip([("a.csv", "\r\n".join(["header", *data_lines]))])
        )
    ]

    lines = Archives(countries, make_df(spark, downloads, DOWNLOADS_SCHEMA)).lines()

    assert_same_rows(
        lines.select("line_no", "line_text"),
        enumerate(["header", *data_lines], start=1),
    )
    assert lines.selectExpr("spark_partition_id()").distinct().count() > 1


def test_manifest_from_country_csv_reports_unavailable_countries(
    spark, tmp_path, caplog
):
    (tmp_path / "countries.csv").write_text(
        'Name,ISO2\n"Alfa, Republic of",XA\nNamibia,NA\n'
    )
    downloads = make_df(
        spark,
        [make_download(1, "xa", None), make_download(2, "na", None, http_status=404)],
        DOWNLOADS_SCHEMA,
    )

    manifest = build_manifest(
        read_country_list(spark, str(tmp_path / "countries.csv")), downloads
    )

    expected = [
        ("XA", "xa", "data-xa-csv.zip", 1, True),
        ("NA", "na", "data-na-csv.zip", 0, False),
    ]
    assert_same_rows(manifest, expected)
    assert log_unavailable_countries(manifest) == ["NA"] and "NA" in caplog.text
