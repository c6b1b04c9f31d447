"""Tests for CSV parsing. The malformed lines and unusual file names are synthetic."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from bidledger.functions.csv_text import split_fields
from bidledger.quality.files import load_with_quarantine
from bidledger.schema import HEADER_LINE, RAW_NAMES
from bidledger.sinks.raw_zone import write_line_files
from bidledger.sources import queries
from bidledger.sources.archives import Archives
from bidledger.sources.line_tables import parse_by_header, parse_by_position
from bidledger.sources.multiline import assemble_records, read_multiline
from bidledger.sources.raw_zone import read_csv_files, read_lines, read_raw_zone
from bidledger.sources.tables import csv_lines
from bidledger.streaming.feeds import read_csv_stream, start
from tests import brute_force
from tests.support import (
    COUNTRIES_SCHEMA,
    DOWNLOADS_SCHEMA,
    LINES_SCHEMA,
    assert_same_rows,
    csv_line,
    make_download,
    final_plan,
    make_df,
    line_records,
    count_lines_read,
    read_table,
    write_csv,
    make_zip,
)

# Maps each line to its expected (id, country, title), or None if it produces no record.
MALFORMED_LINES = {
    "\t \x01": None,
    "1;t1;XA;a\rb": ("t1", "XA", "a\rb"),
    '1;"t2" \t;XA': ("t2", "XA", None),
    '1;"t;3" x;XA': ('"t;3" x', "XA", None),
    '1;"t4;XA': ("t4;XA", None, None),
    "1;t5;XA\r": ("t5", "XA", None),
    "1;t6;XA" + ";" * 25_000: ("t6", "XA", None),
}


def create_lines_df(spark, files):
    return make_df(spark, line_records(files), LINES_SCHEMA)


def generate_random_lines(seed, num_lines):
    rng = random.Random(seed)
    return [
        "".join(rng.choices('"";; a\\𝒜', k=rng.randint(0, 7))) for _ in range(num_lines)
    ]


@pytest.mark.parametrize(
    "column, parsed",
    [
        (
            "tender_row_nr",
            {"3": 3, "+3": 3, "-007": -7, "3.0": None, " 3": None, "2147483648": None},
        ),
        (
            "bid_price",
            {
                "1e3": 1000.0,
                "-.5": -0.5,
                "1,5": None,
                "1d": None,
                "0x1p3": None,
                "Inf": None,
            },
        ),
        (
            "tender_year",
            {
                "2015": datetime(2015, 1, 1),
                "0201-05-06": datetime(201, 5, 6),
                "2015-03-04T10:00:01": datetime(2015, 3, 4, 10, 0, 1),
                **dict.fromkeys(
                    ["2015-02-30", "2015-03", "20150", "0000", "31.12.2015", "pending"]
                ),
            },
        ),
        (
            "buyer_name",
            {
                " a ": " a ",
                '"a;b"': "a;b",
                '"say ""a"";"': 'say "a";',
                'a"b': 'a"b',
                '""': None,
            },
        ),
    ],
)
def test_parses_fields_strictly_without_dropping_records(
    spark, tmp_path, column, parsed
):
    write_csv(
        tmp_path / "a.csv",
        *(csv_line(**{column: text}, bidder_name="kept") for text in parsed),
    )
    actual = read_csv_files(spark, str(tmp_path)).select(column, "bidder_name")
    assert_same_rows(actual, [(value, "kept") for value in parsed.values()])


def test_header_mismatch_raises_only_when_check_header_is_enabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER_LINE.replace('tender_id', 'id')}\n1;t1\n")
    assert read_csv_files(spark, str(tmp_path)).first().tender_id == "t1"
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_files(spark, str(tmp_path), check_header=True).collect()


def test_file_and_line_table_readers_match_python_reference(spark, data_dir, tmp_path):
    expected = [
        (path, *(brute_force.parse_record(brute_force.split(line)).values()))[
            : len(RAW_NAMES) + 1
        ]
        for path, lines in brute_force.export_files(
            read_table(data_dir, "csv_lines")
        ).items()
        for line in lines
        if not brute_force.is_blank(line)
    ]
    lines = csv_lines(spark, data_dir)
    raw_zone = str(tmp_path / "raw zone 100%")
    write_line_files(lines, raw_zone, part_lines=16)

    assert_same_rows(read_raw_zone(spark, raw_zone), expected)
    assert_same_rows(parse_by_position(lines).drop("line_no"), expected)


@pytest.mark.parametrize("reader", ["files", "stream", "multiline", "archives"])
def test_readers_parse_malformed_lines_consistently(spark, tmp_path, reader):
    lines = [
        line
        for line in MALFORMED_LINES
        if reader != "multiline" or line.count('"') != 1
    ]
    files = {
        "a.csv": "\n".join([HEADER_LINE, *lines]),
        "blank header.csv": "\n1;t7;XB\n",
    }
    raw_zone = str(tmp_path / "raw")
    table_path = str(tmp_path / "table")
    (tmp_path / "raw/country_data/xa").mkdir(parents=True)
    for name, text in files.items():
        (tmp_path / "raw/country_data/xa" / name).write_bytes(text.encode())

    if reader == "stream":
        writer = read_csv_stream(spark, raw_zone).writeStream.option("path", table_path)
        start(writer, str(tmp_path / "checkpoint"), None).awaitTermination()
        records = spark.read.parquet(table_path)
    elif reader == "archives":
        downloads = make_df(
            spark, [make_download(1, "xa", make_zip(files.items()))], DOWNLOADS_SCHEMA
        )
        records = Archives(
            make_df(spark, [{"iso2": "XA"}], COUNTRIES_SCHEMA), downloads
        ).records()
    else:
        records = (read_raw_zone if reader == "files" else read_multiline)(
            spark, raw_zone
        )

    expected = [*filter(None, map(MALFORMED_LINES.get, lines)), ("t7", "XB", None)]
    assert_same_rows(
        records.select("tender_id", "tender_country", "tender_title"), expected
    )


def test_multi_split_read_skips_only_first_line_and_avoids_shuffle(
    spark, tmp_path, configure
):
    write_csv(
        tmp_path / "country_data/xa/a.csv",
        *(f"{number};t" for number in range(3000)),
        HEADER_LINE,
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "6000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        }
    )

    records = read_raw_zone(spark, str(tmp_path)).select("tender_row_nr")

    assert_same_rows(records, [(number,) for number in (*range(3000), None)])
    assert "Exchange" not in final_plan(records)


def test_hidden_files_are_read_in_batch_and_rejected_in_streaming(spark, tmp_path):
    paths = [
        f"country_data/{name}"
        for name in ("_top.csv", "xa/a.csv", "xa/_a.csv", "xa/.ä b.csv", "xa/_a=b")
    ]
    for path in [*paths, "country_data/xa/old/_stale.csv"]:
        write_csv(tmp_path / path, "1;t1")

    for reader in (read_raw_zone, read_multiline):
        assert_same_rows(
            reader(spark, str(tmp_path)).select("file_path"),
            [(path,) for path in paths],
        )
    assert read_lines(spark, str(tmp_path)).count() == 12
    with pytest.raises(ValueError, match="xa/_a.csv"):
        read_csv_stream(spark, str(tmp_path))


def test_each_part_file_repeats_source_header(spark, tmp_path):
    write_line_files(
        create_lines_df(spark, {"country_data/xa/a.csv": ["drifted;header", *"12345"]}),
        str(tmp_path),
        2,
    )
    parts = [
        path.read_text().split()
        for path in sorted((tmp_path / "country_data/xa").iterdir())
    ]
    assert parts == [["drifted;header", *lines] for lines in ("1", "23", "45")]


def test_split_fields_matches_python_reference_on_random_quoting(spark):
    lines = [line for line in set(generate_random_lines(1, 5000)) if line]
    actual = create_lines_df(spark, {"a": lines}).select(
        "line_text", split_fields(F.col("line_text"))
    )
    assert dict(actual.collect()) == {line: brute_force.split(line) for line in lines}


def test_long_quoted_field_is_not_truncated(spark):
    title = 'a "quoted" word; ' * 50_000
    line = csv_line(
        tender_title='"{}"'.format(title.replace('"', '""')), bidder_name="last"
    )
    record = parse_by_position(
        create_lines_df(spark, {"country_data/a.csv": [HEADER_LINE, line]})
    ).first()
    assert (record.tender_title, record.bidder_name) == (title, "last")


def test_lines_round_trip_across_part_files_and_input_splits(
    spark, tmp_path, configure
):
    body = [f"line {number} é" if number % 7 else "" for number in range(900)]
    files = {
        "country_data/xa/long.csv": ["header", *body],
        "country_data/xa/old/.odd name": ["h", "x"],
    }

    assert (
        write_line_files(create_lines_df(spark, files), str(tmp_path), part_lines=400)
        == 4
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    assert_same_rows(read_lines(spark, str(tmp_path)), create_lines_df(spark, files))


def test_write_line_files_prevents_path_traversal_and_requires_empty_raw_zone(
    spark, tmp_path
):
    lines = create_lines_df(
        spark,
        {"country_data/../../escape.csv": ["a"], "country_data/xa/a.csv": ["a", "b"]},
    )
    write_line_files(lines, str(tmp_path / "raw"))

    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == ["a.csv"]
    assert (tmp_path / "raw/country_data/xa/a.csv").read_text() == "a\nb\n"
    with pytest.raises(FileExistsError):
        write_line_files(lines, str(tmp_path / "raw"))


@pytest.mark.parametrize(
    "part_lines, split_bytes", [(2, 10**6), (5, 10**6), (1000, 10**6), (25, 90)]
)
def test_record_assembly_is_independent_of_split_boundaries(
    spark, tmp_path, configure, part_lines, split_bytes
):
    files = {
        f"country_data/xa/{seed}.csv": generate_random_lines(seed, 60)
        for seed in range(12)
    }
    lines = create_lines_df(
        spark, {path: ['"header', *body] for path, body in files.items()}
    )
    write_line_files(lines, str(tmp_path), part_lines)
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})

    records = assemble_records(spark, str(tmp_path)).select(
        "file_path", split_fields(F.col("record_text"))
    )

    expected = [
        (path, fields)
        for path in files
        for fields in brute_force.multiline_records(files[path])
    ]
    assert_same_rows(records, expected)


def test_only_multiline_records_are_shuffled_and_text_is_not_materialized(
    spark, tmp_path, shared_dir
):
    write_csv(tmp_path / "raw/country_data/xa/a.csv", "1;alone", '2;"two', 'lines"')

    plan = final_plan(assemble_records(spark, str(tmp_path / "raw")))

    assert plan.count("Exchange hashpartitioning") == 1
    (table_path,) = shared_dir.iterdir()
    assert spark.read.parquet(str(table_path)).columns == ["split", "open", "record"]


def test_rereads_only_files_with_records_spanning_splits(spark, tmp_path, configure):
    base_lines = ['1;"two', "", 'lines"', "", "2;alone"] * 4
    files = {f"country_data/xa/{number}.csv": base_lines for number in range(40)}
    long_file_lines = files["country_data/x b/ä+100%.csv"] = [
        *base_lines,
        '3;"long',
        *["more text"] * 60,
        'end"',
        *base_lines,
        '4;"open',
    ]
    raw_zone = str(tmp_path / "raw zone")
    write_line_files(
        create_lines_df(
            spark, {path: ["header", *body] for path, body in files.items()}
        ),
        raw_zone,
    )
    # The long file gets smaller input splits when read alone than when read with the other files.
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure(
        {
            "spark.sql.files.minPartitionNum": "4",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )

    records = assemble_records(spark, raw_zone).select(
        "file_path", split_fields(F.col("record_text"))
    )

    assert count_lines_read(records) == sum(
        1 + len(body) for body in (*files.values(), long_file_lines)
    )
    expected = [
        (path, fields)
        for path in files
        for fields in brute_force.multiline_records(files[path])
    ]
    assert_same_rows(records, expected)


@pytest.mark.parametrize("part_lines, split_bytes", [(4, 10**6), (25, 400)])
def test_assembles_records_from_mixed_valid_and_malformed_files(
    spark, tmp_path, configure, part_lines, split_bytes
):
    files = {
        f"country_data/xa/{seed}.csv": generate_random_lines(seed, 5 * seed)
        for seed in range(10)
    }
    files |= {
        "country_data/xb/long.csv": ['1;"a', *["b" * 30] * 60, 'c"', "2"],
        "country_data/xb/a.csv": ["1;a"] * 400,
    }
    lines = create_lines_df(
        spark, {path: ['"header', *body] for path, body in files.items()}
    )
    write_line_files(lines, str(tmp_path), part_lines)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": str(split_bytes),
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    records = assemble_records(spark, str(tmp_path)).select(
        "file_path", split_fields(F.col("record_text"))
    )

    expected = [
        (path, fields)
        for path in files
        for fields in brute_force.multiline_records(files[path])
    ]
    assert_same_rows(records, expected)


def test_multiline_record_preserves_non_utf8_bytes(spark, tmp_path):
    (tmp_path / "country_data/xa").mkdir(parents=True)
    # Synthetic Latin-1 file with mixed line endings.
    (tmp_path / "country_data/xa/a.csv").write_bytes(
        b'header\n1;"caf\xe9\n\r\nb\xe4r"\n2;alone\r\n'
    )

    records = assemble_records(spark, str(tmp_path)).select(F.hex("record_text"))

    assert {bytes.fromhex(text) for (text,) in records.collect()} == {
        b'1;"caf\xe9\n\nb\xe4r"',
        b"2;alone",
    }


def test_multiline_read_matches_python_reference(spark, data_dir):
    columns = ("tender_id", "tender_title", "year", "bidder_name", "final_price")
    expected = [
        (path, *map(brute_force.parse_record(fields).get, columns))
        for path, lines in brute_force.export_files(
            read_table(data_dir, "csv_lines")
        ).items()
        for fields in brute_force.multiline_records(lines)
    ]
    assert any("\n" in (record[2] or "") for record in expected)
    assert_same_rows(queries.csv_multiline_read(spark, data_dir), expected)


def test_parse_by_header_is_independent_of_column_order(spark):
    lines = [
        HEADER_LINE,
        csv_line(
            tender_id="t1", tender_year="2015", bid_price="2.5", bidder_postcode="9"
        ),
    ]
    reordered = [";".join(["surplus", *reversed(line.split(";"))]) for line in lines]
    records = parse_by_header(
        create_lines_df(spark, {"country_data/a": lines, "country_data/b": reordered})
    )

    first, second = records.drop("file_path").collect()
    assert first == second and (first.tender_id, first.bid_price) == ("t1", 2.5)


def test_records_are_loaded_or_quarantined_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    valid = csv_line(tender_id="t1", bid_price="NaN")
    invalid = csv_line(lot_bidscount="3.0", bid_price="x")
    lines = [HEADER_LINE, valid, " ", "1;short", f"{valid};", invalid]

    result = load_with_quarantine(
        create_lines_df(spark, {"country_data/a.csv": lines}), str(tmp_path)
    )

    assert result.loaded.columns[2:] == list(RAW_NAMES)
    assert_same_rows(result.loaded.select("line_no", "tender_id"), [(2, "t1")])
    assert_same_rows(
        result.quarantined.drop("file_path"),
        [
            (4, "too_few_fields", 2, None, "1;short"),
            (5, "too_many_fields", 139, None, f"{valid};"),
            (6, "bad_value", 138, "lot_bidscount", invalid),
        ],
    )
    rerun = load_with_quarantine(
        create_lines_df(spark, {"country_data/b.csv": lines[:2]}), str(tmp_path)
    )
    assert (rerun.loaded.count(), rerun.quarantined.count()) == (1, 0)
