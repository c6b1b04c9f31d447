"""Synthetic test tables with deliberately corrupted values, CSV lines and archives.

Values are sampled from small pools so that ties, conflicts, nulls and duplicates are common. The data is
skewed: one tender accounts for a third of the rows.
"""

import random
import warnings
import zipfile
from datetime import datetime, timedelta

from bidledger.schema import AMOUNT, HEADER_LINE, INT, RAW_COLUMNS, TEXT, TIMESTAMP
from tests import support
from tests.support import make_download, year, make_zip

NAMES = [
    *(
        "Alfa Works",
        "alfa works.",
        "Alfa Worcs",
        "Alfa Work",
        "Alfaa Works",
        "lfa Works 1",
        "Alfa Works 1",
    ),
    *(
        "Бета Строй",
        "БЕТА-СТРОЙ",
        "Бета Строи",
        "Café Supplies",
        "Cafe\u0301 Supplies",
        "𝒜lfa Works",
    ),
    *("", " ", "-", "n/a", "f3", 'Q "quoted"; Ltd', "Ａ wide"),
    *(f"Firm {letter * 3} {letter}" for letter in "abcdefghijklmnopqrstuvwxyz"),
]
VALUE_POOLS = {
    TEXT: ["", " ", "\t", "a", "A", "semi;colon"],
    INT: [-1, 0, 1, 1, 2, 3, 999],
    AMOUNT: [
        0.0,
        -0.0,
        0.004,
        0.005,
        1.005,
        -2.675,
        10.0,
        10.0,
        11.5,
        14.0,
        20.25,
        1e7,
        1e16,
        float("nan"),
    ],
    TIMESTAMP: [
        datetime(201, 5, 6),
        datetime(2099, 12, 31),
        *(
            datetime(2015, 3, 1, hour) + timedelta(days)
            for days in (0, 30, 61, 91, 400)
            for hour in (0, 23)
        ),
    ],
    "tender_country": ["XA", "XA", "XB", "xa", "", "a/b=c %"],
    "tender_year": [
        year(2015),
        year(2016),
        datetime(2016, 12, 31, 23),
        year(2018),
        year(2019),
        year(2021),
    ],
    "tender_title": [
        "Roads and bridges",
        "Vaccines",
        'The "big" one;\n\nsecond line',
        "",
        "...",
    ],
    "tender_maincpv": ["11000000", "11", "23000000", "05", "1", "unknown", "١١000000"],
    "tender_iseufunded": ["yes", "no", "YES", "1", "yes "],
    "tender_proceduretype": [f"TYPE_{number}" for number in range(14)],
    "tender_finalprice_currency": ["EUR", "XAC"],
    "buyer_id": ["b1", "b2", "b3", "f1", "buyer:x", ""],
    "buyer_mainactivities": [
        "HEALTH",
        "HEALTH,WATER",
        "WATER, HEALTH,",
        "health",
        " , ",
        "",
        "\tWATER",
    ],
    "buyer_row_nr": ["1", "2"],
    "lot_row_nr": ["1", "2", "10"],
    "lot_selectionmethod": ["LOWEST_PRICE", "LOWEST_PRICE", "BEST_VALUE"],
    "bid_row_nr": ["1", "2", "3", "4"],
    "bidder_row_nr": ["1", "2"],
    "bid_iswinning": ["yes", "yes", "no", "YES"],
    "bidder_country": ["XA", "XB"],
    "buyer_country": ["XA", "XB", "xa"],
    "bidder_name": NAMES,
}
LISTED_CODES = ["XA", "xa", "XB", "XC", "NA", " Q,"]
SCORES = [
    "0",
    "100",
    "100.0",
    "100.01",
    "033.5",
    "9",
    "87.5",
    "1e1",
    " 50",
    "50\n",
    "5.",
    "-1",
    "n/a",
    "٥",
]
BAD_FIELDS = [
    "3.0",
    "1,5",
    " 7",
    "1d",
    "Infinity",
    "2147483648",
    "12345",
    "2015-02-30",
    "31.12.2015",
    "+4",
]


def write(output_dir, empty=False):
    """Write the five tables to ``output_dir`` and return its path."""
    rng = random.Random(7)
    tables = {
        "tender_rows": (_generate_tender_rows(rng), support.ROWS_SCHEMA),
        "tender_updates": (_generate_tender_updates(rng), support.UPDATES_SCHEMA),
        "csv_lines": (_generate_csv_lines(rng), support.LINES_SCHEMA),
        "country_archives": (_downloads(rng), support.DOWNLOADS_SCHEMA),
        "country_list": (
            [{"iso2": code} for code in LISTED_CODES],
            support.COUNTRIES_SCHEMA,
        ),
    }
    noop_update_timestamps = {"exported_at": year(2022), "landed_at": year(2022)}
    tables["tender_updates"][0].extend(
        row | noop_update_timestamps
        for row in tables["tender_rows"][0]
        if row["tender_id"] in ("t1", "t2")
    )
    for name, (records, schema) in tables.items():
        rng.shuffle(records)
        support.write_parquet(
            output_dir / f"{name}.parquet", [] if empty else records, schema
        )
    return str(output_dir)


def _random_value(rng, column):
    pool = (
        SCORES
        if "_indicator_" in column.name
        else VALUE_POOLS.get(column.name, VALUE_POOLS[column.type])
    )
    return None if rng.random() < 0.1 else rng.choice(pool)


def _generate_tender(rng, tender_id, num_rows):
    """Generate rows for one tender, with occasional duplicates and conflicting tender-level values."""
    base_row = {column.name: _random_value(rng, column) for column in RAW_COLUMNS}
    rows = []
    for _ in range(num_rows):
        varying_columns = (
            c
            for c in RAW_COLUMNS
            if not c.name.startswith("tender_") or rng.random() < 0.03
        )
        row = (
            base_row
            | {column.name: _random_value(rng, column) for column in varying_columns}
            | {"tender_id": tender_id}
        )
        bidder_index = NAMES.index(row["bidder_name"] or "") + (rng.random() < 0.02)
        row["bidder_id"] = None if rng.random() < 0.1 else f"f{bidder_index}"
        rows += [row] * rng.choice([1, 1, 1, 1, 1, 2])
    return rows


def _generate_tender_rows(rng):
    row_counts = {"hot": 400, None: 30, "": 3} | {
        f"t{number}": rng.randint(1, 9) for number in range(160)
    }
    return [
        row
        for tender_id, num_rows in row_counts.items()
        for row in _generate_tender(rng, tender_id, num_rows)
    ]


def _generate_tender_updates(rng):
    updates = []
    for tender_id in [
        "hot",
        None,
        None,
        *(f"t{rng.randrange(120, 190)}" for _ in range(110)),
    ]:
        rows = _generate_tender(rng, tender_id, rng.randint(1, 3))
        exported_at = datetime(2021, rng.choice([7, 8, 11]), rng.choice([1, 15]))
        for _ in range(rng.choice([1, 1, 2, 3])):
            landed_at = exported_at + timedelta(
                days=rng.choice([-1, 0, 31, 32, 150]), hours=5
            )
            updates += [
                row | {"exported_at": exported_at, "landed_at": landed_at}
                for row in rows
            ]
            exported_at += timedelta(microseconds=rng.choice([0, 0, 1]))
    return updates


def _format_csv_field(rng, value):
    if rng.random() < 0.005:
        return rng.choice(BAD_FIELDS)
    if isinstance(value, datetime):
        return value.isoformat().removesuffix("T00:00:00").removesuffix("-01-01")
    text = "" if value is None else str(value).replace("nan", "NaN")
    return '"{}"'.format(text.replace('"', '""')) if set(text) & set(';"\n') else text


def _generate_csv_body(rng, num_tenders=4):
    rows = [
        row
        for _ in range(num_tenders)
        for row in _generate_tender(rng, f"c{rng.randrange(99)}", 3)
    ]
    records = [
        ";".join(_format_csv_field(rng, row[column.name]) for column in RAW_COLUMNS)
        for row in rows
    ]
    records += [
        "",
        "   ",
        "7;short;XA",
        f"{records[0]};surplus",
        HEADER_LINE,
        ";" * 137,
        "# 1;no comment",
    ]
    rng.shuffle(records)
    return "\n".join(records).split("\n")


def _generate_csv_lines(rng):
    column_names = HEADER_LINE.split(";")
    headers = {
        "country_data/xa/plain.csv": HEADER_LINE,
        "country_data/xa/marked.csv": "\ufeff" + HEADER_LINE.upper(),
        "country_data/xa/old/stale.csv": HEADER_LINE,
        "country_data/xb/column missing + 100%.csv": ";".join(column_names[1:]),
        "country_data/xb/_column-added.csv.gz": ";".join(
            ["extra", "extra", *column_names, "tender_id"]
        ),
        "country_data/x=c/reversed [1]:é.csv": ";".join(reversed(column_names)),
        "country_data/top.csv": ";".join(column_names[:-1]),
        "country_data/xd/blank-header.csv": "",
        "country_data/xd/no-header.csv": None,
        "elsewhere/xa/ignored.csv": HEADER_LINE,
    }
    files = {
        path: [header, *_generate_csv_body(rng)] for path, header in headers.items()
    }
    files["country_data/xa/plain-copy.csv"] = [
        "other header",
        *files["country_data/xa/plain.csv"][1:],
    ]
    files["country_data/xd/header-only.csv"] = [HEADER_LINE]
    files["country_data/xd/unclosed.csv"] = [
        HEADER_LINE,
        '1;c1;XD;"never closed',
        "",
        "2;c2;XD",
    ]
    return [
        line for line in support.line_records(files) if line["line_text"] is not None
    ]


def _downloads(rng):
    def make_csv(newline="\n"):
        return newline.join([HEADER_LINE, *_generate_csv_body(rng, 2)])

    traversal_members = [
        ("../escape.csv", make_csv()),
        ("/rooted.csv", make_csv()),
        ("old/", ""),
        ("old/a.csv", make_csv()),
    ]
    uncompressed_zip = make_zip(
        [("a.csv", make_csv()), ("c.csv", "checked content")], zipfile.ZIP_STORED
    )
    with warnings.catch_warnings():
        warnings.simplefilter("ignore")
        duplicate_member_zip = make_zip(
            [
                ("b.csv", make_csv()),
                ("b.csv", make_csv("\r\n") + "\r\n"),
                ("empty.csv", ""),
            ]
        )
    return [
        make_download(
            1, "xa", make_zip([("a.csv", make_csv()), ("b.csv", make_csv())])
        ),
        make_download(2, "xa", duplicate_member_zip),
        make_download(
            3, "xa", uncompressed_zip.replace(b"checked content", b"damaged content")
        ),
        make_download(4, "xa", make_zip([("a.csv", make_csv())])[:-30]),
        make_download(5, "xa", make_zip([("a.csv", make_csv())]), http_status=400),
        make_download(
            6,
            "xb",
            make_zip(
                [
                    ("a.csv", "\n" + make_csv()),
                    ("é ..x.csv", make_csv()),
                    *traversal_members,
                ]
            ),
            302,
        ),
        make_download(7, "xb", make_zip([])),
        make_download(8, "xc", None),
        make_download(9, "xc", b"<html>Try again later</html>"),
        make_download(10, "zz", make_zip([("a.csv", make_csv())])),
        make_download(11, "XA", make_zip([("a.csv", make_csv())])),
        make_download(12, "zz", None, http_status=404),
    ]
