"""Helpers for building test inputs, comparing results and inspecting query plans."""

import io
import math
import zipfile
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from bidledger.schema import (
    AMOUNT,
    HEADER_LINE,
    INT,
    RAW_COLUMNS,
    RAW_NAMES,
    DELIVERY_TIMESTAMPS,
    TEXT,
    TIMESTAMP,
)

TABLES = (
    "tender_rows",
    "tender_updates",
    "csv_lines",
    "country_archives",
    "country_list",
)

_ARROW_TYPES = {
    TEXT: pa.string(),
    INT: pa.int32(),
    AMOUNT: pa.float64(),
    TIMESTAMP: pa.timestamp("us"),
}
ROWS_SCHEMA = pa.schema(
    {column.name: _ARROW_TYPES[column.type] for column in RAW_COLUMNS}
)
UPDATES_SCHEMA = pa.schema(
    [
        *(pa.field(name, pa.timestamp("us")) for name in DELIVERY_TIMESTAMPS),
        *ROWS_SCHEMA,
    ]
)
LINES_SCHEMA = pa.schema(
    {"file_path": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
)
DOWNLOADS_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "archive_name": pa.string(),
        "http_status": pa.int32(),
        "zip_bytes": pa.binary(),
    }
)
COUNTRIES_SCHEMA = pa.schema({"iso2": pa.string(), "country_name": pa.string()})

_SPARK_TYPES = {arrow_type: name for name, arrow_type in _ARROW_TYPES.items()} | {
    pa.int64(): "bigint",
    pa.binary(): "binary",
}


def year(number):
    return datetime(number, 1, 1)


def make_df(spark, records, schema=ROWS_SCHEMA):
    """Create a DataFrame from dictionaries, filling missing columns with nulls."""
    ddl_schema = ", ".join(
        f"{field.name} {_SPARK_TYPES[field.type]}" for field in schema
    )
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl_schema)


def write_parquet(path, records, schema=ROWS_SCHEMA):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def csv_line(**fields):
    """Build a 138-field CSV line, writing the given fields verbatim and leaving the rest empty."""
    return ";".join(fields.get(name, "") for name in RAW_NAMES)


def csv_text(*lines):
    return "".join(f"{line}\n" for line in (HEADER_LINE, *lines))


def write_csv(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(csv_text(*lines), encoding="utf-8")


def line_records(lines_by_path):
    """Build ``LINES_SCHEMA`` records from a mapping of file paths to lists of lines."""
    return [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in lines_by_path.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Return the bytes of a ZIP archive containing the given (name, content) entries."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_download(archive_id, country, zip_bytes, http_status=200):
    return dict(
        zip(
            DOWNLOADS_SCHEMA.names,
            (archive_id, f"data-{country}-csv.zip", http_status, zip_bytes),
        )
    )


def run_duckdb_query(data_dir, query, tables=TABLES):
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_rows(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or lists of tuples are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if hasattr(rows, "collect") else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    non_float_values = [None if isinstance(value, float) else value for value in row]
    float_keys = [
        (math.isnan(v), 0 if math.isnan(v) else v) for v in row if isinstance(v, float)
    ]
    return repr(non_float_values), [value is None for value in row], float_keys


def _values_match(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(found) is type(wanted) and found == wanted


def initial_plan(df):
    """Return the physical plan before execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def final_plan(df):
    """Execute ``df`` and return the final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_sizes(df):
    """Execute ``df`` and return the (column count, row count) of each shuffle."""
    exchanges = (node for node in _executed_nodes(df) if node.nodeName() == "Exchange")
    return [
        (node.output().size(), node.metrics().apply("shuffleRecordsWritten").value())
        for node in exchanges
    ]


def count_lines_read(df):
    """Execute ``df`` and return the number of lines read by its text file scans."""
    scans = (
        node for node in _executed_nodes(df) if node.nodeName().startswith("Scan text")
    )
    return sum(node.metrics().apply("numOutputRows").value() for node in scans)


def _executed_nodes(df):
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        name, children = node.nodeName(), node.children()
        nodes.extend(children.apply(index) for index in range(children.size()))
        if name == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            nodes.append(node.plan())
    return nodes
