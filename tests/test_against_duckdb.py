"""Compare each query expressible in SQL with the DuckDB reference query of the same name in its package."""

import importlib
import importlib.util

import pytest

from bidledger.operators.joins import BROADCAST_BYTES_CONF
from bidledger.registry import discover_queries
from tests.support import assert_same_rows, run_duckdb_query

QUERIES = discover_queries()


def get_duckdb_sql(name):
    module_name = QUERIES[name].__module__.replace(".queries", ".duckdb_sql")
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def assert_matches_duckdb(spark, data_dir, name):
    columns, expected = run_duckdb_query(data_dir, get_duckdb_sql(name))
    result = QUERIES[name](spark, data_dir)
    assert expected
    assert result.columns == columns
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_duckdb_sql(name)])
def test_query_matches_duckdb(spark, data_dir, name):
    assert_matches_duckdb(spark, data_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "join_group_keys",
        "csv_read_by_header",
        "merge_monthly_updates",
        "refresh_changed_years",
        "tender_change_log",
        "incremental_values_by_country",
        "stream_merge_updates",
        "price_outliers",
        "dashboard_spend_cube",
    ],
)
def test_query_matches_duckdb_with_broadcast_joins_disabled(
    spark, odd_dir, configure, name
):
    configure({BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_duckdb(spark, odd_dir, name)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
