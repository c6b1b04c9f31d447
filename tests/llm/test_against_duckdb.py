import pytest

from bidledger.llm import duckdb_sql, queries
from tests.support import assert_same_rows, run_duckdb_query


@pytest.mark.parametrize(
    "name", ["exact_copies", "without_boilerplate", "nearest_vectors"]
)
def test_query_matches_duckdb(spark, test_data, name):
    sf_dir = str(test_data / "sf0.001")
    columns, expected = run_duckdb_query(
        sf_dir, getattr(duckdb_sql, name.upper()), ["documents", "embeddings"]
    )
    result = getattr(queries, name)(spark, sf_dir)
    assert expected and result.columns == columns
    assert_same_rows(result, expected)
