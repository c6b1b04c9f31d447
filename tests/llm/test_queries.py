"""Run every corpus query against empty and all-null Parquet tables."""

import inspect

import pyarrow.parquet as pq
import pytest

from bidledger.llm import queries
from tests.llm.corpus import table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}
QUERIES = [
    func
    for _, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
]


@pytest.fixture(scope="module", params=[0, 2], ids=["empty", "all null"])
def corpus(spark, tmp_path_factory, request):
    sf_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        pq.write_table(
            table(spark, [()] * request.param, schema).toArrow(),
            sf_dir / f"{name}.parquet",
        )
    return str(sf_dir), request.param


@pytest.mark.parametrize("query", QUERIES)
def test_query_row_count_on_empty_and_all_null_input(spark, corpus, query):
    sf_dir, num_rows = corpus
    expected = {
        queries.nearest_vectors: 0,
        queries.formatted_chats: min(num_rows, 1),
    }.get(query, num_rows)
    assert len(query(spark, sf_dir).collect()) == expected
