"""Helpers for building small test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key",
    "doc",
    "row",
    "rows",
    "copies",
    "size",
    "count",
    "hash",
    "line",
    "rest",
    "reading",
    "a.b",
)


def table(spark, rows, schema):
    """Create a DataFrame with at most two partitions, padding short rows with nulls."""
    schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(2)


def with_clashing_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def documents(spark, rows):
    """Create a (doc_id, text, source) DataFrame with extra columns to test for name collisions."""
    return with_clashing_columns(
        table(spark, rows, "doc_id long, text string, source string")
    )


def generate_text(seed, num_words):
    """Generate deterministic text from synthetic words of one to three syllables."""
    rng = random.Random(seed)
    syllables = "an ble de en er ga in ko la mi ne on pa ra se ta the um ver wi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
