"""Production settings for the corpus operators and helpers for reading corpus tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.llm.mixing import cycling_weights
from bidledger.llm.toxicity import ToxicityModel, fit_toxicity
from bidledger.llm.url_filter import Rule
from bidledger.sources.tables import table_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)
BOILERPLATE_SITES = 5
SOURCE_WEIGHTS = cycling_weights(5, 2, 1)
MAX_REPEATS = 3
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
TOXIC_SCORE = 0.7
VECTOR_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return whether ``doc_id`` hashes into the toxicity model's one-third test split."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on ``docs_df`` and the labels in ``data_dir``, excluding held-out labels."""
    return fit_toxicity(
        docs_df, table(docs_df.sparkSession, data_dir, "labels").filter(~is_held_out())
    )
