"""Pipeline that converts raw documents to training tokens. Each stage's output is materialized as Parquet.

A stage takes a session, the previous stage's output, and the corpus directory. Every stage processes
texts of any length without truncation and returns no rows for empty input. Extra columns pass through regardless
of name, except that the last stage overwrites any that collide with its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.llm import bpe, recipe
from bidledger.llm.line_dedup import remove_boilerplate
from bidledger.llm.mixing import mix_sources, apply_mix
from bidledger.llm.rows import or_empty
from bidledger.llm.simhash import drop_near_duplicates
from bidledger.llm.toxicity import drop_toxic
from bidledger.storage.workspace import intermediates


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are non-toxic; duplicates get the same result."""
    return drop_toxic(docs, recipe.fit_toxicity_model(docs, sf_dir), recipe.TOXIC_SCORE)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and recompute ``n_chars``. All rows are kept; null texts stay null."""
    cleaned = remove_boilerplate(docs, recipe.BOILERPLATE_SITES, counts=False)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id. Texts without words form one cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_BIT_DISTANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match source weights, including the null source. Drop texts without words."""
    return apply_mix(
        docs, mix_sources(docs, recipe.SOURCE_WEIGHTS, max_repeats=recipe.MAX_REPEATS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and a ``round_trip`` flag. Null text is treated as empty."""
    encoded = bpe.encode(docs, bpe.load_vocabulary(recipe.RANK_FILE), round_trip=True)
    matches_original = F.col("decoded") == or_empty(F.col("text")).cast("binary")
    return encoded.withColumn("round_trip", matches_original).drop("text", "decoded")


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output remains in the shared folder."""
    docs = recipe.table(spark, sf_dir, "documents")
    with intermediates(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with intermediates(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir))
