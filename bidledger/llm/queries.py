"""Queries that run each corpus operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidledger.llm import bpe, recipe, top_k
from bidledger.llm.chat import render_chats
from bidledger.llm.exact_dedup import mark_exact_duplicates
from bidledger.llm.line_dedup import remove_boilerplate
from bidledger.llm.mixing import mix_sources
from bidledger.llm.recipe import table
from bidledger.llm.rows import spread
from bidledger.llm.secret_scan import find_secrets
from bidledger.llm.simhash import mark_near_duplicates
from bidledger.llm.toxicity import score_toxicity
from bidledger.llm.url_filter import classify_urls


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, using word frequencies from the pages' text."""
    pages_df = table(spark, data_dir, "pages")
    texts_df = spread(pages_df.select("html")).select(
        F.regexp_replace("html", "<[^<>]*+>", " ").alias("text")
    )
    return classify_urls(pages_df, texts_df, recipe.URL_RULES).withColumn(
        "words", F.array_join("words", " ")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, returning each document's canonical id and the digest of its normalized text."""
    marked_df = mark_exact_duplicates(table(spark, data_dir, "documents"))
    return marked_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources, returning each document's text with total and removed line counts."""
    cleaned_df = remove_boilerplate(
        table(spark, data_dir, "documents"), recipe.BOILERPLATE_SITES
    )
    return cleaned_df.select("doc_id", "text", "n_lines", "n_removed")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as kind:start:end, with counts and a digest of the pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    pattern_kinds = ("assign", "access", "hex")
    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for a corpus-sized mix."""
    docs_df = table(spark, data_dir, "documents")
    mix = mix_sources(docs_df, recipe.SOURCE_WEIGHTS, max_repeats=recipe.MAX_REPEATS)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs_df = table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.encode(
        docs_df, bpe.load_vocabulary(recipe.RANK_FILE), round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    marked_df = mark_near_duplicates(
        table(spark, data_dir, "documents"),
        recipe.SHINGLE_WORDS,
        recipe.MAX_BIT_DISTANCE,
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return marked_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, its prediction and whether its label was held out from training."""
    docs_df = table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(docs_df, recipe.fit_toxicity_model(docs_df, data_dir))
    predicted = (F.col("score") >= recipe.TOXIC_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding by fixed-point inner product, excluding itself."""
    vector = top_k.quantize(F.col("embedding"), recipe.VECTOR_SCALE)
    vectors_df = table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    queries_df = vectors_df.filter(F.col("vec_id") % recipe.QUERY_EVERY == 0)
    return top_k.top_k_search(queries_df, vectors_df, recipe.NEIGHBOURS)


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text, with its role repair metrics."""
    chats_df = render_chats(table(spark, data_dir, "conversations"))
    return chats_df.withColumn("roles", F.array_join("roles", ","))
