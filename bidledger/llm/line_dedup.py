"""Remove boilerplate lines, identified by the number of distinct sites they appear on. Uses no Python UDFs."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.llm.rows import or_empty, row_key
from bidledger.operators.joins import sized_join
from bidledger.storage.workspace import intermediates, materialize

LINE_PADDING = " \t\v\f\r"
# Estimates within this many standard errors, plus one site, of the threshold are recounted exactly.
ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs_df: DataFrame,
    min_sites: int = 5,
    sketch_bits: int = 12,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    counts: bool = True,
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, adding n_lines and n_removed if ``counts`` is set.

    Lines are split on LF, trimmed of ASCII whitespace and compared by a 64-bit hash. Boilerplate is removed from
    every document, so a text duplicated across enough sites becomes empty; repeats within a site do not count.
    Only hashes are aggregated, so the text itself is never exploded into rows and regrouped.

    All rows are retained, including duplicates and rows with no remaining lines. Blank lines are preserved.
    Null text stays null and has zero lines, null sites count as one site, and ids may be null or duplicated.
    Texts and lines have no length limit. Other columns pass through, except that the count columns overwrite
    columns of the same name. Empty input produces empty output.
    """
    key = row_key(doc_id, text).alias("key")
    with intermediates(docs_df.sparkSession) as keep:
        line_hashes = F.transform(_split_lines(F.col(text)), _line_hash)
        hashed_df = docs_df.select(
            key, F.col(site).alias("site"), line_hashes.alias("lines")
        )
        lines_df = hashed_df.select(
            "key", "site", F.posexplode_outer("lines").alias("place", "line")
        )
        lines_df = materialize(lines_df.filter(F.col("line").isNotNull()))
        boilerplate_df = find_boilerplate_lines(
            lines_df, min_sites, sketch_bits
        ).select("line")
        matched_df = sized_join(lines_df, boilerplate_df, ["line"], "left_semi")
        removals_df = keep(
            matched_df.groupBy("key").agg(F.collect_set("place").alias("unwanted"))
        )

    original_text = F.col("doc")[text]
    lines = F.col("lines")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "unwanted"
    )
    retained_lines = F.coalesce(
        F.transform(retained_positions, lambda pos: lines[pos]), lines
    )
    marked_df = sized_join(
        docs_df.select(F.struct("*").alias("doc"), key), removals_df, ["key"], "left"
    )
    marked_df = marked_df.withColumn("lines", _split_lines(original_text)).withColumn(
        "wanted", retained_lines
    )
    cleaned_doc = F.col("doc").withField(
        text, F.when(original_text.isNotNull(), F.array_join("wanted", "\n"))
    )
    if counts:
        cleaned_doc = cleaned_doc.withField(
            "n_lines", F.when(original_text != "", F.size("lines")).otherwise(0)
        )
        cleaned_doc = cleaned_doc.withField(
            "n_removed", F.size("lines") - F.size("wanted")
        )
    return marked_df.select(cleaned_doc.alias("doc")).select("doc.*")


def find_boilerplate_lines(
    lines_df: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return each ``line`` on at least ``min_sites`` sites, its ``sites`` count and whether that count is ``exact``.

    Expects (line, site) rows. Distinct sites are estimated with mergeable HyperLogLog sketches, so even a line on
    every page needs only one sketch per task. Lines with an estimate near the threshold are recounted exactly.
    """
    if min_sites < 2:
        raise ValueError("A line must be on at least two sites to be boilerplate")
    error_margin = 1 + min_sites * ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(
        2**sketch_bits
    )
    site_count = F.col("sites")
    sketches_df = lines_df.groupBy("line").agg(
        F.hll_sketch_agg(F.xxhash64("site"), sketch_bits).alias("sketch")
    )
    estimates_df = sketches_df.select(
        "line", F.hll_sketch_estimate("sketch").alias("sites")
    )
    estimates_df = materialize(
        estimates_df.filter(site_count >= min_sites - error_margin)
    )

    is_confident = site_count > min_sites + error_margin
    borderline_df = sized_join(
        lines_df,
        estimates_df.filter(~is_confident).select("line"),
        ["line"],
        "left_semi",
    )
    exact_counts_df = (
        borderline_df.select("line", "site")
        .distinct()
        .groupBy("line")
        .agg(F.count("*").alias("sites"))
    )
    confident_df = estimates_df.filter(is_confident).withColumn("exact", F.lit(False))
    return confident_df.union(
        exact_counts_df.filter(site_count >= min_sites).withColumn("exact", F.lit(True))
    )


def _split_lines(text: Column) -> Column:
    return F.split(or_empty(text), "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    trimmed = F.btrim(line, F.lit(LINE_PADDING))
    return F.when(trimmed != "", F.xxhash64(trimmed))
