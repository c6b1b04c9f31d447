"""Entity resolution for bidder name variants that split one supplier's total in the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidledger.functions.money import cast_decimals_to_double, final_price
from bidledger.operators.graph import connected_components
from bidledger.operators.joins import lookup_join, tiled_join
from bidledger.operators.totals import filter_not_null
from bidledger.storage.workspace import materialize


def normalize_name(column: str) -> Column:
    """Keep only letters and digits, lowercased. Accents are preserved and no Unicode normalization is applied."""
    return F.lower(F.regexp_replace(column, r"[^\p{L}\p{Nd}]+", ""))


def find_similar_names(df: DataFrame, min_length: int = 8) -> DataFrame:
    """Return same-country name pairs whose normalized names have an edit ``distance`` of at most one.

    Normalized names under ``min_length`` characters are skipped: they are too short for one edit to suggest a typo.
    """
    join_keys = ["bidder_country", "form"]
    names = (
        filter_not_null(df, "bidder_country", "bidder_name")
        .select("bidder_country", "bidder_name")
        .distinct()
        .withColumn("form", normalize_name("bidder_name"))
    )
    names = materialize(names).filter(F.length("form") >= min_length)
    normalized_names = names.groupBy(*join_keys).agg(F.count("*").alias("spellings"))
    normalized_names = materialize(
        normalized_names.withColumn("id", F.monotonically_increasing_id())
    )

    right_names = lookup_join(names, normalized_names, join_keys).selectExpr(
        "bidder_country", "form AS other_form", "bidder_name AS other_name", "spellings"
    )
    left_names = _match_normalized_names(normalized_names).join(names, join_keys)
    return (
        tiled_join(
            left_names, right_names, ["bidder_country", "other_form"], "spellings"
        )
        .filter("form <> other_form OR bidder_name < other_name")
        .select(
            "bidder_country",
            F.least("bidder_name", "other_name").alias("name_a"),
            F.greatest("bidder_name", "other_name").alias("name_b"),
            (F.col("form") != F.col("other_form")).cast("int").alias("distance"),
        )
    )


def _match_normalized_names(normalized_names: DataFrame) -> DataFrame:
    """Return each matching (``form``, ``other_form``) pair once, with the latter's ``spellings`` count."""
    output_columns = ["bidder_country", "form", "other_form", "spellings"]
    exact_matches = normalized_names.filter(F.col("spellings") > 1).withColumn(
        "other_form", F.col("form")
    )
    right_names = normalized_names.withColumnsRenamed(
        {"id": "other_id", "form": "other_form"}
    )
    fuzzy_matches = (
        _find_candidate_pairs(normalized_names)
        .join(normalized_names.drop("spellings"), "id")
        .join(right_names, ["other_id", "bidder_country"])
        .filter(F.levenshtein("form", "other_form", threshold=1) == 1)
    )
    return exact_matches.select(*output_columns).union(
        fuzzy_matches.select(*output_columns)
    )


def _find_candidate_pairs(normalized_names: DataFrame) -> DataFrame:
    """Return one candidate (``id``, ``other_id``) for each pair of normalized names at edit distance one.

    Two names differ by a substitution if deleting the same position from both gives the same string, and by an
    insertion if a deletion from one gives the other. This allows an equi-join in which a common word like
    "holding" generates no candidates. Joining on a hash of each string keeps the shuffle size linear in the
    name length; a rare hash collision only adds a false candidate.
    """
    # Deleting any character in a run of repeats gives the same string, so emit one row per run (first to last).
    deletions = (
        normalized_names.withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.length("form")))
        )
        .withColumn("letter", F.expr("substr(form, first, 1)"))
        .filter("first = 1 OR letter <> substr(form, first - 1, 1)")
        .selectExpr(
            "xxhash64(bidder_country, overlay(form, '', first, 1)) AS text",
            "first",
            "length(form) - length(trim(LEADING letter FROM substr(form, first))) AS last",
            "id",
        )
    )
    # Position 0 marks the variant with no deletion.
    variants = deletions.union(
        normalized_names.selectExpr("xxhash64(bidder_country, form)", "0", "0", "id")
    )
    is_insertion = F.expr("a.first > 0 AND b.first = 0")
    is_substitution = F.expr("a.id < b.id AND a.first <= b.last AND b.first <= a.last")
    # Force a sort-merge join: Spark cannot estimate the size after explode and might otherwise broadcast it.
    matches = variants.alias("a").join(variants.hint("merge").alias("b"), "text")
    return matches.filter(is_insertion | is_substitution).selectExpr(
        "a.id", "b.id AS other_id"
    )


def build_identity_clusters(df: DataFrame) -> DataFrame:
    """Cluster names that are transitively linked by shared bidder ids, and sum each cluster's value."""
    name_id_totals = materialize(
        filter_not_null(df, "bidder_name")
        .groupBy("bidder_name", "bidder_id")
        .agg(F.sum(final_price()).alias("value"))
    )
    # Represent each id by its minimum name, which gives a much smaller graph of names only.
    names_with_id = filter_not_null(name_id_totals, "bidder_id")
    ids = names_with_id.groupBy("bidder_id").agg(
        F.min("bidder_name").alias("first_name")
    )
    edges = lookup_join(names_with_id, ids, ["bidder_id"]).selectExpr(
        "bidder_name AS a", "first_name AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "bidder_name")

    names = (
        name_id_totals.groupBy("bidder_name")
        .agg(F.sum("value").alias("value"))
        .join(
            ids.groupBy(F.col("first_name").alias("bidder_name")).count(),
            "bidder_name",
            "left",
        )
        .join(components, "bidder_name", "left")
        .withColumn("cluster_name", F.coalesce("component", "bidder_name"))
    )
    clusters = names.groupBy("cluster_name").agg(
        F.count("*").alias("cluster_names"),
        F.zeroifnull(F.sum("count")).alias("cluster_ids"),
        F.sum("value").alias("cluster_value"),
    )
    members = names.select("bidder_name", "cluster_name")
    return cast_decimals_to_double(lookup_join(members, clusters, ["cluster_name"]))
