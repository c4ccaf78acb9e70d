"""Entity resolution for dimension members that appear under multiple IDs or spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    overlay,
    sequence,
    sha2,
    struct,
    unhex,
)

from tillhouse.functions.money import total
from tillhouse.functions.parsing import readable_id
from tillhouse.functions.text import has_content, normalize_text
from tillhouse.operators.columns import evaluate_once
from tillhouse.operators.components import assign_connected_components
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.sources.scratch import freeze, materialize


def product_variants(raw: DataFrame) -> DataFrame:
    """Return the conflicting (name, brand, category) combinations for each product that has more than one."""
    valid_df = _filter_valid_product_ids(raw).withColumnRenamed(
        "productname", "product_name"
    )
    variants = freeze(
        valid_df.groupBy("product_id", "product_name", "brand", "category").agg(
            count("*").alias("row_count"),
            F.min("inserted_at").alias("first_seen"),
            F.max("inserted_at").alias("last_seen"),
        )
    )
    conflicts = (
        variants.groupBy("product_id")
        .agg(count("*").alias("variants"))
        .filter(col("variants") > 1)
    )
    return lookup_join(variants, with_size_estimate(conflicts), "product_id", "inner")


def product_groups(raw: DataFrame) -> DataFrame:
    """Group product IDs that are linked, directly or transitively, by ever having shared a name and brand."""
    listings = freeze(
        _filter_valid_product_ids(raw)
        .select("product_id", "productname", "brand")
        .distinct()
    )
    complete_listings = listings.filter(
        has_content("productname") & has_content("brand")
    )
    match_keys = complete_listings.withColumn("listing", struct("productname", "brand"))
    product_ids = listings.select("product_id").distinct()
    components = materialize(
        assign_connected_components(
            product_ids, match_keys, "product_id", "listing", "group_id"
        )
    )
    group_sizes = with_size_estimate(
        components.groupBy("group_id").agg(count("*").alias("group_size"))
    )
    return lookup_join(components, group_sizes, "group_id").select(
        "product_id", "group_id", "group_size"
    )


def revenue_by_business(
    raw: DataFrame, retailers: DataFrame, facts: DataFrame
) -> DataFrame:
    """Aggregate sales and revenue per business: retailer IDs linked by names that differ only in case or padding."""
    raw_retailers = raw.select(
        evaluate_once(retailer_id=readable_id("retailerid")), "retailername"
    )
    all_names = retailers.select("retailer_id", "retailer_name").union(
        raw_retailers.filter(isnotnull("retailer_id"))
    )
    names = freeze(all_names.distinct())
    match_keys = names.filter(has_content("retailer_name")).withColumn(
        "name", normalize_text("retailer_name")
    )
    components = assign_connected_components(
        names.select("retailer_id").distinct(),
        match_keys,
        "retailer_id",
        "name",
        "group_id",
    )
    sales = facts.groupBy("retailer_id").agg(
        count("*").alias("sales"), F.sum("total_amount").alias("amount")
    )
    return (
        components.join(sales, "retailer_id", "left")
        .groupBy("group_id")
        .agg(
            count("*").alias("member_count"),
            coalesce(F.sum("sales"), lit(0)).alias("sale_count"),
            total("amount").alias("revenue"),
        )
    )


def canonicalize_location_spellings(raw: DataFrame, min_length: int = 5) -> DataFrame:
    """Map each location to the most frequent spelling in its group.

    Spellings are linked if they differ only in case or padding, or have an edit distance of 1 and are both at
    least `min_length` characters long. In shorter names, a one-character edit usually means a different town.
    """
    counts = raw.groupBy("location").agg(count("*").alias("row_count"))
    spellings = freeze(
        counts.filter(has_content("location")).withColumn(
            "plain", normalize_text("location")
        )
    )
    normalized = spellings.select("plain").distinct()
    blocking_keys = _with_edit_blocking_keys(
        normalized.filter(length("plain") >= min_length), "plain"
    )
    components = with_size_estimate(
        assign_connected_components(normalized, blocking_keys, "plain", "tag", "group")
    )

    members = materialize(lookup_join(spellings, components, "plain"))
    groups = members.groupBy("group").agg(
        min_by("location", struct(-col("row_count"), "location")).alias(
            "canonical_location"
        ),
        count("*").alias("group_size"),
    )
    canonicalized = lookup_join(members, with_size_estimate(groups), "group")
    return canonicalized.select(
        "location", "row_count", "canonical_location", "group_size"
    )


def _filter_valid_product_ids(raw: DataFrame) -> DataFrame:
    return raw.select("*", evaluate_once(product_id=readable_id("productid"))).filter(
        isnotnull("product_id")
    )


def _with_edit_blocking_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Generate blocking keys so that two strings share a `tag` if and only if their edit distance is at most 1.

    Each key encodes the prefix and suffix around a gap of at most one character, avoiding pairwise comparisons.
    Keys are hashed so that their total size grows linearly rather than quadratically with string length.
    """
    edit_positions = df.withColumn("width", explode(lit([0, 1]))).withColumn(
        "start", explode(sequence(lit(0), length(text_col) - col("width")))
    )
    remaining_text = overlay(text_col, lit(""), col("start") + 1, "width")
    return edit_positions.select(
        text_col, unhex(sha2(concat_ws(":", "start", remaining_text), 256)).alias("tag")
    )
