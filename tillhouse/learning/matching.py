"""Match raw product descriptions to stored products, for rows whose product id is missing or malformed.

Each description is split into features, such as a model code or a word bigram combined with the brand. Weights are
learnt from the stored products only: a feature weighs more the lower the collision rate of its kind and the fewer
products have it. Every feature contributes to the score, but each generates only one candidate product, so the
cost scales with name length rather than with the number of similar products.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    first,
    get,
    isnotnull,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from tillhouse.functions.parsing import readable_id
from tillhouse.functions.text import trim
from tillhouse.operators.columns import named_struct
from tillhouse.operators.joins import lookup_join, lookup_join_all, with_size_estimate
from tillhouse.sources.scratch import materialize

# A score is the negative log probability of a coincidental match. That probability must not exceed 1/2.
_MIN_SCORE = math.log(2)


def match_products(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Return `stated_product_id` and the text-based `matched_product_id` for each raw row with a product name.

    An exact match on name, brand and category takes precedence, with ties broken by lowest id. Candidates with a
    different model code are rejected. The stated id is not used for matching, so it can be used for validation.
    """
    rows = raw.filter(isnotnull("productname")).select(
        "src_pos",
        readable_id("productid").alias("stated_product_id"),
        named_struct(name="productname", brand="brand", category="category").alias(
            "description"
        ),
    )
    stored_description = named_struct(
        name="product_name", brand="brand", category="category"
    ).alias("description")
    feature_index, profiles = _learn(
        products.groupBy(stored_description).agg(
            F.min("product_id").alias("product_id")
        )
    )

    queries = materialize(_with_match_features(rows.select("description").distinct()))
    hits = lookup_join(
        queries.select("description", explode("clues").alias("clue")),
        feature_index,
        "clue",
        "inner",
    )
    candidates = materialize(hits.select("description", "product_id").distinct())
    pairs = lookup_join(candidates, profiles, "product_id", "inner").join(
        queries, "description"
    )

    shared_features = F.filter(
        "evidence", lambda item: array_contains("clues", item.clue)
    )
    has_code_conflict = (
        (size("codes") > 0)
        & (size("own_codes") > 0)
        & ~arrays_overlap("codes", "own_codes")
    )
    similarity = aggregate(
        shared_features, lit(0.0), lambda total, item: total + item.weight
    )
    score = when(col("description") == col("own_description"), math.inf).when(
        ~has_code_conflict, similarity
    )
    best_match = min_by(
        "product_id", when(score >= _MIN_SCORE, struct(-score, "product_id"))
    )
    matches = pairs.groupBy("description").agg(best_match.alias("matched_product_id"))
    return lookup_join(rows, with_size_estimate(matches), "description").drop(
        "description"
    )


def _learn(catalogue: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the feature-to-candidate index and the product profiles, with weighted features in `evidence`."""
    features = materialize(
        _with_match_features(catalogue)
        .withColumn("clue", explode("clues"))
        .drop("clues")
    )
    feature_stats = materialize(
        features.groupBy("clue").agg(
            F.min("product_id").alias("first"), count("*").alias("owners")
        )
    )
    # Fraction of each kind's features that are shared with another product, with Laplace smoothing.
    collision_rate = (
        F.sum(when(col("owners") > 1, col("owners")).otherwise(0)) + 1
    ) / (F.sum("owners") + 2)
    kind_weights = with_size_estimate(
        feature_stats.groupBy("clue.kind").agg((-log(collision_rate)).alias("worth"))
    )

    weighted = lookup_join_all(
        features.withColumn("kind", col("clue.kind")),
        {"clue": feature_stats, "kind": kind_weights},
    )
    # Split each kind's weight across the product's features of that kind. The name's word count bounds the window size.
    features_per_kind = count("*").over(Window.partitionBy("product_id", "kind"))
    weighted = weighted.withColumn(
        "weight", col("worth") / features_per_kind / col("owners")
    )
    profiles = weighted.groupBy(
        "product_id", col("description").alias("own_description")
    ).agg(
        first("codes").alias("own_codes"),
        sort_array(collect_list(struct("clue", "weight"))).alias("evidence"),
    )
    return feature_stats.select("clue", col("first").alias("product_id")), materialize(
        profiles
    )


def _with_match_features(df: DataFrame) -> DataFrame:
    """Add the features (`clues`) and model `codes` of each `description`.

    Only the exact-match feature is sensitive to case, whitespace padding and commas in the name.
    """
    words = col("words")
    brand, category = (
        coalesce(lower(trim(f"description.{name}")), lit(""))
        for name in ("brand", "category")
    )
    name = array(array_join(words, " "))
    bigrams = array_compact(
        transform(
            words, lambda word, index: concat(word, lit(" "), get(words, index + 1))
        )
    )
    codes = F.filter(words, lambda word: word.rlike(r"\d{3}"))

    def make_features(kind: str, texts: Column, *context: Column) -> Column:
        return transform(
            array_distinct(texts),
            lambda text: named_struct(
                kind=lit(kind), text=concat_ws("\n", text, *context)
            ),
        )

    all_features = concat(
        make_features("exact", array(to_json("description"))),
        make_features("name_and_shelf", name, brand, category),
        make_features("name_and_brand", name, brand),
        make_features("name", name),
        make_features("code", codes),
        make_features("word", array_except(words, codes)),
        make_features("pair_and_brand", bigrams, brand),
        make_features("pair_and_shelf", bigrams, brand, category),
    )
    tokenized = df.withColumn(
        "words", regexp_extract_all(lower("description.name"), lit(r"[^\s,]+"), 0)
    )
    return tokenized.select(
        *df.columns, all_features.alias("clues"), codes.alias("codes")
    )
