"""Predict a product's category from its name and brand using naive Bayes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.functions.text import trim
from tillhouse.operators.joins import lookup_join
from tillhouse.sources.scratch import materialize

# Pseudo-count added to each feature, distributed across categories in proportion to their priors.
_SMOOTHING = 1.0
_LOG_WEIGHT = "decimal(12,6)"


def predict_categories(products: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `predicted_category` to the products, training only on `labelled`; null only if `labelled` is empty.

    A product is scored only for categories that co-occur with one of its features in the training data.
    Products with no known features fall back to the most frequent category.
    """
    category_counts = labelled.groupBy("category").count()
    prior = col("count") / category_counts.agg(F.sum("count")).scalar()
    priors = materialize(category_counts.select("category", prior.alias("prior")))
    feature_counts = (
        labelled.select("category", _extract_features())
        .groupBy("clue", "category")
        .count()
    )
    feature_weights = lookup_join(feature_counts, priors, "category").select(
        "clue",
        "category",
        log("prior").cast(_LOG_WEIGHT).alias("start"),
        log1p(col("count") / (_SMOOTHING * col("prior")))
        .cast(_LOG_WEIGHT)
        .alias("weight"),
    )

    best_categories = (
        lookup_join(
            products.select("product_id", _extract_features()),
            materialize(feature_weights),
            "clue",
            "inner",
        )
        .groupBy("product_id", "category")
        .agg((F.max("start") + F.sum("weight")).alias("score"))
        .groupBy("product_id")
        .agg(_best_category("score").alias("predicted_category"))
    )
    fallback_category = priors.agg(_best_category("prior")).scalar()
    predictions = products.join(best_categories, "product_id", "left")
    return predictions.withColumn(
        "predicted_category", coalesce("predicted_category", fallback_category)
    )


def evaluate_categories(products: DataFrame, test_modulus: int = 5) -> DataFrame:
    """Predict every product's category, holding out some labelled products as a test set marked in `data_split`."""
    split = when(isnull("category"), "unlabelled").when(
        col("product_id") % test_modulus == 0, "test"
    )
    products = products.withColumn("data_split", split.otherwise("train"))
    predictions = predict_categories(
        products, products.filter(col("data_split") == "train")
    )
    return predictions.select(
        "product_id", "data_split", "category", "predicted_category"
    )


def _extract_features() -> Column:
    """Explode the brand and name tokens into one row each, skipping uninformative model codes and sizes."""
    words = regexp_extract_all(
        lower("product_name"), lit(r"(?<![\p{L}\d-])\p{L}++(?!-?\d)"), 0
    )
    brand = concat(lit("brand "), lower(trim("brand")))
    return explode(array_except(array_append(words, brand), array(lit(None)))).alias(
        "clue"
    )


def _best_category(score_col: str) -> Column:
    return min_by("category", struct(-col(score_col), "category"))
