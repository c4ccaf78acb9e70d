"""Detect anomalous batches by comparing their load metrics with the median across batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asin,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    greatest,
    inline,
    isnull,
    lit,
    log,
    percentile_approx,
    sort_array,
    sqrt,
    struct,
    trim,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from tillhouse.functions.dates import MICROS_PER_HOUR
from tillhouse.functions.parsing import readable_price, readable_quantity
from tillhouse.functions.rules import row_is_valid
from tillhouse.operators.columns import evaluate_once, named_struct
from tillhouse.operators.joins import lookup_join, with_size_estimate
from tillhouse.operators.ordering import AdjacentValue, with_window_columns
from tillhouse.quality.loads import get_batch_source_files
from tillhouse.schemas import FIELDS
from tillhouse.sources.scratch import freeze

ASPECTS = ("size", "pause", "gaps", "invalid", "price", "mix")

# In a normal distribution the median absolute deviation is this many standard deviations.
_MAD_SCALE = 0.6745
_REPORTED_METRICS = (
    "row_count",
    "hours_since_previous",
    "invalid_share",
    "typical_unit_price",
    "mix_distance",
)


def score_batches(raw: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return each batch's metrics, a score per aspect, their maximum as `score`, `is_unusual` and `reasons`.

    The aspects are row count, time since the previous load, missing values per field, invalid rows, price
    level and category distribution. Scores are robust z-scores based on the median and the median absolute
    deviation (MAD), so they remain reliable as long as fewer than half of the batches share a fault.
    The scale includes the sampling variance for the batch's size, so small batches are not flagged for being noisy.
    """
    batches = freeze(_compute_batch_metrics(raw))
    features = batches.select("batch", inline(array(*_anomaly_features())))
    for name, value in {
        "median": col("value"),
        "deviation": F.abs(col("value") - col("median")),
    }.items():
        # Safe to broadcast: one row per feature in `_anomaly_features`.
        medians = features.groupBy("reading").agg(
            percentile_approx(value, 0.5).alias(name)
        )
        features = features.join(broadcast(medians), "reading")

    robust_std = greatest(col("deviation") / _MAD_SCALE, "least_spread")
    z_score = (col("value") - col("median")) / sqrt(
        robust_std**2 + col("chance_variance")
    )
    score = greatest(z_score, when(col("either_way"), -z_score), lit(0.0))
    scored = features.withColumn("score", F.round(score, 6))

    reasons = sort_array(collect_list(when(col("score") > threshold, col("reading"))))
    batch_scores = scored.groupBy("batch").agg(
        *(
            F.max(when(col("aspect") == aspect, col("score"))).alias(f"{aspect}_score")
            for aspect in ASPECTS
        ),
        F.max("score").alias("score"),
        (F.max("score") > threshold).alias("is_unusual"),
        array_join(reasons, ",").alias("reasons"),
    )
    reported_metrics = batches.select(
        "batch", "batch.batch_id", "source_file", "loaded_at", *_REPORTED_METRICS
    )
    return reported_metrics.join(batch_scores, "batch").drop("batch")


def _compute_batch_metrics(raw: DataFrame) -> DataFrame:
    # Wrap batch ids and categories in structs to make the join keys null-safe.
    raw = raw.withColumn("batch", struct("batch_id"))
    unit_price = try_divide(
        readable_price("price").cast("double"), readable_quantity("quantity")
    )
    annotated = raw.select(
        "*", evaluate_once(invalid=~row_is_valid(), log_price=log(unit_price))
    )
    metrics = annotated.groupBy("batch").agg(
        F.max("inserted_at").alias("loaded_at"),
        count("*").alias("row_count"),
        _share(col("invalid")).alias("invalid_share"),
        F.round(exp(avg("log_price")), 6).alias("typical_unit_price"),
        var_pop("log_price").alias("price_variance"),
        *(
            _share(isnull(name) | (trim(name) == "")).alias(f"gaps_in_{name}")
            for name in FIELDS
        ),
    )
    enriched = freeze(
        metrics.join(get_batch_source_files(raw), "batch").join(
            _category_mix_distances(raw), "batch"
        )
    )
    ordered = with_window_columns(
        enriched, [], ["loaded_at", "batch"], previous=AdjacentValue(col("loaded_at"))
    )
    interval_hours = (
        unix_micros("loaded_at") - unix_micros("previous")
    ) / MICROS_PER_HOUR
    return ordered.withColumn("hours_since_previous", interval_hours)


def _category_mix_distances(raw: DataFrame) -> DataFrame:
    """Return the total variation distance between each batch's category distribution and the mean across batches."""
    counts = freeze(raw.groupBy("batch", struct("category").alias("category")).count())
    sizes = with_size_estimate(
        counts.groupBy("batch").agg(F.sum("count").alias("size"))
    )
    shares = lookup_join(counts, sizes, "batch").select(
        "batch", "category", (col("count") / col("size")).alias("share")
    )
    share_sums = shares.groupBy("category").agg(F.sum("share").alias("usual"))
    mean_shares = with_size_estimate(
        share_sums.withColumn("usual", col("usual") / sizes.agg(count("*")).scalar())
    )
    excess = greatest(col("share") - col("usual"), lit(0.0))
    return (
        lookup_join(shares, mean_shares, "category")
        .groupBy("batch")
        .agg(F.round(F.sum(excess), 6).alias("mix_distance"))
    )


def _anomaly_features() -> list[Column]:
    row_count = col("row_count")

    def make_feature(
        name, aspect, value, min_std, sampling_variance=0.0, two_sided=False
    ) -> Column:
        return named_struct(
            reading=lit(name),
            aspect=lit(aspect),
            value=value,
            least_spread=lit(min_std),
            chance_variance=lit(sampling_variance),
            either_way=lit(two_sided),
        )

    def make_share_feature(name: str, aspect: str, share_col: str) -> Column:
        # After the arcsine square root transform, a proportion's sampling variance depends only on the row count.
        return make_feature(name, aspect, asin(sqrt(share_col)), 0.03, 0.25 / row_count)

    price_variance = col("price_variance") / row_count
    return [
        make_feature("size", "size", log(row_count), 0.25, two_sided=True),
        make_feature("pause", "pause", log(24 + col("hours_since_previous")), 0.25),
        make_feature(
            "price_level",
            "price",
            log("typical_unit_price"),
            0.05,
            price_variance,
            two_sided=True,
        ),
        make_feature("category_mix", "mix", "mix_distance", 0.02, 0.25 / row_count),
        make_share_feature("invalid_rows", "invalid", "invalid_share"),
        *(
            make_share_feature(f"gaps_in_{name}", "gaps", f"gaps_in_{name}")
            for name in FIELDS
        ),
    ]


def _share(condition: Column) -> Column:
    return count_if(condition) / count("*")
