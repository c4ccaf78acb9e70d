"""Update the five warehouse dimensions from raw rows."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.functions.dates import calendar_attributes
from tillhouse.functions.parsing import readable_id
from tillhouse.lake import Lake
from tillhouse.operators.columns import evaluate_once
from tillhouse.operators.merging import (
    merge_by_key,
    find_new_rows,
    build_new_serial_members,
    prune_by_keys,
    upsert_dimension,
)
from tillhouse.operators.picking import last_per_key
from tillhouse.operators.skew import SAMPLE_RATE
from tillhouse.schemas import LOAD_ORDER
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Calendar:
    """An inclusive date range. Sales dated outside the stored date dimension are not loaded."""

    first: date = date(2024, 1, 1)
    last: date = date(2025, 12, 31)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"the calendar ends on {self.last}, before it starts on {self.first}"
            )

    def days(self, spark: SparkSession) -> DataFrame:
        offsets = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets.select(
            date_add(lit(self.first.isoformat()), col("id").cast("int")).alias(
                "date_id"
            )
        )


DEFAULT_CALENDAR = Calendar()


def extract_product_changes(raw: DataFrame) -> DataFrame:
    """Return product attributes from raw rows with a parsable product id and a name, even if the sale is invalid."""
    products = raw.filter(isnotnull("productname")).withColumnRenamed(
        "productname", "product_name"
    )
    id_col = evaluate_once(product_id=readable_id("productid"))
    return products.select(
        id_col, "product_name", "brand", "category", *LOAD_ORDER
    ).filter(isnotnull("product_id"))


def extract_retailer_changes(raw: DataFrame) -> DataFrame:
    """Return retailer attributes from raw rows with a parsable retailer id and a name."""
    retailers = raw.filter(isnotnull("retailername")).withColumnRenamed(
        "retailername", "retailer_name"
    )
    id_col = evaluate_once(retailer_id=readable_id("retailerid"))
    return retailers.select(id_col, "retailer_name", *LOAD_ORDER).filter(
        isnotnull("retailer_id")
    )


def upsert_products(
    lake: Lake, raw: DataFrame, now: datetime, in_place: bool = False
) -> None:
    """Upsert each product with the name, brand and category of its latest change record."""
    _upsert(lake.dim_product, extract_product_changes(raw), now, in_place)


def upsert_retailers(
    lake: Lake, raw: DataFrame, now: datetime, in_place: bool = False
) -> None:
    """Upsert each retailer with the name from its latest change record."""
    _upsert(lake.dim_retailer, extract_retailer_changes(raw), now, in_place)


def add_locations(lake: Lake, raw: DataFrame, now: datetime) -> None:
    """Insert locations not already stored or merged, preserving their source spelling. Empty names are skipped."""
    names = raw.filter(col("location") != "").select(
        col("location").alias("location_name")
    )
    existing = lake.dim_location.read().unionByName(
        lake.merged_locations.read(), allowMissingColumns=True
    )
    _create_or_append(
        lake.dim_location, build_new_serial_members(existing, names, "location_id", now)
    )


def get_location_id_mapping(lake: Lake) -> DataFrame:
    """Map each `location` spelling to the `location_id` used by facts: its own, or the surviving id after a merge."""
    merged = lake.merged_locations.read().select(
        "location_name", col("surviving_id").alias("location_id")
    )
    existing = lake.dim_location.read().select(*merged.columns)
    return merge_by_key(existing, merged, ["location_name"]).withColumnRenamed(
        "location_name", "location"
    )


def add_channels(lake: Lake, raw: DataFrame, now: datetime) -> None:
    """Insert new channels. Unlike for locations, the empty string is a valid name."""
    names = raw.filter(isnotnull("channel")).select(
        col("channel").alias("channel_name")
    )
    _create_or_append(
        lake.dim_channel,
        build_new_serial_members(lake.dim_channel.read(), names, "channel_id", now),
    )


def fill_calendar(lake: Lake, calendar: Calendar, now: datetime) -> None:
    """Insert the dates in `calendar` that are missing from the date dimension."""
    new_dates = find_new_rows(
        lake.dim_date.read(), calendar.days(lake.spark), ["date_id"]
    )
    _create_or_append(
        lake.dim_date,
        new_dates.withColumns(
            {**calendar_attributes("date_id"), "created_at": lit(now)}
        ),
    )


def reduce_to_dimension_rows(raw: DataFrame) -> DataFrame:
    """Pre-aggregate raw rows, in one pass and without a sort, into equivalent input for the four non-date dimensions.

    The result holds the distinct product attributes, retailer attributes and (location, channel) pairs. Its
    `LOAD_ORDER` columns sort them by last occurrence. Rows with a `saleid` are a key sample (see `sample_keys`)
    collected in the same pass.
    """
    fields = (
        "productid",
        "productname",
        "brand",
        "category",
        "retailerid",
        "retailername",
        "location",
        "channel",
    )
    is_sampled = pmod(xxhash64("src_pos"), lit(round(1 / SAMPLE_RATE))) == 0
    sample_cols = {name: when(is_sampled, col(name)) for name in ("saleid", "src_pos")}
    # Pack the load order into a single number so that max() can use hash aggregation.
    order_key = expr(f"unix_micros(inserted_at)::decimal(18,0) * {2**64}BD + src_pos")
    grouping_sets = [fields[:4], fields[4:6], fields[6:], tuple(sample_cols)]
    grouped = raw.withColumns({"moment": order_key, **sample_cols}).groupingSets(
        grouping_sets, *fields, *sample_cols
    )
    return materialize(grouped.agg(F.max("moment").alias("inserted_at")))


def refresh_dimensions(
    lake: Lake,
    raw: DataFrame,
    now: datetime,
    calendar: Calendar = DEFAULT_CALENDAR,
    in_place: bool = False,
) -> None:
    """Refresh all five dimensions. `raw` is scanned repeatedly, so apply `reduce_to_dimension_rows` first.

    Rerunning adds no members and changes no ids. With `in_place`, only the products and retailers present in `raw`
    are written, which suits small batches; otherwise their tables are fully rewritten.
    """
    run_concurrently(
        lake.spark,
        *(
            partial(upsert, lake, raw, now, in_place)
            for upsert in (upsert_products, upsert_retailers)
        ),
        *(partial(add, lake, raw, now) for add in (add_locations, add_channels)),
        partial(fill_calendar, lake, calendar, now),
    )


def _upsert(
    table: KeyedTable, changes: DataFrame, now: datetime, in_place: bool
) -> None:
    latest = last_per_key(changes, [table.key], LOAD_ORDER).drop(*LOAD_ORDER)
    if in_place:
        matched = prune_by_keys(table.read(), changes.select(table.key)).join(
            latest, table.key, "left_semi"
        )
        table.revise(upsert_dimension(matched, latest, table.key, now))
    else:
        table.replace(upsert_dimension(table.read(), latest, table.key, now))


def _create_or_append(table: Table, members: DataFrame) -> None:
    if members.isEmpty():
        table.create()
    else:
        table.append(members)
