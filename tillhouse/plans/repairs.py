"""Update or delete stored rows that regular loads never modify. Only the affected directories are rewritten."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from tillhouse.functions.parsing import readable_id
from tillhouse.lake import Lake
from tillhouse.operators.joins import lookup_join, with_size_estimate, split_by_ids
from tillhouse.operators.merging import find_new_rows
from tillhouse.operators.picking import first_per_key, last_per_key
from tillhouse.plans.dimensions import (
    DEFAULT_CALENDAR,
    Calendar,
    get_location_id_mapping,
)
from tillhouse.plans.warehouse import (
    identified_sales,
    new_facts,
    parsed_sales,
    typed_sales,
)
from tillhouse.schemas import LOAD_ORDER
from tillhouse.session import resolve_run_timestamp, run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import FILE_COLUMN

_LOAD_KEY = ("source_file", "batch_id")
_REPORTED_COLUMNS = ("quantity", "total_amount", "date_id")
_CORRECTED_COLUMNS = (*_REPORTED_COLUMNS, "unit_price")


def undo_reloads(lake: Lake) -> DataFrame:
    """Delete all but the first load of each file from the raw table, and return the deleted loads.

    Rows without a file name or batch id were not loaded from a file and are always retained.
    """
    loaded = (
        lake.raw.read_located()
        .select(*_LOAD_KEY, *LOAD_ORDER, FILE_COLUMN)
        .dropna(subset=_LOAD_KEY)
    )
    first_loads = first_per_key(
        loaded.drop(FILE_COLUMN), ["source_file"], LOAD_ORDER
    ).select(*_LOAD_KEY)
    counts_by_file = loaded.groupBy(*_LOAD_KEY, FILE_COLUMN).count()
    to_delete = materialize(
        counts_by_file.join(first_loads, list(_LOAD_KEY), "left_anti")
    )
    reloads = with_size_estimate(
        to_delete.groupBy(*_LOAD_KEY).agg(F.sum("count").alias("rows_deleted"))
    )
    lake.raw.rewrite(
        to_delete, lambda df: lookup_join(df, reloads, _LOAD_KEY, "left_anti")
    )
    return reloads


def apply_corrections(
    lake: Lake, raw: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Update each fact's quantity, amount and date from its latest valid raw row, and return the changed sale ids.

    No facts are inserted or deleted, and product, retailer, location and channel keep their original values.
    """
    in_calendar = col("date_id").between(
        calendar.first.isoformat(), calendar.last.isoformat()
    )
    valid_sales = (
        typed_sales(raw)
        .filter((col("quantity") > 0) & in_calendar)
        .dropna(subset=["sale_id", "unit_price"])
    )
    candidates = valid_sales.select(
        "sale_id", struct(*_CORRECTED_COLUMNS).alias("new"), *LOAD_ORDER
    )
    latest = last_per_key(candidates, ["sale_id"], LOAD_ORDER)

    has_changed = struct(*_REPORTED_COLUMNS) != struct(
        *(f"new.{name}" for name in _REPORTED_COLUMNS)
    )
    matched = lake.fact_sales.read_located().join(latest, "sale_id")
    changes = materialize(
        matched.filter(has_changed).select("sale_id", "new", FILE_COLUMN)
    )

    def apply_changes(facts: DataFrame) -> DataFrame:
        joined = facts.join(changes.drop(FILE_COLUMN), "sale_id", "left")
        return joined.withColumns(
            {name: coalesce(f"new.{name}", name) for name in _CORRECTED_COLUMNS}
        )

    lake.fact_sales.rewrite(changes, apply_changes)
    return changes.select("sale_id")


def roll_back_batches(
    lake: Lake, batch_ids: DataFrame | Collection[str], now: datetime | None = None
) -> DataFrame:
    """Delete the given raw batches and the facts derived from them, and return those facts with their `batch_id`.

    Each deleted sale is reinserted in the same write from its first loadable row in another batch, if there is one.
    Dimensions are unchanged. The fact table is committed first, while its lineage still resolves to the raw rows,
    so an interrupted rollback can be completed by rerunning it.
    """
    if not isinstance(batch_ids, DataFrame):
        batch_ids = lake.spark.createDataFrame(
            [(batch_id,) for batch_id in batch_ids], "batch_id string"
        )
    batches = materialize(batch_ids.select("batch_id").distinct())
    raw = lake.raw.read_located()
    to_delete = lookup_join(raw, batches, "batch_id", "left_semi")

    def exclude_batches(df: DataFrame) -> DataFrame:
        return lookup_join(df, batches, "batch_id", "left_anti")

    deleted_facts, commit_raw = run_concurrently(
        lake.spark,
        partial(
            _replace_facts,
            lake,
            to_delete,
            exclude_batches(raw),
            resolve_run_timestamp(now),
        ),
        partial(lake.raw.draft_rewrite, to_delete, exclude_batches),
    )
    commit_raw()
    return deleted_facts


def _replace_facts(
    lake: Lake, withdrawn: DataFrame, remaining: DataFrame, now: datetime
) -> DataFrame:
    """Replace facts derived from `withdrawn` raw rows with facts rebuilt from `remaining`; return the deleted facts."""
    lineage = withdrawn.select(
        "src_pos", readable_id("saleid").alias("sale_id"), "batch_id"
    )
    delete_candidates, _ = split_by_ids(
        lake.fact_sales.read_located(), withdrawn.select("src_pos")
    )
    deleted_facts = materialize(
        delete_candidates.join(lineage.hint("merge"), ["sale_id", "src_pos"])
    )
    sale_ids = deleted_facts.select("sale_id")

    def apply_replacements(facts: DataFrame) -> DataFrame:
        candidate_sales, _ = split_by_ids(identified_sales(remaining), sale_ids)
        matched_sales = parsed_sales(
            lookup_join(materialize(candidate_sales), sale_ids, "sale_id", "left_semi")
        )
        replacements = new_facts(lake, materialize(matched_sales), now).select(
            *facts.columns
        )
        candidate_facts, _ = split_by_ids(facts, sale_ids)
        return find_new_rows(
            sale_ids.hint("merge"), candidate_facts, ["sale_id"]
        ).unionByName(replacements)

    lake.fact_sales.rewrite(
        deleted_facts,
        apply_replacements,
        keep=lambda facts: split_by_ids(facts, sale_ids)[1],
    )
    return deleted_facts.drop(FILE_COLUMN)


def merge_locations(lake: Lake, location_mapping: DataFrame) -> None:
    """Merge each stored `location` into the dimension member for its `canonical_location`, and remap its facts.

    The merges are recorded first, which also lets later loads resolve those spellings to the surviving id. Facts
    are remapped next and the merged members are deleted last, so no fact is ever orphaned. Each run also completes
    any previously recorded merges.
    """
    prior_merges = lake.merged_locations.read()
    members = find_new_rows(
        prior_merges, lake.dim_location.read(), ["location_id"]
    ).select("location_id", "location_name")
    candidates = members.join(
        location_mapping, col("location_name") == col("location")
    ).drop("location")
    targets = get_location_id_mapping(lake).toDF("canonical_location", "surviving_id")
    candidates = materialize(
        lookup_join(candidates, targets, "canonical_location").filter(
            "location_id <> surviving_id"
        )
    )
    # Skip members that are themselves merge targets, to avoid chained merges.
    new_merges = find_new_rows(
        candidates.selectExpr("surviving_id AS location_id"),
        candidates,
        ["location_id"],
    )

    def remap_ids(df: DataFrame, merges: DataFrame, column: str) -> DataFrame:
        joined = lookup_join(
            df,
            merges.select("location_id", "surviving_id").toDF(column, "target"),
            column,
        )
        return joined.withColumn(column, coalesce("target", column)).select(*df.columns)

    if not new_merges.isEmpty():
        lake.merged_locations.replace(
            remap_ids(prior_merges, new_merges, "surviving_id").union(
                new_merges.select(*prior_merges.columns)
            )
        )
    all_merges = lake.merged_locations.read()
    fact_keys = lake.fact_sales.read_located().select(
        "sale_id", "location_id", FILE_COLUMN
    )
    affected_facts = lookup_join(fact_keys, all_merges, "location_id", "left_semi")
    lake.fact_sales.rewrite(
        affected_facts, lambda facts: remap_ids(facts, all_merges, "location_id")
    )
    to_delete = lake.dim_location.read_located().join(
        all_merges, "location_id", "left_semi"
    )
    lake.dim_location.rewrite(
        to_delete, lambda existing: find_new_rows(all_merges, existing, ["location_id"])
    )
