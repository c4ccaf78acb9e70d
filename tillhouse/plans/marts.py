"""Build, store and test the mart: a star schema with hash keys that is rebuilt from staging."""

from collections.abc import Collection
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.lake import Lake
from tillhouse.operators.checks import DataTestError, describe_failures, run_tests
from tillhouse.operators.merging import filter_after_high_water_mark, find_new_rows
from tillhouse.operators.picking import last_per_key
from tillhouse.plans.models import (
    SALE_COLUMNS,
    TEST_SUITE,
    build_channel_members,
    fact_rows,
    get_latest_products,
    build_location_members,
    build_models_for_tests,
)
from tillhouse.plans.staging import publish_staging_view, stage_sales
from tillhouse.schemas import LOAD_ORDER, PRODUCT_ATTRIBUTES
from tillhouse.session import resolve_run_timestamp, run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table

MODELS = ("stg_sales", "dim_product", "dim_location", "dim_channel", "fact_sales")
MODEL_GROUPS = {"staging": MODELS[:1], "marts": MODELS[1:]}


def store_products(lake: Lake, staged: DataFrame, now: datetime) -> None:
    lake.mart_product.replace(
        get_latest_products(staged).withColumn("updated_at", lit(now))
    )


def store_channels(lake: Lake, staged: DataFrame, now: datetime) -> None:
    lake.mart_channel.replace(
        build_channel_members(staged).withColumn("updated_at", lit(now))
    )


def merge_locations(lake: Lake, staged: DataFrame, now: datetime) -> None:
    """Keep existing locations, insert new ones with this run as `first_run`, and update the audit columns of all."""
    existing = lake.mart_location.read().drop("updated_at")
    last_run = lake.mart_location.read_located().select("run_no").first()
    # An empty dimension has no row that records the last run, so fall back to the table version.
    run_no = (last_run and last_run.run_no or lake.mart_location.version()) + 1
    inserts = find_new_rows(
        existing, build_location_members(staged), ["location_id"]
    ).withColumn("first_run", lit(run_no))
    members = existing.unionByName(inserts)
    lake.mart_location.replace(
        members.withColumns({"updated_at": lit(now), "run_no": lit(run_no)})
    )


def store_fact(lake: Lake, staged: DataFrame, now: datetime) -> None:
    facts = fact_rows(staged, _read_required_model(lake.mart_location))
    lake.mart_fact.replace(facts.withColumn("transformed_at", lit(now)))


def build_marts(
    lake: Lake,
    raw: DataFrame | None = None,
    *,
    models: Collection[str] = MODELS,
    test: bool = False,
    now: datetime | None = None,
) -> DataFrame | None:
    """Build only the selected models, from `raw` if given and otherwise from the lake's raw table.

    With `test`, run their data tests afterwards and return the results. A failed test does not roll back the
    build; use `publish_certified_fact` to block publication on failure.
    """
    selected, now = _resolve_model_names(models), resolve_run_timestamp(now)
    if "stg_sales" in selected:
        lake.raw.create()
        publish_staging_view(lake.spark, lake.raw.live_query())

    staged = stage_sales(lake.raw.read() if raw is None else raw)
    if test or "fact_sales" in selected:
        # The tests and the fact build read staging several times, so materialize it to parse the strings only once.
        product_columns = (
            (*PRODUCT_ATTRIBUTES, "inserted_at") if "dim_product" in selected else ()
        )
        staged = materialize(staged.select("src_pos", *SALE_COLUMNS, *product_columns))

    writers = {
        "dim_product": store_products,
        "dim_location": merge_locations,
        "dim_channel": store_channels,
    }
    run_concurrently(
        lake.spark,
        *(
            partial(writers[name], lake, staged, now)
            for name in selected & writers.keys()
        ),
    )
    if "fact_sales" in selected:
        store_fact(lake, staged, now)
    return check_marts(lake, staged, models=selected, now=now) if test else None


def check_marts(
    lake: Lake,
    staged: DataFrame | None = None,
    *,
    models: Collection[str] = MODELS,
    now: datetime | None = None,
) -> DataFrame:
    """Run the declared data tests against the selected models as stored, then save and return the results."""
    suite = {
        name: TEST_SUITE[name]
        for name in sorted(_resolve_model_names(models) & TEST_SUITE.keys())
    }
    if not suite:
        return lake.test_results.read().limit(0)
    model_dfs = {
        "stg_sales": stage_sales(lake.raw.read()) if staged is None else staged,
        "dim_product": lake.mart_product.read(),
        "dim_location": lake.mart_location.read(),
        "fact_sales": _read_required_model(lake.mart_fact),
    }
    return lake.test_results.append(
        run_tests(model_dfs, suite).withColumn(
            "tested_at", lit(resolve_run_timestamp(now))
        )
    )


def append_incremental_fact(lake: Lake, raw: DataFrame, run_no: int) -> int:
    """Append the facts loaded after the table's high-water mark and return their count. Nothing is rewritten.

    This is equivalent to a full refresh as long as no raw row arrives with an earlier run's load timestamp.
    """
    new_rows = filter_after_high_water_mark(
        raw, lake.incremental_fact.read(), "inserted_at"
    )
    return lake.incremental_fact.append(
        fact_rows(stage_sales(new_rows)).withColumn("run_no", lit(run_no))
    ).count()


def publish_certified_fact(lake: Lake, raw: DataFrame) -> None:
    """Publish a fact table with the latest valid row for each sale, keeping prices with cents.

    Uses write-audit-publish: the new table is tested before it becomes visible to readers. If a test fails,
    DataTestError is raised and the previous version remains current.
    """
    staged = materialize(
        stage_sales(raw, allow_cents=True).select(*SALE_COLUMNS, *LOAD_ORDER)
    )
    valid_sales = staged.dropna(subset=["channel", "quantity"]).filter(col("price") > 0)

    def audit(facts: DataFrame) -> None:
        models = build_models_for_tests(staged) | {"fact_sales": facts}
        if failures := describe_failures(
            run_tests(models, {"fact_sales": TEST_SUITE["fact_sales"]})
        ):
            raise DataTestError("; ".join(failures))

    lake.certified_fact.replace(
        fact_rows(last_per_key(valid_sales, ["sale_id"], LOAD_ORDER)), audit
    )


def _read_required_model(model: Table) -> DataFrame:
    """Read a model, raising if it is missing. Treating it as empty would give an empty fact or false test passes."""
    if not model.exists():
        raise LookupError(f"{model.path} has not been built yet")
    return model.read()


def _resolve_model_names(names: Collection[str]) -> set[str]:
    """Expand model and group names into a set of model names."""
    models = {model for name in names for model in MODEL_GROUPS.get(name, [name])}
    if unknown := models - set(MODELS):
        raise ValueError(
            f"unknown models {sorted(unknown)}; choose from {', '.join([*MODELS, *MODEL_GROUPS])}"
        )
    return models
