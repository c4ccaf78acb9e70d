"""Table definitions for a data lake stored under a single root directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.operators.layout import cluster_by_gray_code
from tillhouse.session import run_concurrently
from tillhouse.sources.keyed import KeyedTable
from tillhouse.sources.tables import Table


def _cluster_facts(facts: DataFrame, first: list[str]) -> DataFrame:
    cluster_keys = ["product_id", "retailer_id", "location_id"]
    return cluster_by_gray_code(
        facts, [*first, "channel_id"], cluster_keys, ["sale_id", "src_pos"]
    )


_RAW_LAYOUT = {
    "by_month_of": "inserted_at",
    "varied": (
        "src_pos",
        "saleid",
        "productid",
        "productname",
        "retailerid",
        "retailername",
    ),
}
_FACT_LAYOUT = {"by_month_of": "date_id", "layout": _cluster_facts}
# Lineage column linking each fact to its source row in the raw table.
_LINEAGE = {"hidden": {"src_pos": "bigint"}}


class Lake:
    """Registry of the tables under `root`. No I/O happens until a job accesses a table.

    There are five layers: `raw` holds ingested source data, `warehouse` the star schema with sequential keys,
    `mart` the star schema with hash keys, `upkeep` the load and repair metadata, and `live` the tables
    maintained by streaming jobs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables: dict[str, Table] = {}

        self.raw = self._add(
            "raw.sales", schemas.RAW_SALES, **_RAW_LAYOUT, serial="src_pos"
        )
        self.quarantine = self._add("raw.quarantine", schemas.QUARANTINE)

        self.dim_product = self._add(
            "warehouse.dim_product", schemas.DIM_PRODUCT, key="product_id"
        )
        self.dim_retailer = self._add(
            "warehouse.dim_retailer", schemas.DIM_RETAILER, key="retailer_id"
        )
        self.dim_location = self._add("warehouse.dim_location", schemas.DIM_LOCATION)
        self.dim_channel = self._add("warehouse.dim_channel", schemas.DIM_CHANNEL)
        self.dim_date = self._add("warehouse.dim_date", schemas.DIM_DATE)
        self.fact_sales = self._add(
            "warehouse.fact_sales", schemas.FACT_SALES, **_FACT_LAYOUT, **_LINEAGE
        )

        self.mart_product = self._add("mart.dim_product", schemas.MART_PRODUCT)
        self.mart_location = self._add(
            "mart.dim_location", schemas.MART_LOCATION, hidden={"run_no": "int"}
        )
        self.mart_channel = self._add("mart.dim_channel", schemas.MART_CHANNEL)
        self.mart_fact = self._add(
            "mart.fact_sales", schemas.MART_FACT, **_FACT_LAYOUT, **_LINEAGE
        )
        self.incremental_fact = self._add(
            "mart.fact_incremental", schemas.MART_FACT_INCREMENTAL, **_FACT_LAYOUT
        )
        self.certified_fact = self._add(
            "mart.fact_certified", schemas.MART_FACT_CERTIFIED, **_FACT_LAYOUT
        )
        self.product_history = self._add(
            "mart.product_history", schemas.PRODUCT_HISTORY
        )
        self.monthly_activity = self._add(
            "mart.monthly_activity", schemas.MONTHLY_ACTIVITY
        )
        self.test_results = self._add("mart.test_results", schemas.TEST_RESULTS)

        self.merged_locations = self._add(
            "upkeep.merged_locations", schemas.MERGED_LOCATIONS
        )
        self.file_accounts = self._add("upkeep.file_accounts", schemas.FILE_LOAD_STATS)

        self.live_products = self._add(
            "live.products", schemas.LIVE_PRODUCTS, key="product_id"
        )
        self.live_sale_copies = self._add(
            "live.sale_copies", schemas.LIVE_SALE_OCCURRENCES
        )
        self.live_daily_revenue = self._add(
            "live.daily_revenue", schemas.LIVE_DAILY_REVENUE
        )
        self.live_quality = self._add("live.quality", schemas.LIVE_QUALITY)
        self.live_retailer_loads = self._add(
            "live.retailer_loads", schemas.LIVE_RETAILER_LOADS
        )

    def layer(self, layer: str) -> dict[str, Table]:
        """Return the tables in a layer, keyed by unqualified name."""
        prefix = f"{layer}."
        return {
            name.removeprefix(prefix): table
            for name, table in self.tables.items()
            if name.startswith(prefix)
        }

    def create_layers(self, *layers: str) -> None:
        """Create any missing tables in the given layers."""
        tables = [table for layer in layers for table in self.layer(layer).values()]
        run_concurrently(self.spark, *(table.create for table in tables))

    def register_views(self) -> list[str]:
        """Register each existing table as a temporary view, such as `mart_fact_sales`, and return the view names."""
        views = {
            name.replace(".", "_"): table
            for name, table in self.tables.items()
            if table.exists()
        }
        for view, table in views.items():
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {view} AS {table.live_query()}"
            )
        return list(views)

    def progress_folder(self, stream_name: str) -> str:
        """Return a streaming job's checkpoint location. It must stay with the tables that the job writes."""
        return f"{self.root}/progress/{stream_name}"

    def _add(self, name: str, columns: schemas.ColumnTypes, **layout) -> Table:
        table_cls = KeyedTable if "key" in layout else Table
        self.tables[name] = table_cls(
            self.spark, f"{self.root}/{name.replace('.', '/')}", columns, **layout
        )
        return self.tables[name]
