"""Register the raw table, the staging view and the mart as persistent views in the Spark catalog.

Each view resolves the latest version of its table, so later writes are visible without republishing. A metastore
persists the views automatically. For sessions without one, the DDL is also saved in the lake as a script that
`attach_catalog` or `spark-sql -i` can run.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit

from tillhouse.lake import Lake
from tillhouse.operators.columns import aggregate_columns, union_all
from tillhouse.plans.staging import build_staging_query
from tillhouse.sources import files

STAGING_VIEW = "staging.stg_sales"
# Maps each catalog view name to its lake table.
_TABLES = {
    "raw.sales": "raw.sales",
    "analytics.dim_product": "mart.dim_product",
    "analytics.dim_location": "mart.dim_location",
    "analytics.fact_sales": "mart.fact_sales",
}
_STATEMENT_SEPARATOR = ";\n"


def publish_catalog(lake: Lake, prefix: str = "") -> None:
    """Create the raw, staging and analytics schemas if they do not exist, and create or replace their views.

    `prefix` is prepended to each schema name so that multiple lakes can share one catalog.
    """
    # Use a fully qualified root so the DDL does not depend on the working directory.
    lake = Lake(lake.spark, unquote(files.get_qualified_uri(lake.spark, lake.root)))
    queries = {}
    for name, table in _TABLES.items():
        lake.tables[table].create()
        queries[name] = lake.tables[table].live_query()
    queries[STAGING_VIEW] = build_staging_query(f"SELECT * FROM {prefix}raw.sales")

    schemas = dict.fromkeys(name.partition(".")[0] for name in queries)
    catalog_dir = f"{lake.root}/catalog"
    statements = [
        f"CREATE SCHEMA IF NOT EXISTS {prefix}{name} LOCATION '{catalog_dir}/{name}'"
        for name in schemas
    ]
    for name, query in queries.items():
        kind = "view" if name == STAGING_VIEW else "table"
        statements.append(
            f"CREATE OR REPLACE VIEW {prefix}{name} TBLPROPERTIES (kind = '{kind}') AS {query}"
        )
    version = len(_list_catalog_scripts(lake)) + 1
    files.create_text(
        lake.spark,
        f"{catalog_dir}/{version:06d}.sql",
        _STATEMENT_SEPARATOR.join([*statements, ""]),
    )
    attach_catalog(lake)


def attach_catalog(lake: Lake) -> None:
    """Run the latest published catalog script in the lake's Spark session. No-op if none has been published."""
    for script in _list_catalog_scripts(lake)[-1:]:
        for statement in files.read_text(
            lake.spark, f"{lake.root}/catalog/{script}"
        ).split(_STATEMENT_SEPARATOR)[:-1]:
            lake.spark.sql(statement)


def describe_catalog(
    spark: SparkSession, prefix: str = "", leave_out: Collection[str] = ()
) -> DataFrame:
    """Return the data type, row count and null count of each published column, reading only through the catalog."""

    def describe_relation(name: str) -> DataFrame:
        df = spark.table(prefix + name)
        kind = spark.sql(f"SHOW TBLPROPERTIES {prefix}{name} (kind)").first().value
        metrics = {
            column: {
                "relation_kind": lit(kind),
                "data_type": lit(data_type),
                "row_count": count("*"),
                "null_count": count_if(isnull(column)),
            }
            for column, data_type in df.dtypes
            if column not in leave_out
        }
        return aggregate_columns(df, [], metrics).select(
            lit(name).alias("relation_name"), "*"
        )

    return union_all(map(describe_relation, [*_TABLES, STAGING_VIEW]))


def _list_catalog_scripts(lake: Lake) -> list[str]:
    return sorted(
        name
        for name in files.list_names(lake.spark, f"{lake.root}/catalog")
        if name.endswith(".sql")
    )
