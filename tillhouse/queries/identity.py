"""Entity resolution for dimension members with multiple ids, names or spellings."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import identity
from tillhouse.queries.sql_parts import plain, trim_sql, typed
from tillhouse.sources.snapshots import load

# Given `nodes(node)` and symmetric `links(node, other)`, label each node with the smallest id in its component.
_CONNECTED_COMPONENTS_CTES = """
    reach(node, root) AS (
        SELECT node, node FROM nodes
        UNION SELECT other, root FROM reach JOIN links USING (node) WHERE root < other),
    grouped AS (SELECT node, min(root) AS root FROM reach GROUP BY node)"""


def product_attribute_conflicts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find conflicting names, brands and categories for the same product id."""
    return identity.product_variants(load(spark, snapshot, "raw_sales"))


PRODUCT_ATTRIBUTE_CONFLICTS_SQL = f"""
    WITH {typed()}
    SELECT product_id, productname AS product_name, brand, category, count(*) AS row_count,
        min(inserted_at) AS first_seen, max(inserted_at) AS last_seen,
        count(*) OVER (PARTITION BY product_id) AS variants
    FROM typed WHERE product_id IS NOT NULL GROUP BY 1, 2, 3, 4 QUALIFY variants > 1"""


def product_identity_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Group the ids of relisted or renamed products, linked transitively by a shared name and brand."""
    return identity.product_groups(load(spark, snapshot, "raw_sales"))


PRODUCT_IDENTITY_GROUPS_SQL = f"""
    WITH RECURSIVE {typed()},
    nodes AS (SELECT DISTINCT product_id AS node FROM typed WHERE product_id IS NOT NULL),
    listings AS (
        SELECT DISTINCT product_id, productname, brand FROM typed
        WHERE {trim_sql("productname")} <> '' AND {trim_sql("brand")} <> ''),
    links AS (
        SELECT a.product_id AS node, b.product_id AS other FROM listings a JOIN listings b USING (productname, brand)),
    {_CONNECTED_COMPONENTS_CTES}
    SELECT node AS product_id, root AS group_id, count(*) OVER (PARTITION BY root) AS group_size FROM grouped"""


def retailer_group_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate warehouse revenue by business, grouping retailer ids that are linked by shared names."""
    raw_df, retailers_df, facts_df = (
        load(spark, snapshot, table)
        for table in ("raw_sales", "wh_retailer", "wh_fact")
    )
    return identity.revenue_by_business(raw_df, retailers_df, facts_df)


RETAILER_GROUP_REVENUE_SQL = f"""
    WITH RECURSIVE {typed()},
    names AS (
        SELECT retailer_id, nullif({plain("retailer_name")}, '') AS name FROM wh_retailer
        UNION SELECT retailer_id, nullif({plain("retailername")}, '') FROM typed WHERE retailer_id IS NOT NULL),
    nodes AS (SELECT DISTINCT retailer_id AS node FROM names),
    links AS (SELECT a.retailer_id AS node, b.retailer_id AS other FROM names a JOIN names b USING (name)),
    {_CONNECTED_COMPONENTS_CTES}
    SELECT root AS group_id, count(DISTINCT node) AS member_count, count(sale_id) AS sale_count,
        coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS revenue
    FROM grouped LEFT JOIN wh_fact ON node = retailer_id GROUP BY root"""


def location_spelling_groups(spark: SparkSession, snapshot: str) -> DataFrame:
    """Map misspelt locations, which add near-duplicates to both location dimensions, to a canonical spelling."""
    return identity.canonicalize_location_spellings(load(spark, snapshot, "raw_sales"))
