"""Warehouse maintenance queries: integrity checks, dormant dimension members, and missing or rejected sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.dimensions import DEFAULT_CALENDAR
from tillhouse.quality import deliveries, upkeep
from tillhouse.queries.sql_parts import (
    as_integer,
    as_price,
    divide_money_sql,
    build_ingest_ctes,
    typed,
)
from tillhouse.sources.snapshots import load, load_star

_DIMENSIONS = ("product", "retailer", "location", "channel")


def _union_per_dimension(template: str) -> str:
    return " UNION ALL ".join(template.format(dimension) for dimension in _DIMENSIONS)


def warehouse_integrity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find facts that violate the primary key or any of the five foreign keys, or have an incorrect unit price."""
    return upkeep.find_integrity_violations(
        load_star(spark, snapshot), DEFAULT_CALENDAR.days(spark)
    )


_ORPHAN_KEYS_SQL = """
    SELECT sale_id, '{0}_id' AS column_name, 'foreign_key' AS rule_name, {0}_id::VARCHAR AS stored_value
    FROM wh_fact ANTI JOIN wh_{0} USING ({0}_id) WHERE {0}_id IS NOT NULL"""
WAREHOUSE_INTEGRITY_SQL = f"""{_union_per_dimension(_ORPHAN_KEYS_SQL)}
    UNION ALL SELECT sale_id, 'date_id', 'foreign_key', date_id::VARCHAR FROM wh_fact
    WHERE year(date_id) NOT IN (2024, 2025)
    UNION ALL SELECT sale_id, 'unit_price', 'derived_value', unit_price::VARCHAR FROM wh_fact
    WHERE unit_price IS DISTINCT FROM {divide_money_sql("(total_amount * sign(quantity))", "abs(quantity)", 10, 2)}
    UNION ALL SELECT sale_id, 'sale_id', 'primary_key', sale_id::VARCHAR FROM wh_fact
    GROUP BY sale_id HAVING count(*) > 1"""


def dormant_members(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find products, retailers, locations and channels with no sales in the fact table since April 2025."""
    return upkeep.dormant_members(load_star(spark, snapshot), since=date(2025, 4, 1))


DORMANT_MEMBERS_SQL = _union_per_dimension(
    """
    SELECT '{0}_id' AS key_name, {0}_id AS member_id, {0}_name AS member_name, count(sale_id) AS sale_count,
        max(date_id) AS last_sale
    FROM wh_{0} LEFT JOIN wh_fact USING ({0}_id) GROUP BY 1, 2, 3 HAVING coalesce(last_sale < '2025-04-01', true)"""
)


def sale_number_gaps(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find ranges of sale IDs missing from both the warehouse and the raw table, which suggest data loss."""
    return upkeep.find_sale_number_gaps(
        load(spark, snapshot, "raw_sales"), load(spark, snapshot, "wh_fact")
    )


SALE_NUMBER_GAPS_SQL = f"""
    WITH {typed()}
    SELECT previous + 1 AS first_missing, sale_id - 1 AS last_missing, sale_id::HUGEINT - previous - 1 AS missing_count,
        if(missing_count > (SELECT count(*) FROM typed) + (SELECT count(*) FROM wh_fact), 'series_break', 'gap') AS kind
    FROM (SELECT sale_id, lag(sale_id) OVER (ORDER BY sale_id) AS previous
        FROM (SELECT sale_id FROM wh_fact UNION SELECT sale_id FROM typed))
    WHERE sale_id::HUGEINT - previous > 1"""


def outstanding_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find rejected sales for which no valid record was ever delivered, so senders can be asked to resend them."""
    return deliveries.find_outstanding_rejects(
        load(spark, snapshot, "feed_rows"), load(spark, snapshot, "wh_fact")
    )


OUTSTANDING_REJECTS_SQL = f"""
    WITH {build_ingest_ctes("feed_rows")}, numbered AS (SELECT *, {as_integer("saleid")} AS sale_id FROM screened)
    SELECT sale_id, nullif(saleid, ' ') AS saleid, {as_integer("retailerid")} AS retailer_id, source_file, line_no,
        concat_ws(',', if(date_ok, NULL, 'date'), if(quantity_ok, NULL, 'quantity'), if(price_ok, NULL, 'price'))
            AS failed_rules,
        {as_price("price")} AS amount, count(*) OVER w AS attempts
    FROM numbered ANTI JOIN wh_fact USING (sale_id)
    WINDOW w AS (PARTITION BY sale_id, if(sale_id IS NULL, (source_file, line_no), NULL))
    QUALIFY NOT bool_or(row_ok) OVER w AND row_number() OVER (w ORDER BY source_file DESC, line_no DESC) = 1"""
