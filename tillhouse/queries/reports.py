"""Revenue and price reports on the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import prices, revenue, sketches
from tillhouse.sources.snapshots import load, load_star, create_scratch_lake


def revenue_calendar_rollup(spark: SparkSession, snapshot: str) -> DataFrame:
    """Roll up sales, units and revenue by day, month, quarter and year, with a grand total."""
    return revenue.calendar_rollup(load(spark, snapshot, "wh_fact"))


REVENUE_CALENDAR_ROLLUP_SQL = """
    SELECT grain, date_trunc(nullif(grain, 'total'), date_id)::DATE AS period_start, count(*) AS sale_count,
        sum(quantity)::BIGINT AS units, sum(total_amount)::DECIMAL(22,2) AS revenue,
        sum(if(isodow(date_id) > 5, total_amount, 0))::DECIMAL(22,2) AS weekend_revenue
    FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year', 'total']) AS grain FROM wh_fact) GROUP BY 1, 2"""


def revenue_bridge(spark: SparkSession, snapshot: str) -> DataFrame:
    """Decompose year-on-year revenue change per category and month into volume, mix, price, gain and loss effects."""
    return revenue.year_on_year_bridge(
        load(spark, snapshot, "wh_fact"), load(spark, snapshot, "wh_product")
    )


REVENUE_BRIDGE_SQL = """
    WITH cents AS (
        SELECT product_id, (date_trunc('month', date_id) + to_years(ago))::DATE AS sale_month,
            sum(if(ago = 0, total_amount * 100, 0))::HUGEINT AS r, sum(if(ago = 0, quantity, 0)) AS q,
            sum(if(ago = 1, total_amount * 100, 0))::HUGEINT AS r0, sum(if(ago = 1, quantity, 0)) AS q0,
            q > 0 AND q0 > 0 AS stays
        FROM (SELECT *, unnest([0, 1]) AS ago FROM wh_fact) GROUP BY 1, 2),
    sums AS (
        SELECT sale_month, category, sum(r0) AS old, sum(r) AS new, sum(if(stays, r0, 0)) AS base,
            sum(if(stays, r, 0)) AS kept, sum(if(stays, q, 0)) AS units, sum(if(stays, q0, 0)) AS old_units,
            sum(if(stays, sign(r0) * ((2 * abs(r0) * q + q0) // (2 * q0)), 0)) AS b,
            if(old_units > 0, sign(base) * ((2 * abs(base) * units + old_units) // (2 * old_units)), 0) AS v,
            sum(if(NOT stays AND q > 0, r - r0, 0)) AS gained, sum(if(q <= 0, r - r0, 0)) AS lost
        FROM cents LEFT JOIN wh_product USING (product_id)
        WHERE sale_month BETWEEN (SELECT date_trunc('month', min(date_id)) + INTERVAL 1 YEAR FROM wh_fact)
            AND (SELECT max(date_id) FROM wh_fact)
        GROUP BY 1, 2)
    SELECT sale_month, category, COLUMNS(* EXCLUDE (sale_month, category))::DECIMAL(24,0) * 0.01 FROM (
        SELECT sale_month, category, old AS last_year_revenue, new AS revenue, v - base AS volume_effect,
            b - v AS mix_effect, kept - b AS price_effect, gained AS gained_effect, lost AS lost_effect
        FROM sums)"""


def revenue_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Aggregate revenue and active retailers by category, channel and location, with all subtotals."""
    return revenue.build_sales_cube(load_star(spark, snapshot))


REVENUE_CUBE_SQL = """
    SELECT grouping(category) = 1 AS all_categories, grouping(channel_name) = 1 AS all_channels,
        grouping(location_name) = 1 AS all_locations, category, channel_name, location_name, count(*) AS sale_count,
        sum(total_amount)::DECIMAL(22,2) AS revenue, count(DISTINCT retailer_id) AS retailers
    FROM wh_fact LEFT JOIN wh_product USING (product_id) LEFT JOIN wh_channel USING (channel_id)
    LEFT JOIN wh_location USING (location_id)
    GROUP BY CUBE (category, channel_name, location_name) HAVING count(*) > 0"""


def top_products_by_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top five products by revenue for each category and month."""
    return revenue.rank_top_products(
        load(spark, snapshot, "wh_fact"), load(spark, snapshot, "wh_product")
    )


TOP_PRODUCTS_BY_CATEGORY_SQL = """
    SELECT sale_month, category,
        row_number() OVER (PARTITION BY sale_month, category ORDER BY revenue DESC, product_id)::INT AS rank_no,
        product_id, product_name, revenue, units
    FROM (SELECT date_trunc('month', date_id)::DATE AS sale_month, product_id,
            sum(total_amount)::DECIMAL(22,2) AS revenue, sum(quantity)::BIGINT AS units
        FROM wh_fact GROUP BY 1, 2) LEFT JOIN wh_product USING (product_id)
    QUALIFY rank_no <= 5"""


def retailer_monthly_growth(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compare each retailer's monthly revenue with the previous month and the same month a year earlier."""
    return revenue.retailer_growth(load(spark, snapshot, "wh_fact"))


RETAILER_MONTHLY_GROWTH_SQL = """
    WITH sold AS (
        SELECT retailer_id, date_trunc('month', date_id)::DATE AS sale_month, sum(total_amount) AS amount
        FROM wh_fact GROUP BY 1, 2),
    months AS (
        SELECT retailer_id,
            unnest(generate_series(min(sale_month), max(sale_month), INTERVAL 1 MONTH))::DATE AS sale_month
        FROM sold GROUP BY retailer_id)
    SELECT retailer_id, sale_month, coalesce(amount, 0)::DECIMAL(22,2) AS revenue,
        lag(revenue) OVER w AS previous_revenue, lag(revenue, 12) OVER w AS last_year_revenue,
        CASE WHEN previous_revenue > 0 THEN (revenue - previous_revenue)::DOUBLE / previous_revenue::DOUBLE END
            AS growth
    FROM months LEFT JOIN sold USING (retailer_id, sale_month)
    WINDOW w AS (PARTITION BY retailer_id ORDER BY sale_month)"""


def product_rolling_revenue(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each product's daily revenue with rolling 7-day, rolling 28-day and year-to-date totals."""
    return revenue.rolling_revenue(load(spark, snapshot, "wh_fact"))


PRODUCT_ROLLING_REVENUE_SQL = """
    SELECT *,
        (sum(revenue) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(22,2) AS revenue_7d,
        (sum(revenue) OVER (w RANGE INTERVAL 27 DAYS PRECEDING))::DECIMAL(22,2) AS revenue_28d,
        (sum(revenue) OVER (PARTITION BY product_id, year(date_id) ORDER BY date_id))::DECIMAL(22,2) AS revenue_ytd
    FROM (SELECT product_id, date_id, sum(total_amount)::DECIMAL(22,2) AS revenue FROM wh_fact GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY product_id ORDER BY date_id)"""


def product_abc_classes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank products by revenue and assign ABC classes by cumulative revenue share."""
    return revenue.abc_classes(load(spark, snapshot, "wh_fact"))


PRODUCT_ABC_CLASSES_SQL = """
    WITH ranked AS (
        SELECT *, row_number() OVER w AS rank_no, sum(revenue) OVER w AS reached, sum(revenue) OVER () AS whole
        FROM (SELECT product_id, sum(total_amount)::DECIMAL(22,2) AS revenue FROM wh_fact GROUP BY 1)
        WHERE revenue > 0 WINDOW w AS (ORDER BY revenue DESC, product_id))
    SELECT product_id, revenue, rank_no, reached::DOUBLE / whole::DOUBLE AS cumulative_share,
        CASE WHEN (reached - revenue) * 100 < whole * 80 THEN 'A' WHEN (reached - revenue) * 100 < whole * 95 THEN 'B'
            ELSE 'C' END AS abc_class
    FROM ranked"""


def retailer_silent_spells(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find gaps of two weeks or more in each retailer's sales, which often indicate missing input files."""
    return revenue.find_inactive_periods(load(spark, snapshot, "wh_fact"))


RETAILER_SILENT_SPELLS_SQL = """
    WITH days AS (
        SELECT retailer_id,
            unnest(generate_series(min(date_id), (SELECT max(date_id) FROM wh_fact), INTERVAL 1 DAY))::DATE AS date_id
        FROM wh_fact GROUP BY retailer_id),
    silent AS (
        SELECT *, date_id - (row_number() OVER (PARTITION BY retailer_id ORDER BY date_id))::INT AS spell
        FROM days ANTI JOIN wh_fact USING (retailer_id, date_id))
    SELECT retailer_id, min(date_id) AS first_day, max(date_id) AS last_day, count(*)::INT AS silent_days,
        max(date_id) = (SELECT max(date_id) FROM wh_fact) AS ongoing
    FROM silent GROUP BY retailer_id, spell HAVING count(*) >= 14"""


def unit_price_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find sales whose unit price is far from the product's median, which row-level validation cannot detect."""
    return prices.find_price_outliers(load(spark, snapshot, "wh_fact"))


UNIT_PRICE_OUTLIERS_SQL = """
    WITH priced AS (SELECT sale_id, product_id, unit_price FROM wh_fact WHERE unit_price > 0),
    medians AS (
        SELECT product_id, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price FROM priced
        GROUP BY product_id HAVING count(*) >= 10)
    SELECT priced.*, median_price, if(unit_price > median_price, 'high', 'low') AS direction
    FROM priced JOIN medians USING (product_id) WHERE unit_price > 3 * median_price OR 3 * unit_price < median_price"""


def price_elasticity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return prices.estimate_elasticities(
        load(spark, snapshot, "wh_fact"), load(spark, snapshot, "wh_product")
    )


PRICE_ELASTICITY_SQL = """
    WITH centred AS (
        SELECT product_id, ln(unit_price) - avg(ln(unit_price)) OVER w AS x,
            ln(quantity) - avg(ln(quantity)) OVER w AS y,
            min(unit_price) OVER w < max(unit_price) OVER w AS varies
        FROM wh_fact WHERE quantity > 0 AND unit_price > 0 WINDOW w AS (PARTITION BY product_id))
    SELECT category, count(*) AS sale_count, count(DISTINCT product_id) AS product_count,
        CASE WHEN bool_or(varies) THEN sum(x * y) / sum(x * x) END AS elasticity
    FROM centred LEFT JOIN wh_product USING (product_id) GROUP BY category"""


def monthly_price_index(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute a monthly price index that controls for changes in product mix."""
    return prices.price_index(load(spark, snapshot, "wh_fact"))


def approx_amount_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the median and upper quantiles of sale amounts per category and channel."""
    return sketches.amount_quantiles(
        load(spark, snapshot, "wh_fact"), load(spark, snapshot, "wh_product")
    )


def approx_active_members(spark: SparkSession, snapshot: str) -> DataFrame:
    """Store sketches per channel and month, and estimate distinct product and retailer counts from them alone."""
    lake = create_scratch_lake(spark)
    lake.monthly_activity.replace(
        sketches.monthly_activity(load(spark, snapshot, "wh_fact"))
    )
    return sketches.estimate_active_members(lake.monthly_activity.read())
