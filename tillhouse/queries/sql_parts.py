"""DuckDB expressions and common table expressions (CTEs) shared across queries."""

from tillhouse.schemas import FIELDS

RUN_TIME_SQL = "TIMESTAMPTZ '2026-01-05 00:00:00+00'"
FIELD_LIST = ", ".join(FIELDS)
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def format_per_field(template: str, separator: str = ", ") -> str:
    """Format the template with each feed field's `{name}` and 1-based position `{n}`, and join the results."""
    return separator.join(
        template.format(name=name, n=n) for n, name in enumerate(FIELDS, 1)
    )


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def plain(expr: str) -> str:
    return f"translate({trim_sql(expr)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def as_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"(CASE WHEN regexp_full_match({trim_sql(expr)}, '[+-]?[0-9]+') THEN try_cast({trim_sql(expr)} AS {sql_type}) END)"


def as_number(expr: str) -> str:
    return f"""(CASE WHEN NOT regexp_full_match({expr}, '{NUMBER_PATTERN}') THEN NULL
        WHEN abs(try_cast({expr} AS DOUBLE)) < 0.001 THEN 0 ELSE try_cast({expr} AS DECIMAL(12,2)) END)"""


def as_price(expr: str) -> str:
    return as_number(trim_sql(f"replace({expr}, 'USD', '')"))


def as_date(expr: str, month_day_pattern: str = "[0-9][0-9]?") -> str:
    return f"""(CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}(-{month_day_pattern}-|/{month_day_pattern}/){month_day_pattern}')
        AND {expr} NOT LIKE '0000%' THEN try_strptime(replace({expr}, '/', '-'), '%Y-%m-%d')::DATE END)"""


def as_utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def divide_money_sql(amount: str, quantity: str, precision: int, scale: int) -> str:
    """Divide with integer arithmetic, rounding half away from zero, because DuckDB divides decimals as doubles."""
    scaled_amount = f"(abs({amount}) * 100)::HUGEINT * {10 ** (scale - 2)}"
    scaled_quotient = f"sign({amount}) * ((2 * {scaled_amount} + {quantity}) // (2 * nullif({quantity}, 0)::HUGEINT))"
    return f"try_cast(({scaled_quotient})::DECIMAL(24,0) * {10**-scale:.{scale}f} AS DECIMAL({precision},{scale}))"


def validate_rows_sql(relation: str) -> str:
    """Build a subquery that adds the `date_ok`, `quantity_ok`, `price_ok` and `row_ok` validation flags."""
    return f"""(SELECT *, date_ok AND quantity_ok AND price_ok AS row_ok FROM (SELECT *,
        {as_date("saledate")} IS NOT NULL AS date_ok,
        coalesce(regexp_full_match({trim_sql("quantity")}, '[0-9]+') AND {as_integer("quantity", "INT")} > 0, false)
            AS quantity_ok,
        coalesce(CASE WHEN {trim_sql("price")} LIKE '%USD' THEN {as_price("price")}
            ELSE {as_number(trim_sql("price"))} END > 0, false) AS price_ok
        FROM {relation}))"""


def cleaned(relation: str) -> str:
    """Build a subquery that applies all cleaning rules."""
    return f"""(SELECT * REPLACE ({trim_sql("replace(price, 'USD', '')")} AS price,
            coalesce(CASE WHEN saledate LIKE '%/%' THEN {as_date("saledate")}::VARCHAR END, saledate) AS saledate)
        FROM (SELECT * REPLACE ({format_per_field("nullif({name}, ' ') AS {name}")})
            FROM (SELECT * REPLACE (coalesce(location, 'Unknown') AS location) FROM {relation})))"""


def cell_at(index: str) -> str:
    """Build an expression that unquotes the CSV field `cells[index]` and maps null markers to NULL."""
    unquoted = f"""if(cells[{index}] LIKE '"%', replace(cells[{index}][2:-2], '""', '"'), cells[{index}])"""
    return f"CASE WHEN {unquoted} NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN {unquoted} END"


_CELL_PATTERN = '("([^"]|"")*"|[^",][^,]*|)'
SPLIT_LINES_CTE = f"""
    split_lines AS (
        SELECT *, CASE WHEN regexp_full_match(line_text || ',', '({_CELL_PATTERN},)+')
                THEN regexp_extract_all(line_text || ',', '{_CELL_PATTERN},', 1) END AS written,
            first(written) OVER w AS header
        FROM inbox_lines WINDOW w AS (PARTITION BY source_file ORDER BY line_no)
        QUALIFY row_number() OVER w > 1 AND {trim_sql("line_text")} <> '')"""
CSV_SCAN_CTES = f"""{SPLIT_LINES_CTE},
    scanned AS (
        SELECT source_file, line_no, {format_per_field(cell_at("{n}") + " AS {name}")},
            CASE WHEN cells IS NULL THEN line_text END AS bad_line
        FROM (SELECT *, CASE WHEN len(written) = 12 THEN written END AS cells FROM split_lines)),
    well_formed AS (SELECT * EXCLUDE (bad_line) FROM scanned WHERE bad_line IS NULL)"""


def build_ingest_ctes(relation: str, always_clean: bool = False) -> str:
    """Build the `screened` (rows with validation flags after any cleaning) and `ingested` (resulting raw rows) CTEs."""
    return f"""
    to_clean AS (SELECT DISTINCT source_file FROM {validate_rows_sql(relation)} WHERE {always_clean} OR NOT row_ok),
    prepared AS (
        SELECT * FROM {cleaned(relation)} SEMI JOIN to_clean USING (source_file)
        UNION ALL SELECT * FROM {relation} ANTI JOIN to_clean USING (source_file)),
    screened AS (SELECT * FROM {validate_rows_sql("prepared")}),
    ingested AS (
        SELECT row_number() OVER (ORDER BY source_file, line_no) AS src_pos, {FIELD_LIST},
            {RUN_TIME_SQL} AS inserted_at, source_file AS batch_id, source_file
        FROM (SELECT * FROM screened WHERE row_ok
            QUALIFY row_number() OVER (PARTITION BY source_file, saleid ORDER BY line_no) = 1))"""


def mart(raw_table: str = "raw_sales", price_pattern: str = "[0-9]+(USD)?") -> str:
    """Build the `converted`, `staged` and `mart_fact` CTEs."""
    return f"""
    converted AS (
        SELECT src_pos, {as_integer("saleid")} AS sale_id, {as_integer("productid")} AS product_id,
            productname AS product_name, brand, category, {as_integer("retailerid")} AS retailer_id,
            retailername AS retailer_name, channel, coalesce(nullif(location, ''), 'Unknown') AS location,
            CASE WHEN regexp_full_match(quantity, '-?[0-9]+') THEN try_cast(quantity AS INT) END AS quantity,
            CASE WHEN regexp_full_match(price, '{price_pattern}') THEN {as_price("price")} END AS price,
            {as_date("saledate", "[0-9][0-9]")} AS sale_date, batch_id, source_file, inserted_at
        FROM {raw_table}),
    staged AS (
        SELECT * REPLACE (CASE WHEN quantity > 0 THEN quantity END AS quantity) FROM converted c
        WHERE sale_id IS NOT NULL AND product_id IS NOT NULL AND retailer_id IS NOT NULL
            AND c.quantity IS NOT NULL AND price IS NOT NULL AND sale_date IS NOT NULL),
    mart_fact AS (
        SELECT *, md5(location) AS location_id, md5(channel) AS channel_id, sale_date AS date_id,
            {divide_money_sql("price", "quantity", 25, 13)} AS unit_price, price AS total_amount
        FROM staged WHERE channel IS NOT NULL)"""


def typed(raw_table: str = "raw_sales") -> str:
    """Build the `typed` CTE, which adds parsed, typed columns to the raw rows."""
    return f"""
    typed AS (
        SELECT *, {divide_money_sql("amount", "units", 10, 2)} AS unit_price FROM (
            SELECT *, {as_integer("saleid")} AS sale_id, {as_integer("productid")} AS product_id,
                {as_integer("retailerid")} AS retailer_id, {as_integer("quantity", "INT")} AS units,
                {as_price("price")} AS amount, {as_date("saledate")} AS date_id
            FROM {raw_table}))"""


def warehouse(
    raw_table: str = "raw_sales", from_empty: bool = False, sales_filter: str = "true"
) -> str:
    """Build the CTEs for one warehouse load: the four refreshed `dim_*` tables, `faulted` and `new_facts`."""

    def select_existing(table: str) -> str:
        return f"(SELECT * FROM {table} WHERE NOT {from_empty})"

    def build_upsert_ctes(dim: str, attributes: str) -> str:
        return f"""
    latest_{dim} AS (
        SELECT {dim}_id, {dim}name AS {dim}_name{attributes} FROM typed
        WHERE {dim}_id IS NOT NULL AND {dim}name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {dim}_id ORDER BY inserted_at DESC, src_pos DESC) = 1),
    dim_{dim} AS (
        SELECT * FROM {select_existing(f"wh_{dim}")} ANTI JOIN latest_{dim} USING ({dim}_id)
        UNION ALL SELECT n.*, coalesce(o.created_at, {RUN_TIME_SQL}), {RUN_TIME_SQL}
        FROM latest_{dim} n LEFT JOIN {select_existing(f"wh_{dim}")} o USING ({dim}_id))"""

    def build_surrogate_key_cte(dim: str, predicate: str) -> str:
        existing_rows = select_existing(f"wh_{dim}")
        return f"""
    dim_{dim} AS (
        SELECT * FROM {existing_rows}
        UNION ALL SELECT (SELECT coalesce(max({dim}_id), 0) FROM {existing_rows}) + row_number() OVER (ORDER BY {dim}),
            {dim}, {RUN_TIME_SQL}, {RUN_TIME_SQL}
        FROM (SELECT {dim} FROM typed WHERE {predicate} EXCEPT SELECT {dim}_name FROM {existing_rows}))"""

    return f"""{typed(raw_table)}, {build_upsert_ctes("product", ", brand, category")}, {build_upsert_ctes("retailer", "")},
    {build_surrogate_key_cte("location", "location <> ''")}, {build_surrogate_key_cte("channel", "channel IS NOT NULL")},
    faulted AS (
        SELECT *, CASE
            WHEN sale_id IS NULL THEN 'sale_id'
            WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dim_product)
                OR retailer_id IS NULL OR retailer_id NOT IN (SELECT retailer_id FROM dim_retailer)
                THEN 'product_or_retailer'
            WHEN channel IS NULL THEN 'channel'
            WHEN coalesce(location, '') = '' THEN 'location'
            WHEN coalesce(units, 0) <= 0 THEN 'quantity'
            WHEN unit_price IS NULL THEN 'price'
            WHEN date_id IS NULL OR year(date_id) NOT IN (2024, 2025) THEN 'date' END AS fault
        FROM typed ANTI JOIN {select_existing("wh_fact")} USING (sale_id) WHERE {sales_filter}),
    keyed AS (
        SELECT sale_id, product_id, retailer_id, location_id, channel_id, date_id, units AS quantity, unit_price,
            amount AS total_amount, fault, inserted_at, src_pos
        FROM faulted JOIN dim_location ON location = location_name JOIN dim_channel ON channel = channel_name),
    traced_facts AS (
        SELECT * EXCLUDE (fault, inserted_at) FROM keyed WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY inserted_at, src_pos) = 1),
    new_facts AS (SELECT * EXCLUDE (src_pos) FROM traced_facts)"""
