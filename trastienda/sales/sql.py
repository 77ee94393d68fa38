"""DuckDB reference queries that compute the expected output of the sales jobs from the raw tables."""

from trastienda.functions.sql import (
    parse_date_sql,
    month_start_sql,
    relation_label_sql,
    parse_price_sql,
)

_DAY = parse_date_sql("issueddate")
_AMOUNT = (
    "coalesce(round(CAST(items_quantity AS DECIMAL(20,8)) * items_unitprice, 2), 0)"
)
_RUN_DATES = ["2024-06-30", "2025-01-15", "2025-06-29", "2025-06-30"]

_BOOKED_LINES = """
SELECT salesinvoiceid, 'Factura' AS doctype_name, docnumber, customer_customerid, customer_name,
       customer_vatid, salesman_name, CAST(NULL AS VARCHAR) AS term_name, CAST(NULL AS VARCHAR) AS warehouse_name,
       totals_net, totals_vat, total_total, items_product_description, items_product_sku, items_quantity,
       items_unitprice, issueddate, sales_channel, booked_at
FROM erp_orders JOIN erp_order_lines ON docnumber = sale_order
"""

SALES_BACKFILL_SQL = f"SELECT * EXCLUDE (booked_at) FROM ({_BOOKED_LINES})"

LEGACY_SALES_REFRESH_SQL = """
SELECT DISTINCT *,
       CASE WHEN warehouse_name = 'Marketplace' THEN 'Marketplace'
            WHEN salesman_name ILIKE '%web%' THEN 'E-Commerce'
            WHEN doctype_name = 'Factura' THEN 'Mayorista'
            ELSE 'Tienda' END AS sales_channel
FROM legacy_lines
"""

SALES_HISTORY_SQL = f"({LEGACY_SALES_REFRESH_SQL}) UNION ALL ({SALES_BACKFILL_SQL})"

ERP_SALES = f"(SELECT *, items_product_sku AS sku, {_DAY} AS day, 'erp' AS source FROM ({SALES_BACKFILL_SQL}))"
_LEGACY_SALES = f"""(
    SELECT *, items_product_sku AS sku, {_DAY} AS day, 'legacy' AS source FROM ({LEGACY_SALES_REFRESH_SQL}))"""
_ALL_SALES = f"({_LEGACY_SALES} UNION ALL {ERP_SALES})"
SKU_SALES = f"(SELECT * FROM {_ALL_SALES} WHERE day IS NOT NULL AND sku IS NOT NULL)"


def _load_run_ctes(
    initial_sql: str, lookback_days: int, run_dates: list[str] = _RUN_DATES
) -> str:
    """Build the `mark_n`, `fetched_n` and `history_n` CTEs for each load run, starting from `initial_sql`."""
    ctes = [
        f"booked AS (SELECT *, {_DAY} AS day FROM ({_BOOKED_LINES}))",
        f"""history_0 AS (
            SELECT DISTINCT * REPLACE (coalesce(CAST(day AS VARCHAR), issueddate) AS issueddate)
            FROM (SELECT *, {_DAY} AS day FROM ({initial_sql})))""",
    ]
    for run, day in enumerate(run_dates, 1):
        ctes += [
            f"mark_{run} AS (SELECT max(day) AS mark FROM history_{run - 1})",
            f"""fetched_{run} AS (
                SELECT * EXCLUDE (booked_at) REPLACE (CAST(day AS VARCHAR) AS issueddate) FROM booked
                WHERE booked_at <= TIMESTAMP '{day} 12:00:00' AND day <= DATE '{day}'
                  AND coalesce(day > (FROM mark_{run}) - {lookback_days}, true))""",
            f"history_{run} AS (FROM history_{run - 1} UNION FROM fetched_{run})",
        ]
    return "WITH " + ",\n".join(ctes)


SALES_DAILY_LOAD_SQL = f"{_load_run_ctes(LEGACY_SALES_REFRESH_SQL, 0)} SELECT * EXCLUDE (day) FROM history_4"

_MERGED_IN_MAY = f"""
({LEGACY_SALES_REFRESH_SQL}) UNION ALL ({SALES_BACKFILL_SQL} WHERE booked_at <= TIMESTAMP '2025-05-31 12:00:00')
"""

# The merged rows are only left unnormalized if every load is a no-op.
SALES_HISTORY_CATCH_UP_SQL = f"""{_load_run_ctes(_MERGED_IN_MAY, 0, _RUN_DATES[-2:])},
idle AS (SELECT coalesce(mark >= DATE '{_RUN_DATES[-1]}', false) FROM mark_1)
SELECT * EXCLUDE (day) FROM history_2 WHERE NOT (FROM idle) UNION ALL FROM ({_MERGED_IN_MAY}) WHERE (FROM idle)
"""

DEDUPLICATED_SALES_HISTORY_SQL = f"""
SELECT * EXCLUDE (sku, day, source) FROM {_LEGACY_SALES}
ANTI JOIN {ERP_SALES} USING (day, customer_customerid, total_total)
UNION ALL {SALES_BACKFILL_SQL}
"""

SALES_LOOKBACK_LOAD_SQL = _load_run_ctes(
    f"{SALES_BACKFILL_SQL} WHERE false", 14
) + " UNION ALL ".join(
    f"""
    SELECT TIMESTAMP '{day} 12:00:00' AS run_at, (FROM mark_{run}) AS high_water_mark,
           (SELECT count(*) FROM history_{run - 1}) AS rows_before,
           (SELECT count(*) FROM fetched_{run}) AS rows_fetched,
           count(*) AS rows_added, count(*) FILTER (day <= (FROM mark_{run})) AS late_rows,
           (SELECT count(*) FROM history_{run}) AS rows_after
    FROM (FROM history_{run} EXCEPT FROM history_{run - 1})"""
    for run, day in enumerate(_RUN_DATES, 1)
)


def _units_matrix_sql(date_part: str, prefix: str, num_periods: int) -> str:
    pivot_columns = ", ".join(
        f"coalesce(sum(items_quantity) FILTER ({date_part}(day) = {period}), 0) AS {prefix}{period}"
        for period in range(1, num_periods + 1)
    )
    return f"""
    SELECT items_product_sku, CAST(year(day) AS INT) AS year, {pivot_columns}
    FROM {_LEGACY_SALES} WHERE day IS NOT NULL AND sku IS NOT NULL GROUP BY ALL"""


WEEKLY_SALES_BY_SKU_SQL = _units_matrix_sql("week", "w", 53)

MONTHLY_SALES_BY_SKU_SQL = _units_matrix_sql("month", "m", 12)

SALES_CSV_EXCHANGE_SQL = """
SELECT nullif(salesinvoiceid, '') AS salesinvoiceid, nullif(docnumber, '') AS docnumber,
       nullif(customer_name, '') AS customer_name, nullif(items_product_sku, '') AS items_product_sku,
       nullif(items_product_description, '') AS items_product_description, items_quantity, items_unitprice,
       nullif(issueddate, '') AS issueddate
FROM legacy_lines
"""

INVALID_SALES_DATES_SQL = f"""
SELECT source, salesinvoiceid, issueddate, if(coalesce(issueddate, '') = '', 'missing', 'unparsable') AS reason,
       count(*) AS line_count, coalesce(sum(items_quantity), 0) AS units
FROM {_ALL_SALES} WHERE day IS NULL GROUP BY ALL
"""

INVOICE_RECONCILIATION_SQL = f"""
WITH documents AS (SELECT sale_order, sum({_AMOUNT}) AS net, count(*) AS n FROM erp_order_lines GROUP BY ALL),
headers AS (SELECT *, count(*) OVER (PARTITION BY docnumber) AS sharing FROM erp_orders)
SELECT salesinvoiceid, coalesce(docnumber, sale_order) AS docnumber,
       CASE WHEN salesinvoiceid IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            WHEN sharing > 1 THEN 'shared_docnumber' WHEN totals_net IS NULL THEN 'no_total'
            WHEN abs(totals_net - net) > 1 THEN 'mismatch' END AS issue,
       totals_net, CAST(coalesce(net, 0) AS DECIMAL(28,2)) AS lines_net, coalesce(n, 0) AS line_count
FROM headers FULL JOIN documents ON docnumber = sale_order
WHERE issue IS NOT NULL
"""

ERP_MIGRATION_OVERLAP_SQL = f"""
SELECT old.salesinvoiceid, day, customer_customerid, total_total, count(*) AS erp_matches,
       min(new.salesinvoiceid) AS erp_invoice_id
FROM (SELECT DISTINCT salesinvoiceid, {_DAY} AS day, customer_customerid, total_total FROM legacy_lines) AS old
JOIN (SELECT *, {_DAY} AS day FROM erp_orders) AS new USING (day, customer_customerid, total_total)
GROUP BY ALL
"""

CHANNEL_REVENUE_MONTHLY_SQL = f"""
SELECT {month_start_sql("day")} AS month, sales_channel, count(*) AS invoices,
       CAST(coalesce(sum(totals_net), 0) AS DECIMAL(28,2)) AS net,
       CAST(coalesce(sum(totals_vat), 0) AS DECIMAL(28,2)) AS vat,
       CAST(coalesce(sum(total_total), 0) AS DECIMAL(28,2)) AS total
FROM (SELECT DISTINCT source, salesinvoiceid, issueddate, day, sales_channel, totals_net, totals_vat, total_total
      FROM {_ALL_SALES} WHERE day IS NOT NULL)
GROUP BY ALL
"""

SKU_REVENUE_CLASSES_SQL = f"""
WITH revenues AS (
    SELECT CAST(year(day) AS INT) AS year, sku, CAST(sum({_AMOUNT}) AS DECIMAL(28,2)) AS revenue
    FROM {SKU_SALES} GROUP BY ALL HAVING revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS running,
           sum(revenue) OVER (PARTITION BY year) AS total
    FROM revenues WINDOW best_first AS (PARTITION BY year ORDER BY revenue DESC, sku))
SELECT year, sku, revenue, revenue_rank, running / total AS cumulative_share,
       CASE WHEN running - revenue < 0.8 * total THEN 'A' WHEN running - revenue < 0.95 * total THEN 'B'
            ELSE 'C' END AS revenue_class
FROM ranked
"""

CATEGORY_BEST_SELLERS_SQL = f"""
WITH sold AS (
    SELECT {month_start_sql("day")} AS month, sku, sum(items_quantity) AS units
    FROM {SKU_SALES} GROUP BY ALL HAVING units > 0),
categories AS (
    SELECT code AS sku, {relation_label_sql("categ_id")} AS category FROM erp_products
    QUALIFY id = max(id) OVER (PARTITION BY code))
SELECT month, category,
       CAST(row_number() OVER (PARTITION BY month, category ORDER BY units DESC, sku) AS INT) AS sales_rank,
       sku, units, units / sum(units) OVER (PARTITION BY month, category) AS category_share
FROM sold LEFT JOIN categories USING (sku)
QUALIFY sales_rank <= 5
"""

SKU_WEEKLY_TREND_SQL = f"""
WITH weeks AS (
    SELECT sku, CAST(date_trunc('week', day) AS DATE) AS week_start, coalesce(sum(items_quantity), 0) AS units
    FROM {SKU_SALES} GROUP BY ALL)
SELECT sku, week_start, CAST(isoyear(week_start) AS INT) AS iso_year, CAST(week(week_start) AS INT) AS iso_week,
       units,
       (SELECT sum(units) FROM weeks WHERE sku = w.sku AND w.week_start - week_start BETWEEN 0 AND 21) / 4
           AS avg_4_weeks,
       coalesce((SELECT units FROM weeks WHERE sku = w.sku AND week_start = w.week_start - 364), 0)
           AS units_year_ago
FROM weeks AS w
"""

DISCOUNT_TO_LIST_PRICE_SQL = f"""
WITH quotes AS (SELECT variant_sku, pulled_at, {parse_price_sql("variant_price")} AS price FROM store_variants),
priced AS (
    SELECT *, (SELECT price FROM quotes WHERE price > 0 AND variant_sku = sku AND CAST(pulled_at AS DATE) <= day
               ORDER BY pulled_at DESC, price LIMIT 1) AS list_price
    FROM {ERP_SALES} WHERE items_quantity > 0 AND items_unitprice IS NOT NULL)
SELECT {month_start_sql("day")} AS month, sku, sum(items_quantity) AS units,
       sum(items_quantity * list_price) AS list_value, sum(items_quantity * items_unitprice) AS sold_value,
       sold_value / list_value AS price_ratio, count(*) FILTER (items_unitprice < list_price) AS discounted_lines
FROM priced WHERE list_price IS NOT NULL GROUP BY month, sku
"""
