"""DuckDB reference queries for the data quality jobs, run against the raw tables."""

from string import ascii_lowercase, ascii_uppercase

from trastienda.functions.sql import DOCUMENTS, parse_date_sql, normalize_key_sql

LANDING_VALIDATION_SQL = f"""
SELECT feed, count(*) AS records,
       count(doc ->> CASE feed WHEN 'balances' THEN 'account' WHEN 'stock' THEN 'product_id' ELSE 'id' END) AS accepted,
       count(*) - count(doc) AS unreadable, records - accepted - unreadable AS keyless
FROM {DOCUMENTS} GROUP BY feed
"""

PAYLOAD_FIELD_DRIFT_SQL = f"""
WITH RECURSIVE nodes(record_id, feed, pulled_at, path, node) AS (
    SELECT record_id, feed, pulled_at, CAST(NULL AS VARCHAR), doc FROM {DOCUMENTS} WHERE doc IS NOT NULL
    UNION ALL
    SELECT record_id, feed, pulled_at, concat_ws('.', path, name), json_extract(node, '/' || name)
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes))
SELECT feed, path, count(DISTINCT record_id) AS records,
       records / (SELECT count(doc) FROM {DOCUMENTS} WHERE feed = nodes.feed) AS share,
       min(pulled_at) AS first_seen, max(pulled_at) AS last_seen
FROM nodes WHERE json_type(node) NOT IN ('OBJECT', 'NULL') GROUP BY feed, path
"""

LOAD_HIGH_WATER_MARKS_SQL = f"""
WITH days AS (
    SELECT 'legacy' AS origin, {parse_date_sql("issueddate")} AS day FROM legacy_lines
    UNION ALL SELECT 'erp', {parse_date_sql("issueddate")} FROM erp_orders
    UNION ALL SELECT tab, CAST(read_at AS DATE) FROM stock_sheets WHERE tab IN ('PT', 'ME-MP'))
SELECT dataset, count(origin) AS row_count, count(origin) - count(day) AS undated_rows,
       min(day) AS first_day, max(day) AS last_day, last_day + 1 AS next_day,
       coalesce(next_day - first_day - count(DISTINCT day), 0) AS missing_days
FROM (SELECT unnest(['legacy', 'erp', 'PT', 'ME-MP']) AS dataset) LEFT JOIN days ON origin = dataset
GROUP BY dataset
"""

SKU_COVERAGE_AUDIT_SQL = f"""
WITH mentions AS (
    SELECT code AS spelling, 'erp' AS origin FROM erp_products
    UNION ALL SELECT variant_sku, 'store' FROM store_variants
    UNION ALL SELECT sku, 'stock' FROM stock_sheets
    UNION ALL SELECT items_product_sku, 'sales' FROM erp_order_lines
    UNION ALL SELECT items_product_sku, 'sales' FROM legacy_lines)
SELECT translate({normalize_key_sql("spelling")}, '{ascii_lowercase}', '{ascii_uppercase}') AS sku,
       bool_or(origin = 'erp') AS in_erp, bool_or(origin = 'store') AS in_store,
       bool_or(origin = 'stock') AS in_stock, bool_or(origin = 'sales') AS in_sales,
       count(*) FILTER (origin = 'erp') AS product_count, count(DISTINCT spelling) AS spellings
FROM mentions WHERE sku IS NOT NULL GROUP BY ALL
"""
