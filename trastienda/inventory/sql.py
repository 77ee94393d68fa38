"""DuckDB reference queries that compute the expected output of the inventory jobs from the raw tables."""

from trastienda.catalog.sql import LATEST_PULL
from trastienda.functions.sql import (
    feed_records,
    normalize_key_sql,
    relation_label_sql,
    parse_tag_list_sql,
)
from trastienda.sales.sql import ERP_SALES

_FINISHED = {
    "fv_stock": "FV/Stock",
    "melif_stock": "MELIF/Stock",
    "fv_e_commerce": "FV/E-Commerce",
    "fv_ml_stock": "FV/ML/Stock",
    "js_stock": "JS/Stock",
}
_MATERIALS = {
    "fv_materias": "FV/Materias Primas y Envases",
    "js_materias": "JS/Materia Prima y Envases",
}
_WAREHOUSES = [*_FINISHED, *_MATERIALS]

FINISHED_SNAPSHOTS = f"""
SELECT DISTINCT sku, {", ".join(_FINISHED)}, CAST(read_at AS DATE) AS date FROM stock_sheets WHERE tab = 'PT'
"""
MATERIALS_SNAPSHOTS = f"""
SELECT DISTINCT sku, {", ".join(_MATERIALS)}, CAST(read_at AS DATE) AS date FROM stock_sheets WHERE tab = 'ME-MP'
"""

STOCK_CELLS = f"""(
    SELECT sku, read_at, warehouse, stock FROM stock_sheets
    UNPIVOT (stock FOR warehouse IN ({", ".join(_WAREHOUSES)})) WHERE sku IS NOT NULL)"""

_LEVELS = f"(SELECT sku, warehouse, CAST(read_at AS DATE) AS date, min(stock) AS level FROM {STOCK_CELLS} GROUP BY ALL)"

_STOCK_DATE = "(SELECT CAST(max(read_at) AS DATE) FROM stock_sheets)"

STOCK_ON_HAND = f"""(
    SELECT sku, {" + ".join(f"coalesce(min({name}), 0)" for name in _WAREHOUSES)} AS on_hand
    FROM stock_sheets WHERE sku IS NOT NULL AND CAST(read_at AS DATE) = {_STOCK_DATE} GROUP BY sku)"""


def _stockout_report(
    snapshots_sql: str,
    warehouses: dict[str, str],
    unlisted_filter: str,
    row_filter: str,
) -> str:
    return f"""
    WITH history AS ({snapshots_sql}),
    products AS (
        SELECT code, nullif({relation_label_sql("categ_id")}, 'Global') AS category,
               {parse_tag_list_sql("all_product_tag_ids")}[1] AS tag
        FROM erp_products),
    completed AS (
        SELECT sku, date, category, [{", ".join(warehouses)}] AS stocks FROM history LEFT JOIN products ON sku = code
        UNION ALL
        SELECT code, unnest((SELECT list(DISTINCT date) FROM history)), category, {[0] * len(warehouses)}
        FROM products AS product WHERE NOT EXISTS (FROM history WHERE sku = code) AND ({unlisted_filter})),
    cells AS (
        SELECT date, category, unnest({list(warehouses.values())}) AS warehouse, unnest(stocks) AS stock
        FROM completed WHERE {row_filter})
    SELECT 100 * count(*) FILTER (stock <= 0) / count(*) AS stockout_pct, warehouse, date, category
    FROM (FROM cells WHERE category IS NOT NULL UNION ALL SELECT * REPLACE ('Global' AS category) FROM cells)
    GROUP BY ALL"""


FINISHED_STOCKOUT_REPORT_SQL = _stockout_report(
    FINISHED_SNAPSHOTS,
    _FINISHED,
    "tag = 1",
    f"sku IN (SELECT variant_sku FROM {LATEST_PULL} WHERE status = 'active')",
)

MATERIALS_STOCKOUT_REPORT_SQL = _stockout_report(
    MATERIALS_SNAPSHOTS,
    _MATERIALS,
    "tag = 2 OR tag = 3 AND NOT EXISTS (FROM products WHERE tag = 2 AND code = product.code)",
    "true",
)

STOCKOUT_SPELLS_SQL = f"""
WITH days AS (
    SELECT *, count(*) FILTER (level > 0) OVER in_time AS spell, lead(date) OVER in_time AS next_day
    FROM {_LEVELS} WINDOW in_time AS (PARTITION BY sku, warehouse ORDER BY date))
SELECT sku, warehouse, min(date) AS first_day, max(date) AS last_day, count(*) AS observed_days,
       last(next_day ORDER BY date) AS restocked_on
FROM days WHERE level <= 0 GROUP BY sku, warehouse, spell
"""

STOCK_MOVEMENTS_SQL = f"""
SELECT warehouse, date, count(*) AS skus, sum(level) AS on_hand,
       coalesce(sum(change) FILTER (change > 0), 0) AS inflow, coalesce(-sum(change) FILTER (change < 0), 0) AS outflow
FROM (SELECT *, level - lag(level) OVER (PARTITION BY sku, warehouse ORDER BY date) AS change FROM {_LEVELS})
GROUP BY ALL
"""

STOCK_DAYS_OF_COVER_SQL = f"""
SELECT sku, on_hand, coalesce(sum(items_quantity), 0) AS units_28_days,
       if(units_28_days > 0, 28 * greatest(on_hand, 0) / units_28_days, NULL) AS days_of_cover
FROM {STOCK_ON_HAND}
LEFT JOIN (FROM {ERP_SALES} WHERE day BETWEEN {_STOCK_DATE} - 27 AND {_STOCK_DATE}) USING (sku)
GROUP BY sku, on_hand
"""

MAIN_LEVELS = """(
    SELECT sku, CAST(read_at AS DATE) AS day, min(fv_stock) AS level FROM stock_sheets
    WHERE tab = 'PT' AND sku IS NOT NULL AND fv_stock IS NOT NULL GROUP BY ALL)"""

STOCKOUT_LOST_SALES_SQL = f"""
SELECT sku, count(DISTINCT day) FILTER (level > 0) AS days_in, count(DISTINCT day) FILTER (level <= 0) AS days_out,
       coalesce(sum(items_quantity) FILTER (level > 0), 0) AS units_in,
       coalesce(sum(items_quantity) FILTER (level <= 0), 0) AS units_out,
       greatest(0, units_in * days_out - units_out * days_in) / nullif(days_in, 0) AS lost_units
FROM {MAIN_LEVELS} LEFT JOIN (FROM {ERP_SALES} WHERE items_quantity > 0) USING (sku, day)
GROUP BY sku HAVING days_out > 0
"""

STORE_STOCK_MISMATCH_SQL = f"""
WITH sheet AS (FROM stock_sheets WHERE tab = 'PT' QUALIFY read_at = max(read_at) OVER ())
SELECT variant_id, variant_sku AS sku, variant_inventory_quantity AS store_quantity,
       min(fv_e_commerce) AS sheet_quantity,
       CASE WHEN sheet_quantity IS NULL THEN 'not_in_sheet'
            WHEN store_quantity > 0 AND sheet_quantity <= 0 THEN 'oversold'
            WHEN store_quantity <= 0 AND sheet_quantity > 0 THEN 'hidden_stock' END AS issue
FROM {LATEST_PULL} LEFT JOIN sheet ON {normalize_key_sql("variant_sku")} = {normalize_key_sql("sheet.sku")}
WHERE status = 'active' GROUP BY 1, 2, 3 HAVING issue IS NOT NULL
"""

STOCK_BY_LOCATION_SQL = f"""
WITH lots AS (
    SELECT doc ->> 'internal_reference' AS internal_reference, doc ->> 'product_id' AS product_id,
           doc ->> 'tags' AS tags,
           replace(replace(doc ->> 'location', 'Fundo Verde', 'FV'), 'Jardín Sur', 'JS') AS location,
           CAST(doc ->> 'quantity' AS DOUBLE) AS quantity
    FROM {feed_records("stock")} WHERE (internal_reference || product_id || tags || location) IS NOT NULL)
SELECT internal_reference, product_id, tags, location, coalesce(sum(quantity), 0) AS quantity
FROM (SELECT DISTINCT internal_reference, product_id, tags,
             unnest((SELECT list(DISTINCT location) FROM lots)) AS location FROM lots)
LEFT JOIN lots USING (internal_reference, product_id, tags, location) GROUP BY ALL
"""

STOCK_SHEET_DISCREPANCIES_SQL = f"""
WITH lots AS (
    SELECT doc ->> 'internal_reference' AS sku, CAST(doc ->> 'quantity' AS DOUBLE) AS quantity,
           replace(replace(doc ->> 'location', 'Fundo Verde', 'FV'), 'Jardín Sur', 'JS') AS location
    FROM {feed_records("stock")} WHERE pulled_at = (SELECT max(pulled_at) FROM api_records WHERE feed = 'stock')),
cells AS (
    SELECT sku, warehouse, min(stock) AS level
    FROM (FROM stock_sheets QUALIFY read_at = max(read_at) OVER (PARTITION BY tab))
    UNPIVOT (stock FOR warehouse IN ({", ".join(_WAREHOUSES)}))
    WHERE sku IS NOT NULL AND tab = if(warehouse IN {tuple(_FINISHED)}, 'PT', 'ME-MP') GROUP BY ALL)
SELECT sku, location, level AS sheet_quantity, coalesce(sum(quantity), 0) AS erp_quantity
FROM (SELECT *, (MAP {_FINISHED | _MATERIALS})[warehouse] AS location FROM cells)
LEFT JOIN lots USING (sku, location)
GROUP BY sku, location, level HAVING abs(sheet_quantity - erp_quantity) > 0.001
"""

UNLISTED_PRODUCTS_SQL = f"""
WITH tagged AS (
    SELECT code, {relation_label_sql("categ_id")} AS category, {parse_tag_list_sql("all_product_tag_ids")}[1] AS tag,
           if(tag = 1, 'PT', 'ME-MP') AS own_tab
    FROM erp_products)
SELECT own_tab AS tab, code AS sku, category, count(*) AS products FROM tagged AS product
WHERE NOT EXISTS (FROM stock_sheets WHERE tab = own_tab AND sku = code)
  AND (tag IN (1, 2) OR tag = 3 AND NOT EXISTS (FROM tagged WHERE tag = 2 AND code = product.code))
GROUP BY ALL
"""

INVENTORY_VALUE_HISTORY_SQL = f"""
WITH balances AS (
    SELECT pulled_at, doc ->> 'account' AS account, CAST(doc ->> 'balance' AS DECIMAL(18,2)) AS balance
    FROM {feed_records("balances")} WHERE json_type(doc, '$.balance') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    QUALIFY record_id = max(record_id) OVER (PARTITION BY pulled_at, account))
SELECT CAST(pulled_at AS DATE) AS fecha, a.balance AS saldo_1109001, b.balance AS saldo_1109003,
       CAST(a.balance + b.balance AS DECIMAL(18,2)) AS total
FROM balances AS a JOIN balances AS b USING (pulled_at) WHERE a.account = '1109001' AND b.account = '1109003'
QUALIFY pulled_at = min(pulled_at) OVER (PARTITION BY fecha)
"""
