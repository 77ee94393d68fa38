"""DuckDB reference queries for the online order jobs, run against the raw tables."""

from trastienda.functions.sql import (
    parse_dashed_date_sql,
    normalize_key_sql,
    latest_feed_records_sql,
    month_start_sql,
)

_ITEMS = """from_json(sale.doc -> 'order_items',
    '[{"sku": "VARCHAR", "quantity": "INT", "unit_price": "DECIMAL(18,2)"}]')"""

MARKETPLACE_ORDERS_SQL = f"""
SELECT CAST(sale.id AS BIGINT) AS id, sale.doc ->> 'status' AS status, sale.doc ->> 'date_created' AS date_created,
       CAST(sale.doc ->> 'total_amount' AS DECIMAL(18,2)) AS total_amount, {_ITEMS} AS order_items,
       CAST(parcel.id AS BIGINT) AS shipping_id, parcel.doc ->> 'status' AS shipping_status,
       parcel.doc ->> '$.history.shipped_at' AS shipping_history_shipped_at,
       parcel.doc ->> '$.history.delivered_at' AS shipping_history_delivered_at,
       CAST(parcel.doc ->> 'cost' AS DECIMAL(18,2)) AS shipping_cost,
       from_json(parcel.doc -> 'tags', '["VARCHAR"]') AS shipping_tags,
       parcel.doc ->> '$.destination.city.name' AS shipping_destination_city_name,
       parcel.doc ->> '$.destination.region.name' AS shipping_destination_region_name
FROM {latest_feed_records_sql("market_orders")} AS sale
LEFT JOIN {latest_feed_records_sql("shipments")} AS parcel ON parcel.id = (sale.doc ->> '$.shipping.id')
"""

DELIVERY_TIMES_SQL = f"""
WITH parcels AS (
    SELECT doc ->> '$.destination.region.name' AS region,
           try_strptime(doc ->> '$.history.shipped_at', '%Y-%m-%dT%H:%M:%S') AS shipped_at,
           try_strptime(doc ->> '$.history.delivered_at', '%Y-%m-%dT%H:%M:%S') AS delivered_at,
           if(delivered_at >= shipped_at, (epoch(delivered_at) - epoch(shipped_at)) / 3600, NULL) AS duration
    FROM {latest_feed_records_sql("shipments")})
SELECT {month_start_sql("shipped_at")} AS month, region, count(*) AS shipments, count(duration) AS delivered,
       avg(duration) AS mean_hours, list_sort(list(duration))[(count(duration) * 5 + 9) // 10] AS p50_hours,
       list_sort(list(duration))[(count(duration) * 9 + 9) // 10] AS p90_hours
FROM parcels WHERE shipped_at IS NOT NULL GROUP BY month, region
"""

ONLINE_SKU_DEMAND_SQL = f"""
WITH items AS (
    SELECT processed_at AS placed, item.sku AS code, item.quantity AS store, NULL AS market
    FROM (SELECT processed_at, unnest(line_items) AS item FROM (SELECT DISTINCT * FROM store_orders))
    UNION ALL
    SELECT date_created, item.sku, NULL, item.quantity
    FROM (SELECT date_created, unnest(order_items) AS item FROM ({MARKETPLACE_ORDERS_SQL})
          WHERE status IS DISTINCT FROM 'cancelled'))
SELECT {month_start_sql(parse_dashed_date_sql("placed"))} AS month, {normalize_key_sql("code")} AS sku,
       CAST(coalesce(sum(store), 0) AS BIGINT) AS store_units, CAST(coalesce(sum(market), 0) AS BIGINT) AS market_units
FROM items WHERE month IS NOT NULL AND sku IS NOT NULL GROUP BY ALL
"""

MARKETPLACE_SHIPPING_FIELDS_SQL = f"""
WITH RECURSIVE nodes(shipment_id, path, node) AS (
    SELECT id, CAST([] AS VARCHAR[]), doc FROM {latest_feed_records_sql("shipments")}
    UNION ALL
    SELECT shipment_id, list_append(path, name), node -> name
    FROM (SELECT *, unnest(json_keys(node)) AS name FROM nodes WHERE json_type(node) = 'OBJECT'))
SELECT CAST(id AS BIGINT) AS order_id, 'shipping_' || array_to_string(path, '.') AS field,
       CASE WHEN kind IN ('VARCHAR', 'BOOLEAN') THEN node ->> '$' END AS text_value,
       CASE WHEN kind NOT IN ('VARCHAR', 'BOOLEAN', 'ARRAY') THEN CAST(node AS DOUBLE) END AS number_value,
       CASE WHEN kind = 'ARRAY' THEN node ->> '$[*]' END AS list_value
FROM {latest_feed_records_sql("market_orders")}
JOIN (SELECT *, json_type(node) AS kind FROM nodes) ON shipment_id = (doc ->> '$.shipping.id')
WHERE kind NOT IN ('OBJECT', 'NULL')
"""
