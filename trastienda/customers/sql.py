"""DuckDB reference queries that define the expected output of the customer jobs from the raw tables."""

from trastienda.functions.sql import (
    WHITESPACE_PATTERN,
    dict_entry_sql,
    normalize_email_sql,
    latest_feed_records_sql,
    month_start_sql,
)

_LABELS = f"""list_sort(list_distinct([
    if(category_name LIKE '%TENSIOACTIVOS%' OR folded LIKE '%prensa%', 'Shampoo', NULL),
    if(category_name LIKE '%JABÓN SÓLIDO%' OR regexp_matches(folded, 'base{WHITESPACE_PATTERN}*(de{WHITESPACE_PATTERN}*)?jabon'),
       'Jabones', NULL),
    if(category_name LIKE '%VELA%' OR folded LIKE '%soya%', 'Velas', NULL),
    if(category_name LIKE '%ACEITES NATURALES%', 'Aceites', NULL),
    if(category_name LIKE '%ACEITES ESENCIALES%' OR folded LIKE '%aceite esencial%', 'Aromaterapia', NULL),
    if(category_name LIKE '%CREMAS%' OR regexp_matches(folded, 'nova|no ionica'), 'Cremas', NULL),
    if(category_name LIKE '%EXFOLIANTES%', 'Exfoliantes', NULL),
    if(regexp_matches(category_name, 'AGUA PARA ROPA|BOMBAS EFERVECENTES|SALES DE BAÑO|JABONES|LIPS'),
       'Productos Terminados', NULL),
    if(category_name LIKE '%SABORES AROMÁTICOS%', 'Labiales', NULL),
    if(regexp_matches(folded, 'spray|atomizador'), 'Home Spray', NULL),
    if(regexp_matches(folded, 'acido citrico|bicarbonato'), 'Bombas Efervecentes', NULL),
    if(regexp_matches(folded, 'sal mineral|sal epsom'), 'Sales', NULL)]))"""

_LABELLED_CARTS = f"""(
    SELECT *, {_LABELS} AS labels FROM (SELECT *, strip_accents(lower(product_name)) AS folded FROM shop_carts))"""

_LINES = f"""(
    FROM {_LABELLED_CARTS} JOIN shop_orders USING (id_order) JOIN shop_customers USING (id_customer)
    WHERE valid = 1 AND email IS DISTINCT FROM 'ventas@tienda.example')"""

_ORDERS = (
    f"(SELECT DISTINCT id_order, id_customer, date_add, total_products FROM {_LINES})"
)

DATED_ORDERS = "(FROM shop_orders WHERE valid = 1 AND date_add IS NOT NULL)"

# Use integer arithmetic in units of 0.0001, because DuckDB divides decimals in floating point.
_MEAN_VALUE = """CAST(
    CAST(sign(sum(total_products)) * ((CAST(abs(sum(total_products)) * 20000 AS HUGEINT) + count(total_products))
         // (2 * nullif(count(total_products), 0))) AS DECIMAL(28,0)) * 0.0001 AS DECIMAL(28,4))"""

_CUSTOMERS = f"""(
    SELECT id_customer, email, firstname, lastname, count(DISTINCT id_order) AS num_orders,
           {_MEAN_VALUE} AS avg_ticket, CAST(avg_ticket * CAST(num_orders AS INT) AS DECIMAL(28,4)) AS monetary,
           max(date_add) AS last_order_at, list_sort(list_distinct(flatten(list(labels)))) AS interests
    FROM {_LINES} GROUP BY id_customer, email, firstname, lastname)"""

_RANKED = f"""(
    SELECT id_customer, monetary, row_number() OVER best_first AS customer_rank, sum(monetary) OVER () AS total,
           CAST(sum(monetary) OVER best_first AS DECIMAL(28,4)) AS cumulative_monetary
    FROM {_CUSTOMERS} WHERE monetary IS NOT NULL WINDOW best_first AS (ORDER BY monetary DESC, id_customer))"""


def _recency_band(timestamp: str, as_of: str) -> str:
    age = f"(epoch(TIMESTAMP '{as_of}') - epoch({timestamp})) / 86400"
    return f"""CASE WHEN {age} <= 90 THEN '3 meses' WHEN {age} <= 180 THEN '6 meses'
        WHEN {age} <= 365 THEN '12 meses' WHEN {age} <= 547.5 THEN '18 meses' WHEN {age} <= 730 THEN '24 meses'
        WHEN {age} <= 1095 THEN '36 meses' WHEN {age} <= 1460 THEN '48 meses' ELSE 'más de 4 años' END"""


PURCHASE_LABELS_SQL = f"""
SELECT product_name, category_name, labels, count(*) AS line_count FROM {_LABELLED_CARTS} GROUP BY ALL
"""

CUSTOMER_RECENCY_SQL = f"""
SELECT id_customer, last_order_at, {_recency_band("last_order_at", "2025-07-01")} AS last_purchase FROM {_CUSTOMERS}
"""

CUSTOMER_ORDER_LINES_SQL = f"""
SELECT id_customer, email, id_order, date_add, total_products, product_name, category_name, last_order_at,
       last_purchase
FROM {_LINES} JOIN ({CUSTOMER_RECENCY_SQL}) USING (id_customer)
"""

ORDER_GAPS_SQL = f"""
SELECT id_order, id_customer, date_add, row_number() OVER in_time AS order_rank,
       lag(date_add) OVER in_time AS previous_order_date,
       date_sub('day', previous_order_date, date_add) AS days_between_orders,
       max(date_add) OVER (PARTITION BY id_customer) AS last_order_at
FROM {_ORDERS} WHERE date_add IS NOT NULL WINDOW in_time AS (PARTITION BY id_customer ORDER BY date_add, id_order)
"""

CUSTOMER_METRICS_SQL = f"""
WITH gaps AS (
    SELECT id_customer,
           date_sub('day', lag(date_add) OVER (PARTITION BY id_customer ORDER BY date_add), date_add) AS gap
    FROM {_LINES} WHERE date_add IS NOT NULL),
order_tickets AS (SELECT id_customer, {_MEAN_VALUE} AS order_ticket FROM {_ORDERS} GROUP BY id_customer)
SELECT id_customer, num_orders, avg_ticket, order_ticket, monetary, avg(gap) AS avg_days_between_orders,
       min(gap) AS min_days_between_orders, max(gap) AS max_days_between_orders
FROM {_CUSTOMERS} JOIN order_tickets USING (id_customer) LEFT JOIN gaps USING (id_customer) GROUP BY ALL
"""

PARETO_CUTOFF_SQL = f"""
SELECT share_pct, id_customer, customer_rank, monetary, cumulative_monetary
FROM (SELECT *, unnest([20, 50, 80]) AS share_pct FROM {_RANKED})
WHERE cumulative_monetary * 100 <= total * share_pct
QUALIFY customer_rank = max(customer_rank) OVER (PARTITION BY share_pct)
"""

CUSTOMER_VALUE_TIERS_SQL = f"""
SELECT id_customer, avg_ticket, customer.monetary, cumulative_monetary,
       if(cumulative_monetary <= coalesce(
              (SELECT cumulative_monetary FROM ({PARETO_CUTOFF_SQL}) WHERE share_pct = 20), 0),
          'high_monetary', 'low_monetary') AS monetary_classification,
       if(avg_ticket * count(avg_ticket) OVER () >= sum(avg_ticket) OVER (), 'high_ticket', 'low_ticket')
           AS ticket_classification
FROM {_CUSTOMERS} AS customer LEFT JOIN {_RANKED} USING (id_customer)
"""

CUSTOMER_SEGMENTS_SQL = f"""
SELECT id_customer, email, firstname, lastname, num_orders,
       '[' || array_to_string(list_transform(interests, lambda name: '"' || name || '"'), ', ') || ']' AS labels,
       {_recency_band("last_order_at", "2025-07-01")} AS last_purchase, ticket_classification, monetary_classification
FROM {_CUSTOMERS} JOIN ({CUSTOMER_VALUE_TIERS_SQL}) USING (id_customer)
"""

COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT id_customer, {month_start_sql("min(date_add)")} AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM {DATED_ORDERS} GROUP BY id_customer)
SELECT cohort_month, CAST(date_diff('month', cohort_month, date_add) AS INT) AS month_offset, cohort_size,
       count(DISTINCT id_customer) AS active_customers, active_customers / cohort_size AS retention,
       CAST(coalesce(sum(total_products), 0) AS DECIMAL(28,2)) AS revenue
FROM {DATED_ORDERS} JOIN cohorts USING (id_customer) GROUP BY cohort_month, month_offset, cohort_size
"""

RECENCY_MIGRATION_SQL = f"""
SELECT if(earlier IS NULL, 'nuevo', {_recency_band("earlier", "2024-07-01")}) AS from_band,
       {_recency_band("later", "2025-07-01")} AS to_band, count(*) AS customers
FROM (SELECT max(date_add) FILTER (date_add < '2024-07-01') AS earlier,
             max(date_add) FILTER (date_add < '2025-07-01') AS later
      FROM {DATED_ORDERS} GROUP BY id_customer)
WHERE later IS NOT NULL GROUP BY ALL
"""

BASKET_PAIRS_SQL = """
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS baskets
    FROM (SELECT DISTINCT id_order, product_name FROM shop_carts JOIN shop_orders USING (id_order)
          WHERE valid = 1 AND product_name IS NOT NULL))
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS baskets_ab,
       a.baskets AS baskets_a, b.baskets AS baskets_b, baskets_ab / a.baskets AS confidence,
       baskets_ab * (SELECT count(DISTINCT id_order) FROM contents) / (a.baskets * b.baskets) AS lift
FROM contents AS a JOIN contents AS b ON a.id_order = b.id_order AND a.product_name < b.product_name
GROUP BY a.product_name, b.product_name, a.baskets, b.baskets HAVING count(*) >= 3
"""


def _profile_attribute(name: str) -> str:
    return f"""CASE
        WHEN json_type(doc, '$.attributes') = 'VARCHAR' THEN {dict_entry_sql("(doc ->> 'attributes')", name)}
        WHEN json_type(doc, '$.attributes.{name}') = 'VARCHAR' THEN doc ->> '$.attributes.{name}' END"""


_PROFILES = f"""(
    SELECT id, {_profile_attribute("email")} AS email, {_profile_attribute("phone_number")} AS phone
    FROM {latest_feed_records_sql("profiles")})"""

CAMPAIGN_AUDIENCE_SQL = f"""
SELECT profile.id AS profile_id, {normalize_email_sql("profile.email")} AS email, count(*) AS accounts,
       CAST(sum(num_orders) AS BIGINT) AS num_orders, max(last_order_at) AS last_order_at,
       list_sort(list_distinct(flatten(list(interests)))) AS labels
FROM {_PROFILES} AS profile
JOIN {_CUSTOMERS} AS customer ON {normalize_email_sql("profile.email")} = {normalize_email_sql("customer.email")}
GROUP BY 1, 2
"""

CUSTOMER_IDENTITY_SQL = f"""
WITH RECURSIVE contacts AS (
    SELECT DISTINCT {normalize_email_sql("email")} AS address, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM (SELECT email, phone FROM {_PROFILES} UNION ALL SELECT customer.email, customer.phone FROM store_orders)
    WHERE address IS NOT NULL),
links AS (
    SELECT DISTINCT a.address AS here, b.address AS there
    FROM contacts AS a JOIN contacts AS b USING (digits) WHERE length(digits) >= 8),
reached(email, other) AS (
    SELECT address, address FROM contacts UNION SELECT email, there FROM reached JOIN links ON other = here)
SELECT email, min(other) AS group_email, count(*) AS group_size FROM reached GROUP BY email
"""
