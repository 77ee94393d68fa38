"""DuckDB reference queries that define the expected output of the bill-of-materials jobs from the raw tables."""

from trastienda.catalog.sql import ERP_TAG_DIMENSION_SQL
from trastienda.functions.sql import month_start_sql, parse_tag_list_sql
from trastienda.inventory.sql import STOCK_ON_HAND
from trastienda.sales.sql import ERP_SALES

# `paths` enumerates every path from a product to a raw material, excluding products that reach a cycle.
_BOM_GRAPH_CTES = """
WITH RECURSIVE edges AS (
    SELECT manufactured_product_id AS parent, component_product_id AS child, sum(quantity) AS per_unit
    FROM bom_edges WHERE quantity > 0 AND parent IS NOT NULL GROUP BY ALL),
reaches(product, part) AS (
    SELECT parent, child FROM edges UNION SELECT product, child FROM reaches JOIN edges ON part = parent),
on_cycles AS (SELECT product FROM reaches WHERE product = part),
circular AS (SELECT DISTINCT product FROM reaches WHERE part IN (FROM on_cycles)),
walks(product_id, material_id, quantity, depth) AS (
    SELECT parent, child, per_unit, 1 FROM edges WHERE parent NOT IN (FROM circular)
    UNION ALL
    SELECT product_id, child, quantity * per_unit, depth + 1 FROM walks JOIN edges ON material_id = parent),
paths AS (FROM walks WHERE material_id NOT IN (SELECT parent FROM edges))
"""

_PRODUCT_STOCK = (
    f"(SELECT id, on_hand FROM erp_products JOIN {STOCK_ON_HAND} ON code = sku)"
)

BOM_DIMENSION_SQL = f"""
WITH products AS (
    SELECT id, coalesce(default_code, code) AS sku, {parse_tag_list_sql("all_product_tag_ids")}[1] AS first_tag
    FROM erp_products)
SELECT bom_edges.*, parent.sku AS manufactured_product_sku, component.sku AS component_product_sku,
       if(component.id IS NULL, NULL, coalesce(CAST(component.first_tag AS VARCHAR), '')) AS all_product_tag_ids,
       tag.id, tag.name
FROM bom_edges
LEFT JOIN products AS parent ON parent.id = manufactured_product_id
LEFT JOIN products AS component ON component.id = component_product_id
LEFT JOIN ({ERP_TAG_DIMENSION_SQL}) AS tag ON tag.id = component.first_tag
"""

BOM_EXPLOSION_SQL = f"""{_BOM_GRAPH_CTES}
SELECT product_id, material_id, sum(quantity) AS quantity, min(depth) AS min_depth, max(depth) AS max_depth
FROM paths GROUP BY ALL
"""

BOM_LEVELS_SQL = f"""{_BOM_GRAPH_CTES}
SELECT node AS product_id, node IN (FROM on_cycles) AS on_cycle,
       CASE WHEN node NOT IN (FROM circular)
            THEN coalesce((SELECT max(depth) FROM paths WHERE paths.product_id = node), 0) END AS bom_level,
       (SELECT count(*) FROM reaches WHERE part = node AND product <> node) AS used_in
FROM (SELECT parent AS node FROM edges UNION SELECT child FROM edges)
"""

BUILDABLE_UNITS_SQL = f"""{_BOM_GRAPH_CTES}
SELECT parent AS product_id, count(*) AS components, buildable,
       min(child) FILTER (units <= buildable * (1 + 1e-9)) AS limiting_component_id
FROM (SELECT *, greatest(coalesce(on_hand, 0), 0) / per_unit AS units,
             min(units) OVER (PARTITION BY parent) AS buildable
      FROM edges LEFT JOIN {_PRODUCT_STOCK} ON id = child)
GROUP BY parent, buildable
"""

MATERIAL_REQUIREMENTS_SQL = f"""{_BOM_GRAPH_CTES}
SELECT {month_start_sql("day")} AS month, material_id, sum(items_quantity * quantity) AS required,
       count(DISTINCT product_id) AS products
FROM {ERP_SALES}
JOIN (SELECT code AS sku, max(id) AS product_id FROM erp_products GROUP BY code) USING (sku)
JOIN paths USING (product_id)
WHERE day IS NOT NULL AND items_quantity > 0 GROUP BY ALL
"""

_RECENT_DEMAND = f"""(
    SELECT product_id, sum(items_quantity) AS demand FROM {ERP_SALES}
    JOIN (SELECT code AS sku, max(id) AS product_id FROM erp_products GROUP BY code) USING (sku)
    WHERE items_quantity > 0 AND (SELECT CAST(max(read_at) AS DATE) FROM stock_sheets) - day BETWEEN 0 AND 27
    GROUP BY ALL)"""

MATERIAL_DAYS_OF_COVER_SQL = f"""{_BOM_GRAPH_CTES},
materials AS (
    SELECT child AS material_id, (SELECT code FROM erp_products WHERE id = child) AS sku,
           coalesce((SELECT on_hand FROM {_PRODUCT_STOCK} WHERE id = child), 0) AS on_hand,
           (SELECT coalesce(sum(demand * quantity), 0) FROM paths JOIN {_RECENT_DEMAND} USING (product_id)
            WHERE paths.material_id = child) AS consumed_28_days
    FROM (SELECT child FROM edges EXCEPT SELECT parent FROM edges))
SELECT *, CASE WHEN consumed_28_days > 0 THEN 28 * greatest(on_hand, 0) / consumed_28_days END AS days_of_cover
FROM materials
"""

# Fixed-point iteration: each pass recomputes all requirements from the previous pass's shortfalls.
# It converges after one pass per BOM level.
REPLENISHMENT_PLAN_SQL = f"""{_BOM_GRAPH_CTES},
sold AS (FROM {_RECENT_DEMAND} WHERE product_id NOT IN (FROM circular)),
needed AS (
    SELECT product_id, coalesce(demand, 0) AS demand, greatest(coalesce(on_hand, 0), 0) AS available
    FROM (SELECT product_id FROM sold UNION SELECT part FROM reaches JOIN sold ON product = product_id)
    LEFT JOIN sold USING (product_id) LEFT JOIN {_PRODUCT_STOCK} ON id = product_id),
passes(remaining, product_id, required, shortfall) AS (
    SELECT (SELECT coalesce(max(depth), 0) + 1 FROM paths), product_id, 0::DOUBLE, 0::DOUBLE FROM needed
    UNION ALL
    SELECT remaining - 1, product_id, demand + coalesce(passed_on, 0) AS total,
           if(total > available * (1 + 1e-9), total - available, 0)
    FROM passes JOIN needed USING (product_id)
    LEFT JOIN (SELECT child AS product_id, sum(per_unit * shortfall) AS passed_on
               FROM passes JOIN edges ON parent = passes.product_id GROUP BY child) USING (product_id)
    WHERE remaining > 0)
SELECT product_id, demand, available, required, shortfall,
       CASE WHEN shortfall = 0 THEN 'none' WHEN product_id IN (SELECT parent FROM edges) THEN 'make' ELSE 'buy' END
       AS action
FROM passes JOIN needed USING (product_id) WHERE remaining = 0
"""

SHORTAGE_IMPACT_SQL = f"""{_BOM_GRAPH_CTES},
upwards(product_id, material_id, route) AS (
    SELECT id, id, [id] FROM {_PRODUCT_STOCK} WHERE on_hand <= 0 AND id NOT IN (SELECT parent FROM edges)
    UNION ALL
    SELECT parent, material_id, list_append(route, parent) FROM upwards JOIN edges ON child = product_id
    WHERE NOT list_contains(route, parent))
SELECT product_id, count(DISTINCT material_id) AS short_materials,
       first(material_id ORDER BY length(route), material_id) AS nearest_material_id,
       CAST(min(length(route)) - 1 AS INT) AS distance
FROM upwards WHERE product_id <> material_id GROUP BY product_id
"""
