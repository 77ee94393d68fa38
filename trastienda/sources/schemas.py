"""Declared schemas of the raw source tables, as ordered mappings from column name to SQL type."""

from collections.abc import Mapping

from trastienda.functions.expressions import quoted
from trastienda.functions.money import MONEY

Schema = Mapping[str, str]

TIMESTAMP_TYPE = "timestamp_ntz"


def texts(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


def double_fields(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "double")


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


_CUSTOMER_FIELDS = texts("customer_customerid", "customer_name", "customer_vatid")
_TOTALS_FIELDS = {"totals_net": MONEY, "totals_vat": MONEY, "total_total": MONEY}
_ITEM_FIELDS = {
    **texts("items_product_description", "items_product_sku"),
    "items_quantity": "double",
    "items_unitprice": MONEY,
}
_ADDRESS_TYPE = "struct<address1:string,city:string,province:string,zip:string>"

ERP_ORDERS_SCHEMA = {
    **texts("salesinvoiceid", "docnumber"),
    **_CUSTOMER_FIELDS,
    "salesman_name": "string",
    **_TOTALS_FIELDS,
    **texts("issueddate", "sales_channel"),
    "booked_at": TIMESTAMP_TYPE,
}

ERP_ORDER_LINES_SCHEMA = {"sale_order": "string", **_ITEM_FIELDS}

LEGACY_LINES_SCHEMA = {
    **texts("salesinvoiceid", "doctype_name", "docnumber"),
    **_CUSTOMER_FIELDS,
    **texts("salesman_name", "term_name", "warehouse_name"),
    **_TOTALS_FIELDS,
    **_ITEM_FIELDS,
    "issueddate": "string",
}

SHOP_CUSTOMERS_SCHEMA = {
    "id_customer": "bigint",
    **texts("firstname", "lastname", "email"),
}

SHOP_ORDERS_SCHEMA = {
    "id_order": "bigint",
    "id_customer": "bigint",
    "date_add": TIMESTAMP_TYPE,
    "valid": "int",
    "total_products": MONEY,
}

SHOP_CARTS_SCHEMA = {"id_order": "bigint", **texts("product_name", "category_name")}

ERP_PRODUCTS_SCHEMA = {
    "id": "bigint",
    "product_tmpl_id": "string",
    "is_product_variant": "boolean",
    **texts(
        "name", "default_code", "code", "barcode", "categ_id", "all_product_tag_ids"
    ),
}

BOM_EDGES_SCHEMA = {
    "manufactured_product_id": "bigint",
    "component_product_id": "bigint",
    "quantity": "double",
}

STOCK_SHEETS_SCHEMA = {
    **texts("sku", "tab"),
    "read_at": TIMESTAMP_TYPE,
    **texts("nombre", "tags"),
    **double_fields("cotizaciones", "e_commerce", "marketplace", "tienda"),
    **double_fields(
        "fv_stock", "melif_stock", "fv_e_commerce", "fv_ml_stock", "js_stock"
    ),
    **double_fields("fv_materias", "js_materias"),
}

STORE_VARIANTS_SCHEMA = {
    **texts("variant_id", "id", "title", "vendor", "body_html", "product_type"),
    **texts("created_at", "handle", "updated_at", "published_at", "tags", "status"),
    **texts(
        "variant_title", "variant_compare_at_price", "variant_price", "variant_sku"
    ),
    "variant_inventory_quantity": "int",
    "pulled_at": TIMESTAMP_TYPE,
}

STORE_ORDERS_SCHEMA = {
    "id": "bigint",
    **texts("name", "processed_at"),
    "customer": (
        f"struct<first_name:string,last_name:string,email:string,phone:string,default_address:{_ADDRESS_TYPE}>"
    ),
    "billing_address": _ADDRESS_TYPE,
    "note_attributes": "array<struct<name:string,value:string>>",
    "shipping_lines": "array<struct<title:string,price:string>>",
    "payment_gateway_names": "array<string>",
    "line_items": "array<struct<sku:string,quantity:int>>",
}

API_RECORDS_SCHEMA = {
    "record_id": "bigint",
    "feed": "string",
    "pulled_at": TIMESTAMP_TYPE,
    "payload": "string",
}

RAW_TABLE_SCHEMAS = {
    "erp_orders": ERP_ORDERS_SCHEMA,
    "erp_order_lines": ERP_ORDER_LINES_SCHEMA,
    "legacy_lines": LEGACY_LINES_SCHEMA,
    "shop_customers": SHOP_CUSTOMERS_SCHEMA,
    "shop_orders": SHOP_ORDERS_SCHEMA,
    "shop_carts": SHOP_CARTS_SCHEMA,
    "erp_products": ERP_PRODUCTS_SCHEMA,
    "bom_edges": BOM_EDGES_SCHEMA,
    "stock_sheets": STOCK_SHEETS_SCHEMA,
    "store_variants": STORE_VARIANTS_SCHEMA,
    "store_orders": STORE_ORDERS_SCHEMA,
    "api_records": API_RECORDS_SCHEMA,
}
