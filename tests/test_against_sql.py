"""Check that every job with a reference SQL query matches that query on the sample tables."""

import re
from importlib import import_module

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import assert_matches_sql, get_physical_plan, get_sample_dir
from trastienda.cli import JOBS
from trastienda.sources.schemas import RAW_TABLE_SCHEMAS

DOMAINS = (
    "sales",
    "orders",
    "customers",
    "inventory",
    "manufacturing",
    "catalog",
    "quality",
    "plans",
)
SQL_BY_JOB = {
    name.removesuffix("_SQL").lower(): sql
    for domain in DOMAINS
    for name, sql in vars(import_module(f"trastienda.{domain}.sql")).items()
    if name.endswith("_SQL")
}

SKEWED_COLUMNS = {
    "erp_order_lines": ["items_product_sku", "sale_order"],
    "shop_orders": ["id_customer", "date_add", "total_products"],
    "shop_carts": ["product_name", "id_order"],
    "erp_products": ["code"],
    "bom_edges": ["component_product_id", "manufactured_product_id"],
    "stock_sheets": ["sku"],
}
JOBS_WITH_SKEWED_KEYS = [
    "invoice_reconciliation",
    "category_best_sellers",
    "order_gaps",
    "customer_metrics",
    "customer_segments",
    "basket_pairs",
    "materials_stockout_report",
    "bom_levels",
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, job):
    data_dir = get_sample_dir("sf0.01")
    result_df = JOBS[job](spark, data_dir)
    assert_matches_sql(result_df, SQL_BY_JOB[job], data_dir)
    assert not re.search("Cartesian|NestedLoop|Python", get_physical_plan(result_df))


@pytest.fixture(scope="module")
def crowded_data_dir(tmp_path_factory) -> str:
    """Copy the smallest sample, setting each skewed column to its first non-null value in a third of the rows."""
    data_dir = tmp_path_factory.mktemp("crowded")
    for name in RAW_TABLE_SCHEMAS:
        table = pq.read_table(f"{get_sample_dir('sf0.001')}/{name}.parquet")
        rows = table.to_pylist()
        for offset, column in enumerate(SKEWED_COLUMNS.get(name, ())):
            for row in rows[offset::3]:
                row[column] = table[column].drop_null()[0].as_py()
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS_WITH_SKEWED_KEYS)
def test_job_matches_reference_sql_with_skewed_keys(
    spark, as_on_a_cluster, crowded_data_dir, job
):
    assert_matches_sql(
        JOBS[job](spark, crowded_data_dir), SQL_BY_JOB[job], crowded_data_dir
    )
