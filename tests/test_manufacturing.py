"""Tests for bill-of-materials (BOM) jobs on a small BOM with cycles and duplicate, dangling and invalid edges."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows, make_landing_records
from trastienda import manufacturing

KIT, CREAM, WAX, JAR, LOOP, ABOVE_LOOP, DELETED, RIBBON = range(1, 9)


@pytest.fixture
def data_dir(raw) -> str:
    stock_by_product = {WAX: 0.0, JAR: 12.0, CREAM: 24.0}
    return raw(
        bom_edges=[
            *((KIT, CREAM, 1.0), (KIT, CREAM, 1.0), (KIT, JAR, 1.0)),
            *((CREAM, WAX, 0.25), (CREAM, JAR, 1.0)),
            *(
                (LOOP, LOOP, 1.0),
                (LOOP, WAX, 1.0),
                (ABOVE_LOOP, LOOP, 1.0),
                (ABOVE_LOOP, DELETED, 1.0),
            ),
            *((WAX, KIT, 0.0), (JAR, KIT, None), (None, KIT, 1.0)),
        ],
        erp_products=[
            {"id": n, "code": f"P{n}", "all_product_tag_ids": f"[{n}, 1]"}
            for n in range(KIT, DELETED)
        ],
        stock_sheets=[
            {
                "sku": f"P{n}",
                "tab": "ME-MP",
                "read_at": datetime(2025, 6, 1),
                "fv_materias": stock,
            }
            for n, stock in stock_by_product.items()
        ],
        erp_orders=[
            {"salesinvoiceid": "1", "docnumber": "S1", "issueddate": "2025-05-09"}
        ],
        erp_order_lines=[
            ("S1", None, f"P{n}", 4.0, None) for n in (KIT, CREAM, JAR, ABOVE_LOOP)
        ],
        api_records=make_landing_records("tags", [{"id": WAX, "name": "MP"}]),
    )


def test_bom_explosion_sums_all_paths_and_reports_cyclic_products(
    spark, data_dir, root, caplog
):
    expected = [
        (KIT, WAX, 0.5, 2, 2),
        (KIT, JAR, 3.0, 1, 2),
        (CREAM, WAX, 0.25, 1, 1),
        (CREAM, JAR, 1.0, 1, 1),
    ]
    assert_rows(manufacturing.bom_explosion(spark, data_dir, root), expected)
    assert "circular" in caplog.text
    assert_rows(
        spark.read.csv(root, "id int", header=True, recursiveFileLookup=True),
        [(LOOP,), (ABOVE_LOOP,)],
    )


def test_bom_levels(spark, data_dir):
    acyclic = [
        (KIT, False, 2, 0),
        (CREAM, False, 1, 1),
        (WAX, False, 0, 4),
        (JAR, False, 0, 2),
        (DELETED, False, 0, 1),
    ]
    cyclic = [(LOOP, True, None, 1), (ABOVE_LOOP, False, None, 0)]
    assert_rows(manufacturing.bom_levels(spark, data_dir), acyclic + cyclic)


def test_shortage_impact_propagates_through_cycles(spark, data_dir):
    distances = {CREAM: 1, KIT: 2, LOOP: 1, ABOVE_LOOP: 2}
    assert_rows(
        manufacturing.shortage_impact(spark, data_dir),
        [(n, 1, WAX, d) for n, d in distances.items()],
    )


def test_buildable_units_breaks_limiting_component_ties_by_lowest_id(spark, data_dir):
    expected = [
        (KIT, 2, 12.0, CREAM),
        (CREAM, 2, 0.0, WAX),
        (LOOP, 2, 0.0, WAX),
        (ABOVE_LOOP, 2, 0.0, LOOP),
    ]
    assert_rows(manufacturing.buildable_units(spark, data_dir), expected)


def test_material_requirements_ignore_sales_of_raw_and_cyclic_products(spark, data_dir):
    month = date(2025, 5, 1)
    assert_rows(
        manufacturing.material_requirements(spark, data_dir),
        [(month, WAX, 3.0, 2), (month, JAR, 16.0, 2)],
    )


def test_bom_dimension_keeps_every_edge(spark, data_dir):
    dimension_df = manufacturing.bom_dimension(spark, data_dir)
    assert dimension_df.count() == 12
    filtered_df = dimension_df.filter(
        f"component_product_id IN ({WAX}, {DELETED}) OR manufactured_product_id IS NULL"
    )
    assert_rows(
        filtered_df.select(dimension_df.columns[3:]),
        [
            ("P2", "P3", "3", 3, "MP"),
            ("P5", "P3", "3", 3, "MP"),
            ("P6", *4 * [None]),
            (None, "P1", "1", None, None),
        ],
    )


@pytest.fixture
def four_weeks(raw) -> str:
    """Sales and stock for a BOM where KIT = 2 CREAM + 1 JAR and CREAM = 3 WAX + 1 JAR. RIBBON is not in any BOM."""
    sales = [
        (3, KIT, 5),
        (3, KIT, -5),
        (2, KIT, 100),
        (30, WAX, 1),
        (30, RIBBON, 2),
        (30, LOOP, 9),
    ]
    stock_by_sku = {KIT: 1.0, CREAM: 6.0, WAX: 14.0, JAR: -3.0}
    edges = [
        (KIT, CREAM, 2),
        (KIT, JAR, 1),
        (CREAM, WAX, 3),
        (CREAM, JAR, 1),
        (LOOP, LOOP, 1),
        (LOOP, DELETED, 1),
    ]
    return raw(
        bom_edges=edges,
        erp_products=[
            {"id": product_id, "code": str(product_id)}
            for product_id in (KIT, CREAM, WAX, JAR, LOOP, RIBBON)
        ],
        erp_orders=[
            {"docnumber": str(day), "issueddate": f"202506{day:02}"}
            for day in (2, 3, 30)
        ],
        erp_order_lines=[
            {
                "sale_order": str(day),
                "items_product_sku": str(sku),
                "items_quantity": units,
            }
            for day, sku, units in sales
        ],
        stock_sheets=[
            {
                "sku": str(sku),
                "read_at": datetime(2025, 6, 30),
                "fv_stock": stock_by_sku[sku],
            }
            for sku in stock_by_sku
        ],
    )


def test_replenishment_plan_propagates_only_net_requirements_to_components(
    spark, four_weeks
):
    assert_rows(
        manufacturing.replenishment_plan(spark, four_weeks),
        [
            (KIT, 5, 1, 5, 4, "make"),
            (CREAM, 0, 6, 8, 2, "make"),
            (WAX, 1, 14, 7, 0, "none"),
            (JAR, 0, 0, 6, 6, "buy"),
            (RIBBON, 2, 0, 2, 2, "buy"),
        ],
    )


def test_material_days_of_cover_counts_only_bom_consumption(spark, four_weeks):
    assert_rows(
        manufacturing.material_days_of_cover(spark, four_weeks),
        [
            (WAX, str(WAX), 14, 30, 28 * 14 / 30),
            (JAR, str(JAR), -3, 15, 0.0),
            (DELETED, None, 0, 0, None),
        ],
    )
