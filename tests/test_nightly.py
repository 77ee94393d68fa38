"""Tests for failure recovery and shuffle volume in the nightly refresh. The corrupt file is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from tests.support import (
    make_large_sales_tables,
    sum_shuffle_writes,
    list_files,
    collect_task_events,
    to_sorted_tuples,
)
from trastienda.plans import nightly, run_nightly
from trastienda.sales.history import merged_history
from trastienda.sources.tables import ParquetTable

RUN_DATE = "2025-06-30"
TABLES = {
    "erp_products": [{"id": 1, "code": "A", "all_product_tag_ids": "[2]"}],
    "bom_edges": [(1, 2, 1.0)],
    "legacy_lines": 2
    * [{"salesinvoiceid": "V1", "issueddate": "2023-01-01", "items_product_sku": ""}],
    "erp_orders": [{"salesinvoiceid": "1", "docnumber": "S1"}],
    "erp_order_lines": 2 * [{"sale_order": "S1"}],
    "stock_sheets": [{"sku": "B", "tab": "ME-MP", "read_at": datetime(2025, 6, 30)}],
}


def test_failure_blocks_downstream_jobs_and_rerun_skips_completed_jobs(
    spark, raw, root
):
    data_dir = raw(**TABLES)
    Path(data_dir, "legacy_lines.parquet").write_text("not Parquet")
    with pytest.raises(Exception, match="legacy_lines"):
        run_nightly(spark, data_dir, root, RUN_DATE)
    completed_jobs = {
        marker.name for marker in Path(root, "runs", RUN_DATE).glob("[!.]*")
    }
    dimension_files = list_files(f"{root}/dim")

    row_counts = dict(
        to_sorted_tuples(
            run_nightly(spark, raw(**TABLES), root, RUN_DATE), "job", "row_count"
        )
    )
    assert list_files(f"{root}/dim") == dimension_files
    assert {
        job: count for job, count in row_counts.items() if job not in completed_jobs
    } == {
        "legacy_sales_refresh": 1,
        "sales_history": 3,
        "weekly_sales_by_sku": 1,
        "monthly_sales_by_sku": 1,
    }
    assert (
        len(row_counts),
        row_counts["bom_dimension"],
        row_counts["materials_stockout_report"],
    ) == (12, 1, 2)


def test_incomplete_run_is_resumed_on_a_later_date(spark, root, monkeypatch):
    executed_jobs = []
    output_table = ParquetTable(spark, f"{root}/output", {"id": "int"})
    jobs = [
        nightly.Job("load", "dim", output_table, lambda: executed_jobs.append("load"))
    ]
    jobs += [
        nightly.Job(
            "report",
            "dim",
            output_table,
            lambda: executed_jobs.append("report"),
            ["load"],
        )
    ]
    monkeypatch.setattr(nightly, "nightly_jobs", lambda *_: jobs)
    run_nightly(spark, "unused", root, RUN_DATE, loads_only=True)
    nightly.nightly_refresh(spark, "unused", root)
    assert executed_jobs == ["load", "report"]
    nightly.nightly_refresh(spark, "unused", root)
    assert executed_jobs == 2 * ["load", "report"]


def test_nightly_run_shuffles_sales_lines_only_for_orders_join(
    spark, raw, root, tmp_path
):
    tables, input_size = make_large_sales_tables()
    tasks = collect_task_events(
        spark, tmp_path / "log", lambda: run_nightly(spark, raw(**tables), root)
    )
    assert merged_history(spark, root).read().count() == 1200 + len(
        tables["erp_order_lines"]
    )
    assert sum_shuffle_writes(tasks) < 1.25 * input_size
