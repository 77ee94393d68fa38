"""Nightly refresh of dimensions, history tables and reports. Downstream jobs read persisted upstream outputs."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trastienda.catalog.products import (
    erp_product_dimension,
    erp_tag_dimension,
    get_product_export,
    get_tag_export,
)
from trastienda.inventory.sheets import (
    FAMILIES,
    FINISHED_GOODS,
    StockFamily,
    read_tab,
    append_stock_history,
    get_stock_history,
)
from trastienda.inventory.stockouts import (
    read_active_skus,
    get_stockout_export,
    compute_stockout_rates,
)
from trastienda.manufacturing.dimension import bom_export, enrich_bom
from trastienda.operators.rows import union_by_name
from trastienda.sales.history import (
    erp_lines_export,
    legacy_history,
    load_legacy_sales,
    merge_histories,
    merged_history,
    sales_backfill,
)
from trastienda.sales.matrices import (
    monthly_export,
    monthly_sales,
    publish_matrix,
    weekly_export,
    weekly_sales,
)
from trastienda.sources import files
from trastienda.sources.raw import read_raw
from trastienda.sources.scratch import new_scratch_path
from trastienda.sources.tables import ParquetTable

log = logging.getLogger(__name__)

FINISHED_MARKER = "_FINISHED"


class Job(NamedTuple):
    """A pipeline job. `run` writes `output` after the upstream jobs listed in `needs` have completed."""

    name: str
    zone: str
    output: ParquetTable
    run: Callable[[], object]
    needs: Sequence[str] = ()


def _dimension_jobs(spark: SparkSession, data_dir: str, root: str) -> list[Job]:
    products = get_product_export(spark, root)
    tags = get_tag_export(spark, root)
    bom = bom_export(spark, root)

    def publish_bom() -> None:
        bom.replace(
            enrich_bom(
                read_raw(spark, data_dir, "bom_edges"), products.read(), tags.read()
            )
        )

    return [
        Job(
            "erp_product_dimension",
            "dim",
            products,
            partial(erp_product_dimension, spark, data_dir, root),
        ),
        Job(
            "erp_tag_dimension",
            "dim",
            tags,
            partial(erp_tag_dimension, spark, data_dir, root),
        ),
        Job(
            "bom_dimension",
            "dim",
            bom,
            publish_bom,
            ["erp_product_dimension", "erp_tag_dimension"],
        ),
    ]


def _sales_jobs(spark: SparkSession, data_dir: str, root: str) -> list[Job]:
    legacy = legacy_history(spark, root)
    current = erp_lines_export(spark, root)
    merged = merged_history(spark, root)
    weekly = weekly_export(spark, root)
    monthly = monthly_export(spark, root)

    def merge_sales() -> None:
        merge_histories(merged, legacy.read(), current.read())

    def publish_weekly() -> None:
        publish_matrix(weekly, weekly_sales(legacy.read()), legacy.read())

    def publish_monthly() -> None:
        publish_matrix(monthly, monthly_sales(legacy.read()), legacy.read())

    return [
        Job(
            "legacy_sales_refresh",
            "history",
            legacy,
            partial(load_legacy_sales, spark, data_dir, root),
        ),
        Job(
            "sales_backfill",
            "history",
            current,
            partial(sales_backfill, spark, data_dir, root),
        ),
        Job(
            "sales_history",
            "history",
            merged,
            merge_sales,
            ["legacy_sales_refresh", "sales_backfill"],
        ),
        Job(
            "weekly_sales_by_sku",
            "history",
            weekly,
            publish_weekly,
            ["legacy_sales_refresh"],
        ),
        Job(
            "monthly_sales_by_sku",
            "history",
            monthly,
            publish_monthly,
            ["legacy_sales_refresh"],
        ),
    ]


def _stock_jobs(
    spark: SparkSession, data_dir: str, root: str, family: StockFamily
) -> list[Job]:
    history = get_stock_history(spark, root, family)
    report = get_stockout_export(spark, root, family)

    def load_history() -> None:
        append_stock_history(read_tab(spark, data_dir, family), root, family)

    def publish_report() -> None:
        active_skus = (
            read_active_skus(spark, data_dir) if family is FINISHED_GOODS else None
        )
        report.replace(
            compute_stockout_rates(
                history.read(),
                get_product_export(spark, root).read(),
                family,
                active_skus,
            )
        )

    load_job = Job(f"{family.name}_stock_history", "history", history, load_history)
    dependencies = [load_job.name, "erp_product_dimension"]
    return [
        load_job,
        Job(
            f"{family.name}_stockout_report",
            "history",
            report,
            publish_report,
            dependencies,
        ),
    ]


def nightly_jobs(spark: SparkSession, data_dir: str, root: str) -> list[Job]:
    """Return the nightly jobs in topological order."""
    stock_jobs = (
        job
        for family in FAMILIES.values()
        for job in _stock_jobs(spark, data_dir, root, family)
    )
    return [
        *_dimension_jobs(spark, data_dir, root),
        *_sales_jobs(spark, data_dir, root),
        *stock_jobs,
    ]


def run_jobs(spark: SparkSession, jobs: Sequence[Job], progress_folder: str) -> None:
    """Run the jobs with no completion marker in `progress_folder`. Independent jobs run concurrently.

    A failed job blocks its downstream jobs. The exception is raised after the remaining jobs have finished.
    """

    @inheritable_thread_target(spark)
    def run_job(job: Job, upstream_futures: list[Future]) -> None:
        for upstream_future in upstream_futures:
            upstream_future.result()
        marker_path = f"{progress_folder}/{job.name}"
        if files.exists(spark, marker_path):
            log.info("%s is done already", job.name)
        else:
            job.run()
            files.touch(spark, marker_path)

    futures: dict[str, Future] = {}
    with ThreadPoolExecutor(len(jobs)) as pool:
        for job in jobs:
            futures[job.name] = pool.submit(
                run_job, job, [futures[name] for name in job.needs]
            )
    for future in futures.values():
        future.result()


def _count_output_rows(job: Job) -> DataFrame:
    labels = F.lit(job.name).alias("job"), F.lit(job.zone).alias("zone")
    return job.output.read().agg(*labels, F.count("*").alias("row_count"))


def _resolve_run_id(spark: SparkSession, root: str) -> str:
    """Return the latest run's id if that run is unfinished, otherwise today's date."""
    last_run_id = max(files.list_dir(spark, f"{root}/runs"), default=None)
    return (
        last_run_id
        if last_run_id
        and not files.exists(spark, f"{root}/runs/{last_run_id}/{FINISHED_MARKER}")
        else str(date.today())
    )


def run_nightly(
    spark: SparkSession,
    data_dir: str,
    root: str,
    run_id: str | None = None,
    loads_only: bool = False,
) -> DataFrame:
    """Run the nightly jobs and return the row count of each job's output.

    Calling it again with the same `run_id` resumes that run. Run ids should sort chronologically. Without
    one, the latest run is resumed if it is unfinished, regardless of its start date; otherwise today's run
    starts. With `loads_only`, only jobs with no upstream dependencies run.
    """
    jobs = [
        job
        for job in nightly_jobs(spark, data_dir, root)
        if not (loads_only and job.needs)
    ]
    progress_folder = f"{root}/runs/{run_id or _resolve_run_id(spark, root)}"
    run_jobs(spark, jobs, progress_folder)
    if not loads_only:
        files.touch(spark, f"{progress_folder}/{FINISHED_MARKER}")
    return union_by_name(*map(_count_output_rows, jobs))


def nightly_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the nightly pipeline in two phases: run the loads, then resume with the downstream jobs."""
    root = root or new_scratch_path(spark)
    run_nightly(spark, data_dir, root, run_id, loads_only=True)
    return run_nightly(spark, data_dir, root, run_id)
