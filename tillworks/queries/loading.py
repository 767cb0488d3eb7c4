"""Queries that run the file-based jobs: reading, exporting, cleaning, loading and refreshing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.model import CUSTOMERS, ORDER_ITEMS, PRODUCTS, Shop
from tillworks.operators.periods import ReportRequest
from tillworks.operators.sales import enrich_order_lines
from tillworks.plans import analyses, changes, load, refresh
from tillworks.plans.clean import cleaned_export
from tillworks.queries.parameters import AS_OF, MONTHLY_REPORT
from tillworks.runtime import scratch_folder
from tillworks.sources.csv_files import write_csv_export
from tillworks.sources.csv_reader import read_csv_export, read_csv_table
from tillworks.sources.csv_uploads import validate_uploads, parse_uploads
from tillworks.sources.parquet import (
    read_csv_uploads,
    read_next_export,
    read_raw_export,
    read_shop,
)
from tillworks.sources.store import Store

SALES_BY_CUSTOMER_TYPE = """
    SELECT customer_type, status, category,
           count(*) AS line_count,
           count(DISTINCT order_id) AS order_count,
           double(round(sum(
               coalesce(quantity * unit_price, 0) * (100 - coalesce(discount_percent, 0)) * 0.01
           ), 2)) AS total_revenue
    FROM order_items
    JOIN products USING (product_id)
    JOIN (orders LEFT JOIN customers USING (customer_id)) USING (order_id)
    GROUP BY customer_type, status, category
"""


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded CSV files, mapping fields to table columns by header."""
    return parse_uploads(read_csv_uploads(spark, data_dir))


def refuse_broken_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded CSV file and report any error that would fail the job."""
    return validate_uploads(read_csv_uploads(spark, data_dir)).drop("file_name")


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all four tables to CSV and read back the customers."""
    return read_csv_table(
        spark, _write_scratch_csv(read_shop(spark, data_dir)), CUSTOMERS
    )


def clean_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw export's CSV files and return the defect counts."""
    return _create_workspace(spark).clean(_restore_csv_files(spark, data_dir)).counts


def load_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned export and return the source, loaded and quarantined row counts."""
    workspace = _create_workspace(spark)
    workspace.clean(read_raw_export(spark, data_dir))
    return workspace.load()


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned export and count rejected rows by table, reason and column."""
    return load.quarantine_summary(
        _create_loaded_workspace(spark, data_dir).store.current()
    )


def sql_on_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query a loaded store with SQL for sales by customer type, status and category."""
    store_dir = _create_loaded_workspace(spark, data_dir).store.folder
    return Store(spark, store_dir).sql(SALES_BY_CUSTOMER_TYPE)


def compare_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows that the shop's next export would insert, update and delete."""
    raw = read_csv_export(spark, _write_scratch_csv(read_next_export(spark, data_dir)))
    return changes.compare_export(raw, read_shop(spark, data_dir))


def publish_with_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a copy of the shop with the next export and explain the monthly revenue changes."""
    workspace = _create_workspace(spark)
    workspace.store.replace(read_shop(spark, data_dir))
    raw = read_csv_export(
        spark, _write_scratch_csv(read_next_export(spark, data_dir), gzip=True)
    )
    return changes.publish_with_restatement(raw, workspace.store, workspace.quality_dir)


def load_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a copy of the shop if the cleaned export has no errors, and report the outcome."""
    workspace = _create_workspace(spark)
    workspace.store.replace(read_shop(spark, data_dir))
    cleaned = cleaned_export(read_raw_export(spark, data_dir))
    return load.load_all_or_nothing(cleaned, workspace.store, workspace.quality_dir)


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts in the cleaned files and the store; rejected rows cause a mismatch."""
    workspace = _create_loaded_workspace(spark, data_dir)
    return load.reconcile_row_counts(workspace.cleaned(), workspace.store.read())


def reload_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an interrupted load, resume the run and return the stored order lines."""
    input_dir = _restore_csv_files(spark, data_dir)
    workspace = _create_workspace(spark)
    workspace.clean(input_dir)
    load.stage_tables(
        workspace.cleaned(), workspace.store.new_snapshot(), (CUSTOMERS, PRODUCTS)
    )

    workspace.clean_and_load(input_dir, resume=True)
    enrichment_cols = (
        "customer_id",
        "order_date",
        "status",
        "product_name",
        "registration_date",
    )
    return enrich_order_lines(workspace.store.read()).select(
        *ORDER_ITEMS.columns, *enrichment_cols
    )


def run_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sixteen standard analyses and return the size of each."""
    shop = read_shop(spark, data_dir)
    output_dir = scratch_folder(spark, "analyses")
    return analyses.run_analyses(shop, output_dir, analyses.standard_analyses(AS_OF))


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw CSV files and return the size of each stored analysis."""
    return _run_refresh(spark, data_dir, request=None).analyses


def full_refresh_with_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh from the raw CSV files and return the monthly report."""
    return _run_refresh(spark, data_dir, MONTHLY_REPORT).report


def _run_refresh(
    spark: SparkSession, data_dir: str, request: ReportRequest | None
) -> refresh.RefreshResult:
    input_dir = _restore_csv_files(spark, data_dir)
    return refresh.full_refresh(_create_workspace(spark), input_dir, AS_OF, request)


def _restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived raw export back to CSV files, unchanged, and return their folder."""
    return _write_scratch_csv(read_raw_export(spark, data_dir))


def _write_scratch_csv(tables: Shop, gzip: bool = False) -> str:
    export_dir = scratch_folder(tables.orders.sparkSession, "export")
    write_csv_export(tables, export_dir, gzip)
    return export_dir


def _create_loaded_workspace(spark: SparkSession, data_dir: str) -> refresh.Workspace:
    workspace = _create_workspace(spark)
    workspace.clean(read_raw_export(spark, data_dir))
    workspace.load()
    return workspace


def _create_workspace(spark: SparkSession) -> refresh.Workspace:
    return refresh.Workspace(spark, scratch_folder(spark, "workspace"))
