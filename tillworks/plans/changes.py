"""Diff a new export against the store and report revenue restatements after loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillworks.model import Shop
from tillworks.operators.comparison import revenue_restatement, row_changes
from tillworks.plans.clean import cleaned_export
from tillworks.plans.load import load_all_or_nothing, loadable_rows
from tillworks.runtime import empty_table
from tillworks.sources.store import Store


def compare_export(raw: Shop, stored: Shop) -> DataFrame:
    """Return the `row_changes` that cleaning and loading `raw` would make, without publishing."""
    return row_changes(stored, loadable_rows(cleaned_export(raw)))


def publish_with_restatement(raw: Shop, store: Store, report_dir: str) -> DataFrame:
    """Clean `raw`, load it if it has no errors, and return the `revenue_restatement`.

    `replaced` indicates whether it was loaded. If not, the errors are in `report_dir` and the store
    is unchanged. A store that has never been loaded is treated as empty.
    """

    def read_snapshot() -> Shop:
        if store.is_loaded():
            return store.read()
        return Shop.build(lambda table: empty_table(store.spark, table.schema))

    previous_snapshot = read_snapshot()
    replaced = (
        load_all_or_nothing(cleaned_export(raw), store, report_dir).first().replaced
    )
    restated = revenue_restatement(previous_snapshot, read_snapshot())
    return restated.select(
        "order_month", lit(replaced).alias("replaced"), *restated.columns[1:]
    )
