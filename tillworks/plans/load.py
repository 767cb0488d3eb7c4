"""Load cleaned string rows into the store, either quarantining invalid rows or aborting on any."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    lit,
    monotonically_increasing_id,
    nullif,
    struct,
    substring_index,
    when,
)

from tillworks.model import COUNT, FLAG, TABLES, TEXT, Shop, Table, build_schema
from tillworks.operators.constraints import (
    find_all_duplicate_keys,
    raw_name,
    find_duplicate_keys,
    row_errors,
    cast_rows,
    find_typed_violations,
)
from tillworks.operators.skew import join_before_grouping
from tillworks.runtime import in_parallel, map_in_parallel, materialize, summary_table
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.store import Snapshot, Store

_ROW_COUNTS_SCHEMA = build_schema(
    table_name=TEXT, source_rows=COUNT, loaded_rows=COUNT, matches=FLAG
)
_LOAD_SUMMARY_SCHEMA = build_schema(
    table_name=TEXT,
    source_rows=COUNT,
    loaded_rows=COUNT,
    rejected_rows=COUNT,
    matches=FLAG,
)
_STRICT_LOAD_SUMMARY_SCHEMA = build_schema(
    table_name=TEXT,
    source_rows=COUNT,
    error_rows=COUNT,
    replaced=FLAG,
    stored_rows=COUNT,
)

_CONFLICTING = "primary_key:conflicting_rows"
_REPEATED = "primary_key:repeated_row"


class RowCounts(NamedTuple):
    """A table's row counts in the source (`sent`) and in each target (`found`)."""

    table_name: str
    sent: int
    found: tuple[int, ...]

    @classmethod
    def of(cls, table: Table, *source_and_targets: DataFrame) -> RowCounts:
        """Count the rows of the source and all targets in one Spark job."""
        indices = range(len(source_and_targets))
        tagged_dfs = (
            source_and_targets[i].select(lit(i).alias("place")) for i in indices
        )
        count_exprs = (count_if(col("place") == i) for i in indices)
        source_count, *target_counts = (
            reduce(DataFrame.union, tagged_dfs).agg(*count_exprs).first()
        )
        return cls(table.name, source_count, tuple(target_counts))

    @property
    def matches(self) -> bool:
        return self.sent == sum(self.found)

    def as_row(self) -> tuple:
        return self.table_name, self.sent, *self.found, self.matches


class RowCountMismatch(RuntimeError):
    """Raised when a new snapshot's row counts do not reconcile with the source."""


def load_curated(cleaned: Shop, store: Store) -> DataFrame:
    """Replace the store with the valid rows of `cleaned` and quarantine the rest.

    Row counts are reconciled before the snapshot is published. The tables are then registered as
    views for `spark.sql`. Returns the row counts per table.
    """
    snapshot = store.new_snapshot()
    table_counts = stage_tables(cleaned, snapshot, TABLES)
    if not all(counts.matches for counts in table_counts):
        raise RowCountMismatch(f"{snapshot.folder} was not published: {table_counts}")
    store.publish(snapshot)
    store.read().create_views()
    return summary_table(
        store.spark, [counts.as_row() for counts in table_counts], _LOAD_SUMMARY_SCHEMA
    )


def stage_tables(
    cleaned: Shop, snapshot: Snapshot, tables: Iterable[Table]
) -> list[RowCounts]:
    """Write each table's valid and rejected rows to an unpublished snapshot and count both."""

    def stage_table(table: Table) -> RowCounts:
        validated = _parse_and_validate(cleaned, table)
        flagged = _with_rejection_reason(validated, table)
        rejected = flagged.filter(col("reason").isNotNull()).select(
            *(col(raw_name(name)).alias(name) for name in table.columns), "reason"
        )
        in_parallel(
            snapshot.spark,
            lambda: snapshot.write(table, flagged.filter(col("reason").isNull())),
            lambda: snapshot.write_rejected(table, rejected),
        )
        return RowCounts.of(
            table, validated, snapshot.read(table), snapshot.read_rejected(table)
        )

    return map_in_parallel(snapshot.spark, stage_table, tables)


def loadable_rows(cleaned: Shop) -> Shop:
    """Return the typed rows that `load_curated` would write to the store."""

    def get_valid_rows(table: Table) -> DataFrame:
        flagged = _with_rejection_reason(_parse_and_validate(cleaned, table), table)
        return flagged.filter(col("reason").isNull()).select(table.columns)

    return Shop(*map_in_parallel(cleaned.orders.sparkSession, get_valid_rows, TABLES))


def quarantine_summary(snapshot: Snapshot) -> DataFrame:
    """Count rejected rows by table, reason and column, with `rank` 1 for the most frequent.

    A row with multiple errors is counted once, under the first error listed.
    """

    def parse_rejection_reasons(table: Table) -> DataFrame:
        first_error = substring_index("reason", ",", 1)
        rule, column = (substring_index(first_error, ":", index) for index in (1, -1))
        reason = (
            when(first_error == _CONFLICTING, "conflicting_key")
            .when(first_error == _REPEATED, "duplicate_row")
            .when(rule == "primary_key", "missing_key")
            .otherwise(rule)
        )
        return snapshot.read_rejected(table).select(
            lit(table.name).alias("table_name"),
            reason.alias("reason"),
            when(rule == "primary_key", table.key)
            .otherwise(column)
            .alias("column_name"),
        )

    rejected = reduce(DataFrame.union, map(parse_rejection_reasons, TABLES))
    counts = rejected.groupBy(rejected.columns).agg(count("*").alias("rejected_rows"))
    # An unpartitioned window is safe: there are at most a few rows per column of the four tables.
    rank = dense_rank().over(Window.orderBy(desc("rejected_rows")))
    return counts.withColumn("rank", rank.cast(COUNT))


def load_all_or_nothing(cleaned: Shop, store: Store, report_dir: str) -> DataFrame:
    """Replace the store with `cleaned` only if it has no errors, including duplicate rows.

    Errors are written to the `load_errors` table in `report_dir`. Warnings never block a load.
    Returns the row counts per table, whether or not the store was replaced.
    """
    spark = store.spark
    validated = Shop(
        *map_in_parallel(spark, partial(_parse_and_validate, cleaned), TABLES)
    )
    duplicate_keys = find_all_duplicate_keys(validated)
    errors = find_typed_violations(validated, duplicate_keys).filter(
        col("severity") == "error"
    )
    _, *error_counts = in_parallel(
        spark,
        lambda: overwrite_table(errors, report_dir, "load_errors"),
        *(
            partial(_count_error_rows, validated, duplicate_keys, table)
            for table in TABLES
        ),
    )
    should_replace = not any(error_counts)
    if should_replace:
        store.replace(validated)
    targets = [store.read()] if store.is_loaded() else []
    summary = [
        (counts.table_name, counts.sent, error_count, should_replace, sum(counts.found))
        for counts, error_count in zip(_count_tables(validated, *targets), error_counts)
    ]
    return summary_table(spark, summary, _STRICT_LOAD_SUMMARY_SCHEMA)


def reconcile_row_counts(source: Shop, loaded: Shop) -> DataFrame:
    """Return each table's row counts in `source` and `loaded`, and whether they match."""
    summary = [counts.as_row() for counts in _count_tables(source, loaded)]
    return summary_table(source.orders.sparkSession, summary, _ROW_COUNTS_SCHEMA)


def _parse_and_validate(cleaned: Shop, table: Table) -> DataFrame:
    """Parse and materialize a table, adding `errors` and `row_id` columns.

    A raw string is materialized only when it differs from its typed value cast back to a string.
    """
    metadata_cols = {
        "errors": row_errors(table),
        "row_id": monotonically_increasing_id(),
    }
    canonical_text = {raw_name(name): col(name).cast(TEXT) for name in table.columns}
    df = cast_rows(cleaned.rows(table), table).withColumns(metadata_cols)
    df = df.withColumns(
        {raw: nullif(raw, text) for raw, text in canonical_text.items()}
    )
    df = materialize(df, compression="zstd")
    return df.withColumns(
        {raw: coalesce(raw, text) for raw, text in canonical_text.items()}
    )


def _with_rejection_reason(checked: DataFrame, table: Table) -> DataFrame:
    """Add a rejection `reason` column, which is null for loadable rows.

    Rows with row-level errors are rejected first. Remaining rows that share a key are deduplicated
    if their typed values are identical. Otherwise all are rejected, as the correct one is unknown.
    """
    reason = coalesce(
        "errors",
        when(col("conflicting"), _CONFLICTING),
        when(col("row_id") != col("chosen_row"), _REPEATED),
    )
    resolved_keys = _resolve_duplicate_keys(checked, table)
    return checked.join(resolved_keys, table.key, "left").withColumn("reason", reason)


def _resolve_duplicate_keys(checked: DataFrame, table: Table) -> DataFrame:
    """Return a `conflicting` flag and a `chosen_row` ID for each duplicate key among valid rows."""
    valid_rows = checked.filter(col("errors").isNull())
    typed_values = struct(*table.columns)
    sort_key = struct(*map(raw_name, table.columns), "row_id")
    return materialize(
        join_before_grouping(
            valid_rows, find_duplicate_keys(valid_rows, table), table.key, "left_semi"
        )
        .groupBy(table.key)
        .agg(
            (F.min(typed_values) != F.max(typed_values)).alias("conflicting"),
            F.min(sort_key)["row_id"].alias("chosen_row"),
        )
    )


def _count_error_rows(checked: Shop, repeated: Shop, table: Table) -> int:
    duplicate_keys = repeated.rows(table).withColumn("is_repeated", lit(True))
    flagged = checked.rows(table).join(duplicate_keys, table.key, "left")
    return flagged.filter(col("is_repeated") | col("errors").isNotNull()).count()


def _count_tables(*shops: Shop) -> list[RowCounts]:
    def count_rows(table: Table) -> RowCounts:
        return RowCounts.of(table, *(shop.rows(table) for shop in shops))

    return map_in_parallel(shops[0].orders.sparkSession, count_rows, TABLES)
