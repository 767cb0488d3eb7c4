"""Reader for external CSV exports that validates every file before its data is used.

A single scan of the raw lines extracts each file's header and detects errors. Most files have one
record per line and are read with Spark's CSV source. In multiline files, a line may start inside a
quoted field. Their records are reassembled with window functions, so a large file can still be
split across many tasks.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillworks.functions import csv_syntax
from tillworks.model import TABLES, TEXT, Shop, Table, build_schema
from tillworks.runtime import map_in_parallel, materialize, materialize_measuring
from tillworks.sources.csv_files import CSV_OPTIONS, repartition_if_large
from tillworks.sources.filesystem import escape_glob

_MAX_REPORTED_ERRORS = 10

# Quote state is tracked per slice: lines whose numbers differ only in this many low-order bits.
_SLICE_BITS = 16
_SLICE_KEYS = ["file_key", "split", "slice"]

# Whether the text ends inside quotes, for each possible start state: outside or inside quotes.
_QUOTE_STATES = ("from_outside", "from_inside")


class BrokenExport(ValueError):
    """Reading the files would lose or misalign data. `faults` maps each bad file to its error."""

    def __init__(self, faults: Mapping[str, str]) -> None:
        self.faults = dict(sorted(faults.items()))
        details = [f"{path}: {error}" for path, error in self.faults.items()][
            :_MAX_REPORTED_ERRORS
        ]
        super().__init__(f"{len(faults)} broken CSV file(s): {'; '.join(details)}")


class _File(NamedTuple):
    path: str
    file_key: int | None = None
    size: int = 0
    header: Sequence[str] = ()
    is_plain: bool = True
    verdict: str = "empty"


def read_csv_export(spark: SparkSession, folder: str) -> Shop:
    """Read the four tables in `folder` with all columns as strings."""
    return Shop(*map_in_parallel(spark, partial(read_csv_table, spark, folder), TABLES))


def read_csv_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read one table from the export in `folder` using `read_csv_files`."""
    return read_csv_files(spark, [f"{folder}/{table.name}.csv"], table)


def read_csv_files(spark: SparkSession, paths: list[str], table: Table) -> DataFrame:
    """Read the files at `paths` as strings. Empty fields and missing trailing fields are null.

    Columns are matched by name against each file's header, in any order. Raises
    `BrokenExport` if a file is empty, has an unclosed quote, does not match the table's
    columns, or has a record with more fields than its header.
    """
    files = _inspect_files(spark, paths, table)
    _raise_if_invalid({file.path: file.verdict for file in files if file.is_plain})
    file_groups = defaultdict(list)
    for file in files:
        file_groups[tuple(file.header), file.is_plain].append(file)

    def read_group(group: list[_File]) -> DataFrame:
        group_paths = (
            paths
            if len(file_groups) == 1
            else [escape_glob(file.path) for file in group]
        )
        if not group[0].is_plain:
            return _read_multiline_files(_read_lines(spark, group_paths), group, table)
        reader = spark.read.schema(build_schema(**dict.fromkeys(group[0].header, TEXT)))
        return reader.options(**CSV_OPTIONS).csv(group_paths).select(table.columns)

    df = reduce(DataFrame.union, map(read_group, file_groups.values()))
    return repartition_if_large(df, sum(file.size for file in files))


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read raw lines with file metadata. `split` and `number` give their order within a file."""
    return spark.read.text(paths, lineSep="\n").select(
        xxhash64("_metadata.file_path").alias("file_key"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        col("value").alias("line"),
        "_metadata.file_path",
        "_metadata.file_size",
    )


def _inspect_files(spark: SparkSession, paths: list[str], table: Table) -> list[_File]:
    """Return each file's metadata and validation status. Non-plain files get a header-only check."""
    lines_df = _read_lines(spark, paths)
    line = col("line")
    has_column_name = reduce(operator.or_, map(line.contains, table.columns))
    header_candidate = when((col("split") == 0) & has_column_name, line).otherwise("")
    first_line = regexp_replace(min_by("text", struct("split", "number")), r"\r\z", "")
    header = csv_syntax.parse_values(first_line)
    is_plain = bool_and("is_plain")
    overlong_count = when(is_plain, F.sum("overlong"))
    metadata_df = (
        lines_df.filter(~_is_empty(line))
        .groupBy("file_path", "file_size", "split", header_candidate.alias("text"))
        .agg(
            F.min("number").alias("number"),
            bool_and(csv_syntax.is_plain_line(line)).alias("is_plain"),
            count_if(_has_extra_fields(line, table)).alias("overlong"),
        )
        .groupBy("file_path")
        .agg(
            xxhash64("file_path"),
            F.max("file_size"),
            header,
            is_plain,
            csv_syntax.verdict(header, lit(table.columns), lit(False), overlong_count),
        )
    )
    metadata = {urlparse(uri).path: rest for uri, *rest in metadata_df.collect()}
    files = [
        _File(unquote(uri), *metadata.get(urlparse(uri).path, ()))
        for uri in lines_df.inputFiles()
    ]
    return files or list(map(_File, paths))


def _read_multiline_files(
    lines_df: DataFrame, files: list[_File], table: Table
) -> DataFrame:
    """Parse multiline `files` that share a header, applying record-level validation."""
    header = list(files[0].header)
    is_overlong = array_size("values") > len(table.columns)
    records_df, metrics = materialize_measuring(
        _assemble_records(lines_df), faulty=count_if(col("is_unclosed") | is_overlong)
    )
    statuses = {file.file_key: file.verdict for file in files}
    if metrics["faulty"]:
        error_aggs = bool_or("is_unclosed"), count_if(is_overlong)
        status = csv_syntax.verdict(lit(header), lit(table.columns), *error_aggs)
        statuses = dict(records_df.groupBy("file_key").agg(status).collect())
    _raise_if_invalid({file.path: statuses[file.file_key] for file in files})
    columns = (
        nullif(get("values", header.index(name)), lit("")) for name in table.columns
    )
    return records_df.filter(col("record") > 0).select(*columns).toDF(*table.columns)


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble lines into records and parse their `values`. The header is record 0."""
    # Skip lines after an unclosed quote, since they can make up most of the file.
    fragments = collect_list(
        when(~col("is_unclosed"), struct("split", "number", "line"))
    )
    text = regexp_replace(array_join(sort_array(fragments)["line"], "\n"), r"\r\z", "")
    return (
        _with_record_numbers(_with_slice_states(lines_df))
        .groupBy("file_key", "record", "is_unclosed")
        .agg(text.alias("text"))
        .withColumn("values", csv_syntax.parse_values(col("text")))
        .drop("text")
    )


def _with_slice_states(lines_df: DataFrame) -> DataFrame:
    """Add the running quote state and completed record count per slice, for both start states."""
    line = col("line")
    running_window = (
        Window.partitionBy(_SLICE_KEYS)
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sliced_df = lines_df.drop("file_path", "file_size").withColumns(
        {
            "slice": shiftright("number", _SLICE_BITS),
            "from_outside": csv_syntax.ends_inside_quotes(line),
            "from_inside": csv_syntax.ends_inside_quotes(concat(lit('"'), line)),
        }
    )
    completed_counts = {
        f"ended_{state}": F.sum((~col(state) & ~_is_empty(line)).cast("int")).over(
            running_window
        )
        for state in _QUOTE_STATES
    }
    return materialize(
        _accumulate_quote_states(sliced_df, running_window).withColumns(
            completed_counts
        )
    )


def _with_record_numbers(sliced_df: DataFrame) -> DataFrame:
    """Add each line's `record` number and `is_unclosed` flag, dropping empty lines between records.

    Slice start states are derived from the last line of each slice, which avoids shuffling the
    other lines.
    """

    def select_by_start_state(prefix: str = "") -> Column:
        outside, inside = (col(prefix + state) for state in _QUOTE_STATES)
        return when(col("starts_inside"), inside).otherwise(outside)

    ends_in_quotes = select_by_start_state()
    completed_count = select_by_start_state("ended_")
    file_window = Window.partitionBy("file_key")
    ordered_window = file_window.orderBy("split", "slice")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    state_cols = [
        prefix + state for prefix in ("", "ended_") for state in _QUOTE_STATES
    ]
    slice_ends_df = sliced_df.groupBy(_SLICE_KEYS).agg(
        *(max_by(name, "number").alias(name) for name in state_cols)
    )
    slice_starts_df = (
        _accumulate_quote_states(slice_ends_df, running_window)
        .withColumn(
            "starts_inside", lag("from_outside", default=False).over(ordered_window)
        )
        .withColumn("ended", completed_count)
        .select(
            *_SLICE_KEYS,
            "starts_inside",
            (F.sum("ended").over(running_window) - col("ended")).alias("earlier"),
            F.sum("ended").over(file_window).alias("records"),
        )
    )
    record_number = col("earlier") + completed_count - (~ends_in_quotes).cast("int")
    return (
        sliced_df.join(broadcast(slice_starts_df), _SLICE_KEYS)
        .filter(ends_in_quotes | ~_is_empty(col("line")))
        .withColumns(
            {"record": record_number, "is_unclosed": record_number == col("records")}
        )
    )


def _accumulate_quote_states(
    segments_df: DataFrame, running_window: WindowSpec
) -> DataFrame:
    """Convert per-segment quote states into cumulative states over `running_window`.

    A text segment either resets the state to a fixed value, preserves it or flips it. The state
    after any segment is therefore determined by the last reset and the number of flips since.
    """
    outside, inside, flips = map(col, (*_QUOTE_STATES, "flips"))
    last_reset = last(
        when(outside == inside, outside.cast("int") - flips), ignorenulls=True
    )
    states = {
        state: (coalesce("settled", lit(start_state)) + flips) % 2 == 1
        for start_state, state in enumerate(_QUOTE_STATES)
    }
    return (
        segments_df.withColumn(
            "flips", F.sum((outside & ~inside).cast("int")).over(running_window)
        )
        .withColumn("settled", last_reset.over(running_window))
        .withColumns(states)
        .drop("flips", "settled")
    )


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _has_extra_fields(record: Column, table: Table) -> Column:
    return csv_syntax.has_more_fields(record, lit(len(table.columns)))


def _raise_if_invalid(statuses: Mapping[str, str]) -> None:
    if errors := {
        path: status
        for path, status in statuses.items()
        if status != csv_syntax.STATUS_OK
    }:
        raise BrokenExport(errors)
