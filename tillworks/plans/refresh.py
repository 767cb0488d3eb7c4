"""End-to-end pipeline: clean and load raw CSV files, then build the analyses and a report."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.model import TEXT, Shop, build_schema
from tillworks.operators.periods import ReportRequest, date_range_report
from tillworks.plans.analyses import run_analyses, standard_analyses
from tillworks.plans.audit import audit_edge_cases
from tillworks.plans.clean import CheckedExport, QualityReport, clean_to_files
from tillworks.plans.load import load_all_or_nothing, load_curated
from tillworks.runtime import empty_table, in_parallel
from tillworks.sources.csv_files import export_fingerprint, read_written_export
from tillworks.sources.csv_reader import read_csv_export
from tillworks.sources.filesystem import create_marker, exists, list_names_descending
from tillworks.sources.parquet import overwrite_table
from tillworks.sources.store import Store

# Pipeline steps, each recorded as an empty, sequentially numbered marker file.
_CLEANING = "cleaning"
_CLEANED = "cleaned"
_LOADED = "loaded"


class _Step(NamedTuple):
    """A parsed step marker. A `cleaned` marker also holds the input and output fingerprints."""

    number: str = "0"
    name: str = ""
    read: str = ""
    written: str = ""


@dataclass(frozen=True)
class Workspace:
    """An output folder with the subfolders `cleaned`, `quality`, `store` and `analyses`."""

    spark: SparkSession
    folder: str

    @property
    def store(self) -> Store:
        return Store(self.spark, f"{self.folder}/store")

    @property
    def quality_dir(self) -> str:
        return f"{self.folder}/quality"

    @property
    def analyses_dir(self) -> str:
        return f"{self.folder}/analyses"

    @property
    def cleaned_dir(self) -> str:
        return f"{self.folder}/cleaned"

    def clean(self, raw: Shop | str) -> QualityReport:
        """Write cleaned CSV files and a quality report for a raw export (a `Shop` or a folder).

        An invalid file raises `BrokenExport` before the workspace is modified.
        """
        if isinstance(raw, str):
            input_fingerprint = export_fingerprint(self.spark, raw)
            export = CheckedExport.read(self.spark, raw)
        else:
            input_fingerprint = ""
            export = CheckedExport.of(raw)
        self._record(_CLEANING)
        report = clean_to_files(export, self.cleaned_dir, self.quality_dir)
        self._record(
            _CLEANED,
            input_fingerprint,
            export_fingerprint(self.spark, self.cleaned_dir),
        )
        return report

    def cleaned(self) -> Shop:
        """Read the cleaned files, raising if an interrupted run may have left them incomplete.

        Export validation is skipped if their fingerprint matches the one recorded after cleaning.
        """
        step = self._last_step()
        if step.name == _CLEANING:
            raise RuntimeError(f"the last cleaning into {self.folder} did not finish")
        is_unmodified = step.written == export_fingerprint(self.spark, self.cleaned_dir)
        reader = read_written_export if is_unmodified else read_csv_export
        return reader(self.spark, self.cleaned_dir)

    def load(self) -> DataFrame:
        """Load the cleaned CSV files into the store."""
        summary = load_curated(self.cleaned(), self.store)
        self._record(_LOADED)
        return summary

    def load_all_or_nothing(self) -> DataFrame:
        """Load the cleaned CSV files only if they are free of errors."""
        summary = load_all_or_nothing(self.cleaned(), self.store, self.quality_dir)
        self._record(_LOADED)
        return summary

    def clean_and_load(self, input_dir: str, resume: bool = False) -> DataFrame:
        """Clean and load the export in `input_dir`.

        With `resume`, reuse an interrupted run's cleaned files if the input fingerprint matches.
        """
        step = self._last_step()
        if not (resume and step.read == export_fingerprint(self.spark, input_dir)):
            self.clean(input_dir)
        return self.load()

    def _last_step(self) -> _Step:
        return _Step(
            *next(list_names_descending(self.spark, f"{self.folder}/steps"), "0").split(
                "-"
            )
        )

    def _record(self, *fields: str) -> None:
        marker_name = "-".join((f"{int(self._last_step().number) + 1:010d}", *fields))
        create_marker(self.spark, f"{self.folder}/steps/{marker_name}")


class RefreshResult(NamedTuple):
    """The result of each step of a full refresh."""

    quality: QualityReport
    load: DataFrame
    analyses: DataFrame
    audit: DataFrame
    report: DataFrame | None


def full_refresh(
    workspace: Workspace,
    input_dir: str,
    as_of: datetime,
    request: ReportRequest | None = None,
    resume: bool = False,
) -> RefreshResult:
    """Rebuild everything in `workspace` from the four CSV inputs in `input_dir`.

    Every output is overwritten, so a run interrupted at any point is safe to retry. With `resume`,
    a completed cleaning step is skipped if the inputs have not changed.
    """
    spark = workspace.spark
    load_summary = workspace.clean_and_load(input_dir, resume)
    shop = workspace.store.read()
    results = in_parallel(
        spark,
        lambda: run_analyses(shop, workspace.analyses_dir, standard_analyses(as_of)),
        lambda: audit_edge_cases(shop, workspace.quality_dir, as_of),
        lambda: _store_report(workspace, shop, request),
    )
    return RefreshResult(
        QualityReport.read(spark, workspace.quality_dir), load_summary, *results
    )


def _store_report(
    workspace: Workspace, shop: Shop, request: ReportRequest | None
) -> DataFrame | None:
    """Write the requested report. If `request` is None, empty any stale report instead."""
    if request is not None:
        return overwrite_table(
            date_range_report(shop, request), workspace.folder, "report"
        )
    if exists(workspace.spark, f"{workspace.folder}/report"):
        overwrite_table(
            empty_table(workspace.spark, build_schema(metric=TEXT)),
            workspace.folder,
            "report",
        )
    return None
