"""Build the numbered reports individually or write them as a batch."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.errors import InvalidInputError, MissingInputError
from ranktide.operators import reports
from ranktide.operators.history import is_latest, last_checks
from ranktide.operators.usage import quota_report
from ranktide.parallel import run_concurrently
from ranktide.sources.csv_files import read_csv, write_csv


@dataclass(frozen=True)
class ReportInputs:
    """Inputs shared by the reports. Those not needed by the selected reports may be omitted.

    A DataFrame lists its files when it is created, so all reports see a consistent history even if
    a run is appended concurrently. ``known_latest`` avoids the scan for the latest check.
    """

    rankings: DataFrame
    usage: DataFrame | None = None
    config: DataFrame | None = None
    pattern: str | None = None
    today: date = field(default_factory=lambda: datetime.now(UTC).date())
    known_latest: Column | None = None

    @cached_property
    def latest(self) -> Column:
        """Predicate matching the rows of the latest check, computed once for all reports."""
        predicate = self.known_latest
        return is_latest(last_checks(self.rankings)) if predicate is None else predicate


@dataclass(frozen=True)
class Report:
    """A report's directory name, its operator and the inputs passed to it as keyword arguments."""

    name: str
    operator: Callable[..., DataFrame]
    needs: tuple[str, ...] = ("rankings",)

    def build(self, inputs: ReportInputs) -> DataFrame:
        """Build the report, preserving the operator's sort order."""
        return self.operator(**{name: getattr(inputs, name) for name in self.needs})


_OF_LATEST_CHECK = ("rankings", "latest")

REPORTS = {
    1: Report("latest_rankings", reports.latest_rankings, _OF_LATEST_CHECK),
    2: Report("position_changes", reports.position_changes),
    3: Report("best_performers", reports.best_performers, _OF_LATEST_CHECK),
    4: Report("worst_performers", reports.worst_performers, _OF_LATEST_CHECK),
    5: Report("keyword_trends", reports.keyword_trends, ("rankings", "pattern")),
    6: Report("store_overview", reports.store_overview, _OF_LATEST_CHECK),
    7: Report("api_quota", quota_report, ("usage", "today")),
    8: Report("no_data_keywords", reports.no_data_keywords, ("config", "rankings")),
    9: Report("export", reports.export_rows),
}


def select_reports(numbers: Iterable[int], inputs: ReportInputs) -> dict[int, Report]:
    """Look up reports by number. Raises if a number is unknown or a required input is missing."""
    selected = {}
    for number in numbers:
        if number not in REPORTS:
            raise InvalidInputError(
                f"there is no report {number}; choose from 1 to {len(REPORTS)}"
            )
        selected[number] = REPORTS[number]
        for name in selected[number].needs:
            if getattr(inputs, name) is None:
                raise MissingInputError(f"report {number} needs the input '{name}'")
    if not selected:
        raise InvalidInputError("choose at least one report")
    return selected


def write_reports(
    inputs: ReportInputs, output_dir: str, numbers: Iterable[int] = REPORTS
) -> DataFrame:
    """Write each selected report as CSV to ``<output_dir>/<name>``, overwriting existing output.

    Returns ``report_no, report, row_count``, with rows counted from the written files.
    """

    def write_report(number: int, report: Report) -> DataFrame:
        df = report.build(inputs)
        path = f"{output_dir}/{report.name}"
        write_csv(df, path)
        return read_csv(df.sparkSession, path, df.schema).agg(
            F.lit(number).alias("report_no"),
            F.lit(report.name).alias("report"),
            F.count("*").alias("row_count"),
        )

    write_tasks = [
        partial(write_report, *item) for item in select_reports(numbers, inputs).items()
    ]
    counts = run_concurrently(inputs.rankings.sparkSession, *write_tasks)
    return reduce(lambda acc, df: acc.union(df), counts)
