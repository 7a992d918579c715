"""Compute per-series changes between two snapshots or runs.

There are two steps. *Pairing* produces one row per series or unmatched record, with ``old_pos``,
``new_pos``, ``change`` and ``status``. *Listing* filters and sorts those rows. Volume, clicks and
impressions come from the new side, or from the old side if the series is gone.
"""

from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.dates import date_in
from ranktide.functions.decimals import rounded_ratio, to_wide_decimal
from ranktide.functions.positions import MIN_CHANGE, change_status, position_delta
from ranktide.operators.history import (
    pair_consecutive_runs,
    select_series,
    preferred_record,
)
from ranktide.operators.ranking import with_rank
from ranktide.operators.records import LINE_KEY
from ranktide.operators.runs import prepare_runs_for_join, collect_distinct_dates
from ranktide.operators.skew import sort_skewed_rows
from ranktide.operators.watchlist import get_tracked_series
from ranktide.schemas import SERIES_KEY, SERIES_SORT_KEY, TWO_DECIMAL_TYPE
from ranktide.workspace import materialize

# Display order of the status sections.
SECTIONS = ("improved", "declined", "new", "gone", "unchanged")
SORT_FIELDS = ("change", "volume", "position")
DUPLICATE_RULES = ("file_order", "newest")

_METRIC_COLUMNS = ["position", "volume", "clicks", "impressions"]


@dataclass(frozen=True)
class DiffOptions:
    """Options for comparing two snapshots.

    ``min_change``: minimum absolute change to report. New and gone keywords are always included.
    ``sort_by``: sort order for matched keywords: signed ``change`` or ``volume`` descending, or new
    ``position`` ascending. New and gone keywords are always sorted by volume.
    ``domain``: compare only this store.
    ``verbose``: include all keywords, even unchanged ones.
    ``duplicates``: how to handle series duplicated by a rerun. ``file_order`` pairs the last old
    record with the first new one and classifies the remaining new records as new. ``newest``
    deduplicates each side to its latest check.
    """

    min_change: Decimal | int = MIN_CHANGE
    sort_by: str = "change"
    domain: str | None = None
    verbose: bool = False
    duplicates: str = "file_order"

    def __post_init__(self) -> None:
        for name, allowed in (
            ("sort_by", SORT_FIELDS),
            ("duplicates", DUPLICATE_RULES),
        ):
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {allowed}, not {getattr(self, name)!r}"
                )


def pair_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair each series' last old record with its first new one, by file path and line number."""
    record = F.struct(*LINE_KEY, *_METRIC_COLUMNS)
    new = materialize(new.select(*SERIES_KEY, *LINE_KEY, *_METRIC_COLUMNS))
    last_old = old.groupBy(SERIES_SORT_KEY).agg(F.max(record).alias("old"))
    first_new = new.groupBy(SERIES_SORT_KEY).agg(F.min(record).alias("new"))
    # Join on the line key to avoid skew when a series has many duplicates.
    remaining_new = new.join(first_new.select("new.*"), LINE_KEY, "left_anti")
    unpaired = remaining_new.select(*SERIES_KEY, record.alias("new"))
    paired = last_old.join(first_new, SERIES_SORT_KEY, "full")
    return _classify_changes(paired.unionByName(unpaired, allowMissingColumns=True))


def pair_runs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair each series' latest checks in ``old`` and ``new``. Null volume defaults to 0."""
    latest_record = preferred_record(
        "impressions", "clicks", F.zeroifnull("volume").alias("volume")
    )
    before = old.groupBy(SERIES_SORT_KEY).agg(latest_record.alias("old"))
    after = new.groupBy(SERIES_SORT_KEY).agg(latest_record.alias("new"))
    return _classify_changes(before.join(after, SERIES_SORT_KEY, "full"))


def find_changes(
    old: DataFrame, new: DataFrame, options: DiffOptions = DiffOptions()
) -> DataFrame:
    """Return the unsorted changes between two snapshots, filtered according to ``options``."""
    pair_fn = pair_records if options.duplicates == "file_order" else pair_runs
    pairs = pair_fn(
        select_series(old, options.domain), select_series(new, options.domain)
    )
    return significant_changes(pairs, options)


def changes_between_runs(
    old: DataFrame, new: DataFrame, options: DiffOptions = DiffOptions()
) -> DataFrame:
    """Apply ``find_changes`` to history rows, using latest checks since there is no file order."""
    return find_changes(old, new, replace(options, duplicates="newest"))


def last_two_runs(rankings: DataFrame) -> list[DataFrame]:
    """Return the rows of the previous run date (empty if there is none) and of the latest one."""
    run_dates = collect_distinct_dates(rankings)
    return [
        rankings.filter(date_in("run_date", dates))
        for dates in (run_dates[-2:-1], run_dates[-1:])
    ]


def latest_changes(
    rankings: DataFrame, options: DiffOptions = DiffOptions()
) -> DataFrame:
    """Return the changes between the last two run dates. With only one date, all series are new."""
    return changes_between_runs(*last_two_runs(rankings), options)


def significant_changes(
    pairs: DataFrame, options: DiffOptions = DiffOptions()
) -> DataFrame:
    """Drop unchanged keywords and changes below the threshold, unless ``options.verbose`` is set."""
    if options.verbose:
        return pairs
    change = F.col("change")
    threshold = F.lit(Decimal(str(options.min_change)))
    return pairs.filter(
        change.isNull() | ((change != 0) & (F.abs(change) >= threshold))
    )


def list_changes(changes: DataFrame, options: DiffOptions = DiffOptions()) -> DataFrame:
    """Sort ``changes`` by section and by rank (``place``) within each section. Ties share a rank."""
    by_volume = -to_wide_decimal("volume")
    matched_order = {
        "change": -F.col("change"),
        "volume": by_volume,
        "position": F.col("new_pos"),
    }
    sort_key = F.when(F.col("change").isNull(), by_volume).otherwise(
        matched_order[options.sort_by]
    )
    ranked = with_rank(materialize(changes), [sort_key], within=["status"])
    section_index = F.array_position(F.lit(list(SECTIONS)), F.col("status"))
    return sort_skewed_rows(ranked, section_index, "place", *SERIES_KEY)


def new_keywords(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return only the new section: records with no match in ``old``, by descending volume.

    If a rerun duplicated a series, only its first record is matched. ``new_series`` excludes the rest.
    """
    first_lines = new.groupBy(SERIES_SORT_KEY).agg(
        F.min(F.struct(*LINE_KEY)).alias("line")
    )
    matched_lines = first_lines.join(
        _distinct_series(old), SERIES_SORT_KEY, "left_semi"
    ).select("line.*")
    return _build_section(new.join(matched_lines, LINE_KEY, "left_anti"))


def new_series(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the series found only in ``new``, with their last metrics, by descending volume."""
    last_records = new.groupBy(SERIES_SORT_KEY).agg(
        F.max(F.struct(*LINE_KEY, *_METRIC_COLUMNS)).alias("last")
    )
    unmatched = last_records.join(_distinct_series(old), SERIES_SORT_KEY, "left_anti")
    return _build_section(unmatched.select(*SERIES_KEY, "last.*"))


def gone_keywords(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the series found only in ``old``, with their last metrics, by descending volume."""
    return new_series(new, old)


def summarise_changes(changes: DataFrame) -> DataFrame:
    """Return one row with the section counts and the mean absolute improvement and decline."""
    status = F.col("status")
    return changes.agg(
        *_change_counts(improved=status == "improved", declined=status == "declined")
    )


def summarise_all_runs(
    rankings: DataFrame, min_change: Decimal | int = MIN_CHANGE
) -> DataFrame:
    """Summarise run-over-run changes per store. Changes below ``min_change`` count as ``steady``."""
    change = F.col("change")
    is_significant = F.abs(change) >= F.lit(min_change)
    improved = is_significant & (change > 0)
    declined = is_significant & (change < 0)
    by_store = pair_consecutive_runs(rankings).groupBy(
        "run_date", "previous_date", "domain"
    )
    aggregates = _change_counts(improved, declined)
    aggregates.insert(2, F.count_if(~improved & ~declined).alias("steady"))
    return by_store.agg(*aggregates)


def explain_gone_series(
    rankings: DataFrame, errors: DataFrame, runs: DataFrame, config: DataFrame
) -> DataFrame:
    """Return the reason each series disappeared between consecutive run dates.

    The history only stores lookups with data, so a diff alone cannot distinguish the three causes:
    ``lookup_failed``, ``untracked`` (no longer on the watchlist) and ``no_data``.
    """
    runs, _ = prepare_runs_for_join(runs)
    failed = errors.join(runs, "run_id").select(
        *SERIES_KEY, "run_date", F.lit(True).alias("failed")
    )
    tracked = get_tracked_series(config).select(
        *SERIES_KEY, F.lit(True).alias("tracked")
    )
    reason = (
        F.when(F.col("failed"), "lookup_failed")
        .when(F.col("tracked"), "no_data")
        .otherwise("untracked")
    )
    return (
        pair_consecutive_runs(rankings)
        .filter(F.col("new_pos").isNull())
        .join(failed.distinct(), [*SERIES_KEY, "run_date"], "left")
        .join(tracked, SERIES_KEY, "left")
        .select(
            "run_date", "previous_date", *SERIES_KEY, "old_pos", reason.alias("reason")
        )
    )


def _classify_changes(pairs: DataFrame) -> DataFrame:
    """Flatten the ``old`` and ``new`` metric structs and derive ``status`` and ``change``."""
    old_pos = F.col("old.position")
    new_pos = F.col("new.position")
    metrics = F.coalesce("new", "old")
    return pairs.select(
        *SERIES_KEY,
        change_status(old_pos, new_pos).alias("status"),
        metrics["volume"].alias("volume"),
        old_pos.alias("old_pos"),
        new_pos.alias("new_pos"),
        position_delta(old_pos, new_pos).alias("change"),
        metrics["clicks"].alias("clicks"),
        metrics["impressions"].alias("impressions"),
    )


def _distinct_series(records: DataFrame) -> DataFrame:
    return records.select(SERIES_SORT_KEY).distinct()


def _build_section(records: DataFrame) -> DataFrame:
    rows = records.select(*SERIES_KEY, "volume", "position", "clicks", "impressions")
    return sort_skewed_rows(rows, F.desc("volume"), *SERIES_KEY)


def _change_counts(improved: Column, declined: Column) -> list[Column]:
    def mean_abs_change(condition: Column) -> Column:
        total = F.sum(F.when(condition, F.abs("change")))
        return rounded_ratio(total, F.count_if(condition), TWO_DECIMAL_TYPE)

    return [
        F.count_if(improved).alias("improved"),
        F.count_if(declined).alias("declined"),
        F.count_if(F.col("old_pos").isNull()).alias("new_keywords"),
        F.count_if(F.col("new_pos").isNull()).alias("gone_keywords"),
        mean_abs_change(improved).alias("avg_improvement"),
        mean_abs_change(declined).alias("avg_decline"),
    ]
