"""Parse raw CSV snapshot lines into typed records.

Snapshots may be truncated by crashes, appended to by reruns or edited by hand. Each line is
therefore classified independently and assigned the first matching ``verdict``:

``header``      exact match for the header, anywhere in the file
``bad_name``    file is not named after a valid date
``blank``       empty line
``bad_layout``  malformed quoting, or a field count other than eleven
``bad_value``   invalid number, date or timestamp
``record``      valid data row

The run date is extracted from the file name unless the input already has a ``run_date`` column, as
lines read from disk do.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ranktide.functions.evaluation import evaluate_once
from ranktide.operators.skew import join_lookup
from ranktide.schemas import SERIES_KEY, SNAPSHOT_SCHEMA

HEADER = ",".join(SNAPSHOT_SCHEMA.names)
HEADER_WITHOUT_VOLUME = HEADER.replace("volume,", "")
LINE_KEY = ["file_path", "line_no"]

# Snapshot field patterns. Possessive quantifiers avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'
_INTEGER_PATTERN = r"-?\d{1,18}"
_DECIMAL_PATTERN = r"-?\d{1,7}\.\d\d"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d\d:\d\d:\d\d"
_TYPED_FIELDS_PATTERN = ",".join(
    [
        _INTEGER_PATTERN,
        _DECIMAL_PATTERN,
        _INTEGER_PATTERN,
        _INTEGER_PATTERN,
        _DECIMAL_PATTERN,
        _DATE_PATTERN,
        _DATE_PATTERN,
        _TIMESTAMP_PATTERN,
    ]
)

_FILE_NAME_PATTERN = rf"rankings_({_DATE_PATTERN})\.csv\z"

# Applied to fields that match their patterns, so only an invalid date or time can fail to cast.
_TYPED_VALUES_EXPR = """
    struct(
        fields[0] AS domain,
        fields[1] AS keyword,
        fields[2] AS country,
        try_cast(fields[3] AS bigint) AS volume,
        try_cast(fields[4] AS decimal(9, 2)) AS position,
        try_cast(fields[5] AS bigint) AS clicks,
        try_cast(fields[6] AS bigint) AS impressions,
        try_cast(try_cast(fields[7] AS decimal(9, 2)) * 0.01 AS decimal(18, 6)) AS ctr,
        try_cast(fields[8] AS date) AS period_start,
        try_cast(fields[9] AS date) AS period_end,
        try_cast(fields[10] AS timestamp_ntz) AS checked_at
    )"""

# Strips one trailing carriage return from the line.
_LINE_CONTENT_EXPR = "if(endswith(line, char(13)), left(line, length(line) - 1), line)"


def extract_file_date(file_path: Column | str) -> Column:
    """Extract the date from a snapshot file name, or null if it is missing or invalid."""
    return F.regexp_extract(file_path, _FILE_NAME_PATTERN, 1).try_cast("date")


def filter_lines_by_date(lines: DataFrame, run_date: date) -> DataFrame:
    """Return the lines of all snapshot files for ``run_date``. The filter is pushed down to the scan."""
    if "run_date" in lines.columns:
        return lines.filter(F.col("run_date") == run_date)
    return lines.filter(F.col("file_path").endswith(f"rankings_{run_date}.csv"))


def filter_lines_containing(lines: DataFrame, text: str) -> DataFrame:
    """Prefilter to lines that may contain ``text`` as a field, to reduce parsing cost."""
    return lines.filter(F.col("line").contains(text.replace('"', '""')))


def classify_lines(lines: DataFrame, any_name: bool = False) -> DataFrame:
    """Add ``run_date``, ``verdict`` and the typed columns, which are only valid for records.

    ``ctr`` is converted to a fraction. With ``any_name``, files not named after a date are accepted
    and get a null ``run_date``.
    """
    return _classify(lines, _parse_fields(), any_name)


def parse_snapshot_records(lines: DataFrame, any_name: bool = False) -> DataFrame:
    """Return valid records, including duplicates, with their source file and line number."""
    return _select_records(classify_lines(lines, any_name))


def get_rejected_lines(lines: DataFrame, any_name: bool = False) -> DataFrame:
    """Return the raw lines that are neither records nor headers, with the rejection ``reason``."""
    rejected = classify_lines(lines, any_name).filter(
        ~F.col("verdict").isin("record", "header")
    )
    return rejected.select(*LINE_KEY, F.col("verdict").alias("reason"), "line")


def upgrade_legacy_records(lines: DataFrame) -> DataFrame:
    """Parse legacy files, identified by a first-line header without ``volume``, setting volume to 0."""
    legacy_files = lines.filter(
        (F.col("line_no") == 1) & (F.expr(_LINE_CONTENT_EXPR) == HEADER_WITHOUT_VOLUME)
    )
    legacy_lines = join_lookup(
        lines, legacy_files.select("file_path"), ["file_path"], "left_semi"
    )
    fields = F.array_insert(
        _parse_fields(), SNAPSHOT_SCHEMA.names.index("volume") + 1, F.lit("0")
    )
    return _select_records(_classify(legacy_lines, fields, any_name=False))


def build_file_catalog(lines: DataFrame) -> DataFrame:
    """Return one row per file with its dates and its line, record and series counts."""
    is_record = F.col("verdict") == "record"
    masked_lines = classify_lines(lines).select(
        "file_path",
        "run_date",
        *[
            F.when(is_record, F.col(name)).alias(name)
            for name in (*SERIES_KEY, "checked_at")
        ],
    )
    return masked_lines.groupBy("file_path", "run_date").agg(
        snapshot_date().alias("snapshot_date"),
        F.count("*").alias("line_count"),
        F.count("checked_at").alias("record_count"),
        F.count_distinct(*SERIES_KEY).alias("series_count"),
        F.min("checked_at").alias("first_check"),
        F.max("checked_at").alias("last_check"),
    )


def snapshot_date() -> Column:
    """Return an aggregate expression for the date of a snapshot's earliest check."""
    return F.min("checked_at").cast("date")


def count_by_run_date(df: DataFrame) -> DataFrame:
    """Count rows, distinct series and series with duplicate rows per run date."""
    return (
        df.groupBy("run_date", *SERIES_KEY)
        .count()
        .groupBy("run_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("series_count"),
            F.count_if(F.col("count") > 1).alias("repeated_series"),
        )
    )


def _parse_fields() -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""

    def unquote(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )

    content = F.expr(_LINE_CONTENT_EXPR)
    has_valid_quoting = content.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), content), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    simple_split = F.when(~content.contains('"'), F.split(content, ","))
    return simple_split.when(has_valid_quoting, F.transform(quoted_fields, unquote))


def _classify(lines: DataFrame, fields: Column, any_name: bool) -> DataFrame:
    has_valid_layout = F.array_size("fields").eqNullSafe(len(SNAPSHOT_SCHEMA))
    non_key_fields = F.array_join(
        F.slice("fields", len(SERIES_KEY) + 1, len(SNAPSHOT_SCHEMA)), ","
    )
    typed_values = F.when(
        has_valid_layout & non_key_fields.rlike(rf"\A{_TYPED_FIELDS_PATTERN}\z"),
        F.expr(_TYPED_VALUES_EXPR),
    )
    has_parse_error = (
        F.isnull("period_start") | F.isnull("period_end") | F.isnull("checked_at")
    )
    content = F.expr(_LINE_CONTENT_EXPR)
    status = (
        F.when(content == HEADER, "header")
        .when(F.isnull("run_date") & F.lit(not any_name), "bad_name")
        .when(content == "", "blank")
        .when(~has_valid_layout, "bad_layout")
        .when(has_parse_error, "bad_value")
        .otherwise("record")
    )
    if "run_date" not in lines.columns:
        lines = lines.withColumn("run_date", extract_file_date("file_path"))
    return (
        lines.select("*", evaluate_once(fields).alias("fields"))
        .select("*", F.inline(F.array(typed_values)))
        .select("*", status.alias("verdict"))
        .drop("fields")
    )


def _select_records(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("verdict") == "record").select(
        *LINE_KEY, "run_date", *SNAPSHOT_SCHEMA.names
    )
