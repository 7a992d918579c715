"""Declared schemas of the tables that the library reads and writes.

A *series* is one (domain, keyword, country) and a *term* one (keyword, country). Text is never
normalised: it compares exactly. A lower position is better. Positions and rates are decimals, so
that a move from 4.10 to 3.10 is exactly one place.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ["domain", "keyword", "country"]
TERM_KEY = ["keyword", "country"]

# The same key for steps that sort. Sorts compare the first eight bytes of the first column
# cheaply, and those are "sc-domai" in nearly every domain.
SERIES_SORT_KEY = ["keyword", "domain", "country"]

# Values of a search fact's device.
MOBILE = "MOBILE"
DESKTOP = "DESKTOP"

TEXT_TYPE = StringType()
COUNT_TYPE = LongType()
INDEX_TYPE = IntegerType()
FLAG_TYPE = BooleanType()
DATE_TYPE = DateType()
TIMESTAMP_TYPE = TimestampNTZType()
POSITION_TYPE = DecimalType(9, 2)
TWO_DECIMAL_TYPE = DecimalType(18, 2)
# Sums of impressions times hundredths of a position.
POSITION_SUM_TYPE = DecimalType(38, 0)
# Wide, because faulty inputs have more clicks than impressions.
RATE_TYPE = DecimalType(18, 6)
# The digits of a rate that a snapshot keeps: two decimals of a percent.
SNAPSHOT_RATE_TYPE = DecimalType(18, 4)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """A schema with the columns of ``bases`` followed by ``columns``."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, kind) for name, kind in columns.items()]
    )


def without(schema: StructType, *names: str) -> StructType:
    """``schema`` less the named columns."""
    return StructType([field for field in schema if field.name not in names])


SERIES_SCHEMA = build_schema(domain=TEXT_TYPE, keyword=TEXT_TYPE, country=TEXT_TYPE)

STORE_CONFIGS_SCHEMA = build_schema(
    store_id=COUNT_TYPE,
    domain=TEXT_TYPE,
    country=TEXT_TYPE,
    keywords=ArrayType(build_schema(keyword=TEXT_TYPE, volume=COUNT_TYPE)),
)

CHECK_RUNS_SCHEMA = build_schema(
    run_id=COUNT_TYPE, run_date=DATE_TYPE, checked_at=TIMESTAMP_TYPE
)

SEARCH_FACTS_SCHEMA = build_schema(
    SERIES_SCHEMA,
    date=DATE_TYPE,
    device=TEXT_TYPE,
    impressions=COUNT_TYPE,
    clicks=COUNT_TYPE,
    position=POSITION_TYPE,
    loaded_at=TIMESTAMP_TYPE,
)

FETCH_ERRORS_SCHEMA = build_schema(
    build_schema(run_id=COUNT_TYPE), SERIES_SCHEMA, error=TEXT_TYPE
)

LOOKUP_RESPONSES_SCHEMA = build_schema(
    build_schema(lookup_id=COUNT_TYPE, run_id=COUNT_TYPE, run_date=DATE_TYPE),
    SERIES_SCHEMA,
    volume=COUNT_TYPE,
    checked_at=TIMESTAMP_TYPE,
    body=TEXT_TYPE,
    error=TEXT_TYPE,
)

SNAPSHOT_LINES_SCHEMA = build_schema(
    file_path=TEXT_TYPE, line_no=COUNT_TYPE, line=TEXT_TYPE
)

# ctr is a fraction in the history.
RANKINGS_SCHEMA = build_schema(
    SERIES_SCHEMA,
    volume=COUNT_TYPE,
    position=POSITION_TYPE,
    clicks=COUNT_TYPE,
    impressions=COUNT_TYPE,
    ctr=RATE_TYPE,
    period_start=DATE_TYPE,
    period_end=DATE_TYPE,
    checked_at=TIMESTAMP_TYPE,
    run_date=DATE_TYPE,
)

# The columns of a CSV snapshot, in file order. ctr is a percent there.
SNAPSHOT_SCHEMA = build_schema(
    SERIES_SCHEMA,
    volume=COUNT_TYPE,
    position=TWO_DECIMAL_TYPE,
    clicks=COUNT_TYPE,
    impressions=COUNT_TYPE,
    ctr=TWO_DECIMAL_TYPE,
    period_start=DATE_TYPE,
    period_end=DATE_TYPE,
    checked_at=TIMESTAMP_TYPE,
)

API_USAGE_SCHEMA = build_schema(
    date=DATE_TYPE,
    api_calls=COUNT_TYPE,
    successful_calls=COUNT_TYPE,
    failed_calls=COUNT_TYPE,
)

INPUT_SCHEMAS = {
    "store_configs": STORE_CONFIGS_SCHEMA,
    "check_runs": CHECK_RUNS_SCHEMA,
    "search_facts": SEARCH_FACTS_SCHEMA,
    "fetch_errors": FETCH_ERRORS_SCHEMA,
    "lookup_responses": LOOKUP_RESPONSES_SCHEMA,
    "snapshot_lines": SNAPSHOT_LINES_SCHEMA,
    "rankings": RANKINGS_SCHEMA,
    "api_usage": API_USAGE_SCHEMA,
}
