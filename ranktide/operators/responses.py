"""Parse and validate stored search API responses.

A body is *valid* if it is exactly one JSON object whose ``rows`` is missing, null or an array of
objects in which each metric is a number, null or missing. Other fields are ignored. A response is
also an error if a number in its first row overflows the target column type.
"""

import secrets
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from ranktide.functions.dates import period_end, period_start
from ranktide.functions.evaluation import evaluate_once
from ranktide.schemas import (
    FLAG_TYPE,
    RANKINGS_SCHEMA,
    SERIES_KEY,
    SNAPSHOT_RATE_TYPE,
    TEXT_TYPE,
    TWO_DECIMAL_TYPE,
    build_schema,
)

METRICS = ["position", "clicks", "impressions", "ctr"]

# Parse metrics as variants to preserve their precision and distinguish 12 from "12".
BODY_SCHEMA = build_schema(
    rows=ArrayType(build_schema(**dict.fromkeys(METRICS, VariantType())))
)

# The JSON parser stops after the first value. Wrapping the body in an envelope exposes trailing
# content, such as a second response. The envelope uses a random sentinel key that stored bodies
# cannot contain, so a body cannot close the envelope early or spoof its end marker.
_SENTINEL_KEY = f"seal{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = build_schema(
    **{
        _SENTINEL_KEY: ArrayType(
            build_schema(BODY_SCHEMA, **{_SENTINEL_KEY: FLAG_TYPE})
        )
    },
    unparsed=TEXT_TYPE,
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def decode_responses(responses: DataFrame) -> DataFrame:
    """Return one row per lookup with its ``status`` and, when ``ok``, its unrounded metrics."""
    return _parse_responses(responses, "double", "double").select(
        "lookup_id", "run_id", *SERIES_KEY, "status", "error", *METRICS
    )


def get_lookup_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per lookup with its ``status`` and the history columns at snapshot precision."""
    decoded = _parse_responses(
        responses, TWO_DECIMAL_TYPE, SNAPSHOT_RATE_TYPE
    ).withColumns(
        {"period_start": period_start("run_date"), "period_end": period_end("run_date")}
    )
    return decoded.select("lookup_id", "run_id", "status", *RANKINGS_SCHEMA.names)


def _parse_responses(
    responses: DataFrame, position_type: DataType | str, ctr_type: DataType | str
) -> DataFrame:
    """Classify each lookup as ``error``, ``no_data`` or ``ok`` and extract its first result row.

    A recorded error takes precedence over a valid body. Missing metrics default to 0 and counts are
    truncated toward zero. Rows are deduplicated by ``lookup_id`` after dropping the bodies, to
    reduce shuffle size.
    """
    wrapped_body = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['),
        "body",
        F.lit(f',{{"{_SENTINEL_KEY}":true}}]}}'),
    )
    envelope = F.col("envelope")
    parsed = responses.withColumn(
        "envelope",
        evaluate_once(
            F.from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    ).withColumn("first_row", F.get(F.get(envelope[_SENTINEL_KEY], 0)["rows"], 0))

    def extract_metric(name: str, data_type: DataType | str) -> Column:
        value = F.col("first_row")[name]
        is_missing = value.isNull() | F.is_variant_null(value)
        return F.when(is_missing, F.lit(0).cast(data_type)).otherwise(
            value.try_cast(data_type)
        )

    metric_types = {
        "position": position_type,
        "clicks": "long",
        "impressions": "long",
        "ctr": ctr_type,
    }
    with_metrics = parsed.withColumns(
        {
            name: extract_metric(name, data_type)
            for name, data_type in metric_types.items()
        }
    )
    has_overflow = reduce(or_, map(F.isnull, METRICS))
    status = (
        F.when(
            F.col("error").isNotNull() | ~_is_valid_envelope(envelope) | has_overflow,
            "error",
        )
        .when(F.col("first_row").isNotNull(), "ok")
        .otherwise("no_data")
    )
    classified = with_metrics.withColumn("status", status)
    metrics = {name: F.when(F.col("status") == "ok", F.col(name)) for name in METRICS}
    decoded = classified.withColumns(metrics).drop("body", "envelope", "first_row")
    return decoded.dropDuplicates(["lookup_id"])


def _is_valid_envelope(envelope: Column) -> Column:
    def is_numeric_or_null(value: Column) -> Column:
        return value.isNull() | F.schema_of_variant(value).rlike(
            "^(BIGINT|DECIMAL|DOUBLE|VOID)"
        )

    def is_valid_row(row: Column) -> Column:
        return reduce(
            and_, (is_numeric_or_null(row[name]) for name in METRICS), row.isNotNull()
        )

    body = F.get(envelope[_SENTINEL_KEY], 0)
    is_valid = (
        envelope["unparsed"].isNull()
        & F.get(envelope[_SENTINEL_KEY], 1)[_SENTINEL_KEY]
        & body.isNotNull()
        & (body["rows"].isNull() | F.forall(body["rows"], is_valid_row))
    )
    return F.coalesce(is_valid, F.lit(False))
