"""Tests for column expression helpers."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ranktide.functions import dates, decimals, display, positions, text
from tests.rows import values


def evaluate(spark, *columns):
    return list(spark.range(1, numPartitions=1).select(*columns).first())


def number(value):
    return F.lit(value).cast("decimal(18,6)")


def test_rounded_ratio_rounds_half_up_without_double_rounding(spark):
    rng = Random(3)
    pairs = [
        (1, 8),
        (-1, 8),
        (1, 200),
        (1_004_999_999_999, 10**12),
        (2**63 - 1, 10**9),
        (0, 5),
    ]
    for _ in range(200):
        pairs.append((rng.randint(-(10**18), 10**18), rng.randint(10**4, 10**12)))
    df = spark.createDataFrame(pairs, "top long, bottom long")
    ratio = decimals.rounded_ratio(F.col("top"), F.col("bottom"), DecimalType(18, 2))

    for numerator, denominator, result in df.withColumn("ratio", ratio).collect():
        hundredths = int(abs(Fraction(100 * numerator, denominator)) + Fraction(1, 2))
        assert result == Decimal(hundredths if numerator >= 0 else -hundredths) / 100


def test_rounded_ratio_returns_null_for_zero_denominator(spark):
    assert evaluate(
        spark, decimals.rounded_ratio(F.lit(1), F.lit(0), DecimalType(9, 2))
    ) == [None]


def test_exact_mean_sort_keys_order_means_beyond_double_precision(spark):
    count = 10**11
    means = [
        ("third", Decimal(5 * count - 5) + Decimal("0.01"), count - 1),
        ("second", Decimal(5 * count) + Decimal("0.01"), count),
        ("first", Decimal("-0.01"), 3),
    ]
    df = spark.createDataFrame(means, "name string, total decimal(19,2), count long")
    sorted_df = df.orderBy(
        *decimals.exact_mean_sort_keys(F.col("total"), F.col("count"))
    )
    assert values(sorted_df, "name") == ["first", "second", "third"]


def test_number_formatting_rounds_half_up_without_thousands_separators(spark):
    assert evaluate(
        spark,
        display.format_decimal(number("2.25")),
        display.format_decimal(number("9999.95")),
        display.format_decimal(number(None)),
        display.format_decimal(number("2.5"), 2, signed=True),
        display.format_decimal(number("-2.5"), 2, signed=True),
        display.format_percent(number("0.1245")),
        display.format_percent(number("0")),
    ) == ["2.3", "10000.0", None, "+2.50", "-2.50", "12.5%", "0.0%"]


def test_trend_arrow_uses_unrounded_difference(spark):
    changes = [("5", None), ("5.5", "8"), ("7.25", "3"), ("5", "5"), ("4.99", "5")]
    labels = [display.trend_label(number(curr), number(prev)) for curr, prev in changes]
    assert evaluate(spark, *labels) == ["NEW", "↑ 2.5", "↓ 4.3", "→ 0", "↑ 0.0"]


def test_store_label_always_strips_first_ten_characters(spark):
    domains = ["sc-domain:shop.example", "https://www.shop.example/", "short"]
    labels = [display.store_label(F.lit(domain)) for domain in domains]
    assert evaluate(spark, *labels) == ["shop.example", "w.shop.example/", ""]


def test_position_band_upper_bound_is_inclusive(spark):
    bands = [
        positions.position_band(number(value))
        for value in ("3", "3.01", "10", "10.01", None)
    ]
    assert evaluate(spark, *bands) == ["top3", "top10", "top10", "beyond", "absent"]


@pytest.mark.parametrize(
    ("pattern", "keyword", "matches"),
    [
        ("HOSE", "garden hose reel", True),
        ("h_se", "hose", True),
        ("h_se", "h😀se", True),
        ("h_se", "h\nse", True),
        ("h_se", "house", False),
        ("g%reel", "garden hose reel", True),
        ("CAFÉ", "café", False),
        ("CAFé", "café", True),
        ("😀", "tool 😀", True),
        ("it's", "it's here", True),
        ("a\\_", "a\\b", True),
        ("a\\_", "a_", False),
        ("a.c", "abc", False),
        ("", "", True),
    ],
)
def test_keyword_like_ascii_case_folding_and_wildcards(
    spark, pattern, keyword, matches
):
    assert evaluate(spark, text.keyword_like(F.lit(keyword), pattern)) == [matches]


def test_normalize_keyword_strips_accents_lowercases_and_trims_spaces(spark):
    keywords = [" Café ", "café", "İZMİR", "\tŁÓDŹ", None]
    df = spark.createDataFrame([(keyword,) for keyword in keywords], "keyword string")
    normalized = values(
        df.select(text.normalize_keyword("keyword").alias("form")), "form"
    )
    assert normalized == ["cafe", "cafe", "izmir", "\tłodz", None]


def test_timestamps_are_independent_of_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Prague"})
    dst_gap_time = datetime(2026, 3, 29, 2, 30, 59)
    timestamp = dates.time_literal(dst_gap_time)
    minutes = (date(2026, 3, 29) - date(1970, 1, 1)).days * 1440 + 150
    assert evaluate(spark, timestamp, dates.epoch_minute(timestamp)) == [
        dst_gap_time,
        minutes,
    ]
