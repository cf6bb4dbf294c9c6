import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from fractions import Fraction

from pyspark.sql.functions import col, lit

from ledgerwatch.functions import amounts, text, times
from ledgerwatch.schemas import AMOUNT_TYPE
from tests.support import NOW, ago

MAX_AMOUNT = "9" * 30 + "." + "9" * 8


def evaluate(spark, expression, sql_type, values):
    df = spark.createDataFrame([(value,) for value in values], f"x {sql_type}")
    return dict(zip(values, (row[0] for row in df.select(expression).collect())))


def test_parse_decimal_rounds_half_away_from_zero_without_double_rounding(spark):
    expected = {
        "1.000000025": Decimal("1.00000003"),
        "-1.000000025": Decimal("-1.00000003"),
        "0.00000000" + "4" + "9" * 50: 0,
        "3.5E-7": Decimal("0.00000035"),
        "+.5": Decimal("0.5"),
        "0E50": 0,
        "1E-999999999": 0,
        MAX_AMOUNT: Decimal(MAX_AMOUNT),
        **dict.fromkeys(
            [MAX_AMOUNT + "5", "1E+999999999", "", ".", "1d", "1\n", "Infinity", None]
        ),
    }
    assert (
        evaluate(spark, amounts.parse_decimal(col("x")), "string", expected) == expected
    )


def test_to_plain_decimal_string_preserves_precision(spark):
    expected = {
        "12500000E-6": "12.5",
        "100E0": "100",
        "0E-6": "0",
        "-5E-8": "-0.00000005",
    }
    expected |= {value: value for value in ["15E-19", "1" + "0" * 30 + "E-6"]}
    assert (
        evaluate(spark, amounts.to_plain_decimal_string(col("x")), "string", expected)
        == expected
    )


def test_negation_preserves_all_38_digits(spark):
    values = [Decimal(value) for value in (MAX_AMOUNT, f"-{MAX_AMOUNT}", "0", "1.5")]
    negated = evaluate(spark, amounts.negate_exact(col("x")), AMOUNT_TYPE, values)
    assert negated == {value: value.copy_negate() for value in values}


def test_is_above_detects_smallest_increment_over_large_threshold(spark):
    expected = {
        Decimal("1000000000000.00000001"): True,
        Decimal(10**12): False,
        Decimal(1): False,
    }
    assert (
        evaluate(spark, amounts.is_above(col("x"), lit(1e12)), AMOUNT_TYPE, expected)
        == expected
    )


def test_percentages_are_compared_exactly(spark):
    rng = random.Random(1)
    totals = [rng.randrange(10, 10 ** rng.randrange(2, 39)) for _ in range(100)]
    pairs = [
        (Decimal(f"{total * 9 // 10 + offset}E-8"), Decimal(f"{total}E-8"))
        for total in totals
        for offset in (-1, 0, 1)
    ]
    df = spark.createDataFrame(pairs, f"part {AMOUNT_TYPE}, whole {AMOUNT_TYPE}")
    condition = amounts.is_at_least_percent(col("part"), col("whole"), 90)
    for part, total, meets_threshold in df.withColumn("reaches", condition).collect():
        assert meets_threshold == (Fraction(part) >= Fraction(total) * Fraction(9, 10))


def test_counts_minute_boundaries_crossed(spark):
    expected = {
        ago(seconds=1): 1,
        ago(seconds=-30): 0,
        ago(minutes=-1): -1,
        ago(days=30): 43200,
    }
    assert (
        evaluate(
            spark, times.count_minute_boundaries("x", NOW), "timestamp_ntz", expected
        )
        == expected
    )


def test_floor_time_handles_pre_epoch_timestamps_and_dst_gap(spark):
    expected = {
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 23),
        datetime(2025, 3, 9, 2, 45): datetime(2025, 3, 9, 2),
    }
    assert (
        evaluate(spark, times.floor_time("x", 3600), "timestamp_ntz", expected)
        == expected
    )


def test_lookback_window_is_inclusive_and_timezone_aware(spark):
    lima_time = NOW.replace(tzinfo=timezone.utc).astimezone(
        timezone(timedelta(hours=-5))
    )
    expected = {NOW: True, ago(days=7): True}
    expected |= {ago(microseconds=-1): False, ago(days=7, microseconds=1): False}
    assert (
        evaluate(
            spark,
            times.in_lookback_window("x", lima_time, 7),
            "timestamp_ntz",
            expected,
        )
        == expected
    )
    assert times.format_file_timestamp(lima_time) == "20250331T180000Z"


def test_ilike_underscore_matches_any_single_character(spark):
    expected = {
        "CALL A_B.C()": True,
        "a\nb.c": True,
        "a__b.c": False,
        "a_bxc": False,
        None: None,
    }
    assert (
        evaluate(spark, text.ilike_contains("x", "a_b.c"), "string", expected)
        == expected
    )
