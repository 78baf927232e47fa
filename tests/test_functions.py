"""Column functions on small hand-made rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stoplens.functions import (
    age_group,
    duration_minutes,
    parse_date,
    parse_flag,
    parse_time,
    percentage,
    rounded_mean,
    spoken_date,
    spoken_time,
    stop_hour,
    time_of_day,
    time_period,
    truncated_int,
)


def one_column(spark, values, type_name, expr):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_name}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_percentage_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(23, 160), (201, 20000), (1, 32), (999, 20000), (0, 5), (3, 0)], "n long, d long")
    got = [r[0] for r in df.select(percentage("n", "d")).collect()]
    assert got == [14.38, 1.01, 3.13, 5.0, 0.0, None]


def test_percentage_agrees_with_exact_decimal_rounding(spark):
    from decimal import ROUND_HALF_UP, Decimal

    pairs = [(n, d) for d in range(1, 120) for n in range(0, d + 1)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(percentage("n", "d")).collect()]
    want = [float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


def test_rounded_mean(spark):
    df = spark.createDataFrame([(46, 3), (23, 2), (0, 4), (5, 0)], "t long, n long")
    assert [r[0] for r in df.select(rounded_mean("t", "n")).collect()] == [15.33, 11.5, 0.0, None]


def test_duration_minutes(spark):
    values = ["0-15 min", "16-30 min", "30+ min", " 16-30 min", "45", "Unknown", "+7 min", None, "2"]
    got = one_column(spark, values, "string", duration_minutes)
    assert [None if g is None else int(g) for g in got] == [0, 16, 30, 16, 45, 0, 7, None, 2]


def test_parse_date(spark):
    values = ["2020-01-05", "1/17/2023", "12/31/2021", "2021-02-30", "31/12/2020", "unknown", "2020/07/04", "20200105", "2019-02-29", "0000-01-01", "1/1/0000", None]
    got = one_column(spark, values, "string", parse_date)
    assert got == [dt.date(2020, 1, 5), dt.date(2023, 1, 17), dt.date(2021, 12, 31)] + [None] * 9


def test_parse_time(spark):
    values = ["4:59", "05:00", "23:59:59", "7:05:09", "24:00", "7.05", "noon", "12:75", "99:99:99", "1900", None]
    got = one_column(spark, values, "string", parse_time)
    assert got == ["04:59:00", "05:00:00", "23:59:59", "07:05:09"] + [None] * 7


def test_truncated_int(spark):
    values = ["41", " 41", "34.0", "27.5", "-1", "150", "-0.5", ".5", "abc", "27 yrs", "1e3", "99999999999", None]
    got = one_column(spark, values, "string", truncated_int)
    assert got == [41, 41, 34, 27, -1, 150, 0, 0, None, None, None, None, None]


def test_parse_flag(spark):
    values = ["True", "FALSE", " yes ", "n", "1", "0", "T", "f", "2", "Y?", "maybe", None]
    got = one_column(spark, values, "string", parse_flag)
    assert got == [True, False, True, False, True, False, True, False, None, None, None, None]


def test_age_group_bands_and_under_16(spark):
    values = [16, 25, 26, 35, 45, 55, 56, 65, 66, 15, 3, 120, None]
    got = one_column(spark, values, "int", age_group)
    assert got == ["16-25", "16-25", "26-35", "26-35", "36-45", "46-55", "56-65", "56-65", "66+", "66+", "66+", "66+", None]


def test_age_group_optional_young_band(spark):
    got = one_column(spark, [15, 16], "int", lambda c: age_group(c, under_16_label="under 16"))
    assert got == ["under 16", "16-25"]


def test_day_parts_from_clock_text(spark):
    times = ["04:59:00", "05:00:00", "11:59:59", "12:00:00", "16:59:00", "17:00:00", "20:59:00", "21:00:00", "00:00:00"]
    hours = one_column(spark, times, "string", stop_hour)
    assert hours == [4, 5, 11, 12, 16, 17, 20, 21, 0]
    parts = one_column(spark, times, "string", lambda c: time_of_day(stop_hour(c)))
    assert parts == [
        "Night (21:00-04:59)",
        "Morning (05:00-11:59)",
        "Morning (05:00-11:59)",
        "Afternoon (12:00-16:59)",
        "Afternoon (12:00-16:59)",
        "Evening (17:00-20:59)",
        "Evening (17:00-20:59)",
        "Night (21:00-04:59)",
        "Night (21:00-04:59)",
    ]
    periods = one_column(spark, times, "string", lambda c: time_period(stop_hour(c)))
    assert periods.count("Night (21:00-04:59)") == 3


@pytest.mark.parametrize(
    "clock, spoken",
    [("00:07:00", "12:07 AM"), ("12:00:00", "12:00 PM"), ("21:05:09", "09:05 PM"), ("11:59", "11:59 AM"), ("25:00:00", None)],
)
def test_spoken_time(spark, clock, spoken):
    assert one_column(spark, [clock], "string", spoken_time) == [spoken]


def test_spoken_date(spark):
    assert one_column(spark, [dt.date(2020, 3, 5)], "date", spoken_date) == ["March 05, 2020"]


def test_percentage_is_exact_for_large_counts(spark):
    import random
    from decimal import ROUND_HALF_UP, Decimal

    rng = random.Random(7)
    pairs = []
    for _ in range(2000):
        d = rng.randint(1, 10**13)
        pairs.append((rng.randint(0, d), d))
    # Near-ties: the exact percentage ends in 5 at the third decimal.
    pairs += [(125 * k, 100000 * k) for k in (1, 3, 7, 10**7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(percentage("n", "d")).collect()]
    want = [float((Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


def test_values_ending_in_a_line_break_are_unreadable(spark):
    row = spark.createDataFrame([("10:30\n", "2021-02-03\n")], "t string, d string").select(
        parse_time("t").alias("t"), parse_date("d").alias("d")
    ).first()
    assert tuple(row) == (None, None)


def test_mean_of_very_long_numbers(spark):
    df = spark.createDataFrame([("9" * 37, 1)], "total string, n int")
    assert df.select(rounded_mean(df["total"].cast("decimal(38,0)"), "n")).first()[0] == 1e37
