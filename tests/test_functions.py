"""Scalar cases for the column expressions, including values that must fail the job."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hearthwatch import functions as H
from hearthwatch.plans.warehouse import fact_telemetry_hourly


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_strip_text_removes_unicode_white_space(spark):
    assert one(spark, H.strip_text, "\t a b \n 　") == "a b"
    assert one(spark, H.strip_text, None) is None


@pytest.mark.parametrize(
    "raw, expected",
    [("mARY ANN", "Mary ann"), ("O'NEIL", "O'neil"), (" \tzoë-ANNE\n", "Zoë-anne"), ("", ""), (None, None)],
)
def test_capitalize_name(spark, raw, expected):
    assert one(spark, H.capitalize_name, raw) == expected


def test_normalize_email_and_code(spark):
    assert one(spark, H.normalize_email, " Kim@Example.ORG ") == "kim@example.org"
    assert one(spark, H.normalize_code, " aa1 1aa ") == "AA1 1AA"
    assert one(spark, H.normalize_code, "aa11aa") == "AA11AA"
    assert one(spark, H.normalize_code, "02-ab-cd") == "02-AB-CD"


def test_parse_int_strict(spark):
    assert one(spark, H.parse_int, " -7") == -7
    assert one(spark, H.parse_int, "+12 ") == 12
    for bad in ("1.5", None, "seven", ""):
        with pytest.raises(PySparkException):
            one(spark, H.parse_int, bad)


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" 1e3 ", 1000.0), ("-.5", -0.5), ("1e1", 10.0), (" 21.5 ", 21.5), ("inf", float("inf")),
        ("None", None), ("NaN", None), ("1d", None), ("1,000", None), ("£45.00", None), ("", None),
        ("TBC", None), (None, None),
    ],
)
def test_parse_number_lenient(spark, raw, expected):
    assert one(spark, H.parse_number, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("TRUE", True), ("False", False), ("yes", None), ("1", None), (" true", None), ("", None), (None, None)],
)
def test_parse_bool(spark, raw, expected):
    assert one(spark, H.parse_bool, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("03/04/2021 07:00", dt.datetime(2021, 4, 3, 7, 0)),
        ("2021-04-03", dt.datetime(2021, 4, 3)),
        ("2021-04-03T10:11:12", dt.datetime(2021, 4, 3, 10, 11, 12)),
        ("2021-04-03 10:11:12", dt.datetime(2021, 4, 3, 10, 11, 12)),
        ("04/23/2021", dt.datetime(2021, 4, 23)),
        ("1/2/1905 7:05:09", dt.datetime(1905, 2, 1, 7, 5, 9)),
        (None, None),
    ],
)
def test_parse_mixed_timestamp(spark, raw, expected):
    assert one(spark, H.parse_mixed_timestamp, raw) == expected


def test_parse_mixed_timestamp_rejects_impossible_dates(spark):
    for bad in ("31/02/2021", "tomorrow"):
        with pytest.raises(PySparkException):
            one(spark, H.parse_mixed_timestamp, bad)


def test_parse_mixed_date(spark):
    assert one(spark, H.parse_mixed_date, "08/11/2024") == dt.date(2024, 11, 8)


def test_parse_instant_converts_offsets_to_utc(spark):
    assert one(spark, H.parse_instant, "2021-04-03T10:00:00+02:00") == dt.datetime(2021, 4, 3, 8, 0)
    assert one(spark, H.parse_instant, "2026-07-01T00:37:39Z") == dt.datetime(2026, 7, 1, 0, 37, 39)
    assert one(spark, H.parse_instant, None) is None
    for bad in ("2026-07-01 00:37:39", "oops"):
        with pytest.raises(PySparkException):
            one(spark, H.parse_instant, bad)


def test_null_sentinels(spark):
    assert one(spark, H.null_sentinels, "None") is None
    assert one(spark, H.null_sentinels, "") is None
    assert one(spark, H.null_sentinels, "none") == "none"


def test_hour_bucket_and_calendar_parts(spark):
    ts = dt.datetime(2024, 3, 3, 0, 59, 59)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(
        H.hour_bucket(F.col("t")).alias("h"), H.hour_of_day(F.col("t")).alias("hod"), H.day_of_week(F.col("t")).alias("dow")
    ).first()
    assert row.h == dt.datetime(2024, 3, 3, 0, 0)
    assert (row.hod, row.dow) == (0, 0)


def test_fact_key(spark):
    df = spark.createDataFrame([("d1", dt.datetime(2024, 3, 3))], "d string, h timestamp")
    assert df.select(H.fact_key(F.col("d"), F.col("h"))).first()[0] == "5d8d52279fde3a758641d2932741ebd3"
    df = spark.createDataFrame([("d1", None)], "d string, h timestamp")
    assert df.select(H.fact_key(F.col("d"), F.col("h"))).first()[0] is None


def test_round_measure_rounds_the_binary_value(spark):
    assert one(spark, lambda c: H.round_measure(c, 2), 1.005, "double") == 1.0
    assert one(spark, lambda c: H.round_measure(c, 2), -0.125, "double") == -0.13


def mean(spark, values):
    """The hourly fact's mean of made-up temperatures."""
    rows = [(f"R{i}", "D", "Temperature", float(v)) for i, v in enumerate(values)]
    readings = spark.createDataFrame(rows, "reading_id string, device_id string, metric_type string, metric_value double")
    readings = readings.withColumn("timestamp", F.lit("2026-07-01 10:00:00").cast("timestamp"))
    devices = spark.createDataFrame([("D", "R")], "device_id string, room_id string")
    return fact_telemetry_hourly(readings, devices, devices).first().avg_temperature_c


def test_mean_temperature_is_exact_for_values_of_any_size(spark):
    # 22.7, 23.7, 19.7 and 20.6 average exactly 21.675; a sum of doubles can land either side.
    assert mean(spark, [22.7, 23.7, 19.7, 20.6]) == 21.68
    assert mean(spark, [-22.7, -23.7, -19.7, -20.6]) == -21.68
    assert mean(spark, [0.0149999996]) == 0.01
    assert mean(spark, [18.525]) == 18.52
    assert mean(spark, [9.99e8] * 10000) == 9.99e8
    assert mean(spark, [1e15, 0.25, -1e15, 0.25]) == 0.13
    assert mean(spark, [1e300, 1e300, 2.0]) > 6e299
    assert mean(spark, [1.0, float("inf")]) == float("inf")
