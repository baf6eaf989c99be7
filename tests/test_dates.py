"""Date-text checks and keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from meteoflow.functions import (
    is_month_key,
    month_close_utc,
    is_valid_datetime,
    leading_date,
    month_key,
    month_of_year,
    parse_month,
    short_month_label,
    utc_date,
)

# Made-up date texts: real, impossible and oddly written ones.
CASES = {
    "2021-02-30": (None, False),
    "2021-02-28": (dt.date(2021, 2, 28), True),
    "2020-02-29": (dt.date(2020, 2, 29), True),
    "2021-13-01": (None, False),
    "2021-01-32": (None, False),
    "2021-01-01T25:00:00": (dt.date(2021, 1, 1), False),
    "2021-01-01T23:59:59": (dt.date(2021, 1, 1), True),
    "2021-01-01 extra": (dt.date(2021, 1, 1), False),
    "07/02/2020": (None, False),
    "2021-1-01": (None, False),
    "2021-01-01T10:00": (dt.date(2021, 1, 1), False),
    None: (None, False),
}


def test_leading_date_and_validity(spark):
    df = spark.createDataFrame([(k,) for k in CASES], "v string")
    for r in df.select("v", leading_date("v").alias("d"), is_valid_datetime("v").alias("ok")).collect():
        assert (r["d"], r["ok"]) == CASES[r["v"]], r


def test_month_keys(spark):
    rows = spark.createDataFrame([("2020-01-15",), ("07/02/2020",), (None,), ("2021-13",)], "v string")
    got = rows.select(
        "v",
        month_key("v").alias("m"),
        is_month_key(month_key("v")).alias("ok"),
        short_month_label(month_key("v")).alias("label"),
        month_of_year(month_key("v")).alias("moy"),
        parse_month(month_key("v")).alias("start"),
    ).collect()
    by = {r["v"]: r for r in got}
    assert by["2020-01-15"]["m"] == "2020-01" and by["2020-01-15"]["ok"]
    assert by["2020-01-15"]["label"] == "20-01" and by["2020-01-15"]["moy"] == "01"
    assert by["2020-01-15"]["start"] == dt.date(2020, 1, 1)
    assert by["07/02/2020"]["m"] == "07/02/2" and not by["07/02/2020"]["ok"]
    assert by[None]["m"] is None and not by[None]["ok"]
    assert by["2021-13"]["start"] is None


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.sql("SELECT TIMESTAMP '2020-01-02 03:00:00 UTC' AS ts")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2020, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_month_close_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2020-03",), ("2020-12",), ("2021-02",)], "m string")
        got = [r[0] for r in df.select(F.unix_seconds(month_close_utc("m", 35))).collect()]
        want = [
            int(dt.datetime(2020, 4, 1, tzinfo=dt.timezone.utc).timestamp()) + 35 * 86400,
            int(dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc).timestamp()) + 35 * 86400,
            int(dt.datetime(2021, 3, 1, tzinfo=dt.timezone.utc).timestamp()) + 35 * 86400,
        ]
        assert got == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_year_filter_on_odd_month_keys_under_ansi(spark):
    from meteoflow.operators import filter_years

    spark.conf.set("spark.sql.ansi.enabled", "true")
    df = spark.createDataFrame([("2020-01", 1.0), ("07/02/2", 2.0), (None, 3.0), ("2023-05", 4.0)], "month string, v double")
    assert [r["month"] for r in filter_years(df, [2020, 2021, 2022]).collect()] == ["2020-01"]


def test_final_line_break_is_no_valid_date(spark):
    rows = spark.createDataFrame([("2020-01-01",), ("2020-01-01\n",)], "d string")
    assert [r[0] for r in rows.select(is_valid_datetime("d")).collect()] == [True, False]
