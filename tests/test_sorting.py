"""Sorted results come in month order, the NULL month at the stated end."""

from __future__ import annotations

from meteoflow import operators

MONTHS = ["2021-02", None, "2020-11", "2021-01"]


def months(frame):
    return [row.month for row in frame.collect()]


def test_month_order_with_null_first_and_last(spark):
    gaps = spark.createDataFrame([(month, float(k)) for k, month in enumerate(MONTHS)], "month string, max_difference double").repartition(4)
    assert months(operators.sort_by_month(gaps, by=())) == [None, "2020-11", "2021-01", "2021-02"]
    assert months(operators.sort_nulls_last(gaps)) == ["2020-11", "2021-01", "2021-02", None]
