"""The date dimension: ISO weeks, day numbers, names and range guards."""

from __future__ import annotations

import datetime as dt

import pytest

from wareloom.operators.calendar import calendar_build
from wareloom.operators.scd import insert_if_absent


def test_iso_laws(spark):
    rows = {r.date: r for r in calendar_build(spark, dt.date(2020, 12, 25), dt.date(2025, 1, 5)).collect()}
    a = rows[dt.date(2024, 12, 30)]
    assert (a.iso_year, a.iso_week, a.day_of_week, a.day_name, a.is_weekend) == (2025, 1, 1, "Monday", False)
    b = rows[dt.date(2021, 1, 3)]
    assert (b.iso_year, b.iso_week, b.day_of_week, b.day_name, b.is_weekend) == (2020, 53, 7, "Sunday", True)
    assert a.date_id == 20241230 and a.quarter == 4 and a.year == 2024


def test_no_gaps_and_both_ends(spark):
    cal = calendar_build(spark, dt.date(2025, 2, 27), dt.date(2025, 3, 2)).orderBy("date").collect()
    assert [r.date_id for r in cal] == [20250227, 20250228, 20250301, 20250302]


def test_end_before_start_fails(spark):
    with pytest.raises(ValueError):
        calendar_build(spark, dt.date(2025, 3, 2), dt.date(2025, 3, 1))


def test_existing_rows_never_change(spark):
    old = calendar_build(spark, dt.date(2025, 3, 1), dt.date(2025, 3, 3))
    grown = insert_if_absent(old, calendar_build(spark, dt.date(2025, 2, 28), dt.date(2025, 3, 5)), "date_id")
    assert grown.count() == 6
    assert grown.select("date_id").distinct().count() == 6
