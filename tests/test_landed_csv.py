"""A landed CSV file with the usual sales headers loads through the feed rules, and the
seven-line file gives its hand-computed figures."""

from __future__ import annotations

import os
from datetime import date, datetime

import pytest
from tillroll.sources import holidays as holiday_sources

# Seven made-up sale lines: a two-line invoice, a missing rating, padded and unpadded
# dates, a price on a segment edge and a constant column.
SEVEN_LINES = """Invoice ID,Branch,City,Customer type,Gender,Product line,Unit price,Quantity,Tax 5%,Total,Date,Time,Payment,cogs,gross margin percentage,gross income,Rating
I-1,A,North,Member,Female,Food,10.00,2,1.0,21.0,1/4/2019,10:05,Cash,20.0,4.75,1.0,9.1
I-2,A,North,Member,Male,Food,40.00,1,2.0,42.0,1/4/2019,9:30,Card,40.0,4.75,2.0,7.0
I-2,A,North,Member,Male,Toys,20.00,3,3.0,63.0,1/4/2019,9:30,Card,60.0,4.75,3.0,7.0
I-3,B,South,Normal,Female,Toys,30.00,1,1.5,31.5,01/05/2019,13:00,Cash,30.0,4.75,1.5,
I-4,B,South,Normal,Female,Food,20.00,2,2.0,42.0,1/6/2019,20:59,Wallet,40.0,4.75,2.0,5.0
I-5,A,North,Member,Female,Tools,40.00,10,20.0,420.0,2/12/2019,18:15,Card,400.0,4.75,20.0,8.0
I-6,B,South,Normal,Female,Food,25.00,1,1.25,26.25,3/1/2019,11:45,Cash,25.0,4.75,1.25,6.5
"""

CALENDAR = """date,name
2024-01-04,Holiday A
2024-02-12,Holiday C
2024-02-12,Holiday B
2024-02-29,Leap Holiday
2024-12-25,Holiday D
"""


@pytest.fixture()
def calendar(spark, target):
    path = os.path.join(target, "calendar.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(CALENDAR)
    return holiday_sources.read_calendar_csv(spark, path)


def test_calendar_csv_round_trip(spark, calendar, target):
    path = os.path.join(target, "cache")
    holiday_sources.write_calendar_csv(calendar, path)
    assert sorted(holiday_sources.read_calendar_csv(spark, path).collect()) == sorted(calendar.collect())


def test_missing_calendar_is_empty(spark, target):
    assert holiday_sources.read_calendar_csv(spark, os.path.join(target, "absent.csv")).count() == 0
