"""The calendar cache gives every name back exactly."""

from __future__ import annotations

from datetime import date

from tillroll.sources.holidays import read_calendar_csv, write_calendar_csv


def test_names_survive_the_cache(spark, target):
    names = [" outer spaces ", "line\nbreak", 'quote " and, comma', "back\\slash", "plain"]
    rows = [(k, date(2024, 1, k + 1), name) for k, name in enumerate(names)]
    write_calendar_csv(spark.createDataFrame(rows, "ord long, date date, name string"), f"{target}/calendar")
    assert sorted(map(tuple, read_calendar_csv(spark, f"{target}/calendar").collect())) == rows
