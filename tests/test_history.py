"""Chart runs, layer comparison, mart history and loads date by date, on rows made up for the tests."""

from __future__ import annotations

import json
from datetime import date

import pytest
from chartwarehouse.operators.reports import chart_runs
from chartwarehouse.schemas import ODS_DAILY_DATA

from comparing import rows

D1, D2, D3, D4 = (date(2025, 1, day) for day in (1, 2, 3, 4))


def _ods(spark, entries):
    return spark.createDataFrame(entries, ODS_DAILY_DATA.schema)


def test_chart_runs_end_where_a_day_is_missing(spark):
    entries = [
        ("Song", "Ann", 200, 5, 3, D1, "Bee"),
        ("Song", "Bob", 200, 5, 1, D1, "Bee"),  # the same song at a second rank
        ("Song", "Ann", 200, 5, 1, D2, "Bee"),
        ("Song", "Ann", 200, 5, 2, D4, "Bee"),
        ("Song", "Ann", None, 5, 4, D2, "Bee"),  # another length is another song
        (None, "Ann", 200, 5, 5, D2, "Bee"),
    ]
    assert rows(chart_runs(_ods(spark, entries))) == sorted([
        ("Bee", "Song", 200, D1, D2, 2, 1, 2),
        ("Bee", "Song", 200, D4, D4, 1, 2, 1),
        ("Bee", "Song", None, D2, D2, 1, 4, 1),
    ], key=repr)
    assert chart_runs(_ods(spark, [])).count() == 0


def _document(names):
    tracks = [
        {"name": n, "duration": 200, "listeners": 5, "artist": {"name": "Ann"}, "@attr": {"rank": i}}
        for i, n in enumerate(names, 1)
    ]
    return json.dumps({"tracks": {"track": tracks}})
