"""Entry histories, merged artists and weekly charts that grow step by step; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from chartwarehouse.plans.entry_history import add_to_history
from chartwarehouse.plans.weekly import refresh_weekly_charts
from chartwarehouse.schemas import (
    DIM_ARTIST,
    DIM_COUNTRY,
    DIM_SONG,
    ENTRY_HISTORY,
    FACT_DAILY_TOP,
    MART_ARTIST_APPEARANCES,
    REPLACED_ARTISTS,
    STAGED_ROWS_SCHEMA,
    WEEKLY_CHARTS,
)
from chartwarehouse.session import new_run_dir
from chartwarehouse.sources.tables import Warehouse

from comparing import rows

DAY = date(2025, 1, 1)


@pytest.fixture
def wh(spark):
    return Warehouse(spark, new_run_dir(spark, "warehouse"))


def staged(spark, *entries):
    """Rows ``(hour staged, source, song, listeners)`` of one chart place."""
    return spark.createDataFrame(
        [(song, None, 100, heard, 1, DAY, "Norland", source, 0, datetime(2025, 1, 2, hour)) for hour, source, song, heard in entries],
        STAGED_ROWS_SCHEMA,
    )


def test_late_stagings_split_a_version(spark, wh):
    def versions():
        return [(r[0].hour, r[1] and r[1].hour, r[2]) for r in rows(wh.read(ENTRY_HISTORY.name), "valid_from", "valid_to", "song_name")]

    add_to_history(wh, staged(spark, (1, "a", "A", 5), (7, "a", "A", 5)))
    assert versions() == [(1, None, "A")]
    late = staged(spark, (4, "b", "B", 5), (4, "b", "B", 5), (4, "c", "C", 5))
    for _ in range(2):
        add_to_history(wh, late)
        assert versions() == [(1, 4, "A"), (4, 7, "B"), (7, None, "A")]
    add_to_history(wh, staged(spark, (4, "a", None, 5)))
    assert versions() == [(1, 4, "A"), (4, 7, None), (7, None, "A")]
    add_to_history(wh, staged(spark).limit(0))
    assert len(versions()) == 3


ARTISTS = [(1, "Ann"), (2, "ANN "), (3, "ann"), (4, "Zo\u00eb"), (5, "Zoe\u0308"), (6, "Zoe"), (7, "An n"), (8, "Bo"), (9, "bo")]
PLAYED = [1, 2, 2, 4, 5, 6, 7, 99]


def merged(wh) -> list:
    return [rows(wh.read(t.name)) for t in (DIM_ARTIST, FACT_DAILY_TOP, MART_ARTIST_APPEARANCES, REPLACED_ARTISTS)]


def test_weeks_are_the_same_loaded_by_day_or_at_once(spark, wh):
    """Two weeks of 120 songs, with ties; the first week gets a day late."""
    wh.seed(spark.createDataFrame([(1, "Norland"), (2, "Sud")], DIM_COUNTRY.schema), DIM_COUNTRY.name)
    wh.seed(spark.createDataFrame([(i, f"song {i // 2}", 100 + i % 2) for i in range(120)], DIM_SONG.schema), DIM_SONG.name)
    monday = date(2025, 1, 6)
    days = [monday + timedelta(i) for i in (6, 7, 0)]
    heard = {
        day: [(day, market, (rank * 7 + day.day) % 125, 1, rank, (rank * 31) % 50) for market in (1, 2) for rank in range(1, 126)]
        for day in days
    }
    for day in days:
        wh.append(spark.createDataFrame(heard[day], FACT_DAILY_TOP.schema), FACT_DAILY_TOP.name)
        refresh_weekly_charts(wh, [day])
    by_day = rows(wh.read(WEEKLY_CHARTS.name))
    refresh_weekly_charts(wh)
    assert rows(wh.read(WEEKLY_CHARTS.name)) == by_day

    totals: dict = {}
    for day in days:
        for _, market, song, _, rank, listeners in heard[day]:
            if song < 120:
                week = (day - timedelta(day.weekday()), {1: "Norland", 2: "Sud"}[market])
                totals.setdefault(week, {}).setdefault((f"song {song // 2}", 100 + song % 2), []).append((listeners, day, rank))
    want = []
    for week, songs in totals.items():
        summed = [(-sum(x[0] for x in seen), *song, len({x[1] for x in seen}), min(x[2] for x in seen)) for song, seen in songs.items()]
        want += [(*week, place, s[1], s[2], -s[0], s[3], s[4]) for place, s in enumerate(sorted(summed)[:100], 1)]
    assert by_day == sorted(want, key=repr)
