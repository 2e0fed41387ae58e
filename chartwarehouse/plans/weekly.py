"""Store the weekly charts, one partition for each week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from chartwarehouse.operators.weekly import weekly_charts
from chartwarehouse.plans.ods import stored_for_dates
from chartwarehouse.schemas import DIM_COUNTRY, DIM_SONG, FACT_DAILY_TOP, WEEKLY_CHARTS
from chartwarehouse.sources.tables import Warehouse


def refresh_weekly_charts(wh: Warehouse, dates: Sequence[date] | None = None) -> None:
    """Build the charts of the weeks that ``dates`` lie in (all when None) from their stored facts.

    Give the dates of the facts just loaded: only their weeks are read and replaced.
    """
    mondays = None if dates is None else {day - timedelta(day.weekday()) for day in dates}
    days = None if mondays is None else sorted(monday + timedelta(i) for monday in mondays for i in range(7))
    fact = stored_for_dates(wh, FACT_DAILY_TOP.name, "date", days)
    wh.replace_partitions(weekly_charts(fact, wh.read(DIM_SONG.name), wh.read(DIM_COUNTRY.name)), WEEKLY_CHARTS.name)
