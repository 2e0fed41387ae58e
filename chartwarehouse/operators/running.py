"""Running values over time, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    rows: DataFrame, value: Column, name: str, keys: Sequence[str], at: str, order: Sequence[str] = (), own: bool = True
) -> DataFrame:
    """Add ``name``: the largest ``value`` among the rows of the same keys up to this one, by ``at`` and then ``order``.

    Without ``own``, only earlier rows count. Null values are passed over, and rows
    with a null key only see those of their own day. Each calendar day of a
    key is a window of its own, and the days' largest values are carried on, so
    a key that holds a large part of all rows is dealt to as many tasks as it has days.
    """
    day, days_before = f"{name}_day", f"{name}_before"
    rows = rows.withColumn(day, F.to_date(at))
    inside = Window.partitionBy(*keys, day).orderBy(at, *order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    before = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, day).agg(F.max(value).alias(days_before))
    days = days.withColumn(days_before, F.max(days_before).over(before))
    rows = rows.withColumn(name, F.max(value).over(inside)).join(days, [*keys, day], "left")
    return rows.withColumn(name, F.greatest(name, days_before)).drop(day, days_before)
