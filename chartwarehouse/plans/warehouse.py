"""The whole daily refresh: raw documents to operational rows, star schema and marts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from chartwarehouse.plans.marts import refresh_marts
from chartwarehouse.plans.ods import load_ods_from_raw
from chartwarehouse.plans.star import load_star_schema
from chartwarehouse.sources.tables import Warehouse


def refresh_warehouse(
    spark: SparkSession, raw_root: str, wh: Warehouse, dates: Sequence[date] | None = None, mode: str = "replace"
) -> None:
    """Carry the dates' raw documents, or all, through every layer, in layer order.

    The dates are explicit arguments, never the wall clock, and all of them
    are processed in one pass per layer. Every layer is insert-if-absent or
    replaces its dates, so rerunning a date changes nothing, and loading dates
    one by one or all at once gives the same tables.
    """
    load_ods_from_raw(spark, raw_root, wh, dates)
    load_star_schema(wh, dates)
    refresh_marts(wh, dates, mode)
