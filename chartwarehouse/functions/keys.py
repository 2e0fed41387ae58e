"""Raw object keys: ``top_100/raw/<yyyy-MM-dd>/<market>_<yyyy-MM-dd>.json``.

The market lives in the file name, up to its first underscore, and the chart
date in the parent folder. Markets are used exactly as given (spaces, case and
non-ASCII text kept), so a market holding ``_`` or ``/`` cannot round-trip
through a key and is refused by the writers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwarehouse.functions.dates import day_text

RAW_PREFIX = "top_100/raw/"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_object_key(day: Column | str, market: Column | str) -> Column:
    """Object key of the chart of ``market`` on ``day``."""
    d = day_text(day)
    return F.concat(F.lit(RAW_PREFIX), d, F.lit("/"), _c(market), F.lit("_"), d, F.lit(".json"))


def country_from_key(key: Column | str) -> Column:
    """Market of a key: the last path segment up to its first ``_``.

    A file name without ``_`` gives the whole file name.
    """
    return F.substring_index(F.substring_index(_c(key), "/", -1), "_", 1)


def date_from_key(key: Column | str) -> Column:
    """Chart date of a key: its parent folder, parsed as ``yyyy-MM-dd``."""
    return F.try_to_date(F.try_element_at(F.split(_c(key), "/"), F.lit(-2)), "yyyy-MM-dd")


def market_is_valid(market: Column | str) -> Column:
    """True when a market can be written into an object key and read back."""
    m = _c(market)
    return m.isNotNull() & ~m.contains("_") & ~m.contains("/")
