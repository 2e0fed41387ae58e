"""Column expressions shared by the jobs. All are built-in Spark expressions."""
from chartwarehouse.functions.ids import surrogate_id
from chartwarehouse.functions.keys import (
    RAW_PREFIX,
    country_from_key,
    date_from_key,
    market_is_valid,
    raw_object_key,
)

__all__ = [
    "RAW_PREFIX",
    "country_from_key",
    "date_from_key",
    "market_is_valid",
    "raw_object_key",
    "surrogate_id",
]
