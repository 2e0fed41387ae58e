"""Daily chart warehouse on Spark.

Lands top-track chart documents as raw JSON objects, flattens them into an
operational table, loads a star schema (country, artist and song dimensions
plus a daily chart fact) with insert-if-absent semantics, and maintains two
marts: mean song duration per market and day, and chart entries per market,
artist and day.

Sub-packages:

* ``functions``  column expressions (object keys, run dates, strict integers, ids)
* ``sources``    raw object store, chart API source, warehouse tables
* ``operators``  DataFrame transforms (flattening, loads, lookups, marts, reports)
* ``plans``      batch jobs that chain the operators and write tables
* ``streaming``  Structured Streaming loads with checkpointed progress
"""

from chartwarehouse.schemas import TABLES

__all__ = ["TABLES"]
