"""What the raw store held at a moment, and when documents kept coming."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwarehouse.functions import country_from_key
from chartwarehouse.operators.running import running_max

#: An object key that names its date twice, with the market between; a market can hold any character.
_CHART_KEY = r"(?s)^top_100/raw/(\d{4}-\d{2}-\d{2})/(.*)_\1\.json$"

#: The interval at which charts are fetched.
FETCH_INTERVAL = timedelta(hours=24)


def document_at_request(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """``(request_id, object_key, landed_at)``: the newest chart of its market that the store held at each request.

    The newest chart is the one of the latest date, in the version that had landed last by
    then. Both columns are null if the store held none or the request names no market.

    An as-of join: versions and requests go into one timeline for each market, and
    each request takes the largest (date, landing time) before it.
    """
    day = F.try_to_date(F.regexp_extract("object_key", _CHART_KEY, 1))
    held = versions.select(
        F.regexp_extract("object_key", _CHART_KEY, 2).alias("market"),
        F.col("landed_at").alias("at"),
        F.lit(None).cast("bigint").alias("request_id"),
        F.when(day.isNotNull(), F.struct(day.alias("day"), "landed_at", "object_key")).alias("version"),
    ).where("version is not null")
    asked = requests.select("market", F.col("requested_at").alias("at"), "request_id", F.lit(None).alias("version"))
    # A version that lands at the very moment of a request is there: null request ids come first.
    line = running_max(held.unionByName(asked), F.col("version"), "newest", ["market"], "at", ["request_id"])
    return line.where("request_id is not null").select("request_id", "newest.object_key", "newest.landed_at")


def landing_sessions(versions: DataFrame, pause: timedelta = FETCH_INTERVAL) -> DataFrame:
    """``(market, first_landed, last_landed, landings, documents)``: stretches in which a market's documents kept landing.

    A stretch ends where nothing lands for longer than ``pause``. An object that is listed
    twice with one landing time landed once; ``documents`` counts different objects.
    """
    landings = versions.select(country_from_key("object_key").alias("market"), "object_key", "landed_at").distinct()
    landings = running_max(landings, F.col("landed_at"), "previous", ["market"], "landed_at", ["object_key"], own=False)
    begins = F.col("previous").isNull() | (F.col("landed_at") - F.col("previous") > F.lit(pause))
    begun = F.when(begins, F.col("landed_at"))
    landings = running_max(landings, begun, "first_landed", ["market"], "landed_at", ["object_key"])
    # Counted by object first, so that no task holds a session's keys.
    objects = landings.groupBy("market", "first_landed", "object_key").agg(
        F.max("landed_at").alias("last_landed"), F.count("*").alias("landings")
    )
    return objects.groupBy("market", "first_landed").agg(
        F.max("last_landed").alias("last_landed"), F.sum("landings").alias("landings"), F.count("*").alias("documents")
    )
