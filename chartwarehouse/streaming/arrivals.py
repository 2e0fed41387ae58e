"""Follow chart requests and landing documents as streams, and tell when each request was answered.

A request waits for the first loadable document stored under its chart's key. It is
decided once: when that document has landed, or when the wait has run out. Open
waits are state of the stream, kept by chart key in its checkpoint and forgotten once
decided.

Time is what the rows say: it has passed up to the earlier of the last request and
the last landing seen. A request without an id, or a document that
cannot be loaded, decides nothing but moves time on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chartwarehouse.functions import raw_object_key
from chartwarehouse.operators.flatten import parse_documents
from chartwarehouse.operators.inserts import insert_if_absent
from chartwarehouse.schemas import ARRIVALS, LANDED_DOCUMENTS_SCHEMA, REQUESTS_SCHEMA
from chartwarehouse.session import expect_documents
from chartwarehouse.sources.tables import Warehouse
from chartwarehouse.streaming.loads import file_stream, run_available

#: How long a request waits.
WAIT = timedelta(seconds=360_000)


def decided(
    asked: list[tuple[int, int]], landed: list[int], now: int, wait: int
) -> tuple[list[tuple[int, bool, int]], list[tuple[int, int]], int | None]:
    """Decide the requests ``(id, time)`` of one chart, given the landing times of its documents.

    All that happened up to ``now`` is known. Returns the decisions ``(id, arrived, time)``, the requests
    that wait on, and the time at which one of them can be decided next. Times are whole microseconds.
    """
    done, waiting, following = [], [], None
    for request, at in asked:
        answer = min((x for x in landed if at <= x <= at + wait), default=None)
        end = at + wait if answer is None else answer
        if end <= now:
            done.append((request, answer is not None, end))
        else:
            waiting.append((request, at))
            following = end if following is None else min(following, end)
    return done, waiting, following


def _follow(wait: int):
    """The state function: requests that wait for one chart, and landings that can still answer one."""

    def run(key: Any, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ids, times, landed = map(list, state.get) if state.exists else ([], [], [])
        for rows in batches:
            at = rows["at"].astype("datetime64[us]").astype("int64")
            requests = rows["request_id"].notna()
            ids += rows["request_id"][requests].astype("int64").tolist()
            times += at[requests].tolist()
            landed += at[rows["loadable"].eq(True)].tolist()
        watermark = state.getCurrentWatermarkMs()
        now = watermark * 1000
        done, waiting, following = decided(list(zip(ids, times)), landed, now, wait)
        # Requests still to come are not older than the watermark.
        first = min([now, *(at for _, at in waiting)])
        landed = sorted({x for x in landed if x >= first})
        if waiting or landed:
            state.update(([x for x, _ in waiting], [x for _, x in waiting], landed))
            # Landings without a request are kept until time has passed them.
            following = landed[-1] if following is None else following
            state.setTimeoutTimestamp(max(following // 1000, watermark + 1))
        elif state.exists:
            state.remove()
        if done:
            ids, arrived, at = zip(*done)
            yield pd.DataFrame({"request_id": ids, "arrived": arrived, "decided_at": pd.to_datetime(pd.Series(at), unit="us")})

    return run


def arrival_events(requests: DataFrame, documents: DataFrame) -> DataFrame:
    """Both streams as ``(object_key, at, request_id, loadable)``, each with its own watermark."""
    requests = requests.withWatermark("requested_at", "0 seconds")
    # A request without a market has a key that no document has.
    key = F.coalesce(raw_object_key("run_date", "market"), F.concat(F.lit("no market "), F.col("request_id").cast("string")), F.lit("no request"))
    asked = requests.select(key.alias("object_key"), F.col("requested_at").alias("at"), "request_id", F.lit(False).alias("loadable"))
    parsed = parse_documents(documents.withWatermark("landed_at", "0 seconds"))
    landed = parsed.select("object_key", F.col("landed_at").alias("at"), F.lit(None).cast("bigint").alias("request_id"), "loadable")
    return asked.unionByName(landed)


def follow_arrivals(
    spark: SparkSession, requests_path: str, documents_path: str, wh: Warehouse, checkpoint: str, wait: timedelta = WAIT
) -> None:
    """Read what is new in both folders, and store a row for each request that is decided by now.

    ``arrivals.requests`` gets ``(request_id, arrived, decided_at)``. Calling it again continues from the checkpoint.
    """
    expect_documents(spark)
    events = arrival_events(
        file_stream(spark, requests_path, REQUESTS_SCHEMA), file_stream(spark, documents_path, LANDED_DOCUMENTS_SCHEMA)
    )
    decisions = events.groupBy("object_key").applyInPandasWithState(
        _follow(wait // timedelta(microseconds=1)),
        "request_id BIGINT, arrived BOOLEAN, decided_at TIMESTAMP",
        "ids ARRAY<BIGINT>, times ARRAY<BIGINT>, landed ARRAY<BIGINT>",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        wh.append(insert_if_absent(batch, wh.read(ARRIVALS.name), ARRIVALS.key, ("decided_at",)), ARRIVALS.name)

    run_available(decisions, handle, checkpoint)
