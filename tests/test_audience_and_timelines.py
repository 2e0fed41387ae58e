"""Reports over all charts, running values and followed arrivals against plain Python, on rows made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from chartwarehouse.operators import running, timelines
from chartwarehouse.schemas import ARRIVALS, LANDED_DOCUMENTS_SCHEMA, REQUESTS_SCHEMA
from chartwarehouse.session import new_run_dir
from chartwarehouse.sources.tables import Warehouse
from chartwarehouse.streaming import arrivals

from comparing import rows

START = datetime(2025, 1, 1)


def test_running_max_over_days(spark):
    draw = random.Random(3)
    made = [(draw.choice("abbbbbb"), START + timedelta(hours=draw.randrange(200)), i, draw.choice([None, draw.randrange(99)])) for i in range(300)]
    df = spark.createDataFrame(made, "key string, at timestamp, id int, value int")
    for own in (True, False):
        want = []
        for key, at, i, value in made:
            seen = [v for k, t, j, v in made if k == key and v is not None and ((t, j) < (at, i) or own and j == i)]
            want.append((key, at, i, value, max(seen, default=None)))
        got = running.running_max(df, F.col("value"), "most", ["key"], "at", ["id"], own)
        assert rows(got) == sorted(want, key=repr)


def key(day: date, market: str) -> str:
    return f"top_100/raw/{day}/{market}_{day}.json"


def test_document_at_request_takes_the_latest_date_in_its_last_version(spark):
    one, two, hour = date(2025, 1, 1), date(2025, 1, 2), timedelta(hours=1)
    versions = [
        (key(two, "A_b"), START + 5 * hour), (key(one, "A_b"), START + 30 * hour), (key(one, "A_b"), START + hour),
        (key(two, "A_b"), START + 50 * hour), (key(two, "A_b"), START + 50 * hour), (key(one, "A"), START),
        ("top_100/raw/2025-01-09/A_b_2025-01-08.json", START), ("other/2025-01-09/A_b_2025-01-09.json", START),
    ]
    asked = [(1, "A_b", 0), (2, "A_b", 1), (3, "A_b", 40), (4, "A_b", 50), (5, None, 99), (6, "a_b", 99), (7, "A", 99)]
    requests = spark.createDataFrame([(i, m, START + h * hour) for i, m, h in asked], "request_id bigint, market string, requested_at timestamp")
    got = timelines.document_at_request(requests, spark.createDataFrame(versions, "object_key string, landed_at timestamp"))
    late, early = (key(two, "A_b"), START + 50 * hour), (key(two, "A_b"), START + 5 * hour)
    none = (None, None)
    want = [(1, *none), (2, key(one, "A_b"), START + hour), (3, *early), (4, *late), (5, *none), (6, *none), (7, key(one, "A"), START)]
    assert rows(got) == want


def test_landing_sessions_split_only_after_a_longer_gap(spark):
    tick, day = timedelta(microseconds=1), timedelta(days=1)
    landed = [START, START + day, START + 2 * day + tick, START + 2 * day + tick, START + 9 * day]
    made = [(f"x/2025-01-0{i}/M_{i}.json", at) for i, at in enumerate(landed)] + [("x/2025-01-00/M_0.json", START)]
    got = timelines.landing_sessions(spark.createDataFrame(made, "object_key string, landed_at timestamp"))
    after = START + 2 * day + tick
    want = [("M", START, START + day, 2, 2), ("M", after, after, 2, 2), ("M", START + 9 * day, START + 9 * day, 1, 1)]
    assert rows(got) == sorted(want, key=repr)


def test_requests_are_decided_once_across_restarts(spark):
    draw = random.Random(4)
    wait, hour, day = timedelta(hours=10), timedelta(hours=1), date(2025, 1, 1)
    good = json.dumps({"tracks": {"track": []}})
    requests = [(i, draw.choice(["A", "B", "C", None]), day, START + draw.randrange(100) * hour) for i in range(60)]
    documents = [(key(day, draw.choice("ABD")), START + draw.randrange(100) * hour, draw.choice([good, good, "broken"])) for _ in range(25)]
    want = []
    for i, market, _, at in requests:
        answers = [t for k, t, body in documents if market and k == key(day, market) and body == good and at <= t <= at + wait]
        want.append((i, bool(answers), min(answers, default=at + wait)))

    wh, checkpoint = Warehouse(spark, new_run_dir(spark, "warehouse")), new_run_dir(spark, "checkpoint")
    asked, landed = new_run_dir(spark, "requests"), new_run_dir(spark, "documents")
    end = START + 200 * hour
    for low, high in [(0, 30), (30, 31), (31, 70), (70, 100)]:
        part = lambda values, place: [x for x in values if low * hour <= x[place] - START < high * hour]
        spark.createDataFrame(part(requests, 3), REQUESTS_SCHEMA).write.mode("append").parquet(asked)
        spark.createDataFrame(part(documents, 1), LANDED_DOCUMENTS_SCHEMA).write.mode("append").parquet(landed)
        arrivals.follow_arrivals(spark, asked, landed, wh, checkpoint, wait)
        assert set(rows(wh.read(ARRIVALS.name))) <= set(want)
    spark.createDataFrame([(None, None, None, end)], REQUESTS_SCHEMA).write.mode("append").parquet(asked)
    spark.createDataFrame([("", end, "")], LANDED_DOCUMENTS_SCHEMA).write.mode("append").parquet(landed)
    for _ in range(2):
        arrivals.follow_arrivals(spark, asked, landed, wh, checkpoint, wait)
        assert rows(wh.read(ARRIVALS.name)) == sorted(want, key=repr)
