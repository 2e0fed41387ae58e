"""Keyed loads: first row per key, insert-if-absent, dimension members and ids.

Each result is compared with a brute-force Python version over small rows
built here, including null keys, exact ties and repeated rows.
"""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from chartwarehouse.operators import dims
from chartwarehouse.operators.inserts import absent_keys, first_per_key, insert_if_absent
from chartwarehouse.schemas import DIM_ARTIST, ODS_DAILY_DATA
from chartwarehouse.session import new_run_dir
from chartwarehouse.sources.tables import Warehouse

from comparing import rows

SCHEMA = "k1 STRING, k2 INT, ord INT, pos INT, v STRING"


def _batch(seed: int, n: int = 200):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        out.append(
            (
                rnd.choice(["a", "b", None]),
                rnd.choice([1, 2, None]),
                rnd.choice([1, 2, 3, None]),
                rnd.randrange(5),
                rnd.choice(["x", "y", None]),
            )
        )
    # one key holds many rows, as a hot key would
    out += [("hot", 1, rnd.randrange(50), i, "h") for i in range(300)]
    return out


def _brute_first(batch, key_idx, order_idx):
    best = {}
    for r in batch:
        k = tuple(r[i] for i in key_idx)
        sort_key = tuple((r[i] is not None, r[i]) for i in order_idx)
        full = tuple((x is not None, x) for x in r)
        if k not in best or (sort_key, full) < best[k][0]:
            best[k] = ((sort_key, full), r)
    return sorted((v[1] for v in best.values()), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_first_per_key_matches_brute_force(spark, seed):
    batch = _batch(seed)
    df = spark.createDataFrame(batch, SCHEMA).repartition(7)
    got = rows(first_per_key(df, ["k1", "k2"], ["ord", "pos"]))
    assert got == _brute_first(batch, (0, 1), (2, 3))


def test_first_rows_are_not_sorted_where_they_are_read(spark, capsys):
    staged = spark.createDataFrame([("a", 2, "x"), ("a", 1, "y")], "key STRING, at INT, value STRING")
    first = first_per_key(staged, ["key"], ["at"])
    first.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning") :]
    assert rows(first, "key", "at", "value") == [("a", 1, "y")]


def test_insert_if_absent_skips_stored_and_earlier_keys_null_safely(spark):
    batch = _batch(4)
    stored = [("a", 1, 0, 0, "old"), (None, None, 0, 0, "old"), ("hot", 2, 0, 0, "old")]
    inc = spark.createDataFrame(batch, SCHEMA)
    st = spark.createDataFrame(stored, SCHEMA)
    got = rows(insert_if_absent(inc, st, ["k1", "k2"], ["ord", "pos"]))
    stored_keys = {(r[0], r[1]) for r in stored}
    want = [r for r in _brute_first(batch, (0, 1), (2, 3)) if (r[0], r[1]) not in stored_keys]
    assert got == sorted(want, key=repr)
    # appending the result and rerunning the batch appends nothing
    again = insert_if_absent(inc, st.unionByName(insert_if_absent(inc, st, ["k1", "k2"], ["ord", "pos"])), ["k1", "k2"], ["ord", "pos"])
    assert again.count() == 0


def test_absent_keys_with_empty_stored_side(spark):
    inc = spark.createDataFrame([("a", 1, 1, 1, "x")], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert absent_keys(inc, empty, ["k1"]).count() == 1


ODS = "song_name STRING, artist_name STRING, duration_sec INT, listeners_count BIGINT, song_rank INT, source_date DATE, country STRING"
D1 = dt.date(2025, 1, 1)


def _ods(spark):
    data = [
        ("Song A", "Art 1", 200, 10, 1, D1, "Peru"),
        ("Song A", "Art 2", 200, 9, 2, D1, "Peru"),  # same title and duration, other artist
        ("Song A", "Art 1", 201, 8, 3, D1, "Peru"),  # same title, other duration
        ("Song B", None, 150, 7, 4, D1, "Peru"),  # no artist: no member, no fact
        (None, "Art 3", 100, 6, 5, D1, "Chile"),  # no title: no song member
        ("Song C", "Art 1", 0, 5, 1, D1, "Chile"),
    ]
    return spark.createDataFrame(data, ODS)


def test_new_members_keep_stored_ids_and_add_only_absent_keys(spark):
    ods = _ods(spark)
    stored = spark.createDataFrame([(42, "Art 1")], "artist_id BIGINT, artist_name STRING")
    new = dims.new_members(dims.artist_members(ods), stored, DIM_ARTIST)
    assert sorted(r.artist_name for r in new.collect()) == ["Art 2", "Art 3"]
    assigned = dims.assign_ids(dims.artist_members(ods), stored, DIM_ARTIST)
    assert dict((r.artist_name, r.artist_id) for r in assigned.collect())["Art 1"] == 42
    assert assigned.count() == 3


def test_song_members_are_title_and_duration_pairs(spark):
    got = rows(dims.song_members(_ods(spark)))
    assert got == [("Song A", 200), ("Song A", 201), ("Song B", 150), ("Song C", 0)]


def test_country_members(spark):
    assert rows(dims.country_members(_ods(spark))) == [("Chile",), ("Peru",)]


def test_id_collision_is_reported(spark):
    new = spark.createDataFrame([(1, "x"), (1, "y")], "artist_id BIGINT, artist_name STRING")
    stored = spark.createDataFrame([], "artist_id BIGINT, artist_name STRING")
    with pytest.raises(dims.IdCollisionError):
        dims.check_unique_ids(new, stored, DIM_ARTIST)
    clash_with_stored = spark.createDataFrame([(7, "z")], "artist_id BIGINT, artist_name STRING")
    with pytest.raises(dims.IdCollisionError):
        dims.check_unique_ids(clash_with_stored, spark.createDataFrame([(7, "w")], "artist_id BIGINT, artist_name STRING"), DIM_ARTIST)


def test_brute_force_helper_orders_nulls_first():
    batch = [("a", 1, None, 0, "n"), ("a", 1, 0, 0, "z")]
    assert _brute_first(batch, (0, 1), (2, 3)) == [("a", 1, None, 0, "n")]


def test_chart_churn_counts_songs_new_since_the_day_before(spark):
    from chartwarehouse.operators.reports import chart_churn

    d = dt.date
    fact = spark.createDataFrame(
        [
            (d(2025, 1, 1), 1, 10), (d(2025, 1, 1), 1, 11),
            (d(2025, 1, 2), 1, 11), (d(2025, 1, 2), 1, 12), (d(2025, 1, 2), 1, 12),  # song 12 twice in one day
            (d(2025, 1, 4), 1, 12),  # the day before has no chart
            (d(2025, 1, 2), 2, 10),
            (d(2025, 1, 2), 3, 10),  # market 3 is no member
        ],
        "date DATE, country_id BIGINT, song_id BIGINT",
    )
    country = spark.createDataFrame([(1, "Ann Land"), (2, "Bee")], "country_id BIGINT, country_name STRING")
    assert rows(chart_churn(fact, country)) == sorted([
        (d(2025, 1, 1), "Ann Land", 2, 2, False),
        (d(2025, 1, 2), "Ann Land", 2, 1, True),
        (d(2025, 1, 4), "Ann Land", 1, 1, False),
        (d(2025, 1, 2), "Bee", 1, 1, False),
    ], key=repr)


def test_rank_movement_compares_best_ranks_with_the_day_before(spark):
    from chartwarehouse.operators.reports import rank_movement

    d = dt.date
    fact = spark.createDataFrame(
        [
            (d(2025, 1, 1), 1, 10, 5), (d(2025, 1, 1), 1, 11, 2),
            (d(2025, 1, 2), 1, 10, 3), (d(2025, 1, 2), 1, 10, 7),  # song 10 twice in one chart: best rank 3
            (d(2025, 1, 2), 1, 11, 4), (d(2025, 1, 2), 1, 12, 1),
            (d(2025, 1, 4), 1, 12, 2),  # the day before has no chart
            (d(2025, 1, 2), 2, 10, 9),  # same song, other market, no chart the day before there
            (d(2025, 1, 2), 3, 13, 1),  # market 3 and song 13 are no members
        ],
        "date DATE, country_id BIGINT, song_id BIGINT, song_rank INT",
    )
    song = spark.createDataFrame(
        [(10, "Ten", 100), (11, "Eleven", 110), (12, "Twelve", 120)], "song_id BIGINT, song_name STRING, duration_sec INT"
    )
    country = spark.createDataFrame([(1, "Ann Land"), (2, "Bee")], "country_id BIGINT, country_name STRING")
    assert rows(rank_movement(fact, song, country)) == sorted([
        (d(2025, 1, 1), 1, "Ann Land", 10, "Ten", 5, None, None),
        (d(2025, 1, 1), 1, "Ann Land", 11, "Eleven", 2, None, None),
        (d(2025, 1, 2), 1, "Ann Land", 10, "Ten", 3, 5, 2),
        (d(2025, 1, 2), 1, "Ann Land", 11, "Eleven", 4, 2, -2),
        (d(2025, 1, 2), 1, "Ann Land", 12, "Twelve", 1, None, None),
        (d(2025, 1, 4), 1, "Ann Land", 12, "Twelve", 2, None, None),
        (d(2025, 1, 2), 2, "Bee", 10, "Ten", 9, None, None),
        (d(2025, 1, 2), 3, None, 13, None, 1, None, None),
    ], key=repr)


def test_late_documents_reports_versions_landed_after_the_day_following_their_chart(spark):
    from chartwarehouse.operators.reports import late_documents

    t = dt.datetime
    on_time = "top_100/raw/2025-01-01/Ann_2025-01-01.json"
    late = "top_100/raw/2025-01-01/Bee_2025-01-01.json"
    replaced = "top_100/raw/2025-01-02/Ann_2025-01-02.json"
    payloads = spark.createDataFrame(
        [
            (on_time, t(2025, 1, 2, 23, 59, 59), "{}"),  # last second of the day after the chart
            (late, t(2025, 1, 3, 0, 0, 0), "{}"),
            (late, t(2025, 1, 3, 0, 0, 0), "{}"),  # the same version listed twice
            (replaced, t(2025, 1, 3, 9, 0, 0), "{}"),
            (replaced, t(2025, 1, 5, 9, 0, 0), "{}"),
            ("top_100/raw/not-a-date/Cee_x.json", t(2025, 1, 9), "{}"),  # names no chart date
        ],
        "object_key STRING, landed_at TIMESTAMP, body STRING",
    )
    d = dt.date
    want = [
        (late, "Bee", d(2025, 1, 1), t(2025, 1, 3), t(2025, 1, 3), 1, 2, 2),
        (replaced, "Ann", d(2025, 1, 2), t(2025, 1, 3, 9), t(2025, 1, 5, 9), 2, 1, 3),
    ]
    assert rows(late_documents(payloads)) == sorted(want, key=repr)
    assert rows(late_documents(payloads, allowed_days=2)) == [want[1]]


def test_artist_reach_counts_markets_entries_and_listeners(spark):
    from chartwarehouse.operators.reports import artist_reach

    d = dt.date
    fact = spark.createDataFrame(
        [
            (d(2025, 1, 1), 1, 7, 3, 100), (d(2025, 1, 1), 1, 7, 9, 50),  # two entries in one market
            (d(2025, 1, 1), 2, 7, 1, 10),
            (d(2025, 1, 2), 1, 7, 4, 5),
            (d(2025, 1, 1), 1, 8, 2, 0),  # artist 8 is no member
        ],
        "date DATE, country_id BIGINT, artist_id BIGINT, song_rank INT, listeners_count BIGINT",
    )
    artist = spark.createDataFrame([(7, "Ann")], "artist_id BIGINT, artist_name STRING")
    assert rows(artist_reach(fact, artist)) == sorted([
        (d(2025, 1, 1), 7, "Ann", 2, 3, 1, 160),
        (d(2025, 1, 2), 7, "Ann", 1, 1, 4, 5),
        (d(2025, 1, 1), 8, None, 1, 1, 2, 0),
    ], key=repr)


def test_rank_movement_shuffles_the_fact_once(spark, capsys):
    from chartwarehouse.operators.reports import rank_movement

    fact = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 1, 10, 5), (dt.date(2025, 1, 2), 1, 10, 3)],
        "date DATE, country_id BIGINT, song_id BIGINT, song_rank INT",
    )
    song = spark.createDataFrame([(10, "Ten", 100)], "song_id BIGINT, song_name STRING, duration_sec INT")
    country = spark.createDataFrame([(1, "Ann Land")], "country_id BIGINT, country_name STRING")
    rank_movement(fact, song, country).explain()
    plan = capsys.readouterr().out
    # the aggregation and the window share one placement by (market, song); no shuffle by day
    assert len(re.findall(r"hashpartitioning\(country_id#\d+L, song_id#\d+L,", plan)) == 1
    assert "hashpartitioning(date" not in plan


def test_chart_churn_shuffles_the_fact_once(spark, capsys):
    from chartwarehouse.operators.reports import chart_churn

    fact = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 1, 10), (dt.date(2025, 1, 2), 1, 10)],
        "date DATE, country_id BIGINT, song_id BIGINT",
    )
    country = spark.createDataFrame([(1, "Ann Land")], "country_id BIGINT, country_name STRING")
    chart_churn(fact, country).explain()
    plan = capsys.readouterr().out
    # fact rows move once, by (market, song); later shuffles carry per-day counts only
    assert len(re.findall(r"hashpartitioning\(country_id#\d+L, song_id#\d+L,", plan)) == 1
    assert len(re.findall(r"hashpartitioning\(date#\d+, country_id#\d+L, song_id", plan)) == 0


def test_artist_reach_counts_markets_without_expanding_rows(spark, capsys):
    from chartwarehouse.operators.reports import artist_reach

    fact = spark.createDataFrame(
        [(dt.date(2025, 1, 1), 1, 7, 3, 100)],
        "date DATE, country_id BIGINT, artist_id BIGINT, song_rank INT, listeners_count BIGINT",
    )
    artist = spark.createDataFrame([(7, "Ann")], "artist_id BIGINT, artist_name STRING")
    artist_reach(fact, artist).explain()
    plan = capsys.readouterr().out
    # a distinct count would copy every row once per aggregate group (an Expand)
    assert "Expand" not in plan
    assert "partial_count" in plan


def test_chart_runs_keep_their_number_of_tasks(spark, capsys):
    from chartwarehouse.operators.reports import chart_runs

    charts = [(dt.date(2025, 1, 1), 5), (dt.date(2025, 1, 1), 2), (dt.date(2025, 1, 2), 2), (dt.date(2025, 1, 4), None)]
    ods = spark.createDataFrame([("Ann Land", "Ten", 100, *x) for x in charts], "country STRING, song_name STRING, duration_sec INT, source_date DATE, song_rank INT")
    runs = chart_runs(ods)
    runs.explain()
    plan = capsys.readouterr().out
    # adaptive execution gathers small partitions unless their number is given
    assert "REPARTITION_BY_NUM" in plan and plan.count("Exchange hashpartitioning") == 1
    assert rows(runs, "first_date", "days", "peak_rank", "peak_days") == [
        (dt.date(2025, 1, 1), 2, 2, 2), (dt.date(2025, 1, 4), 1, None, None)]


def test_few_new_members_leave_a_large_dimension_unshuffled(spark, capsys):
    path = new_run_dir(spark, "artists")
    spark.range(300_000).selectExpr("id artist_id", "concat('artist ', id) artist_name").write.parquet(path)
    few = spark.createDataFrame([("artist 7",), ("Somebody new",)], "artist_name STRING").persist()
    few.count()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        new = dims.new_members(few, spark.read.parquet(path), DIM_ARTIST)
        assert rows(new, "artist_name") == [("Somebody new",)]
        new.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        few.unpersist()
    plan = capsys.readouterr().out
    scan = plan.index("FileScan parquet")
    above = plan[:scan]
    assert above.rindex("BroadcastHashJoin") > above.rindex("Exchange hashpartitioning")
    assert "LeftSemi, BuildRight" in above


def test_a_dates_rows_stay_together_and_are_written_without_another_shuffle(spark, capsys):
    days = [dt.date(2025, 1, 1 + i % 9) for i in range(600)]
    staged = spark.createDataFrame(
        [(i % 7, day, f"m{i % 5}", dt.datetime(2025, 2, 1), "key", i, None, "Ann", 200, 5) for i, day in enumerate(days)],
        "song_rank INT, source_date DATE, country STRING, staged_at TIMESTAMP, src_key STRING, src_pos INT, "
        "song_name STRING, artist_name STRING, duration_sec INT, listeners_count BIGINT",
    ).repartition(7)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    keys = ["song_rank", "source_date", "country"]
    first = insert_if_absent(staged, wh.read(ODS_DAILY_DATA.name), keys, ["src_pos"], near="source_date")
    assert rows(first) == rows(first_per_key(staged, keys, ["src_pos"]))
    capsys.readouterr()
    first.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and plan.count("Exchange rangepartitioning(source_date") == 1 and "hashpartitioning" not in plan
    held = [{row.source_date for row in part} for part in first.rdd.glom().collect() if part]
    assert all(max(a) <= min(b) for a, b in zip(held, held[1:]))
    wh.append(first, ODS_DAILY_DATA.name, gathered=True)
    again = insert_if_absent(staged, wh.read(ODS_DAILY_DATA.name), keys, ["src_pos"], near="source_date")
    assert again.count() == 0
