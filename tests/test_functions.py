"""Column expressions: run dates, object keys, strict integers, surrogate ids."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest

from chartwarehouse.functions import (
    country_from_key,
    date_from_key,
    market_is_valid,
    raw_object_key,
    surrogate_id,
)

UTC = dt.timezone.utc


def test_object_key_round_trips_market_and_date(spark):
    markets = ["Norway", "United States", "Côte d'Ivoire", "a+b %20"]
    df = spark.createDataFrame([(dt.date(2025, 1, 9), m) for m in markets], "day DATE, market STRING")
    keyed = df.select("day", "market", raw_object_key("day", "market").alias("key"))
    out = keyed.select("key", country_from_key("key").alias("c"), date_from_key("key").alias("d")).collect()
    assert out[0]["key"] == "top_100/raw/2025-01-09/Norway_2025-01-09.json"
    assert [r["c"] for r in out] == markets
    assert {r["d"] for r in out} == {dt.date(2025, 1, 9)}


def test_country_from_key_takes_the_file_name_up_to_its_first_underscore(spark):
    keys = ["a/b/Peru_2025-01-01.json", "x_y_z.json", "noscore.json", "dir_a/File_b.json", ""]
    df = spark.createDataFrame([(k,) for k in keys], "key STRING")
    got = [r[0] for r in df.select(country_from_key("key")).collect()]
    assert got == ["Peru", "x", "noscore.json", "File", ""]


def test_date_from_key_is_null_without_a_date_folder(spark):
    df = spark.createDataFrame([("top_100/raw/notadate/A_1.json",), ("A_2025-01-01.json",)], "key STRING")
    assert [r[0] for r in df.select(date_from_key("key")).collect()] == [None, None]


def test_market_validity_refuses_what_a_key_cannot_carry(spark):
    df = spark.createDataFrame([("Peru",), ("a_b",), ("a/b",), (None,)], "m STRING")
    assert [r[0] for r in df.select(market_is_valid("m")).collect()] == [True, False, False, False]


def test_surrogate_id_is_stable_and_matches_md5_prefix(spark):
    df = spark.createDataFrame([("Artist A", "Song", 200)], "a STRING, s STRING, d INT")
    got = df.select(surrogate_id("a").alias("one"), surrogate_id("s", "d").alias("two")).first()
    assert got["one"] == int(hashlib.md5(b"Artist A").hexdigest()[:15], 16)
    assert got["two"] == int(hashlib.md5(b"Song|200").hexdigest()[:15], 16)
    assert 0 <= got["one"] < 2**60


def test_folded_name_joins_case_space_and_unicode_variants(spark):
    from chartwarehouse.functions.names import folded_name

    names = ["Café Ann", "Café Ann", "  CAFÉ ANN ", "cafe ann", None]
    df = spark.createDataFrame([(n,) for n in names], "n STRING")
    got = [r[0] for r in df.select(folded_name("n")).collect()]
    assert got == ["café ann", "café ann", "café ann", "cafe ann", None]
