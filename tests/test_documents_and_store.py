"""Document checks, the raw store round trip and the relational merge, on rows built here.

The chart documents below are made up for the tests, including the broken
ones (error bodies, truncated text, bad numbers).
"""

from __future__ import annotations

import json
import re
import uuid
from datetime import date

import pytest

from chartwarehouse import jobs
from chartwarehouse.operators import reports
from chartwarehouse.plans import ods
from chartwarehouse.session import DOCUMENT_ROWS, new_run_dir
from chartwarehouse.sources import tables
from chartwarehouse.sources.tables import Warehouse

from comparing import rows


def _track(name="Alpha", artist="Ann", duration="200", listeners="900", rank="1", **extra):
    t = {"name": name, "duration": duration, "listeners": listeners, "artist": {"name": artist}, "@attr": {"rank": rank}}
    t.update(extra)
    return t


def _doc(tracks) -> str:
    return json.dumps({"tracks": {"track": tracks, "@attr": {"country": "x"}}}, indent=4)


# (body, loadable, n_tracks)
DOCUMENTS = {
    "good": (_doc([_track(), _track(name="Beta", rank="2", mbid="", streamable={"#text": "0"})]), True, 2),
    "numbers": (_doc([_track(duration=200, listeners=9_000_000_000, rank=1)]), True, 1),
    "padded": (_doc([_track(duration=" 123 ", listeners="+7", rank="-0")]), True, 1),
    "empty_array": (_doc([]), True, 0),
    "many_tracks": (_doc([_track(rank=str(i)) for i in range(1, 151)]), True, 150),
    "repeated_rank": (_doc([_track(rank="3"), _track(name="Gamma", rank="3")]), True, 2),
    "unicode": (_doc([_track(name="Café", artist="Café ")]), True, 1),
    "underscore_number": (_doc([_track(listeners="1_000")]), False, 1),
    "decimal_text": (_doc([_track(duration="12.5")]), False, 1),
    "json_decimal": (_doc([_track(duration=12.7)]), False, 1),
    "empty_text": (_doc([_track(rank="")]), False, 1),
    "overflow": (_doc([_track(duration="99999999999")]), False, 1),
    "null_name": (_doc([_track(name=None)]), False, 1),
    "null_artist": (_doc([_track(artist=None)]), False, 1),
    "number_name": (_doc([_track(name=7)]), False, 1),
    "missing_duration": (_doc([{k: v for k, v in _track().items() if k != "duration"}]), False, 1),
    "single_object": (json.dumps({"tracks": {"track": _track()}}), False, None),
    "error_body": (json.dumps({"error": 6, "message": "country param invalid"}), False, None),
    "truncated": (_doc([_track()])[:-7], False, None),
    "empty_body": ("", False, None),
    "top_level_array": (json.dumps([_track()]), False, None),
    "repeated_field": ('{"x": 1, "x": 2, "tracks": {"track": [], "track": []}}', True, 0),
    "repeated_extra_field": (_doc([_track()]).replace('"listeners"', '"url": "a", "url": "b", "listeners"'), True, 1),
    "text_after_the_document": (_doc([_track()]) + " junk", False, None),
    "second_document": (_doc([_track()]) + "," + _doc([_track()]), False, None),
    "guessed_end": (_doc([_track()]) + ',"end"] junk', False, None),
    "number_with_a_line_end": (_doc([_track(listeners="12\n")]), False, 1),
    "space_around": ("\n " + _doc([_track()]) + " \n", True, 1),
}


def _merge_twice(spark, target, staging, location=None):
    incoming = spark.createDataFrame(
        [(10, "Ann "), (11, "ann"), (12, "Ann"), (13, "Café")], "artist_id BIGINT, artist_name STRING"
    )
    for i in range(2):
        where = None if location is None else f"{location}/staging-{i}"
        tables.merge_if_absent(spark, incoming, target, ["artist_name"], staging, where)
    return rows(spark.table(target))


WANT_MERGED = sorted([(1, "Ann"), (2, "Café"), (10, "Ann "), (11, "ann"), (13, "Café")], key=repr)


def _plan_below_shuffle(df, capsys) -> str:
    df.explain()
    plan = capsys.readouterr().out
    return plan[plan.index("Exchange hashpartitioning") :]


def test_versions_are_not_sorted_where_they_are_read(spark, capsys):
    versions = spark.createDataFrame([("a", 1, "old"), ("a", 2, "new"), ("a", 2, "new")], "object_key STRING, landed_at INT, body STRING")
    latest = reports.latest_document_versions(versions)
    assert "Sort" not in _plan_below_shuffle(latest, capsys)
    assert rows(latest, "object_key", "landed_at", "body") == [("a", 2, "new")]


def test_documents_are_decoded_few_at_once(spark, data_dir):
    setting = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(setting)
    try:
        for given, want in [("4096", DOCUMENT_ROWS), ("16", 16)]:
            spark.conf.set(setting, given)
            jobs.table(spark, f"{data_dir}/sf0.001", "chart_payloads")
            assert int(spark.conf.get(setting)) == want
    finally:
        spark.conf.set(setting, before)


def test_merge_if_absent_into_a_catalog_table(spark):
    root = new_run_dir(spark, "merge-test")
    suffix = uuid.uuid4().hex[:8]
    stored = spark.createDataFrame([(1, "Ann"), (2, "Café")], "artist_id BIGINT, artist_name STRING")
    tables.save_table(stored, f"artists_{suffix}", f"{root}/target")
    assert _merge_twice(spark, f"artists_{suffix}", f"artists_staging_{suffix}", root) == WANT_MERGED
    assert not spark.catalog.tableExists(f"artists_staging_{suffix}")


def test_merge_if_absent_into_a_relational_table(spark):
    suffix = uuid.uuid4().hex[:8]
    catalog = f"db{suffix}"
    tables.register_jdbc_catalog(
        spark, catalog, f"jdbc:derby:memory:merge{suffix};create=true", "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    )
    target = f"{catalog}.APP.artists"
    spark.sql(f"CREATE TABLE {target} (artist_id BIGINT, artist_name VARCHAR(200))")
    spark.createDataFrame([(1, "Ann"), (2, "Café")], "artist_id BIGINT, artist_name STRING").writeTo(target).append()
    assert _merge_twice(spark, target, f"{catalog}.APP.artists_staging") == WANT_MERGED
    names = [r[1] for r in spark.sql(f"SHOW TABLES IN {catalog}.APP").collect()]
    assert names == ["artists"]


@pytest.mark.parametrize("module, load", [(ods, ods.load_documents)])
def test_parsed_documents_are_kept_on_disk_only(spark, monkeypatch, module, load):
    """Those of a whole store would fill the memory that tasks need to parse the rest."""
    levels, flatten_loadable = [], module.flatten_loadable

    def noted(parsed, **options):
        levels.append(parsed.storageLevel)
        return flatten_loadable(parsed, **options)

    monkeypatch.setattr(module, "flatten_loadable", noted)
    key = "top_100/raw/2025-01-01/A_2025-01-01.json"
    documents = spark.createDataFrame([(key, '{"tracks": {"track": []}}')], "object_key STRING, body STRING")
    load(Warehouse(spark, new_run_dir(spark, "warehouse")), documents)
    assert [(level.useDisk, level.useMemory) for level in levels] == [(True, False)]
