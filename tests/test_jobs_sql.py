"""Every ready-to-run job against its DuckDB statement, on the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys. Rows are compared
as multisets, so order does not matter but every repeat does.
"""

from __future__ import annotations

import os

import pytest

from chartwarehouse import jobs, jobs_sql
from chartwarehouse.operators import reports

from comparing import as_multiset

CASES = {
    "run_date": (jobs.run_date_job, jobs_sql.RUN_DATE_SQL),
    "raw_object_key": (jobs.raw_object_key_job, jobs_sql.RAW_OBJECT_KEY_SQL),
    "country_from_key": (jobs.country_from_key_job, jobs_sql.COUNTRY_FROM_KEY_SQL),
    "stamp_partition_columns": (jobs.stamp_partition_columns_job, jobs_sql.STAMP_PARTITION_COLUMNS_SQL),
    "filter_by_date": (jobs.filter_by_date_job, jobs_sql.FILTER_BY_DATE_SQL),
    "latest_document_versions": (jobs.latest_document_versions_job, jobs_sql.LATEST_DOCUMENT_VERSIONS_SQL),
    "validate_raw_documents": (jobs.validate_raw_documents_job, jobs_sql.VALIDATE_RAW_DOCUMENTS_SQL),
    "explode_tracks": (jobs.explode_tracks_job, jobs_sql.EXPLODE_TRACKS_SQL),
    "strict_int_cast": (jobs.strict_int_cast_job, jobs_sql.STRICT_INT_CAST_SQL),
    "project_track_fields": (jobs.project_track_fields_job, jobs_sql.PROJECT_TRACK_FIELDS_SQL),
    "raw_json_sink": (jobs.raw_json_sink_job, jobs_sql.RAW_JSON_SINK_SQL),
    "load_ods": (jobs.load_ods_job, jobs_sql.LOAD_ODS_SQL),
    "reload_replaced_documents": (jobs.reload_replaced_documents_job, jobs_sql.RELOAD_REPLACED_DOCUMENTS_SQL),
    "surrogate_keys": (jobs.surrogate_keys_job, jobs_sql.SURROGATE_KEYS_SQL),
    "load_marts": (jobs.load_marts_job, jobs_sql.LOAD_MARTS_SQL),
    "refresh_marts": (jobs.refresh_marts_job, jobs_sql.REFRESH_MARTS_SQL),
    "warehouse_table_io": (jobs.warehouse_table_io_job, jobs_sql.WAREHOUSE_TABLE_IO_SQL),
    "natural_key_lookup": (jobs.natural_key_lookup_job, jobs_sql.NATURAL_KEY_LOOKUP_SQL),
    "composite_key_lookup": (jobs.composite_key_lookup_job, jobs_sql.COMPOSITE_KEY_LOOKUP_SQL),
    "star_join": (jobs.star_join_job, jobs_sql.STAR_JOIN_SQL),
    "distinct_members": (jobs.distinct_members_job, jobs_sql.DISTINCT_MEMBERS_SQL),
    "avg_song_duration_by_country": (jobs.avg_song_duration_by_country_job, jobs_sql.AVG_SONG_DURATION_BY_COUNTRY_SQL),
    "artist_appearances_by_date": (jobs.artist_appearances_by_date_job, jobs_sql.ARTIST_APPEARANCES_BY_DATE_SQL),
    "duplicate_rank_report": (jobs.duplicate_rank_report_job, jobs_sql.DUPLICATE_RANK_REPORT_SQL),
    "orphan_fact_rows": (jobs.orphan_fact_rows_job, jobs_sql.ORPHAN_FACT_ROWS_SQL),
    "new_members_by_day": (jobs.new_members_by_day_job, jobs_sql.NEW_MEMBERS_BY_DAY_SQL),
    "missing_charts": (jobs.missing_charts_job, jobs_sql.MISSING_CHARTS_SQL),
    "shared_song_members": (jobs.shared_song_members_job, jobs_sql.SHARED_SONG_MEMBERS_SQL),
    "chart_churn": (jobs.chart_churn_job, jobs_sql.CHART_CHURN_SQL),
    "artist_name_variants": (jobs.artist_name_variants_job, jobs_sql.ARTIST_NAME_VARIANTS_SQL),
    "rank_movement": (jobs.rank_movement_job, jobs_sql.RANK_MOVEMENT_SQL),
    "late_documents": (jobs.late_documents_job, jobs_sql.LATE_DOCUMENTS_SQL),
    "artist_reach": (jobs.artist_reach_job, jobs_sql.ARTIST_REACH_SQL),
    "chart_runs": (jobs.chart_runs_job, jobs_sql.CHART_RUNS_SQL),
    "market_overlap": (jobs.market_overlap_job, jobs_sql.MARKET_OVERLAP_SQL),
    "songs_at_once": (jobs.songs_at_once_job, jobs_sql.SONGS_AT_ONCE_SQL),
    "chart_totals": (jobs.chart_totals_job, jobs_sql.CHART_TOTALS_SQL),
    "listener_quantiles": (jobs.listener_quantiles_job, jobs_sql.LISTENER_QUANTILES_SQL),
    "document_at_request": (jobs.document_at_request_job, jobs_sql.DOCUMENT_AT_REQUEST_SQL),
    "chart_entry_history": (jobs.chart_entry_history_job, jobs_sql.CHART_ENTRY_HISTORY_SQL),
    "landing_sessions": (jobs.landing_sessions_job, jobs_sql.LANDING_SESSIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_its_statement(spark, duck, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    job, sql = CASES[name]
    got = job(spark, tables).collect()
    want = duck(tables).execute(sql).fetchall()
    assert as_multiset(got) == as_multiset(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reach_is_close_to_the_exact_number(spark, duck, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    got = {tuple(row[:2]): row[2] for row in jobs.reach_sketches_job(spark, tables).collect()}
    want = {tuple(row[:2]): row[2] for row in duck(tables).execute(jobs_sql.EXACT_REACH_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[dates] - artists) <= 0.03 * artists for dates, artists in want.items())


def test_bodies_are_parsed_before_any_shuffle(spark, data_dir, capsys):
    payloads = jobs.table(spark, f"{data_dir}/sf0.001", "chart_payloads")
    requests = jobs.table(spark, f"{data_dir}/sf0.001", "chart_requests")
    for report in (reports.validate_documents(payloads), reports.missing_charts(requests, payloads)):
        report.explain("formatted")
        parts = capsys.readouterr().out.split("\n\n")
        exchanges = [part for part in parts if ") Exchange" in part.split("\n")[0]]
        assert exchanges and not any("body" in part for part in exchanges)
