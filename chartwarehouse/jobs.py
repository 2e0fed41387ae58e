"""Ready-to-run jobs over a folder of chart tables.

Each job takes a Spark session and the folder holding the chart tables as
Parquet (``chart_requests``, ``chart_payloads``, ``chart_rows``,
``artist_dim``, ``song_dim``, ``market_dim``, ``chart_facts``) and returns a
DataFrame. Jobs that write (loads, sinks, quarantines) write into a new run
folder under ``spark.checkpoint.dir`` and return what they stored, read back.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwarehouse.functions import (
    country_from_key,
    date_from_key,
    day_text,
    raw_object_key,
    run_date,
)
from chartwarehouse.operators import audience, dims, flatten, lookups, marts, reports, timelines
from chartwarehouse.operators.inserts import first_per_key
from chartwarehouse.plans.marts import write_mart
from chartwarehouse.plans import entry_history, reach
from chartwarehouse.plans.ods import load_ods, quarantine_documents, reload_document_versions
from chartwarehouse.schemas import (
    DIM_ARTIST,
    ENTRY_HISTORY,
    FACT_DAILY_TOP,
    MART_ARTIST_APPEARANCES,
    MART_AVG_DURATION,
    ODS_DAILY_DATA,
    STAGED_ORDER,
)
from chartwarehouse.session import expect_documents, materialized, new_run_dir
from chartwarehouse.sources.raw_store import read_raw, write_raw
from chartwarehouse.sources.tables import Warehouse, read_table, save_table

# The chart span the tables cover.
SPAN_START = date(2025, 1, 1)
SPAN_END = date(2025, 12, 31)


def span_dates(start: date = SPAN_START, end: date = SPAN_END) -> list[date]:
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    if name == "chart_payloads":
        expect_documents(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def operational_rows(chart_rows: DataFrame) -> DataFrame:
    """Staged rows reduced to the operational table: first row per key in staging order, each date's rows together."""
    first = first_per_key(chart_rows, ODS_DAILY_DATA.key, STAGED_ORDER, near="source_date")
    return first.select(*ODS_DAILY_DATA.columns)


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_run_dir(spark, purpose))


# Scalar functions ------------------------------------------------------------


def run_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC calendar day of each request's schedule time, as a date and as key text."""
    req = table(spark, tables_dir, "chart_requests")
    day = run_date("requested_at")
    return req.select("request_id", day.alias("day"), day_text(day).alias("day_text"))


def raw_object_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw object key of each request with a market."""
    req = table(spark, tables_dir, "chart_requests").where(F.col("market").isNotNull())
    return req.select("request_id", raw_object_key("run_date", "market").alias("object_key"))


def country_from_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market named by each distinct object key of the payloads and the staged rows."""
    keys = (
        table(spark, tables_dir, "chart_payloads").select("object_key")
        .unionByName(table(spark, tables_dir, "chart_rows").select(F.col("src_key").alias("object_key")))
        .distinct()
    )
    return keys.select("object_key", country_from_key("object_key").alias("country"))


def stamp_partition_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart date and market carried by each distinct object key."""
    keys = table(spark, tables_dir, "chart_payloads").select("object_key").distinct()
    return flatten.stamp_partition_columns(keys).select("object_key", "source_date", "country")


def filter_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows of 2025-01-01 and 2025-01-03; the date filter reaches the Parquet scan."""
    rows = table(spark, tables_dir, "chart_rows")
    return rows.where(F.col("source_date").isin([date(2025, 1, 1), date(2025, 1, 3)]))


# Documents -------------------------------------------------------------------


def latest_document_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The version of each raw object that the store holds now."""
    return reports.latest_document_versions(table(spark, tables_dir, "chart_payloads"))


def validate_raw_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadability and track count of every landed version; unloadable ones are quarantined."""
    checked = materialized(reports.validate_documents(table(spark, tables_dir, "chart_payloads")), "checked")
    quarantine_documents(new_warehouse(spark, "validate"), checked)
    return checked.select("object_key", "landed_at", "loadable", "n_tracks")


def _current_documents(spark: SparkSession, tables_dir: str, **parsing) -> DataFrame:
    """What the raw store holds now, parsed; bodies are parsed where they are read and never shuffled."""
    return reports.latest_document_versions(flatten.parse_documents(table(spark, tables_dir, "chart_payloads"), **parsing))


def explode_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per track element of the stored documents, with position and name text.

    Documents without a track array are quarantined as not chart documents.
    """
    docs = materialized(_current_documents(spark, tables_dir, track=flatten.named_track, required=()), "tracks")
    quarantine_documents(new_warehouse(spark, "explode"), docs.where("n_tracks is null"))
    return flatten.explode_tracks(docs).select("object_key", "pos", "track.name")


def strict_int_cast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict integer duration, listeners and rank of every track element, with an ok flag."""
    tracks = flatten.project_track_fields(flatten.explode_tracks(_current_documents(spark, tables_dir)))
    numbers = ["duration_sec", "listeners_count", "song_rank"]
    ok = F.col(numbers[0]).isNotNull() & F.col(numbers[1]).isNotNull() & F.col(numbers[2]).isNotNull()
    return tracks.select("object_key", "pos", *numbers, ok.alias("ok"))


def project_track_fields_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed track fields of every element of the loadable stored documents."""
    tracks = flatten.explode_tracks(_current_documents(spark, tables_dir).where("loadable"))
    return flatten.project_track_fields(tracks).select("object_key", "pos", *flatten.TRACK_FIELDS)


def raw_json_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every landed version as a raw object in landing order, then read the store back.

    A later version of a name replaces the earlier; markets with ``_`` or
    ``/`` are refused.
    """
    payloads = table(spark, tables_dir, "chart_payloads")
    documents = payloads.select(
        date_from_key("object_key").alias("source_date"),
        country_from_key("object_key").alias("country"),
        F.col("body").alias("payload"),
        "landed_at",
    )
    root = new_run_dir(spark, "raw")
    write_raw(documents, root, order_by="landed_at")
    return read_raw(spark, root)


# Loads -----------------------------------------------------------------------


def load_ods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the staged rows as one batch into an empty operational table, then read it."""
    wh = new_warehouse(spark, "ods")
    load_ods(wh, table(spark, tables_dir, "chart_rows"), STAGED_ORDER)
    return wh.read(ODS_DAILY_DATA.name)


def reload_replaced_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every landed version in landing order into an empty operational table."""
    wh = new_warehouse(spark, "reload")
    reload_document_versions(wh, table(spark, tables_dir, "chart_payloads"))
    return wh.read(ODS_DAILY_DATA.name)


def surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every artist name of the staged rows or the dimension, with its id; stored ids kept."""
    stored = table(spark, tables_dir, "artist_dim")
    candidates = dims.artist_members(table(spark, tables_dir, "chart_rows"))
    new = dims.new_members(candidates, stored, DIM_ARTIST)
    dims.check_unique_ids(new, stored, DIM_ARTIST)
    return stored.unionByName(new).select("artist_name", "artist_id")


def load_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the duration mart once in the default mode and once appending; read it back."""
    durations = marts.avg_song_duration_by_country(
        table(spark, tables_dir, "chart_facts"),
        table(spark, tables_dir, "song_dim"),
        table(spark, tables_dir, "market_dim"),
    )
    wh = new_warehouse(spark, "marts")
    write_mart(wh, durations, MART_AVG_DURATION.name, "replace")
    write_mart(wh, durations, MART_AVG_DURATION.name, "append")
    return wh.read(MART_AVG_DURATION.name)


def refresh_marts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute and store both marts from the star tables; return artist rows with durations."""
    fact = table(spark, tables_dir, "chart_facts")
    country = table(spark, tables_dir, "market_dim")
    durations = marts.avg_song_duration_by_country(fact, table(spark, tables_dir, "song_dim"), country)
    appearances = marts.artist_appearances_by_date(fact, table(spark, tables_dir, "artist_dim"), country)
    wh = new_warehouse(spark, "marts")
    write_mart(wh, durations, MART_AVG_DURATION.name)
    write_mart(wh, appearances, MART_ARTIST_APPEARANCES.name)
    return marts.combined_marts(wh.read(MART_ARTIST_APPEARANCES.name), wh.read(MART_AVG_DURATION.name))


def warehouse_table_io_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the stored facts to a new named table, partitioned by date, and scan it by name."""
    root = new_run_dir(spark, "tables")
    name = "chart_fact_" + root.rsplit("-", 1)[-1]
    save_table(table(spark, tables_dir, "chart_facts").select(*FACT_DAILY_TOP.columns), name, root, ["date"])
    return read_table(spark, name).select(*FACT_DAILY_TOP.columns)


# Lookups, joins and aggregates -----------------------------------------------


def natural_key_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist id of each staged row by exact artist name."""
    rows = table(spark, tables_dir, "chart_rows").select("src_key", "src_pos", "staged_at", "artist_name")
    out = lookups.lookup_id(rows, table(spark, tables_dir, "artist_dim"), "artist_name")
    return out.select("src_key", "src_pos", "staged_at", "artist_name", "artist_id")


def composite_key_lookup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song id of each staged row by exact title and duration together."""
    rows = table(spark, tables_dir, "chart_rows").select("src_key", "src_pos", "staged_at", "song_name", "duration_sec")
    out = lookups.lookup_id(rows, table(spark, tables_dir, "song_dim"), ["song_name", "duration_sec"])
    return out.select("src_key", "src_pos", "staged_at", "song_name", "duration_sec", "song_id")


def star_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts joined to all three members; rows with an unmatched id drop out."""
    out = lookups.star_join(
        table(spark, tables_dir, "chart_facts"),
        table(spark, tables_dir, "song_dim"),
        table(spark, tables_dir, "artist_dim"),
        table(spark, tables_dir, "market_dim"),
    )
    return out.select(
        "date", "country_name", "song_rank", "song_name", "duration_sec", "artist_name", "listeners_count"
    )


def distinct_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct countries, artists and songs of each chart date of the staged rows."""
    return reports.distinct_members(table(spark, tables_dir, "chart_rows"))


def avg_song_duration_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean song duration per date and market over the stored facts."""
    return marts.avg_song_duration_by_country(
        table(spark, tables_dir, "chart_facts"),
        table(spark, tables_dir, "song_dim"),
        table(spark, tables_dir, "market_dim"),
    )


def artist_appearances_by_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart entries per date, market and artist over the stored facts."""
    return marts.artist_appearances_by_date(
        table(spark, tables_dir, "chart_facts"),
        table(spark, tables_dir, "artist_dim"),
        table(spark, tables_dir, "market_dim"),
    )


# Reports ---------------------------------------------------------------------


def duplicate_rank_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operational keys staged more than once, and whether their copies disagree."""
    return reports.duplicate_rank_report(table(spark, tables_dir, "chart_rows"))


def orphan_fact_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with an id that resolves to no member."""
    return reports.orphan_fact_rows(
        table(spark, tables_dir, "chart_facts"),
        table(spark, tables_dir, "song_dim"),
        table(spark, tables_dir, "artist_dim"),
        table(spark, tables_dir, "market_dim"),
    )


def new_members_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members each chart date adds to the dimensions for the first time."""
    return reports.new_members_by_day(
        operational_rows(table(spark, tables_dir, "chart_rows")),
        table(spark, tables_dir, "artist_dim"),
        table(spark, tables_dir, "song_dim"),
        table(spark, tables_dir, "market_dim"),
    )


def missing_charts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested charts whose stored object is absent or cannot be loaded."""
    return reports.missing_charts(table(spark, tables_dir, "chart_requests"), table(spark, tables_dir, "chart_payloads"))


def shared_song_members_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles shared by several artists in one member, or carrying several durations."""
    return reports.shared_song_members(table(spark, tables_dir, "chart_rows"))


def chart_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and market of the stored facts, charted songs and those new since the day before."""
    return reports.chart_churn(table(spark, tables_dir, "chart_facts"), table(spark, tables_dir, "market_dim"))


def rank_movement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date, market and song of the stored facts, the best rank and its change since the day before."""
    return reports.rank_movement(
        table(spark, tables_dir, "chart_facts"),
        table(spark, tables_dir, "song_dim"),
        table(spark, tables_dir, "market_dim"),
    )


def late_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw objects with a version that landed later than the day after their chart date."""
    return reports.late_documents(table(spark, tables_dir, "chart_payloads"))


def artist_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and artist of the stored facts, markets charted, entries, best rank and listeners."""
    return reports.artist_reach(table(spark, tables_dir, "chart_facts"), table(spark, tables_dir, "artist_dim"))


def chart_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of each song on each market's chart, from the staged rows."""
    return reports.chart_runs(operational_rows(table(spark, tables_dir, "chart_rows")))


def artist_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist members, stored and new from the staged rows, that are spelling variants of each other."""
    rows = table(spark, tables_dir, "chart_rows")
    members = dims.assign_ids(dims.artist_members(rows), table(spark, tables_dir, "artist_dim"), DIM_ARTIST)
    return reports.artist_name_variants(members, rows)


def _charts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return operational_rows(table(spark, tables_dir, "chart_rows"))


def market_overlap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many charted songs every two markets share."""
    return audience.market_overlap(_charts(spark, tables_dir))


def songs_at_once_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per market and artist, the most songs on the chart of one date."""
    return audience.songs_at_once(_charts(spark, tables_dir))


def chart_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and listeners by date, market and artist, with all subtotals."""
    return audience.chart_totals(_charts(spark, tables_dir))


def listener_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact quartiles of listeners per chart entry of each market."""
    return audience.exact_quantiles(_charts(spark, tables_dir), ["country"], "listeners_count", audience.QUARTILES)


def reach_sketches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many artists charted in every range of dates, from one stored summary for each date."""
    wh = new_warehouse(spark, "reach")
    reach.store_reach(wh, _charts(spark, tables_dir))
    return reach.stored_reach(wh)


def document_at_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest chart that the raw store held of a market at each request for it."""
    return timelines.document_at_request(table(spark, tables_dir, "chart_requests"), table(spark, tables_dir, "chart_payloads"))


def landing_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches in which each market's documents kept landing."""
    return timelines.landing_sessions(table(spark, tables_dir, "chart_payloads"))


def chart_entry_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each chart entry of the staged rows, with the time it was valid."""
    wh = new_warehouse(spark, "history")
    entry_history.add_to_history(wh, table(spark, tables_dir, "chart_rows"))
    return wh.read(ENTRY_HISTORY.name)
