"""Schemas, keys and partitioning of every warehouse table.

The operational layer (``ods``) holds flat chart rows, the ``dds`` layer the
star schema and ``dm`` the marts. Parquet has no constraints, so each table's
unique key is recorded here and enforced by the loads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "DATE": T.DateType(),
    "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
    "BINARY": T.BinaryType(),
}


def _schema(ddl: str) -> T.StructType:
    """Build a flat schema from ``"name TYPE, name TYPE"`` text."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


ODS_DAILY_DATA = TableSpec(
    "ods.daily_data",
    _schema(
        "song_name STRING, artist_name STRING, duration_sec INT, listeners_count BIGINT, "
        "song_rank INT, source_date DATE, country STRING"
    ),
    key=("song_rank", "source_date", "country"),
    partition_by=("source_date",),
)

# Flat rows staged for the operational load: the seven operational columns
# plus where each row came from and when it was staged.
STAGED_ROWS_SCHEMA = _schema(
    "song_name STRING, artist_name STRING, duration_sec INT, listeners_count BIGINT, "
    "song_rank INT, source_date DATE, country STRING, src_key STRING, src_pos INT, "
    "staged_at TIMESTAMP"
)

# Order in which staged rows are loaded; the first row per operational key wins.
STAGED_ORDER = ("staged_at", "src_key", "src_pos")

DIM_COUNTRY = TableSpec(
    "dds.dim_country",
    _schema("country_id BIGINT, country_name STRING"),
    key=("country_name",),
)

DIM_ARTIST = TableSpec(
    "dds.dim_artist",
    _schema("artist_id BIGINT, artist_name STRING"),
    key=("artist_name",),
)

DIM_SONG = TableSpec(
    "dds.dim_song",
    _schema("song_id BIGINT, song_name STRING, duration_sec INT"),
    key=("song_name", "duration_sec"),
)

FACT_DAILY_TOP = TableSpec(
    "dds.fact_daily_top_100",
    _schema(
        "date DATE, country_id BIGINT, song_id BIGINT, artist_id BIGINT, "
        "song_rank INT, listeners_count BIGINT"
    ),
    key=("date", "country_id", "song_rank"),
    partition_by=("date",),
)

MART_AVG_DURATION = TableSpec(
    "dm.avg_song_duration_by_country",
    _schema("date DATE, country_name STRING, avg_duration_sec DOUBLE"),
    key=("date", "country_name"),
    partition_by=("date",),
)

MART_ARTIST_APPEARANCES = TableSpec(
    "dm.artist_appearances_by_date",
    _schema("date DATE, country_name STRING, artist_name STRING, appearances BIGINT"),
    key=("date", "country_name", "artist_name"),
    partition_by=("date",),
)

QUARANTINE_DOCUMENTS = TableSpec(
    "quarantine.raw_documents",
    _schema("object_key STRING, landed_at TIMESTAMP, reason STRING, n_tracks INT, quarantined_at TIMESTAMP"),
    key=("object_key", "landed_at"),
)

QUARANTINE_REQUESTS = TableSpec(
    "quarantine.chart_requests",
    _schema("request_id BIGINT, market STRING, run_date DATE, reason STRING"),
    key=("request_id",),
)

# Progress of the incremental raw load: the objects each run found, and the runs that loaded theirs.
FOUND_OBJECTS = TableSpec(
    "progress.found_objects",
    _schema("object_key STRING, size BIGINT, modified_at TIMESTAMP, run STRING"),
    key=("run", "object_key"),
    partition_by=("run",),
)

FINISHED_RUNS = TableSpec("progress.finished_runs", _schema("run STRING"), key=("run",))

# Corrections of replaced charts: what each run changes, the rows its dates will have, and how far it got.
CORRECTED_CHARTS = TableSpec(
    "corrections.charts",
    _schema("source_date DATE, country STRING, rows_changed BIGINT, rows_added BIGINT, rows_removed BIGINT, run STRING"),
    key=("run", "source_date", "country"),
    partition_by=("run",),
)

CORRECTED_ROWS = TableSpec(
    "corrections.operational_rows",
    T.StructType([*ODS_DAILY_DATA.schema.fields, T.StructField("run", T.StringType())]),
    key=("run", *ODS_DAILY_DATA.key),
    partition_by=("run", "source_date"),
)

CORRECTED_FACTS = TableSpec(
    "corrections.fact_rows",
    T.StructType([*FACT_DAILY_TOP.schema.fields, T.StructField("run", T.StringType())]),
    key=("run", *FACT_DAILY_TOP.key),
    partition_by=("run", "date"),
)

CORRECTION_STEPS = TableSpec("corrections.steps", _schema("run STRING, step STRING"), key=("run", "step"))

# When each chart request was answered, or that its wait ran out.
ARRIVALS = TableSpec(
    "arrivals.requests", _schema("request_id BIGINT, arrived BOOLEAN, decided_at TIMESTAMP"), key=("request_id",)
)

# One sketch of bounded size for each date, which tells how many artists charted.
REACH_BY_DATE = TableSpec(
    "dm.artist_reach_sketches", _schema("date DATE, artists BINARY"), key=("date",), partition_by=("date",)
)

# Every staged row of the chart entries, and the versions of the entries that follow from them.
STAGED_ENTRIES = TableSpec(
    "history.staged_entries",
    STAGED_ROWS_SCHEMA,
    key=(*ODS_DAILY_DATA.key, *STAGED_ORDER),
    partition_by=("source_date",),
)

ENTRY_HISTORY = TableSpec(
    "history.chart_entries",
    _schema(
        "song_rank INT, source_date DATE, country STRING, valid_from TIMESTAMP, valid_to TIMESTAMP, "
        "song_name STRING, artist_name STRING, duration_sec INT, listeners_count BIGINT"
    ),
    key=(*ODS_DAILY_DATA.key, "valid_from"),
    partition_by=("source_date",),
)

WEEKLY_CHARTS = TableSpec(
    "dm.weekly_charts",
    _schema(
        "week_start DATE, country_name STRING, week_rank INT, song_name STRING, duration_sec INT, "
        "listeners BIGINT, chart_days BIGINT, peak_rank INT"
    ),
    key=("week_start", "country_name", "week_rank"),
    partition_by=("week_start",),
)

# Merges of artist spellings: the members that were replaced, and those left after the last merge.
REPLACED_ARTISTS = TableSpec(
    "merges.replaced_artists",
    _schema("artist_id BIGINT, artist_name STRING, kept_id BIGINT"),
    key=("artist_id", "artist_name", "kept_id"),
)

MERGED_ARTISTS = TableSpec("merges.artists", DIM_ARTIST.schema, key=DIM_ARTIST.key)

TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        ODS_DAILY_DATA,
        DIM_COUNTRY,
        DIM_ARTIST,
        DIM_SONG,
        FACT_DAILY_TOP,
        MART_AVG_DURATION,
        MART_ARTIST_APPEARANCES,
        QUARANTINE_DOCUMENTS,
        QUARANTINE_REQUESTS,
        FOUND_OBJECTS,
        FINISHED_RUNS,
        CORRECTED_CHARTS,
        CORRECTED_ROWS,
        CORRECTED_FACTS,
        CORRECTION_STEPS,
        ARRIVALS,
        REACH_BY_DATE,
        STAGED_ENTRIES,
        ENTRY_HISTORY,
        WEEKLY_CHARTS,
        REPLACED_ARTISTS,
        MERGED_ARTISTS,
    )
}

# Requests and landed documents, as read by the stream that follows arrivals.
REQUESTS_SCHEMA = _schema("request_id BIGINT, market STRING, run_date DATE, requested_at TIMESTAMP")
LANDED_DOCUMENTS_SCHEMA = _schema("object_key STRING, landed_at TIMESTAMP, body STRING")

RAW_OBJECT_SCHEMA = _schema("object_key STRING, body STRING")
