"""DuckDB statements of what the jobs return, over the tables registered as views under their names.

Ids of new members use the same MD5 rule as the loads.
"""

OPERATIONAL_ROWS_SQL = """
SELECT song_name, artist_name, duration_sec, listeners_count, song_rank, source_date, country
FROM (SELECT *, row_number() OVER (PARTITION BY song_rank, source_date, country
                                   ORDER BY staged_at, src_key, src_pos) AS rn
      FROM chart_rows) WHERE rn = 1
"""

RUN_DATE_SQL = """
SELECT request_id, CAST(timezone('UTC', requested_at) AS DATE) AS day,
       strftime(CAST(timezone('UTC', requested_at) AS DATE), '%Y-%m-%d') AS day_text
FROM chart_requests
"""

RAW_OBJECT_KEY_SQL = """
SELECT request_id,
       'top_100/raw/' || strftime(run_date, '%Y-%m-%d') || '/' || market || '_'
       || strftime(run_date, '%Y-%m-%d') || '.json' AS object_key
FROM chart_requests WHERE market IS NOT NULL
"""

COUNTRY_FROM_KEY_SQL = """
SELECT object_key, split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) AS country
FROM (SELECT object_key FROM chart_payloads UNION SELECT src_key FROM chart_rows)
"""

STAMP_PARTITION_COLUMNS_SQL = """
SELECT object_key,
       CAST(try_strptime(string_split(object_key, '/')[-2], '%Y-%m-%d') AS DATE) AS source_date,
       split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) AS country
FROM (SELECT DISTINCT object_key FROM chart_payloads)
"""

FILTER_BY_DATE_SQL = """
SELECT * FROM chart_rows WHERE source_date IN (DATE '2025-01-01', DATE '2025-01-03')
"""

LATEST_DOCUMENT_VERSIONS_SQL = """
SELECT object_key, landed_at, body
FROM (SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY landed_at DESC) AS rn
      FROM chart_payloads) WHERE rn = 1
"""

LOAD_ODS_SQL = OPERATIONAL_ROWS_SQL

SURROGATE_KEYS_SQL = """
SELECT artist_name, artist_id FROM artist_dim
UNION ALL
SELECT artist_name, CAST('0x' || substr(md5(artist_name), 1, 15) AS BIGINT)
FROM (SELECT DISTINCT artist_name FROM chart_rows WHERE artist_name IS NOT NULL)
WHERE artist_name NOT IN (SELECT artist_name FROM artist_dim)
"""

LOAD_MARTS_SQL = """
WITH m AS (
  SELECT f.date, c.country_name, avg(s.duration_sec) AS avg_duration_sec
  FROM chart_facts f JOIN song_dim s USING (song_id) JOIN market_dim c USING (country_id)
  GROUP BY f.date, c.country_name)
SELECT * FROM m UNION ALL SELECT * FROM m
"""

REFRESH_MARTS_SQL = """
WITH d AS (
  SELECT f.date, c.country_name, avg(s.duration_sec) AS avg_duration_sec
  FROM chart_facts f JOIN song_dim s USING (song_id) JOIN market_dim c USING (country_id)
  GROUP BY f.date, c.country_name),
a AS (
  SELECT f.date, c.country_name, ar.artist_name, count(*) AS appearances
  FROM chart_facts f JOIN artist_dim ar USING (artist_id) JOIN market_dim c USING (country_id)
  GROUP BY f.date, c.country_name, ar.artist_name)
SELECT a.date, a.country_name, a.artist_name, a.appearances, d.avg_duration_sec
FROM a LEFT JOIN d USING (date, country_name)
"""

WAREHOUSE_TABLE_IO_SQL = """
SELECT date, country_id, song_id, artist_id, song_rank, listeners_count FROM chart_facts
"""

NATURAL_KEY_LOOKUP_SQL = """
SELECT r.src_key, r.src_pos, r.staged_at, r.artist_name, a.artist_id
FROM chart_rows r JOIN artist_dim a ON r.artist_name = a.artist_name
"""

COMPOSITE_KEY_LOOKUP_SQL = """
SELECT r.src_key, r.src_pos, r.staged_at, r.song_name, r.duration_sec, s.song_id
FROM chart_rows r JOIN song_dim s ON r.song_name = s.song_name AND r.duration_sec = s.duration_sec
"""

STAR_JOIN_SQL = """
SELECT f.date, c.country_name, f.song_rank, s.song_name, s.duration_sec, a.artist_name, f.listeners_count
FROM chart_facts f JOIN song_dim s USING (song_id) JOIN artist_dim a USING (artist_id)
JOIN market_dim c USING (country_id)
"""

DISTINCT_MEMBERS_SQL = """
SELECT DISTINCT source_date, 'country' AS kind, country AS name, CAST(NULL AS INT) AS duration_sec
FROM chart_rows WHERE country IS NOT NULL
UNION
SELECT DISTINCT source_date, 'artist', artist_name, CAST(NULL AS INT) FROM chart_rows WHERE artist_name IS NOT NULL
UNION
SELECT DISTINCT source_date, 'song', song_name, duration_sec FROM chart_rows WHERE song_name IS NOT NULL
"""

AVG_SONG_DURATION_BY_COUNTRY_SQL = """
SELECT f.date, c.country_name, avg(s.duration_sec) AS avg_duration_sec
FROM chart_facts f JOIN song_dim s USING (song_id) JOIN market_dim c USING (country_id)
GROUP BY f.date, c.country_name
"""

ARTIST_APPEARANCES_BY_DATE_SQL = """
SELECT f.date, c.country_name, a.artist_name, count(*) AS appearances
FROM chart_facts f JOIN artist_dim a USING (artist_id) JOIN market_dim c USING (country_id)
GROUP BY f.date, c.country_name, a.artist_name
"""

DUPLICATE_RANK_REPORT_SQL = """
SELECT song_rank, source_date, country, count(*) AS n_rows,
       count(DISTINCT (song_name, artist_name, duration_sec, listeners_count)) AS n_versions,
       first(src_pos ORDER BY staged_at, src_key, src_pos) AS winner_pos
FROM chart_rows GROUP BY song_rank, source_date, country HAVING count(*) > 1
"""

ORPHAN_FACT_ROWS_SQL = """
SELECT f.date, f.country_id, f.song_rank,
       f.song_id NOT IN (SELECT song_id FROM song_dim) AS missing_song,
       f.artist_id NOT IN (SELECT artist_id FROM artist_dim) AS missing_artist,
       f.country_id NOT IN (SELECT country_id FROM market_dim) AS missing_country
FROM chart_facts f
WHERE f.song_id NOT IN (SELECT song_id FROM song_dim)
   OR f.artist_id NOT IN (SELECT artist_id FROM artist_dim)
   OR f.country_id NOT IN (SELECT country_id FROM market_dim)
"""

NEW_MEMBERS_BY_DAY_SQL = """
WITH ods AS (""" + OPERATIONAL_ROWS_SQL + """),
a AS (SELECT min(source_date) AS d FROM ods WHERE artist_name IS NOT NULL
      AND artist_name NOT IN (SELECT artist_name FROM artist_dim) GROUP BY artist_name),
s AS (SELECT min(source_date) AS d FROM ods o WHERE song_name IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM song_dim x WHERE x.song_name = o.song_name AND x.duration_sec = o.duration_sec)
      GROUP BY song_name, duration_sec),
m AS (SELECT min(source_date) AS d FROM ods WHERE country NOT IN (SELECT country_name FROM market_dim)
      GROUP BY country)
SELECT days.source_date,
       (SELECT count(*) FROM a WHERE a.d = days.source_date) AS new_artists,
       (SELECT count(*) FROM s WHERE s.d = days.source_date) AS new_songs,
       (SELECT count(*) FROM m WHERE m.d = days.source_date) AS new_markets
FROM (SELECT DISTINCT source_date FROM ods) days
"""

SHARED_SONG_MEMBERS_SQL = """
WITH p AS (SELECT song_name, duration_sec, count(DISTINCT artist_name) AS n_artists
           FROM chart_rows WHERE song_name IS NOT NULL AND artist_name IS NOT NULL
           GROUP BY song_name, duration_sec)
SELECT song_name, count(*) AS n_durations, max(n_artists) AS max_artists
FROM p GROUP BY song_name HAVING count(*) > 1 OR max(n_artists) > 1
"""


# DuckDB statements over the raw documents. A JSON integer (DuckDB types
# non-negative ones UBIGINT) or clean integer text converts; anything else is
# null. Bodies that are not valid JSON are guarded before any path is read.


def _duckdb_int(element: str, path: str, sql_type: str) -> str:
    value = f"json_extract({element}, '{path}')"
    text = f"json_extract_string({element}, '{path}')"
    return (
        f"(CASE json_type({value}) WHEN 'BIGINT' THEN TRY_CAST({value} AS {sql_type}) "
        f"WHEN 'UBIGINT' THEN TRY_CAST({value} AS {sql_type}) "
        f"WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN TRY_CAST(trim({text}, ' ') AS {sql_type}) END END)"
    )


def _duckdb_with_track_type(docs: str) -> str:
    """``docs`` plus ``track_type``, the JSON type of ``tracks.track`` (null if not JSON)."""
    return f"SELECT *, CASE WHEN json_valid(body) THEN json_type(body, '$.tracks.track') END AS track_type FROM ({docs})"


def _duckdb_track_elements(docs: str) -> str:
    """One row per track element of ``docs(object_key, body, ...)``, with typed fields and ``ok``."""
    return f"""
SELECT * EXCLUDE (e), e,
       song_name IS NOT NULL AND artist_name IS NOT NULL AND duration_sec IS NOT NULL
       AND listeners_count IS NOT NULL AND song_rank IS NOT NULL AS ok
FROM (
  SELECT * EXCLUDE (e, pos, track_type), CAST(pos AS INTEGER) AS pos, e,
         json_extract_string(e, '$.name') AS name,
         CASE WHEN json_type(json_extract(e, '$.name')) = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS song_name,
         CASE WHEN json_type(json_extract(e, '$.artist.name')) = 'VARCHAR'
              THEN json_extract_string(e, '$.artist.name') END AS artist_name,
         {_duckdb_int('e', '$.duration', 'INTEGER')} AS duration_sec,
         {_duckdb_int('e', '$.listeners', 'BIGINT')} AS listeners_count,
         {_duckdb_int('e', '$."@attr".rank', 'INTEGER')} AS song_rank
  FROM (SELECT * EXCLUDE (arr), unnest(arr) AS e, generate_subscripts(arr, 1) - 1 AS pos
        FROM (SELECT * EXCLUDE (body), CAST(json_extract(body, '$.tracks.track') AS JSON[]) AS arr
              FROM ({_duckdb_with_track_type(docs)}) WHERE track_type = 'ARRAY')))
"""


def _duckdb_checked_documents(docs: str, key: str = "object_key") -> str:
    """``docs`` with ``loadable`` and ``n_tracks``; ``key`` lists the columns naming a document."""
    return f"""
SELECT d.* EXCLUDE (track_type, body),
       coalesce(d.track_type = 'ARRAY' AND coalesce(bad.n_bad, 0) = 0, false) AS loadable,
       CASE WHEN d.track_type = 'ARRAY' THEN CAST(json_array_length(d.body, '$.tracks.track') AS INTEGER) END AS n_tracks
FROM ({_duckdb_with_track_type(docs)}) d
LEFT JOIN (SELECT {key}, count(*) FILTER (WHERE NOT ok) AS n_bad FROM ({_duckdb_track_elements(docs)}) GROUP BY {key}) bad
USING ({key})
"""


def _duckdb_first_rows(elements: str, order: str) -> str:
    """Operational rows of loadable elements: first per (song_rank, source_date, country) by ``order``."""
    return f"""
SELECT song_name, artist_name, duration_sec, listeners_count, song_rank, source_date, country
FROM (SELECT *, row_number() OVER (PARTITION BY song_rank, source_date, country ORDER BY {order}) AS rn
      FROM (SELECT *,
                   CAST(try_strptime(string_split(object_key, '/')[-2], '%Y-%m-%d') AS DATE) AS source_date,
                   split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) AS country
            FROM ({elements})) WHERE source_date IS NOT NULL)
WHERE rn = 1
"""


_DISTINCT_VERSIONS = "SELECT DISTINCT object_key, landed_at, body FROM chart_payloads"
STORED_DOCUMENTS_SQL = LATEST_DOCUMENT_VERSIONS_SQL


def _loadable_elements(docs: str, key: str = "object_key") -> str:
    """Track elements of the loadable documents of ``docs``."""
    checked = _duckdb_checked_documents(docs, key)
    return f"""
SELECT e.* FROM ({_duckdb_track_elements(docs)}) e
JOIN (SELECT {key} FROM ({checked}) WHERE loadable) USING ({key})
"""


VALIDATE_RAW_DOCUMENTS_SQL = (
    "SELECT object_key, landed_at, loadable, n_tracks FROM ("
    + _duckdb_checked_documents(_DISTINCT_VERSIONS, "object_key, landed_at")
    + ")"
)

EXPLODE_TRACKS_SQL = f"SELECT object_key, pos, name FROM ({_duckdb_track_elements(STORED_DOCUMENTS_SQL)})"

STRICT_INT_CAST_SQL = f"""
SELECT object_key, pos, duration_sec, listeners_count, song_rank,
       duration_sec IS NOT NULL AND listeners_count IS NOT NULL AND song_rank IS NOT NULL AS ok
FROM ({_duckdb_track_elements(STORED_DOCUMENTS_SQL)})
"""

PROJECT_TRACK_FIELDS_SQL = f"""
SELECT object_key, pos, song_name, artist_name, duration_sec, listeners_count, song_rank
FROM ({_loadable_elements(STORED_DOCUMENTS_SQL)})
"""

MISSING_CHARTS_SQL = f"""
WITH wanted AS (
  SELECT DISTINCT market, run_date,
         'top_100/raw/' || strftime(run_date, '%Y-%m-%d') || '/' || market || '_'
         || strftime(run_date, '%Y-%m-%d') || '.json' AS object_key
  FROM chart_requests WHERE market IS NOT NULL),
checked AS ({_duckdb_checked_documents(STORED_DOCUMENTS_SQL)})
SELECT w.market, w.run_date, CASE WHEN c.object_key IS NULL THEN 'absent' ELSE 'unloadable' END AS reason
FROM wanted w LEFT JOIN checked c USING (object_key)
WHERE c.object_key IS NULL OR NOT c.loadable
"""

RELOAD_REPLACED_DOCUMENTS_SQL = _duckdb_first_rows(
    _loadable_elements(_DISTINCT_VERSIONS, "object_key, landed_at"), "landed_at, object_key, pos"
)

RAW_JSON_SINK_SQL = """
SELECT object_key, body
FROM (SELECT 'top_100/raw/' || d || '/' || split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) || '_' || d || '.json'
             AS object_key, body,
             row_number() OVER (PARTITION BY 'top_100/raw/' || d || '/'
                                 || split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) || '_' || d || '.json'
                                ORDER BY landed_at DESC) AS rn
      FROM (SELECT *, strftime(CAST(try_strptime(string_split(object_key, '/')[-2], '%Y-%m-%d') AS DATE), '%Y-%m-%d') AS d
            FROM chart_payloads)
      WHERE d IS NOT NULL)
WHERE rn = 1
"""

CHART_CHURN_SQL = """
WITH songs AS (SELECT DISTINCT date, country_id, song_id FROM chart_facts),
prev AS (SELECT CAST(date + INTERVAL 1 DAY AS DATE) AS date, country_id, song_id FROM songs)
SELECT s.date, c.country_name, count(*) AS n_songs,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM prev p WHERE p.date = s.date
                        AND p.country_id = s.country_id AND p.song_id = s.song_id)) AS n_new_songs,
       EXISTS (SELECT 1 FROM prev p WHERE p.date = s.date AND p.country_id = s.country_id) AS had_previous
FROM songs s JOIN market_dim c USING (country_id)
GROUP BY s.date, s.country_id, c.country_name
"""

ARTIST_NAME_VARIANTS_SQL = f"""
WITH f AS (SELECT artist_name, artist_id, lower(trim(nfc_normalize(artist_name))) AS folded_name
           FROM ({SURROGATE_KEYS_SQL})),
g AS (SELECT folded_name, count(*) AS n_variants FROM f GROUP BY folded_name HAVING count(*) > 1),
e AS (SELECT artist_name, count(*) AS chart_entries FROM chart_rows WHERE artist_name IS NOT NULL GROUP BY artist_name)
SELECT f.folded_name, f.artist_name, f.artist_id, g.n_variants, coalesce(e.chart_entries, 0) AS chart_entries
FROM f JOIN g USING (folded_name) LEFT JOIN e USING (artist_name)
"""

RANK_MOVEMENT_SQL = """
WITH best AS (SELECT date, country_id, song_id, min(song_rank) AS best_rank
              FROM chart_facts GROUP BY date, country_id, song_id)
SELECT b.date, b.country_id, c.country_name, b.song_id, s.song_name, b.best_rank,
       p.best_rank AS previous_rank, p.best_rank - b.best_rank AS rank_change
FROM best b
LEFT JOIN best p ON p.country_id = b.country_id AND p.song_id = b.song_id
                AND CAST(p.date + INTERVAL 1 DAY AS DATE) = b.date
LEFT JOIN market_dim c ON c.country_id = b.country_id
LEFT JOIN song_dim s ON s.song_id = b.song_id
"""

LATE_DOCUMENTS_SQL = """
SELECT * FROM (
  SELECT *, CAST(timezone('UTC', first_landed_at) AS DATE) - chart_date AS first_days_late,
            CAST(timezone('UTC', last_landed_at) AS DATE) - chart_date AS last_days_late
  FROM (SELECT object_key, split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) AS country,
               CAST(try_strptime(string_split(object_key, '/')[-2], '%Y-%m-%d') AS DATE) AS chart_date,
               min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
               count(DISTINCT landed_at) AS n_versions
        FROM chart_payloads GROUP BY object_key))
WHERE last_days_late > 1
"""

ARTIST_REACH_SQL = """
SELECT f.date, f.artist_id, a.artist_name, count(DISTINCT f.country_id) AS n_markets,
       count(*) AS entries, min(f.song_rank) AS best_rank, sum(f.listeners_count) AS total_listeners
FROM chart_facts f LEFT JOIN artist_dim a ON a.artist_id = f.artist_id
GROUP BY f.date, f.artist_id, a.artist_name
"""

CHART_RUNS_SQL = f"""
WITH days AS (SELECT country, song_name, duration_sec, source_date, min(song_rank) AS r
              FROM ({OPERATIONAL_ROWS_SQL}) WHERE song_name IS NOT NULL GROUP BY ALL),
starts AS (SELECT d.*, NOT EXISTS (SELECT 1 FROM days p WHERE p.country = d.country AND p.song_name = d.song_name
                                   AND p.duration_sec IS NOT DISTINCT FROM d.duration_sec
                                   AND p.source_date = d.source_date - 1) AS starts FROM days d),
runs AS (SELECT *, sum(starts::INT) OVER (PARTITION BY country, song_name, duration_sec ORDER BY source_date) AS run
         FROM starts),
peaks AS (SELECT *, min(r) OVER (PARTITION BY country, song_name, duration_sec, run) AS peak FROM runs)
SELECT country, song_name, duration_sec, min(source_date) AS first_date, max(source_date) AS last_date,
       count(*) AS days, min(r) AS peak_rank, count(*) FILTER (WHERE r = peak) AS peak_days
FROM peaks GROUP BY country, song_name, duration_sec, run
"""

MARKET_OVERLAP_SQL = f"""
WITH songs AS (SELECT DISTINCT country, song_name, duration_sec FROM ({OPERATIONAL_ROWS_SQL}) WHERE song_name IS NOT NULL),
     sizes AS (SELECT country, count(*) AS songs FROM songs GROUP BY country)
SELECT a.country AS market_a, b.country AS market_b, x.songs AS songs_a, y.songs AS songs_b, count(*) AS shared_songs,
       count(*) / (x.songs + y.songs - count(*)) AS similarity
FROM songs a JOIN songs b USING (song_name, duration_sec)
JOIN sizes x ON x.country = a.country JOIN sizes y ON y.country = b.country
WHERE a.country < b.country GROUP BY a.country, b.country, x.songs, y.songs
"""

SONGS_AT_ONCE_SQL = f"""
WITH dates AS (SELECT country, artist_name, source_date, count(DISTINCT (song_name, duration_sec)) AS n
               FROM ({OPERATIONAL_ROWS_SQL}) WHERE song_name IS NOT NULL AND artist_name IS NOT NULL GROUP BY ALL),
     most AS (SELECT country, artist_name, max(n) AS n FROM dates GROUP BY ALL)
SELECT country, artist_name, n AS most_songs, min(source_date) AS first_date, count(*) AS days
FROM dates JOIN most USING (country, artist_name, n) GROUP BY country, artist_name, n
"""

CHART_TOTALS_SQL = f"""
SELECT source_date, country, artist_name, grouping(source_date) = 0 AS by_date, grouping(country) = 0 AS by_country,
       grouping(artist_name) = 0 AS by_artist, count(*) AS entries, CAST(sum(listeners_count) AS BIGINT) AS listeners
FROM ({OPERATIONAL_ROWS_SQL}) GROUP BY CUBE (source_date, country, artist_name)
"""

LISTENER_QUANTILES_SQL = f"""
WITH placed AS (SELECT country, listeners_count, count(*) OVER (PARTITION BY country) AS n,
                       row_number() OVER (PARTITION BY country ORDER BY listeners_count) AS place
                FROM ({OPERATIONAL_ROWS_SQL}))
SELECT country, n AS entries, min(listeners_count) FILTER (WHERE 4 * place >= n) AS lower_quartile,
       min(listeners_count) FILTER (WHERE 2 * place >= n) AS median,
       min(listeners_count) FILTER (WHERE 4 * place >= 3 * n) AS upper_quartile
FROM placed GROUP BY ALL
"""

EXACT_REACH_SQL = f"""
WITH named AS (SELECT DISTINCT source_date, artist_name FROM ({OPERATIONAL_ROWS_SQL}) WHERE artist_name IS NOT NULL),
     dates AS (SELECT DISTINCT source_date FROM named)
SELECT a.source_date AS first_date, b.source_date AS last_date, CAST(count(DISTINCT artist_name) AS DOUBLE) AS artists
FROM dates a JOIN dates b ON a.source_date <= b.source_date
JOIN named n ON n.source_date BETWEEN a.source_date AND b.source_date GROUP BY ALL
"""

DOCUMENT_AT_REQUEST_SQL = """
WITH held AS (SELECT DISTINCT object_key, landed_at, substr(object_key, 13, 10) AS day,
                     substr(object_key, 24, length(object_key) - 39) AS market
              FROM chart_payloads),
     charts AS (SELECT * FROM held WHERE object_key = 'top_100/raw/' || day || '/' || market || '_' || day || '.json')
SELECT request_id, newest.object_key, newest.landed_at
FROM (SELECT r.request_id, max({'day': c.day, 'landed_at': c.landed_at, 'object_key': c.object_key}) AS newest
      FROM chart_requests r LEFT JOIN charts c ON c.market = r.market AND c.landed_at <= r.requested_at GROUP BY ALL)
"""

LANDING_SESSIONS_SQL = """
WITH landings AS (SELECT DISTINCT split_part(regexp_extract(object_key, '[^/]*$'), '_', 1) AS market, object_key, landed_at
                  FROM chart_payloads),
     gaps AS (SELECT *, landed_at - lag(landed_at) OVER (PARTITION BY market ORDER BY landed_at) > INTERVAL 24 HOUR AS paused
              FROM landings),
     sessions AS (SELECT *, count(*) FILTER (WHERE paused) OVER (PARTITION BY market ORDER BY landed_at) AS session FROM gaps)
SELECT market, min(landed_at) AS first_landed, max(landed_at) AS last_landed, count(*) AS landings,
       count(DISTINCT object_key) AS documents
FROM sessions GROUP BY market, session
"""

CHART_ENTRY_HISTORY_SQL = """
WITH stagings AS (SELECT * FROM chart_rows
                  QUALIFY row_number() OVER (PARTITION BY song_rank, source_date, country, staged_at ORDER BY src_key, src_pos) = 1),
     versions AS (SELECT * FROM stagings WINDOW w AS (PARTITION BY song_rank, source_date, country ORDER BY staged_at)
                  QUALIFY lag(staged_at) OVER w IS NULL OR song_name IS DISTINCT FROM lag(song_name) OVER w
                          OR artist_name IS DISTINCT FROM lag(artist_name) OVER w
                          OR duration_sec IS DISTINCT FROM lag(duration_sec) OVER w
                          OR listeners_count IS DISTINCT FROM lag(listeners_count) OVER w)
SELECT song_rank, source_date, country, staged_at AS valid_from,
       lead(staged_at) OVER (PARTITION BY song_rank, source_date, country ORDER BY staged_at) AS valid_to,
       song_name, artist_name, duration_sec, listeners_count
FROM versions
"""
