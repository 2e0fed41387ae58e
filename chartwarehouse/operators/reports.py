"""Checks and reports over the raw store, staged rows and the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chartwarehouse.functions import country_from_key, date_from_key, raw_object_key, run_date
from chartwarehouse.operators.flatten import parse_documents
from chartwarehouse.schemas import STAGED_ORDER
from chartwarehouse.session import dealt_by_key


def latest_document_versions(payloads: DataFrame) -> DataFrame:
    """Per object key, the version with the greatest ``landed_at`` (what the store holds now).

    Versions equal in key and landing time are copies, so either serves. Every
    column is shuffled: parse documents first where their bodies aren't needed.
    The rows are dealt out by key before they are compared, so that no task sorts
    all bodies of the files it reads.
    """
    rest = [c for c in payloads.columns if c != "object_key"]
    latest = dealt_by_key(payloads, "object_key").groupBy("object_key").agg(F.max_by(F.struct(*rest), "landed_at").alias("v"))
    return latest.select("object_key", "v.*")


def validate_documents(payloads: DataFrame) -> DataFrame:
    """Per distinct (object_key, landed_at): whether it can be loaded, and its track count."""
    checked = parse_documents(payloads.select("object_key", "landed_at", "body"))
    return checked.drop("tracks").dropDuplicates(["object_key", "landed_at"])


def duplicate_rank_report(rows: DataFrame) -> DataFrame:
    """Operational keys held by two or more staged rows, and whether the copies disagree.

    ``n_versions`` counts distinct (song, artist, duration, listeners), nulls
    equal to nulls; ``winner_pos`` is the position of the row that loads.
    """
    content = F.struct("song_name", "artist_name", "duration_sec", "listeners_count")
    return (
        rows.groupBy("song_rank", "source_date", "country")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(content).alias("n_versions"),
            F.min_by("src_pos", F.struct(*STAGED_ORDER)).alias("winner_pos"),
        )
        .where(F.col("n_rows") > 1)
    )


def orphan_fact_rows(fact: DataFrame, song: DataFrame, artist: DataFrame, country: DataFrame) -> DataFrame:
    """Fact rows with at least one id that resolves to no member, with one flag per id."""

    def present(dim: DataFrame, id_col: str, flag: str) -> DataFrame:
        return dim.select(id_col).distinct().withColumn(flag, F.lit(True))

    joined = (
        fact.join(present(song, "song_id", "_s"), "song_id", "left")
        .join(present(artist, "artist_id", "_a"), "artist_id", "left")
        .join(present(country, "country_id", "_c"), "country_id", "left")
    )
    flags = joined.select(
        "date",
        "country_id",
        "song_rank",
        F.col("_s").isNull().alias("missing_song"),
        F.col("_a").isNull().alias("missing_artist"),
        F.col("_c").isNull().alias("missing_country"),
    )
    return flags.where(F.col("missing_song") | F.col("missing_artist") | F.col("missing_country"))


def _member_rows(df: DataFrame, kind: str, name: str, duration: str | None = None) -> DataFrame:
    """A stored dimension as ``(kind, name, duration_sec)`` members."""
    dur = F.col(duration) if duration else F.lit(None).cast("int")
    return df.select(F.lit(kind).alias("kind"), F.col(name).alias("name"), dur.alias("duration_sec"))


def new_members_by_day(ods: DataFrame, artist: DataFrame, song: DataFrame, country: DataFrame) -> DataFrame:
    """Per chart date, the members a date-by-date load adds to each dimension first.

    A member is added on the first date it occurs, unless already stored; so
    the count per date is a grouping of first-seen dates, not a loop over days.
    The three kinds of member share one ``(kind, name, duration_sec)`` form,
    so one aggregation, one anti join against the stored members and one
    count per date serve all three.
    """
    def member(kind: str, name: str, duration: str | None = None) -> Column:
        dur = F.col(duration) if duration else F.lit(None).cast("int")
        return F.struct(F.lit(kind).alias("kind"), F.col(name).alias("name"), dur.alias("duration_sec"))

    kinds = F.explode(
        F.array(member("artist", "artist_name"), member("song", "song_name", "duration_sec"), member("country", "country"))
    )
    members = ods.select("source_date", kinds.alias("m")).select("source_date", "m.*")
    members = members.where(
        F.col("name").isNotNull() & ((F.col("kind") != "song") | F.col("duration_sec").isNotNull())
    )
    first = members.groupBy("kind", "name", "duration_sec").agg(F.min("source_date").alias("source_date"))
    stored = (
        _member_rows(artist, "artist", "artist_name")
        .unionByName(_member_rows(song, "song", "song_name", "duration_sec"))
        .unionByName(_member_rows(country, "country", "country_name"))
    )
    cond = [
        first["kind"] == stored["kind"],
        first["name"] == stored["name"],
        first["duration_sec"].eqNullSafe(stored["duration_sec"]),
    ]
    fresh = first.join(stored, cond, "left_anti")

    def count_of(kind: str) -> Column:
        return F.count(F.when(F.col("kind") == kind, F.lit(1))).alias(f"new_{kind}s")

    counts = fresh.groupBy("source_date").agg(count_of("artist"), count_of("song"), count_of("country"))
    counts = counts.withColumnRenamed("new_countrys", "new_markets")
    days = ods.select("source_date").distinct()
    out = days.join(counts, "source_date", "left")
    return out.select(
        "source_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("new_artists", "new_songs", "new_markets")],
    )


def missing_charts(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Requested (market, run_date) pairs whose object is absent or cannot be loaded.

    ``payloads`` holds the landed versions; the latest of each object counts.
    """
    wanted = (
        requests.where(F.col("market").isNotNull())
        .select("market", "run_date")
        .distinct()
        .withColumn("object_key", raw_object_key("run_date", "market"))
    )
    checked = latest_document_versions(validate_documents(payloads)).select("object_key", "loadable")
    joined = wanted.join(checked, "object_key", "left")
    reason = F.when(F.col("loadable").isNull(), F.lit("absent")).when(~F.col("loadable"), F.lit("unloadable"))
    return joined.select("market", "run_date", reason.alias("reason")).where(F.col("reason").isNotNull())


def shared_song_members(rows: DataFrame) -> DataFrame:
    """Titles whose title-and-duration identity is shared by artists or split by durations.

    ``n_durations`` is the title's distinct durations and ``max_artists`` the
    most distinct artists of any of its (title, duration) members.
    """
    named = rows.where(F.col("song_name").isNotNull() & F.col("artist_name").isNotNull())
    per_member = named.groupBy("song_name", "duration_sec").agg(
        F.count_distinct("artist_name").alias("n_artists")
    )
    per_title = per_member.groupBy("song_name").agg(
        F.count(F.lit(1)).alias("n_durations"), F.max("n_artists").cast("long").alias("max_artists")
    )
    return per_title.where((F.col("n_durations") > 1) | (F.col("max_artists") > 1))


def distinct_members(rows: DataFrame) -> DataFrame:
    """The distinct countries, artists and (title, duration) songs of each chart date."""
    countries = rows.select(
        "source_date", F.lit("country").alias("kind"), F.col("country").alias("name"),
        F.lit(None).cast("int").alias("duration_sec"),
    )
    artists = rows.select(
        "source_date", F.lit("artist").alias("kind"), F.col("artist_name").alias("name"),
        F.lit(None).cast("int").alias("duration_sec"),
    )
    songs = rows.select(
        "source_date", F.lit("song").alias("kind"), F.col("song_name").alias("name"), "duration_sec"
    )
    return countries.unionByName(artists).unionByName(songs).where(F.col("name").isNotNull()).distinct()


def chart_churn(fact: DataFrame, country: DataFrame) -> DataFrame:
    """Per date and market, the charted songs and how many were not charted the day before.

    A song is charted on a day when a fact row of that market and day holds
    its id. The rows are shuffled once, by (market, song); within that
    placement each (date, market, song) is deduplicated and a ``lag`` over
    the song's dates tells whether it was charted exactly one day earlier. A
    (market, song) holds at most one chart's rows per calendar day, so a hot
    market or song never lands whole in one task. The per-day counts then
    combine on the map side. ``had_previous`` tells whether the market had a
    chart the day before at all (a ``lag`` over the market's days, one row
    per day); without one, every song counts as new.
    """
    songs = (
        fact.select("date", "country_id", "song_id")
        .repartition("country_id", "song_id")
        .distinct()
    )
    by_song = Window.partitionBy("country_id", "song_id").orderBy("date")
    seen_before = F.coalesce(F.lag("date").over(by_song) == F.date_sub("date", 1), F.lit(False))
    per_day = (
        songs.withColumn("is_new", ~seen_before)
        .groupBy("date", "country_id")
        .agg(
            F.count(F.lit(1)).alias("n_songs"),
            F.sum(F.col("is_new").cast("long")).alias("n_new_songs"),
        )
    )
    by_market = Window.partitionBy("country_id").orderBy("date")
    had_previous = F.coalesce(F.lag("date").over(by_market) == F.date_sub("date", 1), F.lit(False))
    out = per_day.withColumn("had_previous", had_previous).join(
        country.select("country_id", "country_name"), "country_id"
    )
    return out.select("date", "country_name", "n_songs", "n_new_songs", "had_previous")


def artist_name_variants(members: DataFrame, rows: DataFrame) -> DataFrame:
    """Artist members whose names differ only in case, surrounding spaces or Unicode form.

    ``members`` is ``(artist_id, artist_name)``; ``rows`` are staged chart
    rows. Returns one row per member that shares its folded name with
    another: the folded name, the member, how many members share the folded
    name, and the member's chart entries. The folding runs once per distinct
    member, and the per-name entry counts combine on the map side, so a hot
    artist never lands whole in one task.
    """
    from chartwarehouse.functions.names import folded_name

    folded = members.select("artist_id", "artist_name", folded_name("artist_name").alias("folded_name"))
    shared = (
        folded.groupBy("folded_name").agg(F.count(F.lit(1)).alias("n_variants")).where(F.col("n_variants") > 1)
    )
    entries = (
        rows.where(F.col("artist_name").isNotNull())
        .groupBy("artist_name")
        .agg(F.count(F.lit(1)).alias("chart_entries"))
    )
    out = folded.join(shared, "folded_name").join(entries, "artist_name", "left")
    return out.select(
        "folded_name",
        "artist_name",
        "artist_id",
        "n_variants",
        F.coalesce("chart_entries", F.lit(0)).cast("long").alias("chart_entries"),
    )


def rank_movement(fact: DataFrame, song: DataFrame, country: DataFrame) -> DataFrame:
    """Per date, market and song of the stored facts, its best rank and the change since the day before.

    A song may hold several ranks of one chart, so each (date, market, song)
    first collapses to its best (lowest) rank. The previous day's rank is
    then a ``lag`` over each (market, song) ordered by date, taken only when
    the earlier row is exactly one day older. The rows are shuffled once, by
    (market, song): that placement serves both the aggregation and the
    window, since (date, market, song) is nearly unique and a map-side
    combine before a second shuffle would save little. A (market, song)
    holds at most one chart's ranks per calendar day, so a market or a song
    with a large share of the rows never lands whole in one task.
    ``previous_rank`` is null when the song was not on that market's chart
    the day before; ``rank_change`` is previous minus current, so a climb is
    positive. Members missing from the dimensions keep their rows with null
    names.
    """
    by_song_rows = fact.select("date", "country_id", "song_id", "song_rank").repartition("country_id", "song_id")
    best = by_song_rows.groupBy("date", "country_id", "song_id").agg(F.min("song_rank").alias("best_rank"))
    by_song = Window.partitionBy("country_id", "song_id").orderBy("date")
    day_before = F.lag("date").over(by_song) == F.date_sub("date", 1)
    moved = best.withColumn(
        "previous_rank", F.when(day_before, F.lag("best_rank").over(by_song)).cast("int")
    )
    out = moved.join(country.select("country_id", "country_name"), "country_id", "left").join(
        song.select("song_id", "song_name"), "song_id", "left"
    )
    return out.select(
        "date",
        "country_id",
        "country_name",
        "song_id",
        "song_name",
        "best_rank",
        "previous_rank",
        (F.col("previous_rank") - F.col("best_rank")).alias("rank_change"),
    )


def late_documents(payloads: DataFrame, allowed_days: int = 1) -> DataFrame:
    """Raw objects with a version that landed more than ``allowed_days`` after its chart date.

    Charts are fetched once their day is over, so a version normally lands
    the day after its chart date (``allowed_days=1``); a later one was missed
    by the regular load of that day's folder and needs a reload. Per object
    key: its market and chart date (both from the key), the first and last
    landing times, the number of distinct versions, and how many whole UTC
    days after the chart date the first and the last version landed. Keys
    are grouped with a map-side combine of min, max and a count, so an object
    with many versions never ships its bodies, only timestamps. Keys whose
    chart date cannot be read are left out: they name no chart.
    """
    per_key = payloads.groupBy("object_key").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.count_distinct("landed_at").alias("n_versions"),
    )
    dated = per_key.select(
        "object_key",
        country_from_key("object_key").alias("country"),
        date_from_key("object_key").alias("chart_date"),
        "first_landed_at",
        "last_landed_at",
        "n_versions",
    )
    out = dated.select(
        "*",
        F.datediff(run_date("first_landed_at"), "chart_date").alias("first_days_late"),
        F.datediff(run_date("last_landed_at"), "chart_date").alias("last_days_late"),
    )
    return out.where(F.col("last_days_late") > F.lit(allowed_days))


def artist_reach(fact: DataFrame, artist: DataFrame) -> DataFrame:
    """Per date and artist of the stored facts, how widely the artist charted across markets.

    Returns the number of markets with at least one entry, the entries in
    all, the best rank anywhere, and the listeners summed over the entries.
    The markets are counted in two aggregations, first per (date, artist,
    market) and then per (date, artist), both combining on the map side, so
    a hot artist arrives at each step as one partial row per task, with no
    row expansion for a distinct count. Artists missing from the dimension
    keep their rows with a null name.
    """
    per_market = fact.groupBy("date", "artist_id", "country_id").agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("song_rank").alias("best_rank"),
        F.sum("listeners_count").alias("listeners"),
    )
    per_artist = per_market.groupBy("date", "artist_id").agg(
        F.count(F.lit(1)).alias("n_markets"),
        F.sum("entries").alias("entries"),
        F.min("best_rank").alias("best_rank"),
        F.sum("listeners").alias("total_listeners"),
    )
    out = per_artist.join(artist.select("artist_id", "artist_name"), "artist_id", "left")
    return out.select("date", "artist_id", "artist_name", "n_markets", "entries", "best_rank", "total_listeners")


def chart_runs(ods: DataFrame) -> DataFrame:
    """Each song's unbroken runs of days on each market's chart.

    A song is a title and duration, whoever performs it; a day on which it holds
    several ranks counts once, with the best. The rows are shuffled once, by
    market and song, and sorted once, which serves the days and their positions:
    subtracting its position from each date gives one value for all days of a run.
    The number of tasks is fixed, so that adaptive execution does not gather many small
    rows into a few tasks that sort and group them in memory.
    """
    song = ["country", "song_name", "duration_sec"]
    named = ods.where(F.col("song_name").isNotNull() & F.col("source_date").isNotNull())
    tasks = int(ods.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_day = Window.partitionBy(*song).orderBy("source_date", F.asc_nulls_last("best_rank"))
    days = (
        named.select(*song, "source_date", F.col("song_rank").alias("best_rank"))
        .repartition(tasks, *song)
        .withColumn("earlier", F.lag("source_date").over(by_day))
        .where(~F.col("source_date").eqNullSafe(F.col("earlier")))
    )
    position = F.row_number().over(Window.partitionBy(*song).orderBy("source_date"))
    runs = days.withColumn("run", F.date_sub("source_date", position))
    per_rank = runs.groupBy(*song, "run", "best_rank").agg(
        F.min("source_date").alias("first_date"), F.max("source_date").alias("last_date"), F.count(F.lit(1)).alias("days")
    )
    return per_rank.groupBy(*song, "run").agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("days").alias("days"),
        F.min("best_rank").alias("peak_rank"),
        F.min_by("days", "best_rank").alias("peak_days"),
    ).drop("run")
