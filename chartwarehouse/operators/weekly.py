"""Weekly charts from daily ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def weekly_charts(fact: DataFrame, song: DataFrame, country: DataFrame, places: int = 100) -> DataFrame:
    """The ``places`` songs of each market with the most listeners in each week, Monday to Sunday.

    ``fact`` holds whole weeks. Ties go to the song name that sorts first, then to the
    shorter duration. Fact rows whose song or market id matches no member drop out.

    The rows are combined by id before they are shuffled; the days of a song are
    bits of one number, so that counting them takes no second pass.
    """
    day = F.expr("shiftleft(1, weekday(date))")
    per_id = fact.groupBy(F.trunc("date", "week").alias("week_start"), "country_id", "song_id").agg(
        F.sum("listeners_count").alias("listeners"), F.bit_or(day).alias("days"), F.min("song_rank").alias("peak_rank")
    )
    named = per_id.join(song.select("song_id", "song_name", "duration_sec"), "song_id").join(
        country.select("country_id", "country_name"), "country_id"
    )
    chart = ["week_start", "country_name"]
    songs = (
        named.repartition(*chart)
        .groupBy(*chart, "song_name", "duration_sec")
        .agg(
            F.sum("listeners").alias("listeners"),
            F.bit_count(F.bit_or("days")).cast("bigint").alias("chart_days"),
            F.min("peak_rank").alias("peak_rank"),
        )
    )
    order = Window.partitionBy(*chart).orderBy(F.desc("listeners"), "song_name", "duration_sec")
    return songs.withColumn("week_rank", F.row_number().over(order)).where(F.col("week_rank") <= places)
