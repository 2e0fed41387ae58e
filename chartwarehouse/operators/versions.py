"""The versions that each chart entry had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwarehouse.schemas import ODS_DAILY_DATA

VALUES = ("song_name", "artist_name", "duration_sec", "listeners_count")


def entry_versions(staged: DataFrame) -> DataFrame:
    """Each entry's versions with ``valid_from`` and ``valid_to`` (null for the last).

    An entry is a rank of one market's chart of one date. Of its rows staged at the same
    time the first by source counts; one that repeats the values before it continues
    that version, nulls being equal. Rows are shuffled once, by entry, which serves
    the choice of rows and both windows; a date's entries stay together, which serves its writing.
    """
    entry = list(ODS_DAILY_DATA.key)
    by_time = Window.partitionBy(*entry).orderBy("staged_at")
    values = F.struct(*VALUES)
    stagings = (
        staged.repartitionByRange("source_date", "country", "song_rank")
        .groupBy(*entry, "staged_at")
        .agg(F.min(F.struct("src_key", "src_pos", values.alias("values"))).alias("first"))
        .select(*entry, "staged_at", "first.values")
    )
    before = stagings.withColumn("before", F.lag("values").over(by_time))
    changes = before.where(~F.col("values").eqNullSafe(F.col("before")))
    valid_to = F.lead("staged_at").over(by_time)
    return changes.select(*entry, F.col("staged_at").alias("valid_from"), valid_to.alias("valid_to"), "values.*")
