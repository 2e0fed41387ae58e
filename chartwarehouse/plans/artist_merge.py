"""Merge artist members that are spellings of one name.

Loads keep every spelling as a member of its own. A merge moves the facts of the
rarer spellings to the most frequent one and removes their members. The members go
last, so a merge that stopped finds the same spellings again and finishes the rest:
facts only ever move to the member that stays, which keeps the most.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwarehouse.functions.names import folded_name
from chartwarehouse.operators.inserts import insert_if_absent
from chartwarehouse.operators.marts import artist_appearances_by_date
from chartwarehouse.plans.marts import write_mart
from chartwarehouse.plans.ods import stored_for_dates
from chartwarehouse.schemas import (
    DIM_ARTIST,
    DIM_COUNTRY,
    FACT_DAILY_TOP,
    MART_ARTIST_APPEARANCES,
    MERGED_ARTISTS,
    REPLACED_ARTISTS,
)
from chartwarehouse.session import materialized
from chartwarehouse.sources.tables import Warehouse


def replaced_artists(artist: DataFrame, fact: DataFrame) -> DataFrame:
    """``(artist_id, artist_name, kept_id)`` of the members that another spelling replaces.

    Names are one artist if they differ only by case, spaces at the ends or Unicode form.
    The one with the most fact rows stays; ties go to the name that sorts first.
    """
    entries = fact.groupBy("artist_id").agg(F.count(F.lit(1)).alias("entries"))
    named = artist.where(F.col("artist_name").isNotNull()).join(entries, "artist_id", "left")
    spelled = materialized(
        named.select("artist_id", "artist_name", F.coalesce("entries", F.lit(0)).alias("entries"), folded_name("artist_name").alias("form")),
        "artist-spellings",
    )
    first = F.min(F.struct((-F.col("entries")).alias("entries"), "artist_name", "artist_id"))["artist_id"]
    kept = spelled.groupBy("form").agg(first.alias("kept_id"), F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    return spelled.join(kept, "form").where("artist_id != kept_id").select("artist_id", "artist_name", "kept_id")


def _dates(rows: DataFrame) -> set[date]:
    """The dates of some rows (bounded by the calendar), for pruning."""
    return {row[0] for row in rows.select("date").distinct().collect()}


def _move_facts(wh: Warehouse, replaced: DataFrame) -> set[date]:
    """Point the facts of replaced members to those that stay; returns the dates that had any."""
    dates = _dates(wh.read(FACT_DAILY_TOP.name).join(replaced, "artist_id", "left_semi"))
    if dates:
        fact = stored_for_dates(wh, FACT_DAILY_TOP.name, "date", sorted(dates))
        kept = fact.join(replaced.select("artist_id", "kept_id"), "artist_id", "left")
        moved = kept.withColumn("artist_id", F.coalesce("kept_id", "artist_id")).select(*FACT_DAILY_TOP.columns)
        moved = materialized(moved, "merged-facts")
        before, after = fact.count(), moved.count()
        if before != after:
            raise RuntimeError(f"the merge would turn {before} fact rows into {after}")
        wh.replace_partitions(moved, FACT_DAILY_TOP.name)
    return dates


def _swap_members(wh: Warehouse) -> None:
    wh.seed(wh.read(MERGED_ARTISTS.name), DIM_ARTIST.name)


def merge_artist_members(wh: Warehouse) -> None:
    """Merge the spellings of each artist in the dimension, the fact and the artist mart.

    Members that stay keep their ids, and each removed one is recorded with the id that
    replaces it. Only dates with facts or mart rows of a removed member are
    rewritten. A second call changes nothing.
    """
    if wh.read(DIM_ARTIST.name).count() < wh.read(MERGED_ARTISTS.name).count():
        _swap_members(wh)  # an earlier call stopped while it wrote them
    replaced = materialized(replaced_artists(wh.read(DIM_ARTIST.name), wh.read(FACT_DAILY_TOP.name)), "replaced-artists")
    if replaced.isEmpty():
        return
    dates = _move_facts(wh, replaced)
    dates |= _dates(wh.read(MART_ARTIST_APPEARANCES.name).join(replaced, "artist_name", "left_semi"))
    if dates:
        fact = stored_for_dates(wh, FACT_DAILY_TOP.name, "date", sorted(dates))
        mart = artist_appearances_by_date(fact, wh.read(DIM_ARTIST.name), wh.read(DIM_COUNTRY.name))
        write_mart(wh, mart, MART_ARTIST_APPEARANCES.name)
    known = wh.read(REPLACED_ARTISTS.name)
    wh.append(insert_if_absent(replaced, known, REPLACED_ARTISTS.key, ()), REPLACED_ARTISTS.name)
    wh.seed(wh.read(DIM_ARTIST.name).join(replaced, "artist_id", "left_anti"), MERGED_ARTISTS.name)
    _swap_members(wh)
