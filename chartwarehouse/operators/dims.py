"""Dimension members and their surrogate ids.

A member's natural key is compared byte-exact: ``Ann``, ``ann``, ``Ann `` and
Unicode variants are different members, and null names are never members.
New members get :func:`~chartwarehouse.functions.surrogate_id` ids; stored
members keep theirs. Before anything is written, a load checks that no new id
equals another new id or a stored id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwarehouse.functions import surrogate_id
from chartwarehouse.schemas import DIM_ARTIST, DIM_COUNTRY, DIM_SONG, TableSpec


class IdCollisionError(RuntimeError):
    """Raised when one surrogate id would stand for two natural keys."""


def dimension_id_column(spec: TableSpec) -> str:
    return spec.columns[0]


def country_members(rows: DataFrame) -> DataFrame:
    """Distinct non-null markets of flat chart rows, as ``country_name``."""
    return rows.select(F.col("country").alias("country_name")).where(F.col("country_name").isNotNull()).distinct()


def artist_members(rows: DataFrame) -> DataFrame:
    """Distinct non-null artist names of flat chart rows."""
    return rows.select("artist_name").where(F.col("artist_name").isNotNull()).distinct()


def song_members(rows: DataFrame) -> DataFrame:
    """Distinct (title, duration) pairs with a non-null title. The artist is no part of it."""
    return (
        rows.select("song_name", "duration_sec")
        .where(F.col("song_name").isNotNull() & F.col("duration_sec").isNotNull())
        .distinct()
    )


MEMBERS = {
    DIM_COUNTRY.name: country_members,
    DIM_ARTIST.name: artist_members,
    DIM_SONG.name: song_members,
}


def with_surrogate_key(df: DataFrame, natural_key: Sequence[str], id_col: str) -> DataFrame:
    """Prepend ``id_col`` computed from ``natural_key``."""
    return df.select(surrogate_id(*natural_key).alias(id_col), *natural_key)


def new_members(candidates: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Candidates not stored yet, with new ids, in the dimension's column order.

    The stored members among the candidates are found first: few candidates
    then go to the stored members, and a large dimension isn't shuffled.
    """
    key = list(spec.key)
    known = stored.select(*key).join(candidates.select(*key), key, "left_semi")
    fresh = candidates.select(*key).join(known, key, "left_anti")
    return with_surrogate_key(fresh, key, dimension_id_column(spec))


def id_collisions(new: DataFrame, stored: DataFrame, id_col: str) -> DataFrame:
    """Ids of new members that another new member or a stored member already uses."""
    twice = new.groupBy(id_col).count().where(F.col("count") > 1).select(id_col)
    taken = stored.select(id_col).join(new.select(id_col), id_col, "left_semi")
    return twice.unionByName(taken)


def check_unique_ids(new: DataFrame, stored: DataFrame, spec: TableSpec) -> None:
    """Fail when one id would map to two natural keys."""
    id_col = dimension_id_column(spec)
    clash = id_collisions(new, stored, id_col)
    if not clash.isEmpty():
        example = clash.first()[0]
        raise IdCollisionError(f"{spec.name}: id {example} would stand for two members")


def assign_ids(candidates: DataFrame, stored: DataFrame, spec: TableSpec) -> DataFrame:
    """Every member of ``stored`` or ``candidates`` with its id; stored ids are kept."""
    new = new_members(candidates, stored, spec)
    return stored.select(*spec.columns).unionByName(new)
