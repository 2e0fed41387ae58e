"""Insert-if-absent: the load rule of every keyed warehouse table.

A row is appended only when its key is neither stored yet nor taken by an
earlier row of the same batch, and stored rows are never updated. Spark has
no unique index, so the batch is reduced to its first row per key (in an
explicit order, never an arbitrary one) and anti-joined with the stored keys.
Keys compare null-safely, so a rerun of the same batch appends nothing even
when a key column holds null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F


def _orderable(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.MapType, T.VariantType)):
        return False
    if isinstance(dtype, T.ArrayType):
        return _orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(_orderable(f.dataType) for f in dtype.fields)
    return True


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], near: str | None = None) -> DataFrame:
    """The first row per key in ``order_by`` order (ascending, nulls first).

    Rows that tie on ``order_by`` are told apart by their other columns, so
    the pick never depends on how the input happens to be partitioned. Rows are
    dealt out by key first: few repeat a key, so comparing them where they are
    read would sort whole files, and spill them, to shuffle hardly fewer rows.

    When every column can be ordered, the row is packed once into a struct
    that starts with the ordering columns and ``min`` of it is taken: structs
    compare field by field, so this is the same pick with each column
    shuffled once. Otherwise ``min_by`` orders by the orderable columns.

    ``near`` names a key column whose equal values stay in one task or in neighbouring
    ones, so that a table partitioned by it is written without another shuffle.
    """
    keys, order = list(keys), [c for c in order_by if c not in keys]
    fields = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in keys]
    dealt = df.repartitionByRange(near, *[k for k in keys if k != near]) if near else df.repartition(*keys)
    if all(_orderable(fields[c]) for c in rest):
        packed = F.struct(*[F.col(c) for c in order + [c for c in rest if c not in order]])
        picked = dealt.groupBy(*keys).agg(F.min(packed).alias("_first"))
    else:
        tiebreak = [c for c in rest if c not in order and _orderable(fields[c])]
        ordering = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order + tiebreak)])
        value = F.struct(*[F.col(c) for c in rest])
        picked = dealt.groupBy(*keys).agg(F.min_by(value, ordering).alias("_first"))
    return picked.select(*[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in df.columns])


def absent_keys(batch: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key matches no stored key (null-safe)."""
    s = stored.select(*[F.col(k).alias(f"_stored_{k}") for k in keys])
    cond = [batch[k].eqNullSafe(s[f"_stored_{k}"]) for k in keys]
    return batch.join(s, cond, "left_anti")


def insert_if_absent(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    near: str | None = None,
) -> DataFrame:
    """Rows to append: the first incoming row per key not already stored.

    The result is lazy and reads ``stored``; write it once and do not reuse
    it after the append, when it would be evaluated against the new rows.
    With ``near``, rows that share that key column are kept together, as in :func:`first_per_key`.
    """
    if near:
        return first_per_key(absent_keys(incoming, stored, keys), keys, order_by, near)
    return absent_keys(first_per_key(incoming, keys, order_by), stored, keys)
