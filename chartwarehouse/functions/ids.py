"""Stable surrogate ids computed from natural keys.

An id is the first 60 bits of the MD5 of the key text, read as a positive
BIGINT. It needs no sequence, global sort or coordination between writers, so
every executor can assign ids independently and a rerun gives the same ids.
Collisions are possible (about n^2 / 2^61 for n members), so loads check that
no id maps to two keys before they write.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_id(*key: Column | str) -> Column:
    """Id of a natural key of one or more columns.

    Columns are joined with ``|``; a song key is its title, ``|`` and its
    integer duration, which is unambiguous because the duration has no ``|``.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in key]
    text = cols[0] if len(cols) == 1 else F.concat_ws("|", *[c.cast("string") for c in cols])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
