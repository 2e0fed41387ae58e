"""Intermediate results kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from chartwarehouse.session import new_run_dir


def stored(rows: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a new shared folder and read them back.

    Later steps then start from files that outlive any executor, and nothing
    upstream runs twice. ``compression`` is the session's if none is given.
    """
    path = new_run_dir(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name
