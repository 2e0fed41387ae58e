"""Loads into the operational table ``ods.daily_data``.

The first row per (song_rank, source_date, country) wins and stored rows are
never replaced, so a rerun, or a rerun of any subset, changes nothing. The
stored side of the anti join is pruned to the loaded dates when they are known.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwarehouse.functions import date_from_key
from chartwarehouse.operators.flatten import flatten_loadable, parse_documents, unloadable_documents
from chartwarehouse.operators.inserts import insert_if_absent
from chartwarehouse.schemas import ODS_DAILY_DATA, QUARANTINE_DOCUMENTS, STAGED_ORDER
from chartwarehouse.sources.raw_store import list_raw, read_raw
from chartwarehouse.sources.tables import Warehouse


def stored_for_dates(wh: Warehouse, name: str, column: str, dates: Sequence[date] | None) -> DataFrame:
    """A stored table, restricted to ``dates`` (partition pruning) when given."""
    if dates is not None and len(dates) == 1 and wh.spec(name).partition_by == (column,):
        return wh.read_day(name, dates[0])
    df = wh.read(name)
    return df if dates is None else df.where(F.col(column).isin(list(dates)))


def load_ods(
    wh: Warehouse,
    rows: DataFrame,
    order_by: Sequence[str] = STAGED_ORDER,
    dates: Sequence[date] | None = None,
) -> None:
    """Insert flat chart rows into the operational table, first row per key winning."""
    stored = stored_for_dates(wh, ODS_DAILY_DATA.name, "source_date", dates)
    wh.append(insert_if_absent(rows, stored, ODS_DAILY_DATA.key, order_by), ODS_DAILY_DATA.name)


def quarantine_documents(wh: Warehouse, parsed: DataFrame) -> None:
    """Record the keys of documents that cannot be loaded, with the reason; those recorded before stay as they are."""
    bad = unloadable_documents(parsed).withColumn("quarantined_at", F.current_timestamp())
    known = wh.read(QUARANTINE_DOCUMENTS.name)
    wh.append(insert_if_absent(bad, known, QUARANTINE_DOCUMENTS.key, ("reason",)), QUARANTINE_DOCUMENTS.name)


def load_documents(
    wh: Warehouse,
    documents: DataFrame,
    order_by: Sequence[str] = ("object_key", "pos"),
    keep: tuple[str, ...] = (),
    dates: Sequence[date] | None = None,
) -> int:
    """Validate, quarantine, flatten and load ``(object_key, body, *keep)`` documents.

    Returns how many of them cannot be loaded.

    The parsed documents are kept on disk for the two writes that read them, since the
    tasks that parse need the memory; a lost executor's share is recomputed from the lineage.
    """
    parsed = parse_documents(documents).persist(StorageLevel.DISK_ONLY)
    try:
        unloadable = unloadable_documents(parsed).count()
        if unloadable:
            quarantine_documents(wh, parsed)
        load_ods(wh, flatten_loadable(parsed, keep=keep), order_by, dates)
        return unloadable
    finally:
        parsed.unpersist()


def load_ods_from_raw(spark, raw_root: str, wh: Warehouse, dates: Sequence[date] | None = None) -> int:
    """List and read the dates' raw objects, or all, and load them into the operational table.

    Returns how many of them cannot be loaded.

    Within the load, the earliest element in (object key, array position)
    order wins. Absent dates load nothing.
    """
    return load_documents(wh, read_raw(spark, raw_root, dates), dates=dates)


def reload_document_versions(wh: Warehouse, versions: DataFrame) -> None:
    """Load every stored version ``(object_key, landed_at, body)`` in landing order.

    Loading versions one after another, each inserting only absent keys, ends
    in the same table as one load where the earliest (landed_at, object_key,
    array position) row per key wins, so the versions load in one pass.
    Identical repeated versions give identical rows, of which one loads.
    """
    load_documents(
        wh,
        versions.select("object_key", "landed_at", "body"),
        order_by=("landed_at", "object_key", "pos"),
        keep=("landed_at",),
    )


def day_fingerprints(wh: Warehouse, dates: Sequence[date] | None = None) -> dict[date, tuple]:
    """Per chart date of the operational table, its number of rows and the sum of their hashes."""
    columns = ODS_DAILY_DATA.columns
    days = stored_for_dates(wh, ODS_DAILY_DATA.name, "source_date", dates).groupBy("source_date").agg(
        F.count(F.lit(1)), F.sum(F.xxhash64(*columns).cast("decimal(38,0)"))
    )
    return {day: (n, hashes) for day, n, hashes in days.collect()}


def load_ods_by_date(spark: SparkSession, raw_root: str, wh: Warehouse) -> DataFrame:
    """Load the raw store one chart date at a time, oldest first, and tell what each load did.

    Per date: its objects, those that cannot be loaded, the rows added and the
    rows of the whole table right after. Fails if a load changed rows of another
    date. Only figures per date reach the driver, so they are bounded by the calendar.
    """
    day = date_from_key("object_key")
    objects = list_raw(spark, raw_root).groupBy(day.alias("day")).count().where("day is not null").collect()
    expected, log = day_fingerprints(wh), []
    for chart_date, documents in sorted(objects):
        unloadable = load_ods_from_raw(spark, raw_root, wh, [chart_date])
        before, _ = expected.get(chart_date, (0, None))
        expected |= day_fingerprints(wh, [chart_date])
        after, _ = expected.get(chart_date, (0, None))
        log.append((chart_date, documents, unloadable, after - before, sum(n for n, _ in expected.values())))
    if day_fingerprints(wh) != expected:
        raise RuntimeError("the load of one date changed rows of another")
    return spark.createDataFrame(
        log, "source_date DATE, documents BIGINT, unloadable BIGINT, rows_added BIGINT, table_rows BIGINT"
    )
