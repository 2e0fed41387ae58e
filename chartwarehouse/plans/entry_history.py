"""Keep every version of the chart entries, where the operational load keeps the first only.

All staged rows are kept in a log, since a version that a late row splits cannot be
told from the stored versions alone. The history of a date is always built from
its whole log, so rows may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwarehouse.operators.inserts import insert_if_absent
from chartwarehouse.operators.versions import entry_versions
from chartwarehouse.plans.ods import stored_for_dates
from chartwarehouse.schemas import ENTRY_HISTORY, STAGED_ENTRIES
from chartwarehouse.sources.tables import Warehouse


def add_to_history(wh: Warehouse, staged: DataFrame) -> None:
    """Add staged rows to the log, and build the history of their dates anew.

    Rows without a chart date are left out. A call that stopped is made good by the next one with the same rows.
    """
    rows = staged.where(F.col("source_date").isNotNull())
    dates = sorted(row[0] for row in rows.select("source_date").distinct().collect())
    if not dates:
        return
    known = stored_for_dates(wh, STAGED_ENTRIES.name, "source_date", dates)
    new = insert_if_absent(rows, known, STAGED_ENTRIES.key, (), near="source_date")
    wh.append(new, STAGED_ENTRIES.name, gathered=True)
    log = stored_for_dates(wh, STAGED_ENTRIES.name, "source_date", dates)
    wh.replace_partitions(entry_versions(log), ENTRY_HISTORY.name, gathered=True)
