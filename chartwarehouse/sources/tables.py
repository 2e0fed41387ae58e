"""Warehouse tables stored as Parquet under one root folder.

``Warehouse(spark, root)`` maps a table name such as ``dds.dim_artist`` to
``<root>/dds/dim_artist`` and reads it with its declared schema, so a table
that has never been written reads as empty instead of failing. Date-keyed
tables are partitioned by their date column, so date filters prune files.

Named tables in Spark's catalog (``save_table`` / ``read_table``) and the
set-based merge of :func:`merge_if_absent` serve callers that address tables
by name, as a relational warehouse does.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chartwarehouse.schemas import TABLES, TableSpec


def _missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


class Warehouse:
    """Parquet tables under ``root``, read with declared schemas."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def spec(self, name: str) -> TableSpec:
        return TABLES[name]

    def path(self, name: str) -> str:
        schema, table = name.split(".")
        return f"{self.root}/{schema}/{table}"

    def empty(self, name: str) -> DataFrame:
        """No rows, in a form that Spark's optimizer knows to be empty, so that joins with it fall away."""
        return self.spark.createDataFrame([], self.spec(name).schema).limit(0)

    def read(self, name: str) -> DataFrame:
        """The table's rows; an absent table reads as empty."""
        spec = self.spec(name)
        try:
            df = self.spark.read.schema(spec.schema).parquet(self.path(name))
        except AnalysisException as err:
            if _missing_path(err):
                return self.empty(name)
            raise
        return df.select(*spec.columns)

    def read_day(self, name: str, day: date) -> DataFrame:
        """The rows of one date of a table partitioned by date; only its folder is listed."""
        spec = self.spec(name)
        folder = f"{self.path(name)}/{spec.partition_by[0]}={day.isoformat()}"
        try:
            df = self.spark.read.schema(spec.schema).option("basePath", self.path(name)).parquet(folder)
        except AnalysisException as err:
            if _missing_path(err):
                return self.empty(name)
            raise
        return df.select(*spec.columns)

    def _rows_for_write(self, df: DataFrame, spec: TableSpec, gathered: bool = False) -> DataFrame:
        """Rows in the table's column order, rebalanced on its partition columns.

        Without it, every task of the upstream shuffle would write one file per
        date it holds. The rebalance lets adaptive execution gather a small
        date into one file and split a very large date over several tasks. Rows that
        are ``gathered``, each task holding a range of dates, are written as they are.
        """
        rows = df.select(*spec.columns)
        return rows.hint("rebalance", *spec.partition_by) if spec.partition_by and not gathered else rows

    def append(self, df: DataFrame, name: str, gathered: bool = False) -> None:
        """Append rows, by column name, partitioned as the table declares."""
        spec = self.spec(name)
        writer = self._rows_for_write(df, spec, gathered).write.mode("append")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, gathered: bool = False) -> None:
        """Replace the partitions that ``df`` holds rows for; other partitions stay.

        A date with no rows in ``df`` keeps its stored rows.
        """
        spec = self.spec(name)
        (
            self._rows_for_write(df, spec, gathered)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*spec.partition_by)
            .parquet(self.path(name))
        )

    def seed(self, df: DataFrame, name: str, gathered: bool = False) -> None:
        """Store ``df`` as the table's whole content (used to set up stored state)."""
        spec = self.spec(name)
        writer = self._rows_for_write(df, spec, gathered).write.mode("overwrite")
        if spec.partition_by:
            writer = writer.partitionBy(*spec.partition_by)
        writer.parquet(self.path(name))


def save_table(df: DataFrame, name: str, location: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the catalog table ``name`` stored at ``location``.

    The table is created on first use, as an external Parquet table.
    """
    writer = df.write.mode("append").format("parquet").option("path", location)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by name."""
    return spark.table(name)


def merge_if_absent_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str]) -> str:
    """One set-based statement inserting staged rows whose key the target lacks."""
    cols = ", ".join(f"s.{c}" for c in columns)
    match = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    return (
        f"INSERT INTO {target} ({', '.join(columns)}) SELECT {cols} FROM {staging} s "
        f"WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {match})"
    )


def register_jdbc_catalog(spark: SparkSession, catalog: str, url: str, driver: str | None = None) -> None:
    """Make the relational database at ``url`` addressable as ``<catalog>.<schema>.<table>``.

    Uses Spark's JDBC table catalog, so tables of the database can be
    created, scanned, appended to and dropped with plain Spark SQL. Credentials
    belong in the URL's properties or the cluster's secret store, never in code.
    """
    prefix = f"spark.sql.catalog.{catalog}"
    spark.conf.set(prefix, "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"{prefix}.url", url)
    if driver:
        spark.conf.set(f"{prefix}.driver", driver)


def merge_if_absent(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    keys: Sequence[str],
    staging: str,
    staging_location: str | None = None,
) -> None:
    """Merge new rows into the named table ``target`` through a staging table.

    Incoming rows are written to ``staging``, one ``INSERT ... WHERE NOT EXISTS``
    adds those whose key is absent, and the staging table is dropped. Stored
    rows are never touched, so running it twice gives the same table.

    ``target`` may live in the session catalog (give ``staging_location``, the
    folder of the staging table's files) or in a JDBC catalog from
    :func:`register_jdbc_catalog` (leave it out: the staging table is created
    in the database next to the target). Keys compare byte-exact.
    """
    columns = spark.table(target).columns
    rows = incoming.select(*columns)
    if staging_location is None:
        rows.writeTo(staging).create()
    else:
        rows.write.mode("overwrite").format("parquet").option("path", staging_location).saveAsTable(staging)
    try:
        spark.sql(merge_if_absent_statement(target, staging, columns, keys))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {staging}")
