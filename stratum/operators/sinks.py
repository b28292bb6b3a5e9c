"""Writing stored tables: replace from a query, or append a query's rows.

A stored table is an unpartitioned Parquet table in the session catalog whose
files sit in a version folder ``<database location>/<table>/v-<id>``.

Replacing writes the new rows into a fresh version folder first and only then
points the table at it (``ALTER TABLE ... SET LOCATION``), so

* a write that fails (for example on a malformed landing line) leaves the old
  table as it was;
* readers see either the old rows or the new ones, never a missing table;
* the job itself is an ordinary file write, split as finely as its input.

A replace whose schema differs from the stored one has to drop and recreate
the table; the new data is complete before the drop, so the gap is a single
catalog call.  Superseded version folders are left in place for the lake's
retention policy to remove; nothing here deletes data it did not just write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stratum.session import fresh_dir, unique_name


def _split(name: str) -> tuple[str | None, str]:
    if "." in name:
        db, table = name.split(".", 1)
        return db, table
    return None, name


def table_root(spark: SparkSession, name: str) -> str:
    """Folder under which a table's version folders live."""
    db, table = _split(name)
    database = spark.catalog.getDatabase(db or spark.catalog.currentDatabase())
    return f"{database.locationUri.rstrip('/')}/{table}"


def table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def columns_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Create or replace table ``name`` with the rows of ``df``.

    Earlier rows and schema are discarded.  Returns the table.
    """
    spark = df.sparkSession
    location = f"{table_root(spark, name)}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(location)
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} ({columns_ddl(df)}) USING parquet LOCATION '{location}'")
    elif _same_schema(spark.table(name), df):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE {name}")
        spark.sql(f"CREATE TABLE {name} ({columns_ddl(df)}) USING parquet LOCATION '{location}'")
    return spark.table(name)


def append_table(df: DataFrame, name: str) -> DataFrame:
    """Append the rows of ``df`` to table ``name``, binding columns by position.

    Nothing is deduplicated: appending the same rows twice stores them twice.
    The new files become visible only when the write job commits, so a failed
    append adds nothing.
    """
    df.write.insertInto(name)
    df.sparkSession.catalog.refreshTable(name)
    return df.sparkSession.table(name)


def _same_schema(a: DataFrame, b: DataFrame) -> bool:
    left = [(f.name.lower(), f.dataType) for f in a.schema.fields]
    right = [(f.name.lower(), f.dataType) for f in b.schema.fields]
    return left == right


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create ``database`` if it does not exist; ``location`` only applies on creation."""
    if not spark.catalog.databaseExists(database):
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    return database


def job_table(spark: SparkSession, name: str) -> str:
    """The full name of a table in a new database of its own, below the session's shared folder."""
    database = ensure_database(spark, unique_name("curated"), fresh_dir(spark, "db-curated"))
    return f"{database}.{name}"
