"""Writing library tables: create, keyed insert and update by rewrite.

Plain Parquet has no transactions, so every write here is shaped to leave a
readable table when it stops part way:

* :func:`create_tables` writes empty tables only where none exist.
* :func:`insert_if_absent` appends only rows whose key is new. Appends go
  through Spark's commit protocol, and rerunning one is harmless because
  keys already stored are filtered out again.
* :func:`update_where` writes the changed table to a folder of its own and
  then publishes it with a pointer file. Nothing is moved or removed, so
  readers keep what they opened, and an update that stops changes nothing.

Inserts and updates of one table must not run at the same time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.library import latest_version, pointer_path, read_folder, read_table, table_path, versions_path
from crateflow.operators.first_wins import first_per_key
from crateflow.sources import files


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the five empty tables under ``root``; existing ones are left alone."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        if not files.path_exists(spark, latest_version(spark, root, name)[1]):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(table_path(root, name))


def copy_tables(spark: SparkSession, src_root: str, dst_root: str, tables: list[str] | None = None) -> None:
    """Copy the library tables that exist to another root."""
    for name in tables or list(schemas.TABLE_SCHEMAS):
        _, folder = latest_version(spark, src_root, name)
        if not files.path_exists(spark, folder):
            continue
        read_folder(spark, folder, name).write.mode("errorifexists").parquet(table_path(dst_root, name))


def new_rows_for(rows: DataFrame, stored: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Rows of ``rows`` that a first-write-wins insert adds to ``stored``.

    Per fully non-null key the earliest row by ``order_by`` is a candidate,
    and it is kept only when ``stored`` lacks the key. Rows with a null key
    never conflict, so every one of them is added.
    """
    has_key = None
    for k in keys:
        cond = F.col(k).isNotNull()
        has_key = cond if has_key is None else has_key & cond
    keyed = rows.filter(has_key)
    # Split off null keys: a filter on ``row_number() == 1`` alone lets Spark
    # cut each group to its first row before the shuffle.
    firsts = first_per_key(keyed, keys, order_by)
    stored_keys = stored.select(*keys).filter(has_key)
    fresh = firsts.join(stored_keys, keys, "left_anti")
    nulls = rows.filter(~has_key)
    return fresh.unionByName(nulls)


def new_table_rows(table: str, rows: DataFrame, stored: DataFrame, order_by: list[Column]) -> DataFrame:
    """The rows that an insert adds to ``table``, in its columns."""
    columns, keys = schemas.TABLE_SCHEMAS[table].names, list(schemas.PRIMARY_KEYS[table])
    if set(columns) == set(keys):  # rows with equal keys are equal, so it does not matter which came first
        rows, order_by = rows.select(*keys), [F.col(keys[0])]
    return new_rows_for(rows, stored, keys, order_by).select(*columns)


def insert_if_absent(
    spark: SparkSession,
    rows: DataFrame,
    root: str,
    table: str,
    order_by: list[Column],
    known_new: bool = False,
) -> int | None:
    """Append to ``table`` the rows whose primary key it does not hold yet.

    The earliest row by ``order_by`` wins among incoming rows and stored rows
    beat incoming ones. Returns nothing; the table is reopened by readers.
    With ``known_new`` the caller has made sure that the rows are just those to
    add, so they are appended as they are.
    """
    _, folder = latest_version(spark, root, table)
    if known_new:
        out = rows.select(*schemas.TABLE_SCHEMAS[table].names)
    else:
        out = new_table_rows(table, rows, read_folder(spark, folder, table), order_by)
    out.write.mode("append").parquet(folder)
    return None


def publish_version(
    spark: SparkSession, root: str, table: str, rows: DataFrame, after: int, name: str | None = None
) -> None:
    """Make ``rows`` the table's version after number ``after``; they may read that version.

    ``name`` is the version's folder, which must be new; by default it gets one of its own.

    The pointer is written under another name and renamed, so readers see it
    whole or not at all. Raises if another update came first.
    """
    name = name or f"rows-{uuid.uuid4().hex}"
    rows.select(*schemas.TABLE_SCHEMAS[table].names).write.parquet(f"{versions_path(root, table)}/{name}")
    pointer, draft = pointer_path(root, table, after + 1), f"{versions_path(root, table)}/{name}.draft"
    files.write_text(spark, draft, name)
    if not files.path_exists(spark, pointer):
        files.rename(spark, draft, pointer)
    if files.read_text(spark, pointer) != name:
        raise RuntimeError(f"{table} was updated by another job in the meantime; run the update again")


def update_where(
    spark: SparkSession, root: str, table: str, assignments: dict[str, Column], predicate: Column
) -> DataFrame:
    """Durably set columns on rows where ``predicate`` is true; return the reopened table.

    A projection over all rows with no shuffle, written through
    :func:`publish_version`. Rows where the predicate is false or null are
    unchanged.
    """
    number, folder = latest_version(spark, root, table)
    hit = F.coalesce(predicate, F.lit(False))
    updated = read_folder(spark, folder, table).withColumns(
        {c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()}
    )
    publish_version(spark, root, table, updated, after=number)
    return read_table(spark, root, table)
