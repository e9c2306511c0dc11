"""Enforcement of the declared keys: a clean copy of a library, and the rows that did not fit.

Tables go from parents to children, so a row that points at a removed parent is
removed too. Within a table equal rows are counted first. After that every
comparison is between different rows, and no task meets all copies of one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crateflow import schemas
from crateflow.library import Library, read_folder, table_path
from crateflow.session import stored


def judged_rows(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The different rows of ``table`` with ``outcome`` and ``row_count``, how many of them share it.

    ``parents`` holds the kept rows of the tables that this one refers to. The
    first reason that applies counts: ``null_key``, ``missing_parent``,
    ``duplicate_key``; other rows are ``kept``. Of rows with one key the smallest
    stays, compared column by column with nulls first.
    """
    columns, keys = rows.columns, schemas.PRIMARY_KEYS[table]
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count"))
    orphan = F.lit(False)
    for n, (child, column, parent, key) in enumerate(schemas.FOREIGN_KEYS):
        if child == table:
            known = parents[parent].select(F.col(key).alias(column), F.lit(True).alias(f"known{n}"))
            counted = counted.join(known, column, "left")
            orphan = orphan | (F.col(column).isNotNull() & F.col(f"known{n}").isNull())
    no_key = reduce(Column.__or__, [F.col(k).isNull() for k in keys])
    reason = F.when(no_key, "null_key").when(orphan, "missing_parent")
    counted = stored(counted.select(*columns, "row_count", reason.alias("reason")), f"judged-{table}")
    row = F.struct(*columns)
    first = counted.filter("reason is null").groupBy(*keys).agg(F.min(row).alias("first")).select("first.*", F.lit(True).alias("smallest"))
    a, b = counted.alias("a"), first.alias("b")
    # Compared in all columns: rows that share a key stay spread over the tasks.
    same = reduce(Column.__and__, [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in columns])
    joined = a.join(b, same, "left").select("a.*", "smallest")

    def outcome(name: Column, rows: Column) -> Column:
        return F.struct(name.alias("outcome"), rows.alias("row_count"))

    one, total = F.lit(1).cast("long"), F.col("row_count")
    twice = F.lit("duplicate_key")
    parts = (
        F.when(F.col("reason").isNotNull(), F.array(outcome(F.col("reason"), total)))
        .when(F.col("smallest"), F.array(outcome(F.lit("kept"), one), outcome(twice, total - 1)))
        .otherwise(F.array(outcome(twice, total)))
    )
    return joined.select(*columns, F.inline(parts)).filter("row_count > 0")


def enforce_constraints(library: Library, out: str) -> DataFrame:
    """Write a library free of key violations to ``out``; rows per table and outcome.

    ``<out>/<table>.parquet`` holds the kept rows, unchanged, and
    ``<out>/set_aside/<table>.parquet`` the others with ``outcome``, the reason,
    and ``row_count``, how often the row was there. A null foreign key is no
    violation. Applied to its own result, this keeps every row.
    """
    spark = library.tracks.sparkSession
    kept: dict[str, DataFrame] = {}
    reports = []
    for table in schemas.WRITE_ORDER:
        columns = schemas.TABLE_SCHEMAS[table].names
        judged = stored(judged_rows(library.table(table), table, kept), f"outcomes-{table}")
        judged.filter("outcome = 'kept'").select(*columns).write.parquet(table_path(out, table))
        judged.filter("outcome <> 'kept'").write.parquet(table_path(f"{out}/set_aside", table))
        kept[table] = read_folder(spark, table_path(out, table), table)
        reports.append(judged.groupBy("outcome").agg(F.sum("row_count").alias("row_count")).select(F.lit(table).alias("table_name"), "outcome", "row_count"))
    return reduce(DataFrame.unionByName, reports)


# ------------------------------------------------ reference statement (DuckDB)


def _enforce_sql() -> str:
    parts, rows = [], []
    for table in schemas.WRITE_ORDER:
        columns, keys = schemas.TABLE_SCHEMAS[table].names, schemas.PRIMARY_KEYS[table]
        no_key = " OR ".join(f"t.{k} IS NULL" for k in keys)
        orphan = " OR ".join(
            f"(t.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM j_{parent} p WHERE p.outcome = 'kept' AND p.{key} = t.{c}))"
            for child, c, parent, key in schemas.FOREIGN_KEYS
            if child == table
        )
        order = ", ".join(f"{c} ASC NULLS FIRST" for c in columns)
        parts.append(f"""r_{table} AS MATERIALIZED (
  SELECT t.*, CASE WHEN {no_key} THEN 'null_key' WHEN {orphan or "false"} THEN 'missing_parent' END AS reason FROM {table} t),
j_{table} AS MATERIALIZED (
  SELECT *, CASE WHEN reason IS NOT NULL THEN reason
    WHEN row_number() OVER (PARTITION BY reason, {", ".join(keys)} ORDER BY {order}) = 1 THEN 'kept' ELSE 'duplicate_key' END AS outcome
  FROM r_{table})""")
        rows.append(f"SELECT '{table}' AS table_name, outcome, count(*)::BIGINT AS row_count FROM j_{table} GROUP BY outcome")
    return "WITH " + ", ".join(parts) + " " + " UNION ALL ".join(rows)


ENFORCE_CONSTRAINTS_SQL = _enforce_sql()
