"""Row-level table changes expressed as new DataFrames.

Parquet tables have no in-place UPDATE or DELETE, so each change returns the table's
new content; publishing it is a separate, atomic step (see stationlake.sinks.tables).
Predicates and assignments are SQL expression text or Columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _expr(e: Column | str) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def select_where(table: DataFrame, columns: list[str], condition: Column | str) -> DataFrame:
    """Chosen columns of the rows where the condition is true (null counts as false)."""
    return table.where(_expr(condition)).select(*[_expr(c) for c in columns])


def update_where(table: DataFrame, assignments: dict[str, Column | str],
                 condition: Column | str) -> DataFrame:
    """Assign new values on matching rows; every assignment reads the row as it was.

    All assignments happen in one projection, so `a = b, b = a` swaps. Rows where the
    condition is null are unchanged; column types are kept.
    """
    cond = F.coalesce(_expr(condition), F.lit(False))
    dtypes = dict(table.dtypes)
    out = []
    for name in table.columns:
        if name in assignments:
            new = _expr(assignments[name]).cast(dtypes[name])
            out.append(F.when(cond, new).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return table.select(*out)


def insert_values(table: DataFrame, values: dict[str, object]) -> DataFrame:
    """Add one row of literal values in the named columns; the other columns are null."""
    dtypes = dict(table.dtypes)
    row = table.sparkSession.range(1).select(*[
        (F.lit(values[name]) if name in values else F.lit(None)).cast(dtypes[name]).alias(name)
        for name in table.columns
    ])
    return table.unionByName(row)


def delete_where(table: DataFrame, condition: Column | str) -> DataFrame:
    """Remove rows where the condition is true; rows where it is null stay."""
    return table.where(~F.coalesce(_expr(condition), F.lit(False)))


def add_column(table: DataFrame, name: str, dtype: str) -> DataFrame:
    """Add a nullable column unless the table already has it (a rerun does not fail)."""
    if name in table.columns:
        return table
    return table.withColumn(name, F.lit(None).cast(dtype))


def update_from(table: DataFrame, lookup: DataFrame, key: list[str], column: str) -> DataFrame:
    """Set `column` from a keyed lookup; rows without a match keep their value.

    The lookup must hold at most one row per key.
    """
    marked = lookup.select(*key, F.col(column).alias("_new"), F.lit(True).alias("_hit"))
    joined = table.join(marked, key, "left")
    return joined.select(*[
        F.when(F.col("_hit"), F.col("_new")).otherwise(F.col(c)).alias(c) if c == column else F.col(c)
        for c in table.columns
    ])
