"""Profile of every staged column, to see new defects before a rule exists."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILED_TABLES = (
    "tenant_rows", "user_rows", "feature_rows", "usage_rows", "mobile_usage_rows", "crm_export_rows",
    "partner_tenant_rows", "partner_user_rows", "partner_usage_rows",
)


def staging_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact counts per table, batch_date and column of ``tables`` (name to rows).

    ``staged_rows``, ``nulls`` and ``blanks`` (empty text or spaces only) count rows;
    ``distinct_values`` counts the batch's different values and ``new_values`` those
    that no earlier batch of the column held.  An empty table has no rows here.

    Equal values of a batch are counted before they are shuffled, so a frequent value
    or a column full of NULLs costs one row per task.
    """
    cells = reduce(DataFrame.unionByName, [_cells(name, rows) for name, rows in tables.items()])
    column = ["table_name", "column_name"]
    values = cells.groupBy(*column, "value", "batch_date").agg(F.count(F.lit(1)).alias("n"))
    # One row per batch that holds the value.
    earliest = F.min("batch_date").over(Window.partitionBy(*column, "value"))
    n = F.col("n")
    return (
        values.withColumn("is_new", earliest == F.col("batch_date"))
        .groupBy("table_name", "batch_date", "column_name")
        .agg(
            F.sum(n).alias("staged_rows"),
            F.sum(F.when(F.col("value").isNull(), n).otherwise(0)).alias("nulls"),
            F.sum(F.when(F.trim("value") == "", n).otherwise(0)).alias("blanks"),
            F.count("value").alias("distinct_values"),
            F.count(F.when(F.col("is_new"), F.col("value"))).alias("new_values"),
        )
    )


def _cells(name: str, rows: DataFrame) -> DataFrame:
    """One row per staged value, as text; text of equal length and bytes means equal values."""
    cells = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in rows.columns if c != "batch_date"
    ]
    return rows.select(F.lit(name).alias("table_name"), "batch_date", F.inline(F.array(*cells)))


def _cells_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, batch_date, column_name, value
FROM (SELECT batch_date, CAST(COLUMNS(* EXCLUDE (batch_date)) AS VARCHAR) FROM {name})
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (batch_date))))"""


# DuckDB SQL for the profile over views of the raw tables.
STAGING_PROFILE_SQL = f"""
WITH cells AS ({" UNION ALL ".join(_cells_sql(name) for name in PROFILED_TABLES)}
), firsts AS (
  SELECT table_name, column_name, first_date AS batch_date, count(*) AS new_values
  FROM (SELECT table_name, column_name, value, min(batch_date) AS first_date FROM cells
        WHERE value IS NOT NULL GROUP BY ALL)
  GROUP BY ALL
)
SELECT table_name, batch_date, column_name, count(*) AS staged_rows, count(*) - count(value) AS nulls,
       count(*) FILTER (WHERE trim(value, ' ') = '') AS blanks, count(DISTINCT value) AS distinct_values,
       coalesce(any_value(new_values), 0) AS new_values
FROM cells LEFT JOIN firsts USING (table_name, column_name, batch_date)
GROUP BY table_name, batch_date, column_name
"""
