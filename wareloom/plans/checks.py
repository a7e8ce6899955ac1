"""Warehouse checks: declared constraints as queries, and replay comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.operators.quality import union_all


@dataclass(frozen=True)
class Constraint:
    table: str
    kind: str  # 'unique', 'not_null' or 'foreign_key'
    columns: tuple[str, ...]
    parent: tuple[str, str] | None = None  # (parent table, parent column)


DIM_DATE_COLUMNS = (
    "date_id", "date", "year", "quarter", "month", "day", "iso_year", "iso_week", "day_of_week", "day_name",
    "is_weekend",
)
FACT_COLUMNS = ("usage_id", "tenant_sk", "user_sk", "feature_sk", "date_id", "used_at", "duration_sec")


def _nn(table: str, *cols: str) -> list[Constraint]:
    return [Constraint(table, "not_null", (c,)) for c in cols]


# The warehouse's declared keys: primary and unique keys, not-null columns
# and the fact's foreign keys.
WAREHOUSE_CONSTRAINTS: tuple[Constraint, ...] = (
    Constraint("dim_tenant", "unique", ("tenant_sk",)),
    Constraint("dim_tenant", "unique", ("tenant_id",)),
    *_nn("dim_tenant", "tenant_sk", "tenant_id", "updated_at"),
    Constraint("dim_feature", "unique", ("feature_sk",)),
    Constraint("dim_feature", "unique", ("feature_id",)),
    *_nn("dim_feature", "feature_sk", "feature_id", "name", "category"),
    Constraint("dim_date", "unique", ("date_id",)),
    Constraint("dim_date", "unique", ("date",)),
    *_nn("dim_date", *DIM_DATE_COLUMNS),
    Constraint("dim_user", "unique", ("user_sk",)),
    Constraint("dim_user", "unique", ("user_id", "valid_from")),
    *_nn("dim_user", "user_sk", "user_id", "role", "valid_from", "is_current", "scd_hash"),
    Constraint("fact_feature_usage", "unique", ("usage_id",)),
    *_nn("fact_feature_usage", *FACT_COLUMNS),
    Constraint("fact_feature_usage", "foreign_key", ("tenant_sk",), ("dim_tenant", "tenant_sk")),
    Constraint("fact_feature_usage", "foreign_key", ("user_sk",), ("dim_user", "user_sk")),
    Constraint("fact_feature_usage", "foreign_key", ("feature_sk",), ("dim_feature", "feature_sk")),
    Constraint("fact_feature_usage", "foreign_key", ("date_id",), ("dim_date", "date_id")),
)


def _violations(tables: dict[str, DataFrame], c: Constraint) -> DataFrame:
    df = tables[c.table]
    cols = list(c.columns)
    if c.kind == "unique":
        nonnull = df
        for col in cols:
            nonnull = nonnull.where(F.col(col).isNotNull())
        counted = nonnull.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        v = counted.where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("v"))
    else:
        ptable, pcol = c.parent
        parent = tables[ptable].select(F.col(pcol).alias("_p")).distinct()
        rows = df.where(F.col(cols[0]).isNotNull())
        v = rows.join(parent, F.col(cols[0]) == F.col("_p"), "left_anti").agg(F.count(F.lit(1)).alias("v"))
    return v.select(
        F.lit(c.table).alias("table_name"),
        F.lit(c.kind).alias("constraint_type"),
        F.lit(",".join(cols)).alias("columns_checked"),
        F.col("v").cast("long").alias("violations"),
    )


def constraint_check(
    tables: dict[str, DataFrame], constraints: Sequence[Constraint] = WAREHOUSE_CONSTRAINTS
) -> DataFrame:
    """One row per constraint with its number of violating rows.

    All not-null columns of a table are counted in one scan of it.
    """
    filled: dict[str, list[str]] = {}
    for c in constraints:
        if c.kind == "not_null":
            filled.setdefault(c.table, []).extend(c.columns)
    parts = [_violations(tables, c) for c in constraints if c.kind != "not_null"]
    return union_all(parts + [_null_counts(table, tables[table], cols) for table, cols in filled.items()])


def _null_counts(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    pairs = F.array(*[F.struct(F.lit(c).alias("columns_checked"), F.col(c).alias("violations")) for c in columns])
    return counts.select(F.inline(pairs)).select(
        F.lit(table).alias("table_name"), F.lit("not_null").alias("constraint_type"), "columns_checked", "violations"
    )


# Natural keys used to compare two states of each warehouse table.
NATURAL_KEYS = {
    "dim_tenant": ("tenant_id",),
    "dim_feature": ("feature_id",),
    "dim_date": ("date_id",),
    "dim_user": ("user_id", "valid_from"),
    "fact_feature_usage": ("usage_id",),
}

# Columns left out of the comparison: refreshed on every load by design.
IGNORED = {"dim_tenant": ("updated_at",)}


def compare_states(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Rows added, removed and changed per table between two states.

    Rows are matched on the natural key; a matched row counts as changed when
    any other column (surrogate keys included) differs, NULLs comparing equal.
    """
    return union_all([compare_table(table, before[table], after[table]) for table in NATURAL_KEYS])


def compare_table(table: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """The row of :func:`compare_states` for one table."""
    keys, ignore = NATURAL_KEYS[table], IGNORED.get(table, ())
    values = [c for c in before.columns if c not in keys and c not in ignore]
    old = before.select(*keys, F.struct(*values).alias("_b"), F.lit(True).alias("_in_b"))
    new = after.select(*keys, F.struct(*values).alias("_a"), F.lit(True).alias("_in_a"))
    changed = F.col("_in_a") & F.col("_in_b") & ~F.col("_a").eqNullSafe(F.col("_b"))
    return old.join(new, list(keys), "full_outer").agg(
        F.count_if(F.col("_in_b").isNull()).cast("long").alias("rows_added"),
        F.count_if(F.col("_in_a").isNull()).cast("long").alias("rows_removed"),
        F.count_if(changed).cast("long").alias("rows_changed"),
    ).select(F.lit(table).alias("table_name"), "rows_added", "rows_removed", "rows_changed")
