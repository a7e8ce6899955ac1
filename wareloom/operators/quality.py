"""Data-quality rules that log rows into the shared quarantine shape.

Rules only log: they return reject rows and never filter the input.  Every
reject carries the run id, the source table, a reason, a severity, the record
key as text and the whole staged row as a JSON object with NULL fields kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.functions.columns import ntz_literal, payload_json, payload_sql

# Severity labels of the quarantine table.
ERROR = "error"
WARN = "warn"

# Text logged as the key of a usage row whose usage_id is NULL.
NULL_KEY_TEXT = "(null)"


def quarantine_rows(
    df: DataFrame,
    source_table: str,
    reason: str | Column,
    severity: str,
    record_pk: Column,
    payload_columns: Sequence[str],
    run_id: str,
    rejected_at,
) -> DataFrame:
    """Project rows of ``df`` into the reject shape."""
    reason_col = reason if isinstance(reason, Column) else F.lit(reason)
    return df.select(
        F.lit(run_id).cast("string").alias("run_id"),
        F.lit(source_table).alias("source_table"),
        reason_col.cast("string").alias("reject_reason"),
        F.lit(severity).alias("reject_severity"),
        record_pk.cast("string").alias("record_pk"),
        payload_json(payload_columns).alias("record_payload"),
        ntz_literal(rejected_at).alias("rejected_at"),
    )


def null_key(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL, every copy."""
    return df.where(F.col(key).isNull())


def orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Rows whose non-NULL ``key`` matches no ``parent_key`` of ``parent``."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return df.where(F.col(key).isNotNull()).join(
        parents, F.col(key) == F.col("_parent_key"), "left_anti"
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """``unionByName`` of several frames of the same columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass(frozen=True)
class Rule:
    """One quality rule of a single-pass evaluation: a reason logged for rows
    where ``condition`` holds, with its severity, the record key to log and
    whether the payload carries the row's rank ``rn``.  Condition and record
    key are SQL expressions over the checked rows."""

    reason: str
    condition: str
    severity: str
    record_pk: str
    with_rank: bool = False


def rule_entries(
    df: DataFrame, source_table: str, rules: Sequence[Rule], payload_columns: Sequence[str], run_id: str, rejected_at,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every rule's entries in one pass over ``df``: each row is exploded into
    one entry per rule it breaks (rules overlap; a row may yield several).

    ``df`` has ``payload_columns`` and, when a rule uses it, ``rn``.  ``keep`` names
    further columns to return, as SQL expressions.
    """
    broken = ", ".join(f"case when {r.condition} then {i} end" for i, r in enumerate(rules))
    exploded = df.selectExpr("*", f"explode(array_compact(array({broken}))) as _rule")

    def per_rule(values: Sequence[str]) -> str:
        return "case _rule " + " ".join(f"when {i} then {v}" for i, v in enumerate(values)) + " end"

    ranked = ", ".join(str(i) for i, r in enumerate(rules) if r.with_rank)
    payload = payload_sql(payload_columns)
    if ranked:
        payload = f"case when _rule in ({ranked}) then {payload_sql([*payload_columns, 'rn'])} else {payload} end"
    return exploded.selectExpr(
        f"'{run_id}' as run_id",
        f"'{source_table}' as source_table",
        per_rule([f"'{r.reason}'" for r in rules]) + " as reject_reason",
        per_rule([f"'{r.severity}'" for r in rules]) + " as reject_severity",
        per_rule([f"cast({r.record_pk} as string)" for r in rules]) + " as record_pk",
        f"{payload} as record_payload",
        f"cast('{rejected_at.isoformat(sep=' ')}' as timestamp_ntz) as rejected_at",
        *keep,
    )
