"""Typing of the all-text CRM extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.functions.columns import canonical_uuid

DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(c: str, what: str):
    """'yyyy-MM-dd' text to a date; NULL stays NULL; other text fails the query."""
    col = F.col(c)
    parsed = F.try_to_date(col, "yyyy-MM-dd")
    return (
        F.when(col.isNull(), F.lit(None).cast("date"))
        .when(col.rlike(DATE_TEXT) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed date in {what}: "), col)).cast("date"))
    )


def cast_crm_text(crm_rows: DataFrame, *more: Column) -> DataFrame:
    """Canonical lower-case tenant UUIDs and real contract dates.

    Every row is kept.  A malformed id or date raises an error when the frame
    is evaluated, which fails the run that uses it.  The descriptive columns
    and ``loaded_at`` are passed through unchanged, and columns ``more`` follow.
    """
    return crm_rows.select(
        canonical_uuid("tenant_id", "crm tenant_id").alias("tenant_id"),
        "customer_name", "customer_type", "country", "industry",
        strict_date("contract_start_date", "crm contract_start_date").alias("contract_start_date"),
        "account_owner",
        F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"),
        *more,
    )
