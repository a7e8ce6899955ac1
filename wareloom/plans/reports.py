"""Reports over a published warehouse state and the stored quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_daily_usage(fact: DataFrame) -> DataFrame:
    """Usage events per date_id present in the fact, by date."""
    return fact.groupBy("date_id").agg(F.count(F.lit(1)).cast("long").alias("usage_events")).orderBy("date_id")


def report_enrichment_coverage(dim_tenant: DataFrame) -> DataFrame:
    """All tenants and those with a CRM customer name."""
    return dim_tenant.agg(
        F.count(F.lit(1)).cast("long").alias("total_tenants"),
        F.count("customer_name").cast("long").alias("tenants_with_customer"),
    )


def report_missing_customer(dim_tenant: DataFrame) -> DataFrame:
    """Tenants without a CRM customer name."""
    return dim_tenant.where(F.col("customer_name").isNull()).select("tenant_id", "name", "plan")


def report_usage_by_customer_type(fact: DataFrame, dim_tenant: DataFrame) -> DataFrame:
    """Usage events per customer type of the event's tenant, largest first.

    The fact is aggregated per tenant key before the join, so the join sees
    one row per tenant rather than one per event (a tenant holding a large
    share of events adds no skew to the join).
    """
    per_tenant = fact.groupBy("tenant_sk").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_tenant.join(dim_tenant.select("tenant_sk", "customer_type"), "tenant_sk")
    return (
        joined.groupBy("customer_type").agg(F.sum("_n").cast("long").alias("usage_events"))
        .orderBy(F.col("usage_events").desc(), F.col("customer_type").asc_nulls_last())
    )


def report_user_history(dim_user: DataFrame) -> DataFrame:
    """Every user version with tracked columns and validity."""
    return dim_user.select(
        "user_id", "tenant_id", "email", "role", "valid_from", "valid_to", "is_current"
    ).orderBy("user_id", "valid_from")


def report_reject_summary(counts: DataFrame) -> DataFrame:
    """Quarantine entries per reason and severity, largest first.

    ``counts`` has the entries of each run: reject_reason, reject_severity, rejected.
    """
    return (
        counts.groupBy("reject_reason", "reject_severity").agg(F.sum("rejected").alias("rejected"))
        .orderBy(F.col("rejected").desc(), "reject_reason", "reject_severity")
    )


def report_reject_trend(counts: DataFrame) -> DataFrame:
    """Quarantine entries per run batch date, reason and severity, by date.

    ``counts`` also has each run's batch_date.  A sudden rise of one reason marks
    the day a defect started.
    """
    return (
        counts.groupBy("batch_date", "reject_reason", "reject_severity").agg(F.sum("rejected").alias("rejected"))
        .orderBy("batch_date", "reject_reason", "reject_severity")
    )
