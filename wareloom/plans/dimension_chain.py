"""The dimensions that daily loads leave, worked out without their usage.

A load's dimensions follow from the exports in force and the dimensions before it.
Usage decides only which dates pass their gates, since an export that is applied by a
failing load waits for the next date.  One search of staged usage tells that; the
dimensions then change once per export, not once per date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wareloom.operators.facts import fact_candidates
from wareloom.plans.backfill import LoadInputs, span_dimensions
from wareloom.plans.history import kept_users_per_export
from wareloom.plans.store import Snapshot, WarehouseStore

# One usage id in so many is searched first, then all of the dates this leaves open.
FIRST_SEARCH = 32


def passing_dates(inputs: LoadInputs, dates: list[dt.date]) -> list[dt.date] | None:
    """The dates whose gates pass when all are loaded in order; None if that is not certain.

    A date fails without an event staged by then.  It passes with an event staged by
    then whose tenant and user were exported by then and whose id has no later event.
    Dates that have neither need the loads themselves.
    """
    busy = [day for day in dates if inputs.event_dates.get(day, dt.date.max) <= day]
    applied = [inputs.applied(day) for day in busy]

    def exports(rows, name: str):
        return rows.where(F.col("batch_date").isin({dt.date.fromisoformat(a[name]) for a in applied if a[name]}))

    tenant_rows, user_rows = exports(inputs.raw.tenant_rows, "tenant_export"), exports(inputs.raw.user_rows, "user_export")
    tenants = tenant_rows.groupBy("tenant_id").agg(F.min("batch_date").alias("tenant_since"))
    users = kept_users_per_export(user_rows, tenant_rows).groupBy("user_id").agg(F.min("batch_date").alias("user_since"))
    usage = inputs.raw.usage_rows.withColumn("day", F.to_date("used_at"))
    left = set(busy)
    for share in (FIRST_SEARCH, 1):
        rows = usage.where(F.pmod(F.xxhash64("usage_id"), F.lit(share)) == 0)
        ahead = rows.where("day > batch_date").select(F.col("usage_id").alias("other_id"), F.col("day").alias("other_day"))
        events = fact_candidates(rows).where("batch_date <= day").where(F.col("day").isin(left)).select("usage_id", "tenant_id", "user_id", "feature_id", "day")
        found = (
            events.join(inputs.raw.feature_list.select("feature_id"), "feature_id", "left_semi")
            .join(ahead, (F.col("usage_id") == F.col("other_id")) & (F.col("other_day") > F.col("day")), "left_anti")
            .join(tenants, "tenant_id").join(users, "user_id")
            .where("tenant_since <= day and user_since <= day")
        )
        # At most one row per calendar date.
        left -= {r["day"] for r in found.select("day").distinct().collect()}
        if not left:
            return busy
    return None


def dimension_states(store: WarehouseStore, inputs: LoadInputs, dates: list[dt.date]) -> list[Snapshot]:
    """The dimensions after each of the dates, which pass their gates, starting empty."""
    return span_dimensions(store, inputs, None, dates, dict.fromkeys(dates, ""))
