"""Where staged rows went, how reported figures moved, and who left the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.operators import facts as fx
from wareloom.plans.backfill import BackfillResult
from wareloom.plans.warehouse import INVALID_FACT_BASIC, NEGATIVE_DURATION, NULL_DURATION, USAGE_COLS, WarehouseState

LOADED = "LOADED"
SUPERSEDED = "SUPERSEDED"


def usage_row_accounting(usage: DataFrame, state: WarehouseState) -> DataFrame:
    """Staged usage rows per batch_date and outcome: batch_date, outcome, staged_rows.

    A row is loaded, superseded by a better copy of its usage_id, or missing for the
    first reason that holds.  Of equal copies the one of the earliest batch counts as
    loaded.
    """
    natural = (
        state.fact.join(state.dim_tenant.select("tenant_sk", "tenant_id"), "tenant_sk")
        .join(state.dim_user.select("user_sk", "user_id"), "user_sk")
        .join(state.dim_feature.select("feature_sk", "feature_id"), "feature_sk")
        .select(*USAGE_COLS, F.lit(True).alias("loaded"))
    )
    checks = (
        F.when(F.expr("usage_id is null or tenant_id is null or user_id is null or used_at is null "
                      "or feature_id is null or feature_id = ''"), INVALID_FACT_BASIC)
        .when(F.col("duration_sec").isNull(), NULL_DURATION)
        .when(F.col("duration_sec") < 0, NEGATIVE_DURATION)
    )
    chain = fx.lookup_chain(usage, state.dim_tenant, state.dim_feature, state.dim_user, state.dim_date)
    unresolved = F.expr("tenant_sk is null or feature_sk is null or user_sk is null or not date_exists")
    explained = chain.withColumn("reason", F.coalesce(checks, F.when(unresolved, fx.diagnosis_reason())))
    missing = explained.where("reason is not null").select("batch_date", F.col("reason").alias("outcome"))
    copies = explained.where("reason is null").join(natural, USAGE_COLS, "left")
    first = Window.partitionBy("usage_id", "loaded").orderBy("batch_date")
    placed = copies.withColumn("copy", F.row_number().over(first)).select(
        "batch_date", F.when(F.col("loaded") & (F.col("copy") == 1), LOADED).otherwise(SUPERSEDED).alias("outcome")
    )
    return missing.union(placed).groupBy("batch_date", "outcome").agg(F.count("*").alias("staged_rows"))


def daily_usage_revisions(result: BackfillResult) -> DataFrame:
    """How each load changed the number of events reported per day.

    Loads record how many facts they leave on each date, so no fact is read.
    """
    rows, before = [], {}
    for snap in result.published:
        for day in sorted(before.keys() | snap.fact_rows.keys()):
            old, new = before.get(day, 0), snap.fact_rows.get(day, 0)
            if old != new:
                rows.append((int(day), snap.batch_date, new, new - old))
        before = snap.fact_rows
    return result.store.spark.createDataFrame(rows, "date_id int, batch_date date, usage_events long, change long")


def departed_accounts(tenant_rows: DataFrame, user_rows: DataFrame, state: WarehouseState) -> DataFrame:
    """Tenants and users missing from the latest export, and their usage since they left."""

    def departed(rows: DataFrame, key: str, kind: str) -> DataFrame:
        # One row per export: a handful of dates.
        exports = rows.select("batch_date").distinct().select(
            F.col("batch_date").alias("last_export"), F.lead("batch_date").over(Window.orderBy("batch_date")).alias("gone_since")
        )
        last = rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("account_id")).agg(F.max("batch_date").alias("last_export"))
        gone = last.join(F.broadcast(exports), "last_export").where("gone_since is not null")
        return gone.select(F.lit(kind).alias("account_type"), "account_id", "last_export", "gone_since")

    def usage(gone: DataFrame, keys: DataFrame, sk: str) -> DataFrame:
        # Facts are summed per day and key before they meet the accounts.
        daily = state.fact.groupBy(sk, F.to_date("used_at").alias("day")).agg(F.count("*").alias("n"), F.max("used_at").alias("at"))
        own = keys.join(daily, sk).select("id", "day", "n", "at")
        return gone.join(own, F.col("account_id") == F.col("id"), "left").groupBy(*gone.columns).agg(
            F.coalesce(F.sum(F.when(F.col("day") >= F.col("gone_since"), F.col("n"))), F.lit(0)).alias("events_since"),
            F.max("at").alias("last_used_at"),
        )

    tenants = state.dim_tenant.select("tenant_sk", F.col("tenant_id").alias("id"))
    users = state.dim_user.select("user_sk", F.col("user_id").alias("id"))
    return usage(departed(tenant_rows, "tenant_id", "tenant"), tenants, "tenant_sk").union(
        usage(departed(user_rows, "user_id", "user"), users, "user_sk")
    )
