"""Usage facts of any source, resolved in one pass from the raw exports.

Daily loads resolve usage against dimensions that only grow.  The facts they
leave can therefore be stated from all exports at once, without a stored
warehouse: a tenant is known from its first export on, and a user's versions
leave no gap after the first one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.operators.dedup import keep_best
from wareloom.operators.facts import FACT_DEDUP_TIES, USAGE_COLUMNS, fact_candidates
from wareloom.plans.history import kept_users_per_export


def usage_facts(
    usage_rows: DataFrame, tenant_rows: DataFrame, user_rows: DataFrame, feature_list: DataFrame, until: dt.date
) -> DataFrame:
    """The usage facts known after the load for ``until``, one row per usage_id.

    Taken for granted: the load of each export date passed its gate, so that new users
    are known from that date on.  Columns: those of staged usage, and ``batch_date``, the first batch that held
    the kept row.
    """
    def exported(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("batch_date") <= F.lit(until))

    tenants = exported(tenant_rows)
    users = kept_users_per_export(exported(user_rows), tenants).groupBy("user_id").agg(
        F.min("batch_date").alias("known_since")
    )
    resolved = (
        fact_candidates(exported(usage_rows)).select(*USAGE_COLUMNS, "batch_date")
        .join(tenants.select("tenant_id").distinct(), "tenant_id", "left_semi")
        .join(feature_list.select("feature_id"), "feature_id", "left_semi")
        .join(users, "user_id").where(F.to_date("used_at") >= F.col("known_since"))
    )
    latest = keep_best(
        resolved, "usage_id", [F.col("used_at").desc()], tie_columns=[*FACT_DEDUP_TIES, "batch_date"]
    )
    return latest.select(*USAGE_COLUMNS, "batch_date")


# DuckDB SQL for the facts of the mobile client after the load for 2025-04-29,
# over views of the raw tables.
MOBILE_FACTS_SQL = """
WITH users AS (
  SELECT user_id, tenant_id, batch_date, row_number() OVER (PARTITION BY batch_date, user_id
         ORDER BY last_login_at DESC NULLS LAST, created_at DESC NULLS LAST, tenant_id ASC NULLS LAST) AS place
  FROM user_rows WHERE user_id IS NOT NULL AND batch_date <= DATE '2025-04-29'
), known AS (
  SELECT user_id, min(batch_date) AS since FROM users u
  WHERE place = 1 AND (tenant_id IS NULL OR EXISTS (
    SELECT 1 FROM tenant_rows t WHERE t.tenant_id = u.tenant_id AND t.batch_date <= u.batch_date))
  GROUP BY user_id
), ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY usage_id ORDER BY used_at DESC, tenant_id, r.user_id, feature_id,
         duration_sec) AS place
  FROM mobile_usage_rows r JOIN known k ON k.user_id = r.user_id AND CAST(r.used_at AS DATE) >= k.since
  WHERE usage_id IS NOT NULL AND duration_sec >= 0 AND r.batch_date <= DATE '2025-04-29'
    AND feature_id <> '' AND feature_id IN (SELECT feature_id FROM feature_list)
    AND tenant_id IN (SELECT tenant_id FROM tenant_rows
                      WHERE tenant_id IS NOT NULL AND batch_date <= DATE '2025-04-29')
)
SELECT usage_id, tenant_id, user_id, feature_id, used_at, duration_sec FROM ranked WHERE place = 1
"""
