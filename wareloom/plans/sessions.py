"""How long people work at a stretch: usage events joined into sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wareloom.plans.known_usage import MOBILE_FACTS_SQL


def usage_sessions(facts: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session: user_id, session_start, session_end, events, features.

    An event lasts ``duration_sec`` from ``used_at``.  It joins a session if it starts
    at most ``pause_minutes`` after the latest end of the events before it.

    Events are first joined within each hour.  That leaves a few stretches per user
    and hour, however many events there are, so that ordering a user's stretches
    stays cheap for users with very many events.
    """
    events = facts.select(
        "user_id", F.date_trunc("hour", "used_at").alias("hour"), F.col("used_at").alias("session_start"),
        (F.col("used_at") + F.make_dt_interval(secs=F.col("duration_sec"))).alias("session_end"),
        F.lit(1).cast("long").alias("events"), "feature_id",
    )
    stretches = _joined(events, ["user_id", "hour"], pause_minutes, F.collect_set("feature_id"))
    features = F.array_sort(F.array_distinct(F.flatten(F.collect_list("features"))))
    return _joined(stretches, ["user_id"], pause_minutes, features).select(
        "user_id", "session_start", "session_end", "events", "features"
    )


def _joined(stretches: DataFrame, keys: list[str], pause_minutes: int, features: Column) -> DataFrame:
    """Join stretches of equal keys that overlap or lie at most a pause apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.make_dt_interval(mins=F.lit(pause_minutes))
    starts = F.coalesce(F.col("session_start") > reached + pause, F.lit(True))
    numbered = stretches.withColumn("starts", starts.cast("int")).withColumn(
        "session", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*keys, "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"), features.alias("features"),
    )


# DuckDB SQL for the sessions of the mobile client.
MOBILE_SESSIONS_SQL = f"""
WITH events AS (
  SELECT *, used_at + to_seconds(duration_sec) AS ended_at FROM ({MOBILE_FACTS_SQL})
), marked AS (
  SELECT *, coalesce(used_at > max(ended_at) OVER (PARTITION BY user_id ORDER BY used_at, ended_at, usage_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE, true) AS starts
  FROM events
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY user_id ORDER BY used_at, ended_at, usage_id
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked
)
SELECT user_id, min(used_at) AS session_start, max(ended_at) AS session_end, count(*) AS events,
       list_sort(list(DISTINCT feature_id)) AS features
FROM numbered GROUP BY user_id, session
"""
