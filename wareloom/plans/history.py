"""User version history from a series of full exports, computed set-based.

Merging weekly user exports one after another into a type 2 dimension gives
the same versions as one pass of window functions over all exports:

* a version starts at an export where the user's change hash differs from
  the hash of the user's previous export (users missing from an export keep
  their current version);
* its values come from the starting export; ``created_at`` is the first
  non-NULL value seen while it is current and ``last_login_at`` the latest;
* it ends the day before the next version starts.

Windows partition by user, so the work spreads over users and no group is
larger than the number of exports.  Surrogate keys follow the order in which
successive merges would assign them: by export date, then by
``md5(user_id|valid_from)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.operators.dedup import keep_best
from wareloom.operators.scd import USER_VERSION_COLUMNS, user_change_hash
from wareloom.schemas import STAGING_USER

USER_COLS = [f.name for f in STAGING_USER.fields]


def kept_users_per_export(user_rows: DataFrame, tenant_rows: DataFrame) -> DataFrame:
    """Per export date: deduplicated, hashed users whose tenant is NULL or
    among the non-NULL tenant ids exported on or before that date."""
    best = keep_best(
        user_rows.select("batch_date", *USER_COLS),
        ["batch_date", "user_id"],
        [F.col("last_login_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()],
        tie_columns=USER_COLS,
    )
    hashed = user_change_hash(best)
    first_seen = (
        tenant_rows.where(F.col("tenant_id").isNotNull())
        .groupBy("tenant_id")
        .agg(F.min("batch_date").alias("_tenant_since"))
    )
    marked = hashed.join(first_seen, "tenant_id", "left")
    return marked.where(
        F.col("tenant_id").isNull() | (F.col("_tenant_since") <= F.col("batch_date"))
    ).drop("_tenant_since")


def versions_from_exports(kept: DataFrame) -> DataFrame:
    """Type 2 versions (without surrogate keys) from per-export user rows."""
    by_user = Window.partitionBy("user_id").orderBy("batch_date")
    starts = kept.withColumn(
        "_starts", F.coalesce(F.lag("scd_hash").over(by_user) != F.col("scd_hash"), F.lit(True))
    ).withColumn("_version", F.sum(F.col("_starts").cast("int")).over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    per_version = starts.groupBy("user_id", "_version").agg(
        F.min("batch_date").alias("valid_from"),
        F.min_by(F.struct("tenant_id", "email", "role", "scd_hash"), F.col("batch_date")).alias("_first"),
        F.min_by(F.col("created_at"), F.when(F.col("created_at").isNotNull(), F.col("batch_date"))).alias("created_at"),
        F.max("last_login_at").alias("last_login_at"),
    )
    next_start = Window.partitionBy("user_id").orderBy("valid_from")
    return per_version.select(
        "user_id",
        F.col("_first.tenant_id").alias("tenant_id"),
        F.col("_first.email").alias("email"),
        F.col("_first.role").alias("role"),
        "created_at",
        "last_login_at",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(next_start), 1).alias("valid_to"),
        F.lead("valid_from").over(next_start).isNull().alias("is_current"),
        F.col("_first.scd_hash").alias("scd_hash"),
    )


def keys_in_load_order(versions: DataFrame, start_after: int = 0) -> DataFrame:
    """``user_sk`` numbered by ``valid_from``, then ``md5(user_id|valid_from)``.

    Equal to assigning keys one export at a time; the only single-partition
    step is a running sum over at most 256 buckets per export date.
    """
    h = F.md5(F.concat_ws("|", F.col("user_id"), F.col("valid_from").cast("string")))
    hashed = versions.withColumn("_h", h).withColumn(
        "_b", F.conv(F.substring("_h", 1, 2), 16, 10).cast("int")
    )
    in_group = Window.partitionBy("valid_from", "_b").orderBy("_h", "user_id")
    groups = (
        hashed.groupBy("valid_from", "_b").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_off",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("valid_from", "_b").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("_n")
    )
    return (
        hashed.withColumn("_rn", F.row_number().over(in_group))
        .join(F.broadcast(groups), ["valid_from", "_b"])
        .withColumn("user_sk", (F.lit(start_after) + F.col("_off") + F.col("_rn")).cast("long"))
        .select(*USER_VERSION_COLUMNS)
    )


def user_history(user_rows: DataFrame, tenant_rows: DataFrame) -> DataFrame:
    """The whole user version history from every user export in order."""
    return keys_in_load_order(versions_from_exports(kept_users_per_export(user_rows, tenant_rows)))


def users_as_of(history: DataFrame, as_of: dt.date) -> DataFrame:
    """Each user's version whose closed range holds ``as_of``."""
    d = F.lit(as_of)
    return history.where(
        (F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (F.col("valid_to") >= d))
    ).select("user_id", "tenant_id", "email", "role", "valid_from")


# Oracle SQL (DuckDB) for the user history over views user_rows and
# tenant_rows; surrogate keys numbered by export date, then md5 of the key.
USER_HISTORY_SQL = """
WITH best AS (
  SELECT * FROM (
    SELECT user_id, tenant_id, email, role, created_at, last_login_at, batch_date,
           row_number() OVER (PARTITION BY batch_date, user_id ORDER BY last_login_at DESC NULLS LAST,
             created_at DESC NULLS LAST, tenant_id ASC NULLS LAST, email ASC NULLS LAST, role ASC NULLS LAST) AS rn
    FROM user_rows WHERE user_id IS NOT NULL) WHERE rn = 1
), hashed AS (
  SELECT user_id, tenant_id, email, r AS role, created_at, last_login_at, batch_date,
         md5(coalesce(tenant_id, '') || '|' || coalesce(email, '') || '|' || r) AS scd_hash
  FROM (SELECT *, CASE WHEN role IS NULL OR role = '' THEN 'unknown' ELSE role END AS r FROM best)
), since AS (
  SELECT tenant_id, min(batch_date) AS s FROM tenant_rows WHERE tenant_id IS NOT NULL GROUP BY tenant_id
), kept AS (
  SELECT h.* FROM hashed h LEFT JOIN since USING (tenant_id) WHERE h.tenant_id IS NULL OR since.s <= h.batch_date
), starts AS (
  SELECT *, coalesce(lag(scd_hash) OVER (PARTITION BY user_id ORDER BY batch_date) <> scd_hash, true) AS st
  FROM kept
), numbered AS (
  SELECT *, sum(CASE WHEN st THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY batch_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ver
  FROM starts
), versions AS (
  SELECT user_id, ver, min(batch_date) AS valid_from,
         first(tenant_id ORDER BY batch_date) AS tenant_id, first(email ORDER BY batch_date) AS email,
         first(role ORDER BY batch_date) AS role, first(scd_hash ORDER BY batch_date) AS scd_hash,
         first(created_at ORDER BY batch_date) FILTER (WHERE created_at IS NOT NULL) AS created_at,
         max(last_login_at) AS last_login_at
  FROM numbered GROUP BY user_id, ver
), closed AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS next_from FROM versions
)
SELECT CAST(row_number() OVER (ORDER BY valid_from, md5(user_id || '|' || CAST(valid_from AS VARCHAR)), user_id)
            AS BIGINT) AS user_sk,
       user_id, tenant_id, email, role, created_at, last_login_at, valid_from,
       CAST(next_from - INTERVAL 1 DAY AS DATE) AS valid_to, next_from IS NULL AS is_current, scd_hash
FROM closed
"""

USERS_AS_OF_SQL = f"""
SELECT user_id, tenant_id, email, role, valid_from FROM ({USER_HISTORY_SQL})
WHERE valid_from <= DATE '2025-04-01' AND (valid_to IS NULL OR valid_to >= DATE '2025-04-01')
"""

SURROGATE_KEYS_SQL = f"SELECT user_id, valid_from, user_sk FROM ({USER_HISTORY_SQL})"
