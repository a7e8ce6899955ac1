"""Usage fact steps: candidate filter, key lookups, the point-in-time user
version match, deduplication, the upsert and the lookup diagnosis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wareloom.functions.columns import date_key
from wareloom.operators.dedup import keep_best

USAGE_COLUMNS = ("usage_id", "tenant_id", "user_id", "feature_id", "used_at", "duration_sec")


def candidate_condition() -> Column:
    """Ids and timestamp present, feature present and not exactly '', duration >= 0."""
    return F.expr(
        "usage_id is not null and tenant_id is not null and user_id is not null and used_at is not null "
        "and feature_id is not null and feature_id != '' and duration_sec is not null and duration_sec >= 0"
    )


def fact_candidates(usage: DataFrame) -> DataFrame:
    """Staged usage rows passing the basic fact checks, every copy kept."""
    return usage.where(candidate_condition())


def key_lookup(df: DataFrame, dim: DataFrame, key: str, sk: str, how: str = "inner") -> DataFrame:
    """Attach ``sk`` of ``dim`` by exact equality on ``key``."""
    return df.join(dim.select(F.col(key).alias(f"_lk_{key}"), F.col(sk)), F.col(key) == F.col(f"_lk_{key}"), how).drop(
        f"_lk_{key}"
    )


def version_match_condition(event_date: Column, valid_from: Column, valid_to: Column) -> Column:
    """The closed range ``[valid_from, valid_to]`` (NULL end open) holds the date."""
    return (valid_from <= event_date) & (valid_to.isNull() | (event_date <= valid_to))


def point_in_time_lookup(
    df: DataFrame, versions: DataFrame, key: str = "user_id", ts: str = "used_at", how: str = "inner"
) -> DataFrame:
    """Resolve each row to the version of ``key`` whose range holds the date of ``ts``.

    Planned as an equi-join on the key with the range as a residual filter,
    so Spark uses a hash or sort-merge join, never a nested loop.  Adds
    ``user_valid_from`` and ``user_sk``.
    """
    v = versions.select(
        F.col(key).alias("_v_key"), F.col("valid_from").alias("user_valid_from"),
        F.col("valid_to").alias("_v_to"), F.col("user_sk"),
    )
    cond = (F.col(key) == F.col("_v_key")) & version_match_condition(
        F.to_date(F.col(ts)), F.col("user_valid_from"), F.col("_v_to")
    )
    return df.join(v, cond, how).drop("_v_key", "_v_to")


# Order of the fact deduplication: latest used_at first, then the remaining
# columns named by the load, ascending with NULLs last.
FACT_DEDUP_TIES = ("tenant_id", "user_id", "feature_id", "duration_sec")


def fact_dedup(resolved: DataFrame) -> DataFrame:
    """Keep the latest resolved row per usage_id and add ``date_id``."""
    best = keep_best(
        resolved, "usage_id", [F.col("used_at").desc_nulls_last()], tie_columns=list(FACT_DEDUP_TIES)
    )
    return best.withColumn("date_id", date_key(F.to_date("used_at")))


# Reasons named by the lookup diagnosis, in the order lookups are tested.
FK_TENANT = "FK_TENANT_NOT_FOUND"
FK_FEATURE = "FK_FEATURE_NOT_FOUND"
FK_USER = "FK_USER_NOT_FOUND_OR_NO_SCD2_MATCH"
FK_DATE = "FK_DATE_NOT_FOUND"
FK_UNKNOWN = "UNKNOWN_FK_ERROR"


def lookup_chain(
    candidates: DataFrame, dim_tenant: DataFrame, dim_feature: DataFrame, dim_user: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Candidates with every lookup attached by left joins, computed once.

    Adds ``tenant_sk``, ``feature_sk``, ``user_sk``, ``user_valid_from`` (NULL
    when not found) and ``date_exists``.  Resolved rows and diagnosed rows are
    both split from this one frame.
    """
    with_t = key_lookup(candidates, dim_tenant, "tenant_id", "tenant_sk", "left")
    with_f = key_lookup(with_t, dim_feature, "feature_id", "feature_sk", "left")
    with_u = point_in_time_lookup(with_f, dim_user, how="left")
    days = dim_date.select(F.col("date").alias("_cal_date"), F.lit(True).alias("_cal_hit"))
    with_d = with_u.join(days, F.to_date("used_at") == F.col("_cal_date"), "left")
    return with_d.withColumn("date_exists", F.coalesce(F.col("_cal_hit"), F.lit(False))).drop(
        "_cal_date", "_cal_hit"
    )


def resolved_rows(chain: DataFrame) -> DataFrame:
    """Rows of the lookup chain with tenant, feature and user version found."""
    return chain.where(
        F.col("tenant_sk").isNotNull() & F.col("feature_sk").isNotNull() & F.col("user_sk").isNotNull()
    )


def diagnosis_reason() -> Column:
    """The first failed lookup, in the order tenant, feature, user, date."""
    return (
        F.when(F.col("tenant_sk").isNull(), F.lit(FK_TENANT))
        .when(F.col("feature_sk").isNull(), F.lit(FK_FEATURE))
        .when(F.col("user_sk").isNull(), F.lit(FK_USER))
        .when(~F.col("date_exists"), F.lit(FK_DATE))
        .otherwise(F.lit(FK_UNKNOWN))
    )


def unresolved_rows(chain: DataFrame) -> DataFrame:
    """Rows of the lookup chain failing any lookup, with ``fk_reason``."""
    failing = (
        F.col("tenant_sk").isNull() | F.col("feature_sk").isNull() | F.col("user_sk").isNull()
        | ~F.col("date_exists")
    )
    return chain.where(failing).withColumn("fk_reason", diagnosis_reason())
