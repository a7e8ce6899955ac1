"""The daily staging-to-warehouse load for one batch date.

:class:`LoadPlan` declares the whole load as lazy DataFrames, step by step in
the order the load applies them, each step reading what earlier steps
produced:

1. seed the feature dimension from the fixed list (an upsert, keys kept);
2. CRM rules and the tenant rules, deduplication, CRM enrichment and the
   type 1 tenant upsert;
3. user rules against the new tenant dimension, deduplication, the change
   hash, the orphan filter and the type 2 merge (expire, open, touch);
4. the calendar, extended to cover every staged usage date;
5. usage rules, the lookup chain (tenant, feature, point-in-time user version,
   date), fact deduplication and the fact upsert;
6. the lookup diagnosis of unloadable rows.

The plan itself runs no Spark job except where a scalar is needed to shape
the next step (the calendar bounds).  A ``stage`` hook decides how each new
dimension state is materialised: :mod:`wareloom.plans.store` writes it to the
run's own folder and reads it back, so later steps read stored data and the
lineage stays short; without a hook the plan stays lazy, which is how single
steps are inspected.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.operators import facts as fx
from wareloom.operators.calendar import calendar_build, date_bounds, empty_calendar
from wareloom.operators.dedup import keep_best, losers, rank_all_rows, rank_rows, winners
from wareloom.operators.quality import (
    ERROR,
    NULL_KEY_TEXT,
    WARN,
    Rule,
    null_key,
    orphans,
    quarantine_rows,
    rule_entries,
    union_all,
)
from wareloom.operators.scd import (
    classify_changes,
    drop_orphans,
    expire_versions,
    insert_if_absent,
    open_versions,
    scd1_upsert,
    scd2_merge,
    touch_versions,
    user_change_hash,
)
from wareloom.schemas import (
    CRM_COLUMNS,
    DIM_DATE,
    DIM_FEATURE,
    DIM_TENANT,
    DIM_USER,
    FACT_USAGE,
    STAGING_CUSTOMER,
    STAGING_TENANT,
    STAGING_USAGE,
    STAGING_USER,
)
from wareloom.sources.tables import StagingAsOf

# Pipeline name of warehouse loads in the run ledger.
PIPELINE = "staging_to_dw"

TENANT_ATTRIBUTES = ("name", "plan", "region", "created_at", *CRM_COLUMNS)
FEATURE_ATTRIBUTES = ("name", "category", "introduced_at")

USAGE_COLS = [f.name for f in STAGING_USAGE.fields]
TENANT_COLS = [f.name for f in STAGING_TENANT.fields]
USER_COLS = [f.name for f in STAGING_USER.fields]
CUSTOMER_COLS = [f.name for f in STAGING_CUSTOMER.fields]

# Reject reasons, as logged in the quarantine table.
NULL_TENANT_ID = "NULL_TENANT_ID"
NULL_USER_ID = "NULL_USER_ID"
DUPLICATE_TENANT_ID = "DUPLICATE_TENANT_ID"
DUPLICATE_USER_ID = "DUPLICATE_USER_ID"
DUPLICATE_CUSTOMER = "DUPLICATE_TENANT_ID_IN_CUSTOMERS"
CUSTOMER_FOR_UNKNOWN_TENANT = "CUSTOMER_FOR_UNKNOWN_TENANT"
UNKNOWN_TENANT_ID = "UNKNOWN_TENANT_ID"
DUPLICATE_USAGE_ID = "DUPLICATE_USAGE_ID"
INVALID_FACT_BASIC = "INVALID_FACT_BASIC"
NEGATIVE_DURATION = "NEGATIVE_DURATION"
UNKNOWN_FEATURE_ID = "UNKNOWN_FEATURE_ID"
NULL_DURATION = "NULL_DURATION"

# The load's rules, in the order it logs them.
REJECT_RULES = (
    "reject_null_customer", "reject_dup_customer", "reject_orphan_customer", "reject_null_tenant",
    "reject_dup_tenant", "reject_null_user", "reject_dup_user", "reject_orphan_user", "reject_dup_usage",
    "reject_invalid_usage", "reject_negative_duration", "reject_null_duration", "reject_unknown_feature",
    "reject_fk_diagnosis",
)

SRC_TENANT = "staging.tenant"
SRC_USER = "staging.user"
SRC_CUSTOMER = "staging.customer"
SRC_USAGE = "staging.feature_usage"


@dataclass
class WarehouseState:
    """One consistent state of the warehouse tables.

    The largest surrogate keys and the calendar range are carried along so a
    load needs no job to find them.
    """

    dim_tenant: DataFrame
    dim_user: DataFrame
    dim_feature: DataFrame
    dim_date: DataFrame
    fact: DataFrame
    max_tenant_sk: int = 0
    max_user_sk: int = 0
    max_feature_sk: int = 0
    calendar_min: dt.date | None = None
    calendar_max: dt.date | None = None

    @classmethod
    def empty(cls, spark: SparkSession) -> WarehouseState:
        def mk(schema):
            return spark.createDataFrame([], schema)

        return cls(mk(DIM_TENANT), mk(DIM_USER), mk(DIM_FEATURE), empty_calendar(spark), mk(FACT_USAGE))

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_tenant": self.dim_tenant,
            "dim_user": self.dim_user,
            "dim_feature": self.dim_feature,
            "dim_date": self.dim_date,
            "fact_feature_usage": self.fact,
        }


Stage = Callable[[str, DataFrame], DataFrame]


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


@dataclass
class Bounds:
    min_date: dt.date | None
    max_date: dt.date | None


@dataclass
class LoadPlan:
    """The load of one batch date as lazy DataFrames.

    ``customers`` is the typed CRM extract (:func:`wareloom.sources.crm.cast_crm_text`)
    and ``feature_list`` the fixed feature reference list.  ``bounds`` may
    carry precomputed calendar bounds of the staged usage; otherwise they are
    computed with one small job when the calendar step is first used.

    ``features_current`` says the prior state already holds this exact
    feature list.  Applying it again would change nothing, so the stored table
    is reused.

    A run that is executed takes its dimensions and their quality entries from
    here, and its usage from :mod:`wareloom.plans.usage_load`.  The usage steps below
    state the same results for all staged usage, one rule or lookup at a time.
    """

    spark: SparkSession
    staging: StagingAsOf
    customers: DataFrame
    feature_list: DataFrame
    prior: WarehouseState
    run_id: str
    run_ts: dt.datetime
    stage: Stage = field(default=_lazy)
    bounds: Bounds | None = None
    null_duration_rule: bool = False
    features_current: bool = False

    @property
    def batch_date(self) -> dt.date:
        return self.staging.batch_date

    def _rejects(self, df, source, reason, severity, pk, payload):
        return quarantine_rows(df, source, reason, severity, pk, payload, self.run_id, self.run_ts)

    # ------------------------------------------------------------ features
    @cached_property
    def dim_feature(self) -> DataFrame:
        """The feature dimension after applying the fixed list as an upsert."""
        if self.features_current:
            return self.prior.dim_feature
        src = keep_best(self.feature_list.select("feature_id", *FEATURE_ATTRIBUTES), "feature_id", [])
        upserted = scd1_upsert(
            self.prior.dim_feature, src, "feature_id", "feature_sk", FEATURE_ATTRIBUTES, None,
            self.prior.max_feature_sk, updated_col=None,
        ).select(*[f.name for f in DIM_FEATURE.fields])
        return self.stage("dim_feature", upserted)

    # ----------------------------------------------------------------- CRM
    @cached_property
    def customers_ranked(self) -> DataFrame:
        ranked = rank_rows(
            self.customers, "tenant_id", [F.col("customer_name").asc_nulls_last()], tie_columns=CUSTOMER_COLS
        )
        return self.stage("customers_ranked", ranked)

    @cached_property
    def customers_best(self) -> DataFrame:
        """One CRM row per canonical tenant_id, the first by customer name."""
        return winners(self.customers_ranked).select("tenant_id", *CRM_COLUMNS)

    @cached_property
    def reject_null_customer(self) -> DataFrame:
        return self._rejects(
            null_key(self.customers, "tenant_id"), SRC_CUSTOMER, NULL_TENANT_ID, ERROR,
            F.lit(None).cast("string"), CUSTOMER_COLS,
        )

    @cached_property
    def reject_dup_customer(self) -> DataFrame:
        return self._rejects(
            losers(self.customers_ranked), SRC_CUSTOMER, DUPLICATE_CUSTOMER, WARN, F.col("tenant_id"),
            [*CUSTOMER_COLS, "rn"],
        )

    @cached_property
    def reject_orphan_customer(self) -> DataFrame:
        rows = orphans(self.customers, "tenant_id", self.staging.tenants)
        return self._rejects(rows, SRC_CUSTOMER, CUSTOMER_FOR_UNKNOWN_TENANT, WARN, F.col("tenant_id"), CUSTOMER_COLS)

    # ------------------------------------------------------------- tenants
    @cached_property
    def tenants_ranked(self) -> DataFrame:
        ranked = rank_rows(
            self.staging.tenants, "tenant_id", [F.col("created_at").desc_nulls_last()], tie_columns=TENANT_COLS
        )
        return self.stage("tenants_ranked", ranked)

    @cached_property
    def tenants_best(self) -> DataFrame:
        """The best staged row per tenant_id (dedup_tenants)."""
        return winners(self.tenants_ranked).select(*TENANT_COLS)

    @cached_property
    def reject_null_tenant(self) -> DataFrame:
        return self._rejects(
            null_key(self.staging.tenants, "tenant_id"), SRC_TENANT, NULL_TENANT_ID, ERROR,
            F.lit(None).cast("string"), TENANT_COLS,
        )

    @cached_property
    def reject_dup_tenant(self) -> DataFrame:
        return self._rejects(
            losers(self.tenants_ranked), SRC_TENANT, DUPLICATE_TENANT_ID, WARN, F.col("tenant_id"),
            [*TENANT_COLS, "rn"],
        )

    @cached_property
    def tenants_enriched(self) -> DataFrame:
        """Deduplicated tenants with the six CRM columns of their best CRM row."""
        return self.tenants_best.join(self.customers_best, "tenant_id", "left").select(
            *TENANT_COLS, *CRM_COLUMNS
        )

    @cached_property
    def dim_tenant(self) -> DataFrame:
        """The tenant dimension after the type 1 upsert of enriched tenants."""
        cols = [f.name for f in DIM_TENANT.fields]
        upserted = scd1_upsert(
            self.prior.dim_tenant, self.tenants_enriched, "tenant_id", "tenant_sk", TENANT_ATTRIBUTES,
            self.run_ts, self.prior.max_tenant_sk,
        )
        return self.stage("dim_tenant", upserted.select(*cols))

    # --------------------------------------------------------------- users
    @cached_property
    def users_ranked(self) -> DataFrame:
        ranked = rank_rows(
            self.staging.users,
            "user_id",
            [F.col("last_login_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()],
            tie_columns=USER_COLS,
        )
        return self.stage("users_ranked", ranked)

    @cached_property
    def users_best(self) -> DataFrame:
        """The best staged row per user_id (dedup_users)."""
        return winners(self.users_ranked).select(*USER_COLS)

    @cached_property
    def reject_null_user(self) -> DataFrame:
        return self._rejects(
            null_key(self.staging.users, "user_id"), SRC_USER, NULL_USER_ID, ERROR,
            F.lit(None).cast("string"), USER_COLS,
        )

    @cached_property
    def reject_dup_user(self) -> DataFrame:
        return self._rejects(
            losers(self.users_ranked), SRC_USER, DUPLICATE_USER_ID, WARN, F.col("user_id"), [*USER_COLS, "rn"]
        )

    @cached_property
    def reject_orphan_user(self) -> DataFrame:
        rows = orphans(self.staging.users.where(F.col("user_id").isNotNull()), "tenant_id", self.dim_tenant)
        return self._rejects(rows, SRC_USER, UNKNOWN_TENANT_ID, ERROR, F.col("user_id"), USER_COLS)

    @cached_property
    def users_hashed(self) -> DataFrame:
        """Deduplicated users with the normalised role and change hash."""
        return user_change_hash(self.users_best)

    @cached_property
    def users_kept(self) -> DataFrame:
        """Hashed users whose tenant is NULL or known to the new tenant dimension."""
        return drop_orphans(self.users_hashed, "tenant_id", self.dim_tenant)

    @cached_property
    def users_classified(self) -> DataFrame:
        """Kept users with ``change`` = new, changed or unchanged."""
        return self.stage("users_classified", classify_changes(self.users_kept, self.prior.dim_user))

    @cached_property
    def users_expired(self) -> DataFrame:
        return expire_versions(self.prior.dim_user, self.users_classified, self.batch_date)

    @cached_property
    def users_opened(self) -> DataFrame:
        return open_versions(self.users_classified, self.batch_date, self.prior.max_user_sk)

    @cached_property
    def users_touched(self) -> DataFrame:
        return touch_versions(self.prior.dim_user, self.users_classified)

    @cached_property
    def dim_user(self) -> DataFrame:
        """The user dimension after expiring, opening and touching versions."""
        merged = scd2_merge(self.prior.dim_user, self.users_classified, self.batch_date, self.prior.max_user_sk)
        return self.stage("dim_user", merged.select(*[f.name for f in DIM_USER.fields]))

    # ------------------------------------------------------------ calendar
    @cached_property
    def usage_bounds(self) -> Bounds:
        if self.bounds is not None:
            return self.bounds
        row = date_bounds(self.staging.usage).first()
        return Bounds(row["min_date"], row["max_date"])

    @cached_property
    def dim_date(self) -> DataFrame:
        """The calendar with every missing day of the usage range added."""
        b = self.usage_bounds
        if b.min_date is None:
            return self.prior.dim_date
        pmin, pmax = self.prior.calendar_min, self.prior.calendar_max
        if pmin is not None and pmax is not None and pmin <= b.min_date and b.max_date <= pmax:
            return self.prior.dim_date
        days = calendar_build(self.spark, b.min_date, b.max_date)
        grown = insert_if_absent(self.prior.dim_date, days, "date_id")
        return self.stage("dim_date", grown.select(*[f.name for f in DIM_DATE.fields]))

    @property
    def calendar_range(self) -> tuple[dt.date | None, dt.date | None]:
        b = self.usage_bounds
        lo = [d for d in (self.prior.calendar_min, b.min_date) if d is not None]
        hi = [d for d in (self.prior.calendar_max, b.max_date) if d is not None]
        return (min(lo) if lo else None, max(hi) if hi else None)

    # --------------------------------------------------------- usage rules
    @cached_property
    def usage_ranked(self) -> DataFrame:
        return rank_rows(
            self.staging.usage, "usage_id", [F.col("used_at").desc_nulls_last()], tie_columns=USAGE_COLS
        )

    @cached_property
    def reject_dup_usage(self) -> DataFrame:
        return self._rejects(
            losers(self.usage_ranked), SRC_USAGE, DUPLICATE_USAGE_ID, WARN, F.col("usage_id"), [*USAGE_COLS, "rn"]
        )

    def _usage_pk(self):
        return F.coalesce(F.col("usage_id"), F.lit(NULL_KEY_TEXT))

    @cached_property
    def reject_invalid_usage(self) -> DataFrame:
        bad = (
            F.col("usage_id").isNull() | F.col("tenant_id").isNull() | F.col("user_id").isNull()
            | F.col("used_at").isNull() | F.col("feature_id").isNull() | (F.col("feature_id") == F.lit(""))
        )
        return self._rejects(
            self.staging.usage.where(bad), SRC_USAGE, INVALID_FACT_BASIC, ERROR, self._usage_pk(), USAGE_COLS
        )

    @cached_property
    def reject_negative_duration(self) -> DataFrame:
        return self._rejects(
            self.staging.usage.where(F.col("duration_sec") < 0), SRC_USAGE, NEGATIVE_DURATION, ERROR,
            self._usage_pk(), USAGE_COLS,
        )

    @cached_property
    def reject_null_duration(self) -> DataFrame:
        """Opt-in rule; without ``null_duration_rule`` it logs nothing."""
        rows = self.staging.usage.where(F.col("duration_sec").isNull())
        if not self.null_duration_rule:
            rows = rows.where(F.lit(False))
        return self._rejects(rows, SRC_USAGE, NULL_DURATION, ERROR, self._usage_pk(), USAGE_COLS)

    @cached_property
    def reject_unknown_feature(self) -> DataFrame:
        rows = self.staging.usage.where(
            F.col("usage_id").isNotNull() & F.col("feature_id").isNotNull() & (F.col("feature_id") != F.lit(""))
        )
        unknown = orphans(rows, "feature_id", self.dim_feature)
        return self._rejects(unknown, SRC_USAGE, UNKNOWN_FEATURE_ID, ERROR, F.col("usage_id"), USAGE_COLS)

    # --------------------------------------------------------------- facts
    @cached_property
    def candidates(self) -> DataFrame:
        """Staged usage rows passing the basic fact checks, every copy."""
        return fx.fact_candidates(self.staging.usage)

    @cached_property
    def lookup_chain(self) -> DataFrame:
        """Candidates with all four lookups attached, computed once and shared
        by the fact load and the lookup diagnosis."""
        chain = fx.lookup_chain(self.candidates, self.dim_tenant, self.dim_feature, self.dim_user, self.dim_date)
        return self.stage("lookup_chain", chain)

    @cached_property
    def resolved_keys(self) -> DataFrame:
        """Candidates whose tenant and feature exist, with their surrogate keys."""
        with_t = fx.key_lookup(self.candidates, self.dim_tenant, "tenant_id", "tenant_sk")
        return fx.key_lookup(with_t, self.dim_feature, "feature_id", "feature_sk")

    @cached_property
    def user_versions_resolved(self) -> DataFrame:
        """Rows of :attr:`resolved_keys` matched to the user version valid on
        the event's date."""
        return fx.point_in_time_lookup(self.resolved_keys, self.dim_user)

    @cached_property
    def fact_rows(self) -> DataFrame:
        """The latest fully resolved row per usage_id, with ``date_id``."""
        resolved = fx.resolved_rows(self.lookup_chain).drop("date_exists")
        return fx.fact_dedup(resolved)

    @cached_property
    def fact(self) -> DataFrame:
        """The usage fact after upserting :attr:`fact_rows`.

        One full outer join of the stored fact with the new rows: a new row
        replaces the stored row of its usage_id whatever its values, keeping
        the stored ``loaded_on``; new usage ids get this batch date.
        """
        cols = [f.name for f in FACT_USAGE.fields]
        values = [c for c in cols if c not in ("usage_id", "loaded_on")]
        src = self.fact_rows.selectExpr("usage_id", *[f"{c} as _n_{c}" for c in values], "true as _src")
        joined = self.prior.fact.join(src, "usage_id", "full_outer")
        upserted = joined.selectExpr(
            "usage_id",
            *[f"if(_src, _n_{c}, {c}) as {c}" for c in values],
            f"coalesce(loaded_on, date'{self.batch_date}') as loaded_on",
        )
        return self.stage("fact_feature_usage", upserted.select(*cols))

    @cached_property
    def reject_fk_diagnosis(self) -> DataFrame:
        rows = fx.unresolved_rows(self.lookup_chain)
        return self._rejects(
            rows, SRC_USAGE, F.col("fk_reason"), ERROR, F.col("usage_id"),
            [*USAGE_COLS, "tenant_sk", "feature_sk", "user_sk", "date_exists"],
        )

    # ------------------------------------------------------------- rejects
    @cached_property
    def dimension_rule_rejects(self) -> DataFrame:
        """The CRM, tenant and user rules, one pass per source (equal to the
        union of their per-rule frames)."""
        def present(df: DataFrame, key: str, name: str) -> DataFrame:
            return df.where(f"{key} is not null").selectExpr(f"{key} as _{name}").distinct()

        crm = rank_all_rows(self.customers, "tenant_id", [F.col("customer_name").asc_nulls_last()], CUSTOMER_COLS)
        crm = crm.join(present(self.staging.tenants, "tenant_id", "st"), F.col("tenant_id") == F.col("_st"), "left")
        crm_rules = [
            Rule(NULL_TENANT_ID, "tenant_id is null", ERROR, "null"),
            Rule(DUPLICATE_CUSTOMER, "rn > 1", WARN, "tenant_id", with_rank=True),
            Rule(CUSTOMER_FOR_UNKNOWN_TENANT, "tenant_id is not null and _st is null", WARN, "tenant_id"),
        ]
        tenants = rank_all_rows(self.staging.tenants, "tenant_id", [F.col("created_at").desc_nulls_last()], TENANT_COLS)
        tenant_rules = [
            Rule(NULL_TENANT_ID, "tenant_id is null", ERROR, "null"),
            Rule(DUPLICATE_TENANT_ID, "rn > 1", WARN, "tenant_id", with_rank=True),
        ]
        users = rank_all_rows(
            self.staging.users, "user_id",
            [F.col("last_login_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()], USER_COLS,
        )
        users = users.join(present(self.dim_tenant, "tenant_id", "dt"), F.col("tenant_id") == F.col("_dt"), "left")
        user_rules = [
            Rule(NULL_USER_ID, "user_id is null", ERROR, "null"),
            Rule(DUPLICATE_USER_ID, "rn > 1", WARN, "user_id", with_rank=True),
            Rule(UNKNOWN_TENANT_ID, "user_id is not null and tenant_id is not null and _dt is null", ERROR, "user_id"),
        ]
        return union_all([
            rule_entries(crm, SRC_CUSTOMER, crm_rules, CUSTOMER_COLS, self.run_id, self.run_ts),
            rule_entries(tenants, SRC_TENANT, tenant_rules, TENANT_COLS, self.run_id, self.run_ts),
            rule_entries(users, SRC_USER, user_rules, USER_COLS, self.run_id, self.run_ts),
        ])


def fact_in_natural_keys(fact: DataFrame, dim_tenant: DataFrame, dim_user: DataFrame, dim_feature: DataFrame) -> DataFrame:
    """The usage fact with surrogate keys replaced by natural keys.

    ``user_valid_from`` identifies the user version each row resolved to.
    """
    t = dim_tenant.select("tenant_sk", "tenant_id")
    u = dim_user.select("user_sk", "user_id", F.col("valid_from").alias("user_valid_from"))
    f = dim_feature.select("feature_sk", "feature_id")
    return (
        fact.join(t, "tenant_sk").join(u, "user_sk").join(f, "feature_sk")
        .select("usage_id", "tenant_id", "user_id", "user_valid_from", "feature_id", "date_id", "used_at",
                "duration_sec")
    )


def fact_rows_natural(plan: LoadPlan) -> DataFrame:
    """:attr:`LoadPlan.fact_rows` in the natural-key columns."""
    return plan.fact_rows.select(
        "usage_id", "tenant_id", "user_id", "user_valid_from", "feature_id", "date_id", "used_at", "duration_sec"
    )
