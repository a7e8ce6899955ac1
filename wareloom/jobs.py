"""Named jobs over a folder of raw tables: one function of ``(spark, data_dir)``
per question the warehouse answers.

Jobs about the steps of one load declare the load for that date, lazily and
without publishing, from the dimensions before it.  Jobs that only read the
warehouse after the last load take its tables from there.  Neither needs the
daily states in between (see :mod:`wareloom.plans.dimension_chain`).

Jobs about loads themselves, their runs, entries and changes, read the backfill,
which is built once per input folder and shared (see
:func:`wareloom.plans.backfill.published_warehouse`), or run a load for real into
a separate store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.config import new_area
from wareloom.operators.calendar import calendar_build, date_bounds, empty_calendar
from wareloom.operators.scd import insert_if_absent
from wareloom.plans import (
    accounting,
    change_log,
    checks,
    erasure,
    history,
    profile,
    reports,
    rerun_check,
    runlog,
    sessions,
    silence,
    usage_reports,
)
from wareloom.plans.backfill import (
    FIRST_BATCH,
    LAST_BATCH,
    BackfillResult,
    LoadInputs,
    date_range,
    execute_load,
    published_warehouse,
    run_id_for,
    run_ts_for,
    withdraw_export,
)
from wareloom.plans.dimension_chain import dimension_states, passing_dates
from wareloom.plans.known_usage import usage_facts
from wareloom.plans.store import Snapshot, WarehouseStore
from wareloom.plans.tenant_history import tenant_history
from wareloom.plans.warehouse import LoadPlan, WarehouseState, fact_in_natural_keys, fact_rows_natural
from wareloom.schemas import AUDIT_CHECKS, FACT_NATURAL_COLUMNS, FACT_USAGE, STAGING_USER
from wareloom.sources.crm import cast_crm_text
from wareloom.sources.tables import RawTables, read_table, staging_as_of

# Default parameters of single-load jobs: the last batch date, with a run id
# and run time of their own.
DEFAULT_DATE = LAST_BATCH
DEFAULT_AS_OF = dt.date(2025, 4, 1)
DEFAULT_WITHDRAWN = dt.date(2025, 4, 12)
DEFAULT_CUTOFF = dt.date(2025, 4, 22)


def query_run_id(batch_date: dt.date) -> str:
    return run_id_for(batch_date, "query")


def query_run_ts(batch_date: dt.date) -> dt.datetime:
    return run_ts_for(batch_date) + dt.timedelta(hours=12)


_INPUTS: dict[tuple, LoadInputs] = {}


def _app(spark: SparkSession) -> str:
    """Identity of the session's Spark application: shared frames belong to it."""
    return spark.sparkContext.applicationId


def load_inputs(spark: SparkSession, data_dir: str) -> LoadInputs:
    key = (_app(spark), data_dir)
    if key not in _INPUTS:
        _INPUTS[key] = LoadInputs(spark, RawTables.read(spark, data_dir))
    return _INPUTS[key]


def warehouse(spark: SparkSession, data_dir: str) -> BackfillResult:
    return published_warehouse(spark, data_dir)


def final_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    wh = warehouse(spark, data_dir)
    return wh.store.state_of(wh.final).tables()


_DIMENSIONS: dict[tuple, tuple | None] = {}


def dimension_chain(spark: SparkSession, data_dir: str) -> tuple[WarehouseStore, list[Snapshot]] | None:
    """The store and the dimensions after each published load.

    None if only the loads themselves can tell which dates pass their gates, or if none does.
    """
    key = (_app(spark), data_dir)
    if key not in _DIMENSIONS:
        inputs = load_inputs(spark, data_dir)
        dates = passing_dates(inputs, date_range(FIRST_BATCH, LAST_BATCH))
        _DIMENSIONS[key] = None
        if dates:
            store = WarehouseStore(spark, new_area(spark, "dimensions"))
            _DIMENSIONS[key] = store, dimension_states(store, inputs, dates)
    return _DIMENSIONS[key]


def state_before(spark: SparkSession, data_dir: str, batch_date: dt.date) -> WarehouseState:
    """The dimensions as published before ``batch_date``."""
    chain = dimension_chain(spark, data_dir)
    if chain is None:
        wh = warehouse(spark, data_dir)
        return wh.store.state_of(wh.before(batch_date))
    store, states = chain
    return store.state_of(next((s for s in reversed(states) if s.batch_date < batch_date), None))


def latest_load(spark: SparkSession, data_dir: str) -> LoadPlan | None:
    """The load that published last; None where the backfill has to tell."""
    chain = dimension_chain(spark, data_dir)
    return chain and load_plan(spark, data_dir, chain[1][-1].batch_date)


def latest_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The dimensions after the last published load."""
    plan = latest_load(spark, data_dir)
    if plan is None:
        return final_tables(spark, data_dir)
    return {name: getattr(plan, name) for name in ("dim_tenant", "dim_user", "dim_feature", "dim_date")}


_LATEST: dict[tuple, dict[str, DataFrame]] = {}


def latest_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The dimensions and the usage fact after the last published load.

    That load's dimensions decide every fact, so all staged usage is resolved once.
    The fact has no ``loaded_on``, which only the loads of all dates can tell.
    """
    key = (_app(spark), data_dir)
    if key not in _LATEST:
        tables = latest_dimensions(spark, data_dir)
        if "fact_feature_usage" not in tables:
            columns = [f.name for f in FACT_USAGE.fields if f.name != "loaded_on"]
            facts = latest_load(spark, data_dir).fact_rows.select(*columns)
            tables["fact_feature_usage"] = WarehouseStore(spark, new_area(spark, "latest")).keep("fact_feature_usage", facts)
        _LATEST[key] = tables
    return _LATEST[key]


_PLANS: dict[tuple, LoadPlan] = {}


def _keep(name: str, df: DataFrame) -> DataFrame:
    """Stage hook of shared plans: each step's result is computed once."""
    return df.persist()


def load_plan(
    spark: SparkSession, data_dir: str, batch_date: dt.date = DEFAULT_DATE, null_duration_rule: bool = False
) -> LoadPlan:
    """The load for ``batch_date`` from the state published before it.

    Nothing is published.  The plan is shared by the jobs that inspect its
    steps, and each step's result is kept once computed.
    """
    key = (_app(spark), data_dir, batch_date, null_duration_rule)
    if key not in _PLANS:
        _PLANS[key] = load_inputs(spark, data_dir).plan(
            state_before(spark, data_dir, batch_date), batch_date, query_run_id(batch_date), query_run_ts(batch_date),
            stage=_keep, null_duration_rule=null_duration_rule,
        )
    return _PLANS[key]


def staging_plan(
    spark: SparkSession, data_dir: str, batch_date: dt.date = DEFAULT_DATE, null_duration_rule: bool = False
) -> LoadPlan:
    """The load for ``batch_date`` from an empty warehouse, for steps that
    read staging only (their result does not depend on the prior state)."""
    return load_inputs(spark, data_dir).plan(
        WarehouseState.empty(spark), batch_date, query_run_id(batch_date), query_run_ts(batch_date),
        null_duration_rule=null_duration_rule,
    )


_REPLAYS: dict[tuple, tuple] = {}


def replayed_load(spark: SparkSession, data_dir: str, batch_date: dt.date = DEFAULT_DATE, after_final: bool = False):
    """Run the load for ``batch_date`` for real, into a store of its own.

    It starts from the state published before ``batch_date`` (or from the
    final state when ``after_final``), appends its rejects, audit rows and
    ledger rows, and publishes its own snapshot.  Returns the store and the
    outcome.
    """
    key = (_app(spark), data_dir, batch_date, after_final)
    if key not in _REPLAYS:
        wh = warehouse(spark, data_dir)
        prior = wh.final if after_final else wh.before(batch_date)
        store = WarehouseStore(spark, new_area(spark, "replay"))
        outcome = execute_load(
            store, load_inputs(spark, data_dir), prior, batch_date,
            delay=dt.timedelta(days=1 if after_final else 0, hours=12), rebuild=after_final,
        )
        _REPLAYS[key] = (store, outcome)
    return _REPLAYS[key]


def loaded_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored tables that the load for the last batch date published."""
    store, outcome = replayed_load(spark, data_dir)
    if outcome.snapshot is None:
        raise RuntimeError(f"load for {outcome.batch_date} failed: {outcome.error}")
    return store.state_of(outcome.snapshot).tables()


# ------------------------------------------------------------------ staging

def staging_as_of_users(spark: SparkSession, data_dir: str, batch_date: dt.date = DEFAULT_DATE) -> DataFrame:
    """Staged users a load for ``batch_date`` sees (the user export in force)."""
    return staging_as_of(load_inputs(spark, data_dir).raw, batch_date).users


def cast_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CRM extract typed: canonical tenant UUIDs and contract dates."""
    return cast_crm_text(read_table(spark, data_dir, "crm_rows"))


def usage_date_bounds(spark: SparkSession, data_dir: str, batch_date: dt.date = DEFAULT_DATE) -> DataFrame:
    """Earliest and latest date of staged usage timestamps up to ``batch_date``."""
    return date_bounds(staging_as_of(load_inputs(spark, data_dir).raw, batch_date).usage)


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date dimension covering every staged usage date, as stored."""
    row = date_bounds(read_table(spark, data_dir, "usage_rows")).first()
    dates = empty_calendar(spark)
    if row["min_date"] is not None:
        dates = insert_if_absent(dates, calendar_build(spark, row["min_date"], row["max_date"]), "date_id")
    store = WarehouseStore(spark, new_area(spark, "calendar"))
    return store.write_table("dim_date", dates)[0]


# ------------------------------------------------------------- single loads

def dedup_tenants(spark, data_dir):
    """The best staged row per tenant_id (latest created_at), NULL keys dropped."""
    return staging_plan(spark, data_dir).tenants_best


def dedup_users(spark, data_dir):
    """The best staged row per user_id (latest login, then latest creation), NULL keys dropped."""
    return staging_plan(spark, data_dir).users_best


def dedup_customers(spark, data_dir):
    """One CRM row per canonical tenant_id: the first by customer name in byte order."""
    return staging_plan(spark, data_dir).customers_best


def enrich_tenants(spark, data_dir):
    """Deduplicated tenants with the six columns of their best CRM row (NULL without one)."""
    return staging_plan(spark, data_dir).tenants_enriched


def scd1_tenant_upsert(spark, data_dir):
    """The tenant dimension after this load's type 1 upsert of enriched tenants."""
    store = WarehouseStore(spark, new_area(spark, "tenant-upsert"))
    return store.write_table("dim_tenant", load_plan(spark, data_dir).dim_tenant)[0]


def user_change_hash(spark, data_dir):
    """Deduplicated users with the normalised role and the change hash over tenant, email, role."""
    return staging_plan(spark, data_dir).users_hashed


def drop_orphan_users(spark, data_dir):
    """Hashed users whose tenant is NULL or known to the tenant dimension after the upsert."""
    return load_plan(spark, data_dir).users_kept


def classify_user_changes(spark, data_dir):
    cols = [f.name for f in STAGING_USER.fields] + ["scd_hash", "change"]
    return load_plan(spark, data_dir).users_classified.select(*cols)


def expire_user_versions(spark, data_dir):
    """Current versions of changed users, closed the day before the batch date."""
    return load_plan(spark, data_dir).users_expired


def open_user_versions(spark, data_dir):
    """New current versions from the batch date for new and changed users."""
    return load_plan(spark, data_dir).users_opened


def touch_unchanged_users(spark, data_dir):
    """Current versions of unchanged users with refreshed creation and login times."""
    return load_plan(spark, data_dir).users_touched


def scd2_user_merge(spark, data_dir):
    """The user dimension after expiring, opening and touching versions for this batch."""
    store = WarehouseStore(spark, new_area(spark, "user-merge"))
    return store.write_table("dim_user", load_plan(spark, data_dir).dim_user)[0]


def seed_feature_dim(spark, data_dir):
    """The feature dimension as stored after the fixed feature list seeded it."""
    store = WarehouseStore(spark, new_area(spark, "feature-seed"))
    return store.write_table("dim_feature", staging_plan(spark, data_dir).dim_feature)[0]


def usage_fact_candidates(spark, data_dir):
    """Staged usage rows passing the basic fact checks, every copy kept."""
    return staging_plan(spark, data_dir).candidates


def resolve_dimension_keys(spark, data_dir):
    """Fact candidates with tenant and feature surrogate keys, unmatched rows dropped."""
    return load_plan(spark, data_dir).resolved_keys


def user_version_lookup(spark, data_dir):
    """Resolved candidates matched to the user version valid on the event's date."""
    return load_plan(spark, data_dir).user_versions_resolved.select(
        "usage_id", "tenant_id", "user_id", "feature_id", "used_at", "duration_sec", "user_valid_from", "user_sk"
    )


def dedup_fact_rows(spark, data_dir):
    """The latest fully resolved row per usage_id with its date key, in natural keys."""
    return fact_rows_natural(load_plan(spark, data_dir))


def fact_rebuild(spark, data_dir):
    """All staged usage up to the last batch date against its dimensions."""
    return fact_rows_natural(load_plan(spark, data_dir))


def fact_upsert(spark, data_dir):
    """The usage fact after this load's upsert, in natural keys."""
    t = loaded_tables(spark, data_dir)
    return fact_in_natural_keys(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], t["dim_feature"])


def _staging_rejects(spark, data_dir, rule: str, **options) -> DataFrame:
    """Evaluate one rule that reads staging only; its entries as stored in a quarantine.

    The entries equal those that the load for the last batch date logs, but no
    earlier load has to run.
    """
    entries = getattr(staging_plan(spark, data_dir, **options), rule)
    return WarehouseStore(spark, new_area(spark, "staging-rejects")).write_entries(query_run_id(DEFAULT_DATE), entries)


def reject_null_duration(spark, data_dir):
    """The opt-in NULL duration rule, switched on; its entries in the quarantine."""
    return _staging_rejects(spark, data_dir, "reject_null_duration", null_duration_rule=True)


def _run_rejects(spark, data_dir, source_table: str, reasons: tuple[str, ...]) -> DataFrame:
    return quarantine_all(spark, data_dir).where((F.col("source_table") == source_table) & F.col("reject_reason").isin(*reasons))


def reject_null_tenant(spark, data_dir):
    """Staged tenant rows with a NULL tenant_id."""
    return _staging_rejects(spark, data_dir, "reject_null_tenant")


def reject_null_user(spark, data_dir):
    """Staged user rows with a NULL user_id."""
    return _staging_rejects(spark, data_dir, "reject_null_user")


def reject_null_customer(spark, data_dir):
    """CRM rows with a NULL tenant_id."""
    return _staging_rejects(spark, data_dir, "reject_null_customer")


def reject_dup_tenant(spark, data_dir):
    """Staged tenant rows that lose the per-tenant ranking, with their rank."""
    return _staging_rejects(spark, data_dir, "reject_dup_tenant")


def reject_dup_user(spark, data_dir):
    """Staged user rows that lose the per-user ranking, with their rank."""
    return _staging_rejects(spark, data_dir, "reject_dup_user")


def reject_dup_customer(spark, data_dir):
    """CRM rows that lose the per-tenant ranking by customer name, with their rank."""
    return _staging_rejects(spark, data_dir, "reject_dup_customer")


def reject_orphan_customer(spark, data_dir):
    """CRM rows whose tenant is not among the staged tenants."""
    return _staging_rejects(spark, data_dir, "reject_orphan_customer")


def reject_orphan_user(spark, data_dir):
    """Staged user rows whose tenant is unknown to the tenant dimension after the upsert."""
    entries = load_plan(spark, data_dir).reject_orphan_user
    return WarehouseStore(spark, new_area(spark, "user-rejects")).write_entries(query_run_id(DEFAULT_DATE), entries)


def reject_dup_usage(spark, data_dir):
    """Staged usage rows that lose the per-usage_id ranking, with their rank."""
    return _staging_rejects(spark, data_dir, "reject_dup_usage")


def reject_invalid_usage(spark, data_dir):
    """Staged usage rows missing an id, a timestamp or a feature."""
    return _staging_rejects(spark, data_dir, "reject_invalid_usage")


def reject_negative_duration(spark, data_dir):
    """Staged usage rows with a negative duration."""
    return _staging_rejects(spark, data_dir, "reject_negative_duration")


def reject_unknown_feature(spark, data_dir):
    """Staged usage rows whose feature is not in the feature dimension."""
    return _staging_rejects(spark, data_dir, "reject_unknown_feature")


def reject_fk_diagnosis(spark, data_dir):
    """Candidates that cannot be loaded, with the first lookup that failed."""
    return _run_rejects(
        spark, data_dir, "staging.feature_usage",
        ("FK_TENANT_NOT_FOUND", "FK_FEATURE_NOT_FOUND", "FK_USER_NOT_FOUND_OR_NO_SCD2_MATCH", "FK_DATE_NOT_FOUND",
         "UNKNOWN_FK_ERROR"),
    )


def quarantine_all(spark, data_dir):
    """Every reject entry of the load for the last batch date, all rules."""
    store, outcome = replayed_load(spark, data_dir)
    if outcome.snapshot is None:
        raise RuntimeError(f"load for {outcome.batch_date} failed: {outcome.error}")
    return store.rejects_of(outcome.snapshot)


def _audit(spark, data_dir, check_names: tuple[str, ...]) -> DataFrame:
    store, outcome = replayed_load(spark, data_dir)
    rows = [r for r in outcome.audit_rows if r[1] in check_names]
    if outcome.status != "success" and not rows:
        raise RuntimeError(f"load for {outcome.batch_date} failed: {outcome.error}")
    return spark.createDataFrame(rows, AUDIT_CHECKS)


def audit_staging_counts(spark, data_dir):
    """Staging row counts of the last batch date, appended to the audit table.

    Only staging is read; no load has to run.
    """
    run_id = run_id_for(DEFAULT_DATE, "query")
    counts = load_inputs(spark, data_dir).staged_counts(DEFAULT_DATE)
    created = query_run_ts(DEFAULT_DATE)
    store = WarehouseStore(spark, new_area(spark, "staging-audit"))
    store.write_audit([
        (run_id, "staging_count", table, "rows_in_staging", rows, None, created) for table, rows in counts.items()
    ])
    return store.audit()


def audit_load_counts(spark, data_dir):
    """Rows the load upserted into the tenant and user dimensions and the fact."""
    return _audit(spark, data_dir, ("load_dim", "load_fact"))


def audit_reject_total(spark, data_dir):
    """The number of reject entries of the load, passed only at zero."""
    return _audit(spark, data_dir, ("dq_summary",))


def warehouse_load(spark, data_dir):
    """Run the load for the last batch date; its audit rows."""
    return _audit(spark, data_dir, ("staging_count", "load_dim", "load_fact", "dq_summary")).drop(
        "run_id", "created_at"
    )


# ------------------------------------------------------- the whole backfill

def warehouse_backfill(spark, data_dir):
    """The final usage fact of the backfill, in natural keys."""
    t = final_tables(spark, data_dir)
    return fact_in_natural_keys(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], t["dim_feature"]).select(
        *FACT_NATURAL_COLUMNS
    )


def post_run_gate(spark, data_dir):
    """The gate of every daily load of the backfill."""
    rows = warehouse(spark, data_dir).gate_rows()
    return spark.createDataFrame(
        rows, "batch_date date, tenants_total bigint, usage_events bigint, rejected_rows bigint, passed boolean"
    )


def late_usage_pickup(spark, data_dir):
    """Usage ids first loaded by a run later than their arrival batch.

    The fact records, per usage id, the batch date of the run that first
    inserted it (``loaded_on``); failed runs publish nothing, so their dates
    never appear.  Arrival is the least batch date among the id's staged rows.
    """
    return _late_pickups(final_tables(spark, data_dir)["fact_feature_usage"], read_table(spark, data_dir, "usage_rows"))


def late_source_pickup(spark, data_dir, source: str = "partner_", last_date: dt.date = dt.date(2025, 3, 28)):
    """Late pickups of another source, whose tables carry the prefix ``source``.

    Its tenants and users often reach the exports only after their usage.
    """
    wh = published_warehouse(spark, data_dir, end=last_date, source=source)
    return _late_pickups(wh.store.state_of(wh.final).fact, read_table(spark, data_dir, f"{source}usage_rows"))


def _late_pickups(fact: DataFrame, usage_rows: DataFrame) -> DataFrame:
    fact = fact.select("usage_id", F.col("loaded_on").alias("first_loaded_date"))
    arrival = (
        usage_rows.where(F.col("usage_id").isNotNull())
        .groupBy("usage_id").agg(F.min("batch_date").alias("arrival_date"))
    )
    return (
        fact.join(arrival, "usage_id")
        .where(F.col("first_loaded_date") > F.col("arrival_date"))
        .select("usage_id", "arrival_date", "first_loaded_date",
                F.datediff("first_loaded_date", "arrival_date").cast("int").alias("days_waiting"))
    )


def replay_idempotence_check(spark, data_dir):
    """Rerun the last date on the final state and compare every table."""
    wh = warehouse(spark, data_dir)
    before = wh.store.state_of(wh.final).tables()
    store, outcome = replayed_load(spark, data_dir, after_final=True)
    if outcome.snapshot is None:
        raise RuntimeError(f"replayed load failed: {outcome.error}")
    after = store.state_of(outcome.snapshot).tables()
    return checks.compare_states(before, after)


def constraint_check(spark, data_dir):
    """Violations of the warehouse's declared keys and not-null columns, per constraint."""
    return checks.constraint_check(final_tables(spark, data_dir))


def report_daily_usage(spark, data_dir):
    """Usage events per date in the final fact."""
    return reports.report_daily_usage(latest_tables(spark, data_dir)["fact_feature_usage"])


def report_enrichment_coverage(spark, data_dir):
    """All tenants and those with a CRM customer name."""
    return reports.report_enrichment_coverage(latest_dimensions(spark, data_dir)["dim_tenant"])


def report_missing_customer(spark, data_dir):
    """Tenants without a CRM customer name."""
    return reports.report_missing_customer(latest_dimensions(spark, data_dir)["dim_tenant"])


def report_usage_by_customer_type(spark, data_dir):
    """Usage events per CRM customer type, largest first."""
    t = latest_tables(spark, data_dir)
    return reports.report_usage_by_customer_type(t["fact_feature_usage"], t["dim_tenant"])


def report_user_history(spark, data_dir):
    """Every user version with its tracked columns and validity."""
    return reports.report_user_history(latest_dimensions(spark, data_dir)["dim_user"])


def report_reject_summary(spark, data_dir):
    """Reject entries of all successful runs per reason and severity."""
    wh = warehouse(spark, data_dir)
    return reports.report_reject_summary(wh.store.reject_counts(wh.published))


def reject_trend(spark, data_dir):
    """Reject entries of every successful backfill run per batch date, reason
    and severity: when each kind of defect appears and how it grows."""
    wh = warehouse(spark, data_dir)
    return reports.report_reject_trend(wh.store.reject_counts(wh.published))


def load_change_log(spark, data_dir):
    """Rows that each published load added, changed and removed, per table."""
    return change_log.load_change_log(warehouse(spark, data_dir))


def usage_without_export(spark, data_dir, export_date: dt.date = DEFAULT_WITHDRAWN):
    """The usage fact after a wrong tenant and user export was withdrawn."""
    wh = warehouse(spark, data_dir)
    reloaded = withdraw_export(
        wh, RawTables.read(spark, data_dir), export_date, LAST_BATCH, new_area(spark, "withdrawn")
    )
    t = reloaded.store.state_of(reloaded.final or wh.before(export_date)).tables()
    return fact_in_natural_keys(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], t["dim_feature"]).select(
        *FACT_NATURAL_COLUMNS
    )


def erase_departed_users(spark, data_dir):
    """Erase users who are no longer exported from staging, warehouse and quarantine."""
    raw = RawTables.read(spark, data_dir)
    users = erasure.departed_users(raw.user_rows)
    return erasure.erase_users(warehouse(spark, data_dir), raw, users, new_area(spark, "erased")).counts


def failed_rerun_check(spark, data_dir):
    """Rerun the last date with a failure, then without, and compare what readers see."""
    return rerun_check.failed_rerun_check(
        warehouse(spark, data_dir), load_inputs(spark, data_dir), new_area(spark, "reruns")
    )


def usage_row_accounting(spark, data_dir):
    """What became of every staged usage row, per batch date."""
    wh = warehouse(spark, data_dir)
    usage = read_table(spark, data_dir, "usage_rows").where(F.col("batch_date") <= F.lit(LAST_BATCH))
    return accounting.usage_row_accounting(usage, wh.store.state_of(wh.final))


def daily_usage_revisions(spark, data_dir):
    """How later loads revised the number of events reported for each day."""
    return accounting.daily_usage_revisions(warehouse(spark, data_dir))


def departed_accounts(spark, data_dir):
    """Tenants and users who vanished from the exports, and their usage since."""
    wh = warehouse(spark, data_dir)
    return accounting.departed_accounts(
        read_table(spark, data_dir, "tenant_rows"), read_table(spark, data_dir, "user_rows"), wh.store.state_of(wh.final)
    )


def active_users(spark, data_dir):
    """Daily, weekly and monthly active users per tenant and for all tenants."""
    t = latest_tables(spark, data_dir)
    return usage_reports.active_users(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"])


def user_retention(spark, data_dir):
    """How many users of each first week came back in each later week."""
    t = latest_tables(spark, data_dir)
    return usage_reports.user_retention(t["fact_feature_usage"], t["dim_user"])


def feature_adoption(spark, data_dir):
    """First use and share of users per tenant and feature, unused ones included."""
    t = latest_tables(spark, data_dir)
    return usage_reports.feature_adoption(
        t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], t["dim_feature"]
    )


def usage_by_plan_history(spark, data_dir):
    """Usage per month and the plan each tenant had on the day of the event."""
    t = latest_tables(spark, data_dir)
    return usage_reports.usage_by_plan_history(
        t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], read_table(spark, data_dir, "tenant_rows")
    )


def usage_tenant_mismatch(spark, data_dir):
    """Usage credited to another tenant than its user belonged to that day."""
    t = latest_tables(spark, data_dir)
    return usage_reports.usage_tenant_mismatch(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"])


# ------------------------------------- reports that need no stored warehouse

def known_usage(spark, data_dir, until: dt.date = DEFAULT_DATE, source: str = "mobile_usage_rows") -> DataFrame:
    """The facts of one usage source after the load for ``until``, from the raw exports."""
    names = (source, "tenant_rows", "user_rows", "feature_list")
    return usage_facts(*(read_table(spark, data_dir, name) for name in names), until)


def usage_sessions(spark, data_dir, source: str = "mobile_usage_rows"):
    """Sessions of each user: start, end, events and features."""
    return sessions.usage_sessions(known_usage(spark, data_dir, source=source))


def silent_user_risk(spark, data_dir, cutoff: dt.date = DEFAULT_CUTOFF, source: str = "mobile_usage_rows"):
    """Each user's risk of no event in the week after ``cutoff``, and whether it came true."""
    risks = silence.silence_risk(known_usage(spark, data_dir, cutoff, source), cutoff)
    later = known_usage(spark, data_dir, cutoff + dt.timedelta(days=silence.WEEK), source)
    return silence.with_outcome(risks, later, cutoff)


def staging_profile(spark, data_dir):
    """Row, NULL, blank, distinct and new value counts of every staged column and batch."""
    return profile.staging_profile({name: read_table(spark, data_dir, name) for name in profile.PROFILED_TABLES})


def tenant_versions(spark, data_dir):
    """Every version of each tenant's own and CRM attributes, with its days."""
    return tenant_history(
        read_table(spark, data_dir, "tenant_rows"), read_table(spark, data_dir, "crm_export_rows"), FIRST_BATCH, LAST_BATCH
    )


# ------------------------------------------------------------ user history

def user_history_rebuild(spark, data_dir):
    """The user version history from every weekly user export in order."""
    return history.user_history(read_table(spark, data_dir, "user_rows"), read_table(spark, data_dir, "tenant_rows"))


def users_as_of_date(spark, data_dir, as_of: dt.date = DEFAULT_AS_OF):
    return history.users_as_of(user_history_rebuild(spark, data_dir), as_of)


def assign_surrogate_keys(spark, data_dir):
    """The user surrogate key of every version of the history."""
    return user_history_rebuild(spark, data_dir).select("user_id", "valid_from", "user_sk")


# ---------------------------------------------------------------- run log

def run_ledger_state(spark, data_dir):
    """One current row per run from the append-only run status log."""
    return runlog.run_ledger_state(read_table(spark, data_dir, "run_log"))


def latest_successful_runs(spark, data_dir):
    """Per pipeline, the latest batch date with a successful run."""
    return runlog.latest_successful_runs(run_ledger_state(spark, data_dir))


def runs_to_restart(spark, data_dir):
    """Pipeline and batch date pairs with no successful run, with the last attempt."""
    return runlog.runs_to_restart(run_ledger_state(spark, data_dir))


def report_run_history(spark, data_dir):
    """All runs, newest first."""
    return runlog.report_run_history(run_ledger_state(spark, data_dir))


def first_load_usage_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage events per customer type after loading the first batch date
    into an empty warehouse (declared lazily, run by one action)."""
    plan = load_inputs(spark, data_dir).plan(
        WarehouseState.empty(spark), FIRST_BATCH, query_run_id(FIRST_BATCH), query_run_ts(FIRST_BATCH)
    )
    return reports.report_usage_by_customer_type(plan.fact, plan.dim_tenant)


# ------------------------------------------------------------ oracle SQL
# DuckDB SQL over the raw tables (registered as views under their names) for
# the jobs whose result plain SQL can state.  Each uses the jobs' default
# batch date, 2025-04-29.

_D = "DATE '2025-04-29'"

STAGED_USERS_SQL = f"""
SELECT user_id, tenant_id, email, role, created_at, last_login_at FROM user_rows
WHERE batch_date = (SELECT max(batch_date) FROM user_rows WHERE batch_date <= {_D})
"""

STAGED_TENANTS_SQL = f"""
SELECT tenant_id, name, plan, region, created_at FROM tenant_rows
WHERE batch_date = (SELECT max(batch_date) FROM tenant_rows WHERE batch_date <= {_D})
"""

DEDUP_TENANTS_SQL = f"""
SELECT tenant_id, name, plan, region, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY created_at DESC NULLS LAST,
         name ASC NULLS LAST, plan ASC NULLS LAST, region ASC NULLS LAST) AS rn
  FROM ({STAGED_TENANTS_SQL}) WHERE tenant_id IS NOT NULL) WHERE rn = 1
"""

DEDUP_USERS_SQL = f"""
SELECT user_id, tenant_id, email, role, created_at, last_login_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY last_login_at DESC NULLS LAST,
         created_at DESC NULLS LAST, tenant_id ASC NULLS LAST, email ASC NULLS LAST, role ASC NULLS LAST) AS rn
  FROM ({STAGED_USERS_SQL}) WHERE user_id IS NOT NULL) WHERE rn = 1
"""

USER_CHANGE_HASH_SQL = f"""
SELECT user_id, tenant_id, email, r AS role, created_at, last_login_at,
       md5(coalesce(tenant_id, '') || '|' || coalesce(email, '') || '|' || r) AS scd_hash
FROM (SELECT *, CASE WHEN role IS NULL OR role = '' THEN 'unknown' ELSE role END AS r FROM ({DEDUP_USERS_SQL}))
"""

CAST_CRM_TEXT_SQL = """
SELECT lower(tenant_id) AS tenant_id, customer_name, customer_type, country, industry,
       CAST(contract_start_date AS DATE) AS contract_start_date, account_owner, loaded_at
FROM crm_rows
"""

DEDUP_CUSTOMERS_SQL = f"""
SELECT tenant_id, customer_name, customer_type, country, industry, contract_start_date, account_owner FROM (
  SELECT *, row_number() OVER (PARTITION BY tenant_id ORDER BY customer_name ASC NULLS LAST,
         customer_type ASC NULLS LAST, country ASC NULLS LAST, industry ASC NULLS LAST,
         contract_start_date ASC NULLS LAST, account_owner ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn
  FROM ({CAST_CRM_TEXT_SQL}) WHERE tenant_id IS NOT NULL) WHERE rn = 1
"""

ENRICH_TENANTS_SQL = f"""
SELECT t.tenant_id, t.name, t.plan, t.region, t.created_at, c.customer_name, c.customer_type, c.country,
       c.industry, c.contract_start_date, c.account_owner
FROM ({DEDUP_TENANTS_SQL}) t LEFT JOIN ({DEDUP_CUSTOMERS_SQL}) c USING (tenant_id)
"""

USAGE_FACT_CANDIDATES_SQL = f"""
SELECT usage_id, tenant_id, user_id, feature_id, used_at, duration_sec FROM usage_rows
WHERE batch_date <= {_D} AND usage_id IS NOT NULL AND tenant_id IS NOT NULL AND user_id IS NOT NULL
  AND used_at IS NOT NULL AND feature_id IS NOT NULL AND feature_id <> ''
  AND duration_sec IS NOT NULL AND duration_sec >= 0
"""

USAGE_DATE_BOUNDS_SQL = f"""
SELECT min(CAST(used_at AS DATE)) AS min_date, max(CAST(used_at AS DATE)) AS max_date
FROM usage_rows WHERE batch_date <= {_D}
"""

BUILD_CALENDAR_SQL = """
WITH b AS (SELECT min(CAST(used_at AS DATE)) AS lo, max(CAST(used_at AS DATE)) AS hi FROM usage_rows),
d AS (SELECT CAST(x AS DATE) AS d FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(x))
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
       CAST(isoyear(d) AS INTEGER) AS iso_year, CAST(weekofyear(d) AS INTEGER) AS iso_week,
       CAST(isodow(d) AS INTEGER) AS day_of_week, dayname(d) AS day_name, isodow(d) >= 6 AS is_weekend
FROM d
"""

SEED_FEATURE_DIM_SQL = """
SELECT CAST(row_number() OVER (ORDER BY md5(feature_id), feature_id) AS BIGINT) AS feature_sk,
       feature_id, name, category, introduced_at
FROM (SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY name ASC NULLS LAST, category ASC NULLS LAST,
                                   introduced_at ASC NULLS LAST) AS rn
      FROM feature_list WHERE feature_id IS NOT NULL) WHERE rn = 1
"""
