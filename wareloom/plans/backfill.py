"""Running daily loads against a store, one date or a whole range.

:func:`execute_load` runs one batch date: ledger ``running`` row, the dimensions if
their inputs changed, the usage rows that can have changed, the post-run gate, then
(if the gate passes) the snapshot and the ledger ``success`` row.  Any error, a
failed gate included, appends a ``failed`` row with the error text and publishes
nothing.

:func:`run_backfill` loads every date of a range in order, each starting from the
last published state.  Dates in a row are worked out together, so that each usage row is
resolved and written once however many exports lie between, and published one by one.  A backfill that stops goes on after the last
dates that any process has finished.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.config import checkpoint_root, exists, files_below, read_text_file, write_text_file
from wareloom.functions.columns import unpacked_id
from wareloom.operators import facts as fx
from wareloom.operators.quality import union_all
from wareloom.plans import usage_load
from wareloom.plans.store import Snapshot, WarehouseStore, held_on
from wareloom.plans.usage_load import UsageSpan
from wareloom.plans.warehouse import PIPELINE, Bounds, LoadPlan
from wareloom.sources.crm import cast_crm_text
from wareloom.sources.tables import RawTables, batch_dates, export_in_force, staging_as_of

# The batch date range the warehouse is loaded for by default.
FIRST_BATCH = dt.date(2025, 3, 1)
LAST_BATCH = dt.date(2025, 4, 29)
# Dates that a backfill works out together at most.
LONGEST_SPAN = 366

RUN_NAMESPACE = uuid.UUID("6f1c2b9e-4d0a-4c57-9a43-2f7f3d1e8b10")


def run_id_for(batch_date: dt.date, label: str) -> str:
    """A stable id for work on a batch date that publishes nothing.

    Loads take a new id for every attempt instead.
    """
    return str(uuid.uuid5(RUN_NAMESPACE, f"{label}:{batch_date.isoformat()}"))


def run_ts_for(batch_date: dt.date) -> dt.datetime:
    """The nominal run time of a date's load: 06:00 on the batch date."""
    return dt.datetime.combine(batch_date, dt.time(6, 0, 0))


def date_range(start: dt.date, end: dt.date) -> list[dt.date]:
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


class GateFailed(RuntimeError):
    """The post-run gate found no tenants or no facts on the batch date."""


@dataclass
class GateResult:
    batch_date: dt.date
    tenants_total: int
    usage_events: int
    rejected_rows: int

    @property
    def passed(self) -> bool:
        return self.tenants_total > 0 and self.usage_events > 0


@dataclass
class LoadOutcome:
    batch_date: dt.date
    run_id: str
    status: str
    snapshot: Snapshot | None
    gate: GateResult | None
    audit_rows: list[tuple] = field(default_factory=list)
    error: str | None = None


def _iso(d: dt.date | None) -> str | None:
    return d.isoformat() if d else None


def _now() -> dt.datetime:
    return dt.datetime.now(dt.UTC).replace(tzinfo=None, microsecond=0)


class LoadInputs:
    """Raw tables prepared once for loading many dates in turn.

    The raw tables are scanned by each load (every load rereads all staged
    usage), with the batch-date filters pushed into the Parquet scan; they
    are not cached, since at scale staged usage is far larger than memory.
    ``cache`` keeps them in executor memory for small inputs.
    """

    def __init__(self, spark: SparkSession, raw: RawTables, cache: bool = False):
        self.spark = spark
        self.raw = raw.cached() if cache else raw
        self.customers = cast_crm_text(self.raw.crm_rows)
        if cache:
            self.customers = self.customers.cache()
        self.export_dates = {
            "tenant_rows": batch_dates(self.raw.tenant_rows),
            "user_rows": batch_dates(self.raw.user_rows),
            "feature_rows": batch_dates(self.raw.feature_rows),
        }
        self._batch_stats: dict[str, list[tuple]] | None = None
        self._tokens: dict[str, str] | None = None
        self._event_dates: dict[dt.date, dt.date] | None = None

    @property
    def tokens(self) -> dict[str, str]:
        """Identity of the feature list's and the CRM extract's content: row
        count and an order-independent sum of row hashes (one small job)."""
        if self._tokens is None:
            parts = []
            for name, df in (("feature_list", self.raw.feature_list), ("crm", self.raw.crm_rows)):
                parts.append(df.agg(
                    F.count(F.lit(1)).alias("n"),
                    F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0)).alias("h"),
                ).select(F.lit(name).alias("name"), F.concat_ws(":", "n", F.col("h").cast("string")).alias("t")))
            rows = parts[0].unionByName(parts[1]).collect()
            self._tokens = {r["name"]: r["t"] for r in rows}
        return self._tokens

    @property
    def feature_token(self) -> str:
        return self.tokens["feature_list"]

    def applied(self, batch_date: dt.date) -> dict[str, str | None]:
        """What a load for ``batch_date`` applies: export dates, the feature
        list and the CRM extract."""
        return {
            "tenant_export": _iso(export_in_force(self.export_dates["tenant_rows"], batch_date)),
            "user_export": _iso(export_in_force(self.export_dates["user_rows"], batch_date)),
            "feature_list": self.tokens["feature_list"],
            "crm": self.tokens["crm"],
        }

    @property
    def batch_stats(self) -> dict[str, list[tuple]]:
        """Per table and batch date: row count, and for usage the least and
        greatest event date.  One job; one row per table and batch date
        reaches the driver."""
        if self._batch_stats is None:
            d = F.to_date("used_at")
            usage = self.raw.usage_rows.groupBy("batch_date").agg(
                F.count(F.lit(1)).alias("n"), F.min(d).alias("lo"), F.max(d).alias("hi")
            ).withColumn("t", F.lit("usage"))
            parts = [usage]
            for name, df in (("tenant", self.raw.tenant_rows), ("user", self.raw.user_rows)):
                parts.append(df.groupBy("batch_date").agg(
                    F.count(F.lit(1)).alias("n"), F.lit(None).cast("date").alias("lo"),
                    F.lit(None).cast("date").alias("hi"),
                ).withColumn("t", F.lit(name)))
            stats: dict[str, list[tuple]] = {"usage": [], "tenant": [], "user": []}
            for r in parts[0].unionByName(parts[1]).unionByName(parts[2]).collect():
                stats[r["t"]].append((r["batch_date"], int(r["n"]), r["lo"], r["hi"]))
            self._batch_stats = {k: sorted(v) for k, v in stats.items()}
        return self._batch_stats

    def bounds_up_to(self, batch_date: dt.date) -> Bounds:
        """Calendar bounds of all usage staged up to ``batch_date``."""
        rows = [r for r in self.batch_stats["usage"] if r[0] <= batch_date]
        lo = [r[2] for r in rows if r[2] is not None]
        hi = [r[3] for r in rows if r[3] is not None]
        return Bounds(min(lo) if lo else None, max(hi) if hi else None)

    def staged_counts(self, batch_date: dt.date) -> dict[str, int]:
        """Rows of each staging table a load for ``batch_date`` sees."""
        per = {t: {r[0]: r[1] for r in self.batch_stats[t]} for t in ("tenant", "user")}
        return {
            "staging.tenant": per["tenant"].get(export_in_force(self.export_dates["tenant_rows"], batch_date), 0),
            "staging.user": per["user"].get(export_in_force(self.export_dates["user_rows"], batch_date), 0),
            "staging.feature_usage": sum(r[1] for r in self.batch_stats["usage"] if r[0] <= batch_date),
        }

    @property
    def event_dates(self) -> dict[dt.date, dt.date]:
        """Each date of staged events with the first batch that holds one (one small job)."""
        if self._event_dates is None:
            dates = self.raw.usage_rows.groupBy(F.to_date("used_at").alias("day")).agg(F.min("batch_date").alias("batch"))
            self._event_dates = {r["day"]: r["batch"] for r in dates.collect() if r["day"]}
        return self._event_dates

    def span(self, dates: list[dt.date], prior: Snapshot | None) -> list[dt.date]:
        """The first of ``dates`` and those after it that a load can work out with it.

        A date without events will fail its gate, which decides where the next date
        starts from, so it stands alone.
        """
        def quiet(day: dt.date) -> bool:
            return self.event_dates.get(day, dt.date.max) > day

        end = 1
        while (
            end < min(len(dates), LONGEST_SPAN) and not quiet(dates[end - 1]) and not quiet(dates[end])
            and dates[end] - dates[end - 1] == dt.timedelta(days=1)
        ):
            end += 1
        return dates[:end]

    def plan(
        self, prior, batch_date, run_id, run_ts, stage=None, null_duration_rule=False, features_current=False,
        bounds: Bounds | None = None,
    ) -> LoadPlan:
        """The load plan for ``batch_date`` from state ``prior``."""
        kwargs = {} if stage is None else {"stage": stage}
        return LoadPlan(
            spark=self.spark, staging=staging_as_of(self.raw, batch_date, self.export_dates), customers=self.customers,
            feature_list=self.raw.feature_list, prior=prior, run_id=run_id, run_ts=run_ts,
            bounds=bounds or self.bounds_up_to(batch_date), null_duration_rule=null_duration_rule,
            features_current=features_current, **kwargs,
        )


def load_dimensions(store: WarehouseStore, plan: LoadPlan) -> dict:
    """Write the dimensions and their quality entries; the snapshot fields they give."""
    plan.dim_feature
    plan.dim_tenant
    entries = store.new_folder("dimension_entries")
    with ThreadPoolExecutor(max_workers=1) as pool:
        logged = pool.submit(lambda: plan.dimension_rule_rejects.drop("run_id", "rejected_at").write.parquet(entries))
        plan.dim_user
        logged.result()
    stamped = F.count_if(F.col("updated_at") == F.lit(plan.run_ts.isoformat(sep=" ")).cast("timestamp_ntz"))
    count = F.count(F.lit(1))
    # Counted from the files just written.
    parts = [
        plan.dim_tenant.agg(F.max("tenant_sk").alias("max_sk"), count.alias("n"), stamped.alias("m")),
        plan.dim_user.agg(F.max("user_sk"), count, F.lit(0).cast("long")),
        plan.dim_feature.agg(F.max("feature_sk"), count, F.lit(0).cast("long")),
        plan.users_classified.agg(F.lit(0).cast("long"), count, F.lit(0).cast("long")),
        store.spark.read.parquet(entries).agg(F.lit(0).cast("long"), count, F.lit(0).cast("long")),
    ]
    rows = union_all([p.toDF("max_sk", "n", "m").withColumn("part", F.lit(i)) for i, p in enumerate(parts)]).collect()
    tenants, users, features, classified, rejects = sorted(rows, key=lambda r: r["part"])
    return {
        "dimension_entries": entries,
        "tenant_stamp": plan.run_ts,
        "figures": {
            "max_tenant_sk": tenants["max_sk"] or 0, "max_user_sk": users["max_sk"] or 0,
            "max_feature_sk": features["max_sk"] or 0, "tenants_total": tenants["n"], "tenants_upserted": tenants["m"],
            "users_classified": classified["n"], "dimension_rejects": rejects["n"],
        },
    }


def span_dimensions(
    store: WarehouseStore, inputs: LoadInputs, prior: Snapshot | None, dates: list[dt.date], runs: dict[dt.date, str],
    delay: dt.timedelta = dt.timedelta(0), rebuild: bool = False,
) -> list[Snapshot]:
    """The dimensions after each of the dates, which pass their gates, from the state ``prior``.

    They are written once per export; ``rebuild`` writes those of the first date anyway.
    """
    states, last = [], prior
    for day in dates:
        applied, run_ts = inputs.applied(day), run_ts_for(day) + delay
        anew = rebuild and not states
        if last and last.applied == applied and not anew:
            fields = {name: getattr(last, name) for name in ("tables", "dimension_entries", "tenant_stamp", "figures")}
        else:
            written: dict[str, str] = {}
            plan = inputs.plan(
                store.state_of(last), day, runs[day], run_ts, store.stager(written),
                features_current=last is not None and not anew and last.applied["feature_list"] == applied["feature_list"],
            )
            fields = load_dimensions(store, plan)
            fields["tables"] = (last.tables if last else {}) | written
            store.release()
        last = Snapshot(
            seq=last.seq + 1 if last else 1, run_id=runs[day], batch_date=day, written_until=day, run_ts=run_ts,
            applied=applied, **fields,
        )
        states.append(last)
    return states


def _reopened_ids(store: WarehouseStore, prior: Snapshot, first: dt.date, dim_user: DataFrame) -> DataFrame:
    """Usage ids that new dimension rows may affect: those no lookup found so far, and
    facts dated after the end of the user version they belong to."""
    reasons = (fx.FK_TENANT, fx.FK_FEATURE, fx.FK_USER, fx.FK_DATE, fx.FK_UNKNOWN)
    waiting = store.usage_entries(prior).where(held_on(prior.batch_date)).where(F.col("reject_reason").isin(*reasons))
    later = [int(d) for d in prior.fact if int(d) >= int(first.strftime("%Y%m%d"))]
    ended = dim_user.where(F.col("valid_to") >= F.date_sub(F.lit(first), 1)).select("user_sk")
    moved = store.read_facts(prior, later).join(ended, "user_sk", "left_semi")
    return waiting.select("usage_id").union(moved.select("usage_id"))


def _load_facts(store: WarehouseStore, prior: Snapshot | None, copies: DataFrame, first: dt.date) -> tuple[dict, dict, list]:
    """Write the dates that the copies' facts are on: folders, and counts of what was written."""
    # At most one row per calendar date.
    dates = [r[0] for r in usage_load.loadable(copies).select("date_id").distinct().collect()]
    if prior is not None:
        dates = sorted({*dates, *store.dates_written_after(prior)})
    kept = {d: f for d, f in (prior.fact if prior else {}).items() if int(d) not in dates}
    if not dates:
        return kept, {}, []
    versions = usage_load.fact_versions(copies)
    if prior is None or not prior.fact:
        merged = usage_load.first_facts(versions)
    else:
        merged = usage_load.merged_facts(store.read_facts(prior, dates), versions, first)
    path = store.write_fact_dates(merged)
    # Counted from the files just written; rows of earlier loads count as one kind.
    counts = store.spark.read.parquet(path).groupBy(
        "date_id", F.greatest("row_from", F.date_sub(F.lit(first), 1)).alias("row_from"), "row_to",
        (F.col("loaded_on") == F.col("row_from")).alias("fresh"),
    ).count().collect()
    written = {str(r["date_id"]): f"{path}/day={r['date_id']}" for r in counts}
    return kept | written, written, counts


def _load_entries(store: WarehouseStore, prior: Snapshot | None, copies: DataFrame, span: UsageSpan, run_ts, null_rule: bool) -> dict:
    """Add the copies' quality entries and close the earlier ones of their ids."""
    entries, closings = store.new_folder("usage_entries"), store.new_folder("usage_closings")
    usage_load.usage_entries(copies, span, run_ts, null_rule).write.parquet(entries)
    if span.seen is None:
        return {"usage_entries": [entries], "closings": []}
    until = dict(prior.entries_until)
    if prior.written_until != prior.batch_date:
        until[prior.usage_entries[-1]] = prior.batch_date.isoformat()
    again = copies.where("usage_id is not null").where(F.col("batch_date") <= F.lit(span.seen))
    again.select(unpacked_id("usage_id").alias("usage_id"), F.lit(span.first).alias("closed_on")).distinct().write.parquet(closings)
    return {
        "usage_entries": [*prior.usage_entries, entries], "closings": [*prior.closings, closings], "entries_until": until,
    }


def _holds(row, day: dt.date) -> bool:
    return row["row_from"] <= day and (row["row_to"] is None or row["row_to"] > day)


def _span_snapshots(
    store: WarehouseStore, inputs: LoadInputs, prior: Snapshot | None, dates: list[dt.date], runs: dict[dt.date, str],
    delay: dt.timedelta, null_duration_rule: bool, rebuild: bool,
) -> list[Snapshot]:
    """Write the load's tables; one snapshot per date, not published yet."""
    first, last, run_ts = dates[0], dates[-1], run_ts_for(dates[0]) + delay
    rebuild = rebuild or prior is None or first <= prior.batch_date
    states, written = span_dimensions(store, inputs, prior, dates, runs, delay, rebuild), {}
    changes: dict[dt.date, dict[str, int]] = {}
    for state in states:
        keys = {sk: state.figures[f"max_{sk}"] for sk in ("tenant_sk", "user_sk")}
        if keys not in changes.values():
            changes[state.batch_date] = keys
    span = UsageSpan(dates, None if rebuild else prior.batch_date, changes)
    calendar = inputs.plan(
        store.state_of(prior), first, runs[first], run_ts, store.stager(written), bounds=inputs.bounds_up_to(last)
    ).dim_date
    tables = store.state_of(states[-1]).tables() | {"dim_date": calendar}
    reopened = None
    if not rebuild and any(s.applied != prior.applied for s in states):
        reopened = _reopened_ids(store, prior, first, tables["dim_user"])
    copies = usage_load.staged_copies(inputs.raw.usage_rows, span, reopened, store.keep)
    copies = store.keep("usage_copies", usage_load.resolved_copies(copies, span, tables))
    with ThreadPoolExecutor(max_workers=1) as pool:
        entries = pool.submit(_load_entries, store, prior, copies, span, run_ts, null_duration_rule)
        fact, rewritten, counts = _load_facts(store, prior, copies, first)
        fields = entries.result()
    snap = replace(states[-1], written_until=last, fact=fact, **fields)
    rejects = store.usage_entries(snap).where(F.col("row_to").isNull() | (F.col("row_to") > F.lit(first))).groupBy(
        F.greatest("row_from", F.lit(first)).alias("row_from"), "row_to"
    ).count().collect()
    untouched = {d: n for d, n in (prior.fact_rows if prior else {}).items() if d in fact and d not in rewritten}
    snaps = []
    for state in states:
        day, rows = state.batch_date, dict(untouched)
        for r in counts:
            if _holds(r, day):
                rows[str(r["date_id"])] = rows.get(str(r["date_id"]), 0) + r["count"]
        begun = [r for r in counts if r["row_from"] == day]
        bounds = inputs.bounds_up_to(day)
        known = [d for d in (prior and prior.calendar_min, prior and prior.calendar_max, bounds.min_date, bounds.max_date) if d]
        snaps.append(replace(
            state, tables=state.tables | written, written_until=last, fact=fact, fact_rows=rows, **fields,
            calendar_min=min(known, default=None), calendar_max=max(known, default=None),
            figures=state.figures | {
                "facts_added": sum(r["count"] for r in begun if r["fresh"]),
                "facts_changed": sum(r["count"] for r in begun if not r["fresh"]),
                "rejected": state.figures["dimension_rejects"] + sum(r["count"] for r in rejects if _holds(r, day)),
            },
        ))
    return snaps


def _outcome(inputs: LoadInputs, snap: Snapshot) -> LoadOutcome:
    """The gate and the audit rows of a written load."""
    f, day = snap.figures, snap.batch_date
    gate = GateResult(day, f["tenants_total"], snap.fact_rows.get(day.strftime("%Y%m%d"), 0), f["rejected"])
    rows = [
        *[("staging_count", table, "rows_in_staging", n, None) for table, n in inputs.staged_counts(day).items()],
        ("load_dim", "dw.dim_tenant", "rows_upserted", f["tenants_upserted"], None),
        ("load_dim", "dw.dim_user", "rows_inserted_or_updated", f["users_classified"], None),
        # Every load applies all staged usage, so it upserts each row of the fact.
        ("load_fact", "dw.fact_feature_usage", "rows_upserted", sum(snap.fact_rows.values()), None),
        ("dq_summary", "dq.rejected_rows", "rows_rejected", f["rejected"], f["rejected"] == 0),
    ]
    return LoadOutcome(day, snap.run_id, "success", snap, gate, [(snap.run_id, *row, snap.run_ts) for row in rows])


def execute_span(
    store: WarehouseStore,
    inputs: LoadInputs,
    prior: Snapshot | None,
    dates: list[dt.date],
    pipeline_name: str = PIPELINE,
    delay: dt.timedelta = dt.timedelta(0),
    null_duration_rule: bool = False,
    rebuild: bool = False,
    approve: Callable[[list[LoadOutcome]], bool] | None = None,
) -> list[LoadOutcome]:
    """Load dates in a row (see :meth:`LoadInputs.span`).

    Returns the outcomes of the dates that were decided: up to the first that failed.
    ``approve`` is asked when all is written, before anything counts as successful; if
    it raises or returns False, nothing is published.  With ``rebuild``, or for a date
    that is loaded already, all staged rows are worked out anew.
    """
    runs, started = {day: str(uuid.uuid4()) for day in dates}, _now()

    def log(days: list[dt.date], status: str, comment: str | None = None) -> None:
        finished = None if status == "running" else _now()
        store.ledger_append([(runs[d], pipeline_name, d, started, finished, status, comment) for d in days])

    log(dates, "running")
    gate = None
    try:
        snaps = _span_snapshots(store, inputs, prior, dates, runs, delay, null_duration_rule, rebuild)
        outcomes = [_outcome(inputs, snap) for snap in snaps]
        failed = next((i for i, o in enumerate(outcomes) if not o.gate.passed), None)
        store.write_audit([row for o in outcomes[:failed] or outcomes[:1] for row in o.audit_rows])
        if failed == 0:
            gate = outcomes[0].gate
            raise GateFailed(
                f"post-run gate failed for {gate.batch_date}: tenants={gate.tenants_total}, "
                f"facts on date={gate.usage_events}"
            )
        if failed:
            # Later dates must not build on a date that fails: load those before it alone.
            log(dates, "failed", f"to be loaded without {dates[failed]}, which fails its gate")
            return execute_span(
                store, inputs, prior, dates[:failed], pipeline_name, delay, null_duration_rule, rebuild, approve
            )
        for snap in snaps:
            store.publish(snap)
        if approve is not None and not approve(outcomes):
            raise RuntimeError("the load was not approved")
        log(dates, "success")
        return outcomes
    except Exception as exc:  # every failure is recorded in the ledger
        message = f"{type(exc).__name__}: {exc}"
        log(dates, "failed", message)
        return [LoadOutcome(dates[0], runs[dates[0]], "failed", None, gate, error=message)]
    finally:
        store.release()


def execute_load(store: WarehouseStore, inputs: LoadInputs, prior: Snapshot | None, batch_date: dt.date, **options) -> LoadOutcome:
    """Run one date's load, starting from snapshot ``prior``; options as :func:`execute_span`."""
    return execute_span(store, inputs, prior, [batch_date], **options)[0]


@dataclass
class BackfillResult:
    store: WarehouseStore
    outcomes: list[LoadOutcome]

    @property
    def published(self) -> list[Snapshot]:
        return [o.snapshot for o in self.outcomes if o.snapshot is not None]

    @property
    def final(self) -> Snapshot | None:
        pub = self.published
        return pub[-1] if pub else None

    def before(self, batch_date: dt.date) -> Snapshot | None:
        """The last state published by a run for a date before ``batch_date``."""
        pub = [s for s in self.published if s.batch_date < batch_date]
        return pub[-1] if pub else None

    def gate_rows(self) -> list[tuple]:
        rows = []
        for o in self.outcomes:
            g = o.gate
            if g is None:
                rows.append((o.batch_date, None, None, None, False))
            else:
                rows.append((o.batch_date, g.tenants_total, g.usage_events, g.rejected_rows, g.passed))
        return rows


def run_backfill(
    store: WarehouseStore, inputs: LoadInputs, dates: list[dt.date], last: Snapshot | None = None
) -> BackfillResult:
    """Load every date in order, from an empty warehouse or the state ``last``.

    Each span of dates leaves a file in the store once it is finished.  Whoever runs
    the same backfill on the same store reads those files and goes on after them, be
    it after a crash or beside another process.
    """
    outcomes: list[LoadOutcome] = []
    fails_next = False
    while len(outcomes) < len(dates):
        file = f"{store.root}/backfill/{dates[0]}_{len(outcomes):05d}.json"

        def claim(found: list[LoadOutcome], file=file) -> bool:
            return write_text_file(store.spark, file, json.dumps([_described(o) for o in found]), replace=False)

        if exists(store.spark, file):
            found = [_reopened(o) for o in json.loads(read_text_file(store.spark, file))]
        else:
            # A date that cut the last load short fails its gate: nothing is worked out with it.
            asked = inputs.span(dates[len(outcomes):], last)[:1 if fails_next else None]
            found = execute_span(store, inputs, last, asked, approve=claim)
            fails_next = found[-1].status == "success" and len(found) < len(asked)
            if found[0].status == "failed" and (exists(store.spark, file) or not claim(found)):
                continue
        outcomes += found
        last = next((o.snapshot for o in reversed(found) if o.snapshot), last)
    return BackfillResult(store, outcomes)


def withdraw_export(
    result: BackfillResult, raw: RawTables, export_date: dt.date, last_date: dt.date, root: str
) -> BackfillResult:
    """Reload every date from ``export_date`` on without the exports of that day.

    The reload starts from the state published before ``export_date``, so
    surrogate keys assigned earlier stay.  It writes to a store of its own below
    ``root``, under new run ids: readers keep the old warehouse until they are
    pointed to the returned one.  Staged usage is kept.
    """
    kept = F.col("batch_date") != F.lit(export_date)
    without = replace(raw, tenant_rows=raw.tenant_rows.where(kept), user_rows=raw.user_rows.where(kept))
    store = WarehouseStore(result.store.spark, root)
    return run_backfill(
        store, LoadInputs(store.spark, without), date_range(export_date, last_date), result.before(export_date)
    )


# ------------------------------------------------------------------ sharing

_BUILT: dict[tuple, BackfillResult] = {}

# Version of the stored warehouse layout and load semantics; a stored
# warehouse is reused only when it was built by the same version.
STORE_LAYOUT = "wareloom-0.2.0-3"


def _fingerprint(spark: SparkSession, data_dir: str, start: dt.date, end: dt.date, source: str) -> str:
    """Identity of a backfill's inputs: the table files with sizes and times."""
    h = hashlib.sha256()
    h.update(f"{data_dir}|{start}|{end}|{source}|{STORE_LAYOUT}".encode())
    own = [f"{source}{name}" for name in ("tenant_rows", "user_rows", "usage_rows")]
    for name in (*own, "feature_list", *([] if source else ["feature_rows", "crm_rows"])):
        for file in files_below(spark, f"{data_dir}/{name}.parquet"):
            h.update("|".join(map(str, file)).encode())
    return h.hexdigest()


def published_warehouse(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = FIRST_BATCH,
    end: dt.date = LAST_BATCH,
    reuse_stored: bool = True,
    source: str = "",
) -> BackfillResult:
    """The warehouse loaded for every date from ``start`` to ``end``.

    The loaded warehouse is kept below the shared checkpoint folder under an
    identity of its input files; a later call with the same inputs, in this
    or another process, reads what is published and loads only what is missing.
    With ``reuse_stored`` off the dates are loaded anew into a fresh store.
    ``source`` is the prefix of another source's tables.
    """
    key = (spark.sparkContext.applicationId, data_dir, start, end, source)
    if reuse_stored and key in _BUILT:
        return _BUILT[key]
    root = f"{checkpoint_root(spark)}/wareloom/warehouse/{_fingerprint(spark, data_dir, start, end, source)}"
    if not reuse_stored:
        root = f"{root}/{uuid.uuid4().hex}"
    raw = RawTables.read_source(spark, data_dir, source) if source else RawTables.read(spark, data_dir)
    _BUILT[key] = run_backfill(WarehouseStore(spark, root), LoadInputs(spark, raw), date_range(start, end))
    return _BUILT[key]


def _described(o: LoadOutcome) -> dict:
    return {
        "batch_date": o.batch_date.isoformat(), "run_id": o.run_id, "status": o.status,
        "snapshot": o.snapshot.to_json() if o.snapshot else None,
        "gate": None if o.gate is None else [o.gate.tenants_total, o.gate.usage_events, o.gate.rejected_rows],
        "audit_rows": [[*r[:6], r[6].isoformat()] for r in o.audit_rows],
        "error": o.error,
    }


def _reopened(o: dict) -> LoadOutcome:
    day = dt.date.fromisoformat(o["batch_date"])
    gate = None if o["gate"] is None else GateResult(day, *o["gate"])
    snap = Snapshot.from_json(o["snapshot"]) if o["snapshot"] else None
    rows = [(*r[:6], dt.datetime.fromisoformat(r[6])) for r in o["audit_rows"]]
    return LoadOutcome(day, o["run_id"], o["status"], snap, gate, rows, o["error"])
