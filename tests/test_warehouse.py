"""The daily load end to end on the smallest tables: a few dates in turn,
the laws of the published state, a replay and a failing gate."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from wareloom.operators.quality import union_all
from wareloom.plans import accounting, backfill, checks
from wareloom.plans.backfill import (
    LoadInputs,
    date_range,
    execute_load,
    run_backfill,
    run_ts_for,
    withdraw_export,
)
from wareloom.plans.change_log import load_change_log
from wareloom.plans.erasure import erase_users
from wareloom.plans.reports import report_reject_summary, report_reject_trend
from wareloom.plans.known_usage import usage_facts
from wareloom.plans.store import WarehouseStore
from wareloom.plans.warehouse import REJECT_RULES, fact_in_natural_keys, fact_rows_natural
from wareloom.sources.tables import RawTables

# Two weekly exports, an ordinary day after each.
DATES = date_range(dt.date(2025, 3, 1), dt.date(2025, 3, 9))


@pytest.fixture(scope="module")
def loaded(spark, sf_small):
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="wh-test-"))
    inputs = LoadInputs(spark, RawTables.read(spark, sf_small))
    return run_backfill(store, inputs, DATES), inputs


def test_every_date_publishes(loaded):
    result, _ = loaded
    assert [o.status for o in result.outcomes] == ["success"] * len(DATES)
    assert [s.batch_date for s in result.store.published()] == DATES


def test_exports_do_not_rewrite_the_fact(loaded):
    result, _ = loaded
    assert result.published[0].applied != result.final.applied
    assert len({folder.rsplit("/", 1)[0] for snap in result.published for folder in snap.fact.values()}) == 1


@pytest.mark.parametrize("day", [DATES[6], DATES[8]])
def test_facts_from_raw_exports_equal_the_loaded_fact(loaded, day):
    result, inputs = loaded
    raw, snap = inputs.raw, next(s for s in result.published if s.batch_date == day)
    t = result.store.state_of(snap).tables()
    fact = fact_in_natural_keys(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], t["dim_feature"])
    known = usage_facts(raw.usage_rows, raw.tenant_rows, raw.user_rows, raw.feature_list, day).drop("batch_date")
    assert known.count() > 0
    assert sorted(known.collect()) == sorted(fact.select(*known.columns).collect())


def declared(result, inputs, day):
    """The load for ``day`` over all staged usage, from the state published before it."""
    return inputs.plan(result.store.state_of(result.before(day)), day, "run", run_ts_for(day))


@pytest.mark.parametrize("day", [DATES[6], DATES[7]])
def test_incremental_loads_equal_a_full_load(loaded, day):
    result, inputs = loaded
    plan, snap = declared(result, inputs, day), next(s for s in result.published if s.batch_date == day)
    t = result.store.state_of(snap).tables()
    fact = fact_in_natural_keys(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], t["dim_feature"])
    expected = sorted(fact_rows_natural(plan).collect())
    assert sorted(fact.collect()) == expected and expected
    assert sum(snap.fact_rows.values()) == len(expected)
    assert {r.updated_at for r in t["dim_tenant"].collect()} == {run_ts_for(day)}

    single = union_all([getattr(plan, name) for name in REJECT_RULES]).drop("run_id")
    logged = sorted(map(tuple, result.store.rejects_of(snap).drop("run_id").collect()), key=repr)
    assert logged == sorted(map(tuple, single.collect()), key=repr)
    assert snap.figures["rejected"] == len(logged)


def test_published_state_laws(spark, loaded):
    result, _ = loaded
    t = result.store.state_of(result.final).tables()
    violations = checks.constraint_check(t).where(F.col("violations") > 0).collect()
    assert violations == []
    fact = fact_in_natural_keys(t["fact_feature_usage"], t["dim_tenant"], t["dim_user"], t["dim_feature"])
    assert fact.count() == t["fact_feature_usage"].count() == fact.select("usage_id").distinct().count()
    assert fact.where(F.col("duration_sec") < 0).count() == 0
    bad_range = fact.join(t["dim_user"].select("user_id", F.col("valid_from").alias("user_valid_from"), "valid_to"),
                          ["user_id", "user_valid_from"]).where(
        (F.to_date("used_at") < F.col("user_valid_from"))
        | (F.col("valid_to").isNotNull() & (F.to_date("used_at") > F.col("valid_to")))
    )
    assert bad_range.count() == 0


def test_audit_and_rejects(spark, loaded):
    result, _ = loaded
    last = result.outcomes[-1]
    audit = {(r[1], r[2]): r[4] for r in last.audit_rows}
    assert audit[("dq_summary", "dq.rejected_rows")] == last.gate.rejected_rows
    stored = result.store.rejects_of(last.snapshot)
    assert stored.count() == last.gate.rejected_rows
    sample = stored.where(F.col("source_table") == "staging.feature_usage").first()
    payload = json.loads(sample.record_payload)
    assert {"usage_id", "tenant_id", "user_id", "feature_id", "used_at", "duration_sec"} <= set(payload)


def test_replay_changes_nothing_but_update_stamps(spark, loaded):
    result, inputs = loaded
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="wh-replay-"))
    d = DATES[-1]
    out = execute_load(store, inputs, result.final, d, delay=dt.timedelta(days=1), rebuild=True)
    assert out.status == "success"
    diff = checks.compare_states(result.store.state_of(result.final).tables(), store.state_of(out.snapshot).tables())
    assert [tuple(r)[1:] for r in diff.collect()] == [(0, 0, 0)] * 5


def test_failed_gate_publishes_nothing(spark, loaded):
    result, inputs = loaded
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="wh-fail-"))
    d = dt.date(2025, 2, 1)  # before any export: no tenants, no facts
    out = execute_load(store, inputs, None, d)
    assert out.status == "failed" and out.snapshot is None and out.error.startswith("GateFailed")
    ledger = {r.status for r in store.ledger().collect()}
    assert ledger == {"running", "failed"}
    assert store.published() == []


def test_loaded_on_is_the_first_publishing_run(spark, loaded):
    result, _ = loaded
    first = {}
    for snap in result.store.published():
        fact = result.store.state_of(snap).fact
        for r in fact.select("usage_id").collect():
            first.setdefault(r.usage_id, snap.batch_date)
    final = {r.usage_id: r.loaded_on for r in result.store.state_of(result.final).fact.collect()}
    assert final == first


def test_reject_trend_adds_up_to_the_stored_rejects(loaded):
    result, _ = loaded
    counts = result.store.reject_counts(result.published)
    trend = report_reject_trend(counts).collect()
    for snap in result.published:
        assert sum(r.rejected for r in trend if r.batch_date == snap.batch_date) == snap.figures["rejected"]
    summary = report_reject_summary(counts).collect()
    assert sum(r.rejected for r in summary) == sum(s.figures["rejected"] for s in result.published)
    assert [r.rejected for r in summary] == sorted((r.rejected for r in summary), reverse=True)


def visible(store):
    """What readers see of every published run."""
    snaps = store.published()
    tables = {s.run_id: {n: sorted(map(repr, f.collect())) for n, f in store.state_of(s).tables().items()} for s in snaps[-1:]}
    rejects = {s.run_id: sorted(map(repr, store.rejects_of(s).collect())) for s in snaps[-2:]}
    return tables, rejects, sorted(map(repr, store.published_audit().collect()))


def test_failed_rerun_changes_nothing_that_readers_see(loaded):
    result, inputs = loaded
    store, last, before = result.store, result.final, visible(result.store)

    def refuse(outcomes):
        # Made up for this test: a failure after all results are written.
        raise RuntimeError("disk full")

    failed = execute_load(store, inputs, last, last.batch_date, approve=refuse)
    assert failed.status == "failed" and "disk full" in failed.error
    assert visible(store) == before
    again = execute_load(store, inputs, last, last.batch_date)
    assert again.status == "success" and again.run_id not in (failed.run_id, last.run_id)
    assert sorted(store.state_of(last).fact.collect()) == sorted(store.state_of(again.snapshot).fact.collect())
    assert store.rejects_of(again.snapshot).count() == last.figures["rejected"]
    ledger = {r.run_id: r for r in store.ledger().where("status = 'failed'").collect()}
    assert "disk full" in ledger[failed.run_id].comment


def test_stopped_backfill_goes_on_where_it_stopped(spark, sf_small, loaded, tmp_path, monkeypatch):
    inputs, store = LoadInputs(spark, RawTables.read(spark, sf_small)), WarehouseStore(spark, str(tmp_path))
    span, loads = backfill.execute_span, []

    def stopping(store, inputs, prior, dates, **options):
        loads.append(dates[0])
        if len(loads) == 2:
            raise KeyboardInterrupt
        return span(store, inputs, prior, dates, **options)

    monkeypatch.setattr(backfill, "execute_span", stopping)
    monkeypatch.setattr(backfill, "LONGEST_SPAN", 7)
    with pytest.raises(KeyboardInterrupt):
        run_backfill(store, inputs, DATES)
    result = run_backfill(store, inputs, DATES)
    assert loads == [DATES[0], DATES[7], DATES[7]]
    diff = checks.compare_states(
        loaded[0].store.state_of(loaded[0].published[len(DATES) - 1]).tables(), store.state_of(result.final).tables()
    )
    assert [tuple(row)[1:] for row in diff.collect()] == [(0, 0, 0)] * 5


def test_change_log_adds_up_to_the_final_tables(loaded):
    result, _ = loaded
    log = load_change_log(result).collect()
    assert len(log) == 5 * len(DATES) and all(row.rows_removed == 0 for row in log)
    for name, frame in result.store.state_of(result.final).tables().items():
        assert sum(row.rows_added for row in log if row.table_name == name) == frame.count()
    old, new = (result.store.state_of(snap).tables() for snap in result.published[-2:])
    counts = {r.table_name: (r.rows_added, r.rows_changed) for r in checks.compare_states(old, new).collect()}
    assert counts == {r.table_name: (r.rows_added, r.rows_changed) for r in log if r.batch_date == DATES[-1]}


def test_withdrawn_export_leaves_no_trace(spark, sf_small, tmp_path):
    dates = date_range(dt.date(2025, 3, 7), dt.date(2025, 3, 8))
    raw = RawTables.read(spark, sf_small)
    result = run_backfill(WarehouseStore(spark, str(tmp_path / "all")), LoadInputs(spark, raw), dates)
    before = sorted(result.store.state_of(result.final).fact.collect())
    reloaded = withdraw_export(result, raw, dates[1], dates[1], str(tmp_path / "reloaded"))

    kept = F.col("batch_date") != F.lit(dates[1])
    without = replace(raw, tenant_rows=raw.tenant_rows.where(kept), user_rows=raw.user_rows.where(kept))
    expected = run_backfill(WarehouseStore(spark, str(tmp_path / "without")), LoadInputs(spark, without), dates)
    diff = checks.compare_states(
        expected.store.state_of(expected.final).tables(), reloaded.store.state_of(reloaded.final).tables()
    )
    assert [tuple(row)[1:] for row in diff.collect()] == [(0, 0, 0)] * 5
    assert sorted(result.store.state_of(result.final).fact.collect()) == before


@pytest.mark.parametrize("day", [DATES[5]])
def test_a_load_can_go_on_from_any_date(spark, loaded, tmp_path, day):
    result, inputs = loaded
    snap, store = next(s for s in result.published if s.batch_date == day), WarehouseStore(spark, str(tmp_path))
    again = execute_load(store, inputs, result.before(day), day)
    assert again.snapshot.figures == snap.figures and again.snapshot.fact_rows == snap.fact_rows
    assert sorted(store.state_of(again.snapshot).fact.collect()) == sorted(result.store.state_of(snap).fact.collect())
    logged = [s.rejects_of(x).drop("run_id").collect() for s, x in ((store, again.snapshot), (result.store, snap))]
    assert sorted(logged[0], key=repr) == sorted(logged[1], key=repr)


def test_erased_users_stay_away(spark, sf_small, loaded, tmp_path):
    result, _ = loaded
    raw, state = RawTables.read(spark, sf_small), result.store.state_of(result.final)
    busy = state.fact.join(state.dim_user, "user_sk").groupBy("user_id").count().orderBy(F.desc("count"), "user_id")
    gone = [row.user_id for row in busy.limit(3).collect()]
    users = spark.createDataFrame([(user,) for user in [*gone, None]], "user_id string")
    erased = erase_users(result, raw, users, str(tmp_path))

    def left(frame):
        return frame.where(F.col("user_id").isin(gone)).count()

    counts = {row.table_name: row for row in erased.counts.collect()}
    assert counts["staging.user"].rows_removed == left(raw.user_rows) and left(erased.raw.user_rows) == 0
    assert counts["staging.feature_usage"].rows_removed == left(raw.usage_rows) and left(erased.raw.usage_rows) == 0
    assert counts["dw.fact_feature_usage"].rows_removed == sum(r["count"] for r in busy.limit(3).collect())
    logged = union_all([result.store.rejects_of(s) for s in result.published])
    about = F.get_json_object("record_payload", "$.user_id").isin(gone)
    assert counts["dq.rejected_rows"].rows_removed == logged.where(about).count() > 0
    assert sum(r.rows_removed + r.rows_left for r in [counts["dq.rejected_rows"]]) == logged.count()

    again = execute_load(erased.store, LoadInputs(spark, erased.raw), erased.final, DATES[-1])
    assert again.status == "success"
    after = erased.store.state_of(again.snapshot)
    assert left(after.dim_user) == 0 and after.dim_user.count() == counts["dw.dim_user"].rows_left
    assert after.fact.count() == counts["dw.fact_feature_usage"].rows_left
    assert erased.store.rejects_of(again.snapshot).where(about).count() == 0


def test_every_staged_row_is_accounted_for(spark, sf_small, loaded):
    result, _ = loaded
    usage = RawTables.read(spark, sf_small).usage_rows.where(F.col("batch_date") <= F.lit(DATES[-1]))
    state = result.store.state_of(result.final)
    rows = accounting.usage_row_accounting(usage, state).collect()
    staged = {r.batch_date: r["count"] for r in usage.groupBy("batch_date").count().collect()}
    assert {day: sum(r.staged_rows for r in rows if r.batch_date == day) for day in staged} == staged
    assert sum(r.staged_rows for r in rows if r.outcome == "LOADED") == state.fact.count()


def test_usage_revisions_add_up_to_the_daily_report(loaded):
    result, _ = loaded
    rows = accounting.daily_usage_revisions(result).collect()
    final = {r.date_id: r["count"] for r in result.store.state_of(result.final).fact.groupBy("date_id").count().collect()}
    assert {day: sum(r.change for r in rows if r.date_id == day) for day in final} == final
    first = next(s for s in result.published if s.batch_date == DATES[2])
    seen = {str(r.date_id): r["count"] for r in result.store.state_of(first).fact.groupBy("date_id").count().collect()}
    assert seen == first.fact_rows
    assert all(r.change for r in rows)
