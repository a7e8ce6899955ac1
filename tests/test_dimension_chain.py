"""Dimensions worked out without usage, and the jobs that rely on them."""

from __future__ import annotations

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from wareloom import jobs
from wareloom.plans.backfill import LoadInputs, date_range, run_backfill
from wareloom.plans.dimension_chain import dimension_states, passing_dates
from wareloom.plans.store import WarehouseStore
from wareloom.sources.tables import RawTables

# Two weekly exports and an ordinary day after each.
DATES = date_range(dt.date(2025, 3, 1), dt.date(2025, 3, 9))


@pytest.fixture(scope="module")
def inputs(spark, sf_small):
    return LoadInputs(spark, RawTables.read(spark, sf_small))


def test_states_equal_those_of_daily_loads(spark, inputs):
    loaded = run_backfill(WarehouseStore(spark, tempfile.mkdtemp(prefix="wh-test-")), inputs, DATES)
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="wh-test-"))
    states = dimension_states(store, inputs, DATES)
    for day in (0, 6, 7, 8):
        own, published = store.state_of(states[day]).tables(), loaded.store.state_of(loaded.published[day]).tables()
        for name in ("dim_tenant", "dim_user", "dim_feature"):
            rows = own[name].collect()
            assert rows and sorted(map(str, rows)) == sorted(map(str, published[name].collect()))


def test_dates_without_events_fail_their_gates(spark, inputs):
    assert passing_dates(inputs, DATES) == DATES
    quiet = inputs.raw.usage_rows.where(F.to_date("used_at") != F.lit(DATES[4]))
    assert passing_dates(LoadInputs(spark, replace(inputs.raw, usage_rows=quiet)), DATES) == DATES[:4] + DATES[5:]
    lost = F.when(F.to_date("used_at") != F.lit(DATES[4]), F.col("user_id")).otherwise(F.lit("nobody"))
    unknown = inputs.raw.usage_rows.withColumn("user_id", lost)
    assert passing_dates(LoadInputs(spark, replace(inputs.raw, usage_rows=unknown)), DATES) is None


def test_reports_and_load_steps_need_no_daily_loads(spark, sf_small, monkeypatch):
    def refuse(*args, **options):
        raise AssertionError("loads every date")

    monkeypatch.setattr(jobs, "published_warehouse", refuse)
    for job in (
        jobs.reject_orphan_user, jobs.dedup_fact_rows, jobs.resolve_dimension_keys, jobs.touch_unchanged_users,
        jobs.report_enrichment_coverage, jobs.report_daily_usage, jobs.scd2_user_merge, jobs.scd1_tenant_upsert,
        jobs.active_users, jobs.report_user_history,
    ):
        job(spark, sf_small).collect()
    facts = jobs.dedup_fact_rows(spark, sf_small).count()
    assert facts == sum(r["usage_events"] for r in jobs.report_daily_usage(spark, sf_small).collect()) > 0
