"""Point-in-time lookups, deduplication, the upsert and the diagnosis."""

from __future__ import annotations

import datetime as dt

from wareloom.operators import facts as fx
from wareloom.operators.calendar import calendar_build
from wareloom.plans.warehouse import LoadPlan, WarehouseState
from wareloom.schemas import FACT_USAGE
from wareloom.sources.tables import StagingAsOf

USAGE = "usage_id string, tenant_id string, user_id string, feature_id string, used_at timestamp_ntz, duration_sec int"
VERSIONS = "user_sk bigint, user_id string, valid_from date, valid_to date"


def test_version_boundaries(spark):
    versions = spark.createDataFrame(
        [(1, "u1", dt.date(2025, 3, 1), dt.date(2025, 3, 7)), (2, "u1", dt.date(2025, 3, 8), None)], VERSIONS
    )
    usage = spark.createDataFrame(
        [
            ("e1", "t", "u1", "f", dt.datetime(2025, 3, 7, 23, 59, 59, 999999), 1),
            ("e2", "t", "u1", "f", dt.datetime(2025, 3, 8, 0, 0, 0), 1),
            ("e3", "t", "u1", "f", dt.datetime(2025, 2, 28, 12, 0), 1),
        ],
        USAGE,
    )
    got = {r.usage_id: r.user_sk for r in fx.point_in_time_lookup(usage, versions).collect()}
    assert got == {"e1": 1, "e2": 2}


def test_pit_join_is_an_equi_join(spark):
    versions = spark.createDataFrame([], VERSIONS)
    usage = spark.createDataFrame([], USAGE)
    plan = fx.point_in_time_lookup(usage, versions)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_dedup_keeps_latest(spark):
    resolved = spark.createDataFrame(
        [
            ("e1", "t", "u", "f", dt.datetime(2025, 3, 1, 10, 0, 0), 5),
            ("e1", "t", "u", "f", dt.datetime(2025, 3, 2, 10, 0, 1), 7),
        ],
        USAGE,
    )
    best = fx.fact_dedup(resolved).collect()
    assert len(best) == 1 and best[0].duration_sec == 7 and best[0].date_id == 20250302


def test_upsert_moves_a_row_to_another_date(spark):
    first, second = dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 2, 10)
    stored = [
        ("e1", 1, 1, 1, 20250301, first, 5, first.date()),
        ("e9", 1, 1, 1, 20250301, first, 1, first.date()),
    ]
    new = [("e1", 1, 2, 1, 20250302, second, 7, None), ("e2", 1, 1, 1, 20250302, second, 3, None)]
    prior = WarehouseState.empty(spark)
    prior.fact = spark.createDataFrame(stored, FACT_USAGE)
    staging = StagingAsOf(second.date(), None, None, None, None, None, None, None)
    plan = LoadPlan(spark, staging, None, None, prior, "run", second)
    plan.fact_rows = spark.createDataFrame(new, FACT_USAGE).drop("loaded_on")
    assert sorted(map(tuple, plan.fact.collect())) == [
        ("e1", 1, 2, 1, 20250302, second, 7, first.date()),
        ("e2", 1, 1, 1, 20250302, second, 3, second.date()),
        ("e9", 1, 1, 1, 20250301, first, 1, first.date()),
    ]


def test_diagnosis_names_first_failure(spark):
    tenants = spark.createDataFrame([("t1", 1)], "tenant_id string, tenant_sk bigint")
    features = spark.createDataFrame([("f1", 1)], "feature_id string, feature_sk bigint")
    users = spark.createDataFrame([(1, "u1", dt.date(2025, 3, 1), None)], VERSIONS)
    days = calendar_build(spark, dt.date(2025, 3, 1), dt.date(2025, 3, 5))
    ts = dt.datetime(2025, 3, 2)
    usage = spark.createDataFrame(
        [
            ("a", "tX", "uX", "fX", ts, 1),
            ("b", "t1", "uX", "fX", ts, 1),
            ("c", "t1", "uX", "f1", ts, 1),
            ("d", "t1", "u1", "f1", dt.datetime(2025, 3, 9), 1),
            ("e", "t1", "u1", "f1", ts, 1),
        ],
        USAGE,
    )
    chain = fx.lookup_chain(usage, tenants, features, users, days)
    reasons = {r.usage_id: r.fk_reason for r in fx.unresolved_rows(chain).collect()}
    assert reasons == {"a": fx.FK_TENANT, "b": fx.FK_FEATURE, "c": fx.FK_USER, "d": fx.FK_DATE}
    assert sorted(r.usage_id for r in fx.resolved_rows(chain).collect()) == ["d", "e"]
