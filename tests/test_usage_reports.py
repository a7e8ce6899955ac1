"""Usage reports against plain Python over small random facts."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wareloom.plans import usage_reports as reports

TENANTS = {1: "ta", 2: "tb", 3: "tc"}
# user_sk: user_id, tenant_id of the version; two versions stand for one person.
USERS = {1: ("ua", "ta"), 2: ("ua", "tb"), 3: ("ub", None), 4: ("uc", "tb"), 5: ("ud", "ta")}
FEATURES = {1: "f1", 2: "f2", 3: "f3"}
EXPORTS = [
    (dt.date(2025, 1, 10), "ta", "A", "free", None, dt.datetime(2024, 1, 1)),
    (dt.date(2025, 1, 10), "ta", "A", "pro", None, dt.datetime(2024, 1, 2)),
    (dt.date(2025, 2, 1), "ta", "A", None, None, dt.datetime(2024, 1, 1)),
    (dt.date(2025, 1, 20), "tb", "B", "free", None, None),
    (dt.date(2025, 1, 20), None, "?", "free", None, None),
]


@pytest.fixture(scope="module")
def events():
    draw = random.Random(5)
    start = dt.datetime(2025, 1, 1, 12)
    days = [draw.choice([0, 3, 30, 44, 45, draw.randrange(80)]) for _ in range(60)]
    return [
        (f"e{i}", draw.choice([1, 2]), draw.choice(list(USERS)), draw.choice([1, 2]), start + dt.timedelta(days=day))
        for i, day in enumerate(days)
    ]


@pytest.fixture(scope="module")
def tables(spark, events):
    return {
        "fact": spark.createDataFrame(
            events, "usage_id string, tenant_sk long, user_sk long, feature_sk long, used_at timestamp_ntz"),
        "dim_tenant": spark.createDataFrame(list(TENANTS.items()), "tenant_sk long, tenant_id string"),
        "dim_user": spark.createDataFrame(
            [(k, *v) for k, v in USERS.items()], "user_sk long, user_id string, tenant_id string"),
        "dim_feature": spark.createDataFrame(list(FEATURES.items()), "feature_sk long, feature_id string"),
    }


def rows(frame):
    found = [tuple(r) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_active_users(tables, events):
    found = rows(reports.active_users(tables["fact"], tables["dim_tenant"], tables["dim_user"]))
    dates = [e[4].date() for e in events]
    expected = set()
    for tenant in (None, *TENANTS):
        seen = {(USERS[e[2]][0], e[4].date()) for e in events if tenant in (None, e[1])}
        for back in range((max(dates) - min(dates)).days + 1):
            day = max(dates) - dt.timedelta(days=back)
            counts = [len({u for u, d in seen if 0 <= (day - d).days < length}) for length in (1, 7, 30)]
            if counts[2]:
                expected.add((TENANTS.get(tenant), day, *counts))
    assert found == expected


def test_user_retention(tables, events):
    found = rows(reports.user_retention(tables["fact"], tables["dim_user"]))
    weeks = {}
    for event in events:
        day = event[4].date()
        weeks.setdefault(USERS[event[2]][0], set()).add(day - dt.timedelta(days=day.weekday()))
    last = max(max(w) for w in weeks.values())
    expected = set()
    for cohort in {min(w) for w in weeks.values()}:
        members = [w for w in weeks.values() if min(w) == cohort]
        for later in range((last - cohort).days // 7 + 1):
            users = sum(cohort + dt.timedelta(weeks=later) in w for w in members)
            expected.add((cohort, later, users, users / len(members)))
    assert found == expected


def test_feature_adoption(tables, events):
    found = rows(reports.feature_adoption(**tables))
    expected = set()
    for tenant, tenant_id in TENANTS.items():
        everyone = {USERS[e[2]][0] for e in events if e[1] == tenant}
        for feature, feature_id in FEATURES.items():
            own = [e for e in events if e[1] == tenant and e[3] == feature]
            users = len({USERS[e[2]][0] for e in own})
            share = users / len(everyone) if everyone else None
            expected.add((tenant_id, feature_id, min((e[4] for e in own), default=None), users, share))
    assert found == expected


def test_usage_by_plan_history(spark, tables, events):
    exports = spark.createDataFrame(
        EXPORTS,
        "batch_date date, tenant_id string, name string, plan string, region string, created_at timestamp_ntz",
    )
    found = rows(reports.usage_by_plan_history(tables["fact"], tables["dim_tenant"], tables["dim_user"], exports))

    def plan(tenant, day):
        if tenant == 1:
            return "pro" if dt.date(2025, 1, 10) <= day < dt.date(2025, 2, 1) else None
        return "free" if day >= dt.date(2025, 1, 20) else None

    groups = {}
    for event in events:
        day = event[4].date()
        groups.setdefault((day.replace(day=1), plan(event[1], day)), []).append(event)
    assert found == {
        (*key, len(own), len({e[1] for e in own}), len({USERS[e[2]][0] for e in own})) for key, own in groups.items()
    }


def test_usage_tenant_mismatch(tables, events):
    found = rows(reports.usage_tenant_mismatch(tables["fact"], tables["dim_tenant"], tables["dim_user"]))
    assert found == {
        (e[0], e[4], USERS[e[2]][0], TENANTS[e[1]], USERS[e[2]][1])
        for e in events if USERS[e[2]][1] not in (None, TENANTS[e[1]])
    }


def test_reports_of_an_empty_fact(tables):
    none = tables["fact"].limit(0)
    assert reports.active_users(none, tables["dim_tenant"], tables["dim_user"]).count() == 0
    assert reports.user_retention(none, tables["dim_user"]).count() == 0
    adopted = reports.feature_adoption(none, tables["dim_tenant"], tables["dim_user"], tables["dim_feature"])
    assert adopted.where("users = 0 and user_share is null").count() == len(TENANTS) * len(FEATURES)
