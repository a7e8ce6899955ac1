"""Sessions, silence risk, the staging profile and tenant versions on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wareloom.plans.profile import staging_profile
from wareloom.plans.sessions import usage_sessions
from wareloom.plans.silence import silence_risk, with_outcome
from wareloom.plans.tenant_history import tenant_history

FACTS = ("usage_id string, tenant_id string, user_id string, feature_id string, used_at timestamp_ntz, "
         "duration_sec int, batch_date date")
START = dt.datetime(2025, 3, 1, 22)


def joined(events, pause):
    """Sessions by linking every pair of events, one user at a time."""
    found = []
    for user in {e[2] for e in events}:
        groups = [[e] for e in events if e[2] == user]
        merged = True
        while merged:
            merged = False
            for i, a in enumerate(groups):
                for b in groups[i + 1:]:
                    if any(linked(x, y, pause) or linked(y, x, pause) for x in a for y in b):
                        a.extend(b)
                        groups.remove(b)
                        merged = True
                        break
                if merged:
                    break
        for own in groups:
            ends = [e[4] + dt.timedelta(seconds=e[5]) for e in own]
            found.append((user, min(e[4] for e in own), max(ends), len(own), sorted({e[3] for e in own})))
    return sorted(found)


def linked(first, second, pause):
    end = first[4] + dt.timedelta(seconds=first[5], minutes=pause)
    return first[4] <= second[4] <= end


@pytest.mark.parametrize("pause", [0, 30])
def test_sessions_link_events_across_hours_and_midnight(spark, pause):
    draw = random.Random(3)
    events = [
        (f"e{i}", "t", draw.choice("abc"), draw.choice(["f1", "f2", "f3"]),
         START + dt.timedelta(minutes=10 * draw.randrange(150)), draw.choice([0, 600, 1800, 9000]), START.date())
        for i in range(70)
    ]
    # Exactly the pause after the end, and one second more.
    events += [("x1", "t", "x", "f1", START, 60, START.date()),
               ("x2", "t", "x", "f1", START + dt.timedelta(minutes=1 + pause), 60, START.date()),
               ("x3", "t", "x", "f1", START + dt.timedelta(minutes=2 + 2 * pause, seconds=1), 0, START.date())]
    found = sorted(tuple(r) for r in usage_sessions(spark.createDataFrame(events, FACTS), pause).collect())
    assert found == joined(events, pause)
    assert [r[3] for r in found if r[0] == "x"] == [2, 1]


def history(cutoff, users=300):
    """Half of the users come every second day, the others stop after a random week."""
    draw, rows = random.Random(1), []
    first = cutoff - dt.timedelta(days=50)
    for user in range(users):
        stop = first + dt.timedelta(days=70 if user % 2 else 7 * draw.randrange(1, 8))
        for back in range(draw.randrange(2), 58, 2):
            day = first + dt.timedelta(days=back)
            if day < stop:
                at = dt.datetime.combine(day, dt.time(9))
                rows.append((f"{user}-{back}", "t", f"u{user}", "f", at, 5, day))
    return rows


def test_risk_tells_users_who_stopped_from_regular_ones(spark):
    cutoff = dt.date(2025, 4, 22)
    rows = history(cutoff)
    known = spark.createDataFrame([r for r in rows if r[6] <= cutoff], FACTS)
    found = with_outcome(silence_risk(known, cutoff), spark.createDataFrame(rows, FACTS), cutoff).collect()
    assert sorted(r.user_id for r in found) == sorted({r[2] for r in rows if r[6] <= cutoff})
    returned = {r[2] for r in rows if cutoff < r[4].date() <= cutoff + dt.timedelta(days=7)}
    assert all(r.went_silent == (r.user_id not in returned) for r in found)
    share = sum(r.went_silent for r in found) / len(found)
    error = sum((r.risk - r.went_silent) ** 2 for r in found) / len(found)
    assert error < 0.5 * share * (1 - share)


def test_risk_without_past_answers(spark):
    cutoff = dt.date(2025, 4, 22)
    noon = dt.datetime(2025, 4, 21, 12)
    new = spark.createDataFrame([("e", "t", "u", "f", noon, 5, cutoff)], FACTS)
    assert [tuple(r) for r in silence_risk(new, cutoff).collect()] == [("u", 0.5)]
    assert silence_risk(new.limit(0), cutoff).count() == 0


def test_profile_counts_repeats_blanks_and_new_values(spark):
    one, two = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    rows = spark.createDataFrame(
        [(one, "a", 1), (one, "a", 1), (one, None, None), (one, "  ", 2), (two, "", 2), (two, "A", 3), (two, "a", None)],
        "batch_date date, name string, size int",
    )
    found = {tuple(r) for r in staging_profile({"t": rows, "none": rows.limit(0)}).collect()}
    assert found == {
        ("t", one, "name", 4, 1, 1, 2, 2), ("t", two, "name", 3, 0, 1, 3, 2),
        ("t", one, "size", 4, 1, 0, 2, 2), ("t", two, "size", 3, 1, 0, 2, 1),
    }


def test_tenant_versions_follow_exports_and_extracts(spark):
    def day(n):
        return dt.date(2025, 3, n)

    a, b = "aaaaaaaa-0000-4000-8000-000000000001", "bbbbbbbb-0000-4000-8000-000000000002"
    exports = spark.createDataFrame(
        [(a, "A", "free", None, None, day(1)), (b, "B", "pro", None, None, day(1)),
         (a, "A", "free", None, None, day(8)), (a, "A", "pro", None, None, day(15)), (b, "B", "pro", None, None, day(15))],
        "tenant_id string, name string, plan string, region string, created_at timestamp_ntz, batch_date date",
    )
    crm = spark.createDataFrame(
        [(a.upper(), "Acme", None, None, None, "2024-01-01", None, None, day(3)),
         (b, "Bolt", None, None, None, None, None, None, day(3)),
         (b, "Bolt", None, None, None, None, None, None, day(10))],
        "tenant_id string, customer_name string, customer_type string, country string, industry string, "
        "contract_start_date string, account_owner string, loaded_at timestamp_ntz, batch_date date",
    )
    found = tenant_history(exports, crm, day(1), day(20)).select(
        "tenant_id", "valid_from", "valid_to", "plan", "customer_name")
    assert sorted(tuple(r) for r in found.collect()) == [
        (a, day(1), day(2), "free", None), (a, day(3), day(9), "free", "Acme"), (a, day(10), day(14), "free", None),
        (a, day(15), None, "pro", None),
        # Missing from the export of the 8th: the last row stays.
        (b, day(1), day(2), "pro", None), (b, day(3), None, "pro", "Bolt"),
    ]
