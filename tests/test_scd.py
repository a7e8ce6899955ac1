"""Type 1 upsert and type 2 merge semantics."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from wareloom.operators.scd import classify_changes, scd1_upsert, scd2_merge, user_change_hash
from wareloom.schemas import DIM_USER

T0 = dt.datetime(2025, 3, 1, 6, 0)
T1 = dt.datetime(2025, 3, 2, 6, 0)


def test_scd1_overwrites_with_nulls_and_keeps_keys(spark):
    dim = spark.createDataFrame(
        [(1, "a", "Acme", "eu", T0), (2, "b", "Beta", "us", T0)],
        "sk bigint, id string, name string, region string, updated_at timestamp_ntz",
    )
    src = spark.createDataFrame([("a", "Acme", None), ("c", "Cera", "ap")], "id string, name string, region string")
    out = {r.id: r for r in scd1_upsert(dim, src, "id", "sk", ["name", "region"], T1, 2).collect()}
    assert out["a"].sk == 1 and out["a"].region is None and out["a"].updated_at == T1
    assert out["b"].updated_at == T0 and out["b"].region == "us"
    assert out["c"].sk == 3 and out["c"].updated_at == T1


def _users(spark, rows):
    return user_change_hash(
        spark.createDataFrame(
            rows, "user_id string, tenant_id string, email string, role string, created_at timestamp_ntz, "
            "last_login_at timestamp_ntz",
        )
    )


def _merge(spark, dim, rows, day, max_sk):
    """One merge, materialised as a new frame (as the load writes each state)."""
    classified = classify_changes(_users(spark, rows), dim)
    return spark.createDataFrame(scd2_merge(dim, classified, day, max_sk).collect(), DIM_USER)


def test_scd2_expire_open_touch(spark):
    empty = spark.createDataFrame([], DIM_USER)
    d1, d2 = dt.date(2025, 3, 1), dt.date(2025, 3, 8)
    c = dt.datetime(2025, 1, 1)
    v1 = _merge(spark, empty, [("u1", "t1", "a@x", None, None, dt.datetime(2025, 2, 1)),
                               ("u2", "t1", None, "viewer", c, dt.datetime(2025, 2, 1))], d1, 0)
    assert {r.user_id: r.role for r in v1.collect()} == {"u1": "unknown", "u2": "viewer"}
    # u1: role '' stays 'unknown' and created_at fills in (no new version);
    # u2: email NULL -> '' hashes alike (no new version), older login kept;
    # u3: new.
    v2 = _merge(spark, v1, [("u1", "t1", "a@x", "", c, dt.datetime(2025, 3, 5)),
                            ("u2", "t1", "", "viewer", None, dt.datetime(2025, 1, 1)),
                            ("u3", "t2", "c@x", "admin", c, None)], d2, 2)
    rows = {(r.user_id, r.valid_from): r for r in v2.collect()}
    assert len(rows) == 3
    assert rows[("u1", d1)].created_at == c and rows[("u1", d1)].last_login_at == dt.datetime(2025, 3, 5)
    assert rows[("u2", d1)].email is None and rows[("u2", d1)].last_login_at == dt.datetime(2025, 2, 1)
    assert rows[("u3", d2)].is_current and rows[("u3", d2)].user_sk == 3
    # u1 changes role: the old version closes the day before.
    d3 = dt.date(2025, 3, 15)
    v3 = _merge(spark, v2, [("u1", "t1", "a@x", "Editor", c, None)], d3, 3)
    rows = {(r.user_id, r.valid_from): r for r in v3.collect()}
    assert rows[("u1", d1)].valid_to == dt.date(2025, 3, 14) and not rows[("u1", d1)].is_current
    assert rows[("u1", d3)].is_current and rows[("u1", d3)].role == "Editor"
    assert v3.where(F.col("is_current")).groupBy("user_id").count().where("count > 1").count() == 0
    # Merging the same batch again changes nothing.
    again = _merge(spark, v3, [("u1", "t1", "a@x", "Editor", c, None)], d3, 4)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, v3.collect()))


def test_scd2_change_on_same_date_fails(spark):
    empty = spark.createDataFrame([], DIM_USER)
    d1 = dt.date(2025, 3, 1)
    v1 = _merge(spark, empty, [("u1", "t1", "a@x", "viewer", None, None)], d1, 0)
    with pytest.raises(PySparkException):
        _merge(spark, v1, [("u1", "t1", "a@x", "admin", None, None)], d1, 1).collect()
