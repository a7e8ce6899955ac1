"""The set-based user history equals merging every user export in turn."""

from __future__ import annotations

from pyspark.sql import functions as F

from wareloom.operators.dedup import keep_best
from wareloom.operators.scd import classify_changes, drop_orphans, scd2_merge, user_change_hash
from wareloom.plans.history import user_history, users_as_of
from wareloom.schemas import DIM_USER, STAGING_USER
from wareloom.sources.tables import batch_dates, read_table

USER_COLS = [f.name for f in STAGING_USER.fields]


def _sequential(spark, users, tenants):
    dim = spark.createDataFrame([], DIM_USER)
    max_sk = 0
    for d in batch_dates(users):
        export = users.where(F.col("batch_date") == d).select(*USER_COLS)
        best = keep_best(export, "user_id",
                         [F.col("last_login_at").desc_nulls_last(), F.col("created_at").desc_nulls_last()])
        known = tenants.where(F.col("batch_date") <= d).select("tenant_id")
        kept = drop_orphans(user_change_hash(best), "tenant_id", known)
        dim = scd2_merge(dim, classify_changes(kept, dim), d, max_sk)
        dim = spark.createDataFrame(dim.collect(), DIM_USER)
        max_sk = max([r.user_sk for r in dim.collect()] or [0])
    return dim


def test_history_equals_sequential_merges(spark, sf_small):
    users = read_table(spark, sf_small, "user_rows")
    tenants = read_table(spark, sf_small, "tenant_rows")
    fast = {(r.user_id, r.valid_from): tuple(r) for r in user_history(users, tenants).collect()}
    slow = {(r.user_id, r.valid_from): tuple(r) for r in _sequential(spark, users, tenants).collect()}
    assert fast == slow
    rows = list(fast.values())
    assert len({r[0] for r in rows}) == len(rows)  # user_sk never repeats


def test_as_of_date_picks_the_holding_version(spark, sf_small):
    users = read_table(spark, sf_small, "user_rows")
    tenants = read_table(spark, sf_small, "tenant_rows")
    hist = user_history(users, tenants)
    import datetime as dt

    x = dt.date(2025, 4, 1)
    got = users_as_of(hist, x)
    assert got.count() == got.select("user_id").distinct().count()
    assert got.where(F.col("valid_from") > F.lit(x)).count() == 0


def test_random_exports_merge_like_the_history(spark):
    """Random export sequences (made up for the test): users come and go,
    change tenant, email or role, and some tenants appear late."""
    import datetime as dt
    import random

    from wareloom.schemas import STAGING_TENANT

    for seed in range(3):
        rnd = random.Random(seed)
        dates = [dt.date(2025, 3, 1) + dt.timedelta(days=7 * i) for i in range(5)]
        users, tenants = [], []
        for i, d in enumerate(dates):
            for t in ("t1", "t2", "t3")[: 1 + i % 3]:
                tenants.append((t, "n", "p", "r", None, d))
            for u in range(8):
                if rnd.random() < 0.2:
                    continue
                tenants_here = rnd.choice(["t1", "t2", "t3", None])
                role = rnd.choice(["viewer", "admin", "", None])
                email = rnd.choice(["a@x", "b@x", "", None])
                login = dt.datetime(2025, 1, 1) + dt.timedelta(days=rnd.randrange(90))
                created = rnd.choice([None, dt.datetime(2024, 1, 1) + dt.timedelta(days=rnd.randrange(9))])
                users.append((f"u{u}", tenants_here, email, role, created, login, d))
                if rnd.random() < 0.15:  # a repeated user row with another login
                    users.append((f"u{u}", rnd.choice(["t1", "t9"]), email, role, created,
                                  login - dt.timedelta(days=1), d))
        ucols = [f.name for f in STAGING_USER.fields]
        user_df = spark.createDataFrame(users, ", ".join(
            f"{c} {t}" for c, t in zip([*ucols, "batch_date"],
                                       ["string"] * 4 + ["timestamp_ntz", "timestamp_ntz", "date"])))
        tcols = [f.name for f in STAGING_TENANT.fields]
        tenant_df = spark.createDataFrame(tenants, ", ".join(
            f"{c} {t}" for c, t in zip([*tcols, "batch_date"], ["string"] * 4 + ["timestamp_ntz", "date"])))
        fast = {(r.user_id, r.valid_from): tuple(r) for r in user_history(user_df, tenant_df).collect()}
        slow = {(r.user_id, r.valid_from): tuple(r) for r in _sequential(spark, user_df, tenant_df).collect()}
        assert fast == slow, seed



def test_history_matches_sql(spark, data_root):
    import os

    import duckdb

    from wareloom.plans.history import USER_HISTORY_SQL

    for folder in ("sf0.001", "sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        con = duckdb.connect()
        for t in ("user_rows", "tenant_rows"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
        want = sorted(map(tuple, con.execute(USER_HISTORY_SQL).fetchall()), key=repr)
        users = read_table(spark, path, "user_rows")
        tenants = read_table(spark, path, "tenant_rows")
        got = sorted((tuple(r) for r in user_history(users, tenants).collect()), key=repr)
        assert got == want, folder
