"""Per-key ranking and surrogate keys: deterministic under any row order or
partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from wareloom.operators.dedup import keep_best, losers, rank_rows
from wareloom.operators.keys import assign_surrogate_keys

COLS = "tenant_id string, name string, plan string, region string, created_at string"


def test_ties_are_broken_by_remaining_columns(spark):
    rows = [
        ("t1", "Acme", "pro", "eu", "2025-01-01"),
        ("t1", "Acme", "pro", None, "2025-01-01"),
        ("t1", "ACME", "pro", "eu", "2025-01-01"),
        ("t2", "Beta", "free", "us", None),
        ("t2", "Beta", "free", "us", "2024-12-01"),
        (None, "Nokey", "free", "us", "2025-01-01"),
    ]
    winners = set()
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, COLS).repartition(parts).orderBy(F.rand(parts))
        best = keep_best(df, "tenant_id", [F.col("created_at").desc_nulls_last()])
        winners.add(tuple(sorted(tuple(r) for r in best.collect())))
    assert len(winners) == 1
    best = dict((r[0], r) for r in next(iter(winners)))
    assert set(best) == {"t1", "t2"}
    # 'ACME' sorts before 'Acme' in byte order.
    assert best["t1"][1] == "ACME"
    assert best["t2"][4] == "2024-12-01"


def test_losers_and_winners_add_up(spark):
    rows = [("k", str(i)) for i in range(5)] + [("j", "x"), ("j", "x"), (None, "z")]
    df = spark.createDataFrame(rows, "k string, v string")
    ranked = rank_rows(df, "k", [])
    assert ranked.count() == 7  # NULL key dropped
    assert losers(ranked).count() == 5
    assert sorted(r.rn for r in losers(ranked).where("k = 'j'").collect()) == [2]


def test_surrogate_keys_unique_and_independent_of_partitioning(spark):
    df = spark.createDataFrame([(f"id{i}",) for i in range(1000)], "key string")
    a = {r.key: r.sk for r in assign_surrogate_keys(df.repartition(1), ["key"], "sk", 41).collect()}
    b = {r.key: r.sk for r in assign_surrogate_keys(df.repartition(9).orderBy(F.rand()), ["key"], "sk", 41).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(42, 1042))


def test_surrogate_keys_equal_global_row_number(spark):
    df = spark.createDataFrame([(f"u{i}",) for i in range(300)], "key string")
    got = {r.key: r.sk for r in assign_surrogate_keys(df, ["key"], "sk", 0).collect()}
    expected = df.selectExpr("key", "row_number() over (order by md5(key), key) as sk")
    assert got == {r.key: r.sk for r in expected.collect()}
