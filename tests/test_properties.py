"""Property tests of the ranking and key laws on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wareloom.operators.dedup import losers, rank_rows, winners
from wareloom.operators.keys import assign_surrogate_keys

KEYS = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
VALS = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(KEYS, VALS, VALS), max_size=40)
SCHEMA = "k string, x int, y int"


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS, st.integers(min_value=1, max_value=6))
def test_winners_losers_and_null_keys_add_up(spark, rows, parts):
    df = spark.createDataFrame(rows, SCHEMA).repartition(parts)
    ranked = rank_rows(df, "k", [F.col("x").desc_nulls_last()])
    w, lo = winners(ranked).collect(), losers(ranked).count()
    nulls = sum(1 for r in rows if r[0] is None)
    assert len(w) + lo + nulls == len(rows)
    assert len(w) == len({r[0] for r in rows if r[0] is not None})
    # The winner has the greatest x of its key (NULL x only when all are NULL).
    for r in w:
        xs = [row[1] for row in rows if row[0] == r.k]
        assert r.x == (max(v for v in xs if v is not None) if any(v is not None for v in xs) else None)
    again = winners(rank_rows(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(7),
                              "k", [F.col("x").desc_nulls_last()])).collect()
    assert sorted(map(tuple, w), key=repr) == sorted(map(tuple, again), key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.sets(st.text(min_size=1, max_size=6), max_size=60), st.integers(min_value=0, max_value=10**6))
def test_new_keys_are_dense_and_above_the_stored_maximum(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = [r.sk for r in assign_surrogate_keys(df, ["key"], "sk", start).collect()]
    assert sorted(got) == list(range(start + 1, start + 1 + len(keys)))
