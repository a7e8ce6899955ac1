"""Run ledger folds, compared with DuckDB SQL over the stored run log."""

from __future__ import annotations

import datetime as dt
import os

import duckdb

from wareloom.plans import runlog
from wareloom.sources.tables import read_table

LOG = "run_id string, pipeline_name string, batch_date date, started_at timestamp_ntz, finished_at timestamp_ntz, " \
      "status string, comment string"


def _duck(sql: str, path: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW run_log AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    return sorted(tuple(r) for r in rows)


def test_folds_match_sql(spark, sf_mid):
    path = os.path.join(sf_mid, "run_log.parquet")
    runs = runlog.run_ledger_state(read_table(spark, sf_mid, "run_log"))
    assert _norm(runs.collect()) == _norm(_duck(runlog.RUN_LEDGER_STATE_SQL, path))
    assert _norm(runlog.latest_successful_runs(runs).collect()) == _norm(_duck(runlog.LATEST_SUCCESSFUL_RUNS_SQL, path))
    assert _norm(runlog.runs_to_restart(runs).collect()) == _norm(_duck(runlog.RUNS_TO_RESTART_SQL, path))
    history = [tuple(r) for r in runlog.report_run_history(runs).collect()]
    assert [r[0] for r in history] == [r[0] for r in _duck(runlog.REPORT_RUN_HISTORY_SQL, path)]


def test_repeats_and_order_do_not_matter(spark):
    d = dt.date(2025, 4, 1)
    t = dt.datetime(2025, 4, 1, 5)
    rows = [
        ("r2", "p", d, t, t.replace(hour=6), "failed", "boom\nline 2"),
        ("r1", "p", d, t, None, "running", None),
        ("r1", "p", d, t, t.replace(hour=7), "success", None),
        ("r1", "p", d, t, t.replace(hour=7), "success", None),
        ("r2", "p", d, t, None, "running", None),
        ("r3", "p", d + dt.timedelta(days=1), t, None, "running", None),
    ]
    a = runlog.run_ledger_state(spark.createDataFrame(rows, LOG))
    b = runlog.run_ledger_state(spark.createDataFrame(list(reversed(rows)), LOG).repartition(3))
    assert _norm(a.collect()) == _norm(b.collect())
    state = {r.run_id: (r.status, r.finished_at, r.comment) for r in a.collect()}
    assert state["r1"] == ("success", t.replace(hour=7), None)
    assert state["r2"] == ("failed", t.replace(hour=6), "boom\nline 2")
    assert state["r3"] == ("running", None, None)
    restart = {(r.batch_date, r.last_run_id, r.last_state, r.attempts) for r in runlog.runs_to_restart(a).collect()}
    assert restart == {(d + dt.timedelta(days=1), "r3", "running", 1)}
    latest = runlog.latest_successful_runs(a).collect()
    assert [(r.pipeline_name, r.run_id) for r in latest] == [("p", "r1")]
