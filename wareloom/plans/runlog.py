"""Run bookkeeping over the append-only run status log.

Each run writes a 'running' row, then 'success' or 'failed'.  Rows may be
repeated or arrive out of order, and some runs never write a final row.  All
folds here are aggregations with map-side combine, so a pipeline or run with
many rows never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank of each status when folding a run's rows: success beats failed beats running.
STATUS_RANK = {"success": 3, "failed": 2, "running": 1}

# Sorts after every real timestamp, so a missing finish time ranks last.
LAST_MICROS = 2**62


def _rank(status):
    expr = F.lit(0)
    for name, rank in STATUS_RANK.items():
        expr = F.when(status == F.lit(name), F.lit(rank)).otherwise(expr)
    return expr


def run_ledger_state(run_log: DataFrame) -> DataFrame:
    """One current row per run_id.

    status is 'success' if any row says so, else 'failed' if any does, else
    'running'.  started_at is the least of the run's rows; finished_at and
    comment come from a row carrying the final status (NULL for a running
    run).  Repeats and arrival order do not change the result.
    """
    ranked = run_log.withColumn("_rank", _rank(F.col("status")))
    folded = ranked.groupBy("run_id").agg(
        F.max("_rank").alias("_top"),
        F.min("pipeline_name").alias("pipeline_name"),
        F.min("batch_date").alias("batch_date"),
        F.min("started_at").alias("started_at"),
        # Among rows of the best status, the earliest finish (then comment)
        # is taken, so repeated final rows agree.
        F.min_by(
            F.struct("status", "finished_at", "comment"),
            F.struct(
                (-F.col("_rank")).alias("r"),
                F.coalesce(F.unix_micros(F.col("finished_at").cast("timestamp")), F.lit(LAST_MICROS)).alias("f"),
                F.col("comment").isNull().alias("cn"),
                F.col("comment").alias("c"),
            ),
        ).alias("_final"),
    )
    running = F.col("_top") <= F.lit(STATUS_RANK["running"])
    return folded.select(
        "run_id",
        "pipeline_name",
        "batch_date",
        "started_at",
        F.when(running, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("_final.finished_at")).alias("finished_at"),
        F.when(F.col("_top") == 3, F.lit("success")).when(F.col("_top") == 2, F.lit("failed"))
        .otherwise(F.lit("running")).alias("status"),
        F.when(running, F.lit(None).cast("string")).otherwise(F.col("_final.comment")).alias("comment"),
    )


def _desc_time(c: str):
    return -F.unix_micros(F.col(c).cast("timestamp"))


def latest_successful_runs(runs: DataFrame) -> DataFrame:
    """Per pipeline, the latest batch date with a successful run.

    run_id is the successful run of that date with the latest finished_at,
    ties broken by run_id ascending.  ``runs`` is :func:`run_ledger_state`.
    """
    ok = runs.where(F.col("status") == "success")
    best = ok.groupBy("pipeline_name").agg(
        F.min_by(
            F.struct("batch_date", "run_id", "finished_at"),
            F.struct(
                (-F.unix_date("batch_date")).alias("d"),
                F.coalesce(_desc_time("finished_at"), F.lit(0)).alias("f"),
                F.col("run_id").alias("r"),
            ),
        ).alias("_b")
    )
    return best.select("pipeline_name", "_b.batch_date", "_b.run_id", "_b.finished_at")


def runs_to_restart(runs: DataFrame) -> DataFrame:
    """Pipeline and batch date pairs with no successful run.

    last_run_id is the run with the latest started_at (ties by run_id
    ascending), last_state its state and attempts the number of distinct
    runs.  ``runs`` is :func:`run_ledger_state`.
    """
    grouped = runs.groupBy("pipeline_name", "batch_date").agg(
        F.max((F.col("status") == "success").cast("int")).alias("_any_ok"),
        F.count_distinct("run_id").alias("attempts"),
        F.min_by(
            F.struct("run_id", "status"),
            F.struct(_desc_time("started_at").alias("s"), F.col("run_id").alias("r")),
        ).alias("_last"),
    )
    return grouped.where(F.col("_any_ok") == 0).select(
        "pipeline_name",
        "batch_date",
        F.col("_last.run_id").alias("last_run_id"),
        F.col("_last.status").alias("last_state"),
        F.col("attempts").cast("long").alias("attempts"),
    )


def report_run_history(runs: DataFrame) -> DataFrame:
    """All runs, newest first (started_at descending, run_id ascending)."""
    return runs.orderBy(F.col("started_at").desc_nulls_last(), F.col("run_id").asc())


# Oracle SQL (DuckDB) for the ledger fold over a view named run_log.
RUN_LEDGER_STATE_SQL = """
WITH r AS (
  SELECT *, CASE status WHEN 'success' THEN 3 WHEN 'failed' THEN 2 WHEN 'running' THEN 1 ELSE 0 END AS rk
  FROM run_log
), top AS (
  SELECT run_id, max(rk) AS top, min(pipeline_name) AS pipeline_name, min(batch_date) AS batch_date,
         min(started_at) AS started_at
  FROM r GROUP BY run_id
), fin AS (
  SELECT r.run_id, r.finished_at, r.comment,
         row_number() OVER (PARTITION BY r.run_id ORDER BY r.finished_at NULLS LAST, r.comment NULLS LAST) AS rn
  FROM r JOIN top USING (run_id) WHERE r.rk = top.top
)
SELECT t.run_id, t.pipeline_name, t.batch_date, t.started_at,
       CASE WHEN t.top <= 1 THEN NULL ELSE f.finished_at END AS finished_at,
       CASE t.top WHEN 3 THEN 'success' WHEN 2 THEN 'failed' ELSE 'running' END AS status,
       CASE WHEN t.top <= 1 THEN NULL ELSE f.comment END AS comment
FROM top t JOIN fin f ON f.run_id = t.run_id AND f.rn = 1
"""

LATEST_SUCCESSFUL_RUNS_SQL = f"""
WITH s AS ({RUN_LEDGER_STATE_SQL}), ok AS (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name
                               ORDER BY batch_date DESC, finished_at DESC NULLS LAST, run_id) AS rn
  FROM s WHERE status = 'success'
)
SELECT pipeline_name, batch_date, run_id, finished_at FROM ok WHERE rn = 1
"""

RUNS_TO_RESTART_SQL = f"""
WITH s AS ({RUN_LEDGER_STATE_SQL}), g AS (
  SELECT pipeline_name, batch_date, max(CASE WHEN status = 'success' THEN 1 ELSE 0 END) AS any_ok,
         count(DISTINCT run_id) AS attempts
  FROM s GROUP BY pipeline_name, batch_date
), l AS (
  SELECT pipeline_name, batch_date, run_id, status,
         row_number() OVER (PARTITION BY pipeline_name, batch_date ORDER BY started_at DESC NULLS LAST, run_id) AS rn
  FROM s
)
SELECT g.pipeline_name, g.batch_date, l.run_id AS last_run_id, l.status AS last_state, g.attempts
FROM g JOIN l ON l.pipeline_name = g.pipeline_name AND l.batch_date = g.batch_date AND l.rn = 1
WHERE g.any_ok = 0
"""

REPORT_RUN_HISTORY_SQL = f"""
SELECT * FROM ({RUN_LEDGER_STATE_SQL}) ORDER BY started_at DESC NULLS LAST, run_id
"""
