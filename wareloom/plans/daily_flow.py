"""The daily flow over a landing area: per batch date, in order, load the pending
files of all its folders to staging, seed the feature dimension, run the warehouse
load on the staged rows and the post-run gate; stop at the first failing task.

Staging and the warehouse live below one work folder, so a rerun continues
where the last one stopped: files already listed by a successful manifest are
not loaded again, and each load starts from the last published snapshot.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.plans.backfill import GateFailed, LoadInputs, execute_load, run_ts_for
from wareloom.plans.store import Snapshot, WarehouseStore
from wareloom.schemas import STAGING_FEATURE, STAGING_TENANT, STAGING_USAGE, STAGING_USER
from wareloom.sources import intake, landing
from wareloom.sources.tables import RawTables

FLOW_TASKS = ("files_to_staging", "seed_feature_dim", "warehouse_load", "post_run_gate")


@dataclass
class FlowStep:
    batch_date: dt.date
    task: str
    status: str
    detail: str | None


def _staged(spark: SparkSession, root: str, table: str, schema, day: dt.date | None = None) -> DataFrame:
    cols = [f.name for f in schema.fields]
    df = intake.read_staging(spark, root, table)
    if df is None:
        return spark.createDataFrame([], schema).withColumn("batch_date", F.lit(None).cast("date"))
    return df.select(*cols, F.lit(day).alias("batch_date") if day else "batch_date")


def staged_inputs(
    spark: SparkSession, work_root: str, feature_list: DataFrame, crm_rows: DataFrame, day: dt.date
) -> RawTables:
    """Raw inputs of the load for ``day`` from the staging tables the intake wrote.

    A FULL table holds the last file of every export prefix.  All of them are in
    force on ``day``, however old their files are.
    """
    return RawTables(
        tenant_rows=_staged(spark, work_root, "staging.tenant", STAGING_TENANT, day),
        user_rows=_staged(spark, work_root, "staging.user", STAGING_USER, day),
        feature_rows=_staged(spark, work_root, "staging.feature", STAGING_FEATURE, day),
        usage_rows=_staged(spark, work_root, "staging.feature_usage", STAGING_USAGE),
        crm_rows=crm_rows,
        feature_list=feature_list,
    )


def seed_features(store: WarehouseStore, inputs: LoadInputs, last: Snapshot | None, day: dt.date) -> int:
    """Apply the feature list to the dimension and store the result; its row count.

    The load applies the list again, which changes nothing, and publishes it.
    """
    plan = inputs.plan(store.state_of(last), day, "", run_ts_for(day))
    return store.keep("seeded_features", plan.dim_feature).count()


def run_daily_flow(
    spark: SparkSession,
    landing_root: str,
    past_manifests: DataFrame,
    feature_list: DataFrame,
    crm_rows: DataFrame,
    work_root: str,
) -> list[FlowStep]:
    """Run the flow for every batch date; returns one step per task run.

    A date has one folder per export prefix.  They are staged and loaded together, so
    the number of loads does not grow with the number of exporting systems.
    """
    steps: list[FlowStep] = []
    store = WarehouseStore(spark, f"{work_root.rstrip('/')}/warehouse")
    listing = landing.list_batch_files(spark, landing_root, check=False)
    folders: dict[dt.date, set[str]] = {}
    for row in listing.select("batch_date", "batch_folder").distinct().collect():
        folders.setdefault(row["batch_date"], set()).add(row["batch_folder"])
    published = store.published()
    last = published[-1] if published else None
    for day in sorted(folders):
        run = intake.RunFields(str(uuid.uuid4()), intake.utc_text(run_ts_for(day)),
                               intake.utc_text(run_ts_for(day)), "landing")
        try:
            result = intake.files_to_staging(spark, landing_root, past_manifests, work_root, run, only_folders=folders[day])
            failed = result.failures.collect()
        except landing.LandingError as exc:
            failed = [(str(day), str(exc))]
        if failed:
            steps.append(FlowStep(day, "files_to_staging", "failed", "; ".join(f"{r[0]}: {r[1]}" for r in failed)))
            break
        steps.append(FlowStep(day, "files_to_staging", "success", f"{len(result.manifests)} manifest(s)"))
        inputs = LoadInputs(spark, staged_inputs(spark, work_root, feature_list, crm_rows, day))
        try:
            seeded = seed_features(store, inputs, last, day)
        except Exception as exc:  # the flow reports the failing task and stops
            steps.append(FlowStep(day, "seed_feature_dim", "failed", f"{type(exc).__name__}: {exc}"))
            break
        steps.append(FlowStep(day, "seed_feature_dim", "success", f"{seeded} feature(s)"))
        out = execute_load(store, inputs, last, day)
        gate_failed = out.error is not None and out.error.startswith(GateFailed.__name__)
        if out.status == "failed" and not gate_failed:
            steps.append(FlowStep(day, "warehouse_load", "failed", out.error))
            break
        steps.append(FlowStep(day, "warehouse_load", "success", None))
        if gate_failed:
            steps.append(FlowStep(day, "post_run_gate", "failed", out.error))
            break
        steps.append(FlowStep(day, "post_run_gate", "success", None))
        last = out.snapshot
    return steps


def steps_frame(spark: SparkSession, steps: list[FlowStep]) -> DataFrame:
    return spark.createDataFrame(
        [(s.batch_date, s.task, s.status, s.detail) for s in steps],
        "batch_date date, task string, status string, detail string",
    )
