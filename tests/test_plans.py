"""Plan shape of the daily load: no Python on the data, no nested-loop or
cartesian joins, batch-date filters pushed into the Parquet scan."""

from __future__ import annotations

import datetime as dt

import pytest

from wareloom.functions.columns import packed_id, unpacked_id
from wareloom.plans import usage_load
from wareloom.plans.backfill import LoadInputs, run_ts_for
from wareloom.plans.store import ENTRY
from wareloom.plans.usage_load import UsageSpan
from wareloom.plans.warehouse import WarehouseState
from wareloom.sources.tables import RawTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="module")
def plan(spark, sf_small):
    inputs = LoadInputs(spark, RawTables.read(spark, sf_small))
    d = dt.date(2025, 3, 8)
    return inputs.plan(WarehouseState.empty(spark), d, "plan-test", run_ts_for(d))


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _usage_copies(inputs, plan):
    tables = {name: getattr(plan, name) for name in ("dim_tenant", "dim_user", "dim_feature", "dim_date")}
    span = UsageSpan([plan.batch_date], None)
    return usage_load.resolved_copies(usage_load.staged_copies(inputs.raw.usage_rows, span, None, None), span, tables), span


@pytest.mark.parametrize("step", ["dim_tenant", "dim_user", "fact", "dimension_rule_rejects", "lookup_chain", "entries", "versions"])
def test_no_python_and_no_nested_loops(spark, sf_small, plan, step):
    if step in ("entries", "versions"):
        copies, span = _usage_copies(LoadInputs(spark, RawTables.read(spark, sf_small)), plan)
        made = usage_load.fact_versions(copies) if step == "versions" else usage_load.usage_entries(copies, span, plan.run_ts)
    text = _physical(made if step in ("entries", "versions") else getattr(plan, step))
    for node in PYTHON_NODES + BAD_JOINS:
        assert node not in text, f"{step} plans {node}"


def test_moved_usage_carries_short_ids(spark, sf_small, plan):
    inputs = LoadInputs(spark, RawTables.read(spark, sf_small))
    copies, _ = _usage_copies(inputs, plan)
    assert copies.selectExpr("max(length(usage_id))").first()[0] <= 17
    ids = list(usage_load.ID_COLUMNS)
    staged = inputs.raw.usage_rows.where(f"batch_date <= date'{plan.batch_date}'").select(*ids)
    moved = usage_load.with_text_ids(copies.where("part = 0")).select(*ids)
    assert sorted(staged.collect(), key=str) == sorted(moved.collect(), key=str)


def test_packed_ids_give_back_any_text(spark):
    # Ids made up for this test.
    uuid = "0b5c1a52-7d1e-4c1b-9a43-00000000000f"
    texts = [uuid, uuid.upper(), uuid.replace("-", ""), uuid + "\n", "", " a", "\u00e9", None]
    ids = spark.createDataFrame([(text,) for text in texts], "id string").withColumn("packed", packed_id("id"))
    assert ids.select("packed").distinct().count() == len(texts)
    assert [r[0] for r in ids.select(unpacked_id("packed")).collect()] == texts


def test_staged_usage_filter_reaches_the_scan(plan):
    text = _physical(plan.staging.usage)
    assert "PushedFilters" in text and "batch_date" in text.split("PushedFilters")[1][:300]
    assert "ReadSchema" in text


def test_export_filter_reaches_the_scan(plan):
    text = _physical(plan.staging.tenants)
    assert "batch_date" in text.split("PushedFilters")[1][:300]


@pytest.mark.parametrize("null_duration_rule", [False, True])
def test_one_pass_usage_rules_equal_the_rule_frames(spark, sf_small, null_duration_rule):
    from wareloom.operators.quality import union_all

    inputs = LoadInputs(spark, RawTables.read(spark, sf_small))
    d = dt.date(2025, 4, 29)
    p = inputs.plan(WarehouseState.empty(spark), d, "rules-test", run_ts_for(d), null_duration_rule=null_duration_rule)
    names = ["reject_dup_usage", "reject_invalid_usage", "reject_negative_duration", "reject_null_duration",
             "reject_unknown_feature", "reject_fk_diagnosis"]
    per_rule = union_all([getattr(p, n) for n in names]).select(*ENTRY.names)
    one_pass = usage_load.usage_entries(*_usage_copies(inputs, p), run_ts_for(d), null_duration_rule).select(*ENTRY.names)
    assert one_pass.exceptAll(per_rule).count() == 0
    assert per_rule.exceptAll(one_pass).count() == 0
    assert one_pass.count() > 0


def test_one_pass_dimension_rules_equal_the_rule_frames(spark, sf_small):
    from wareloom.operators.quality import union_all

    inputs = LoadInputs(spark, RawTables.read(spark, sf_small))
    d = dt.date(2025, 3, 8)
    p = inputs.plan(WarehouseState.empty(spark), d, "rules-test", run_ts_for(d))
    names = ["reject_null_customer", "reject_dup_customer", "reject_orphan_customer", "reject_null_tenant",
             "reject_dup_tenant", "reject_null_user", "reject_dup_user", "reject_orphan_user"]
    per_rule = union_all([getattr(p, n) for n in names])
    one_pass = p.dimension_rule_rejects
    assert one_pass.exceptAll(per_rule).count() == 0
    assert per_rule.exceptAll(one_pass).count() == 0
    assert one_pass.count() > 0
