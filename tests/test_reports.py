"""Reports, account departures and schema growth on rows written by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql.types import DateType, StringType, StructField, StructType

from wareloom.operators.schema_evolution import add_missing_columns
from wareloom.plans import accounting, reports
from wareloom.plans.warehouse import WarehouseState

DAYS = [dt.date(2025, 3, d) for d in (1, 8, 15)]


def at(day: int, hour: int = 9) -> dt.datetime:
    return dt.datetime(2025, 3, day, hour)


@pytest.fixture(scope="module")
def state(spark) -> WarehouseState:
    fact = [(f"u{i}", tenant, user, 20250300 + day, at(day)) for i, (tenant, user, day) in enumerate(
        [(1, 1, 1), (1, 2, 9), (1, 3, 20), (2, 4, 9), (3, 4, 10)]
    )]
    tenants = [(1, "t1", "One", "pro", "ACME", "smb"), (2, "t2", "Two", "free", None, None), (3, "t3", None, None, "Z", "SMB")]
    users = [
        (1, "a", "t1", "a@x.example", "viewer", DAYS[0], dt.date(2025, 3, 7), False),
        (2, "a", "t1", "a@x.example", "editor", DAYS[1], None, True),
        (3, "b", "t1", None, "unknown", DAYS[0], None, True),
        (4, "c", None, None, "unknown", DAYS[0], None, True),
    ]
    empty = WarehouseState.empty(spark)
    return WarehouseState(
        dim_tenant=spark.createDataFrame(
            tenants, "tenant_sk long, tenant_id string, name string, plan string, customer_name string, customer_type string"
        ),
        dim_user=spark.createDataFrame(
            users, "user_sk long, user_id string, tenant_id string, email string, role string, valid_from date, "
            "valid_to date, is_current boolean"
        ),
        dim_feature=empty.dim_feature, dim_date=empty.dim_date,
        fact=spark.createDataFrame(fact, "usage_id string, tenant_sk long, user_sk long, date_id int, used_at timestamp_ntz"),
    )


def rows(frame) -> list[tuple]:
    return [tuple(row) for row in frame.collect()]


def test_usage_reports(state):
    assert rows(reports.report_daily_usage(state.fact)) == [(20250301, 1), (20250309, 2), (20250310, 1), (20250320, 1)]
    assert rows(reports.report_usage_by_customer_type(state.fact, state.dim_tenant)) == [("smb", 3), ("SMB", 1), (None, 1)]


def test_enrichment_reports(state):
    assert rows(reports.report_enrichment_coverage(state.dim_tenant)) == [(3, 2)]
    assert rows(reports.report_missing_customer(state.dim_tenant)) == [("t2", "Two", "free")]


def test_user_history_report(state):
    assert rows(reports.report_user_history(state.dim_user))[:2] == [
        ("a", "t1", "a@x.example", "viewer", DAYS[0], dt.date(2025, 3, 7), False),
        ("a", "t1", "a@x.example", "editor", DAYS[1], None, True),
    ]


def test_reject_summary_and_trend(spark):
    counts = spark.createDataFrame(
        [("r1", DAYS[0], "B", "warn", 2), ("r2", DAYS[1], "B", "warn", 1), ("r2", DAYS[1], "A", "error", 3), ("r3", DAYS[1], "C", "error", 9)],
        "run_id string, batch_date date, reject_reason string, reject_severity string, rejected long",
    )
    assert rows(reports.report_reject_summary(counts)) == [("C", "error", 9), ("A", "error", 3), ("B", "warn", 3)]
    assert rows(reports.report_reject_trend(counts))[0] == (DAYS[0], "B", "warn", 2)


def test_departed_accounts(spark, state):
    tenants = [("t1", DAYS[0]), ("t1", DAYS[1]), ("t2", DAYS[0]), ("t2", DAYS[2]), ("t3", DAYS[2]), (None, DAYS[0])]
    users = [("a", DAYS[0]), ("b", DAYS[2]), ("c", DAYS[1]), ("c", DAYS[0]), ("never used", DAYS[0])]
    found = accounting.departed_accounts(
        spark.createDataFrame(tenants, "tenant_id string, batch_date date"),
        spark.createDataFrame(users, "user_id string, batch_date date"), state,
    )
    assert sorted(rows(found)) == [
        ("tenant", "t1", DAYS[1], DAYS[2], 1, at(20)),
        ("user", "a", DAYS[0], DAYS[1], 1, at(9)),
        ("user", "c", DAYS[1], DAYS[2], 0, at(10)),
        ("user", "never used", DAYS[0], DAYS[1], 0, None),
    ]


def test_missing_columns_are_added_once(spark, state):
    fields = StructType([StructField("country", StringType()), StructField("contract_start_date", DateType())])
    grown = add_missing_columns(state.dim_tenant, fields)
    assert grown.columns[-2:] == ["country", "contract_start_date"]
    assert grown.where("country is null and contract_start_date is null").count() == 3
    assert add_missing_columns(grown, fields).schema == grown.schema
