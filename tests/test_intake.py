"""File intake over a small landing area made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from wareloom.functions.columns import payload_json
from wareloom.plans.daily_flow import FLOW_TASKS, run_daily_flow
from wareloom.plans.store import WarehouseStore
from wareloom.schemas import MANIFEST

HEADER = "usage_id,tenant_id,user_id,feature_id,used_at,duration_sec\n"
ID = "00000000-0000-0000-0000-00000000000{}"


def usage_line(i: int) -> str:
    return f"{ID.format(i)},{ID.format(7)},{ID.format(8)},f101,2025-03-01 10:00:00,{i}\n"


def put(root, prefix: str, name: str, data: bytes) -> None:
    path = root / "exports" / prefix / "incoming" / "batch_date=2025-03-01" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)


def test_payload_keeps_microseconds(spark):
    at = dt.datetime(2025, 3, 1, 10, 0, 0, 123456)
    row = spark.createDataFrame([(at, None)], "at timestamp_ntz, other string").select(payload_json(["at", "other"])).first()
    payload = json.loads(row[0])
    assert dt.datetime.fromisoformat(payload["at"]) == at and payload["other"] is None


def test_folders_of_one_date_are_loaded_together(spark, tmp_path):
    for i, prefix in enumerate(("a", "b")):
        tenant, user, event = (ID.format(3 * i + n) for n in (1, 2, 3))
        put(tmp_path / "landing", prefix, "full/tenants.csv",
            f"tenant_id,name,plan,region,created_at\n{tenant},T,pro,eu,2025-01-01 00:00:00\n".encode())
        put(tmp_path / "landing", prefix, "full/users.csv",
            "user_id,tenant_id,email,role,created_at,last_login_at\n"
            f"{user},{tenant},u@example.org,viewer,2025-01-01 00:00:00,\n".encode())
        put(tmp_path / "landing", prefix, "incremental/feature_usage.csv",
            f"{HEADER}{event},{tenant},{user},f101,2025-03-01 10:00:00,5\n".encode())
    features = spark.createDataFrame(
        [("f101", "Search", "core", dt.datetime(2025, 1, 1))],
        "feature_id string, name string, category string, introduced_at timestamp_ntz",
    )
    text = "tenant_id customer_name customer_type country industry contract_start_date account_owner".split()
    crm = spark.createDataFrame([], ", ".join(f"{c} string" for c in text) + ", loaded_at timestamp_ntz")
    work = str(tmp_path / "work")
    steps = run_daily_flow(spark, str(tmp_path / "landing"), spark.createDataFrame([], MANIFEST), features, crm, work)
    assert [(s.task, s.status) for s in steps] == [(task, "success") for task in FLOW_TASKS]
    store = WarehouseStore(spark, f"{work}/warehouse")
    assert store.state_of(store.published()[-1]).fact.count() == 2
