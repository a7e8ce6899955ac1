"""Staging-level jobs compared with independently written DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from wareloom import jobs
from wareloom.plans.profile import PROFILED_TABLES, STAGING_PROFILE_SQL
from wareloom.plans.sessions import MOBILE_SESSIONS_SQL
from wareloom.plans.tenant_history import TENANT_HISTORY_SQL

TABLES = (*PROFILED_TABLES, "feature_list", "crm_rows")

CASES = [
    ("staging_as_of", jobs.staging_as_of_users, jobs.STAGED_USERS_SQL),
    ("dedup_tenants", jobs.dedup_tenants, jobs.DEDUP_TENANTS_SQL),
    ("dedup_users", jobs.dedup_users, jobs.DEDUP_USERS_SQL),
    ("user_change_hash", jobs.user_change_hash, jobs.USER_CHANGE_HASH_SQL),
    ("cast_crm_text", jobs.cast_crm, jobs.CAST_CRM_TEXT_SQL),
    ("dedup_customers", jobs.dedup_customers, jobs.DEDUP_CUSTOMERS_SQL),
    ("enrich_tenants", jobs.enrich_tenants, jobs.ENRICH_TENANTS_SQL),
    ("usage_fact_candidates", jobs.usage_fact_candidates, jobs.USAGE_FACT_CANDIDATES_SQL),
    ("usage_date_bounds", jobs.usage_date_bounds, jobs.USAGE_DATE_BOUNDS_SQL),
    ("build_calendar", jobs.build_calendar, jobs.BUILD_CALENDAR_SQL),
    ("usage_sessions", jobs.usage_sessions, MOBILE_SESSIONS_SQL),
    ("staging_profile", jobs.staging_profile, STAGING_PROFILE_SQL),
    ("tenant_history", jobs.tenant_versions, TENANT_HISTORY_SQL),
]


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(rows):
    def key(v):
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        return v

    return sorted((tuple(key(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{folder} not present")
    got = _norm(tuple(r) for r in job(spark, path).collect())
    assert got == _norm(_duck(path, sql))
