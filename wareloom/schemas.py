"""Schemas of staging inputs, warehouse tables and bookkeeping tables.

Staging columns bind by position, so the order of fields here is the order of
columns in the CSV files.  Timestamps carry no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, TS, D, I, L, B = StringType(), TimestampNTZType(), DateType(), IntegerType(), LongType(), BooleanType()

STAGING_TENANT = _s(("tenant_id", S), ("name", S), ("plan", S), ("region", S), ("created_at", TS))
STAGING_USER = _s(
    ("user_id", S), ("tenant_id", S), ("email", S), ("role", S), ("created_at", TS), ("last_login_at", TS)
)
STAGING_FEATURE = _s(("feature_id", S), ("name", S), ("category", S), ("introduced_at", TS))
STAGING_USAGE = _s(
    ("usage_id", S), ("tenant_id", S), ("user_id", S), ("feature_id", S), ("used_at", TS), ("duration_sec", I)
)
STAGING_CUSTOMER = _s(
    ("tenant_id", S), ("customer_name", S), ("customer_type", S), ("country", S), ("industry", S),
    ("contract_start_date", D), ("account_owner", S), ("loaded_at", TS),
)

# Columns that are UUID text in each staging table (validated and lower-cased
# when read from CSV files).
UUID_COLUMNS = {
    "staging.tenant": ("tenant_id",),
    "staging.user": ("user_id", "tenant_id"),
    "staging.feature": (),
    "staging.feature_usage": ("usage_id", "tenant_id", "user_id"),
}

STAGING_SCHEMAS = {
    "staging.tenant": STAGING_TENANT,
    "staging.user": STAGING_USER,
    "staging.feature": STAGING_FEATURE,
    "staging.feature_usage": STAGING_USAGE,
}

CRM_COLUMNS = ("customer_name", "customer_type", "country", "industry", "contract_start_date", "account_owner")

DIM_TENANT = _s(
    ("tenant_sk", L), ("tenant_id", S), ("name", S), ("plan", S), ("region", S), ("created_at", TS),
    ("updated_at", TS), ("customer_name", S), ("customer_type", S), ("country", S), ("industry", S),
    ("contract_start_date", D), ("account_owner", S),
)
DIM_FEATURE = _s(("feature_sk", L), ("feature_id", S), ("name", S), ("category", S), ("introduced_at", TS))
DIM_DATE = _s(
    ("date_id", I), ("date", D), ("year", I), ("quarter", I), ("month", I), ("day", I), ("iso_year", I),
    ("iso_week", I), ("day_of_week", I), ("day_name", S), ("is_weekend", B),
)
DIM_USER = _s(
    ("user_sk", L), ("user_id", S), ("tenant_id", S), ("email", S), ("role", S), ("created_at", TS),
    ("last_login_at", TS), ("valid_from", D), ("valid_to", D), ("is_current", B), ("scd_hash", S),
)
# The usage fact; ``loaded_on`` is bookkeeping: the batch date of the run
# that first inserted the usage id, kept when later runs replace the row.
FACT_USAGE = _s(
    ("usage_id", S), ("tenant_sk", L), ("user_sk", L), ("feature_sk", L), ("date_id", I), ("used_at", TS),
    ("duration_sec", I), ("loaded_on", D),
)

ETL_RUN = _s(
    ("run_id", S), ("pipeline_name", S), ("batch_date", D), ("started_at", TS), ("finished_at", TS),
    ("status", S), ("comment", S),
)
AUDIT_CHECKS = _s(
    ("run_id", S), ("check_name", S), ("object_name", S), ("metric_name", S), ("metric_value", L),
    ("passed", B), ("created_at", TS),
)
REJECTED_ROWS = _s(
    ("run_id", S), ("source_table", S), ("reject_reason", S), ("reject_severity", S), ("record_pk", S),
    ("record_payload", S), ("rejected_at", TS),
)

MANIFEST_FILE = StructType([
    StructField("s3_key", S, True),
    StructField("relative_path", S, True),
    StructField("target_table", S, True),
    StructField("load_mode", S, True),
    StructField("rows_loaded_estimate", L, True),
    StructField("sha256", S, True),
])
MANIFEST = _s(
    ("run_id", S), ("pipeline", S), ("batch_date", S), ("started_at", S), ("finished_at", S), ("bucket", S),
    ("incoming_prefix", S), ("status", S), ("files", ArrayType(MANIFEST_FILE, True)),
)

# The usage fact expressed in natural keys, the form reports and checks return.
FACT_NATURAL_COLUMNS = (
    "usage_id", "tenant_id", "user_id", "user_valid_from", "feature_id", "date_id", "used_at", "duration_sec",
)
