"""Tenant versions that the type 1 tenant dimension overwrites."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wareloom.operators.dedup import keep_best
from wareloom.schemas import CRM_COLUMNS, STAGING_CUSTOMER, STAGING_TENANT
from wareloom.sources.crm import cast_crm_text
from wareloom.sources.tables import batch_dates, export_in_force

ATTRIBUTES = [f.name for f in STAGING_TENANT.fields if f.name != "tenant_id"] + list(CRM_COLUMNS)


def tenant_history(tenant_rows: DataFrame, crm_export_rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every version of a tenant's own and CRM attributes from ``first`` to ``last``.

    Each day's dimension holds the tenants of the latest export with the customers of
    the latest CRM extract.  A customer missing from the extract blanks the CRM columns;
    a tenant missing from the export keeps its last row.  ``valid_to`` is NULL for the
    version that holds on ``last``.

    The dimension can change only on days with a new export or extract, so only
    those are compared.
    """
    exports, extracts = batch_dates(tenant_rows), batch_dates(crm_export_rows)
    days = sorted({first, *(d for d in exports + extracts if first <= d <= last)})
    in_force = tenant_rows.sparkSession.createDataFrame(
        [(d, export_in_force(exports, d), export_in_force(extracts, d)) for d in days],
        "valid_from date, tenant_export date, crm_export date",
    )
    tenants = keep_best(
        tenant_rows.withColumnRenamed("batch_date", "tenant_export"), ["tenant_export", "tenant_id"],
        [F.col("created_at").desc_nulls_last()], tie_columns=[f.name for f in STAGING_TENANT.fields],
    )
    customers = keep_best(
        cast_crm_text(crm_export_rows, F.col("batch_date").alias("crm_export")), ["crm_export", "tenant_id"],
        [F.col("customer_name").asc_nulls_last()], tie_columns=[f.name for f in STAGING_CUSTOMER.fields],
    ).select("crm_export", "tenant_id", *CRM_COLUMNS)
    # At most one row per day of the span.
    daily = tenants.join(F.broadcast(in_force), "tenant_export").join(customers, ["crm_export", "tenant_id"], "left")
    by_day = Window.partitionBy("tenant_id").orderBy("valid_from")
    attributes = F.struct(*ATTRIBUTES)
    versions = daily.withColumn("same", attributes.eqNullSafe(F.lag(attributes).over(by_day))).where("not same")
    return versions.select(
        "tenant_id", "valid_from", F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"), *ATTRIBUTES
    )


# DuckDB SQL for the history from 2025-03-01 to 2025-04-29: the dimension of every
# single day, compared with that of the day before on which the tenant was exported.
TENANT_HISTORY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2025-03-01', DATE '2025-04-29', INTERVAL 1 DAY) AS g(d)
), in_force AS (
  SELECT day, (SELECT max(batch_date) FROM tenant_rows WHERE batch_date <= day) AS tenant_export,
         (SELECT max(batch_date) FROM crm_export_rows WHERE batch_date <= day) AS crm_export
  FROM days
), tenants AS (
  SELECT *, row_number() OVER (PARTITION BY batch_date, tenant_id ORDER BY created_at DESC NULLS LAST,
         name ASC NULLS LAST, plan ASC NULLS LAST, region ASC NULLS LAST) AS place
  FROM tenant_rows WHERE tenant_id IS NOT NULL
), customers AS (
  SELECT * REPLACE (lower(tenant_id) AS tenant_id, CAST(contract_start_date AS DATE) AS contract_start_date),
         row_number() OVER (PARTITION BY batch_date, lower(tenant_id) ORDER BY customer_name ASC NULLS LAST,
         customer_type ASC NULLS LAST, country ASC NULLS LAST, industry ASC NULLS LAST,
         CAST(contract_start_date AS DATE) ASC NULLS LAST, account_owner ASC NULLS LAST) AS place
  FROM crm_export_rows WHERE tenant_id IS NOT NULL
), daily AS (
  SELECT day, t.tenant_id, {'name': t.name, 'plan': t.plan, 'region': t.region, 'created_at': t.created_at,
         'customer_name': c.customer_name, 'customer_type': c.customer_type, 'country': c.country,
         'industry': c.industry, 'contract_start_date': c.contract_start_date, 'account_owner': c.account_owner} AS a
  FROM in_force f JOIN tenants t ON t.batch_date = f.tenant_export AND t.place = 1
  LEFT JOIN customers c ON c.batch_date = f.crm_export AND c.tenant_id = t.tenant_id AND c.place = 1
), compared AS (
  SELECT *, lag(a) OVER (PARTITION BY tenant_id ORDER BY day) AS before FROM daily
)
SELECT tenant_id, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY tenant_id ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to,
       unnest(a)
FROM compared WHERE before IS DISTINCT FROM a
"""
