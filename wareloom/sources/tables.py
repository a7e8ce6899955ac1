"""Readers of the raw project tables and the staging a load for a date sees.

The raw tables hold every full export and every usage increment with its
``batch_date``.  A load for batch date D sees the latest full export on or
before D of each FULL table and all usage increments up to D.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wareloom.schemas import STAGING_CUSTOMER, STAGING_FEATURE, STAGING_TENANT, STAGING_USAGE, STAGING_USER

RAW_TABLES = (
    "usage_rows", "tenant_rows", "user_rows", "feature_rows", "feature_list", "crm_rows",
    "landing_files", "load_manifests", "run_log",
)


BATCH_DATE = StructField("batch_date", DateType())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class RawTables:
    """The raw inputs of the warehouse load."""

    tenant_rows: DataFrame
    user_rows: DataFrame
    feature_rows: DataFrame
    usage_rows: DataFrame
    crm_rows: DataFrame
    feature_list: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RawTables:
        return cls(
            tenant_rows=read_table(spark, data_dir, "tenant_rows"),
            user_rows=read_table(spark, data_dir, "user_rows"),
            feature_rows=read_table(spark, data_dir, "feature_rows"),
            usage_rows=read_table(spark, data_dir, "usage_rows"),
            crm_rows=read_table(spark, data_dir, "crm_rows"),
            feature_list=read_table(spark, data_dir, "feature_list"),
        )

    @classmethod
    def read_source(cls, spark: SparkSession, data_dir: str, source: str) -> RawTables:
        """Another source's tables, named with the prefix ``source``.

        It shares the feature list and has no feature exports and no CRM extract.
        """
        text = [f.name for f in STAGING_CUSTOMER.fields if f.name != "loaded_at"]
        crm = ", ".join(f"{name} string" for name in text) + ", loaded_at timestamp_ntz"
        return cls(
            tenant_rows=read_table(spark, data_dir, f"{source}tenant_rows"),
            user_rows=read_table(spark, data_dir, f"{source}user_rows"),
            feature_rows=spark.createDataFrame([], StructType([*STAGING_FEATURE.fields, BATCH_DATE])),
            usage_rows=read_table(spark, data_dir, f"{source}usage_rows"),
            crm_rows=spark.createDataFrame([], crm),
            feature_list=read_table(spark, data_dir, "feature_list"),
        )

    def cached(self) -> RawTables:
        """The same tables kept in executor memory, for repeated daily loads."""
        return RawTables(*(df.cache() for df in (
            self.tenant_rows, self.user_rows, self.feature_rows, self.usage_rows, self.crm_rows,
            self.feature_list,
        )))


def batch_dates(df: DataFrame) -> list[dt.date]:
    """Distinct batch dates of a raw table, ascending.

    One small job; the result has at most one entry per calendar day.
    """
    return [r[0] for r in df.select("batch_date").distinct().orderBy("batch_date").collect()]


def export_in_force(dates: list[dt.date], batch_date: dt.date) -> dt.date | None:
    """The greatest export date on or before ``batch_date``, or None."""
    best = None
    for d in dates:
        if d <= batch_date and (best is None or d > best):
            best = d
    return best


def _export(df: DataFrame, schema, export_date: dt.date | None) -> DataFrame:
    cols = [f.name for f in schema.fields]
    if export_date is None:
        return df.where(F.lit(False)).select(*cols)
    return df.where(F.col("batch_date") == F.lit(export_date)).select(*cols)


@dataclass
class StagingAsOf:
    """Staging contents seen by the load for one batch date."""

    batch_date: dt.date
    tenants: DataFrame
    users: DataFrame
    features: DataFrame
    usage: DataFrame
    tenant_export: dt.date | None
    user_export: dt.date | None
    feature_export: dt.date | None


def staging_as_of(
    raw: RawTables,
    batch_date: dt.date,
    export_dates: dict[str, list[dt.date]] | None = None,
) -> StagingAsOf:
    """Staging for ``batch_date``: the export in force of each FULL table and
    every usage row with ``batch_date`` on or before it, repeats kept.

    ``export_dates`` (table name to its batch dates) avoids listing them again
    when many dates are loaded in turn.  Filters are literals, so they reach
    the Parquet scan.
    """
    if export_dates is None:
        export_dates = {
            "tenant_rows": batch_dates(raw.tenant_rows),
            "user_rows": batch_dates(raw.user_rows),
            "feature_rows": batch_dates(raw.feature_rows),
        }
    t = export_in_force(export_dates["tenant_rows"], batch_date)
    u = export_in_force(export_dates["user_rows"], batch_date)
    f = export_in_force(export_dates["feature_rows"], batch_date)
    usage_cols = [c.name for c in STAGING_USAGE.fields]
    return StagingAsOf(
        batch_date=batch_date,
        tenants=_export(raw.tenant_rows, STAGING_TENANT, t),
        users=_export(raw.user_rows, STAGING_USER, u),
        features=_export(raw.feature_rows, STAGING_FEATURE, f),
        usage=raw.usage_rows.where(F.col("batch_date") <= F.lit(batch_date)).select(*usage_cols),
        tenant_export=t,
        user_export=u,
        feature_export=f,
    )
