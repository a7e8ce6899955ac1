"""Additive schema evolution of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_missing_columns(df: DataFrame, fields: StructType) -> DataFrame:
    """Add each field of ``fields`` that ``df`` lacks as a typed NULL.

    Existing columns are kept as they are, so applying twice equals applying
    once.
    """
    present = set(df.columns)
    missing = {f.name: F.lit(None).cast(f.dataType) for f in fields.fields if f.name not in present}
    return df.withColumns(missing) if missing else df
