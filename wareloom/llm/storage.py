"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wareloom.config import new_area


def stored(frame: DataFrame, kind: str) -> DataFrame:
    """Write ``frame`` below the shared checkpoint folder and read it back.

    The result no longer depends on the executors that computed it, is computed
    once however often it is used, and its size is known to the optimizer.
    """
    folder = new_area(frame.sparkSession, kind)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
