"""Stage usage CSV files as they land, each file exactly once.

The landing area is read as a ``binaryFile`` stream of objects whose key ends
in ``/incremental/feature_usage.csv``.  Each micro-batch parses its files
(:func:`wareloom.sources.landing.parse_typed`) and writes every file's rows,
or its failure, to a location named by the file, overwriting on replay.  The
stream's checkpoint records processed files, so a restart or a second sight
of a file adds no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wareloom.config import exists, qualified
from wareloom.schemas import STAGING_USAGE, UUID_COLUMNS
from wareloom.sources import landing

USAGE_SUFFIX = "/incremental/feature_usage.csv"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass
class LandingIntake:
    spark: SparkSession
    root: str

    def rows(self) -> DataFrame | None:
        path = f"{self.root}/rows"
        return self.spark.read.parquet(path).drop("file_id") if exists(self.spark, path) else None

    def failures(self) -> DataFrame | None:
        path = f"{self.root}/failures"
        return self.spark.read.parquet(path).drop("file_id") if exists(self.spark, path) else None


def _stage_batch(landing_root_uri: str, out_root: str):
    def stage(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(
            F.expr(f"substring(path, {len(landing_root_uri) + 2})").alias("object_key"), "content"
        ).where(F.col("object_key").endswith(USAGE_SUFFIX))
        files = files.withColumn(
            "batch_date", F.to_date(F.regexp_extract("object_key", landing.FOLDER_PATTERN, 2))
        )
        parsed = landing.parse_typed(files, STAGING_USAGE, UUID_COLUMNS["staging.feature_usage"])
        dates = files.select("object_key", "batch_date")
        rows = parsed.rows.join(dates, "object_key").select(
            "object_key", "batch_date", *[f.name for f in STAGING_USAGE.fields]
        )
        for name, df in (("rows", rows), ("failures", parsed.failures)):
            (
                df.withColumn("file_id", F.sha2("object_key", 256))
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("file_id").parquet(f"{out_root}/{name}")
            )

    return stage


def run_landing_stream(spark: SparkSession, landing_root: str, out_root: str, checkpoint: str) -> LandingIntake:
    """Stage every usage file available now below ``landing_root``."""
    uri = qualified(spark, landing_root)
    stream = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "feature_usage.csv")
        .load(landing_root)
    )
    query = (
        stream.writeStream.foreachBatch(_stage_batch(uri, out_root.rstrip("/")))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return LandingIntake(spark, out_root.rstrip("/"))
