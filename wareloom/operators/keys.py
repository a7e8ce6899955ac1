"""Surrogate keys that are unique, never reused and fixed once assigned.

New rows are spread over 256 buckets by the first byte of ``md5(key)``,
numbered inside their bucket by ``(md5(key), key)``, and offset by the sizes
of the buckets before them plus the largest key already in use.  The result
equals a global ``row_number() OVER (ORDER BY md5(key), key)`` plus the
stored maximum, without funnelling all rows through one task: the only
single-partition step is a running sum over at most 256 bucket counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def _key_text(keys: Sequence[str]):
    return F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])


def assign_surrogate_keys(new_rows: DataFrame, keys: Sequence[str], sk: str, start_after) -> DataFrame:
    """Add column ``sk`` numbering ``new_rows`` from ``start_after + 1``.

    ``start_after`` is the largest key in use (an int, or a Column holding a
    scalar).  The numbering depends only on the key values, not on row order
    or partitioning.
    """
    keys = list(keys)
    hashed = new_rows.withColumn("_sk_hash", F.md5(_key_text(keys))).withColumn(
        "_sk_bucket", F.conv(F.substring("_sk_hash", 1, 2), 16, 10).cast("int")
    )
    in_bucket = Window.partitionBy("_sk_bucket").orderBy("_sk_hash", *keys)
    numbered = hashed.withColumn("_sk_rn", F.row_number().over(in_bucket))
    # At most 256 rows: safe to broadcast and to number in one partition.
    offsets = (
        hashed.groupBy("_sk_bucket")
        .agg(F.count(F.lit(1)).alias("_sk_n"))
        .withColumn(
            "_sk_offset",
            F.sum("_sk_n").over(Window.orderBy("_sk_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        )
        .select("_sk_bucket", F.coalesce("_sk_offset", F.lit(0)).alias("_sk_offset"))
    )
    base = start_after if not isinstance(start_after, int) else F.lit(start_after)
    return (
        numbered.join(F.broadcast(offsets), "_sk_bucket")
        .withColumn(sk, (base + F.col("_sk_offset") + F.col("_sk_rn")).cast("long"))
        .drop("_sk_hash", "_sk_bucket", "_sk_rn", "_sk_offset")
    )
