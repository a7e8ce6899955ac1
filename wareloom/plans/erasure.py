"""Erase people from staging, warehouse and quarantine for good.

Stored versions are never changed in place.  Instead, what remains is written to a
new place: staged tables without the people's rows, and a warehouse store whose only
version of each table is the cleaned one.  Readers and loads move there, and the old
folders can be deleted.  Surrogate keys stay as they are and are not used again.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.functions.columns import packed_id
from wareloom.plans.backfill import BackfillResult
from wareloom.plans.store import Snapshot, WarehouseStore
from wareloom.sources.tables import RawTables


@dataclass
class Erasure:
    """The cleaned warehouse and staging, and the number of rows removed and left."""

    store: WarehouseStore
    final: Snapshot
    runs: list[Snapshot]
    raw: RawTables
    counts: DataFrame


def departed_users(user_rows: DataFrame) -> DataFrame:
    """Users of earlier exports who are not in the latest one."""
    users = user_rows.where("user_id is not null")
    latest = user_rows.agg(F.max("batch_date").alias("latest"))
    last_seen = users.groupBy("user_id").agg(F.max("batch_date").alias("last_seen"))
    # The other side is a single date.
    return last_seen.join(F.broadcast(latest), F.col("last_seen") < F.col("latest")).select("user_id")


def erase_users(result: BackfillResult, raw: RawTables, users: DataFrame, root: str) -> Erasure:
    """Write everything but the rows of ``users`` (user_id) below ``root``.

    Ids are compared exactly, and rows without a user_id stay.  Quality entries go if
    the row they log is about an erased user, for every run that logged them.
    """
    old, last, store = result.store, result.final, WarehouseStore(result.store.spark, root)
    gone = store.keep("erased_ids", users.where("user_id is not null").select(F.col("user_id").alias("gone_id")).distinct())

    def without(rows: DataFrame, key: str = "user_id") -> DataFrame:
        return rows.join(gone, F.expr(key) == F.col("gone_id"), "left_anti")

    staged = {name: store.keep(name, without(getattr(raw, name))) for name in ("user_rows", "usage_rows")}
    before = old.state_of(last)
    dim_user, dim_user_path = store.write_table("dim_user", without(before.dim_user))
    versions = before.dim_user.join(dim_user, "user_sk", "left_anti").select("user_sk")
    facts = store.write_fact_dates(
        old.read_facts(last).join(versions, "user_sk", "left_anti").withColumn("usage_id", packed_id("usage_id"))
    )
    written = {str(r["date_id"]): r["count"] for r in store.spark.read.parquet(facts).groupBy("date_id").count().collect()}

    payload_user = "get_json_object(record_payload, '$.user_id')"
    entries = {}
    for snap in result.published:
        line = snap.usage_entries[0]
        if line not in entries:
            longest = max((s for s in result.published if s.usage_entries[0] == line), key=lambda s: len(s.usage_entries))
            entries[line] = store.new_folder("usage_entries")
            without(old.usage_entries(longest), payload_user).write.parquet(entries[line])
        if snap.dimension_entries not in entries:
            entries[snap.dimension_entries] = store.new_folder("dimension_entries")
            without(store.spark.read.parquet(snap.dimension_entries), payload_user).write.parquet(
                entries[snap.dimension_entries]
            )
    # Earlier runs keep their quality entries only; their tables are gone.
    runs = [
        replace(
            s, tables={}, fact={}, fact_rows={}, usage_entries=[entries[s.usage_entries[0]]], closings=[],
            entries_until={}, written_until=s.batch_date,
            dimension_entries=entries[s.dimension_entries],
        )
        for s in result.published
    ]
    final = replace(
        runs[-1], tables=last.tables | {"dim_user": dim_user_path},
        fact={d: f"{facts}/day={d}" for d in written}, fact_rows=written,
    )
    runs[-1] = final
    for snap in runs:
        store.publish(snap)

    pairs = [
        ("staging.user", raw.user_rows, staged["user_rows"]),
        ("staging.feature_usage", raw.usage_rows, staged["usage_rows"]),
        ("dw.dim_user", before.dim_user, dim_user),
        ("dw.fact_feature_usage", before.fact, store.read_facts(final)),
    ]
    counts = [(name, one.count(), other.count()) for name, one, other in pairs]
    logged = [s.reject_counts(r).agg(F.sum("rejected")).first()[0] or 0 for s, r in ((old, result.published), (store, runs))]
    counts.append(("dq.rejected_rows", *logged))
    table = store.spark.createDataFrame(
        [(name, full - left, left) for name, full, left in counts], "table_name string, rows_removed long, rows_left long"
    )
    return Erasure(store, final, runs, replace(raw, **staged), table)
