"""What each published load changed in the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.operators.quality import union_all
from wareloom.plans.backfill import BackfillResult
from wareloom.plans.checks import NATURAL_KEYS, compare_table
from wareloom.plans.store import Snapshot

CHANGE_COLUMNS = "batch_date date, table_name string, rows_added long, rows_changed long, rows_removed long"


def load_change_log(result: BackfillResult) -> DataFrame:
    """Rows added, changed and removed per published batch date and table.

    The fact's counts were taken by the load that wrote it, so no two versions of
    the fact are compared.  A dimension is compared only where a load changed
    more than its update times.
    """
    store, known, compared = result.store, [], []
    before: Snapshot | None = None
    for snap in result.published:
        old, new = store.state_of(before).tables(), store.state_of(snap).tables()
        for table in NATURAL_KEYS:
            if table == "fact_feature_usage":
                known.append((snap.batch_date, table, snap.figures["facts_added"], snap.figures["facts_changed"], 0))
            elif table == "dim_date":
                known.append((snap.batch_date, table, _days(snap) - _days(before), 0, 0))
            elif before is not None and _untouched(table, before, snap):
                known.append((snap.batch_date, table, 0, 0, 0))
            else:
                counts = compare_table(table, old[table], new[table])
                compared.append(counts.select(
                    F.lit(snap.batch_date).alias("batch_date"), "table_name", "rows_added", "rows_changed",
                    "rows_removed",
                ))
        before = snap
    return union_all([store.spark.createDataFrame(known, CHANGE_COLUMNS), *compared])


def _days(snap: Snapshot | None) -> int:
    """Days of the calendar, which has no gaps."""
    return (snap.calendar_max - snap.calendar_min).days + 1 if snap and snap.calendar_min else 0


def _untouched(table: str, before: Snapshot, after: Snapshot) -> bool:
    if before.tables.get(table) == after.tables.get(table):
        return True
    return table == "dim_tenant" and all(before.applied[key] == after.applied[key] for key in ("tenant_export", "crm"))
