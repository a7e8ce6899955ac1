"""Durable storage of the warehouse: versioned tables, snapshots, the shared
quarantine, audit rows and the run ledger.

Parquet tables have no transactions across tables, so a load writes what it
changes into new folders and then publishes a small JSON snapshot naming the
folders of every table.  The ledger's ``success`` row is appended last; readers
take snapshots whose run the ledger marks successful, so a failed or interrupted
run publishes nothing.  Every attempt has a run id of its own: nothing that a run
has published is ever written over, not even when the same date is loaded again.

* The usage fact has one folder per ``date_id``.  A load writes only the dates it
  touches; the snapshot names the latest folder of each.
* Quality entries are stored once, with the dates from and up to which loads log
  them.  A later load that works out an id anew closes the id's earlier entries.
* Rows of a load over several dates carry the dates they hold for, and a snapshot
  reads those of its own date.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from wareloom.config import exists, files_below, read_text_file, write_text_file
from wareloom.functions.columns import ntz_literal, unpacked_id
from wareloom.operators.quality import union_all
from wareloom.plans.warehouse import WarehouseState
from wareloom.schemas import AUDIT_CHECKS, DIM_DATE, DIM_FEATURE, DIM_TENANT, DIM_USER, ETL_RUN, FACT_USAGE, REJECTED_ROWS

DIMENSION_SCHEMAS = {
    "dim_tenant": DIM_TENANT,
    "dim_user": DIM_USER,
    "dim_feature": DIM_FEATURE,
    "dim_date": DIM_DATE,
}
HELD_FOR = [StructField("row_from", DateType()), StructField("row_to", DateType())]
STORED_FACT = StructType([*FACT_USAGE.fields, *HELD_FOR])
ENTRY = StructType([f for f in REJECTED_ROWS.fields if f.name not in ("run_id", "rejected_at")])
USAGE_ENTRY = StructType([*ENTRY.fields, StructField("usage_id", StringType()), *HELD_FOR])
CLOSING = StructType([StructField("usage_id", StringType()), StructField("closed_on", DateType())])

# Ids in hexadecimal text take half the space that they take under Spark's default.
COMPRESSION = "zstd"

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def _json_default(value):
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    raise TypeError(f"cannot write {type(value).__name__} as JSON")


def held_on(date: dt.date) -> str:
    """Condition for rows that hold for the load of ``date``."""
    return f"row_from <= date'{date}' and (row_to is null or row_to > date'{date}')"


@dataclass(frozen=True)
class Snapshot:
    """A published warehouse state: folders of every table plus carried figures."""

    seq: int
    run_id: str
    batch_date: dt.date
    run_ts: dt.datetime
    tables: dict[str, str] = field(default_factory=dict)
    # Per date_id (as text) the folder and number of its facts.
    fact: dict[str, str] = field(default_factory=dict)
    fact_rows: dict[str, int] = field(default_factory=dict)
    usage_entries: list[str] = field(default_factory=list)
    # Folders of loads over several dates that were continued from a date before
    # their last: what they say of later dates does not count.
    entries_until: dict[str, str] = field(default_factory=dict)
    # Last date of the load that wrote this state.
    written_until: dt.date | None = None
    closings: list[str] = field(default_factory=list)
    dimension_entries: str | None = None
    # Update time written into dim_tenant; it stands for this run's own time.
    tenant_stamp: dt.datetime | None = None
    calendar_min: dt.date | None = None
    calendar_max: dt.date | None = None
    applied: dict[str, str | None] = field(default_factory=dict)
    # Row counts and largest keys of the dimensions, and what the load changed.
    figures: dict[str, int] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True, default=_json_default)

    @classmethod
    def from_json(cls, text: str) -> Snapshot:
        d = json.loads(text)
        for name in ("batch_date", "written_until", "calendar_min", "calendar_max"):
            d[name] = d[name] and dt.date.fromisoformat(d[name])
        for name in ("run_ts", "tenant_stamp"):
            d[name] = d[name] and dt.datetime.fromisoformat(d[name])
        return cls(**d)


class WarehouseStore:
    """The warehouse below one root folder on a shared file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cached: list[DataFrame] = []

    # -------------------------------------------------------------- tables
    def new_folder(self, table: str) -> str:
        return f"{self.root}/tables/{table}/{uuid.uuid4().hex}"

    def keep(self, name: str, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Write a frame to a folder of its own and read it back."""
        path = self.new_folder(name)
        df.write.parquet(path, compression=COMPRESSION)
        return self.spark.read.schema(schema or df.schema).parquet(path)

    def write_table(self, table: str, df: DataFrame) -> tuple[DataFrame, str]:
        """Write one version of a dimension and read it back."""
        path = self.new_folder(table)
        df.write.parquet(path)
        return self.read_table_at(table, path), path

    def read_table_at(self, table: str, path: str | None) -> DataFrame:
        return self._read(DIMENSION_SCHEMAS[table], [path] if path else [])

    def _read(self, schema: StructType, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_fact_dates(self, rows: DataFrame) -> str:
        """Write facts, whose usage_id is packed, with one folder per date_id; returns the folder above them.

        Rows are rebalanced by date: few files per date, and large dates split over
        several tasks.
        """
        path = self.new_folder("fact_feature_usage")
        dated = rows.withColumn("day", F.col("date_id")).hint("rebalance", "day").withColumn("usage_id", unpacked_id("usage_id"))
        dated.write.partitionBy("day").parquet(path, compression=COMPRESSION)
        return path

    def read_facts(self, snap: Snapshot | None, dates: Iterable[int] | None = None) -> DataFrame:
        """Facts as published, of all dates or only the given date_ids, with row_from."""
        fact = snap.fact if snap else {}
        names = fact if dates is None else [str(d) for d in dates if str(d) in fact]
        rows = self._read(STORED_FACT, sorted({fact[d] for d in names}))
        return rows.where(held_on(snap.batch_date)) if snap else rows

    def dates_written_after(self, snap: Snapshot) -> list[int]:
        """date_ids whose folders also say what later dates of the same load changed."""
        if snap.written_until == snap.batch_date:
            return []
        later = self._read(STORED_FACT, sorted(set(snap.fact.values()))).where(
            f"row_from > date'{snap.batch_date}' or row_to > date'{snap.batch_date}'"
        )
        return [r["date_id"] for r in later.select("date_id").distinct().collect()]

    def stager(self, written: dict[str, str]):
        """A stage hook for :class:`~wareloom.plans.warehouse.LoadPlan`.

        Dimension states are written and read back; other steps' results are kept in
        memory until :meth:`release`.
        """

        def stage(name: str, df: DataFrame) -> DataFrame:
            if name in DIMENSION_SCHEMAS:
                out, written[name] = self.write_table(name, df)
                return out
            self._cached.append(df.persist())
            return self._cached[-1]

        return stage

    def release(self) -> None:
        """Drop in-memory intermediates of finished runs."""
        for df in self._cached:
            df.unpersist()
        self._cached = []

    # ----------------------------------------------------------- snapshots
    def publish(self, snap: Snapshot) -> None:
        write_text_file(self.spark, f"{self.root}/snapshots/{snap.seq:06d}_{snap.run_id}.json", snap.to_json())

    def state_of(self, snap: Snapshot | None) -> WarehouseState:
        """The published tables as readers see them."""
        if snap is None:
            return WarehouseState.empty(self.spark)
        t = {name: self.read_table_at(name, snap.tables.get(name)) for name in DIMENSION_SCHEMAS}
        stamp = F.when(F.col("updated_at") == ntz_literal(snap.tenant_stamp), ntz_literal(snap.run_ts))
        return WarehouseState(
            dim_tenant=t["dim_tenant"].withColumn("updated_at", stamp.otherwise(F.col("updated_at"))),
            dim_user=t["dim_user"],
            dim_feature=t["dim_feature"],
            dim_date=t["dim_date"].where(F.col("date").between(F.lit(snap.calendar_min), F.lit(snap.calendar_max))),
            fact=self.read_facts(snap).select(*[f.name for f in FACT_USAGE.fields]),
            max_tenant_sk=snap.figures["max_tenant_sk"],
            max_user_sk=snap.figures["max_user_sk"],
            max_feature_sk=snap.figures["max_feature_sk"],
            calendar_min=snap.calendar_min,
            calendar_max=snap.calendar_max,
        )

    def snapshots(self) -> list[Snapshot]:
        """Every snapshot file, in publication order (one small listing)."""
        folder = f"{self.root}/snapshots"
        if not exists(self.spark, folder):
            return []
        names = [name for name, *_ in files_below(self.spark, folder) if name.endswith(".json")]
        return [Snapshot.from_json(read_text_file(self.spark, name)) for name in names]

    def published(self) -> list[Snapshot]:
        """Snapshots whose run the ledger marks successful, in order."""
        ok = {r["run_id"] for r in self.successful_runs().collect()}
        return [s for s in self.snapshots() if s.run_id in ok]

    # --------------------------------------------------------- bookkeeping
    def _append_json(self, folder: str, schema: StructType, rows: list[tuple]) -> None:
        names = [f.name for f in schema.fields]
        text = "".join(json.dumps(dict(zip(names, r, strict=True)), default=_json_default) + "\n" for r in rows)
        write_text_file(self.spark, f"{self.root}/dq/{folder}/{uuid.uuid4().hex}.json", text)

    def _read_json(self, folder: str, schema: StructType) -> DataFrame:
        path = f"{self.root}/dq/{folder}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("timestampNTZFormat", TS_FORMAT).json(path)

    def ledger_append(self, rows: list[tuple]) -> None:
        """Append status rows (``ETL_RUN`` order) to the run ledger.

        Each call adds one small JSON-lines file, so appends never rewrite
        earlier rows and a repeated append only repeats status rows, which
        the ledger fold ignores.
        """
        self._append_json("etl_run", ETL_RUN, rows)

    def ledger(self) -> DataFrame:
        """The append-only ledger status rows."""
        return self._read_json("etl_run", ETL_RUN)

    def successful_runs(self) -> DataFrame:
        """``run_id, batch_date`` of runs with a success row."""
        return self.ledger().where(F.col("status") == "success").select("run_id", "batch_date").distinct()

    def write_audit(self, rows: list[tuple]) -> None:
        """Append audit rows of one or more runs."""
        self._append_json("audit_checks", AUDIT_CHECKS, rows)

    def audit(self) -> DataFrame:
        """Audit rows of every run, successful or not."""
        return self._read_json("audit_checks", AUDIT_CHECKS)

    def published_audit(self) -> DataFrame:
        """Audit rows of successful runs."""
        return self.audit().join(self.successful_runs().select("run_id"), "run_id", "left_semi")

    # ---------------------------------------------------------- quarantine
    def write_entries(self, run_id: str, entries: DataFrame) -> DataFrame:
        """Store a single rule's entries as a quarantine of one run."""
        path = f"{self.root}/dq/rejected_rows/run_id={run_id}"
        entries.drop("run_id").write.parquet(path)
        return self._read(REJECTED_ROWS, [path]).withColumn("run_id", F.lit(run_id))

    def usage_entries(self, snap: Snapshot) -> DataFrame:
        """Usage entries of this load and the ones before it, with the dates they hold for."""
        entries = self._read(USAGE_ENTRY, [path for path in snap.usage_entries if path not in snap.entries_until])
        for path, until in snap.entries_until.items():
            kept = self._read(USAGE_ENTRY, [path]).where(F.col("row_from") <= F.lit(until).cast("date"))
            ended = F.when(F.col("row_to") <= F.lit(until).cast("date"), F.col("row_to"))
            entries = entries.unionByName(kept.withColumn("row_to", ended))
        if not snap.closings:
            return entries
        # One date at most per load that handled the id again.
        closed = self._read(CLOSING, snap.closings).groupBy(F.col("usage_id").alias("closed_id")).agg(
            F.sort_array(F.collect_set("closed_on")).alias("closed")
        )
        return entries.join(closed, F.col("usage_id") == F.col("closed_id"), "left").withColumn(
            "row_to", F.expr("least(row_to, get(filter(closed, d -> d > row_from), 0))")
        ).select(*USAGE_ENTRY.names)

    def rejects_of(self, snap: Snapshot) -> DataFrame:
        """Every quality entry that the snapshot's run logged."""
        columns = ENTRY.names
        entries = self.usage_entries(snap).where(held_on(snap.batch_date)).select(*columns).unionByName(
            self._read(ENTRY, [snap.dimension_entries] if snap.dimension_entries else [])
        )
        return entries.select(F.lit(snap.run_id).alias("run_id"), *columns, ntz_literal(snap.run_ts).alias("rejected_at"))

    def reject_counts(self, snaps: list[Snapshot]) -> DataFrame:
        """Entries per run, reason and severity: run_id, batch_date, ..., rejected.

        Entries are counted once per stretch of dates they hold for; only these counts
        meet the runs.
        """
        kind = ["reject_reason", "reject_severity"]
        # Loads that follow each other extend one list of folders: read the longest.
        def line(snap: Snapshot) -> str:
            return json.dumps([snap.usage_entries[0], sorted(snap.entries_until.items())])

        lines: dict[str, Snapshot] = {}
        for snap in snaps:
            start = line(snap)
            if start not in lines or len(snap.usage_entries) >= len(lines[start].usage_entries):
                lines[start] = snap
        runs = self.spark.createDataFrame(
            [(s.run_id, s.batch_date, line(s), s.dimension_entries) for s in snaps],
            "run_id string, batch_date date, line string, folder string",
        )
        parts = []
        for start, longest in lines.items():
            counts = self.usage_entries(longest).groupBy(*kind, "row_from", "row_to").agg(F.count("*").alias("rejected"))
            held = F.expr("row_from <= batch_date and (row_to is null or row_to > batch_date)")
            parts.append(runs.where(F.col("line") == start).join(counts, held).select("run_id", "batch_date", *kind, "rejected"))
        for folder in sorted({s.dimension_entries for s in snaps}):
            counts = self._read(ENTRY, [folder]).groupBy(*kind).agg(F.count("*").alias("rejected"))
            parts.append(runs.where(F.col("folder") == folder).crossJoin(counts).select("run_id", "batch_date", *kind, "rejected"))
        return union_all(parts) if parts else self.spark.createDataFrame(
            [], "run_id string, batch_date date, reject_reason string, reject_severity string, rejected long"
        )
