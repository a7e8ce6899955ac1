"""The usage side of a load: resolve what can change, write the dates that do.

A load may cover several dates in a row, as a backfill does, and exports may change the
dimensions in between.  Staged usage rows are handled by usage_id.  Affected are

* the ids of newly staged rows,
* ids with a row that no dimension row matched so far, if dimensions changed,
* ids of facts dated inside the range of a user version that was just opened.

All staged copies of an affected id are read again, and their lookups, ranks and
quality rules are worked out anew; nothing else is.  Results carry the dates they
hold for, ``row_from`` up to but not including ``row_to``, so that every date of the
load can be read as it was published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.functions.columns import packed_id, unpacked_id
from wareloom.operators import facts as fx
from wareloom.operators.quality import ERROR, NULL_KEY_TEXT, WARN, Rule, rule_entries, union_all
from wareloom.plans.warehouse import (
    DUPLICATE_USAGE_ID,
    INVALID_FACT_BASIC,
    NEGATIVE_DURATION,
    NULL_DURATION,
    SRC_USAGE,
    UNKNOWN_FEATURE_ID,
    USAGE_COLS,
)
from wareloom.schemas import FACT_USAGE

FACT_COLUMNS = [f.name for f in FACT_USAGE.fields]
FACT_VALUES = [c for c in FACT_COLUMNS if c not in ("usage_id", "loaded_on")]
ID_COLUMNS = ("usage_id", "tenant_id", "user_id")
LOOKUP_COLUMNS = ["tenant_sk", "feature_sk", "user_sk", "date_exists"]


@dataclass
class UsageSpan:
    """The dates of a load, first to last, and the last batch date already loaded."""

    dates: list[dt.date]
    seen: dt.date | None
    # Per date on which the dimensions change, the largest keys after it, by key column.
    largest_keys: dict[dt.date, dict[str, int]] = field(default_factory=dict)

    @property
    def first(self) -> dt.date:
        return self.dates[0]

    def known_since(self, sk: str) -> str:
        """SQL for the date of the load that added a dimension row; at least the first date."""
        steps = sorted(self.largest_keys.items())
        added = " ".join(f"when {sk} <= {keys[sk]} then date'{day}'" for day, keys in steps)
        return f"case when {sk} is null then null {added} else date'{self.first}' end"


def staged_copies(usage: DataFrame, span: UsageSpan, reopened_ids: DataFrame | None, keep) -> DataFrame:
    """All staged copies of affected ids, and new rows without an id.

    ``usage`` is staged usage with its batch_date, ``reopened_ids`` names ids affected
    by changed dimensions, and ``keep(name, frame)`` stores a frame and reads it back.
    Of the batches loaded before, one column is searched for the ids, and only
    batches that hold one are read whole.
    """
    staged = usage.select(*USAGE_COLS, "batch_date").where(F.col("batch_date") <= F.lit(span.dates[-1]))
    if span.seen is None:
        return staged
    new = staged.where(F.col("batch_date") > F.lit(span.seen))
    ids = new.select("usage_id") if reopened_ids is None else new.select("usage_id").union(reopened_ids)
    ids = keep("affected_ids", ids.where("usage_id is not null").distinct())
    old = staged.where(F.col("batch_date") <= F.lit(span.seen))
    # At most one row per batch date is collected.
    searched = old.select(packed_id("usage_id").alias("id"), "batch_date")
    holding = searched.join(ids.select(packed_id("usage_id").alias("id")), "id", "left_semi").select("batch_date").distinct()
    held = [r["batch_date"] for r in holding.collect()]
    if not held:
        return new
    return new.union(old.where(F.col("batch_date").isin(held)).join(ids, "usage_id", "left_semi").select(new.columns))


def resolved_copies(copies: DataFrame, span: UsageSpan, tables: dict[str, DataFrame]) -> DataFrame:
    """Copies with every lookup and the dates it holds for, and a number of their own.

    ``tables`` are the dimensions after the last date.  A copy has a further row for each
    later date on which another dimension row is found for it: a tenant exported after
    its usage, or a new version of a user with events dated ahead.  ``part`` counts a
    copy's rows from 0, ``id_rows`` all rows of its usage_id.  The ids are packed, as
    every row is shuffled twice and stored; :func:`with_text_ids` gives back their text.
    """
    versions = tables["dim_user"].withColumn("user_id", packed_id("user_id")).selectExpr(
        "user_id as version_of", f"struct(valid_from, valid_to, {span.known_since('user_sk')} as since, user_sk) as version"
    ).groupBy("version_of").agg(F.sort_array(F.collect_list("version")).alias("versions"))
    days = tables["dim_date"].select(F.col("date").alias("calendar_day"))
    keyed = fx.key_lookup(copies, tables["dim_tenant"], "tenant_id", "tenant_sk", "left")
    keyed = fx.key_lookup(keyed, tables["dim_feature"], "feature_id", "feature_sk", "left")
    keyed = keyed.withColumns({name: packed_id(name) for name in ID_COLUMNS})
    found = (
        keyed.join(versions, F.col("user_id") == F.col("version_of"), "left")
        .join(days, F.to_date("used_at") == F.col("calendar_day"), "left")
        .withColumn("copy", F.monotonically_increasing_id())
        .withColumn("start", F.greatest("batch_date", F.lit(span.first)))
        .withColumn("tenant_since", F.expr(span.known_since("tenant_sk")))
        .withColumn("versions", F.expr("filter(versions, v -> v.valid_from <= to_date(used_at))"))
    )
    changes = "concat(array(tenant_since), coalesce(transform(versions, v -> v.since), array()))"
    dated = found.withColumn(
        "changes", F.expr(f"array_sort(array_distinct(concat(array(start), filter({changes}, d -> d > start))))")
    ).selectExpr("*", "posexplode(changes) as (part, row_from)")
    valid = "v.since <= row_from and (v.valid_to is null or v.valid_to >= least(to_date(used_at), row_from))"
    resolved = dated.selectExpr(
        *USAGE_COLS, "batch_date", "if(tenant_since <= row_from, tenant_sk, null) as tenant_sk", "feature_sk",
        f"try_element_at(filter(versions, v -> {valid}), -1).user_sk as user_sk",
        "calendar_day is not null as date_exists", "row_from", "get(changes, part + 1) as row_to", "copy", "part",
    )
    # Rows without an id are no copies of each other.
    return resolved.selectExpr(
        "*", "count(*) over (partition by usage_id, if(usage_id is null, copy, null)) as id_rows"
    )


def with_text_ids(copies: DataFrame) -> DataFrame:
    """Rows of :func:`resolved_copies` with their ids as staged."""
    return copies.withColumns({name: unpacked_id(name) for name in ID_COLUMNS})


def loadable(copies: DataFrame) -> DataFrame:
    """Copies that pass the basic checks and found all their keys, with date_id."""
    found = fx.resolved_rows(copies.where(fx.candidate_condition()))
    return found.withColumn("date_id", F.expr("cast(date_format(used_at, 'yyyyMMdd') as int)"))


def fact_versions(copies: DataFrame) -> DataFrame:
    """The best loadable copy of each usage_id, which stays packed, from each date on which it changes."""
    ties = ", ".join(f"{c} nulls last" for c in fx.FACT_DEDUP_TIES)
    rows = loadable(copies)
    single = rows.where("id_rows = 1").selectExpr(
        "usage_id", *FACT_VALUES, "row_from", "cast(null as date) as row_to", "row_from as since"
    )
    ranked = with_text_ids(rows.where("id_rows > 1")).selectExpr(
        "*",
        "row_number() over (partition by usage_id "
        f"order by used_at desc, {ties}, batch_date, copy, part desc) as place",
    )
    leading = ranked.selectExpr(
        "*", "min(place) over (partition by usage_id order by row_from range unbounded preceding) as best"
    ).where("place = best")
    several = leading.selectExpr(
        "usage_id", *FACT_VALUES, "row_from",
        "lead(row_from) over (partition by usage_id order by row_from) as row_to",
        "min(row_from) over (partition by usage_id) as since",
    )
    return single.union(several.withColumn("usage_id", packed_id("usage_id")))


def first_facts(versions: DataFrame) -> DataFrame:
    """The rows of a fact that holds none yet (see :func:`merged_facts`)."""
    return versions.selectExpr("usage_id", *FACT_VALUES, "since as loaded_on", "row_from", "row_to")


def merged_facts(stored: DataFrame, versions: DataFrame, first: dt.date) -> DataFrame:
    """The rows of rewritten dates: ``stored`` ones, replaced by any versions of their id.

    ``loaded_on`` stays that of the first load.  A version equal to the stored row
    goes on from where that began, so reloading the same rows changes nothing.
    """
    old = stored.withColumn("usage_id", packed_id("usage_id")).selectExpr(
        "usage_id as old_id", *[f"{c} as old_{c}" for c in (*FACT_VALUES, "loaded_on", "row_from")]
    )
    same = " and ".join(f"{c} <=> old_{c}" for c in FACT_VALUES)
    return old.join(versions, F.col("old_id") == F.col("usage_id"), "full_outer").selectExpr(
        "coalesce(usage_id, old_id) as usage_id",
        *[f"if(usage_id is null, old_{c}, {c}) as {c}" for c in FACT_VALUES],
        "coalesce(old_loaded_on, since) as loaded_on",
        f"case when usage_id is null then old_row_from when row_from = date'{first}' and {same} then old_row_from "
        "else row_from end as row_from",
        "row_to",
    )


def usage_entries(copies: DataFrame, span: UsageSpan, run_ts: dt.datetime, null_duration_rule: bool = False) -> DataFrame:
    """Quality entries of the copies, each with the dates whose loads log it."""
    any_key = f"coalesce(usage_id, '{NULL_KEY_TEXT}')"
    rules = [
        Rule(INVALID_FACT_BASIC,
             "usage_id is null or tenant_id is null or user_id is null or used_at is null "
             "or feature_id is null or feature_id = ''", ERROR, any_key),
        Rule(NEGATIVE_DURATION, "duration_sec < 0", ERROR, any_key),
        Rule(UNKNOWN_FEATURE_ID, "usage_id is not null and feature_id != '' and feature_sk is null", ERROR, "usage_id"),
    ]
    if null_duration_rule:
        rules.append(Rule(NULL_DURATION, "duration_sec is null", ERROR, any_key))
    dates = ["usage_id as id", "row_from", "row_to"]
    broken = " or ".join(f"({rule.condition})" for rule in rules)
    always = with_text_ids(copies.where("part = 0").where(broken)).withColumn("row_to", F.lit(None).cast("date"))

    def logged(rows: DataFrame, rules: list[Rule], columns: list[str]) -> DataFrame:
        return rule_entries(rows, SRC_USAGE, rules, columns, "", run_ts, keep=dates)

    unresolved = with_text_ids(fx.unresolved_rows(copies.where(fx.candidate_condition())))
    reasons = (fx.FK_TENANT, fx.FK_FEATURE, fx.FK_USER, fx.FK_DATE, fx.FK_UNKNOWN)
    return union_all([
        logged(always, rules, USAGE_COLS),
        logged(_losing_copies(copies), [Rule(DUPLICATE_USAGE_ID, "true", WARN, "usage_id", with_rank=True)], USAGE_COLS),
        logged(unresolved, [Rule(r, f"fk_reason = '{r}'", ERROR, "usage_id") for r in reasons], [*USAGE_COLS, *LOOKUP_COLUMNS]),
    ]).withColumnRenamed("id", "usage_id").drop("run_id", "rejected_at")


def _losing_copies(copies: DataFrame) -> DataFrame:
    """Copies that are not the first of their usage_id, with their rank ``rn`` and its dates.

    A copy's rank only grows as better copies arrive, so each rank holds for dates in
    a row.  Ids with a single copy take no part.
    """
    several = with_text_ids(copies.where("usage_id is not null and id_rows > 1 and part = 0"))
    ties = ", ".join(f"{c} nulls last" for c in USAGE_COLS if c not in ("usage_id", "used_at"))
    # Ranks change only on dates that bring another copy.
    arrivals = several.selectExpr("*", "array_sort(collect_set(row_from) over (partition by usage_id)) as days")
    daily = arrivals.selectExpr(
        "*", "posexplode(days) as (place, day)"
    ).where("day >= row_from").selectExpr(
        "*", f"row_number() over (partition by usage_id, day order by used_at desc nulls last, {ties}, copy) as rn",
        "get(days, place + 1) as next_day",
    ).where("rn > 1")
    return daily.groupBy("copy", "rn", *USAGE_COLS).agg(
        F.min("day").alias("row_from"), F.max_by("next_day", "day").alias("row_to")
    )
