"""Slowly changing dimensions: type 1 upsert, type 2 merge, insert-if-absent.

Parquet tables have no row-level updates, so every operator computes the next
state of a dimension from the stored state and the incoming rows by joins; the
caller writes that state to a new location.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wareloom.functions.columns import normalised_role, ntz_literal, scd_hash
from wareloom.operators.keys import assign_surrogate_keys


def scd1_upsert(
    dim: DataFrame,
    src: DataFrame,
    key: str,
    sk: str,
    attributes: Sequence[str],
    updated_at,
    max_sk,
    updated_col: str | None = "updated_at",
) -> DataFrame:
    """Type 1 upsert.

    New keys are inserted with fresh surrogate keys.  Known keys keep their
    surrogate key and take every source attribute, NULLs included, with
    ``updated_col`` set to ``updated_at`` even when nothing changed (no stamp
    column when ``updated_col`` is None).  Stored
    rows absent from the source are kept unchanged.  ``src`` must hold one row
    per key.
    """
    attrs = list(attributes)
    stamp = [updated_col] if updated_col else []
    columns = [sk, key, *attrs, *stamp]
    incoming = src.select(key, *attrs).withColumn("_in_src", F.lit(True))
    joined = dim.select(*[F.col(c).alias(f"_d_{c}") for c in dim.columns]).join(
        incoming, F.col(f"_d_{key}") == F.col(key), "full_outer"
    )
    known = joined.where(F.col(f"_d_{sk}").isNotNull())
    kept_or_updated = known.select(
        F.col(f"_d_{sk}").alias(sk),
        F.col(f"_d_{key}").alias(key),
        *[
            F.when(F.col("_in_src"), F.col(a)).otherwise(F.col(f"_d_{a}")).alias(a)
            for a in attrs
        ],
        *[
            F.when(F.col("_in_src"), ntz_literal(updated_at))
            .otherwise(F.col(f"_d_{c}"))
            .alias(c)
            for c in stamp
        ],
    )
    new_rows = joined.where(F.col(f"_d_{sk}").isNull()).select(
        key, *attrs, *[ntz_literal(updated_at).alias(c) for c in stamp]
    )
    inserted = assign_surrogate_keys(new_rows, [key], sk, max_sk)
    return kept_or_updated.select(*columns).unionByName(inserted.select(*columns))


def insert_if_absent(dim: DataFrame, src: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Add only rows of ``src`` whose key is not in ``dim``; stored rows never change."""
    keys = [key] if isinstance(key, str) else list(key)
    return dim.unionByName(src.join(dim.select(*keys), keys, "left_anti").select(*dim.columns))


# ---------------------------------------------------------------- type 2 users

USER_TRACKED = ("tenant_id", "email", "role")
USER_VERSION_COLUMNS = (
    "user_sk", "user_id", "tenant_id", "email", "role", "created_at", "last_login_at",
    "valid_from", "valid_to", "is_current", "scd_hash",
)


def user_change_hash(users: DataFrame) -> DataFrame:
    """Normalise the role and add ``scd_hash`` over tenant, email and role."""
    return users.withColumn("role", normalised_role("role")).withColumn(
        "scd_hash", scd_hash("tenant_id", "email", "role")
    )


def drop_orphans(df: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> DataFrame:
    """Keep rows whose ``key`` is NULL or matches a ``parent_key`` of ``parent``."""
    pk = parent_key or key
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    marked = df.join(parents.withColumn("_has_parent", F.lit(True)), F.col(key) == F.col("_pk"), "left")
    return marked.where(F.col(key).isNull() | F.col("_has_parent")).drop("_pk", "_has_parent")


def classify_changes(incoming: DataFrame, dim: DataFrame, key: str = "user_id") -> DataFrame:
    """Add ``change``: 'new' without a current version, 'changed' when the
    current version's hash differs, else 'unchanged'."""
    current = dim.where(F.col("is_current")).select(
        F.col(key).alias("_cur_key"), F.col("scd_hash").alias("_cur_hash")
    )
    joined = incoming.join(current, F.col(key) == F.col("_cur_key"), "left")
    change = (
        F.when(F.col("_cur_key").isNull(), F.lit("new"))
        .when(F.col("_cur_hash") != F.col("scd_hash"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.withColumn("change", change).drop("_cur_key", "_cur_hash")


def _current_with_incoming(dim: DataFrame, classified: DataFrame, key: str) -> DataFrame:
    inc = classified.select(
        F.col(key).alias("_in_key"),
        F.col("change").alias("_change"),
        F.col("created_at").alias("_in_created_at"),
        F.col("last_login_at").alias("_in_last_login_at"),
    )
    return dim.where(F.col("is_current")).join(inc, F.col(key) == F.col("_in_key"), "inner")


def _valid_from_guard(batch_date: dt.date):
    d = F.lit(batch_date)
    return F.when(
        F.col("valid_from") >= d,
        F.raise_error(
            F.concat(
                F.lit("changed user "), F.col("user_id"), F.lit(" has a version starting "),
                F.col("valid_from").cast("string"), F.lit(f", not before batch date {batch_date}"),
            )
        ),
    )


def expire_versions(dim: DataFrame, classified: DataFrame, batch_date: dt.date, key: str = "user_id") -> DataFrame:
    """Close the current version of every changed key the day before ``batch_date``.

    Fails the query when such a version starts on or after ``batch_date``:
    closing it would invert its range or collide with the new version.
    """
    cur = _current_with_incoming(dim, classified, key).where(F.col("_change") == "changed")
    return cur.select(
        *[
            (F.coalesce(_valid_from_guard(batch_date), F.date_sub(F.lit(batch_date), 1)).alias("valid_to")
             if c == "valid_to" else
             F.lit(False).alias("is_current") if c == "is_current" else F.col(c))
            for c in USER_VERSION_COLUMNS
        ]
    )


def touch_versions(dim: DataFrame, classified: DataFrame, key: str = "user_id") -> DataFrame:
    """Refresh update-only fields of unchanged keys' current versions.

    ``created_at`` keeps the stored value unless it is NULL; ``last_login_at``
    takes the later of stored and incoming, ignoring a NULL side.
    """
    cur = _current_with_incoming(dim, classified, key).where(F.col("_change") == "unchanged")
    return cur.select(
        *[
            (F.coalesce(F.col("created_at"), F.col("_in_created_at")).alias("created_at")
             if c == "created_at" else
             F.greatest(F.col("last_login_at"), F.col("_in_last_login_at")).alias("last_login_at")
             if c == "last_login_at" else F.col(c))
            for c in USER_VERSION_COLUMNS
        ]
    )


def open_versions(classified: DataFrame, batch_date: dt.date, max_sk) -> DataFrame:
    """A new current version from ``batch_date`` for every new or changed key."""
    rows = classified.where(F.col("change").isin("new", "changed")).select(
        "user_id", "tenant_id", "email", "role", "created_at", "last_login_at",
        F.lit(batch_date).alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        "scd_hash",
    )
    return assign_surrogate_keys(rows, ["user_id", "valid_from"], "user_sk", max_sk).select(*USER_VERSION_COLUMNS)


def scd2_merge(
    dim: DataFrame, classified: DataFrame, batch_date: dt.date, max_sk, key: str = "user_id"
) -> DataFrame:
    """Apply classified incoming rows to a type 2 dimension.

    One left join of every stored version with the classified keys: the
    current version of a changed key is expired, that of an unchanged key
    touched, every other version passes through unchanged; opened versions
    are added.  Equal to replacing the rows of :func:`expire_versions` and
    :func:`touch_versions` and adding :func:`open_versions`, with one pass
    over the stored dimension.
    """
    inc = classified.select(
        F.col(key).alias("_in_key"),
        F.col("change").alias("_change"),
        F.col("created_at").alias("_in_created_at"),
        F.col("last_login_at").alias("_in_last_login_at"),
    )
    joined = dim.join(inc, F.col(key) == F.col("_in_key"), "left")
    current = F.col("is_current")
    expire = current & (F.col("_change") == F.lit("changed"))
    touch = current & (F.col("_change") == F.lit("unchanged"))
    closed_to = F.coalesce(_valid_from_guard(batch_date), F.date_sub(F.lit(batch_date), 1))
    columns = {
        "valid_to": F.when(expire, closed_to).otherwise(F.col("valid_to")),
        "is_current": F.when(expire, F.lit(False)).otherwise(current),
        "created_at": F.when(touch, F.coalesce(F.col("created_at"), F.col("_in_created_at")))
        .otherwise(F.col("created_at")),
        "last_login_at": F.when(touch, F.greatest(F.col("last_login_at"), F.col("_in_last_login_at")))
        .otherwise(F.col("last_login_at")),
    }
    versions = joined.select(*[columns.get(c, F.col(c)).alias(c) for c in USER_VERSION_COLUMNS])
    return versions.unionByName(open_versions(classified, batch_date, max_sk))
