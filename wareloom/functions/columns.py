"""Column expressions: UUID checks, the change hash, date keys and payloads.

Everything here returns a :class:`~pyspark.sql.Column` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical UUID text: lower-case hexadecimal in 8-4-4-4-12 groups.
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

# Separator of the change hash input; it is not escaped inside values.
HASH_SEPARATOR = "|"

# Role stored for users whose staged role is NULL or empty.
UNKNOWN_ROLE = "unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_uuid(c: str | Column) -> Column:
    """True when the text is a canonical lower-case UUID."""
    return _col(c).rlike(UUID_PATTERN)


def canonical_uuid(c: str | Column, what: str) -> Column:
    """Lower-case a UUID column and fail the query on malformed text.

    NULL stays NULL.  A value that is not 8-4-4-4-12 hexadecimal after
    lower-casing raises an error naming ``what`` and the value.
    """
    low = F.lower(_col(c))
    return (
        F.when(low.isNull(), F.lit(None).cast("string"))
        .when(low.rlike(UUID_PATTERN), low)
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed UUID in {what}: "), low)).cast("string"))
    )


def packed_id(c: str | Column) -> Column:
    """An id as bytes, half as long as its text where that is a canonical UUID.

    For rows that are shuffled or stored on the way: ids make up most of their size.
    Equal ids have equal bytes; :func:`unpacked_id` gives back the text.
    """
    text = _col(c)
    digits = F.concat(F.lit("01"), F.replace(text, F.lit("-"), F.lit("")))
    return F.when(is_uuid(text), F.unhex(digits)).otherwise(F.concat(F.lit(bytearray(1)), text.cast("binary")))


def unpacked_id(c: str | Column) -> Column:
    """The text of a :func:`packed_id`."""
    packed = _col(c)
    groups = [F.hex(F.substring(packed, start, length)) for start, length in ((2, 4), (6, 2), (8, 2), (10, 2), (12, 6))]
    text = F.substring(packed, 2, 2**31 - 1).cast("string")
    return F.when(F.substring(packed, 1, 1) == F.lit(bytearray([1])), F.lower(F.concat_ws("-", *groups))).otherwise(text)


def normalised_role(c: str | Column = "role") -> Column:
    """NULL or exactly empty role becomes 'unknown'; other text is kept as is."""
    role = _col(c)
    return F.when(role.isNull() | (role == F.lit("")), F.lit(UNKNOWN_ROLE)).otherwise(role)


def scd_hash(tenant_id: str | Column, email: str | Column, role: str | Column) -> Column:
    """Lower-case hex MD5 of ``tenant|email|role`` with NULL written as ''."""
    parts = [F.coalesce(_col(x), F.lit("")) for x in (tenant_id, email, role)]
    return F.md5(F.concat_ws(HASH_SEPARATOR, *parts))


def ntz_literal(ts) -> Column:
    """A ``timestamp_ntz`` literal of a naive datetime, built from its text so
    that no session or process time zone takes part."""
    if isinstance(ts, Column):
        return ts.cast("timestamp_ntz")
    if ts is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(d: str | Column) -> Column:
    """``yyyyMMdd`` of a date (or timestamp) as an int."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def payload_sql(columns: Iterable[str]) -> str:
    """SQL of a JSON object of the named columns that keeps NULL fields and microseconds."""
    fields = ", ".join(f"`{c}`" for c in columns)
    options = "'ignoreNullFields', 'false', 'timestampNTZFormat', \"yyyy-MM-dd'T'HH:mm:ss.SSSSSS\""
    return f"to_json(struct({fields}), map({options}))"


def payload_json(columns: Iterable[str]) -> Column:
    """:func:`payload_sql` as a column."""
    return F.expr(payload_sql(columns))


def rank_order(first: Sequence[Column], columns: Sequence[str], skip: Iterable[str] = ()) -> list[Column]:
    """The ordering of a per-key ranking: ``first``, then every remaining
    column in schema order, ascending with NULLs last.

    The trailing columns make ties deterministic: only rows identical in every
    column can still tie, and those are interchangeable.
    """
    skip = set(skip)
    return list(first) + [F.col(c).asc_nulls_last() for c in columns if c not in skip]
