"""Column expressions shared by the operators; all are built-in Spark functions."""

from wareloom.functions.columns import (
    UUID_PATTERN,
    canonical_uuid,
    date_key,
    is_uuid,
    normalised_role,
    ntz_literal,
    payload_json,
    scd_hash,
)
