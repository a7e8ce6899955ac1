"""wareloom: a daily batch warehouse built from Spark DataFrame operators.

The package turns daily CSV drops of a multi-tenant SaaS product into a small
star schema: typed staging, data-quality rules with a shared quarantine table,
a type 1 tenant dimension enriched from a CRM extract, a type 2 user dimension,
a feature list, a calendar and a usage fact, plus run audits, a run ledger, a
post-run gate and reports.

Subpackages:
    functions  column expressions (ids, hashes, date keys, payloads)
    operators  reusable DataFrame -> DataFrame steps (dedup, rules, SCD, keys)
    sources    table readers, CSV intake from the landing area, manifests
    plans      composed jobs: the daily load, backfill, audits, reports, checks
    streaming  Structured Streaming variants of the intake and the fact upsert
"""

__version__ = "0.1.0"
