"""Maintain the clean table and the daily signups mart, by full rebuild or incremental upsert.

The table is hash-partitioned by customer id. Each batch reads the partitions containing its
customers and rewrites those with inserts or updates, so the stored table is always complete.
"""

from pyspark.sql import DataFrame

from tallymart.operators import clean, marts
from tallymart.scratch import fits_broadcast, materialize
from tallymart.sources.warehouse import Transaction, Warehouse, parts_of
from tallymart.tables import CLEAN, DAILY_SIGNUPS, RAW, RAW_RECORDS, REPAIRED


def rebuild_clean(warehouse: Warehouse) -> DataFrame:
    """Rebuild the clean table from all raw and repaired rows."""
    with warehouse.draft() as draft:
        draft.mark_built_from(CLEAN, RAW)
        rows = draft.read(RAW_RECORDS).unionByName(draft.read(REPAIRED))
        return draft.replace(CLEAN, clean.clean_customers(rows))


def merge_records(warehouse: Warehouse, raw_rows: DataFrame) -> DataFrame:
    """Merge a large batch by rewriting the clean table; return it with each id's merge action."""
    with warehouse.draft() as draft:
        merged = clean.merge_latest(draft.read(CLEAN), clean.clean_customers(raw_rows))
        merged = materialize(merged, "merged")
        draft.replace(CLEAN, merged)
        return merged


def add_records(draft: Transaction, raw_rows: DataFrame) -> DataFrame:
    """Upsert a batch into the clean table and return the changed customers' old and new values.

    Idempotent: reapplying a batch modifies no files.
    """
    latest_records = clean.clean_customers(raw_rows)
    if not draft.has(CLEAN):
        # The initial load only inserts, so the written table doubles as the materialized batch.
        empty_table = draft.read(CLEAN)
        return clean.get_records_to_upsert(
            empty_table, draft.merge(CLEAN, latest_records, check_keys=False)
        )

    incoming = materialize(latest_records, "incoming")
    # Skip partition pruning for large batches, whose ids hash to every partition anyway.
    is_small_batch = fits_broadcast(incoming.select("customer_id"))
    existing = draft.read(CLEAN, parts_of(CLEAN, incoming) if is_small_batch else None)
    changes = materialize(clean.get_records_to_upsert(existing, incoming), "changes")
    upserts = changes.selectExpr(
        "customer_id", "new_email email", "new_created_at created_at"
    )
    draft.merge(CLEAN, upserts, check_keys=False, nulls_match=True, materialized=True)
    return changes


def add_records_and_signups(draft: Transaction, raw_rows: DataFrame) -> DataFrame:
    """Upsert a batch with ``add_records`` and apply the changes to the daily signups mart.

    If the mart was already stale, it is rebuilt from the clean table instead.
    """
    was_up_to_date = draft.is_built_from(DAILY_SIGNUPS, CLEAN)
    changes = add_records(draft, raw_rows)
    if not was_up_to_date:
        rebuild_daily_signups(draft)
    elif not draft.is_built_from(DAILY_SIGNUPS, CLEAN):
        _replace_daily_signups(
            draft, marts.apply_signup_changes(draft.read(DAILY_SIGNUPS), changes)
        )
    return changes


def rebuild_daily_signups(draft: Transaction) -> DataFrame:
    """Rebuild the daily signups mart from the full clean table."""
    return _replace_daily_signups(draft, marts.daily_signups(draft.read(CLEAN)))


def _replace_daily_signups(draft: Transaction, daily_signups: DataFrame) -> DataFrame:
    draft.mark_built_from(DAILY_SIGNUPS, CLEAN)
    return draft.replace(DAILY_SIGNUPS, daily_signups)
