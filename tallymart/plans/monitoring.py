"""Marketplace-wide monitoring: threshold settings, quality history and alerts.

``run_date`` defaults to today in Tokyo and ``run_time`` to the current UTC time.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallymart.functions.times import business_today, timestamp_literal, utc_now
from tallymart.operators.alerts import (
    AlertRule,
    ThresholdRule,
    evaluate_affected_dates,
    evaluate_date,
)
from tallymart.operators.quality import measure_layers
from tallymart.operators.replay import replay_daily_quality
from tallymart.operators.settings import apply_setting_changes, default_settings
from tallymart.operators.sketches import build_daily_id_sketches, extend_id_sketches
from tallymart.sources.warehouse import Transaction, Warehouse
from tallymart.tables import (
    ALERTS,
    CLEAN,
    DAILY_CUMULATIVE,
    DAILY_SIGNUPS,
    ID_SKETCHES,
    QUALITY,
    RAW,
    THRESHOLDS,
    Table,
)


def store_alerts(
    draft: Transaction,
    table: Table,
    alerts: DataFrame,
    run_time: datetime | None,
    **merge_options
) -> DataFrame:
    """Upsert alerts timestamped with the run time; return the stored rows with the input columns."""
    timestamped_alerts = alerts.withColumn(
        "created_at", timestamp_literal(run_time or utc_now())
    )
    stored = draft.merge(table, timestamped_alerts, **merge_options)
    return stored.select(
        [column for column in table.columns if column in alerts.columns]
    )


def seed_settings(warehouse: Warehouse, run_time: datetime | None = None) -> None:
    """Create the settings table if needed and reset the monitored metrics to their defaults.

    This overwrites manual edits to those metrics, so no scheduled job calls it.
    """
    with warehouse.draft() as draft:
        _merge_default_settings(draft, run_time)


def update_settings(
    warehouse: Warehouse,
    changes: Mapping[str, Mapping],
    run_time: datetime | None = None,
) -> DataFrame:
    """Apply partial updates to the given metrics' settings and return the updated rows.

    A metric without settings gets a new row with nulls in the unspecified fields. All other values
    are preserved. Changes take effect on the next alert run.
    """
    with warehouse.draft() as draft:
        updated_settings = apply_setting_changes(
            draft.read(THRESHOLDS), changes, run_time or utc_now()
        )
        return draft.merge(THRESHOLDS, updated_settings)


def record_quality(warehouse: Warehouse, run_date: date | None = None) -> DataFrame:
    """Compute quality metrics for the published layers and upsert the record for ``run_date``."""
    with warehouse.draft() as draft:
        record = measure_layers(
            draft.read(RAW),
            draft.read(CLEAN),
            draft.read(DAILY_SIGNUPS),
            draft.read(DAILY_CUMULATIVE),
            run_date or business_today(),
        )
        return draft.merge(QUALITY, record, check_keys=False)


def raise_alerts(
    warehouse: Warehouse,
    run_date: date | None = None,
    run_time: datetime | None = None,
    rule: AlertRule | None = None,
) -> DataFrame:
    """Evaluate one date's metrics, using ``ThresholdRule`` by default, and store the alerts."""
    with warehouse.draft() as draft:
        rule = rule or ThresholdRule(draft.read(THRESHOLDS))
        alerts = evaluate_date(rule, draft.read(QUALITY), run_date or business_today())
        return store_alerts(draft, ALERTS, alerts, run_time)


def catch_up(warehouse: Warehouse, run_time: datetime | None = None) -> DataFrame:
    """Backfill missing history dates, then evaluate them and the dates whose baselines they affect.

    Existing quality records are unchanged. Returns the new alerts, with ``was_missed`` flagging
    the backfilled dates.
    """
    with warehouse.draft() as draft:
        full_history = replay_daily_quality(draft.read(RAW))
        backfilled = draft.append(
            QUALITY, full_history.join(draft.read(QUALITY), "run_date", "left_anti")
        )
        alerts = evaluate_affected_dates(
            ThresholdRule(draft.read(THRESHOLDS)), draft.read(QUALITY), backfilled
        )
        return (
            store_alerts(draft, ALERTS, alerts, run_time)
            .join(
                backfilled.selectExpr("run_date", "true AS was_missed"),
                "run_date",
                "left",
            )
            .fillna({"was_missed": False})
        )


def backfill_quality(warehouse: Warehouse) -> DataFrame:
    """Recompute and store quality records for every date from the first raw load to the last."""
    with warehouse.draft() as draft:
        return _merge_quality_backfill(draft)


def rebuild_monitoring(
    warehouse: Warehouse, run_time: datetime | None = None
) -> DataFrame:
    """Restore the default settings and recompute all quality records and alerts from raw alone."""
    with warehouse.draft() as draft:
        rule = ThresholdRule(_merge_default_settings(draft, run_time))
        return store_alerts(
            draft, ALERTS, rule.judge(_merge_quality_backfill(draft)), run_time
        )


def update_id_sketches(warehouse: Warehouse) -> DataFrame:
    """Add newly loaded ids to the stored daily sketches and return all sketches.

    Previously processed raw files are only read again if the raw table has been rewritten.
    """
    with warehouse.draft() as draft:
        if draft.has_only_grown(ID_SKETCHES, RAW):
            new_rows = draft.read_new_to(ID_SKETCHES, RAW)
            sketches = extend_id_sketches(draft.read(ID_SKETCHES), new_rows)
        else:
            sketches = build_daily_id_sketches(draft.read(RAW))
        draft.mark_built_from(ID_SKETCHES, RAW)
        return draft.replace(ID_SKETCHES, sketches)


def _merge_default_settings(draft: Transaction, run_time: datetime | None) -> DataFrame:
    defaults = default_settings(draft.spark, run_time or utc_now())
    return draft.merge(THRESHOLDS, defaults.coalesce(1), check_keys=False)


def _merge_quality_backfill(draft: Transaction) -> DataFrame:
    return draft.merge(QUALITY, replay_daily_quality(draft.read(RAW)), check_keys=False)
