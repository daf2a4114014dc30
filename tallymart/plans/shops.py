"""Per-shop monitoring. The tables grow with the number of shops and are partitioned by date."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymart.functions.times import business_today
from tallymart.models import incidents
from tallymart.models.deviations import LOOKBACK_DAYS
from tallymart.operators import reports, settings
from tallymart.operators.alerts import (
    AlertRule,
    ShopThresholdRule,
    ThresholdRule,
    evaluate_affected_dates,
    evaluate_date,
)
from tallymart.operators.metrics import BASELINE_DAYS
from tallymart.operators.quality import measure_shops
from tallymart.plans.monitoring import store_alerts
from tallymart.sources.warehouse import Transaction, Snapshot, Warehouse, parts_of
from tallymart.tables import (
    INCIDENT_MODEL,
    SHOP_KEY,
    RAW,
    REJECTED_REPORTS,
    SHOP_ALERTS,
    SHOP_QUALITY,
    SHOP_THRESHOLDS,
    THRESHOLDS,
    UNDATED_PARTITION,
)


def record_shop_quality(
    warehouse: Warehouse, run_date: date | None = None
) -> DataFrame:
    """Compute and store the day's quality record for every shop with raw rows or prior history."""
    run_date = run_date or business_today()
    with warehouse.draft() as draft:
        records = measure_shops(draft.read(RAW), draft.read(SHOP_QUALITY), run_date)
        upserts = records.selectExpr("*", "NULL AS report_id", "NULL AS measured_at")
        stored = draft.merge(SHOP_QUALITY, upserts, check_keys=False)
        return stored.select(records.columns)


def raise_shop_alerts(
    warehouse: Warehouse,
    run_date: date | None = None,
    run_time: datetime | None = None,
    rule: AlertRule | None = None,
) -> DataFrame:
    """Evaluate one date for every shop, using ``ThresholdRule`` by default, and store the alerts."""
    run_date = run_date or business_today()
    partitions = {
        str(run_date - timedelta(days=offset)) for offset in range(BASELINE_DAYS + 1)
    }
    with warehouse.draft() as draft:
        rule = rule or ThresholdRule(draft.read(THRESHOLDS))
        history = draft.read(SHOP_QUALITY, partitions)
        alerts = evaluate_date(rule, history, run_date, SHOP_KEY)
        return store_alerts(draft, SHOP_ALERTS, alerts, run_time, check_keys=False)


def backfill_shop_alerts(
    warehouse: Warehouse,
    run_time: datetime | None = None,
    rule: AlertRule | None = None,
) -> DataFrame:
    """Evaluate every shop's full history in one pass and store the alerts."""
    with warehouse.draft() as draft:
        rule = rule or ThresholdRule(draft.read(THRESHOLDS))
        alerts = rule.judge(draft.read(SHOP_QUALITY), SHOP_KEY)
        return store_alerts(
            draft, SHOP_ALERTS, alerts, run_time, check_keys=False, bulk=True
        )


def merge_reports(
    draft: Transaction,
    batch: DataFrame,
    rule: AlertRule | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Upsert a batch of reports into the quality history and return the applied reports.

    Each stored row tracks its source report, so a late-arriving older report cannot overwrite it.
    Reports missing a shop id or date go to the rejected reports table. If ``rule`` is given, alerts
    are recomputed for the changed dates and the dates whose baselines they affect.
    """
    partitions = _get_affected_partitions(batch)
    if UNDATED_PARTITION in partitions:
        invalid_reports = batch.filter(~reports.has_full_key()).distinct()
        already_rejected = draft.read(REJECTED_REPORTS)
        draft.append(
            REJECTED_REPORTS,
            invalid_reports.join(already_rejected, "report_id", "left_anti"),
        )

    existing = draft.read(SHOP_QUALITY, partitions)
    upserts = reports.filter_newer_reports(reports.get_latest_reports(batch), existing)
    applied = draft.merge(SHOP_QUALITY, upserts, check_keys=False)
    if rule is not None:
        alerts = evaluate_affected_dates(
            rule, draft.read(SHOP_QUALITY, partitions), applied, SHOP_KEY
        )
        store_alerts(draft, SHOP_ALERTS, alerts, run_time, check_keys=False)
    return applied


def build_shop_threshold_rule(snapshot: Snapshot) -> AlertRule:
    """Build a threshold rule in which each shop's stored edits override the global settings."""
    overrides = snapshot.read(SHOP_THRESHOLDS).filter("edit_id IS NOT NULL")
    return ShopThresholdRule(snapshot.read(THRESHOLDS), overrides)


def refresh_shop_settings(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Rebuild the per-shop settings by applying all ``edits`` to the global settings."""
    with warehouse.draft() as draft:
        shop_ids = settings.get_distinct_shop_ids(draft.read(SHOP_QUALITY), edits)
        effective_settings = settings.resolve_shop_settings(
            shop_ids, edits, draft.read(THRESHOLDS)
        )
        return draft.replace(SHOP_THRESHOLDS, effective_settings)


def train_incident_model(
    warehouse: Warehouse, reviews: DataFrame, before: date
) -> DataFrame:
    """Train and store the incident model, using review labels for dates earlier than ``before``."""
    history = warehouse.read(SHOP_QUALITY).filter(F.col("run_date") < before)
    model = incidents.train(history, incidents.get_incident_labels(reviews))
    return warehouse.replace(INCIDENT_MODEL, model.coalesce(1))


def score_incidents(warehouse: Warehouse, since: date) -> DataFrame:
    """Score each shop and date from ``since`` onward with the stored model and a one-week lookback."""
    snapshot = warehouse.snapshot()
    if not snapshot.has(INCIDENT_MODEL):
        raise LookupError("no incident model has been trained yet")
    run_date = F.col("run_date")
    history = snapshot.read(SHOP_QUALITY).filter(
        run_date >= since - timedelta(days=LOOKBACK_DAYS)
    )
    return incidents.incident_scores(history, snapshot.read(INCIDENT_MODEL)).filter(
        run_date >= since
    )


def _get_affected_partitions(batch: DataFrame) -> set[str]:
    """Return the partitions within ``BASELINE_DAYS`` of each report date.

    Reports with an incomplete key map to the undated partition.
    """
    report_date = F.when(reports.has_full_key(), F.col("run_date"))
    date_range = F.sequence(
        F.date_sub(report_date, BASELINE_DAYS), F.date_add(report_date, BASELINE_DAYS)
    )
    return parts_of(
        SHOP_QUALITY, batch.select(F.explode_outer(date_range).alias("run_date"))
    )
