"""Entry points for scheduled jobs.

Every step is idempotent and commits its tables atomically, so a failed or interrupted run can be
resumed by rerunning it.
"""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame

from tallymart.functions.times import business_today
from tallymart.operators.clean import repair_timestamp_formats
from tallymart.plans.customers import add_records_and_signups, rebuild_clean
from tallymart.plans.ingest import load_uploads
from tallymart.plans.marts import (
    derive_marts,
    register_mart_views,
    refresh_marts,
    refresh_shop_marts,
)
from tallymart.plans.monitoring import raise_alerts, record_quality
from tallymart.plans.shops import (
    build_shop_threshold_rule,
    raise_shop_alerts,
    record_shop_quality,
)
from tallymart.sources.warehouse import Warehouse
from tallymart.tables import CLEAN, QUARANTINE, RAW, REPAIRED

DAILY_STEPS = ("load", "clean", "marts", "quality", "alerts")

_LOG = logging.getLogger(__name__)


def run_daily(
    warehouse: Warehouse,
    inbox: str,
    run_date: date | None = None,
    run_time: datetime | None = None,
    stop_after: str = DAILY_STEPS[-1],
    resume: bool = False,
    database: str | None = None,
) -> DataFrame | None:
    """Run the daily pipeline from ingestion through ``stop_after`` and return that step's output.

    If ``resume`` is set, the clean table is not rebuilt when it is already up to date with raw.
    If ``database`` is given, the marts are also registered there as views.
    """
    run_date = run_date or business_today()

    def run_clean_step() -> DataFrame:
        snapshot = warehouse.snapshot()
        if resume and snapshot.is_built_from(CLEAN, RAW):
            return snapshot.read(CLEAN)
        return rebuild_clean(warehouse)

    def run_marts_step() -> None:
        refresh_marts(warehouse)
        if database:
            register_mart_views(warehouse, database)

    steps = {
        "load": lambda: load_uploads(warehouse, inbox, run_time),
        "clean": run_clean_step,
        "marts": run_marts_step,
        "quality": lambda: record_quality(warehouse, run_date),
        "alerts": lambda: raise_alerts(warehouse, run_date, run_time),
    }
    for step_name in DAILY_STEPS[: DAILY_STEPS.index(stop_after) + 1]:
        _LOG.info("daily run of %s: %s", run_date, step_name)
        result = steps[step_name]()
    return result


def run_monitoring(
    warehouse: Warehouse, run_date: date | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Record quality metrics for the published layers, then store and return the day's alerts."""
    run_date = run_date or business_today()
    record_quality(warehouse, run_date)
    return raise_alerts(warehouse, run_date, run_time)


def run_shops(
    warehouse: Warehouse, run_date: date | None = None, run_time: datetime | None = None
) -> DataFrame:
    """Refresh the per-shop marts and quality metrics, then store and return the shop alerts."""
    run_date = run_date or business_today()
    refresh_shop_marts(warehouse)
    record_shop_quality(warehouse, run_date)
    return raise_shop_alerts(
        warehouse, run_date, run_time, build_shop_threshold_rule(warehouse.snapshot())
    )


def run_incremental(
    warehouse: Warehouse, inbox: str, database: str | None = None
) -> None:
    """Load new uploads, then update the clean table and marts from unprocessed raw rows.

    This includes rows loaded by other jobs or streams. Already processed rows are not read.
    """
    load_uploads(warehouse, inbox)
    with warehouse.draft() as draft:
        add_records_and_signups(draft, draft.read_new_to(CLEAN, RAW))
        draft.mark_built_from(CLEAN, RAW)
        derive_marts(draft)
    if database:
        register_mart_views(warehouse, database)


def replay_quarantine(warehouse: Warehouse) -> DataFrame:
    """Reprocess quarantined rows with repairable timestamp formats into the clean table and marts.

    Returns the changed customers. The raw table is not modified; repaired rows are stored in a
    separate table so that later rebuilds of the clean table include them.
    """
    with warehouse.draft() as draft:
        if not draft.is_built_from(REPAIRED, QUARANTINE):
            draft.mark_built_from(REPAIRED, QUARANTINE)
            draft.replace(REPAIRED, repair_timestamp_formats(draft.read(QUARANTINE)))
        changes = add_records_and_signups(draft, draft.read(REPAIRED))
        derive_marts(draft)
        return changes
