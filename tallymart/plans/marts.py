"""Build and publish the signup marts."""

from tallymart.operators import marts
from tallymart.operators.clean import get_customer_timestamps
from tallymart.plans.customers import rebuild_daily_signups
from tallymart.sources.warehouse import Transaction, Warehouse
from tallymart.tables import (
    DAILY_CUMULATIVE,
    DAILY_SIGNUPS,
    MARTS_BY_VIEW_NAME,
    MONTHLY_GROWTH,
    MONTHLY_SIGNUPS,
    SHOP_KEY,
    RAW,
    SHOP_DAILY_CUMULATIVE,
    SHOP_MONTHLY_GROWTH,
)


def refresh_marts(warehouse: Warehouse) -> None:
    """Rebuild all four marts from a single scan of the clean table, keeping them consistent."""
    with warehouse.draft() as draft:
        rebuild_daily_signups(draft)
        derive_marts(draft)


def register_mart_views(warehouse: Warehouse, database: str | None = None) -> None:
    """Register the published marts as SQL views, such as ``customer_daily_signups``.

    Creates catalog views in ``database`` if given, and temporary views otherwise. Each view
    switches from one complete, immutable table version to the next.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    for view_name, mart in MARTS_BY_VIEW_NAME.items():
        if database is None:
            snapshot.read(mart).createOrReplaceTempView(view_name)
            continue
        (folder,) = snapshot.folders(mart)
        qualified_name = f"{database}.{view_name}"
        ddl_command = "ALTER" if spark.catalog.tableExists(qualified_name) else "CREATE"
        spark.sql(
            f"{ddl_command} VIEW {qualified_name} AS SELECT * FROM parquet.`{folder.replace('`', '``')}`"
        )


def derive_marts(draft: Transaction) -> None:
    """Rebuild the three marts derived from daily signups, unless they are already up to date."""
    if draft.is_built_from(MONTHLY_GROWTH, DAILY_SIGNUPS):
        return
    draft.mark_built_from(MONTHLY_GROWTH, DAILY_SIGNUPS)
    daily = draft.read(DAILY_SIGNUPS)
    draft.replace(DAILY_CUMULATIVE, marts.daily_cumulative(daily))
    monthly = draft.replace(MONTHLY_SIGNUPS, marts.monthly_signups(daily))
    draft.replace(MONTHLY_GROWTH, marts.monthly_growth(monthly))


def refresh_shop_marts(warehouse: Warehouse) -> None:
    """Rebuild both per-shop marts from a single scan of raw, as the clean table has no shop id."""
    with warehouse.draft() as draft:
        daily = marts.daily_signups(
            get_customer_timestamps(draft.read(RAW), SHOP_KEY), SHOP_KEY
        )
        cumulative = draft.replace(
            SHOP_DAILY_CUMULATIVE, marts.daily_cumulative(daily, SHOP_KEY)
        )
        monthly = marts.monthly_signups(
            cumulative.filter("new_customers > 0"), SHOP_KEY
        )
        draft.replace(SHOP_MONTHLY_GROWTH, marts.monthly_growth(monthly, SHOP_KEY))
