"""Run the customer data jobs on a warehouse folder, or a predefined query on a data folder."""

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymart.operators.alerts import (
    LegacyThresholds,
    PreviousDayRule,
    ThreeDayMeanRule,
)
from tallymart.operators.settings import CUMULATIVE, ERROR_OR_KPI, ROW
from tallymart.plans import daily, ingest, marts, monitoring
from tallymart.session import small_file_read_conf, session_builder
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.layers import ingest_uploads
from tallymart.streaming.sink import drain
from tallymart.tables import TABLES_BY_NAME

_LEGACY_RULES = {"avg3d": ThreeDayMeanRule, "prev-day": PreviousDayRule}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show its result, if any, or write it to ``--output``."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    root = options.pop("warehouse", None)
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallymart").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    result_df = job(Warehouse(spark, root) if root else spark, **options)
    if result_df is None:
        return
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=40)


def _evaluate_alerts(
    warehouse: Warehouse,
    run_date: date | None,
    archived_rule: str | None,
    **limits: float,
) -> DataFrame:
    """Re-evaluate alerts for one date of stored history using the current or an archived rule."""
    rule = archived_rule and _LEGACY_RULES[archived_rule](LegacyThresholds(**limits))
    return monitoring.raise_alerts(warehouse, run_date, rule=rule)


def _upsert_setting(
    warehouse: Warehouse, metric_name: str, **values: object
) -> DataFrame:
    """Upsert a metric's setting, changing only the supplied values."""
    updates = {name: value for name, value in values.items() if value is not None}
    return monitoring.update_settings(warehouse, {metric_name: updates})


def _stream_uploads(
    warehouse: Warehouse, inbox: str, every: str | None, subfolders: str
) -> None:
    """Stream uploads into the raw layer, once for the available files or on a trigger interval."""
    writer = ingest_uploads(warehouse, inbox, subfolders=subfolders)
    with small_file_read_conf(warehouse.spark):
        if every:
            writer.trigger(processingTime=every).start().awaitTermination()
        else:
            drain(writer)


def _register_parquet_files(warehouse: Warehouse, table: str, path: str) -> None:
    """Initialize a table from existing Parquet files without copying them."""
    with warehouse.draft() as draft:
        draft.adopt(TABLES_BY_NAME[table], path)


def _sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL on the published tables."""
    snapshot = warehouse.snapshot()
    for name, table in TABLES_BY_NAME.items():
        snapshot.read(table).createOrReplaceTempView(name)
    marts.register_mart_views(warehouse)
    return warehouse.spark.sql(statement)


def _run_query(spark: SparkSession, query: Callable, data_dir: str) -> DataFrame:
    """Run a predefined query, such as marts.monthly_growth, on a data folder."""
    return query(spark, data_dir)


def _resolve_query(name: str) -> Callable:
    module_name, _, function_name = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"tallymart.queries.{module_name}"), function_name
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"tallymart.queries has no {name}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *arguments: str, with_run_date: bool = False
    ):
        summary = job.__doc__.splitlines()[0]
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(job=job)
        for argument in arguments:
            sub.add_argument(argument)
        if with_run_date:
            sub.add_argument(
                "--run-date", type=date.fromisoformat, help="default: today in Tokyo"
            )
        sub.add_argument(
            "--output", help="write the resulting rows to this new Parquet folder"
        )
        return sub

    run = add_command(
        "daily", daily.run_daily, "warehouse", "inbox", with_run_date=True
    )
    run.add_argument(
        "--stop-after", choices=daily.DAILY_STEPS, default=daily.DAILY_STEPS[-1]
    )
    run.add_argument(
        "--resume", action="store_true", help="keep a clean table that is up to date"
    )
    incremental = add_command(
        "incremental", daily.run_incremental, "warehouse", "inbox"
    )
    for subparser in (run, incremental):
        subparser.add_argument(
            "--database", help="also publish the marts as views in it"
        )
    load = add_command("load", ingest.load_uploads, "warehouse", "inbox")
    load.add_argument(
        "--reopen", action="store_true", help="search closed day folders too"
    )
    add_command("quarantine", ingest.quarantine_defects, "warehouse")
    add_command("replay-quarantine", daily.replay_quarantine, "warehouse")
    add_command("monitor", daily.run_monitoring, "warehouse", with_run_date=True)
    add_command("shops", daily.run_shops, "warehouse", with_run_date=True)
    alerts = add_command("alerts", _evaluate_alerts, "warehouse", with_run_date=True)
    alerts.add_argument("--archived-rule", choices=_LEGACY_RULES)
    for field in fields(LegacyThresholds):
        option, summary = (
            f"--{field.name.replace('_', '-')}",
            "a limit of the archived rules",
        )
        alerts.add_argument(
            option, type=field.type, default=field.default, help=summary
        )
    add_command("catch-up", monitoring.catch_up, "warehouse")
    add_command("rebuild-monitoring", monitoring.rebuild_monitoring, "warehouse")
    stream = add_command("stream-uploads", _stream_uploads, "warehouse", "inbox")
    stream.add_argument("--every", help="for example '1 minute'")
    stream.add_argument(
        "--subfolders", default="", help="watch only these, such as '2025-01-*'"
    )

    add_command("seed-settings", monitoring.seed_settings, "warehouse")
    setting = add_command("change-setting", _upsert_setting, "warehouse", "metric_name")
    setting.add_argument("--metric-type", choices=(ROW, ERROR_OR_KPI, CUMULATIVE))
    setting.add_argument("--threshold-abs", type=int)
    setting.add_argument("--threshold-rate", type=float)
    setting.add_argument(
        "--enabled", dest="is_enabled", action=argparse.BooleanOptionalAction
    )

    adopt = add_command("adopt", _register_parquet_files, "warehouse")
    adopt.add_argument("table", choices=TABLES_BY_NAME)
    adopt.add_argument("path")
    add_command("sql", _sql, "warehouse", "statement")
    query = add_command("query", _run_query)
    query.add_argument("query", type=_resolve_query)
    query.add_argument("data_dir")
    return parser
