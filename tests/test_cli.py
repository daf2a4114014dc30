"""End-to-end tests for the CLI. All customer data is synthetic."""

import pytest

from tallymart import tables
from tallymart.cli import main
from tallymart.plans.shops import refresh_shop_settings
from tests.support import at, to_row_multiset, day, make_df, make_raw_df, upload

FIRST_UPLOAD = "h,h,h\nA,,2024-01-01 10:00:00\nA,,2024-01-01 10:00:00"
SECOND_UPLOAD = "A,,2024-02-01 00:00:00\nB,,2024-01-02 00:00:00\nC,,soon"


@pytest.fixture
def run(warehouse, capsys):
    def run_command(name, *args):
        main([name, warehouse.root.uri, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def anomalies(warehouse, table):
    return {
        name
        for (name,) in to_row_multiset(
            warehouse.read(table).filter("is_anomaly"), "metric_name"
        )
    }


def test_setting_changes_apply_to_alerts(spark, run, warehouse, inbox, tmp_path):
    run("seed-settings")
    upload(inbox, 1, FIRST_UPLOAD)
    assert "v2_avg3d_thresholds" in run("daily", inbox, "--run-date", day(31))
    upload(inbox, 2, SECOND_UPLOAD)
    run("stream-uploads", inbox)
    run("change-setting", "raw_duplicate_customer_id_rows", "--no-enabled")
    run("change-setting", "raw_created_at_invalid_count", "--threshold-rate", 1.5)
    run("monitor", "--run-date", day(32))
    assert anomalies(warehouse, tables.ALERTS) == {"raw_row_count"}

    run("alerts", "--run-date", day(32), "--archived-rule", "prev-day")
    output = tmp_path / "rules"
    run(
        "sql",
        "SELECT rule_version, count(avg_3d) AS n FROM alerts GROUP BY 1",
        "--output",
        output,
    )
    assert to_row_multiset(spark.read.parquet(str(output))) == to_row_multiset(
        [("v2_avg3d_thresholds", 0), ("v1.1", 7)]
    )


def test_archived_rule_thresholds_new_settings_and_mart_queries(
    spark, run, warehouse, inbox
):
    history = [(day(1), 100, 100, 10), (day(2), 110, 100, 12)]
    warehouse.replace(tables.QUALITY, make_df(spark, tables.QUALITY, history))
    archived_rule_args = ("alerts", "--run-date", day(2), "--archived-rule", "avg3d")
    run(*archived_rule_args)
    assert anomalies(warehouse, tables.ALERTS) == set()
    run(*archived_rule_args, "--row-abs", 10, "--error-rate", 0.2)
    assert anomalies(warehouse, tables.ALERTS) == {
        "raw_row_count",
        "raw_created_at_invalid_count",
    }

    run("change-setting", "clean_row_count", "--metric-type", "cumulative", "--enabled")
    settings_df = warehouse.read(tables.THRESHOLDS).drop("updated_at")
    assert to_row_multiset(settings_df) == to_row_multiset(
        [("clean_row_count", "cumulative", None, None, True)]
    )

    (inbox / "customers.csv").write_text(FIRST_UPLOAD)
    run("incremental", inbox)
    assert "2024-01-01" in run("sql", "SELECT * FROM customer_monthly_growth")


def test_shop_alerts_use_per_shop_settings(spark, run, warehouse, inbox):
    run("seed-settings")
    disabled_settings = [
        (1, name, "row", 1, 0.1, False, at("2024-01-01"), edit_id)
        for edit_id, name in enumerate(tables.MONITORED_METRICS[1:])
    ]
    refresh_shop_settings(
        warehouse, make_df(spark, tables.SHOP_THRESHOLDS, disabled_settings)
    )
    for day_number, content in ((31, FIRST_UPLOAD), (32, SECOND_UPLOAD)):
        upload(inbox, day_number, content)
        run("daily", inbox, "--stop-after", "load")
        run("shops", "--run-date", day(day_number))

    assert anomalies(warehouse, tables.SHOP_ALERTS) == {"raw_row_count"}
    expected_growth = [(1, day(1), 1, 1, None, None), (1, day(32), 1, 2, 1, 0.0)]
    assert to_row_multiset(
        warehouse.read(tables.SHOP_MONTHLY_GROWTH)
    ) == to_row_multiset(expected_growth)


def test_load_appends_to_adopted_table(spark, run, warehouse, inbox, tmp_path):
    make_raw_df(spark, [("A", None, None)]).write.parquet(str(tmp_path / "export"))
    run("adopt", "raw", tmp_path / "export")
    upload(inbox, 1, "B,,\nshort")
    run("daily", inbox, "--stop-after", "load")
    adopted_path, _ = warehouse.snapshot().folders(tables.RAW)
    assert adopted_path.endswith("/export")
    assert to_row_multiset(
        warehouse.read(tables.RAW), "customer_id"
    ) == to_row_multiset([("A",), ("B",)])


@pytest.mark.parametrize("command", [("compact", "raw"), ("unused-folders",)])
def test_rejects_storage_maintenance_commands(run, capsys, command):
    with pytest.raises(SystemExit):
        run(*command)
    assert "invalid choice" in capsys.readouterr().err


def test_runs_named_query_and_rejects_unknown_name(spark, awkward_dir, capsys):
    main(["query", "quality.clean_counts", awkward_dir])
    assert "clean_row_count" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "quality.nothing", awkward_dir])
    assert "quality.nothing" in capsys.readouterr().err
