"""Test the code paths for large or skewed data, using low thresholds to trigger them.

All IDs and emails are synthetic.
"""

import random
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from tallymart.operators import clean, marts, profiling
from tallymart.operators.alerts import ThresholdRule, evaluate_date
from tallymart.operators.components import connected_components
from tallymart.operators.identity import identity_clusters
from tallymart.operators.versions import build_version_history
from tallymart.queries import clean_sql, raw_sql
from tallymart.sources.extracts import Extracts
from tallymart.tables import SHOP_KEY
from tests.support import at, to_row_multiset, day, make_df, make_raw_df, run_sql


def test_version_history_with_skewed_customer_id(spark, tmp_path, plan_of):
    rng = random.Random(2)

    def make_record(index):
        customer_id = None if index % 3 == 0 else f"C{rng.randrange(900)}"
        loaded_at = at("2024-01-01") + timedelta(hours=rng.randrange(200))
        created_at = loaded_at - timedelta(hours=rng.randrange(30))
        return (
            customer_id,
            rng.choice([None, "a", "b"]),
            str(created_at),
            1,
            1,
            loaded_at,
        )

    raw_df = make_raw_df(spark, list(map(make_record, range(9_000))))
    pq.write_table(raw_df.toArrow(), tmp_path / "raw_customers.parquet")
    raw_df.repartition(7).write.parquet(str(tmp_path / "spread"))
    versions_df = build_version_history(spark.read.parquet(str(tmp_path / "spread")))
    plan = plan_of(versions_df)
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 2)
    assert to_row_multiset(versions_df) == to_row_multiset(
        run_sql(clean_sql.CLEAN_VERSION_HISTORY, tmp_path)
    )


def test_profiling_partition_count_scales_with_row_count(
    spark, tmp_path, plan_of, monkeypatch
):
    def make_record(index):
        customer_id = "GUEST" if index % 3 == 0 else f"C{index % 500}"
        email = [None, "", "\u3000", f" {index}", str(index)][index % 5]
        return customer_id, email, None, 1, 1, [None, at("2024-01-01")][index % 2]

    monkeypatch.setattr(profiling, "_PROFILED_ROWS_PER_TASK", 100, raising=False)
    num_partitions = spark.sparkContext.defaultParallelism + 15
    raw_df = make_raw_df(spark, list(map(make_record, range(100 * num_partitions))))
    pq.write_table(raw_df.toArrow(), tmp_path / "raw_customers.parquet")
    profile_df = profiling.profile_columns(raw_df)
    partition_counts = re.findall(
        r"hashpartitioning\(.*(?:salt|value)#\w+, (\d+)\)", plan_of(profile_df)
    )
    assert partition_counts == [str(num_partitions)] * 2
    assert to_row_multiset(profile_df) == to_row_multiset(
        run_sql(raw_sql.RAW_COLUMN_PROFILE, tmp_path)
    )


def test_connected_components_across_many_chunks(spark):
    chain = [(f"chain {n}", f"chain {n + 1}") for n in range(400)]
    star = [("star 0", f"star {n}") for n in range(1, 200)]
    pairs = [(f"pair{n} a", f"pair{n} b") for n in range(50)]
    edges = chain + star + pairs + pairs[:5] + [("loop 0", "loop 0")]
    random.Random(1).shuffle(edges)

    labels_df = connected_components(
        make_df(spark, "a string, b string", edges), edges_in_memory=40
    )
    rows = list(to_row_multiset(labels_df).elements())
    assert sorted(node for node, _ in rows) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(node.split()[0] == label.split()[0] for node, label in rows)
    assert len({label for _, label in rows}) == 53


def test_identity_clusters_compute_degrees_before_filtering_links(spark):
    at_limit_links = [(f"T{n}", "ten@example.com") for n in range(10)]
    over_limit_links = [(f"E{n}", "eleven@example.com") for n in range(10)] + [
        ("HUB", "eleven@example.com")
    ]
    hub_links = [("HUB", f"hub{n}@example.com") for n in range(10)]
    hub_neighbor_links = [("X", "hub0@example.com"), ("Y", " HUB0@example.com")]
    raw_df = make_raw_df(
        spark,
        [
            (*link, "soon")
            for link in at_limit_links * 2
            + over_limit_links
            + hub_links
            + hub_neighbor_links
        ],
    )

    expected = [(customer_id, "T0", 10) for customer_id, _ in at_limit_links] + [
        ("X", "X", 2),
        ("Y", "X", 2),
    ]
    expected += [(customer_id, customer_id, 1) for customer_id, _ in over_limit_links]
    assert to_row_multiset(identity_clusters(raw_df)) == to_row_multiset(expected)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_applies_partial_ranking_before_single_shuffle(
    spark, awkward_dir, plan_of
):
    raw_df = Extracts(spark, awkward_dir).read("raw_customers")
    plan = plan_of(clean.clean_customers(clean.get_raw_as_of(raw_df, day(1))))
    assert plan.count(") Exchange") == 1
    assert "row_number(), 1, Partial" in plan
    assert "LessThan(loaded_at" in plan


def test_marts_prune_email_column(spark, awkward_dir, plan_of):
    raw_df = Extracts(spark, awkward_dir).read("raw_customers")
    assert "email" not in plan_of(
        marts.daily_signups(clean.get_customer_timestamps(raw_df))
    )


def test_alerts_shuffle_once_and_push_down_date_filter(spark, awkward_dir, plan_of):
    extracts = Extracts(spark, awkward_dir)
    rule = ThresholdRule(extracts.read("alert_thresholds"))
    plan = plan_of(
        evaluate_date(rule, extracts.read("shop_quality_history"), day(9), SHOP_KEY)
    )
    assert plan.count(") Exchange") == 1
    assert "GreaterThanOrEqual(run_date,2024-01-06)" in plan
