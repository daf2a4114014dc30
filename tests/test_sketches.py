"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from tallymart.operators import sketches
from tallymart.plans.monitoring import update_id_sketches
from tallymart.queries import raw as raw_queries
from tallymart.queries.common_sql import TYPED_ROWS
from tallymart.tables import RAW
from tests.support import at, to_row_multiset, day, make_raw_df, run_sql


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root, awkward_dir, empty_dir):
    data_dirs = {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def test_distinct_id_estimates_are_within_error_bounds(spark, data_dir):
    daily_ids_sql = (
        f"SELECT load_date, list(customer_id) FROM {TYPED_ROWS} WHERE has_id GROUP BY 1"
    )
    daily_ids = run_sql(f"{daily_ids_sql} ORDER BY 1", data_dir).to_pylist()
    estimates = sorted(raw_queries.approx_distinct_ids(spark, data_dir).collect())

    seen_ids, cumulative_rows = set(), 0
    for estimate, (load_date, ids) in zip(
        estimates, map(dict.values, daily_ids), strict=True
    ):
        seen_ids.update(ids)
        cumulative_rows += len(ids)
        assert estimate[:3] == (load_date, len(ids), cumulative_rows)
        assert estimate[3:] == pytest.approx(
            (len(set(ids)), len(seen_ids)), rel=0.05, abs=2
        )


def test_incremental_sketch_update_does_not_reread_processed_rows(
    spark, warehouse, tmp_path
):
    def make_loads_df(*id_day_pairs):
        return make_raw_df(
            spark,
            [
                (customer_id, None, None, 1, 1, at(f"2024-01-0{n}"))
                for customer_id, n in id_day_pairs
            ],
        )

    def refresh_estimates():
        return to_row_multiset(
            sketches.estimate_distinct_ids(update_id_sketches(warehouse))
        )

    archive_dir = tmp_path / "archive"
    make_loads_df(("A", 1), ("B", 2)).write.parquet(str(archive_dir))
    with warehouse.draft() as draft:
        draft.adopt(RAW, archive_dir)
    refresh_estimates()
    for file in archive_dir.glob("*.parquet"):
        file.write_text("made unreadable for the test")

    with warehouse.draft() as draft:
        draft.append(RAW, make_loads_df(("C", 1), ("A", 3)))
    expected = to_row_multiset(
        [(day(1), 2, 2, 2, 2), (day(2), 1, 3, 1, 3), (day(3), 1, 4, 1, 3)]
    )
    assert refresh_estimates() == refresh_estimates() == expected

    warehouse.replace(RAW, make_loads_df(("A", 1)))
    assert refresh_estimates() == to_row_multiset([(day(1), 1, 1, 1, 1)])


def assert_heavy_hitters(heavy_hitters, exact_counts):
    total_rows = sum(exact_counts.values())
    estimates = {row.customer_id: row.estimated_rows for row in heavy_hitters}
    assert {row.total_rows for row in heavy_hitters} <= {total_rows}
    assert {
        customer_id
        for customer_id, count in exact_counts.items()
        if count * 1000 >= total_rows
    } <= estimates.keys()
    for customer_id, estimate in estimates.items():
        assert exact_counts[customer_id] * 2000 >= total_rows
        assert abs(estimate - exact_counts[customer_id]) * 2000 <= total_rows


def test_hot_id_estimates_are_within_error_bounds(spark, data_dir):
    exact_counts = run_sql(
        f"SELECT customer_id, count(*) FROM {TYPED_ROWS} WHERE has_id GROUP BY 1",
        data_dir,
    )
    assert_heavy_hitters(
        raw_queries.approx_hot_ids(spark, data_dir).collect(),
        dict(list(to_row_multiset(exact_counts))),
    )


def test_finds_hot_ids_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    raw_df = spark.range(400_000, numPartitions=5).selectExpr(
        """CASE WHEN id < 120000 THEN concat('at the limit ', id % 300)
                WHEN id < 159800 THEN concat('under half ', id % 200)
                ELSE string(id) END AS customer_id"""
    )
    exact_counts = {
        customer_id: count for (customer_id,), count in to_row_multiset(raw_df).items()
    }
    assert_heavy_hitters(sketches.find_hot_ids(raw_df).collect(), exact_counts)


def test_load_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    exact_delays = run_sql(
        f"""SELECT shop_id, list_sort(list(date_diff('second', moment, loaded_at)))
            FROM {TYPED_ROWS} WHERE moment IS NOT NULL GROUP BY 1 ORDER BY 1""",
        data_dir,
    ).to_pylist()
    estimates = sorted(
        raw_queries.approx_load_delay_quantiles(spark, data_dir).collect()
    )

    for estimate, (shop_id, delays) in zip(
        estimates, map(dict.values, exact_delays), strict=True
    ):
        assert estimate[:2] == (shop_id, len(delays))
        for quantile, delay in zip((0.5, 0.9, 0.99), estimate[2:], strict=True):
            assert delay in delays
            assert bisect_right(delays, delay) >= (quantile - 0.005) * len(delays)
            assert bisect_left(delays, delay) <= (quantile + 0.005) * len(delays)


def test_error_bounds_hold_after_two_level_sketch_merge(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 3)
    total_rows = 200_000
    raw_df = spark.range(total_rows, numPartitions=20).selectExpr(
        "if(id % 3 = 0, 'GUEST', string(id)) AS customer_id",
        "string(TIMESTAMP_NTZ '2024-01-01' - id * INTERVAL 1 SECOND) AS created_at",
        "1 AS shop_id",
        "TIMESTAMP_NTZ '2024-01-01' AS loaded_at",
    )
    exact_counts = {
        customer_id: count
        for (customer_id,), count in to_row_multiset(raw_df, "customer_id").items()
    }
    assert_heavy_hitters(sketches.find_hot_ids(raw_df).collect(), exact_counts)

    estimate = sketches.estimate_distinct_ids(
        sketches.build_daily_id_sketches(raw_df)
    ).first()
    assert estimate.distinct_ids == pytest.approx(len(exact_counts), rel=0.05)
    quantiles = [
        delay / total_rows
        for delay in sketches.estimate_load_delay_quantiles(raw_df).first()[2:]
    ]
    assert quantiles == pytest.approx([0.5, 0.9, 0.99], abs=0.005)
