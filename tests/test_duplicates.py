"""Tests for the duplicate ID report, with and without hot keys. IDs and emails are synthetic."""

import pytest

from tallymart.operators.duplicates import summarise_duplicate_ids
from tallymart.operators.sketches import find_hot_ids
from tallymart.scratch import materialize
from tests.support import at, to_row_multiset, make_raw_df

EARLY = "2024-01-02 00:00:00"
LATE = "2024-01-04 00:00:00"
RECORDS = [
    *[(blank_id, "a", EARLY) for blank_id in (None, "", " \u3000")] * 2,
    *[
        ("customer_id", "email", "created_at"),
        ("copy", "a", EARLY),
        ("nulls", None, None),
    ]
    * 2,
    ("once", "a", EARLY),
    *[("spelt", "a", EARLY), ("spelt", " A", EARLY), ("spelt", "a", "2024-1-2 0:0:0")],
    *[
        ("moved", "a", EARLY),
        ("moved", "b", EARLY),
        ("moved", "b", LATE),
        ("moved", "c", None),
    ],
    *[("tie", None, LATE), ("tie", "", LATE), ("tie", " ", EARLY)],
    *[("undated", "a", "soon"), ("undated", "b", "soon"), ("undated", None, "a")],
]
EXPECTED_REPORT = [
    ("customer_id", 2, 1, 1, None, None, False),
    ("copy", 2, 1, 1, at(EARLY), at(EARLY), False),
    ("nulls", 2, 1, 0, None, None, False),
    ("spelt", 3, 3, 1, at(EARLY), at(EARLY), False),
    ("moved", 4, 4, 3, at(EARLY), at(LATE), False),
    ("tie", 3, 3, 1, at(EARLY), at(LATE), True),
    ("undated", 3, 3, 2, None, None, False),
]
# Enough unique records that none of the IDs above counts as a hot key in the raw table.
UNIQUE_RECORDS = [(f"C{i}", "c", EARLY) for i in range(8_000)]


def get_shuffle_row_counts(df):
    """Return the number of rows written by each shuffle of an already collected DataFrame."""

    def walk_plan(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return walk_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return walk_plan(node.plan())
        children = node.children()
        rows_written = node.metrics().get("shuffleRecordsWritten")
        counts = [
            count
            for n in range(children.size())
            for count in walk_plan(children.apply(n))
        ]
        return (
            [*counts, rows_written.get().value()]
            if rows_written.isDefined()
            else counts
        )

    return walk_plan(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("crowd", [UNIQUE_RECORDS, []], ids=["usual", "flooding"])
def test_edge_case_report_is_identical_with_and_without_hot_keys(spark, crowd):
    raw_df = make_raw_df(spark, RECORDS + crowd)
    assert find_hot_ids(raw_df).isEmpty() == bool(crowd)
    assert to_row_multiset(summarise_duplicate_ids(raw_df)) == to_row_multiset(
        EXPECTED_REPORT
    )


@pytest.mark.parametrize("records", [[], [(None, None, None)] * 2])
def test_report_is_empty_without_ids(spark, records):
    assert summarise_duplicate_ids(make_raw_df(spark, records)).collect() == []


def test_shuffles_regular_keys_once_and_preaggregates_hot_keys(spark):
    hot_records = [("GUEST", "guest", EARLY)] * len(UNIQUE_RECORDS)
    report_df = summarise_duplicate_ids(
        materialize(make_raw_df(spark, UNIQUE_RECORDS + hot_records), "raw")
    )
    assert report_df.collect() == [
        ("GUEST", len(hot_records), 1, 1, at(EARLY), at(EARLY), False)
    ]
    assert (
        len(UNIQUE_RECORDS)
        <= sum(get_shuffle_row_counts(report_df))
        < 1.1 * len(UNIQUE_RECORDS)
    )


def test_handles_hundreds_of_hot_keys(spark):
    raw_df = materialize(
        make_raw_df(spark, UNIQUE_RECORDS[:200] * 20 + UNIQUE_RECORDS[200:2_200] * 2),
        "raw",
    )
    assert find_hot_ids(raw_df).count() == 200
    assert to_row_multiset(
        summarise_duplicate_ids(raw_df), "row_count", "distinct_records"
    ) == {(20, 1): 200, (2, 1): 2_000}


@pytest.mark.parametrize(
    ("partitions", "is_split"), [(8, False), (4_000, True), (200_000, True)]
)
def test_more_shuffle_partitions_lower_hot_key_threshold(
    spark, capsys, partitions, is_split
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    records = [("GUEST", "a", EARLY)] * 8_000 + [("KIOSK", "a", EARLY)] * 4
    summarise_duplicate_ids(materialize(make_raw_df(session, records), "raw")).explain(
        "formatted"
    )
    assert ("KIOSK" in capsys.readouterr().out) == is_split
