"""Check mix targets against hand-computed values and thresholds against a sort-based reference."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallymart.llm import mixing, queries
from tallymart.llm.frames import join_lookup
from tests.llm.support import index_by_id, documents
from tests.support import to_row_multiset, make_df


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", "b", "É", None], [60, 30, 8, 2], k=9000)
    rows = [
        (k, "w " * rng.randint(0, 40), "en", source) for k, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    sizes_df = mixing.compute_document_sizes(docs)
    weights_df = mixing.assign_cyclic_weights(sizes_df, (5, 2, 1))
    return (
        docs,
        sizes_df,
        mixing.plan_mix(sizes_df, weights_df, budgets=(0.1, 0.5, 1.0)),
    )


def test_redistributes_excess_until_targets_are_within_caps(spark):
    word_counts = {"a": 10, "b": 100, "c": 770, "d": 0, None: 120}
    docs = documents(
        spark, [(k, "w " * n, "en", s) for k, (s, n) in enumerate(word_counts.items())]
    )
    sizes_df = mixing.compute_document_sizes(docs)
    weights_df = mixing.assign_cyclic_weights(sizes_df, (5, 2, 1))
    assert dict(weights_df.collect()) == {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    plan_df = mixing.plan_mix(sizes_df, weights_df, budgets=(1.0, 9.0))
    targets = {(row.budget, row.source): row.target for row in plan_df.collect()}
    assert [targets[1.0, source] for source in word_counts] == [30, 300, 310, 0, 360]
    assert [targets[9.0, source] for source in word_counts] == [30, 300, 2310, 0, 360]


def test_excludes_sources_without_weights(spark):
    docs = documents(
        spark, [(1, "w w", "en", "a"), (2, "w w", "en", "b"), (3, "w w", "en", "c")]
    )
    weights_df = make_df(
        spark, "source string, weight double", [("a", 1.0), ("b", None), ("x", 9.0)]
    )
    plan_df = mixing.plan_mix(mixing.compute_document_sizes(docs), weights_df)
    assert to_row_multiset(mixing.apply_mix(docs, plan_df), "doc_id") == {(1,): 3}


@pytest.mark.parametrize("budget", [0.1, 1.0])
def test_threshold_sampling_matches_sorting_by_draw(corpus, budget):
    _, sizes_df, plan_df = corpus
    report_pdf = (
        mixing.build_mix_report(sizes_df, plan_df, budget)
        .toPandas()
        .sort_values("draw")
    )
    for _, group in report_pdf.groupby("source", dropna=False):
        target = round(group.target.iloc[0])
        cumulative_sizes = accumulate(group["size"].tolist() * 3, initial=0)
        assert group.taken.sum() == min(
            cumulative_sizes, key=lambda n_words: abs(n_words - target)
        )
        assert group.copies.is_monotonic_decreasing and group.copies.max() <= 3


def test_mixes_are_nested_across_budgets_and_match_report(corpus):
    docs, sizes_df, plan_df = corpus
    small, half, full = (
        index_by_id(mixing.build_mix_report(sizes_df, plan_df, b), "copies")
        for b in (0.1, 0.5, 1)
    )
    assert all(small[doc_id] <= half[doc_id] <= full[doc_id] for doc_id in full)
    mixed_df = mixing.apply_mix(docs.repartition(5), plan_df)
    assert Counter(row.doc_id for row in mixed_df.collect()) == +Counter(full)


def test_salted_join_matches_broadcast_join(corpus):
    _, sizes_df, plan_df = corpus
    lookup_df = plan_df.where("budget = 1 AND NOT source <=> 'b'").selectExpr(
        "struct(source) AS key", "target AS value"
    )
    joined_dfs = [
        join_lookup(
            sizes_df, F.struct("source"), lookup_df, F.col("draw"), broadcast_limit
        )
        for broadcast_limit in (0, 10)
    ]
    salted, broadcast = (
        to_row_multiset(df.select("row.doc_id", "value")) for df in joined_dfs
    )
    assert salted == broadcast and salted.total() == 9000


def test_source_mix_query_meets_targets_and_is_deterministic(spark, data_root):
    first, second = (
        queries.source_mix(spark, data_root / "sf0.01").toArrow() for _ in range(2)
    )
    assert to_row_multiset(first) == to_row_multiset(second)
    by_source = first.to_pandas().groupby("source")
    assert by_source.target.first().sum() == pytest.approx(
        by_source["size"].sum().sum()
    )
    abs_error = (by_source.taken.sum() - by_source.target.first()).abs()
    assert (abs_error <= by_source["size"].max() / 2 + 0.5).all()
