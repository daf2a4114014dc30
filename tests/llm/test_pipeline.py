"""Tests for each stage of the corpus pipeline."""

import numpy as np
import pytest

import corpus_pipeline
from tallymart.llm.queries import read_table
from tallymart.llm.simhash import near_duplicate_groups
from tallymart.scratch import materialize
from tests.llm.support import index_by_id, make_edge_case_documents, split_words
from tests.support import to_row_multiset


def stage_results(spark, docs, data_dir):
    results = [docs]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(data_dir)), name))
    assert all(df.dtypes == docs.dtypes for df in results[:-1])
    return results[1:]


def word_counts_by_source(docs):
    pdf = docs.toPandas()
    return pdf.text.map(lambda text: len(split_words(text))).groupby(pdf.source)


def test_each_stage_produces_expected_output(spark, data_root, library):
    data_dir = data_root / "sf0.01"
    docs = read_table(spark, data_dir, "documents")
    labels = index_by_id(read_table(spark, data_dir, "labels"))
    high_quality_df, non_toxic_df, deduped_df, mixed_df, encoded_df = stage_results(
        spark, docs, data_dir
    )

    def get_retention_rate(df, quality, toxic):
        doc_ids = {
            k
            for k, row in labels.items()
            if (row["quality"], row["toxic"]) == (quality, toxic)
        }
        return len(doc_ids & index_by_id(df).keys()) / len(doc_ids)

    assert (
        get_retention_rate(high_quality_df, 0, 0) < 0.05
        and get_retention_rate(high_quality_df, 1, 1) > 0.9
    )
    assert (
        get_retention_rate(non_toxic_df, 1, 1) < 0.3
        and get_retention_rate(non_toxic_df, 1, 0) > 0.93
    )
    assert set(to_row_multiset(deduped_df, "doc_id")) == set(
        to_row_multiset(near_duplicate_groups(non_toxic_df), "component_id")
    )
    assert (
        set(to_row_multiset(mixed_df))
        < set(to_row_multiset(deduped_df))
        <= set(to_row_multiset(docs))
    )

    # The sample's sources are roughly equal in size, so none reaches the three-epoch cap.
    before = word_counts_by_source(deduped_df)
    after = word_counts_by_source(mixed_df)
    weights = np.resize([5, 2, 1], before.ngroups)
    targets = before.sum().sum() * weights / weights.sum()
    assert ((after.sum() - targets).abs() <= before.max() / 2 + 0.5).all()

    texts = index_by_id(docs, "text")
    assert to_row_multiset(encoded_df, "doc_id") == to_row_multiset(mixed_df, "doc_id")
    assert all(
        library.decode(row.token_ids) == texts[row.doc_id]
        for row in encoded_df.collect()
    )
    rerun_df = corpus_pipeline.run(spark, str(data_dir))
    assert to_row_multiset(rerun_df, "doc_id", "n_tokens") == to_row_multiset(
        encoded_df, "doc_id", "n_tokens"
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_does_not_modify_edge_case_rows(spark, data_root, name, stage):
    docs = make_edge_case_documents(spark)
    data_dir = str(data_root / "sf0.001")
    result_df = materialize(stage(spark, docs, data_dir), name)
    assert result_df.dtypes == docs.dtypes
    assert len(to_row_multiset(result_df)) > 10 and set(
        to_row_multiset(result_df)
    ) <= set(to_row_multiset(docs))


def test_encode_stage_round_trips_edge_case_rows(spark, data_root):
    docs = make_edge_case_documents(spark)
    encoded_df = corpus_pipeline.encode(spark, docs, str(data_root / "sf0.001"))
    assert to_row_multiset(encoded_df, "round_trip") == {(True,): docs.count()}


def test_empty_input_produces_empty_output(spark, data_root):
    empty_df = make_edge_case_documents(spark).where("doc_id < 0")
    assert stage_results(spark, empty_df, data_root / "sf0.001")[-1].isEmpty()
