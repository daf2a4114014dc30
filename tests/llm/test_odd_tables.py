"""Test each operator on nulls, edge-case texts, duplicates, column name clashes and empty input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymart.llm import (
    licences,
    merge_dropout,
    mixing,
    multiset_hash,
    ordinal_quality,
    quality_rules,
    simhash,
    token_counts,
    toxicity,
)
from tallymart.llm.pieces import load_model
from tests.llm.support import make_edge_case_documents


def mix_report(docs):
    sizes_df = mixing.compute_document_sizes(docs)
    return mixing.build_mix_report(
        sizes_df, mixing.plan_mix(sizes_df, mixing.assign_cyclic_weights(docs, [1]))
    )


ORDINAL_MODEL = ordinal_quality.OrdinalModel(np.ones(16), np.array([0.0, 1.0]))
TOXICITY_MODEL = toxicity.ToxicityModel(np.array([7]), np.array([1.0]), -1.0)

OPERATORS = {
    "grades": lambda docs: ordinal_quality.grade_documents(docs, ORDINAL_MODEL),
    "toxicity": lambda docs: toxicity.score_toxicity(docs, TOXICITY_MODEL),
    "rules": quality_rules.judge_documents,
    "licences": licences.scan_licences,
    "mix": mix_report,
    "counts": lambda docs: token_counts.count_tokens(docs, load_model()),
    "groups": simhash.near_duplicate_groups,
    "fingerprints": multiset_hash.fingerprint_documents,
    "encoding": lambda docs: merge_dropout.encode_documents(docs, load_model()),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_and_gives_duplicates_identical_results(spark, name):
    docs = make_edge_case_documents(spark)
    # Synthetic bytes that are not valid UTF-8.
    invalid_utf8 = F.when(F.col("doc_id") == 3, F.lit(b"a\xff b\xc3").cast("string"))
    result_df = OPERATORS[name](
        docs.withColumn("text", F.coalesce(invalid_utf8, "text"))
    )
    rows = result_df.drop("text").toArrow().to_pylist()
    assert len(rows) == docs.count()
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    first, second = (row for row in rows if row["doc_id"] == 500)
    assert first == second
    assert first.get("a.b", "extra") == first.get("value", "extra") == "extra"


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_empty_input_and_documents_without_words(spark, name):
    docs = make_edge_case_documents(spark)
    assert OPERATORS[name](docs.filter("doc_id < 0")).collect() == []
    assert len(OPERATORS[name](docs.filter("doc_id < 2")).collect()) == 2
