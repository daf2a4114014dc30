"""Turn raw documents into training token ids: filter, deduplicate, mix and encode.

Each stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names. Every stage processes texts without
truncation, treats null as an ordinary language, source or id, and returns an empty DataFrame for
empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymart.llm import merge_dropout, mixing, quality_rules, simhash, toxicity
from tallymart.llm.pieces import load_model
from tallymart.llm.queries import SOURCE_WEIGHTS, read_table, train_toxicity_model
from tallymart.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules fitted per language and source.

    Null and empty texts are dropped, and a text exactly on a cutoff is kept. Duplicate rows are
    either all kept or all dropped.
    """
    return quality_rules.drop_rejected(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled data in ``sf_dir``.

    Null and empty texts are kept, and a text scoring exactly the threshold is dropped. Duplicate
    rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of exact and near duplicates.

    Identical rows count as duplicates, as do all null and empty texts. A hash breaks ties on id.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows (at most 3x) so each source reaches its target share of words.

    Null and empty texts have zero words. Duplicate rows each count and are sampled equally often.
    """
    doc_sizes = mixing.compute_document_sizes(docs)
    plan = mixing.plan_mix(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixing.apply_mix(docs, plan)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, ``n_tokens`` and ``round_trip``.

    Null and empty texts have no tokens, and duplicate rows get identical tokens. Input columns with
    these names are overwritten.
    """
    return merge_dropout.encode_documents(docs, load_model()).drop("text")


STAGES = [
    ("quality_rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is materialized as Parquet in shared scratch storage, so losing an executor
    only recomputes work from the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
