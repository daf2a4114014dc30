"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "Two words",
    "  padded \t\r\n and   spaced  \n\n",
    "ÄÖÜ İstanbul ß no break　wide",
    "日本語の文章には空白がない。" * 9,
    "nul \x00 and emoji 🙂🙂 and é",
    "</s><s> <unk> [INST] <0x41>",
    "=" * 700 + " " * 300 + "a" * 900,
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row value key salt document counts draw size copies identity point _rank spans base score "
    "Kept n_words labels fingerprint token_ids n_tokens col a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def prose(seed, words=80):
    """Generate sentences and lines of random pseudo-words."""
    rng = random.Random(seed)
    syllables = "ba ke li mo nu pa re si to vu wen dar hol gim".split()
    separators = rng.choices([" ", ". ", ".\n"], [16, 2, 1], k=words)
    tokens = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + sep for sep in separators
    )
    return "".join(tokens).strip()


def documents(spark, rows, partitions=3):
    """Build a document DataFrame from texts (ids are generated) or tuples of leading columns."""
    docs = [
        row if isinstance(row, tuple) else (i, row, "en", "web")
        for i, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in docs], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def index_by_id(df, column=None):
    rows_by_id = {row["doc_id"]: row for row in df.toArrow().to_pylist()}
    return (
        {doc_id: row[column] for doc_id, row in rows_by_id.items()}
        if column
        else rows_by_id
    )


def make_edge_case_documents(spark):
    """Build edge-case documents with nulls, duplicate rows and ids, and conflicting columns."""
    rows = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(30)),
        prose(40, 30_000),
        (None, None),
        (None, prose(41)),
        *[(500, prose(42), None, "web")] * 2,
        (501, prose(43), "en", None),
        (501, prose(44), "de", "web"),
    ]
    return documents(spark, rows).select(
        "*", *(F.lit("extra").alias(n) for n in CONFLICTING_COLUMNS)
    )
