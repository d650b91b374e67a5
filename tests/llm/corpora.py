"""Synthetic documents and helpers for the corpus tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "\u00a0\u3000",
    "😀 é\u0301 İ K\x00",
    "\n\n\n",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words, alphabet="aeiklmnoprstu"):
    """Generate lines of random words: some short and frequent, most long and rare."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        parts.append("".join(rng.choices(alphabet, k=rng.choice([2, 3, 5, 6, 8]))))
        parts.append(rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0])
    return "".join(parts[:-1])


def documents(spark, texts, ids=None, **columns):
    """Build a multi-partition documents DataFrame. Ids default to a sequence starting at 0."""
    column_values = {"doc_id": ids or range(len(texts)), "text": texts, **columns}
    arrays = {
        name: pa.array(column_values.get(name, [None] * len(texts)), dtype)
        for name, dtype in DOCUMENT_TYPES.items()
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def with_conflicting_columns(df, *names):
    """Add the named columns, plus columns that collide with the operators' internal ones."""
    internal_columns = [
        "_key0",
        "_found0",
        "_guess0",
        "_fingerprint0",
        "row",
        "key",
        "fingerprint",
        "count",
    ]
    return df.withColumns(dict.fromkeys([*internal_columns, *names], F.lit("mine")))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_sample_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
