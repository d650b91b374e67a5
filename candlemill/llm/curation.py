"""Corpus curation steps that wire the operators to the input tables and pipeline settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import mixing, quality_ranker
from candlemill.llm.columns import sanitized_text, word_count
from candlemill.llm.tables import persist_table
from candlemill.llm.token_files import TextEncoder, read_token_store, write_token_store
from candlemill.sources.filesystem import scratch_folder
from candlemill.sources.parquet import read_parquet

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}
SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``<corpus_dir>/<table_name>.parquet`` with its declared schema."""
    return read_parquet(
        spark, TABLE_SCHEMAS[table_name], f"{corpus_dir}/{table_name}.parquet"
    )


def is_in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, by CRC-32 of its string. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def is_quality_holdout() -> Column:
    """Match the 20% of documents whose quality labels are held out for evaluation."""
    return is_in_fold(0, 5)


def compute_quality_margins(
    docs: DataFrame, corpus_dir: str, columns: list[str]
) -> DataFrame:
    """Return ``columns`` plus ``margin``, the quality score minus the corpus threshold."""
    train_labels = read_corpus_table(docs.sparkSession, corpus_dir, "labels").filter(
        ~is_quality_holdout()
    )
    corpus_docs = read_corpus_table(docs.sparkSession, corpus_dir, "documents")
    ranker = quality_ranker.fit_labels(corpus_docs, train_labels)
    scored_docs = persist_table(
        docs.select(*columns, ranker.strength(sanitized_text()).alias("strength"))
    )
    margin = F.col("strength") - quality_ranker.find_quantile_threshold(scored_docs)
    return scored_docs.select(*columns, margin.alias("margin"))


def mix_by_words(docs: DataFrame, columns: list[str]) -> mixing.DataMix:
    """Build a data mix with the corpus's word count, assigning ``SOURCE_WEIGHTS`` round-robin."""
    sized_docs = mixing.measure_documents(docs, word_count(sanitized_text()), columns)
    return mixing.mix_sources(
        sized_docs, mixing.assign_cyclic_weights(sized_docs, SOURCE_WEIGHTS)
    )


def tokenize(
    docs: DataFrame, store_path: str | None, tokenizer_dir: str | None
) -> DataFrame:
    """Write a token store and read back each document's location and checksum.

    ``store_path`` defaults to a temporary folder that lasts until the application ends.
    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    store_path = store_path or scratch_folder(docs.sparkSession)
    write_token_store(
        docs, store_path, TextEncoder.from_file(tokenizer_path, EOS_TOKEN_ID)
    )
    return read_token_store(docs.sparkSession, store_path, with_ids=False)


def tokenize_mix(
    docs: DataFrame, store_path: str | None, tokenizer_dir: str | None
) -> DataFrame:
    """Run :func:`tokenize` and write a ``reading_order`` table that interleaves the sources."""
    store_path = store_path or scratch_folder(docs.sparkSession)
    token_index = persist_table(tokenize(docs, store_path, tokenizer_dir))
    doc_sources = docs.groupBy("doc_id").agg(F.min("source").alias("source"))
    reading_order = mixing.build_reading_order(
        token_index.join(doc_sources, "doc_id", "left")
    )
    sharded_order = reading_order.repartition("shard").sortWithinPartitions(
        "seat", "place"
    )
    sharded_order.write.parquet(f"{store_path}/reading_order")
    return token_index
