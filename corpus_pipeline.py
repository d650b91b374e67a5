"""From raw documents to the token files of a training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py --data TABLES --output STORE

Each stage takes a SparkSession, the previous stage's full output, and the input table directory.
All but the last return exactly the columns of ``documents``; extra columns are dropped regardless
of name. Null text is treated as empty, null ids and sources are allowed, and empty input produces
empty output. Long texts are not split, so memory usage is proportional to the longest one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import curation
from candlemill.llm.decontamination import flag_contamination
from candlemill.llm.jaccard import JaccardJoin
from candlemill.llm.tables import persist_table
from candlemill.schemas import column_names
from candlemill.session import build_session, tune_shuffle_partitions
from candlemill.sources.filesystem import total_bytes

COLUMNS = column_names(curation.TABLE_SCHEMAS["documents"])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Identical texts get the same label."""
    scored_df = curation.compute_quality_margins(docs, sf_dir, COLUMNS)
    return scored_df.filter(F.col("margin") > 0).select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id.

    Documents match if their five-word shingles have a Jaccard similarity of at least 0.8. Texts
    without words never match, so they are all retained.
    """
    return JaccardJoin(docs.select(*COLUMNS), width=5, threshold=0.8).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a ``benchmark`` item. Empty texts are retained."""
    benchmark_df = curation.read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = flag_contamination(docs.select(*COLUMNS), benchmark_df)
    return flagged_df.filter(~F.col("contaminated")).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents, up to three copies each, to match the target source weights.

    Copies keep the original id. Texts without words contribute nothing and are dropped.
    """
    return curation.mix_by_words(docs, COLUMNS).resampled()


def write_token_files(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    store: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids (only the EOS token for empty text) and return their index.

    The files are sorted by id. The accompanying ``reading_order`` table interleaves the sources.
    """
    return curation.tokenize_mix(docs, store, tokenizer_dir)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    store: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``, persisting intermediate results to shared Parquet files."""
    docs = curation.read_corpus_table(spark, sf_dir, "documents")
    *transforms, (_, sink) = STAGES
    for _, stage in transforms:
        docs = persist_table(stage(spark, docs, sf_dir))
    return sink(spark, docs, sf_dir, store, tokenizer_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    parser.add_argument("--tokenizer-dir", help="default: the variable TOKENIZER_DIR")
    args = parser.parse_args()
    spark = build_session()
    tune_shuffle_partitions(spark, total_bytes(spark, f"{args.data}/documents.parquet"))
    index_df = run(spark, args.data, args.output, args.tokenizer_dir)
    num_documents, num_tokens = index_df.agg(F.count("*"), F.sum("n_tokens")).first()
    print(f"{num_documents} documents, {num_tokens or 0} tokens in {args.output}")


if __name__ == "__main__":
    main()
