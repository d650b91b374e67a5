"""Report queries, one per corpus operator, each run over the full input table."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.llm import curation, language, main_text
from candlemill.llm.columns import sanitized_text
from candlemill.llm.curation import read_corpus_table
from candlemill.llm.decontamination import flag_contamination
from candlemill.llm.filter_audit import (
    STANDARD_FILTERS,
    audit_filters,
    evaluate_standard_filters,
)
from candlemill.llm.jaccard import JaccardJoin
from candlemill.llm.licenses import scan_licenses
from candlemill.llm.line_frequency import remove_frequent_lines
from candlemill.llm.periodic_runs import find_periodic_runs, most_repeated_run
from candlemill.llm.personal_data import CORE_RECOGNIZERS, find_spans
from candlemill.llm.quality_ranker import logistic
from candlemill.llm.secret_scan import CORE_RULES, find_secrets
from candlemill.llm.text_statistics import text_statistics

QUALITY_PASS_SCORE = 0.3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus.

    ``lang_pred`` is the top prediction, and ``rejected`` flags a margin too small to be reliable.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    is_holdout = curation.is_in_fold(2, 4)
    dictionaries = language.train_dictionaries(docs.filter(~is_holdout))
    return language.identify_language(docs, dictionaries).select(
        "doc_id",
        F.coalesce(is_holdout, F.lit(False)).alias("held_out"),
        F.col("best_lang").alias("lang_pred"),
        "score",
        "margin",
        (F.col("detected_lang") == language.UNDETERMINED).alias("rejected"),
    )


def token_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the offset, count and checksum of each document's token IDs in the binary files."""
    index = curation.tokenize(
        read_corpus_table(spark, data_dir, "documents"), None, tokenizer_dir
    )
    return index.select("doc_id", "start", "n_tokens", "ids_crc32")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, detected by exact phrase (``base``) or template matching.

    ``score`` is the highest template containment, 1 for an exact phrase match and 0 for no match.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    phrase_matches = F.col("places")
    template_matches = F.filter("matches", lambda match: ~match["outdone"])
    score = F.when(F.size(phrase_matches) > 0, 1.0).otherwise(
        F.array_max(template_matches["containment"])
    )
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("bigint").alias("n_base"),
        F.array_min(phrase_matches["word"]).alias("first_word"),
        F.array_max(phrase_matches["word"]).alias("last_word"),
        format_labels(phrase_matches["label"]).alias("base_labels"),
        format_labels(
            F.concat(phrase_matches["label"], template_matches["label"])
        ).alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(docs, width=4, threshold=0.85).classes()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality from 0 to 1, mapping the corpus threshold to the pass score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = logistic(
        F.col("margin") + math.log(QUALITY_PASS_SCORE / (1 - QUALITY_PASS_SCORE))
    )
    return curation.compute_quality_margins(docs, data_dir, ["doc_id"]).select(
        "doc_id",
        F.coalesce(curation.is_quality_holdout(), F.lit(False)).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_PASS_SCORE).cast("int").alias("predicted"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the length, repetition and boilerplate checks."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs_with_stats = docs.withColumn(
        "counts", text_statistics(sanitized_text())
    ).select("*", "counts.*")
    n_words = F.col("n_words")
    failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return remove_frequent_lines(docs_with_stats).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
        "kept_share",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("text")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a digest of emails, IPs, cards and phones.

    ``scores`` lists each span's context-adjusted confidence from 0 to 1.
    """
    kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    docs = read_corpus_table(spark, data_dir, "documents")
    scanned = docs.select("doc_id", find_spans(sanitized_text()).alias("found"))
    scores = F.transform("found", lambda span: F.format_number(span["score"], 2))
    return _summarize_spans(scanned, kinds, F.array_join(scores, ",").alias("scores"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, including repeats."""
    usage = curation.mix_by_words(
        read_corpus_table(spark, data_dir, "documents"), ["doc_id"]
    ).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page as a single line."""
    tree = main_text.train_block_tree(main_text.load_built_in_examples(spark))
    pages = main_text.extract_main_text(
        read_corpus_table(spark, data_dir, "pages"), tree, " "
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, with counts and a digest of assignments and keys."""
    kinds = [rule.kind for rule in CORE_RULES]
    docs = read_corpus_table(spark, data_dir, "documents")
    return _summarize_spans(
        docs.select("doc_id", find_secrets(sanitized_text()).alias("found")), kinds
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Report each document's run count, most repeated run, and run and collapsed text digests."""

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    docs_with_runs = find_periodic_runs(docs.select("doc_id", "text"))
    return docs_with_runs.withColumn("best", most_repeated_run(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-source removals and label losses for each order of the five standard filters."""
    flags = evaluate_standard_filters(read_corpus_table(spark, data_dir, "documents"))
    label_aggs = (
        F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic")
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    return audit_filters(
        flags.join(labels, "doc_id", "left"),
        {name: F.col(name) for name in STANDARD_FILTERS},
        part=F.coalesce("source", F.lit("")),
        losses={"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )


def _summarize_spans(
    scanned: DataFrame, kinds: list[str], *extra_cols: Column
) -> DataFrame:
    """Summarize ``found`` with counts and a digest for ``kinds``, plus all spans as a string."""

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        *extra_cols,
    )
