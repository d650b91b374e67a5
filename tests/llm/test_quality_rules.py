import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from candlemill.llm.columns import sanitized_text
from candlemill.llm.line_frequency import remove_frequent_lines
from candlemill.llm.queries import quality_rule_report
from candlemill.llm.text_statistics import text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "é#", " ", " ", " ", "\n", "\r\n", "<", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a",
        "a a",
        "a a",
        generate_text(1, 700_000, "ab"),
    ]
    stats_df = documents(spark, texts).withColumn(
        "counts", text_statistics(sanitized_text())
    )
    rows = stats_df.select(
        "doc_id", *(f"counts.{name}" for name in COUNT_COLUMNS)
    ).collect()
    assert [row[1:] for row in sorted(rows)] == list(map(plain_counts, texts))


def test_quality_rule_report_on_sample_data(spark, sample):
    result = collect_by_id(quality_rule_report(spark, sample))
    kept_flags = []
    for doc in read_sample_rows(sample, "documents"):
        row = result[doc["doc_id"]]
        assert tuple(row[name] for name in COUNT_COLUMNS) == plain_counts(doc["text"])
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)
        kept_flags += [] if row.base_failed else [row.kept]
    assert sum(kept_flags) / len(kept_flags) > 0.95 and any(
        row.n_removed_lines for row in result.values()
    )


def test_line_frequency_counts_distinct_texts_per_host(spark):
    bodies = [generate_text(seed, 30).replace("\n", " ") for seed in range(4)]
    rows = [
        (f"Page 1 of 9 - Sign in\n{bodies[0]}\n\n---\nPAGE 22 OF 31: sign in!", None),
        (f"{bodies[1]}\npage 3 of 9 sign in", None),
        ("page 4 of 9 sign in\nok", None),
        ("page 4 of 9 sign in", None),
        (f"{bodies[2]}\npage 3 of 9 sign in", ""),
        *[(bodies[3], None)] * 4,
        ("again\nagain\nagain\nagain", "b"),
        *[(text, None) for text in EDGE_CASE_TEXTS],
    ]
    texts, hosts = zip(*rows)
    docs_df = with_conflicting_columns(
        documents(spark, texts, source=hosts), "page", "lines", "Depleted"
    )
    result = collect_by_id(remove_frequent_lines(docs_df, max_documents=3))
    cleaned_texts = [result[doc_id].clean_text for doc_id in range(4)]
    assert cleaned_texts == [f"{bodies[0]}\n\n---", bodies[1], "ok", ""]
    assert [result[doc_id].n_removed_lines for doc_id in range(4)] == [2, 1, 1, 1]
    assert [doc_id for doc_id in sorted(result) if result[doc_id].depleted] == [2, 3]
    assert all(
        result[doc_id].clean_text == (texts[doc_id] or "")
        for doc_id in range(4, len(rows))
    )
    assert result[0].lines == "mine"


def test_frequent_line_removal_matches_python_reference(spark):
    rng = random.Random(4)
    line_pool = [
        "",
        "--",
        "Page 1",
        "PAGE 22!",
        *(generate_text(seed, 1 + seed % 4) for seed in range(50)),
    ]
    pages = [
        (rng.choice("ab"), "\n".join(rng.choices(line_pool, k=6))) for _ in range(60)
    ]

    def normalize_line(line):
        return re.sub(r"[\W_]", "", re.sub(r"\d+", "0", line)).lower()

    doc_frequency = Counter(
        (host, k)
        for host, text in set(pages)
        for k in set(map(normalize_line, text.split("\n")))
    )

    def remove_boilerplate(host, text):
        keys = {
            i: normalize_line(line)
            for i, line in enumerate(text.split("\n"))
            if normalize_line(line)
        }
        is_frequent = [
            False,
            *(doc_frequency[host, k] > 3 for k in keys.values()),
            False,
        ]
        windows = zip(keys.items(), is_frequent, is_frequent[1:], is_frequent[2:])
        removed = {
            i
            for (i, k), previous, current, following in windows
            if current and (len(k) > 10 or previous or following)
        }
        return "\n".join(
            line for i, line in enumerate(text.split("\n")) if i not in removed
        )

    hosts, texts = zip(*pages, *pages[:9])
    docs_df = documents(spark, texts, [1] * len(texts), source=hosts)
    rows = remove_frequent_lines(docs_df, max_documents=3).collect()
    assert len(rows) == len(texts) and any(row.n_removed_lines for row in rows)
    assert [row.clean_text for row in rows] == [
        remove_boilerplate(row.source, row.text) for row in rows
    ]


@pytest.mark.parametrize("unrelated", [100, 100_000])
def test_filter_results_are_independent_of_host_size(spark, tmp_path, unrelated):
    frequent_passage, rare_passage = (
        " ".join(generate_text(seed, 80).split()) for seed in (100, 101)
    )
    texts = [
        f"{frequent_passage}\nAll rights reserved\n{generate_text(seed, 5)}"
        for seed in range(6)
    ]
    texts += [f"{rare_passage}\n{generate_text(seed, 5)}" for seed in range(6, 11)]
    texts += [f"{generate_text(seed, 80)}\nYes." for seed in range(11, 17)]
    menu = "\n".join(
        f"{letter} {letter}a {letter}b" for letter in "abcdefghijklmnopqrst"
    )
    texts += [f"{menu}\n{generate_text(seed, 5)}" for seed in range(17, 23)]
    cases_df = documents(spark, texts, source=["host"] * len(texts))
    # Encode IDs as letters, since lines that differ only in their digits normalize to the same key.
    unique_text = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    unrelated_df = spark.range(100, 100 + unrelated).select(
        F.col("id").alias("doc_id"),
        unique_text.alias("text"),
        F.lit("host").alias("source"),
    )
    docs_df = cases_df.unionByName(unrelated_df, allowMissingColumns=True)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(
        quality_rule_report(spark, str(tmp_path)).filter("doc_id < 100").collect()
    )
    actual = [(row.n_removed_lines, row.kept) for row in rows]
    assert actual == [(2, False)] * 6 + [(0, True)] * 11 + [(20, False)] * 6


def test_frequent_line_removal_handles_long_documents_and_empty_input(spark):
    texts = ["back to the menu\nown words\n" * 30_000, "back to the menu\nother"]
    result = collect_by_id(
        remove_frequent_lines(documents(spark, texts), max_documents=1)
    )
    assert result[0].clean_text == "own words\n" * 30_000
    assert remove_frequent_lines(documents(spark, [])).count() == 0
